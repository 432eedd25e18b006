WITH found AS (
  SELECT DISTINCT sourceid, node_id_end AS address_node_id, node_id_start AS company,
         CAST(try_strptime(start_date, ['%d-%b-%Y', '%Y-%m-%d', '%m/%d/%Y']) AS DATE) AS day
  FROM icij_relationships
  WHERE rel_type = 'registered_address'
),
opened AS (
  SELECT *, coalesce(day - lag(day) OVER w > 14, true) AS opens
  FROM found WHERE day IS NOT NULL
  WINDOW w AS (PARTITION BY sourceid, address_node_id ORDER BY day, company)
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY sourceid, address_node_id ORDER BY day, company) AS burst
  FROM opened
)
SELECT sourceid, address_node_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT company) AS n_companies
FROM numbered
GROUP BY sourceid, address_node_id, burst
HAVING count(DISTINCT company) >= 2
