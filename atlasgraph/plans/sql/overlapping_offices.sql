-- uses: office_terms
WITH terms AS (
  SELECT DISTINCT source, company_id, officer_id,
         CASE WHEN start_date IS NULL THEN DATE '0001-01-01' ELSE first_day END AS a,
         CASE WHEN end_date IS NULL THEN DATE '9999-12-31' ELSE last_day END AS b
  FROM office_terms
)
SELECT x.source, x.company_id, x.officer_id AS officer_a, y.officer_id AS officer_b,
       nullif(min(greatest(x.a, y.a)), DATE '0001-01-01') AS first_day,
       nullif(max(least(x.b, y.b)), DATE '9999-12-31') AS last_day
FROM terms x JOIN terms y ON x.source = y.source AND x.company_id = y.company_id AND x.officer_id < y.officer_id
  AND x.a <= x.b AND y.a <= y.b AND x.a <= y.b AND y.a <= x.b
GROUP BY ALL
