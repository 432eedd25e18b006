-- shared
office_terms AS (
  SELECT r.sourceid AS source, r.node_id_end AS company_id, r.node_id_start AS officer_id, r.start_date, r.end_date,
         CAST(try_strptime(r.start_date, ['%d-%b-%Y', '%Y-%m-%d', '%m/%d/%Y']) AS DATE) AS first_day,
         CAST(try_strptime(r.end_date, ['%d-%b-%Y', '%Y-%m-%d', '%m/%d/%Y']) AS DATE) AS last_day
  FROM icij_relationships r
  WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.source = r.sourceid AND n.source_node_id = r.node_id_start
                AND n.node_type = 'officer')
    AND EXISTS (SELECT 1 FROM nodes n WHERE n.source = r.sourceid AND n.source_node_id = r.node_id_end
                AND n.node_type = 'entity')
)
