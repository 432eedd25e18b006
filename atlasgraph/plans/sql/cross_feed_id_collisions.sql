WITH ids AS (
  SELECT DISTINCT id, feed FROM (
    SELECT source_node_id AS id, CASE WHEN source = 'openownership' THEN 'openownership'
                                     WHEN source = 'cyprus' THEN 'cyprus' ELSE 'leak' END AS feed
    FROM nodes WHERE source IS NOT NULL
    UNION ALL SELECT node_id, 'leak' FROM icij_nodes_addresses
    UNION ALL SELECT statementid, 'openownership' FROM openownership_addresses
    UNION ALL SELECT statementid, 'openownership' FROM openownership_entities
    UNION ALL SELECT address_seq_no, 'cyprus' FROM cyprus_addresses
    UNION ALL SELECT registration_no, 'cyprus' FROM cyprus_registry
    UNION ALL SELECT address_seq_no, 'cyprus' FROM cyprus_registry
    UNION ALL SELECT person_id, 'cyprus' FROM cyprus_registry
  ) WHERE id IS NOT NULL
)
SELECT id, list_sort(list(feed)) AS feeds, CAST(count(*) AS INTEGER) AS n_feeds
FROM ids GROUP BY id HAVING count(*) >= 2
