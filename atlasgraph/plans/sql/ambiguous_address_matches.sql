SELECT a.node_id, count(DISTINCT g.city_id) AS n_cities, count(*) AS n_candidates
FROM icij_nodes_addresses a JOIN cities_alt_names g
  ON a.country_codes = g.country_code3 AND a.address LIKE '%' || g.alt_city_name || '%' ESCAPE '\'
GROUP BY a.node_id HAVING count(DISTINCT g.city_id) >= 2
