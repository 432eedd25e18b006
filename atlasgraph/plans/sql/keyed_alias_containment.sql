SELECT a.node_id, a.sourceid, g.city_id, g.alt_city_name, g.country_code
FROM icij_nodes_addresses a JOIN cities_alt_names g
  ON a.country_codes = g.country_code3 AND a.address LIKE '%' || g.alt_city_name || '%' ESCAPE '\'
