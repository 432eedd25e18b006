SELECT c.address_seq_no, g.city_id, g.alt_city_name, g.country_code
FROM cyprus_addresses c JOIN cities_alt_names g
  ON c.territory LIKE '%' || g.alt_city_name || '%' ESCAPE '\'
