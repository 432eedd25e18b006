SELECT alt_city_name, count(DISTINCT city_id) AS n_cities, count(DISTINCT country_code) AS n_countries
FROM cities_alt_names WHERE alt_city_name IS NOT NULL
GROUP BY alt_city_name HAVING count(DISTINCT city_id) >= 2
