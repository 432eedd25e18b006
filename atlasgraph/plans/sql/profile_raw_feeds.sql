-- Rows, NULLs and exact distinct values of every input column.
SELECT 'countries' AS table_name, 'country_id' AS column_name, count(*) AS n_rows,
       count(*) - count(country_id) AS n_null, count(DISTINCT country_id) AS n_distinct FROM countries
UNION ALL
SELECT 'countries' AS table_name, 'country_code' AS column_name, count(*) AS n_rows,
       count(*) - count(country_code) AS n_null, count(DISTINCT country_code) AS n_distinct FROM countries
UNION ALL
SELECT 'countries' AS table_name, 'country_code3' AS column_name, count(*) AS n_rows,
       count(*) - count(country_code3) AS n_null, count(DISTINCT country_code3) AS n_distinct FROM countries
UNION ALL
SELECT 'countries' AS table_name, 'country_name' AS column_name, count(*) AS n_rows,
       count(*) - count(country_name) AS n_null, count(DISTINCT country_name) AS n_distinct FROM countries
UNION ALL
SELECT 'cities' AS table_name, 'city_id' AS column_name, count(*) AS n_rows,
       count(*) - count(city_id) AS n_null, count(DISTINCT city_id) AS n_distinct FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'city_name' AS column_name, count(*) AS n_rows,
       count(*) - count(city_name) AS n_null, count(DISTINCT city_name) AS n_distinct FROM cities
UNION ALL
SELECT 'cities_alt_names' AS table_name, 'city_id' AS column_name, count(*) AS n_rows,
       count(*) - count(city_id) AS n_null, count(DISTINCT city_id) AS n_distinct FROM cities_alt_names
UNION ALL
SELECT 'cities_alt_names' AS table_name, 'alt_city_name' AS column_name, count(*) AS n_rows,
       count(*) - count(alt_city_name) AS n_null, count(DISTINCT alt_city_name) AS n_distinct FROM cities_alt_names
UNION ALL
SELECT 'cities_alt_names' AS table_name, 'country_code' AS column_name, count(*) AS n_rows,
       count(*) - count(country_code) AS n_null, count(DISTINCT country_code) AS n_distinct FROM cities_alt_names
UNION ALL
SELECT 'cities_alt_names' AS table_name, 'country_code3' AS column_name, count(*) AS n_rows,
       count(*) - count(country_code3) AS n_null, count(DISTINCT country_code3) AS n_distinct FROM cities_alt_names
UNION ALL
SELECT 'nodes' AS table_name, 'node_id' AS column_name, count(*) AS n_rows,
       count(*) - count(node_id) AS n_null, count(DISTINCT node_id) AS n_distinct FROM nodes
UNION ALL
SELECT 'nodes' AS table_name, 'source' AS column_name, count(*) AS n_rows,
       count(*) - count(source) AS n_null, count(DISTINCT source) AS n_distinct FROM nodes
UNION ALL
SELECT 'nodes' AS table_name, 'source_node_id' AS column_name, count(*) AS n_rows,
       count(*) - count(source_node_id) AS n_null, count(DISTINCT source_node_id) AS n_distinct FROM nodes
UNION ALL
SELECT 'nodes' AS table_name, 'node_type' AS column_name, count(*) AS n_rows,
       count(*) - count(node_type) AS n_null, count(DISTINCT node_type) AS n_distinct FROM nodes
UNION ALL
SELECT 'icij_nodes_addresses' AS table_name, 'node_id' AS column_name, count(*) AS n_rows,
       count(*) - count(node_id) AS n_null, count(DISTINCT node_id) AS n_distinct FROM icij_nodes_addresses
UNION ALL
SELECT 'icij_nodes_addresses' AS table_name, 'address' AS column_name, count(*) AS n_rows,
       count(*) - count(address) AS n_null, count(DISTINCT address) AS n_distinct FROM icij_nodes_addresses
UNION ALL
SELECT 'icij_nodes_addresses' AS table_name, 'name' AS column_name, count(*) AS n_rows,
       count(*) - count(name) AS n_null, count(DISTINCT name) AS n_distinct FROM icij_nodes_addresses
UNION ALL
SELECT 'icij_nodes_addresses' AS table_name, 'countries' AS column_name, count(*) AS n_rows,
       count(*) - count(countries) AS n_null, count(DISTINCT countries) AS n_distinct FROM icij_nodes_addresses
UNION ALL
SELECT 'icij_nodes_addresses' AS table_name, 'country_codes' AS column_name, count(*) AS n_rows,
       count(*) - count(country_codes) AS n_null, count(DISTINCT country_codes) AS n_distinct FROM icij_nodes_addresses
UNION ALL
SELECT 'icij_nodes_addresses' AS table_name, 'sourceid' AS column_name, count(*) AS n_rows,
       count(*) - count(sourceid) AS n_null, count(DISTINCT sourceid) AS n_distinct FROM icij_nodes_addresses
UNION ALL
SELECT 'icij_nodes_addresses' AS table_name, 'valid_until' AS column_name, count(*) AS n_rows,
       count(*) - count(valid_until) AS n_null, count(DISTINCT valid_until) AS n_distinct FROM icij_nodes_addresses
UNION ALL
SELECT 'icij_nodes_addresses' AS table_name, 'note' AS column_name, count(*) AS n_rows,
       count(*) - count(note) AS n_null, count(DISTINCT note) AS n_distinct FROM icij_nodes_addresses
UNION ALL
SELECT 'icij_relationships' AS table_name, 'node_id_start' AS column_name, count(*) AS n_rows,
       count(*) - count(node_id_start) AS n_null, count(DISTINCT node_id_start) AS n_distinct FROM icij_relationships
UNION ALL
SELECT 'icij_relationships' AS table_name, 'node_id_end' AS column_name, count(*) AS n_rows,
       count(*) - count(node_id_end) AS n_null, count(DISTINCT node_id_end) AS n_distinct FROM icij_relationships
UNION ALL
SELECT 'icij_relationships' AS table_name, 'rel_type' AS column_name, count(*) AS n_rows,
       count(*) - count(rel_type) AS n_null, count(DISTINCT rel_type) AS n_distinct FROM icij_relationships
UNION ALL
SELECT 'icij_relationships' AS table_name, 'link' AS column_name, count(*) AS n_rows,
       count(*) - count(link) AS n_null, count(DISTINCT link) AS n_distinct FROM icij_relationships
UNION ALL
SELECT 'icij_relationships' AS table_name, 'status' AS column_name, count(*) AS n_rows,
       count(*) - count(status) AS n_null, count(DISTINCT status) AS n_distinct FROM icij_relationships
UNION ALL
SELECT 'icij_relationships' AS table_name, 'start_date' AS column_name, count(*) AS n_rows,
       count(*) - count(start_date) AS n_null, count(DISTINCT start_date) AS n_distinct FROM icij_relationships
UNION ALL
SELECT 'icij_relationships' AS table_name, 'end_date' AS column_name, count(*) AS n_rows,
       count(*) - count(end_date) AS n_null, count(DISTINCT end_date) AS n_distinct FROM icij_relationships
UNION ALL
SELECT 'icij_relationships' AS table_name, 'sourceid' AS column_name, count(*) AS n_rows,
       count(*) - count(sourceid) AS n_null, count(DISTINCT sourceid) AS n_distinct FROM icij_relationships
UNION ALL
SELECT 'icij_nodes_jurisdictions' AS table_name, 'node_id' AS column_name, count(*) AS n_rows,
       count(*) - count(node_id) AS n_null, count(DISTINCT node_id) AS n_distinct FROM icij_nodes_jurisdictions
UNION ALL
SELECT 'icij_nodes_jurisdictions' AS table_name, 'node_kind' AS column_name, count(*) AS n_rows,
       count(*) - count(node_kind) AS n_null, count(DISTINCT node_kind) AS n_distinct FROM icij_nodes_jurisdictions
UNION ALL
SELECT 'icij_nodes_jurisdictions' AS table_name, 'name' AS column_name, count(*) AS n_rows,
       count(*) - count(name) AS n_null, count(DISTINCT name) AS n_distinct FROM icij_nodes_jurisdictions
UNION ALL
SELECT 'icij_nodes_jurisdictions' AS table_name, 'jurisdiction' AS column_name, count(*) AS n_rows,
       count(*) - count(jurisdiction) AS n_null, count(DISTINCT jurisdiction) AS n_distinct FROM icij_nodes_jurisdictions
UNION ALL
SELECT 'icij_nodes_jurisdictions' AS table_name, 'jurisdiction_description' AS column_name, count(*) AS n_rows,
       count(*) - count(jurisdiction_description) AS n_null, count(DISTINCT jurisdiction_description) AS n_distinct FROM icij_nodes_jurisdictions
UNION ALL
SELECT 'icij_nodes_jurisdictions' AS table_name, 'sourceid' AS column_name, count(*) AS n_rows,
       count(*) - count(sourceid) AS n_null, count(DISTINCT sourceid) AS n_distinct FROM icij_nodes_jurisdictions
UNION ALL
SELECT 'openownership_entities' AS table_name, 'statementid' AS column_name, count(*) AS n_rows,
       count(*) - count(statementid) AS n_null, count(DISTINCT statementid) AS n_distinct FROM openownership_entities
UNION ALL
SELECT 'openownership_entities' AS table_name, 'name' AS column_name, count(*) AS n_rows,
       count(*) - count(name) AS n_null, count(DISTINCT name) AS n_distinct FROM openownership_entities
UNION ALL
SELECT 'openownership_entities' AS table_name, 'jurisdiction_code' AS column_name, count(*) AS n_rows,
       count(*) - count(jurisdiction_code) AS n_null, count(DISTINCT jurisdiction_code) AS n_distinct FROM openownership_entities
UNION ALL
SELECT 'openownership_entities' AS table_name, 'company_number' AS column_name, count(*) AS n_rows,
       count(*) - count(company_number) AS n_null, count(DISTINCT company_number) AS n_distinct FROM openownership_entities
UNION ALL
SELECT 'openownership_addresses' AS table_name, 'address_id' AS column_name, count(*) AS n_rows,
       count(*) - count(address_id) AS n_null, count(DISTINCT address_id) AS n_distinct FROM openownership_addresses
UNION ALL
SELECT 'openownership_addresses' AS table_name, 'statementid' AS column_name, count(*) AS n_rows,
       count(*) - count(statementid) AS n_null, count(DISTINCT statementid) AS n_distinct FROM openownership_addresses
UNION ALL
SELECT 'openownership_addresses' AS table_name, 'address' AS column_name, count(*) AS n_rows,
       count(*) - count(address) AS n_null, count(DISTINCT address) AS n_distinct FROM openownership_addresses
UNION ALL
SELECT 'openownership_addresses' AS table_name, 'country' AS column_name, count(*) AS n_rows,
       count(*) - count(country) AS n_null, count(DISTINCT country) AS n_distinct FROM openownership_addresses
UNION ALL
SELECT 'openownership_addresses' AS table_name, 'address_type' AS column_name, count(*) AS n_rows,
       count(*) - count(address_type) AS n_null, count(DISTINCT address_type) AS n_distinct FROM openownership_addresses
UNION ALL
SELECT 'openownership_relationships' AS table_name, 'statementid' AS column_name, count(*) AS n_rows,
       count(*) - count(statementid) AS n_null, count(DISTINCT statementid) AS n_distinct FROM openownership_relationships
UNION ALL
SELECT 'openownership_relationships' AS table_name, 'subject_statement_id' AS column_name, count(*) AS n_rows,
       count(*) - count(subject_statement_id) AS n_null, count(DISTINCT subject_statement_id) AS n_distinct FROM openownership_relationships
UNION ALL
SELECT 'openownership_relationships' AS table_name, 'interest_statement_id' AS column_name, count(*) AS n_rows,
       count(*) - count(interest_statement_id) AS n_null, count(DISTINCT interest_statement_id) AS n_distinct FROM openownership_relationships
UNION ALL
SELECT 'openownership_relationships' AS table_name, 'interest_type' AS column_name, count(*) AS n_rows,
       count(*) - count(interest_type) AS n_null, count(DISTINCT interest_type) AS n_distinct FROM openownership_relationships
UNION ALL
SELECT 'openownership_relationships' AS table_name, 'share_percent' AS column_name, count(*) AS n_rows,
       count(*) - count(share_percent) AS n_null, count(DISTINCT share_percent) AS n_distinct FROM openownership_relationships
UNION ALL
SELECT 'cyprus_addresses' AS table_name, 'address_seq_no' AS column_name, count(*) AS n_rows,
       count(*) - count(address_seq_no) AS n_null, count(DISTINCT address_seq_no) AS n_distinct FROM cyprus_addresses
UNION ALL
SELECT 'cyprus_addresses' AS table_name, 'street' AS column_name, count(*) AS n_rows,
       count(*) - count(street) AS n_null, count(DISTINCT street) AS n_distinct FROM cyprus_addresses
UNION ALL
SELECT 'cyprus_addresses' AS table_name, 'building' AS column_name, count(*) AS n_rows,
       count(*) - count(building) AS n_null, count(DISTINCT building) AS n_distinct FROM cyprus_addresses
UNION ALL
SELECT 'cyprus_addresses' AS table_name, 'territory' AS column_name, count(*) AS n_rows,
       count(*) - count(territory) AS n_null, count(DISTINCT territory) AS n_distinct FROM cyprus_addresses
UNION ALL
SELECT 'cyprus_registry' AS table_name, 'registration_no' AS column_name, count(*) AS n_rows,
       count(*) - count(registration_no) AS n_null, count(DISTINCT registration_no) AS n_distinct FROM cyprus_registry
UNION ALL
SELECT 'cyprus_registry' AS table_name, 'record_type' AS column_name, count(*) AS n_rows,
       count(*) - count(record_type) AS n_null, count(DISTINCT record_type) AS n_distinct FROM cyprus_registry
UNION ALL
SELECT 'cyprus_registry' AS table_name, 'name' AS column_name, count(*) AS n_rows,
       count(*) - count(name) AS n_null, count(DISTINCT name) AS n_distinct FROM cyprus_registry
UNION ALL
SELECT 'cyprus_registry' AS table_name, 'address_seq_no' AS column_name, count(*) AS n_rows,
       count(*) - count(address_seq_no) AS n_null, count(DISTINCT address_seq_no) AS n_distinct FROM cyprus_registry
UNION ALL
SELECT 'cyprus_registry' AS table_name, 'person_id' AS column_name, count(*) AS n_rows,
       count(*) - count(person_id) AS n_null, count(DISTINCT person_id) AS n_distinct FROM cyprus_registry
UNION ALL
SELECT 'cyprus_registry' AS table_name, 'official_position' AS column_name, count(*) AS n_rows,
       count(*) - count(official_position) AS n_null, count(DISTINCT official_position) AS n_distinct FROM cyprus_registry
