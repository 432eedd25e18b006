"""A small hand-worked warehouse; every row is made up for the tests.

Expected results were worked out by hand: 14 addresses (leak1 6,
openownership 4, cyprus 4) and 33 edges (38 when the register keeps its
address-to-city and address-to-country edges).
"""

from decimal import Decimal as D

from atlasgraph.sources.tables import Feeds

COUNTRIES = [(901, "CY", "CYP", "Cyprus"), (902, "GB", "GBR", "United Kingdom"),
             (903, "FR", "FRA", "France"), (904, "NE", "NER", "Niger"), (905, "NG", "NGA", "Nigeria")]
CITIES = [(10, "York"), (11, "London"), (12, "Milton Keynes"), (20, "Paris"), (30, "Nicosia"),
          (31, "Limassol")]
# City 5 is deliberately missing from CITIES.
ALIASES = [(10, "York", "GB", "GBR"), (11, "London", "GB", "GBR"), (12, "Milton Keynes", "GB", "GBR"),
           (20, "Paris", "FR", "FRA"), (30, "Nicosia", "CY", "CYP"), (31, "Limassol", "CY", "CYP"),
           (30, "Lefkosia", "CY", "CYP"), (5, "Ghost", "GB", "GBR")]
NODES = [(1001, "leak1", D(50), "entity"), (1002, "leak1", D(51), "officer"), (1003, "leak1", D(52), "other"),
         (1004, "openownership", D(100), "entity"), (1005, "openownership", D(101), "officer"),
         (1006, "openownership", D(102), "entity"), (1007, "cyprus", D(300), "entity"),
         (1008, "cyprus", D(400), "officer")]
LEAK_ADDRESSES = [(D(1), "1 York Road, London", "GBR", "leak1"), (D(2), "2 Rue X, Paris", "GBR", "leak1"),
                  (D(3), "xParis", None, "leak1"), (D(4), "Ghost Lane, London", "GBR", "leak1"),
                  (D(5), "london", "GBR", "leak1"), (D(6), None, "GBR;FRA", "leak1")]
REGISTER_ADDRESSES = [(1, D(100), "3 High St, London", "GB"), (2, D(100), "9 Side St", "GB"),
                      (3, D(101), "4 Elm Way Milton Keynes MK1", "GB"), (4, D(102), "5 Milton Road", "GB"),
                      (5, D(102), "PO Box 7", "ZZ"), (6, D(1), "Unit 8 York", "GB")]
REGISTRY_ADDRESSES = [(D(200), "1010, Lefkosia", "Main", "A"), (D(201), "Limassol District", "Port", None),
                      (D(202), "Nowhere", "Hill", "B"), (D(203), "75, Paris", "Quai", "C")]
LEAK_RELATIONSHIPS = [(D(51), D(50), "officer_of", "leak1"), (D(50), D(1), "registered_address", "leak1"),
                      (D(51), D(52), "similar_name", "leak1"), (D(50), D(999), "head_office_of", "leak1")]
JURISDICTIONS = [(D(50), "entity", "Acme", "NGA", "Nigeria", "leak1"),
                 (D(50), "entity", "Acme", "NGA", "Nigeria", "leak1"),
                 (D(52), "other", "Other Co", None, "Cyprus", "leak1")]
REGISTER_RELATIONSHIPS = [(D(1), D(100), D(101)), (D(2), D(100), D(102)), (D(3), D(100), D(999))]
REGISTER_ENTITIES = [(D(100), "Alpha Ltd", "GB"), (D(102), "Beta Ltd", "ZZ")]
REGISTRY = [(D(300), "official", "Jane Roe", None, D(400), "Director"),
            (D(300), "organisation", "Gamma Ltd", D(200), None, None)]


def frames(spark, extra_nodes=()):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)
    return {
        "countries": df(COUNTRIES, "country_id long, country_code string, country_code3 string, country_name string"),
        "cities": df(CITIES, "city_id long, city_name string"),
        "cities_alt_names": df(ALIASES, "city_id long, alt_city_name string, country_code string, country_code3 string"),
        "nodes": df(NODES + list(extra_nodes), "node_id long, source string, source_node_id decimal(20,0), node_type string"),
        "icij_nodes_addresses": df(LEAK_ADDRESSES, "node_id decimal(20,0), address string, country_codes string, sourceid string"),
        "openownership_addresses": df(REGISTER_ADDRESSES, "address_id long, statementid decimal(20,0), address string, country string"),
        "cyprus_addresses": df(REGISTRY_ADDRESSES, "address_seq_no decimal(20,0), territory string, street string, building string"),
        "icij_relationships": df(LEAK_RELATIONSHIPS, "node_id_start decimal(20,0), node_id_end decimal(20,0), rel_type string, sourceid string"),
        "icij_nodes_jurisdictions": df(JURISDICTIONS, "node_id decimal(20,0), node_kind string, name string, jurisdiction string, jurisdiction_description string, sourceid string"),
        "openownership_relationships": df(REGISTER_RELATIONSHIPS, "statementid decimal(20,0), subject_statement_id decimal(20,0), interest_statement_id decimal(20,0)"),
        "openownership_entities": df(REGISTER_ENTITIES, "statementid decimal(20,0), name string, jurisdiction_code string"),
        "cyprus_registry": df(REGISTRY, "registration_no decimal(20,0), record_type string, name string, address_seq_no decimal(20,0), person_id decimal(20,0), official_position string"),
    }


def feeds(spark, extra_nodes=()):
    return Feeds.from_frames(spark, frames(spark, extra_nodes))
