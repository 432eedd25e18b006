"""Declared types of every input and output table.

Feed ids are DECIMAL(20,0): some use all twenty digits, which overflow a
64-bit integer. Warehouse ids are BIGINT. Every column is nullable.
"""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

FEED_ID = DecimalType(20, 0)
WAREHOUSE_ID = LongType()


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()

INPUTS = {
    "countries": _struct(
        ("country_id", WAREHOUSE_ID), ("country_code", S), ("country_code3", S), ("country_name", S)
    ),
    "cities": _struct(("city_id", WAREHOUSE_ID), ("city_name", S)),
    "cities_alt_names": _struct(
        ("city_id", WAREHOUSE_ID), ("alt_city_name", S), ("country_code", S), ("country_code3", S)
    ),
    "nodes": _struct(
        ("node_id", WAREHOUSE_ID), ("source", S), ("source_node_id", FEED_ID), ("node_type", S)
    ),
    "icij_nodes_addresses": _struct(
        ("node_id", FEED_ID), ("address", S), ("name", S), ("countries", S),
        ("country_codes", S), ("sourceid", S), ("valid_until", S), ("note", S),
    ),
    "icij_relationships": _struct(
        ("node_id_start", FEED_ID), ("node_id_end", FEED_ID), ("rel_type", S), ("link", S),
        ("status", S), ("start_date", S), ("end_date", S), ("sourceid", S),
    ),
    "icij_nodes_jurisdictions": _struct(
        ("node_id", FEED_ID), ("node_kind", S), ("name", S), ("jurisdiction", S),
        ("jurisdiction_description", S), ("sourceid", S),
    ),
    "openownership_entities": _struct(
        ("statementid", FEED_ID), ("name", S), ("jurisdiction_code", S), ("company_number", S)
    ),
    "openownership_addresses": _struct(
        ("address_id", WAREHOUSE_ID), ("statementid", FEED_ID), ("address", S), ("country", S),
        ("address_type", S),
    ),
    "openownership_relationships": _struct(
        ("statementid", FEED_ID), ("subject_statement_id", FEED_ID),
        ("interest_statement_id", FEED_ID), ("interest_type", S), ("share_percent", DoubleType()),
    ),
    "cyprus_addresses": _struct(
        ("address_seq_no", FEED_ID), ("street", S), ("building", S), ("territory", S)
    ),
    "cyprus_registry": _struct(
        ("registration_no", FEED_ID), ("record_type", S), ("name", S), ("address_seq_no", FEED_ID),
        ("person_id", FEED_ID), ("official_position", S),
    ),
}

# Columns every address tier returns, in order.
TIER_COLUMNS = [
    "address", "source", "source_address_id", "city_id", "city",
    "country_id", "country_code", "country_code3", "country_name",
]

ADDRESSES = _struct(
    ("address_id", WAREHOUSE_ID), ("address", S), ("source", S), ("source_address_id", FEED_ID),
    ("city_id", WAREHOUSE_ID), ("city", S), ("country_id", WAREHOUSE_ID), ("country_code", S),
    ("country_code3", S), ("country_name", S),
)

# Columns every edge job returns, in order.
EDGE_COLUMNS = [
    "rel_source_id", "rel_target_id", "rel_type", "source",
    "source_rel_source_id", "source_rel_target_id", "rel_source_type", "rel_target_type",
]

RELATIONS = _struct(
    ("rel_id", WAREHOUSE_ID), ("rel_source_id", WAREHOUSE_ID), ("rel_target_id", WAREHOUSE_ID),
    ("rel_type", S), ("source", S), ("source_rel_source_id", FEED_ID),
    ("source_rel_target_id", FEED_ID), ("rel_source_type", S), ("rel_target_type", S),
)

# Maximum label lengths of the stored relation table, in characters.
RELATION_LABEL_LIMITS = {"rel_type": 50, "source": 60, "rel_source_type": 50, "rel_target_type": 50}

# Feed names that are not leaks: every other source value names a leak.
REGISTER_SOURCE = "openownership"
REGISTRY_SOURCE = "cyprus"
NON_LEAK_SOURCES = (REGISTER_SOURCE, REGISTRY_SOURCE)
# The registry's home country code.
REGISTRY_COUNTRY = "CY"
