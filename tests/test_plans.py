"""Physical plans of the heavy jobs: no Python on the data path, no
single-partition exchange, no cartesian product, nested loops only against a
broadcast side, and scans that read only the columns a job uses."""

import contextlib
import io
import os
import re

import pytest

from atlasgraph.plans import addresses as A
from atlasgraph.plans import relations as R
from atlasgraph.plans import reports as P
from atlasgraph.sources.tables import Feeds


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def setup(spark, data_dir):
    feeds = Feeds.read(spark, os.path.join(data_dir, "sf0.01"))
    addresses = A.build_addresses(feeds).cache()
    keys = addresses.select("source", "source_address_id")
    return feeds, addresses, keys


def _frames(setup):
    feeds, addresses, keys = setup
    relations = R.relation_rows(feeds, addresses)
    return {
        "icij_substring": A.icij_substring(feeds),
        "icij_token": A.icij_token(feeds, keys),
        "oo_first_word": A.oo_first_word(feeds, keys),
        "cyprus_substring": A.cyprus_substring(feeds, keys),
        "cyprus_fallback": A.cyprus_fallback(feeds, keys),
        "relation_rows": relations,
        "shared_officers": P.shared_officer_entity_pairs(relations),
        "node_degrees": P.node_degrees(relations),
    }


BANNED = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
          "Exchange SinglePartition"]


def test_no_python_single_partition_or_cartesian(setup):
    for name, df in _frames(setup).items():
        plan = _plan(df)
        for op in BANNED:
            assert op not in plan, f"{name} uses {op}"


def test_nested_loops_only_against_broadcast_sides(setup):
    for name, df in _frames(setup).items():
        plan = _plan(df)
        for m in re.finditer(r"BroadcastNestedLoopJoin (\w+) (Build\w+)", plan):
            assert m.group(2) in ("BuildRight", "BuildLeft"), name
        assert plan.count("BroadcastNestedLoopJoin") <= plan.count("BroadcastExchange"), name


def test_scans_are_pruned(setup):
    feeds, addresses, _ = setup
    plan = _plan(R.icij_edges(feeds, addresses))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    rel_scans = [s for s in schemas if "node_id_start" in s]
    assert rel_scans and all("start_date" not in s and "link" not in s for s in rel_scans)
    assert "PushedFilters" in plan


def test_hot_keys_take_the_blocked_path(setup):
    feeds, _, _ = setup
    from atlasgraph.operators.matching import contains_join
    texts = feeds.icij_nodes_addresses.select("node_id", "address", "country_codes")
    names = feeds.cities_alt_names.select("city_id", "alt_city_name", "country_code3")
    plan = _plan(contains_join(texts, names, "address", "alt_city_name",
                               on=[("country_codes", "country_code3")], name_limit=0))
    assert "Generate" in plan and "explode" in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_top_one_choice_aggregates_partially(setup):
    plan = _plan(A.icij_substring(setup[0]))
    assert "partial_min" in plan
    assert "Window" not in plan
