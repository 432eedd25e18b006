"""The whole load: addresses, then relations from the stored addresses.

Every tier, id assignment and edge set is a recorded stage of one run, so a
run stopped at any point resumes by reading finished stages back instead of
recomputing them, and each table becomes visible only when complete.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasgraph.operators.ids import assign_ids, unique_ids
from atlasgraph.operators.stages import materialize
from atlasgraph.plans import addresses as A
from atlasgraph.plans import relations as R
from atlasgraph.schemas import NON_LEAK_SOURCES, REGISTER_SOURCE, REGISTRY_SOURCE, TIER_COLUMNS
from atlasgraph.sources.store import WarehouseStore
from atlasgraph.sources.tables import Feeds

log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    addresses: DataFrame
    relations: DataFrame
    address_counts: DataFrame


def load_warehouse(feeds: Feeds, store: WarehouseStore, run: str,
                   address_opts: A.AddressOptions = A.EXACT,
                   relation_opts: R.RelationOptions = R.EXACT,
                   stop_after: str | None = None) -> LoadResult:
    """Run (or resume) load ``run``: build ``addresses``, then ``relations``
    from them, and publish both together.

    Every check runs before that, so if one fails both tables stay as they
    were. A resumed run goes on with its own addresses, whatever other runs
    have published since.
    """
    stage = store.stage(run, stop_after)
    addresses = stage(lambda: unique_ids(A.resolve_all(feeds, address_opts, stage), "address_id"), "addresses")
    counts = stage(lambda: A.count_by_source(addresses), "address_counts")
    relations = stage(lambda: unique_ids(R.checked_rows(feeds, addresses, relation_opts, stage), "rel_id"), "relations")
    store.publish(run, "addresses", "relations")
    return LoadResult(addresses, relations, counts)


def replace_addresses(store: WarehouseStore, feeds: Feeds, opts: A.AddressOptions = A.EXACT) -> DataFrame:
    """Build the address table, replace the stored one and log its rows per source."""
    stored = store.replace("addresses", lambda: unique_ids(A.resolve_all(feeds, opts), "address_id"))
    for row in A.count_by_source(stored).collect():
        log.info("addresses of %s: %d", row["source"], row["n"])
    return stored


def replace_relations(store: WarehouseStore, feeds: Feeds, addresses: DataFrame,
                      opts: R.RelationOptions = R.EXACT) -> DataFrame:
    """Build the relation table and replace the stored one, if all checks pass."""
    return store.replace("relations", lambda: unique_ids(R.checked_rows(feeds, addresses, opts), "rel_id"))


FEEDS = ("leaked", REGISTER_SOURCE, REGISTRY_SOURCE)


def _feed_rows(feed: str):
    src = F.col("source")
    if feed == "leaked":
        return src.isNotNull() & ~src.isin(*NON_LEAK_SOURCES)
    if feed in (REGISTER_SOURCE, REGISTRY_SOURCE):
        return src == feed
    raise ValueError(f"feed must be one of {FEEDS}, not {feed!r}")


def refresh_feed_addresses(feeds: Feeds, stored: DataFrame, feed: str,
                           opts: A.AddressOptions = A.EXACT, stage=None) -> DataFrame:
    """The stored address table with one feed's rows rebuilt from ``feeds``.

    Other feeds' rows keep their ids; the rebuilt rows get ids above the
    largest kept id. The register is rebuilt with the stored leaked rows as
    already loaded.
    """
    stage = stage or materialize
    in_feed = _feed_rows(feed)
    kept = stored.where(~F.coalesce(in_feed, F.lit(False)))
    if feed == "leaked":
        fresh = A.resolve_leaks(feeds, opts, stage)
    elif feed == REGISTER_SOURCE:
        leaks = stored.where(F.coalesce(_feed_rows("leaked"), F.lit(False)))
        fresh = A.resolve_register(feeds, leaks.select("source", "source_address_id"), opts, stage)
    else:
        fresh = A.resolve_registry(feeds, opts, stage)
    top = kept.agg(F.max("address_id").alias("m")).collect()[0]["m"] or 0
    rows = A.union_all(fresh).select(*TIER_COLUMNS)
    renumbered = assign_ids(rows, "address_id", start=top + 1)
    return kept.select(*renumbered.columns).unionByName(renumbered)


def refresh_feed_relations(feeds: Feeds, addresses: DataFrame, stored: DataFrame, feed: str,
                           opts: R.RelationOptions = R.EXACT) -> DataFrame:
    """The stored relation table with one feed's edges rebuilt from ``feeds``
    and the stored addresses.

    Other feeds' rows, and rows without a source, keep their ids; the rebuilt
    rows get ids above the largest kept id. All checks of the full build run
    first, for the edges of every feed, and raise ``LoadCheckError``; only the
    feed's own edges are made. Store the result before reading it twice.
    """
    in_feed = F.coalesce(_feed_rows(feed), F.lit(False))
    edges = R.checked_rows(feeds, addresses, opts)
    kept = stored.where(~in_feed)
    top = kept.agg(F.max("rel_id").alias("m")).collect()[0]["m"] or 0
    fresh = unique_ids(edges.where(in_feed), "rel_id", start=top + 1)
    return kept.select(*fresh.columns).unionByName(fresh)
