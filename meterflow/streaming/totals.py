"""Lifetime totals and last-used timestamps per user, API key and supplier account.

This state grows with the number of customers rather than over time, so it is kept in Spark's state store. Each batch
writes only the updated totals, and the latest version per entity is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.measures import sum_measures
from meterflow.functions.sql import explode_structs, literal, named, named_struct
from meterflow.operators.primitives.joins import first_per_key
from meterflow.operators.usage.reports import ENTITY_COLUMNS
from meterflow.sources.store import Transaction, Table, open_store
from meterflow.streaming.runner import Feed

VERSIONS = Table("lifetime_total_versions")

# Number of appends after which the table is compacted to drop superseded versions.
APPENDS_PER_REWRITE = 100

_APPENDS = "lifetime_total_versions.appends"
_ENTITY_KEY = ["entity", "entity_id"]
_ENTITY_FAN_OUT = explode_structs(
    *(
        named_struct(entity=literal(name), entity_id=ENTITY_COLUMNS[name])
        for name in ("user", "key", "account")
    )
)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per entity, ordered by request count since every update increases it."""
    return first_per_key(versions, _ENTITY_KEY, "-requests")


def totals_batch(change: Transaction, changed: DataFrame) -> None:
    """Append a batch's updated totals as new versions, periodically compacting the table."""
    append_count = change.store.mark(_APPENDS, 0)
    if append_count < APPENDS_PER_REWRITE:
        change.append(VERSIONS, changed)
        change.marks[_APPENDS] = append_count + 1
    else:
        change.replace(
            VERSIONS,
            _get_latest_versions(changed.unionByName(change.store.read(VERSIONS))),
        )
        change.marks[_APPENDS] = 0


def lifetime_totals_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = Feed(),
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain lifetime requests, tokens, costs and last-used time per user, API key and supplier account."""
    store = open_store(spark, data_dir, store_dir)
    agg_exprs = named(
        **sum_measures("requests", "tokens", "actual_cost", "account_cost"),
        last_used_at="max(created_at)",
    )
    totals = (
        feed.read(spark, data_dir, "usage_logs")
        .selectExpr("*", _ENTITY_FAN_OUT)
        .groupBy(*_ENTITY_KEY)
        .agg(*agg_exprs)
    )
    feed.run("lifetime_totals", totals, store, totals_batch)
    return _get_latest_versions(store.read(VERSIONS))
