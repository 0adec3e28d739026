"""Incremental API key spend windows from the charge stream."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import BUSINESS_ZONE
from meterflow.functions.clock import add_micros, span
from meterflow.functions.sql import to_columns, literal, named
from meterflow.operators.ledgers import customer_limits as limits
from meterflow.operators.primitives.joins import attach, broadcast_if_small
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Transaction, Table, open_store
from meterflow.sources.tables import read_table
from meterflow.streaming import tallies
from meterflow.streaming.runner import Feed, time_range

CHARGES = Table("key_charges", time="created_at")
WINDOWS = Table(
    "key_spend_windows", ("api_key_id", "period", "window_start"), "window_start"
)

_LONGEST_WINDOW = timedelta(days=max(limits.KEY_WINDOW_DAYS.values()) + 1)


def window_batch(change: Transaction, fresh: DataFrame, zone: str) -> None:
    """For each API key in the batch, recompute the windows that end after its earliest new charge.

    A late charge can start a window earlier and shift all later ones, but cannot affect a window that ended before it.
    Only deltas are appended, so the windows of other keys are not rewritten.
    """
    since = time_range(fresh, "created_at")[0] - _LONGEST_WINDOW
    charges = change.store.read_range(CHARGES, since, None, like=fresh).unionByName(
        fresh
    )
    change.append(CHARGES, fresh)
    if not change.store.has(WINDOWS):
        change.append(WINDOWS, limits.spend_windows(charges, zone))
        return
    earliest_by_key = broadcast_if_small(
        fresh.groupBy("api_key_id").agg(*named(earliest="min(created_at)"))
    )
    stored_deltas = change.store.read_range(WINDOWS, since, None).join(
        earliest_by_key, "api_key_id"
    )
    affected_deltas = stored_deltas.where(f"earliest < {limits.window_end(zone)}").drop(
        "earliest"
    )
    stale_windows = checkpoint_dataframe(tallies.summed(WINDOWS, affected_deltas))
    in_lookback = f"created_at >= {add_micros('earliest', -span(_LONGEST_WINDOW))}"
    candidate_charges = checkpoint_dataframe(
        attach(charges, earliest_by_key, ["api_key_id"], "left_semi", in_lookback)
    )

    def recompute_windows(period: str) -> DataFrame:
        stale_starts = stale_windows.where(f"period = {literal(period)}").select(
            "api_key_id", "window_start"
        )
        replay_starts = (
            earliest_by_key.union(stale_starts)
            .groupBy("api_key_id")
            .agg(*named(restart="min(earliest)"))
        )
        replay_charges = attach(
            candidate_charges,
            replay_starts,
            ["api_key_id"],
            "left_semi",
            "created_at >= restart",
        )
        return limits.spend_windows(replay_charges, zone, [period])

    retractions = stale_windows.withColumns(
        to_columns(charges="-charges", spent="-spent")
    )
    deltas = reduce(
        DataFrame.unionByName, map(recompute_windows, limits.KEY_PERIODS), retractions
    )
    tallies.add(change, WINDOWS, tallies.summed(WINDOWS, deltas))


def spend_windows_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = Feed(),
    zone: str = BUSINESS_ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain 5-hour, 1-day and 7-day spend windows per API key, including late-arriving charges."""
    store = open_store(spark, data_dir, store_dir)
    charges = limits.key_charges(feed.read(spark, data_dir, "usage_logs"))
    feed.run("spend_windows", charges, store, partial(window_batch, zone=zone))
    windows = tallies.summed(WINDOWS, store.read(WINDOWS))
    return limits.with_limit_reached(windows, read_table(spark, data_dir, "api_keys"))
