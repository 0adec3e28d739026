"""Incremental usage rollups and reliability metrics from the usage and error log streams."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import BUSINESS_ZONE
from meterflow.functions.clock import to_local_date, day_start
from meterflow.functions.measures import COSTS, TOKEN_COUNTS
from meterflow.functions.sql import named
from meterflow.operators.reliability import rollups as ops
from meterflow.operators.reliability.traffic import build_traffic_facts
from meterflow.operators.usage.rollups import SOURCE_COLUMNS, daily, build_hourly_rollup
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Transaction, Table, open_store
from meterflow.sources.tables import read_table
from meterflow.streaming.runner import Feed

TOTALS = {
    grain: Table(
        f"streamed_usage_{grain}", ("bucket_start",), "bucket_start", monthly=True
    )
    for grain in ("hour", "day")
}
USERS = {
    grain: Table(f"streamed_users_{grain}", ("bucket_start", "user_id"), "bucket_start")
    for grain in ("hour", "day")
}

MINUTE_HISTOGRAMS = Table("minute_histograms", time="minute_start")
MINUTE_METRICS = Table(
    "minute_metrics", ("minute_start",), "minute_start", monthly=True
)
HOUR_HISTOGRAMS = Table("hour_histograms", time="hour_start")
HOUR_METRICS = Table(
    "streamed_ops_hourly", ("hour_start", *ops.SCOPE_KEYS), "hour_start", monthly=True
)


def roll_up_batch(change: Transaction, usage: DataFrame, zone: str) -> None:
    """Merge a batch into the hourly and daily rollups, counting each active user once per bucket."""
    hourly_rollup = build_hourly_rollup(usage, zone)
    for grain, rollup in {
        "hour": hourly_rollup,
        "day": daily(hourly_rollup, zone),
    }.items():
        new_users = change.store.unseen(USERS[grain], rollup.users)
        new_user_counts = new_users.groupBy("bucket_start").agg(
            *named(active_users="count(*)")
        )
        change.append(USERS[grain], new_users)
        change.accumulate(
            TOTALS[grain],
            rollup.totals.drop("active_users").unionByName(
                new_user_counts, allowMissingColumns=True
            ),
        )


def usage_rollups_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = Feed(),
    zone: str = BUSINESS_ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly and daily usage rollups, correcting past buckets for late data, and return the hourly rollup."""
    store = open_store(spark, data_dir, store_dir)
    usage = feed.read(spark, data_dir, "usage_logs").select(*SOURCE_COLUMNS)
    feed.run("usage_rollups", usage, store, partial(roll_up_batch, zone=zone))
    daily_df = store.read(TOTALS["day"]).selectExpr(
        "bucket_start AS day_start", "active_users AS day_active_users"
    )
    hourly_df = store.read(TOTALS["hour"]).select(
        *named(
            day_start=day_start(to_local_date("bucket_start", zone), zone),
            hour_start="bucket_start",
        ),
        *named(requests="requests", tokens=" + ".join(TOKEN_COUNTS)),
        *COSTS,
        "active_users",
    )
    return hourly_df.join(daily_df, "day_start").drop("day_start")


def _merge_histograms(
    change: Transaction,
    batch_df: DataFrame,
    histogram_table: Table,
    metrics_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch's histograms and upsert metrics for the affected periods, recomputed from all their histograms."""
    batch_df = checkpoint_dataframe(batch_df)
    affected_periods = batch_df.select(histogram_table.time).distinct()
    stored_df = change.store.read_near(histogram_table, batch_df).join(
        affected_periods, histogram_table.time, "left_semi"
    )
    change.append(histogram_table, batch_df)
    change.upsert(metrics_table, aggregate(stored_df.unionByName(batch_df)))


def minute_batch(change: Transaction, facts: DataFrame) -> None:
    """Merge a batch of traffic facts into the per-minute metrics."""
    _merge_histograms(
        change,
        ops.minute_histograms(facts),
        MINUTE_HISTOGRAMS,
        MINUTE_METRICS,
        ops.minute_metrics,
    )


def hour_batch(change: Transaction, facts: DataFrame) -> None:
    """Merge a batch of traffic facts into the hourly reliability rollup."""
    _merge_histograms(
        change, ops.hour_histograms(facts), HOUR_HISTOGRAMS, HOUR_METRICS, ops.hourly
    )


def minute_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = Feed(),
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain per-minute traffic, exact latency percentiles and error metrics from the usage and error streams."""
    store = open_store(spark, data_dir, store_dir)
    logs = (feed.read(spark, data_dir, table) for table in ("usage_logs", "error_logs"))
    facts = build_traffic_facts(*logs, with_token_counting=True).drop(
        "platform", "group_id"
    )
    feed.run("minute_metrics", facts, store, minute_batch)
    return store.read(MINUTE_METRICS)


def ops_rollups_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = Feed(),
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain an exact hourly reliability rollup per scope from the usage and error streams, including late data."""
    store = open_store(spark, data_dir, store_dir)
    logs = (feed.read(spark, data_dir, table) for table in ("usage_logs", "error_logs"))
    facts = ops.build_rollup_traffic(
        *logs, read_table(spark, data_dir, "service_groups")
    )
    feed.run("ops_rollups", facts, store, hour_batch)
    return store.read(HOUR_METRICS)
