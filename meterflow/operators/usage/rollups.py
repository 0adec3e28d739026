"""Hourly and daily usage rollups. Distinct user counts are not additive, so user ids are kept alongside the sums."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from meterflow.functions.clock import to_local_date, day_start, hour_start
from meterflow.functions.measures import (
    COSTS,
    TOKEN_COUNTS,
    merge_partial_sums,
    sum_measures,
)
from meterflow.functions.sql import to_columns, named
from meterflow.sources.scratch import checkpoint_dataframe

MEASURES = ("requests", *TOKEN_COUNTS, *COSTS, "total_duration_ms")
SOURCE_COLUMNS = (
    *("created_at", "user_id", "duration_ms", *TOKEN_COUNTS),
    *("total_cost", "actual_cost", "account_stats_cost", "account_rate_multiplier"),
)


class Rollup(NamedTuple):
    """A rollup at a single grain: `totals` per `bucket_start`, and the `users` active in each bucket."""

    totals: DataFrame
    users: DataFrame


def build_hourly_rollup(usage: DataFrame, zone: str) -> Rollup:
    """Roll up usage by local hour in a single scan."""
    hour_bucket = named(bucket_start=hour_start("created_at", zone))
    per_user = checkpoint_dataframe(
        usage.groupBy(*hour_bucket, "user_id").agg(*named(**sum_measures(*MEASURES)))
    )
    totals = per_user.groupBy("bucket_start").agg(
        *named(**merge_partial_sums(*MEASURES), active_users="count(*)")
    )
    return Rollup(totals, per_user.select("bucket_start", "user_id"))


def daily(hourly: Rollup, zone: str) -> Rollup:
    """Aggregate an hourly rollup by local day."""
    day_bucket = to_columns(
        bucket_start=day_start(to_local_date("bucket_start", zone), zone)
    )
    users = hourly.users.withColumns(day_bucket).distinct()
    combined = hourly.totals.withColumns(day_bucket).unionByName(
        users, allowMissingColumns=True
    )
    return Rollup(
        combined.groupBy("bucket_start").agg(
            *named(**merge_partial_sums(*MEASURES), active_users="count(user_id)")
        ),
        users,
    )
