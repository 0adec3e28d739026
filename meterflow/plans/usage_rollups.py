"""Incrementally refresh and query the stored hourly and daily usage rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import BUSINESS_ZONE, utc
from meterflow.functions.clock import (
    to_local_date,
    to_local_hour,
    hour_start,
    start_of_day,
    start_of_hour,
    in_time_range,
)
from meterflow.functions.measures import TOKEN_COUNTS
from meterflow.functions.sql import (
    EPOCH,
    any_of,
    from_micros,
    literal,
    named,
    is_in,
    to_micros,
)
from meterflow.operators.usage.reports import compute_trend_from_hourly
from meterflow.operators.usage.rollups import Rollup, daily, build_hourly_rollup
from meterflow.sources.store import Transaction, Store, Table, open_store
from meterflow.sources.tables import read_table

TOTALS = {
    "hour": Table("usage_hourly", ("bucket_start",), "bucket_start", monthly=True),
    "day": Table("usage_daily", ("bucket_start",), "bucket_start", monthly=True),
}
USERS = {
    "hour": Table("usage_hourly_users", ("bucket_start", "user_id"), "bucket_start"),
    "day": Table("usage_daily_users", ("bucket_start", "user_id"), "bucket_start"),
}

# The rollups cover every row created before this watermark that was in the log at the last refresh.
WATERMARK = "usage_rollups.watermark"
# The latest cutoff passed to a run. Runs resume from here because event timestamps may be far in the future.
_SCHEDULED_UNTIL = "usage_rollups.scheduled_until"
LOOKBACK = timedelta(seconds=120)
DEFAULT_BACKFILL_END = utc(2025, 1, 9, 0, 30)

# A half-open interval [start, end). An end of None means no upper bound.
TimeRange = tuple[datetime, datetime | None]


def _get_marker_time(store: Store, marker_key: str) -> datetime | None:
    return (
        None if store.mark(marker_key) is None else from_micros(store.mark(marker_key))
    )


def watermark(store: Store) -> datetime | None:
    """Return the time up to which the rollups are complete, or None before the first run."""
    return _get_marker_time(store, WATERMARK)


def _build_time_range_filter(time_col: str, time_ranges: Sequence[TimeRange]) -> str:
    return any_of(*(in_time_range(time_col, start, end) for start, end in time_ranges))


def _rebuild_rollups(
    txn: Transaction,
    usage_df: DataFrame,
    hour_filter: str,
    day_ranges: Sequence[TimeRange],
    zone: str,
) -> None:
    """Rebuild the hourly buckets matching `hour_filter` from raw rows, along with their daily buckets.

    The remaining hours are read from the stored rollup, as their raw rows may have expired. Empty buckets are deleted.
    """
    store = txn.store
    hourly_rollup = build_hourly_rollup(usage_df, zone)
    day_filter = _build_time_range_filter("bucket_start", day_ranges)

    def get_affected_partitions(table: Table) -> set[str]:
        return {
            partition
            for start, end in day_ranges
            for partition in store.partitions(table, start, end)
        }

    def merge_with_stored_hours(table: Table, rebuilt_df: DataFrame) -> DataFrame:
        stored_df = store.read(table, get_affected_partitions(table), like=rebuilt_df)
        return stored_df.where(f"{day_filter} AND NOT {hour_filter}").unionByName(
            rebuilt_df
        )

    daily_rollup = daily(
        Rollup(
            merge_with_stored_hours(TOTALS["hour"], hourly_rollup.totals),
            merge_with_stored_hours(USERS["hour"], hourly_rollup.users),
        ),
        zone,
    )
    for grain, rollup, predicate in (
        ("hour", hourly_rollup, hour_filter),
        ("day", daily_rollup, day_filter),
    ):
        txn.replace_where(
            TOTALS[grain],
            rollup.totals,
            predicate,
            get_affected_partitions(TOTALS[grain]),
        )
        txn.replace_where(
            USERS[grain], rollup.users, predicate, get_affected_partitions(USERS[grain])
        )


def recompute(
    txn: Transaction,
    usage_df: DataFrame,
    first_ts: datetime,
    last_ts: datetime | None,
    zone: str,
) -> None:
    """Rebuild the local hourly buckets from `first_ts` through `last_ts` inclusive, and their daily buckets."""
    start = start_of_hour(first_ts, zone)
    end = last_ts and start_of_hour(last_ts, zone) + timedelta(hours=1)
    day_range = (
        start_of_day(first_ts, zone),
        last_ts and start_of_day(last_ts, zone, 1),
    )
    _rebuild_rollups(
        txn,
        usage_df.where(in_time_range("created_at", start, end)),
        in_time_range("bucket_start", start, end),
        [day_range],
        zone,
    )


def recompute_affected_hours(
    txn: Transaction, usage_df: DataFrame, changed_df: DataFrame, zone: str
) -> None:
    """Rebuild only the local hourly buckets affected by `changed_df`, and their daily buckets."""
    hour_expr = hour_start("created_at", zone)
    hour_starts = sorted(
        start
        for (start,) in changed_df.selectExpr(f"unix_micros({hour_expr})")
        .distinct()
        .collect()
    )
    day_ranges: list[TimeRange] = []
    for hour_ts in map(from_micros, hour_starts):
        is_contiguous = day_ranges and day_ranges[-1][1] >= start_of_day(hour_ts, zone)
        day_ranges.append(
            (
                day_ranges.pop()[0] if is_contiguous else start_of_day(hour_ts, zone),
                start_of_day(hour_ts, zone, 1),
            )
        )
    affected_df = usage_df.where(
        f"{_build_time_range_filter('created_at', day_ranges)} AND {is_in(f'unix_micros({hour_expr})', hour_starts)}"
    )
    _rebuild_rollups(
        txn,
        affected_df,
        is_in("unix_micros(bucket_start)", hour_starts),
        day_ranges,
        zone,
    )


def refresh(
    store: Store, usage_df: DataFrame, zone: str, now: datetime | None = None
) -> None:
    """Roll up rows created before `now` (no cutoff if None) and update the watermark in the same commit.

    Buckets older than the earliest pending row are left unchanged, so rollups are retained after their raw rows expire.
    """
    scheduled_until = _get_marker_time(store, _SCHEDULED_UNTIL)
    cutoff = now and max(now, scheduled_until or now)
    resume_from = scheduled_until and start_of_hour(scheduled_until - LOOKBACK, zone)
    pending_df = usage_df.where(in_time_range("created_at", resume_from, cutoff))
    min_micros, max_micros = pending_df.selectExpr(
        "unix_micros(min(created_at))", "unix_micros(max(created_at))"
    ).first()
    new_watermark = cutoff or (
        from_micros(max_micros + 1)
        if max_micros is not None
        else watermark(store) or EPOCH
    )
    with store.change() as txn:
        if min_micros is None:
            recompute_affected_hours(txn, pending_df, pending_df, zone)
        else:
            recompute(txn, pending_df, from_micros(min_micros), None, zone)
        txn.marks[WATERMARK] = to_micros(new_watermark)
        if cutoff:
            txn.marks[_SCHEDULED_UNTIL] = to_micros(cutoff)


def backfill(store: Store, usage_df: DataFrame, cutoff: datetime, zone: str) -> None:
    """Roll up rows created before `cutoff`, unless the watermark has already reached it."""
    if watermark(store) is None or watermark(store) < cutoff:
        refresh(store, usage_df, zone, cutoff)


def read_rollups(store: Store) -> DataFrame:
    """Return the union of the hourly and daily totals, labeled by a `grain` column."""
    rollup_dfs = [
        store.read(table).selectExpr(f"{literal(grain)} AS grain", "*")
        for grain, table in TOTALS.items()
    ]
    return reduce(DataFrame.unionByName, rollup_dfs)


def usage_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: Sequence[str] = ("backfill", "refresh"),
    start: datetime | None = None,
    end: datetime = DEFAULT_BACKFILL_END,
    now: datetime | None = None,
    zone: str = BUSINESS_ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Update and return the hourly and daily usage rollups.

    Supported steps are 'backfill' (all rows before `end`), 'refresh' (from the stored watermark up to `now`) and
    'recompute' (the hours from `start` to `end`, for late-arriving rows outside the refresh lookback window).
    """
    usage_df = read_table(spark, data_dir, "usage_logs")
    store = open_store(spark, data_dir, store_dir)
    for step in steps:
        if step == "backfill":
            backfill(store, usage_df, end, zone)
        elif step == "refresh":
            refresh(store, usage_df, zone, now)
        elif step == "recompute" and start is not None:
            with store.change() as txn:
                recompute(
                    txn,
                    usage_df.where(in_time_range("created_at", None, watermark(store))),
                    start,
                    end,
                    zone,
                )
        else:
            raise ValueError(
                f"{step!r} is not 'backfill', 'refresh', or 'recompute' with a start"
            )
    return read_rollups(store)


def trend_from_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    granularities: Sequence[str] = ("hour", "day"),
    backfill_end: datetime = DEFAULT_BACKFILL_END,
    zone: str = BUSINESS_ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the unfiltered usage trend from the hourly rollup, reading raw rows only for the latest hours."""
    usage_df = read_table(spark, data_dir, "usage_logs")
    store = open_store(spark, data_dir, store_dir)
    backfill(store, usage_df, backfill_end, zone)
    measure_cols = (*TOKEN_COUNTS, "total_cost", "actual_cost")
    rollup_cutoff = start_of_hour(
        _get_marker_time(store, _SCHEDULED_UNTIL) or backfill_end, zone
    )
    stored_df = store.read_range(TOTALS["hour"], None, rollup_cutoff)
    rollup_df = stored_df.selectExpr(
        "bucket_start AS created_at", "requests", *measure_cols
    )
    recent_df = usage_df.where(in_time_range("created_at", rollup_cutoff, None))
    combined_df = rollup_df.union(
        recent_df.selectExpr("created_at", "1L", *measure_cols)
    )
    hourly_df = combined_df.select(
        "*",
        *named(
            day=to_local_date("created_at", zone),
            hour=to_local_hour("created_at", zone),
        ),
    )
    return compute_trend_from_hourly(hourly_df, granularities)
