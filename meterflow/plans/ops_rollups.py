"""Jobs that incrementally refresh and query the reliability rollups, and build the scheduled reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import utc
from meterflow.functions.clock import (
    DAY,
    HOUR,
    floor_datetime,
    ceil_datetime,
    in_time_range,
)
from meterflow.functions.numbers import half_up
from meterflow.functions.sql import from_micros, literal, named, to_micros
from meterflow.operators.reliability import digests, rollups
from meterflow.operators.reliability.traffic import share_of_sla_requests
from meterflow.sources.store import Store, Table, open_store
from meterflow.sources.tables import read_tables

HOURLY = Table(
    "ops_hourly", ("hour_start", *rollups.SCOPE_KEYS), "hour_start", monthly=True
)
DAILY = Table("ops_daily", ("day", *rollups.SCOPE_KEYS), "day", monthly=True)
REPORTS = Table("ops_reports", ("report", "period_start"))

# A scheduled run closes an hour CLOSING_DELAY after it ends, and recomputes from OVERLAP before the latest stored hour.
CLOSING_DELAY = timedelta(minutes=5)
OVERLAP = timedelta(hours=2)

_HOURLY_WATERMARK = "ops_hourly.closed_until"
_DAILY_WATERMARK = "ops_daily.closed_until"


def _read_traffic_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.build_rollup_traffic(
        *read_tables(spark, data_dir, "usage_logs", "error_logs", "service_groups")
    )


def _get_latest_hour(store: Store, before: datetime | None) -> datetime | None:
    """Return the latest stored hour earlier than `before`, scanning only the two partitions that can contain it."""
    hourly_rollup = store.read(
        HOURLY, store.partitions(HOURLY, None, before)[-2:]
    ).where(in_time_range("hour_start", None, before))
    (latest_micros,) = hourly_rollup.selectExpr("unix_micros(max(hour_start))").first()
    return None if latest_micros is None else from_micros(latest_micros)


def _get_resume_time(store: Store, watermark_key: str) -> datetime | None:
    """Return the latest stored hour before the watermark, minus `OVERLAP`.

    Later hours are ignored because they may come from rows with incorrect timestamps.
    """
    latest_hour = (
        None
        if store.mark(watermark_key) is None
        else _get_latest_hour(store, from_micros(store.mark(watermark_key)))
    )
    return latest_hour and latest_hour - OVERLAP


def refresh_hourly(store: Store, facts: DataFrame, now: datetime | None) -> None:
    """Upsert hourly rollups from `OVERLAP` before the latest closed hour, skipping open hours if `now` is given."""
    watermark = now and floor_datetime(now - CLOSING_DELAY, HOUR)
    pending_facts = facts.where(
        in_time_range(
            "created_at", _get_resume_time(store, _HOURLY_WATERMARK), watermark
        )
    )
    with store.change() as txn:
        txn.upsert(HOURLY, rollups.hourly(rollups.hour_histograms(pending_facts)))
        if watermark:
            txn.marks[_HOURLY_WATERMARK] = to_micros(watermark)


def _get_coverage_end(store: Store, now: datetime) -> datetime | None:
    """Return the exclusive end of the complete hours in the hourly rollup.

    Without a watermark, the latest stored hour may be partial, so it is excluded.
    """
    if store.mark(_HOURLY_WATERMARK) is None:
        return _get_latest_hour(store, now) if store.has(HOURLY) else None
    return from_micros(store.mark(_HOURLY_WATERMARK))


def refresh_daily(store: Store) -> None:
    """Upsert daily rollups from the stored hourly rollups, starting early enough to cover every recomputed hour."""
    resume_time = _get_resume_time(store, _DAILY_WATERMARK)
    with store.change() as txn:
        txn.upsert(
            DAILY,
            rollups.daily(
                store.read_range(
                    HOURLY, resume_time and floor_datetime(resume_time, DAY), None
                )
            ),
        )
        txn.marks[_DAILY_WATERMARK] = store.mark(_HOURLY_WATERMARK)


def build_overview(
    store: Store, facts: DataFrame, start: datetime, now: datetime, mode: str
) -> DataFrame:
    """Compute the reliability metrics for each scope from `start` up to `now`.

    Mode 'raw' reads only raw rows. 'rollup' reads complete, closed hours from the store and raw rows for the uncovered
    head and tail of the range; it raises `LookupError` if there are no such hours. 'auto' behaves like 'rollup' but
    falls back to raw rows instead of raising.
    """
    if mode not in ("raw", "rollup", "auto"):
        raise ValueError(f"unknown mode {mode!r}")
    rollup_start = ceil_datetime(start, HOUR)
    rollup_end = min(
        floor_datetime(now - CLOSING_DELAY, HOUR),
        _get_coverage_end(store, now) or rollup_start,
    )
    if mode == "raw" or rollup_end <= rollup_start:
        if mode == "rollup":
            raise LookupError("the hourly rollup holds no whole hour of the range")
        return rollups.compute_scope_metrics(
            facts.where(in_time_range("created_at", start, now)), [], half_up
        )
    boundary_facts = facts.where(
        f"{in_time_range('created_at', start, rollup_start)} OR {in_time_range('created_at', rollup_end, now)}"
    )
    boundary_metrics = rollups.compute_scope_metrics(
        boundary_facts.selectExpr(
            "*", f"created_at < {literal(rollup_start)} AS is_head"
        ),
        ["is_head"],
        half_up,
    )
    rollup_metrics = rollups.merge_scope_metrics(
        store.read_range(HOURLY, rollup_start, rollup_end), [], half_up
    )
    return rollups.merge_scope_metrics(
        rollup_metrics.unionByName(boundary_metrics.drop("is_head")), [], half_up
    )


def ops_rollup_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh and return the hourly reliability rollup, aggregated overall, per platform and per group."""
    store = open_store(spark, data_dir, store_dir)
    refresh_hourly(store, _read_traffic_facts(spark, data_dir), now)
    return store.read(HOURLY)


def ops_rollup_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh the hourly reliability rollup, aggregate it by day, and return the daily rollup."""
    store = open_store(spark, data_dir, store_dir)
    refresh_hourly(store, _read_traffic_facts(spark, data_dir), now)
    refresh_daily(store)
    return store.read(DAILY)


def overview_from_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = utc(2024, 12, 11, 7, 10),
    now: datetime = utc(2025, 1, 10, 12, 2),
    mode: str = "auto",
    store_dir: str | None = None,
) -> DataFrame:
    """Compute a long-range overview from the hourly rollup in `store_dir`, or from a rollup built for the range."""
    store = open_store(spark, data_dir, store_dir)
    facts = _read_traffic_facts(spark, data_dir)
    if store_dir is None and mode != "raw":
        refresh_hourly(
            store,
            facts.where(in_time_range("created_at", ceil_datetime(start, HOUR), None)),
            now,
        )
    return build_overview(store, facts, start, now, mode).select(
        *rollups.SCOPE_KEYS,
        *("successes", "tokens", "errors", "sla_errors"),
        *named(sla=share_of_sla_requests("successes")),
        *("duration_p50", "duration_p99", "duration_max"),
    )


def ops_daily_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    min_errors: int = 10,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the daily and weekly operations reports for the full history, including digests of the latest errors."""
    reports = digests.build_period_reports(
        *read_tables(spark, data_dir, "usage_logs", "error_logs"), min_errors
    )
    return open_store(spark, data_dir, store_dir).save(REPORTS, reports)
