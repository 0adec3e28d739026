"""Maintenance jobs for the stored logs. Logs missing from the store are first loaded from the data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import AS_OF, BUSINESS_ZONE, utc
from meterflow.functions.clock import to_local_date, start_of_day, in_time_range
from meterflow.functions.measures import (
    STREAM,
    TOKEN_COUNTS,
    WALLET,
    zero_fill_measures,
)
from meterflow.functions.numbers import total
from meterflow.functions.sql import from_micros, holds, literal, named, to_micros
from meterflow.operators import integrity
from meterflow.operators.commerce.orders import deduplicate_audit_log
from meterflow.operators.ledgers.charges import fingerprinted
from meterflow.operators.reliability import probes
from meterflow.operators.usage import records
from meterflow.operators.usage.filters import UsageFilter
from meterflow.plans import claims, ops_rollups, usage_rollups
from meterflow.plans.alerts import ALERT_EVENTS
from meterflow.plans.claims import ARCHIVED_KEYS, HOT_KEYS
from meterflow.plans.errors import SERVER_LOG
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Store, Table, open_store
from meterflow.sources.stored import (
    ERROR_LOG,
    ORDERS,
    PROBE_LOG,
    USAGE_LOG,
    append_to_log,
    load_missing_tables,
)
from meterflow.sources.tables import read_current, read_table, read_tables
from meterflow.streaming.rollups import (
    HOUR_HISTOGRAMS,
    HOUR_METRICS,
    MINUTE_HISTOGRAMS,
    MINUTE_METRICS,
)

VIOLATIONS = Table("integrity_violations")

# Optional tables stored alongside the logs, grouped by shared retention period.
_ERROR_TABLES = (SERVER_LOG, ALERT_EVENTS)
_METRIC_TABLES = (
    MINUTE_METRICS,
    MINUTE_HISTOGRAMS,
    HOUR_METRICS,
    HOUR_HISTOGRAMS,
    ops_rollups.HOURLY,
    ops_rollups.DAILY,
)

PURGE_TASKS = "usage_purge.tasks"
_ARCHIVE_RUNS = "billing_keys.archive_runs"

# Defaults for the usage log's required cost columns when a request has not been priced.
_UNPRICED_DEFAULTS = {"total_cost": 0, "actual_cost": 0, "rate_multiplier": 1}

EXAMPLE_PURGE = UsageFilter(
    start=utc(2024, 12, 20),
    end=utc(2025, 1, 5),
    end_included=True,
    billing_type=WALLET,
    request_type=STREAM,
)


def usage_log_append(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append new requests to the stored usage log, skipping existing ones, and return the inserted rows."""
    store = open_store(spark, data_dir, store_dir)
    load_missing_tables(store, data_dir, USAGE_LOG)
    existing_usage = store.read(USAGE_LOG)
    new_requests = checkpoint_dataframe(
        records.deduplicate_new_requests(
            read_table(spark, data_dir, "usage_events"), existing_usage
        )
    )
    cost_defaults = {
        name: f"cast({value} AS {dict(existing_usage.dtypes)[name]})"
        for name, value in _UNPRICED_DEFAULTS.items()
    }
    with store.change() as txn:
        last_id = append_to_log(
            txn,
            USAGE_LOG,
            new_requests.select("*", *named(**cost_defaults)),
            "event_id",
            data_dir,
        )
        claims.claim(txn, fingerprinted(new_requests))
    inserted = store.read(USAGE_LOG).where(f"id > {last_id}")
    columns = (
        "event_id",
        "request_id",
        "api_key_id",
        "requested_model",
        "request_type",
        "stream",
        "ws_mode",
    )
    return inserted.selectExpr(*columns, f"{to_local_date('created_at')} AS usage_date")


def request_purge(store: Store, where: UsageFilter) -> None:
    """Queue a purge task. Raise `ValueError` if the filter is missing a start or end time."""
    if where.start is None or where.end is None:
        raise ValueError("a purge needs a time range")
    task = {
        "condition": where.condition(),
        "start": to_micros(where.start),
        "end": to_micros(where.end),
    }
    tasks = store.mark(PURGE_TASKS, [])
    if {**task, "status": "pending"} not in tasks:
        with store.change() as txn:
            txn.marks[PURGE_TASKS] = [*tasks, {**task, "status": "pending"}]


def run_pending_purges(store: Store, zone: str) -> None:
    """Run all pending purges. Each task's deletion, recomputed rollups and result are committed atomically."""
    for index, task in enumerate(store.mark(PURGE_TASKS, [])):
        if task["status"] != "pending":
            continue
        start = from_micros(task["start"])
        end = from_micros(task["end"])
        condition = task["condition"]
        rows_to_delete = store.read(
            USAGE_LOG, store.partitions(USAGE_LOG, start, end)
        ).where(condition)
        tasks = list(store.mark(PURGE_TASKS))
        tasks[index] = {
            **task,
            "status": "succeeded",
            "deleted": rows_to_delete.count(),
        }
        full_day_usage = store.read_range(
            USAGE_LOG, start_of_day(start, zone), start_of_day(end, zone, 1)
        )
        rolled_up_usage = full_day_usage.where(
            in_time_range("created_at", None, usage_rollups.watermark(store))
        )
        with store.change() as txn:
            txn.delete(
                USAGE_LOG, condition, store.partitions_of(USAGE_LOG, rows_to_delete)
            )
            usage_rollups.recompute_affected_hours(
                txn,
                rolled_up_usage.where(f"NOT {holds(condition)}"),
                rows_to_delete,
                zone,
            )
            txn.marks[PURGE_TASKS] = tasks


def usage_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    where: UsageFilter | None = None,
    zone: str = BUSINESS_ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Delete stored usage matching a filter, recompute the rollups, and report deleted and remaining usage per day.

    Without `store_dir`, this is a dry run on a scratch copy. Only a dry run may omit `where` and use `EXAMPLE_PURGE`.
    """
    if where is None and store_dir is not None:
        raise ValueError("a purge of a store needs its own filter")
    store = open_store(spark, data_dir, store_dir)
    where = where or EXAMPLE_PURGE
    request_purge(store, where)
    load_missing_tables(store, data_dir, USAGE_LOG)
    usage_rollups.refresh(store, store.read(USAGE_LOG), zone)
    rows_to_delete = store.read(
        USAGE_LOG, store.partitions(USAGE_LOG, where.start, where.end)
    ).where(where.condition())
    deleted_counts = rows_to_delete.groupBy(
        *named(day=to_local_date("created_at", zone))
    ).agg(*named(deleted="count(*)"))
    run_pending_purges(store, zone)
    remaining_totals = store.read(usage_rollups.TOTALS["day"]).select(
        *named(
            day=to_local_date("bucket_start", zone), tokens=" + ".join(TOKEN_COUNTS)
        ),
        "requests",
        "actual_cost",
        "active_users",
    )
    metric_columns = named(
        deleted="coalesce(deleted, 0)",
        **zero_fill_measures("requests", "tokens", "actual_cost"),
        active_users="coalesce(active_users, 0)",
    )
    return remaining_totals.join(deleted_counts, "day", "full").select(
        "day", *metric_columns
    )


def _count_retained_and_deleted(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count retained and deleted rows, grouped by all input columns."""
    combined = before.selectExpr("*", "false AS is_left").union(
        after.selectExpr("*", "true")
    )
    return combined.groupBy(*before.columns).agg(
        *named(kept="count_if(is_left)", deleted="sum(if(is_left, -1, 1))")
    )


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    usage_days: int = 90,
    error_days: int = 30,
    probe_days: int = 30,
    metric_days: int = 30,
    hourly_rollup_days: int = 180,
    daily_rollup_days: int = 730,
    store_dir: str | None = None,
) -> DataFrame:
    """Delete stored rows past each table's retention period, and count retained and deleted rows per log and day.

    `error_days` also applies to server logs and alerts, and `metric_days` applies to the reliability rollups. Only
    these two periods may be 0, which truncates their tables, or negative, which skips them.
    """
    if min(usage_days, probe_days, hourly_rollup_days, daily_rollup_days) <= 0:
        raise ValueError("usage, probes and rollups need a positive retention period")
    log_retention = {
        USAGE_LOG: usage_days,
        ERROR_LOG: error_days,
        PROBE_LOG: probe_days,
    }
    store = open_store(spark, data_dir, store_dir)
    load_missing_tables(store, data_dir, *log_retention)

    def read_row_dates() -> DataFrame:
        date_dfs = [
            store.read(log).select(
                *named(table_name=literal(log.name), day=to_local_date(log.time))
            )
            for log in log_retention
        ]
        return reduce(DataFrame.union, date_dfs)

    retention_days = (
        log_retention
        | dict.fromkeys(_ERROR_TABLES, error_days)
        | dict.fromkeys(_METRIC_TABLES, metric_days)
    )
    for grain, days in {"hour": hourly_rollup_days, "day": daily_rollup_days}.items():
        retention_days |= {
            usage_rollups.TOTALS[grain]: days,
            usage_rollups.USERS[grain]: days,
        }
    before = read_row_dates()
    with store.change() as txn:
        for table, days in retention_days.items():
            txn.expire(table, days, now)
    return _count_retained_and_deleted(before, read_row_dates())


def archive_billing_keys(store: Store, cutoff: datetime) -> None:
    """Move billing keys claimed before `cutoff` to the archive. Both tables commit atomically, so no key is lost."""
    run_number = store.mark(_ARCHIVE_RUNS, 0) + 1
    keys_to_archive = store.read_range(HOT_KEYS, None, cutoff).selectExpr(
        "*", f"{run_number} AS moved_by"
    )
    archived_keys = store.read(ARCHIVED_KEYS, like=keys_to_archive).select(
        *records.BILLING_KEY
    )
    with store.change() as txn:
        txn.append(
            ARCHIVED_KEYS,
            keys_to_archive.join(archived_keys, records.BILLING_KEY, "left_anti"),
        )
        txn.delete_before(HOT_KEYS, cutoff)
        txn.marks[_ARCHIVE_RUNS] = run_number


def billing_key_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    runs_at: Sequence[datetime] = (utc(2025, 11, 15), utc(2025, 12, 15)),
    hot_days: int = 365,
    store_dir: str | None = None,
) -> DataFrame:
    """Archive old billing keys once per timestamp in `runs_at`, and return every key with its current table."""
    store = open_store(spark, data_dir, store_dir)
    claims.seed_claims(store, data_dir)
    for run_time in runs_at:
        archive_billing_keys(store, run_time - timedelta(days=hot_days))
    return claims.stored_keys(store)


def request_id_repair(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Make request IDs unique per API key in the stored usage log, and return the rows whose ID was set to null.

    The repair is committed only if the written table has the same row count and no duplicate billing keys.
    """
    store = open_store(spark, data_dir, store_dir)
    if store.has(USAGE_LOG):
        load_missing_tables(store, data_dir, USAGE_LOG)
    # If the store has no usage log, write the repaired rows directly to avoid writing the log twice.
    usage = (
        store.read(USAGE_LOG)
        if store.has(USAGE_LOG)
        else read_table(spark, data_dir, "usage_logs")
    )
    invalid_rows = checkpoint_dataframe(records.find_invalid_request_ids(usage))

    def validate_repair(repaired_store: Store) -> None:
        key_counts = (
            repaired_store.read(USAGE_LOG).groupBy(*records.BILLING_KEY).count()
        )
        row_count, duplicate_count = key_counts.selectExpr(
            total("count"), "count_if(request_id IS NOT NULL AND count > 1)"
        ).first()
        if row_count != usage.count() or duplicate_count:
            raise RuntimeError(
                f"the repaired usage log has {row_count} rows and {duplicate_count} repeated billing keys"
            )

    partitions = store.partitions_of(USAGE_LOG, invalid_rows)
    affected_usage = (
        store.read(USAGE_LOG, partitions) if store.has(USAGE_LOG) else usage
    )
    with store.change(validate_repair) as txn:
        txn.replace(
            USAGE_LOG,
            records.nullify_invalid_request_ids(affected_usage, invalid_rows),
            partitions,
        )
    return invalid_rows.drop("created_at")


def audit_log_repair(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate each stored order's audit log by action, keeping the earliest entry; return the dropped entries."""
    store = open_store(spark, data_dir, store_dir)
    load_missing_tables(store, data_dir, ORDERS)
    repaired_orders = deduplicate_audit_log(store.read(ORDERS)).where(
        "size(repeats) > 0"
    )
    with store.change() as txn:
        txn.upsert(ORDERS, repaired_orders.drop("repeats"))
    return repaired_orders.selectExpr("id AS order_id", "inline(repeats)")


def probe_history_pruning(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: int = 50,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Retain only each model's latest `keep` checks plus those on the status board; count retained and deleted rows."""
    store = open_store(spark, data_dir, store_dir)
    group_columns = ["monitor_id", "model"]
    (checks,) = read_current(store, data_dir, PROBE_LOG.name)
    retained_checks = store.save(
        PROBE_LOG, probes.filter_checks_to_retain(checks, keep, now)
    )
    return _count_retained_and_deleted(
        checks.select(*group_columns), retained_checks.select(*group_columns)
    )


def integrity_report(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Check for orphaned rows, duplicate business keys and missing audit entries, and store the violations."""
    table_names = (
        "usage_logs",
        "error_logs",
        "users",
        "api_keys",
        "accounts",
        "service_groups",
        "payment_orders",
    )
    findings = checkpoint_dataframe(
        integrity.findings(*read_tables(spark, data_dir, *table_names))
    )
    open_store(spark, data_dir, store_dir).save(
        VIOLATIONS, findings.where("row_id IS NOT NULL")
    )
    return integrity.summarize_checks(findings)
