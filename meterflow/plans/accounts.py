"""Batch jobs for supplier accounts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import AS_OF
from meterflow.functions.sql import array_length
from meterflow.operators.primitives.joins import first_per_key
from meterflow.operators.reliability import accounts, routing
from meterflow.sources.exports import read_bundle, write_bundle
from meterflow.sources.schemas import SCHEMAS
from meterflow.sources.scratch import checkpoint_dataframe, new_scratch_path
from meterflow.sources.store import Store, Table, open_store
from meterflow.sources.stored import ACCOUNTS
from meterflow.sources.tables import live, read_table, read_tables

REJECTED_ACCOUNTS = Table("refused_accounts")


def account_availability(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Count available, rate-limited and errored accounts, and their capacity in use, per platform, group and proxy."""
    return accounts.compute_availability(
        *read_tables(spark, data_dir, "accounts", "usage_logs"), now
    )


def group_capacity(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    idle: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Report concurrency capacity, in-flight requests and sessions for each group's available accounts at `now`."""
    return accounts.compute_group_capacity(
        *read_tables(spark, data_dir, "accounts", "usage_logs", "usage_events"),
        now,
        idle,
    )


def concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent requests per supplier account, user and group."""
    return accounts.compute_peak_load(
        *read_tables(spark, data_dir, "usage_logs", "accounts", "users")
    )


def concurrency_load(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Report in-flight requests against capacity for each account, user and group at `now`."""
    return accounts.compute_current_load(
        *read_tables(spark, data_dir, "usage_logs", "accounts", "users"), now
    )


def platform_load(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Report in-flight and queued requests against account capacity for each platform and group."""
    return accounts.compute_pool_load(
        *read_tables(spark, data_dir, "gauge_samples", "accounts"), now
    )


def account_cooldowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cooldowns triggered by errors that match each account's keyword rules."""
    return accounts.compute_cooldowns(
        *read_tables(spark, data_dir, "error_logs", "accounts")
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repeated supplier failures per account and compute the escalating penalty for each."""
    return accounts.strikes(*read_tables(spark, data_dir, "error_logs", "usage_logs"))


def timeout_penalties(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 3,
    window: timedelta = timedelta(minutes=10),
    pause: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Count each account's timeouts in a window starting at the first timeout, and find those that trigger a pause."""
    return accounts.count_timeout_strikes(
        read_table(spark, data_dir, "error_logs"), limit, window, pause
    )


def account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score schedulable accounts for routing, based on priority and recent success rate and latency."""
    return routing.compute_idle_scores(
        *read_tables(spark, data_dir, "accounts", "usage_logs", "error_logs")
    )


def routing_shortlist(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF, size: int = 7
) -> DataFrame:
    """Rank each group's available accounts for the next request, factoring in their load at `now`."""
    return routing.build_shortlists(
        *read_tables(spark, data_dir, "accounts", "usage_logs", "error_logs"), now, size
    )


def import_bundle(store: Store, bundle_dir: str) -> None:
    """Upsert a bundle's valid accounts by id, and store invalid ones with their rejection reason."""
    validated = checkpoint_dataframe(
        accounts.with_rejection_reason(
            read_bundle(store.spark, bundle_dir, SCHEMAS["accounts"])
        )
    )
    valid_accounts = validated.where("refusal IS NULL").drop("refusal", "unreadable")
    with store.change() as change:
        change.upsert(ACCOUNTS, first_per_key(valid_accounts, ["id"], "name"))
        change.replace(
            REJECTED_ACCOUNTS,
            validated.where("refusal IS NOT NULL").select(
                "id", "name", "refusal", "unreadable"
            ),
        )


def account_bundle_transfer(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle_dir: str | None = None,
    imports: int = 2,
    store_dir: str | None = None,
) -> DataFrame:
    """Export non-deleted accounts as a JSON bundle, import it into a store, and return the stored accounts.

    The import is idempotent, so a transfer that may have failed is safe to retry.
    """
    bundle_path = bundle_dir or new_scratch_path(spark, "account-bundle")
    store = open_store(spark, data_dir, store_dir)
    write_bundle(live(read_table(spark, data_dir, "accounts")), bundle_path)
    for _ in range(imports):
        import_bundle(store, bundle_path)
    return store.read(ACCOUNTS).selectExpr(
        *(
            "id",
            "name",
            "platform",
            "type",
            "concurrency",
            "priority",
            "rate_multiplier",
            "proxy_id",
            "group_ids",
        ),
        f"{array_length('cooldown_rules')} AS cooldown_rule_count",
        *("expires_at", "auto_pause_on_expired"),
    )
