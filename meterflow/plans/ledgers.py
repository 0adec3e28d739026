"""Reporting jobs that derive balances, quotas and limits from recorded charges. They do not enforce the limits."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import AS_OF, BUSINESS_ZONE
from meterflow.functions.clock import span
from meterflow.functions.sql import columns_equal, named
from meterflow.operators.commerce.statements import monthly_statements
from meterflow.operators.ledgers import (
    account_limits,
    charges,
    customer_limits,
    quotas,
    sessions,
)
from meterflow.sources.store import Table, open_store
from meterflow.sources.tables import read_table, read_tables

LEDGER = Table("charge_ledger", ("id",))
CLOSING_TOTALS = Table("closing_totals", ("payer", "payer_id"))
STATEMENTS = Table("wallet_statements", ("user_id", "month"), "month", monthly=True)
QUOTA_CROSSINGS = Table(
    "account_quota_crossings", ("account_id", "period", "period_start", "kind")
)


def charge_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming charge event as applied, duplicate, conflicting or invalid."""
    events, usage = read_tables(spark, data_dir, "usage_events", "usage_logs")
    classified_events = charges.with_outcome(
        charges.fingerprinted(events), charges.logged_claims(usage)
    )
    delivery_counts = classified_events.groupBy(
        "event_id", "outcome", "fingerprint"
    ).agg(*named(deliveries="count(*)"))
    return delivery_counts.select("event_id", "outcome", "deliveries", "fingerprint")


def wallet_settlement(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Settle every charge against its wallet or subscription, store the closing totals, and return the ledger."""
    usage, users = read_tables(spark, data_dir, "usage_logs", "users")
    settled_charges = charges.with_settlement(
        usage.where("actual_cost > 0"), users, ["created_at", "id"]
    )
    store = open_store(spark, data_dir, store_dir)
    ledger = store.save(
        LEDGER,
        settled_charges.select("id", "payer", "payer_id", "spent", "balance_after"),
    )
    store.save(CLOSING_TOTALS, charges.closing_totals(ledger))
    return ledger


def wallet_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    recharge_multiplier: Decimal = Decimal(1),
    zone: str = BUSINESS_ZONE,
    store_dir: str | None = None,
) -> DataFrame:
    """Build and store monthly wallet statements from top-ups, refunds, redeemed codes, rebates and charges."""
    tables = read_tables(spark, data_dir, "users", "payment_orders", "usage_logs")
    statements = monthly_statements(*tables, zone, recharge_multiplier)
    return open_store(spark, data_dir, store_dir).save(STATEMENTS, statements)


def key_quota_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the charge that exhausted each API key's quota, and the amount spent over quota."""
    return charges.exhausting_charges(
        *read_tables(spark, data_dir, "usage_logs", "api_keys")
    )


def key_spend_windows(
    spark: SparkSession, data_dir: str, *, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Rebuild each API key's 5-hour, 1-day and 7-day spend windows, which open on activity, not at fixed intervals."""
    usage, api_keys = read_tables(spark, data_dir, "usage_logs", "api_keys")
    windows = customer_limits.spend_windows(customer_limits.key_charges(usage), zone)
    return customer_limits.with_limit_reached(windows, api_keys)


def subscription_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Report each active subscription's usage against its daily, weekly and monthly limits."""
    return customer_limits.compute_subscription_progress(
        *read_tables(spark, data_dir, "users", "service_groups", "usage_logs"),
        now,
        zone,
    )


def key_allowance(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Report each API key's remaining spend allowance and whether its next request would be admitted."""
    tables = read_tables(
        spark, data_dir, "api_keys", "users", "service_groups", "usage_logs"
    )
    return customer_limits.compute_key_allowances(*tables, now, zone)


def rpm_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that exceeded the requests-per-minute (RPM) limit of their group or user."""
    return customer_limits.find_rpm_breaches(
        *read_tables(spark, data_dir, "usage_logs", "users", "service_groups")
    )


def account_quota_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    remaining_percent: int = 0,
    weekday: int = quotas.MONDAY,
) -> DataFrame:
    """Track supplier spend against daily and weekly account quotas, with rolling or fixed local-time resets.

    If `remaining_percent` is set, `reached_at` is when the remaining quota fell to that percentage rather than to zero.
    Fixed weeks start on `weekday` (Monday = 0).
    """
    return quotas.quota_periods(
        *read_tables(spark, data_dir, "usage_logs", "accounts"),
        remaining_percent,
        weekday,
    )


def account_quota_warnings(
    spark: SparkSession,
    data_dir: str,
    *,
    weekday: int = quotas.MONDAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Idempotently record events when a supplier account's daily, weekly or total quota runs low or is exhausted."""
    tables = read_tables(spark, data_dir, "usage_logs", "accounts", "service_settings")
    store = open_store(spark, data_dir, store_dir)
    with store.change() as txn:
        txn.append_unseen(QUOTA_CROSSINGS, quotas.quota_crossings(*tables, weekday))
    return store.read(QUOTA_CROSSINGS)


def account_sessions(
    spark: SparkSession, data_dir: str, *, idle: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionize all usage events per supplier account in one batch, e.g. to evaluate a different idle timeout."""
    events = (
        read_table(spark, data_dir, "usage_events")
        .select(*sessions.EVENT_COLUMNS)
        .distinct()
    )
    return sessions.build_sessions_with_active_counts(
        sessions.build_partial_sessions(events, span(idle)), span(idle)
    )


def account_window_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Report each supplier account's usage in its session window and today, and whether it has remaining capacity."""
    return account_limits.window_stats(
        *read_tables(spark, data_dir, "accounts", "usage_logs"), now, zone
    )


def account_admission(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF - timedelta(seconds=1),
    base_rpm: int = 15,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Report whether each supplier account accepts new requests, based on its state, window cost and request rate."""
    tables = read_tables(spark, data_dir, "accounts", "usage_logs", "service_settings")
    return account_limits.admission(*tables, now, zone, base_rpm)


def model_class_quota(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "cirro",
    flash_quota: int = 1500,
    pro_quota: int = 50,
    zone: str = "America/Los_Angeles",
) -> DataFrame:
    """Report a platform's account usage against daily request quotas, which reset in the supplier's time zone."""
    usage, accounts = read_tables(spark, data_dir, "usage_logs", "accounts")
    daily_quotas = {"flash": flash_quota, "pro": pro_quota}
    return account_limits.model_class_usage(
        usage, accounts.where(columns_equal(platform=platform)), daily_quotas, zone
    )
