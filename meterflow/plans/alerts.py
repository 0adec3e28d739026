"""Batch jobs that replay group alert rules over historical data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import utc
from meterflow.functions.clock import in_time_range
from meterflow.functions.sql import all_of, columns_equal
from meterflow.operators.reliability import alerts, gauges
from meterflow.operators.reliability.traffic import build_traffic_facts
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Table, open_store
from meterflow.sources.tables import read_table, read_tables

ALERT_EVENTS = Table("alert_events", ("rule_id", "fired_at"), "fired_at", monthly=True)
NOTIFICATIONS = Table("alert_notifications", ("rule_id", "fired_at"))

# Periods in which notifications are suppressed: New Year's Day in the business time zone.
DEFAULT_MUTES = ((utc(2024, 12, 31, 16), utc(2025, 1, 1, 16)),)


def _load_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    usage, errors, groups = read_tables(
        spark, data_dir, "usage_logs", "error_logs", "service_groups"
    )
    return alerts.compute_rate_intervals(
        alerts.aggregate_minute_counts(build_traffic_facts(usage, errors)),
        alerts.get_group_rules(groups),
    )


def _build_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = alerts.get_group_rules(read_table(spark, data_dir, "service_groups"))
    episodes = alerts.compute_episodes(_load_rate_intervals(spark, data_dir)).join(
        rules, "rule_id"
    )
    return episodes.select(
        "rule_id", "fired_at", "group_id", "severity", "metric_value", "resolved_at"
    )


def alert_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each group's alert rules per minute and find runs of consecutive breaches."""
    return alerts.summarize_breach_runs(_load_rate_intervals(spark, data_dir))


def alert_episodes(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store and return when each alert fired and resolved, applying its rule's silences and cooldown."""
    return open_store(spark, data_dir, store_dir).save(
        ALERT_EVENTS, _build_episodes(spark, data_dir)
    )


def alert_gauge_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate operator-defined and group alert rules against all host and account gauge samples."""
    table_names = ("service_settings", "service_groups", "gauge_samples", "accounts")
    settings, groups, samples, accounts = read_tables(spark, data_dir, *table_names)
    return gauges.evaluate_gauge_alerts(
        gauges.get_gauge_rules(settings, alerts.get_group_rules(groups)),
        samples,
        accounts,
    )


def alert_history(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 100,
    before: tuple[datetime, int] | None = None,
    status: str | None = None,
    severity: str | None = None,
    group_id: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return a page of alerts, newest first, using cursor pagination. Replay the rules if no alerts are stored."""
    store = open_store(spark, data_dir, store_dir)
    events = (
        store.read_range(ALERT_EVENTS, start, end)
        if store.has(ALERT_EVENTS)
        else _build_episodes(spark, data_dir)
    )
    filtered = events.where(
        all_of(in_time_range("fired_at", start, end), columns_equal(group_id=group_id))
    )
    return alerts.get_history_page(filtered, size, before, status, severity)


def alert_notifications(
    spark: SparkSession,
    data_dir: str,
    *,
    minimum_level: str = "warning",
    mutes: Sequence[tuple[datetime, datetime]] = DEFAULT_MUTES,
    per_hour: int = 2,
    store_dir: str | None = None,
) -> DataFrame:
    """Determine which fired alerts trigger notifications and store the result. No notifications are sent."""
    notifications = alerts.build_notifications(
        checkpoint_dataframe(_build_episodes(spark, data_dir)),
        minimum_level,
        mutes,
        per_hour,
    )
    return open_store(spark, data_dir, store_dir).save(NOTIFICATIONS, notifications)
