"""Streaming evaluation of service-wide alert rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.clock import MINUTE
from meterflow.functions.sql import (
    to_columns,
    explode_structs,
    from_micros,
    literal,
    named_struct,
    to_micros,
)
from meterflow.operators.reliability import alerts
from meterflow.operators.reliability.traffic import build_traffic_facts
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Transaction, Table, open_store
from meterflow.sources.tables import create_settings_table
from meterflow.streaming.runner import NEVER, Feed, time_range

MINUTES = Table(
    "alert_minutes", ("group_id", "minute_start"), "minute_start", monthly=True
)
EPISODES = Table("service_alerts", ("rule_id", "fired_at"))
TRANSITIONS = Table("service_alert_events")

# High-water mark: the latest minute with traffic. Later ticks may still receive on-time data.
_HORIZON = "service_alerts.horizon"

Rules = Sequence[Mapping[str, object]]

_RULE_FIELDS = (
    "rule_id",
    "metric_type",
    "operator",
    "threshold",
    "window_minutes",
    "sustained_minutes",
    "cooldown_minutes",
)
DEFAULT_RULES = tuple(
    dict(zip(_RULE_FIELDS, rule))
    for rule in (
        (1, "error_rate", ">", 5, 5, 5, 20),
        (2, "success_rate", "<", 95, 5, 5, 15),
        (3, "error_rate", ">", 20, 1, 1, 15),
    )
)


def _evaluate_ticks(
    change: Transaction,
    new_counts: DataFrame,
    rules: Rules,
    first_tick: int,
    end_tick: int | None,
) -> None:
    """Re-evaluate the rules for ticks in [`first_tick`, `end_tick`).

    Open alerts and cooldowns are restored from stored episodes, and consecutive breaches from the preceding minutes.
    """
    store = change.store
    lookback_minutes = (
        max(
            rule.get("window_minutes", 1) + rule.get("sustained_minutes", 1)
            for rule in rules
        )
        + 1
    )
    since = from_micros((first_tick - lookback_minutes) * MINUTE)
    minute_counts = store.read_range(MINUTES, since, None, like=new_counts).unionByName(
        new_counts
    )
    rules_df = create_settings_table(
        store.spark, [{**rule, "group_id": 0} for rule in rules], alerts.RULE_SCHEMA
    )
    intervals = alerts.compute_rate_intervals(minute_counts, rules_df)
    if end_tick is not None:
        intervals = intervals.where(f"tick < {end_tick}").withColumns(
            to_columns(end_tick=f"least(end_tick, {end_tick})")
        )
    if store.has(EPISODES):
        stored_df = store.read(EPISODES)
        resolved_df = stored_df.where(
            f"resolved_at < {alerts.tick_to_timestamp(literal(first_tick))}"
        )
        episodes = checkpoint_dataframe(
            resolved_df.unionByName(
                alerts.compute_episodes(intervals, stored_df, first_tick)
            )
        )
    else:
        episodes = checkpoint_dataframe(alerts.compute_episodes(intervals))
    transitions = explode_structs(
        named_struct(event="'firing'", happened_at="fired_at"),
        named_struct(event="'resolved'", happened_at="resolved_at"),
    )
    events = episodes.selectExpr("rule_id", "fired_at", transitions).where(
        "happened_at IS NOT NULL"
    )
    change.replace(EPISODES, episodes)
    change.replace(TRANSITIONS, events)


def alert_batch(change: Transaction, facts: DataFrame, rules: Rules) -> None:
    """Merge a batch into the per-minute counts, then evaluate new ticks and any affected by late data."""
    new_counts = checkpoint_dataframe(alerts.aggregate_minute_counts(facts))
    change.accumulate(MINUTES, new_counts)
    earliest, latest = time_range(new_counts, "minute_start")
    if earliest != NEVER:
        first_minute = to_micros(earliest) // MINUTE
        last_minute = to_micros(latest) // MINUTE
        watermark = change.store.mark(_HORIZON, first_minute)
        change.marks[_HORIZON] = max(watermark, last_minute)
        _evaluate_ticks(
            change,
            new_counts,
            rules,
            min(watermark, first_minute) + 1,
            max(watermark, last_minute) + 1,
        )


def alerts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = Feed(),
    rules: Rules = DEFAULT_RULES,
    store_dir: str | None = None,
) -> DataFrame:
    """Evaluate alert rules on all incoming traffic, flush the remaining ticks at end of input, and return episodes."""
    store = open_store(spark, data_dir, store_dir)
    facts = build_traffic_facts(
        *(feed.read(spark, data_dir, table) for table in ("usage_logs", "error_logs"))
    )
    service_facts = facts.selectExpr(
        "created_at", "0L AS group_id", *alerts.RATE_COUNTERS.values()
    )
    feed.run("alerts", service_facts, store, partial(alert_batch, rules=rules))
    with store.change() as change:
        _evaluate_ticks(
            change, store.read(MINUTES, ()), rules, store.mark(_HORIZON, 0) + 1, None
        )
    return store.read(EPISODES).withColumns(to_columns(rule_id="int(rule_id)"))
