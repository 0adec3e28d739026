"""Live rates and sessionization over the completed-request stream, which has at-least-once delivery."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.clock import (
    DAY,
    to_local_date,
    floor_datetime,
    add_micros,
    span,
)
from meterflow.functions.measures import TOKEN_COUNTS
from meterflow.functions.sql import to_columns, literal, is_in
from meterflow.operators.ledgers import sessions
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Transaction, Store, Table, open_store
from meterflow.streaming.runner import Feed, time_range

RATED_EVENTS = Table("live_rate_events", ("event_id",), "created_at")
SLOTS = Table("live_rate_slots", ("slot_start",), "slot_start")
RATES = Table("live_rates", ("tick",), "tick")

SESSION_EVENTS = Table("session_events", ("event_id",), "created_at")
SESSIONS = Table("sessions", time="last_at")


def _deduplicate_batch(
    change: Transaction, dedup_table: Table, batch: DataFrame
) -> DataFrame:
    """Return the batch's distinct, previously unseen events and record them in `dedup_table`.

    Duplicates share a timestamp and ids increase in arrival order, so only the latest files in the batch's daily
    partitions are scanned.
    """
    new_events = batch.distinct()
    if change.store.has(dedup_table):
        (min_event_id,) = batch.selectExpr("min(event_id)").first()
        seen_events = change.store.read_near(dedup_table, batch).where(
            f"event_id >= {literal(min_event_id)}"
        )
        new_events = new_events.join(seen_events, "event_id", "left_anti")
    new_events = checkpoint_dataframe(new_events)
    change.append(dedup_table, new_events.select("event_id", "created_at"))
    return new_events


def _get_affected_days(
    df: DataFrame, time_col: str, lookahead_micros: int
) -> list[date]:
    """Return the distinct UTC dates from each row's timestamp through `lookahead_micros` later."""
    days_expr = f"explode(sequence({to_local_date(time_col)}, {to_local_date(add_micros(time_col, lookahead_micros))}))"
    return [day for (day,) in df.selectExpr(days_expr).distinct().collect()]


def _get_partitions_for_days(store: Store, table: Table, days: list[date]) -> set[str]:
    return set(store.partitions(table)) & set(map(date.isoformat, days))


def rate_batch(change: Transaction, batch: DataFrame) -> None:
    """Merge a batch into the stored time slots and recompute rates for the affected days only."""
    store = change.store
    lookahead_micros = sessions.RATE_WINDOW + sessions.SLOT_DURATION
    slots = sessions.aggregate_by_slot(_deduplicate_batch(change, RATED_EVENTS, batch))
    days = _get_affected_days(slots, "slot_start", lookahead_micros)
    days_to_read = [*days, *(day - timedelta(days=1) for day in days)]
    input_slots = store.read(
        SLOTS, _get_partitions_for_days(store, SLOTS, days_to_read), like=slots
    ).unionByName(slots)
    change.accumulate(SLOTS, slots)
    rates = sessions.compute_sliding_rates(input_slots).where(
        is_in(to_local_date("tick"), days)
    )
    change.replace(RATES, rates, _get_partitions_for_days(store, RATES, days))


def live_rates_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = Feed(),
    store_dir: str | None = None,
) -> DataFrame:
    """Publish request and token rates over one- and five-minute windows that slide every five seconds."""
    store = open_store(spark, data_dir, store_dir)
    events = feed.read(spark, data_dir, "usage_events").select(
        "event_id", "created_at", *TOKEN_COUNTS
    )
    feed.run("live_rates", events, store, rate_batch, deduplicates=True)
    return store.read(RATES)


def session_batch(change: Transaction, batch: DataFrame, idle: int) -> None:
    """Merge a batch into the sessions active on the affected days. No other sessions change, even with late data."""
    store = change.store
    events = _deduplicate_batch(change, SESSION_EVENTS, batch)
    partial_sessions = sessions.build_partial_sessions(events, idle)
    if not store.has(SESSIONS):
        change.append(
            SESSIONS, sessions.build_sessions_with_active_counts(partial_sessions, idle)
        )
        return
    days = _get_affected_days(events, "created_at", idle)
    active_days = f"sequence({to_local_date('started_at')}, {to_local_date(add_micros('last_at', idle))})"
    is_affected = f"exists({active_days}, day -> {is_in('day', days)})"
    since = floor_datetime(time_range(events, "created_at")[0], DAY) - timedelta(
        microseconds=idle
    )
    affected_sessions = checkpoint_dataframe(
        store.read_range(SESSIONS, since, None).where(is_affected)
    )
    # Keep the stored count for sessions that started on other days, since their concurrent sessions are not loaded.
    carryover_sessions = affected_sessions.where(
        f"NOT {is_in(to_local_date('started_at'), days)}"
    )
    join_keys = [*sessions.SESSION_KEYS, "started_at"]
    updated_sessions = (
        sessions.build_sessions_with_active_counts(
            affected_sessions.drop("active_sessions").unionByName(partial_sessions),
            idle,
        )
        .join(
            carryover_sessions.selectExpr(*join_keys, "active_sessions AS settled"),
            join_keys,
            "left",
        )
        .withColumns(to_columns(active_sessions="coalesce(settled, active_sessions)"))
        .drop("settled")
    )
    partitions = store.partitions_of(SESSIONS, affected_sessions)
    change.replace(
        SESSIONS,
        store.read(SESSIONS, partitions)
        .where(f"NOT {is_affected}")
        .unionByName(updated_sessions),
        partitions,
    )


def sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = Feed(),
    idle: timedelta = timedelta(minutes=5),
    store_dir: str | None = None,
) -> DataFrame:
    """Sessionize the request stream per supplier account using an idle timeout. The result includes open sessions."""
    store = open_store(spark, data_dir, store_dir)
    events = (
        feed.read(spark, data_dir, "usage_events")
        .where("session_id <> ''")
        .select(*sessions.EVENT_COLUMNS)
    )
    feed.run(
        "sessions",
        events,
        store,
        partial(session_batch, idle=span(idle)),
        deduplicates=True,
    )
    return store.read(SESSIONS)
