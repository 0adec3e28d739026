"""Evaluate alert rules over historical traffic to find breaches, firing episodes and notifications.

Time is measured in ticks (whole minutes since the epoch). Traffic is first aggregated into per-minute counts. A rule's
value changes only when a minute enters or leaves its sliding window, so it is computed once per constant-value
interval. The row count per rule is therefore bounded by the time range, regardless of traffic volume.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from meterflow.functions.clock import HOUR, MINUTE, floor_to, add_micros, in_time_range
from meterflow.functions.numbers import rounded_quotient
from meterflow.functions.sql import (
    all_of,
    any_of,
    compare_by_operator,
    to_columns,
    columns_equal,
    explode_structs,
    first_label,
    holds,
    literal,
    named,
    is_in,
    named_struct,
    map_lookup,
)
from meterflow.operators.primitives.folds import fold_in_order
from meterflow.operators.primitives.joins import top_per_key
from meterflow.operators.reliability.traffic import summed

RULE_SCHEMA = """rule_id bigint, group_id bigint, severity string, metric_type string, operator string,
    threshold double, window_minutes int, sustained_minutes int, cooldown_minutes int,
    silences array<struct<starts_at: timestamp, ends_at: timestamp>>"""

# Numerator column for each rate metric. The denominator is the number of requests covered by the SLA.
RATE_COUNTERS = {
    "success_rate": "successes",
    "error_rate": "sla_errors",
    "upstream_error_rate": "upstream_other",
}
LEVELS = ("info", "warning", "critical")

IS_BREACHING = compare_by_operator("value", "operator", "threshold")
_COUNTERS = tuple(RATE_COUNTERS.values())
_RULE_WINDOW_SPEC = "PARTITION BY rule_id ORDER BY tick"


def timestamp_to_tick(instant: str) -> str:
    """Return a SQL expression for the last tick at or before the timestamp."""
    return f"({floor_to(f'unix_micros({instant})', MINUTE)} div {MINUTE})"


def next_tick(instant: str) -> str:
    """Return a SQL expression for the first tick at or after the timestamp."""
    return timestamp_to_tick(add_micros(instant, MINUTE - 1))


def tick_to_timestamp(tick: str) -> str:
    """Return a SQL expression that converts a tick to a timestamp."""
    return f"timestamp_micros(({tick}) * {MINUTE}L)"


def get_group_rules(groups_df: DataFrame) -> DataFrame:
    """Return the enabled alert rules of all groups, in `RULE_SCHEMA`."""
    rules = groups_df.selectExpr("id AS group_id", "inline(alert_rules)").where(
        "enabled"
    )
    return rules.withColumnRenamed("id", "rule_id").drop("enabled")


def aggregate_minute_counts(facts_df: DataFrame) -> DataFrame:
    """Aggregate the counters used by rate rules, per group and minute."""
    minute_cols = named(minute_start=tick_to_timestamp(timestamp_to_tick("created_at")))
    return facts_df.groupBy("group_id", *minute_cols).agg(*named(**summed(*_COUNTERS)))


def compute_rate_intervals(minute_counts_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each rate rule's `value` per interval [`tick`, `end_tick`), omitting intervals where it is undefined."""
    window_entry = named_struct(
        tick=f"{timestamp_to_tick('minute_start')} + 1", sign="1"
    )
    window_exit = named_struct(
        tick=f"{timestamp_to_tick('minute_start')} + 1 + greatest(window_minutes, 1)",
        sign="-1",
    )
    rate_rules_df = rules.where(is_in("metric_type", RATE_COUNTERS))
    deltas_df = minute_counts_df.join(rate_rules_df, "group_id").selectExpr(
        "rule_id", *_COUNTERS, explode_structs(window_entry, window_exit)
    )
    window_totals_df = (
        deltas_df.repartition("rule_id")
        .groupBy("rule_id", "tick")
        .agg(*named(**{name: f"sum(sign * {name})" for name in _COUNTERS}))
        .select(
            "rule_id",
            "tick",
            *named(end_tick=f"lead(tick) OVER ({_RULE_WINDOW_SPEC})"),
            *named(
                **{
                    name: f"sum({name}) OVER ({_RULE_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
                    for name in _COUNTERS
                }
            ),
        )
    )
    when_clauses = " ".join(
        f"WHEN '{rate}' THEN {name}" for rate, name in RATE_COUNTERS.items()
    )
    numerator = f"CASE metric_type {when_clauses} END"
    value = (
        f"{rounded_quotient(f'10000 * {numerator}', 'successes + sla_errors')} / 100"
    )
    intervals_df = window_totals_df.where("successes + sla_errors > 0").join(
        rate_rules_df, "rule_id"
    )
    return intervals_df.withColumns(to_columns(value=value)).drop(*_COUNTERS)


def with_breach_runs(stretches: DataFrame) -> DataFrame:
    """Add `run_start` (the first tick of the interval's run of consecutive breaches) and `sustained_from`.

    Both are null for non-breaching intervals.
    """
    continues_run = (
        f"lag(if({IS_BREACHING}, end_tick, NULL)) OVER ({_RULE_WINDOW_SPEC}) = tick"
    )
    latest_start = f"max(if(_continues, NULL, tick)) OVER ({_RULE_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
    return (
        stretches.withColumns(to_columns(_continues=continues_run))
        .withColumns(to_columns(run_start=f"if({IS_BREACHING}, {latest_start}, NULL)"))
        .withColumns(
            to_columns(sustained_from="run_start + greatest(sustained_minutes, 1) - 1")
        )
        .drop("_continues")
    )


def summarize_breach_runs(stretches: DataFrame) -> DataFrame:
    """Return one row per rule and run of consecutive breaching ticks."""
    aggregations = named(
        first_value="min_by(value, tick)",
        ticks="sum(end_tick - tick)",
        sustained_at=tick_to_timestamp(
            "if(min(sustained_from) < max(end_tick), min(sustained_from), NULL)"
        ),
    )
    breaches_df = with_breach_runs(stretches).where("run_start IS NOT NULL")
    return breaches_df.groupBy(
        "rule_id", *named(first_tick=tick_to_timestamp("run_start"))
    ).agg(*aggregations)


def _fire_and_resolve(
    stretches: Iterator[tuple],
) -> Iterator[tuple[int, float, int | None]]:
    """Yield alert episodes from one rule's ordered intervals. The first row may restore a previous run's episode."""
    fired_tick = fired_value = None
    is_open = False
    for (
        is_known,
        tick,
        end_tick,
        value,
        sustained_from,
        cooldown,
        silences,
    ) in stretches:
        if is_known:
            fired_tick = tick
            fired_value = value
            is_open = end_tick is None
            continue
        if is_open and (sustained_from is None or sustained_from > tick):
            is_open = False
            yield fired_tick, fired_value, tick
        if is_open or sustained_from is None:
            continue
        next_fire_tick = max(
            tick, sustained_from, tick if fired_tick is None else fired_tick + cooldown
        )
        for silence in silences or ():
            if silence["first"] <= next_fire_tick < silence["end"]:
                next_fire_tick = silence["end"]
        if next_fire_tick < end_tick:
            fired_tick = next_fire_tick
            fired_value = value
            is_open = True
    if is_open:
        yield fired_tick, fired_value, None


def _restore_rule_state(previous_episodes_df: DataFrame, resume_tick: int) -> DataFrame:
    """Return each rule's latest episode before `resume_tick` as its initial state, with a null end if still open."""
    resume_ts = tick_to_timestamp(literal(resume_tick))
    state_cols = named(
        is_known="true",
        tick=timestamp_to_tick("fired_at"),
        end_tick=f"if(resolved_at < {resume_ts}, {timestamp_to_tick('resolved_at')}, NULL)",
        value="metric_value",
    )
    latest_df = top_per_key(
        previous_episodes_df.where(f"fired_at < {resume_ts}"),
        ["rule_id"],
        "fired_at DESC",
        1,
    )
    return latest_df.select("rule_id", *state_cols)


def _select_transition_intervals(runs_df: DataFrame) -> DataFrame:
    """Keep intervals that can fire an alert (sustained breaches) or resolve one (the next, or the rule's first)."""
    is_sustained = holds("sustained_from < end_tick")
    silence_ticks = named_struct(
        first=next_tick("s.starts_at"), end=next_tick("s.ends_at")
    )
    suppression_cols = named(
        cooldown="coalesce(cooldown_minutes, 0)",
        silences=f"sort_array(transform(filter(silences, s -> s.starts_at < s.ends_at), s -> {silence_ticks}))",
    )
    return (
        runs_df.withColumns(
            to_columns(
                matters=f"{is_sustained} OR lag({is_sustained}, 1, true) OVER ({_RULE_WINDOW_SPEC})"
            )
        )
        .where("matters")
        .select(
            "rule_id",
            *named(is_known="false"),
            "tick",
            "end_tick",
            "value",
            "sustained_from",
            *suppression_cols,
        )
    )


def compute_episodes(
    stretches: DataFrame,
    previous_episodes_df: DataFrame | None = None,
    resume_tick: int | None = None,
) -> DataFrame:
    """Compute when each rule fired, its value at that time and when it resolved, applying silences and cooldown.

    To evaluate incrementally, pass `previous_episodes_df` and the `resume_tick` from which those episodes may be stale.
    The result then contains the episodes that were open at that tick or have fired since.
    """
    runs_df = with_breach_runs(stretches)
    if previous_episodes_df is None:
        transitions_df = _select_transition_intervals(runs_df)
    else:
        pending_df = runs_df.where(f"end_tick > {resume_tick}").withColumns(
            to_columns(tick=f"greatest(tick, {resume_tick})")
        )
        transitions_df = _select_transition_intervals(pending_df).unionByName(
            _restore_rule_state(previous_episodes_df, resume_tick),
            allowMissingColumns=True,
        )
    output_schema = "fired bigint, metric_value double, resolved bigint"
    episodes_df = fold_in_order(
        transitions_df,
        ["rule_id"],
        ["tick"],
        _fire_and_resolve,
        transitions_df.columns[1:],
        output_schema,
    )
    return episodes_df.selectExpr(
        "rule_id",
        f"{tick_to_timestamp('fired')} AS fired_at",
        "metric_value",
        f"{tick_to_timestamp('resolved')} AS resolved_at",
    )


def _apply_hourly_cap(
    alerts: Iterator[tuple[int, int]], per_hour: int
) -> Iterator[tuple[int, int]]:
    sent_times: deque[int] = deque(maxlen=per_hour)
    for rule_id, fired_micros in alerts:
        if len(sent_times) < per_hour or fired_micros - sent_times[0] >= HOUR:
            sent_times.append(fired_micros)
            yield rule_id, fired_micros


def build_notifications(
    fired_df: DataFrame,
    minimum_level: str,
    mute_windows: Sequence[tuple[datetime, datetime]],
    per_hour: int,
) -> DataFrame:
    """Return each fired alert's `level` and `outcome`: sent, below the minimum level, muted or rate limited.

    The hourly rate limit is shared by all rules, so it is applied in one sequential pass. At most `per_hour` alerts
    can be sent per tick, so only those enter the pass, bounding its input by the time range rather than the rule count.
    """
    level = map_lookup(
        "upper(trim(severity))", {"P0": "critical", "P1": "warning"}, "info"
    )
    suppression_reasons = {
        "below_minimum": is_in("level", LEVELS[: LEVELS.index(minimum_level)]),
        "muted": any_of(
            *(in_time_range("fired_at", start, end) for start, end in mute_windows)
        ),
    }
    classified_df = fired_df.withColumns(
        to_columns(
            level=level,
            held_back=first_label(suppression_reasons),
            at="unix_micros(fired_at)",
        )
    )
    candidates_df = top_per_key(
        classified_df.where("held_back IS NULL"), ["at"], "rule_id", per_hour
    )
    queue_df = candidates_df.selectExpr("rule_id", "at", "true AS sent")
    apply_cap = partial(_apply_hourly_cap, per_hour=per_hour)
    sent_df = fold_in_order(
        queue_df,
        ["sent"],
        ["at", "rule_id"],
        apply_cap,
        ["rule_id", "at"],
        "rule_id bigint, at bigint",
    )
    outcome = "coalesce(held_back, if(sent, 'sent', 'rate_limited')) AS outcome"
    return classified_df.join(sent_df, ["rule_id", "at"], "left").selectExpr(
        "rule_id", "fired_at", "level", outcome
    )


def get_history_page(
    events_df: DataFrame,
    page_size: int,
    before: tuple[datetime, int] | None = None,
    status: str | None = None,
    severity: str | None = None,
) -> DataFrame:
    """Return a page of stored alerts, newest first. `before` is the previous page's last (fired_at, rule_id)."""
    cursor_filter = None
    if before:
        fired_at, rule_id = map(literal, before)
        cursor_filter = (
            f"fired_at < {fired_at} OR (fired_at = {fired_at} AND rule_id < {rule_id})"
        )
    history_df = events_df.withColumns(
        to_columns(status="if(resolved_at IS NULL, 'firing', 'resolved')")
    )
    filtered_df = history_df.where(
        all_of(cursor_filter, columns_equal(status=status, severity=severity))
    )
    return filtered_df.orderBy("fired_at", "rule_id", ascending=False).limit(page_size)
