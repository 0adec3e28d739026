"""Evaluate alert rules on gauges: host metrics and the states of the upstream accounts in a rule's scope.

A gauge is defined from its first reading until the last reading of the same kind. Its value is constant between
changes, so it is only computed at ticks where it can change. The resulting intervals have the same format as those of
the rate rules and feed the same breach run and episode logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.numbers import ratio
from meterflow.functions.sql import (
    to_columns,
    explode_structs,
    holds,
    literal,
    named,
    is_in,
    named_struct,
)
from meterflow.functions.text import trim_to_null
from meterflow.operators.primitives.joins import attach, first_per_key, look_up
from meterflow.operators.reliability.accounts import with_states
from meterflow.operators.reliability.alerts import (
    compute_episodes,
    next_tick,
    tick_to_timestamp,
)

HOST_GAUGES = ("cpu_usage_percent", "memory_usage_percent", "concurrency_queue_depth")

# Gauges derived from the `_STATES` counts. Those prefixed with "group" require a rule with a `group_id`.
ACCOUNT_GAUGES = {
    "group_available_accounts": "available",
    "group_available_ratio": ratio("100 * available", "known"),
    "group_rate_limit_ratio": ratio("100 * limited", "known"),
    "account_rate_limited_count": "limited",
    "account_error_count": "in_error",
    "account_error_ratio": ratio("100 * in_error", "known"),
    "overload_account_count": "overloaded",
}

# `in_error` excludes temporarily unschedulable accounts because their errors are already being handled.
_STATES = {
    "known": "true",
    "available": "is_available",
    "limited": "is_rate_limited",
    "overloaded": "is_overloaded",
    "in_error": f"is_broken AND NOT {holds('temp_unschedulable_until > moment')}",
}
_LIMIT_EXPIRY_COLUMNS = (
    "rate_limit_reset_at",
    "overload_until",
    "temp_unschedulable_until",
)
_SCOPE_KEYS = ["platform", "group_id"]


def get_gauge_rules(settings: DataFrame, group_rules: DataFrame) -> DataFrame:
    """Union the enabled gauge rules from operator settings and groups, qualifying each rule ID with its source."""
    rule_columns = (
        "severity",
        "metric_type",
        "operator",
        "threshold",
        "sustained_minutes",
        "cooldown_minutes",
        "group_id",
    )
    settings_rules = settings.where("kind = 'gauge_rule' AND enabled").select(
        *rule_columns,
        *named(
            platform=trim_to_null("platform"),
            rule_id=named_struct(source="'settings'", id="id"),
        ),
    )
    tagged_group_rules = group_rules.select(
        *rule_columns,
        "silences",
        *named(rule_id=named_struct(source="'group'", id="rule_id")),
    )
    all_rules = settings_rules.unionByName(tagged_group_rules, allowMissingColumns=True)
    return all_rules.where(
        "group_id IS NOT NULL OR NOT startswith(metric_type, 'group')"
    )


def _compute_state_changes(samples: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute `_STATES` deltas per non-deleted account at the tick after each reading or limit expiry."""
    state_columns = named(
        status="coalesce(status, '')",
        schedulable=holds("schedulable"),
        tick=next_tick("sampled_at"),
    )
    readings = samples.where("kind = 'account'").select(
        "id", "account_id", "sampled_at", *_LIMIT_EXPIRY_COLUMNS, *state_columns
    )
    account_window = "OVER (PARTITION BY account_id ORDER BY tick)"
    candidate_ticks = f"array(tick, {', '.join(map(next_tick, _LIMIT_EXPIRY_COLUMNS))})"
    ticks = f"array_distinct(filter({candidate_ticks}, due -> due >= tick AND NOT {holds('due >= replaced')}))"
    account_columns = {name: name for name in ("platform", "group_ids", "deleted_at")}
    delta_exprs = {
        name: f"int({condition}) - lag(int({condition}), 1, 0) {account_window}"
        for name, condition in _STATES.items()
    }
    return (
        first_per_key(
            readings, ["account_id", "tick"], "struct(~unix_micros(sampled_at), ~id)"
        )
        .transform(look_up, accounts, "account_id", "inner", **account_columns)
        .withColumns(to_columns(replaced=f"lead(tick) {account_window}"))
        .withColumns(to_columns(tick=f"explode({ticks})"))
        .withColumns(to_columns(moment=tick_to_timestamp("tick")))
        .transform(with_states, "moment")
        .select("platform", "group_ids", "tick", *named(**delta_exprs))
    )


def count_accounts_by_state(
    samples: DataFrame, accounts: DataFrame, scopes: DataFrame, first_tick: int | None
) -> DataFrame:
    """Count accounts in each of the `_STATES` per scope from `first_tick` on. A null platform or group is a wildcard.

    An account is counted from its first reading. Only deltas are exploded across scopes, and the counts are their
    running totals.
    """
    state_deltas = (
        _compute_state_changes(samples, accounts)
        .where(" OR ".join(f"{name} <> 0" for name in _STATES))
        .withColumns(to_columns(platform="explode(array(platform, NULL))"))
        .withColumns(
            to_columns(
                group_id="explode(array_union(coalesce(group_ids, array()), array(bigint(NULL))))"
            )
        )
    )
    initial_rows = scopes.selectExpr("*", f"bigint({literal(first_tick)}) AS tick")
    scope_window = f"OVER (PARTITION BY {', '.join(_SCOPE_KEYS)} ORDER BY tick)"
    return (
        attach(state_deltas, scopes, _SCOPE_KEYS, "left_semi")
        .unionByName(initial_rows, allowMissingColumns=True)
        .groupBy(*_SCOPE_KEYS, "tick")
        .agg(*named(**{name: f"coalesce(sum({name}), 0)" for name in _STATES}))
        .withColumns(
            to_columns(**{name: f"sum({name}) {scope_window}" for name in _STATES})
        )
    )


def get_host_readings(samples: DataFrame) -> DataFrame:
    """Return the latest value of each of the `HOST_GAUGES` at every tick that follows one of its readings."""
    unpivot_expr = explode_structs(
        *(
            named_struct(metric_type=literal(name), value=f"double({name})")
            for name in HOST_GAUGES
        )
    )
    return (
        samples.where("kind = 'host'")
        .selectExpr("id", "sampled_at", unpivot_expr)
        .where("value IS NOT NULL")
        .groupBy("metric_type", *named(tick=next_tick("sampled_at")))
        .agg(*named(value="max_by(value, struct(sampled_at, id))"))
    )


def compute_gauge_intervals(
    rules: DataFrame, samples: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each gauge rule with its `value` for every interval from `tick` up to `end_tick`."""
    host_tick, account_tick = (
        next_tick(f"if(kind = '{kind}', sampled_at, NULL)")
        for kind in ("host", "account")
    )
    tick_bounds = samples.selectExpr(
        f"min({account_tick})", f"max({account_tick})", f"max({host_tick})"
    )
    first_account_tick, last_account_tick, last_host_tick = tick_bounds.first()
    account_rules = rules.where(is_in("metric_type", ACCOUNT_GAUGES))
    state_counts = count_accounts_by_state(
        samples,
        accounts,
        account_rules.select(*_SCOPE_KEYS).distinct(),
        first_account_tick,
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN double({gauge})" for name, gauge in ACCOUNT_GAUGES.items()
    )
    account_values = attach(
        account_rules, state_counts, _SCOPE_KEYS, "inner"
    ).selectExpr(
        *rules.columns,
        "tick",
        f"CASE metric_type {when_clauses} END AS value",
        f"bigint({literal(last_account_tick)}) AS last_tick",
    )
    host_values = rules.join(get_host_readings(samples), "metric_type").selectExpr(
        "*", f"{literal(last_host_tick)} AS last_tick"
    )
    end_tick = (
        "coalesce(lead(tick) OVER (PARTITION BY rule_id ORDER BY tick), last_tick + 1)"
    )
    return (
        account_values.unionByName(host_values)
        .where("tick <= last_tick")
        .withColumns(to_columns(end_tick=end_tick))
    )


def evaluate_gauge_alerts(
    rules: DataFrame, samples: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return alert episodes, with firing and resolution times, for the rules from `get_gauge_rules`."""
    episodes = compute_episodes(compute_gauge_intervals(rules, samples, accounts)).join(
        rules, "rule_id"
    )
    episode_columns = (
        "metric_type",
        "severity",
        "fired_at",
        "metric_value",
        "resolved_at",
    )
    return episodes.selectExpr(
        "rule_id.source", "rule_id.id AS rule_id", *_SCOPE_KEYS, *episode_columns
    )
