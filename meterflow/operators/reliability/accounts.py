"""Supplier accounts: availability, load and penalties after failures."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from meterflow.functions.clock import (
    MINUTE,
    bucket_start,
    add_micros,
    span,
    in_time_range,
)
from meterflow.functions.numbers import total
from meterflow.functions.sql import (
    to_columns,
    explode_structs,
    first_label,
    find_first,
    holds,
    literal,
    named,
    named_struct,
)
from meterflow.functions.text import truncate_to_bytes, contains_any, trim_or_empty
from meterflow.operators.primitives.joins import attach, broadcast_if_small, look_up
from meterflow.operators.primitives.ordered import (
    SLICE,
    Slicing,
    with_row_number,
    with_running_aggregates,
)
from meterflow.operators.primitives.parsing import with_computed_once
from meterflow.operators.primitives.strikes import StrikeRule, count_strikes
from meterflow.operators.primitives.windows import with_window_start
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.tables import live

COOLDOWN_BODY_BYTES = 64 * 1024
FORBIDDEN_WINDOW = 180 * MINUTE
TIMEOUT_PHRASES = ("timeout", "timed out")

_START_MICROS = "unix_micros(created_at) - duration_ms * 1000L"
_LOAD_SCOPES = explode_structs(
    *(
        named_struct(scope=f"'{name}'", scope_id=f"{name}_id")
        for name in ("account", "user", "group")
    )
)


def with_states(accounts: DataFrame, now: str) -> DataFrame:
    """Add `is_broken`, `is_rate_limited`, `is_overloaded` and `is_available` to live accounts at SQL timestamp `now`."""
    is_blocked = holds(
        f"greatest(rate_limit_reset_at, overload_until, temp_unschedulable_until) > {now}"
    )
    return live(accounts).withColumns(
        to_columns(
            is_broken="status = 'error'",
            is_rate_limited=holds(f"NOT is_broken AND rate_limit_reset_at > {now}"),
            is_overloaded=holds(f"NOT is_broken AND overload_until > {now}"),
            is_available=f"status = 'active' AND schedulable AND NOT {is_blocked}",
        )
    )


def in_flight(usage: DataFrame, now: datetime) -> DataFrame:
    """Return the requests that had started but not finished at `now`."""
    return usage.where(
        f"created_at > {literal(now)} AND {_START_MICROS} <= unix_micros({literal(now)})"
    )


def compute_availability(
    accounts: DataFrame, usage: DataFrame, now: datetime
) -> DataFrame:
    """Count accounts by state and sum the capacity and load of available accounts per platform, group and proxy."""
    account_load = (
        in_flight(usage, now)
        .groupBy(*named(id="account_id"))
        .agg(*named(running="count(*)"))
    )
    base_scopes = (
        named_struct(scope="'platform'", subject="platform"),
        named_struct(scope="'proxy'", subject="string(proxy_id)"),
    )
    group_scope = named_struct(scope="'group'", subject="string(group_id)")
    group_scopes = f"transform(array_distinct(coalesce(group_ids, array())), group_id -> {group_scope})"
    scopes = f"concat(array({', '.join(base_scopes)}), {group_scopes})"
    aggregates = named(
        total="count(*)",
        available="count_if(is_available)",
        rate_limited="count_if(is_rate_limited)",
        overloaded="count_if(is_overloaded)",
        in_error="count_if(is_broken)",
        capacity=total("concurrency", where="is_available"),
        in_flight=total("running", where="is_available"),
    )
    accounts_with_load = with_states(accounts, literal(now)).join(
        account_load, "id", "left"
    )
    return (
        accounts_with_load.selectExpr("*", f"inline({scopes})")
        .where("subject IS NOT NULL")
        .groupBy("scope", "subject")
        .agg(*aggregates)
    )


def compute_group_capacity(
    accounts: DataFrame,
    usage: DataFrame,
    events: DataFrame,
    now: datetime,
    idle: timedelta,
) -> DataFrame:
    """Sum maximum and used concurrency, active sessions and last-minute requests of available accounts per group."""
    last_minute_usage = usage.where(
        in_time_range("created_at", now - timedelta(minutes=1), now)
    )
    is_recent = f"created_at > {literal(now - idle)} AND created_at <= {literal(now)}"
    session_events = events.where(f"session_id <> '' AND {is_recent}")
    metric_sources = {
        "concurrency_used": in_flight(usage, now),
        "active_sessions": session_events.select("account_id", "session_id").distinct(),
        "rpm": last_minute_usage,
    }
    available = (
        with_states(accounts, literal(now))
        .where("is_available")
        .withColumnRenamed("id", "account_id")
    )
    for name, df in metric_sources.items():
        available = available.join(
            df.groupBy("account_id").agg(*named(**{name: "count(*)"})),
            "account_id",
            "left",
        )
    aggregates = named(
        accounts="count(*)",
        concurrency_max=total("concurrency"),
        **{name: total(name) for name in metric_sources},
    )
    group_accounts = available.selectExpr(
        "*", "explode(array_distinct(array_compact(group_ids))) AS group_id"
    )
    return group_accounts.groupBy("group_id").agg(*aggregates)


def _get_capacities(accounts: DataFrame, users: DataFrame) -> DataFrame:
    account_capacities = accounts.selectExpr(
        "'account' AS scope", "id AS scope_id", "concurrency AS capacity"
    )
    return account_capacities.union(users.selectExpr("'user'", "id", "concurrency"))


def _load_percent(load_col: str) -> str:
    return f"if(capacity > 0, 100D * {load_col} / capacity, NULL) AS load_percent"


def compute_current_load(
    usage: DataFrame, accounts: DataFrame, users: DataFrame, now: datetime
) -> DataFrame:
    """Compare in-flight requests at `now` with capacity for live accounts and users, and any other scope with load."""
    running = (
        in_flight(usage, now).selectExpr(_LOAD_SCOPES).where("scope_id IS NOT NULL")
    )
    return (
        running.groupBy("scope", "scope_id")
        .agg(*named(in_flight="count(*)"))
        .join(
            _get_capacities(live(accounts), live(users)), ["scope", "scope_id"], "full"
        )
        .fillna(0, ["in_flight"])
        .selectExpr("*", _load_percent("in_flight"))
    )


def compute_pool_load(
    samples: DataFrame, accounts: DataFrame, now: datetime
) -> DataFrame:
    """Sum in-flight and waiting requests per platform and group, using each live account's latest sample as of `now`."""
    latest_samples = (
        samples.where(
            f"kind = 'account' AND {in_time_range('sampled_at', None, now, end_included=True)}"
        )
        .groupBy("account_id")
        .agg(
            *named(reading="max_by(struct(in_flight, waiting), struct(sampled_at, id))")
        )
    )
    accounts_with_load = (
        live(accounts)
        .withColumnRenamed("id", "account_id")
        .join(latest_samples, "account_id", "left")
    )
    platform_scope = named_struct(scope="'platform'", subject="platform")
    group_scope = named_struct(scope="'group'", subject="string(own)")
    group_scopes = f"transform(array_distinct(array_compact(coalesce(group_ids, array()))), own -> {group_scope})"
    scopes = f"array_prepend({group_scopes}, {platform_scope})"
    aggregates = named(
        accounts="count(*)",
        in_flight=total("reading.in_flight"),
        waiting=total("reading.waiting"),
        capacity=total("concurrency"),
    )
    pools = (
        accounts_with_load.selectExpr("*", f"inline({scopes})")
        .groupBy("scope", "subject")
        .agg(*aggregates)
    )
    return pools.selectExpr("*", _load_percent("in_flight"))


def compute_peak_load(
    usage: DataFrame, accounts: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute peak concurrency per account, user and group, and the time it was first reached.

    Runs a sweep line over request start and end events, split into slices. Each slice is reduced to its net change
    and local peak, so only those partial aggregates need to be combined per scope.
    """
    scope_keys = ["scope", "scope_id"]
    events_expr = explode_structs(
        named_struct(at=_START_MICROS, step="1"),
        named_struct(at="unix_micros(created_at)", step="-1"),
    )
    sweep_events = (
        usage.where("duration_ms > 0")
        .selectExpr("*", _LOAD_SCOPES)
        .where("scope_id IS NOT NULL")
        .selectExpr(*scope_keys, events_expr)
    )
    # End events sort before start events, so back-to-back requests do not count as overlapping.
    running_sum = f"sum(step) OVER (PARTITION BY {SLICE}, scope_id, scope ORDER BY at, step ROWS UNBOUNDED PRECEDING)"
    slice_offset = f"sum(net) OVER (PARTITION BY scope_id, scope ORDER BY {SLICE} ROWS UNBOUNDED PRECEDING) - net"
    peaks = (
        Slicing.of(sweep_events, scope_keys, ["at", "step"])
        .sliced(sweep_events)
        .withColumns(to_columns(level=running_sum))
        .groupBy(SLICE, "scope_id", "scope")
        .agg(
            *named(
                net="sum(step)",
                top=f"max({named_struct(level='level', earliness='-at')})",
            )
        )
        .withColumns(to_columns(level=f"{slice_offset} + top.level"))
        .groupBy(*scope_keys)
        .agg(
            *named(
                peak="max(level)",
                peak_at="timestamp_micros(-max(struct(level, top.earliness)).earliness)",
            )
        )
    )
    return peaks.join(_get_capacities(accounts, users), scope_keys, "left").selectExpr(
        "*", _load_percent("peak")
    )


def compute_cooldowns(errors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each error's cooldown period from the first matching keyword rule on its account."""
    rule_filter = "rule -> rule.error_code = coalesce(upstream_status_code, status_code) AND rule.duration_minutes > 0"
    candidates = (
        look_up(
            errors.where("error_body IS NOT NULL"),
            accounts,
            "account_id",
            "inner",
            rules="cooldown_rules",
        )
        .where(f"exists(rules, {rule_filter})")
        .transform(
            with_computed_once,
            body=f"lower({truncate_to_bytes('error_body', COOLDOWN_BODY_BYTES)})",
        )
    )
    matched_keyword = find_first(
        "rule.keywords",
        "word -> trim(word) <> '' AND contains(body, lower(trim(word)))",
    )
    evaluated_rule = named_struct(
        position="index + 1",
        keyword=f"trim({matched_keyword})",
        error_code="rule.error_code",
        duration_minutes="rule.duration_minutes",
    )
    first_match = find_first(
        f"transform(rules, (rule, index) -> {evaluated_rule})",
        f"{rule_filter} AND rule.keyword IS NOT NULL",
    )
    cooldown_cols = named(
        error_id="id",
        account_id="account_id",
        rule_position="hit.position",
        keyword="hit.keyword",
        paused_from="created_at",
        paused_until=add_micros("created_at", f"hit.duration_minutes * {MINUTE}L"),
    )
    return (
        with_computed_once(candidates, hit=first_match)
        .where("hit IS NOT NULL")
        .select(*cooldown_cols)
    )


def _select_failures(errors: DataFrame, status_code: int) -> DataFrame:
    failures = errors.where(
        f"account_id IS NOT NULL AND upstream_status_code = {status_code}"
    )
    return failures.selectExpr(
        "id", "account_id", "created_at", "upstream_status_code AS status"
    )


def _find_candidate_successes(server_errors: DataFrame, usage: DataFrame) -> DataFrame:
    """Return successes that could be the latest before a 500: each minute's last, plus all up to its last 500."""
    minute_key = named(minute=bucket_start("created_at", MINUTE))
    error_minutes = broadcast_if_small(
        server_errors.groupBy("account_id", *minute_key).agg(
            *named(last_crash="max(created_at)")
        )
    )
    return (
        attach(
            usage.select("account_id", "created_at", *minute_key),
            error_minutes,
            ["account_id", "minute"],
        )
        .groupBy(
            "account_id",
            "minute",
            *named(detail="if(created_at <= last_crash, created_at, NULL)"),
        )
        .agg(*named(created_at="max(created_at)"))
        .selectExpr("0L AS id", "account_id", "created_at", "200 AS status")
    )


def strikes(errors: DataFrame, usage: DataFrame) -> DataFrame:
    """Assign a strike number and penalty to each account's upstream 500 and 403 errors.

    500s are counted since the account's latest success, and 403s within a window that starts at the first 403.
    """
    outcomes = checkpoint_dataframe(
        _select_failures(errors, 500).union(
            _find_candidate_successes(_select_failures(errors, 500), usage)
        )
    )
    latest_success = {"streak_start": "if(status = 200, created_at, NULL)"}
    outcome_streaks = with_running_aggregates(
        outcomes, ["account_id"], ["created_at", "status", "id"], maxima=latest_success
    )
    forbidden_errors = with_window_start(
        _select_failures(errors, 403), ["account_id"], "created_at", FORBIDDEN_WINDOW
    )
    streaks = outcome_streaks.where("status = 500").unionByName(
        forbidden_errors.withColumnRenamed("window_start", "streak_start")
    )
    strike_counts = with_row_number(
        checkpoint_dataframe(streaks),
        ["account_id", "status", "streak_start"],
        ["created_at", "id"],
    )
    penalties = {
        "disable": "position >= 3",
        "pause_10m": "status = 403",
        "pause_2h": "position = 2",
    }
    return strike_counts.selectExpr(
        "id AS error_id",
        "account_id",
        "status",
        "int(position) AS strike",
        f"{first_label(penalties, 'pause_30m')} AS action",
    )


def count_timeout_strikes(
    errors: DataFrame, strike_limit: int, window: timedelta, cooldown: timedelta
) -> DataFrame:
    """Return each supplier timeout with its `strike` number and any cooldown. Windows start at their first timeout."""
    timeouts = errors.where(
        f"account_id IS NOT NULL AND {contains_any('error_message', *TIMEOUT_PHRASES)}"
    )
    strike_counts = count_strikes(
        timeouts, "account_id", StrikeRule(strike_limit, span(window), trailing=False)
    )
    paused_until = f"if(is_penalized, {add_micros('created_at', span(cooldown))}, NULL) AS paused_until"
    return strike_counts.selectExpr(
        "id AS error_id", "account_id", "created_at", "strikes AS strike", paused_until
    )


def with_rejection_reason(accounts: DataFrame) -> DataFrame:
    """Add `refusal`, the reason an account from a bundle fails import validation, or null if it is valid."""
    reasons = {
        "unreadable": "unreadable IS NOT NULL OR id IS NULL",
        **{
            f"blank_{name}": f"{trim_or_empty(name)} = ''"
            for name in ("name", "platform", "type")
        },
        **{
            f"negative_{name}": f"{name} < 0"
            for name in ("concurrency", "priority", "rate_multiplier")
        },
    }
    return accounts.withColumns(to_columns(refusal=first_label(reasons)))
