"""Customer spend and rate limits: API key windows, subscription limits, allowances and per-minute limits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from meterflow.functions.clock import (
    HOUR,
    MINUTE,
    bucket_start,
    to_local_date,
    day_start,
    add_micros,
    in_time_range,
)
from meterflow.functions.measures import WALLET
from meterflow.functions.numbers import COST_TOTAL, total
from meterflow.functions.sql import (
    to_columns,
    explode_structs,
    first_label,
    holds,
    literal,
    named,
    named_struct,
    map_lookup,
)
from meterflow.operators.commerce.customers import (
    group_overrides,
    running_subscriptions,
)
from meterflow.operators.primitives.joins import attach, look_up
from meterflow.operators.primitives.ordered import Slicing, with_row_number
from meterflow.operators.primitives.windows import with_opening_day, with_window_start
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.tables import live

SHORT_PERIOD, SHORT_WINDOW = "5h", 5 * HOUR
KEY_WINDOW_DAYS = {"1d": 1, "7d": 7}
KEY_PERIODS = (SHORT_PERIOD, *KEY_WINDOW_DAYS)
SUBSCRIPTION_WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}

_TOTAL_SPEND = total("actual_cost", COST_TOTAL)


def key_charges(usage: DataFrame) -> DataFrame:
    """Return the positive charges that count toward an API key's spend windows."""
    return usage.where("actual_cost > 0").select(
        "api_key_id", "created_at", "actual_cost"
    )


def _short_windows(charges: DataFrame) -> DataFrame:
    return (
        with_window_start(charges, ["api_key_id"], "created_at", SHORT_WINDOW)
        .groupBy("api_key_id", *named(period=literal(SHORT_PERIOD)), "window_start")
        .agg(*named(charges="count(*)", spent=_TOTAL_SPEND))
    )


def _day_windows(charges: DataFrame, periods: Sequence[str], zone: str) -> DataFrame:
    period_lengths = explode_structs(
        *(
            named_struct(period=literal(name), days=literal(KEY_WINDOW_DAYS[name]))
            for name in periods
        )
    )
    return (
        charges.groupBy("api_key_id", *named(day=to_local_date("created_at", zone)))
        .agg(*named(charges="count(*)", actual_cost=_TOTAL_SPEND))
        .selectExpr("*", period_lengths)
        .transform(with_opening_day, ["api_key_id", "period", "days"], "days")
        .groupBy(
            "api_key_id",
            "period",
            "days",
            *named(window_start=day_start("opening_day", zone)),
        )
        .agg(*named(charges="sum(charges)", spent=_TOTAL_SPEND))
        .drop("days")
    )


def spend_windows(
    charges: DataFrame, zone: str, periods: Sequence[str] = KEY_PERIODS
) -> DataFrame:
    """Aggregate the number of `charges` and the amount `spent` per API key and window.

    Each window is opened by a charge. 5-hour windows start at that charge; the others start at local midnight that day.
    """
    day_periods = [period for period in periods if period != SHORT_PERIOD]
    window_dfs = [_short_windows(charges)] if SHORT_PERIOD in periods else []
    return reduce(
        DataFrame.union,
        window_dfs
        + ([_day_windows(charges, day_periods, zone)] if day_periods else []),
    )


def window_end(zone: str) -> str:
    """Build a SQL expression for the end of an API key window from its `period` and `window_start`."""
    end_date = f"date_add({to_local_date('window_start', zone)}, {map_lookup('period', KEY_WINDOW_DAYS)})"
    return f"coalesce({day_start(end_date, zone)}, {add_micros('window_start', SHORT_WINDOW)})"


def with_limit_reached(windows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a `limit_reached` flag for whether a window's spend reached the API key's limit for that period."""
    limits = f"map({', '.join(f'{literal(period)}, rate_limit_{period}' for period in KEY_PERIODS)})"
    limit_reached = holds("limits[period] > 0 AND spent >= limits[period]")
    return (
        look_up(windows, keys, "api_key_id", limits=limits)
        .withColumns(to_columns(limit_reached=limit_reached))
        .drop("limits")
    )


def compute_subscription_progress(
    users: DataFrame, groups: DataFrame, usage: DataFrame, now: datetime, zone: str
) -> DataFrame:
    """Compute each active subscription's spend against each of its limits in the window open at `now`."""
    periods = ", ".join(
        named_struct(
            period=literal(name), days=literal(days), allowed=f"{name}_limit_usd"
        )
        for name, days in SUBSCRIPTION_WINDOW_DAYS.items()
    )
    limits = (
        look_up(
            running_subscriptions(users, now),
            groups,
            "group_id",
            "inner",
            limits=f"array({periods})",
        )
        .selectExpr("subscription_id", "user_id", "group_id", "inline(limits)")
        .where("allowed > 0")
    )
    window_keys = ["subscription_id", "period", "days"]
    current_windows = (
        usage.where(
            f"subscription_id IS NOT NULL AND {in_time_range('created_at', None, now)}"
        )
        .groupBy("subscription_id", *named(day=to_local_date("created_at", zone)))
        .agg(*named(actual_cost=_TOTAL_SPEND))
        .join(limits.select(*window_keys), "subscription_id")
        .transform(with_opening_day, window_keys, "days")
        .groupBy(
            *window_keys,
            *named(resets_at=day_start("date_add(opening_day, days)", zone)),
        )
        .agg(*named(spent=_TOTAL_SPEND))
        .where(f"resets_at > {literal(now)}")
    )
    metrics = named(
        used=f"cast(coalesce(spent, 0) AS {COST_TOTAL})",
        remaining=f"cast(greatest(allowed - used, 0) AS {COST_TOTAL})",
        percent="least(100 * double(used) / double(allowed), 100D)",
    )
    return limits.join(current_windows, window_keys, "left").select(
        "subscription_id", "period", "user_id", *metrics, "resets_at"
    )


def compute_key_allowances(
    keys: DataFrame,
    users: DataFrame,
    groups: DataFrame,
    usage: DataFrame,
    now: datetime,
    zone: str,
) -> DataFrame:
    """Compute the remaining allowance, its `basis` and the next request's `verdict` for each live key of a live user.

    `remaining` is -1 for a subscription without limits.
    """
    past_usage = usage.where(in_time_range("created_at", None, now))
    key_spend = past_usage.groupBy("api_key_id").agg(*named(key_spend=_TOTAL_SPEND))
    wallet_spend = (
        past_usage.where(f"billing_type = {WALLET}")
        .groupBy("user_id")
        .agg(*named(wallet_spend=_TOTAL_SPEND))
    )
    subscription_allowances = (
        running_subscriptions(users, now)
        .join(
            compute_subscription_progress(users, groups, usage, now, zone).drop(
                "user_id"
            ),
            "subscription_id",
            "left",
        )
        .groupBy("user_id", "group_id")
        .agg(*named(running="count(*)", tightest="min(remaining)"))
    )
    remaining = """CASE basis
        WHEN 'quota' THEN greatest(quota - quota_used - coalesce(key_spend, 0), 0)
        WHEN 'subscription' THEN if(running IS NULL, 0, coalesce(tightest, -1))
        ELSE balance - coalesce(wallet_spend, 0)
    END"""
    rejection_conditions = {
        "user_inactive": "user_status <> 'active'",
        "key_inactive": f"status <> 'active' OR expires_at <= {literal(now)}",
        "no_subscription": "basis = 'subscription' AND running IS NULL",
        "spent": "if(basis = 'subscription', tightest, remaining) <= 0",
    }
    allowance_cols = named(
        basis=first_label(
            {"quota": "quota > 0", "subscription": "group_type = 'subscription'"},
            "wallet",
        ),
        remaining=f"cast({remaining} AS {COST_TOTAL})",
        verdict=first_label(rejection_conditions, "ok"),
    )
    return (
        live(keys)
        .withColumnRenamed("id", "api_key_id")
        .join(key_spend, "api_key_id", "left")
        .transform(
            look_up,
            live(users),
            "user_id",
            "inner",
            user_status="status",
            balance="balance",
        )
        .transform(attach, wallet_spend, ["user_id"])
        .transform(look_up, groups, "group_id", group_type="subscription_type")
        .transform(attach, subscription_allowances, ["user_id", "group_id"])
        .select("api_key_id", *allowance_cols)
    )


def find_rpm_breaches(
    usage: DataFrame, users: DataFrame, groups: DataFrame
) -> DataFrame:
    """Find requests over a per-minute limit, applying the group limit first and the user limit to the rest.

    Only the minutes in which a user exceeded their lowest limit are sorted.
    """
    partition_cols = ["user_id", "minute_start"]
    order_cols = ["created_at", "id"]
    requests = (
        usage.selectExpr(
            "id",
            "user_id",
            "group_id",
            "created_at",
            f"{bucket_start('created_at', MINUTE)} AS minute_start",
        )
        .transform(
            look_up,
            users,
            "user_id",
            "inner",
            user_limit="if(rpm_limit > 0, rpm_limit, NULL)",
        )
        .transform(look_up, groups, "group_id", of_group="rpm_limit")
        .join(group_overrides(users, "rpm_limit"), ["user_id", "group_id"], "left")
        .withColumns(
            to_columns(
                group_limit="nullif(greatest(coalesce(rpm_limit, of_group), 0), 0)"
            )
        )
        .where("user_limit IS NOT NULL OR group_limit IS NOT NULL")
        .drop("rpm_limit", "of_group")
    )
    minute_flags = requests.groupBy(*partition_cols).agg(
        *named(is_crowded="count(*) > min(least(user_limit, group_limit))")
    )
    candidates = checkpoint_dataframe(
        attach(requests, minute_flags.where("is_crowded"), partition_cols, "left_semi")
    )
    over_group_limit = holds("in_group > group_limit")
    ranked = with_row_number(
        candidates, [*partition_cols, "group_id"], order_cols, "in_group"
    )
    running_counts = Slicing.of(candidates, partition_cols, order_cols).running(
        ranked, sums={"in_all": f"int(NOT {over_group_limit})"}
    )
    breach_cols = named(
        scope=f"if({over_group_limit}, 'group', 'user')",
        position=f"int(if({over_group_limit}, in_group, in_all))",
        rpm_limit=f"if({over_group_limit}, group_limit, user_limit)",
    )
    return running_counts.where(f"{over_group_limit} OR in_all > user_limit").select(
        "id", *partition_cols, *breach_cols
    )
