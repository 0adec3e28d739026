"""Customer statements: monthly wallet movements and lifetime account summaries."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame

from meterflow.functions.clock import to_local_date
from meterflow.functions.measures import (
    ON_SUBSCRIPTION,
    sum_measures,
    zero_fill_measures,
)
from meterflow.functions.numbers import (
    AMOUNT_TOTAL,
    COST_TOTAL,
    MONEY_TOTAL,
    array_sum,
    ratio,
    total,
)
from meterflow.functions.sql import to_columns, literal, named, is_in
from meterflow.operators.commerce.orders import wallet_value
from meterflow.operators.commerce.rebates import explode_ledger_entries

# Statuses of orders that were partly or fully refunded, and of orders that were credited to the wallet.
REFUNDED = ("PARTIALLY_REFUNDED", "REFUNDED")
CREDITED_STATUSES = ("COMPLETED", "REFUND_REQUESTED", *REFUNDED)
# Redemption code types that have a monetary value.
BALANCE_CODES = ("balance", "admin_balance", "promo")

_MOVEMENT_TYPES = {
    "topped_up": AMOUNT_TOTAL,
    "refunded": AMOUNT_TOTAL,
    "redeemed": MONEY_TOTAL,
    "rebates": MONEY_TOTAL,
    "charged": COST_TOTAL,
}


def _wallet_movements(
    users: DataFrame, orders: DataFrame, usage: DataFrame, multiplier: Decimal
) -> DataFrame:
    """Return all non-zero wallet movements that have a timestamp, as (kind, user_id, at, amount)."""

    def get_wallet_amounts(amount_col: str, statuses: tuple[str, ...]) -> DataFrame:
        top_ups = orders.where(
            f"order_type = 'balance' AND {is_in('status', statuses)}"
        )
        return top_ups.selectExpr(
            "user_id", "paid_at", wallet_value(amount_col, multiplier)
        )

    codes = users.selectExpr("id", "inline(redemptions)").where(
        is_in("type", BALANCE_CODES)
    )
    charges = usage.where(f"actual_cost > 0 AND NOT {ON_SUBSCRIPTION}")
    dfs_by_kind = {
        "topped_up": get_wallet_amounts("amount", CREDITED_STATUSES),
        "refunded": get_wallet_amounts("refund_amount", REFUNDED),
        "redeemed": codes.select("id", "used_at", "value"),
        "rebates": explode_ledger_entries(users)
        .where("action = 'transfer'")
        .select("inviter_id", "created_at", "amount"),
        "charged": charges.select("user_id", "created_at", "actual_cost"),
    }
    movements = reduce(
        DataFrame.union,
        (df.selectExpr(literal(kind), "*") for kind, df in dfs_by_kind.items()),
    )
    return movements.toDF("kind", "user_id", "at", "amount").where(
        "at IS NOT NULL AND amount <> 0"
    )


def monthly_statements(
    users: DataFrame,
    orders: DataFrame,
    usage: DataFrame,
    zone: str,
    recharge_multiplier: Decimal = Decimal(1),
) -> DataFrame:
    """Compute each wallet's opening balance, movements and closing balance for every local month with activity.

    Order amounts are converted to wallet credit at `recharge_multiplier`, which falls back to 1 if not positive.
    """
    movements = _wallet_movements(users, orders, usage, recharge_multiplier)
    agg_exprs = {
        kind: total("amount", data_type, f"kind = '{kind}'")
        for kind, data_type in _MOVEMENT_TYPES.items()
    }
    net = total("if(kind IN ('refunded', 'charged'), -amount, amount)", COST_TOTAL)
    cumulative_net = (
        f"cast(sum(net) OVER (PARTITION BY user_id ORDER BY month) AS {COST_TOTAL})"
    )
    balances = to_columns(
        closing=f"cast(balance + {cumulative_net} AS {COST_TOTAL})",
        opening=f"cast(closing - net AS {COST_TOTAL})",
    )
    return (
        movements.groupBy(
            "user_id", *named(month=f"trunc({to_local_date('at', zone)}, 'month')")
        )
        .agg(*named(**agg_exprs, net=net))
        .join(users.selectExpr("id AS user_id", "balance"), "user_id")
        .withColumns(balances)
        .select("user_id", "month", "opening", *_MOVEMENT_TYPES, "closing")
    )


def customer_statements(
    users: DataFrame, keys: DataFrame, usage: DataFrame, orders: DataFrame
) -> DataFrame:
    """Summarize each user's balance, API key counts, and lifetime usage, top-ups and redemptions."""
    key_aggs = named(total_keys="count(*)", active_keys="count_if(status = 'active')")
    usage_aggs = named(
        **sum_measures("requests", "tokens", "actual_cost", "total_duration_ms"),
        last_used_at="max(created_at)",
    )
    top_ups = orders.where("status = 'COMPLETED' AND order_type = 'balance'")
    codes = f"filter(coalesce(redemptions, array()), code -> {is_in('code.type', BALANCE_CODES)})"
    metrics = named(
        total_keys="coalesce(total_keys, 0)",
        active_keys="coalesce(active_keys, 0)",
        **zero_fill_measures("requests", "tokens", "actual_cost"),
        avg_duration_ms=ratio("total_duration_ms", "requests"),
        last_used_at="last_used_at",
        topped_up=f"cast(coalesce(paid, 0) AS {MONEY_TOTAL})",
        redeemed=array_sum(f"{codes}.value", MONEY_TOTAL),
    )
    return (
        users.withColumnRenamed("id", "user_id")
        .join(keys.groupBy("user_id").agg(*key_aggs), "user_id", "left")
        .join(usage.groupBy("user_id").agg(*usage_aggs), "user_id", "left")
        .join(
            top_ups.groupBy("user_id").agg(*named(paid="sum(amount)")),
            "user_id",
            "left",
        )
        .select("user_id", "email", "balance", *metrics)
    )
