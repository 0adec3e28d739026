"""Payment orders: revenue, fees, refunds, payment limits and the subscription terms that orders grant."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from meterflow.defaults import utc
from meterflow.functions.clock import DAY, to_local_date, local_date, in_time_range
from meterflow.functions.numbers import (
    AMOUNT,
    AMOUNT_TOTAL,
    MONEY,
    rounded_ratio,
    total,
)
from meterflow.functions.sql import (
    to_columns,
    explode_structs,
    first_label,
    holds,
    literal,
    named,
    is_in,
    named_struct,
    to_micros,
)
from meterflow.functions.text import trim_to_null
from meterflow.operators.primitives.joins import look_up
from meterflow.operators.primitives.ordered import Slicing, with_sliding_sums
from meterflow.sources.tables import live, create_settings_table

PAID_STATUSES = ("COMPLETED", "PAID", "RECHARGING")

DEFAULT_CURRENCY = "CNY"
# Currencies with zero or three decimal places; all others have two.
ZERO_DECIMAL_CURRENCIES = (
    "BIF CLP DJF GNF ISK JPY KMF KRW MGA PYG RWF UGX VND VUV XAF XOF XPF".split()
)
THREE_DECIMAL_CURRENCIES = "BHD IQD JOD KWD LYD OMR TND".split()
# Zero-decimal currencies that payment providers still expect in hundredths.
TWO_DECIMAL_OVERRIDES = ("ISK", "UGX")

DEFAULT_TERM_DAYS = 30
MAX_TERM_DAYS = 36_500
MAX_EXPIRY = utc(2099, 12, 31, 23, 59, 59)

_IS_PAID = is_in("status", PAID_STATUSES)
_CURRENCY_AMOUNT_TYPE = "decimal(21,3)"


def summarize_revenue(
    orders: DataFrame, now: datetime, zone: str, days: int, num_top_payers: int
) -> DataFrame:
    """Summarize revenue for the last `days` days by section: total, today, pending, day, method and top payers."""
    today = local_date(now, zone)
    report_dates = [today - timedelta(days=offset) for offset in range(days)]
    paid_in_period = (
        f"{_IS_PAID} AND {in_time_range('paid_at', now - timedelta(days=days), now)}"
    )
    paid_orders = orders.where(paid_in_period).selectExpr(
        "*", f"{to_local_date('paid_at', zone)} AS day"
    )
    metrics = named(orders="count(*)", amount="sum(pay_amount)")
    sections = explode_structs(
        named_struct(section="'total'", label="''"),
        named_struct(section="'today'", label=f"if(day = {literal(today)}, '', NULL)"),
        named_struct(
            section="'day'",
            label=f"if(day >= {literal(report_dates[-1])}, string(day), NULL)",
        ),
        named_struct(section="'method'", label="payment_type"),
    )
    subtotals = (
        paid_orders.groupBy("day", "payment_type")
        .agg(*metrics)
        .selectExpr(sections, "orders", "amount")
    )
    top_payers = (
        paid_orders.groupBy("user_id")
        .agg(*metrics)
        .orderBy(desc("amount"), "user_id")
        .limit(num_top_payers)
    )
    pending = orders.where("status = 'PENDING'").agg(*metrics)
    required_rows = [{"section": name, "label": ""} for name in ("total", "today")] + [
        {"section": "day", "label": day} for day in report_dates
    ]
    return (
        subtotals.where("label IS NOT NULL")
        .union(top_payers.selectExpr("'payer'", "string(user_id)", "orders", "amount"))
        .union(pending.selectExpr("'pending'", "''", "orders", "amount"))
        .unionByName(
            create_settings_table(
                orders.sparkSession, required_rows, "section string, label string"
            ),
            allowMissingColumns=True,
        )
        .groupBy("section", "label")
        .agg(*named(orders=total("orders"), amount=total("amount", AMOUNT_TOTAL)))
        .withColumns(
            to_columns(
                average=rounded_ratio("bigint(100 * amount)", "100 * orders", 20, 2)
            )
        )
    )


def _with_currency(orders: DataFrame) -> DataFrame:
    """Normalize `currency` and add `minor_units`, the number of minor units per major unit."""
    unit_conditions = {
        1: is_in("currency", ZERO_DECIMAL_CURRENCIES),
        1000: is_in("currency", THREE_DECIMAL_CURRENCIES),
    }
    normalized = orders.withColumns(
        to_columns(
            currency=f"upper(coalesce({trim_to_null('currency')}, '{DEFAULT_CURRENCY}'))"
        )
    )
    return normalized.withColumns(
        to_columns(
            minor_units=f"cast({first_label(unit_conditions, 100)} AS decimal(4,0))"
        )
    )


def _to_major_units(minor_amount: str) -> str:
    return f"cast(cast({minor_amount} AS decimal(24,0)) / minor_units AS {_CURRENCY_AMOUNT_TYPE})"


def with_fees(orders: DataFrame) -> DataFrame:
    """Add the `fee`, rounded up to a whole minor unit, the amount `due`, and its `difference` from what was charged."""
    exact_fee = "abs(amount) * greatest(fee_rate, 0.0) * cast(minor_units * 0.01 AS decimal(4,2))"
    return _with_currency(orders).withColumns(
        to_columns(
            fee=_to_major_units(
                f"if(amount < 0, -ceil({exact_fee}), ceil({exact_fee}))"
            ),
            due=_to_major_units("(amount + fee) * minor_units"),
            due_minor=f"bigint(due * if({is_in('currency', TWO_DECIMAL_OVERRIDES)}, 100, minor_units))",
            difference=f"cast(pay_amount - round(due, 2) AS {AMOUNT})",
        )
    )


def wallet_value(amount: str, recharge_multiplier: Decimal) -> str:
    """Return SQL for a top-up's wallet credit, rounded to the cent. A non-positive multiplier is treated as 1."""
    return f"round({amount} * {literal(Decimal(str(recharge_multiplier if recharge_multiplier > 0 else 1)))}, 2)"


def compute_refunds(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each refunded order's provider refund, including the fee, and the clawback from the buyer's wallet."""
    refunded = _with_currency(
        orders.where("amount > 0 AND pay_amount > 0 AND refund_amount > 0")
    )
    # Integer division rounds the prorated refund half up in one step; decimal division would round twice.
    prorated_refund = (
        "(2 * pay_amount * refund_amount * minor_units + amount) div (2 * amount)"
    )
    refund_columns = named(
        is_full="abs(refund_amount - amount) <= if(minor_units = 1000, 0.0005, 0.01)",
        provider_refund=_to_major_units(
            f"if(is_full, pay_amount * minor_units, {prorated_refund})"
        ),
        clawback=f"cast(if(order_type = 'subscription', 0, least(refund_amount, greatest(balance, 0))) AS {MONEY})",
    )
    with_balance = look_up(refunded, live(users), "user_id", balance="balance")
    return with_balance.select(
        *named(order_id="id"), "user_id", "currency", *refund_columns
    )


def explode_audit_log(orders: DataFrame) -> DataFrame:
    """Return one row per audit log entry, with its `order_id`, `user_id` and 1-based `position`."""
    entries = orders.selectExpr(
        "id AS order_id", "user_id", "posexplode(audit_log) AS (index, entry)"
    )
    return entries.selectExpr("order_id", "user_id", "index + 1 AS position", "entry.*")


def deduplicate_audit_log(orders: DataFrame) -> DataFrame:
    """Keep the first `audit_log` entry for each action, and list the duplicates with their positions in `repeats`."""
    is_duplicate = holds("array_position(audit_log.action, entry.action) <= index")
    duplicate = named_struct(
        position="index + 1", action="entry.action", created_at="entry.created_at"
    )
    return orders.withColumns(
        to_columns(
            repeats=f"array_compact(transform(audit_log, (entry, index) -> if({is_duplicate}, {duplicate}, NULL)))",
            audit_log=f"filter(audit_log, (entry, index) -> NOT {is_duplicate})",
        )
    )


def limit_usage(orders: DataFrame, zone: str) -> DataFrame:
    """Compute daily volume per provider and per user, and each user's peak cancellations in a sliding 24-hour window."""
    scopes = explode_structs(
        named_struct(
            scope="'provider'",
            subject=f"if({_IS_PAID} OR status = 'PENDING', provider_instance_id, NULL)",
            day=to_local_date("created_at", zone),
            volume="pay_amount",
        ),
        named_struct(
            scope="'user'",
            subject=f"if({_IS_PAID} AND paid_at IS NOT NULL, string(user_id), NULL)",
            day=to_local_date("paid_at"),
            volume="if(order_type = 'balance', pay_amount, amount)",
        ),
    )
    volumes = (
        orders.selectExpr(scopes)
        .where("subject IS NOT NULL")
        .groupBy("scope", "subject", "day")
        .agg(*named(uses="count(*)", volume=total("volume", AMOUNT_TOTAL)))
    )
    cancellations = (
        explode_audit_log(orders)
        .where("action = 'ORDER_CANCELLED' AND operator = concat('user:', user_id)")
        .select("user_id", "order_id", "created_at")
        .transform(
            with_sliding_sums, ["user_id"], "created_at", {"recent": "1"}, before=DAY
        )
        .groupBy(
            *named(
                scope="'cancel'",
                subject="string(user_id)",
                day=to_local_date("created_at"),
            )
        )
        .agg(*named(uses="max(recent)"))
    )
    return volumes.unionByName(cancellations, allowMissingColumns=True)


def compute_subscription_terms(orders: DataFrame) -> DataFrame:
    """Compute the expiry after each paid subscription order, and whether the order extended an active term.

    The expiry is the cumulative days granted plus the maximum so far of (payment time - days granted before it). This
    needs only a running sum and a running maximum, so grants do not have to be processed sequentially.
    """
    term_days = f"if(subscription_days > 0, least(subscription_days, {MAX_TERM_DAYS}), {DEFAULT_TERM_DAYS})"
    grants = (
        orders.where("status = 'COMPLETED' AND order_type = 'subscription'")
        .where("subscription_group_id IS NOT NULL AND paid_at IS NOT NULL")
        .withColumnsRenamed({"id": "order_id", "subscription_group_id": "group_id"})
        .select(
            "order_id",
            "user_id",
            "group_id",
            *named(days=term_days, paid="unix_micros(paid_at)"),
        )
    )
    slicing = Slicing.of(grants, ["user_id", "group_id"], ["paid", "order_id"])
    day_micros = f"{DAY}BD"
    max_expiry_micros = to_micros(MAX_EXPIRY)
    with_cumulative_days = slicing.running(grants, sums={"granted": "days"})
    with_origin = slicing.running(
        with_cumulative_days,
        maxima={"origin": f"paid - (granted - days) * {day_micros}"},
    )
    term_columns = named(
        extended=f"least(origin + (granted - days) * {day_micros}, {max_expiry_micros}) > paid",
        expires_at=f"timestamp_micros(bigint(least(origin + granted * {day_micros}, {max_expiry_micros})))",
    )
    return with_origin.select("order_id", "user_id", "group_id", "days", *term_columns)
