"""The affiliate programme: inviters earn a rebate on their invitees' top-ups."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from meterflow.functions.clock import MINUTE, add_micros, span
from meterflow.functions.numbers import (
    AMOUNT_TOTAL,
    MONEY,
    MONEY_TOTAL,
    RATE,
    array_sum,
    clamp,
    total,
)
from meterflow.functions.sql import to_columns, holds, literal, named
from meterflow.functions.text import extract_or_null, mask_email
from meterflow.operators.commerce.orders import explode_audit_log
from meterflow.operators.primitives.joins import attach, look_up
from meterflow.operators.primitives.ordered import Slicing, with_sliding_sums
from meterflow.sources.scratch import checkpoint_dataframe

APPLIED = "AFFILIATE_REBATE_APPLIED"
SKIPPED = "AFFILIATE_REBATE_SKIPPED"
REBATE_HANDLED = holds(
    f"arrays_overlap(audit_log.action, {literal((APPLIED, SKIPPED))})"
)

# Maximum time difference between a historical ledger entry and its order's audit entry.
LINK_TOLERANCE = 10 * MINUTE


@dataclass(frozen=True)
class RebatePolicy:
    """Affiliate rebate settings. `default_percent` applies to inviters without a custom rate."""

    default_percent: Decimal = Decimal(20)
    earning_period: timedelta = timedelta(days=210)
    cap_per_invitee: Decimal = Decimal(100)
    freeze: timedelta = timedelta(hours=72)


def explode_ledger_entries(users: DataFrame) -> DataFrame:
    """Explode the users' affiliate ledgers into one row per entry, with the owner as `inviter_id`."""
    return users.selectExpr(
        "id AS inviter_id", "inline(array_compact(affiliate_ledger))"
    )


def get_accruals(users: DataFrame) -> DataFrame:
    """Return the rebate accrual ledger entries, with the source user as `invitee_id`."""
    return (
        explode_ledger_entries(users)
        .where("action = 'accrue'")
        .withColumnRenamed("source_user_id", "invitee_id")
    )


def filter_awaiting_rebate(orders: DataFrame) -> DataFrame:
    """Return completed top-ups with no rebate decision in their audit log."""
    top_ups = orders.where(
        "status = 'COMPLETED' AND order_type = 'balance' AND amount > 0 AND paid_at IS NOT NULL"
    )
    return top_ups.where(f"NOT {REBATE_HANDLED}").selectExpr(
        "id AS order_id", "user_id AS invitee_id", "amount", "paid_at"
    )


def compute_rebates(
    top_ups: DataFrame, users: DataFrame, accruals: DataFrame, policy: RebatePolicy
) -> DataFrame:
    """Compute the `rebate` for each top-up, or 0 if none is due. Existing `accruals` count toward the cap."""
    join_keys = ["inviter_id", "invitee_id"]
    percent = clamp(
        f"coalesce(rebate_rate_percent, {literal(policy.default_percent)})", 0, 100
    )
    full_rebate = f"cast(coalesce(if(paid_at <= earns_until, amount * percent * 0.01, NULL), 0) AS {MONEY})"
    earns_until = add_micros("created_at", span(policy.earning_period))
    uncapped_rebates = (
        look_up(
            top_ups,
            users,
            "invitee_id",
            inviter_id="inviter_id",
            earns_until=earns_until,
        )
        .transform(
            look_up,
            users.drop("inviter_id"),
            "inviter_id",
            percent=f"cast({percent} AS {RATE})",
        )
        .withColumns(to_columns(full_rebate=full_rebate))
    )
    slicing = Slicing.of(top_ups, ["invitee_id"], ["paid_at", "order_id"])
    running_totals = slicing.running(uncapped_rebates, sums={"offered": "full_rebate"})
    accrued_totals = accruals.groupBy(*join_keys).agg(*named(earned="sum(amount)"))
    remaining_cap = f"{literal(policy.cap_per_invitee)} - coalesce(earned, 0) - (offered - full_rebate)"
    rebate_cols = named(
        rebate=f"cast(greatest(least(full_rebate, {remaining_cap}), 0) AS {MONEY})",
        capped="rebate < full_rebate",
        frozen_until=add_micros("paid_at", span(policy.freeze)),
    )
    return attach(running_totals, accrued_totals, join_keys).select(
        "order_id", *join_keys, *rebate_cols, "paid_at"
    )


def match_accruals_to_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Match unlinked accruals to order audit entries, keeping only one-to-one matches.

    Audit entries and accruals are unioned, and matches are counted in a sliding time window per inviter, invitee
    and amount. This keeps the cost of a burst of identical top-ups linear rather than quadratic.
    """
    match_keys = ["inviter_id", "invitee_id", "amount"]
    audit_amount = extract_or_null(
        "detail", r'"rebateAmount"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?)'
    )
    # Ledger amounts have scale 8, so only the audit amount's floor and ceiling can differ from it by less than 1e-8.
    candidate_amounts = ", ".join(
        f"try_cast({round_func}(try_cast({audit_amount} AS decimal(38,25)), 8) AS {MONEY})"
        for round_func in ("floor", "ceil")
    )
    audits = (
        explode_audit_log(orders)
        .where(f"action = '{APPLIED}'")
        .transform(look_up, users, "user_id", "inner", inviter_id="inviter_id")
        .selectExpr(
            "*",
            "user_id AS invitee_id",
            f"explode(array_distinct(array({candidate_amounts}))) AS amount",
        )
        .select("order_id", *match_keys, "created_at")
    )
    unlinked = (
        get_accruals(users)
        .where("source_order_id IS NULL")
        .selectExpr("id AS ledger_id", *match_keys, "created_at")
    )
    events = checkpoint_dataframe(
        audits.unionByName(unlinked, allowMissingColumns=True).dropna(subset=match_keys)
    )
    sum_exprs = {
        "audits": "nvl2(order_id, 1, 0)",
        "entries": "nvl2(ledger_id, 1, 0)",
        "order_ids": "cast(order_id AS decimal(20,0))",
    }
    window_sums = checkpoint_dataframe(
        with_sliding_sums(
            events,
            match_keys,
            "created_at",
            sum_exprs,
            before=LINK_TOLERANCE,
            after=LINK_TOLERANCE,
        )
    )
    # If the window contains exactly one audit entry, the sum of order ids equals that entry's order id.
    matched_once = window_sums.where("ledger_id IS NOT NULL AND audits = 1").selectExpr(
        "ledger_id", "bigint(order_ids) AS order_id", *match_keys
    )
    matches_per_order = (
        window_sums.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*named(matches="sum(entries)"))
    )
    return (
        matched_once.join(
            matches_per_order.where("matches = 1"), "order_id", "left_semi"
        )
        .join(
            get_accruals(users).selectExpr("source_order_id AS order_id").distinct(),
            "order_id",
            "left_anti",
        )
        .select("ledger_id", "order_id", *match_keys)
    )


def summarize_inviters(users: DataFrame, now: datetime) -> DataFrame:
    """Return each inviter's invitee counts and earned, frozen, transferred and available rebate totals."""

    def sum_amount_where(condition: str) -> str:
        return array_sum(f"filter(ledger, entry -> {condition}).amount", MONEY_TOTAL)

    is_accrual = "entry.action = 'accrue'"
    source_user_ids = (
        f"array_compact(filter(ledger, entry -> {is_accrual}).source_user_id)"
    )
    metrics = named(
        invitees="coalesce(invited, 0)",
        rebated_invitees=f"bigint(size(array_distinct({source_user_ids})))",
        earned=sum_amount_where(is_accrual),
        frozen=sum_amount_where(
            f"{is_accrual} AND entry.frozen_until > {literal(now)}"
        ),
        transferred=sum_amount_where("entry.action = 'transfer'"),
        available=f"cast(earned - frozen - transferred AS {MONEY_TOTAL})",
    )
    invitee_counts = users.groupBy(*named(user_id="inviter_id")).agg(
        *named(invited="count(*)")
    )
    ledgers = users.selectExpr(
        "id AS user_id", "coalesce(affiliate_ledger, array()) AS ledger"
    )
    return (
        ledgers.join(invitee_counts, "user_id", "left")
        .where("invited > 0 OR size(ledger) > 0")
        .select("user_id", *metrics)
    )


def list_invitations(users: DataFrame, orders: DataFrame) -> DataFrame:
    """List invitations with the invitee's masked email, rebate count and total, and linked order amount."""
    join_keys = ["invitee_id", "inviter_id"]
    earnings = (
        get_accruals(users)
        .groupBy(*join_keys, "source_order_id")
        .agg(*named(rebates="count(*)", rebate_total="sum(amount)"))
        .transform(look_up, orders, "source_order_id", linked_amount="amount")
        .groupBy(*join_keys)
        .agg(
            *named(
                rebates="sum(rebates)",
                rebate_total="sum(rebate_total)",
                linked_amount="sum(linked_amount)",
            )
        )
    )
    output_cols = named(
        masked_email=mask_email("email"),
        rebates="coalesce(rebates, 0)",
        rebate_total=f"cast(coalesce(rebate_total, 0) AS {MONEY_TOTAL})",
        linked_amount=f"cast(coalesce(linked_amount, 0) AS {AMOUNT_TOTAL})",
    )
    invitees = look_up(
        users.selectExpr("id AS invitee_id", "inviter_id", "email"),
        users,
        "inviter_id",
        "left_semi",
    )
    return invitees.join(earnings, join_keys, "left").select(*join_keys, *output_cols)


def list_ledger_records(users: DataFrame, orders: DataFrame) -> DataFrame:
    """List accruals and transfers, enriched with inviter and invitee emails and any linked order."""
    entries = users.selectExpr(
        "id AS inviter_id", "email AS inviter_email", "inline(affiliate_ledger)"
    )
    order_cols = {
        "out_trade_no": "out_trade_no",
        "order_amount": "amount",
        "order_status": "status",
    }
    return (
        entries.where("action IN ('accrue', 'transfer')")
        .withColumnsRenamed(
            {
                "id": "ledger_id",
                "source_user_id": "invitee_id",
                "source_order_id": "order_id",
            }
        )
        .transform(look_up, users, "invitee_id", invitee_email="email")
        .transform(look_up, orders, "order_id", **order_cols)
        .select(
            "ledger_id",
            "action",
            "amount",
            "created_at",
            "inviter_id",
            "inviter_email",
            "invitee_id",
            "invitee_email",
            "order_id",
            *order_cols,
        )
    )


def append_ledger_entries(users: DataFrame, entries: DataFrame) -> DataFrame:
    """Append `entries` to the users' ledgers, filling missing columns with null. Transfers also credit the wallet."""
    aligned_entries = (
        explode_ledger_entries(users)
        .limit(0)
        .unionByName(entries, allowMissingColumns=True)
    )
    entry_fields = ", ".join(aligned_entries.columns[1:])
    entries_per_user = aligned_entries.groupBy(*named(id="inviter_id")).agg(
        *named(_entries=f"sort_array(collect_list(struct({entry_fields})))"),
        *named(_paid=total("amount", MONEY, "action = 'transfer'")),
    )
    updated_cols = to_columns(
        affiliate_ledger="coalesce(concat(affiliate_ledger, _entries), affiliate_ledger, _entries)",
        **{
            name: f"cast({name} + coalesce(_paid, 0) AS {MONEY})"
            for name in ("balance", "total_recharged")
        },
    )
    return (
        users.join(entries_per_user, "id", "left")
        .withColumns(updated_cols)
        .drop("_entries", "_paid")
    )
