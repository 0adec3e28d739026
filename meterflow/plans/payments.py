"""Jobs for payment orders and the affiliate programme."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import AS_OF, BUSINESS_ZONE
from meterflow.functions.clock import in_time_range
from meterflow.functions.numbers import AMOUNT, MONEY, MONEY_TOTAL
from meterflow.functions.sql import all_of, to_columns, columns_equal, literal, named
from meterflow.functions.text import search_condition
from meterflow.operators.commerce import orders, rebates
from meterflow.operators.commerce.rebates import RebatePolicy
from meterflow.operators.primitives.joins import look_up
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Transaction, Store, Table, open_store
from meterflow.sources.stored import USERS, assign_ids_after
from meterflow.sources.tables import live, read_current, read_table, read_tables

SUBSCRIPTION_EXPIRIES = Table("subscription_expiries", ("user_id", "group_id"))
REBATE_ACCRUALS = Table("rebate_accruals", ("order_id",))
REBATE_AUDIT = Table("rebate_audit", ("order_id",))
AFFILIATE_LEDGER = Table("affiliate_ledger", ("id",))


def revenue_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    zone: str = BUSINESS_ZONE,
    days: int = 30,
    top_payers: int = 10,
) -> DataFrame:
    """Report recent revenue: totals, the daily series, payment methods and top payers."""
    return orders.summarize_revenue(
        read_table(spark, data_dir, "payment_orders"), now, zone, days, top_payers
    )


def order_pricing(
    spark: SparkSession, data_dir: str, *, recharge_multiplier: Decimal = Decimal(1)
) -> DataFrame:
    """Compute each order's fee and amount due in its currency, plus the wallet credit for top-ups."""
    credit_expr = f"cast(if(order_type = 'balance', {orders.wallet_value('amount', recharge_multiplier)}, NULL) AS {AMOUNT})"
    priced = orders.with_fees(
        read_table(spark, data_dir, "payment_orders")
    ).withColumns(to_columns(credit=credit_expr))
    return priced.selectExpr(
        "id AS order_id", "currency", "fee", "due", "due_minor", "difference", "credit"
    )


def order_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's fee in its currency and return the orders whose charged amount does not match."""
    return order_pricing(spark, data_dir).where("difference <> 0").drop("credit")


def refund_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount returned through the payment provider and the wallet deduction for each refund."""
    return orders.compute_refunds(
        *read_tables(spark, data_dir, "payment_orders", "users")
    )


def payment_limit_usage(
    spark: SparkSession, data_dir: str, *, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Report daily payment volume per provider and user, and cancellation rates, as counted against payment limits."""
    return orders.limit_usage(read_table(spark, data_dir, "payment_orders"), zone)


def subscription_terms(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compute the term each paid subscription order starts or extends; upsert the latest expiry per user and group."""
    terms = checkpoint_dataframe(
        orders.compute_subscription_terms(read_table(spark, data_dir, "payment_orders"))
    )
    with open_store(spark, data_dir, store_dir).change() as txn:
        txn.upsert(
            SUBSCRIPTION_EXPIRIES,
            terms.groupBy("user_id", "group_id").agg(
                *named(expires_at="max(expires_at)")
            ),
        )
    return terms


def _append_ledger_entries(
    txn: Transaction, users: DataFrame, entries: DataFrame, unique_key: str
) -> None:
    (last_id,) = (
        rebates.explode_ledger_entries(users).selectExpr("coalesce(max(id), 0)").first()
    )
    txn.replace(
        USERS,
        rebates.append_ledger_entries(
            users, assign_ids_after(entries, last_id, unique_key)[0]
        ),
    )


def _accrue_rebates(store: Store, data_dir: str, policy: RebatePolicy) -> DataFrame:
    """Accrue and return rebates for top-ups with no audit entry, committing audit and ledger entries atomically."""
    all_orders, users = read_current(store, data_dir, "payment_orders", "users")
    top_ups = store.unseen(REBATE_AUDIT, rebates.filter_awaiting_rebate(all_orders))
    computed_rebates = checkpoint_dataframe(
        rebates.compute_rebates(top_ups, users, rebates.get_accruals(users), policy)
    )
    new_accruals = computed_rebates.where("rebate > 0")
    audit_columns = named(
        action=f"if(rebate > 0, '{rebates.APPLIED}', '{rebates.SKIPPED}')",
        operator="'system'",
        detail="to_json(named_struct('rebateAmount', rebate))",
        created_at="paid_at",
    )
    ledger_columns = named(
        action="'accrue'",
        amount="rebate",
        source_user_id="invitee_id",
        source_order_id="order_id",
        created_at="paid_at",
    )
    with store.change() as txn:
        txn.append(REBATE_ACCRUALS, new_accruals.drop("paid_at"))
        txn.append(REBATE_AUDIT, computed_rebates.select("order_id", *audit_columns))
        _append_ledger_entries(
            txn,
            users,
            new_accruals.select("inviter_id", "frozen_until", *ledger_columns),
            "source_order_id",
        )
    return new_accruals


def rebate_accrual(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: RebatePolicy = RebatePolicy(),
    store_dir: str | None = None,
) -> DataFrame:
    """Accrue rebates for unprocessed top-ups and return all stored accruals.

    New accruals are appended to the stored users' ledgers. Each processed order gets an audit entry in the same
    commit, so reruns are idempotent.
    """
    store = open_store(spark, data_dir, store_dir)
    _accrue_rebates(store, data_dir, policy)
    return store.read(REBATE_ACCRUALS)


def rebate_payout(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    policy: RebatePolicy = RebatePolicy(),
    store_dir: str | None = None,
) -> DataFrame:
    """Accrue new rebates, transfer all unfrozen rebates to the inviters' wallets, and return a summary per inviter.

    A transfer and its wallet credit update the user record atomically, so an interruption or rerun cannot pay twice.
    """
    store = open_store(spark, data_dir, store_dir)
    accruals_by_inviter = _accrue_rebates(store, data_dir, policy).groupBy(
        *named(user_id="inviter_id")
    )
    payable_inviters = rebates.summarize_inviters(live(store.read(USERS)), now).where(
        "available > 0"
    )
    payouts = checkpoint_dataframe(
        payable_inviters.select("user_id", *named(amount=f"cast(available AS {MONEY})"))
    )
    with store.change() as txn:
        transfers = payouts.select(
            *named(inviter_id="user_id", action="'transfer'", created_at=literal(now)),
            "amount",
        )
        _append_ledger_entries(txn, store.read(USERS), transfers, "inviter_id")
    run_metrics = named(
        new_rebates="coalesce(rebates, 0)",
        accrued=f"cast(coalesce(rebated, 0) AS {MONEY_TOTAL})",
        paid_out=f"cast(coalesce(amount, 0) AS {MONEY_TOTAL})",
    )
    wallet_columns = {
        name: f"cast({name} AS {MONEY_TOTAL})"
        for name in ("balance", "total_recharged")
    }
    return (
        look_up(
            rebates.summarize_inviters(store.read(USERS), now),
            store.read(USERS),
            "user_id",
            **wallet_columns,
        )
        .join(
            accruals_by_inviter.agg(*named(rebates="count(*)", rebated="sum(rebate)")),
            "user_id",
            "left",
        )
        .join(payouts, "user_id", "left")
        .select(
            "user_id",
            *run_metrics,
            "rebated_invitees",
            "earned",
            "frozen",
            "transferred",
            "available",
            *wallet_columns,
        )
    )


def rebate_ledger_backfill(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Backfill order IDs on legacy rebate entries with an unambiguous match; save the ledger and return the matches."""
    all_orders, users = read_tables(spark, data_dir, "payment_orders", "users")
    matches = checkpoint_dataframe(rebates.match_accruals_to_orders(all_orders, users))
    ledger = rebates.explode_ledger_entries(users).join(
        matches.selectExpr("ledger_id AS id", "order_id"), "id", "left"
    )
    backfilled = ledger.withColumns(
        to_columns(source_order_id="coalesce(source_order_id, order_id)")
    ).drop("order_id")
    open_store(spark, data_dir, store_dir).save(AFFILIATE_LEDGER, backfilled)
    return matches


def affiliate_overview(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Summarize each inviter's invitees and their earned, frozen, transferred and available rebates."""
    return rebates.summarize_inviters(read_table(spark, data_dir, "users"), now)


def invitee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invitation with the invitee's masked email, the rebates earned and their source orders."""
    return rebates.list_invitations(
        *read_tables(spark, data_dir, "users", "payment_orders")
    )


def affiliate_ledger_records(
    spark: SparkSession,
    data_dir: str,
    *,
    action: str | None = None,
    text: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """List rebates and transfers with their users and orders, filtered by action, text and end-inclusive time range."""
    records = rebates.list_ledger_records(
        *read_tables(spark, data_dir, "users", "payment_orders")
    )
    text_filter = search_condition(
        text, "inviter_email", "invitee_email", "out_trade_no"
    )
    return records.where(
        all_of(
            columns_equal(action=action),
            in_time_range("created_at", start, end, end_included=True),
            text_filter,
        )
    )
