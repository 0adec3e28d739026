"""Edge-case tests for orders, rebates, expiry and announcement audiences."""

from decimal import Decimal

from meterflow.operators.commerce.directory import DirectoryFilter
from meterflow.operators.commerce.orders import MAX_EXPIRY
from meterflow.operators.commerce.rebates import APPLIED, SKIPPED
from meterflow.plans import payments
from meterflow.plans.customers import (
    announcement_audience,
    entity_search,
    expiry_sweep,
    promo_code_status,
)
from meterflow.sources.store import Store
from meterflow.sources.stored import ORDERS, USERS
from tests.support.compare import sorted_tuples
from tests.support.tables import START, at


def test_fees_round_up_to_currency_minor_unit(spark, folder):
    orders = [
        {"amount": 100.01, "fee_rate": 0.01, "currency": code}
        for code in (None, " isk ", "JPY", "KWD")
    ]
    audit_rows = sorted_tuples(
        payments.order_fee_audit(spark, folder(payment_orders=orders)),
        "currency",
        "fee",
        "due_minor",
    )
    assert audit_rows == [
        ("CNY", Decimal("0.02"), 10003),
        ("ISK", 1, 10100),
        ("JPY", 1, 101),
        ("KWD", Decimal("0.011"), 100021),
    ]


def test_refund_is_rounded_only_once(spark, folder):
    just_under_half_a_cent = {
        "amount": 1_000_000.01,
        "pay_amount": 500_000,
        "refund_amount": 0.01,
    }
    orders = [
        just_under_half_a_cent,
        {"amount": 2, "pay_amount": 2.01, "refund_amount": 1},
    ]
    refunds_df = payments.refund_proration(
        spark, folder(payment_orders=orders, users=[{"balance": 0.5}])
    )
    assert sorted_tuples(refunds_df, "provider_refund", "clawback") == [
        (0, Decimal("0.01")),
        (Decimal("1.01"), 0.5),
    ]


def test_subscription_terms_extend_restart_and_cap_at_max_expiry(
    spark, folder, store_dir
):
    subscription_order = {"order_type": "subscription", "subscription_group_id": 1}
    long_term_orders = [
        {**subscription_order, "paid_at": at(days=99), "subscription_days": 99_999}
    ] * 4000
    tables = folder(
        payment_orders=[
            {**subscription_order, "paid_at": at(days=days)} for days in (0, 29, 60)
        ]
        + long_term_orders
    )
    terms_df = payments.subscription_terms(spark, tables, store_dir=store_dir).where(
        "order_id <= 3"
    )
    assert sorted_tuples(terms_df, "expires_at", "extended") == [
        (at(days=30), False),
        (at(days=60), True),
        (at(days=90), False),
    ]
    assert sorted_tuples(
        Store(spark, store_dir).read(payments.SUBSCRIPTION_EXPIRIES)
    ) == [(1, 1, MAX_EXPIRY)]


def test_rebate_cap_is_enforced_across_runs(spark, folder, store_dir):
    users = [
        {
            "affiliate_ledger": [
                {"id": 1, "action": "accrue", "amount": 50, "source_user_id": 2}
            ]
        },
        {"inviter_id": 1},
    ]

    def run_accrual(order_count):
        tables = folder(
            users=users,
            payment_orders=[{"user_id": 2, "amount": 200, "paid_at": START}]
            * order_count,
        )
        return sorted_tuples(
            payments.rebate_accrual(spark, tables, store_dir=store_dir),
            "order_id",
            "rebate",
            "capped",
        )

    assert run_accrual(1) == [(1, 40, False)]
    assert run_accrual(3) == run_accrual(3) == [(1, 40, False), (2, 10, True)]
    audit_df = Store(spark, store_dir).read(payments.REBATE_AUDIT)
    assert sorted_tuples(audit_df, "order_id", "action") == [
        (1, APPLIED),
        (2, APPLIED),
        (3, SKIPPED),
    ]


def test_backfill_links_only_unambiguous_ledger_entries_to_orders(
    spark, folder, store_dir
):
    def make_order(minutes):
        return {
            "user_id": 2,
            "audit_log": [
                {
                    "action": APPLIED,
                    "detail": '{"rebateAmount" : 2.000000009}',
                    "created_at": at(minutes=minutes),
                }
            ],
        }

    ledger = [
        {
            "id": ledger_id,
            "action": "accrue",
            "amount": 2,
            "source_user_id": 2,
            "created_at": at(minutes=minutes),
        }
        for ledger_id, minutes in enumerate((10, 100, 101, 200, 311), 1)
    ]
    tables = folder(
        users=[{"affiliate_ledger": ledger}, {"inviter_id": 1}],
        payment_orders=list(map(make_order, (0, 100, 195, 205, 300))),
    )
    assert sorted_tuples(
        payments.rebate_ledger_backfill(spark, tables, store_dir=store_dir),
        "ledger_id",
        "order_id",
    ) == [(1, 1)]
    stored_df = Store(spark, store_dir).read(payments.AFFILIATE_LEDGER)
    assert sorted_tuples(stored_df, "id", "source_order_id") == [
        (1, 1),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_expiry_sweep_updates_due_records_idempotently(spark, folder, store_dir):
    subscriptions = [
        {"id": 1, "status": "active", "expires_at": START},
        {"id": 2, "status": "active"},
    ]
    tables = folder(
        users=[{"subscriptions": subscriptions}],
        payment_orders=[{"status": "PENDING"}, {"status": "PAID"}],
        accounts=[
            {"expires_at": START, "auto_pause_on_expired": True},
            {"expires_at": START},
        ],
    )
    run_results = [
        sorted_tuples(
            expiry_sweep(spark, tables, now=START, store_dir=store_dir), "kind", "id"
        )
        for _ in range(2)
    ]
    assert run_results == [[("account", 1), ("order", 1), ("subscription", 1)], []]
    store = Store(spark, store_dir)
    assert sorted_tuples(store.read(USERS).select("subscriptions.status")) == [
        (["expired", "active"],)
    ]
    assert sorted_tuples(store.read(ORDERS).select("status", "audit_log.action")) == [
        ("EXPIRED", ["ORDER_EXPIRED"]),
        ("PAID", None),
    ]


def test_announcements_target_users_matching_any_condition_group(spark, folder):
    subscription = {
        "id": 1,
        "group_id": 1,
        "status": "active",
        "expires_at": at(days=1),
    }
    users = [
        {"balance": 0, "subscriptions": [subscription]},
        {"balance": 10},
        {"deleted_at": START},
    ]
    targeting_rules = [
        [],
        [[]],
        [
            [{"operator": "==", "amount": 10}],
            [{"group_ids": [1]}, {"operator": "<", "amount": 1}],
        ],
        [[{"platforms": ["borea"]}]],
    ]
    tables = folder(
        users=users,
        service_groups=[{}],
        announcements=[{"alternatives": rule} for rule in targeting_rules],
        announcement_reads=[
            {"announcement_id": 3, "user_id": 2, "read_at": at(hours=hours)}
            for hours in (2, 1)
        ],
    )
    expected = [
        (1, 1, 0, None),
        (1, 2, 0, None),
        (3, 1, 2, None),
        (3, 2, 1, at(hours=1)),
    ]
    assert sorted_tuples(announcement_audience(spark, tables, now=START)) == expected


def test_promo_code_status_reflects_expiry_usage_limit_and_enabled_flag(spark, folder):
    redemption = {"code": " full ", "type": "promo", "value": 2, "used_at": START}
    promo_codes = [
        {"code": "Full", "max_uses": 2},
        {"code": "OFF", "enabled": False},
        {"code": "OLD", "expires_at": at(days=-1)},
        {"code": "NEW"},
    ]
    status_df = promo_code_status(
        spark,
        folder(promo_codes=promo_codes, users=[{"redemptions": [redemption] * 2}]),
        now=START,
    )
    expected = [
        ("FULL", 2, 1, "used_up"),
        ("NEW", 0, 0, "active"),
        ("OFF", 0, 0, "disabled"),
        ("OLD", 0, 0, "expired"),
    ]
    assert sorted_tuples(status_df, "code", "uses", "redeemers", "status") == expected


def test_entity_search_treats_lapsed_subscriptions_as_expired(spark, folder):
    lapsed_subscription = {
        "id": 7,
        "group_id": 3,
        "status": "active",
        "expires_at": START,
    }
    tables = folder(
        users=[{"subscriptions": [lapsed_subscription]}],
        accounts=[{"name": "Main Line", "group_ids": [3]}, {}],
    )

    def get_matching_entity_keys(**filters):
        return sorted_tuples(
            entity_search(spark, tables, where=DirectoryFilter(**filters)), "kind", "id"
        )

    assert get_matching_entity_keys(status="expired") == [("subscription", 7)]
    assert get_matching_entity_keys(group_id=3) == [("account", 1), ("subscription", 7)]
    assert get_matching_entity_keys(kind="account", text="MAIN") == [("account", 1)]
