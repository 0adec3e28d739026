"""Tests for account quotas and wallet statements against hand-calculated results."""

from datetime import date
from decimal import Decimal

from meterflow.defaults import utc
from meterflow.plans import ledgers
from tests.support.compare import sorted_tuples
from tests.support.tables import at


def test_quota_check_compares_spend_at_full_precision(spark, folder):
    costs = [(0.9999999999, 1), (0.0000000001, 0.9999), (0.0000000001, 0.0001)]
    usage_rows = [
        {
            "total_cost": cost,
            "account_rate_multiplier": multiplier,
            "created_at": at(minutes=minute),
        }
        for minute, (cost, multiplier) in enumerate(costs)
    ]
    periods_df = ledgers.account_quota_periods(
        spark, folder(usage_logs=usage_rows, accounts=[{"quota_daily_limit": 1}])
    )
    assert sorted_tuples(periods_df, "spent", "reached_at") == [(1, at(minutes=2))]


def test_quota_warnings_fire_once_per_period_and_threshold(spark, folder, store_dir):
    notify_settings = {
        "account_id": 1,
        "quota_notify_threshold": 25,
        "quota_notify_threshold_type": "percentage",
    }
    input_dir = folder(
        accounts=[
            {"quota_weekly_limit": 4, "quota_reset_mode": "fixed"},
            {"quota_daily_limit": 1, "deleted_at": at()},
        ],
        service_settings=[
            {**notify_settings, "quota_total_limit": 8},
            {**notify_settings, "quota_total_limit": 1},
        ],
        usage_logs=[
            {"total_cost": 2},
            {},
            {"total_cost": 4, "created_at": at(days=2)},
            {"account_id": 2},
        ],
    )
    for _ in range(2):
        warnings_df = ledgers.account_quota_warnings(
            spark, input_dir, weekday=2, store_dir=store_dir
        )
    assert sorted_tuples(
        warnings_df, "period", "period_start", "kind", "usage_id", "threshold", "spent"
    ) == [
        ("total", at(), "warning", 3, 6, 7),
        ("weekly", at(days=-5), "warning", 2, 3, 3),
        ("weekly", at(days=2), "exhausted", 3, 4, 4),
        ("weekly", at(days=2), "warning", 3, 3, 4),
    ]


def test_wallet_statements_close_at_local_midnight_and_apply_recharge_multiplier(
    spark, folder
):
    february_start = utc(2025, 1, 31, 16)
    redemptions = [
        {"type": "promo", "value": 5, "used_at": at()},
        {"type": "concurrency", "value": 9, "used_at": at()},
    ]
    input_dir = folder(
        users=[{"redemptions": [*redemptions, {"type": "balance", "value": 9}]}, {}],
        payment_orders=[
            {
                "amount": 10.01,
                "refund_amount": 1,
                "status": "REFUNDED",
                "paid_at": at(),
            },
            {},
        ],
        usage_logs=[
            {"created_at": february_start, "actual_cost": 200},
            {"billing_type": 1, "subscription_id": 1},
        ],
    )
    assert sorted_tuples(
        ledgers.wallet_statements(spark, input_dir, recharge_multiplier=Decimal("0.5"))
    ) == [
        (1, date(2025, 1, 1), 100, Decimal("5.01"), 0.5, 5, 0, 0, Decimal("109.51")),
        (1, date(2025, 2, 1), Decimal("109.51"), 0, 0, 0, 0, 200, Decimal("-90.49")),
    ]


def test_admission_uses_per_account_rate_limits(spark, folder):
    limits = [
        {"base_rpm": 3},
        {"base_rpm": 2},
        {"base_rpm": 2, "rpm_strategy": "sticky_exempt"},
        {"base_rpm": 0},
    ]
    input_dir = folder(
        accounts=[{}] * 5,
        service_settings=[
            {"account_id": n, "rpm_sticky_buffer": 1, **overrides}
            for n, overrides in enumerate(limits, 1)
        ],
        usage_logs=[{"account_id": n} for n in range(1, 6)] * 3,
    )
    admissions = sorted_tuples(
        ledgers.account_admission(spark, input_dir, now=at(), base_rpm=1),
        "account_id",
        "admission",
    )
    assert admissions == list(
        enumerate(["sticky_only", "closed", "sticky_only", "open", "sticky_only"], 1)
    )
