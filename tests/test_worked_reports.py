"""Limit, revenue and reliability report tests with hand-computed results covering boundaries, ties and nulls."""

from datetime import date, timedelta
from decimal import Decimal as D

from meterflow.defaults import utc
from meterflow.operators.commerce.directory import DirectoryFilter
from meterflow.operators.reliability.alerts import build_notifications
from meterflow.operators.search import Page
from meterflow.plans import (
    accounts,
    customers,
    errors,
    ledgers,
    payments,
    reliability,
    usage,
)
from meterflow.streaming.thresholds import threshold_crossings_stream
from tests.support.compare import assert_rows, sorted_tuples
from tests.support.tables import at

NOW = utc(2025, 1, 10, 12)
TODAY = utc(2025, 1, 9, 16)
ONE_MICROSECOND = timedelta(microseconds=1)


def test_subscription_progress(spark, folder):
    subscriptions = [
        {"id": n, "group_id": 1, "status": "active", "expires_at": ts}
        for n, ts in ((1, NOW + ONE_MICROSECOND), (2, NOW))
    ]
    charges = [(TODAY - ONE_MICROSECOND, 5), (TODAY, 1), (TODAY, 2), (NOW, 100)]
    tables = folder(
        users=[{"subscriptions": subscriptions}],
        service_groups=[{"daily_limit_usd": 4, "weekly_limit_usd": 5}],
        usage_logs=[
            {"subscription_id": 1, "created_at": ts, "actual_cost": cost}
            for ts, cost in charges
        ],
    )
    assert sorted_tuples(ledgers.subscription_progress(spark, tables)) == [
        (1, "daily", 1, 3, 1, 75, utc(2025, 1, 10, 16)),
        (1, "weekly", 1, 8, 0, 100, utc(2025, 1, 15, 16)),
    ]


def test_threshold_crossings(spark, folder):
    threshold_fields = {
        "balance_notify_threshold": 40,
        "balance_notify_threshold_type": "percentage",
        "total_recharged": 20,
    }
    tables = folder(
        users=[{"balance": 10, **threshold_fields}, {"balance": 0}],
        api_keys=[{"quota": 3, "quota_used": 1}],
        usage_logs=[{}, {}, {"created_at": at(days=-1)}, {"user_id": 2}],
    )
    crossings_df = threshold_crossings_stream(spark, tables)
    expected = [("low_balance", 3, 8, 7), ("quota_exhausted", 2, 3, 3)]
    assert (
        sorted_tuples(crossings_df, "kind", "usage_id", "threshold", "value_after")
        == expected
    )


def test_revenue_dashboard(spark, folder):
    payment_rows = [
        (3, NOW - timedelta(days=30), 10),
        (2, TODAY, 9.99),
        (2, TODAY - ONE_MICROSECOND, 0.01),
        (4, NOW, 7),
        (4, None, 7),
    ]
    orders = [
        {"user_id": user_id, "paid_at": ts, "pay_amount": amount}
        for user_id, ts, amount in payment_rows
    ]
    revenue_df = payments.revenue_dashboard(
        spark, folder(payment_orders=[*orders, {"status": "PENDING"}]), top_payers=1
    )
    assert revenue_df.where("section = 'day'").count() == 30
    assert sorted_tuples(revenue_df.where("orders > 0")) == [
        ("day", "2025-01-09", 1, D("0.01"), D("0.01")),
        ("day", "2025-01-10", 1, D("9.99"), D("9.99")),
        ("method", "card", 3, 20, D("6.67")),
        ("payer", "2", 2, 10, 5),
        ("pending", "", 1, 10, 10),
        ("today", "", 1, D("9.99"), D("9.99")),
        ("total", "", 3, 20, D("6.67")),
    ]


def test_order_pricing(spark, folder):
    tables = folder(
        payment_orders=[
            {"amount": 10.01, "fee_rate": 1},
            {"order_type": "subscription"},
        ]
    )
    priced_df = payments.order_pricing(spark, tables, recharge_multiplier=D("0.5"))
    assert sorted_tuples(priced_df, "order_id", "fee", "credit") == [
        (1, D("0.11"), D("5.01")),
        (2, 0, None),
    ]
    assert sorted_tuples(
        payments.order_pricing(spark, tables, recharge_multiplier=D(0)), "credit"
    )[1] == (D("10.01"),)


def test_payment_limit_usage(spark, folder):
    timestamps = (at(), at(), at(days=1), None)
    cancellations = [
        {"action": "ORDER_CANCELLED", "operator": "user:1", "created_at": ts}
        for ts in timestamps
    ]
    orders = [
        {
            "provider_instance_id": "p",
            "created_at": at(hours=16),
            "paid_at": at(hours=16),
            "pay_amount": 11,
        },
        {"order_type": "subscription", "paid_at": at(), "pay_amount": 99},
        {
            "status": "CANCELLED",
            "provider_instance_id": "p",
            "audit_log": cancellations,
        },
    ]
    assert sorted_tuples(
        payments.payment_limit_usage(spark, folder(payment_orders=orders))
    ) == [
        ("cancel", "1", date(2025, 1, 6), 2, None),
        ("cancel", "1", date(2025, 1, 7), 3, None),
        ("provider", "p", date(2025, 1, 7), 1, 11),
        ("user", "1", date(2025, 1, 6), 2, 21),
    ]


def test_affiliate_overview(spark, folder):
    accruals = [
        (1, 2, NOW),
        (2, 2, NOW + ONE_MICROSECOND),
        (4, None, None),
        (None, 3, None),
    ]
    ledger = [
        {
            "action": "accrue",
            "amount": amount,
            "source_user_id": user_id,
            "frozen_until": ts,
        }
        for amount, user_id, ts in accruals
    ]
    ledger.append({"action": "transfer", "amount": 3})
    users = [{"affiliate_ledger": ledger}, {"inviter_id": 1, "deleted_at": at()}]
    assert sorted_tuples(payments.affiliate_overview(spark, folder(users=users))) == [
        (1, 1, 2, 7, 2, 3, 2)
    ]


def test_dashboard_totals(spark, folder):
    now = utc(2025, 1, 10, 11, 59, 30)
    timestamps = [
        TODAY - ONE_MICROSECOND,
        TODAY,
        *[now - timedelta(minutes=5)] * 6,
        now,
    ]
    tables = folder(
        usage_logs=[
            {"created_at": ts, "user_id": min(n, 2), "input_tokens": 2}
            for n, ts in enumerate(timestamps)
        ],
        users=[{}, {"created_at": TODAY}, {"deleted_at": at()}],
        api_keys=[{}, {"status": "disabled"}],
        accounts=[
            {"rate_limit_reset_at": now},
            {"status": "error", "overload_until": now + ONE_MICROSECOND},
        ],
    )
    assert sorted_tuples(usage.dashboard_totals(spark, tables)) == [
        (8, 16, 8, 7, 14, 7, 2, 1, 1, 2, 2, 1, 2, 1, 1, 1, 0, 1)
    ]


def test_concurrency_peaks(spark, folder):
    request_timings = [(1, 1000), (2, 1000), (3, 1500), (9, 1000), (9, 1000), (2, None)]
    usage_logs = [
        {"created_at": at(seconds=end), "duration_ms": duration_ms}
        for end, duration_ms in request_timings
    ]
    assert sorted_tuples(
        accounts.concurrency_peaks(
            spark, folder(usage_logs=usage_logs, accounts=[{"concurrency": 1}])
        )
    ) == [
        ("account", 1, 2, at(seconds=1.5), 1, 200),
        ("user", 1, 2, at(seconds=1.5), None, None),
    ]


def test_platform_load(spark, folder):
    samples = [
        (1, NOW, 9, 9),
        (1, NOW, 3, 2),
        (1, NOW + ONE_MICROSECOND, 7, 7),
        (2, at(), 1, None),
        (4, NOW, 5, 5),
    ]
    fields = ("account_id", "sampled_at", "in_flight", "waiting")
    tables = folder(
        accounts=[
            {"group_ids": [1, 1]},
            {"concurrency": 5},
            {"platform": "borea"},
            {"deleted_at": at()},
        ],
        gauge_samples=[
            {"kind": "account", **dict(zip(fields, sample))} for sample in samples
        ],
    )
    assert sorted_tuples(accounts.platform_load(spark, tables)) == [
        ("group", "1", 1, 3, 2, 3, 100),
        ("platform", "aster", 2, 4, 2, 8, 50),
        ("platform", "borea", 1, 0, 0, 3, 0),
    ]


def test_account_scorecard(spark, folder):
    tables = folder(
        accounts=[{"priority": 10}, {"priority": 20}, {"priority": 20}],
        usage_logs=[
            {"first_token_ms": 100},
            {"first_token_ms": 200},
            {"account_id": 2, "first_token_ms": 500},
        ],
        error_logs=[
            {"account_id": 1, "status_code": 400},
            {"account_id": 2, "status_code": 399},
        ],
    )
    expected = [
        (1, "aster", 0.8, 120, 3.84),
        (2, "aster", 1, 500, 2.5),
        (3, "aster", 1, None, 2.75),
    ]
    assert_rows(accounts.account_scorecard(spark, tables), expected)


def test_alert_notifications(spark):
    fired_alerts = [
        (" p0 ", 0),
        (None, 0),
        ("P1", 0),
        ("P1", 0),
        ("P1", 60),
        ("P0", 120),
        ("P0", 180),
    ]
    rows = [
        (rule_id, severity, at(minutes=minute))
        for rule_id, (severity, minute) in enumerate(fired_alerts)
    ]
    alerts_df = spark.createDataFrame(
        rows, "rule_id long, severity string, fired_at timestamp"
    )
    outcomes = sorted_tuples(
        build_notifications(alerts_df, "warning", [(at(hours=2), at(hours=3))], 2),
        "rule_id",
        "outcome",
    )
    assert outcomes == list(
        enumerate(
            ["sent", "below_minimum", "sent", "rate_limited", "sent", "muted", "sent"]
        )
    )


def test_upstream_error_links(spark, folder):
    provider_error = {
        "error_owner": "provider",
        "request_id": "r",
        "client_request_id": "c",
    }
    error_logs = [
        {**provider_error, "status_code": 400, "account_id": 1},
        {**provider_error, "status_code": 399},
        {"status_code": 500, "request_id": " ", "client_request_id": " c "},
        {"status_code": 500, "request_id": "R", "client_request_id": "c"},
    ]
    expected = [(1, "request_id", 1, 0, 2), (3, "client_request_id", 2, 1, 2)]
    assert (
        sorted_tuples(errors.upstream_error_links(spark, folder(error_logs=error_logs)))
        == expected
    )


def test_traffic_trend(spark, folder):
    attempts = [
        {"kind": kind} for kind in ("failover:x", "failover", " failover", None)
    ]
    recovered_error = {
        "status_code": 200,
        "upstream_status_code": 429,
        "error_owner": "provider",
    }
    recovered_error["upstream_errors"] = attempts
    tables = folder(
        usage_logs=[
            {"created_at": ts, "input_tokens": 3}
            for ts in (NOW, NOW + timedelta(hours=1))
        ],
        error_logs=[
            {"created_at": NOW, **row}
            for row in (recovered_error, {"status_code": 400})
        ],
    )
    trend_df = reliability.traffic_trend(spark, tables).where("bucket_seconds = 60")
    assert trend_df.count() == 120
    assert sorted_tuples(trend_df.where("requests > 0")) == [
        (60, NOW, 2, 3, 1, 0, 1, 1, 0, 0, 2, 1, 0, D("0.1"))
    ]


def test_entity_search_lists_codes_and_overrides_with_pagination(spark, folder):
    codes = [{"code": code, "type": "promo"} for code in ("B", "A", "C")]
    tables = folder(
        users=[
            {
                "redemptions": codes,
                "group_overrides": [{"group_id": 4, "rate_multiplier": 2}],
            }
        ]
    )
    page = Page(2, 2, "name", descending=False)
    codes_df = customers.entity_search(
        spark, tables, where=DirectoryFilter(kind="code"), page=page
    )
    assert sorted_tuples(codes_df, "name", "position", "total") == [("C", 3, 3)]
    overrides_df = customers.entity_search(
        spark, tables, where=DirectoryFilter(group_id=4)
    )
    assert sorted_tuples(overrides_df, "kind", "detail") == [("override", "2.0000")]
