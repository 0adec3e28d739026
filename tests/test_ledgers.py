"""Boundary tests for charge deduplication, spend windows, quotas and rate limits."""

from decimal import Decimal

from meterflow.defaults import utc
from meterflow.jobs import expected_sql
from meterflow.plans import ledgers
from meterflow.sources.store import Store
from tests.support.compare import assert_matches_sql, sorted_tuples
from tests.support.tables import START, at


def test_charge_outcomes_match_sql(spark, data_dir):
    assert_matches_sql(
        ledgers.charge_dedup(spark, data_dir).drop("fingerprint"),
        expected_sql("charge_outcomes"),
        data_dir,
    )


def test_fingerprints_match_only_for_equivalent_charges(spark, folder):
    equivalent = [
        {"model": "a|b"},
        {"model": " a|b ", "service_tier": "", "subscription_id": 0, "duration_ms": 9},
    ]
    different = [
        {"model": "a", "service_tier": "b"},
        {"model": "a|b", "api_key_id": 2},
        {"model": "a|b", "image_count": 1},
    ]
    outcomes_df = ledgers.charge_dedup(
        spark,
        folder(
            usage_events=[
                {**event, "request_id": "r"} for event in equivalent + different
            ]
        ),
    )
    _, outcomes, fingerprints = zip(
        *sorted_tuples(outcomes_df, "event_id", "outcome", "fingerprint")
    )
    assert outcomes == ("applied", "duplicate", "conflict", "applied", "conflict")
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


def test_closing_totals_may_be_negative(spark, folder, store_dir):
    logs = [
        {"actual_cost": 1.25},
        {"actual_cost": 100, "billing_type": 1},
        {"billing_type": 1, "subscription_id": 7},
    ]
    ledgers.wallet_settlement(
        spark, folder(users=[{"balance": 100}], usage_logs=logs), store_dir=store_dir
    )
    totals_df = Store(spark, store_dir).read(ledgers.CLOSING_TOTALS)
    assert sorted_tuples(totals_df) == [
        ("subscription", 7, 1, 1, None),
        ("wallet", 1, 2, 101.25, -1.25),
    ]


def test_quota_is_exhausted_when_usage_equals_limit(spark, folder):
    keys = [{"quota": 3, "quota_used": 1}, {"quota": 1, "quota_used": 1}]
    exhausted_df = ledgers.key_quota_exhaustion(
        spark, folder(api_keys=keys, usage_logs=[{}, {}, {}, {"api_key_id": 2}])
    )
    assert sorted_tuples(exhausted_df) == [(1, 2, START, 3, 1, 1)]


def test_five_hour_window_is_not_extended_by_activity(spark, folder):
    tables = folder(
        api_keys=[{"rate_limit_5h": 2}],
        usage_logs=[{"created_at": at(hours=hours)} for hours in (0, 4, 5, 9, 11)],
    )
    windows_df = ledgers.key_spend_windows(spark, tables).where("period = '5h'")
    assert sorted_tuples(windows_df, "window_start", "limit_reached") == [
        (START, True),
        (at(hours=5), True),
        (at(hours=11), False),
    ]


def test_fixed_quota_resets_handle_dst_transitions(spark, folder):
    schedule = {
        "quota_daily_limit": 9,
        "quota_reset_mode": "fixed",
        "quota_reset_timezone": "America/Los_Angeles",
    }
    repeated_hour = utc(2024, 11, 3, 9, 30)
    skipped_hour = utc(2025, 3, 9, 10)
    tables = folder(
        accounts=[
            {**schedule, "quota_reset_hour": 1},
            {**schedule, "quota_reset_hour": 2},
        ],
        usage_logs=[
            {"created_at": repeated_hour},
            *(
                {"account_id": 2, "created_at": time}
                for time in (skipped_hour, utc(2025, 3, 9, 9, 59))
            ),
        ],
    )
    starts = sorted_tuples(ledgers.account_quota_periods(spark, tables), "period_start")
    assert starts == [(utc(2024, 11, 3, 8),), (utc(2025, 3, 8, 10),), (skipped_hour,)]


def test_quota_warning_triggers_at_remaining_percent(spark, folder):
    tables = folder(
        accounts=[{"quota_daily_limit": 4}],
        usage_logs=[{"created_at": at(hours=hours)} for hours in range(4)],
    )
    assert sorted_tuples(
        ledgers.account_quota_periods(spark, tables, remaining_percent=25), "reached_at"
    ) == [(at(hours=2),)]


def test_requests_over_group_limit_do_not_count_toward_user_limit(spark, folder):
    tables = folder(
        users=[{"rpm_limit": 3, "group_overrides": [{"group_id": 2, "rpm_limit": 0}]}],
        service_groups=[{"rpm_limit": 1}, {"rpm_limit": 1}],
        usage_logs=[{"group_id": group_id} for group_id in (1, 1, 2, 2, None)]
        + [{"group_id": 1, "created_at": at(minutes=1)}],
    )
    assert sorted_tuples(
        ledgers.rpm_breaches(spark, tables), "id", "scope", "position"
    ) == [(2, "group", 2), (5, "user", 4)]


def test_minus_one_means_unlimited_only_for_subscriptions(spark, folder):
    subscription = {
        "id": 1,
        "group_id": 1,
        "status": "active",
        "expires_at": at(days=30),
    }
    tables = folder(
        users=[{"balance": -1, "subscriptions": [subscription]}],
        service_groups=[{"subscription_type": "subscription"}] * 2,
        api_keys=[{"group_id": 1}, {"group_id": 2}, {}],
    )
    expected = [
        (1, "subscription", -1, "ok"),
        (2, "subscription", 0, "no_subscription"),
        (3, "wallet", Decimal(-1), "spent"),
    ]
    assert sorted_tuples(ledgers.key_allowance(spark, tables)) == expected
