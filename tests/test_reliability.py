"""Edge-case tests for reliability rollups, health, logs, probes and alerts. Log lines and secrets are synthetic."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from meterflow.jobs import expected_sql
from meterflow.operators.reliability import health
from meterflow.operators.reliability.dashboards import RequestFilter
from meterflow.operators.reliability.logs import LogFilter
from meterflow.operators.reliability.traffic import Scope, build_traffic_facts
from meterflow.plans import errors as error_jobs
from meterflow.plans import ops_rollups, probes, reliability
from meterflow.plans.alerts import alert_episodes, alert_history
from meterflow.plans.upkeep import retention_sweep
from meterflow.sources.store import Store
from meterflow.sources.stored import ERROR_LOG
from meterflow.sources.tables import create_settings_table
from tests.support.compare import assert_matches_sql, input_rows, records, sorted_tuples
from tests.support.tables import START, at


def _make_usage_row(**overrides):
    return {"group_id": 1, **overrides}


def test_interpolated_median_rounds_half_up_on_raw_data_and_half_even_in_rollup(
    spark, folder
):
    input_dir = folder(
        service_groups=[{}],
        usage_logs=[_make_usage_row(duration_ms=100), _make_usage_row(duration_ms=101)],
    )
    assert set(
        sorted_tuples(reliability.latency_percentiles(spark, input_dir), "p50")
    ) == {(101,)}
    assert set(
        sorted_tuples(ops_rollups.ops_rollup_hourly(spark, input_dir), "duration_p50")
    ) == {(100,)}


def test_approximate_percentiles_are_within_rank_error_bound(spark, data_dir):
    durations = defaultdict(list)
    for row in input_rows(data_dir, "usage_logs"):
        for period in (
            ("all", f"{row['created_at']:%Y-%m}")
            if row["duration_ms"] is not None
            else ()
        ):
            durations[row["model"], period].append(row["duration_ms"])
    for row in records(reliability.latency_percentiles_approx(spark, data_dir)):
        values = sorted(durations.pop((row["model"], row["period"])))
        assert (row["samples"], row["maximum"]) == (len(values), values[-1])
        for percent in (50, 90, 95, 99):
            ranks = range(
                bisect_left(values, row[f"p{percent}"]) + 1,
                bisect_right(values, row[f"p{percent}"]) + 1,
            )
            assert any(
                abs(rank - percent / 100 * len(values)) <= 0.001 * len(values) + 1
                for rank in ranks
            )
    assert not durations


def test_recovered_errors_count_as_upstream_errors_without_affecting_sla(spark, folder):
    recovered_error = {
        "status_code": 200,
        "upstream_status_code": 502,
        "error_owner": "provider",
        "platform": "aster",
    }
    excluded_errors = [
        {"status_code": 500, "is_count_tokens": True, "platform": "aster"},
        {"status_code": 500, "platform": "borea"},
    ]
    input_dir = folder(
        accounts=[{}], usage_logs=[{}], error_logs=[recovered_error, *excluded_errors]
    )
    overview_df = reliability.ops_overview(
        spark, input_dir, scope=Scope(platform="aster")
    )
    assert sorted_tuples(
        overview_df, "platform", "errors", "upstream_other", "sla"
    ) == [("all", 0, 1, 1), ("aster", 0, 1, 1)]


def test_timeline_filters_by_duration_and_sorts_newest_first(spark, folder):
    usage_rows = [
        {"duration_ms": ms, "created_at": at(seconds=-ms)} for ms in (9, 10, 20, 21)
    ]
    input_dir = folder(
        usage_logs=usage_rows, error_logs=[{"status_code": 500, "duration_ms": 15}]
    )
    duration_filter = RequestFilter(min_duration_ms=10, max_duration_ms=20)
    timeline_df = reliability.request_timeline(
        spark, input_dir, where=duration_filter, slowest_first=False
    )
    assert sorted_tuples(timeline_df, "position", "kind", "id") == [
        (1, "error", 1),
        (2, "success", 2),
        (3, "success", 3),
    ]


def test_scheduled_rollups_wait_for_hour_to_close_and_include_late_rows(
    spark, folder, store_dir
):
    def roll_up_daily_successes(now, *minutes):
        input_dir = folder(
            service_groups=[{}],
            usage_logs=[
                _make_usage_row(created_at=at(minutes=minute)) for minute in minutes
            ],
        )
        daily_df = ops_rollups.ops_rollup_daily(
            spark, input_dir, now=now, store_dir=store_dir
        ).where("level = 'overall'")
        return [count for _, count in sorted_tuples(daily_df, "day", "successes")]

    assert roll_up_daily_successes(at(minutes=124), -10, 10, 70) == [1, 1]
    assert (
        roll_up_daily_successes(at(minutes=125), -10, 10, 70, -20)
        == roll_up_daily_successes(at(minutes=125), -10, 10, 70, -20)
        == [2, 2]
    )


def test_overview_falls_back_to_raw_rows_where_rollup_is_missing(
    spark, folder, store_dir
):
    usage_rows = [
        _make_usage_row(created_at=at(hours=hours), duration_ms=ms)
        for hours, ms in ((0.5, 10), (0.6, 10), (1.5, 100))
    ]
    input_dir = folder(service_groups=[{}], usage_logs=usage_rows)

    def get_overview(mode):
        overview_df = ops_rollups.overview_from_rollups(
            spark,
            input_dir,
            start=START,
            now=at(hours=5),
            mode=mode,
            store_dir=store_dir,
        )
        return sorted_tuples(
            overview_df.where("level = 'overall'"), "successes", "duration_p50"
        )

    assert get_overview("auto") == [(3, 10)]
    with pytest.raises(LookupError):
        get_overview("rollup")
    ops_rollups.ops_rollup_hourly(
        spark, input_dir, now=at(hours=1.6), store_dir=store_dir
    )
    assert (get_overview("rollup"), get_overview("raw")) == ([(3, 40)], [(3, 10)])


def test_retention_deletes_expired_reliability_rollups_and_keeps_cutoff_day(
    spark, folder, store_dir
):
    input_dir = folder(
        usage_logs=[
            _make_usage_row(created_at=at(hours=hours)) for hours in (-1, 1, 20)
        ],
        service_groups=[{}],
    )
    ops_rollups.ops_rollup_daily(spark, input_dir, store_dir=store_dir)
    retention_sweep(spark, input_dir, now=at(days=30, hours=12), store_dir=store_dir)
    store = Store(spark, store_dir)
    assert sorted_tuples(
        store.read(ops_rollups.HOURLY).where("level = 'overall'"), "hour_start"
    ) == [(at(hours=20),)]
    assert sorted_tuples(
        store.read(ops_rollups.DAILY).where("level = 'overall'"), "day"
    ) == [(START.date(),)]


def test_health_score_penalizes_errors_latency_and_unhealthy_hosts(spark, frame):
    usage_rows = (
        [{}] * 99
        + [{"created_at": at(hours=1)}] * 19
        + [
            {"created_at": at(hours=2), "first_token_ms": 2000},
            {"created_at": at(hours=3)},
        ]
    )
    facts_df = build_traffic_facts(
        frame("usage_logs", *usage_rows),
        frame(
            "error_logs",
            {"status_code": 500},
            {"status_code": 500, "created_at": at(hours=1)},
        ),
    )
    assert [
        score
        for _, score in sorted_tuples(
            health.compute_hourly_health(facts_df), "hour_start", "health"
        )
    ] == [100, 84, 83, 100]

    unhealthy_host = {
        "hour_start": at(hours=3),
        "cache_up": False,
        "cpu_percent": 100,
        "jobs": 3,
        "failing_jobs": 1,
    }
    health_df = health.compute_hourly_health(
        facts_df, create_settings_table(spark, [unhealthy_host], health.HOST_SCHEMA)
    )
    assert sorted_tuples(health_df, "hour_start", "health", "findings")[2:] == [
        (at(hours=2), 83, ["first_token_warning", "health_warning"]),
        (at(hours=3), 87, ["cache_down", "cpu_critical", "health_warning"]),
    ]


def test_health_score_uses_latest_host_sample_per_hour_and_counts_failing_jobs(
    spark, folder
):
    jobs = [
        {
            "name": "recovered",
            "last_success_at": at(minutes=35),
            "last_error_at": at(minutes=30),
        },
        {"name": "new"},
        {"name": "stale", "last_success_at": at(minutes=34)},
        {
            "name": "broken",
            "last_success_at": at(minutes=40),
            "last_error_at": at(minutes=45),
        },
        {"name": "never worked", "last_error_at": at(minutes=45)},
    ]
    samples = [
        {"sampled_at": at(minutes=50), "jobs": jobs},
        {"sampled_at": at(minutes=10), "db_ok": False},
    ]
    health_df = reliability.health_diagnosis(
        spark, folder(usage_logs=[{}], gauge_samples=samples), with_hosts=True
    )
    assert sorted_tuples(health_df, "health", "findings") == [
        (round(100 - 9 * 3 / 5), [])
    ]


def test_noise_filters_are_configurable_and_stored_errors_are_deduplicated(
    spark, folder, store_dir
):
    failed_exchanges = [
        {"status_code": 499, "response_body": "Context Canceled"},
        {"status_code": 502, "response_body": "网" * 9000},
    ]
    input_dir = folder(exchanges=failed_exchanges)
    assert sorted_tuples(
        error_jobs.error_log_ingest(spark, input_dir, store_dir=store_dir), "id"
    ) == [(2,)]
    assert sorted_tuples(
        error_jobs.error_log_ingest(
            spark, input_dir, noise_filters=(), store_dir=store_dir
        ),
        "id",
    ) == [(1,), (2,)]
    stored_df = Store(spark, store_dir).read(ERROR_LOG).where("exchange_id = 2")
    assert sorted_tuples(stored_df, "error_body", "is_retryable") == [
        ("网" * (20 * 1024 // 3), True)
    ]


def test_error_rules_use_first_match_in_priority_order(spark, folder):
    rules = [
        {"id": 1, "priority": 0},
        {"id": 2, "priority": 9, "keywords": ["Quota"], "statuses": [500]},
        {
            "id": 3,
            "priority": 1,
            "keywords": ["quota"],
            "statuses": [429],
            "needs_both": True,
            "platforms": ["ASTER"],
        },
    ]
    rate_limit_error = {"status_code": 429, "error_body": "QUOTA"}
    keyword_past_limit = {"error_body": "é" * 4094 + "quota"}
    error_rows = [
        {**rate_limit_error, "platform": "aster"},
        rate_limit_error,
        {"status_code": 500},
        keyword_past_limit,
        {"error_phase": "auth"},
    ]
    input_dir = folder(
        error_logs=error_rows, error_rules=[{**rule, "enabled": True} for rule in rules]
    )
    assert sorted_tuples(
        error_jobs.error_rule_matches(spark, input_dir), "id", "rule_id"
    ) == [(1, 3), (2, 2), (3, 2), (4, None)]


def test_error_ingest_infers_platform_from_request_path(spark, folder, store_dir):
    platform_by_path = {
        "/Dunlin/v1beta/models": "dunlin",
        "/v1beta/models": "cirro",
        "/v1/images/edits": "borea",
        "/other": None,
    }
    input_dir = folder(
        exchanges=[
            {"status_code": 500, "request_path": path} for path in platform_by_path
        ]
    )
    error_jobs.error_log_ingest(spark, input_dir, store_dir=store_dir)
    assert (
        dict(
            sorted_tuples(
                Store(spark, store_dir).read(ERROR_LOG), "request_path", "platform"
            )
        )
        == platform_by_path
    )


def test_server_log_ingest_matches_reference_sql(spark, data_dir):
    query = f"SELECT * EXCLUDE (message) FROM ({expected_sql('kept_server_lines')})"
    assert_matches_sql(
        error_jobs.server_log_ingest(spark, data_dir).drop("message"), query, data_dir
    )


def test_server_log_ingest_redacts_secrets_and_quarantines_malformed_lines(
    spark, folder, store_dir
):
    log_entry = {
        "level": " WARN ",
        "message": "password=madeup1 refused",
        "fields": {"access_token": "madeup2", "user_id": "07", "account_id": 1.5},
    }
    timestamps = (
        "2025-01-06T08:00+08:00",
        "2025-01-06T00:00:00",
        "2025-02-30T00:00:00Z",
    )
    input_dir = folder(
        import_lines=[
            {"line": json.dumps({**log_entry, "time": timestamp})}
            for timestamp in timestamps
        ]
    )
    for _ in range(2):
        ingested_df = error_jobs.server_log_ingest(
            spark, input_dir, store_dir=store_dir
        )
    assert sorted_tuples(
        ingested_df, "created_at", "message", "user_id", "account_id"
    ) == [(START, "password=*** refused", 7, None)]
    store = Store(spark, store_dir)
    assert (
        store.mark(error_jobs.UNREADABLE_COUNT)
        == store.read(error_jobs.UNREADABLE_LINES).count()
        == 2
    )
    assert "madeup" not in str(
        records(store.read(error_jobs.SERVER_LOG))
        + records(store.read(error_jobs.UNREADABLE_LINES))
    )


@pytest.mark.parametrize(
    ("where", "ids"),
    [
        (LogFilter(statuses=[429]), [1]),
        (LogFilter(statuses=[429], other_statuses=True), [2]),
        (LogFilter(phase="upstream", owner="provider"), [3]),
        (LogFilter(email="ANA@"), [2]),
        (LogFilter(text="100%"), [1]),
    ],
)
def test_log_filters(spark, folder, where, ids):
    error_rows = [
        {"status_code": 502, "upstream_status_code": 429, "error_message": "100% used"},
        {"status_code": 500, "user_id": 1, "error_message": "100 left"},
        {"status_code": 200, "error_owner": "provider"},
    ]
    matches_df = error_jobs.log_search(
        spark, folder(error_logs=error_rows, users=[{}]), where=where
    )
    assert [row_id for (row_id,) in sorted_tuples(matches_df, "id")] == ids


def test_probe_rollup_resumes_from_last_completed_day(spark, folder, store_dir):
    responses = {0: "it is 7.", 1: "-7", 1.5: "70", 2: "07 or 7"}
    probe_rows = [
        {"http_status": 200, "response_text": text, "checked_at": at(days=days)}
        for days, text in responses.items()
    ]
    probes.probe_daily_rollup(
        spark,
        folder(probe_results=probe_rows[:2]),
        now=at(days=1.2),
        store_dir=store_dir,
    )
    second_batch = [
        {**row, "id": row_id} for row_id, row in enumerate(probe_rows[1:], 2)
    ]
    daily_df = probes.probe_daily_rollup(
        spark, folder(probe_results=second_batch), now=at(days=3), store_dir=store_dir
    )
    assert [
        row[1:] for row in sorted_tuples(daily_df, "day", "operational", "failed")
    ] == [(1, 0), (0, 2), (1, 0)]
    assert Store(spark, store_dir).read(probes.HISTORY).count() == 4


def test_alerts_respect_silences_and_cooldown_and_history_paginates_by_cursor(
    spark, folder, store_dir
):
    silences = [
        {"starts_at": at(minutes=3), "ends_at": at(minutes=4.5)},
        {"starts_at": START, "ends_at": at(minutes=3)},
    ]
    rule = {
        "id": 1,
        "enabled": True,
        "metric_type": "error_rate",
        "operator": ">",
        "threshold": 50,
        "window_minutes": 10,
    }
    input_dir = folder(
        service_groups=[
            {"alert_rules": [{**rule, "cooldown_minutes": 60, "silences": silences}]}
        ],
        error_logs=[
            _make_usage_row(status_code=500, created_at=at(minutes=minute))
            for minute in (0, 58)
        ],
        usage_logs=[_make_usage_row(created_at=at(minutes=30))],
    )
    episodes_df = alert_episodes(spark, input_dir, store_dir=store_dir)
    assert sorted_tuples(episodes_df, "fired_at", "resolved_at") == [
        (at(minutes=5), at(minutes=31)),
        (at(minutes=65), None),
    ]

    def get_page(**kwargs):
        return sorted_tuples(
            alert_history(spark, folder(), size=1, store_dir=store_dir, **kwargs),
            "fired_at",
            "rule_id",
        )

    assert get_page() == [(at(minutes=65), 1)]
    assert (
        get_page(before=get_page()[0])
        == get_page(status="resolved")
        == [(at(minutes=5), 1)]
    )
