"""Tests that gauge alerts are evaluated from gauge samples, starting at the first sample."""

from collections import Counter
from datetime import timedelta
from operator import eq, ge, gt, le, lt, ne

from meterflow.plans.alerts import alert_gauge_rules
from tests.support.compare import assert_rows, input_rows, sorted_tuples
from tests.support.tables import at

OPERATORS = {">": gt, ">=": ge, "<": lt, "<=": le, "==": eq, "!=": ne}
HOST_GAUGES = ("cpu_usage_percent", "memory_usage_percent", "concurrency_queue_depth")
EPISODE_COLUMNS = ("rule_id", "fired_at", "metric_value", "resolved_at")


def test_rules_use_account_samples_and_latest_host_sample(spark, folder):
    rules = [
        (1, "group_available_ratio", "<", 90),
        (2, "group_available_ratio", "<", 90),
        (None, "account_error_count", ">", 0),
        (None, "cpu_usage_percent", ">", 80),
        (None, "group_available_accounts", ">=", 0),
    ]
    fields = ("group_id", "metric_type", "operator", "threshold")
    states = [*[{}] * 8, {"rate_limit_reset_at": at(minutes=9.5)}, {"status": "error"}]
    account_samples = [
        {"account_id": i, "status": "active", **state}
        for i, state in enumerate(states, 1)
    ]
    account_samples.append({**account_samples[0], "sampled_at": at(hours=1)})
    cpu_samples = ((-9, 10), (2.5, 95), (4, None), (7, 10))
    tables = folder(
        accounts=[{"group_ids": [1, 1], "status": "error"}] * 10,
        service_settings=[
            {"kind": "gauge_rule", "enabled": True, **dict(zip(fields, rule))}
            for rule in rules
        ],
        gauge_samples=[
            *(
                {"kind": "account", "schedulable": True, **sample}
                for sample in account_samples
            ),
            *(
                {"sampled_at": at(minutes=minute), "cpu_usage_percent": cpu}
                for minute, cpu in cpu_samples
            ),
        ],
    )
    assert sorted_tuples(alert_gauge_rules(spark, tables), *EPISODE_COLUMNS) == [
        (1, at(), 80, at(minutes=10)),
        (2, at(), 0, None),
        (3, at(), 1, None),
        (4, at(minutes=3), 95, at(minutes=7)),
    ]


def test_group_level_rules_are_evaluated(spark, folder):
    rule = {
        "id": 7,
        "enabled": True,
        "metric_type": "memory_usage_percent",
        "operator": ">",
        "threshold": 90,
    }
    tables = folder(
        service_groups=[
            {
                "alert_rules": [
                    {**rule, "sustained_minutes": 3},
                    {**rule, "id": 8, "enabled": False},
                ]
            }
        ],
        gauge_samples=[
            {"sampled_at": at(minutes=1), "memory_usage_percent": 95},
            {"sampled_at": at(hours=1)},
        ],
    )
    assert sorted_tuples(
        alert_gauge_rules(spark, tables), "source", *EPISODE_COLUMNS
    ) == [("group", 7, at(minutes=3), 95, None)]


def _account_gauges(account_samples, eval_time):
    counts = Counter()
    for row in account_samples:
        expiry_columns = (
            "rate_limit_reset_at",
            "overload_until",
            "temp_unschedulable_until",
        )
        limited, overloaded, paused = (
            row[name] is not None and row[name] > eval_time for name in expiry_columns
        )
        is_unblocked = not (limited or overloaded or paused)
        counts["available"] += bool(
            row["status"] == "active" and row["schedulable"] and is_unblocked
        )
        has_error = row["status"] == "error"
        counts.update(
            {"broken": not paused}
            if has_error
            else {"limited": limited, "overloaded": overloaded}
        )
    return {
        "group_available_accounts": counts["available"],
        "group_available_ratio": 100
        * counts["available"]
        / (len(account_samples) or 1),
        "account_rate_limited_count": counts["limited"],
        "group_rate_limit_ratio": 100 * counts["limited"] / (len(account_samples) or 1),
        "account_error_count": counts["broken"],
        "account_error_ratio": 100 * counts["broken"] / (len(account_samples) or 1),
        "overload_account_count": counts["overloaded"],
    }


def _gauge_values(rule, samples, account_ids):
    """Yield (time, value) for the rule's gauge at each minute from the first sample to the last."""
    metric = rule["metric_type"]
    pending = [
        row
        for row in samples
        if row["kind"] == ("host" if metric in HOST_GAUGES else "account")
    ][::-1]
    eval_time = pending[-1]["sampled_at"].replace(second=0, microsecond=0)
    latest = {}
    value = None
    while pending:
        while pending and pending[-1]["sampled_at"] <= eval_time:
            row = latest[pending[-1]["account_id"]] = pending[-1]
            value = value if pending.pop().get(metric) is None else row[metric]
        if latest and metric not in HOST_GAUGES:
            value = _account_gauges(
                [latest[account] for account in account_ids & latest.keys()], eval_time
            ).get(metric)
        if value is not None:
            yield eval_time, value
        eval_time += timedelta(minutes=1)


def test_alerts_match_per_minute_reference(spark, samples):
    tables = samples / "sf0.001"
    gauge_samples = sorted(
        input_rows(tables, "gauge_samples"),
        key=lambda row: (row["sampled_at"], row["id"]),
    )
    expected = []
    for rule in input_rows(tables, "service_settings"):
        if (
            rule["kind"] != "gauge_rule"
            or not rule["enabled"]
            or rule["operator"] not in OPERATORS
        ):
            continue
        if (
            rule["threshold"] is None
            or (rule["metric_type"] or "group").startswith("group")
            and not rule["group_id"]
        ):
            continue
        account_ids = {
            row["id"]
            for row in input_rows(tables, "accounts")
            if not row["deleted_at"] and rule["platform"] in (None, row["platform"])
            if rule["group_id"] in (None, *(row["group_ids"] or ()))
        }
        streak = 0
        episode = None
        min_streak = max(rule["sustained_minutes"] or 0, 1)
        cooldown = timedelta(minutes=rule["cooldown_minutes"] or 0)
        for eval_time, value in _gauge_values(rule, gauge_samples, account_ids):
            streak = (
                streak + 1
                if OPERATORS[rule["operator"]](value, rule["threshold"])
                else 0
            )
            if episode and episode[3] is None:
                episode[3] = None if streak >= min_streak else eval_time
            elif streak >= min_streak and (
                not episode or eval_time - episode[1] >= cooldown
            ):
                expected.append(episode := [rule["id"], eval_time, float(value), None])
    assert len(expected) > 20
    alerts_df = alert_gauge_rules(spark, str(tables)).where("source = 'settings'")
    assert_rows(alerts_df.select(*EPISODE_COLUMNS), map(tuple, expected))
