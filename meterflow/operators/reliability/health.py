"""Compute hourly health scores from 0 to 100 and the diagnostic findings that explain them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from meterflow.functions.clock import HOUR, MINUTE, bucket_start, add_micros
from meterflow.functions.numbers import clamp, half_up, rounded_ratio
from meterflow.functions.sql import to_columns, first_label, array_length, named
from meterflow.operators.primitives.joins import first_per_key
from meterflow.operators.primitives.percentiles import (
    build_histogram,
    compute_percentiles,
)

HOST_SCHEMA = """hour_start timestamp, database_up boolean, cache_up boolean, cpu_percent double, memory_percent double,
    jobs int, failing_jobs int"""

# A background job counts as failing once its last success is older than this.
STALE_AFTER = 15 * MINUTE

# Checks in reporting order. Only the first matching finding in each mapping is reported.
_TRAFFIC_CHECKS = (
    {"errors_critical": "error_percent > 3", "errors_warning": "error_percent > 0.5"},
    {"sla_critical": "error_percent > 10", "sla_warning": "error_percent > 2"},
    {
        "upstream_critical": "upstream_percent > 5",
        "upstream_warning": "upstream_percent > 2",
    },
    {"first_token_warning": "first_token_p99 > 500"},
    {"health_critical": "health < 60", "health_warning": "health < 90"},
)
_HOST_CHECKS = (
    {"database_down": "NOT database_up"},
    {"cache_down": "NOT cache_up"},
    {"cpu_critical": "cpu_percent > 90", "cpu_warning": "cpu_percent > 80"},
    {"memory_critical": "memory_percent > 90", "memory_warning": "memory_percent > 85"},
)


def _linear_decay_score(value: str, best: int, worst: int, max_points: str) -> str:
    """Build a score that decays linearly from `max_points` at `best` to 0 at `worst`. Null scores `max_points`."""
    return f"{max_points} * ({worst} - {clamp(value, best, worst)}) / {worst - best}"


# Traffic metrics contribute up to 70 points and host metrics up to 30.
_TRAFFIC_POINTS = (
    _linear_decay_score("greatest(error_percent, upstream_percent)", 1, 10, "35.0"),
    _linear_decay_score("first_token_p99", 1000, 3000, "35.0"),
)
_HOST_POINTS = (
    "CASE WHEN NOT database_up THEN 0 WHEN NOT cache_up THEN 6 ELSE 12 END",
    _linear_decay_score("cast(cpu_percent AS decimal(12,6))", 80, 100, "4.5"),
    _linear_decay_score("cast(memory_percent AS decimal(12,6))", 85, 100, "4.5"),
    "9 - coalesce(try_divide(9.0 * failing_jobs, jobs), 0)",
)


def _extract_host_readings(samples: DataFrame) -> DataFrame:
    """Extract host readings from `gauge_samples`. A job counts as failing if its last run failed or it is stale."""
    last_run_failed = "job.last_error_at IS NOT NULL AND coalesce(job.last_error_at > job.last_success_at, true)"
    is_failing = f"job -> ({last_run_failed}) OR sampled_at > {add_micros('job.last_success_at', STALE_AFTER)}"
    return samples.where("kind = 'host'").select(
        "id",
        "sampled_at",
        *named(database_up="db_ok", cache_up="cache_ok"),
        *named(cpu_percent="cpu_usage_percent", memory_percent="memory_usage_percent"),
        *named(
            jobs=array_length("array_compact(jobs)"),
            failing_jobs=array_length(f"filter(jobs, {is_failing})"),
        ),
    )


def _evaluate_checks(checks: Sequence[Mapping[str, str]]) -> str:
    return f"array_compact(array({', '.join(map(first_label, checks))}))"


def compute_host_scores(samples: DataFrame) -> DataFrame:
    """Score storage, compute and background jobs from 0 to 100 per host reading. Missing metrics count as healthy."""
    score_columns = named(
        storage_score=first_label({0: "NOT database_up", 50: "NOT cache_up"}, 100),
        compute_score=f"{_linear_decay_score('cpu_percent', 80, 100, '50D')} + {_linear_decay_score('memory_percent', 85, 100, '50D')}",
        failing_jobs="failing_jobs",
        job_score="coalesce(try_divide(100D * (jobs - failing_jobs), jobs), 100D)",
        score="0.4D * storage_score + 0.3D * compute_score + 0.3D * job_score",
        findings=_evaluate_checks([{"db_down": "NOT database_up"}, *_HOST_CHECKS[1:]]),
    )
    return _extract_host_readings(samples).select("id", "sampled_at", *score_columns)


def get_hourly_host_readings(samples: DataFrame) -> DataFrame:
    """Return the latest host reading for each hour, conforming to `HOST_SCHEMA`."""
    readings = _extract_host_readings(samples).withColumns(
        to_columns(hour_start=bucket_start("sampled_at", HOUR))
    )
    return first_per_key(
        readings, ["hour_start"], "struct(~unix_micros(sampled_at), ~id)"
    ).drop("id", "sampled_at")


def compute_hourly_health(
    facts: DataFrame, host_readings: DataFrame | None = None
) -> DataFrame:
    """Compute the health score and findings for each UTC hour with traffic covered by the SLA.

    `host_readings` follows `HOST_SCHEMA` and may cover only some hours. Missing host metrics count as healthy.
    """
    counters = ("successes", "sla_errors", "upstream_other")
    facts_with_hour = facts.selectExpr(
        "*", f"{bucket_start('created_at', HOUR)} AS hour_start"
    )
    histograms = build_histogram(
        facts_with_hour, ["hour_start"], {"first_token": "first_token_ms"}, counters
    )
    metric_columns = named(
        error_percent=rounded_ratio(
            "100 * sla_errors", "successes + sla_errors", 12, 2
        ),
        upstream_percent=rounded_ratio(
            "100 * upstream_other", "successes + sla_errors", 12, 2
        ),
        first_token_p99=half_up("first_token_p99"),
    )
    active_hours = compute_percentiles(
        histograms, ["hour_start"], {"first_token": (99,)}, counters
    ).where("successes + sla_errors > 0")
    traffic_metrics = active_hours.select("hour_start", *metric_columns)
    if host_readings is None:
        metrics = traffic_metrics
        score_terms = (*_TRAFFIC_POINTS, "30")
        checks = _TRAFFIC_CHECKS
    else:
        metrics = traffic_metrics.join(host_readings, "hour_start", "left")
        score_terms = _TRAFFIC_POINTS + _HOST_POINTS
        checks = _HOST_CHECKS + _TRAFFIC_CHECKS
    scored_hours = metrics.withColumns(
        to_columns(health=half_up(" + ".join(score_terms)))
    )
    return scored_hours.select(
        *traffic_metrics.columns, "health", *named(findings=_evaluate_checks(checks))
    )
