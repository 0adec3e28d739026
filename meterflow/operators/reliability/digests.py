"""Scheduled daily and weekly operations reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.clock import to_local_date, start_of_week
from meterflow.functions.numbers import half_up
from meterflow.functions.sql import explode_structs, named, named_struct
from meterflow.operators.primitives.joins import top_per_key
from meterflow.operators.primitives.percentiles import (
    build_histogram,
    compute_percentiles,
)
from meterflow.operators.reliability.traffic import (
    share_of_sla_requests,
    build_traffic_facts,
)

DIGEST_LENGTH = 10

_PERIOD_KEYS = ["report", "period_start"]
_DAY = f"{to_local_date('created_at')} AS day"
_REPORTS = explode_structs(
    named_struct(report="'daily'", period_start="day"),
    named_struct(report="'weekly'", period_start=start_of_week("day")),
)


def build_period_reports(
    usage: DataFrame, errors: DataFrame, min_errors: int
) -> DataFrame:
    """Report traffic, SLA and the latest error IDs per UTC day and week. IDs are omitted below `min_errors` SLA errors."""
    counters = ("successes", "tokens", "sla_errors", "limited")
    daily_histogram = build_histogram(
        build_traffic_facts(usage, errors).selectExpr("*", _DAY),
        ["day"],
        {"duration": "duration_ms"},
        counters,
    )
    period_metrics = compute_percentiles(
        daily_histogram.selectExpr("*", _REPORTS),
        _PERIOD_KEYS,
        {"duration": (99,)},
        counters,
    )
    failures = errors.where(
        "status_code >= 400 AND NOT is_business_limited AND NOT is_count_tokens"
    )
    period_failures = failures.selectExpr("id", "created_at", _DAY).selectExpr(
        "*", _REPORTS
    )
    latest_errors = (
        top_per_key(
            period_failures, _PERIOD_KEYS, "created_at DESC, id DESC", DIGEST_LENGTH
        )
        .groupBy(*_PERIOD_KEYS)
        .agg(*named(latest="sort_array(collect_list(struct(position, id))).id"))
    )
    report_cols = named(
        sla=share_of_sla_requests("successes"),
        duration_p99=half_up("duration_p99"),
        latest_error_ids=f"if(sla_errors >= {max(min_errors, 1)}, latest, array())",
    )
    return period_metrics.join(latest_errors, _PERIOD_KEYS, "left").select(
        *_PERIOD_KEYS, *counters, *report_cols
    )
