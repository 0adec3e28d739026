"""Latency distributions of successful requests."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from meterflow.functions.clock import to_local_date
from meterflow.functions.numbers import half_up, rounded_quotient
from meterflow.functions.sql import (
    all_of,
    explode_structs,
    literal,
    named,
    named_struct,
)
from meterflow.operators.primitives.percentiles import VALUE_COLUMN, compute_percentiles

PERCENTS = (50, 90, 95, 99)
METRICS = {"duration": "duration_ms", "first_token": "first_token_ms"}
HISTOGRAM_EDGES_MS = (100, 200, 500, 1000, 2000)


def compute_exact_percentiles(usage: DataFrame) -> DataFrame:
    """Compute percentiles, mean and maximum of both latency metrics per `platform` and for 'all', rounded half up."""
    unpivot_expr = explode_structs(
        *(
            named_struct(metric=literal(name), **{VALUE_COLUMN: column})
            for name, column in METRICS.items()
        )
    )
    histograms = (
        usage.selectExpr("platform", unpivot_expr)
        .where(f"{VALUE_COLUMN} IS NOT NULL")
        .groupBy("platform", "metric", VALUE_COLUMN)
        .agg(*named(latency_count="count(*)"))
        .selectExpr(
            "* EXCEPT (platform)",
            "explode(array_distinct(array(platform, 'all'))) AS platform",
        )
    )
    summary_columns = named(
        samples="latency_count",
        **{f"p{percent}": half_up(f"latency_p{percent}") for percent in PERCENTS},
        mean=f"int({rounded_quotient('latency_sum', 'latency_count')})",
        maximum="latency_max",
    )
    return compute_percentiles(
        histograms, ["platform", "metric"], {"latency": PERCENTS}
    ).select("platform", "metric", *summary_columns)


def compute_approx_percentiles(usage: DataFrame, rank_error: float) -> DataFrame:
    """Estimate duration percentiles per model and UTC month, and for period 'all', using bounded mergeable sketches.

    Each estimate is an observed duration whose rank is off by at most `rank_error` times the number of samples.
    """
    # Merging sketches loses some precision, so use a higher accuracy than `rank_error` alone requires.
    accuracy = round(4 / rank_error)
    quantiles = literal([percent / 100 for percent in PERCENTS])
    period_expr = f"explode(array(left(string({to_local_date('created_at')}), 7), 'all')) AS period"
    percentile_expr = f"percentile_approx(duration_ms, {quantiles}, {accuracy})"
    return (
        usage.where("duration_ms IS NOT NULL")
        .selectExpr("model", "duration_ms", period_expr)
        .groupBy("model", "period")
        .agg(
            *named(
                samples="count(*)",
                estimates=percentile_expr,
                maximum="max(duration_ms)",
            )
        )
        .selectExpr(
            "model",
            "period",
            "samples",
            *(f"estimates[{i}] AS p{p}" for i, p in enumerate(PERCENTS)),
            "maximum",
        )
    )


def build_duration_histogram(
    usage: DataFrame, edges: Sequence[int] = HISTOGRAM_EDGES_MS
) -> DataFrame:
    """Count requests per group and duration bucket, including empty buckets. `edges` must be in ascending order."""
    buckets = list(pairwise([None, *edges, None]))
    count_exprs, bucket_structs = {}, []
    for position, (low, high) in enumerate(buckets, 1):
        in_bucket = all_of(
            None if low is None else f"duration_ms >= {low}",
            None if high is None else f"duration_ms < {high}",
        )
        label = f"{low}ms+" if high is None else f"{low or 0}-{high}ms"
        count_exprs[f"range_{position}"] = f"count_if({in_bucket})"
        bucket_structs.append(
            named_struct(
                position=literal(position),
                label=literal(label),
                requests=f"range_{position}",
            )
        )
    group_counts = usage.groupBy(*named(group_id="coalesce(group_id, 0)")).agg(
        *named(**count_exprs)
    )
    return group_counts.selectExpr("group_id", explode_structs(*bucket_structs))
