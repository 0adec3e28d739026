"""Exact percentiles of integer values, computed from histograms.

A histogram has one row per key and distinct value. It is partially aggregated before the shuffle, spills like any
aggregate, and can be merged across batches. Interpolation uses integer arithmetic, so halves round deterministically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from meterflow.functions.numbers import total
from meterflow.functions.sql import to_columns, named

VALUE_COLUMN = "observed"


def build_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, str],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences of each value of each metric expression per key, as `<metric>_count`.

    The `sums` columns are summed in the same aggregation, so counters and percentiles share one scan.
    """
    observations = rows.selectExpr(
        *keys,
        *sums,
        f"posexplode(array({', '.join(metrics.values())})) AS (_metric, {VALUE_COLUMN})",
    )
    counts = {
        f"{name}_count": f"count_if(_metric = {i} AND {VALUE_COLUMN} IS NOT NULL)"
        for i, name in enumerate(metrics)
    }
    totals = {name: total(name, where="_metric = 0") for name in sums}
    return (
        observations.where(f"_metric = 0 OR {VALUE_COLUMN} IS NOT NULL")
        .groupBy(*keys, VALUE_COLUMN)
        .agg(*named(**totals, **counts))
    )


def _percentile(metric: str, percent: int) -> str:
    """Interpolate between the two sorted values around position percent / 100 * (n - 1)."""
    scaled_rank = f"{percent} * (_{metric}_all - 1)"
    lower_rank = f"({scaled_rank}) div 100"
    fraction = f"({scaled_rank}) % 100"
    in_rank_range = f"BETWEEN _{metric}_seen - {metric}_count AND _{metric}_seen - 1"
    weight = f"if({lower_rank} {in_rank_range}, 100 - {fraction}, 0) + if({lower_rank} + 1 {in_rank_range}, {fraction}, 0)"
    return f"sum(if({metric}_count > 0, {VALUE_COLUMN} * ({weight}), NULL)) * 0.01"


def compute_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, Sequence[int]],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a histogram, or a union of histograms, to one row per key.

    Each metric produces `<metric>_count`, `<metric>_sum`, `<metric>_max` and an exact decimal `<metric>_p<percent>` for
    each requested percentile. All except the count are null if the metric has no values.
    """
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {VALUE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    rank_exprs = {}
    aggregates = {name: total(name) for name in sums}
    for metric, metric_percents in percents.items():
        count_column = f"{metric}_count"
        rank_exprs[f"_{metric}_seen"] = (
            f"sum({count_column}) OVER ({window_prefix} CURRENT ROW)"
        )
        rank_exprs[f"_{metric}_all"] = (
            f"sum({count_column}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
        )
        aggregates[count_column] = f"sum({count_column})"
        aggregates[f"{metric}_sum"] = (
            f"sum(if({count_column} > 0, {VALUE_COLUMN} * {count_column}, NULL))"
        )
        aggregates[f"{metric}_max"] = (
            f"max(if({count_column} > 0, {VALUE_COLUMN}, NULL))"
        )
        aggregates.update(
            {
                f"{metric}_p{percent}": _percentile(metric, percent)
                for percent in metric_percents
            }
        )
    return (
        histogram.withColumns(to_columns(**rank_exprs))
        .groupBy(*keys)
        .agg(*named(**aggregates))
    )
