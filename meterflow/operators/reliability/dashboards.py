"""Overviews, trends and rankings of traffic and errors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from meterflow.functions.clock import (
    MINUTE,
    SECOND,
    bucket_start,
    to_local_date,
    floor_datetime,
    in_time_range,
)
from meterflow.functions.numbers import ratio, rounded_ratio
from meterflow.functions.sql import (
    all_of,
    to_columns,
    columns_equal,
    first_label,
    literal,
    named,
    to_micros,
)
from meterflow.functions.text import search_condition
from meterflow.operators.primitives.joins import look_up, rank_top_n, top_per_key
from meterflow.operators.primitives.ordered import descending, with_row_number
from meterflow.operators.reliability.traffic import (
    COUNTERS,
    ERROR_COUNTERS,
    ERROR_PLATFORM,
    UPSTREAM_STATUS,
    per_second,
    share_of_sla_requests,
    summed,
    build_traffic_facts,
)

_STATUS_CLASSES = {
    "upstream": "status BETWEEN 502 AND 504",
    "client": "status BETWEEN 400 AND 499",
    "system": "status = 500",
}


def build_daily_overview(facts: DataFrame) -> DataFrame:
    """Compute counters, SLA, and average and peak rates per UTC day and platform, including an 'all' rollup."""
    minute_counts = (
        facts.groupBy(
            *named(minute=bucket_start("created_at", MINUTE), own_platform="platform")
        )
        .agg(*named(**summed(*COUNTERS)))
        .selectExpr(
            "*",
            f"{to_local_date('minute')} AS day",
            "explode(array_distinct(array(own_platform, 'all'))) AS platform",
        )
        .repartition("day", "platform")
        .groupBy("day", "platform", "minute")
        .agg(*named(**summed(*COUNTERS)))
    )
    daily_counts = minute_counts.groupBy("day", "platform").agg(
        *named(
            **summed(*COUNTERS),
            peak_requests="max(successes + errors)",
            peak_tokens="max(tokens)",
        )
    )
    rate_cols = named(
        sla=share_of_sla_requests("successes"),
        error_rate=share_of_sla_requests("sla_errors"),
        upstream_error_rate=share_of_sla_requests("upstream_other"),
        avg_qps=per_second("successes + errors", 86400),
        peak_qps=per_second("peak_requests", 60),
        peak_tps=per_second("peak_tokens", 60),
    )
    return daily_counts.select("day", "platform", *COUNTERS, *rate_cols)


def restate_daily_sla(facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Recompute the counters and SLA of `build_daily_overview`, plus a `previous_sla` that excludes `new_facts`."""
    new_counts = new_facts.selectExpr(
        "created_at", "platform", "1 AS ingested", "sla_errors AS added_sla_errors"
    )
    counters = ("ingested", "successes", *ERROR_COUNTERS)
    previous_sla = rounded_ratio(
        "successes", "successes + sla_errors - added_sla_errors", 10, 4
    )
    sla_cols = named(
        sla=share_of_sla_requests("successes"),
        previous_sla=f"if(logged > ingested, {previous_sla}, NULL)",
    )
    return (
        facts.selectExpr("*", "1 AS logged")
        .unionByName(new_counts, allowMissingColumns=True)
        .withColumns(
            to_columns(platform="explode(array_distinct(array(platform, 'all')))")
        )
        .groupBy(*named(day=to_local_date("created_at")), "platform")
        .agg(*named(**summed(*counters, "logged", "added_sla_errors")))
        .select("day", "platform", *counters, *sla_cols)
    )


def bucket_seconds_for(duration: timedelta) -> int:
    """Return the bucket width in seconds for a chart spanning `duration`."""
    return (
        60
        if duration <= timedelta(hours=2)
        else 300 if duration <= timedelta(hours=24) else 3600
    )


def build_gap_filled_trend(
    facts: DataFrame, starts: Mapping[int, datetime], end: datetime
) -> DataFrame:
    """Bucket throughput, errors and failovers up to `end`, filling gaps. `starts` maps width in seconds to start time."""
    counters = ("successes", "tokens", *ERROR_COUNTERS, "failovers")
    aligned_starts = {
        seconds: floor_datetime(start, seconds * SECOND)
        for seconds, start in starts.items()
    }
    pre_aggregated = (
        facts.where(in_time_range("created_at", min(aligned_starts.values()), end))
        .groupBy(*named(created_at=bucket_start("created_at", gcd(*starts) * SECOND)))
        .agg(*named(**summed(*counters)))
    )
    bucket_widths = ", ".join(
        f"if(created_at >= {literal(first_bucket)}, {seconds}, NULL)"
        for seconds, first_bucket in aligned_starts.items()
    )
    bucketed = pre_aggregated.selectExpr(
        "*", f"explode(array_compact(array({bucket_widths}))) AS bucket_seconds"
    ).withColumns(
        to_columns(
            bucket_start=bucket_start("created_at", f"bucket_seconds * {SECOND}L")
        )
    )
    time_spines = [
        facts.sparkSession.range(
            to_micros(first_bucket), to_micros(end), seconds * SECOND, 1
        ).selectExpr(
            f"{seconds} AS bucket_seconds", "timestamp_micros(id) AS bucket_start"
        )
        for seconds, first_bucket in aligned_starts.items()
    ]
    rate_cols = to_columns(
        switch_rate=ratio("failovers", "requests"),
        qps=per_second("requests", "bucket_seconds"),
        tps=per_second("tokens", "bucket_seconds"),
    )
    return (
        bucketed.unionByName(
            reduce(DataFrame.union, time_spines), allowMissingColumns=True
        )
        .groupBy("bucket_seconds", "bucket_start")
        .agg(
            *named(
                requests="coalesce(sum(successes + errors), 0)", **summed(*counters[1:])
            )
        )
        .withColumns(rate_cols)
    )


def compute_platform_rates(
    facts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute a time range's request and token totals and current, peak and average rates per platform and for 'all'."""
    in_last_minute = in_time_range("created_at", end - timedelta(minutes=1), None)
    volumes = {"requests": "successes + errors", "tokens": "tokens"}
    minute_counts = (
        facts.where(in_time_range("created_at", start, end))
        .where("successes + errors > 0")
        .selectExpr(
            "* EXCEPT (platform)",
            "explode(array_distinct(array(platform, 'all'))) AS platform",
        )
        .groupBy("platform", *named(minute=bucket_start("created_at", MINUTE)))
        .agg(
            *named(**{name: f"sum({expr})" for name, expr in volumes.items()}),
            *named(
                **{
                    f"last_{name}": f"sum(if({in_last_minute}, {expr}, 0))"
                    for name, expr in volumes.items()
                }
            ),
        )
    )
    aggregates = summed(*volumes)
    for rate, volume in {"qps": "requests", "tps": "tokens"}.items():
        aggregates[f"current_{rate}"] = per_second(f"sum(last_{volume})", 60)
        aggregates[f"peak_{rate}"] = per_second(f"max({volume})", 60)
        aggregates[f"avg_{rate}"] = per_second(
            f"sum({volume})", int((end - start).total_seconds())
        )
    return minute_counts.groupBy("platform").agg(*named(**aggregates))


def rank_groups_by_traffic(
    usage: DataFrame, errors: DataFrame, groups: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` groups per platform by request count (successes plus errors)."""
    successes = look_up(usage, groups, "group_id", "inner", platform="platform")
    failures = errors.where(
        "status_code >= 400 AND group_id IS NOT NULL AND platform <> ''"
    )
    aggregates = named(requests="count(*)", tokens="sum(tokens)")
    group_totals = (
        build_traffic_facts(successes, failures)
        .groupBy("platform", "group_id")
        .agg(*aggregates)
    )
    return (
        top_per_key(group_totals, ["platform"], "requests DESC, group_id", top_n)
        .transform(look_up, groups, "group_id", name="name")
        .selectExpr(
            "platform",
            "position",
            "group_id",
            "coalesce(name, '') AS group_name",
            "requests",
            "tokens",
        )
    )


def rank_error_statuses(errors: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most frequent error statuses, each with its class and its share of the returned errors."""
    aggregates = named(
        errors="count(*)",
        limited="count_if(is_business_limited)",
        sla_errors="count_if(NOT is_business_limited)",
    )
    status_counts = (
        errors.where("status_code >= 400 AND NOT is_count_tokens")
        .groupBy(*named(status=UPSTREAM_STATUS))
        .agg(*aggregates)
    )
    return rank_top_n(status_counts, [desc("errors"), "status"], top_n).selectExpr(
        "status",
        "position",
        f"{first_label(_STATUS_CLASSES, 'other')} AS status_class",
        "errors",
        "limited",
        "sla_errors",
        "errors / sum(errors) OVER () AS share",
    )


@dataclass(frozen=True)
class RequestFilter:
    """Filter criteria for the output of `union_requests`. None fields are ignored; duration bounds are inclusive."""

    kind: str | None = None
    user_id: int | None = None
    api_key_id: int | None = None
    account_id: int | None = None
    model: str | None = None
    text: str | None = None
    min_duration_ms: int | None = None
    max_duration_ms: int | None = None

    def condition(self) -> str:
        """Return the filter as a SQL predicate."""
        bounds = {">=": self.min_duration_ms, "<=": self.max_duration_ms}
        return all_of(
            columns_equal(kind=self.kind, model=self.model),
            columns_equal(
                user_id=self.user_id,
                api_key_id=self.api_key_id,
                account_id=self.account_id,
            ),
            search_condition(self.text, "request_id", "model"),
            *(
                f"duration_ms {op} {literal(bound)}"
                for op, bound in bounds.items()
                if bound is not None
            ),
        )


def union_requests(usage: DataFrame, errors: DataFrame) -> DataFrame:
    """Union successful and failed requests. `error_platform` is populated only for failures."""
    common_cols = (
        "id",
        "created_at",
        "request_id",
        "user_id",
        "api_key_id",
        "account_id",
        "group_id",
        "model",
        "duration_ms",
    )
    failures = errors.where("status_code >= 400").selectExpr(
        "'error' AS kind",
        *common_cols,
        f"{ERROR_PLATFORM} AS error_platform",
        "status_code",
        "error_phase",
    )
    return usage.selectExpr("'success' AS kind", *common_cols).unionByName(
        failures, allowMissingColumns=True
    )


def build_request_timeline(requests: DataFrame, *, slowest_first: bool) -> DataFrame:
    """Add a 1-based row number to all requests, newest first, or by descending duration if `slowest_first` is set."""
    newest_first = [descending("unix_micros(created_at)"), "kind", descending("id")]
    sort_keys = (
        [descending("duration_ms"), *newest_first] if slowest_first else newest_first
    )
    return with_row_number(requests, [], sort_keys)
