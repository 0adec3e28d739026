"""Routing scores for supplier accounts, based on priority, load and recent request outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from meterflow.functions.clock import in_time_range
from meterflow.functions.sql import to_columns, literal, named
from meterflow.operators.primitives.joins import top_per_key
from meterflow.operators.primitives.ordered import SLICE, Slicing
from meterflow.operators.reliability.accounts import in_flight, with_states
from meterflow.sources.tables import live

# Smoothing factor of the exponential moving averages: the weight of the latest outcome.
SMOOTHING = 0.2

# Routing score weights. Each factor is normalized to the range 0 to 1.
SCORE_WEIGHTS = {
    "priority": 1.0,
    "load": 1.0,
    "queue": 0.7,
    "success": 0.8,
    "latency": 0.5,
}


def _apply_decay(value: str, age: str) -> str:
    return f"{value} * pow({literal(1 - SMOOTHING)}, {age})"


def compute_moving_averages(usage: DataFrame, errors: DataFrame) -> DataFrame:
    """Compute each account's exponential moving averages of `failure_rate` and `latency` (time to first token).

    An EMA is a weighted sum in which each outcome decays by the number of later outcomes. Each slice of an
    account's history is aggregated separately, then its partial sum is decayed by the outcome count of later slices.
    """
    successes = usage.selectExpr(
        "account_id",
        "created_at",
        "0 AS failed",
        "id",
        "if(first_token_ms > 0, first_token_ms, NULL) AS sample",
    )
    failures = errors.where("status_code >= 400 AND account_id IS NOT NULL")
    outcomes = successes.union(
        failures.selectExpr("account_id", "created_at", "1", "id", "NULL")
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_window = f"OVER (PARTITION BY account_id, {SLICE} ORDER BY created_at DESC, failed DESC, id DESC {frame})"
    account_window = f"OVER (PARTITION BY account_id ORDER BY {SLICE} DESC {frame})"
    slice_aggs = named(
        outcomes="count(*)",
        samples="count(sample)",
        failed=f"sum({_apply_decay('failed', 'age')}) * {literal(SMOOTHING)}",
        sampled=f"sum({_apply_decay('sample', 'sample_age')}) * {literal(SMOOTHING)}",
        first_sample="max_by(sample, nvl2(sample, sample_age, NULL))",
    )
    # The EMA is seeded with the first sample, so that sample also gets the residual weight.
    seed_term = _apply_decay(
        f"min_by(first_sample, nvl2(first_sample, {SLICE}, NULL))", "sum(samples)"
    )
    account_aggs = named(
        failure_rate=f"sum({_apply_decay('failed', 'coalesce(age, 0)')})",
        latency=f"round(sum({_apply_decay('sampled', 'coalesce(sample_age, 0)')}) + {seed_term}, 9)",
    )
    return (
        Slicing.of(outcomes, ["account_id"], ["created_at", "failed", "id"])
        .sliced(outcomes)
        .withColumns(
            to_columns(
                age=f"count(*) {slice_window}",
                sample_age=f"count(sample) {slice_window}",
            )
        )
        .groupBy("account_id", SLICE)
        .agg(*slice_aggs)
        .withColumns(
            to_columns(
                age=f"sum(outcomes) {account_window}",
                sample_age=f"sum(samples) {account_window}",
            )
        )
        .groupBy("account_id")
        .agg(*account_aggs)
    )


def _with_score(
    candidates: DataFrame,
    averages: DataFrame,
    partition_col: str,
    load: str = "1",
    queue: str = "1",
) -> DataFrame:
    """Add `success_rate`, `latency` and a `score` relative to the candidates with the same `partition_col` value."""

    def inverse_min_max_scale(measure: str, default: str) -> str:
        max_value, min_value = (
            f"double({agg}({measure}) OVER (PARTITION BY {partition_col}))"
            for agg in ("max", "min")
        )
        return f"coalesce(try_divide({max_value} - {measure}, {max_value} - {min_value}), {default})"

    factors = {
        "priority": inverse_min_max_scale("priority", "1D"),
        "load": load,
        "queue": queue,
        "success": "success_rate",
        "latency": inverse_min_max_scale("latency", "0.5D"),
    }
    score = " + ".join(
        f"{literal(weight)} * ({factors[name]})"
        for name, weight in SCORE_WEIGHTS.items()
    )
    return (
        candidates.join(averages, "account_id", "left")
        .withColumns(to_columns(success_rate="1 - coalesce(failure_rate, 0)"))
        .withColumns(to_columns(score=score))
    )


def compute_idle_scores(
    accounts: DataFrame, usage: DataFrame, errors: DataFrame
) -> DataFrame:
    """Score each schedulable account within its platform, assuming zero load."""
    schedulable = (
        live(accounts)
        .where("status = 'active' AND schedulable")
        .withColumnRenamed("id", "account_id")
    )
    scored = _with_score(
        schedulable, compute_moving_averages(usage, errors), "platform"
    )
    return scored.select("account_id", "platform", "success_rate", "latency", "score")


def build_shortlists(
    accounts: DataFrame, usage: DataFrame, errors: DataFrame, now: datetime, top_n: int
) -> DataFrame:
    """Return each group's top available accounts at `now`, with `load_skew`, the load stddev of all its candidates.

    In-flight requests above an account's concurrency count as queued. Load is 0 unless concurrency is positive.
    """
    in_flight_counts = (
        in_flight(usage, now).groupBy("account_id").agg(*named(running="count(*)"))
    )
    load_columns = to_columns(
        load_percent="if(concurrency > 0, 100 * coalesce(running, 0) div concurrency, 0)",
        waiting="if(concurrency > 0, greatest(running - concurrency, 0), 0)",
    )
    candidates = (
        with_states(accounts, literal(now))
        .where("is_available")
        .withColumnRenamed("id", "account_id")
        .join(in_flight_counts, "account_id", "left")
        .withColumns(load_columns)
        .selectExpr(
            "*", "explode(array_distinct(array_compact(group_ids))) AS group_id"
        )
    )
    averages = compute_moving_averages(
        *(log.where(in_time_range("created_at", None, now)) for log in (usage, errors))
    )
    queue_factor = (
        "1 - waiting / greatest(max(waiting) OVER (PARTITION BY group_id), 1)"
    )
    return (
        _with_score(
            candidates,
            averages,
            "group_id",
            "1 - least(load_percent, 100) / 100",
            queue_factor,
        )
        # Round so that floating-point error does not break ties between equally scored accounts.
        .withColumns(to_columns(score="round(score, 9)"))
        .withColumns(
            to_columns(
                load_skew="stddev_pop(load_percent) OVER (PARTITION BY group_id)"
            )
        )
        .transform(
            top_per_key,
            ["group_id"],
            "score DESC, priority, load_percent, account_id",
            top_n,
        )
        .select(
            "group_id",
            "position",
            "account_id",
            "score",
            "load_percent",
            "waiting",
            "load_skew",
        )
    )
