"""Tests that the skew-resistant operators match single-pass sequential reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest

from meterflow.functions.clock import HOUR, SECOND
from meterflow.operators.primitives import joins, ordered, percentiles, windows
from tests.support.compare import assert_rows, records, sorted_tuples
from tests.support.tables import at


@pytest.fixture(scope="module")
def events():
    """Return skewed events: about half share one key and a third share one timestamp. One key is null."""
    rng = random.Random(7)
    rows = [
        {
            "id": event_id,
            "key": rng.choice([1] * 10 + [None, *range(2, 11)]),
            "time": at(
                seconds=0 if rng.random() < 1 / 3 else 20 * rng.randint(-5000, 5000)
            ),
            "amount": Decimal(rng.randint(1, 10**12)) / 10**10,
        }
        for event_id in range(3000)
    ]
    return sorted(rows, key=lambda row: (row["time"], row["id"]))


@pytest.fixture(scope="module")
def rows(spark, events):
    return (
        spark.createDataFrame(pa.Table.from_pylist(events)).repartition(5).checkpoint()
    )


def test_running_totals_and_maxima(rows, events):
    totals = Counter()
    maxima = Counter()
    expected = []
    for event in events:
        totals[event["key"]] += event["amount"]
        maxima[event["key"]] = max(maxima[event["key"]], event["amount"])
        expected.append((event["id"], totals[event["key"]], maxima[event["key"]]))
    running_df = ordered.with_running_aggregates(
        rows,
        ["key"],
        ["time", "id"],
        sums={"spent": "amount"},
        maxima={"highest": "amount"},
    )
    assert_rows(running_df.select("id", "spent", "highest"), expected)


def test_slicing_splits_hot_keys_and_timestamps(rows, events):
    sizes_df = (
        ordered.Slicing.of(rows, ["key"], ["time", "id"])
        .sliced(rows)
        .groupBy(ordered.SLICE)
        .count()
    )
    assert max(size for _, size in sorted_tuples(sizes_df)) < len(events) / 12


def test_global_row_numbers_order_nulls_last(rows, events):
    sorted_events = sorted(
        events, key=lambda event: (-(event["key"] or 0), event["id"])
    )
    numbered_df = ordered.with_row_number(rows, [], [ordered.descending("key"), "id"])
    assert_rows(
        numbered_df.select("id", "position"),
        [(event["id"], i) for i, event in enumerate(sorted_events, 1)],
    )


def test_sliding_sums_match_range_frame(rows):
    window_spec = f"PARTITION BY key ORDER BY unix_micros(time) RANGE BETWEEN {HOUR} PRECEDING AND {40 * SECOND} FOLLOWING"
    sums_df = ordered.with_sliding_sums(
        rows, ["key"], "time", {"near": "1"}, before=HOUR, after=40 * SECOND
    )
    assert sorted_tuples(sums_df, "id", "near") == sorted_tuples(
        rows.selectExpr("id", f"count(*) OVER ({window_spec}) AS near")
    )


@pytest.mark.parametrize(
    ("seconds", "gathered"), [(60, 200), (5 * 3600, 200), (1000, 0), (1000, 10**6)]
)
def test_window_starts_at_first_event_after_previous_window_ends(
    rows, events, settings, seconds, gathered
):
    settings({windows.MAX_COLLECTED_TIMES_SETTING: str(gathered)})
    starts, expected = {}, []
    for event in events:
        if event["key"] not in starts or event["time"] >= starts[
            event["key"]
        ] + timedelta(seconds=seconds):
            starts[event["key"]] = event["time"]
        expected.append((event["id"], starts[event["key"]]))
    assert_rows(
        windows.with_window_start(rows, ["key"], "time", seconds * SECOND).select(
            "id", "window_start"
        ),
        expected,
    )


def test_burst_is_spread_across_partitions_and_start_candidates_are_bounded(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            windows.MAX_COLLECTED_TIMES_SETTING: "1000",
        }
    )
    num_windows, window_length = 10, 5 * HOUR
    time_expr = f"pmod(xxhash64(id), if(id % 3 = 0, {60 * SECOND}, {num_windows * window_length}))"
    times_df = spark.range(60_000).selectExpr(
        "1 AS key", f"{window_length}L AS _length", f"{time_expr} AS _at"
    )
    burst_df = windows._prune_start_candidates(
        times_df, ["key"], windows._BANDS[0]
    ).where(f"_at < {60 * SECOND}")
    assert burst_df.selectExpr("spark_partition_id()").distinct().count() == 8
    assert (
        windows._find_candidate_starts(times_df, ["key"]).count()
        <= 4 * num_windows * (num_windows + 1) / 2
    )


def test_day_windows_start_on_active_days(spark):
    days = [date(2025, 1, day_of_month) for day_of_month in (1, 7, 8, 14, 20)]
    daily_df = spark.createDataFrame(
        pa.table({"key": [1] * 5, "days": pa.array([7] * 5, pa.int32()), "day": days})
    )
    start_days = sorted_tuples(
        windows.with_opening_day(daily_df, ["key", "days"], "days"), "opening_day"
    )
    assert [day.day for (day,) in start_days] == [1, 1, 8, 8, 20]


def test_percentiles_interpolate_exactly(rows, events):
    values = defaultdict(list)
    for event in events:
        values[event["key"]] += [event["id"] ** 2 % 977] if event["key"] != 2 else []
    histogram_df = percentiles.build_histogram(
        rows, ["key"], {"x": "if(key = 2, NULL, id * id % 977)"}, ["id"]
    )
    actual = records(
        percentiles.compute_percentiles(
            histogram_df, ["key"], {"x": (0, 50, 99, 100)}, ["id"]
        )
    )
    assert sum(row["id"] for row in actual) == sum(event["id"] for event in events)
    for row in actual:
        sorted_values = sorted(values[row["key"]])
        for percent in (0, 50, 99, 100):
            lower_index, fraction = divmod(
                Fraction(percent, 100) * (len(sorted_values) - 1), 1
            )
            bounds = sorted_values[lower_index : lower_index + 2]
            assert row[f"x_p{percent}"] == (
                bounds[0] + (bounds[-1] - bounds[0]) * fraction if bounds else None
            )


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, rows, settings):
    def get_join_plan():
        joined_df = joins.attach(
            rows, joins.broadcast_if_small(rows.groupBy("key").count()), ["key"]
        )
        assert joined_df.where("count > 0").count() == rows.count()
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_join_plan()
    settings({joins.BROADCAST_BYTES_SETTING: "10"})
    assert "BroadcastHashJoin" not in get_join_plan()


def test_join_to_aggregate_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )
    joined_df = joins.attach(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
