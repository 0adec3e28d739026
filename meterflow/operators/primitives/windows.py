"""Event-triggered windows: the first event at or after a window's end starts the next window.

Neither tumbling nor session windows can express this, because each window start depends on the previous one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterflow.functions.clock import floor_to
from meterflow.functions.sql import to_columns, named
from meterflow.operators.primitives.joins import attach, broadcast_if_small

# Keys with more events than this have their timestamps pruned before they are collected into one row.
MAX_COLLECTED_TIMES_SETTING = "spark.meterflow.maxGatheredTimes"
_MAX_COLLECTED_TIMES = 100_000

# Band counts for successive pruning passes over a hot key. The finest bands span about a second for 5-hour windows.
_BANDS = (16_384, 1024, 64, 4)


def _prune_start_candidates(
    timestamps: DataFrame, keys: Sequence[str], num_bands: int
) -> DataFrame:
    """Keep the timestamps that could start a window. Their number is bounded by the time span, not the event count.

    Time is divided into periods of one window length (`_lap`), and each period into the same bands. A timestamp can
    start a window only if it is the first in its band and period, or the first at or after the end of a window started
    by a candidate from the previous period. Each band can be processed independently.
    """
    # Encode window ends as even and timestamps as odd, so that each candidate sorts first or directly after an end.
    window_ends = "transform(element_at(found, -1), start -> 2 * (start + _length))"
    merged = f"sort_array(concat({window_ends}, transform(lap._times, time -> 2 * time + 1)))"
    encoded_candidates = "filter(both, (tagged, index) -> tagged & 1 = 1 AND coalesce(get(both, index - 1), 0) & 1 = 0)"
    fold_step = f"concat(found, transform(array({merged}), both -> transform({encoded_candidates}, tagged -> shiftright(tagged, 1))))"
    candidates = f"flatten(aggregate(_laps, array(array()::array<bigint>), (found, lap) -> {fold_step}))"
    band_keys = [*keys, "_length", "_band"]
    return (
        timestamps.withColumns(
            to_columns(_band=f"pmod(_at, _length) * {num_bands} div _length")
        )
        .repartition(*band_keys)
        .groupBy(*band_keys, *named(_lap=floor_to("_at", "_length")))
        .agg(*named(_times="collect_set(_at)"))
        .groupBy(*band_keys)
        .agg(*named(_laps="sort_array(collect_list(struct(_lap, _times)))"))
        .selectExpr(*keys, "_length", f"explode({candidates}) AS _at")
    )


def _find_candidate_starts(timestamps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prune the timestamps of hot keys using progressively wider bands, leaving other keys unchanged."""
    limit = int(
        timestamps.sparkSession.conf.get(
            MAX_COLLECTED_TIMES_SETTING, str(_MAX_COLLECTED_TIMES)
        )
    )
    hot_keys = broadcast_if_small(
        timestamps.groupBy(*keys).count().where(f"count > {limit}").drop("count")
    )
    if hot_keys.isEmpty():
        return timestamps
    pruned = attach(timestamps, hot_keys, keys, "left_semi").distinct()
    for num_bands in _BANDS:
        pruned = _prune_start_candidates(pruned, keys, num_bands)
    return attach(timestamps, hot_keys, keys, "left_anti").unionByName(pruned)


def with_window_start(
    events: DataFrame, keys: Sequence[str], time: str, length: int | str
) -> DataFrame:
    """Add `window_start` for windows of `length` microseconds that start at their triggering event.

    `length` may be an expression that is constant per key. One fold over a key's candidates finds the actual starts.
    """
    timed_events = events.withColumns(
        to_columns(_at=f"unix_micros({time})", _length=f"bigint({length})")
    )
    fold_step = "if(time < try_element_at(starts, -1) + _length, starts, array_append(starts, time))"
    starts = f"aggregate(sort_array(collect_set(_at)), array()::array<bigint>, (starts, time) -> {fold_step})"
    first_period = floor_to("_start", "_length")
    windows = (
        _find_candidate_starts(timed_events.select(*keys, "_length", "_at"), keys)
        .groupBy(*keys, "_length")
        .agg(*named(_starts=starts))
        .selectExpr(*keys, "_length", "explode(_starts) AS _start")
        .selectExpr(
            *keys,
            "_start",
            f"explode(array({first_period}, {first_period} + _length)) AS _lap",
        )
    )
    joined = attach(
        timed_events.withColumns(to_columns(_lap=floor_to("_at", "_length"))),
        windows,
        [*keys, "_lap"],
        condition="_start <= _at AND _at < _start + _length",
    )
    windowed_events = joined.withColumns(
        to_columns(window_start="timestamp_micros(_start)")
    )
    return windowed_events.drop("_at", "_length", "_lap", "_start")


def with_opening_day(daily: DataFrame, keys: Sequence[str], length: str) -> DataFrame:
    """Add `opening_day` for windows of whole calendar days that start on a day with activity.

    `daily` has one row per key and `day`, so each collected list is bounded by the date range. `length` names the
    column holding the window length in days, and must be one of `keys`.
    """
    value_columns = ", ".join(name for name in daily.columns if name not in keys)
    fold_step = (
        f"if(datediff(d, array_max(found)) < {length}, found, array_append(found, d))"
    )
    return (
        daily.groupBy(*keys)
        .agg(*named(_days=f"collect_list(struct({value_columns}))"))
        .withColumns(
            to_columns(
                _opened=f"aggregate(sort_array(_days.day), array()::array<date>, (found, d) -> {fold_step})"
            )
        )
        .selectExpr(*keys, "_opened", "inline(_days)")
        .withColumns(
            to_columns(opening_day="array_max(filter(_opened, d -> d <= day))")
        )
        .drop("_opened")
    )
