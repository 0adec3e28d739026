"""Skew-resistant running totals, row numbers and sliding sums.

A plain window sends all rows of a key to one task. This module range-partitions rows on (key, order) into slices of
roughly equal size, runs a window within each slice, and adds the totals of the key's preceding slices. The slice
boundaries come from a sample; they affect only how balanced the slices are, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_json, lit, to_json
from pyspark.sql.types import ArrayType

from meterflow.functions.numbers import addition_safe_type
from meterflow.functions.sql import (
    to_columns,
    explode_structs,
    named,
    is_in,
    named_struct,
)
from meterflow.operators.primitives.joins import attach, broadcast_if_small
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.tables import TIMESTAMP_OPTIONS

SLICE = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.meterflow.minSliceRows"
_MIN_SLICE_ROWS = 4096
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 100
_MAX_SAMPLES = 250_000


def descending(int_expr: str) -> str:
    """Return an ascending sort key that puts integers in descending order, with nulls last."""
    return f"coalesce(~bigint({int_expr}), {2**63 - 1})"


def _position(keys: Sequence[str], order: Sequence[str]) -> str:
    return named_struct(
        **{f"part_{index}": part for index, part in enumerate([*keys, *order])}
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"


@dataclass(frozen=True)
class Slicing:
    """Range partition boundaries over the columns `keys` and the ascending sort expressions `order`.

    `cuts` holds the boundaries as JSON, and `cut_keys` the hashes of the keys at those boundaries: only these keys can
    span multiple slices. A slicing applies to any DataFrame with these columns, so it can be sampled from a cheap
    scan and applied after an expensive join.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...] = ()
    cut_keys: tuple[int, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Slicing:
        """Choose boundaries that divide the rows evenly, using a sample of bounded size."""
        conf = rows.sparkSession.conf
        row_count = rows.count()
        num_slices = min(
            row_count // int(conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS))),
            _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
            _MAX_SLICES,
        )
        if num_slices < 2:
            return cls(tuple(keys), tuple(order))
        sample_size = min(num_slices * _SAMPLES_PER_SLICE, _MAX_SAMPLES)
        sample = (
            rows.select(*named(position=_position(keys, order), key=_key_hash(keys)))
            .sample(min(1.0, sample_size / row_count), seed=0)
            .orderBy("position")
            .limit(2 * sample_size)
            .select(to_json("position", TIMESTAMP_OPTIONS), "key")
            .collect()
        )
        bounds = [sample[len(sample) * i // num_slices] for i in range(1, num_slices)]
        return cls(
            tuple(keys),
            tuple(order),
            tuple(bound for bound, _ in bounds),
            tuple({key for _, key in bounds}),
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE` and put each slice in its own partition, so windows within a slice need no further shuffle."""
        return (
            self._numbered(rows).repartitionById(len(self.cuts) + 1, SLICE)
            if self.cuts
            else self._numbered(rows)
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        """Add the column `SLICE`: the number of boundaries at or before the row, found by binary search."""
        df = rows.selectExpr("*", f"0 AS {SLICE}")
        if not self.cuts:
            return df
        df = df.withColumns(to_columns(_position=_position(self.keys, self.order)))
        bounds_type = ArrayType(df.schema["_position"].dataType)
        df = df.withColumn(
            "_cuts",
            from_json(lit(f"[{','.join(self.cuts)}]"), bounds_type, TIMESTAMP_OPTIONS),
        )
        # Use one projection per step to stay in codegen; a loop inside an expression would be interpreted.
        for power in reversed(range(len(self.cuts).bit_length())):
            candidate = f"{SLICE} + {1 << power}"
            df = df.withColumn(
                SLICE,
                F.expr(
                    f"if(get(_cuts, {candidate} - 1) <= _position, {candidate}, {SLICE})"
                ),
            )
        return df.drop("_position", "_cuts")

    def straddling(self, rows: DataFrame) -> DataFrame:
        """Return the rows of boundary keys with their `SLICE`: at most two (key, slice) groups per boundary."""
        return self._numbered(rows.where(is_in(_key_hash(self.keys), self.cut_keys)))

    def running(
        self,
        rows: DataFrame,
        sums: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima of expressions per key, up to and including the current row."""
        sums, maxima = sums or {}, maxima or {}
        agg_funcs = {**dict.fromkeys(sums, "sum"), **dict.fromkeys(maxima, "max")}
        aggregates = {
            name: f"{agg_funcs[name]}({expr})"
            for name, expr in {**sums, **maxima}.items()
        }
        group_keys = [*self.keys, SLICE]
        running_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY {', '.join(self.order)} ROWS UNBOUNDED PRECEDING"
        partials = self.sliced(rows).withColumns(
            to_columns(
                **{
                    name: f"{aggregate} OVER ({running_window})"
                    for name, aggregate in aggregates.items()
                }
            )
        )
        if not self.cuts:
            return partials.drop(SLICE)

        partition_by = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        preceding_window = f"{partition_by} ORDER BY {SLICE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        types = dict(partials.dtypes)
        offset_exprs = {}
        merged_exprs = {}
        for name in agg_funcs:
            # Without the casts, decimal precision would grow at each step until Spark reduces the scale.
            offset = f"_carried_{name}"
            offset_exprs[offset] = (
                f"cast({agg_funcs[name]}({name}) OVER ({preceding_window}) AS {addition_safe_type(types[name])})"
            )
            partial = f"cast({name} AS {addition_safe_type(types[name])})"
            merged = (
                f"coalesce({partial} + {offset}, {name}, {offset})"
                if name in sums
                else f"greatest({name}, {offset})"
            )
            merged_exprs[name] = f"cast({merged} AS {types[name]})"
        offsets = (
            self.straddling(rows)
            .groupBy(*group_keys)
            .agg(*named(**aggregates))
            .select(*group_keys, *named(**offset_exprs))
        )
        # The broadcast holds at most 2 * _MAX_SLICES rows, regardless of input size.
        return (
            attach(partials, broadcast(offsets), group_keys)
            .withColumns(to_columns(**merged_exprs))
            .drop(SLICE, *offset_exprs)
        )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key. The input is read more than once, so checkpoint it first if expensive."""
    return Slicing.of(rows, keys, order).running(rows, sums, maxima)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a 1-based row number per key, or a global row number if `keys` is empty."""
    return with_running_aggregates(rows, keys, order, sums={name: "1"})


def with_sliding_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    sums: Mapping[str, str],
    *,
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add per-key sums over the range from `before` microseconds earlier to `after` later, inclusive.

    Each row is added to a running total when it enters the range and subtracted when it leaves, so the cost stays
    linear however many rows share a range.
    """
    micros = f"unix_micros({time})"
    sweep_points = explode_structs(
        named_struct(_at=f"{micros} - {after}", _sign="1"),
        named_struct(_at=micros, _sign="0"),
        named_struct(_at=f"{micros} + {before}", _sign="-1"),
    )
    sweep_events = rows.where(f"{time} IS NOT NULL").selectExpr(
        "*", "xxhash64(*) AS _tie", sweep_points
    )
    deltas = {name: f"_sign * ({expr})" for name, expr in sums.items()}
    return (
        with_running_aggregates(sweep_events, keys, ["_at", "-_sign", "_tie"], deltas)
        .where("_sign = 0")
        .drop("_at", "_sign", "_tie")
    )


def find_first_threshold_crossing(
    charges: DataFrame,
    limits: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    stretch: str,
    amount: str,
    passed: str,
) -> DataFrame:
    """Return the charge at which each key's running sum of the positive `amount` first crosses a threshold.

    `limits` is joined on whichever `keys` it contains. `passed` is the threshold predicate over its columns and the
    `{spent}` placeholder. Charges are pre-aggregated by `stretch`, a coarse bucket expression that must be
    non-decreasing along `order`, so only the bucket containing the crossing is sorted. The result has the columns of
    both DataFrames, `spent` and `position` at that charge, and the per-key totals `all_spent` and `all_charges`.
    """

    def crosses_threshold(before: str, after: str) -> str:
        return f"({passed.format(spent=f'({after})')}) AND NOT ({passed.format(spent=f'({before})')})"

    bucketed = charges.withColumns(to_columns(_stretch=stretch))
    total_type = addition_safe_type(charges.agg({amount: "sum"}).dtypes[0][1])
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY _stretch ROWS BETWEEN UNBOUNDED PRECEDING AND"
    totals = to_columns(
        _spent_before=f"cast(coalesce(sum(_spent) OVER ({window_prefix} 1 PRECEDING), 0) AS {total_type})",
        _charges_before=f"coalesce(sum(_charges) OVER ({window_prefix} 1 PRECEDING), 0)",
        all_spent=f"cast(sum(_spent) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {total_type})",
        all_charges=f"sum(_charges) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
    )
    crossing_buckets = (
        bucketed.groupBy(*keys, "_stretch")
        .agg(*named(_spent=f"sum({amount})", _charges="count(*)"))
        .join(limits, [key for key in keys if key in limits.columns])
        .withColumns(totals)
        .where(crosses_threshold("_spent_before", "_spent_before + _spent"))
    )
    candidates = checkpoint_dataframe(
        attach(
            bucketed, broadcast_if_small(crossing_buckets), [*keys, "_stretch"], "inner"
        )
    )
    return (
        with_running_aggregates(
            candidates, keys, order, sums={"spent": amount, "position": "1"}
        )
        .withColumns(
            to_columns(
                spent=f"cast(_spent_before + cast(spent AS {total_type}) AS {total_type})"
            )
        )
        .withColumns(to_columns(position="_charges_before + position"))
        .where(crosses_threshold(f"spent - {amount}", "spent"))
        .drop("_stretch", "_spent", "_charges", "_spent_before", "_charges_before")
    )
