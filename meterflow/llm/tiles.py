"""Pairwise comparisons within groups of any size, split into tiles that each fit in one task.

A group is partitioned into blocks, and a tile pairs two of its blocks, or one with itself. Members are compared inside
a task, which returns only its results, so candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterflow.functions.sql import to_columns

Comparison = Callable[[pa.Table, pa.Table | None], pa.Table]


def compare_in_tiles(
    members: DataFrame, group_cols: Sequence[str], compare: Comparison, schema: str
) -> DataFrame:
    """Run `compare` on pairs of blocks in a group. Its second argument is None when a block is paired with itself.

    Each member has a `block` index and is compared with blocks 0 (inclusive) to `reach` (exclusive).
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        low, high = tile["low"][0], tile["high"][0]
        if low == high:
            return compare(tile, None)
        return compare(
            tile.filter(pc.equal(tile["block"], low)),
            tile.filter(pc.equal(tile["block"], high)),
        )

    replicated = members.selectExpr("*", "explode(sequence(0, reach - 1)) AS other")
    tiled = replicated.withColumns(
        to_columns(low="least(block, other)", high="greatest(block, other)")
    ).drop("reach", "other")
    return tiled.groupBy(*group_cols, "low", "high").applyInArrow(compare_tile, schema)
