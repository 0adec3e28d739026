"""Joins and per-key row selection that handle skewed keys and lookup tables of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    from_json,
    lit,
    row_number,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from meterflow.functions.sql import all_of, to_columns, named, named_struct
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.tables import TIMESTAMP_OPTIONS

BROADCAST_BYTES_SETTING = "spark.meterflow.maxBroadcastBytes"
_BROADCAST_BYTES = 64 * 1024 * 1024
_MAX_RULES = 100_000


def attach(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str | None = None,
) -> DataFrame:
    """Join on the shared columns `keys` using null-safe equality.

    The join keys are compared as a single struct. This also forces a separate shuffle when `other` is an aggregate,
    which adaptive query execution needs in order to split skewed partitions.
    """
    join_key = named_struct(**{name: name for name in keys})
    right_df = other.withColumns(to_columns(_key=join_key)).drop(*keys)
    return rows.join(right_df, expr(all_of(f"{join_key} = _key", condition)), how).drop(
        "_key"
    )


def look_up(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left", /, **columns: str
) -> DataFrame:
    """Join column `key` to `table.id` and add `columns` computed from `table`. Spark picks the strategy by size."""
    return rows.join(table.select(*named(**{key: "id"}, **columns)), key, how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure a derived lookup table. Hint a broadcast join if it is small, else a sort-merge join."""
    checkpointed = checkpoint_dataframe(rows)
    (size_bytes,) = checkpointed.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    max_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )
    return (
        broadcast(checkpointed)
        if size_bytes <= max_bytes
        else checkpointed.hint("merge")
    )


def filter_referenced(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the rows of `table` whose id appears in `rows[key]`. Small batches avoid shuffling the table."""
    return table.join(
        broadcast_if_small(rows.select(*named(id=key)).distinct()), "id", "left_semi"
    )


def collect_rules_as_array(rules: DataFrame, *order: str) -> Column:
    """Collect a table of rules that apply to every row into a constant array, sorted by `order`.

    Rules are hand-written configuration and should be few. An oversized table raises ValueError and is never truncated.
    """
    json_rows = (
        rules.orderBy(*order)
        .limit(_MAX_RULES + 1)
        .select(to_json(struct("*"), TIMESTAMP_OPTIONS))
        .collect()
    )
    if len(json_rows) > _MAX_RULES:
        raise ValueError(f"a rule table may have at most {_MAX_RULES} rows")
    return from_json(
        lit(f"[{','.join(text for (text,) in json_rows)}]"),
        ArrayType(rules.schema),
        TIMESTAMP_OPTIONS,
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest `order` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    return (
        rows.groupBy(*keys)
        .agg(*named(_first=f"min_by(struct({value_columns}), {order})"))
        .select(*keys, "_first.*")
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, size: int, name: str = "position"
) -> DataFrame:
    """Return the first `size` rows per key under the ORDER BY clause `order`, numbered from 1.

    For `size` up to 1000, Spark prunes rows before the shuffle.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return rows.withColumns(to_columns(**{name: rank})).where(f"{name} <= {int(size)}")


def rank_top_n(
    rows: DataFrame, order: Sequence[Column | str], size: int, skip: int = 0
) -> DataFrame:
    """Sort by `order` and return `size` rows from offset `skip`, with their 1-based overall `position`.

    Each task keeps only its top rows, so the unpartitioned window sees at most `size` rows.
    """
    top_rows = rows.orderBy(*order).offset(skip).limit(size)
    return top_rows.withColumn(
        "position", row_number().over(Window.orderBy(*order)) + skip
    )
