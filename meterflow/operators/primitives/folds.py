"""Ordered folds for stateful rules where each output depends on the previous one."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Fold = Callable[[Iterator[tuple]], Iterable[tuple]]

_BATCH_ROWS = 10_000


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Integer and float arrays without nulls use NumPy, which is much faster."""
    use_numpy = not column.null_count and (
        pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    )
    return column.to_numpy().tolist() if use_numpy else column.to_pylist()


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Fold,
    input_columns: Sequence[str],
    output_schema: str,
) -> DataFrame:
    """Stream each key's rows, sorted by `order_by`, through the generator `fold`.

    The fold takes tuples of `input_columns` and yields tuples matching `output_schema`; key columns are prepended to
    the result. Spark sorts the rows and streams them in Arrow batches, so no group is held in memory. Each key is still
    processed by one task: callers should pre-aggregate or bucket rows so that group size does not grow with traffic.
    """
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(output_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    num_keys = len(keys)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*map(_to_python_list, batch.columns)) for batch in batches
        )
        groups = groupby(rows, itemgetter(slice(num_keys)))
        get_values = itemgetter(slice(num_keys, None))
        results = (
            key + result
            for key, group in groups
            for result in fold(map(get_values, group))
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .select(*keys, *input_columns)
        .mapInArrow(fold_partition, schema)
    )
