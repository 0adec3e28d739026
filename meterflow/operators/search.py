"""Sorting and pagination for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from meterflow.functions.sql import named
from meterflow.operators.primitives.joins import rank_top_n

MAX_PAGE_SIZE = 1000


@dataclass(frozen=True)
class Page:
    """Pagination parameters. `sort` is a column name; nulls sort last in either direction."""

    number: int = 1
    size: int = 20
    sort: str = "created_at"
    descending: bool = True

    def __post_init__(self) -> None:
        if self.number < 1 or not 1 <= self.size <= MAX_PAGE_SIZE:
            raise ValueError(f"pages count from 1 and hold 1 to {MAX_PAGE_SIZE} rows")


def paginate(
    df: DataFrame,
    page: Page,
    tiebreakers: Sequence[str] = ("id",),
    *,
    exact_total: bool = True,
) -> DataFrame:
    """Return one page of rows, with each row's `position` in the full sorted result.

    If `exact_total` is set, add the full row count as `total`. Otherwise, skip that extra scan and add `has_more`,
    which indicates whether there is a next page.
    """
    direction = desc_nulls_last if page.descending else asc_nulls_last
    order_by = [direction(name) for name in dict.fromkeys([page.sort, *tiebreakers])]
    offset = (page.number - 1) * page.size
    if exact_total:
        page_rows = rank_top_n(df, order_by, page.size, offset).withColumn(
            "total", df.agg(*named(total="count(*)")).scalar()
        )
    else:
        with_lookahead = rank_top_n(df, order_by, page.size + 1, offset)
        flagged = with_lookahead.selectExpr(
            "*", f"count(*) OVER () > {page.size} AS has_more"
        )
        page_rows = flagged.where(f"position <= {offset + page.size}")
    return page_rows.withColumn("position", col("position").cast("bigint"))
