"""Exact top-k search by inner product over vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are stored in pages, along with an approximation that quantizes each component to a one-byte grid cell. The
filter phase scans only these cells to compute lower and upper bounds on every score. The refinement phase reads exact
vectors from candidate pages only, highest upper bound first, until the top k are certain. A higher score corresponds
to a shorter distance, so an upper bound on score is a lower bound on distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meterflow.functions.sql import to_columns, named
from meterflow.llm.batches import as_lists, as_matrix, as_rows
from meterflow.llm.corpus import IS_FINITE, VECTOR
from meterflow.operators.primitives.joins import attach, broadcast_if_small, top_per_key
from meterflow.sources.scratch import materialize_as_parquet

_CELLS = 256
_QUERIES_PER_STEP = 256

# Bounds are computed in doubles. This fraction of the largest possible score far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9

_PAGE_SCHEMA = "page long, rows long, lows array<long>, steps array<long>, cells binary, vec_ids binary, vectors binary"
_BOUNDS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "floors": pa.list_(pa.float64()),
        "pages": pa.list_(pa.int64()),
        "ceilings": pa.list_(pa.float64()),
    }
)
_SCORES_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


@dataclass(frozen=True)
class IndexLayout:
    """Partition sizes: about `page_rows` vectors per page, `section_pages` pages and `block_queries` queries per task."""

    page_rows: int = 2048
    section_pages: int = 64
    block_queries: int = 8192


def quantize_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize `embeddings` (vec_id, embedding) to one integer `vector` per vec_id, using floor(scale * x).

    Drops rows with a null id, a null vector, a non-finite value, or a squared norm that would overflow 64 bits.
    Deduplicates by id, keeping the vector that sorts first. Other columns are ignored.
    """
    fits_int64 = f"aggregate(vector, 0D, (sum, x) -> sum + pow(abs({int(scale)} * x) + 1, 2)) < pow(2, 63)"
    valid_rows = embeddings.select(
        *named(vec_id="bigint(vec_id)", vector=VECTOR)
    ).where(f"{IS_FINITE} AND {fits_int64}")
    quantized = f"min(transform(vector, x -> floor({int(scale)} * x)))"
    return (
        valid_rows.where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(*named(vector=quantized))
    )


def _build_page(rows: pa.Table) -> pa.Table:
    vectors = as_matrix(rows["vector"])
    minima = vectors.min(axis=0)
    cell_widths = (vectors.max(axis=0) - minima) // _CELLS + 1
    return pa.table(
        {
            "page": rows["page"][:1],
            "rows": [len(rows)],
            "lows": as_rows(minima[None]),
            "steps": as_rows(cell_widths[None]),
            "cells": [((vectors - minima) // cell_widths).astype(np.uint8).tobytes()],
            "vec_ids": [rows["vec_id"].to_numpy().tobytes()],
            "vectors": [vectors.tobytes()],
        }
    )


def build_approximation_file(
    vectors: DataFrame, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Partition `quantize_vectors` output into pages. In Parquet, cells can be read without the exact vectors."""
    num_pages = math.ceil(vectors.count() / layout.page_rows) or 1
    paged = vectors.withColumns(to_columns(page=f"pmod(xxhash64(vec_id), {num_pages})"))
    return paged.groupBy("page").applyInArrow(_build_page, _PAGE_SCHEMA)


def _score_bounds(queries: np.ndarray, page: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's approximate scores against a page's cell midpoints, and their maximum error."""
    minima = np.array(page["lows"], float)
    cell_widths = np.array(page["steps"], float)
    cells = np.frombuffer(page["cells"], np.uint8).reshape(page["rows"], len(minima))
    max_error = (cell_widths - 1) / 2 + _ROUNDING_TOLERANCE * (
        np.abs(minima) + _CELLS * cell_widths
    )
    return (
        queries @ (minima + (cell_widths - 1) / 2 + cells * cell_widths).T,
        (np.abs(queries) @ max_error)[:, None],
    )


def _scan_cells(k: int, pages: pa.Table, queries: pa.Table) -> pa.Table:
    """Return each query's top k + 1 lower bounds in a section, and the pages whose upper bound reaches the lowest.

    One bound may belong to the query's own row, so keeping k + 1 ensures that k other rows meet this threshold.
    """
    results = [_BOUNDS_SCHEMA.empty_table()]
    page_records = pages.to_pylist()
    for batch in queries.to_batches(_QUERIES_PER_STEP) if page_records else []:
        lower_bounds = np.full((len(batch), k + 1), -np.inf)
        upper_bounds = []
        for page in page_records:
            estimates, max_error = _score_bounds(
                as_matrix(batch["vector"], len(page["lows"])), page
            )
            lower_bounds = np.partition(
                np.hstack([lower_bounds, estimates - max_error]), -k - 1, axis=1
            )[:, -k - 1 :]
            upper_bounds.append(estimates.max(axis=1, keepdims=True) + max_error)
        upper_bounds = np.hstack(upper_bounds)
        is_candidate = upper_bounds >= lower_bounds.min(axis=1, keepdims=True)
        page_ids = pages["page"].to_numpy()[np.nonzero(is_candidate)[1]]
        counts = is_candidate.sum(axis=1)
        columns = [
            batch["query_id"],
            as_rows(lower_bounds),
            as_lists(page_ids, counts),
            as_lists(upper_bounds[is_candidate], counts),
        ]
        results.append(pa.table(columns, schema=_BOUNDS_SCHEMA))
    return pa.concat_tables(results)


def _top_k_in_page(
    query: np.ndarray,
    upper_bounds: np.ndarray,
    scan_order: np.ndarray,
    page: dict,
    k: int,
) -> np.ndarray:
    """Return a query's top k vec_ids and scores among the rows in `scan_order`, stopping early once they are final."""
    top_k, num_read = np.empty((2, 0), np.int64), 0
    while num_read < len(scan_order) and (
        top_k.shape[1] < k or upper_bounds[scan_order[num_read]] >= top_k[1, -1]
    ):
        rows = scan_order[num_read : 2 * num_read + k]
        top_k = np.hstack(
            [top_k, [page["vec_ids"][rows], page["vectors"][rows] @ query]]
        )
        top_k = top_k[:, np.lexsort([top_k[0], -top_k[1]])[:k]]
        num_read = num_read + len(rows)
    return top_k


def _score_page(k: int, pages: pa.Table, visits: pa.Table) -> pa.Table:
    """Compute one page's exact top-k scores for each query in `visits`, pruning rows that cannot reach its `floor`."""
    results = [_SCORES_SCHEMA.empty_table()]
    for page in pages.to_pylist():
        page["vec_ids"] = np.frombuffer(page["vec_ids"], np.int64)
        page["vectors"] = np.frombuffer(page["vectors"], np.int64).reshape(
            page["rows"], len(page["lows"])
        )
        for batch in visits.to_batches(_QUERIES_PER_STEP):
            queries, matches = as_matrix(batch["vector"], len(page["lows"])), []
            query_ids = batch["query_id"].to_numpy()
            thresholds = batch["floor"].to_numpy()
            for query, query_id, threshold, upper_bounds in zip(
                queries, query_ids, thresholds, np.add(*_score_bounds(queries, page))
            ):
                rows = np.flatnonzero(
                    (upper_bounds >= threshold) & (page["vec_ids"] != query_id)
                )
                matches.append(
                    _top_k_in_page(
                        query,
                        upper_bounds,
                        rows[np.argsort(-upper_bounds[rows])],
                        page,
                        k,
                    )
                )
            repeated_ids = np.repeat(query_ids, [top_k.shape[1] for top_k in matches])
            results.append(
                pa.table([repeated_ids, *np.hstack(matches)], schema=_SCORES_SCHEMA)
            )
    return pa.concat_tables(results)


def _find_candidate_pages(
    pages: DataFrame, queries: DataFrame, k: int, layout: IndexLayout
) -> DataFrame:
    """Run the filter phase: return candidate (query_id, page) pairs with the query's score threshold, `floor`."""
    num_sections = math.ceil(pages.count() / layout.section_pages) or 1
    num_blocks = math.ceil(queries.count() / layout.block_queries) or 1
    replicated_cells = pages.drop("vec_ids", "vectors").selectExpr(
        "*",
        f"page % {num_sections} AS section",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
    )
    replicated_queries = queries.selectExpr(
        "*",
        f"explode(sequence(0L, {num_sections - 1})) AS section",
        f"pmod(xxhash64(query_id), {num_blocks}) AS block",
    )
    tiles = replicated_cells.groupBy("section", "block").cogroup(
        replicated_queries.groupBy("section", "block")
    )
    bounds = materialize_as_parquet(
        tiles.applyInArrow(partial(_scan_cells, k), from_arrow_schema(_BOUNDS_SCHEMA))
    )
    lower_bounds = top_per_key(
        bounds.selectExpr("query_id", "explode(floors) AS floor"),
        ["query_id"],
        "floor DESC",
        k + 1,
    )
    upper_bounds = bounds.selectExpr(
        "query_id", "inline(arrays_zip(pages, ceilings)) AS (page, ceiling)"
    )
    candidates = upper_bounds.join(
        lower_bounds.where(f"position = {k + 1}"), "query_id"
    ).where("ceiling >= floor")
    return materialize_as_parquet(candidates.select("query_id", "page", "floor"))


def search_top_k(
    pages: DataFrame,
    queries: DataFrame,
    k: int = 10,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return each query's top k other vectors by inner product: query_id, 1-based `rank`, vec_id and `score`.

    `pages` is the stored output of `build_approximation_file` and `queries` comes from `quantize_vectors`; both stay
    distributed. Ties go to the lower vec_id. If there are fewer than k other vectors, all are returned. Shorter vectors
    are zero-padded. A hot page needed by many queries is replicated across several tasks.
    """
    queries = materialize_as_parquet(
        queries.select(*named(query_id="vec_id"), "vector")
    )
    candidates = _find_candidate_pages(pages, queries, k, layout)
    salt_counts = broadcast_if_small(
        candidates.groupBy("page").agg(
            *named(readers=f"ceil(count(*) / {layout.block_queries})")
        )
    )
    salted_candidates = attach(candidates, salt_counts, ["page"]).withColumns(
        to_columns(reader="pmod(xxhash64(query_id), readers)")
    )
    replicated_pages = attach(pages, salt_counts, ["page"], "inner").selectExpr(
        "*", "explode(sequence(0L, readers - 1)) AS reader"
    )
    tiles = replicated_pages.drop("readers").groupBy("page", "reader")
    tiles = tiles.cogroup(
        salted_candidates.drop("readers")
        .join(queries, "query_id")
        .groupBy("page", "reader")
    )
    scores = tiles.applyInArrow(
        partial(_score_page, k), from_arrow_schema(_SCORES_SCHEMA)
    )
    ranked = top_per_key(scores, ["query_id"], "score DESC, vec_id", k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
