"""Weighted source mixing using hash thresholds computed from histograms, without sorting or shuffling documents.

Each source is repeated for as many full epochs as its target allows, and the remainder is filled with documents whose
hash is below a threshold. The hash is independent of the budget, so a smaller mix is always a subset of a larger one.
Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterflow.functions.sql import to_columns, literal, named
from meterflow.llm.corpus import TEXT_HASH, wrap_in_struct
from meterflow.operators.primitives.joins import attach, broadcast_if_small
from meterflow.operators.primitives.ordered import (
    with_row_number,
    with_running_aggregates,
)
from meterflow.sources.scratch import checkpoint_dataframe, materialize_as_parquet

WORD = r"[^\x20\x09-\x0D]+"

_BUCKET_BITS = 12
_HASH_BITS = 3 * _BUCKET_BITS
_NUM_COPIES = "epochs + int(lot < threshold)"


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating a budget across sources.

    `weights` is either a mapping from source to weight (0 for omitted sources) or a sequence that is cycled over the
    sources in code point order, nulls last. Each source is capped at `max_epochs` epochs, and any shortfall is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    max_epochs: int = 2
    seed: int = 0

    def lot(self) -> str:
        """Return the SQL hash expression that determines a document's sampling order within its source."""
        return f"shiftrightunsigned(xxhash64({int(self.seed)}, doc_id, {TEXT_HASH}), {64 - _HASH_BITS})"

    def weighed(self, sources: DataFrame) -> DataFrame:
        """Add each source's `weight`."""
        if isinstance(self.weights, Mapping):
            cases = (
                f"WHEN source <=> {literal(name)} THEN {float(value)}D"
                for name, value in self.weights.items()
            )
            return sources.withColumns(
                to_columns(weight=f"CASE {' '.join(cases)} ELSE 0D END")
            )
        weights_sql = literal([float(weight) for weight in self.weights])
        numbered = with_row_number(sources, [], ["source IS NULL", "source"])
        return numbered.withColumns(
            to_columns(weight=f"{weights_sql}[(position - 1) % {len(self.weights)}]")
        ).drop("position")


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = f"bigint(regexp_count(coalesce(text, ''), {literal(WORD)}))"
    return materialize_as_parquet(
        docs.select("doc_id", "source", *named(size=word_count, lot=config.lot()))
    )


def _compute_targets(
    doc_sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Compute the `target` per source and `budget`: the source's weight times a shared level, up to its cap.

    This is water-filling: sources reach their caps in order of size / weight. Capping any prefix of that order gives a
    lower bound on the true level, and the largest of those bounds is exact.
    """
    sources = checkpoint_dataframe(
        doc_sizes.groupBy("source").agg(*named(source_size="sum(size)"))
    )
    weighted = checkpoint_dataframe(config.weighed(sources))
    total_size, total_weight = weighted.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0D)"
    ).first()
    cap = f"{int(config.max_epochs)} * source_size"
    running_totals = with_running_aggregates(
        weighted.where("weight > 0"),
        [],
        ["source_size / weight", "source"],
        {"caps": cap, "weights": "weight"},
    )
    uncapped_weight = f"greatest({literal(total_weight)} - weights, 0) + weight"
    levels = running_totals.selectExpr(
        *(
            f"coalesce(max(({literal(float(budget * total_size))} - caps + {cap}) / ({uncapped_weight})), 0D)"
            for budget in budgets
        )
    ).first()
    budget_levels = f"arrays_zip({literal([float(budget) for budget in budgets])}, {literal(list(levels))})"
    source_budgets = weighted.selectExpr(
        "*", f"inline({budget_levels}) AS (budget, level)"
    )
    return source_budgets.select(
        "source",
        "budget",
        "source_size",
        *named(target=f"least(double({cap}), level * weight)"),
    )


def _refine_thresholds(plan: DataFrame, doc_sizes: DataFrame, shift: int) -> DataFrame:
    """Split each boundary bucket and move `threshold` to the sub-bucket where the running word count hits `wanted`."""
    in_bucket = f"shiftright(lot, {shift + _BUCKET_BITS}) = shiftright(threshold, {shift + _BUCKET_BITS})"
    boundaries = broadcast_if_small(
        plan.where("wanted > 0").select("source", "budget", "threshold", "wanted")
    )
    histogram = (
        attach(doc_sizes, boundaries, ["source"], "inner", in_bucket)
        .groupBy(
            "source",
            "budget",
            "wanted",
            *named(edge=f"shiftleft(shiftright(lot, {shift}), {shift})"),
        )
        .agg(*named(words="sum(size)"))
    )
    preceding_words = "sum(words) OVER (PARTITION BY source, budget ORDER BY edge ROWS UNBOUNDED PRECEDING) - words"
    return (
        histogram.withColumns(to_columns(rest=f"wanted - ({preceding_words})"))
        .where("0 < rest AND rest <= words")
        .selectExpr("source", "budget", "edge AS threshold", "rest AS wanted", "words")
    )


def _compute_thresholds(
    doc_sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Compute the target, full `epochs` and hash `threshold` per source and budget.

    Documents whose hash is below the threshold get one extra copy.
    """
    epochs = "int(coalesce(floor(try_divide(round(target), source_size)), 0))"
    targets = checkpoint_dataframe(
        _compute_targets(doc_sizes, config, budgets).withColumns(
            to_columns(epochs=epochs)
        )
    )
    plan = targets.withColumns(
        to_columns(
            threshold="0L", wanted="bigint(round(target)) - epochs * source_size"
        )
    )
    for shift in reversed(range(0, _HASH_BITS, _BUCKET_BITS)):
        plan = _refine_thresholds(plan, doc_sizes, shift)
    # The final bucket is a single hash value. Include it unless excluding it is closer to the target.
    thresholds = plan.select(
        "source", "budget", *named(threshold="threshold + int(2 * wanted >= words)")
    )
    return broadcast_if_small(
        attach(targets, thresholds, ["source", "budget"]).fillna(0, "threshold")
    )


def build_mix_plan(
    docs: DataFrame, config: MixConfig = MixConfig(), budgets: Sequence[float] = (1.5,)
) -> DataFrame:
    """Compute the number of copies of each document (doc_id, text, source) per budget (a multiple of total words).

    Returns doc_id, source, budget, `size` in words, source_size, the source's `target`, `copies` and `taken` (words
    sampled). Each source is within half a document plus half a word of its target. Null text has no words, null sources
    form a single source, and sources without words are not sampled. Rows with the same id and text are all counted and
    are included or excluded together. Other columns are ignored, and the result is independent of row order.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    joined = attach(
        doc_sizes,
        _compute_thresholds(doc_sizes, config, sorted(set(budgets))),
        ["source"],
    )
    plan = joined.withColumns(to_columns(copies=_NUM_COPIES, taken="copies * size"))
    return plan.select(
        "doc_id", "source", "budget", "size", "source_size", "target", "copies", "taken"
    )


def mix_documents(
    docs: DataFrame, config: MixConfig = MixConfig(), budget: float = 1.5
) -> DataFrame:
    """Build the mixed dataset by repeating each row, with all its columns, as often as `build_mix_plan` specifies."""
    thresholds = _compute_thresholds(_compute_doc_sizes(docs, config), config, [budget])
    joined = attach(
        wrap_in_struct(docs, source="source", lot=config.lot()),
        thresholds,
        ["source"],
        "inner",
    )
    return joined.selectExpr("row", f"explode(array_repeat(0, {_NUM_COPIES}))").select(
        "row.*"
    )
