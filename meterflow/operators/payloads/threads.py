"""Link requests into conversation threads by matching message history prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.documents import canonical_json, items
from meterflow.functions.sql import named
from meterflow.operators.primitives.ordered import with_running_aggregates
from meterflow.operators.primitives.parsing import with_computed_once, with_document
from meterflow.sources.scratch import checkpoint_dataframe

_BLOCK = 128


def compute_history_digests(exchanges_df: DataFrame) -> DataFrame:
    """Compute each request's `digests`: one chained SHA-256 per history prefix, seeded with its caller and model."""
    history = f"if(protocol = 'contents', {items('document', 'contents')}, {items('document', 'messages')})"
    seed = f"concat_ws(',', api_key_id, protocol, {canonical_json('document', 'model')}, {canonical_json('document', 'system')})"
    extended_chain = "array_append(chain, unhex(sha2(concat(element_at(chain, -1), binary(to_json(history[at]))), 256)))"
    # array_append copies the array, so long histories are hashed in blocks.
    block_indices = f"sequence(start, least(start + {_BLOCK}, size(history)) - 1)"
    block_digests = f"aggregate({block_indices}, slice(element_at(blocks, -1), -1, 1), (chain, at) -> {extended_chain})"
    block_offsets = f"sequence(0, size(history) - 1, {_BLOCK})"
    initial_blocks = f"array(array(unhex(sha2({seed}, 256))))"
    extended_blocks = f"array_append(blocks, slice({block_digests}, 2, {_BLOCK}))"
    digests = f"flatten(aggregate({block_offsets}, {initial_blocks}, (blocks, start) -> {extended_blocks}))"
    return (
        with_document(
            exchanges_df.where(
                "api_key_id IS NOT NULL AND protocol IN ('messages', 'chat', 'contents')"
            ),
            "request_body",
        )
        .transform(with_computed_once, history=history)
        .where("size(history) > 0")
        .select(
            "id",
            *named(
                at="unix_micros(created_at)",
                digests=f"slice({digests}, 2, size(history))",
            ),
        )
    )


def find_parent_requests(requests_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Find each request's `parent_id` by longest history prefix match among earlier requests within `max_gap_micros`.

    Each prefix looks up the latest request whose full history equals it. A running maximum per digest keeps the row
    count linear for common prompts, unlike a self-join. A request's lookup rows sort before its candidate parent row
    (`answers`), so it cannot match itself.
    """
    exploded_digests = (
        "posexplode(array_append(digests, element_at(digests, -1))) AS (step, digest)"
    )
    prefixes_df = requests_df.selectExpr(
        "id", "at", "size(digests) AS length", exploded_digests
    ).selectExpr("id", "at", "step", "digest", "step = length AS answers")
    matches_df = with_running_aggregates(
        prefixes_df,
        ["digest"],
        ["at", "id", "answers"],
        maxima={"latest": "if(answers, struct(at, id), NULL)"},
    )
    parent_id_expr = (
        f"max_by(latest.id, if(at - latest.at <= {int(max_gap_micros)}, step, NULL))"
    )
    return (
        matches_df.where("NOT answers")
        .groupBy("id")
        .agg(*named(parent_id=parent_id_expr))
    )


def with_roots(edges_df: DataFrame) -> DataFrame:
    """Follow `parent_id` to add each row's root as `thread_id` and its distance from the root as `depth`.

    Uses pointer jumping: each iteration advances unresolved rows to their ancestor's ancestor, so a depth of n takes
    O(log n) iterations.
    """
    initial_columns = named(
        thread_id="coalesce(parent_id, id)",
        depth="nvl2(parent_id, 1, 0)",
        finished="parent_id IS NULL",
    )
    nodes_df = checkpoint_dataframe(
        edges_df.select("id", "parent_id", *initial_columns)
    )
    while not nodes_df.where("NOT finished").isEmpty():
        ancestors_df = nodes_df.selectExpr(
            "id AS thread_id", "struct(thread_id, depth, finished) AS above"
        )
        updated_df = (
            nodes_df.where("NOT finished")
            .join(ancestors_df, "thread_id")
            .selectExpr(
                "id",
                "parent_id",
                "above.thread_id",
                "depth + above.depth",
                "above.finished",
            )
        )
        nodes_df = checkpoint_dataframe(nodes_df.where("finished").union(updated_df))
    return nodes_df.drop("finished")
