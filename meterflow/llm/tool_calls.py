"""Validate tool-use conversations and serialize them as canonical JSON, linking results to calls in dependency order.

Only built-in Spark SQL is used. Calls and results are joined on their ids alone, so an ordinary message is shuffled
only once, when it is aggregated into its record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterflow.functions.sql import (
    to_columns,
    first_label,
    holds,
    literal,
    named,
    named_struct,
)
from meterflow.llm.argument_schemas import find_schema_violations
from meterflow.operators.primitives.joins import attach, broadcast_if_small
from meterflow.sources.scratch import materialize_as_parquet

TOOL_COLUMNS = {
    "tool_calls": "array<struct<id string, name string, arguments string, depends_on array<string>>>",
    "tool_call_id": "string",
}

_CALL_KEY = ["conv_id", "call_id"]

# A record's turn range is split into pieces if its message count exceeds this multiple of `turns_per_record`.
_SKEW_THRESHOLD = 4


def _topological_sort_calls(calls: str) -> str:
    """Sort a message's calls with Kahn's algorithm in SQL: `placed` in level order, `open` if blocked by a cycle."""
    is_blocked = holds("arrays_overlap(call.depends_on, state.open.id)")
    next_state = named_struct(
        placed=f"concat(state.placed, filter(state.open, call -> NOT {is_blocked}))",
        open=f"filter(state.open, call -> {is_blocked})",
    )
    return f"aggregate({calls}, {named_struct(placed=f'slice({calls}, 1, 0)', open=calls)}, (state, round) -> {next_state})"


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Add each message's sort key `place` (a total order within the conversation) and its `calls` in dependency order."""
    input_cols = {name: name for name in messages.columns}
    tool_exprs = {
        name: f"cast({input_cols.get(name, 'NULL')} AS {data_type})"
        for name, data_type in TOOL_COLUMNS.items()
    }
    derived_cols = to_columns(
        place=named_struct(
            is_last="turn IS NULL",
            turn="bigint(turn)",
            tie="xxhash64(role, text, tool_calls, tool_call_id)",
        ),
        sorted=_topological_sort_calls("array_compact(coalesce(tool_calls, array()))"),
        calls="concat(sorted.placed, sorted.open)",
        is_result="role <=> 'tool'",
    )
    return messages.select(
        "conv_id", "turn", "role", "text", *named(**tool_exprs)
    ).withColumns(derived_cols)


def _validate_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one narrow row per call: its `step`, errors within its message (`faults`) and external dependencies (`needs`)."""
    tool_cases = " ".join(
        f"WHEN name = {literal(name)} THEN {find_schema_violations('parsed', schema)}"
        for name, schema in tools.items()
    )
    argument_errors = f"CASE WHEN parsed IS NULL THEN array('unreadable_arguments') {tool_cases} ELSE array('unknown_tool') END"
    external_deps = "transform(calls, call -> array_except(array_compact(call.depends_on), calls.id))"
    return (
        messages.select(
            "conv_id",
            "place",
            "calls",
            *named(placed="size(sorted.placed)", needs=external_deps),
        )
        .selectExpr(
            "conv_id",
            "place",
            "placed",
            "posexplode(arrays_zip(calls, needs)) AS (step, own)",
        )
        .selectExpr(
            "*",
            "own.calls.*",
            "own.needs",
            "try_parse_json(own.calls.arguments) AS parsed",
        )
        .withColumns(
            to_columns(
                call_id="id",
                faults=f"concat({argument_errors}, if(step < placed, array(), array('cycle')))",
            )
        )
        .select(*_CALL_KEY, "place", "step", "name", "needs", "faults")
        .distinct()
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first `call` and the position of the first `result` per call id, so reused ids cause no join fan-out."""
    first_calls = (
        calls.where("call_id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(*named(call="min(struct(place, step, name))"))
    )
    first_results = results.groupBy(*_CALL_KEY).agg(*named(result="min(place)"))
    return attach(first_calls, first_results.hint("shuffle_hash"), _CALL_KEY)


def _find_call_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per call and validation `problem`."""
    link_checks = {
        "missing_id": "call_id IS NULL",
        "repeated_id": "call.place != place OR call.step != step",
        "unanswered": "result IS NULL",
    }
    call_problems = attach(calls, links, _CALL_KEY).selectExpr(
        *_CALL_KEY,
        "place",
        f"explode(array_compact(array_append(faults, {first_label(link_checks)}))) AS problem",
    )
    call_positions = links.selectExpr(
        "conv_id", "call_id AS need", "call.place AS source"
    )
    deps = attach(
        calls.selectExpr(*_CALL_KEY, "place", "explode(needs) AS need"),
        call_positions,
        ["conv_id", "need"],
    )
    unmet_deps = deps.where(f"NOT {holds('source < place')}")
    return call_problems.union(
        unmet_deps.selectExpr(*_CALL_KEY, "place", "'unmet_dependency'")
    )


def _serialize_message(name: str) -> str:
    """Build SQL that serializes a message as compact JSON, with sorted keys (including in arguments) and nulls omitted."""
    call = named_struct(
        arguments="coalesce(try_parse_json(own.arguments), cast(own.arguments AS variant))",
        depends_on="nullif(sort_array(array_distinct(array_compact(own.depends_on))), array())",
        id="own.id",
        name="own.name",
    )
    calls = f"if(size(calls) > 0, transform(calls, own -> {call}), NULL)"
    message = named_struct(
        content="text",
        name=name,
        role="role",
        tool_call_id="tool_call_id",
        tool_calls=calls,
    )
    return f"to_json({message}, map('ignoreNullFields', 'true'))"


def _position_results(results: DataFrame, links: DataFrame) -> DataFrame:
    """Convert results to record entries, moving each call's first result right after the calling message, in call order."""
    result_checks = {
        "orphan_result": "call IS NULL",
        "repeated_result": "result != place",
        "early_result": "place < call.place",
    }
    return attach(results, links, _CALL_KEY).select(
        *_CALL_KEY,
        *named(
            place="if(result = place, call.place, place)",
            step="if(result = place, call.step + 1, 0)",
            json=_serialize_message("call.name"),
            n_calls="size(calls)",
            problem=first_label(result_checks),
        ),
    )


def chat_records(
    messages: DataFrame, tools: Mapping[str, Mapping], turns_per_record: int = 1024
) -> DataFrame:
    """Serialize messages (conv_id, turn, role, text and, optionally, the `TOOL_COLUMNS`) for training.

    `tools` maps each tool's name to the JSON Schema of its arguments. The result has conv_id, part, piece, n_messages,
    n_calls, `json`, `problems` (turn, call_id, problem) and is_valid. Invalid data is reported rather than dropped, and
    arguments that are malformed or too large for Spark to parse are kept as a string.

    Record size is bounded. A conversation has one `part` per `turns_per_record` turns, and a part heavily skewed by
    duplicate turn numbers is split into pieces, keeping each result with its call. Duplicate rows count once, distinct
    messages in the same turn are ordered by hash, null turns form a null part, and rows with a null conv_id form one
    conversation. Null texts and roles are omitted from the JSON, and other columns are ignored.
    """
    prepared = _prepare_messages(messages)
    results = prepared.where("is_result").withColumn("call_id", col("tool_call_id"))
    calls = materialize_as_parquet(_validate_calls(prepared, tools))
    links = materialize_as_parquet(_link_calls_to_results(calls, results))
    non_result_cols = named(
        step="0", json=_serialize_message("string(NULL)"), n_calls="size(calls)"
    )
    entries = (
        _position_results(results, links)
        .unionByName(
            prepared.where("NOT is_result").select(
                "conv_id", "place", *non_result_cols
            ),
            allowMissingColumns=True,
        )
        .unionByName(_find_call_problems(calls, links), allowMissingColumns=True)
    )

    num_pieces = f"ceil(count(*) / {_SKEW_THRESHOLD * turns_per_record})"
    parts = messages.groupBy(
        "conv_id", *named(part=f"turn DIV {turns_per_record}")
    ).agg(*named(pieces=num_pieces))
    entries_with_part = entries.withColumns(
        to_columns(part=f"place.turn DIV {turns_per_record}")
    )
    aggregations = named(
        messages="sort_array(collect_set(struct(place, step, json, n_calls)) FILTER (WHERE json IS NOT NULL))",
        problems="sort_array(collect_set(struct(place.turn, call_id, problem)) FILTER (WHERE problem IS NOT NULL))",
    )
    summary_cols = named(
        n_messages="size(messages)",
        n_calls="aggregate(messages.n_calls, 0, (sum, count) -> sum + count)",
        json="""'{"messages":[' || array_join(messages.json, ',') || ']}'""",
    )
    return (
        attach(
            entries_with_part,
            broadcast_if_small(parts.where("pieces > 1")),
            ["conv_id", "part"],
        )
        .groupBy(
            "conv_id", "part", *named(piece="coalesce(pmod(place.tie, pieces), 0)")
        )
        .agg(*aggregations)
        .select(
            "conv_id",
            "part",
            "piece",
            *summary_cols,
            "problems",
            *named(is_valid="size(problems) = 0"),
        )
    )
