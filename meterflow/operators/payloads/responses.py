"""Parse raw supplier responses. Each response's events stay in an array column, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.documents import (
    field,
    is_number,
    is_object,
    items,
    number,
    string,
    get_string,
)
from meterflow.functions.measures import TOKEN_COUNTS
from meterflow.functions.numbers import array_sum
from meterflow.functions.sql import (
    to_columns,
    explode_structs,
    find_first,
    named,
    named_struct,
)
from meterflow.operators.primitives.parsing import with_computed_once, with_sent_events

# Field names of the four token counts in the messages protocol.
_MESSAGE_COUNTS = (
    "input_tokens",
    "output_tokens",
    "cache_creation_input_tokens",
    "cache_read_input_tokens",
)
_TYPE = get_string("event")


def _extract_event_usage() -> str:
    """Build SQL that extracts the protocol-specific token usage from an `event`, or null if it has none."""
    return f"""CASE
        WHEN protocol = 'contents' THEN {field("event", "usageMetadata")}
        WHEN protocol = 'messages' THEN CASE {_TYPE}
            WHEN 'message_start' THEN {field("event", "message.usage")}
            WHEN 'message_delta' THEN {field("event", "usage")}
        END
        WHEN {_TYPE} IN ('response.completed', 'response.done', 'response.failed')
            THEN {field("event", "response.usage")}
    END"""


def _messages_token_exprs() -> list[str]:
    """Build SQL for the last positive value of each token count, since later events may repeat or omit counts."""
    count_arrays = (
        f"transform(reports, usage -> {number('usage', name)})"
        for name in _MESSAGE_COUNTS
    )
    return [
        f"aggregate({values}, 0L, (last, next) -> if(next > 0, next, last))"
        for values in count_arrays
    ]


def _responses_token_exprs() -> list[str]:
    """Build SQL that sums token counts, since a connection can carry several turns that each report their own usage."""
    paths = (
        "input_tokens",
        "output_tokens",
        None,
        "input_tokens_details.cached_tokens",
    )
    return [
        (
            array_sum(f"transform(reports, usage -> {number('usage', path)})", "bigint")
            if path
            else "0L"
        )
        for path in paths
    ]


def _contents_token_exprs() -> list[str]:
    """Build SQL for the last report's token counts. Reports are cumulative and count cached tokens in the prompt."""
    prompt, cached, candidates, thoughts = (
        f"coalesce({number('try_element_at(reports, -1)', f'{name}TokenCount')}, 0)"
        for name in ("prompt", "cachedContent", "candidates", "thoughts")
    )
    return [f"{prompt} - {cached}", f"{candidates} + {thoughts}", "0L", cached]


def extract_token_counts(exchanges_df: DataFrame) -> DataFrame:
    """Extract the four token counts from each successful text response."""
    messages_counts, responses_counts, contents_counts = (
        named_struct(**dict(zip(TOKEN_COUNTS, build_exprs())))
        for build_exprs in (
            _messages_token_exprs,
            _responses_token_exprs,
            _contents_token_exprs,
        )
    )
    counts = f"CASE protocol WHEN 'messages' THEN {messages_counts} WHEN 'contents' THEN {contents_counts} ELSE {responses_counts} END"
    is_complete = f"{is_number('usage', 'input_tokens')} AND {is_number('usage', 'output_tokens')}"
    is_valid = (
        f"if(protocol IN ('chat', 'responses'), {is_complete}, {is_object('usage')})"
    )
    usage_reports = f"filter(transform(events, event -> {_extract_event_usage()}), usage -> {is_valid})"
    return (
        exchanges_df.where(
            "status_code < 400 AND protocol IN ('messages', 'chat', 'responses', 'contents')"
        )
        .transform(with_sent_events, "response_body", "usage")
        .transform(with_computed_once, reports=usage_reports)
        .selectExpr("id", explode_structs(counts))
    )


def count_images(exchanges_df: DataFrame) -> DataFrame:
    """Count distinct completed images per successful response, omitting responses with no images."""

    def first_non_empty_field(*names: str) -> str:
        return find_first(
            f"array({', '.join(f'trim({string('image', name)})' for name in names)})",
            "text -> text <> ''",
        )

    output_items = f"""CASE
        WHEN {_TYPE} = 'response.output_item.done' THEN array({field("event", "item")})
        WHEN {_TYPE} IN ('response.completed', 'response.done') THEN {items("event", "response.output")}
        ELSE array()
    END"""
    generation_calls = f"filter({output_items}, item -> {get_string('item')} = 'image_generation_call')"
    event_images = (
        f"if({_TYPE} = 'image_generation.completed', array(event), {generation_calls})"
    )
    content_fields = ("result", "b64_json", "url")
    completed_images = f"filter(flatten(transform(events, event -> {event_images})), image -> {first_non_empty_field(*content_fields)} IS NOT NULL)"
    image_keys = f"array_distinct(transform({completed_images}, image -> {first_non_empty_field('id', 'call_id', *content_fields)}))"
    max_data_length = (
        f"array_max(transform(events, event -> size({items('event', 'data')})))"
    )
    return (
        exchanges_df.where("status_code < 400")
        .transform(
            with_sent_events,
            "response_body",
            "image_generation",
            '"data"',
            whole_body_counts=True,
        )
        .transform(
            with_computed_once,
            images=f"greatest(size({image_keys}), {max_data_length})",
        )
        .where("images > 0")
        .select("id", "images")
    )


def assemble_streamed_responses(exchanges_df: DataFrame) -> DataFrame:
    """Reassemble full responses, including reasoning and tool calls, from streamed deltas."""
    step_struct = named_struct(
        slot=f"coalesce({number('event', 'output_index')}, 0)",
        position="position",
        type=_TYPE,
        delta=string("event", "delta"),
        is_call=f"{_TYPE} = 'response.output_item.added' AND {get_string('event', 'item.type')} = 'function_call'",
        call_id=f"coalesce({string('event', 'item.call_id')}, '')",
        name=f"coalesce({string('event', 'item.name')}, '')",
    )

    def concat_deltas(steps: str, event_type: str, condition: str = "true") -> str:
        predicate = f"step -> step.type = 'response.{event_type}.delta' AND {condition}"
        return f"array_join(filter({steps}, {predicate}).delta, '')"

    # When sorted by output index (`slot`), a tool call's deltas fall between that call and the next one.
    call_indices = "array_compact(transform(by_slot, (step, index) -> if(step.is_call, index, NULL)))"
    call_steps = "transform(sequence(start, coalesce(get(starts, index + 1), size(by_slot)) - 1), at -> by_slot[at])"
    call_struct = named_struct(
        **{name: f"by_slot[start].{name}" for name in ("position", "call_id", "name")},
        arguments=concat_deltas(
            call_steps, "function_call_arguments", "step.slot = by_slot[start].slot"
        ),
    )
    response_columns = named(
        text=concat_deltas("steps", "output_text"),
        reasoning=concat_deltas("steps", "reasoning_summary_text"),
        call_ids="calls.call_id",
        call_names="calls.name",
        call_arguments="calls.arguments",
    )
    return (
        exchanges_df.where("status_code < 400 AND protocol IN ('chat', 'responses')")
        .transform(with_sent_events, "response_body", "delta", "function_call")
        .withColumns(
            to_columns(steps=f"transform(events, (event, position) -> {step_struct})")
        )
        .transform(with_computed_once, by_slot="sort_array(steps)")
        .transform(with_computed_once, starts=call_indices)
        .withColumns(
            to_columns(
                calls=f"sort_array(transform(starts, (start, index) -> {call_struct}))"
            )
        )
        .select("id", *response_columns)
    )
