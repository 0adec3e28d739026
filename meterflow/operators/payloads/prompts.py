"""Extract the latest user prompt from archived requests in any of the five request formats."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.documents import items, string, get_string
from meterflow.functions.secrets import PROMPT_MARKER, redact_prompt
from meterflow.functions.sql import to_columns, literal, named_struct
from meterflow.operators.primitives.parsing import with_computed_once, with_document

MAX_PROMPT_LENGTH = 12_000
EXCERPT_LENGTH = 240

# Clients inject blocks with this tag into user turns; they are not user-authored content.
_SYSTEM_REMINDER_TAG = "<system-reminder>"
_WHITE_SPACE = literal(r"\p{IsWhite_Space}+")
_ROLE = f"lower({get_string('turn', 'role')})"


def _extract_turns(path: str, is_user: str, content_field: str) -> str:
    turn_struct = named_struct(
        text=string("turn", content_field), blocks=items("turn", content_field)
    )
    return f"transform(filter({items('document', path)}, turn -> {is_user}), turn -> {turn_struct})"


def _extract_user_turns() -> str:
    """Build SQL that extracts a request's user turns as structs of optional plain `text` and content `blocks`."""
    is_user = f"{_ROLE} = 'user'"
    plain_input = named_struct(text=string("document", "input"), blocks="array()")
    image_request = named_struct(
        text=string("document", "prompt"), blocks=items("document", "images")
    )
    return f"""CASE
        WHEN protocol IN ('messages', 'chat') THEN {_extract_turns("messages", is_user, "content")}
        WHEN protocol = 'responses' THEN concat(array({plain_input}), {_extract_turns("input", is_user, "content")})
        WHEN protocol = 'contents' THEN {_extract_turns("contents", f"coalesce({_ROLE}, '') IN ('user', '')", "parts")}
        WHEN protocol = 'images' THEN array({image_request})
    END"""


def _extract_turn_prompt() -> str:
    text_blocks = f"filter(turn.blocks, block -> coalesce({get_string('block')}, '') IN ('', 'text', 'input_text'))"
    texts = f"array_prepend(transform({text_blocks}, block -> {string('block', 'text')}), turn.text)"
    joined_text = f"array_join(filter({texts}, text -> NOT contains(text, '{_SYSTEM_REMINDER_TAG}')), ' ')"
    return f"left(trim(regexp_replace({joined_text}, {_WHITE_SPACE}, ' ')), {MAX_PROMPT_LENGTH})"


def _extract_turn_images() -> str:
    def get_non_empty_string(path: str) -> str:
        return f"if({string('block', path)} <> '', {get_string('block', path)}, NULL)"

    data_uris = [
        f"concat('data:', {get_non_empty_string(f'{parent_field}.{media_type}')}, ';base64,', {get_non_empty_string(f'{parent_field}.data')})"
        for parent_field, media_type in (
            ("source", "media_type"),
            ("inlineData", "mimeType"),
        )
    ]
    image_url = f"coalesce({', '.join([get_non_empty_string('image_url'), get_non_empty_string('image_url.url'), *data_uris])})"
    return (
        f"array_distinct(array_compact(transform(turn.blocks, block -> {image_url})))"
    )


def with_prompt(exchanges_df: DataFrame) -> DataFrame:
    """Add `prompt` and `images` from the last user turn with text or images, dropping exchanges without one."""
    # Scan turns in reverse and skip extraction for earlier turns once one with content is found.
    has_content = "found.prompt <> '' OR size(found.images) > 0"
    empty_content = named_struct(prompt="''", images="array()::array<string>")
    turn_content = named_struct(
        prompt=_extract_turn_prompt(), images=_extract_turn_images()
    )
    latest_content = f"aggregate(reverse({_extract_user_turns()}), {empty_content}, (found, turn) -> if({has_content}, found, {turn_content}))"
    extracted_df = with_computed_once(
        with_document(exchanges_df, "request_body"), found=latest_content
    )
    return extracted_df.where(has_content).select(*exchanges_df.columns, "found.*")


def with_redaction(prompts_df: DataFrame, marker: str = PROMPT_MARKER) -> DataFrame:
    """Redact secrets from each prompt, adding the full `redacted` text, a leading `excerpt` and a `changed` flag."""
    redacted = redact_prompt("prompt", marker)
    return prompts_df.withColumns(
        to_columns(
            redacted=redacted,
            excerpt=f"left(redacted, {EXCERPT_LENGTH})",
            changed="redacted <> prompt",
        )
    )
