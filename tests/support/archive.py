"""Row-by-row reference parsers for archived exchanges, used to validate the Spark jobs."""

from __future__ import annotations

import json
import re

import regex

MISSING = object()


def loads(text: str | None) -> object:
    """Parse JSON text, returning `MISSING` if the input is None or malformed."""
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return MISSING


def get(
    value: object,
    path: str,
    expected_type: type | tuple = object,
    default: object = None,
) -> object:
    """Return the value at a dotted path, or `default` if it is missing, null or of the wrong type."""
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    is_rejected_bool = isinstance(value, bool) and expected_type is not object
    return (
        value
        if value is not None
        and isinstance(value, expected_type)
        and not is_rejected_bool
        else default
    )


def parse_sse_events(body: str | None) -> list[dict]:
    """Parse the JSON objects from the `data:` lines of a server-sent event stream."""
    values = (
        loads(line[len("data:") :])
        for line in (body or "").split("\n")
        if line.startswith("data:")
    )
    return [value for value in values if isinstance(value, dict)]


def _get_image_url(block: object) -> str | None:
    for source_key, mime_key in (("source", "media_type"), ("inlineData", "mimeType")):
        if get(block, f"{source_key}.{mime_key}", str) and get(
            block, f"{source_key}.data", str
        ):
            return (
                f"data:{block[source_key][mime_key]};base64,{block[source_key]['data']}"
            )
    return get(block, "image_url", str) or get(block, "image_url.url", str)


def _user_turns(body: object, protocol: str) -> list:
    def get_contents(path: str, field: str, *roles: str) -> list:
        return [
            get(turn, field)
            for turn in get(body, path, list, [])
            if get(turn, "role", str, "").lower() in roles
        ]

    return {
        "messages": get_contents("messages", "content", "user"),
        "chat": get_contents("messages", "content", "user"),
        "responses": [
            get(body, "input", str),
            *get_contents("input", "content", "user"),
        ],
        "contents": get_contents("contents", "parts", "user", ""),
        "images": [
            [{"text": get(body, "prompt", str)}, *get(body, "images", list, [])]
        ],
    }.get(protocol, [])


def prompt(exchange: dict) -> tuple[str, list[str]] | None:
    """Return the text and image URLs of the last user turn that contains either."""
    for content in reversed(
        _user_turns(loads(exchange["request_body"]), exchange["protocol"])
    ):
        blocks = content if isinstance(content, list) else [{"text": content}]
        texts = [
            get(block, "text", str, "")
            for block in blocks
            if get(block, "type") in (None, "", "text", "input_text")
        ]
        joined = " ".join(text for text in texts if "<system-reminder>" not in text)
        text = regex.sub(r"\p{White_Space}+", " ", joined).strip(" ")[:12_000]
        images = list(dict.fromkeys(filter(None, map(_get_image_url, blocks))))
        if text or images:
            return text, images
    return None


def token_counts(exchange: dict) -> tuple[int, int, int, int]:
    """Return the input, output, cache creation and cache read token counts of a response."""
    counts = [0, 0, 0, 0]
    for event in parse_sse_events(exchange["response_body"]):
        if exchange["protocol"] == "messages":
            usage = get(
                event,
                {"message_start": "message.usage", "message_delta": "usage"}.get(
                    event.get("type"), "-"
                ),
            )
            names = (
                "input_tokens",
                "output_tokens",
                "cache_creation_input_tokens",
                "cache_read_input_tokens",
            )
            counts = [
                get(usage, name, int) if get(usage, name, int, 0) > 0 else prev
                for name, prev in zip(names, counts)
            ]
        elif exchange["protocol"] == "contents":
            if get(event, "usageMetadata", dict) is not None:
                names = ("prompt", "cachedContent", "candidates", "thoughts")
                n_input, n_cached, n_output, n_reasoning = (
                    get(event, f"usageMetadata.{name}TokenCount", int, 0)
                    for name in names
                )
                counts = [n_input - n_cached, n_output + n_reasoning, 0, n_cached]
        elif event.get("type") in (
            "response.completed",
            "response.done",
            "response.failed",
        ):
            n_input, n_output = (
                get(event, f"response.usage.{name}_tokens", int)
                for name in ("input", "output")
            )
            if n_input is not None and n_output is not None:
                n_cached = get(
                    event, "response.usage.input_tokens_details.cached_tokens", int, 0
                )
                counts = [
                    counts[0] + n_input,
                    counts[1] + n_output,
                    0,
                    counts[3] + n_cached,
                ]
    return tuple(counts)


def image_count(body: str | None) -> int:
    """Count the completed images in a response."""
    image_ids, max_data_length = set(), 0
    for event in (
        [loads(body)] if isinstance(loads(body), dict) else parse_sse_events(body)
    ):
        output_items = {
            "response.output_item.done": [event.get("item")],
            "response.completed": get(event, "response.output", list, []),
            "response.done": get(event, "response.output", list, []),
        }.get(event.get("type"), [])
        candidates = [
            item
            for item in output_items
            if get(item, "type") == "image_generation_call"
        ]
        for item in (
            [event] if event.get("type") == "image_generation.completed" else candidates
        ):
            names = ("id", "call_id", "result", "b64_json", "url")
            values = [get(item, name, str, "").strip(" ") for name in names]
            if any(values[2:]):
                image_ids.add(next(filter(None, values)))
        max_data_length = max(max_data_length, len(get(event, "data", list, [])))
    return max(len(image_ids), max_data_length)


def parse_reply(body: str | None) -> tuple:
    """Parse a streamed response into text, reasoning, and tool call ids, names and arguments."""
    text = ""
    reasoning = ""
    calls = []
    calls_by_index = {}
    for event in parse_sse_events(body):
        delta = get(event, "delta", str, "")
        index = get(event, "output_index", int, 0)
        match event.get("type"):
            case "response.output_text.delta":
                text += delta
            case "response.reasoning_summary_text.delta":
                reasoning += delta
            case "response.output_item.added" if (
                get(event, "item.type") == "function_call"
            ):
                calls_by_index[index] = [
                    get(event, "item.call_id", str, ""),
                    get(event, "item.name", str, ""),
                    "",
                ]
                calls.append(calls_by_index[index])
            case "response.function_call_arguments.delta" if index in calls_by_index:
                calls_by_index[index][2] += delta
    return text, reasoning, *([call[i] for call in calls] for i in range(3))


def canonical_json(value: object) -> str:
    """Serialize a value to JSON with sorted keys, so key order does not affect comparisons."""
    return json.dumps(value, sort_keys=True)


def session(body: dict) -> tuple[str, str | None, str | None]:
    """Return a request's session source and id, plus a fallback key from its initial content if it has no id."""
    user_id = get(body, "metadata.user_id", str, "").strip(" ")
    if get(loads(user_id), "device_id", str) and get(loads(user_id), "session_id", str):
        return "json", loads(user_id)["session_id"], None
    if legacy := re.fullmatch(
        r"user_[0-9a-f]{64}_account_[0-9a-f-]*_session_([0-9a-f-]{36})",
        user_id,
        re.IGNORECASE,
    ):
        return "legacy", legacy[1], None
    turns = [
        turn
        for turn in get(body, "messages", list, []) + get(body, "input", list, [])
        if get(turn, "role") == "user"
    ]
    first_prompt = turns[0].get("content") if turns else get(body, "input", str)
    return (
        "content",
        None,
        canonical_json(
            [*map(body.get, ("model", "tools", "system", "instructions")), first_prompt]
        ),
    )
