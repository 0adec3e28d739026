"""Extract session, tool call and routing metadata from archived requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.documents import (
    canonical_json,
    field,
    is_object,
    items,
    may_contain,
    string,
    get_string,
)
from meterflow.functions.sql import (
    to_columns,
    first_label,
    find_first,
    literal,
    named,
    is_in,
)
from meterflow.functions.text import extract_or_null, trim_or_empty
from meterflow.operators.primitives.joins import attach, look_up
from meterflow.operators.primitives.parsing import with_computed_once, with_document
from meterflow.sources.scratch import checkpoint_dataframe

# Legacy metadata.user_id format: a device id, an optional account id and a session id.
_LEGACY_USER_ID = (
    r"\Auser_[0-9a-fA-F]{64}_account_[0-9a-fA-F-]*_session_([0-9a-fA-F-]{36})\z"
)

MESSAGES = "/v1/messages"
RESPONSES = "/v1/responses"
MODELS = "/v1beta/models"
IMAGE_ENDPOINTS = ("/v1/images/generations", "/v1/images/edits")
# Canonical inbound endpoints, in the order they are matched against a request path.
ENDPOINTS = ("/v1/chat/completions", MESSAGES, *IMAGE_ENDPOINTS, RESPONSES, MODELS)


def sessions(exchanges_df: DataFrame) -> DataFrame:
    """Sessionize requests by client session id, falling back to a hash of the conversation's initial content."""
    turns = f"concat({items('document', 'messages')}, {items('document', 'input')})"
    first_turn = find_first(turns, f"turn -> {get_string('turn', 'role')} = 'user'")
    first_content = f"nvl2({first_turn}, {field(first_turn, 'content')}, cast({string('document', 'input')} AS variant))"
    seed_fields = ", ".join(
        [
            *(
                canonical_json("document", name)
                for name in ("model", "tools", "system", "instructions")
            ),
            canonical_json(first_content),
        ]
    )
    raw_user_id = f"trim({string('document', 'metadata.user_id')})"
    device_id = string("client", "device_id")
    session_id = string("client", "session_id")
    json_session_id = (
        f"if({device_id} <> '' AND {session_id} <> '', {session_id}, NULL)"
    )
    legacy_session_id = extract_or_null(raw_user_id, _LEGACY_USER_ID)
    session_columns = named(
        source=first_label(
            {
                "json": f"{json_session_id} IS NOT NULL",
                "legacy": f"{legacy_session_id} IS NOT NULL",
            },
            "content",
        ),
        session_id=f"coalesce({json_session_id}, {legacy_session_id})",
        seed=f"if(source = 'content', sha2(concat_ws(',', {seed_fields}), 256), NULL)",
    )
    requests_df = checkpoint_dataframe(
        with_document(
            exchanges_df.where("protocol IN ('messages', 'chat', 'responses')"),
            "request_body",
        )
        .where(is_object("document"))
        .transform(
            with_document,
            f"if(contains({raw_user_id}, '{{'), {raw_user_id}, NULL)",
            "client",
        )
        .select("id", "api_key_id", *session_columns)
    )
    session_keys = ["api_key_id", "session_id", "seed"]
    session_stats_df = requests_df.groupBy(*session_keys).agg(
        *named(first_id="min(id)", requests="count(*)")
    )
    return attach(requests_df, session_stats_df, session_keys).select(
        "id", "source", "session_id", "first_id", "requests"
    )


def validate_tool_calls(exchanges_df: DataFrame) -> DataFrame:
    """Check whether requests with tool outputs include the call ids, calls and references needed to continue."""

    def extract_ids(id_field: str, *item_types: str) -> str:
        matching_items = f"filter({items('document', 'input')}, item -> {is_in(get_string('item'), item_types)})"
        return f"transform({matching_items}, item -> {trim_or_empty(string('item', id_field))})"

    validation_columns = named(
        outputs="size(answered)",
        missing_call_id="array_contains(answered, '')",
        has_call_context="exists(called, call_id -> call_id <> '')",
        all_referenced="exists(answered, call_id -> call_id <> '') AND size(unreferenced_ids) = 0",
    )
    return (
        exchanges_df.where(
            f"protocol = 'responses' AND {may_contain('request_body', 'function_call_output')}"
        )
        .transform(with_document, "request_body")
        .transform(
            with_computed_once, answered=extract_ids("call_id", "function_call_output")
        )
        .where("size(answered) > 0")
        .withColumns(
            to_columns(
                called=extract_ids("call_id", "function_call", "tool_call"),
                unreferenced_ids=f"sort_array(array_except(array_remove(answered, ''), {extract_ids('id', 'item_reference')}))",
            )
        )
        .select("id", *validation_columns, "unreferenced_ids")
    )


def aggregate_by_route(exchanges_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Count requests and failures by platform, canonical inbound endpoint and upstream endpoint."""
    path_fragments = {
        endpoint: (
            endpoint.removeprefix("/v1") if endpoint in IMAGE_ENDPOINTS else endpoint
        )
        for endpoint in ENDPOINTS
    }
    endpoint_conditions = {
        endpoint: f"contains(path, {literal(fragment)})"
        for endpoint, fragment in path_fragments.items()
    }
    inbound = f"coalesce({first_label(endpoint_conditions)}, path)"
    path_suffix = "trim(TRAILING '/' FROM if(contains(path, '/responses'), substring_index(path, '/responses', -1), ''))"
    upstream = f"""CASE platform
        WHEN 'aster' THEN '{MESSAGES}'
        WHEN 'cirro' THEN '{MODELS}'
        WHEN 'dunlin' THEN if(inbound = '{MODELS}', '{MODELS}', '{MESSAGES}')
        WHEN 'borea' THEN if(
            {is_in("inbound", IMAGE_ENDPOINTS)}, inbound, '{RESPONSES}' || if(startswith({path_suffix}, '/'), {path_suffix}, '')
        )
        ELSE inbound
    END"""
    return (
        exchanges_df.groupBy("account_id", *named(path="trim(request_path)"))
        .agg(*named(requests="count(*)", failures="count_if(status_code >= 400)"))
        .transform(look_up, accounts_df, "account_id", of_account="platform")
        .withColumns(
            to_columns(
                platform="coalesce(of_account, 'unknown')",
                inbound=inbound,
                upstream=upstream,
            )
        )
        .groupBy("platform", "inbound", "upstream")
        .agg(*named(requests="sum(requests)", failures="sum(failures)"))
    )
