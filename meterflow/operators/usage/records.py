"""Row-level usage log operations: normalization, deduplication by billing key, repairs and export formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.clock import format_iso_timestamp
from meterflow.functions.measures import REQUEST_TYPE, STREAM, SYNC, WEBSOCKET
from meterflow.functions.sql import to_columns, named, map_lookup
from meterflow.functions.text import trim_to_null
from meterflow.operators.primitives.joins import (
    attach,
    broadcast_if_small,
    first_per_key,
    look_up,
)
from meterflow.sources.tables import live

BILLING_KEY = ["request_id", "api_key_id"]


def normalize_events(events: DataFrame) -> DataFrame:
    """Normalize events to the log format: a trimmed or null request id, a resolved request type and matching flags."""
    return events.withColumns(
        to_columns(
            request_id=trim_to_null("request_id"),
            requested_model="trim(model)",
            request_type=REQUEST_TYPE,
            stream=f"{REQUEST_TYPE} > {SYNC}",
            ws_mode=f"{REQUEST_TYPE} = {WEBSOCKET}",
        )
    )


def get_billing_keys(events: DataFrame) -> DataFrame:
    """Return the distinct billing keys, with `is_shared` flagging those used by multiple events."""
    keyed = events.withColumns(to_columns(request_id="trim(request_id)")).where(
        "request_id <> ''"
    )
    return broadcast_if_small(
        keyed.groupBy(*BILLING_KEY).agg(
            *named(is_shared="min(event_id) < max(event_id)")
        )
    )


def deduplicate_new_requests(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the normalized events to append: the first per new billing key, plus all events without a request id."""
    existing_keys = (
        existing.select(*BILLING_KEY)
        .join(get_billing_keys(events), BILLING_KEY, "left_semi")
        .distinct()
    )
    new_events = attach(
        normalize_events(events),
        broadcast_if_small(existing_keys),
        BILLING_KEY,
        "left_anti",
    )
    # Give each event without a request id a unique key, so these events are not deduplicated and do not cause skew.
    keyed = new_events.selectExpr(
        "*", "if(request_id IS NULL, event_id, NULL) AS _lone_event"
    )
    return first_per_key(keyed, [*BILLING_KEY, "_lone_event"], "event_id").drop(
        "_lone_event"
    )


def find_invalid_request_ids(usage: DataFrame) -> DataFrame:
    """Find rows whose request id must be nulled: empty ids, and all but the first row of a duplicate billing key."""
    with_request_id = usage.where("request_id IS NOT NULL")
    duplicate_keys = (
        with_request_id.where("request_id <> ''")
        .groupBy(*BILLING_KEY)
        .agg(*named(kept_id="min(id)", copies="count(*)"))
        .where("copies > 1")
    )
    return (
        attach(with_request_id, duplicate_keys, BILLING_KEY)
        .where("request_id = '' OR id > kept_id")
        .withColumns(
            to_columns(
                old_request_id="request_id", reason="nvl2(kept_id, 'repeat', 'empty')"
            )
        )
        .select("id", "api_key_id", "old_request_id", "reason", "kept_id", "created_at")
    )


def nullify_invalid_request_ids(usage: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Return the usage log with `request_id` set to null for the rows in `invalid_rows`."""
    flagged = usage.join(
        broadcast_if_small(invalid_rows.select("id", "reason")), "id", "left"
    )
    return flagged.withColumns(
        to_columns(request_id="if(reason IS NULL, request_id, NULL)")
    ).drop("reason")


def select_export_columns(usage: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Select and format the columns for a customer's usage export."""

    def format_cost(cost: str) -> str:
        return f"format_number(round({cost}, 8), '0.00000000')"

    token_columns = (
        "input_tokens",
        "output_tokens",
        "cache_read_tokens",
        "cache_creation_tokens",
    )
    return look_up(usage, live(api_keys), "api_key_id", key_name="name").select(
        "id",
        *named(time=format_iso_timestamp("created_at")),
        "key_name",
        "model",
        "inbound_endpoint",
        *named(
            kind=map_lookup(
                REQUEST_TYPE, {SYNC: "sync", STREAM: "stream", WEBSOCKET: "ws"}
            ),
            **{name: f"string({name})" for name in token_columns},
            billed_cost=format_cost("actual_cost"),
            original_cost=format_cost("total_cost"),
            first_token_ms="string(first_token_ms)",
            duration_ms="string(duration_ms)",
        ),
    )
