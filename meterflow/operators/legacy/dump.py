"""Parse the legacy dump's raw lines into typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions import documents
from meterflow.functions.numbers import total
from meterflow.functions.sql import literal, named, is_in, named_struct
from meterflow.operators.primitives.parsing import with_document
from meterflow.sources.scratch import materialize_as_parquet

_TEXT = "string"
_NUMBER = "bigint"
_CURRENCY = "decimal(38,18)"

# Record schema for each feed, excluding the id field.
FEEDS = {
    "legacy_users": {
        **dict.fromkeys(
            (
                "username",
                "email",
                "group",
                "forge_id",
                "forum_id",
                "oidc_id",
                "chat_id",
            ),
            _TEXT,
        ),
        **dict.fromkeys(("role", "status", "quota", "created_at"), _NUMBER),
    },
    "legacy_tokens": {
        **dict.fromkeys(("key", "name", "group", "allow_ips"), _TEXT),
        **dict.fromkeys(
            ("user_id", "status", "remain_quota", "used_quota", "expired_time"), _NUMBER
        ),
        "unlimited_quota": "boolean",
    },
    "legacy_channels": {
        **dict.fromkeys(("name", "key", "group", "setting"), _TEXT),
        **dict.fromkeys(("type", "status"), _NUMBER),
        "priority": "int",
    },
    "legacy_logs": {
        **dict.fromkeys(("request_id", "model_name"), _TEXT),
        **dict.fromkeys(
            ("type", "user_id", "token_id", "channel_id", "quota", "created_at"),
            _NUMBER,
        ),
        **dict.fromkeys(("prompt_tokens", "completion_tokens", "use_time"), "int"),
    },
    "legacy_top_ups": {
        **dict.fromkeys(("trade_no", "status"), _TEXT),
        **dict.fromkeys(("user_id", "complete_time"), _NUMBER),
        **dict.fromkeys(("amount", "money"), _CURRENCY),
    },
    "legacy_redemptions": {
        "key": _TEXT,
        **dict.fromkeys(
            ("quota", "status", "used_user_id", "redeemed_time", "expired_time"),
            _NUMBER,
        ),
    },
}

# Additional feeds from installations that pooled their supplier accounts.
POOL_FEED = "legacy_pool_accounts"
BINDING_FEED = "legacy_pool_bindings"
OPTION_FEED = "legacy_options"
_POOL_FEEDS = {
    POOL_FEED: {
        **dict.fromkeys(("name", "platform", "type", "group"), _TEXT),
        **dict.fromkeys(("status", "priority", "concurrency"), "int"),
        "schedulable": "boolean",
    },
    BINDING_FEED: {"account_id": _NUMBER, "group_name": _TEXT},
    OPTION_FEED: dict.fromkeys(("key", "value"), _TEXT),
}


def with_record_id(lines: DataFrame) -> DataFrame:
    """Add each line's `document` and its `id`, which is null unless the line is a JSON object with an integer id."""
    return with_document(lines, "line").select(
        "*", *named(id=documents.integer("document", "id"))
    )


def _parse_feed_fields(feed: str) -> str:
    fields = (FEEDS | _POOL_FEEDS)[feed]
    record_struct = named_struct(
        **{
            name: documents.field("document", name, data_type)
            for name, data_type in fields.items()
        }
    )
    return f"if(feed = {literal(feed)}, {record_struct}, NULL)"


class Dump:
    """Parse some or all feeds of a dump in one pass, deduplicating by feed and id to keep the last line."""

    def __init__(self, lines: DataFrame, *feeds: str):
        feeds = feeds or (*FEEDS, *_POOL_FEEDS)
        self.lines = lines.where(is_in("feed", feeds))
        content = named_struct(**{feed: _parse_feed_fields(feed) for feed in feeds})
        grouped_lines = (
            with_record_id(self.lines)
            .select("feed", "id", "line_id", *named(content=content))
            .groupBy("feed", "id")
        )
        self._parsed = materialize_as_parquet(
            grouped_lines.agg(
                *named(content="max_by(content, line_id)", lines="count(*)")
            ),
            "feed",
        )

    def records(self, feed: str) -> DataFrame:
        """Return one typed row per id for the given feed."""
        return self._parsed.where(f"feed = {literal(feed)} AND id IS NOT NULL").select(
            "id", f"content.{feed}.*"
        )

    def census(self) -> DataFrame:
        """Count the `lines`, `bad_lines` and `records` of each feed present in the dump."""
        counts = named(
            lines=total("lines"),
            bad_lines=total("lines", where="id IS NULL"),
            records="count(id)",
        )
        return self._parsed.groupBy("feed").agg(*counts)
