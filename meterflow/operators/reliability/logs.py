"""Parse raw server log lines and search them together with the error log."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from meterflow.functions import documents
from meterflow.functions.clock import in_time_range
from meterflow.functions.credentials import without_credentials
from meterflow.functions.sql import (
    all_of,
    any_of,
    to_columns,
    columns_equal,
    literal,
    named,
    is_in,
)
from meterflow.functions.text import (
    extract_or_null,
    search_condition,
    matches,
    contains_any,
    trim_to_null,
)
from meterflow.operators.primitives.joins import look_up
from meterflow.operators.primitives.parsing import with_document
from meterflow.operators.reliability.traffic import UPSTREAM_STATUS

# A line is stored if it has one of these levels or its component contains one of these names.
STORED_LEVELS = ("warn", "warning", "error", "fatal", "panic", "dpanic")
STORED_COMPONENTS = ("http.access", "audit")

# Raw log line schema. Variant fields let values of the wrong type be treated as missing instead of cast to strings.
LINE_SCHEMA = """struct<time: string, level: variant, component: variant, message: variant, fields: struct<
    request_id: variant, user_id: variant, account_id: variant, platform: variant, model: variant, component: variant
>>"""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)"
)


def _parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with an offset.

    Spark's cast requires seconds and accepts many other formats, so validate the input and add any missing seconds.
    """
    missing_seconds_pattern = literal(r"(T\d\d:\d\d)(?=[Z+-])")
    normalized = f"regexp_replace(replace({text}, ',', '.'), {missing_seconds_pattern}, {literal('$1:00')})"
    return f"if({matches(text, _ISO_TIMESTAMP_PATTERN)}, try_cast({normalized} AS timestamp), NULL)"


def _parse_positive_id(value: str) -> str:
    """Parse a positive ID from an integer or a string of digits. Invalid values become null."""
    digits = extract_or_null(documents.get_string(value, ""), r"\A *([0-9]+) *\z")
    return f"nullif(try_cast({digits} AS bigint), 0)"


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse raw JSON log lines into typed columns. `created_at` is null for malformed lines."""

    def extract_string(field_path: str) -> str:
        return trim_to_null(documents.string(f"entry.{field_path}"))

    columns = named(
        created_at=_parse_iso_timestamp("trim(entry.time)"),
        level=f"coalesce(lower({extract_string('level')}), '')",
        component=f"coalesce({extract_string('fields.component')}, {extract_string('component')}, 'app')",
        message=f"coalesce({extract_string('message')}, '')",
        request_id=extract_string("fields.request_id"),
        user_id=_parse_positive_id("entry.fields.user_id"),
        account_id=_parse_positive_id("entry.fields.account_id"),
        platform=extract_string("fields.platform"),
        model=extract_string("fields.model"),
        fields=f"to_json({documents.field('document', 'fields')})",
    )
    entries = with_document(lines, "line").withColumns(
        to_columns(entry=documents.field("document", "", LINE_SCHEMA))
    )
    return entries.select("line_id", *columns, "line")


def filter_lines_to_store(parsed_lines: DataFrame) -> DataFrame:
    """Keep valid lines that are at warning level or above, or come from an access or audit component."""
    should_store = any_of(
        is_in("level", STORED_LEVELS), contains_any("component", *STORED_COMPONENTS)
    )
    return parsed_lines.where(f"created_at IS NOT NULL AND {should_store}").drop("line")


def with_secrets_masked(df: DataFrame, *columns: str) -> DataFrame:
    """Mask passwords and tokens in the given text or JSON columns."""
    return df.withColumns({name: without_credentials(name) for name in columns})


@dataclass(frozen=True)
class LogFilter:
    """Search criteria for the error and server logs. Fields that are None or empty are ignored.

    `text` and `email` are case-insensitive substring matches. The fields from `statuses` to `resolved` apply to the
    error log. The last three apply to the server log, where `in_fields` extends the text search to a line's fields.
    `other_statuses` negates the `statuses` filter. Filtering on phase 'upstream' also returns recovered failures.
    """

    text: str | None = None
    email: str | None = None
    start: datetime | None = None
    end: datetime | None = None
    request_id: str | None = None
    user_id: int | None = None
    account_id: int | None = None
    platform: str | None = None
    model: str | None = None
    statuses: Sequence[int] = ()
    other_statuses: bool = False
    phase: str | None = None
    owner: str | None = None
    error_source: str | None = None
    business_limited: bool | None = False
    resolved: bool | None = False
    level: str | None = None
    component: str | None = None
    in_fields: bool = False

    def _shared_condition(self) -> str:
        return all_of(
            in_time_range("created_at", self.start, self.end),
            columns_equal(
                request_id=self.request_id,
                user_id=self.user_id,
                account_id=self.account_id,
            ),
            columns_equal(platform=self.platform, model=self.model),
        )

    def error_condition(self) -> str:
        """Build the SQL predicate for the error log."""
        status_match = is_in(UPSTREAM_STATUS, self.statuses)
        return all_of(
            self._shared_condition(),
            None if self.phase == "upstream" else "status_code >= 400",
            (
                (f"NOT {status_match}" if self.other_statuses else status_match)
                if self.statuses
                else None
            ),
            columns_equal(
                error_phase=self.phase,
                error_owner=self.owner,
                error_source=self.error_source,
            ),
            columns_equal(
                is_business_limited=self.business_limited, resolved=self.resolved
            ),
            search_condition(
                self.text, "request_id", "client_request_id", "error_message"
            ),
        )

    def server_condition(self) -> str:
        """Build the SQL predicate for parsed server log lines."""
        server_predicate = columns_equal(level=self.level, component=self.component)
        search_columns = (
            ("message", "request_id", "fields")
            if self.in_fields
            else ("message", "request_id")
        )
        return all_of(
            self._shared_condition(),
            server_predicate,
            search_condition(self.text, *search_columns),
        )

    def raw_line_condition(self) -> str:
        """Build a cheap pre-filter for raw lines. Any match must contain the search text or a Unicode escape."""
        if (
            not self.text
            or self.in_fields
            or not re.fullmatch(r"[\w .:-]+", self.text, re.ASCII)
        ):
            return "true"
        return contains_any("line", self.text, "\\u")


def search(
    errors: DataFrame, server_log: DataFrame, users: DataFrame, log_filter: LogFilter
) -> DataFrame:
    """Return matching rows from the error and server logs, enriched with the user's email."""
    error_hits = errors.where(log_filter.error_condition()).selectExpr(
        "'error' AS source", "id", "created_at", "error_phase AS label", "user_id"
    )
    server_hits = server_log.where(log_filter.server_condition()).selectExpr(
        "'server'", "line_id", "created_at", "component", "user_id"
    )
    hits = look_up(error_hits.union(server_hits), users, "user_id", email="email")
    return hits.where(all_of(search_condition(log_filter.email, "email"))).select(
        *error_hits.columns, "email"
    )
