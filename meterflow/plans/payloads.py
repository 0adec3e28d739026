"""Jobs that process archived request and response payloads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.clock import span
from meterflow.functions.secrets import PROMPT_MARKER
from meterflow.operators.payloads import (
    prompts,
    requests,
    responses,
    sanitizing,
    threads,
)
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Table, open_store
from meterflow.sources.tables import read_table, read_tables

SANITIZED_BODIES = Table("sanitized_bodies", ("id",))


def prompt_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest user prompt and its images from archived requests, skipping malformed bodies."""
    return prompts.with_prompt(read_table(spark, data_dir, "exchanges")).select(
        "id", "prompt", "images"
    )


def prompt_redaction(
    spark: SparkSession, data_dir: str, *, marker: str = PROMPT_MARKER
) -> DataFrame:
    """Redact URLs, credentials and secret-like strings from archived prompts, and generate excerpts."""
    redacted_prompts = prompts.with_redaction(
        prompt_extraction(spark, data_dir), marker
    )
    return redacted_prompts.select("id", "redacted", "excerpt", "changed")


def payload_sanitizing(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bytes: int = 256 * 1024,
    store_dir: str | None = None,
) -> DataFrame:
    """Store and return the request bodies, limited to `max_bytes` and with sensitive keys masked at any depth."""
    bodies = sanitizing.sanitized_bodies(
        read_table(spark, data_dir, "exchanges"), max_bytes
    )
    return open_store(spark, data_dir, store_dir).save(SANITIZED_BODIES, bodies)


def response_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract token counts from suppliers' raw event streams."""
    return responses.extract_token_counts(read_table(spark, data_dir, "exchanges"))


def response_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed images in each archived response, for billing."""
    return responses.count_images(read_table(spark, data_dir, "exchanges"))


def response_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble complete responses, including reasoning and tool calls, from streamed deltas."""
    return responses.assemble_streamed_responses(
        read_table(spark, data_dir, "exchanges")
    )


def session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign archived requests to sessions by client session ID, falling back to their initial content."""
    return requests.sessions(read_table(spark, data_dir, "exchanges"))


def tool_call_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that send tool outputs without the call ID, tool call or reference needed to continue."""
    return requests.validate_tool_calls(read_table(spark, data_dir, "exchanges"))


def endpoint_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw request paths to canonical inbound and supplier endpoints, and count requests per route."""
    return requests.aggregate_by_route(
        *read_tables(spark, data_dir, "exchanges", "accounts")
    )


def conversation_threads(
    spark: SparkSession, data_dir: str, *, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Link each request to the parent request whose history it continues, and resolve each conversation's root."""
    digests = checkpoint_dataframe(
        threads.compute_history_digests(read_table(spark, data_dir, "exchanges"))
    )
    return threads.with_roots(threads.find_parent_requests(digests, span(max_gap)))
