"""Jobs that ingest, search and correlate errors and server log lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.reliability import dashboards, errors, logs
from meterflow.operators.reliability.logs import LogFilter
from meterflow.operators.reliability.traffic import build_traffic_facts, with_platform
from meterflow.sources.files import Folder
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Store, Table, open_store
from meterflow.sources.stored import ERROR_LOG, append_to_log
from meterflow.sources.tables import read_current, read_table, read_tables

SERVER_LOG = Table("server_log", ("line_id",), "created_at")
UNREADABLE_LINES = Table("server_log_unreadable", ("line_id",))

UNREADABLE_COUNT = "server_log.unreadable_lines"
DEFAULT_NOISE_FILTERS = ("token_counting", "context_canceled")


def _read_server_log_lines(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return logs.parse_log_lines(
        read_table(spark, data_dir, "import_lines").where(
            f"feed = 'server_log' AND {condition}"
        )
    )


def _ingest_errors(
    store: Store, data_dir: str, noise_filters: Sequence[str]
) -> DataFrame:
    """Append new failed exchanges to the error log and return all log rows that have an `exchange_id`."""
    exchanges, groups = read_tables(
        store.spark, data_dir, "exchanges", "service_groups"
    )
    failures = errors.drop_noise(exchanges.where("status_code >= 400"), noise_filters)
    if (
        "exchange_id"
        in (existing_errors := store.read_near(ERROR_LOG, failures)).columns
    ):
        failures = failures.join(
            existing_errors.selectExpr("exchange_id AS id"), "id", "left_anti"
        )
    new_errors = checkpoint_dataframe(
        errors.classify_failures(failures, groups).withColumnRenamed(
            "id", "exchange_id"
        )
    )
    with store.change() as txn:
        append_to_log(txn, ERROR_LOG, new_errors, "exchange_id", data_dir)
    return store.read(ERROR_LOG).where("exchange_id IS NOT NULL")


def error_log_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    noise_filters: Sequence[str] = DEFAULT_NOISE_FILTERS,
    store_dir: str | None = None,
) -> DataFrame:
    """Classify and append new failed exchanges to the error log, excluding noise, and return all ingested errors."""
    ingested_errors = _ingest_errors(
        open_store(spark, data_dir, store_dir), data_dir, noise_filters
    )
    classification_columns = (
        "error_type",
        "error_phase",
        "error_owner",
        "severity",
        "is_business_limited",
    )
    return ingested_errors.selectExpr(
        "exchange_id AS id", "status_code", *classification_columns
    )


def sla_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    noise_filters: Sequence[str] = DEFAULT_NOISE_FILTERS,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest failed exchanges and return the restated daily reliability metrics alongside each day's previous SLA."""
    store = open_store(spark, data_dir, store_dir)
    ingested_errors = _ingest_errors(store, data_dir, noise_filters)
    error_log, *tables = read_current(
        store, data_dir, "error_logs", "usage_logs", "service_groups", "accounts"
    )
    usage = with_platform(*tables)
    return dashboards.restate_daily_sla(
        build_traffic_facts(usage, error_log),
        build_traffic_facts(usage.limit(0), ingested_errors),
    )


def server_log_ingest(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Ingest and return the warning, access and audit lines of the raw server log, with secrets masked.

    Unparseable lines are quarantined in a separate table, and their count is recorded in the store's metadata.
    """
    parsed_lines = checkpoint_dataframe(_read_server_log_lines(spark, data_dir))
    store = open_store(spark, data_dir, store_dir)
    unparseable_lines = parsed_lines.where("created_at IS NULL").select(
        "line_id", "line"
    )
    with store.change() as txn:
        txn.append_unseen(
            SERVER_LOG,
            logs.with_secrets_masked(
                logs.filter_lines_to_store(parsed_lines), "message", "fields"
            ),
        )
        txn.append_unseen(
            UNREADABLE_LINES, logs.with_secrets_masked(unparseable_lines, "line")
        )
        txn.marks[UNREADABLE_COUNT] = unparseable_lines.count()
    return store.read(SERVER_LOG).drop("fields")


def log_search(
    spark: SparkSession, data_dir: str, *, where: LogFilter = LogFilter(text="timeout")
) -> DataFrame:
    """Search the error log and the server log, returning each match with its associated user.

    If `data_dir` is a store with an ingested server log, only its daily partitions in the requested range are read.
    Otherwise the raw lines are scanned.
    """
    if Store.lies_in(Folder(spark, data_dir)) and (store := Store(spark, data_dir)).has(
        SERVER_LOG
    ):
        server_log = store.read_range(SERVER_LOG, where.start, where.end)
    else:
        server_log = logs.filter_lines_to_store(
            _read_server_log_lines(spark, data_dir, where.raw_line_condition())
        )
    error_log, users = read_tables(spark, data_dir, "error_logs", "users")
    return logs.search(error_log, server_log, users, where)


def error_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first matching pass-through rule in `error_rules` for each supplier error."""
    return errors.match_error_rules(
        *read_tables(spark, data_dir, "error_logs", "error_rules")
    )


def upstream_error_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each failed request to the supplier errors recorded for the same request."""
    return errors.link_upstream_errors(read_table(spark, data_dir, "error_logs"))


def upstream_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned history of supplier attempts for each error, with account names."""
    return errors.build_attempt_history(
        *read_tables(spark, data_dir, "error_logs", "accounts")
    )
