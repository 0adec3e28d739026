"""Gateway tables in a store: initial load from a data directory and incremental appends to the log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.sources.store import Transaction, Store, Table
from meterflow.sources.tables import (
    CONTINUED_TABLES,
    conform_to_schema,
    read_current,
    read_table,
)

USAGE_LOG = Table("usage_logs", ("id",), "created_at")
ERROR_LOG = Table("error_logs", ("id",), "created_at")
PROBE_LOG = Table("probe_results", ("id",), "checked_at")
USERS = Table("users", ("id",))
ORDERS = Table("payment_orders", ("id",), "created_at")
ACCOUNTS = Table("accounts", ("id",))
KEYS = Table("api_keys", ("id",))
GROUPS = Table("service_groups", ("id",))


def has_full_table(store: Store, table: Table) -> bool:
    """Return whether the store has the full table, not just incremental rows on top of the source data."""
    return store.has(table) and table.name not in store.mark(CONTINUED_TABLES, ())


def load_missing_tables(store: Store, data_dir: str, *tables: Table) -> None:
    """Copy tables from the data directory into the store, skipping those that are already fully loaded."""
    missing = [table for table in tables if not has_full_table(store, table)]
    if missing:
        with store.change() as change:
            for table in missing:
                change.append(
                    table,
                    read_table(store.spark, store.data_dir or data_dir, table.name),
                )
            incremental_tables = set(store.mark(CONTINUED_TABLES, ())) - {
                table.name for table in missing
            }
            change.marks[CONTINUED_TABLES] = sorted(incremental_tables)


def assign_ids_after(
    df: DataFrame, last_id: int, sequence_col: str
) -> tuple[DataFrame, int]:
    """Prepend an `id` above `last_id` by offsetting the integer `sequence_col`. Return the rows and the new last id."""
    min_seq, max_seq = df.selectExpr(
        f"coalesce(min({sequence_col}), 1)", f"coalesce(max({sequence_col}), 0)"
    ).first()
    return (
        df.selectExpr(f"{sequence_col} - {min_seq} + {last_id + 1} AS id", "*"),
        last_id + 1 + max_seq - min_seq,
    )


def append_to_log(
    change: Transaction, log: Table, df: DataFrame, sequence_col: str, data_dir: str
) -> int:
    """Append rows to the store as an increment to a source log table, and return the previous maximum id.

    Rows keep their own columns, gain the log's columns, and get new ids ordered by the unique `sequence_col`.
    """
    if not change.store.has(log):
        change.marks[CONTINUED_TABLES] = [
            *change.store.mark(CONTINUED_TABLES, ()),
            log.name,
        ]
    last_id = change.store.mark(f"{log.name}.last_id")
    if last_id is None:
        (last_id,) = (
            read_current(change.store, data_dir, log.name)[0]
            .selectExpr("coalesce(max(id), 0)")
            .first()
        )
    keyed_df, change.marks[f"{log.name}.last_id"] = assign_ids_after(
        df, last_id, sequence_col
    )
    change.append(
        log,
        conform_to_schema(log.name, keyed_df)
        .limit(0)
        .unionByName(keyed_df, allowMissingColumns=True),
    )
    return last_id
