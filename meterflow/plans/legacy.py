"""Idempotent jobs that import the legacy system's dump, either per feed or as a full migration."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import AS_OF
from meterflow.functions.numbers import COST_TOTAL, total
from meterflow.functions.sql import literal, named, is_in
from meterflow.operators.commerce.statements import customer_statements
from meterflow.operators.legacy import cutover, entities, pools
from meterflow.operators.legacy.dump import (
    BINDING_FEED,
    FEEDS,
    OPTION_FEED,
    POOL_FEED,
    Dump,
    with_record_id,
)
from meterflow.operators.primitives.joins import look_up
from meterflow.operators.usage.records import BILLING_KEY
from meterflow.sources import stored
from meterflow.sources.files import Folder
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Store, Table, open_store
from meterflow.sources.tables import read_table, read_tables, create_settings_table

GROUPS = Table("imported_groups", ("name",))
USERS = Table("imported_users", ("id",))
IDENTITIES = Table("imported_identities", ("provider", "subject"))
IDENTITY_CONFLICTS = Table("identity_conflicts")
KEYS = Table("imported_keys", ("id",))
ACCOUNTS = Table("imported_accounts", ("id",))
MEMBERSHIPS = Table("imported_memberships", ("account_id", "group_name"))
POOLED_ACCOUNTS = Table("imported_pooled_accounts", ("id",))
POOL_MEMBERSHIPS = Table("imported_pool_memberships", ("account_id", "group_name"))
CODES = Table("imported_codes", ("id",))
USAGE = Table("imported_usage", tuple(BILLING_KEY), "created_at")
ORDERS = Table("imported_orders", ("id",))
ARCHIVE = Table("legacy_archive", ("line_id",))
QUARANTINE = Table("legacy_quarantine", ("line_id",))

ORPHAN_LOGS = "imported_usage.orphans"
_CUTOVER_MARKER = "legacy_migration.cut_over"

# Maps each feed to its target table and the column summed for its control total.
_DESTINATIONS = {
    "legacy_users": (USERS, "balance"),
    "legacy_tokens": (KEYS, "quota"),
    "legacy_channels": (ACCOUNTS, "0"),
    "legacy_logs": (USAGE, "cost"),
    "legacy_top_ups": (ORDERS, "amount"),
    "legacy_redemptions": (CODES, "amount"),
}

_POOL_INPUTS = (
    "legacy_users",
    "legacy_tokens",
    "legacy_channels",
    POOL_FEED,
    BINDING_FEED,
    OPTION_FEED,
)

ImportedTables = dict[Table, DataFrame]


def _read_dump(spark: SparkSession, data_dir: str, *feeds: str) -> Dump:
    return Dump(read_table(spark, data_dir, "import_lines"), *feeds)


def _write(store: Store, imports: ImportedTables, **marks: object) -> Store:
    """Write the imports in one transaction: append new usage rows, upsert keyed tables and overwrite report tables."""
    with store.change() as txn:
        txn.marks.update(marks)
        for table, df in imports.items():
            if table is USAGE:
                existing_keys = store.read(table, like=df).select(*BILLING_KEY)
                txn.append(
                    table,
                    df.join(existing_keys, BILLING_KEY, "left_anti").select(
                        *df.columns
                    ),
                )
            elif table.keys:
                txn.upsert(table, df)
            else:
                txn.replace(table, df)
    return store


def _build_identity_tables(
    dump: Dump, uncontested_only: bool = False
) -> ImportedTables:
    resolved_identities = entities.resolve_identities(dump)
    identities_to_import = (
        resolved_identities.where("claimants = 1")
        if uncontested_only
        else resolved_identities
    )
    return {
        IDENTITIES: identities_to_import,
        IDENTITY_CONFLICTS: entities.identity_conflicts(dump),
    }


def _build_account_tables(dump: Dump) -> ImportedTables:
    accounts = entities.accounts(dump)
    return {ACCOUNTS: accounts, MEMBERSHIPS: entities.build_group_memberships(accounts)}


def _build_pool_tables(dump: Dump, auto_groups: Sequence[str]) -> ImportedTables:
    pooled_accounts = pools.convert_pool_accounts(dump)
    return {
        POOLED_ACCOUNTS: pooled_accounts,
        POOL_MEMBERSHIPS: pools.build_group_bindings(
            dump, pooled_accounts, auto_groups
        ),
    }


def legacy_users_import(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Import the users, giving each a usable email and a balance in USD."""
    users = entities.users(_read_dump(spark, data_dir, "legacy_users"), now)
    return _write(open_store(spark, data_dir, store_dir), {USERS: users}).read(USERS)


def legacy_identities_import(
    spark: SparkSession,
    data_dir: str,
    *,
    uncontested_only: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Import external login identities and report those claimed by multiple users.

    A conflicting identity is assigned to the lowest user ID, or skipped if `uncontested_only` is set.
    """
    imports = _build_identity_tables(
        _read_dump(spark, data_dir, "legacy_users"), uncontested_only
    )
    store = _write(open_store(spark, data_dir, store_dir), imports)
    conflict_aggs = named(others="sort_array(collect_list(other_user_id))")
    conflicts = (
        store.read(IDENTITY_CONFLICTS).groupBy(*entities.LOGIN_KEYS).agg(*conflict_aggs)
    )
    identities = store.read(IDENTITIES).join(conflicts, entities.LOGIN_KEYS, "left")
    return identities.selectExpr(
        "* EXCEPT (others)", "coalesce(others, array()) AS other_user_ids"
    )


def legacy_groups_import(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Derive groups from comma-separated lists and assign each the most common platform among its supplier channels."""
    groups = entities.groups(
        _read_dump(spark, data_dir, "legacy_users", "legacy_tokens", "legacy_channels")
    )
    return _write(open_store(spark, data_dir, store_dir), {GROUPS: groups}).read(GROUPS)


def legacy_accounts_import(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Import the supplier channels as accounts, with their group memberships."""
    imports = _build_account_tables(_read_dump(spark, data_dir, "legacy_channels"))
    return _write(open_store(spark, data_dir, store_dir), imports).read(ACCOUNTS)


def legacy_account_pools_import(
    spark: SparkSession,
    data_dir: str,
    *,
    auto_groups: Sequence[str] = (),
    store_dir: str | None = None,
) -> DataFrame:
    """Import the pooled supplier accounts, and bind them to named, automatic and otherwise empty groups.

    The pool feeds may be in the main dump or in a separate dump, `pool_lines`, which is ordered after the main one.
    """
    lines, pool_lines = read_tables(spark, data_dir, "import_lines", "pool_lines")
    (max_line_id,) = lines.selectExpr("coalesce(max(line_id), 0)").first()
    dump = Dump(
        lines.union(
            stored.assign_ids_after(pool_lines, max_line_id, "line_id")[0].drop(
                "line_id"
            )
        ),
        *_POOL_INPUTS,
    )
    store = _write(
        open_store(spark, data_dir, store_dir), _build_pool_tables(dump, auto_groups)
    )
    lookup_columns = {name: name for name in ("name", "platform", "status")}
    return look_up(
        store.read(POOL_MEMBERSHIPS),
        store.read(POOLED_ACCOUNTS),
        "account_id",
        **lookup_columns,
    )


def legacy_keys_import(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Import the API keys with their status, quota in USD and IP allowlist."""
    api_keys = entities.keys(
        _read_dump(spark, data_dir, "legacy_users", "legacy_tokens")
    )
    return _write(open_store(spark, data_dir, store_dir), {KEYS: api_keys}).read(KEYS)


def legacy_usage_import(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Import the consumption log as deduplicated usage rows. Orphans are dropped and counted in the store metadata."""
    dump = _read_dump(
        spark,
        data_dir,
        "legacy_users",
        "legacy_tokens",
        "legacy_channels",
        "legacy_logs",
    )
    logs = checkpoint_dataframe(entities.convert_consumption_logs(dump, now))
    metadata = {ORPHAN_LOGS: logs.where("is_orphan").count()}
    return _write(
        open_store(spark, data_dir, store_dir),
        {USAGE: entities.usage(logs)},
        **metadata,
    ).read(USAGE)


def legacy_credits_import(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Import the top-ups as payment orders and the redemptions as redeem codes."""
    dump = _read_dump(
        spark, data_dir, "legacy_users", "legacy_top_ups", "legacy_redemptions"
    )
    imports = {
        ORDERS: entities.orders(dump),
        CODES: entities.convert_redemptions(dump, now),
    }
    store = _write(open_store(spark, data_dir, store_dir), imports)
    orders = store.read(ORDERS).selectExpr("'order' AS kind", "*")
    return orders.unionByName(store.read(CODES).selectExpr("'code' AS kind", "*"))


def _build_import_tables(
    dump: Dump, available_feeds: set[str], now: datetime, auto_groups: Sequence[str]
) -> ImportedTables:
    steps = {
        "legacy_users": lambda: {
            USERS: entities.users(dump, now),
            **_build_identity_tables(dump),
        },
        "legacy_tokens": lambda: {KEYS: entities.keys(dump)},
        "legacy_channels": lambda: _build_account_tables(dump),
        "legacy_logs": lambda: {
            USAGE: entities.usage(entities.convert_consumption_logs(dump, now))
        },
        "legacy_top_ups": lambda: {ORDERS: entities.orders(dump)},
        "legacy_redemptions": lambda: {CODES: entities.convert_redemptions(dump, now)},
        POOL_FEED: lambda: _build_pool_tables(dump, auto_groups),
    }
    imports = {GROUPS: entities.groups(dump)}
    for feed in available_feeds & steps.keys():
        imports |= steps[feed]()
    return imports


def _is_in_service(store: Store) -> bool:
    """Return whether the store has gateway tables not created by a migration, or has logged usage since cutover."""
    if store.mark(_CUTOVER_MARKER):
        return "event_id" in store.read(stored.USAGE_LOG, ()).columns
    return any(
        map(store.has, (stored.USERS, stored.ACCOUNTS, stored.USAGE_LOG, stored.ORDERS))
    )


def _promote_imported_tables(store: Store, dump: Dump, now: datetime) -> None:
    """Promote all data imported so far to the store's production tables, which the regular jobs read."""

    def read_or_empty(
        table: Table, build_template: Callable[[], DataFrame]
    ) -> DataFrame:
        return store.read(table) if store.has(table) else build_template().limit(0)

    users = read_or_empty(USERS, lambda: entities.users(dump, now))
    usage = read_or_empty(USAGE, lambda: entities.convert_consumption_logs(dump, now))
    with store.change() as txn:
        txn.replace(
            stored.USERS,
            cutover.users(
                users,
                read_or_empty(CODES, lambda: entities.convert_redemptions(dump, now)),
            ),
        )
        txn.replace(
            stored.KEYS, cutover.keys(read_or_empty(KEYS, lambda: entities.keys(dump)))
        )
        txn.replace(stored.GROUPS, cutover.groups(store.read(GROUPS)))
        txn.replace(
            stored.ACCOUNTS,
            cutover.accounts(read_or_empty(ACCOUNTS, lambda: entities.accounts(dump))),
        )
        txn.replace(stored.USAGE_LOG, cutover.usage(usage))
        txn.replace(
            stored.ORDERS,
            cutover.orders(read_or_empty(ORDERS, lambda: entities.orders(dump)), now),
        )
        txn.marks[_CUTOVER_MARKER] = True


def _build_migration_report(
    feed_counts: DataFrame, imports: ImportedTables
) -> DataFrame:
    all_feeds = create_settings_table(
        feed_counts.sparkSession, [{"feed": feed} for feed in FEEDS], "feed string"
    )
    report_inputs = [feed_counts, all_feeds] + [
        imports[table].select(
            *named(
                feed=literal(feed),
                imported="1",
                control_total=f"cast({control_column} AS {COST_TOTAL})",
            )
        )
        for feed, (table, control_column) in _DESTINATIONS.items()
        if table in imports
    ]
    empty_df = all_feeds.limit(0).selectExpr(
        "feed", "0 AS imported", "0.0 AS control_total"
    )
    report_aggs = named(
        **{name: total(name) for name in ("lines", "bad_lines", "records", "imported")},
        skipped=f"{total('records')} - {total('imported')}",
        control_total=total("control_total", COST_TOTAL),
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_inputs,
        empty_df,
    )
    return combined_df.where(is_in("feed", FEEDS)).groupBy("feed").agg(*report_aggs)


def _write_report(
    report: DataFrame, folder: Folder, mode: str, warnings: list[str]
) -> None:
    """Write the report (one row per feed) as JSON and Markdown."""
    rows = [row.asDict() for row in report.orderBy("feed").limit(len(FEEDS)).collect()]
    folder.publish_text(
        "report.json",
        json.dumps(
            {"mode": mode, "warnings": warnings, "feeds": rows}, indent=2, default=str
        ),
    )
    table = [
        report.columns,
        ["---"] * len(report.columns),
        *(row.values() for row in rows),
    ]
    lines = [
        f"# Legacy migration ({mode})",
        "",
        *(f"| {' | '.join(map(str, cells))} |" for cells in table),
        "",
    ]
    folder.publish_text(
        "report.md",
        "\n".join(lines + [f"- Warning: {warning}\n" for warning in warnings]),
    )


def legacy_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    dry_run: bool = False,
    now: datetime = AS_OF,
    auto_groups: Sequence[str] = (),
    store_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Run the full migration and return a reconciliation report with one row per feed.

    The imported tables, archived source lines and quarantined invalid lines are written in one commit. A second commit
    promotes the imports to the production users, keys, groups, accounts, usage and orders tables, unless the store is
    already in service. A dry run writes only the report. The report is written to `report_dir`, which defaults to a new
    folder under the store's `reports` directory.
    """
    dump = _read_dump(spark, data_dir)
    store = open_store(spark, data_dir, store_dir)
    available_feeds = {feed for (feed,) in dump.census().select("feed").collect()}
    warnings = [
        f"the feed {feed} is missing, so its step was skipped"
        for feed in FEEDS
        if feed not in available_feeds
    ]
    if in_service := _is_in_service(store):
        warnings.append("the store is in service, so its own tables were left alone")
    for warning in warnings:
        logging.getLogger(__name__).warning(warning)
    imports = _build_import_tables(dump, available_feeds, now, auto_groups)
    if not dry_run:
        invalid_lines = (
            with_record_id(dump.lines).where("id IS NULL").drop("id", "document")
        )
        _write(store, {**imports, ARCHIVE: dump.lines, QUARANTINE: invalid_lines})
        imports = {table: store.read(table) for table in imports}
        if not in_service:
            _promote_imported_tables(store, dump, now)
    report = checkpoint_dataframe(_build_migration_report(dump.census(), imports))
    folder = Folder(spark, report_dir or f"{store.root}/reports/{uuid4().hex}")
    _write_report(report, folder, "dry run" if dry_run else "apply", warnings)
    return report


def legacy_cutover_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Migrate the dump into a new store and build a statement for each migrated customer from its production tables."""
    store_root = open_store(spark, data_dir, store_dir).root
    legacy_migration(spark, data_dir, now=now, store_dir=store_root)
    return customer_statements(
        *read_tables(
            spark, store_root, "users", "api_keys", "usage_logs", "payment_orders"
        )
    )
