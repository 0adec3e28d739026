"""Jobs for customers, their API keys and their entitlements."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import AS_OF
from meterflow.functions.clock import format_iso_timestamp
from meterflow.functions.sql import all_of, columns_equal, named
from meterflow.functions.text import search_condition
from meterflow.operators.commerce import access, customers, expiry
from meterflow.operators.commerce.directory import DirectoryFilter, build_directory
from meterflow.operators.search import Page, paginate
from meterflow.sources.exports import read_spreadsheet_csv, write_spreadsheet_csv
from meterflow.sources.scratch import new_scratch_path
from meterflow.sources.store import open_store
from meterflow.sources.stored import ACCOUNTS, ORDERS, USERS, load_missing_tables
from meterflow.sources.tables import live, read_table, read_tables


def expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Expire lapsed subscriptions and unpaid orders, pause expired accounts, and return the committed changes."""
    store = open_store(spark, data_dir, store_dir)
    load_missing_tables(store, data_dir, USERS, ORDERS, ACCOUNTS)
    sweeps = {
        USERS: expiry.expire_subscriptions(store.read(USERS), now),
        ORDERS: expiry.expire_orders(store.read(ORDERS), now),
        ACCOUNTS: expiry.pause_accounts(store.read(ACCOUNTS), now),
    }
    with store.change() as txn:
        for table, sweep in sweeps.items():
            txn.upsert(table, sweep.rows)
    return reduce(DataFrame.union, (sweep.report for sweep in sweeps.values()))


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's redeemed codes and rebate transfers into one history, newest first."""
    return customers.balance_history(read_table(spark, data_dir, "users"))


def redemption_csv_export(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Export redeemed codes and their users as spreadsheet-safe CSV, and return the rows read back from the export."""
    redemptions = read_table(spark, data_dir, "users").selectExpr(
        "id", "email", "posexplode(redemptions) AS (index, entry)"
    )
    export_df = redemptions.select(
        *named(
            user_id="id",
            position="index + 1",
            email="email",
            code="entry.code",
            type="entry.type",
        ),
        *named(
            value="cast(entry.value AS decimal(20,2))",
            used_at=format_iso_timestamp("entry.used_at"),
        ),
    )
    export_path = export_dir or new_scratch_path(spark, "redemption-export")
    write_spreadsheet_csv(export_df, export_path)
    return read_spreadsheet_csv(spark, export_path, export_df.schema)


def promo_code_status(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Count the redemptions of each code in `promo_codes` and report whether it is still redeemable."""
    codes, users = read_tables(spark, data_dir, "promo_codes", "users")
    return customers.promo_status(codes, customers.promo_uses(users), now)


def announcement_audience(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return the users targeted by each row in `announcements`, with the time they read it."""
    *audience_tables, reads = read_tables(
        spark,
        data_dir,
        "users",
        "service_groups",
        "announcements",
        "announcement_reads",
    )
    return customers.with_read_status(customers.audiences(*audience_tables, now), reads)


def group_entitlements(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """List the groups each user may bind API keys to, with the reason for each entitlement."""
    return customers.entitlements(
        *read_tables(spark, data_dir, "users", "service_groups", "api_keys"), now
    )


def users_by_attributes(
    spark: SparkSession,
    data_dir: str,
    *,
    wanted: Sequence[tuple[str, str]] = (("company", "lab"), ("team", "data")),
    status: str | None = "active",
    text: str | None = "example",
) -> DataFrame:
    """Filter non-deleted users by all (attribute, text) pairs in `wanted`, status, and an email or username search."""
    base_condition = all_of(
        columns_equal(status=status), search_condition(text, "email", "username")
    )
    return customers.with_attributes(
        live(read_table(spark, data_dir, "users")).where(base_condition), wanted
    )


def entity_search(
    spark: SparkSession,
    data_dir: str,
    *,
    where: DirectoryFilter = DirectoryFilter(),
    page: Page | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Search users, API keys, accounts, groups, orders, subscriptions, redeemed codes and rate overrides.

    `where` filters by kind, text, status, platform, owner or group. If `page` is given, the results are sorted by the
    column it specifies and paginated.
    """
    table_names = ("users", "api_keys", "accounts", "service_groups", "payment_orders")
    tables = dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    matches = build_directory(tables, now).where(where.condition()).drop("group_ids")
    return paginate(matches, page, ("kind", "user_id", "id")) if page else matches


def ip_policy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit past requests against the IP allowlists and blocklists of their API keys."""
    return access.find_ip_violations(
        *read_tables(spark, data_dir, "usage_logs", "api_keys")
    )
