"""Convert legacy pooled supplier accounts and build the group bindings that keep imported keys working."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterflow.functions import documents
from meterflow.functions.sql import named, is_in, map_lookup
from meterflow.functions.text import trim_to_null
from meterflow.operators.legacy import entities
from meterflow.operators.legacy.dump import BINDING_FEED, OPTION_FEED, POOL_FEED, Dump
from meterflow.operators.primitives.joins import first_per_key, look_up
from meterflow.operators.primitives.parsing import with_document

# Pool accounts and channels used separate id sequences, so pool account ids are offset to avoid collisions.
ID_OFFSET = 1_000_000_000
AUTO_GROUP = "auto"
DEFAULT_CONCURRENCY = 3

PLATFORMS = ("aster", "borea", "cirro", "dunlin")
# Maps legacy type names to account types. Unlisted types default to API key.
ACCOUNT_TYPES = {
    "oauth": "oauth",
    "setup_token": "setup-token",
    "upstream": "upstream",
    "service_account": "service_account",
}


def convert_pool_accounts(dump: Dump) -> DataFrame:
    """Convert pool records to accounts. Rate-limited accounts (status 4) are treated as active."""
    platform = "lower(trim(platform))"
    columns = named(
        id=f"id + {ID_OFFSET}",
        name=entities.name_or_placeholder("name", "account-pool", 100),
        platform=f"if({is_in(platform, PLATFORMS)}, {platform}, '{entities.DEFAULT_PLATFORM}')",
        status=map_lookup("status", {1: "active", 3: "error", 4: "active"}, "disabled"),
        priority=f"coalesce(priority, {entities.DEFAULT_PRIORITY})",
        type=map_lookup(
            "replace(lower(trim(type)), '-', '_')", ACCOUNT_TYPES, "apikey"
        ),
        concurrency=f"coalesce(concurrency, {DEFAULT_CONCURRENCY})",
        schedulable="coalesce(schedulable, true)",
    )
    return dump.records(POOL_FEED).select(*columns)


def _get_explicit_groups(dump: Dump, pool_accounts_df: DataFrame) -> DataFrame:
    """Return each account's groups from its bindings, falling back to its own record and then the default group."""
    bindings_df = (
        dump.records(BINDING_FEED)
        .select(*named(id="account_id", group_name=trim_to_null("group_name")))
        .dropna()
    )
    record_groups_df = (
        dump.records(POOL_FEED)
        .join(bindings_df, "id", "left_anti")
        .selectExpr("id", f"explode({entities.GROUP_NAMES})")
    )
    memberships_df = (
        bindings_df.union(record_groups_df)
        .distinct()
        .selectExpr(f"id + {ID_OFFSET} AS account_id", "group_name")
    )
    return look_up(
        memberships_df, pool_accounts_df, "account_id", "inner", priority="priority"
    )


def get_auto_groups(dump: Dump) -> list[str]:
    """Return the groups that 'auto' expands to, from the latest valid setting, or the default group if none exists."""
    names_expr = f"array_compact(transform({documents.items('document')}, name -> {trim_to_null(documents.string('name'))}))"
    settings_df = with_document(
        dump.records(OPTION_FEED).where("key = 'AutoGroups'"), "value"
    )
    (latest_groups,) = settings_df.selectExpr(
        f"max_by({names_expr}, if(size({names_expr}) > 0, id, NULL))"
    ).first()
    return latest_groups or [entities.DEFAULT_GROUP]


def build_group_bindings(
    dump: Dump, pool_accounts_df: DataFrame, auto_groups: Sequence[str] = ()
) -> DataFrame:
    """Return each pool account's group memberships, with their source in the `binding` column.

    'named': the dump assigns the account to the group. 'automatic': members of any of `auto_groups` (read from the dump
    by default) are added to the 'auto' group. 'fallback': a default-platform group with active keys but no accounts is
    assigned that platform's active, schedulable pool accounts.
    """
    explicit_df = _get_explicit_groups(dump, pool_accounts_df)
    automatic_df = explicit_df.where(
        is_in("group_name", auto_groups or get_auto_groups(dump))
    ).selectExpr("account_id", f"'{AUTO_GROUP}' AS group_name", "priority")
    assigned_groups_df = (
        explicit_df.union(automatic_df)
        .union(entities.build_group_memberships(entities.accounts(dump)))
        .select("group_name")
        .distinct()
    )
    active_key_groups_df = (
        entities.keys(dump).where("status = 'active'").select("group_name").distinct()
    )
    unassigned_groups_df = (
        entities.groups(dump)
        .selectExpr("name AS group_name", "platform")
        .where(f"platform = '{entities.DEFAULT_PLATFORM}'")
        .join(active_key_groups_df, "group_name", "left_semi")
        .join(assigned_groups_df, "group_name", "left_anti")
    )
    fallback_df = (
        pool_accounts_df.where("status = 'active' AND schedulable")
        .join(unassigned_groups_df, "platform")
        .select("id", "group_name", "priority")
    )
    bindings_df = (
        explicit_df.selectExpr("*", "'named' AS binding")
        .union(automatic_df.selectExpr("*", "'automatic'"))
        .union(fallback_df.selectExpr("*", "'fallback'"))
    )
    return first_per_key(
        bindings_df, ["account_id", "group_name"], "binding <> 'named'"
    )
