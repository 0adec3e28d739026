"""Convert legacy dump records to the gateway's data model."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from meterflow.functions import documents
from meterflow.functions.numbers import COST, MONEY
from meterflow.functions.sql import (
    to_columns,
    explode_structs,
    first_label,
    holds,
    literal,
    named,
    named_struct,
    map_lookup,
)
from meterflow.functions.text import first_non_empty, trim_to_null
from meterflow.operators.legacy.dump import Dump
from meterflow.operators.primitives.joins import attach, first_per_key, look_up
from meterflow.operators.primitives.parsing import with_document
from meterflow.operators.usage.records import BILLING_KEY

QUOTA_PER_USD = 500_000
DEFAULT_GROUP = "default"
DEFAULT_PRIORITY = 50
LOGIN_PROVIDERS = ("forge", "forum", "oidc", "chat")
LOGIN_KEYS = ["provider", "subject"]

# Maps legacy channel types to platforms. Unlisted types use the default platform.
CHANNEL_PLATFORMS = {14: "aster", 24: "cirro", 41: "cirro"}
DEFAULT_PLATFORM = "borea"

_MAX_EPOCH_SECONDS = 253_402_300_799
_PLATFORM = map_lookup("type", CHANNEL_PLATFORMS, DEFAULT_PLATFORM)
_PRIORITY = f"coalesce(priority, {DEFAULT_PRIORITY})"
_RAW_GROUP_NAMES = f"transform(split({first_non_empty('`group`', literal(DEFAULT_GROUP))}, ','), piece -> trim(piece))"
GROUP_NAMES = f"sort_array(array_distinct(transform({_RAW_GROUP_NAMES}, piece -> if(piece = '', '{DEFAULT_GROUP}', piece))))"


def _quota_to_usd(quota: str, data_type: str = MONEY) -> str:
    return f"cast(cast(coalesce({quota}, 0) AS decimal(20,0)) / {QUOTA_PER_USD} AS {data_type})"


def _epoch_to_timestamp(seconds: str, default: datetime | None = None) -> str:
    return f"if({seconds} BETWEEN 1 AND {_MAX_EPOCH_SECONDS}, timestamp_seconds({seconds}), {literal(default)})"


def name_or_placeholder(
    name_expr: str, entity_type: str, max_length: int | None = None
) -> str:
    """Build SQL for an optionally truncated name, falling back to an id-based placeholder if it is null or empty."""
    return first_non_empty(
        f"left({name_expr}, {max_length})" if max_length else name_expr,
        f"concat('legacy-{entity_type}-', id)",
    )


def users(dump: Dump, now: datetime) -> DataFrame:
    """Return users with USD balances and normalized emails. Every duplicate email gets a `+id` tag."""
    local_part = (
        f"lower(regexp_replace({trim_to_null('username')}, '[^A-Za-z0-9._%+-]+', '_'))"
    )
    base_email = f"coalesce(lower({trim_to_null('email')}), {name_or_placeholder(local_part, 'user')} || '@legacy.invalid')"
    users_df = dump.records("legacy_users").withColumns(to_columns(base=base_email))
    duplicate_emails_df = (
        users_df.groupBy("base")
        .agg(*named(is_shared="count(*) > 1"))
        .where("is_shared")
    )
    tagged_email = "overlay(base, concat('+', id), instr(base, '@'), 0)"
    columns = named(
        email=f"left(if(is_shared AND contains(base, '@'), {tagged_email}, base), 255)",
        role="if(role >= 10, 'admin', 'user')",
        status=map_lookup("status", {1: "active"}, "disabled"),
        balance=_quota_to_usd("quota"),
        created_at=_epoch_to_timestamp("created_at", now),
    )
    return attach(users_df, duplicate_emails_df, ["base"]).select("id", *columns)


def extract_identity_claims(dump: Dump) -> DataFrame:
    """Return one row per user and claimed external identity (`provider`, `subject`)."""
    logins = explode_structs(
        *(
            named_struct(provider=literal(name), subject=f"{name}_id")
            for name in LOGIN_PROVIDERS
        )
    )
    return (
        dump.records("legacy_users")
        .selectExpr(logins, "id AS user_id")
        .where("subject <> ''")
    )


def resolve_identities(dump: Dump) -> DataFrame:
    """Assign each external identity to the claimant with the lowest user id and count its `claimants`."""
    return (
        extract_identity_claims(dump)
        .groupBy(*LOGIN_KEYS)
        .agg(*named(user_id="min(user_id)", claimants="count(*)"))
    )


def identity_conflicts(dump: Dump) -> DataFrame:
    """Return one row per claim by an `other_user_id` on an identity assigned to a different user."""
    claims_df = extract_identity_claims(dump).withColumnRenamed(
        "user_id", "other_user_id"
    )
    shared_identities_df = resolve_identities(dump).where("claimants > 1")
    conflicts_df = attach(
        claims_df, shared_identities_df, LOGIN_KEYS, "inner", "other_user_id <> user_id"
    )
    return conflicts_df.select(*LOGIN_KEYS, "user_id", "other_user_id")


def groups(dump: Dump) -> DataFrame:
    """Return every group referenced by a channel, user or token, with the most common platform among its channels."""
    group_name_expr = f"explode(array_remove({_RAW_GROUP_NAMES}, '')) AS name"
    channel_groups_df = dump.records("legacy_channels").selectExpr(
        group_name_expr,
        f"{_PLATFORM} AS platform",
        "1 AS vote",
        f"{_PRIORITY} AS priority",
    )
    zero_weight_dfs = [
        dump.records(feed).selectExpr(
            group_name_expr, f"'{DEFAULT_PLATFORM}'", "0", "NULL"
        )
        for feed in ("legacy_users", "legacy_tokens")
    ]
    platform_counts_df = (
        reduce(DataFrame.union, zero_weight_dfs, channel_groups_df)
        .groupBy("name", "platform")
        .agg(*named(votes="sum(vote)", priority="min(priority)"))
    )
    return first_per_key(
        platform_counts_df, ["name"], "struct(-votes, priority, platform)"
    ).drop("priority")


def channels(dump: Dump) -> DataFrame:
    """Return channel records, with `is_pool` flagging those that are placeholders for an account pool."""
    is_pool = f"lower(trim(key)) = 'account-pool' OR {documents.get_string('document', 'account_pool_enabled')} = 'true'"
    return (
        with_document(dump.records("legacy_channels"), "setting")
        .withColumns(to_columns(is_pool=holds(is_pool)))
        .drop("document")
    )


def accounts(dump: Dump) -> DataFrame:
    """Convert non-pool supplier channels to accounts, including their group names."""
    columns = named(
        name=name_or_placeholder("name", "channel", 100),
        platform=_PLATFORM,
        status=map_lookup("status", {1: "active"}, "disabled"),
        priority=_PRIORITY,
        group_names=GROUP_NAMES,
    )
    return channels(dump).where("NOT is_pool").select("id", *columns)


def build_group_memberships(accounts_df: DataFrame) -> DataFrame:
    """Return one row per account and group, with the account's priority."""
    return accounts_df.selectExpr(
        "id AS account_id", "explode(group_names) AS group_name", "priority"
    )


def keys(dump: Dump) -> DataFrame:
    """Return the API keys of known users, with their USD quota and IP allowlist."""
    separators = literal(r"[,\p{IsWhite_Space}]+")
    first_group = "trim(substring_index(`group`, ',', 1))"
    columns = named(
        name=name_or_placeholder("name", "key", 100),
        group_name=first_non_empty(first_group, literal(DEFAULT_GROUP)),
        status=map_lookup("status", {1: "active", 3: "expired"}, "disabled"),
        quota=_quota_to_usd(
            "if(unlimited_quota, 0, greatest(coalesce(remain_quota, 0) + coalesce(used_quota, 0), 0))"
        ),
        quota_used=_quota_to_usd("greatest(used_quota, 0)"),
        expires_at=_epoch_to_timestamp("expired_time"),
        ip_whitelist=f"array_remove(split(coalesce(allow_ips, ''), {separators}), '')",
    )
    valid_keys_df = look_up(
        dump.records("legacy_tokens").where("key <> ''"),
        dump.records("legacy_users"),
        "user_id",
        "left_semi",
    )
    return valid_keys_df.select("id", "user_id", *columns)


def convert_consumption_logs(dump: Dump, now: datetime) -> DataFrame:
    """Convert consumption logs to usage rows. `is_orphan` flags rows whose user, key or account was not imported."""
    columns = named(
        api_key_id="token_id",
        account_id="channel_id",
        request_id=name_or_placeholder("request_id", "log", 64),
        model=first_non_empty("left(model_name, 100)", "'unknown'"),
        input_tokens="coalesce(prompt_tokens, 0)",
        output_tokens="coalesce(completion_tokens, 0)",
        cost=_quota_to_usd("abs(quota)", COST),
        duration_ms="nullif(use_time, 0)",
        created_at=_epoch_to_timestamp("created_at", now),
        is_orphan=f"NOT {holds('has_user AND has_key AND has_account')}",
    )
    return (
        dump.records("legacy_logs")
        .where("type = 2")
        .transform(look_up, dump.records("legacy_users"), "user_id", has_user="true")
        .transform(look_up, keys(dump), "token_id", has_key="id <> 0")
        .transform(look_up, accounts(dump), "channel_id", has_account="id <> 0")
        .select("id", "user_id", *columns)
    )


def usage(logs_df: DataFrame) -> DataFrame:
    """Drop orphans from `convert_consumption_logs` output and deduplicate by billing key, keeping the lowest id."""
    valid_df = logs_df.where("NOT is_orphan").drop("is_orphan")
    return first_per_key(valid_df, BILLING_KEY, "id").select(*valid_df.columns)


def orders(dump: Dump) -> DataFrame:
    """Convert the top-ups of known users to payment orders."""
    columns = named(
        reference=name_or_placeholder("trade_no", "topup"),
        amount=f"cast(round(if(money > 0, money, coalesce(amount, 0)), 2) AS {MONEY})",
        status=map_lookup(
            "status",
            {"success": "COMPLETED", "pending": "PENDING", "expired": "EXPIRED"},
            "FAILED",
        ),
        settled_at=f"if(status = 'success', {_epoch_to_timestamp('complete_time')}, NULL)",
    )
    top_ups_df = dump.records("legacy_top_ups").fillna(0, ["user_id"])
    return look_up(
        top_ups_df, dump.records("legacy_users"), "user_id", "left_semi"
    ).select("id", "user_id", *columns)


def convert_redemptions(dump: Dump, now: datetime) -> DataFrame:
    """Convert legacy redemptions to redeem codes."""
    status_conditions = {
        "expired": f"status = 1 AND {_epoch_to_timestamp('expired_time')} < {literal(now)}",
        "unused": "status = 1",
        "used": "status = 3",
    }
    columns = named(
        user_id="nullif(used_user_id, 0)",
        reference="key",
        amount=_quota_to_usd("quota"),
        status=first_label(status_conditions, "disabled"),
        settled_at=_epoch_to_timestamp("redeemed_time"),
    )
    return dump.records("legacy_redemptions").where("key <> ''").select("id", *columns)
