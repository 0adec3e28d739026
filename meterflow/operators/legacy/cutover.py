"""Conform imported records to the gateway's table schemas so that regular jobs can read them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from meterflow.functions.measures import SYNC, WALLET
from meterflow.functions.sql import to_columns, literal, named, named_struct
from meterflow.operators.legacy.pools import DEFAULT_CONCURRENCY
from meterflow.sources.tables import conform_to_schema

USER_CONCURRENCY = 5


def _group_id_from_name(name: str) -> str:
    """Hash a group name into a surrogate key that is stable across runs. The legacy system had no group ids."""
    return f"shiftrightunsigned(xxhash64({name}), 1)"


def _conform_with_defaults(
    table: str, rows: DataFrame, *zero_cols: str, **columns: str
) -> DataFrame:
    return conform_to_schema(
        table, rows.withColumns(to_columns(**dict.fromkeys(zero_cols, "0"), **columns))
    )


def users(imported: DataFrame, codes: DataFrame) -> DataFrame:
    """Conform imported users to the `users` schema, including their redeemed codes."""
    redemption = named_struct(
        code="reference", type="'balance'", value="amount", used_at="settled_at"
    )
    redeemed_by_user = codes.where("status = 'used'").groupBy(*named(id="user_id"))
    return _conform_with_defaults(
        "users",
        imported.join(
            redeemed_by_user.agg(
                *named(redemptions=f"sort_array(collect_list({redemption}))")
            ),
            "id",
            "left",
        ),
        *("total_recharged", "rpm_limit"),
        username="substring_index(email, '@', 1)",
        concurrency=literal(USER_CONCURRENCY),
        balance_notify_threshold_type="'fixed'",
    )


def keys(imported: DataFrame) -> DataFrame:
    """Conform imported API keys to the `api_keys` schema, with no per-window limits."""
    rate_limit_cols = ("rate_limit_5h", "rate_limit_1d", "rate_limit_7d")
    return _conform_with_defaults(
        "api_keys",
        imported,
        *rate_limit_cols,
        group_id=_group_id_from_name("group_name"),
    )


def groups(imported: DataFrame) -> DataFrame:
    """Convert imported groups to non-exclusive service groups billed at list price."""
    return _conform_with_defaults(
        "service_groups",
        imported,
        "rpm_limit",
        id=_group_id_from_name("name"),
        status="'active'",
        subscription_type="'standard'",
        **dict.fromkeys(("is_exclusive", "image_rate_independent"), "false"),
        **dict.fromkeys(("rate_multiplier", "image_rate_multiplier"), "1"),
    )


def accounts(imported: DataFrame) -> DataFrame:
    """Convert imported supplier channels to API-key accounts."""
    return _conform_with_defaults(
        "accounts",
        imported,
        type="'apikey'",
        concurrency=literal(DEFAULT_CONCURRENCY),
        rate_multiplier="1",
        group_ids=f"transform(group_names, own -> {_group_id_from_name('own')})",
        **dict.fromkeys(("schedulable", "auto_pause_on_expired"), "true"),
    )


def usage(imported: DataFrame) -> DataFrame:
    """Convert imported usage to wallet charges at the original cost, with zero cache tokens."""
    return _conform_with_defaults(
        "usage_logs",
        imported,
        *("cache_creation_tokens", "cache_read_tokens", "image_count"),
        billing_type=literal(WALLET),
        request_type=literal(SYNC),
        rate_multiplier="1",
        **dict.fromkeys(("total_cost", "actual_cost"), "cost"),
        **dict.fromkeys(("stream", "ws_mode"), "false"),
    )


def orders(imported: DataFrame, now: datetime) -> DataFrame:
    """Convert imported top-ups to orders with no fee. Unpaid orders use `now` as their creation and expiry time."""
    return _conform_with_defaults(
        "payment_orders",
        imported,
        *("fee_rate", "refund_amount"),
        out_trade_no="reference",
        order_type="'balance'",
        payment_type="'legacy'",
        pay_amount="amount",
        paid_at="settled_at",
        **dict.fromkeys(
            ("created_at", "expires_at"), f"coalesce(settled_at, {literal(now)})"
        ),
    )
