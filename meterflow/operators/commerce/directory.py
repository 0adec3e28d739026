"""Unified search across the admin listings of customers, suppliers and their related entities."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from meterflow.functions.sql import all_of, columns_equal, literal, named
from meterflow.functions.text import search_condition
from meterflow.sources.tables import live


@dataclass(frozen=True)
class DirectoryFilter:
    """Directory search criteria. Fields set to None are ignored; `text` matches a substring of name or detail."""

    kind: str | None = None
    text: str | None = None
    status: str | None = None
    platform: str | None = None
    user_id: int | None = None
    group_id: int | None = None

    def condition(self) -> str:
        """Return the filter as a SQL predicate on the output of `build_directory`."""
        return all_of(
            columns_equal(
                kind=self.kind,
                status=self.status,
                platform=self.platform,
                user_id=self.user_id,
            ),
            (
                None
                if self.group_id is None
                else f"array_contains(group_ids, {literal(self.group_id)})"
            ),
            search_condition(self.text, "name", "detail"),
        )


def build_directory(tables: Mapping[str, DataFrame], now: datetime) -> DataFrame:
    """Union all live entities into a common schema. Lapsed subscriptions show as expired even before expiry runs.

    Redeemed codes and rate overrides have no id of their own, so they use their 1-based position in the user's list.
    A filter on `kind` prunes the other tables from the plan, and the remaining filters are pushed down to the scans.
    """
    users = live(tables["users"])
    subscriptions = users.selectExpr(
        "id AS user_id", "email", "username", "inline(array_compact(subscriptions))"
    )
    codes, overrides = (
        users.selectExpr(
            "id AS user_id",
            "email",
            f"posexplode(array_compact({array_column})) AS (index, entry)",
        )
        for array_column in ("redemptions", "group_overrides")
    )
    entry_keys = dict(id="index + 1L", user_id="user_id")
    effective_status = (
        f"if(status = 'active' AND expires_at <= {literal(now)}, 'expired', status)"
    )
    sources = {
        "user": (
            users,
            dict(
                name="email",
                detail="username",
                user_id="id",
                group_ids="allowed_group_ids",
            ),
        ),
        "key": (
            live(tables["api_keys"]),
            dict(user_id="user_id", group_ids="array(group_id)"),
        ),
        "account": (
            live(tables["accounts"]),
            dict(detail="type", platform="platform", group_ids="group_ids"),
        ),
        "group": (
            live(tables["service_groups"]),
            dict(
                detail="subscription_type", platform="platform", group_ids="array(id)"
            ),
        ),
        "order": (
            tables["payment_orders"],
            dict(
                name="out_trade_no",
                detail="payment_type",
                user_id="user_id",
                group_ids="array(subscription_group_id)",
            ),
        ),
        "subscription": (
            subscriptions,
            dict(
                name="email",
                detail="username",
                status=effective_status,
                user_id="user_id",
                group_ids="array(group_id)",
            ),
        ),
        "code": (
            codes,
            dict(
                **entry_keys,
                name="entry.code",
                detail="entry.type",
                status="'used'",
                group_ids="NULL",
            ),
        ),
        "override": (
            overrides,
            dict(
                **entry_keys,
                name="email",
                detail="string(entry.rate_multiplier)",
                status="'active'",
                group_ids="array(entry.group_id)",
            ),
        ),
    }
    default_exprs = dict(
        id="id",
        name="name",
        detail="string(NULL)",
        status="status",
        platform="string(NULL)",
        user_id="bigint(NULL)",
    )
    projections = [
        df.select(*named(kind=literal(kind), **{**default_exprs, **exprs}))
        for kind, (df, exprs) in sources.items()
    ]
    return reduce(DataFrame.unionByName, projections)
