"""Filters and dimension lookups for usage rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from meterflow.functions.clock import in_time_range
from meterflow.functions.measures import REQUEST_TYPE_FROM_FLAGS, UNKNOWN_TYPE
from meterflow.functions.sql import all_of, columns_equal, literal
from meterflow.operators.primitives.joins import look_up
from meterflow.sources.tables import live


@dataclass(frozen=True)
class UsageFilter:
    """Usage row filters, combined with AND. Fields set to None are ignored; `request_type` overrides `stream`."""

    start: datetime | None = None
    end: datetime | None = None
    end_included: bool = False
    user_id: int | None = None
    api_key_id: int | None = None
    account_id: int | None = None
    group_id: int | None = None
    model: str | None = None
    request_type: int | None = None
    stream: bool | None = None
    billing_type: int | None = None
    billing_mode: str | None = None

    def condition(self) -> str:
        """Return the filter as a SQL predicate on the raw columns, so it can be pushed down to Parquet."""
        return all_of(
            in_time_range(
                "created_at", self.start, self.end, end_included=self.end_included
            ),
            columns_equal(
                user_id=self.user_id,
                api_key_id=self.api_key_id,
                account_id=self.account_id,
            ),
            columns_equal(group_id=self.group_id, model=self.model),
            columns_equal(
                billing_type=self.billing_type, billing_mode=self.billing_mode
            ),
            self._type_condition(),
        )

    def _type_condition(self) -> str:
        if self.request_type is None:
            return columns_equal(stream=self.stream)
        type_literal = literal(self.request_type)
        return f"request_type = {type_literal} OR (request_type = {UNKNOWN_TYPE} AND {REQUEST_TYPE_FROM_FLAGS} = {type_literal})"


def with_names(
    usage: DataFrame,
    users: DataFrame,
    api_keys: DataFrame,
    accounts: DataFrame,
    groups: DataFrame,
) -> DataFrame:
    """Add `email`, `key_name`, `account_name` and `group_name`; each is null if its entity is missing or deleted."""
    return (
        usage.transform(look_up, live(users), "user_id", email="email")
        .transform(look_up, live(api_keys), "api_key_id", key_name="name")
        .transform(look_up, live(accounts), "account_id", account_name="name")
        .transform(look_up, live(groups), "group_id", group_name="name")
    )


def with_subscription(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Add `subscription_status` and `subscription_expires_at` from the subscription a request references, if any."""
    subscriptions = users.selectExpr("inline(subscriptions)")
    return look_up(
        usage,
        subscriptions,
        "subscription_id",
        subscription_status="status",
        subscription_expires_at="expires_at",
    )
