"""Expiry handling for subscriptions, unpaid orders and supplier accounts."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, expr, inline, lit, transform, when

from meterflow.functions.sql import to_columns, literal, named, named_struct
from meterflow.sources.tables import live


class ExpiryResult(NamedTuple):
    """A table's changed `rows` with their updated values, and a `report` with one row per expired entity."""

    rows: DataFrame
    report: DataFrame


def _build_report(
    expired: DataFrame, kind: str, user_id_expr: str, new_state: str
) -> DataFrame:
    return expired.select(
        *named(
            kind=literal(kind),
            id="id",
            user_id=user_id_expr,
            expires_at="expires_at",
            new_state=literal(new_state),
        )
    )


def expire_subscriptions(users: DataFrame, now: datetime) -> ExpiryResult:
    """Mark active subscriptions that have reached their expiry time as expired."""

    def should_expire(subscription):
        return (subscription.status == "active") & (
            subscription.expires_at <= expr(literal(now))
        )

    def update_status(subscription):
        return when(
            should_expire(subscription),
            subscription.withField("status", lit("expired")),
        ).otherwise(subscription)

    affected_users = users.where(exists("subscriptions", should_expire))
    expired = affected_users.select(
        *named(user_id="id"), inline(F.filter("subscriptions", should_expire))
    )
    return ExpiryResult(
        affected_users.withColumn(
            "subscriptions", transform("subscriptions", update_status)
        ),
        _build_report(expired, "subscription", "user_id", "expired"),
    )


def expire_orders(orders: DataFrame, now: datetime) -> ExpiryResult:
    """Mark pending orders that were not paid in time as expired, and append an audit log entry."""
    expired = orders.where(f"status = 'PENDING' AND expires_at <= {literal(now)}")
    entry = named_struct(
        action="'ORDER_EXPIRED'",
        operator="'system'",
        detail="'not paid in time'",
        created_at=literal(now),
    )
    updates = to_columns(
        status="'EXPIRED'",
        audit_log=f"concat(coalesce(audit_log, array()), array({entry}))",
    )
    return ExpiryResult(
        expired.withColumns(updates),
        _build_report(expired, "order", "user_id", "EXPIRED"),
    )


def pause_accounts(accounts: DataFrame, now: datetime) -> ExpiryResult:
    """Disable scheduling for expired accounts that have `auto_pause_on_expired` set."""
    expired = live(accounts).where(
        f"schedulable AND auto_pause_on_expired AND expires_at <= {literal(now)}"
    )
    return ExpiryResult(
        expired.withColumns(to_columns(schedulable="false")),
        _build_report(expired, "account", "bigint(NULL)", "paused"),
    )
