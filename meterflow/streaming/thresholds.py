"""Detect low wallet balances and exhausted API key quotas from the charge stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.numbers import COST_TOTAL, total
from meterflow.functions.sql import to_columns, named
from meterflow.operators.ledgers.charges import (
    SUBJECT,
    charges_by_subject,
    crossings,
    watched_levels,
)
from meterflow.operators.primitives.joins import filter_referenced
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Transaction, Table, open_store
from meterflow.sources.tables import read_tables
from meterflow.streaming import tallies
from meterflow.streaming.runner import Feed

SPEND = Table("watched_spend", tuple(SUBJECT))
CROSSINGS = Table("threshold_crossings", tuple(SUBJECT))


def watch_batch(change: Transaction, charges: DataFrame, data_dir: str) -> None:
    """Record a batch's threshold crossings, starting from the balances and quota usage after previous batches."""
    batch_spend = checkpoint_dataframe(
        charges.groupBy(*SUBJECT).agg(*named(charged=total("actual_cost", COST_TOTAL)))
    )
    users, api_keys = read_tables(change.store.spark, data_dir, "users", "api_keys")
    charged_users = filter_referenced(
        users, batch_spend.where("kind = 'low_balance'"), "subject_id"
    )
    charged_keys = filter_referenced(
        api_keys, batch_spend.where("kind = 'quota_exhausted'"), "subject_id"
    )
    level_expr = f"cast(level + coalesce(if(kind = 'low_balance', -charged, charged), 0) AS {COST_TOTAL})"
    opening_levels = (
        watched_levels(charged_users, charged_keys)
        .join(tallies.so_far(change.store, SPEND, batch_spend), SUBJECT, "left")
        .withColumns(to_columns(level=level_expr))
    )
    change.append(CROSSINGS, crossings(charges, opening_levels))
    tallies.add(change, SPEND, batch_spend)


def threshold_crossings_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = Feed(),
    store_dir: str | None = None,
) -> DataFrame:
    """Emit an event when a wallet runs low or an API key's quota is exhausted. Assumes charges arrive in id order."""
    store = open_store(spark, data_dir, store_dir)
    charges = charges_by_subject(feed.read(spark, data_dir, "usage_logs"))
    feed.run("thresholds", charges, store, partial(watch_batch, data_dir=data_dir))
    return store.read(CROSSINGS)
