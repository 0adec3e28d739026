"""Jobs for uptime probe results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import AS_OF
from meterflow.functions.clock import DAY, floor_datetime, in_time_range
from meterflow.functions.sql import from_micros, to_micros
from meterflow.operators.reliability import probes
from meterflow.sources.store import Table, open_store
from meterflow.sources.tables import read_table

HISTORY = Table("probe_history", ("id",), "checked_at")
DAILY = Table("probe_daily", ("monitor_id", "model", "day"), "day", monthly=True)

# The end of the last complete UTC day as of the latest rollup run.
DAILY_WATERMARK = "probe_daily.finished_until"


def probe_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Classify and store the probe results since the watermark, then upsert and return the daily rollup."""
    store = open_store(spark, data_dir, store_dir)
    start = store.mark(DAILY_WATERMARK) and from_micros(store.mark(DAILY_WATERMARK))
    history = probes.with_status(
        read_table(spark, data_dir, "probe_results").where(
            in_time_range("checked_at", start, None)
        )
    )
    with store.change() as txn:
        txn.replace_range(
            HISTORY, history.drop("expected_answer", "response_text"), start, None
        )
        txn.upsert(DAILY, probes.daily(history))
        txn.marks[DAILY_WATERMARK] = to_micros(floor_datetime(now, DAY))
    return store.read(DAILY)


def probe_status_board(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Build the status board: each monitored model's latest status, availability and recent timeline."""
    return probes.build_status_board(
        probes.with_status(read_table(spark, data_dir, "probe_results")), now
    )
