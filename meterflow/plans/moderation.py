"""Jobs that screen archived prompts and ban repeat offenders."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import AS_OF
from meterflow.functions.clock import span, in_time_range
from meterflow.functions.sql import all_of, any_of, named
from meterflow.operators.payloads import moderation, prompts
from meterflow.operators.payloads.moderation import HIT, ModerationFilter
from meterflow.operators.primitives.joins import broadcast_if_small
from meterflow.operators.primitives.strikes import StrikeRule, count_strikes
from meterflow.operators.search import Page, paginate
from meterflow.sources.scratch import checkpoint_dataframe, materialize_as_parquet
from meterflow.sources.store import Store, Table, open_store
from meterflow.sources.tables import read_table

# Hits and passed prompts are logged in separate tables because their retention periods differ.
HIT_LOG = Table("moderation_hits", ("id",), "created_at")
PASSED_LOG = Table("moderation_passed", ("id",), "created_at")
FLAGGED_HASHES = Table("moderation_hashes", ("input_hash",))
USERS_TO_DISABLE = Table("users_to_disable", ("user_id",))

RETENTION_DAYS = {HIT_LOG: 180, PASSED_LOG: 3}
DEFAULT_SAMPLE_PERCENT = 80

_VERDICT_COLUMNS = ("id", "input_hash", "action", "top_category", "top_score")


def screen_prompts(
    store: Store,
    exchanges: DataFrame,
    now: datetime,
    sample_percent: int,
    blocking: bool = True,
) -> DataFrame:
    """Classify the exchanges' prompts, store the flagged hashes, and update the logs of redacted excerpts."""
    initial_verdicts = materialize_as_parquet(
        prompts.with_prompt(exchanges)
        .transform(moderation.with_own_verdict, sample_percent, blocking)
        .select(
            *_VERDICT_COLUMNS,
            "request_id",
            "user_id",
            "group_id",
            "request_path",
            "created_at",
        )
    )
    flagged_hashes = moderation.find_first_blocks(
        initial_verdicts,
        store.read(FLAGGED_HASHES) if store.has(FLAGGED_HASHES) else None,
    )
    verdicts = moderation.with_hash_blocks(
        initial_verdicts, store.save(FLAGGED_HASHES, flagged_hashes)
    )
    log_conditions = {
        table: all_of(
            verdict_condition,
            in_time_range(
                "created_at", now - timedelta(days=RETENTION_DAYS[table]), None
            ),
        )
        for table, verdict_condition in {HIT_LOG: HIT, PASSED_LOG: f"NOT {HIT}"}.items()
    }
    # Few prompts are logged, so re-reading them is cheaper than redacting every prompt.
    verdicts_to_log = broadcast_if_small(
        verdicts.where(any_of(*log_conditions.values()))
    )
    recent_exchanges = exchanges.where(
        in_time_range(
            "created_at", now - timedelta(days=max(RETENTION_DAYS.values())), None
        )
    )
    bodies = recent_exchanges.select("id", "protocol", "request_body").join(
        verdicts_to_log, "id"
    )
    excerpts = checkpoint_dataframe(
        prompts.with_redaction(prompts.with_prompt(bodies)).select(
            *verdicts_to_log.columns, "excerpt"
        )
    )
    with store.change() as txn:
        for table, days in RETENTION_DAYS.items():
            txn.expire(table, days, now)
    with store.change() as txn:
        for table, condition in log_conditions.items():
            txn.append_unseen(table, excerpts.where(condition))
    return verdicts.select(*_VERDICT_COLUMNS)


def moderation_screening(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    sample_percent: int = DEFAULT_SAMPLE_PERCENT,
    blocking: bool = True,
    store_dir: str | None = None,
) -> DataFrame:
    """Screen archived prompts: block previously flagged ones by hash, and classify a sample of the rest by score.

    If `blocking` is False, a prompt over a threshold is only logged as 'flag', and its hash is not added to the
    blocklist.
    """
    exchanges = read_table(spark, data_dir, "exchanges")
    return screen_prompts(
        open_store(spark, data_dir, store_dir), exchanges, now, sample_percent, blocking
    )


def moderation_search(
    spark: SparkSession,
    data_dir: str,
    *,
    where: ModerationFilter = ModerationFilter(result="blocked"),
    page: Page = Page(),
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Return a page of the moderation log, filtered by result, group, endpoint and text.

    Screening runs first if the log does not exist yet.
    """
    store = open_store(spark, data_dir, store_dir)
    if not store.has(HIT_LOG):
        screen_prompts(
            store, read_table(spark, data_dir, "exchanges"), now, DEFAULT_SAMPLE_PERCENT
        )
    matches = (
        store.read(HIT_LOG).unionByName(store.read(PASSED_LOG)).where(where.condition())
    )
    return paginate(matches, page).select(
        "id",
        "position",
        "total",
        "created_at",
        "user_id",
        "group_id",
        "action",
        "top_score",
        "excerpt",
    )


def violation_bans(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    window: timedelta = timedelta(hours=720),
    store_dir: str | None = None,
) -> DataFrame:
    """Count each user's flagged prompts in a trailing window, determine bans, and store the users to disable."""
    violations = read_table(spark, data_dir, "exchanges").where(
        f"user_id > 0 AND {moderation.FLAGGED}"
    )
    violation_counts = checkpoint_dataframe(
        count_strikes(
            violations, "user_id", StrikeRule(limit, span(window), trailing=True)
        )
    )
    first_ban_aggs = named(
        exchange_id="min_by(id, struct(created_at, id))", banned_at="min(created_at)"
    )
    banned_users = (
        violation_counts.where("is_penalized").groupBy("user_id").agg(*first_ban_aggs)
    )
    open_store(spark, data_dir, store_dir).save(USERS_TO_DISABLE, banned_users)
    return violation_counts.withColumnsRenamed(
        {"strikes": "violation_count", "is_penalized": "banned"}
    )
