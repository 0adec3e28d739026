"""Top-N rankings by spend and token usage. Ties are broken by id, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from meterflow.functions.clock import to_local_date
from meterflow.functions.measures import merge_partial_sums, sum_measures
from meterflow.functions.sql import literal, named
from meterflow.operators.primitives.joins import look_up, rank_top_n, top_per_key
from meterflow.operators.usage.reports import ENTITY_COLUMNS

_MEASURES = ("requests", "tokens", "actual_cost")


def get_top_spenders(usage: DataFrame, users: DataFrame, top_n: int) -> DataFrame:
    """Return the top spenders and one 'others' row for the remaining users, with grand totals on every row."""
    per_user = usage.groupBy("user_id").agg(*named(**sum_measures(*_MEASURES)))
    top_users = rank_top_n(
        per_user, [desc("actual_cost"), desc("tokens"), "user_id"], top_n
    )
    grand_totals = per_user.agg(
        *named(**merge_partial_sums(*_MEASURES), position=literal(top_n + 1))
    )
    ranking = look_up(top_users, users, "user_id", email="email").unionByName(
        grand_totals, allowMissingColumns=True
    )
    # These unpartitioned windows cover at most top_n + 1 rows: the top users and the totals row that becomes 'others'.
    is_others = f"position > {top_n}"
    dtypes = dict(ranking.dtypes)
    top_sums = {
        name: f"cast(sum(if({is_others}, NULL, {name})) OVER () AS {dtypes[name]})"
        for name in _MEASURES
    }
    measure_exprs = {
        name: f"cast(if({is_others}, {name} - {top_sums[name]}, {name}) AS {dtypes[name]})"
        for name in _MEASURES
    }
    total_exprs = {
        f"all_{name}": f"max(if({is_others}, {name}, NULL)) OVER ()"
        for name in _MEASURES
    }
    email = f"coalesce(email, if({is_others}, 'others', ''))"
    return ranking.select(
        "position", "user_id", *named(email=email, **measure_exprs, **total_exprs)
    ).where("requests > 0")


def get_top_spenders_by_dimension(
    usage: DataFrame, users: DataFrame, dimensions: list[str], top_n: int
) -> DataFrame:
    """Return the top spenders for each combination of dimension values."""
    measures = ("requests", "tokens", "total_cost", "actual_cost")
    per_user = usage.groupBy(*dimensions, "user_id").agg(
        *named(**sum_measures(*measures))
    )
    top_users = top_per_key(per_user, dimensions, "actual_cost DESC, user_id", top_n)
    with_email = look_up(top_users, users, "user_id", email="email")
    return with_email.selectExpr(
        *dimensions, "position", "user_id", "coalesce(email, '') AS email", *measures
    )


def get_top_entities_daily_usage(
    usage: DataFrame, entity: str, entity_names: DataFrame, top_n: int, zone: str
) -> DataFrame:
    """Return daily usage for the top entities by token count. `entity_names` must have `id` and `name` columns."""
    entity_usage = usage.withColumnRenamed(ENTITY_COLUMNS[entity], "entity_id")
    top_entities = rank_top_n(
        entity_usage.groupBy("entity_id").agg(*named(**sum_measures("tokens"))),
        [desc("tokens"), "entity_id"],
        top_n,
    )
    daily = (
        entity_usage.join(
            broadcast(top_entities.select("entity_id", "position")), "entity_id"
        )
        .groupBy("entity_id", *named(day=to_local_date("created_at", zone)), "position")
        .agg(*named(**sum_measures(*_MEASURES)))
    )
    return look_up(daily, entity_names, "entity_id", name="name").selectExpr(
        f"{literal(entity)} AS entity",
        "entity_id",
        "day",
        "position",
        "coalesce(name, '') AS name",
        *_MEASURES,
    )
