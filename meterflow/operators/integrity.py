"""Data integrity checks for orphaned rows, duplicate business keys and missing audit entries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from meterflow.functions.numbers import total
from meterflow.functions.sql import explode_structs, literal, named, named_struct
from meterflow.operators.commerce.rebates import REBATE_HANDLED
from meterflow.operators.primitives.joins import attach, look_up
from meterflow.sources.tables import create_settings_table

CHECKS = (
    "usage_user",
    "usage_key",
    "usage_account",
    "usage_key_owner",
    "error_user",
    "allowed_group",
    "trade_number",
    "audit_repeat",
    "rebate_audit",
)


def _evaluate_checks(df: DataFrame, **failure_conditions: str) -> DataFrame:
    """Return one row per input row and applicable check. A null failure condition means the check does not apply."""
    checks = explode_structs(
        *(
            named_struct(check_name=literal(name), failed=condition)
            for name, condition in failure_conditions.items()
        )
    )
    return df.selectExpr("id", checks).where("failed IS NOT NULL")


def findings(
    usage: DataFrame,
    errors: DataFrame,
    users: DataFrame,
    keys: DataFrame,
    accounts: DataFrame,
    groups: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Count the failing `items` per check and `row_id`. Passing items are counted under a null `row_id`."""
    enriched_usage = (
        usage.transform(look_up, users, "user_id", known_user="true")
        .transform(look_up, keys, "api_key_id", owner_id="user_id")
        .transform(look_up, accounts, "account_id", known_account="true")
    )
    enriched_errors = look_up(
        errors.where("user_id IS NOT NULL"), users, "user_id", known="true"
    )
    grants = users.selectExpr(
        "id", "explode(array_compact(allowed_group_ids)) AS group_id"
    )
    trade_number_counts = (
        orders.where("out_trade_no <> ''")
        .groupBy("out_trade_no")
        .agg(*named(sharers="count(*)"))
    )
    actions = "coalesce(array_compact(audit_log.action), array())"
    check_results = [
        _evaluate_checks(
            enriched_usage,
            usage_user="known_user IS NULL",
            usage_key="owner_id IS NULL",
            usage_account="known_account IS NULL",
            usage_key_owner="owner_id <> user_id",
        ),
        _evaluate_checks(enriched_errors, error_user="known IS NULL"),
        _evaluate_checks(
            look_up(grants, groups, "group_id", known="true"),
            allowed_group="known IS NULL",
        ),
        _evaluate_checks(
            attach(orders, trade_number_counts.where("sharers > 1"), ["out_trade_no"]),
            trade_number="if(out_trade_no <> '', sharers IS NOT NULL, NULL)",
            audit_repeat=f"size({actions}) > size(array_distinct({actions}))",
            rebate_audit=f"if(status = 'COMPLETED' AND order_type = 'balance', NOT {REBATE_HANDLED}, NULL)",
        ),
    ]
    grouped_results = reduce(DataFrame.union, check_results).groupBy(
        "check_name", *named(row_id="if(failed, id, NULL)")
    )
    return grouped_results.agg(*named(items="count(*)"))


def summarize_checks(check_results: DataFrame) -> DataFrame:
    """Return one summary row per check, including checks with no applicable rows."""
    all_checks = create_settings_table(
        check_results.sparkSession,
        [{"check_name": name} for name in CHECKS],
        "check_name string",
    )
    counts = named(
        checked=total("items"),
        violations=total("items", where="row_id IS NOT NULL"),
        first_id="min(row_id)",
    )
    return (
        check_results.unionByName(all_checks, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(*counts)
    )
