"""Usage reports. The `where` argument is a `UsageFilter` that filters by time range, entity or request type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterflow.defaults import AS_OF, BUSINESS_ZONE, utc
from meterflow.functions.clock import start_of_day
from meterflow.functions.measures import REQUESTED_MODEL, STREAM, WALLET
from meterflow.functions.sql import to_columns, explode_structs, named_struct
from meterflow.functions.text import trim_to_null
from meterflow.operators.search import Page, paginate
from meterflow.operators.usage import activity, rankings, records, reports
from meterflow.operators.usage.filters import UsageFilter, with_names, with_subscription
from meterflow.sources.exports import read_spreadsheet_csv, write_spreadsheet_csv
from meterflow.sources.scratch import new_scratch_path
from meterflow.sources.tables import read_table, read_tables

ALL_USAGE = UsageFilter()
DEFAULT_SEARCH = UsageFilter(
    start=utc(2024, 12, 11),
    end=utc(2025, 1, 10),
    model="aster-sage-4",
    billing_type=WALLET,
    request_type=STREAM,
)


def _read_usage(spark: SparkSession, data_dir: str, where: UsageFilter) -> DataFrame:
    return read_table(spark, data_dir, "usage_logs").where(where.condition())


def usage_search_page(
    spark: SparkSession,
    data_dir: str,
    *,
    where: UsageFilter = DEFAULT_SEARCH,
    page: Page = Page(number=2),
) -> DataFrame:
    """Return one sorted page of the filtered usage log, with entity names and the exact total row count."""
    filtered_df = _read_usage(spark, data_dir, where).withColumns(
        to_columns(model=REQUESTED_MODEL)
    )
    dimension_dfs = read_tables(
        spark, data_dir, "users", "api_keys", "accounts", "service_groups"
    )
    return with_names(paginate(filtered_df, page), *dimension_dfs).select(
        "id",
        "position",
        "total",
        "created_at",
        "actual_cost",
        "email",
        "key_name",
        "account_name",
        "group_name",
    )


def usage_details(
    spark: SparkSession, data_dir: str, *, where: UsageFilter = ALL_USAGE
) -> DataFrame:
    """List every request with its user, key, account, group and subscription, for statements and external tools."""
    users_df, *dimension_dfs = read_tables(
        spark, data_dir, "users", "api_keys", "accounts", "service_groups"
    )
    join_keys = ("user_id", "api_key_id", "account_id", "group_id", "subscription_id")
    requests_df = _read_usage(spark, data_dir, where).select(
        "id", "created_at", "model", "actual_cost", *join_keys
    )
    return with_subscription(
        with_names(requests_df, users_df, *dimension_dfs), users_df
    ).drop(*join_keys)


def usage_summary(
    spark: SparkSession, data_dir: str, *, where: UsageFilter = ALL_USAGE
) -> DataFrame:
    """Aggregate usage overall and by user, API key and supplier account."""
    return reports.aggregate_by_entity(_read_usage(spark, data_dir, where))


def usage_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    where: UsageFilter = ALL_USAGE,
    zone: str = BUSINESS_ZONE,
    granularities: Sequence[str] = tuple(reports.BUCKET_LABELS),
) -> DataFrame:
    """Compute usage, cost and cache hit rate by local hour, day, ISO week and month."""
    return reports.compute_trend(
        _read_usage(spark, data_dir, where), zone, granularities
    )


def usage_breakdown(
    spark: SparkSession, data_dir: str, *, where: UsageFilter = ALL_USAGE
) -> DataFrame:
    """Aggregate usage and its list, customer and supplier costs by model, endpoint and group."""
    return reports.aggregate_by_dimension(
        _read_usage(spark, data_dir, where),
        read_table(spark, data_dir, "service_groups"),
    )


def model_stats(
    spark: SparkSession, data_dir: str, *, where: UsageFilter = ALL_USAGE
) -> DataFrame:
    """Compute token and cost totals by type, and mean duration, per requested model, served model and model pair."""
    return reports.aggregate_by_model(_read_usage(spark, data_dir, where))


def top_users_by_model(
    spark: SparkSession,
    data_dir: str,
    *,
    where: UsageFilter = ALL_USAGE,
    size: int = 50,
) -> DataFrame:
    """Return the top users by spend for each requested model."""
    usage_df = _read_usage(spark, data_dir, where).withColumns(
        to_columns(model=REQUESTED_MODEL)
    )
    return rankings.get_top_spenders_by_dimension(
        usage_df, read_table(spark, data_dir, "users"), ["model"], size
    )


def top_users_by_route(
    spark: SparkSession,
    data_dir: str,
    *,
    where: UsageFilter = ALL_USAGE,
    size: int = 50,
) -> DataFrame:
    """Return the top users by spend for each group and each inbound endpoint."""
    routes_expr = explode_structs(
        named_struct(dimension="'group'", value="string(coalesce(group_id, 0))"),
        named_struct(
            dimension="'inbound_endpoint'",
            value=f"coalesce({trim_to_null('inbound_endpoint')}, 'unknown')",
        ),
    )
    usage_df = _read_usage(spark, data_dir, where).selectExpr("*", routes_expr)
    return rankings.get_top_spenders_by_dimension(
        usage_df, read_table(spark, data_dir, "users"), ["dimension", "value"], size
    )


def spending_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    where: UsageFilter = ALL_USAGE,
    size: int = 12,
) -> DataFrame:
    """Rank the top users by spend, alongside the total for all other users and the grand total."""
    return rankings.get_top_spenders(
        _read_usage(spark, data_dir, where), read_table(spark, data_dir, "users"), size
    )


def top_entity_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    where: UsageFilter = ALL_USAGE,
    top_users: int = 12,
    top_keys: int = 5,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Return daily time series for the top users and API keys by token usage."""
    usage_df = _read_usage(spark, data_dir, where)
    users_df, api_keys_df = read_tables(spark, data_dir, "users", "api_keys")
    user_trend_df = rankings.get_top_entities_daily_usage(
        usage_df, "user", users_df.selectExpr("id", "email AS name"), top_users, zone
    )
    return user_trend_df.union(
        rankings.get_top_entities_daily_usage(
            usage_df, "key", api_keys_df, top_keys, zone
        )
    )


def dashboard_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF - timedelta(seconds=30),
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Compute the admin dashboard's summary metrics: entity counts, lifetime and today's usage, and current rates."""
    input_dfs = read_tables(
        spark, data_dir, "usage_logs", "users", "api_keys", "accounts"
    )
    return activity.compute_summary_metrics(*input_dfs, now, zone)


def entity_dashboards(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    zone: str = BUSINESS_ZONE,
    days: int = 30,
) -> DataFrame:
    """Compute dashboard metrics per user, API key and group: lifetime, recent and today's usage, and current rates."""
    usage_df, users_df, api_keys_df, groups_df = read_tables(
        spark, data_dir, "usage_logs", "users", "api_keys", "service_groups"
    )
    return activity.build_entity_dashboards(
        usage_df,
        {"user": users_df, "key": api_keys_df, "group": groups_df},
        now,
        zone,
        days,
    )


def user_activity_report(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """List every user with their last activity and recent spend, most recently active first."""
    return activity.summarize_user_activity(
        *read_tables(spark, data_dir, "users", "usage_logs"), now, zone
    )


def account_usage_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    where: UsageFilter = ALL_USAGE,
    now: datetime = AS_OF,
    days: int = 30,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Compute daily averages and peak days per supplier account over the last `days` local days, including today."""
    period_filter = replace(
        where,
        start=start_of_day(now, zone, 1 - days),
        end=start_of_day(now, zone, 1),
        end_included=False,
    )
    return reports.build_account_profiles(
        _read_usage(spark, data_dir, period_filter), zone
    )


def token_speed(
    spark: SparkSession, data_dir: str, *, where: UsageFilter = ALL_USAGE
) -> DataFrame:
    """Compare models by output speed and time to first token."""
    return reports.compute_model_speeds(_read_usage(spark, data_dir, where))


def usage_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    where: UsageFilter = ALL_USAGE,
    export_dir: str | None = None,
) -> DataFrame:
    """Export usage as spreadsheet-safe CSV and return the rows read back from the exported files."""
    export_df = records.select_export_columns(
        _read_usage(spark, data_dir, where), read_table(spark, data_dir, "api_keys")
    )
    output_dir = export_dir or new_scratch_path(spark, "usage-export")
    write_spreadsheet_csv(export_df, output_dir)
    return read_spreadsheet_csv(spark, output_dir, export_df.schema)
