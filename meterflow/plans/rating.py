"""Jobs that price usage events and maintain the rate cards.

Events are delivered at least once. Duplicate events are identical and get identical prices, so each job prices first
and then deduplicates the narrow result, where deduplication is cheapest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.measures import CONTEXT_TOKENS, sum_measures
from meterflow.functions.numbers import PRICE
from meterflow.functions.sql import named
from meterflow.operators.rating import (
    catalog,
    costs,
    fallback_rules,
    names,
    pricing,
    sheets,
)
from meterflow.sources.scratch import checkpoint_dataframe
from meterflow.sources.store import Store, Table, open_store
from meterflow.sources.tables import (
    CATALOG_CARDS,
    live,
    read_current,
    read_table,
    read_tables,
    create_settings_table,
)

RATED_USAGE = Table("rated_usage", ("event_id",), "created_at")
UNPRICED_MODELS = Table("unpriced_models", ("billing_model",))
LOST_PRICES = Table("lost_prices", ("billing_model",))

# Counts of valid, unpriced and malformed entries in the latest price list.
PRICE_LIST_COUNTS = "price_catalog.entries"

# Last-resort per-token prices, matched by model name prefix, for platforms with no catalog cards.
BUILT_IN_PRICES = (
    {
        "prefix": "dunlin",
        "input_price": "0.000003",
        "output_price": "0.000015",
        "cache_write_price": "0.00000375",
        "cache_read_price": "0.0000003",
    },
)

_DISTINCT_EVENT_COUNT = "count(DISTINCT event_id)"


def _write_rated_usage(
    store: Store, rated: DataFrame, *extra_columns: str
) -> DataFrame:
    """Write the deduplicated rated events and a summary of unpriced models."""
    columns = ("event_id", *pricing.RATED_COLUMNS, *extra_columns, "created_at")
    priced = store.save(RATED_USAGE, rated.select(*columns).distinct())
    unpriced_by_model = priced.where("price_source = 'unpriced'").groupBy(
        "billing_model"
    )
    store.save(
        UNPRICED_MODELS,
        unpriced_by_model.agg(
            *named(requests="count(*)", last_seen_at="max(created_at)")
        ),
    )
    return priced.drop("created_at")


def rate_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    bill_as_cached: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Price every request end to end, store the rated rows and unpriced models, and return the rated rows.

    Uses the store's refreshed catalog if present. With `bill_as_cached`, input tokens are billed as cache reads.
    """
    store = open_store(spark, data_dir, store_dir)
    events, *pricing_tables = read_current(
        store, data_dir, "usage_events", "service_groups", "rate_cards", "users"
    )
    return _write_rated_usage(
        store,
        pricing.rated(
            pricing.with_input_billed_as_cached(events, str(bill_as_cached)),
            *pricing_tables,
        ),
    )


def model_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the requested model names through the group's and the account's mapping rules."""
    events, groups, accounts = read_tables(
        spark, data_dir, "usage_events", "service_groups", "accounts"
    )
    routes = events.groupBy(
        *named(group_id="coalesce(group_id, 0)"), "account_id", "model"
    ).agg(*named(requests=_DISTINCT_EVENT_COUNT))
    return names.with_mapped_names(routes, groups, accounts).select(
        "group_id",
        "account_id",
        "model",
        "mapped_model",
        "sent_model",
        "chain",
        "requests",
    )


def catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested model to a catalog card, normalizing paths, version formats and date suffixes."""
    events, cards = read_tables(spark, data_dir, "usage_events", "rate_cards")
    models = events.groupBy("model").agg(*named(requests=_DISTINCT_EVENT_COUNT))
    matched = names.with_catalog_match(models, cards, "model")
    return matched.selectExpr("model", "rung", "catalog_id AS card_id", "requests")


def catalog_family_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    built_in: Sequence[Mapping[str, str]] = BUILT_IN_PRICES,
) -> DataFrame:
    """Apply family, vendor or built-in fallback prices to models missing from the catalog, and sum their costs."""
    events, cards = read_tables(spark, data_dir, "usage_events", "rate_cards")
    matched = names.with_catalog_match(
        events.select("model").distinct(), cards, "model"
    )
    unmatched_models = checkpoint_dataframe(
        matched.where("catalog_id IS NULL").select("model")
    )
    fallback_prices = catalog.resolve_fallback_prices(
        unmatched_models,
        cards,
        create_settings_table(spark, built_in, catalog.BUILT_IN_SCHEMA),
    )
    group_columns = ("model", "rung", "card_id", *sheets.TIERED_PRICES)
    priced = costs.with_token_costs(events, fallback_prices, ["model"]).select(
        "event_id", *group_columns, "total_cost"
    )
    return (
        priced.distinct()
        .groupBy(*group_columns)
        .agg(*named(**sum_measures("requests", "total_cost")))
    )


def preview_model_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price preview model requests using the configured fallback rules, and aggregate them per model."""
    events, cards, settings = read_tables(
        spark, data_dir, "preview_events", "rate_cards", "service_settings"
    )
    fallback_prices = fallback_rules.resolve_prices_by_rules(
        events.select("model").distinct(), cards, settings
    )
    group_columns = ("model", "basis", "rule_id", "card_id")
    priced = costs.with_token_costs(events, fallback_prices, ["model"]).select(
        "event_id", *group_columns, "total_cost"
    )
    return (
        priced.distinct()
        .groupBy(*group_columns)
        .agg(*named(**sum_measures("requests", "total_cost")))
    )


def channel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's unit prices from its channel's rate card, the card's context tiers and the catalog."""
    tables = read_tables(
        spark, data_dir, "usage_events", "service_groups", "rate_cards"
    )
    priced = pricing.with_prices_as_requested(*tables)
    return (
        priced.where("card_id IS NOT NULL")
        .select("event_id", "card_id", "billing_mode", "tier", *sheets.UNIT_PRICES)
        .distinct()
    )


def token_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's token costs at catalog prices, applying service tier, long-context and cache TTL rates."""
    events, cards = read_tables(spark, data_dir, "usage_events", "rate_cards")
    priced = costs.with_token_costs(
        events, pricing.catalog_sheet(events, cards), ["model"]
    )
    return priced.select("event_id", *costs.TOKEN_COSTS, "total_cost").distinct()


def marginal_context_costs(
    spark: SparkSession,
    data_dir: str,
    *,
    token_threshold: int = 200_000,
    multiplier: int = 2,
) -> DataFrame:
    """Price long-context requests, applying `multiplier` only to the context tokens above `token_threshold`."""
    events, cards = read_tables(spark, data_dir, "usage_events", "rate_cards")
    long_context_events = events.where(f"{CONTEXT_TOKENS} > {int(token_threshold)}")
    priced = sheets.with_sheet(
        long_context_events,
        pricing.catalog_sheet(long_context_events, cards),
        ["model"],
    )
    event_costs = costs.with_marginal_costs(priced, token_threshold, multiplier)
    return event_costs.select(
        "event_id",
        "extra_input_tokens",
        "extra_cache_tokens",
        "total_cost",
        "actual_cost",
    ).distinct()


def per_request_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the requests whose channel bills per request or per image, by size label or context tier."""
    tables = read_tables(
        spark, data_dir, "usage_events", "service_groups", "rate_cards"
    )
    priced = pricing.with_prices_as_requested(*tables)
    event_costs = costs.with_request_cost(priced.where(costs.BILLED_PER_REQUEST))
    columns = (
        "event_id",
        "card_id",
        "basis",
        "request_price AS unit_price",
        "units",
        "request_cost AS total_cost",
    )
    return event_costs.selectExpr(*columns).distinct()


def image_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price generated images by size tier, using group or catalog prices and the applicable rate multiplier."""
    events, groups, cards, users = read_tables(
        spark, data_dir, "usage_events", "service_groups", "rate_cards", "users"
    )
    priced = pricing.with_prices_as_requested(
        events.where("image_count > 0"), groups, cards
    )
    base_costs = costs.with_images_cost(priced).withColumnRenamed(
        "images_cost", "total_cost"
    )
    unit_price_expr = f"cast(image_price AS {PRICE}) AS unit_price"
    actual_costs = costs.with_actual_cost(base_costs, users, for_images="true")
    return actual_costs.selectExpr(
        "event_id",
        "size_tier",
        unit_price_expr,
        "multiplier",
        "total_cost",
        "actual_cost",
    ).distinct()


def supplier_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request's supplier cost from the channel's ordered rules or the catalog."""
    event_costs = pricing.with_supplier_cost(
        *read_tables(spark, data_dir, "usage_events", "service_groups", "rate_cards")
    )
    return (
        event_costs.where("source IS NOT NULL")
        .select("event_id", "source", "card_id", "cost")
        .distinct()
    )


def rate_card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel rate cards with negative prices, invalid or overlapping tiers, or conflicting model patterns."""
    return catalog.validate_channel_cards(read_table(spark, data_dir, "rate_cards"))


def supported_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the models that each group offers through its channel, with their rate card and traffic."""
    groups, cards, usage = read_tables(
        spark, data_dir, "service_groups", "rate_cards", "usage_logs"
    )
    return catalog.list_offered_models(live(groups), cards, usage)


def restricted_model_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic each group would reject if it allowed only the models priced by its channel."""
    return pricing.outside_channel(
        *read_tables(spark, data_dir, "usage_events", "service_groups", "rate_cards")
    )


def _refresh_catalog(store: Store, data_dir: str) -> DataFrame:
    lines, cards = read_tables(store.spark, data_dir, "import_lines", "rate_cards")
    entries = checkpoint_dataframe(
        catalog.parse_latest_price_list(lines.where("feed = 'price_list'"))
    )
    counts = entries.selectExpr(
        *(
            f"count_if(state = '{state}') AS {state}"
            for state in ("valid", "unpriced", "malformed")
        )
    )
    valid_entries = entries.where("state = 'valid'").drop("state")
    with store.change() as txn:
        txn.marks[PRICE_LIST_COUNTS] = counts.first().asDict()
        if txn.marks[PRICE_LIST_COUNTS]["valid"]:
            txn.replace(CATALOG_CARDS, catalog.to_catalog_cards(valid_entries, cards))
    return valid_entries


def price_list_refresh(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load the latest usable price list download and return its valid entries.

    The valid entries replace the stored catalog used for rating and metering. If there are none, the catalog is left
    unchanged so that a bad download cannot leave requests unpriced.
    """
    return _refresh_catalog(open_store(spark, data_dir, store_dir), data_dir).drop(
        *catalog.EXTRA_PRICE_FIELDS
    )


def price_refresh_rerating(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Refresh the stored catalog, rerate every request, and compare with its cost under the rate cards in `data_dir`.

    Models that became unpriced are stored with the previous cost of their requests.
    """
    store = open_store(spark, data_dir, store_dir)
    events, groups, cards, users = read_tables(
        spark, data_dir, "usage_events", "service_groups", "rate_cards", "users"
    )
    _refresh_catalog(store, data_dir)
    baseline_columns = named(
        previous_cost="actual_cost", previous_source="price_source"
    )
    baseline = pricing.rated(events, groups, cards, users).select(
        *events.columns, *baseline_columns
    )
    rerated = pricing.rated(
        baseline, groups, *read_current(store, data_dir, "rate_cards"), users
    )
    priced = _write_rated_usage(store, rerated, "previous_cost", "previous_source")
    newly_unpriced = priced.where(
        "price_source = 'unpriced' AND previous_source <> 'unpriced'"
    ).groupBy("billing_model")
    store.save(
        LOST_PRICES,
        newly_unpriced.agg(
            *named(requests="count(*)", previous_cost="sum(previous_cost)")
        ),
    )
    return priced.drop("multiplier", "previous_source").selectExpr(
        "*", "actual_cost - previous_cost AS difference"
    )
