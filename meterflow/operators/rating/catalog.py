"""Price catalog and channel rate cards: loading, fallback pricing, validation and listing of offered models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions import documents
from meterflow.functions.numbers import PRICE
from meterflow.functions.sql import (
    all_of,
    to_columns,
    first_label,
    find_first,
    literal,
    named,
    named_struct,
)
from meterflow.operators.primitives.joins import first_per_key, look_up
from meterflow.operators.primitives.ordered import with_row_number
from meterflow.operators.primitives.parsing import with_document
from meterflow.operators.rating.names import (
    base_name,
    get_catalog_entries,
    is_wildcard,
    short_name,
    with_card,
)
from meterflow.operators.rating.sheets import (
    TIERED_PRICES,
    UNIT_PRICES,
    VARIANT_PRICES,
    catalog_prices,
)
from meterflow.sources.tables import conform_to_schema

# Maps catalog columns to their source fields in a downloaded price list.
PRICE_LIST_FIELDS = {
    "input_price": "input_cost_per_token",
    "output_price": "output_cost_per_token",
    "cache_write_price": "cache_creation_input_token_cost",
    "cache_write_1h_price": "cache_creation_input_token_cost_above_1hr",
    "cache_read_price": "cache_read_input_token_cost",
    "image_price": "output_cost_per_image",
}
# Additional prices, which default to 0 if missing or non-numeric.
EXTRA_PRICE_FIELDS = {
    "image_output_price": "output_cost_per_image_token",
    "priority_input_price": "input_cost_per_token_priority",
    "priority_output_price": "output_cost_per_token_priority",
    "priority_cache_read_price": "cache_read_input_token_cost_priority",
}

BUILT_IN_SCHEMA = "prefix string, " + ", ".join(
    f"{name} {PRICE}" for name in TIERED_PRICES
)


def parse_latest_price_list(downloads: DataFrame) -> DataFrame:
    """Parse the latest download that is a JSON object into entries with a `state`: valid, unpriced or malformed."""
    valid_downloads = with_document(downloads, "line").where(
        documents.is_object("document")
    )
    entries = (
        valid_downloads.orderBy("line_id", ascending=False)
        .limit(1)
        .selectExpr(
            f"explode({documents.field('document', '', 'map<string,variant>')}) AS (model, entry)"
        )
        .where("model <> 'sample_spec'")
    )
    prices = {
        name: documents.number("entry", field, PRICE)
        for name, field in PRICE_LIST_FIELDS.items()
    }
    is_absent = {
        name: documents.is_absent("entry", field)
        for name, field in PRICE_LIST_FIELDS.items()
    }
    is_well_formed = all_of(
        documents.is_object("entry"),
        *(f"{is_absent[name]} OR {prices[name]} IS NOT NULL" for name in prices),
    )
    states = {
        "malformed": f"NOT {is_well_formed}",
        "unpriced": f"{is_absent['input_price']} AND {is_absent['output_price']}",
    }
    prices |= {
        name: documents.number("entry", field, PRICE)
        for name, field in EXTRA_PRICE_FIELDS.items()
    }
    typed_prices = {
        name: f"cast(coalesce({price}, 0) AS {PRICE})" for name, price in prices.items()
    }
    return entries.select(
        "model", *named(**typed_prices, state=first_label(states, "valid"))
    )


def to_catalog_cards(entries: DataFrame, cards: DataFrame) -> DataFrame:
    """Convert price list entries to rate cards that can replace the catalog in `cards`, with new ids in name order.

    Price lists have no long-context thresholds, so each model inherits that of its existing card with the lowest id.
    """
    (max_id,) = cards.selectExpr("coalesce(max(id), 0)").first()
    existing = (
        get_catalog_entries(cards).groupBy("entry").agg(*named(card_id="min(card_id)"))
    )
    card_columns = to_columns(
        id=f"{max_id} + position",
        kind="'catalog'",
        models="array(model)",
        billing_mode="'token'",
        per_request_price="image_price",
    )
    numbered = (
        with_row_number(entries, [], ["model"])
        .selectExpr("*", "lower(model) AS entry")
        .join(existing, "entry", "left")
    )
    enriched = look_up(
        numbered, cards, "card_id", long_context_threshold="long_context_threshold"
    )
    return conform_to_schema("rate_cards", enriched.withColumns(card_columns))


def _name_prefixes(segments: str) -> str:
    return f"transform({segments}, (piece, index) -> array_join(slice({segments}, 1, index + 1), '-'))"


def resolve_fallback_prices(
    models: DataFrame, cards: DataFrame, built_in: DataFrame
) -> DataFrame:
    """Resolve prices for each `model` missing from the catalog, with the fallback level (`rung`) and source `card_id`.

    Names have the form vendor-family-version. 'family' uses the catalog model that shares the most leading segments
    (at least two), or whose family name appears in the model name. 'vendor' uses the vendor's first card. 'built_in'
    uses the longest matching prefix in a `BUILT_IN_SCHEMA` table. Remaining models are 'unpriced' and cost nothing.
    """

    def explode_match_keys(names: DataFrame, family_words: str) -> DataFrame:
        """Explode names into prefixes (weight 2 per segment) and family words (weight 3, above a vendor-only match)."""
        prefix_keys = f"transform({_name_prefixes('pieces')}, (clue, index) -> {named_struct(clue='clue', weight='2 * index + 2')})"
        family_keys = f"transform(filter({family_words}, word -> word RLIKE '^[a-z]+$'), clue -> {named_struct(clue='clue', weight='3')})"
        return names.selectExpr("*", f"inline(concat({prefix_keys}, {family_keys}))")

    unlisted_names = models.selectExpr(
        "model", f"split({base_name(short_name('model'))}, '-') AS pieces"
    )
    catalog_names = get_catalog_entries(cards).selectExpr(
        "card_id", f"split({base_name('entry')}, '-') AS pieces"
    )
    catalog_keys = (
        explode_match_keys(catalog_names, "slice(pieces, 2, 1)")
        .groupBy("clue", "weight")
        .agg(*named(card_id="min(card_id)"))
    )
    catalog_matches = (
        explode_match_keys(unlisted_names, "pieces")
        .join(catalog_keys, ["clue", "weight"])
        .select("model", "weight", "card_id")
    )
    built_in_matches = unlisted_names.selectExpr(
        "model", f"explode({_name_prefixes('pieces')}) AS prefix"
    ).join(built_in, "prefix")
    prices = catalog_prices()
    prices.update(
        {
            name: f"if(card_id IS NULL, coalesce({name}, {prices[name]}), {prices[name]})"
            for name in TIERED_PRICES
        }
    )
    fallback_levels = {
        "family": "weight > 2",
        "vendor": "weight = 2",
        "built_in": "prefix IS NOT NULL",
    }
    return (
        models.join(
            first_per_key(catalog_matches, ["model"], "struct(-weight, card_id)"),
            "model",
            "left",
        )
        .join(
            first_per_key(built_in_matches, ["model"], "-length(prefix)"),
            "model",
            "left",
        )
        .transform(with_card, cards, "card_id", "catalog")
        .select(
            "model",
            *named(rung=first_label(fallback_levels, "unpriced")),
            "card_id",
            *named(**prices),
        )
    )


def validate_channel_cards(cards: DataFrame) -> DataFrame:
    """Validate channel rate cards, returning one row per card and failed check."""
    channel_cards = cards.where("kind = 'channel'").withColumnRenamed("id", "card_id")
    card_prices = ", ".join((*UNIT_PRICES, *VARIANT_PRICES, "per_request_price"))
    tier_prices = ", ".join(
        f"tier.{name}" for name in (*TIERED_PRICES, "per_request_price")
    )
    bounds = named_struct(low="tier.min_tokens", index="index", high="tier.max_tokens")

    def any_tier_matches(condition: str) -> str:
        return f"array_contains(transform(tiers, (tier, index) -> {condition}), true)"

    checks = {
        "negative_price": f"least({card_prices}) < 0 OR exists(intervals, tier -> least({tier_prices}) < 0)",
        "bad_bounds": any_tier_matches("tier.low < 0 OR tier.high <= tier.low"),
        "overlap": any_tier_matches("tier.high > get(tiers, index + 1).low"),
        "open_tier_not_last": any_tier_matches(
            "tier.high IS NULL AND index + 1 < size(tiers)"
        ),
    }
    check_exprs = ", ".join(
        f"if({condition}, {literal(problem)}, NULL)"
        for problem, condition in checks.items()
    )
    with_sorted_tiers = channel_cards.withColumns(
        to_columns(tiers=f"sort_array(transform(intervals, (tier, index) -> {bounds}))")
    )
    violations = with_sorted_tiers.selectExpr(
        "card_id",
        f"explode(array_compact(array({check_exprs}))) AS problem",
        "channel_id",
    )
    return violations.union(
        _find_overlapping_cards(channel_cards).selectExpr(
            "card_id", "'pattern_conflict'", "channel_id"
        )
    )


def _find_overlapping_cards(channel_cards: DataFrame) -> DataFrame:
    """Return the cards with a model entry that duplicates another entry or overlaps it through a wildcard.

    Entries are grouped by each of their prefixes. If a group has several entries and one is the wildcard for that
    prefix, all of them conflict. This avoids a pairwise comparison of entries.
    """
    entries = channel_cards.selectExpr(
        "card_id",
        "channel_id",
        "struct(channel_id, platform, if(channel_id IS NULL OR platform IS NULL, card_id, NULL)) AS scope",
        "explode(transform(array_compact(models), name -> lower(name))) AS entry",
    )
    prefixes = entries.selectExpr(
        "*",
        "explode(transform(sequence(0, length(entry)), size -> left(entry, size))) AS beginning",
    )
    prefix_counts = prefixes.groupBy("scope", "beginning").agg(
        *named(
            entries="count(*)",
            wildcards="count_if(entry = concat(beginning, '*'))",
            equals="count_if(entry = beginning)",
        )
    )
    has_conflict = (
        "(wildcards > 0 AND entries > 1) OR (equals > 1 AND entry = beginning)"
    )
    return (
        prefixes.join(prefix_counts, ["scope", "beginning"])
        .where(has_conflict)
        .select("card_id", "channel_id")
        .distinct()
    )


def list_offered_models(
    groups: DataFrame, cards: DataFrame, usage: DataFrame
) -> DataFrame:
    """List the non-wildcard models each group offers through its channel, with their rate card and request count."""
    channel_keys = ["channel_id", "platform"]
    channel_groups = groups.where("channel_id IS NOT NULL").selectExpr(
        "id AS group_id", *channel_keys, "model_mapping"
    )
    card_lookup = (
        cards.where("kind = 'channel'")
        .selectExpr("id", *channel_keys, "explode(models) AS name")
        .where(f"NOT {is_wildcard('name')}")
        .groupBy(*channel_keys, *named(priced_name="lower(name)"))
        .agg(*named(card_id="min(id)"))
    )
    card_models = channel_groups.join(card_lookup, channel_keys).selectExpr(
        "group_id", "priced_name AS model"
    )
    patterns = channel_groups.selectExpr(
        "group_id", "explode(model_mapping.pattern) AS name"
    )
    mapped_models = patterns.where(f"NOT {is_wildcard('name')}")
    target = (
        f"{find_first('model_mapping', 'entry -> lower(entry.pattern) = model')}.target"
    )
    request_counts = usage.groupBy("group_id", *named(model="lower(model)")).agg(
        *named(requests="count(*)")
    )
    return (
        card_models.union(mapped_models.selectExpr("group_id", "lower(name)"))
        .distinct()
        .join(channel_groups, "group_id")
        .withColumns(
            to_columns(
                priced_name=f"if({target} <> '' AND NOT {is_wildcard(target)}, lower({target}), model)"
            )
        )
        .join(card_lookup, [*channel_keys, "priced_name"], "left")
        .join(request_counts, ["group_id", "model"], "left")
        .selectExpr("group_id", "model", "card_id", "coalesce(requests, 0) AS requests")
    )
