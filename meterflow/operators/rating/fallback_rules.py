"""Fallback pricing for models missing from the catalog, using operator-defined rules in `service_settings`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.sql import to_columns, find_first, literal, named, is_in
from meterflow.operators.primitives.joins import collect_rules_as_array
from meterflow.operators.rating.names import (
    get_catalog_entries,
    short_name,
    with_card,
    with_catalog_match,
)
from meterflow.operators.rating.sheets import TIERED_PRICES, catalog_prices

# Rule kinds in order of precedence. The first two reference a catalog card; the last defines its own prices.
RULE_KINDS = ("family", "vendor", "builtin")


def _normalize_names(names: str) -> str:
    return (
        f"filter(transform({names}, piece -> lower(trim(piece))), piece -> piece <> '')"
    )


def _get_usable_rules(settings: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the built-in rules and the rules that resolve to a catalog card.

    Family and vendor rules try their targets in order and use the first card with a model name containing the target.
    """
    matching_entry = find_first("entries", "listed -> contains(listed.entry, target)")
    rule_columns = named(
        rank=f"array_position({literal(RULE_KINDS)}, kind)",
        patterns=_normalize_names("patterns"),
        card_id=f"if(kind = 'builtin', NULL, get(array_compact(transform(targets, target -> {matching_entry}.card_id)), 0))",
    )
    return (
        settings.where(is_in("kind", RULE_KINDS))
        .withColumns(
            {
                "entries": collect_rules_as_array(
                    get_catalog_entries(cards), "card_id"
                ),
                **to_columns(targets=_normalize_names("targets")),
            }
        )
        .select("id", "kind", *rule_columns, *TIERED_PRICES)
        .where("kind = 'builtin' OR card_id IS NOT NULL")
    )


def resolve_prices_by_rules(
    models: DataFrame, cards: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return each `model` with its prices and their source: `basis`, `rule_id` and `card_id`.

    A catalog match takes precedence, followed by the first rule with a pattern contained in the model name.
    Unmatched models are 'unpriced'.
    """
    matching_rule = find_first(
        "rules",
        f"rule -> exists(rule.patterns, piece -> contains({short_name('model')}, piece))",
    )
    source_columns = to_columns(
        rule=f"if(catalog_id IS NULL, {matching_rule}, NULL)",
        basis="nvl2(catalog_id, 'catalog', coalesce(rule.kind, 'unpriced'))",
        card_id="coalesce(catalog_id, rule.card_id)",
    )
    prices = catalog_prices()
    prices |= {
        name: f"coalesce(if(basis = 'builtin', rule.{name}, NULL), {prices[name]})"
        for name in TIERED_PRICES
    }
    return (
        with_catalog_match(models, cards, "model")
        .withColumn(
            "rules",
            collect_rules_as_array(_get_usable_rules(settings, cards), "rank", "id"),
        )
        .withColumns(source_columns)
        .transform(with_card, cards, "card_id", "catalog")
        .select(
            "model", "basis", *named(rule_id="rule.id"), "card_id", *named(**prices)
        )
    )
