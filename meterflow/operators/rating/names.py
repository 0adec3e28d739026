"""Map requested model names to upstream model names and match them to rate cards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.sql import (
    to_columns,
    first_label,
    find_first,
    named,
    named_struct,
)
from meterflow.functions.text import matches
from meterflow.operators.primitives.joins import look_up


def is_wildcard(pattern: str) -> str:
    """Return a SQL predicate that checks whether the pattern is a prefix wildcard (ends with `*`)."""
    return f"endswith({pattern}, '*')"


def matches_exactly(name: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether the name equals a non-wildcard pattern."""
    return f"(NOT {is_wildcard(pattern)} AND {pattern} = {name})"


def matches_wildcard(name: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether the name matches a wildcard pattern."""
    return f"({is_wildcard(pattern)} AND startswith({name}, left({pattern}, length({pattern}) - 1)))"


def _filter_mapping_entries(mapping: str, condition: str) -> str:
    return f"filter({mapping}, entry -> entry.target <> '' AND {condition})"


def apply_group_mapping(model: str, mapping: str) -> str:
    """Apply a group's case-insensitive model mapping, using the first exact match or else the first wildcard."""
    name = f"lower({model})"
    pattern = "lower(entry.pattern)"
    exact, wildcards = (
        _filter_mapping_entries(mapping, matcher(name, pattern))
        for matcher in (matches_exactly, matches_wildcard)
    )
    return f"coalesce(get(concat({exact}, {wildcards}), 0).target, {model})"


def apply_account_mapping(model: str, mapping: str) -> str:
    """Apply an account's case-sensitive model mapping, using the first exact match or else the longest wildcard."""
    exact, wildcards = (
        _filter_mapping_entries(mapping, matcher(model, "entry.pattern"))
        for matcher in (matches_exactly, matches_wildcard)
    )
    sort_key = named_struct(
        shortness="-length(found.pattern)", index="index", target="found.target"
    )
    longest_match = f"array_min(transform({wildcards}, (found, index) -> {sort_key}))"
    return f"coalesce(get({exact}, 0).target, {longest_match}.target, {model})"


def with_mapped_names(
    routes: DataFrame, groups: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Apply the group and account mappings to `model`, adding `mapped_model`, `sent_model` and the mapping `chain`."""
    chain_parts = "model, nullif(mapped_model, model), nullif(sent_model, mapped_model)"
    return (
        routes.transform(look_up, groups, "group_id", _of_group="model_mapping")
        .transform(look_up, accounts, "account_id", _of_account="model_mapping")
        .withColumns(to_columns(mapped_model=apply_group_mapping("model", "_of_group")))
        .withColumns(
            to_columns(
                sent_model=apply_account_mapping("mapped_model", "_of_account"),
                chain=f"concat_ws('→', {chain_parts})",
            )
        )
        .drop("_of_group", "_of_account")
    )


def base_name(name: str) -> str:
    """Remove a model name's hyphen-separated segments that are 8-digit dates or contain a colon."""
    segment_filter = (
        f"piece -> NOT ({matches('piece', '[0-9]{8}')} OR contains(piece, ':'))"
    )
    return f"array_join(filter(split({name}, '-'), {segment_filter}), '-')"


def short_name(model: str) -> str:
    """Trim and lowercase a model name and strip any path prefix."""
    return f"substring_index(lower(trim({model})), '/', -1)"


def get_catalog_entries(cards: DataFrame) -> DataFrame:
    """Explode catalog cards into one row per lowercased model name (`entry`) with its `card_id`."""
    entry_expr = (
        "explode(transform(array_compact(models), name -> lower(name))) AS entry"
    )
    return cards.where("kind = 'catalog'").selectExpr("id AS card_id", entry_expr)


def with_catalog_match(rows: DataFrame, cards: DataFrame, model_col: str) -> DataFrame:
    """Add the `catalog_id` of the card matching `model_col`, and the match strategy used as `rung`."""
    short_model = short_name(model_col)
    match_keys = {
        "exact": named_struct(based="false", name=f"lower(trim({model_col}))"),
        "path": named_struct(based="false", name=short_model),
        "respelled": named_struct(
            based="false", name=f"replace({short_model}, '-4-5-', '-4.5-')"
        ),
        "base": named_struct(based="true", name=base_name(short_model)),
    }
    entry_keys = f"array({named_struct(based='false', name='entry')}, {named_struct(based='true', name=base_name('entry'))})"
    entries = get_catalog_entries(cards).selectExpr(
        "card_id", f"explode({entry_keys}) AS _form"
    )
    catalog_lookup = entries.groupBy("_form").agg(*named(card_id="min(card_id)"))
    matched = rows
    for strategy, join_key in match_keys.items():
        strategy_lookup = catalog_lookup.withColumnRenamed("card_id", f"_{strategy}")
        matched = matched.withColumns(to_columns(_form=join_key)).join(
            strategy_lookup, "_form", "left"
        )
    match_cols = named(
        rung=first_label(
            {strategy: f"_{strategy} IS NOT NULL" for strategy in match_keys}, "none"
        ),
        catalog_id=f"coalesce({', '.join(f'_{strategy}' for strategy in match_keys)})",
    )
    return matched.select(*rows.columns, *match_cols)


def with_first_matching_card(
    rows: DataFrame, cards: DataFrame, join_keys: list[str], *conditions: str
) -> DataFrame:
    """Join cards on `join_keys` and add the lowest `card_id` for the first condition that has a match.

    Conditions can reference `card` and the row's columns. Rate cards are configuration data, so the list collected
    per channel stays small.
    """
    sorted_cards = (
        "sort_array(collect_list(struct(id, models, platform, account_ids, group_ids)))"
    )
    first_match_ids = ", ".join(
        f"{find_first('_cards', f'card -> {condition}')}.id" for condition in conditions
    )
    joined = rows.join(
        cards.groupBy(*join_keys).agg(*named(_cards=sorted_cards)), join_keys, "left"
    )
    return joined.withColumns(to_columns(card_id=f"coalesce({first_match_ids})")).drop(
        "_cards"
    )


def card_match_conditions(model: str) -> tuple[str, str]:
    """Return case-insensitive SQL predicates for an exact and a wildcard match of the model against a `card`."""
    name, pattern = f"lower({model})", "lower(listed)"
    return (
        f"exists(card.models, listed -> {matches_exactly(name, pattern)})",
        f"exists(card.models, listed -> {matches_wildcard(name, pattern)})",
    )


def with_card(rows: DataFrame, cards: DataFrame, card_id: str, name: str) -> DataFrame:
    """Look up the rate card by the `card_id` column and add its prices as the struct column `name`."""
    prices = cards.drop(
        "kind", "channel_id", "platform", "models", "account_ids", "group_ids"
    )
    return look_up(rows, prices, card_id, **{name: "struct(*)"})
