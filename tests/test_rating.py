"""Tests for usage rating against hand-calculated prices, and for price list ingestion."""

import json
from decimal import ROUND_HALF_UP, Decimal

from meterflow.operators.rating import catalog
from meterflow.plans import rating
from meterflow.sources.store import Store
from tests.support.compare import assert_rows, input_rows, sorted_tuples

RATE_CARD = {
    "input_price": 3e-6,
    "output_price": 15e-6,
    "cache_write_price": 3.75e-6,
    "cache_read_price": 0.3e-6,
}
BASE_TOKEN_COUNTS = {"input_tokens": 1000, "output_tokens": 500}
CHANNEL_CARD_FIELDS = {"kind": "channel", "channel_id": 1, "platform": "aster"}


def _values_by_event(df, column="total_cost"):
    return [value for _, value in sorted_tuples(df, "event_id", column)]


def _decimals(*values):
    return list(map(Decimal, values))


def test_token_costs(spark, folder):
    rate_cards = [
        RATE_CARD,
        {
            "models": ["long"],
            "input_price": 2.5e-6,
            "output_price": 15e-6,
            "long_context_threshold": 272_000,
        },
        {"models": ["split"], "cache_write_price": 4e-6, "cache_write_1h_price": 5e-6},
        {**RATE_CARD, "models": ["fast"], "priority_input_price": 5e-6},
        {
            "models": ["tiny"],
            "input_price": "0.000000000025",
            "output_price": "0.000000000025",
        },
    ]
    cases = {
        "0.0105": BASE_TOKEN_COUNTS,
        "0.0189": {
            **BASE_TOKEN_COUNTS,
            "cache_creation_tokens": 2000,
            "cache_read_tokens": 3000,
        },
        "1.59": {"model": "long", "input_tokens": 300_000, "output_tokens": 4000},
        "0.68": {"model": "long", "input_tokens": 272_000},
        "0.65": {
            "model": "split",
            "cache_creation_5m_tokens": 100_000,
            "cache_creation_1h_tokens": 50_000,
        },
        "0.021": {**BASE_TOKEN_COUNTS, "service_tier": " Priority "},
        "0.0125": {**BASE_TOKEN_COUNTS, "service_tier": "priority", "model": "fast"},
        "0.00525": {**BASE_TOKEN_COUNTS, "service_tier": "flex"},
        "0.0000000001": {"model": "tiny", "input_tokens": 1, "output_tokens": 1},
    }
    assert _values_by_event(
        rating.token_costs(
            spark, folder(rate_cards=rate_cards, usage_events=list(cases.values()))
        )
    ) == _decimals(*cases)


def test_only_context_above_threshold_is_billed_at_double_rate(spark, folder):
    input_dir = folder(
        rate_cards=[RATE_CARD],
        usage_events=[
            {
                "input_tokens": 10_000,
                "output_tokens": 1000,
                "cache_read_tokens": 210_000,
            }
        ],
    )
    assert _values_by_event(
        rating.marginal_context_costs(spark, input_dir), "actual_cost"
    ) == _decimals("0.141")


def test_tier_excludes_lower_bound_and_includes_upper_bound(spark, folder):
    intervals = [
        {"min_tokens": 0},
        {"min_tokens": 0, "max_tokens": 100, "input_price": 1},
        {"min_tokens": 200, "output_price": 2},
    ]
    input_dir = folder(
        service_groups=[{"channel_id": 1}],
        rate_cards=[
            RATE_CARD,
            {
                **CHANNEL_CARD_FIELDS,
                "models": ["M*"],
                "input_price": 9,
                "intervals": intervals,
            },
        ],
        usage_events=[
            {"group_id": 1, "input_tokens": tokens}
            for tokens in (0, 1, 100, 101, 200, 201)
        ],
    )
    prices_df = rating.channel_prices(spark, input_dir)
    assert _values_by_event(prices_df, "tier") == [None, 2, 2, None, None, 3]
    assert _values_by_event(prices_df, "input_price") == _decimals(
        "3e-6", "1", "1", "3e-6", "3e-6", "0"
    )


def test_unpriced_model_falls_back_to_upstream_model_or_is_reported(
    spark, folder, store_dir
):
    input_dir = folder(
        rate_cards=[RATE_CARD],
        service_groups=[{"rate_multiplier": -1}],
        users=[
            {
                "group_overrides": [
                    {"group_id": 1},
                    {"group_id": 1, "rate_multiplier": 2},
                    {"group_id": 1, "rate_multiplier": 3},
                ]
            }
        ],
        usage_events=[
            {**BASE_TOKEN_COUNTS, "model": "x", "upstream_model": "m", "group_id": 1},
            {**BASE_TOKEN_COUNTS, "group_id": 1, "user_id": 2},
            {"model": "x"},
        ],
    )
    rated_df = rating.rate_usage(spark, input_dir, store_dir=store_dir)
    assert _values_by_event(rated_df, "price_source") == [
        "catalog",
        "catalog",
        "unpriced",
    ]
    assert _values_by_event(rated_df, "actual_cost") == _decimals("0.021", "0", "0")
    assert sorted_tuples(
        Store(spark, store_dir).read(rating.UNPRICED_MODELS),
        "billing_model",
        "requests",
    ) == [("x", 1)]


def test_unlisted_models_fall_back_to_family_then_vendor_then_built_in_price(
    spark, folder
):
    catalog_models = ["acme-owl-2", "acme-owl-3-20240101", "acme-wren-1"]
    expected = [
        ("ACME-owl-3-turbo", "family", 2, 2),
        ("acme-owl-9", "family", 1, 1),
        ("relay/wren-latest", "family", 3, 3),
        ("acme-heron-1", "vendor", 1, 1),
        ("zeta-mini-2", "built_in", None, 8),
        ("zeta-2", "built_in", None, 7),
        ("nobody-2", "unpriced", None, 0),
    ]
    input_dir = folder(
        rate_cards=[
            {"models": [name], "input_price": price}
            for price, name in enumerate(catalog_models, 1)
        ],
        usage_events=[
            {"model": name, "input_tokens": 1}
            for name in [*catalog_models, *(row[0] for row in expected)]
        ],
    )
    built_in_prices = [
        {"prefix": "zeta", "input_price": "7"},
        {"prefix": "zeta-mini", "input_price": "8"},
    ]
    assert_rows(
        rating.catalog_family_fallback(
            spark, input_dir, built_in=built_in_prices
        ).select("model", "rung", "card_id", "total_cost"),
        expected,
    )


def test_price_list_refresh_matches_python_reference(spark, data_dir):
    price_lists, expected = [], []
    for line in sorted(
        input_rows(data_dir, "import_lines"), key=lambda line: line["line_id"]
    ):
        if line["feed"] == "price_list" and line["line"].endswith("}"):
            price_lists.append(
                json.loads(line["line"], parse_float=Decimal, parse_int=Decimal)
            )
    for model, entry in price_lists[-1].items():
        prices = (
            [entry.get(field) for field in catalog.PRICE_LIST_FIELDS.values()]
            if isinstance(entry, dict)
            else [None] * 2
        )
        if (
            model != "sample_spec"
            and prices[:2] != [None, None]
            and all(isinstance(price, Decimal | None) for price in prices)
        ):
            expected.append(
                (
                    model,
                    *(
                        Decimal(price or 0).quantize(Decimal("1e-12"), ROUND_HALF_UP)
                        for price in prices
                    ),
                )
            )
    assert expected
    assert_rows(rating.price_list_refresh(spark, data_dir), expected)


def test_malformed_price_list_leaves_stored_catalog_unchanged(spark, folder, store_dir):
    def refresh_catalog(*lines):
        rating.price_list_refresh(
            spark,
            folder(
                import_lines=[{"feed": "price_list", "line": line} for line in lines]
            ),
            store_dir=store_dir,
        )
        store = Store(spark, store_dir)
        return (
            sorted_tuples(
                store.read(rating.CATALOG_CARDS).selectExpr("models[0]", "input_price")
            ),
            store.mark(rating.PRICE_LIST_COUNTS)["malformed"],
        )

    duplicate_key_json = (
        '{"m": {"input_cost_per_token": 1}, "m": {"input_cost_per_token": 2.5e-12}}'
    )
    assert refresh_catalog(duplicate_key_json, '{"cut": {') == (
        [("m", Decimal("3e-12"))],
        0,
    )
    assert refresh_catalog('{"m": {"input_cost_per_token": "1"}, "n": 5}') == (
        [("m", Decimal("3e-12"))],
        2,
    )
