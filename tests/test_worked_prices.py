"""Pricing tests with hand-computed results covering boundaries, ties and nulls."""

from decimal import Decimal as D

from meterflow.plans import rating
from tests.support.compare import sorted_tuples

CHANNEL_CARD_FIELDS = {"kind": "channel", "channel_id": 1, "platform": "aster"}


def test_image_costs(spark, folder):
    sizes = [" 1024X1024 ", "2560x1440", "2560x1441", None]
    tables = folder(
        service_groups=[{"image_price_1k": 0, "rate_multiplier": 3}],
        users=[
            {
                "group_overrides": [
                    {"group_id": 1, "rate_multiplier": rate} for rate in (None, 0.5, 9)
                ]
            }
        ],
        usage_events=[
            *({"group_id": 1, "image_count": 2, "image_size": size} for size in sizes),
            {},
        ],
    )
    assert sorted_tuples(rating.image_costs(spark, tables)) == [
        (1, "1K", 0, 0.5, 0, 0),
        (2, "2K", D("0.201"), 0.5, D("0.402"), D("0.201")),
        (3, "4K", D("0.268"), 0.5, D("0.536"), D("0.268")),
        (4, "2K", D("0.201"), 0.5, D("0.402"), D("0.201")),
    ]


def test_per_request_costs(spark, folder):
    intervals = [
        {"min_tokens": 0, "max_tokens": 10, "per_request_price": 2},
        *(
            {
                "min_tokens": 90,
                "max_tokens": 99,
                "tier_label": "4K",
                "per_request_price": price,
            }
            for price in (3, 4)
        ),
    ]
    events = [
        {"input_tokens": 10},
        {"input_tokens": 11},
        {"image_size": "4K", "image_count": 2},
        {"image_size": "4k"},
    ]
    tables = folder(
        service_groups=[{"channel_id": 1}],
        rate_cards=[
            {
                **CHANNEL_CARD_FIELDS,
                "billing_mode": "per_request",
                "per_request_price": 1,
                "intervals": intervals,
            }
        ],
        usage_events=[{"group_id": 1, **event} for event in events],
    )
    assert sorted_tuples(
        rating.per_request_costs(spark, tables),
        "event_id",
        "basis",
        "units",
        "total_cost",
    ) == [
        (1, "tier", 1, 2),
        (2, "default", 1, 1),
        (3, "label", 2, 6),
        (4, "default", 1, 1),
    ]


def test_supplier_costs(spark, folder):
    rule = {"kind": "supplier", "channel_id": 1, "account_ids": [1], "models": ["M*"]}
    events = [
        {},
        {"output_tokens": 1},
        {"account_id": 2},
        {"upstream_model": "other"},
        {"group_id": None},
    ]
    tables = folder(
        service_groups=[{"channel_id": 1}],
        rate_cards=[
            {
                **rule,
                "input_price": 2,
                "intervals": [{"min_tokens": 0, "max_tokens": 10, "input_price": 1}],
            },
            {**rule, "input_price": 9},
            {"input_price": 3},
        ],
        usage_events=[{"group_id": 1, "input_tokens": 10, **event} for event in events],
    )
    expected = [
        (1, "rule", 1, 10),
        (2, "rule", 1, 20),
        (3, "catalog", 3, 30),
        (4, "none", None, None),
    ]
    assert sorted_tuples(rating.supplier_costs(spark, tables)) == expected


def test_catalog_match(spark, folder):
    expected = [
        (" A-4.5-B ", "exact", 1),
        ("a-4-5-b", "respelled", 1),
        ("a-4.5-b-2025010", "none", None),
        ("a-4.5-b-20250101-v1:0", "base", 1),
        ("c1", "none", None),
        ("x/y/c*", "path", 2),
    ]
    cards = [{"models": [None, "A-4.5-b"]}, {"models": ["a-4.5-b", "c*"]}]
    tables = folder(
        rate_cards=cards, usage_events=[{"model": model} for model, *_ in expected]
    )
    assert (
        sorted_tuples(rating.catalog_match(spark, tables), "model", "rung", "card_id")
        == expected
    )


def test_model_mapping(spark, folder):
    def make_mapping_rows(*pairs):
        return [
            {
                "model_mapping": [
                    {"pattern": pattern, "target": target} for pattern, target in pairs
                ]
            }
        ]

    tables = folder(
        service_groups=make_mapping_rows(("A*", "wild"), ("ab", None), ("AB", "exact")),
        accounts=make_mapping_rows(
            ("w*", "short"), ("wi*", "first"), ("wi*", "second"), ("EXACT", "never")
        ),
        usage_events=[
            {"group_id": 1, "model": "ab"},
            {"group_id": 1, "model": "a"},
            {"model": "ab"},
        ],
    )
    assert sorted_tuples(rating.model_mapping(spark, tables), "group_id", "chain") == [
        (0, "ab"),
        (1, "ab→exact"),
        (1, "a→wild→first"),
    ]


def test_rate_card_audit(spark, folder):
    def make_tiers(*bounds):
        return [{"min_tokens": low, "max_tokens": high} for low, high in bounds]

    cards = [
        {
            "models": ["a"],
            "input_price": 0,
            "intervals": make_tiers((10, None), (0, 10)),
        },
        {"models": ["B*"], "intervals": make_tiers((0, 11), (10, 10))},
        {
            "models": ["bc"],
            "output_price": -1,
            "intervals": make_tiers((0, None), (0, 5)),
        },
        {"models": ["a"], "platform": "borea"},
    ]
    audit_df = rating.rate_card_audit(
        spark, folder(rate_cards=[{**CHANNEL_CARD_FIELDS, **card} for card in cards])
    )
    assert sorted_tuples(audit_df, "card_id", "problem") == [
        *((2, problem) for problem in ("bad_bounds", "overlap", "pattern_conflict")),
        *(
            (3, problem)
            for problem in ("negative_price", "open_tier_not_last", "pattern_conflict")
        ),
    ]


def test_preview_model_costs(spark, folder):
    rules = [
        {"kind": "builtin", "patterns": ["lark", "wren"], "input_price": 7},
        {"kind": "vendor", "patterns": ["acme"], "targets": ["acme"]},
        {
            "kind": "family",
            "patterns": [None, "", "Lark"],
            "targets": ["gone", None, "lark-2", "lark"],
        },
        {"kind": "family", "patterns": ["wren"], "targets": ["gone"]},
    ]
    models = ["acme-lark-1", "x/ACME-Lark-9 ", "acme-new", "wren-1", ""]
    tables = folder(
        service_settings=rules,
        rate_cards=[
            {"models": ["acme-lark-1"], "input_price": 1},
            {"models": ["acme-lark-2"], "input_price": 2},
        ],
        preview_events=[
            {"event_id": n, "model": model, "input_tokens": 10}
            for n, model in enumerate(models)
        ]
        * 2,
    )
    assert sorted_tuples(rating.preview_model_costs(spark, tables)) == [
        ("", "unpriced", None, None, 1, 0),
        ("acme-lark-1", "catalog", None, 1, 1, 10),
        ("acme-new", "vendor", 2, 1, 1, 10),
        ("wren-1", "builtin", 1, None, 1, 70),
        ("x/ACME-Lark-9 ", "family", 3, 2, 1, 20),
    ]
