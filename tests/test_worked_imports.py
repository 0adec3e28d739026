"""Legacy import tests with hand-computed results covering boundaries, ties and nulls. Keys and codes are synthetic."""

import json
from decimal import Decimal as D

from meterflow.defaults import utc
from meterflow.plans import legacy
from tests.support.compare import sorted_tuples

NOW = int(utc(2025, 1, 10, 12).timestamp())


def _make_dump_lines(**feeds):
    return [
        {"feed": f"legacy_{feed}", "line": json.dumps(row)}
        for feed, rows in feeds.items()
        for row in rows
    ]


def test_legacy_keys_import(spark, folder):
    key_fields = {"user_id": 1, "key": "madeup"}
    quota = {"remain_quota": 1, "used_quota": 500_000}
    tokens = [
        {"id": 1, **key_fields, "name": "old"},
        {
            "id": 1,
            **key_fields,
            "name": "n" * 101,
            "status": 3,
            "group": " vip ,b",
            **quota,
        },
        {
            "id": 2,
            **key_fields,
            "remain_quota": 7,
            "unlimited_quota": True,
            "expired_time": 0,
            "allow_ips": "a, b\nc",
        },
        {"id": 3, **key_fields, "key": ""},
    ]
    assert sorted_tuples(
        legacy.legacy_keys_import(
            spark,
            folder(import_lines=_make_dump_lines(users=[{"id": 1}], tokens=tokens)),
        )
    ) == [
        (1, 1, "n" * 100, "vip", "expired", D("1.000002"), 1, None, []),
        (2, 1, "legacy-key-2", "default", "disabled", 0, 0, None, ["a", "b", "c"]),
    ]


def test_legacy_credits_import(spark, folder):
    top_ups = [
        {
            "id": 1,
            "user_id": 1,
            "money": 1.005,
            "status": "success",
            "complete_time": NOW,
        },
        {
            "id": 2,
            "user_id": 1,
            "money": 0,
            "amount": 3,
            "status": "Success",
            "trade_no": "t",
            "complete_time": NOW,
        },
    ]
    codes = [
        {
            "id": n,
            "key": "madeup",
            "status": 1,
            "expired_time": NOW - n,
            "used_user_id": 0,
        }
        for n in (0, 1)
    ]
    tables = folder(
        import_lines=_make_dump_lines(
            users=[{"id": 1}], top_ups=top_ups, redemptions=codes
        )
    )
    assert sorted_tuples(legacy.legacy_credits_import(spark, tables)) == [
        ("code", 0, None, "madeup", 0, "unused", None),
        ("code", 1, None, "madeup", 0, "expired", None),
        ("order", 1, 1, "legacy-topup-1", D("1.01"), "COMPLETED", utc(2025, 1, 10, 12)),
        ("order", 2, 1, "t", 3, "FAILED", None),
    ]


def test_legacy_groups_and_accounts_import(spark, folder):
    channels = [
        {"id": 1, "type": 14, "group": "a, b,c", "status": 1},
        {"id": 2, "type": 24, "group": "a,", "priority": 49, "setting": "{"},
        {
            "id": 3,
            "group": "b,c,c",
            "priority": 50,
            "setting": '{"account_pool_enabled": "true"}',
        },
    ]
    tables = folder(import_lines=_make_dump_lines(users=[{"id": 1}], channels=channels))
    expected = [
        ("a", "cirro", 1),
        ("b", "aster", 1),
        ("c", "borea", 2),
        ("default", "borea", 0),
    ]
    assert sorted_tuples(legacy.legacy_groups_import(spark, tables)) == expected
    assert sorted_tuples(legacy.legacy_accounts_import(spark, tables)) == [
        (1, "legacy-channel-1", "aster", "active", 50, ["a", "b", "c"]),
        (2, "legacy-channel-2", "cirro", "disabled", 49, ["a", "default"]),
    ]
