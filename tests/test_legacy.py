"""Tests for importing the legacy system's dump. All records, including keys, are synthetic."""

import json
from pathlib import Path

from meterflow.plans import legacy
from meterflow.sources.store import Store
from tests.support.compare import sorted_tuples


def _make_dump_lines(**feeds):
    return [
        {
            "feed": f"legacy_{feed}",
            "line": record if isinstance(record, str) else json.dumps(record),
        }
        for feed, records in feeds.items()
        for record in records
    ]


DUMP = _make_dump_lines(
    users=[
        {"id": 1, "quota": 1},
        {"id": 1, "quota": 750_000},
        '{"id": 2',
        '{"id": "3"}',
        '{"id": 4.5}',
        "[5]",
    ],
    tokens=[
        {"id": 1, "user_id": 1, "key": "madeup"},
        {"id": 2, "user_id": 9, "key": "madeup"},
    ],
    channels=[{"id": 1}],
    logs=[
        {
            "id": log_id,
            "type": 2,
            "user_id": 1,
            "token_id": token_id,
            "channel_id": 1,
            "request_id": "r",
        }
        for log_id, token_id in enumerate((1, 1, 2))
    ],
)


def test_migration_supports_dry_run_and_is_idempotent(
    spark, folder, store_dir, tmp_path
):
    tables = folder(import_lines=DUMP)
    report_dir = tmp_path / "report"
    dry_run_rows = sorted_tuples(
        legacy.legacy_migration(
            spark, tables, dry_run=True, store_dir=store_dir, report_dir=str(report_dir)
        )
    )
    assert ("legacy_users", 6, 4, 1, 1, 0, 1.5) in dry_run_rows and (
        "legacy_logs",
        3,
        0,
        3,
        1,
        2,
        0,
    ) in dry_run_rows
    assert not Path(store_dir).exists()
    assert len(json.loads((report_dir / "report.json").read_text())["warnings"]) == 2
    assert (
        "| legacy_tokens | 2 | 0 | 2 | 1 | 1 |"
        in (report_dir / "report.md").read_text()
    )

    for _ in range(2):
        assert (
            sorted_tuples(legacy.legacy_migration(spark, tables, store_dir=store_dir))
            == dry_run_rows
        )
    store = Store(spark, store_dir)
    assert [
        line for _, line in sorted_tuples(store.read(legacy.ARCHIVE), "line_id", "line")
    ] == [row["line"] for row in DUMP]
    assert sorted_tuples(store.read(legacy.QUARANTINE), "line_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_orphaned_usage_logs_are_counted(spark, folder, store_dir):
    assert sorted_tuples(
        legacy.legacy_usage_import(
            spark, folder(import_lines=DUMP), store_dir=store_dir
        ),
        "id",
    ) == [(0,)]
    assert Store(spark, store_dir).mark(legacy.ORPHAN_LOGS) == 1


def test_import_disambiguates_emails_and_records_identity_conflicts(
    spark, folder, store_dir
):
    conflicting_users = [
        {"id": user_id, "email": email, "oidc_id": "07"}
        for user_id, email in ((2, " A@x.example"), (1, "a@x.example"))
    ]
    tables = folder(
        import_lines=_make_dump_lines(
            users=[
                *conflicting_users,
                {"id": 3, "username": "Ü #b", "oidc_id": "7"},
                {"id": 4},
            ]
        )
    )
    emails = [
        email
        for _, email in sorted_tuples(
            legacy.legacy_users_import(spark, tables), "id", "email"
        )
    ]
    assert emails == [
        "a+1@x.example",
        "a+2@x.example",
        "_b@legacy.invalid",
        "legacy-user-4@legacy.invalid",
    ]
    legacy.legacy_identities_import(spark, tables, store_dir=store_dir)
    assert sorted_tuples(Store(spark, store_dir).read(legacy.IDENTITY_CONFLICTS)) == [
        ("oidc", "07", 1, 2)
    ]


def test_pooled_accounts_get_named_automatic_and_fallback_bindings(
    spark, folder, store_dir
):
    lines = _make_dump_lines(
        users=[{"id": 1}],
        tokens=[
            {"id": n, "user_id": 1, "key": "madeup", "status": 1, "group": name}
            for n, name in enumerate(("stranded", "served", "auto"))
        ],
        channels=[{"id": 1, "group": "served"}],
        pool_accounts=[
            {"id": 1, "status": 4, "group": "vip"},
            {"id": 2, "status": 3},
            {"id": 3, "status": 1, "platform": " Aster "},
        ],
    )
    tables = folder(import_lines=lines)
    bindings_df = legacy.legacy_account_pools_import(
        spark, tables, auto_groups=["vip"], store_dir=store_dir
    )
    assert sorted_tuples(
        bindings_df.selectExpr("account_id % 10", "group_name", "binding")
    ) == [
        (1, "auto", "automatic"),
        (1, "stranded", "fallback"),
        (1, "vip", "named"),
        (2, "default", "named"),
        (3, "default", "named"),
    ]


def test_pool_dump_provides_bindings_and_auto_groups(spark, folder):
    pool_lines = _make_dump_lines(
        pool_accounts=[{"id": 1, "status": 1}, {"id": 2, "status": 1}],
        pool_bindings=[
            {"id": n, "account_id": account_id, "group_name": name}
            for n, (account_id, name) in enumerate(
                [(1, " vip "), (1, "vip"), (2, " "), (9, "vip")]
            )
        ],
        options=[
            {"id": 1, "key": "AutoGroups", "value": '["vip"]'},
            {"id": 2, "key": "AutoGroups", "value": "["},
        ],
    )
    bindings_df = legacy.legacy_account_pools_import(
        spark, folder(pool_lines=pool_lines)
    )
    expected = [(1, "auto", "automatic"), (1, "vip", "named"), (2, "default", "named")]
    assert (
        sorted_tuples(
            bindings_df.selectExpr("account_id % 10", "group_name", "binding")
        )
        == expected
    )
