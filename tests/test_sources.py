"""Tests for table reads in every supported format, exports and the CLI."""

from datetime import timedelta
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from meterflow import cli
from meterflow.defaults import utc
from meterflow.operators.usage.filters import UsageFilter
from meterflow.plans import accounts, usage
from meterflow.sources.scratch import new_scratch_path
from meterflow.sources.store import Store
from meterflow.sources.tables import FORMAT_OPTIONS, read_table, table_path
from tests.support.compare import records, sorted_tuples
from tests.support.tables import at, build


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_table_round_trips_in_every_format(spark, samples, tmp_path, file_format):
    original_df = read_table(spark, samples / "sf0.001", "usage_logs")
    original_df.write.save(
        table_path(tmp_path, "usage_logs", file_format),
        file_format,
        **FORMAT_OPTIONS[file_format],
    )
    assert sorted_tuples(read_table(spark, tmp_path, "usage_logs")) == sorted_tuples(
        original_df
    )


def test_missing_optional_columns_read_as_nulls(spark, tmp_path):
    pq.write_table(
        build("usage_events", [{}]).drop_columns(["session_id"]),
        tmp_path / "usage_events.parquet",
    )
    assert sorted_tuples(
        read_table(spark, tmp_path, "usage_events"), "event_id", "session_id"
    ) == [(1, None)]


def test_missing_table_raises_unless_optional(spark, tmp_path):
    assert read_table(spark, tmp_path, "promo_codes").isEmpty()
    with pytest.raises(FileNotFoundError, match="no table users"):
        read_table(spark, tmp_path, "users")


def test_malformed_json_record_raises_instead_of_returning_nulls(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "promo_codes.json").write_text('{"code": "A"}\n{"code": "B\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_table(spark, tmp_path, "promo_codes").collect()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_csv_export_preserves_text_and_escapes_formulas(spark, folder, tmp_path):
    # Synthetic API key names that cover CSV edge cases.
    non_formulas = [
        'a,"b"',
        "line\nbreak",
        "line\r\nbreak",
        "bare\rreturn",
        " padded ",
        "back\\slash\\",
        '"',
        '""',
        "键\U0001f642",
        "",
        "#",
    ]
    formulas = ["=1+1", "+1", "-1", "@sum", "\tx", "\rx"]
    key_names = non_formulas + formulas
    usage_rows = [
        {"api_key_id": key_id, "actual_cost": "0.000000005"}
        for key_id in range(1, len(key_names) + 1)
    ]
    input_dir = folder(
        api_keys=[{"name": name} for name in key_names], usage_logs=usage_rows
    )
    export_dir = tmp_path / "export"
    expected = list(enumerate(non_formulas + [f"'{name}" for name in formulas], 1))
    export_df = usage.usage_csv_export(spark, input_dir, export_dir=str(export_dir))
    assert sorted_tuples(export_df, "id", "key_name") == expected
    assert set(sorted_tuples(export_df, "billed_cost", "original_cost")) == {
        ("0.00000001", "1.00000000")
    }

    (csv_path,) = Path(export_dir).glob("*.csv")
    arrow_table = pyarrow.csv.read_csv(
        csv_path, parse_options=pyarrow.csv.ParseOptions(newlines_in_values=True)
    )
    assert sorted_tuples(arrow_table, "id", "key_name") == expected
    with pytest.raises(AnalysisException, match="already exists"):
        usage.usage_csv_export(spark, input_dir, export_dir=str(export_dir))


def test_bundle_transfer_preserves_all_columns_and_records_rejection_reasons(
    spark, folder, store_dir
):
    valid_account = {
        "name": "线路",
        "group_ids": [],
        "expires_at": at(microseconds=1),
        "quota_daily_limit": "999999999999.99999999",
    }
    input_dir = folder(
        accounts=[valid_account, {"name": " "}, {"priority": -1}, {"deleted_at": at()}]
    )
    accounts.account_bundle_transfer(spark, input_dir, store_dir=store_dir)
    store = Store(spark, store_dir)
    assert records(store.read(accounts.ACCOUNTS)) == records(
        build("accounts", [valid_account])
    )
    assert sorted_tuples(store.read(accounts.REJECTED_ACCOUNTS), "id", "refusal") == [
        (2, "blank_name"),
        (3, "negative_priority"),
    ]


def test_cli_parses_options_to_declared_parameter_types():
    assert cli.parse_value("90m", timedelta) == timedelta(minutes=90)
    assert cli.parse_value("123", str | None) == "123"
    assert cli.parse_value("null", str | None) is None
    assert cli.parse_value(
        '{"start": "2025-01-01", "user_id": 7}', UsageFilter
    ) == UsageFilter(start=utc(2025, 1, 1), user_id=7)


def test_cli_runs_job_with_options(folder, tmp_path):
    input_dir = folder(
        usage_logs=[
            {"user_id": 1},
            {"user_id": 2, "actual_cost": 5},
            {"user_id": 3, "model": "other"},
        ]
    )
    cli.main(
        [
            "spending_ranking",
            input_dir,
            "--size",
            "1",
            "--where",
            '{"model": "m"}',
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert sorted_tuples(
        pq.read_table(tmp_path / "result"), "position", "user_id", "all_actual_cost"
    ) == [(1, 2, 6), (2, None, 6)]


def test_cli_reports_validation_error_for_invalid_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["usage_search_page", "anywhere", "--page", '{"size": 5000}'])
    assert "1 to 1000 rows" in capsys.readouterr().err
