"""Read and write CSV and JSON exports. Each export goes to a new directory and never overwrites an existing one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow.functions.sql import to_columns, is_in
from meterflow.sources.tables import FORMAT_OPTIONS

# Spreadsheets interpret a cell that starts with one of these characters as a formula.
FORMULA_STARTS = ("=", "+", "-", "@", "\t", "\r")

_SPREADSHEET_CSV_OPTIONS = {**FORMAT_OPTIONS["csv"], "nullValue": ""}


def write_spreadsheet_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header, prefixing formula-like strings with an apostrophe to prevent CSV injection."""
    escape_exprs = {
        col_name: f"""if({is_in(f"left(`{col_name}`, 1)", FORMULA_STARTS)}, concat(chr(39), `{col_name}`), `{col_name}`)"""
        for col_name, data_type in df.dtypes
        if data_type == "string"
    }
    df.withColumns(to_columns(**escape_exprs)).write.options(
        **_SPREADSHEET_CSV_OPTIONS
    ).csv(path)


def read_spreadsheet_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read exported CSV, replacing null strings with empty strings to match how a spreadsheet displays them."""
    return spark.read.load(
        path, "csv", schema, mode="FAILFAST", **_SPREADSHEET_CSV_OPTIONS
    ).fillna("")


def write_bundle(df: DataFrame, path: str) -> None:
    """Write JSON Lines, preserving nulls, empty arrays and full decimal and timestamp precision."""
    df.write.options(ignoreNullFields="false", **FORMAT_OPTIONS["json"]).json(path)


def read_bundle(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON bundle. Records that do not match the schema are kept, with their raw text in `unreadable`."""
    options = dict(FORMAT_OPTIONS["json"], columnNameOfCorruptRecord="unreadable")
    return spark.read.load(path, "json", f"{schema}, unreadable string", **options)
