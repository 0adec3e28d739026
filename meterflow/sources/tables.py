"""Readers for the gateway tables with explicit schemas.

A data directory contains each table as a file or directory named `<name>.<format>`. A store can be used in its place:
tables written by jobs are read from the store, and all others fall back to the store's source data directory.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from meterflow.functions.sql import literal
from meterflow.sources.files import Folder
from meterflow.sources.schemas import OPTIONAL_TABLES, OPTIONAL_SCHEMAS, SCHEMAS
from meterflow.sources.store import Store, Table

# Lossless options for text formats: preserve all characters, timestamp precision, and null vs. empty string.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": TIMESTAMP_OPTIONS,
    "csv": {**TIMESTAMP_OPTIONS, **CSV_OPTIONS},
}

# Metadata key listing the stored tables that extend their source tables incrementally instead of replacing them.
CONTINUED_TABLES = "continued_tables"

# Refreshed price list that overrides the catalog entries in `rate_cards`.
CATALOG_CARDS = Table("catalog_cards", ("id",))


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.{file_format}"


def _detect_format(folder: Folder, name: str) -> str | None:
    """Return the first supported format in which the table exists, or None."""
    return next(
        (
            file_format
            for file_format in FORMAT_OPTIONS
            if folder.holds(f"{name}.{file_format}")
        ),
        None,
    )


def _scan_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    schema = (SCHEMAS | OPTIONAL_SCHEMAS)[name]
    file_format = _detect_format(folder, name)
    if file_format:
        path = table_path(folder.path, name, file_format)
        return spark.read.load(
            path, file_format, schema, mode="FAILFAST", **FORMAT_OPTIONS[file_format]
        )
    if name in OPTIONAL_TABLES:
        return create_settings_table(spark, (), schema).limit(0)
    raise FileNotFoundError(
        f"{folder.path} holds no table {name} in any of the formats {', '.join(FORMAT_OPTIONS)}"
    )


def _scan_store(store: Store, data_dir: str, name: str) -> DataFrame:
    table = Table(name)
    if name == "rate_cards" and store.has(CATALOG_CARDS):
        return (
            read_table(store.spark, data_dir, name)
            .where("kind <> 'catalog'")
            .unionByName(store.read(CATALOG_CARDS))
        )
    if not store.has(table):
        return read_table(store.spark, data_dir, name)
    stored_df = store.read(table).select(*StructType.fromDDL(SCHEMAS[name]).names)
    if name in store.mark(CONTINUED_TABLES, ()):
        return read_table(store.spark, store.data_dir, name).unionByName(stored_df)
    return stored_df


def read_current(store: Store, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the current state of each table from the store, falling back to the data directory if unmodified."""
    return [_scan_store(store, data_dir, name) for name in names]


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select and cast columns to match a gateway table's schema, filling missing columns with nulls."""
    schema = StructType.fromDDL(SCHEMAS[name])
    columns = (
        col(field.name) if field.name in df.columns else lit(None) for field in schema
    )
    return df.select(
        *(
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, schema)
        )
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables with their declared schemas, detecting the file format of each.

    Missing columns are read as nulls, soft-deleted rows are included, and malformed text records raise an error.
    """
    folder = Folder(spark, data_dir)
    if Store.lies_in(folder):
        store = Store(spark, data_dir)
        return read_current(store, store.data_dir, *names)
    return [_scan_table(spark, folder, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table. See `read_tables`."""
    return read_tables(spark, data_dir, name)[0]


def read_stream(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files from a directory, oldest first, using a table's schema. `path` may also be a single file."""
    options = dict(FORMAT_OPTIONS[file_format], maxFileAge="36500d")
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    folder = Folder(spark, path)
    parent, _, basename = folder.path.rpartition("/")
    # The file source only accepts directories and globs, so match a single file with a glob.
    pattern = folder.path if folder.exists() else f"{parent}/{{{basename}}}"
    return spark.readStream.load(pattern, file_format, SCHEMAS[name], **options)


def create_settings_table(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from rules or settings defined in code. Omitted fields are null."""
    payload = json.dumps(list(records), default=str)
    return spark.range(0, 1, 1, 1).selectExpr(
        f"inline(from_json({literal(payload)}, 'array<struct<{schema}>>'))"
    )


def live(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows."""
    return df.where("deleted_at IS NULL")
