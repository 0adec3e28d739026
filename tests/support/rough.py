"""Generate a synthetic, deliberately dirty copy of the sample tables.

Only the tables' guaranteed constraints are preserved. The copy adds issues seen in real logs: skew (one customer has a
third of the traffic), bursts, tied timestamps, unusual value combinations, negative numbers, and nulls where allowed.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from meterflow.defaults import AS_OF
from meterflow.sources.schemas import SCHEMAS
from tests.support.compare import input_rows
from tests.support.tables import REQUIRED_DEFAULTS, write_data_dir

_SKEWED_COLUMNS = (
    "user_id",
    "api_key_id",
    "account_id",
    "group_id",
    "inviter_id",
    "session_id",
    "client_request_id",
)
# Entries in these arrays have ids that must be unique across the table, so they are never duplicated.
_TABLES_WITH_IDS = ("alert_rules", "subscriptions", "affiliate_ledger")


class _DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self, timestamp: datetime) -> datetime:
        if self.chance(0.1):
            return AS_OF + timedelta(seconds=30 * self.random.randint(-40, 4))
        if self.chance(0.1):
            return timestamp.replace(minute=0, second=0, microsecond=0)
        return (
            timestamp.replace(second=0, microsecond=0)
            if self.chance(0.2)
            else timestamp
        )

    def value(self, name: str, value: object) -> object:
        if isinstance(value, datetime):
            return self.time(value)
        if isinstance(value, dict):
            return {
                key: item if key == "id" else self.nullable(key, item)
                for key, item in value.items()
            }
        if isinstance(value, list):
            if name in _TABLES_WITH_IDS:
                return [self.value(name, entry) for entry in value]
            return [
                self.nullable(name, entry)
                for entry in (value + value[:1] if self.chance(0.1) else value)
            ]
        if isinstance(value, Decimal) or name.endswith(
            ("_ms", "_limit", "_days", "_minutes")
        ):
            return (
                value * self.random.choice((0, -1))
                if value is not None and self.chance(0.03)
                else value
            )
        if (
            isinstance(value, str)
            and name not in ("feed", "line")
            and self.chance(0.03)
        ):
            return self.random.choice(("", f" {value} ", value.upper()))
        return value

    def nullable(self, name: str, value: object) -> object:
        return None if self.chance(0.04) else self.value(name, value)

    def line(self, text: str) -> str:
        try:
            fields = json.loads(text).items()
        except (ValueError, AttributeError):
            return text
        dirty_record = {
            key: None if self.chance(0.03) else value
            for key, value in fields
            if not self.chance(0.02)
        }
        return json.dumps(dirty_record) + (
            " x" if self.chance(0.01) and len(dirty_record) < 20 else ""
        )

    def table(self, name: str, rows: list[dict]) -> list[dict]:
        key_column = next(iter(rows[0]))
        hot_key_row = max(
            rows,
            key=lambda row: sum(
                row.get(column) is not None for column in _SKEWED_COLUMNS
            ),
        )
        rows_by_key = {}
        for row in rows:
            mixed = {
                column: (
                    self.random.choice(rows)[column]
                    if self.chance(0.04)
                    else row[column]
                )
                for column in row
            }
            mixed.update(
                {column: row[column] for column in _TABLES_WITH_IDS if column in row}
            )
            if self.chance(1 / 3):
                mixed.update(
                    {
                        column: hot_key_row[column]
                        for column in _SKEWED_COLUMNS
                        if column in row
                    }
                )
            if name in ("import_lines", "pool_lines"):
                mixed = {**row, "line": self.line(row["line"])}
            dirty_row = {
                column: (
                    self.value(column, value)
                    if column in REQUIRED_DEFAULTS[name]
                    else self.nullable(column, value)
                )
                for column, value in mixed.items()
            }
            rows_by_key[row[key_column]] = {**dirty_row, key_column: row[key_column]}
        return [rows_by_key[row[key_column]] for row in rows]


def write_dirty_copy(source_dir: str, output_dir: Path, seed: int) -> str:
    """Write a dirty copy of the source tables and return the output directory."""
    generator = _DirtyDataGenerator(seed)
    return write_data_dir(
        output_dir,
        **{
            name: generator.table(name, input_rows(source_dir, name))
            for name in SCHEMAS
        },
    )
