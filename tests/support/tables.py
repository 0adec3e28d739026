"""Build input tables from partial rows. All names, addresses and amounts in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.defaults import utc
from meterflow.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS

# A Monday, at 08:00 in the business time zone.
START = utc(2025, 1, 6)

_REQUEST_DEFAULTS = {
    **dict.fromkeys(("user_id", "api_key_id", "account_id", "request_type"), 1),
    **dict.fromkeys(
        ("input_tokens", "output_tokens", "cache_creation_tokens", "cache_read_tokens"),
        0,
    ),
    **{
        "model": "m",
        "billing_type": 0,
        "stream": False,
        "ws_mode": False,
        "image_count": 0,
        "created_at": START,
    },
}

# Default test values for each table's non-nullable columns, excluding its first column.
REQUIRED_DEFAULTS = {
    "usage_logs": {
        **_REQUEST_DEFAULTS,
        "total_cost": 1,
        "actual_cost": 1,
        "rate_multiplier": 1,
    },
    "usage_events": {
        **_REQUEST_DEFAULTS,
        "cache_creation_5m_tokens": 0,
        "cache_creation_1h_tokens": 0,
        "image_output_tokens": 0,
    },
    "error_logs": {
        **{
            "error_phase": "upstream",
            "error_type": "api_error",
            "severity": "P1",
            "created_at": START,
        },
        **dict.fromkeys(("is_business_limited", "is_count_tokens", "resolved"), False),
    },
    "exchanges": {
        "protocol": "messages",
        "request_path": "/v1/messages",
        "status_code": 200,
        "created_at": START,
    },
    "probe_results": {
        "monitor_id": 1,
        "model": "m",
        "is_primary": True,
        "expected_answer": "7",
        "checked_at": START,
    },
    "payment_orders": {
        **{
            "user_id": 1,
            "out_trade_no": "",
            "order_type": "balance",
            "payment_type": "card",
            "status": "COMPLETED",
        },
        **{
            "amount": 10,
            "pay_amount": 10,
            "refund_amount": 0,
            "fee_rate": 0,
            "created_at": START,
            "expires_at": START,
        },
    },
    "users": {
        **{
            "email": "ana@mail.example",
            "username": "ana",
            "status": "active",
            "created_at": START,
        },
        **{"balance": 100, "total_recharged": 0, "concurrency": 5, "rpm_limit": 0},
        "balance_notify_threshold_type": "fixed",
    },
    "api_keys": {
        **{"user_id": 1, "name": "main", "status": "active"},
        **dict.fromkeys(
            ("quota", "quota_used", "rate_limit_5h", "rate_limit_1d", "rate_limit_7d"),
            0,
        ),
    },
    "import_lines": {"feed": "server_log", "line": ""},
    "accounts": {
        **{
            "name": "line",
            "platform": "aster",
            "type": "apikey",
            "status": "active",
            "schedulable": True,
        },
        **{
            "concurrency": 3,
            "priority": 50,
            "rate_multiplier": 1,
            "auto_pause_on_expired": False,
        },
    },
    "service_groups": {
        **{
            "name": "pool",
            "platform": "aster",
            "status": "active",
            "subscription_type": "standard",
        },
        **{"is_exclusive": False, "rate_multiplier": 1, "rpm_limit": 0},
        **{"image_rate_independent": False, "image_rate_multiplier": 1},
    },
    "rate_cards": {"kind": "catalog", "models": ["m"], "billing_mode": "token"},
    "gauge_samples": {"kind": "host", "sampled_at": START},
    "service_settings": {"kind": "limits"},
    "pool_lines": {"feed": "legacy_pool_accounts", "line": ""},
}
REQUIRED_DEFAULTS["preview_events"] = REQUIRED_DEFAULTS["usage_events"]


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


@cache
def arrow_schema(table: str) -> pa.Schema:
    """Convert a table's declared DDL schema to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL((SCHEMAS | OPTIONAL_SCHEMAS)[table]))


def _coerce_decimals(value: object, data_type: pa.DataType) -> object:
    """Recursively convert numbers to `Decimal` wherever `data_type` requires it."""
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_decimals(item, data_type.field(name).type)
            for name, item in value.items()
        }
    if pa.types.is_list(data_type):
        return [_coerce_decimals(element, data_type.value_type) for element in value]
    return Decimal(str(value)) if pa.types.is_decimal(data_type) else value


def build(table: str, rows: Sequence[Mapping[str, object]]) -> pa.Table:
    """Build a table from partial rows. Ids start at 1, required columns get defaults, and the rest are null."""
    schema = arrow_schema(table)
    filled_rows = [
        {schema.names[0]: i, **REQUIRED_DEFAULTS.get(table, {}), **row}
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        [_coerce_decimals(row, pa.struct(schema)) for row in filled_rows], schema
    )


def write_data_dir(output_dir: Path, **tables: Sequence[Mapping[str, object]]) -> str:
    """Write tables as Parquet and return the directory. Omitted tables are written empty, or skipped if optional."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in {*SCHEMAS, *tables}:
        pq.write_table(
            build(table, tables.get(table, ())), output_dir / f"{table}.parquet"
        )
    return str(output_dir)
