"""Usage measures and derived attributes shared by all reports."""

from __future__ import annotations

from meterflow.functions.numbers import ACCOUNT_COST_TOTAL, COST_TOTAL, total
from meterflow.functions.text import trim_to_null

TOKEN_COUNTS = (
    "input_tokens",
    "output_tokens",
    "cache_creation_tokens",
    "cache_read_tokens",
)
COSTS = ("total_cost", "actual_cost", "account_cost")

TOKENS = (
    "(bigint(input_tokens) + output_tokens + cache_creation_tokens + cache_read_tokens)"
)
UNCACHED_TOKENS = "(bigint(input_tokens) + output_tokens)"
CONTEXT_TOKENS = "(bigint(input_tokens) + cache_read_tokens)"
ACCOUNT_COST = "(coalesce(account_stats_cost, total_cost) * coalesce(account_rate_multiplier, 1.0))"

# Enum values of the request_type and billing_type columns.
UNKNOWN_TYPE, SYNC, STREAM, WEBSOCKET = 0, 1, 2, 3
WALLET, SUBSCRIPTION = 0, 1

# Legacy rows that predate the request_type column encode the type in two flags.
REQUEST_TYPE_FROM_FLAGS = (
    f"CASE WHEN ws_mode THEN {WEBSOCKET} WHEN stream THEN {STREAM} ELSE {SYNC} END"
)
REQUEST_TYPE = f"smallint(if(request_type IN ({SYNC}, {STREAM}, {WEBSOCKET}), request_type, {REQUEST_TYPE_FROM_FLAGS}))"

ON_SUBSCRIPTION = f"(billing_type = {SUBSCRIPTION} AND subscription_id IS NOT NULL)"
PAYER = f"if({ON_SUBSCRIPTION}, 'subscription', 'wallet')"
PAYER_ID = f"if({ON_SUBSCRIPTION}, subscription_id, user_id)"

REQUESTED_MODEL = f"coalesce({trim_to_null('requested_model')}, model)"
UPSTREAM_MODEL = f"coalesce({trim_to_null('upstream_model')}, {REQUESTED_MODEL})"

# Additive measures: name -> (per-row expression, data type of the sum).
_MEASURES = {
    "requests": ("1", "bigint"),
    **{name: (name, "bigint") for name in TOKEN_COUNTS},
    "tokens": (TOKENS, "bigint"),
    "uncached_tokens": (UNCACHED_TOKENS, "bigint"),
    "total_cost": ("total_cost", COST_TOTAL),
    "actual_cost": ("actual_cost", COST_TOTAL),
    "account_cost": (ACCOUNT_COST, ACCOUNT_COST_TOTAL),
    "total_duration_ms": ("duration_ms", "bigint"),
    "timed_requests": ("int(duration_ms IS NOT NULL)", "bigint"),
}


def sum_measures(
    *measures: str, where: str | None = None, prefix: str = ""
) -> dict[str, str]:
    """Build aggregate expressions that sum the measures over raw usage rows."""
    return {prefix + name: total(*_MEASURES[name], where=where) for name in measures}


def merge_partial_sums(*measures: str, prefix: str = "") -> dict[str, str]:
    """Build aggregate expressions that merge partial results of `sum_measures`."""
    return {prefix + name: total(name, _MEASURES[name][1]) for name in measures}


def zero_fill_measures(*measures: str, prefix: str = "") -> dict[str, str]:
    """Build expressions that fill null `sum_measures` results with 0 after an outer join."""
    return {
        prefix + name: f"cast(coalesce({prefix}{name}, 0) AS {_MEASURES[name][1]})"
        for name in measures
    }
