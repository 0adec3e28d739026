"""Union of the usage and error logs: the fact table of counters that every reliability report aggregates.

A union needs no shuffle and Spark prunes unused counter columns, so successes and failures are
always processed in a single aggregation and never joined to each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from meterflow.functions.clock import in_time_range
from meterflow.functions.measures import TOKENS
from meterflow.functions.numbers import rounded_ratio, total
from meterflow.functions.sql import all_of, columns_equal, array_length, is_in
from meterflow.functions.text import first_non_empty
from meterflow.operators.primitives.joins import look_up

ERROR_COUNTERS = (
    "errors",
    "limited",
    "sla_errors",
    "upstream_429",
    "upstream_529",
    "upstream_other",
)
COUNTERS = ("successes", "tokens", *ERROR_COUNTERS)

# Supplier attempt kinds that indicate a failover to another account.
FAILOVER_KINDS = ("failover", "retry_exhausted_failover", "failover_on_400")

UPSTREAM_STATUS = "coalesce(upstream_status_code, status_code, 0)"
ERROR_PLATFORM = first_non_empty("platform", "'unknown'")

_IS_UPSTREAM_FAULT = "error_owner = 'provider' AND NOT is_business_limited"
_COUNTER_CONDITIONS = {
    "errors": "status_code >= 400",
    "limited": "status_code >= 400 AND is_business_limited",
    "sla_errors": "status_code >= 400 AND NOT is_business_limited",
    "upstream_429": f"{_IS_UPSTREAM_FAULT} AND {UPSTREAM_STATUS} = 429",
    "upstream_529": f"{_IS_UPSTREAM_FAULT} AND {UPSTREAM_STATUS} = 529",
    "upstream_other": f"{_IS_UPSTREAM_FAULT} AND {UPSTREAM_STATUS} NOT IN (429, 529)",
}
_IS_FAILOVER = is_in("substring_index(kind, ':', 1)", FAILOVER_KINDS)


@dataclass(frozen=True)
class Scope:
    """Traffic filters for a report. Fields set to None are ignored."""

    start: datetime | None = None
    end: datetime | None = None
    platform: str | None = None
    group_id: int | None = None

    def condition(self) -> str:
        """Return the scope as a SQL predicate."""
        return all_of(
            in_time_range("created_at", self.start, self.end),
            columns_equal(platform=self.platform, group_id=self.group_id),
        )


def with_platform(
    usage: DataFrame, groups: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add each request's `platform` from its group, falling back to its account and then to 'unknown'."""
    platform = first_non_empty("_of_group", "_of_account", "'unknown'")
    return (
        usage.transform(look_up, groups, "group_id", _of_group="platform")
        .transform(look_up, accounts, "account_id", _of_account="platform")
        .selectExpr("* EXCEPT (_of_group, _of_account)", f"{platform} AS platform")
    )


def build_traffic_facts(
    usage: DataFrame, errors: DataFrame, *, with_token_counting: bool = False
) -> DataFrame:
    """Return one row per logged request or failure, with its timestamp, scope, latencies, `COUNTERS` and `failovers`.

    Supplier errors are counted even if the request recovered. Failed token-count probes are excluded unless
    `with_token_counting` is set. Usage rows get a null platform if `usage` has no `platform` column.
    """
    success_exprs = {
        "platform": "platform" if "platform" in usage.columns else "string(NULL)",
        "duration_ms": "duration_ms",
        "first_token_ms": "first_token_ms",
        "successes": "1",
        "tokens": TOKENS,
        **dict.fromkeys((*ERROR_COUNTERS, "failovers"), "0"),
    }
    failure_exprs = {
        "platform": ERROR_PLATFORM,
        "duration_ms": "int(NULL)",
        "first_token_ms": "int(NULL)",
        "successes": "0",
        "tokens": "0L",
        **{
            name: f"if({condition}, 1, 0)"
            for name, condition in _COUNTER_CONDITIONS.items()
        },
        "failovers": array_length(
            f"filter(upstream_errors.kind, kind -> {_IS_FAILOVER})"
        ),
    }
    failures = errors if with_token_counting else errors.where("NOT is_count_tokens")
    successes, failures = (
        df.selectExpr(
            "created_at",
            "group_id",
            *(f"{expr} AS {name}" for name, expr in exprs.items()),
        )
        for df, exprs in ((usage, success_exprs), (failures, failure_exprs))
    )
    return successes.unionByName(failures)


def summed(*counters: str) -> dict[str, str]:
    """Return a sum expression for each counter, keyed by counter name."""
    return {name: total(name) for name in counters}


def share_of_sla_requests(counter: str) -> str:
    """Return SQL for the ratio of a counter to SLA-covered requests, to 4 decimal places, or 0 if there are none."""
    return rounded_ratio(counter, "successes + sla_errors", 10, 4)


def per_second(count: str, seconds: int | str) -> str:
    """Return SQL that converts a count to a per-second rate, rounded to 1 decimal place."""
    return rounded_ratio(count, str(seconds), 20, 1)
