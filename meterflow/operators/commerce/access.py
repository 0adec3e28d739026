"""Audit requests against the IP address rules of their API keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.functions.addresses import ip_to_bits, in_any_range, cidr_prefix_bits
from meterflow.functions.sql import first_label, array_length, named
from meterflow.operators.primitives.joins import attach, broadcast_if_small, look_up
from meterflow.operators.primitives.parsing import with_computed_once


def find_ip_violations(usage: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Return requests that violate their API key's rules: the IP is invalid, blocklisted or not on the allowlist.

    Rules are parsed once per key, and each address is parsed once per key that has rules.
    """
    restricted_keys = api_keys.where(
        f"{array_length('ip_whitelist')} + {array_length('ip_blacklist')} > 0"
    )
    prefix_exprs = {
        alias: f"transform({rule_column}, rule -> {cidr_prefix_bits('trim(rule)')})"
        for alias, rule_column in {
            "allowed": "ip_whitelist",
            "blocked": "ip_blacklist",
        }.items()
    }
    reasons = {
        "invalid": "bits IS NULL",
        "blacklisted": in_any_range("bits", "blocked"),
        "not_whitelisted": f"{array_length('allowed')} > 0 AND NOT {in_any_range('bits', 'allowed')}",
    }
    join_keys = ["api_key_id", "ip_address"]
    violations = (
        look_up(
            usage.select(*join_keys).distinct(),
            restricted_keys,
            "api_key_id",
            "inner",
            **prefix_exprs,
        )
        .transform(with_computed_once, bits=ip_to_bits("trim(ip_address)"))
        .select(*join_keys, *named(reason=first_label(reasons)))
        .where("reason IS NOT NULL")
    )
    return attach(
        usage.select("id", *join_keys),
        broadcast_if_small(violations),
        join_keys,
        "inner",
    )
