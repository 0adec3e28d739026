"""IP addresses and CIDR ranges as bit strings, so that range membership is a prefix match.

IPv4 addresses are normalized to their IPv4-mapped IPv6 form, so all notations of an address have the same value.
"""

from __future__ import annotations

from meterflow.functions.sql import literal
from meterflow.functions.text import matches

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUPS = "[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,7}"
_IPV6 = f"{_GROUPS}|(?:{_GROUPS})?::(?:{_GROUPS})?"
_IPV4_MAPPED_PREFIX = literal("0" * 80 + "1" * 16)


def _groups_to_bits(text: str, separator: str, base: int, width: int) -> str:
    groups = f"array_remove(split({text}, '[{separator}]'), '')"
    return f"array_join(transform({groups}, _piece -> lpad(conv(_piece, {base}, 2), {width}, '0')), '')"


def _ipv6_bits(ip: str) -> str:
    tail = f"substring_index({ip}, ':', -1)"
    has_ipv4 = matches(tail, _IPV4)
    all_hex = f"if({has_ipv4}, concat(left({ip}, length({ip}) - length({tail})), '0:0'), {ip})"
    halves = f"transform(split(_hex, '::'), _half -> {_groups_to_bits('_half', ':', 16, 16)})"
    padding = "128 - 16 * size(array_remove(split(_hex, ':'), ''))"
    is_valid = f"{matches('_hex', _IPV6)} AND if(contains(_hex, '::'), {padding} > 0, {padding} = 0)"
    bits = f"overlay(array_join({halves}, repeat('0', {padding})), if({has_ipv4}, {_groups_to_bits(tail, '.', 10, 8)}, ''), 97)"
    return f"transform(array({all_hex}), _hex -> if({is_valid}, {bits}, NULL))[0]"


def ip_to_bits(ip: str) -> str:
    """Convert an IPv4 or IPv6 address to a string of 128 bits; null if it is invalid or has a port or zone ID."""
    return f"""CASE
        WHEN contains({ip}, ':') THEN {_ipv6_bits(ip)}
        WHEN {matches(ip, _IPV4)} THEN concat({_IPV4_MAPPED_PREFIX}, {_groups_to_bits(ip, '.', 10, 8)})
    END"""


def cidr_prefix_bits(cidr: str) -> str:
    """Return the network prefix bits of a CIDR range, or all bits of a single address; null if it is invalid."""
    address = f"substring_index({cidr}, '/', 1)"
    mapped_len = f"try_cast(substring_index({cidr}, '/', -1) AS smallint) + if(contains({cidr}, ':'), 0, 96)"
    prefix_len = f"CASE WHEN NOT contains({cidr}, '/') THEN 128 WHEN {matches(cidr, '[^/]+/[0-9]+')} THEN {mapped_len} END"
    return f"if({prefix_len} <= 128, left({ip_to_bits(address)}, {prefix_len}), NULL)"


def in_any_range(bits: str, ranges: str) -> str:
    """Check whether an address is in any of the ranges. Ranges wider than the IPv4 space match only IPv6 addresses."""
    same_family = (
        f"length(_range) >= 96 OR NOT startswith({bits}, {_IPV4_MAPPED_PREFIX})"
    )
    return f"coalesce(exists({ranges}, _range -> startswith({bits}, _range) AND ({same_family})), false)"
