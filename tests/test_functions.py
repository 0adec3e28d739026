"""Edge case tests for individual SQL expressions. All addresses and secrets are synthetic."""

import ipaddress
import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from meterflow.defaults import utc
from meterflow.functions import addresses, clock, sql, text
from meterflow.plans.customers import ip_policy_violations
from tests.support.compare import assert_rows, input_rows, records


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values):
        df = spark.createDataFrame(
            pa.table({"n": range(len(values)), "x": list(values)})
        )
        return [
            row["y"]
            for row in records(df.selectExpr("n", f"{expression} AS y").orderBy("n"))
        ]

    return evaluate_expression


def test_sql_literals_round_trip(spark):
    values = [
        "it's \\' -- ${spark.app.name} \\u0041\n",
        -7,
        0.1,
        True,
        Decimal("1.50"),
        date(2025, 1, 2),
        utc(1969, 1, 1),
        ["a"],
    ]
    (row,) = records(
        spark.range(1).selectExpr(
            *(f"{sql.literal(value)} AS c{n}" for n, value in enumerate(values))
        )
    )
    assert list(row.values()) == values


def test_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        sql.literal(datetime(2025, 1, 1))


def test_truncate_to_bytes_preserves_character_boundaries(evaluate):
    values = [
        "",
        "abcde",
        "abcdef",
        "abcdé",
        "abc€",
        "ab\U0001f642",
        "a\U0001f642x",
        "€€",
    ]
    assert evaluate(text.truncate_to_bytes("x", 5), values) == [
        value.encode()[:5].decode(errors="ignore") for value in values
    ]


def test_masks_emails(evaluate):
    cases = {
        " ana@mail.example ": "a***@m***.example",
        "  ": "",
        "ana": "***",
        "@mail.example": "***",
        "ana@": "***",
        "\U0001f642@.example": "\U0001f642***@.***",
        "a@b@c.d.": "a***@b***",
    }
    assert evaluate(text.mask_email("x"), cases) == list(cases.values())


def test_hour_and_day_boundaries_respect_time_zone(evaluate):
    assert evaluate(
        clock.hour_start("x", "Asia/Kolkata"), [utc(2025, 1, 1, 0, 29)]
    ) == [utc(2024, 12, 31, 23, 30)]
    dst_end_times = [utc(2024, 11, 3, 7), utc(2024, 11, 4, 7, 59), utc(2024, 11, 4, 8)]
    tz = "America/Los_Angeles"
    assert evaluate(
        clock.day_start(clock.to_local_date("x", tz), tz), dst_end_times
    ) == [dst_end_times[0], dst_end_times[0], dst_end_times[2]]
    assert evaluate(clock.to_local_date("x"), [utc(1969, 12, 31, 23)]) == [
        date(1969, 12, 31)
    ]


def test_format_iso_timestamp_handles_session_time_zone_dst_gap(evaluate):
    assert evaluate(
        clock.format_iso_timestamp("x"), [utc(2025, 3, 9, 2, 30, 5, 678)]
    ) == ["2025-03-09T02:30:05.000678Z"]


def _parse_ip_address(written):
    try:
        parsed = ipaddress.ip_address(written.replace("%", "?"))
    except ValueError:
        return None
    return getattr(parsed, "ipv4_mapped", None) or parsed


def test_ip_parsing_matches_standard_library(evaluate):
    rng = random.Random(3)
    segments = ["0", "1", "ffff", "DB8", "", "1.2.3.4", "00000", "g", "01.2.3.4"]
    raw_ips = [
        ":".join(
            rng.choices(segments, [9, 9, 9, 9, 7, 2, 1, 1, 1], k=rng.randint(1, 9))
        )
        for _ in range(6000)
    ]
    raw_ips += [
        "::",
        "255.255.255.255",
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4\n",
        "1.2.3.4:80",
        "fe80::1%eth0",
        "::ffff:1.2.3.4",
    ]
    parsed = map(_parse_ip_address, raw_ips)
    expected = [
        ip and f"{int(ip) | (0xFFFF << 32 if ip.version == 4 else 0):0128b}"
        for ip in parsed
    ]
    assert sum(map(bool, expected)) > 500
    assert evaluate(addresses.ip_to_bits("x"), raw_ips) == expected


def test_cidr_matching_ignores_host_bits_and_separates_ipv4_from_ipv6(evaluate):
    matching = [
        "10.9.9.9/8",
        "0.0.0.0/0",
        "::ffff:10.0.0.0/104",
        "::ffff:a01:203",
        "10.1.2.3/32",
    ]
    non_matching = [
        "::/0",
        "10.1.2.3/33",
        "10.1.2.3/",
        "10.1.2.3/8/8",
        "11.0.0.0/8",
        "office",
        "",
    ]
    in_range_expr = addresses.in_any_range(
        addresses.ip_to_bits("'10.1.2.3'"), f"array({addresses.cidr_prefix_bits('x')})"
    )
    assert evaluate(in_range_expr, matching + non_matching) == [True] * len(
        matching
    ) + [False] * len(non_matching)


def test_ip_policy_violations_match_standard_library(spark, data_dir):
    def parse_network(rule):
        try:
            return ipaddress.ip_network((rule or "").strip(" "), strict=False)
        except ValueError:
            return ()

    def matches_any_rule(address, rules):
        return any(address in parse_network(rule) for rule in rules or ())

    api_keys = {key["id"]: key for key in input_rows(data_dir, "api_keys")}
    expected = []
    for row in input_rows(data_dir, "usage_logs"):
        allowed, blocked = map(
            api_keys.get(row["api_key_id"], {}).get, ("ip_whitelist", "ip_blacklist")
        )
        address = _parse_ip_address((row["ip_address"] or "").strip(" "))
        reasons = {
            "invalid": (allowed or blocked) and not address,
            "blacklisted": address and matches_any_rule(address, blocked),
            "not_whitelisted": address
            and allowed
            and not matches_any_rule(address, allowed),
        }
        expected += [
            (row["id"], row["api_key_id"], row["ip_address"], reason)
            for reason, applies in reasons.items()
            if applies
        ][:1]
    assert_rows(ip_policy_violations(spark, data_dir), expected)
