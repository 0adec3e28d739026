"""Decimal types and exact arithmetic. Monetary values never use floating point."""

from __future__ import annotations

COST = "decimal(20,10)"
COST_TOTAL = "decimal(30,10)"
ACCOUNT_COST_TOTAL = "decimal(38,14)"
MONEY = "decimal(20,8)"
MONEY_TOTAL = "decimal(30,8)"
AMOUNT = "decimal(20,2)"
AMOUNT_TOTAL = "decimal(30,2)"
PRICE = "decimal(20,12)"
RATE = "decimal(10,4)"


def total(value: str, data_type: str = "bigint", where: str | None = None) -> str:
    """Sum `value` over the rows matching `where`; an empty sum is 0."""
    filtered_value = f"if({where}, {value}, NULL)" if where else value
    return f"cast(coalesce(sum({filtered_value}), 0) AS {data_type})"


def array_sum(values: str, data_type: str) -> str:
    """Sum the non-null elements of an array; an empty sum is 0."""
    merge_lambda = f"(_sum, _next) -> cast(_sum + _next AS {data_type})"
    return f"aggregate(array_compact({values}), cast(0 AS {data_type}), {merge_lambda})"


def exact_quotient(dividend: str, divisor: str) -> str:
    """Divide two integers as decimals, with enough precision for exact rounding; null if the divisor is 0."""
    return f"try_divide(cast({dividend} AS decimal(22,0)), cast({divisor} AS decimal(20,0)))"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Divide an integer by a count, rounding half up to a bigint; null if the count is 0."""
    adjusted_dividend = (
        f"2L * ({dividend}) + if({dividend} < 0, -({divisor}), {divisor})"
    )
    return f"if({divisor} = 0, NULL, ({adjusted_dividend}) div (2L * ({divisor})))"


def rounded_ratio(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Divide an integer by a count, rounding half up to a decimal; 0 if the count is 0."""
    unscaled_value = rounded_quotient(f"{10**scale}L * ({dividend})", divisor)
    return f"cast(coalesce({unscaled_value}, 0) * 1E-{scale}BD AS decimal({precision},{scale}))"


def ratio(dividend: str, divisor: str) -> str:
    """Return the unrounded quotient as a double; 0 if the divisor is 0 or either operand is null."""
    return f"coalesce(try_divide(double({dividend}), {divisor}), 0D)"


def clamp(value: str, low: int, high: int) -> str:
    """Clamp a value to [low, high]; null becomes `low`."""
    return f"least(greatest({value}, {low}), {high})"


def half_up(value: str) -> str:
    """Round to the nearest int, with ties away from zero."""
    return f"int(round({value}))"


def half_even(value: str) -> str:
    """Round to the nearest int, with ties to even (banker's rounding)."""
    return f"int(bround({value}))"


def addition_safe_type(data_type: str) -> str:
    """Return a type in which two values add without rounding. Spark reduces the scale if a sum needs 39 digits."""
    return data_type.replace("decimal(38,", "decimal(37,")
