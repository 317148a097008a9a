"""Money and rate expressions. Money stays exact and is rounded once; rates are divided last and never averaged."""

MONEY_TYPE = "DECIMAL(20, 2)"


def as_money(amount: str) -> str:
    """Cast an amount to the decimal type that all reports use for money."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def total(value: str) -> str:
    """Sum the values, returning 0 instead of null if there are none."""
    return f"coalesce(sum({value}), 0)"


def sum_money(amount: str) -> str:
    """Sum the amounts as ``MONEY_TYPE``, returning 0 instead of null if there are none."""
    return as_money(total(amount))


def to_cents(amount: str) -> str:
    """Convert an amount to integer cents, which are much faster to sum than a high-precision decimal."""
    return f"CAST({amount} * 100 AS BIGINT)"


def from_cents(cents: str) -> str:
    """Convert integer cents to ``MONEY_TYPE``."""
    return as_money(f"({cents}) * 0.01")


def divide_half_up(dividend: str, divisor: str) -> str:
    """Divide two non-negative integers, rounding half up to an integer."""
    return f"((2 * ({dividend}) + {divisor}) DIV (2 * {divisor}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding, returning null if either operand is null or the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
