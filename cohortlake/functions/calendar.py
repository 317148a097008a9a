"""UTC calendar arithmetic. Intervals are half-open: [start, end)."""

import math
from datetime import UTC, datetime

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Divisible by every month length, so a microsecond is an integer number of ticks in any month.
_MONTH_LENGTH_LCM = math.lcm(28, 29, 30, 31)
TICKS_PER_MONTH = _MONTH_LENGTH_LCM * MICROS_PER_DAY


def timestamp_literal(timestamp: datetime) -> str:
    """Format a timezone-aware datetime as a SQL timestamp literal."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone.")
    return f"TIMESTAMP '{timestamp.astimezone(UTC).isoformat()}'"


def truncate_to_month(ts: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({ts} AS DATE), 'MONTH')"


def month_sequence(first: str, last: str) -> str:
    """Return an array of month start dates from ``first`` through ``last``, or null if the range is empty."""
    return f"IF({first} <= {last}, sequence({first}, {last}, INTERVAL 1 MONTH), NULL)"


def whole_months_between(start: str, end: str) -> str:
    """Count complete months by monthly anniversaries of ``start``; negative if ``end`` is before ``start``."""
    months = f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"
    return f"({months} - int(timestampadd(MONTH, {months}, {start}) > {end}))"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds elapsed between two dates or timestamps."""
    return f"(unix_micros(CAST({end} AS TIMESTAMP)) - unix_micros(CAST({start} AS TIMESTAMP)))"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours elapsed between two timestamps."""
    return f"{micros_between(start, end)} / {MICROS_PER_HOUR}"


def days_between(start: str, end: str) -> str:
    """Return the fractional 24-hour days elapsed between two timestamps."""
    return f"{micros_between(start, end)} / {MICROS_PER_DAY}"


def to_month_ticks(ts: str) -> str:
    """Convert a timestamp to a tick scale on which every calendar month spans ``TICKS_PER_MONTH``.

    The difference between two tick values measures elapsed months exactly, with each partial month weighted
    by its own length. This allows prorating a monthly rate without splitting an interval into months.
    """
    month_index = f"CAST((year({ts}) - 2000) * 12 + month({ts}) AS DECIMAL(6, 0))"
    ticks_per_micro = f"({_MONTH_LENGTH_LCM} DIV day(last_day({ts})))"
    return f"({month_index} * {TICKS_PER_MONTH} + {micros_between(truncate_to_month(ts), ts)} * {ticks_per_micro})"


def quarter_start(quarter: str) -> str:
    """Return the first day of a quarter formatted like ``2025_Q3``."""
    return f"make_date(CAST(left({quarter}, 4) AS INT), CAST(right({quarter}, 1) AS INT) * 3 - 2, 1)"
