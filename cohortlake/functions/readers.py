"""Validating parsers that convert staged strings to typed values.

Input is trimmed of spaces and must then match in full. Invalid input parses to null and never fails a
job. Patterns are checked before casting because Spark's casts are lenient: they accept ``2024`` as a
date, ``08:11`` as a time on the current date and ``t`` as true.
"""

from collections.abc import Callable
from dataclasses import dataclass

from cohortlake.functions.expressions import quoted

# Components of the source's ISO 8601 timestamp format.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?"
ZONE_PATTERN = "(?:Z|[+-](?:0[0-9]|1[0-5]):[0-5][0-9])"

# Common formats for dates and whole-second UTC timestamps. Without quantifiers, they match several times faster.
_SIMPLE_DATE_PATTERN = r"[1-9]\d\d\d-\d\d-\d\d"
_SIMPLE_TIMESTAMP_PATTERN = _SIMPLE_DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(?:\+00:00|Z|)"


@dataclass(frozen=True)
class ColumnParser:
    """A parser for one column type, with the issue code to report for invalid values."""

    data_type: str
    issue_code: str | None
    from_trimmed: Callable[[str], str]

    def __call__(self, column: str) -> str:
        """Return a SQL expression that trims and parses a string column."""
        return self.from_trimmed(f"trim({column})")


def matches(text: str, pattern: str) -> str:
    """Build a full-match regex predicate. ``\\z`` is used because ``$`` would accept a trailing newline."""
    return rf"{text} RLIKE r'^(?:{pattern})\z'"


def _regex_parser(
    data_type: str, issue_code: str, pattern: str, prepare: Callable[[str], str] = str
) -> ColumnParser:
    """Build a parser that validates text against the pattern, then applies ``prepare`` and casts the result."""

    def parse(text: str) -> str:
        return f"IF({matches(text, pattern)}, try_cast({prepare(text)} AS {data_type}), NULL)"

    return ColumnParser(data_type, issue_code, parse)


def _with_fast_path(
    parser: ColumnParser, pattern: str, prepare: Callable[[str], str] = str
) -> ColumnParser:
    """Wrap a parser so that text matching the cheaper ``pattern`` is cast without further validation."""

    def parse(text: str) -> str:
        cast_expr = f"try_cast({prepare(text)} AS {parser.data_type})"
        return f"IF({matches(text, pattern)}, {cast_expr}, {parser.from_trimmed(text)})"

    return ColumnParser(parser.data_type, parser.issue_code, parse)


def _integer_parser(
    digits_pattern: str, data_type: str, point_zero: bool
) -> ColumnParser:
    if not point_zero:
        return _regex_parser(data_type, "invalid_numeric", digits_pattern)
    pattern = f"{digits_pattern}(?:[.]0+)?"
    return _regex_parser(
        data_type,
        "invalid_numeric",
        pattern,
        lambda text: f"substring_index({text}, '.', 1)",
    )


def identifier(data_type: str, point_zero: bool = False) -> ColumnParser:
    """Build a parser for integers from 1 to the type's maximum. ``point_zero`` also allows values like ``7.0``."""
    return _integer_parser("0*[1-9][0-9]*", data_type, point_zero)


def count(data_type: str, point_zero: bool = False) -> ColumnParser:
    """Build a parser for integers from 0 to the type's maximum. ``point_zero`` also allows values like ``7.0``."""
    return _integer_parser("[0-9]++", data_type, point_zero)


def money(precision: int, signed: bool = False) -> ColumnParser:
    """Build a parser for amounts with a scale of 2. Values that would need rounding are rejected."""
    amount_pattern = "(?:[0-9]++(?:[.][0-9]{0,2}+0*+)?|[.][0-9]{1,2}+0*+)"
    sign_pattern = "[+-]?" if signed else "(?:[+]|-(?![0.]*+[1-9]))?"
    return _regex_parser(
        f"DECIMAL({precision},2)", "invalid_numeric", sign_pattern + amount_pattern
    )


def label(*labels: str) -> ColumnParser:
    """Build a parser that matches the labels case-insensitively and normalizes to lowercase."""

    def parse(text: str) -> str:
        # Case conversion is slow, so check for an exact match first.
        allowed = quoted(labels)
        return f"CASE WHEN {text} IN ({allowed}) THEN {text} WHEN lower({text}) IN ({allowed}) THEN lower({text}) END"

    return ColumnParser("STRING", "invalid_category", parse)


def _strip_utc_offset(text: str) -> str:
    """Strip a trailing ``+00:00`` to skip the cast's slow time zone lookup. The session is already in UTC."""
    return f"IF(endswith({text}, '+00:00'), substring_index({text}, '+', 1), {text})"


TEXT = ColumnParser("STRING", None, lambda text: f"IF({text} = '', NULL, {text})")

BOOLEAN = _regex_parser("BOOLEAN", "invalid_category", "(?i)true|false")

_GENERAL_TIMESTAMP = _regex_parser(
    "TIMESTAMP",
    "invalid_timestamp",
    f"{DATE_PATTERN}(?:{TIME_PATTERN}{ZONE_PATTERN}?)?",
    _strip_utc_offset,
)
TIMESTAMP = _with_fast_path(
    _GENERAL_TIMESTAMP, _SIMPLE_TIMESTAMP_PATTERN, lambda text: f"left({text}, 19)"
)

ZONED_TIMESTAMP = _regex_parser(
    "TIMESTAMP",
    "invalid_timestamp",
    DATE_PATTERN + TIME_PATTERN + ZONE_PATTERN,
    _strip_utc_offset,
)

# Use the date part as written, ignoring any time zone offset.
_GENERAL_DATE = _regex_parser(
    "DATE",
    "invalid_date",
    f"{DATE_PATTERN}(?:{TIME_PATTERN}{ZONE_PATTERN}?)?",
    lambda text: f"left({text}, 10)",
)
DATE = _with_fast_path(_GENERAL_DATE, _SIMPLE_DATE_PATTERN)

# Must be in [0, 1] before rounding; rounded half up to four decimal places.
PROPORTION = _regex_parser(
    "DECIMAL(5,4)",
    "invalid_numeric",
    "[+]?0*+(?:[.][0-9]*+|1(?:[.]0*+)?)?|-0*+(?:[.]0*+)?",
)

# Possessive quantifiers prevent backtracking, so matching stays linear on long malformed input.
EMAIL = _regex_parser(
    "STRING",
    "invalid_category",
    r"[^@\s]++@[^@\s][^@\s.]*+[.][^@\s]++",
    lambda text: f"lower({text})",
)

STATE = _regex_parser(
    "STRING", "invalid_category", "[A-Za-z]{2}", lambda text: f"upper({text})"
)

QUARTER = _regex_parser("STRING", "invalid_category", r"\d\d\d\d_Q[1-4]")
