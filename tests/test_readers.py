"""Tests for the validating string readers. Inputs are synthetic, and most are deliberately malformed."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import product

import pytest

from cohortlake.functions import readers as read
from cohortlake.sources.folder import create_local_df
from tests.comparison import rows_of

# Each case is (reader, valid inputs mapped to their parsed values, invalid inputs).
READER_CASES = {
    "text": (read.TEXT, {" a b ": "a b", "\tA": "\tA", "é": "é"}, []),
    "identifier": (
        read.identifier("SMALLINT"),
        {" 4": 4, "0" * 50 + "4": 4, "32767": 32767},
        ["0", "32768", "12\n", "\t12", "+1", "-1", "2.0", "1 2", "٤", "9" * 41],
    ),
    "identifier_with_point": (
        read.identifier("BIGINT", point_zero=True),
        {"7.00": 7, "9223372036854775807.0": 2**63 - 1},
        ["7.", "7.5", "7.0.0", "0.0", ".0", "9223372036854775808"],
    ),
    "count": (
        read.count("INT"),
        {"0": 0, "007": 7},
        ["-0", "3.0", "1e3", "2147483648"],
    ),
    "money": (
        read.money(10),
        {
            ".5": Decimal("0.5"),
            "5.": 5,
            "+1.500": Decimal("1.5"),
            "-0.00": 0,
            "1." + "0" * 60: 1,
        },
        ["1.005", "-0.01", "100000000", "1e3", "NaN", ".", "+", "$5", "1,5"],
    ),
    "signed_money": (
        read.money(10, signed=True),
        {"-99999999.99": Decimal("-99999999.99")},
        ["-100000000", "--1"],
    ),
    "share": (
        read.PROPORTION,
        {"0.12345": Decimal("0.1235"), "0.99995": 1, "1.000": 1, "-0": 0},
        ["1.00001", "-0.00001", "10", ".", "-"],
    ),
    "boolean": (read.BOOLEAN, {" TRUE ": True, "False": False}, ["t", "1", "yes"]),
    "label": (
        read.label("paid search"),
        {" Paid Search": "paid search"},
        ["paid  search", "paid search\n"],
    ),
    "date": (
        read.DATE,
        {
            "2024-02-29": date(2024, 2, 29),
            "2024-01-01T23:30:00-08:00": date(2024, 1, 1),
        },
        [
            "2024",
            "2024-02",
            "2023-02-29",
            "2024-1-1",
            "0000-01-01",
            "today",
            "2024-01-01 25:00:00",
        ],
    ),
    "time": (
        read.TIMESTAMP,
        {
            "2024-01-01": datetime(2024, 1, 1),
            "2024-01-01 10:00:00+00:00": datetime(2024, 1, 1, 10),
            "2024-01-01T23:30:00.000001-08:00": datetime(2024, 1, 2, 7, 30, 0, 1),
            "2024-01-01T10:00:00.5Z": datetime(2024, 1, 1, 10, 0, 0, 500_000),
        },
        [
            "08:11",
            "2024-01-01 10:00",
            "2024-01-01Z",
            "2024-01-01 23:59:60",
            "2024-01-01 10:00:00.1234567",
            "2024-01-01 10:00:00+16:00",
            "2024-01-01 10:00:00 UTC",
        ],
    ),
    "zoned_time": (
        read.ZONED_TIMESTAMP,
        {"2024-01-01 10:00:00+01:00": datetime(2024, 1, 1, 9)},
        ["2024-01-01 10:00:00"],
    ),
    "email": (
        read.EMAIL,
        {"a@b.c": "a@b.c", " É@Example.Test": "é@example.test", "a@..b": "a@..b"},
        [
            "a@b",
            "a@.b",
            "a@b.",
            "@b.c",
            "a@@b.c",
            "a b@c.d",
            "a@b.c\n",
            "a@" + "." * 50_000 + "@",
        ],
    ),
    "state": (read.STATE, {" tx": "TX"}, ["T", "TEX", "T1", "ß"]),
    "quarter": (read.QUARTER, {"2024_Q4 ": "2024_Q4"}, ["2024_q1", "2024_Q5", "24_Q1"]),
}


@pytest.mark.parametrize("kind", READER_CASES)
def test_reader_parses_valid_input_and_returns_null_otherwise(spark, kind):
    reader, valid_inputs, invalid_inputs = READER_CASES[kind]
    expected = valid_inputs | dict.fromkeys([None, "", "   ", *invalid_inputs])
    input_df = create_local_df(spark, [(text,) for text in expected], "text STRING")
    assert dict(rows_of(input_df, "text", f"{reader('text')} AS value")) == expected


def test_decimal_readers_match_python_decimal_on_all_short_strings(spark):
    def build_expected_row(text):
        try:
            number = Decimal(text)
        except InvalidOperation:
            return text, None, None, None
        amount = number if number == round(number, 2) else None
        proportion = (
            number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if 0 <= number <= 1
            else None
        )
        return text, amount, amount if number >= 0 else None, proportion

    inputs = sorted(
        "".join(characters)
        for length in range(7)
        for characters in product("+-.015", repeat=length)
    )
    readers = (read.money(10, signed=True), read.money(10), read.PROPORTION)
    columns = (
        f"{reader('text')} AS value_{index}" for index, reader in enumerate(readers)
    )
    actual = rows_of(
        create_local_df(spark, [(text,) for text in inputs], "text STRING"),
        "text",
        *columns,
    )
    assert actual == list(map(build_expected_row, inputs))


def test_timestamp_and_date_readers_match_python_datetime_on_common_formats(spark):
    def build_expected_row(text):
        try:
            timestamp = datetime.fromisoformat(text).replace(tzinfo=None)
        except ValueError:
            return text, None, None
        return text, timestamp, timestamp.date()

    dates = map(
        "-".join,
        product(
            ["0000", "1900", "2024"], ["00", "02", "12", "13"], ["00", "29", "31", "32"]
        ),
    )
    times = map(
        ":".join,
        product([" 00", "T23", " 24", "T99"], ["00", "59", "60"], ["00", "59", "60"]),
    )
    time_suffixes = ["", *map("".join, product(times, ["", "Z", "+00:00"]))]
    inputs = sorted(map("".join, product(dates, time_suffixes)))
    columns = (f"{read.TIMESTAMP('text')} AS moment", f"{read.DATE('text')} AS day")
    actual = rows_of(
        create_local_df(spark, [(text,) for text in inputs], "text STRING"),
        "text",
        *columns,
    )
    assert actual == list(map(build_expected_row, inputs))
