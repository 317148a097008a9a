"""Tests for page validation. Page bodies are synthetic, and most are deliberately malformed."""

import json

import pytest

from cohortlake.catalog import ARCHIVE, CAMPAIGNS, PLANS, SCHEMAS
from cohortlake.plans.archive.pages import (
    flatten,
    flatten_validated,
    inspect_pages,
    detect_schema_drift,
)
from cohortlake.sources.folder import create_local_df
from tests.builders import page, make_source_row
from tests.comparison import rows_of

ROW = make_source_row(PLANS, 7, plan_id="1")


def body(rows=(ROW,), metadata=None, **response_overrides):
    _, document = page(PLANS, list(rows))
    return json.dumps(
        {
            "metadata": document["metadata"] | (metadata or {}),
            "response": document["response"] | response_overrides,
        }
    )


def drop_column(row, column):
    return {name: value for name, value in row.items() if name != column}


def add_deep_nesting(text):
    return text.replace('"deep"', '{"a":' * 990 + "1" + "}" * 990)


BODIES_BY_ERROR = {
    None: [
        body(),
        f" \n{json.dumps(json.loads(body()), indent=4, sort_keys=True)}\n",
        body(metadata={"extracted_at": "2025-01-01T22:00:00-08:00", "extra": [1]}),
        body().replace('"count": 1', '"count": 5, "count": 1'),
        body([]),
        body(
            [ROW | {"_raw_row_id": raw_row_id} for raw_row_id in (0, "007", 2**64 - 1)]
        ),
        body([ROW | {"_raw_row_id": 10**39}]),
        body(metadata={"extra": "deep"}).replace('"deep"', "[" * 2000 + "]" * 2000),
    ],
    "bad_json": [
        "",
        "null",
        "[]",
        body()[:-1],
        body() + " junk",
        body() + body(),
        f"{body()},1]",
        f"[{body()}]",
        body().replace('"', "'"),
        body(since=float("nan")),
        '{"metadata": {}, "response": []}',
        "[" * 5000 + "]" * 5000,
    ],
    "bad_field": [
        '{"metadata": {}, "response": {}}',
        *(
            body(metadata={"page_number": page_number})
            for page_number in (1.0, "1", True, 0, None)
        ),
        body(metadata={"extracted_at": "2025-01-02T06:00:00"}),
        body(since=-1),
        body(next_since=10**30),
        body(has_more="false"),
        body(data={}),
        body(table_name=7),
        add_deep_nesting(body(since="deep")),
    ],
    "key_mismatch": [
        body(table_name="dim_campaign"),
        body(metadata={"extracted_at": "9999-12-31T23:59:59-15:00"}),
        body(metadata={"page_number": 2**40}),
        body(metadata={"load_type": "Incremental"}, count=5),
        body(metadata={"extracted_at": "2025-01-02T06:00:00.000001Z"}),
    ],
    "count_mismatch": [body(count=0), body(count=2**40, next_since=0)],
    "bad_cursor": [body(next_since=0), body([], next_since=1, has_more=True)],
    "empty_has_more": [body([], has_more=True)],
    "row_drift": [
        *(
            body([ROW, ROW | {"_raw_row_id": raw_row_id}])
            for raw_row_id in (-1, 2.0, True, None, "", "7\n", [7], 1e30)
        ),
        *(body([ROW, ROW | {"plan_id": value}]) for value in (1, False, [], {})),
        body([ROW | {"_raw_row_id": "wide"}]).replace(
            '"wide"', "10000000000000000000.0"
        ),
        body([ROW, None]),
        body([None]),
        body([ROW | {"\ud800": 1, "\ud801": 2}]),
        add_deep_nesting(body([ROW | {"plan_id": "deep"}])),
        add_deep_nesting(body([ROW | {"_raw_row_id": "deep"}])),
        body([ROW, drop_column(ROW, "plan_name")]),
        body([ROW, drop_column(ROW, "plan_name") | {"Plan_Name": None}]),
        body([ROW | {"primary_conversion_event": None}]),
    ],
}


def beyond_variant(text):
    """Add an unused field to the body with a number too long for Spark's VARIANT parser."""
    return text.replace('"metadata"', f'"padding": {"9" * 5000}, "metadata"', 1)


PARAMETRIZE_PARSERS = pytest.mark.parametrize("rewrite", [str, beyond_variant])


@PARAMETRIZE_PARSERS
def test_reports_first_validation_error_for_each_page(spark, rewrite):
    key, _ = page(PLANS, [])
    for expected_error, bodies in BODIES_BY_ERROR.items():
        archive_df = create_local_df(
            spark, [(key, rewrite(text)) for text in bodies], SCHEMAS[ARCHIVE]
        )
        assert rows_of(inspect_pages(archive_df), "fault") == [(expected_error,)] * len(
            bodies
        )


def test_s3_keys_require_full_match_but_table_is_resolved_from_prefix(spark):
    key, _ = page(PLANS, [])
    expected_table_by_key = {
        key + "\n": "dim_plan",
        key + ".tmp": "dim_plan",
        key.replace("00001", "1"): "dim_plan",
        key.replace("dim_plan", "DIM_PLAN"): None,
        "/" + key: None,
        "": None,
    }
    headers_df = inspect_pages(
        create_local_df(
            spark,
            [(invalid_key, body()) for invalid_key in expected_table_by_key],
            SCHEMAS[ARCHIVE],
        )
    )
    assert (
        dict(
            rows_of(
                headers_df.filter("fault = 'bad_key'"), "source_s3_key", "table_name"
            )
        )
        == expected_table_by_key
    )


@PARAMETRIZE_PARSERS
def test_schema_drift_is_classified_and_counted_despite_other_errors(spark, rewrite):
    rows = [
        ROW,
        "withheld",
        None,
        drop_column(ROW, "plan_id") | {"tier": None},
        *[ROW | {"plan_id": 1, "_raw_row_id": None}] * 2,
    ]
    archive_df = create_local_df(
        spark, [(page(PLANS, [])[0], rewrite(body(rows, count=0)))], SCHEMAS[ARCHIVE]
    )
    assert rows_of(
        detect_schema_drift(archive_df), "column_name", "drift", "affected_rows"
    ) == [
        ("__row__", "not_object", 2),
        ("_raw_row_id", "wrong_type", 2),
        ("plan_id", "missing_column", 1),
        ("plan_id", "wrong_type", 2),
        ("tier", "unexpected_column", 1),
    ]


@PARAMETRIZE_PARSERS
def test_flatten_preserves_text_and_distinguishes_missing_column_from_null(
    spark, rewrite
):
    name = ' "Ünï"\t\n\\ 🎵 '
    new_schema_row = make_source_row(CAMPAIGNS, "007", campaign_name=name)
    key, document = page(
        CAMPAIGNS,
        [
            new_schema_row,
            drop_column(new_schema_row, "primary_conversion_event")
            | {"_raw_row_id": 8, "campaign_name": ""},
        ],
    )
    flattened_df = flatten(
        create_local_df(
            spark, [(key, rewrite(json.dumps(document)))], SCHEMAS[ARCHIVE]
        ),
        CAMPAIGNS,
    )
    assert rows_of(
        flattened_df,
        "row_position",
        "_raw_row_id",
        "campaign_name",
        "primary_conversion_event",
        "is_backfilled",
    ) == [
        (1, "007", name, None, False),
        (2, "8", "", None, True),
    ]


def test_page_with_very_large_value_and_id_validates_and_flattens(spark):
    rows = [ROW | {"plan_name": "x" * 21_000_000}, ROW | {"_raw_row_id": 10**39}]
    archive_df = create_local_df(
        spark, [(page(PLANS, [])[0], body(rows))], SCHEMAS[ARCHIVE]
    )
    headers_df = inspect_pages(archive_df)
    assert (
        rows_of(headers_df, "fault") == [(None,)]
        and detect_schema_drift(archive_df).isEmpty()
    )
    for flattened_df in (
        flatten(archive_df, PLANS),
        flatten_validated(archive_df, headers_df, PLANS),
    ):
        actual = rows_of(
            flattened_df,
            "row_position",
            "_raw_row_id",
            "length(plan_name)",
            "source_cursor_end",
        )
        assert actual == [(1, "7", 21_000_000, 2), (2, str(10**39), None, 2)]
