"""Tests that archive reads open only requested pages and fully parse only irregular ones. All pages are synthetic."""

import json

from cohortlake.catalog import ARCHIVE, PLANS, SCHEMAS
from cohortlake.plans.archive import pages
from cohortlake.sources.folder import create_local_df
from tests.builders import page, make_source_row
from tests.comparison import rows_of


def test_field_level_validation_runs_only_on_irregular_pages(spark):
    def make_body(*rows):
        return json.dumps(page(PLANS, list(rows))[1])

    row = make_source_row(PLANS, "7", plan_name='quoted "},{" \\')
    cases = [
        (make_body(*[row] * 5_000), 0, None),
        (make_body(row | {"_raw_row_id": 7}), 0, None),
        (make_body(dict(sorted(row.items()))), 0, None),
        (make_body(dict(reversed(row.items()))), 1, None),
        (make_body(row, row | {"plan_id": 1}), 2, "row_drift"),
        (make_body(row | {"_raw_row_id": 7.0}), 1, "row_drift"),
        (make_body(row | {"extra": None}), 1, "row_drift"),
        (make_body(row).replace('"since"', '"data": [1], "since"'), 1, "row_drift"),
    ]
    for body, checked_row_count, expected_error in cases:
        objects_df = create_local_df(
            spark, [(page(PLANS, [])[0], body)], SCHEMAS[ARCHIVE]
        )
        assert rows_of(pages._parse_objects(objects_df), "size(data)") == [
            (checked_row_count,)
        ]
        assert rows_of(pages.inspect_pages(objects_df), "fault") == [(expected_error,)]
