"""Small, adversarial input tables. All data is synthetic, and much of it is deliberately corrupted.

Keys and timestamps have low cardinality, so ties, overlaps and exact boundary values are common. Foreign keys
are skewed: one customer, one period and one prospect each get about a third of the references to that entity type.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from cohortlake.catalog import (
    ARCHIVE,
    ASSIGNMENTS,
    CAMPAIGN_DAILY,
    CAMPAIGNS,
    CUSTOMERS,
    EXTRACT_RUNS,
    MANIFEST,
    PAYMENTS,
    PERIODS,
    PLANS,
    SOURCE_TABLES,
    WATERMARKS,
    SourceTable,
)
from tests.builders import (
    EXTRACTED_AT,
    make_archived_run,
    merge_tables,
    make_source_row,
    make_staged_rows,
)

_ANCHOR_TIMESTAMPS = [
    datetime(2023, 1, 31, 12, tzinfo=UTC),
    datetime(2023, 3, 1, tzinfo=UTC),
    datetime(2023, 5, 1, tzinfo=UTC),
    datetime(2023, 12, 1, tzinfo=UTC),
    datetime(2024, 2, 29, 12, tzinfo=UTC),
    datetime(2024, 4, 1, tzinfo=UTC),
    datetime(2024, 5, 31, tzinfo=UTC),
]
_MALFORMED_VALUES = [
    *(
        None,
        "",
        "  ",
        "n/a",
        "\t1",
        "1\n",
        "0",
        "-1",
        "1.0",
        "1.005",
        ".5",
        "5.",
        "1e3",
        "9" * 41,
        "١٢",
    ),
    *(
        "2024",
        "08:11",
        "2023-02-29",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
        "t",
        "Ünï ✓",
        "a|b",
        "it's",
    ),
]
_ROW_COUNTS = {
    PLANS: 9,
    CAMPAIGNS: 12,
    CUSTOMERS: 160,
    PERIODS: 420,
    PAYMENTS: 700,
    CAMPAIGN_DAILY: 120,
    ASSIGNMENTS: 600,
}


class _SourceGenerator(Random):
    """Random row generator for the source tables."""

    def key(self, cardinality: int, hot_key_fraction: float = 0.0) -> str:
        return (
            "1"
            if self.random() < hot_key_fraction
            else str(self.randint(1, cardinality))
        )

    def instant(self) -> datetime:
        days = self.choice([0, 0, 0, 7, 28, 30, 90])
        micros = self.choice([0, 0, 0, 0, 1, -1])
        return self.choice(_ANCHOR_TIMESTAMPS) + timedelta(
            days=days, microseconds=micros
        )

    def time(self) -> str:
        ts = self.instant()
        zone = timezone(timedelta(minutes=self.choice([0, 0, 330, -480, -30])))
        return self.choice(
            [
                ts.astimezone(zone).isoformat(),
                ts.isoformat(" "),
                f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z",
            ]
        )

    def day(self) -> str:
        return f"{self.instant():%Y-%m-%d}"

    def values(self, table: SourceTable) -> list[str | None]:
        choice = self.choice
        key = self.key
        time = self.time
        customer_id = key(110, 0.33)
        campaign_id = key(6, 0.33)
        period_id = f"s{key(600, 0.33)}"
        if table is PLANS:
            return [
                key(4),
                "Plan",
                choice(["19.99", "40"]),
                choice(["3.33", "0.01", "17"]),
                "3.0",
                "1",
                choice(["True"] * 4 + ["false"]),
            ]
        if table is CAMPAIGNS:
            channel = choice(["email", "paid search"])
            objective = choice(["acquisition", "free-to-paid conversion"])
            event = choice([None, "registration", "first_paid_start"])
            return [
                key(4),
                "Spring",
                channel,
                objective,
                event,
                self.day(),
                self.day(),
                choice(["0.12345", "1", ".8"]),
                "true",
            ]
        if table is CUSTOMERS:
            email = choice(
                [f"person{key(200)}@example.test", f"É{key(200)}@Example.Test"]
            )
            segments = [
                choice(["tx", "OH"]),
                choice(["beginner", "advanced"]),
                choice(["organic", "paid social"]),
                f"{campaign_id}.0",
            ]
            return [key(100, 0.05), f"p{key(130)}", email, time(), *segments, time()]
        if table is PERIODS:
            end_fields = choice(
                [
                    [None, None],
                    *(
                        [time(), reason]
                        for reason in (
                            "cancellation",
                            "cancellation",
                            "upgrade",
                            "downgrade",
                            "move to free",
                        )
                    ),
                ]
            )
            return [
                f"s{key(600, 0.05)}",
                customer_id,
                key(5),
                time(),
                *end_fields,
                time(),
            ]
        if table is PAYMENTS:
            amount = choice(["19.99", "40.00", "-40", "7.5", None])
            payment_type = choice(
                ["initial", "renewal", "retry", "retry", "retry", "refund"]
            )
            return [
                f"y{key(1500, 0.05)}",
                choice([period_id, f"s{key(12)}"]),
                customer_id,
                time(),
                amount,
                payment_type,
                choice(["failed", "succeeded"]),
                key(3),
                time(),
            ]
        if table is CAMPAIGN_DAILY:
            return [
                self.day(),
                campaign_id,
                choice(["0", "900"]),
                choice(["0", "31"]),
                choice(["0", "12.34", "80"]),
                choice(["0", "2"]),
                time(),
            ]
        window = choice(["2023_Q1", "2023_Q2", "2024_Q1", "2024_Q2"])
        arm = choice(["treatment", "treatment", "holdout"])
        return [
            f"a{key(1500, 0.05)}",
            campaign_id,
            window,
            f"p{key(160, 0.33)}",
            choice([None, customer_id]),
            arm,
            time(),
            time(),
            time(),
        ]

    def spoil(self, text: str | None) -> str | None:
        if text is None or self.random() > 0.1:
            return text
        return self.choice(
            [
                f" {text}  ",
                text.upper(),
                f"0{text}",
                self.choice(_MALFORMED_VALUES),
                self.choice(_MALFORMED_VALUES),
            ]
        )

    def row(self, table: SourceTable) -> dict:
        business_date = self.choice(["2024-01-01", "2024-06-28", "2024-06-29"])
        return dict(
            zip(
                table.source_columns,
                map(self.spoil, [business_date, *self.values(table)]),
                strict=True,
            )
        )

    def deliveries(self, table: SourceTable) -> list[dict]:
        rows = [self.row(table) for _ in range(_ROW_COUNTS[table])]
        later_extraction = {
            "source_load_type": "incremental",
            "source_run_id": "later",
            "extracted_at": EXTRACTED_AT + timedelta(days=1),
        }
        return make_staged_rows(
            row | self.choice([{}, later_extraction])
            for row in rows + self.choices(rows, k=len(rows) // 5)
        )

    def run(
        self, day: int, cursors: dict[SourceTable, int], load_type: str = "incremental"
    ) -> dict[str, list[dict]]:
        def make_row(table: SourceTable) -> dict:
            raw_row_id = self.choice([int, str])(
                _ROW_COUNTS[table] * 6 // 5 + self.randint(-3, 25)
            )
            return make_source_row(table, raw_row_id, **self.row(table))

        pages = {
            table: [
                [make_row(table) for _ in range(self.randint(1, 4))]
                for _ in range(self.randint(load_type == "historical", 3))
            ]
            for table in SOURCE_TABLES
        }
        return make_archived_run(day, pages, cursors, load_type)


def _get_ending_cursors(run: dict[str, list[dict]]) -> dict[SourceTable, int]:
    return {
        table: summary["ending_cursor"]
        for table, summary in zip(SOURCE_TABLES, run[EXTRACT_RUNS])
    }


def _with_body(
    run: dict[str, list[dict]], section: str, **overrides: object
) -> dict[str, list[dict]]:
    document = json.loads(run[ARCHIVE][0]["body"])
    (document["response"]["data"][0] if section == "row" else document[section]).update(
        overrides
    )
    run[ARCHIVE][0]["body"] = json.dumps(document, indent=2)
    return run


def _make_invalid_runs(generator: _SourceGenerator) -> list[dict[str, list[dict]]]:
    runs = [generator.run(day, {}) for day in range(20, 32)]
    _with_body(runs[0], "metadata", page_number=1.0)
    _with_body(runs[1], "metadata", load_type="historical")
    _with_body(runs[2], "response", count=99)
    _with_body(runs[3], "response", next_since=0)
    _with_body(runs[4], "response", next_since=500)
    _with_body(runs[5], "response", data=[None, 3, {}], count=3)
    _with_body(
        runs[6], "row", _raw_row_id=True, _generated_for_date=20240101, surprise=None
    )
    runs[7][ARCHIVE][0]["body"] += "}"
    runs[8][ARCHIVE].pop(0)
    runs[9][ARCHIVE].append(
        {"source_s3_key": runs[9][ARCHIVE][0]["source_s3_key"] + ".tmp", "body": ""}
    )
    runs[10][EXTRACT_RUNS].pop()
    runs[11][ARCHIVE][:] = [{"source_s3_key": "raw/notes.txt", "body": "not a page"}]
    return runs


def _make_archive(generator: _SourceGenerator) -> dict[str, list[dict]]:
    """Build an archive with partially loaded, pending, stale and invalid runs, plus one queued after the stale run."""
    interrupted_run = generator.run(5, {})
    pending_run = generator.run(6, _get_ending_cursors(interrupted_run))
    first_pages = [
        json.loads(entry["body"]) | entry
        for entry in interrupted_run[ARCHIVE]
        if "00001.json" in entry["source_s3_key"]
    ]
    manifest = [
        {
            "source_s3_key": entry["source_s3_key"],
            "table_name": entry["metadata"]["table_name"],
            "source_run_id": interrupted_run[EXTRACT_RUNS][0]["run_id"],
            "source_cursor_end": entry["response"]["next_since"],
            "source_row_count": entry["response"]["count"],
        }
        for entry in first_pages
    ]
    cursors = {entry["table_name"]: entry["source_cursor_end"] for entry in manifest}
    tracked_tables = [
        "retired_table",
        *(table.name for table in SOURCE_TABLES if table is not CAMPAIGN_DAILY),
    ]
    control_tables = {
        MANIFEST: manifest,
        WATERMARKS: [
            {"table_name": name, "last_cursor": cursors.get(name, 0)}
            for name in tracked_tables
        ],
    }
    historical_run = generator.run(1, {}, "historical")
    return merge_tables(
        control_tables,
        historical_run,
        generator.run(
            2, _get_ending_cursors(historical_run) | {PAYMENTS: 0}, "historical"
        ),
        interrupted_run,
        pending_run,
        generator.run(7, {}),
        generator.run(8, _get_ending_cursors(pending_run)),
        *_make_invalid_runs(generator),
    )


def make_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _SourceGenerator(seed)
    return merge_tables(
        {table.staging_name: generator.deliveries(table) for table in SOURCE_TABLES},
        _make_archive(generator),
    )
