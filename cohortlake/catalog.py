"""Schemas and metadata for the seven source tables and the control tables.

These declarations drive all generic source table processing, from page validation to data quality
issue tracking. Schemas are never inferred.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortlake.functions import readers as read
from cohortlake.functions.expressions import all_not_null
from cohortlake.functions.readers import ColumnParser

# DataFrames by table name: a folder of Parquet tables, a snapshot of a store, or a plain dict.
Tables = Mapping[str, DataFrame]

UNKNOWN_CAMPAIGN_ID = -1

# The customer attributes that reports slice by.
SEGMENTS = (
    "initial_acquisition_channel",
    "first_campaign_id",
    "state",
    "experience_level",
)


@dataclass(frozen=True)
class ForeignKey:
    """A reference to a parent table's key, with fallback values for unmatched and null keys."""

    column: str
    parent: "SourceTable"
    if_unmatched: int | None = None
    if_null: int | None = None


@dataclass(frozen=True, eq=False)
class SourceTable:
    """The definition of a table in the source service.

    ``version`` ranks records with the same business key for deduplication. It lists integer expressions
    over the typed columns in priority order, each sorted descending with nulls last.
    """

    name: str
    fields: Mapping[str, ColumnParser]
    key: tuple[str, ...]
    version: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    added_later: tuple[str, ...] = ()

    @property
    def staging_name(self) -> str:
        return f"stg_{self.name}"

    @property
    def source_columns(self) -> dict[str, ColumnParser]:
        """Parsers for the raw string columns, with the source's business date first."""
        return {"_generated_for_date": read.DATE, **self.fields}


PLANS = SourceTable(
    "dim_plan",
    {
        "plan_id": read.identifier("SMALLINT"),
        "plan_name": read.TEXT,
        "monthly_price": read.money(10),
        "estimated_monthly_variable_cost": read.money(10),
        "weekly_recorded_lesson_limit": read.count("INT", point_zero=True),
        "private_sessions_per_month": read.count("INT"),
        "is_paid_plan": read.BOOLEAN,
    },
    key=("plan_id",),
    version=("unix_date(generated_for_date)",),
)

CAMPAIGNS = SourceTable(
    "dim_campaign",
    {
        "campaign_id": read.identifier("INT"),
        "campaign_name": read.TEXT,
        "channel": read.label("email", "paid search", "paid social"),
        "objective": read.label("acquisition", "free-to-paid conversion"),
        "primary_conversion_event": read.label("registration", "first_paid_start"),
        "active_start_date": read.DATE,
        "active_end_date": read.DATE,
        "default_treatment_share": read.PROPORTION,
        "is_evergreen": read.BOOLEAN,
    },
    key=("campaign_id",),
    version=("unix_date(generated_for_date)",),
    added_later=("primary_conversion_event",),
)

CUSTOMERS = SourceTable(
    "dim_customer",
    {
        "customer_id": read.identifier("BIGINT"),
        "prospect_key": read.TEXT,
        "email": read.EMAIL,
        "signup_timestamp": read.TIMESTAMP,
        "state": read.STATE,
        "experience_level": read.label("beginner", "intermediate", "advanced"),
        "initial_acquisition_channel": read.label(
            "organic", "paid search", "paid social"
        ),
        "first_campaign_id": read.identifier("INT", point_zero=True),
        "source_updated_at": read.TIMESTAMP,
    },
    key=("customer_id",),
    version=("unix_micros(source_updated_at)",),
    foreign_keys=(
        ForeignKey("first_campaign_id", CAMPAIGNS, if_unmatched=UNKNOWN_CAMPAIGN_ID),
    ),
)

PERIODS = SourceTable(
    "fact_subscription_period",
    {
        "subscription_period_id": read.TEXT,
        "customer_id": read.identifier("BIGINT"),
        "plan_id": read.identifier("SMALLINT"),
        "period_start_timestamp": read.TIMESTAMP,
        "period_end_timestamp": read.TIMESTAMP,
        "end_reason": read.label(
            "cancellation", "downgrade", "move to free", "upgrade"
        ),
        "source_updated_at": read.TIMESTAMP,
    },
    key=("subscription_period_id",),
    version=("unix_micros(source_updated_at)",),
    foreign_keys=(ForeignKey("customer_id", CUSTOMERS), ForeignKey("plan_id", PLANS)),
)

PAYMENTS = SourceTable(
    "fact_payment",
    {
        "payment_id": read.TEXT,
        "subscription_period_id": read.TEXT,
        "customer_id": read.identifier("BIGINT"),
        "payment_timestamp": read.TIMESTAMP,
        "amount": read.money(10, signed=True),
        "payment_type": read.label("initial", "renewal", "retry", "refund"),
        "payment_status": read.label("failed", "succeeded"),
        "attempt_number": read.identifier("INT"),
        "ingested_at": read.TIMESTAMP,
    },
    key=("payment_id",),
    version=("unix_micros(ingested_at)",),
    foreign_keys=(
        ForeignKey("subscription_period_id", PERIODS),
        ForeignKey("customer_id", CUSTOMERS),
    ),
)

DELIVERY_METRICS = ("impressions", "clicks", "spend", "platform_attributed_conversions")

CAMPAIGN_DAILY = SourceTable(
    "fact_campaign_daily",
    {
        "metric_date": read.DATE,
        "campaign_id": read.identifier("INT"),
        "impressions": read.count("BIGINT"),
        "clicks": read.count("BIGINT"),
        "spend": read.money(12),
        "platform_attributed_conversions": read.count("BIGINT"),
        "ingested_at": read.TIMESTAMP,
    },
    key=("metric_date", "campaign_id"),
    # A complete record takes precedence over an incomplete correction, even if the correction is newer.
    version=(
        f"CAST({all_not_null([*DELIVERY_METRICS, 'ingested_at'])} AS INT)",
        "unix_date(generated_for_date)",
        "unix_micros(ingested_at)",
    ),
    foreign_keys=(
        ForeignKey("campaign_id", CAMPAIGNS, if_unmatched=UNKNOWN_CAMPAIGN_ID),
    ),
)

ASSIGNMENTS = SourceTable(
    "fact_campaign_assignment",
    {
        "assignment_id": read.TEXT,
        "campaign_id": read.identifier("INT"),
        "measurement_window_id": read.QUARTER,
        "prospect_key": read.TEXT,
        "customer_id": read.identifier("BIGINT", point_zero=True),
        "assignment_arm": read.label("treatment", "holdout"),
        "assigned_at": read.TIMESTAMP,
        "first_exposed_at": read.TIMESTAMP,
        "source_updated_at": read.TIMESTAMP,
    },
    key=("assignment_id",),
    version=("unix_micros(source_updated_at)",),
    foreign_keys=(
        ForeignKey(
            "campaign_id",
            CAMPAIGNS,
            if_unmatched=UNKNOWN_CAMPAIGN_ID,
            if_null=UNKNOWN_CAMPAIGN_ID,
        ),
        ForeignKey("customer_id", CUSTOMERS),
    ),
)

SOURCE_TABLES = (
    PLANS,
    CAMPAIGNS,
    CUSTOMERS,
    PERIODS,
    PAYMENTS,
    CAMPAIGN_DAILY,
    ASSIGNMENTS,
)
SOURCE_NAMES = tuple(table.name for table in SOURCE_TABLES)

# The tables that receive rows every business day.
DAILY_TABLES = (CUSTOMERS, PERIODS, PAYMENTS, CAMPAIGN_DAILY, ASSIGNMENTS)

ARCHIVE = "raw_pages"
EXTRACT_RUNS = "extract_runs"
MANIFEST = "etl_loaded_object"
WATERMARKS = "etl_watermark"
QUALITY_ISSUES = "data_quality_issue"


def _staging_schema(table: SourceTable) -> str:
    raw_ddl = ", ".join(
        f"{column} STRING" for column in ("_raw_row_id", *table.source_columns)
    )
    return (
        f"{raw_ddl}, source_s3_key STRING, source_run_id STRING, source_load_type STRING, source_page_number INT, "
        "source_cursor_start BIGINT, source_cursor_end BIGINT, extracted_at TIMESTAMP, loaded_at TIMESTAMP"
    )


def _model_schema(table: SourceTable) -> str:
    ddl = ", ".join(
        f"{column} {parser.data_type}" for column, parser in table.fields.items()
    )
    return f"{ddl}, generated_for_date DATE, selected_raw_row_id STRING, source_s3_key STRING, source_run_id STRING"


# Schemas of the eight typed model tables, excluding audit timestamps.
MODEL_SCHEMAS = {
    **{table.name: _model_schema(table) for table in SOURCE_TABLES},
    QUALITY_ISSUES: (
        "source_table STRING, raw_row_id STRING, business_key STRING, column_name STRING, issue_code STRING, "
        "raw_value STRING, is_selected_delivery BOOLEAN, source_s3_key STRING, source_run_id STRING"
    ),
}

# Schemas of the input tables.
SCHEMAS = {
    **{table.staging_name: _staging_schema(table) for table in SOURCE_TABLES},
    ARCHIVE: "source_s3_key STRING, body STRING",
    EXTRACT_RUNS: (
        "run_id STRING, table_name STRING, load_type STRING, extracted_at TIMESTAMP, page_count INT, "
        "starting_cursor BIGINT, ending_cursor BIGINT"
    ),
    MANIFEST: (
        "source_s3_key STRING, table_name STRING, source_load_type STRING, source_run_id STRING, "
        "source_page_number INT, source_cursor_start BIGINT, source_cursor_end BIGINT, source_row_count INT, "
        "source_has_more BOOLEAN, extracted_at TIMESTAMP, loaded_at TIMESTAMP"
    ),
    WATERMARKS: (
        "table_name STRING, last_cursor BIGINT, last_successful_run_id STRING, last_successful_s3_key STRING, "
        "updated_at TIMESTAMP"
    ),
}
