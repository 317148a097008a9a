"""Row-level validation rules for the raw values of a delivery."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortlake.catalog import (
    ASSIGNMENTS,
    CAMPAIGN_DAILY,
    CAMPAIGNS,
    CUSTOMERS,
    PAYMENTS,
    PERIODS,
    SourceTable,
    Tables,
)
from cohortlake.functions.expressions import array_where
from cohortlake.functions.readers import TEXT, matches
from cohortlake.operators.joins import lookup_join

NO_FINDINGS = "CAST(array() AS ARRAY<STRUCT<column_name: STRING, issue_code: STRING, raw_value: STRING>>)"


@dataclass(frozen=True)
class Rule:
    """A validation rule that defines the finding to record when the SQL predicate ``is_broken`` is true."""

    column_name: str
    issue_code: str
    is_broken: str
    raw_value: str | None = None

    @property
    def finding(self) -> str:
        literal_fields = (
            f"'{self.column_name}' AS column_name, '{self.issue_code}' AS issue_code"
        )
        return f"struct({literal_fields}, {self.raw_value or self.column_name} AS raw_value)"


def findings(rules: Sequence[Rule]) -> str:
    """Return a SQL array expression with one finding per violated rule."""
    return (
        array_where((rule.is_broken, rule.finding) for rule in rules)
        if rules
        else NO_FINDINGS
    )


def _unparseable_rule(table: SourceTable, column: str) -> Rule:
    parser = table.source_columns[column]
    return Rule(
        column, parser.issue_code, f"trim({column}) != '' AND {parser(column)} IS NULL"
    )


def _blank_rule(column: str) -> Rule:
    return Rule(column, "blank_value", f"trim({column}) = ''")


LEDGER_RULES = {
    CUSTOMERS: [Rule("email", "missing_value", "email IS NULL"), _blank_rule("email")],
    PERIODS: [
        Rule(
            "period_end_timestamp,end_reason",
            "inconsistent_null_pair",
            f"({TEXT('period_end_timestamp')} IS NULL) != ({TEXT('end_reason')} IS NULL)",
            "concat_ws('|', period_end_timestamp, end_reason)",
        )
    ],
    PAYMENTS: [_unparseable_rule(PAYMENTS, "amount")],
    CAMPAIGN_DAILY: [_blank_rule("clicks"), _unparseable_rule(CAMPAIGN_DAILY, "spend")],
    ASSIGNMENTS: [
        Rule(
            "campaign_id",
            "unknown_reference",
            "_campaign_number IS NOT NULL AND _is_known IS NULL",
        )
    ],
}

# Compare IDs as strings without leading zeros, so that one that overflows every integer type is still flagged as unknown.
_CAMPAIGN_NUMBER = f"IF({matches('trim(campaign_id)', '[0-9]++')}, trim(LEADING '0' FROM trim(campaign_id)), NULL) AS _campaign_number"


def with_value_findings(
    staged: DataFrame, table: SourceTable, staging: Tables
) -> DataFrame:
    """Add a ``findings`` column from the table's ledger rules. For assignments, only ``campaign_id`` is required."""
    if table is ASSIGNMENTS:
        known_campaigns = (
            staging[CAMPAIGNS.staging_name]
            .selectExpr(_CAMPAIGN_NUMBER, "true AS _is_known")
            .distinct()
        )
        staged = lookup_join(
            staged.selectExpr("*", _CAMPAIGN_NUMBER),
            known_campaigns,
            "_campaign_number",
        )
    return staged.selectExpr(
        "*", f"{findings(LEDGER_RULES.get(table, []))} AS findings"
    )


def with_unparseable_findings(staged: DataFrame, table: SourceTable) -> DataFrame:
    """Add a ``findings`` column listing the non-blank values that parse to null."""
    rules = [
        _unparseable_rule(table, column)
        for column, parser in table.source_columns.items()
        if parser.issue_code
    ]
    return staged.selectExpr("*", f"{findings(rules)} AS findings")
