"""Common interface for reading typed tables, whether published or derived from staging on demand."""

from abc import ABC, abstractmethod
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import QUALITY_ISSUES, SOURCE_TABLES, SourceTable, Tables
from cohortlake.concurrency import map_concurrently
from cohortlake.plans.model import conform
from cohortlake.plans.quality.ledger import build_issue_ledger
from cohortlake.sources.folder import Folder
from cohortlake.sources.scratch import materialize


class Model(ABC):
    """Read interface for the seven typed tables and their issue ledger."""

    def __init__(self, spark: SparkSession, tables: Tables):
        self.spark = spark
        self.tables = tables

    @abstractmethod
    def rows(
        self, table: SourceTable, *columns: str, **parents: DataFrame
    ) -> DataFrame:
        """Return the current rows of a table, selecting ``columns`` (all columns by default).

        Each keyword argument maps a foreign key in ``columns`` to all current rows of its parent table.
        That parent's columns can then be included in ``columns`` too.
        """

    @abstractmethod
    def issues(self) -> DataFrame:
        """Return the issue ledger, including ``detected_at``."""

    @abstractmethod
    def latest_business_date(self, table: SourceTable) -> date | None:
        """The greatest ``generated_for_date`` among a table's current rows."""


class StagedModel(Model):
    """Model derived from the staging tables on demand."""

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> "StagedModel":
        return cls(spark, Folder(spark, data_dir))

    def rows(
        self, table: SourceTable, *columns: str, **parents: DataFrame
    ) -> DataFrame:
        return conform.get_current_rows(self.tables, table, columns, parents)

    def issues(self) -> DataFrame:
        return build_issue_ledger(self.tables).selectExpr(
            "*", "current_timestamp() AS detected_at"
        )

    def latest_business_date(self, table: SourceTable) -> date | None:
        return conform.latest_business_date(self.tables, table)

    def materialized(self) -> "PublishedModel":
        """Materialize the model to scratch tables, for workloads that read most of it repeatedly."""
        builders = {
            table.name: partial(self.rows, table) for table in SOURCE_TABLES
        } | {QUALITY_ISSUES: self.issues}
        tables = map_concurrently(
            self.spark, builders, lambda name: materialize(builders[name](), name)
        )
        return PublishedModel(self.spark, tables)


class PublishedModel(Model):
    """Model backed by stored tables, such as those written by the analytics job."""

    def rows(
        self, table: SourceTable, *columns: str, **parents: DataFrame
    ) -> DataFrame:
        df = self.tables[table.name]
        for key in table.foreign_keys:
            if key.column in parents:
                df = conform.join_parent(
                    df, key, parents[key.column], table.key[0]
                ).drop("_is_matched")
        return df.selectExpr(*(columns or conform.model_columns(table)))

    def issues(self) -> DataFrame:
        return self.tables[QUALITY_ISSUES]

    def latest_business_date(self, table: SourceTable) -> date | None:
        return conform.get_max_business_date(self.tables[table.name])
