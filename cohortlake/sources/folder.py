"""Readers for input tables stored in one folder as ``<name>.parquet``, each a file or a folder of files."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cohortlake.catalog import SCHEMAS, SOURCE_NAMES, SOURCE_TABLES, Tables
from cohortlake.functions.expressions import quoted
from cohortlake.session import configure
from cohortlake.sources.files import FileSystemClient


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that loads tables on first access, so only the tables a job reads need to exist."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._frames: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if self._frames[name] is None:
            self._frames[name] = self._open_table(name)
        return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self._frames

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader for all new files. Spark's default ``maxFileAge`` skips files more than a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


class Folder(LazyTables):
    """The staging, archive and control tables in one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")
        super().__init__(
            SCHEMAS,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(self.location(name)),
        )

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        reader = file_stream(self.spark, files_per_batch).schema(SCHEMAS[name])
        # The file stream source accepts a folder or a glob pattern, but not a plain file path.
        return reader.parquet(self.location(f"{{{name}}}"))


def filter_historical(staging: Tables) -> Tables:
    """Filter the staging tables to rows from the historical load, excluding incremental runs."""
    names = [table.staging_name for table in SOURCE_TABLES]
    return LazyTables(
        names, lambda name: staging[name].where("source_load_type = 'historical'")
    )


def to_source_tables(staging: Tables) -> Tables:
    """Reconstruct the source tables by dropping lineage columns from staging, which retains every source row."""
    return {
        table.name: staging[table.staging_name].select(
            "_raw_row_id", *table.source_columns
        )
        for table in SOURCE_TABLES
    }


def read_all_tables(spark: SparkSession, path: str) -> Tables:
    """Read every ``<name>.parquet`` table in a folder, inferring each schema from its files."""
    locations = FileSystemClient(spark, path).matches(f"{path}/*.parquet")
    table_paths = {
        location.rpartition("/")[2].removesuffix(".parquet"): location
        for location in locations
    }
    return LazyTables(
        table_paths,
        lambda name: spark.read.option("mergeSchema", "true").parquet(
            table_paths[name]
        ),
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as a job summary, as a local relation of known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_source_names_df(spark: SparkSession, column: str) -> DataFrame:
    """Create a DataFrame of the seven source table names, so results can include a row for empty tables."""
    return spark.sql(f"SELECT * FROM VALUES {quoted(SOURCE_NAMES)} AS names({column})")
