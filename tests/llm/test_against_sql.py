import duckdb
import pyarrow as pa
import pytest

from cohortlake.crosscheck import build_sql
from cohortlake.llm.queries import nearest_vectors, substring_dedup
from tests.comparison import assert_same_table


@pytest.mark.parametrize("query", [substring_dedup, nearest_vectors])
def test_query_matches_reference_sql(spark, sample_dirs, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dirs[0.01]}/{table}.parquet").create_view(
                table
            )
        expected = pa.table(connection.sql(build_sql(query.__name__)))
    assert_same_table(query(spark, sample_dirs[0.01]).toArrow(), expected)
