"""Run vectorized code over whole documents inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortlake.operators.sizing import spread

# Sized so that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 2**12

# With Spark's default limit, an Arrow batch and its derived data can use much of a small executor's memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

TEXT_BYTES = "CAST(coalesce(CAST(text AS STRING), '') AS BINARY)"


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def iter_chunks(
    texts: Iterable[bytes], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield chunks of consecutive whole texts, flushing each once it reaches ``chunk_bytes`` or ``CHUNK_ROWS``."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= chunk_bytes or len(chunk) == CHUNK_ROWS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert an Arrow column to Python values."""
    return (value.as_py() for value in column)


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of ``struct`` as columns, replacing any of the same name."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def annotate(
    docs: DataFrame,
    compute: Callable[[list[bytes]], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of UTF-8 texts.

    ``compute`` must return the columns in schema order. Only the text is sent to the Python workers and only
    the new columns are returned. As a side effect, this lowers the session's Arrow batch size limit.
    """
    docs.sparkSession.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def annotate_texts(texts: pa.Array) -> pa.Array:
        chunk_results = []
        for chunk in iter_chunks(values(texts), chunk_bytes):
            columns = [
                pa.array(column, field.type)
                for column, field in zip(compute(chunk), fields, strict=True)
            ]
            chunk_results.append(pa.StructArray.from_arrays(columns, fields=fields))
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunk_results)

    # Catalyst would inline a deterministic UDF into any filter on its result, evaluating it twice.
    udf = arrow_udf(annotate_texts, return_type).asNondeterministic()
    return with_struct_fields(
        spread(docs, from_bytes=4 * CHUNK_BYTES),
        udf(expr(TEXT_BYTES)),
        return_type.names,
    )


def filter_with_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter documents by a ``condition`` on the columns that ``operator`` adds, keeping only the input columns."""
    return (
        operator(docs.select(F.struct("*").alias("row"), "text"))
        .where(condition)
        .select("row.*")
    )
