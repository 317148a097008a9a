"""Sampling of training data with a guaranteed size bound, independent of input partitioning."""

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from cohortlake.functions.expressions import aliased_columns
from cohortlake.llm.batches import TEXT_BYTES
from cohortlake.operators.joins import lookup_join
from cohortlake.sources.scratch import materialize

Model = TypeVar("Model")


def bounded_sample(
    docs: DataFrame,
    max_rows: int,
    max_bytes: int,
    *,
    label: str = "0",
    stratum: str = "0",
) -> DataFrame:
    """Sample distinct labelled texts by hash, up to ``max_rows`` rows and ``max_bytes`` of text per stratum.

    Returns ``stratum``, ``label``, the full ``text`` as bytes, and ``draw``, a pseudorandom sort key. Texts are
    deduplicated so that heavily repeated ones can't dominate the sample. Only hashes and sizes are ranked.
    """
    rows = docs.select(*aliased_columns(stratum=stratum, label=label, text=TEXT_BYTES))
    rows = rows.withColumn("draw", xxhash64("stratum", "label", "text"))
    window_spec = "OVER (PARTITION BY stratum ORDER BY draw ROWS UNBOUNDED PRECEDING)"
    sizes = (
        rows.selectExpr("stratum", "draw", "length(text) AS size")
        .filter(f"size <= {max_bytes}")
        .distinct()
    )
    sizes = materialize(sizes, "draws")
    # Hashes are uniform, so this filter limits each stratum's window partition to about 2 * max_rows rows.
    is_candidate = f"(draw / pow(2, 64) + 0.5) * count <= {2 * max_rows + 100}"
    sampled = (
        lookup_join(sizes, sizes.groupBy("stratum").count(), "stratum")
        .filter(is_candidate)
        .withColumn("place", expr(f"row_number() {window_spec}"))
        .filter(f"place <= {max_rows}")
        .withColumn("bytes_so_far", expr(f"sum(size) {window_spec}"))
        .filter(f"bytes_so_far <= {max_bytes}")
    )
    return rows.join(broadcast(sampled.select("draw")), "draw", "left_semi").distinct()


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a ``bounded_sample`` of the documents that appear in ``labels`` (``doc_id``, ``label``).

    Rows with a null id or label are ignored, and multiple labels for the same document are averaged.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="avg(CAST(label AS DOUBLE))"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(broadcast(doc_labels), "doc_id")
    return bounded_sample(labelled_docs, max_rows, max_bytes, label="label")


def fit_on_sample(
    sample: DataFrame, fit: Callable[[list[bytes], list[float]], Model]
) -> Model:
    """Fit a sequential learner on ``sample_labelled_docs`` output in ``draw`` order. Only the model is collected."""

    def fit_rows(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("draw")
        return pa.table(
            {
                "model": [
                    cloudpickle.dumps(
                        fit(rows["text"].to_pylist(), rows["label"].to_pylist())
                    )
                ]
            }
        )

    fitted = sample.groupBy("stratum").applyInArrow(fit_rows, "model binary").collect()
    return cloudpickle.loads(fitted[0].model) if fitted else fit([], [])
