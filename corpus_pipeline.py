"""Preprocess raw documents into token IDs for language model training.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve the input columns. See the operators' docstrings for how null, empty and
duplicate rows are handled; every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cohortlake.llm.corpus import read_table, get_surrogate_secret
from cohortlake.llm.decontamination import decontaminate
from cohortlake.llm.language import drop_rejected, train_language_model
from cohortlake.llm.pieces import encode_and_verify
from cohortlake.llm.simhash import drop_near_duplicates
from cohortlake.llm.surrogates import replace_personal_data
from cohortlake.sources.files import FileSystemClient
from cohortlake.sources.scratch import scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column."""
    return drop_rejected(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` if present. No rows are dropped."""
    masked_docs = replace_personal_data(docs, get_surrogate_secret(spark), spans=None)
    if "n_chars" in docs.columns:
        masked_docs = masked_docs.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return masked_docs


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and ``round_trip``, which flags whether the IDs decode to the original text."""
    return encode_and_verify(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the shared scratch folder and read back.

    Each intermediate result is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "pipeline")
    previous_folder = None
    for name, stage in STAGES:
        folder = FileSystemClient(spark, scratch_dir).temporary_folder(
            scratch_dir, name
        )
        path = f"{folder.path}/documents"
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(path)
        previous_folder = folder
    return docs
