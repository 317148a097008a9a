"""Queries that run each corpus operator on the full tables in a folder, using the production parameters."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.expressions import column_map, aliased_columns
from cohortlake.llm import pieces
from cohortlake.llm.corpus import read_table, get_surrogate_secret
from cohortlake.llm.decontamination import find_contamination
from cohortlake.llm.language import identify_language, train_language_model
from cohortlake.llm.quality import score_quality, train_quality
from cohortlake.llm.search import build_index, quantize, top_k
from cohortlake.llm.secrets import (
    MODEL_KIND,
    PATTERNS,
    samples_from_corpus,
    scan_secrets,
    train_markov_models,
)
from cohortlake.llm.simhash import find_near_duplicates
from cohortlake.llm.substrings import remove_repeats
from cohortlake.llm.surrogates import replace_personal_data
from cohortlake.llm.toxicity import score_toxicity, train_toxicity


def _in_fold(fold_index: int, num_folds: int) -> str:
    """Return a SQL predicate for membership in the holdout fold. It evaluates to null if ``doc_id`` is null."""
    return f"(crc32(CAST(doc_id AS STRING)) % {num_folds} = {fold_index})"


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets and return per-pattern counts, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    scanned = scan_secrets(docs, train_markov_models(samples_from_corpus(docs)))
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    counts = {
        f"n_{kind}": f"bigint(size(filter(secrets, span -> span.kind = '{kind}')))"
        for kind in PATTERNS
    }
    pattern_spans = format_spans(
        f"filter(secrets, span -> span.kind != '{MODEL_KIND}')"
    )
    return scanned.select(
        "doc_id",
        *aliased_columns(
            **counts,
            base_sha256=f"sha2({pattern_spans}, 256)",
            spans=format_spans("secrets"),
        ),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a digest of the remaining text."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"), window=13)
    normalized_text = r"btrim(regexp_replace(text, r'\s{2,}|[\t-\r]', ' '))"
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        *aliased_columns(kept_sha256=f"sha2({normalized_text}, 256)"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share ten consecutive words with a benchmark item, and locate their longest match."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    summary_columns = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    contamination = find_contamination(docs, benchmark, window=10)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        *summary_columns,
        *aliased_columns(
            longest_match="coalesce(longest_match.words, 0)",
            match_start="longest_match.start",
            match_item_id="longest_match.item_id",
            match_item_start="longest_match.item_start",
        ),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group, using a maximum Hamming distance of 2."""
    groups = find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        *aliased_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    labels = (
        read_table(spark, folder, "labels")
        .filter(f"NOT {held_out}")
        .selectExpr("doc_id", "quality AS label")
    )
    scored = score_quality(docs, train_quality(docs, labels))
    return scored.select(
        "doc_id",
        *aliased_columns(
            held_out=held_out, score="quality", predicted="int(quality >= 0.7)"
        ),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    labels = (
        read_table(spark, folder, "labels")
        .filter(f"NOT {held_out}")
        .selectExpr("doc_id", "toxic AS label")
    )
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        *aliased_columns(
            held_out=held_out, score="toxicity", predicted="int(toxicity >= 0.5)"
        ),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 5 neighbors by inner product for each embedding whose id is divisible by 50."""
    points = quantize(read_table(spark, folder, "embeddings"), scale=256)
    return top_k(build_index(points), points.filter("vec_id % 50 = 0"), k=5)


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document and check that the token ids decode to the original text."""
    encoded = pieces.encode_and_verify(read_table(spark, folder, "documents"))
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in each document with surrogates and return the new text and the surrogate spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    replaced = replace_personal_data(docs, get_surrogate_secret(spark))
    return replaced.withColumns(column_map(n_surrogates="bigint(size(surrogates))"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag out-of-distribution text, holding out 25% of documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_language(
        docs, train_language_model(docs.filter(f"NOT {held_out}"))
    )
    columns = aliased_columns(
        held_out=held_out,
        lang_pred="lang_pred",
        score="lang_score",
        rejected="lang_rejected",
    )
    return predictions.select("doc_id", *columns)
