"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources.folder import create_local_df

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es ing".split(),
    "bb": "ch ung ver keit sch ei ü pf tz ge lich ö au zu".split(),
    "cc": "ción ll rr ñ ado ue ja í os ga mente bo ez co".split(),
}


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return create_local_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def collect_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.orderBy("doc_id").collect()]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by repr for a null-safe ordering."""
    return sorted(map(tuple, rows), key=repr)


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def make_prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random text from the syllables of a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_overlapping_docs(
    seed: int, n_docs: int
) -> list[tuple[int | None, str | None]]:
    """Generate documents with shared passages, irregular whitespace, duplicate and null IDs, and null texts."""
    rng = random.Random(seed)
    vocabulary = [
        *"a A b é É x, 日本 1".split(),
        "long" * 3,
        "longer" * 9,
        "longer" * 9 + "s",
        "\x00",
        "\xa0",
    ]
    passages = [rng.choices(vocabulary, k=60) for _ in range(4)] + [["a"] * 60]
    rows = []
    for _ in range(n_docs):
        words = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(50)
            words += rng.choice(passages)[
                start : start + rng.randint(1, 30)
            ] + rng.choices(vocabulary, k=2)
        text = "".join(
            rng.choice([" ", " ", "  ", "\n", "\t", "\r\v\f"]) + word for word in words
        )
        rows.append((rng.randint(-n_docs, n_docs), text))
    return [
        *rows,
        rows[0],
        (None, rows[1][1]),
        (2**62, rows[2][1]),
        (n_docs + 1, None),
        (n_docs + 2, ""),
        (None, None),
    ]
