"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "text_hash",
    "row",
    "label",
    "score",
    "length",
    "n_words",
    "_salt",
    "shard",
    "votes",
)
SYLLABLES = "ba be di do fu ga ki lo mu na pe ra si tu"


def generate_text(seed: int, n_words: int, syllables: str = SYLLABLES) -> str:
    """Generate text from random pseudo-words, with five sentences per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return null, empty, very long and special-character texts, duplicates, and a null id."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "İstanbul ΣΊΣΥΦΟΣ 𝒳 😀 \x00 <|endoftext|>\r\n",
        "x" * 50_000,
        generate_text(first_id, 60_000),
    ]
    duplicate_row = (first_id + 50, generate_text(first_id + 1, 80))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 50, generate_text(first_id + 2, 80)),
        (None, generate_text(first_id + 3, 80)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Build a partitioned DataFrame from ``rows``, with extra columns to expose name collisions."""
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).coalesce(partitions)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
