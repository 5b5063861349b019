"""Shared helpers for document tables: text selection, sampling, filtering and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from ticksieve.llm.scratch import Materializer
from ticksieve.operators.joins import Lookup

# Composite key that identifies a document even if its id is null or shared by different texts.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key_columns() -> list[Column]:
    """Return the column expressions that compute ``DOCUMENT_KEY`` from a document table."""
    return [col("doc_id").cast("long"), xxhash64(sanitize_text()).alias("text_hash")]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and a non-null ``text``."""
    return docs.select(*document_key_columns(), sanitize_text().alias("text"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``DOCUMENT_KEY``, preserving all columns."""
    lookup = Lookup(rejected.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY)
    return lookup.join(_pack_rows(docs), "left_anti").select("row.*")


def deduplicate_by_key(docs: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``DOCUMENT_KEY`` in ``duplicate_keys``."""
    lookup = Lookup(duplicate_keys.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY)
    return (
        lookup.join(_pack_rows(docs), "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"), *document_key_columns())


def to_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(
        F.max((col("label") > 0).cast("int")).alias("label")
    )


def sample_examples(
    labelled: DataFrame,
    max_rows: int,
    materializer: Materializer,
    balanced: bool = False,
) -> DataFrame:
    """Sample at most ``max_rows`` distinct (``text_hash``, ``label``) pairs.

    Sampling is by text hash, so it is independent of ids and row order. If ``balanced``, labels
    are sampled in roughly equal numbers, and all examples of a rare label are included.
    """
    candidates = labelled.select("text_hash", "label").distinct()
    sort_key = F.abs(col("text_hash").cast("double"))
    if balanced:
        candidates = candidates.join(
            materializer(candidates.groupBy("label").count()), "label"
        )
        sort_key = sort_key * col("count")
    sample = candidates.orderBy(sort_key, "text_hash", "label").limit(max_rows)
    return materializer(sample.select("text_hash", "label"))


def join_example_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return ``text_hash``, ``label`` and ``text`` for each row of a ``sample_examples`` result.

    The sample is bounded in size, so it is safe to broadcast. Duplicate texts are dropped.
    """
    matched = select_texts(docs).drop("doc_id").join(broadcast(sample), "text_hash")
    return matched.dropDuplicates(["text_hash", "label"])
