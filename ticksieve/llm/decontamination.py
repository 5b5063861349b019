"""Detect benchmark contamination in training documents using a positional index."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from ticksieve.llm.documents import DOCUMENT_KEY, sanitize_text
from ticksieve.llm.positional_index import MATCH_SCHEMA, Phrases, PositionalIndex
from ticksieve.llm.scratch import Materializer, materialize, workspace
from ticksieve.llm.tasks import split_batches
from ticksieve.operators.joins import union_all
from ticksieve.sources.storage import temporary_folder

_DOCUMENT_KEY = ["shard", "slot"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs`` and run ``search_contamination`` on it."""
    with temporary_folder(docs.sparkSession, "positional-index") as folder:
        index = PositionalIndex.build(docs, f"{folder.path}/postings")
        return search_contamination(index, benchmark, window, slop)


def search_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2**20,
    pass_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return each indexed document's overlap with the ``text`` of the ``benchmark`` items.

    Every ``window`` consecutive words of an item form a search phrase; a shorter item is a single
    phrase. The result has ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (the number of matched
    words), ``items`` (the distinct matching ``item_id``s, as sorted strings) and ``spans`` (the
    merged matches, as word offsets). Null and empty texts match nothing. An item with a null id
    counts towards the matches but is omitted from ``items``, and rows with the same id are treated
    as one item. An empty index returns an empty result.

    The benchmark can be of any size. Each pass over the index handles about ``pass_bytes`` of it,
    which tasks process in blocks of ``block_bytes``.
    """
    spark = benchmark.sparkSession
    with workspace(spark, "contamination") as materializer:
        items = materializer(
            benchmark.select(
                col("item_id").cast("string"), sanitize_text().alias("text")
            )
            .where("text != ''")
            .distinct()
            .withColumn("query", monotonically_increasing_id())
        )
        passes = _iter_phrase_passes(items, window, block_bytes, pass_bytes)
        pass_matches = [
            materializer(index.search(blocks, slop)) for blocks in passes if blocks
        ]
        matches = (
            union_all(pass_matches)
            if pass_matches
            else spark.createDataFrame([], MATCH_SCHEMA)
        )
        hits = _aggregate_matches(
            matches, items.select("query", "item_id"), materializer
        )
        result = index.documents().join(hits, _DOCUMENT_KEY, "left")
        return materialize(
            result.select(
                *DOCUMENT_KEY,
                "n_words",
                coalesce("n_hit", lit(0)).alias("n_hit"),
                coalesce("items", array()).alias("items"),
                coalesce("spans", array()).alias("spans"),
            ),
            "contamination",
        )


def _iter_phrase_passes(
    items: DataFrame, window: int, block_bytes: int, pass_bytes: int
) -> Iterator[list[Phrases]]:
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_passes = -(-total_bytes // pass_bytes)
    for pass_index in range(n_passes):
        pass_items = items.where(
            pmod(xxhash64("query"), lit(n_passes)) == pass_index
        ).toArrow()
        blocks = (
            Phrases.windows(block["query"], block["text"], window)
            for block in split_batches(
                pass_items.combine_chunks().to_batches(), block_bytes
            )
        )
        yield [block for block in blocks if len(block.words.codes)]


def _aggregate_matches(
    matches: DataFrame, item_ids: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the matched word count, item ids and merged spans of each document with a match."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end", "query")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > prev_max_end, lit(True))
    spans = (
        matches.join(item_ids, "query")
        .withColumn("opens", is_new_span.cast("int"))
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("items"),
        )
    )
    return materializer(
        spans.groupBy(*_DOCUMENT_KEY).agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            array_sort(array_distinct(flatten(collect_list("items")))).alias("items"),
            array_sort(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
