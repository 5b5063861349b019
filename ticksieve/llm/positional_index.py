"""A positional inverted index of a corpus, stored as a Parquet table, with phrase search.

The index is partitioned by document: a *shard* covers a few megabytes of text and has one row per
term with that term's positions. Building it therefore needs no shuffle, and frequent terms cause no
skew. A search reads only the rows for its query terms and, within each shard, intersects each
phrase's posting lists from the rarest term to the most frequent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, posexplode

from ticksieve.llm.documents import select_texts
from ticksieve.llm.scratch import write_table
from ticksieve.llm.tasks import Columns, map_batches, map_groups, split_batches
from ticksieve.llm.words import (
    ALPHANUMERIC_LOWERCASE_TABLE,
    TokenizedBatch,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    make_string_array,
    text_bytes,
)

SHARD_BYTES = 12 * 2**20
MATCH_SCHEMA = "shard long, slot int, query long, start long, end long"

# The last row of each shard has a null term and lists the shard's documents.
_SCHEMA = (
    "shard long, term string, positions binary,"
    " documents array<struct<doc_id: long, text_hash: long, n_words: long>>"
)
_HAS_DOCUMENTS = "documents IS NOT NULL"
_CANDIDATES_PER_STEP = 1_000_000
_NO_TERM = -1


@dataclass(frozen=True)
class Phrases:
    """A batch of tokenized queries, in which each window of ``width`` words is a phrase."""

    words: TokenizedBatch
    queries: np.ndarray
    width: int

    @classmethod
    def windows(
        cls, query_ids: Sequence[int], query_texts: Sequence[str], width: int
    ) -> "Phrases":
        """Build sliding windows of ``width`` words. A shorter, non-empty text is one phrase."""
        words = split_words(
            pa.array(query_texts, pa.string()), ALPHANUMERIC_LOWERCASE_TABLE
        )
        return cls(words, np.array(query_ids, np.int64), width)

    def spelt_out(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's query id and its row of vocabulary indices, padded with -1."""
        words = self.words
        counts = np.maximum(words.counts - self.width + 1, np.minimum(words.counts, 1))
        positions = concat_ranges(words.bounds[:-1], counts)[:, None] + np.arange(
            self.width
        )
        in_bounds = positions < np.repeat(words.bounds[1:], counts)[:, None]
        terms = np.full(positions.shape, _NO_TERM, np.int32)
        terms[in_bounds] = words.codes[positions[in_bounds]]
        return np.repeat(self.queries, counts), terms


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index backed by a Parquet table.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
    ) -> "PositionalIndex":
        """Index the full text of each document and write the index to the new folder ``path``."""

        def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            partition_id = TaskContext.get().partitionId()
            for batch_index, batch in enumerate(split_batches(batches, shard_bytes)):
                yield from _build_shard_rows(partition_id << 32 | batch_index, batch)

        return cls(
            write_table(map_batches(select_texts(docs), index_partition, _SCHEMA), path)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``n_words``, keyed by ``shard`` and ``slot``."""
        exploded_df = self.table.where(_HAS_DOCUMENTS).select(
            "shard", posexplode("documents")
        )
        return exploded_df.select("shard", col("pos").alias("slot"), "col.*")

    def search(self, phrase_batches: Sequence[Phrases], slop: int = 0) -> DataFrame:
        """Return the word spans ``[start, end)`` that match a phrase of each ``query``.

        Overlapping matches of the same query are merged. ``slop`` is how far each word may be from
        its expected position relative to the phrase's rarest term in the shard. The index is
        scanned and shuffled once; each shard's task then processes ``phrase_batches`` in order.
        The batches are broadcast to every task, so the caller must bound their size.
        """
        spark = self.table.sparkSession
        terms = pa.chunked_array(
            [batch.words.vocabulary for batch in phrase_batches]
        ).unique()
        terms_df = spark.createDataFrame(pa.table({"wanted": terms}))
        joined_df = self.table.join(
            broadcast(terms_df), col("term") == col("wanted"), "left"
        )
        filtered_df = joined_df.where(f"wanted IS NOT NULL OR {_HAS_DOCUMENTS}").drop(
            "wanted"
        )
        broadcast_batches = spark.sparkContext.broadcast(list(phrase_batches))

        def search_shard(rows: pa.Table) -> Columns:
            results = [
                _ShardPostings(rows, batch).search(slop)
                for batch in broadcast_batches.value
            ]
            return {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }

        return map_groups(filtered_df, "shard", search_shard, MATCH_SCHEMA)


def _build_shard_rows(shard_id: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    words = _tokenize_shard(batch)
    yield {
        "shard": np.full(len(words.vocabulary), shard_id),
        "term": words.vocabulary,
        "positions": _positions_by_term(words),
        "documents": pa.nulls(len(words.vocabulary)),
    }
    key_columns = (batch[name].to_pylist() for name in ("doc_id", "text_hash"))
    documents = list(zip(*key_columns, words.counts.tolist()))
    yield {
        "shard": [shard_id],
        "term": [None],
        "positions": [None],
        "documents": [documents],
    }


def _tokenize_shard(batch: pa.RecordBatch) -> TokenizedBatch:
    """Tokenize a shard in chunks, since tokenizing uses over ten times the text size in memory."""
    chunks = [
        split_words(chunk["text"], ALPHANUMERIC_LOWERCASE_TABLE)
        for chunk in split_batches([batch])
    ]
    encoded = [
        pa.DictionaryArray.from_arrays(chunk.codes, chunk.vocabulary)
        for chunk in chunks
    ]
    unified = pa.chunked_array(encoded).unify_dictionaries().combine_chunks()
    counts = np.concatenate([chunk.counts for chunk in chunks])
    return TokenizedBatch(
        unified.indices.to_numpy(), unified.dictionary, lengths_to_offsets(counts)
    )


def _positions_by_term(words: TokenizedBatch) -> pa.Array:
    """Return each term's positions in ascending order, packed as 32-bit integers."""
    postings = np.left_shift(words.codes, 32, dtype=np.int64)
    postings |= np.arange(len(postings), dtype=np.int32)
    postings.sort()
    offsets = np.searchsorted(postings, np.arange(len(words.vocabulary) + 1) << 32)
    return make_string_array(postings.astype("<i4"), offsets * 4, pa.binary())


class _ShardPostings:
    """One shard's posting lists for the terms in a batch of phrases."""

    def __init__(self, rows: pa.Table, phrases: Phrases):
        self.number = rows["shard"][0].as_py()
        self.queries, self.terms = phrases.spelt_out()
        vocabulary = phrases.words.vocabulary
        documents = rows["documents"].drop_null().combine_chunks().flatten()
        self.bounds = lengths_to_offsets(documents.field("n_words").to_numpy())
        rows = rows.filter(pc.is_in(rows["term"], vocabulary))
        terms = pc.index_in(rows["term"], vocabulary).to_numpy().astype(np.int64)
        order = np.argsort(terms)
        data, offsets = text_bytes(rows["positions"].take(order).combine_chunks())
        # Pack (term, position) into one sorted array, so any lookup is a single binary search.
        postings = np.repeat(terms[order], np.diff(offsets) // 4) << 32 | data.view(
            "<i4"
        )
        self.postings = np.append(postings, np.iinfo(np.int64).max)
        self.firsts = np.searchsorted(postings, np.arange(len(vocabulary) + 1) << 32)

    def search(self, slop: int) -> Columns:
        terms = self.terms
        counts = np.where(
            terms == _NO_TERM, np.iinfo(np.int64).max, np.diff(self.firsts)[terms]
        )
        rarest_first = np.argsort(counts, axis=1, kind="stable")
        n_candidates = counts.min(axis=1)
        steps = np.cumsum(n_candidates) // _CANDIDATES_PER_STEP
        matches = [np.zeros((4, 0), np.int64)]
        for step in np.unique(steps[n_candidates > 0]):
            phrase_ids = np.flatnonzero((steps == step) & (n_candidates > 0))
            matches.append(
                _merge_overlapping_matches(
                    self._intersect(
                        phrase_ids, n_candidates[phrase_ids], rarest_first, slop
                    )
                )
            )
        queries, slots, starts, ends = _merge_overlapping_matches(np.hstack(matches))
        return {
            "shard": np.full(len(slots), self.number),
            "slot": slots,
            "query": queries,
            "start": starts - self.bounds[slots],
            "end": ends - self.bounds[slots],
        }

    def _intersect(
        self,
        phrase_ids: np.ndarray,
        counts: np.ndarray,
        rarest_first: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Return the query, slot, start and end of each match of the given phrases."""
        terms = self.terms
        anchors = terms[phrase_ids, rarest_first[phrase_ids, 0]]
        positions = (
            self.postings[concat_ranges(self.firsts[anchors], counts)] & 0xFFFFFFFF
        )
        phrases = np.repeat(phrase_ids, counts)
        slots = np.searchsorted(self.bounds, positions, "right") - 1
        candidates = np.stack(
            [
                phrases,
                slots,
                positions - rarest_first[phrases, 0],
                positions,
                positions + 1,
            ]
        )
        for rank in range(1, terms.shape[1]):
            phrases, slots, phrase_starts, starts, ends = candidates
            offsets = rarest_first[phrases, rank]
            term = terms[phrases, offsets].astype(np.int64)
            low = np.maximum(phrase_starts + offsets - slop, self.bounds[slots])
            high = np.minimum(
                phrase_starts + offsets + slop, self.bounds[slots + 1] - 1
            )
            next_posting = self.postings[
                np.searchsorted(self.postings, term << 32 | low)
            ]
            is_match = (term != _NO_TERM) & (next_posting <= (term << 32) + high)
            position = next_posting & 0xFFFFFFFF
            np.minimum(starts, position, out=starts, where=is_match)
            np.maximum(ends, position + 1, out=ends, where=is_match)
            candidates = candidates[:, is_match | (term == _NO_TERM)]
        return np.stack(
            [self.queries[candidates[0]], candidates[1], candidates[3], candidates[4]]
        )


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent matches of the same query in the same document."""
    if matches.shape[1] == 0:
        return matches
    queries, slots, starts, ends = matches[:, np.lexsort((matches[2], matches[0]))]
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (queries[1:] != queries[:-1]) | (slots[1:] != slots[:-1])
    group_offsets = np.cumsum(is_new_span) << 32
    is_new_span[1:] |= (starts + group_offsets)[1:] > np.maximum.accumulate(
        ends + group_offsets
    )[:-1]
    indices = np.flatnonzero(is_new_span)
    merged = [
        queries[indices],
        slots[indices],
        starts[indices],
        np.maximum.reduceat(ends, indices),
    ]
    return np.stack(merged)
