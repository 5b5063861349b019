"""Weight each term in a corpus by its inverse document frequency (IDF), boosted by labels."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, log, sqrt, when

from ticksieve.llm.block_max import Vectors
from ticksieve.llm.scratch import Materializer
from ticksieve.llm.tasks import BATCH_BYTES, Columns, map_batches, split_batches
from ticksieve.llm.words import ALPHANUMERIC_LOWERCASE_TABLE, split_words

# The z-score for the Wilson lower bound on a term's positive rate.
_WILSON_Z = 3.0


@dataclass(frozen=True)
class TermCounts:
    """A batch's distinct ``words``, their 64-bit ``hashes``, and a term vector for each text.

    ``vectors`` uses sublinear term frequency: a word occurring ``n`` times has weight ``1 + ln n``.
    """

    words: pa.Array
    hashes: np.ndarray
    vectors: Vectors

    @classmethod
    def of(cls, texts: pa.Array) -> "TermCounts":
        words = split_words(texts, ALPHANUMERIC_LOWERCASE_TABLE)
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        doc_term_pairs, counts = np.unique(
            words.owners() << 32 | words.codes, return_counts=True
        )
        offsets = np.searchsorted(doc_term_pairs >> 32, np.arange(len(texts) + 1))
        vectors = Vectors(doc_term_pairs & 0xFFFFFFFF, 1 + np.log(counts), offsets)
        return cls(words.vocabulary, hashes.view(np.int64), vectors)


@dataclass(frozen=True)
class TermWeights:
    """A ``table`` of each ``term``, its document frequency (``documents``) and its ``weight``.

    Terms that occur in only one document are omitted unless it is positive; omitted terms have
    weight ``lone_weight``. ``postings`` is the sum of the document frequencies of all terms.
    """

    table: DataFrame
    lone_weight: float
    postings: int


def compute_term_weights(
    df: DataFrame, emphasis: float, materializer: Materializer
) -> TermWeights:
    """Compute term weights from the ``text`` and ``label`` (0, 1 or null) columns of ``df``.

    The IDF is multiplied by ``1 + emphasis * gain ** 2``. The gain goes from 0 to 1 as the Wilson
    lower bound on a term's positive rate, among the labelled texts that contain it, goes from the
    base rate across all labelled texts to 1.
    """
    count_cols = ("documents", "labelled", "positive")
    partial_df = map_batches(
        df, _count, ", ".join(f"{name} long" for name in ("term", *count_cols))
    )
    totals_df = materializer(
        partial_df.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    )
    corpus_aggs = (F.max(when(isnull("term"), col(name))) for name in count_cols)
    n_documents, n_labelled, n_positive, n_postings = (
        count or 0 for count in totals_df.agg(*corpus_aggs, F.sum("documents")).first()
    )
    weight = 1 + log((1 + n_documents) / (1 + col("documents")))
    if 0 < n_positive < n_labelled:
        base_rate = n_positive / n_labelled
        gain = greatest(_wilson_lower_bound() - base_rate, lit(0.0)) / (1 - base_rate)
        weight *= 1 + emphasis * gain**2
    terms_df = totals_df.where("term IS NOT NULL AND (documents > 1 OR positive > 0)")
    weights_df = terms_df.select("term", "documents", weight.alias("weight"))
    return TermWeights(weights_df, 1 + math.log((1 + n_documents) / 2), n_postings)


def _wilson_lower_bound() -> Column:
    """Return the lower bound of the Wilson score interval for a term's positive rate."""
    labelled = col("labelled")
    positive = col("positive")
    variance = (
        positive * (labelled - positive) / greatest(labelled, lit(1)) + _WILSON_Z**2 / 4
    )
    return (positive + _WILSON_Z**2 / 2 - _WILSON_Z * sqrt(variance)) / (
        labelled + _WILSON_Z**2
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each batch's document counts per term, plus the batch totals under a null term."""
    for batch in split_batches(batches, 4 * BATCH_BYTES):
        term_counts = TermCounts.of(batch["text"])
        labels = batch["label"].fill_null(-1).to_numpy()
        masks = {
            "documents": labels >= -1,
            "labelled": labels >= 0,
            "positive": labels == 1,
        }
        terms, doc_indices = term_counts.vectors.terms, term_counts.vectors.owners()
        doc_frequencies = {
            name: np.bincount(
                terms[mask[doc_indices]], minlength=len(term_counts.hashes)
            )
            for name, mask in masks.items()
        }
        yield {"term": term_counts.hashes, **doc_frequencies}
        yield {"term": [None], **{name: [mask.sum()] for name, mask in masks.items()}}
