"""Toxicity scoring by k-nearest neighbours over labelled examples, which are returned as evidence.

Texts are compared by the exact cosine similarity of their full-vocabulary TF-IDF vectors, with
document frequencies from the whole corpus. Abuse is often only a few words in a long text, so terms
associated with toxic labels are boosted (see ``term_weights``). The nearest examples cast
similarity-weighted votes. Isotonic regression, fitted on the leave-one-out votes of the labelled
texts, calibrates the result into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from ticksieve.llm.block_max import BlockMaxIndex, Vectors
from ticksieve.llm.calibration import fit_isotonic
from ticksieve.llm.documents import (
    DOCUMENT_KEY,
    to_binary_labels,
    sample_examples,
    select_texts,
)
from ticksieve.llm.scratch import Materializer, materialize, workspace
from ticksieve.llm.tasks import Columns, map_batches, map_texts
from ticksieve.llm.term_weights import TermCounts, TermWeights, compute_term_weights
from ticksieve.llm.words import lengths_to_offsets, make_list_array

_NEIGHBORS_SCHEMA = (
    "voters array<int>, products array<double>, square double, rare array<long>,"
    " rare_counts array<double>, terms array<string>"
)
_SCORED_SCHEMA = (
    "doc_id long, text_hash long, score double, terms array<string>,"
    " evidence array<struct<doc_id: long, label: int, cosine: double>>"
)
# A term is indicative if its boosted weight is at least this multiple of the weight of the rarest
# unboosted term.
_MIN_INDICATIVE_WEIGHT = 2


@dataclass(frozen=True)
class Settings:
    """Scoring settings. The ``max_`` limits cap the labelled samples, never the vocabulary."""

    neighbours: int = 15
    # Maximum number of labelled texts used to learn term boosts and calibrate the votes.
    max_labelled: int = 100_000
    # Limits on the count and total size of the labelled texts in the broadcast index.
    max_examples: int = 8000
    max_example_bytes: int = 24 * 2**20
    # Maximum number of common terms whose weights are also broadcast. The rest are joined in.
    common_terms: int = 2**20
    emphasis: float = 100.0
    # A vote's weight is its cosine similarity to the power ``sharpness``. For smoothing, a
    # non-toxic pseudo-neighbour is added with weight ``doubt``.
    sharpness: float = 2.0
    doubt: float = 0.1


@dataclass(frozen=True)
class _SearchIndex:
    """The example index, with ``weights`` for the indexed and common ``terms``."""

    index: BlockMaxIndex
    terms: np.ndarray
    weights: np.ndarray
    telling_weight: float
    k: int

    def __call__(self, batch: pa.Array) -> Columns:
        """Find each text's nearest examples. Unindexed terms affect the norm, not the ranking."""
        term_counts = TermCounts.of(batch)
        vocab_indices = _find_sorted_indices(term_counts.hashes, self.terms)
        is_known = vocab_indices[term_counts.vectors.terms] >= 0
        known = term_counts.vectors.where(is_known)
        rare = term_counts.vectors.where(~is_known)
        term_ids = vocab_indices[known.terms]
        queries = Vectors(
            term_ids, known.weights * self.weights[term_ids], known.bounds
        )
        neighbors, cosines = self.index.nearest(queries, self.k)
        squared_norms = queries.squares()
        indicative = known.where(self.weights[term_ids] >= self.telling_weight)
        offsets = np.arange(len(batch) + 1) * self.k
        return {
            "voters": make_list_array(neighbors.ravel(), offsets),
            "products": make_list_array(
                (cosines * np.sqrt(squared_norms)[:, None]).ravel(), offsets
            ),
            "square": squared_norms,
            "rare": make_list_array(term_counts.hashes[rare.terms], rare.bounds),
            "rare_counts": make_list_array(rare.weights, rare.bounds),
            "terms": make_list_array(
                term_counts.words.take(indicative.terms), indicative.bounds
            ),
        }


@dataclass(frozen=True)
class _NeighborVoter:
    """Tallies votes. ``examples`` holds ``doc_id``, ``text_hash`` and ``label`` in index order."""

    examples: pa.Table
    settings: Settings

    def count(
        self, batch: pa.RecordBatch, own_text_votes: bool
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each row's weighted share of toxic votes and the neighbours that voted."""
        neighbors, dot_products = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("voters", "products")
        )
        rows, ranks = np.nonzero(dot_products)
        if not own_text_votes:
            hashes = self.examples["text_hash"].to_numpy()[neighbors[rows, ranks]]
            rows, ranks = np.stack([rows, ranks])[
                :, hashes != batch["text_hash"].to_numpy()[rows]
            ]
        is_top_k = (
            np.arange(len(rows)) - np.searchsorted(rows, rows)
            < self.settings.neighbours
        )
        rows, ranks = rows[is_top_k], ranks[is_top_k]
        cosines = np.minimum(
            dot_products[rows, ranks] / np.sqrt(batch["square"].to_numpy()[rows]), 1
        )
        top_examples = self.examples.select(["doc_id", "label"]).take(
            neighbors[rows, ranks]
        )
        vote_weights = cosines**self.settings.sharpness
        toxic_weights = np.bincount(
            rows, vote_weights * top_examples["label"].to_numpy(), len(batch)
        )
        raw_scores = toxic_weights / (
            np.bincount(rows, vote_weights, len(batch)) + self.settings.doubt
        )
        columns = [
            *(column.combine_chunks() for column in top_examples.columns),
            pa.array(cosines),
        ]
        evidence = pa.StructArray.from_arrays(columns, ["doc_id", "label", "cosine"])
        return raw_scores, make_list_array(
            evidence, np.searchsorted(rows, np.arange(len(batch) + 1))
        )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``score``, ``terms`` and ``evidence`` for each full text.

    ``labels`` has a ``label`` of 0 or 1 per ``doc_id``. Null labels are ignored, and different
    texts that share an id all take its label. ``terms`` lists a text's boosted terms. ``evidence``
    lists its nearest examples, most similar first, with ties broken by the smaller ``text_hash``.

    Every text that shares a term with an example has evidence. Any other text, including a null or
    empty one, gets the score for zero toxic votes. Duplicate rows each count towards document
    frequencies. With no labels every score is 0, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    with workspace(spark, "toxicity") as checkpoint:
        labelled_df = _sample_labelled_docs(docs, labels, settings, checkpoint)
        corpus_df = select_texts(docs).join(
            broadcast(labelled_df), DOCUMENT_KEY, "left"
        )
        weights = compute_term_weights(
            corpus_df.select("text", "label"), settings.emphasis, checkpoint
        )
        examples = checkpoint(
            _vectorize_examples(corpus_df.where("is_example").drop("is_example"))
        )
        search_index, voter = _build_index(examples, weights, settings)
        broadcast_index = spark.sparkContext.broadcast(search_index)
        del search_index
        neighbors_df = map_texts(
            select_texts(docs),
            lambda batch: broadcast_index.value(batch),
            _NEIGHBORS_SCHEMA,
        )
        neighbors_df = checkpoint(
            neighbors_df.withColumn("serial", monotonically_increasing_id())
        )
        broadcast_index.destroy()
        with_norms_df = materialize(
            _with_full_squared_norms(neighbors_df, weights), "neighbours"
        )

        def score_leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield {
                    "raw": voter.count(batch, own_text_votes=False)[0],
                    "label": batch["label"],
                }

        calibration_df = with_norms_df.join(broadcast(labelled_df), DOCUMENT_KEY)
        calibrate = fit_isotonic(
            map_batches(calibration_df, score_leave_one_out, "raw double, label int"),
            0.0,
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            raw_scores, evidence = voter.count(batch, own_text_votes=True)
            passthrough = {name: batch[name] for name in (*DOCUMENT_KEY, "terms")}
            yield {**passthrough, "score": calibrate(raw_scores), "evidence": evidence}

    return map_batches(with_norms_df, score_batches, _SCORED_SCHEMA)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, settings: Settings, checkpoint: Materializer
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``label`` and ``is_example`` for a sample of labelled documents.

    Rows with the same text and label are deduplicated to the smallest ``doc_id``.
    """
    sizes_df = select_texts(docs).select(
        *DOCUMENT_KEY, octet_length("text").alias("size")
    )
    labelled_df = checkpoint(
        sizes_df.join(checkpoint(to_binary_labels(labels)), "doc_id")
    )
    example_key = ["text_hash", "label"]
    sample_df = (
        labelled_df.join(
            broadcast(sample_examples(labelled_df, settings.max_labelled, checkpoint)),
            example_key,
        )
        .groupBy(*example_key, "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sample_df = checkpoint(sample_df)
    eligible_df = sample_df.where(col("size") <= settings.max_example_bytes)
    is_example = (
        F.sum("size").over(Window.orderBy(*example_key)) <= settings.max_example_bytes
    )
    candidates_df = eligible_df.orderBy(*example_key).limit(settings.max_examples)
    flags_df = broadcast(
        candidates_df.select(*example_key, is_example.alias("is_example"))
    )
    return checkpoint(
        sample_df.join(flags_df, example_key, "left").select(
            *DOCUMENT_KEY, "label", "is_example"
        )
    )


def _vectorize_examples(examples: DataFrame) -> DataFrame:
    def count_terms(batch: pa.Array) -> Columns:
        term_counts = TermCounts.of(batch)
        vectors = term_counts.vectors
        terms = term_counts.hashes[vectors.terms]
        return {
            "terms": make_list_array(terms, vectors.bounds),
            "counts": make_list_array(vectors.weights, vectors.bounds),
        }

    deduplicated_df = examples.dropDuplicates(DOCUMENT_KEY)
    return map_texts(
        deduplicated_df, count_terms, "terms array<long>, counts array<double>"
    )


def _build_index(
    examples: DataFrame, weights: TermWeights, settings: Settings
) -> tuple[_SearchIndex, _NeighborVoter]:
    """Build the search index and voter on the driver.

    Collects the examples and the weights of their terms and of the most common terms, all of which
    are bounded by ``settings``.
    """
    is_common = col("documents") * settings.common_terms >= weights.postings
    indexed_terms_df = examples.select(explode("terms").alias("term")).distinct()
    vocabulary_df = (
        indexed_terms_df.withColumn("is_indexed", lit(True))
        .join(weights.table, "term", "full_outer")
        .where(col("is_indexed") | is_common)
        .select("term", coalesce("weight", lit(weights.lone_weight)).alias("weight"))
    )
    terms, term_weights = (
        column.to_numpy() for column in vocabulary_df.toArrow().sort_by("term").columns
    )
    table, vectors = _collect_examples(examples, terms, term_weights)
    pa.default_memory_pool().release_unused()
    # Fetch two extra neighbours: a text can be indexed under both labels, and calibration excludes
    # both self-matches.
    k = settings.neighbours + 2
    index = BlockMaxIndex.build(vectors, len(terms))
    search_index = _SearchIndex(
        index, terms, term_weights, _MIN_INDICATIVE_WEIGHT * weights.lone_weight, k
    )
    return search_index, _NeighborVoter(table, settings)


def _collect_examples(
    examples: DataFrame, terms: np.ndarray, weights: np.ndarray
) -> tuple[pa.Table, Vectors]:
    """Collect the examples' keys, labels and vectors, sorted in tie-breaking order."""
    table = examples.toArrow()
    order = pc.sort_indices(table, [("text_hash", "ascending"), ("label", "ascending")])
    term_ids = _find_sorted_indices(
        pc.list_flatten(table["terms"]).to_numpy(), terms
    ).astype(np.int32)
    vectors = Vectors(
        term_ids,
        pc.list_flatten(table["counts"]).to_numpy() * weights[term_ids],
        lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy()),
    )
    return table.select([*DOCUMENT_KEY, "label"]).take(order), vectors.take(
        order.to_numpy()
    )


def _with_full_squared_norms(
    neighbors_df: DataFrame, weights: TermWeights
) -> DataFrame:
    """Add the rare terms' contribution to each vector's squared norm, ``square``.

    Only rare terms are joined, so the join has no hot keys.
    """
    rare_terms_df = neighbors_df.select(
        "serial", inline(arrays_zip("rare", "rare_counts"))
    )
    weight = col("rare_counts") * coalesce("weight", lit(weights.lone_weight))
    rare_norms_df = (
        rare_terms_df.join(weights.table, col("rare") == col("term"), "left")
        .groupBy("serial")
        .agg(F.sum(weight * weight).alias("rest"))
    )
    squared_norm = (col("square") + coalesce("rest", lit(0.0))).alias("square")
    joined_df = neighbors_df.join(rare_norms_df, "serial", "left")
    return joined_df.select(*DOCUMENT_KEY, "voters", "products", squared_norm, "terms")


def _find_sorted_indices(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each of ``values`` in ``sorted_values``, or -1 if it is absent."""
    if len(sorted_values) == 0:
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)
