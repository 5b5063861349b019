import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)
from ticksieve.llm import block_max, queries
from ticksieve.llm.block_max import BlockMaxIndex, Vectors
from ticksieve.llm.toxicity import Settings, score_toxicity
from ticksieve.llm.words import lengths_to_offsets

# Nonsense words used as placeholders for insults.
INSULTS = ["grobnik", "zorfle", "wumpish", "klaxor"]


def make_rows_with_insults(count: int) -> list[tuple[int, str]]:
    """Return (doc_id, text) rows in which every fourth document ends with three insults."""
    return [
        (
            n,
            " ".join(
                [
                    generate_text(n, 100),
                    *random.Random(n).choices(INSULTS, k=0 if n % 4 else 3),
                ]
            ),
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def sparse_vectors():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.08)
    dense = dense[dense.any(axis=1)]
    dense = dense[np.argsort(dense.argmax(axis=1), kind="stable")]
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


def to_sparse_vectors(dense: np.ndarray) -> Vectors:
    return Vectors(
        np.nonzero(dense)[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )


@pytest.mark.parametrize("long_lists", [0, 20, 40])
def test_block_max_search_is_exact_and_skips_blocks(
    sparse_vectors, monkeypatch, long_lists
):
    def score_spy(self, block, weights, partial):
        scored_counts.append(len(weights))
        return original_score(self, block, weights, partial)

    scored_counts = []
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(BlockMaxIndex, "_score", score_spy)
    monkeypatch.setattr(block_max, "_MAX_LONG_LISTS", long_lists)
    index = BlockMaxIndex.build(to_sparse_vectors(sparse_vectors), 41)
    query_vectors = sparse_vectors[::20]
    cosines = (query_vectors @ sparse_vectors.T).round(10)
    neighbor_ids, top_scores = index.nearest(to_sparse_vectors(query_vectors), k=5)
    assert (neighbor_ids == np.argsort(-cosines, kind="stable")[:, :5]).all()
    assert top_scores == pytest.approx(np.take_along_axis(cosines, neighbor_ids, 1))
    assert sum(scored_counts) < len(query_vectors) * len(index.blocks)
    assert not index.nearest(to_sparse_vectors(np.eye(41)[40:]), k=5)[1].any()


def dense_vectors(rows: list[tuple[int, str]], labels: dict[int, int]) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors over the full vocabulary.

    Each term is boosted according to the Wilson lower bound of its toxicity rate.
    """
    word_counts = [Counter(re.findall(r"\w+", text.lower())) for _, text in rows]
    counts = np.array(
        [
            [counter[word] for counter in word_counts]
            for word in set().union(*word_counts)
        ]
    ).T
    has_term = counts > 0
    n_labeled = has_term[list(labels)].sum(axis=0)
    n_toxic = has_term[[n for n in labels if labels[n]]].sum(axis=0)
    margin = np.sqrt(n_toxic * (n_labeled - n_toxic) / np.maximum(n_labeled, 1) + 2.25)
    base_rate = np.mean(list(labels.values()))
    excess_rate = np.maximum(
        (n_toxic + 4.5 - 3 * margin) / (n_labeled + 9) - base_rate, 0
    ) / (1 - base_rate)
    idf = 1 + np.log((1 + len(rows)) / (1 + has_term.sum(axis=0)))
    vectors = (
        (has_term + np.log(np.maximum(counts, 1))) * idf * (1 + 100 * excess_rate**2)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_evidence_matches_dense_cosine_neighbors_including_ties(spark):
    rows = make_rows_with_insults(150)
    # Distinct texts with identical vectors, so they tie as nearest neighbors.
    rows[1:30] = [(n, rows[0][1] + "!" * n) for n in range(1, 30)]
    labels = {n: int(n % 4 == 0) for n in range(100)}
    docs_df = documents(spark, rows)
    settings = Settings(common_terms=4000)
    scored_rows = score_toxicity(
        docs_df, make_labels_df(spark, labels.items()), settings
    ).collect()
    hashes = {row.doc_id: row.text_hash for row in scored_rows}
    vectors = dense_vectors(rows, labels)
    raw_scores = []
    for row in scored_rows:
        cosines = vectors @ vectors[row.doc_id]
        neighbor_ids = sorted(
            labels, key=lambda n: (-round(cosines[n], 10), hashes[n])
        )[:15]
        assert [neighbor[:2] for neighbor in row.evidence] == [
            (n, labels[n]) for n in neighbor_ids
        ]
        assert [neighbor.cosine for neighbor in row.evidence] == pytest.approx(
            cosines[neighbor_ids]
        )
        vote_weights = cosines[neighbor_ids] ** 2
        raw_scores.append(
            round(
                vote_weights
                @ [labels[n] for n in neighbor_ids]
                / (vote_weights.sum() + 0.1),
                8,
            )
        )
    assert (
        np.diff([row.score for _, row in sorted(zip(raw_scores, scored_rows))]) > -1e-6
    ).all()


def test_flags_insults_with_evidence_even_at_end_of_long_text(spark):
    rows = [
        *make_rows_with_insults(200),
        (300, f"{generate_text(0, 50_000)} Zorfle, KLAXOR!"),
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(160)] + [
        (0, 1),
        (161, None),
        (None, 1),
    ]
    scored_rows = score_toxicity(
        documents(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert sort_rows([row.doc_id] for row in scored_rows) == sort_rows(
        [row[0]] for row in rows
    )
    flagged_rows = [row for row in scored_rows if row.score >= 0.3]
    assert {row.doc_id for row in flagged_rows} == {*range(0, 200, 4), 300}
    for row in flagged_rows:
        assert set(row.terms) & set(INSULTS)
        assert row.evidence[0].label == 1 and row.evidence[0].doc_id < 160
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_examples_respect_count_and_byte_limits(spark):
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    docs_df = documents(
        spark,
        [(0, f"{generate_text(0, 100)} " * 5000), *make_rows_with_insults(400)[1:]],
    )
    scored_df = score_toxicity(
        docs_df, labels_df, Settings(max_examples=398, max_example_bytes=2**20)
    )
    neighbor_ids = {
        neighbor.doc_id for row in scored_df.collect() for neighbor in row.evidence
    }
    assert len(neighbor_ids) == 398 and 0 not in neighbor_ids


def test_empty_labels_and_empty_documents(spark):
    unlabeled_df = score_toxicity(
        documents(spark, make_rows_with_insults(3)), make_labels_df(spark, [])
    )
    assert [(row.score, row.evidence) for row in unlabeled_df.collect()] == [
        (0, [])
    ] * 3
    assert score_toxicity(
        documents(spark, []), make_labels_df(spark, [(1, 1)])
    ).isEmpty()


def test_held_out_accuracy_on_recorded_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels_df = queries.table(spark, corpus_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, corpus_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.03
