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
from ticksieve.llm import queries
from ticksieve.llm.calibration import fit_isotonic
from ticksieve.llm.quality_classifier import (
    FourierFeatures,
    extract_features,
    fit_quality_classifier,
    score_quality,
)
from ticksieve.llm.quality_rules import Rule, fit_label_model, evaluate_quality

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_low_quality_text(seed: int) -> str:
    """Generate text with one of four quality defects, selected by the seed."""
    words = generate_text(seed, 120).split()
    corrupted_variants = [
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:3] * 40),
    ]
    return corrupted_variants[seed % 4]


def make_mixed_quality_rows(count: int) -> list[tuple[int, str]]:
    """Return (doc_id, text) rows in which every fifth document is low quality."""
    return [
        (n, generate_low_quality_text(n) if n % 5 == 0 else generate_text(n, 60 + n))
        for n in range(count)
    ]


def reference_base_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_and_low_quality_documents_are_rejected(spark):
    half_repeated = "a b c d e " * 5 + generate_text(1, 25)
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated + " a b c",
    ]
    boundary_texts.append("x\n\nx\nx \n \n ")
    rows = [
        *make_mixed_quality_rows(100),
        *enumerate(boundary_texts, 500),
        *make_edge_case_rows(),
    ]
    evaluated_rows = evaluate_quality(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, *(row[name] for name in BASE_METRIC_COLUMNS))
        for row in evaluated_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_base_metrics(text)) for doc_id, text in rows
    )
    kept_ids = {row.doc_id for row in evaluated_rows if row.kept}
    assert kept_ids & set(range(100)) == {n for n in range(100) if n % 5}
    assert not any(row.kept for row in evaluated_rows if row.base_failed)


def test_single_failed_rule_does_not_reject_good_document(spark):
    text_with_prices = (
        generate_text(7, 100) + " " + " ".join(f"${n}." for n in range(12))
    )
    evaluated_df = evaluate_quality(
        documents(spark, [*make_mixed_quality_rows(60), (99, text_with_prices)])
    )
    row = evaluated_df.where("doc_id = 99").first()
    assert -1 in row.votes and row.kept


def test_keeps_all_documents_in_clean_corpus(spark):
    rows = [(n, generate_text(n, 50 + 7 * n)) for n in range(60)]
    assert evaluate_quality(documents(spark, rows)).where("NOT kept").isEmpty()


def test_label_model_estimates_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.55])
    votes = (
        np.where(rng.random((len(true_labels), 4)) < accuracies, 1, -1)
        * true_labels[:, None]
    )
    votes *= rng.random(votes.shape) < 0.8
    votes_df = spark.createDataFrame(
        [(row,) for row in votes.tolist()], "votes array<int>"
    )
    model = fit_label_model(
        votes_df, [Rule(f"rule{n}", "false", "true") for n in range(4)]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.04)
    assert model.good_share == pytest.approx(0.7, abs=0.04)


def test_posterior_matches_row_wise_expectation_maximization(spark):
    votes = np.random.default_rng(1).choice([-1, 0, 1], (200, 3), p=[0.2, 0.3, 0.5])
    vote_prior = np.array([[0.6, 0.3, 0.1], [0.02, 0.18, 0.8]])
    class_priors, likelihoods = np.array([0.2, 0.8]), [vote_prior] * 3
    for _ in range(6):
        joint = [
            class_priors * np.prod([likelihoods[n][:, row[n] + 1] for n in range(3)], 0)
            for row in votes
        ]
        posteriors = np.array([probs / probs.sum() for probs in joint])
        totals = posteriors.mean(axis=0) + 0.02
        vote_freqs = (
            posteriors.T @ np.eye(3)[column + 1] / len(votes) for column in votes.T
        )
        class_priors, likelihoods = totals / 1.04, [
            (freq + 0.02 * vote_prior) / totals[:, None] for freq in vote_freqs
        ]
    votes_df = spark.createDataFrame(
        [[row] for row in votes.tolist()], "votes array<int>"
    )
    model = fit_label_model(votes_df, [Rule("any", "true", "true")] * 3, rounds=5)
    actual = votes_df.select(model.posterior(votes_df["votes"])).collect()
    assert [row[0] for row in actual] == pytest.approx(posteriors[:, 1])


def test_aggregated_normal_equations_match_dense_ridge_regression(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(60)]
    features_df = extract_features(
        documents(spark, make_mixed_quality_rows(80))
    ).checkpoint()
    model = fit_quality_classifier(
        features_df, make_labels_df(spark, labels), n_features=32, ridge=0.25
    )
    raw_features = [row.traits for row in features_df.orderBy("doc_id").take(60)]
    augmented_matrix = np.vstack(
        [model.features(np.array(raw_features)), 0.5 * np.eye(33)]
    )
    targets = [label for _, label in labels] + [0] * 33
    assert model.weights == pytest.approx(np.linalg.lstsq(augmented_matrix, targets)[0])


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.ones(3), 20_000, 2.0, seed=1)(
        points
    )[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_calibration_is_monotonic_and_pools_adjacent_violators(spark):
    positives_by_score = {0.1: 10, 0.4: 60, 0.5: 40, 0.9: 95}
    rows = [
        (score, int(n < n_positive))
        for score, n_positive in positives_by_score.items()
        for n in range(100)
    ]
    calibrate = fit_isotonic(spark.createDataFrame(rows, "raw double, label int"), 0.5)
    actual = calibrate(np.array([-5, 0.1, 0.45, 0.9, 5]))
    assert actual == pytest.approx([0.1, 0.1, 0.5, 0.95, 0.95], abs=0.01)


def test_classifier_scores_unlabeled_and_edge_case_rows(spark):
    rows = [
        *make_mixed_quality_rows(200),
        *make_edge_case_rows(),
        (500, generate_text(500, 60_000) * 10),
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(150)] + [
        (3, 1),
        (151, None),
        (None, 0),
    ]
    scored_rows = score_quality(
        documents(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert sort_rows([row.doc_id] for row in scored_rows) == sort_rows(
        [row[0]] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    unlabeled_rows = [row for row in scored_rows if row.doc_id in range(150, 200)]
    assert all((row.score >= 0.7) == (row.doc_id % 5 > 0) for row in unlabeled_rows)


def test_empty_labels_and_empty_documents(spark):
    unlabeled_df = score_quality(
        documents(spark, make_mixed_quality_rows(3)), make_labels_df(spark, [])
    )
    assert [row.score for row in unlabeled_df.collect()] == [0.5] * 3
    assert score_quality(
        documents(spark, []), make_labels_df(spark, [(1, 1)])
    ).isEmpty()
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_held_out_accuracy_on_recorded_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    labels_df = queries.table(spark, corpus_dir, "labels")
    rows = (
        queries.quality_scores(spark, corpus_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.95
