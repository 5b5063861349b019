"""A quality classifier using approximate kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel. Each task accumulates the normal equations
for its labelled rows, and Spark sums them into one system whose size depends only on the number of
features, so every labelled row can be used. Isotonic regression on out-of-fold scores then
calibrates the ridge scores into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, log1p, pmod, stddev_pop

from ticksieve.llm.calibration import Calibration, fit_isotonic
from ticksieve.llm.documents import DOCUMENT_KEY, to_binary_labels
from ticksieve.llm.scratch import materialize, workspace
from ticksieve.llm.tasks import Columns, map_batches
from ticksieve.llm.text_statistics import safe_ratio, compute_text_statistics
from ticksieve.llm.words import make_list_array

_FOLDS = 5


def _feature_columns() -> list[Column]:
    """Return the log word count and statistics that are largely independent of text length."""
    return [
        log1p("n_words"),
        log1p(safe_ratio("word_chars", "n_words")),
        log1p(safe_ratio("n_symbols", "n_words")),
        log1p(safe_ratio("n_marks", "n_words")),
        safe_ratio("n_capitals", "word_chars"),
        safe_ratio("n_digits", "word_chars"),
        safe_ratio("n_plain_words", "n_words"),
        safe_ratio("n_distinct_words", "n_words"),
        safe_ratio("n_repeat_words", "n_words"),
        safe_ratio("n_dup_lines", "n_lines"),
        safe_ratio("n_sentence_lines", "n_lines"),
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on standardised inputs."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        std: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        samples = np.random.default_rng(seed).standard_normal(
            (len(mean), n_features // 2)
        )
        return cls(mean, samples / (bandwidth * std[:, None]))

    @property
    def width(self) -> int:
        """The number of output features, including the trailing intercept term."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        angles = (inputs - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(inputs), 1))])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model, which can also score unseen documents."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``score`` for each ``extract_features`` row."""

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                raw_scores = self.features(_to_feature_matrix(batch)) @ self.weights
                yield {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "score": self.calibration(raw_scores),
                }

        return map_batches(
            features_df, score_partition, "doc_id long, text_hash long, score double"
        )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``traits``, the classifier's input feature array."""
    return compute_text_statistics(docs).select(
        *DOCUMENT_KEY, array(*_feature_columns()).alias("traits")
    )


def fit_quality_classifier(
    features_df: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityClassifier:
    """Fit on the ``extract_features`` rows whose ``doc_id`` has a ``label`` in ``labels``.

    ``bandwidth`` is measured in feature standard deviations, computed over all of ``features_df``.
    """
    feature_map = FourierFeatures.draw(
        *_compute_scaling_stats(features_df), n_features, bandwidth, seed
    )
    # Assign duplicate texts to the same fold to prevent leakage into out-of-fold scores.
    fold = pmod("text_hash", lit(_FOLDS)).alias("fold")
    with workspace(features_df.sparkSession, "quality-examples") as materializer:
        labelled_df = features_df.join(materializer(to_binary_labels(labels)), "doc_id")
        return _fit(
            materializer(labelled_df.select("traits", "label", fold)),
            feature_map,
            ridge,
        )


def _fit(
    examples: DataFrame, feature_map: FourierFeatures, ridge: float
) -> QualityClassifier:
    equations = _normal_equations(examples, feature_map)
    total = equations.sum(axis=0)
    fold_weights = np.stack(
        [_solve_ridge(total - held_out, ridge) for held_out in equations]
    )

    def score_out_of_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            products = (
                feature_map(_to_feature_matrix(batch))
                * fold_weights[batch["fold"].to_numpy()]
            )
            yield {"raw": products.sum(axis=1), "label": batch["label"]}

    calibration = fit_isotonic(
        map_batches(examples, score_out_of_fold, "raw double, label int"), 0.5
    )
    return QualityClassifier(feature_map, _solve_ridge(total, ridge), calibration)


def score_quality(docs: DataFrame, labels: DataFrame, **fit_params: float) -> DataFrame:
    """Fit on ``labels`` and return each document's ``score``, the probability that its label is 1.

    Null and empty texts are scored as texts with no words. Null labels are ignored; with no labels,
    every score is 0.5. Different texts that share an id all take its label, and empty input gives
    an empty result. ``fit_params`` are passed to ``fit_quality_classifier``.
    """
    features_df = materialize(extract_features(docs), "quality-traits")
    return fit_quality_classifier(features_df, labels, **fit_params).score(features_df)


def _compute_scaling_stats(features_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("traits")[i] for i in range(len(_feature_columns()))]
    moments = features_df.agg(*map(avg, columns), *map(stddev_pop, columns)).first()
    mean, std = np.array([value or 0.0 for value in moments]).reshape(2, -1)
    # Floor the standard deviation to avoid amplifying noise in near-constant features.
    return mean, np.maximum(std, 0.05)


def _normal_equations(examples: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix ``[X'X | X'y]`` for each fold."""
    shape = (_FOLDS, feature_map.width, feature_map.width + 1)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [feature_map(_to_feature_matrix(batch)), batch["label"].to_numpy()]
            )
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_rows = rows[folds == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            indices = np.arange(shape[0] * shape[1] + 1)
            yield {
                "line": indices[:-1],
                "sums": make_list_array(sums.ravel(), indices * shape[2]),
            }

    partial_sums_df = map_batches(
        examples, aggregate_partition, "line long, sums array<double>"
    )
    totals_df = partial_sums_df.groupBy("line").agg(
        Summarizer.sum(array_to_vector("sums"))
    )
    equations = np.zeros((shape[0] * shape[1], shape[2]))
    for row_index, sums in totals_df.collect():
        equations[row_index] = sums.toArray()
    return equations.reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["traits"].flatten().to_numpy().reshape(batch.num_rows, -1)
