"""Language identification with a linear softmax classifier over mean hashed-subword embeddings.

The model is trained on a bounded sample with stochastic gradient descent. In each round, every
shard of the sample trains locally in a task for a few epochs, and the resulting models are
averaged. Part of the sample is held out to calibrate the probabilities and to choose the confidence
threshold below which a prediction is rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
)

from ticksieve.llm.documents import (
    join_example_texts,
    document_key_columns,
    sample_examples,
    select_texts,
    sanitize_text,
)
from ticksieve.llm.scratch import workspace
from ticksieve.llm.tasks import Columns, map_batches, map_groups, map_texts
from ticksieve.llm.words import (
    LETTERS_LOWERCASE_TABLE,
    TokenizedBatch,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    mix64,
    split_words,
    text_bytes,
)

UNDETERMINED = "und"

_SUBWORD_NGRAM_SIZES = (2, 3, 4)
_LETTER_PATTERN = r"\p{L}"
_CALIBRATION_SPLIT_MODULUS = 5
_MIN_EXAMPLES_PER_SHARD = 50
_SCORING_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class Settings:
    """``max_examples`` caps the sample; ``precision`` is the target for accepted predictions."""

    max_examples: int = 8000
    buckets: int = 2**15
    dimensions: int = 16
    shards: int = 8
    rounds: int = 3
    epochs_per_round: int = 3
    learning_rate: float = 0.5
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier that can also be applied to unseen documents."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    min_confidence: float = 0.5

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each document from its full text.

        The result has ``doc_id``, ``text_hash``, ``language``, ``score`` and ``rejected``.
        ``language`` is the most likely language even when its probability, ``score``, is too low
        and ``rejected`` is set; ties are broken alphabetically. A text with no letters, including
        a null or empty one, gets ``und`` with score 0, as does every text if the model has no
        languages. Empty input returns an empty result.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            select_texts(docs),
            lambda batch: broadcast_model.value._predict(batch),
            "language string, score double, rejected boolean",
            _SCORING_BATCH_BYTES,
        )

    def _predict(self, batch: pa.Array) -> Columns:
        is_classifiable = pc.match_substring_regex(batch, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_classifiable = is_classifiable & bool(self.languages)
        probabilities = _softmax(self._logits(batch) / self.temperature)
        labels = np.array([*self.languages, UNDETERMINED], object)
        scores = np.where(is_classifiable, probabilities.max(axis=1), 0.0)
        return {
            "language": labels[
                np.where(is_classifiable, probabilities.argmax(axis=1), -1)
            ],
            "score": scores,
            "rejected": scores < self.min_confidence,
        }

    def _logits(self, batch: pa.Array) -> np.ndarray:
        words = split_words(batch, LETTERS_LOWERCASE_TABLE)
        buckets, offsets = _hash_subwords(words, len(self.embeddings))
        # Sum once per distinct word, and one dimension at a time to keep the arrays small.
        sums = [
            words.total(segment_sums(column[buckets], offsets))
            for column in self.embeddings.T
        ]
        mean_embeddings = (
            np.column_stack(sums)
            / np.maximum(words.total(np.diff(offsets)), 1)[:, None]
        )
        return mean_embeddings.astype(float) @ self.output


def identify_languages(
    docs: DataFrame, labelled: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Fit a model on ``labelled`` and use it to identify the languages of ``docs``."""
    return fit_language_model(labelled, settings).identify(docs)


def fit_language_model(
    labelled: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Fit a model on a sample of the distinct texts that have a ``lang`` and contain a letter."""
    valid_docs = labelled.where(
        col("lang").isNotNull() & sanitize_text().rlike(_LETTER_PATTERN)
    )
    with workspace(labelled.sparkSession, "language-model") as materializer:
        keys = materializer(
            valid_docs.select(
                *document_key_columns(), col("lang").cast("string").alias("label")
            )
        )
        sample = sample_examples(
            keys, settings.max_examples, materializer, balanced=True
        )
        label_counts = dict(sample.groupBy("label").count().collect())
        model = _init_model(tuple(sorted(label_counts)), settings)
        if not label_counts:
            return model
        examples = materializer(
            _compute_subword_frequencies(
                join_example_texts(valid_docs, sample), settings.buckets
            )
        )
        # Hold out calibration data only for languages that have enough examples.
        holdout_labels = [
            label
            for label, count in label_counts.items()
            if count >= 4 * _CALIBRATION_SPLIT_MODULUS
        ]
        fold = pmod("text_hash", lit(_CALIBRATION_SPLIT_MODULUS))
        is_holdout = col("label").isin(holdout_labels) & (fold == 0)
        train_examples = _assign_shards(
            examples.where(~is_holdout), label_counts, settings.shards
        )
        for round_index in range(settings.rounds):
            model = _train_round(model, train_examples, settings, round_index)
        return _calibrate_model(model, examples.where(is_holdout), settings.precision)


def _assign_shards(
    examples: DataFrame, label_counts: dict[str, int], shards: int
) -> DataFrame:
    """Add a ``shard`` column, replicating rare languages since every shard needs every language."""
    splits_by_label = {
        label: min(max(count // _MIN_EXAMPLES_PER_SHARD, 1), shards)
        for label, count in label_counts.items()
    }
    n_splits = map_from_arrays(
        lit(list(splits_by_label)), lit(list(splits_by_label.values()))
    )[col("label")]
    first_shard = pmod(xxhash64("text_hash"), n_splits)
    return examples.withColumn(
        "shard", explode(sequence(first_shard, lit(shards - 1), n_splits))
    )


def _hash_subwords(
    words: TokenizedBatch, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each vocabulary word's byte n-grams, and per-word offsets."""
    delimited_words = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words.vocabulary), " ", ""
    )
    data, offsets = text_bytes(delimited_words)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ngrams = []
    packed = np.zeros(len(data), np.uint64)
    for size in range(1, max(_SUBWORD_NGRAM_SIZES) + 1):
        packed = packed << np.uint64(8) | padded[size - 1 : size - 1 + len(data)]
        if size in _SUBWORD_NGRAM_SIZES:
            ngrams.append(packed)
    is_within_word = remaining_bytes[:, None] >= np.array(_SUBWORD_NGRAM_SIZES)
    buckets = mix64(np.column_stack(ngrams)[is_within_word]) % np.uint64(n_buckets)
    return (
        buckets.astype(np.int64),
        lengths_to_offsets(is_within_word.sum(axis=1))[offsets],
    )


def _compute_subword_frequencies(examples: DataFrame, n_buckets: int) -> DataFrame:
    """Encode each text as its subword hash buckets and their relative frequencies."""

    def featurize(batch: pa.Array) -> Columns:
        words = split_words(batch, LETTERS_LOWERCASE_TABLE)
        buckets, offsets = _hash_subwords(words, n_buckets)
        columns: dict[str, list[bytes]] = {"buckets": [], "shares": []}
        for codes in np.split(words.codes, words.bounds[1:-1]):
            text_buckets = buckets[
                concat_ranges(offsets[codes], offsets[codes + 1] - offsets[codes])
            ]
            unique_buckets, counts = np.unique(text_buckets, return_counts=True)
            columns["buckets"].append(unique_buckets.astype(np.int32).tobytes())
            columns["shares"].append(
                (counts / max(len(text_buckets), 1)).astype(np.float32).tobytes()
            )
        return columns

    return map_texts(
        examples, featurize, "buckets binary, shares binary", _SCORING_BATCH_BYTES
    )


def _decode_examples(
    rows: pa.Table | pa.RecordBatch, languages: tuple[str, ...]
) -> list[tuple]:
    columns = (rows[name].to_pylist() for name in ("buckets", "shares", "label"))
    return [
        (
            np.frombuffer(buckets, np.int32),
            np.frombuffer(frequencies, np.float32),
            languages.index(label),
        )
        for buckets, frequencies, label in zip(*columns)
    ]


def _init_model(languages: tuple[str, ...], settings: Settings) -> LanguageModel:
    shape = (settings.dimensions, max(len(languages), 1))
    output = np.random.default_rng(settings.seed).standard_normal(shape) / np.sqrt(
        shape[0]
    )
    embeddings = np.zeros(
        (settings.buckets, settings.dimensions), np.float32, order="F"
    )
    return LanguageModel(languages, embeddings, output.astype(np.float32))


def _train_round(
    model: LanguageModel,
    train_examples: DataFrame,
    settings: Settings,
    round_index: int,
) -> LanguageModel:
    broadcast_model = train_examples.sparkSession.sparkContext.broadcast(model)
    start_lr, end_lr = np.linspace(settings.learning_rate, 0, settings.rounds + 1)[
        round_index:
    ][:2]

    def train_shard(shard: pa.Table) -> Columns:
        initial_model = broadcast_model.value
        embeddings = np.array(initial_model.embeddings, order="C")
        output = initial_model.output.copy()
        sorted_shard = shard.sort_by(
            [("text_hash", "ascending"), ("label", "ascending")]
        )
        examples = _decode_examples(sorted_shard, initial_model.languages)
        rng = np.random.default_rng([settings.seed, round_index])
        epoch_orders = [
            rng.permutation(len(examples)) for _ in range(settings.epochs_per_round)
        ]
        lr_schedule = np.linspace(
            start_lr, end_lr, len(examples) * len(epoch_orders), endpoint=False
        )
        for lr, example_index in zip(
            lr_schedule.tolist(), np.concatenate(epoch_orders)
        ):
            buckets, frequencies, label_index = examples[example_index]
            subword_embeddings = embeddings[buckets]
            mean_embedding = frequencies @ subword_embeddings
            logit_grad = _softmax(mean_embedding @ output)
            logit_grad[label_index] -= 1
            # Normalize so that the update to the mean embedding is independent of text length.
            step_sizes = frequencies * (lr / max(frequencies @ frequencies, 1e-9))
            embeddings[buckets] = subword_embeddings - np.outer(
                step_sizes, output @ logit_grad
            )
            output -= 0.01 * lr * np.outer(mean_embedding, logit_grad)
        return {"embeddings": [embeddings.tobytes()], "output": [output.tobytes()]}

    results = map_groups(
        train_examples, "shard", train_shard, "embeddings binary, output binary"
    ).collect()
    broadcast_model.unpersist()

    def average_weights(name: str) -> np.ndarray:
        shard_weights = [
            np.frombuffer(row[name], np.float32) for row in sorted(results)
        ]
        return np.asfortranarray(
            np.mean(shard_weights, axis=0).reshape(getattr(model, name).shape)
        )

    return replace(
        model,
        embeddings=average_weights("embeddings"),
        output=average_weights("output"),
    )


def _calibrate_model(
    model: LanguageModel, examples: DataFrame, precision: float
) -> LanguageModel:
    """Fit the softmax temperature, then choose the confidence threshold for ``precision``."""

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch_examples = _decode_examples(batch, model.languages)
            mean_embeddings = (
                frequencies @ model.embeddings[buckets]
                for buckets, frequencies, _ in batch_examples
            )
            logits = [
                mean_embedding @ model.output for mean_embedding in mean_embeddings
            ]
            yield {
                "truth": [label_index for *_, label_index in batch_examples],
                "logits": logits,
            }

    rows = sorted(
        map_batches(
            examples, compute_logits, "truth int, logits array<float>"
        ).collect()
    )
    if not rows:
        return model
    true_labels, logits = (np.array(column) for column in zip(*rows))
    # Label smoothing keeps the temperature from collapsing to zero when all predictions are right.
    smoothing = 1 / (len(rows) + 2)
    targets = (
        np.eye(logits.shape[1])[true_labels] * (1 - smoothing)
        + smoothing / logits.shape[1]
    )
    temperature = min(
        np.geomspace(0.05, 20, 61),
        key=lambda candidate: -(
            targets * np.log(_softmax(logits / candidate) + 1e-300)
        ).sum(),
    )
    confidence = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-confidence, kind="stable")
    is_correct = (logits.argmax(axis=1) == true_labels)[order]
    valid_cutoffs = np.flatnonzero(
        np.cumsum(is_correct) >= precision * np.arange(1, len(rows) + 1)
    )
    n_accepted = valid_cutoffs[-1] + 1 if len(valid_cutoffs) else 0
    threshold = (
        0.5
        if n_accepted == len(rows)
        else np.nextafter(confidence[order[n_accepted]], 2)
    )
    return replace(
        model, temperature=float(temperature), min_confidence=max(float(threshold), 0.5)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
