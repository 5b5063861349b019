"""Quality filtering by weak supervision: rules vote, and a label model weights the votes.

Requiring every rule to pass would let the noisiest rule reject good documents. Instead, each rule
votes good or bad, or abstains. Expectation-maximisation estimates, without labels, the probability
of each rule's votes on good and on bad documents, and documents are filtered on their posterior
probability of being good. Fitting needs only the document count per vote pattern, which Spark
aggregates over the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from ticksieve.llm.scratch import materialize
from ticksieve.llm.text_statistics import compute_text_statistics

BAD, ABSTAIN, GOOD = -1, 0, 1
# At most 3 ** MAX_RULES vote patterns are collected to the driver.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by SQL predicates on text statistics.

    ``bad`` takes precedence over ``good``. If neither holds, the rule abstains.
    """

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule(
        "plain_words",
        "n_plain_words < 0.65 * n_words",
        "n_plain_words > 0.85 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("capitals", "n_capitals > 0.3 * word_chars"),
    Rule("exclamations", "n_marks > 0.2 * n_words"),
    Rule("digits", "n_digits > 0.3 * word_chars"),
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule(
        "sentences",
        "n_sentence_lines < 0.3 * n_lines",
        "n_sentence_lines > 0.8 * n_lines",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.5 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.5 * n_words"),
    Rule("vocabulary", "n_distinct_words * n_distinct_words < 4 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """A naive Bayes model in which ``chances[rule, is_good, vote + 1]`` is P(vote | class)."""

    good_share: float
    chances: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of good and the log-likelihood ratio per rule and vote."""
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return prior, np.log(self.chances[:, 1] / self.chances[:, 0])

    def accuracies(self) -> np.ndarray:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.chances * np.array([1 - self.good_share, self.good_share])[:, None]
        return (joint[:, 0, 0] + joint[:, 1, 2]) / joint[:, :, [0, 2]].sum(axis=(1, 2))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        prior, weights = self.log_odds()
        vote_weights = (
            lit(row.tolist())[votes[i] + 1] for i, row in enumerate(weights)
        )
        return 1 / (1 + exp(-sum(vote_weights, lit(prior))))


def fit_label_model(
    votes_df: DataFrame,
    rules: Sequence[Rule],
    prior_weight: float = 0.02,
    rounds: int = 200,
) -> LabelModel:
    """Fit the label model to the ``votes`` column, an array with one vote per rule.

    The prior that rules are better than chance is weighted as a ``prior_weight`` fraction of the
    corpus in each class. It determines which class is the good one, and prevents a corpus with no
    bad documents from being split on an irrelevant feature.
    """
    pattern_counts = votes_df.groupBy("votes").count().collect()
    patterns = (
        np.array([row["votes"] for row in pattern_counts], int).reshape(-1, len(rules))
        + 1
    )
    frequencies = np.array([row["count"] for row in pattern_counts], float)
    frequencies /= max(frequencies.sum(), 1)
    one_hot = np.eye(3)[patterns]
    prior_probs = np.array([_prior_vote_probabilities(rule) for rule in rules])
    model = LabelModel(0.8, prior_probs)
    for _ in range(rounds):
        prior, weights = model.log_odds()
        p_good = 1 / (1 + np.exp(-prior - np.einsum("prv,rv->p", one_hot, weights)))
        class_mass = np.stack([1 - p_good, p_good]) * frequencies
        expected_counts = (
            np.einsum("cp,prv->rcv", class_mass, one_hot) + prior_weight * prior_probs
        )
        totals = class_mass.sum(axis=1) + prior_weight
        model = LabelModel(totals[1] / totals.sum(), expected_counts / totals[:, None])
    return model


def _prior_vote_probabilities(rule: Rule) -> list[list[float]]:
    """Return the prior probabilities of (bad, abstain, good) votes for bad and good documents."""
    if rule.good == "false":
        return [[0.3, 0.699, 0.001], [0.01, 0.989, 0.001]]
    return [[0.6, 0.3, 0.1], [0.02, 0.18, 0.8]]


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each document's statistics, ``votes``, ``quality`` (the posterior) and filter flags.

    ``base_failed`` marks texts rejected regardless of votes: too short (including null and empty
    texts) or too repetitive. ``kept`` is true if ``base_failed`` is false and ``quality`` is at
    least ``min_probability``. Duplicate rows each count in the fit, and empty input gives an empty
    result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    stats_df = materialize(compute_text_statistics(docs), "text-statistics")
    votes_df = stats_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    model = fit_label_model(votes_df, rules)
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    return (
        votes_df.withColumn("quality", model.posterior(col("votes")))
        .withColumn("base_failed", (n_words < min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))
    )
