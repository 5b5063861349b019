"""Isotonic calibration: map a raw score to the probability of a positive label."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

_BINS_PER_UNIT = 200


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing piecewise linear curve through ``(raw[i], probability[i])``, clamped at its ends."""

    raw: np.ndarray
    probability: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.raw, self.probability)


def fit_isotonic(scored: DataFrame, fallback: float) -> Calibration:
    """Fit a calibration to all ``raw`` scores and 0/1 ``label``s, or a constant ``fallback`` if empty.

    Scores are expected to lie roughly in [0, 1]. Spark clips them to [-1, 2] and aggregates them into
    bins of width 0.005, which are then merged with pool adjacent violators (PAVA). Each pool is smoothed
    with one pseudo-observation at its mean raw score, so that small samples aren't overconfident.
    """
    clipped = greatest(least("raw", lit(2.0)), lit(-1.0))
    bins = scored.groupBy(F.round(clipped * _BINS_PER_UNIT).alias("step")).agg(
        count("*"), F.sum("label"), F.sum(clipped)
    )
    pools: list[np.ndarray] = []
    for _, *bin_stats in sorted(bins.collect()):
        pool = np.array(bin_stats, float)
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    if not pools:
        return Calibration(np.zeros(1), np.array([fallback]))
    counts, positives, raw_sums = np.array(pools).T
    raw_means = raw_sums / counts
    smoothed = (positives + raw_means.clip(0, 1)) / (counts + 1)
    return Calibration(raw_means, np.maximum.accumulate(smoothed))
