"""Cluster the hourly candles of all pairs into market regimes with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    when,
)

from ticksieve.functions.numbers import is_finite
from ticksieve.functions.times import HOUR
from ticksieve.functions.trades import PAIR_KEY
from ticksieve.operators.candles import build_candles
from ticksieve.sources.storage import materialize

_FEATURES = ("log_trades", "log_value", "log_range")


def find_regimes(
    trades: DataFrame, num_regimes: int = 4, min_trades: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a ``regime`` to each pair and hour with at least ``min_trades``.

    Regimes are numbered from least to most active. The features are trade count, mean trade value
    and price range, each log-scaled and standardised.
    """
    high, low = col("high"), col("low")
    hourly_df = materialize(
        build_candles(trades, HOUR)
        .where(col("trade_count") >= min_trades)
        .select(
            *PAIR_KEY,
            col("candle_start").alias("hour_start"),
            ln("trade_count").alias("log_trades"),
            ln(col("turnover") / col("trade_count")).alias("log_value"),
            log1p(10_000 * ((high - low) / high)).alias("log_range"),
        )
    )
    finite_features = [when(is_finite(col(name)), col(name)) for name in _FEATURES]
    moments = hourly_df.agg(
        *(struct(avg(x), stddev_pop(x)) for x in finite_features)
    ).first()
    # Constant features and overflowed values carry no information, so they get a z-score of 0.
    z_scores = [
        coalesce((x - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        for x, (mean, stddev) in zip(finite_features, moments)
    ]
    if not any(stddev for _, stddev in moments):
        return hourly_df.withColumn("regime", lit(0))
    features_df = hourly_df.select(array_to_vector(array(*z_scores)).alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=num_regimes, seed=seed, maxIter=100, tol=0.01, solver="row")
    centroids = k_means.fit(features_df).clusterCenters()
    distances = (
        struct(
            sum(
                (z_score - float(c)) ** 2 for z_score, c in zip(z_scores, centroid)
            ).alias("distance"),
            lit(regime_id).alias("regime"),
        )
        for regime_id, centroid in enumerate(sorted(map(tuple, centroids)))
    )
    return hourly_df.withColumn("regime", array_min(array(*distances))["regime"])
