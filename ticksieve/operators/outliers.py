"""Outlier detection for trades that pass the quality rules, and outlier-robust reference prices."""

import sys
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
)

from ticksieve.functions.numbers import is_finite
from ticksieve.functions.times import HOUR, period_start
from ticksieve.functions.trades import MARKET_KEY, PAIR_KEY
from ticksieve.operators.joins import Lookup
from ticksieve.operators.ordered import running_sums
from ticksieve.sources.storage import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Number = TypeVar("Number", Column, np.ndarray)

PAIR_HOUR = (*PAIR_KEY, "hour_start")

# Floating-point sums depend on summation order. This tolerance ensures that a price exactly on
# a clipping bound is always retained.
_ROUNDING_TOLERANCE = 1e-9

_CLIPPED_SCHEMA = (
    "trade_count bigint, kept_count bigint, rounds int, reference_price double, low double,"
    " high double"
)


def hourly_medians(trades: DataFrame) -> DataFrame:
    """Compute the exact lower ``median_price`` and the ``trade_count`` per pair and hour."""
    levels = (
        _with_hour_start(trades)
        .groupBy(*PAIR_HOUR, "price")
        .agg(F.count("*").alias("trades"))
    )
    median_rank = shiftright(col("trades_total") + 1, 1)
    cumulative_count = col("trades_so_far")
    return (
        running_sums(levels, PAIR_HOUR, ["price"], ["trades"], unique=True)
        .where(
            median_rank.between(cumulative_count - col("trades") + 1, cumulative_count)
        )
        .withColumnsRenamed({"price": "median_price", "trades_total": "trade_count"})
        .select(*PAIR_HOUR, "median_price", "trade_count")
    )


def bad_ticks(
    trades: DataFrame,
    low_ratio: float = 0.8,
    high_ratio: float = 1.2,
    min_trades: int = 5,
) -> DataFrame:
    """Return trades whose ratio of price to the pair's hourly median is out of range.

    Hours in which the pair has fewer than ``min_trades`` trades are skipped.
    """
    medians = (
        hourly_medians(trades)
        .where(col("trade_count") >= min_trades)
        .drop("trade_count")
    )
    trade_columns = (*MARKET_KEY, "trade_id", "trade_time", "price")
    ratio = col("price") / col("median_price")
    return (
        Lookup(medians, PAIR_HOUR)
        .join(_with_hour_start(trades.select(*trade_columns)))
        .where(~ratio.between(low_ratio, high_ratio))
        .select(*trade_columns, "median_price", ratio.alias("price_ratio"))
    )


def sigma_clipped_prices(
    trades: DataFrame, deviations: float = 3.5, levels_per_task: int = 100_000
) -> DataFrame:
    """Compute the volume-weighted average price per pair and hour after sigma clipping.

    Each iteration removes trades more than ``deviations`` standard deviations from the mean of
    the remaining trades, until none is removed. Trades are first aggregated by price level. An
    hour with at most ``levels_per_task`` levels is clipped within a single task. Larger hours are
    clipped across the cluster, with one job per iteration.
    """
    if deviations < 1:
        raise ValueError("under one deviation, a pass could remove every trade")
    max_zscore = deviations * (1 + _ROUNDING_TOLERANCE)
    hourly_trades = _with_hour_start(trades).select(*PAIR_HOUR, "price", "size")
    levels = materialize(
        hourly_trades.groupBy(*PAIR_HOUR, "price").agg(
            F.count("*").cast("double").alias("trades"), F.sum("size").alias("volume")
        )
    )
    level_counts = levels.groupBy(*PAIR_HOUR).count()
    skewed_hours = level_counts.where(col("count") > levels_per_task).drop("count")
    if skewed_hours.isEmpty():
        return _clip_in_tasks(levels, max_zscore)
    skewed_lookup = Lookup(skewed_hours, PAIR_HOUR)
    return _clip_in_tasks(
        skewed_lookup.join(levels, "left_anti"), max_zscore
    ).unionByName(
        _clip_distributed(
            materialize(skewed_lookup.join(levels, "left_semi")), max_zscore
        )
    )


def _with_hour_start(trades: DataFrame) -> DataFrame:
    return trades.withColumn("hour_start", period_start("trade_time", HOUR))


def _clip_bounds(
    mean: Number, stddev: Number, max_zscore: float
) -> tuple[Number, Number]:
    return mean - max_zscore * stddev, mean + max_zscore * stddev


def _clip_in_tasks(levels: DataFrame, max_zscore: float) -> DataFrame:
    @arrow_udf(_CLIPPED_SCHEMA)
    def clip(hours: pa.Array) -> pa.Array:
        """Apply vectorized sigma clipping to an Arrow batch with one price-sorted list per hour."""
        hour_idx = np.repeat(np.arange(len(hours)), hours.value_lengths().to_numpy())
        price, count, volume = (field.to_numpy() for field in hours.flatten().flatten())
        trade_count = np.bincount(hour_idx, count)
        iterations = np.zeros(len(hours), np.int32)
        while True:
            kept_count = np.bincount(hour_idx, count)
            mean = np.bincount(hour_idx, count * price) / kept_count
            stddev = np.sqrt(
                np.bincount(hour_idx, count * (price - mean[hour_idx]) ** 2)
                / kept_count
            )
            lower, upper = _clip_bounds(mean, stddev, max_zscore)
            is_outlier = ((price < lower[hour_idx]) | (price > upper[hour_idx])) & (
                stddev[hour_idx] > 0
            )
            if not is_outlier.any():
                break
            iterations[np.unique(hour_idx[is_outlier])] += 1
            hour_idx, price, count, volume = (
                a[~is_outlier] for a in (hour_idx, price, count, volume)
            )
        last_idx = np.cumsum(np.bincount(hour_idx)) - 1
        columns = {
            "trade_count": trade_count.astype(np.int64),
            "kept_count": kept_count.astype(np.int64),
            "rounds": iterations,
            "reference_price": np.bincount(hour_idx, price * volume)
            / np.bincount(hour_idx, volume),
            "low": price[np.concatenate([[0], last_idx[:-1] + 1])],
            "high": price[last_idx],
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    sorted_levels = sort_array(collect_list(struct("price", "trades", "volume")))
    hours = levels.groupBy(*PAIR_HOUR).agg(sorted_levels.alias("levels"))
    return hours.select(*PAIR_HOUR, clip("levels").alias("clipped")).select(
        *PAIR_HOUR, "clipped.*"
    )


def _clip_distributed(levels: DataFrame, max_zscore: float) -> DataFrame:
    """Narrow each hour's price range until no outliers remain, materializing only the ranges."""
    price, count, low, high = (col(name) for name in ("price", "trades", "low", "high"))
    hourly_bounds = levels.groupBy(*PAIR_HOUR).agg(
        F.sum(count).cast("bigint").alias("trade_count"),
        lit(0).alias("rounds"),
        F.min(price).alias("floor"),
        F.max(price).alias("ceiling"),
    )
    while True:
        is_inlier = price.between(col("floor"), col("ceiling"))
        inliers = Lookup(hourly_bounds, PAIR_HOUR).join(levels).where(is_inlier)
        means = inliers.groupBy(*PAIR_HOUR).agg(
            (F.sum(count * price) / F.sum(count)).alias("mean")
        )
        stddev = sqrt(F.sum(count * (price - col("mean")) ** 2) / F.sum(count))
        hourly_stats = materialize(
            Lookup(means, PAIR_HOUR)
            .join(inliers)
            .groupBy(*PAIR_HOUR, "trade_count", "rounds", "mean")
            .agg(
                F.sum(count).cast("bigint").alias("kept_count"),
                (F.sum(price * col("volume")) / F.sum("volume")).alias(
                    "reference_price"
                ),
                F.min(price).alias("low"),
                F.max(price).alias("high"),
                stddev.alias("spread"),
            )
        )
        lower, upper = _clip_bounds(col("mean"), col("spread"), max_zscore)
        has_outliers = (
            is_finite(upper) & (col("spread") > 0) & ((low < lower) | (high > upper))
        )
        if hourly_stats.where(has_outliers).isEmpty():
            return hourly_stats.drop("mean", "spread")
        hourly_bounds = hourly_stats.select(
            *PAIR_HOUR,
            "trade_count",
            (col("rounds") + has_outliers.cast("int")).alias("rounds"),
            when(has_outliers, greatest(low, lower)).otherwise(low).alias("floor"),
            when(has_outliers, least(high, upper)).otherwise(high).alias("ceiling"),
        )
