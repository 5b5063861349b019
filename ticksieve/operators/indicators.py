"""Technical indicators on each pair's close prices. Periods without trades are skipped, not filled."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    ln,
    pmod,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from ticksieve.functions.times import DAY, HOUR, MINUTE, period_index, utc_date
from ticksieve.functions.trades import PAIR_KEY
from ticksieve.operators.candles import build_candles
from ticksieve.operators.ordered import SLICE, decayed_sums, with_lookback_columns
from ticksieve.operators.outliers import hourly_medians

# Each correlation task processes the returns of about two tiles of pairs for one block of hours.
_HOURS_PER_BLOCK = 24 * 7
_PAIRS_PER_TILE = 128


def bollinger_bands(
    trades: DataFrame, length: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average of ``length`` minute closes, with bands at +/- ``num_stddevs``."""

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - length, 0)
        is_full_window = count("close").over(rolling_window) == length
        return {
            "moving_average": when(is_full_window, avg("close").over(rolling_window)),
            "spread": stddev_pop("close").over(rolling_window),
        }

    stats_df = with_lookback_columns(
        _minute_closes(trades),
        PAIR_KEY,
        ["candle_start"],
        compute_rolling_stats,
        reach=length - 1,
    )
    mean = col("moving_average")
    band_offset = num_stddevs * col("spread")
    return stats_df.select(
        *PAIR_KEY,
        "candle_start",
        "close",
        mean,
        (mean + band_offset).alias("upper_band"),
        (mean - band_offset).alias("lower_band"),
    )


def exponential_averages(trades: DataFrame) -> DataFrame:
    """Compute the 12- and 26-period EMAs and the 14-period RSI of the minute closes.

    Each average is seeded with its first value and covers the pair's full history.
    """
    lagged_df = with_lookback_columns(
        _minute_closes(trades),
        PAIR_KEY,
        ["candle_start"],
        lambda window: {
            f"close_{n}_back": lag("close", n).over(window) for n in (1, 2)
        },
        reach=2,
    )
    close = col("close")
    change = col("close") - col("close_1_back")
    is_ema_seed, is_rsi_seed = (col(f"close_{n}_back").isNull() for n in (1, 2))
    # Output column -> (input value, seed row condition, smoothing factor).
    ema_specs = {
        "ema_12": (close, is_ema_seed, 2 / 13),
        "ema_26": (close, is_ema_seed, 2 / 27),
        "gain": (greatest(change, lit(0.0)), is_rsi_seed, 1 / 14),
        "loss": (greatest(-change, lit(0.0)), is_rsi_seed, 1 / 14),
    }
    weighted_df = lagged_df.select(
        *PAIR_KEY,
        "candle_start",
        close,
        period_index("candle_start", DAY).alias(SLICE),
        *(
            (value * when(is_seed, 1.0).otherwise(alpha)).alias(name)
            for name, (value, is_seed, alpha) in ema_specs.items()
        ),
    )
    decay_factors = {name: 1 - alpha for name, (_, _, alpha) in ema_specs.items()}
    rsi = try_divide(100 * col("gain"), col("gain") + col("loss"))
    return decayed_sums(weighted_df, PAIR_KEY, ["candle_start"], decay_factors).select(
        *PAIR_KEY, "candle_start", close, "ema_12", "ema_26", rsi.alias("rsi_14")
    )


def realized_volatility(trades: DataFrame) -> DataFrame:
    """Compute the root sum of squares of five-minute log returns per pair and UTC day.

    ``max_drawdown`` is the largest relative decline from the day's running maximum close.
    """
    keys = (*PAIR_KEY, "trade_date")
    # Each window partition holds at most 288 closes.
    day_window = Window.partitionBy(*keys).orderBy("candle_start")
    close = col("close")
    return (
        build_candles(trades, 5 * MINUTE)
        .withColumn("trade_date", utc_date("candle_start"))
        .select(
            *keys,
            ln(close / lag(close).over(day_window)).alias("log_return"),
            (1 - close / F.max(close).over(day_window)).alias("drawdown"),
        )
        .groupBy(*keys)
        .agg(
            (count("*") - 1).alias("return_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .where(col("return_count") > 0)
    )


def return_correlation(
    trades: DataFrame, pairs: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Correlate the hourly log returns of every two listed pairs over their common hours.

    Returns use hourly medians, which are robust to bad ticks. The result is a matrix over the
    listed pairs, computed in tiles without a self-join. Each tile's weekly returns are reduced
    to co-moments with NumPy, and the weekly results are then merged.
    """
    hour, price = col("hour"), col("median_price")
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy(hour)
    log_return = when(
        lag(hour).over(pair_window) == hour - 1,
        ln(price / lag(price).over(pair_window)),
    )
    returns_df = (
        hourly_medians(trades)
        .join(pairs.select(col("pair").alias(*PAIR_KEY)), list(PAIR_KEY), "left_semi")
        .withColumn("hour", period_index("hour_start", HOUR))
        .select(*PAIR_KEY, hour, log_return.alias("log_return"))
        .dropna()
    )
    keys = ("pair_a", "pair_b")
    n = col("hours")
    all_blocks_window = Window.partitionBy(*keys)
    # Deviation of each block's mean from the weighted mean of all blocks.
    mean_offsets = {
        f"offset_{s}": col(f"mean_{s}")
        - F.sum(n * col(f"mean_{s}")).over(all_blocks_window)
        / F.sum(n).over(all_blocks_window)
        for s in "ab"
    }

    def merge_moments(s: str, t: str) -> Column:
        return F.sum(
            col(f"moment_{s}{t}") + n * col(f"offset_{s}") * col(f"offset_{t}")
        )

    both_have_variance = (F.min("min_a") < F.max("max_a")) & (
        F.min("min_b") < F.max("max_b")
    )
    pearson = try_divide(
        merge_moments("a", "b"), sqrt(merge_moments("a", "a") * merge_moments("b", "b"))
    )
    return (
        _co_moments(returns_df, tiles=pairs.count() // _PAIRS_PER_TILE + 1)
        .withColumns(mean_offsets)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("common_hours"),
            when(both_have_variance, pearson).alias("correlation"),
        )
        .where(col("common_hours") >= min_hours)
    )


def _minute_closes(trades: DataFrame) -> DataFrame:
    day_slice = period_index("candle_start", DAY).alias(SLICE)
    return build_candles(trades).select(*PAIR_KEY, "candle_start", "close", day_slice)


def _co_moments(returns_df: DataFrame, tiles: int) -> DataFrame:
    """Compute count, mean, min, max and co-moments for every two pairs in each block of hours.

    Pairs are hashed into ``tiles`` tiles. Each unordered combination of ``tile`` and ``partner``
    forms one group per block.
    """
    stat_columns = [f"{name}_{s}" for s in "ab" for name in ("mean", "min", "max")]
    stat_columns += ["moment_aa", "moment_bb", "moment_ab"]

    def aggregate_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = block_pdf.pivot(
            index="hour", columns="crypto_pair", values="log_return"
        )
        pair_names = matrix.columns.to_numpy()
        values = matrix.to_numpy()
        tile_ids, partner_ids = (
            block_pdf.groupby("crypto_pair")[["tile", "partner"]].first().to_numpy().T
        )
        results = []
        for i, name in enumerate(pair_names):
            valid_mask = ~np.isnan(values[:, [i]] + values[:, i + 1 :])
            pair_mask = valid_mask.any(axis=0) & (tile_ids[i + 1 :] == partner_ids[i])
            valid_mask = valid_mask[:, pair_mask]
            other_indices = i + 1 + np.flatnonzero(pair_mask)
            stats = {
                "pair_a": np.repeat(name, len(other_indices)),
                "pair_b": pair_names[other_indices],
            }
            stats["hours"] = valid_mask.sum(axis=0)
            centred = {}
            for s, series in (("a", values[:, [i]]), ("b", values[:, other_indices])):
                stats[f"mean_{s}"] = (
                    np.where(valid_mask, series, 0).sum(axis=0) / stats["hours"]
                )
                stats[f"min_{s}"] = np.where(valid_mask, series, np.inf).min(axis=0)
                stats[f"max_{s}"] = np.where(valid_mask, series, -np.inf).max(axis=0)
                centred[s] = np.where(valid_mask, series - stats[f"mean_{s}"], 0)
            for s, t in ("aa", "bb", "ab"):
                stats[f"moment_{s}{t}"] = (centred[s] * centred[t]).sum(axis=0)
            results.append(stats)
        return pd.DataFrame(
            {
                name: np.concatenate([stats[name] for stats in results])
                for name in results[0]
            }
        )

    schema = "pair_a string, pair_b string, hours bigint, " + ", ".join(
        f"{name} double" for name in stat_columns
    )
    tiled_df = returns_df.select(
        "*",
        floor(col("hour") / _HOURS_PER_BLOCK).alias("block"),
        pmod(xxhash64(*PAIR_KEY), tiles).alias("tile"),
        explode(sequence(lit(0), lit(tiles - 1))).alias("partner"),
    )
    tile_keys = (
        least("tile", "partner").alias("low"),
        greatest("tile", "partner").alias("high"),
    )
    return tiled_df.groupBy("block", *tile_keys).applyInPandas(aggregate_block, schema)
