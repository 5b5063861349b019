"""Compute anomaly scores for one-minute candles relative to each pair's baseline."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    ln,
    log1p,
    sqrt,
    try_divide,
    when,
)

from ticksieve.functions.times import DAY, MINUTE, period_index
from ticksieve.functions.trades import PAIR_KEY
from ticksieve.operators.candles import build_candles
from ticksieve.operators.ordered import SLICE, with_lookback_columns
from ticksieve.sources.storage import materialize

# Maps each candle metric to its column name.
_MEASURES = {"move": "move_bps", "range": "range_bps", "volume": "volume_usd"}

# In a normal distribution, the 90th percentile is this many standard deviations above the median.
_P90_DEVIATIONS = 1.2816

# Floor on the standard deviation of a log-scaled metric. A pair that mostly trades once a minute
# has a typical range of zero, so without a floor any second trade in a minute would be an anomaly.
_MIN_SPREAD = 0.75

# A price swing is transient if less than this fraction of it persists in the following closes.
_MIN_PERSISTENCE_RATIO = 0.1


def score_candles(
    trades: DataFrame, threshold: float = 4.5, min_candles: int = 30
) -> DataFrame:
    """Return every one-minute candle with robust z-scores for its move, range and volume.

    A pair's baseline is the median and 90th percentile of each log-scaled metric, which are robust
    to the anomalies themselves. ``score`` is the Euclidean norm of the positive z-scores, and
    ``cause`` names the metric with the largest one. Pairs with fewer than ``min_candles`` have no
    baseline and a null score.

    A candle scoring above ``threshold`` gets a ``finding``: ``feed fault`` if its price spiked and
    then reverted to the previous level, and ``market event`` otherwise.
    """
    metrics_df = materialize(_compute_candle_metrics(trades))
    log_metrics = {name: log1p(F.abs(column)) for name, column in _MEASURES.items()}
    baselines_df = (
        metrics_df.groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("candles"),
            *(
                approx_percentile(log_metrics[name], [0.5, 0.9]).alias(f"usual_{name}")
                for name in log_metrics
            ),
        )
        .where(col("candles") >= min_candles)
    )
    z_scores = {
        f"{name}_score": _z_score(x, col(f"usual_{name}"))
        for name, x in log_metrics.items()
    }
    norm = sqrt(sum(greatest(name, lit(0.0)) ** 2 for name in z_scores))
    cause = coalesce(
        *(when(col(f"{name}_score") == greatest(*z_scores), name) for name in _MEASURES)
    )
    is_price_spike = greatest("move_score", "range_score") > threshold
    is_fault = is_price_spike & (col("lasting_share") < _MIN_PERSISTENCE_RATIO)
    finding = when(is_fault, "feed fault").otherwise("market event")
    return (
        metrics_df.join(baselines_df, list(PAIR_KEY), "left")
        .withColumns(z_scores)
        .select(
            *metrics_df.columns,
            *z_scores,
            when(isnotnull("candles"), norm).alias("score"),
        )
        .withColumns(
            {"cause": cause, "finding": when(col("score") > threshold, finding)}
        )
    )


def _compute_candle_metrics(trades: DataFrame) -> DataFrame:
    """Compute each candle's move and range in basis points, and the persistence of its swing.

    The price levels before and after a candle are medians of three closes. The move is measured
    from the previous close or the prior level, whichever is nearer, so that neither a bad close
    nor a real jump also flags the next candle.
    """
    minute = period_index("candle_start", MINUTE)
    day = period_index("candle_start", DAY)

    def median_close(window: WindowSpec) -> Column:
        a, b, c = (lag("close", n).over(window) for n in (1, 2, 3))
        return when(c.isNull(), a).otherwise(
            greatest(least(a, b), least(a, c), least(b, c))
        )

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": median_close(window),
            "last_close": lag("close").over(window),
            "minutes": minute - lag(minute).over(window),
        }

    columns = ("candle_start", "high", "low", "close", "volume_usd", "trade_count")
    candles_df = build_candles(trades).select(
        *PAIR_KEY, *columns, (-minute).alias("backwards")
    )
    candles_df = with_lookback_columns(
        candles_df.withColumn(SLICE, day),
        PAIR_KEY,
        ["candle_start"],
        lag_columns,
        reach=3,
    )
    candles_df = with_lookback_columns(
        candles_df.withColumn(SLICE, -day),
        PAIR_KEY,
        ["backwards"],
        lambda w: {"after": median_close(w)},
        reach=3,
    )
    move_from_close, move_from_median = (
        _basis_points("close", base) for base in ("last_close", "before")
    )
    move = when(
        F.abs(move_from_close) < F.abs(move_from_median), move_from_close
    ).otherwise(move_from_median)
    swing = _basis_points(greatest("high", "before"), least("low", "before"))
    return candles_df.select(
        *PAIR_KEY,
        "candle_start",
        "trade_count",
        # Scale by the square root of time, as for a random walk, so moves over gaps are comparable.
        (move / sqrt("minutes")).alias("move_bps"),
        _basis_points("high", "low").alias("range_bps"),
        "volume_usd",
        try_divide(F.abs(_basis_points("after", "before")), swing).alias(
            "lasting_share"
        ),
    )


def _basis_points(price: Column | str, base: Column | str) -> Column:
    return 10_000 * (ln(price) - ln(base))


def _z_score(value: Column, percentiles: Column) -> Column:
    stddev = greatest(
        (percentiles[1] - percentiles[0]) / _P90_DEVIATIONS, lit(_MIN_SPREAD)
    )
    return (value - percentiles[0]) / stddev
