"""Find late trades dropped by a watermark and compare the impact of different watermark delays."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    unix_millis,
)

from ticksieve.functions.numbers import sum_if
from ticksieve.functions.times import MINUTE, millis, period_index, period_start
from ticksieve.functions.trades import TRADE_KEY
from ticksieve.operators.joins import Lookup
from ticksieve.operators.ordered import running_max

CANDIDATE_DELAYS_SECONDS = (0, 10, 30, 120, 300, 900, 3600)


def find_late_trades(
    trades: DataFrame, delay: timedelta = 2 * MINUTE, interval: timedelta = MINUTE
) -> DataFrame:
    """Return trades whose candle had already closed when their batch arrived.

    A batch's watermark is the latest trade time in all earlier batches, minus ``delay``.
    ``behind_ms`` is how far a trade lags that watermark.
    """
    time_ms = unix_millis("trade_time")
    # This unpartitioned window processes only one row per batch.
    prior_batches_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = (
        trades.groupBy("batch_no")
        .agg(F.max(time_ms).alias("newest"))
        .select(
            "batch_no",
            (F.max("newest").over(prior_batches_window) - millis(delay)).alias(
                "watermark"
            ),
        )
    )
    candle_start = period_start("trade_time", interval)
    return (
        Lookup(watermarks_df, ["batch_no"])
        .join(trades.select("batch_no", *TRADE_KEY, "trade_time"))
        .where(unix_millis(candle_start) + millis(interval) <= col("watermark"))
        .select(
            "batch_no",
            *TRADE_KEY,
            "trade_time",
            candle_start.alias("candle_start"),
            (col("watermark") - time_ms).alias("behind_ms"),
        )
    )


def losses_by_delay(
    trades: DataFrame,
    delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS,
    interval: timedelta = MINUTE,
) -> DataFrame:
    """Count late trades and affected candles per delay, advancing the watermark on every record."""
    if min(delays_seconds) < 0:
        raise ValueError("a delay can't be negative")
    order = ("received_timestamp_ms", "time_ms")
    timestamped_df = trades.withColumn("time_ms", unix_millis("trade_time"))
    arrivals_df = timestamped_df.select(*order).dropna(subset=["received_timestamp_ms"])
    # Only earlier arrivals set a trade's watermark. Simultaneous arrivals that sort before it have
    # the same or an earlier event time, so they can't close its candle and needn't be excluded.
    running_max_df = running_max(arrivals_df, [], order, "time_ms", "newest_ms")
    candle_index = floor(col("time_ms") / millis(interval))
    ms_since_close = col("newest_ms") - (candle_index + 1) * millis(interval)
    late_counts = [col(f"late_{n}") for n in range(len(delays_seconds))]
    candle_counts_df = running_max_df.groupBy(candle_index).agg(
        count("*").alias("trades"),
        *(
            count_if(ms_since_close >= seconds * 1000).alias(f"late_{n}")
            for n, seconds in enumerate(delays_seconds)
        ),
    )
    delay_metrics = (
        struct(
            lit(seconds).alias("delay_seconds"),
            sum_if(late_count > 0, late_count).alias("late_count"),
            try_divide(F.sum(late_count), F.sum("trades")).alias("late_share"),
            count_if(late_count > 0).alias("candles_affected"),
        )
        for seconds, late_count in zip(delays_seconds, late_counts)
    )
    return candle_counts_df.agg(array(*delay_metrics).alias("losses")).select(
        inline("losses")
    )
