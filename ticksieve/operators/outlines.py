"""Outlines: rollups of trades per pair and period for price and volume charts.

With one period per pixel, a line through each period's first, last, lowest and highest trade
renders like the line through all trades (M4 aggregation; Jugel et al., 2014). Outlines roll up
exactly into longer periods. A single trade is also an outline, so one merge can combine both.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    inline,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from ticksieve.functions.times import millis
from ticksieve.functions.trades import PAIR_KEY, TRADE_ORDER

_TIME_POINT_TYPE = "struct<trade_time: timestamp, trade_id: string, price: double>"
_PRICE_POINT_TYPE = "struct<rank: double, trade_time: timestamp, price: double>"
OUTLINE_COLUMNS = (
    "crypto_pair string, width_ms bigint, period_start timestamp,"
    f" opening {_TIME_POINT_TYPE}, closing {_TIME_POINT_TYPE}, lowest {_PRICE_POINT_TYPE}, highest {_PRICE_POINT_TYPE},"
    " volume double, largest_size double, trade_count bigint"
)

_POINT_AGGREGATES = {
    "opening": F.min,
    "closing": F.max,
    "lowest": F.min,
    "highest": F.min,
}
_AMOUNT_AGGREGATES = {"volume": F.sum, "largest_size": F.max, "trade_count": F.sum}


def to_outlines(trades: DataFrame) -> DataFrame:
    """Convert each trade to a zero-width outline. Prices and sizes must be finite."""
    price = col("price")
    size = col("size")
    sort_key = struct(*TRADE_ORDER)
    return trades.select(
        *PAIR_KEY,
        col("trade_time").alias("period_start"),
        sort_key.alias("opening"),
        sort_key.alias("closing"),
        # Break ties on the lowest or highest price by the earliest trade time.
        struct(price.alias("rank"), "trade_time", price).alias("lowest"),
        struct((-price).alias("rank"), "trade_time", price).alias("highest"),
        size.alias("volume"),
        size.alias("largest_size"),
        lit(1).cast("bigint").alias("trade_count"),
    )


def merge(outlines: DataFrame, widths: Sequence[timedelta]) -> DataFrame:
    """Roll up outlines by pair and epoch-aligned period for each of ``widths``, in one shuffle.

    Each target width must be a multiple of the widths of the input ``outlines``.
    """
    width = col("width_ms")
    widths_ms = lit(list(map(millis, widths))).cast("array<bigint>")
    start = timestamp_millis(floor(unix_millis("period_start") / width) * width)
    return (
        outlines.withColumn("width_ms", explode(widths_ms))
        .groupBy(*PAIR_KEY, width, start.alias("period_start"))
        .agg(
            *(
                agg_fn(name).alias(name)
                for name, agg_fn in (_POINT_AGGREGATES | _AMOUNT_AGGREGATES).items()
            )
        )
    )


def price_line(outlines: DataFrame) -> DataFrame:
    """Explode each outline into up to four distinct ``(trade_time, price)`` trade points."""
    points = (
        struct(f"{name}.trade_time", f"{name}.price") for name in _POINT_AGGREGATES
    )
    return outlines.select(*PAIR_KEY, inline(array_distinct(array(*points))))


def volume_bars(outlines: DataFrame) -> DataFrame:
    """Return the ``volume``, ``largest_size`` and ``trade_count`` of each outline."""
    return outlines.select(*PAIR_KEY, "period_start", *_AMOUNT_AGGREGATES)
