"""OHLCV (open, high, low, close, volume) candle aggregation.

A *partial candle* is an aggregate that retains its opening and closing trades. Partial candles
are mergeable, which allows map-side aggregation before the shuffle, rolling narrower candles up
into wider ones, and merging in late trades.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    rint,
    sequence,
    struct,
    timestamp_millis,
    when,
)

from ticksieve.functions.numbers import format_shortest_decimal, round_to_cents
from ticksieve.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    millis,
    period_index,
    period_start,
    add_duration,
)
from ticksieve.functions.trades import PAIR_KEY, TRADE_ORDER, turnover
from ticksieve.operators.ordered import SLICE, with_lookback_columns, running_sums

PRICES = ("open", "high", "low", "close")
GOLD_COLUMNS = (
    "candle_start",
    "candle_end",
    *PRICES,
    "volume_btc",
    "volume_usd",
    "trade_count",
)


def trade_aggregates(order_by: Sequence[str] = TRADE_ORDER) -> list[Column]:
    """Return the aggregate expressions that reduce trades to a partial candle.

    ``order_by`` determines the opening and closing trades.
    """
    sort_key = struct(*dict.fromkeys([*order_by, "price"]))
    return [
        F.min(sort_key).alias("opening"),
        F.max(sort_key).alias("closing"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("size").alias("volume"),
        F.sum("trade_value_usd").alias("volume_usd"),
        F.sum(turnover()).alias("turnover"),
        count("*").alias("trade_count"),
    ]


def merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several partial candles into one."""
    return [
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *(
            F.sum(name).alias(name)
            for name in ("volume", "volume_usd", "turnover", "trade_count")
        ),
    ]


def finalize_candles(partial_candles: DataFrame) -> DataFrame:
    """Add ``open`` and ``close``, and round ``volume_usd`` to remove floating-point error."""
    return partial_candles.withColumns(
        {
            "open": col("opening.price"),
            "close": col("closing.price"),
            "volume_usd": round_to_cents(col("volume_usd")),
        }
    )


def build_candles(
    trades: DataFrame,
    width: timedelta = MINUTE,
    keys: Sequence[str] = PAIR_KEY,
    order_by: Sequence[str] = TRADE_ORDER,
) -> DataFrame:
    """Build one finalized candle per ``keys`` and epoch-aligned period that has a trade.

    Select only the columns you need; Spark prunes the unused aggregates.
    """
    candle_start = period_start("trade_time", width).alias("candle_start")
    partial_candles = trades.groupBy(candle_start, *keys).agg(
        *trade_aggregates(order_by)
    )
    return finalize_candles(partial_candles).withColumn(
        "candle_end", add_duration("candle_start", width)
    )


def gold_candles(trades: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Build candles over all trades, regardless of pair, in the gold table schema."""
    return _to_gold_schema(build_candles(trades, width, keys=()))


def streamed_gold_candles(
    trades: DataFrame,
    width: timedelta = MINUTE,
    delay: timedelta = 2 * MINUTE,
    watermark_start_ms: int = 0,
) -> DataFrame:
    """Build ``gold_candles`` from a stream, with a watermark ``delay`` behind the latest trade.

    In append mode a candle is emitted once, when the watermark reaches its end, and trades that
    arrive for it later are dropped. Spark initializes every watermark to the epoch, so pre-epoch
    trades are always late. To start it at ``watermark_start_ms`` instead, event time is shifted
    forward by a whole number of candle widths.
    """
    time_offset = width * -(watermark_start_ms // millis(width))
    partial_candles = (
        trades.withColumn("clock", add_duration("trade_time", time_offset))
        .withWatermark("clock", f"{millis(delay)} milliseconds")
        .groupBy(F.window("clock", f"{millis(width)} milliseconds"))
        .agg(*trade_aggregates())
    )
    bounds = {
        f"candle_{bound}": add_duration(f"window.{bound}", -time_offset)
        for bound in ("start", "end")
    }
    return _to_gold_schema(finalize_candles(partial_candles).withColumns(bounds))


def pair_candles(trades: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Build candles per pair, including the volume-weighted average price (VWAP)."""
    return build_candles(trades, width).select(
        *PAIR_KEY,
        "candle_start",
        "candle_end",
        *PRICES,
        "volume",
        "volume_usd",
        "trade_count",
        (col("turnover") / col("volume")).alias("vwap"),
    )


def rollup_candles(
    trades: DataFrame, widths: Sequence[timedelta] = (5 * MINUTE, HOUR, DAY)
) -> DataFrame:
    """Build candles per pair at several widths by rolling up a single per-minute aggregation."""
    if any(width % MINUTE for width in widths):
        raise ValueError("widths must be whole minutes")
    minute = period_start("trade_time", MINUTE).alias("minute")
    periods = (
        struct(
            lit(width // MINUTE).alias("width_minutes"),
            period_start("minute", width).alias("candle_start"),
        )
        for width in widths
    )
    keys = ("width_minutes", *PAIR_KEY, "candle_start")
    partial_candles = (
        trades.groupBy(minute, *PAIR_KEY)
        .agg(*trade_aggregates())
        .select("*", inline(array(*periods)))
        .groupBy("candle_start", "width_minutes", *PAIR_KEY)
        .agg(*merge_aggregates(), count("*").alias("traded_minutes"))
    )
    return finalize_candles(partial_candles).select(
        *keys, *PRICES, "volume", "volume_usd", "trade_count", "traded_minutes"
    )


def fill_gaps(minute_candles: DataFrame, max_minutes: int = 30) -> DataFrame:
    """Forward-fill each pair's gaps of up to ``max_minutes`` with flat candles at the last close.

    Longer gaps indicate an outage or an inactive market and are left unfilled.
    """
    minute = col("minute")
    lagged_df = with_lookback_columns(
        minute_candles.select(
            *PAIR_KEY, "candle_start", *PRICES, "volume", "trade_count"
        ).withColumns(
            {
                "minute": period_index("candle_start", MINUTE),
                SLICE: period_index("candle_start", DAY),
            }
        ),
        PAIR_KEY,
        ["minute"],
        lambda window: {
            "gap": minute - lag(minute).over(window) - 1,
            "last_close": lag("close").over(window),
        },
    )
    fill_count = when(col("gap") <= max_minutes, col("gap")).otherwise(0)
    is_filled = col("minutes_back") > 0
    return lagged_df.withColumn(
        "minutes_back", explode(sequence(lit(0), fill_count))
    ).select(
        *PAIR_KEY,
        timestamp_millis((minute - col("minutes_back")) * millis(MINUTE)).alias(
            "candle_start"
        ),
        *(
            when(is_filled, col("last_close")).otherwise(col(p)).alias(p)
            for p in PRICES
        ),
        *(
            when(is_filled, 0).otherwise(col(n)).alias(n)
            for n in ("volume", "trade_count")
        ),
        is_filled.alias("filled"),
    )


def value_bars(trades: DataFrame, dollars: int = 50_000) -> DataFrame:
    """Build dollar bars: candles that each span ``dollars`` of a pair's turnover.

    Trades are never split; each is assigned to a bar by the cumulative turnover before it. That
    sum is computed exactly, as whole bars plus remaining cents. If an extreme amount overflows the
    64-bit bar number, the pair's later trades are grouped under a null ``bar_no``.
    """
    bar_cents = 100 * dollars
    value = col("trade_value_usd")
    # Below 1e13 a double has cent precision; larger values are converted via their decimal form.
    has_cent_precision = value < 1e13
    is_in_range = value < 2.0**64 * dollars
    cents = when(has_cent_precision, rint(value * 100).cast("bigint"))
    decimal_value = format_shortest_decimal(value).cast("decimal(34, 2)")
    decimal_cents = when(~has_cent_precision & is_in_range, decimal_value * 100)
    decimal_bars = (decimal_cents - decimal_cents % bar_cents) / bar_cents
    sum_columns = {
        "bars": coalesce(
            call_function("div", cents, lit(bar_cents)), decimal_bars, lit(0)
        ).cast("decimal(20, 0)"),
        "cents": coalesce(
            cents % bar_cents, (decimal_cents % bar_cents).cast("bigint"), lit(0)
        ),
        "uncountable": (~is_in_range).cast("int"),
        "trades": lit(1),
    }
    order_by = (*TRADE_ORDER, "size")
    amounts_df = trades.select(*PAIR_KEY, *order_by, value).withColumns(sum_columns)
    cumulative_df = running_sums(amounts_df, PAIR_KEY, order_by, list(sum_columns))
    bars_before = expr(f"bars_so_far - bars + (cents_so_far - cents) DIV {bar_cents}")
    no_prior_overflow = col("uncountable_so_far") == col("uncountable")
    bar_no = when(no_prior_overflow, bars_before).try_cast("bigint")
    return cumulative_df.groupBy(*PAIR_KEY, bar_no.alias("bar_no")).agg(
        F.min("trade_time").alias("first_trade"),
        F.max("trade_time").alias("last_trade"),
        min_by("price", "trades_so_far").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", "trades_so_far").alias("close"),
        F.sum("size").alias("volume"),
        round_to_cents(F.sum(value)).alias("volume_usd"),
        count("*").alias("trade_count"),
    )


def _to_gold_schema(candles: DataFrame) -> DataFrame:
    return candles.withColumnRenamed("volume", "volume_btc").select(*GOLD_COLUMNS)
