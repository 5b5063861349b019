"""Price and volume metrics. All functions expect trades that have passed ``MARKET_RULES``."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    element_at,
    explode,
    explode_outer,
    floor,
    grouping_id,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    unix_date,
    unix_millis,
    when,
)

from ticksieve.functions.numbers import sum_if
from ticksieve.functions.times import DAY, HOUR, MINUTE, millis, period_start, utc_date
from ticksieve.functions.trades import MARKET_KEY, PAIR_KEY, trade_side, turnover
from ticksieve.operators.candles import build_candles
from ticksieve.operators.joins import Lookup, join_null_safe
from ticksieve.operators.ordered import top_n_per_group

# A pair has at most one tick per millisecond, so this width bounds the row count of a slice.
_TICK_SLICE_WIDTH = 10 * MINUTE


def daily_summary(trades: DataFrame) -> DataFrame:
    """Compute close, turnover, average prices and day-over-day close ratio per pair and UTC day.

    ``vwap`` weights prices by size. ``twap`` weights each by the time until the day's next trade,
    and the last by the time until midnight.
    """
    keys = (*PAIR_KEY, "trade_date")
    totals_df = trades.groupBy(
        *PAIR_KEY, utc_date("trade_time").alias("trade_date")
    ).agg(
        count("*").alias("trade_count"),
        count_distinct("exchange_id").alias("exchange_count"),
        F.sum(turnover()).alias("turnover"),
        F.sum("size").alias("volume"),
    )
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("trade_date")
    is_consecutive_day = (
        datediff("trade_date", lag("trade_date").over(pair_window)) == 1
    )
    return totals_df.join(_compute_twap(trades), list(keys)).select(
        *keys,
        "close",
        "trade_count",
        "exchange_count",
        "turnover",
        (col("turnover") / col("volume")).alias("vwap"),
        "twap",
        when(is_consecutive_day, col("close") / lag("close").over(pair_window)).alias(
            "close_ratio"
        ),
    )


def top_movers(trades: DataFrame, limit: int = 5, min_trades: int = 5) -> DataFrame:
    """Return each hour's top gainers and losers among pairs with at least ``min_trades`` trades."""
    ratio = col("price_ratio")
    moves_df = (
        build_candles(trades, HOUR)
        .where(col("trade_count") >= min_trades)
        .withColumnRenamed("candle_start", "hour_start")
        .withColumn("price_ratio", col("close") / col("open"))
        .where(ratio != 1)
        .withColumn("direction", when(ratio > 1, "up").otherwise("down"))
    )
    keys = ("hour_start", "direction")
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    ranked_df = top_n_per_group(moves_df, keys, [sort_key, *PAIR_KEY], limit, "place")
    return ranked_df.select(*keys, "place", *PAIR_KEY, "open", "close", ratio)


def largest_trades(trades: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` trades by USD value per pair and UTC day."""
    detail_columns = ("trade_time", "trade_id", "exchange_id", "price", "size")
    dated_df = trades.withColumn("trade_date", utc_date("trade_time"))
    ranked_df = top_n_per_group(
        dated_df,
        ["trade_date", *PAIR_KEY],
        [desc("trade_value_usd"), *detail_columns],
        limit,
        "place",
    )
    return ranked_df.select(
        *PAIR_KEY, "trade_date", "place", *detail_columns, "trade_value_usd"
    )


def volume_rollup(
    trades: DataFrame, pairs: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Compute daily turnover and its share by sector and exchange, with subtotals per ``grain``."""
    day, sector, exchange = (
        col(name) for name in ("trade_date", "sector", "exchange_name")
    )
    grain = element_at(
        lit(["sector_exchange", "sector", "exchange", "day"]),
        grouping_id().cast("int") + 1,
    )
    # Aggregate first so that the dimension tables join to only one row per market and day.
    totals_df = (
        trades.groupBy(utc_date("trade_time").alias("trade_date"), *MARKET_KEY)
        .agg(count("*").alias("trade_count"), F.sum(turnover()).alias("turnover"))
        .join(pairs.withColumnRenamed("pair", *PAIR_KEY), list(PAIR_KEY), "left")
        .join(exchanges, "exchange_id", "left")
        .fillna("unknown", ["sector", "exchange_name"])
        .groupingSets(
            [[day, sector, exchange], [day, sector], [day, exchange], [day]],
            day,
            sector,
            exchange,
        )
        .agg(
            grain.alias("grain"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("turnover").alias("turnover"),
        )
    )
    daily_turnover = F.max(when(col("grain") == "day", col("turnover"))).over(
        Window.partitionBy(day)
    )
    return totals_df.select(
        day,
        "grain",
        sector,
        exchange,
        "trade_count",
        "turnover",
        try_divide("turnover", daily_turnover).alias("share_of_day"),
    )


def buy_sell_flow(trades: DataFrame) -> DataFrame:
    """Compute each pair's hourly volume by side, with the hourly and cumulative buy share."""
    hourly_df = trades.groupBy(
        *PAIR_KEY, period_start("trade_time", HOUR).alias("hour_start")
    ).agg(
        sum_if(trade_side() == "buy", "size").alias("buy_volume"),
        sum_if(trade_side() == "sell", "size").alias("sell_volume"),
        sum_if(trade_side().isNull(), "size").alias("unsided_volume"),
    )
    # Partitioning by pair is safe: each has under 9,000 hourly rows a year, regardless of volume.
    cumulative_window = Window.partitionBy(*PAIR_KEY).orderBy("hour_start")
    buy_volume = col("buy_volume")
    buy_sell_volume = col("buy_volume") + col("sell_volume")
    return hourly_df.withColumns(
        {
            "buy_share": try_divide(buy_volume, buy_sell_volume),
            "running_buy_share": try_divide(
                F.sum(buy_volume).over(cumulative_window),
                F.sum(buy_sell_volume).over(cumulative_window),
            ),
        }
    )


def condition_breakdown(trades: DataFrame) -> DataFrame:
    """Compute trade count and turnover per exchange and condition code (null if there is none)."""
    codes = explode_outer(array_distinct(array_compact("conditions")))
    code_totals_df = (
        trades.groupBy("exchange_id", "conditions")
        .agg(count("*").alias("trade_count"), F.sum(turnover()).alias("turnover"))
        .withColumn("condition_code", codes)
        .groupBy("exchange_id", "condition_code")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.sum("turnover").alias("turnover"),
        )
    )
    exchange_totals_df = trades.groupBy("exchange_id").agg(
        count("*").alias("all_trades")
    )
    return (
        join_null_safe(code_totals_df, exchange_totals_df, ["exchange_id"])
        .withColumn("share_of_exchange", col("trade_count") / col("all_trades"))
        .drop("all_trades")
    )


def exchange_spread(trades: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Compute the close price spread for each pair and interval traded on two or more exchanges."""
    close = col("close")
    exchange = col("exchange_id")
    low = col("low_close")
    high = col("high_close")
    return (
        build_candles(trades.where(exchange.isNotNull()), interval, MARKET_KEY)
        .groupBy("candle_start", *PAIR_KEY)
        .agg(
            count("*").alias("exchange_count"),
            min_by(exchange, struct(close, exchange)).alias("low_exchange"),
            F.min(close).alias("low_close"),
            min_by(exchange, struct(-close, exchange)).alias("high_exchange"),
            F.max(close).alias("high_close"),
        )
        .where(col("exchange_count") >= 2)
        .select(
            *PAIR_KEY,
            "candle_start",
            "exchange_count",
            "low_exchange",
            low,
            "high_exchange",
            high,
            ((high - low) / low * 10_000).alias("spread_bps"),
        )
    )


def large_trade_impact(
    trades: DataFrame, min_dollars: float = 10_000, horizon: timedelta = MINUTE
) -> DataFrame:
    """Compare the pair's last prices within ``horizon`` before and after each large trade."""
    detail_columns = (*MARKET_KEY, "trade_id", "trade_time", "price", "size")
    large_trades_df = trades.where(turnover() >= min_dollars).select(*detail_columns)
    offsets_ms = lit([-1, millis(horizon)])
    probes_df = (
        large_trades_df.select(*PAIR_KEY, "trade_time")
        .distinct()
        .withColumn("offset", explode(offsets_ms))
        .withColumn("ms", unix_millis("trade_time") + col("offset"))
    )
    is_before_trade = col("offset") < 0
    prices_df = (
        prices_as_of(probes_df, trades, horizon)
        .groupBy(*PAIR_KEY, "trade_time")
        .agg(
            F.max(when(is_before_trade, col("price"))).alias("price_before"),
            F.max(when(~is_before_trade, col("price"))).alias("price_after"),
        )
    )
    return (
        Lookup(prices_df, [*PAIR_KEY, "trade_time"])
        .join(large_trades_df)
        .withColumn("impact_ratio", col("price_after") / col("price_before"))
    )


def prices_as_of(
    probes_df: DataFrame, trades: DataFrame, max_age: timedelta
) -> DataFrame:
    """As-of join each probe row to its pair's last ``price`` at or before epoch millisecond ``ms``.

    The price is null if that trade is at least ``max_age`` old. Probes and ticks are sorted together
    within time slices. A tick is replicated to the next slice only if it can still be valid there.
    """
    ms, max_age_ms = col("ms"), millis(max_age)
    slice_width_ms = max(millis(_TICK_SLICE_WIDTH), max_age_ms)
    slice_ids = sequence(
        floor(ms / slice_width_ms), floor((ms + max_age_ms - 1) / slice_width_ms)
    )
    ticks_df = _last_price_per_ms(trades).select(
        *PAIR_KEY, ms, "price", explode(slice_ids).alias("slice")
    )
    combined_df = probes_df.withColumn("slice", floor(ms / slice_width_ms)).unionByName(
        ticks_df, allowMissingColumns=True
    )
    is_probe = col("price").isNull()
    as_of_window = (
        Window.partitionBy("slice", *PAIR_KEY)
        .orderBy(ms, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_tick_ms = F.max(when(~is_probe, ms)).over(as_of_window)
    as_of_price = when(
        ms - last_tick_ms < max_age_ms,
        last("price", ignorenulls=True).over(as_of_window),
    )
    return (
        combined_df.withColumn("current", as_of_price)
        .where(is_probe)
        .select(*probes_df.columns, col("current").alias("price"))
    )


def _last_price_per_ms(trades: DataFrame) -> DataFrame:
    """Return each pair's last price in every millisecond ``ms`` that has a trade."""
    last_trade = F.max(struct("trade_id", "price"))
    grouped_by_ms = trades.groupBy(unix_millis("trade_time").alias("ms"), *PAIR_KEY)
    return grouped_by_ms.agg(last_trade["price"].alias("price"))


def _compute_twap(trades: DataFrame) -> DataFrame:
    """Compute ``close`` and ``twap`` per pair and day, aggregating within and then across slices."""
    ms = col("ms")
    ticks_df = _last_price_per_ms(trades).withColumn(
        "slice", floor(ms / millis(_TICK_SLICE_WIDTH))
    )
    duration_ms = lead(ms).over(Window.partitionBy("slice", *PAIR_KEY).orderBy(ms)) - ms
    slice_stats_df = (
        ticks_df.withColumn("area", col("price") * coalesce(duration_ms, lit(0)))
        .groupBy("slice", *PAIR_KEY)
        .agg(
            F.sum("area").alias("area"),
            F.min(ms).alias("first"),
            F.max(ms).alias("last"),
            max_by("price", ms).alias("close"),
        )
        .withColumn("trade_date", utc_date(timestamp_millis("first")))
    )
    day_end_ms = (unix_date("trade_date").cast("bigint") + 1) * millis(DAY)
    next_tick_ms = lead("first").over(
        Window.partitionBy(*PAIR_KEY, "trade_date").orderBy("slice")
    )
    close_duration_ms = coalesce(next_tick_ms, day_end_ms) - col("last")
    return (
        slice_stats_df.withColumn(
            "area", col("area") + col("close") * close_duration_ms
        )
        .groupBy(*PAIR_KEY, "trade_date")
        .agg(
            max_by("close", "last").alias("close"),
            (F.sum("area") / (day_end_ms - F.min("first"))).alias("twap"),
        )
    )
