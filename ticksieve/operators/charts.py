"""Chart datasets. Results stay distributed; rendering is left to the consumer."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from ticksieve.functions.numbers import is_finite
from ticksieve.functions.times import MINUTE, period_index, utc_date
from ticksieve.functions.trades import PAIR_KEY, TRADE_ORDER
from ticksieve.operators.cuts import Cuts
from ticksieve.operators.joins import Lookup
from ticksieve.operators.ordered import number_rows, running_sums


def compute_series_boundaries(trades: DataFrame) -> Cuts:
    """Compute range boundaries shared by the price and volume series.

    Their sort orders differ only among messages with the same trade ID and time.
    """
    return Cuts.of(trades.select(*PAIR_KEY, *TRADE_ORDER, "size"))


def price_series(trades: DataFrame, boundaries: Cuts | None = None) -> DataFrame:
    """Return each trade's price, numbered chronologically within its pair.

    Pass ``boundaries`` from ``compute_series_boundaries`` to save a scan.
    """
    return _series(trades, "price", boundaries)


def volume_series(trades: DataFrame, boundaries: Cuts | None = None) -> DataFrame:
    """Return each trade's size, numbered chronologically within its pair.

    Pass ``boundaries`` from ``compute_series_boundaries`` to save a scan.
    """
    return _series(trades, "size", boundaries)


def price_volume_points(trades: DataFrame) -> DataFrame:
    """Return one scatter point per trade, to be sized by dollar value and coloured by exchange."""
    return trades.select(*PAIR_KEY, "price", "size", "trade_value_usd", "exchange_id")


def value_histogram(trades: DataFrame, bins: int = 15) -> DataFrame:
    """Count trades in ``bins`` equal-width bins between the minimum and maximum finite value.

    Empty bins are included. Returns one bin if all values are equal, and none if there are no values.
    """
    value = col("trade_value_usd")
    values_df = trades.select(value).where(is_finite(value))
    low, high = values_df.agg(F.min(value), F.max(value)).first()
    if low is None:
        low, high, bins = 0.0, 0.0, 0
    elif low == high:
        bins = 1
    span = high - low
    bin_index = floor((value - low) / span * bins) if span else lit(0)
    binned_df = values_df.select(
        least(bin_index, lit(bins - 1)).alias("bin"), lit(1).alias("n")
    )
    all_bins_df = trades.sparkSession.range(bins, numPartitions=1).select("id", lit(0))
    counts_df = (
        binned_df.union(all_bins_df).groupBy("bin").agg(F.sum("n").alias("trade_count"))
    )

    def bin_edge(index: Column) -> Column:
        return low + span * index / max(bins, 1)

    return counts_df.select(
        col("bin").cast("int"),
        bin_edge(col("bin")).alias("bin_start"),
        bin_edge(col("bin") + 1).alias("bin_end"),
        "trade_count",
    )


def quality_summary(messages: DataFrame, is_clean: Column) -> DataFrame:
    """Return the count and share of clean and quarantined messages, always as two rows."""
    category_stats = (
        struct(
            lit(category).alias("category"),
            count_if(condition).alias("trade_count"),
            try_divide(count_if(condition), count("*")).alias("share"),
        )
        for category, condition in (
            ("Clean (Silver)", is_clean),
            ("Quarantined", ~is_clean),
        )
    )
    return messages.agg(array(*category_stats).alias("slices")).select(inline("slices"))


def quarantine_reasons(quarantined_df: DataFrame) -> DataFrame:
    """Count quarantined messages by reason."""
    return quarantined_df.groupBy("quarantine_reason").agg(
        count("*").alias("trade_count")
    )


def downsample_prices(trades: DataFrame, width: timedelta = 15 * MINUTE) -> DataFrame:
    """Return the first, last, lowest and highest trade of each pair and period.

    At one pixel per period, a line through these points looks like the full series (M4
    aggregation, Jugel et al., 2014). Price ties are broken by the earliest trade.
    """
    price = col("price")
    m4_aggs = (
        F.min(struct(*TRADE_ORDER)),
        F.max(struct(*TRADE_ORDER)),
        F.min(struct(price, "trade_time")),
        F.min(struct((-price).alias("negated"), "trade_time", price)),
    )
    point_columns = ("trade_time", "price")
    points = array(
        *(
            struct(*(trade[name].alias(name) for name in point_columns))
            for trade in m4_aggs
        )
    )
    periods_df = trades.groupBy(period_index("trade_time", width), *PAIR_KEY).agg(
        points.alias("points")
    )
    return periods_df.select(*PAIR_KEY, inline(array_distinct("points")))


def volume_by_price(trades: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return daily volume per price level, for ``pairs`` with a positive, finite ``price_band``."""
    band = col("price_band")
    bands_df = pairs.where((band > 0) & is_finite(band)).select(
        col("pair").alias(*PAIR_KEY), band
    )
    price_level = col("price") / band
    daily_keys = (*PAIR_KEY, "trade_date")
    levels_df = (
        Lookup(bands_df, PAIR_KEY)
        .join(trades)
        .where(price_level < 2.0**63)
        .withColumns(
            {"trade_date": utc_date("trade_time"), "level_no": floor(price_level)}
        )
        .groupBy(*daily_keys, "level_no")
        .agg(
            F.min(band).alias("price_band"),
            count("*").alias("trade_count"),
            F.sum("size").alias("volume"),
        )
    )
    return running_sums(
        levels_df, daily_keys, ["level_no"], ["volume"], unique=True
    ).select(
        *daily_keys,
        "level_no",
        (col("level_no") * band).alias("level_start"),
        "trade_count",
        "volume",
        (col("volume_so_far") / col("volume_total")).alias("cumulative_share"),
    )


def _series(trades: DataFrame, value_column: str, boundaries: Cuts | None) -> DataFrame:
    order_by = ("trade_time", "trade_id", value_column)
    series_boundaries = boundaries and boundaries.on([*PAIR_KEY, *order_by])
    return number_rows(
        trades,
        PAIR_KEY,
        order_by,
        "point_no",
        ["trade_time", value_column],
        series_boundaries,
    )
