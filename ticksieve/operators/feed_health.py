"""Completeness and latency checks for exchange feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    lit,
    struct,
    timestamp_millis,
    try_divide,
    try_multiply,
    when,
)

from ticksieve.functions.numbers import widen_to_decimal
from ticksieve.functions.times import DAY, MIN_EPOCH_MS, MAX_EPOCH_MS, MINUTE, millis
from ticksieve.functions.trades import TRADE_KEY
from ticksieve.operators.ordered import (
    SLICE,
    with_lookback_columns,
    assign_balanced_slices,
)
from ticksieve.operators.quality import TRADE_RULES, is_valid, filter_valid

_CELLS_PER_SLICE = 2**16


def find_feed_gaps(
    messages: DataFrame, threshold: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find gaps over ``threshold`` between an exchange's consecutive messages, valid or not."""
    received_ms = col("received_timestamp_ms")
    threshold_ms = millis(threshold)
    # A gap over the threshold can't fit inside a time bucket (cell) of that width, so only each
    # bucket's first and last timestamps are needed.
    buckets_df = (
        messages.where(
            col("exchange_id").isNotNull()
            & received_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
        )
        .groupBy("exchange_id", floor(received_ms / max(threshold_ms, 1)).alias("cell"))
        .agg(F.min(received_ms).alias("first"), F.max(received_ms).alias("last"))
        .withColumn(SLICE, floor(col("cell") / _CELLS_PER_SLICE))
    )
    gap_ms = col("first") - col("previous")
    gaps_df = with_lookback_columns(
        buckets_df,
        ["exchange_id"],
        ["cell"],
        lambda window: {"previous": lag("last").over(window)},
        keep=gap_ms > threshold_ms,
    )
    return gaps_df.select(
        "exchange_id",
        timestamp_millis("previous").alias("silent_from"),
        timestamp_millis("first").alias("silent_until"),
        gap_ms.alias("silent_ms"),
    )


def find_id_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps in the sequential trade IDs of each exchange and pair.

    IDs that aren't plain numbers of up to 18 digits are treated as opaque, unordered and ignored.
    """
    keys = ["exchange_id", "crypto_pair"]
    numeric_ids_df = (
        messages.dropna(subset=keys)
        .where(col("trade_id").rlike(r"\A[0-9]{1,18}\z"))
        .select(*keys, col("trade_id").try_cast("bigint").alias("number"))
    )
    missing_count = col("number") - col("previous") - 1
    gaps_df = with_lookback_columns(
        assign_balanced_slices(numeric_ids_df, keys, ["number"]),
        keys,
        ["number"],
        lambda window: {"previous": lag("number").over(window)},
        keep=missing_count > 0,
    )
    return gaps_df.select(
        *keys,
        (col("previous") + 1).alias("first_missing"),
        (col("number") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
    )


def exchange_scorecard(
    messages: DataFrame, exchanges: DataFrame, latency_threshold: timedelta = 2 * MINUTE
) -> DataFrame:
    """Count quarantined, duplicate and delayed messages per exchange, in ``exchanges`` or not."""
    is_clean = is_valid()
    is_clean_with_key = (
        is_clean & col("crypto_pair").isNotNull() & (col("trade_id") != "")
    )
    latency = widen_to_decimal(col("received_timestamp_ms")) - col("trade_timestamp_ms")
    distinct_trades = count_distinct(
        when(is_clean_with_key, col("crypto_pair")),
        when(is_clean_with_key, col("trade_id")),
    )
    counts_df = messages.groupBy(
        col("exchange_id").cast("bigint").alias("exchange_id")
    ).agg(
        count("*").alias("message_count"),
        count_if(~is_clean).alias("quarantined_count"),
        (count_if(is_clean_with_key) - distinct_trades).alias("repeat_count"),
        count_if(is_clean & (latency > millis(latency_threshold))).alias(
            "delayed_count"
        ),
    )
    scorecard_df = counts_df.join(exchanges, "exchange_id", "full").fillna(
        0, counts_df.columns[1:]
    )
    return scorecard_df.select(
        "exchange_id",
        "exchange_name",
        "message_count",
        "quarantined_count",
        try_divide("quarantined_count", "message_count").alias("quarantined_share"),
        "repeat_count",
        "delayed_count",
    )


def repair_timestamps(bronze: DataFrame, tolerance: timedelta = DAY) -> DataFrame:
    """Return otherwise valid messages with a missing or implausible timestamp, each with a repair.

    A timestamp is plausible if it is within ``tolerance`` of the receipt time. The source value is
    tried as seconds, microseconds and nanoseconds before falling back to the receipt time.
    """
    raw_timestamp = col("trade_timestamp_ms")
    received_ms = col("received_timestamp_ms")
    year_ms = millis(365 * DAY)

    def is_plausible(ms: Column) -> Column:
        return ms.between(
            received_ms - millis(tolerance), received_ms + millis(tolerance)
        )

    candidates = {
        "seconds": try_multiply(raw_timestamp, lit(1000)),
        "microseconds": _floor_divide(raw_timestamp, 10**3),
        "nanoseconds": _floor_divide(raw_timestamp, 10**6),
        "received": received_ms,
    }
    repair = coalesce(
        *(
            when(
                is_plausible(ms),
                struct(timestamp_millis(ms).alias("time"), lit(kind).alias("kind")),
            )
            for kind, ms in candidates.items()
        )
    )
    is_receipt_in_range = received_ms.between(
        MIN_EPOCH_MS + year_ms, MAX_EPOCH_MS - year_ms
    )
    other_rules = [rule for rule in TRADE_RULES if rule.name != "valid_trade_time"]
    return (
        filter_valid(bronze, other_rules)
        .where(
            when(
                is_receipt_in_range,
                raw_timestamp.isNull() | ~is_plausible(raw_timestamp),
            )
        )
        .select(
            *TRADE_KEY,
            "price",
            "size",
            raw_timestamp,
            received_ms,
            repair["time"].alias("trade_time"),
            repair["kind"].alias("repair_kind"),
        )
    )


def _floor_divide(value: Column, divisor: int) -> Column:
    """Perform integer floor division, exact for all 64-bit values."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")
