"""Detect bursts: runs of trades per pair and exchange with no gap longer than one second.

A session window would drop late trades and sort all of a market's trades in one task. Instead,
trades are pre-aggregated to one row per second and merged into runs. Short runs are kept too,
since a late trade can connect two of them. Stored runs are split at hour boundaries to limit
how much each task sorts; ``read`` merges them across those boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from ticksieve.functions.times import HOUR, SECOND, period_index, add_duration
from ticksieve.functions.trades import MARKET_KEY
from ticksieve.streaming.runner import MicroBatch, start_stream
from ticksieve.streaming.tallies import PartialAggregateTable, max_stream_batch
from ticksieve.tables.catalog import ByHour, Namespace, TableSpec

MAX_TRADE_GAP = SECOND

RUNS = TableSpec(
    name="trade_runs",
    comment="Pieces of the runs of trades without a pause of over a second.",
    quality="gold",
    partition=ByHour("trade_hour", "first_trade"),
    columns=(
        "crypto_pair string, exchange_id int, first_trade timestamp, last_trade timestamp,"
        " trade_count bigint, volume double, low double, high double"
    ),
)


def _merge_partial_runs(pieces: DataFrame) -> DataFrame:
    """Merge partial runs by hour. Each unmerged batch adds at most 3,600 per market and hour."""
    return _merge_adjacent_runs(pieces, period_index("first_trade", HOUR))


PARTIAL_AGGREGATES = PartialAggregateTable(
    RUNS, (*MARKET_KEY, "first_trade"), _merge_partial_runs
)


def start(
    trades: DataFrame, namespace: Namespace, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that adds each micro-batch's per-second aggregates to the stored runs."""

    def write_batch(batch: MicroBatch) -> None:
        second_index = period_index("trade_time", MAX_TRADE_GAP).alias("second")
        per_second_aggregates = batch.rows.groupBy(*MARKET_KEY, second_index).agg(
            F.min("trade_time").alias("first_trade"),
            F.max("trade_time").alias("last_trade"),
            count("*").alias("trade_count"),
            F.sum("size").alias("volume"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        PARTIAL_AGGREGATES.add(namespace, batch, per_second_aggregates)

    input_df = trades.select(*MARKET_KEY, "trade_time", "price", "size")
    return start_stream(
        namespace, "bursts", input_df, write_batch, [namespace.table(RUNS)], interval
    )


def read(namespace: Namespace, min_trades: int = 10) -> DataFrame:
    """Return bursts of at least ``min_trades`` trades, including those still in progress."""
    is_burst = col("trade_count") >= min_trades
    padded_bounds = (
        add_duration("first_trade", -MAX_TRADE_GAP),
        add_duration("last_trade", MAX_TRADE_GAP),
    )
    near_hour_boundary = period_index(padded_bounds[0], HOUR) != period_index(
        padded_bounds[1], HOUR
    )
    runs = PARTIAL_AGGREGATES.read(namespace).where(is_burst | near_hour_boundary)
    # At most two runs per market and hour can merge with runs from other hours.
    merged_runs = _merge_adjacent_runs(
        runs, when(~near_hour_boundary, period_index("first_trade", HOUR))
    )
    return merged_runs.where(is_burst).drop("stream_batch")


def _merge_adjacent_runs(runs: DataFrame, partition_key: Column) -> DataFrame:
    """Merge runs that overlap or are at most ``MAX_TRADE_GAP`` apart, per market and ``partition_key``."""
    run_window = Window.partitionBy(*MARKET_KEY, "within").orderBy(
        "first_trade", "last_trade"
    )
    max_previous_end = F.max("last_trade").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = col("first_trade") > add_duration(max_previous_end, MAX_TRADE_GAP)
    return (
        runs.withColumn("within", partition_key)
        .withColumn("starts_anew", is_new_run)
        .withColumn("run_no", count_if("starts_anew").over(run_window))
        .groupBy(*MARKET_KEY, "within", "run_no")
        .agg(
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            max_stream_batch(),
        )
        .drop("within", "run_no")
    )
