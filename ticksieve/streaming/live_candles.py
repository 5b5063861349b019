"""One-minute candles per pair and exchange, including in-progress minutes and all late trades."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticksieve.functions.times import MINUTE, period_start
from ticksieve.functions.trades import MARKET_KEY, TRADE_ORDER
from ticksieve.operators.candles import (
    PRICES,
    finalize_candles,
    merge_aggregates,
    trade_aggregates,
)
from ticksieve.streaming.runner import MicroBatch, start_stream
from ticksieve.streaming.tallies import PartialAggregateTable, max_stream_batch
from ticksieve.tables.catalog import ByHour, Namespace, TableSpec

_CANDLE_KEYS = ("candle_start", *MARKET_KEY)
_TRADE_POINT_TYPE = "struct<trade_time: timestamp, trade_id: string, price: double>"

LIVE_CANDLES = TableSpec(
    name="candles_live",
    comment="Minute candles per pair and exchange, each as one or more tallies to be merged.",
    quality="gold",
    partition=ByHour("trade_hour", "candle_start"),
    columns=(
        "crypto_pair string, exchange_id int, candle_start timestamp, open double, high double,"
        " low double, close double, volume double, volume_usd double, trade_count bigint,"
        f" last_batch int, turnover double, opening {_TRADE_POINT_TYPE}, closing {_TRADE_POINT_TYPE}"
    ),
)


def _merge_partial_candles(partial_candles: DataFrame) -> DataFrame:
    last_batch = F.max("last_batch").alias("last_batch")
    return finalize_candles(
        partial_candles.groupBy(*_CANDLE_KEYS).agg(
            *merge_aggregates(), last_batch, max_stream_batch()
        )
    )


PARTIAL_AGGREGATES = PartialAggregateTable(
    LIVE_CANDLES, _CANDLE_KEYS, _merge_partial_candles
)


def start(
    trades: DataFrame, namespace: Namespace, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that upserts candles by adding each micro-batch's partial aggregates."""

    def write_batch(batch: MicroBatch) -> None:
        candle_start = period_start("trade_time", MINUTE).alias("candle_start")
        last_batch = F.max("batch_no").alias("last_batch")
        partial_candles = batch.rows.groupBy(candle_start, *MARKET_KEY).agg(
            *trade_aggregates(), last_batch
        )
        PARTIAL_AGGREGATES.add(namespace, batch, finalize_candles(partial_candles))

    input_df = trades.select(
        *MARKET_KEY, *TRADE_ORDER, "size", "trade_value_usd", "batch_no"
    )
    table = namespace.table(LIVE_CANDLES)
    return start_stream(
        namespace, "live_candles", input_df, write_batch, [table], interval
    )


def read(namespace: Namespace) -> DataFrame:
    """Return the current candles, one row each, excluding the columns used only for merging."""
    columns = (
        "candle_start",
        *PRICES,
        "volume",
        "volume_usd",
        "trade_count",
        "last_batch",
    )
    return PARTIAL_AGGREGATES.read(namespace).select(*MARKET_KEY, *columns)
