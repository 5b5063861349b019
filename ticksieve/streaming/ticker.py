"""Maintain a ticker table with the latest trade of each pair on each exchange."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from ticksieve.functions.trades import MARKET_KEY, TRADE_ORDER
from ticksieve.streaming.runner import (
    MicroBatch,
    cached,
    limit_state_partitions,
    start_stream,
)
from ticksieve.tables.catalog import ByNumber, Namespace, TableSpec

TICKER = TableSpec(
    name="ticker",
    comment="The latest trade and the number of trades of each pair on each exchange.",
    quality="gold",
    # One partition is enough for one row per market; partitioning lets Spark stage each overwrite.
    partition=ByNumber("part", "0"),
    columns=(
        "crypto_pair string, exchange_id int, trade_time timestamp, trade_id string,"
        " price double, size double, trade_count bigint"
    ),
)


def start(
    trades: DataFrame, namespace: Namespace, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert the markets updated by each micro-batch.

    The state holds one row per market and emits totals rather than increments, so replays are
    idempotent. The latest trade is determined by event time, not arrival order.
    """
    table = namespace.table(TICKER)
    trade_struct = struct(*TRADE_ORDER, "size")
    latest_df = (
        trades.groupBy(*MARKET_KEY)
        .agg(F.max(trade_struct).alias("latest"), count("*").alias("trade_count"))
        .select(*MARKET_KEY, "latest.*", "trade_count")
    )

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.stamped(batch.rows)) as updates_df:
            table.upsert(updates_df, MARKET_KEY)

    with limit_state_partitions(latest_df):
        return start_stream(
            namespace, "ticker", latest_df, write_batch, [table], interval, "update"
        )
