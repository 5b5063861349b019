"""Deduplicate the clean trade stream, no matter how late duplicates arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticksieve.functions.trades import TRADE_KEY
from ticksieve.operators.duplicates import VERSION_COLUMNS
from ticksieve.operators.joins import Lookup
from ticksieve.streaming.runner import MicroBatch, start_stream
from ticksieve.tables.catalog import ByHour, Namespace, TableSpec

DEDUPLICATED_TRADES = TableSpec(
    name="trades_first_copies",
    comment="Each version of a clean trade once, with the upload that first brought it.",
    quality="silver",
    partition=ByHour("trade_hour", "trade_time"),
    columns=(
        "exchange_id int, crypto_pair string, trade_id string, trade_time timestamp,"
        " price double, size double, batch_no int"
    ),
)


def start(
    trades: DataFrame, namespace: Namespace, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that appends trades not already in the table.

    ``dropDuplicates`` would need unbounded state and would shuffle all duplicates of a trade to
    the same task. Instead, duplicates are combined before the shuffle and the target table serves
    as the state. A duplicate has the same timestamp as its original, so only the incoming trades'
    hourly partitions are read. This also makes micro-batch replays idempotent.
    """
    table = namespace.table(DEDUPLICATED_TRADES)
    dedup_keys = (*TRADE_KEY, *VERSION_COLUMNS)

    def write_batch(batch: MicroBatch) -> None:
        incoming_lookup = Lookup(
            batch.rows.groupBy(*dedup_keys).agg(F.min("batch_no").alias("batch_no")),
            dedup_keys,
        )
        existing_trades = table.read(table.partitions_of(incoming_lookup.table)).select(
            *dedup_keys
        )
        # Late trades span many partitions but match few rows, so pre-filter to avoid shuffling the rest.
        existing_lookup = Lookup(
            incoming_lookup.candidates(existing_trades), dedup_keys, rare_matches=True
        )
        new_trades = existing_lookup.join(incoming_lookup.table, "left_anti")
        table.append(table.packed(batch.stamped(new_trades)))

    input_df = trades.select(*dedup_keys, "batch_no")
    return start_stream(namespace, "dedup", input_df, write_batch, [table], interval)
