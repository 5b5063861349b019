"""Volume-weighted average price (VWAP) per pair over five-minute windows sliding every minute.

Trades are pre-aggregated per minute, and each window combines five of those aggregates. A window
is emitted once, when the latest trade is two minutes past its end. Spark's watermark would drop
trades that arrive after that; here they update only the windows that contain them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_millis, unix_millis, window
from pyspark.sql.streaming import StreamingQuery

from ticksieve.functions.times import MINUTE, millis, period_start
from ticksieve.functions.trades import PAIR_KEY, turnover
from ticksieve.sources.storage import materialize
from ticksieve.streaming.runner import MicroBatch, cached, start_stream
from ticksieve.streaming.tallies import PartialAggregateTable, max_stream_batch
from ticksieve.tables.catalog import ByHour, Namespace, Table, TableSpec

WINDOW_DURATION = 5 * MINUTE
SLIDE_DURATION = MINUTE
WATERMARK_DELAY = 2 * MINUTE

_SUM_COLUMNS = ("trade_count", "volume", "turnover")

MINUTE_SUMS = TableSpec(
    name="vwap_minutes",
    comment="Trades summed per pair and minute, from which the sliding windows are made.",
    quality="state",
    partition=ByHour("trade_hour", "minute"),
    columns=(
        "crypto_pair string, minute timestamp, trade_count bigint, volume double,"
        " turnover double, newest_trade timestamp"
    ),
)

SLIDING_VWAP = TableSpec(
    name="vwap_5m",
    comment="The volume-weighted price of each pair in closed five-minute windows.",
    quality="gold",
    partition=ByHour("end_hour", "window_end"),
    columns=(
        "crypto_pair string, window_start timestamp, window_end timestamp, trade_count bigint,"
        " volume double, vwap double"
    ),
)


def _merge_minute_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*PAIR_KEY, "minute").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.max("newest_trade").alias("newest_trade"),
        max_stream_batch(),
    )


PARTIAL_AGGREGATES = PartialAggregateTable(
    MINUTE_SUMS, (*PAIR_KEY, "minute"), _merge_minute_sums
)


def start(
    trades: DataFrame, namespace: Namespace, interval: timedelta | None = None
) -> StreamingQuery:
    """Add each micro-batch to the per-minute sums and append the newly closed windows.

    Only hourly partitions with windows affected by late trades are rewritten, in one statement.
    """
    minutes_table = namespace.table(MINUTE_SUMS)
    vwap_table = namespace.table(SLIDING_VWAP)

    def write_batch(batch: MicroBatch) -> None:
        sums = batch.rows.groupBy(
            *PAIR_KEY, period_start("trade_time", SLIDE_DURATION).alias("minute")
        ).agg(
            count("*").alias("trade_count"),
            F.sum("size").alias("volume"),
            F.sum(turnover()).alias("turnover"),
            F.max("trade_time").alias("newest_trade"),
        )
        with cached(sums):
            affected_hours = minutes_table.partitions_of(sums)
            PARTIAL_AGGREGATES.add(namespace, batch, sums)
        if not affected_hours:
            return
        windows_df = materialize(
            batch.stamped(
                _get_windows_to_emit(
                    minutes_table, vwap_table, affected_hours, batch.number
                )
            )
        )
        # A replay may sum in a different order, so match its windows by key rather than by value.
        needs_upsert = lit(True) if batch.replayed else ~col("is_new")
        vwap_table.upsert(windows_df.where(needs_upsert), [*PAIR_KEY, "window_start"])
        vwap_table.append(vwap_table.packed(windows_df.where(~needs_upsert)))

    input_df = trades.select(*PAIR_KEY, "trade_time", "price", "size")
    return start_stream(
        namespace,
        "sliding_vwap",
        input_df,
        write_batch,
        [minutes_table, vwap_table],
        interval,
    )


def _get_windows_to_emit(
    minutes_table: Table, vwap_table: Table, affected_hours: list[str], batch_id: int
) -> DataFrame:
    """Return closed windows that follow the last emitted one or contain trades from this batch."""
    watermark = timestamp_millis(
        lit(minutes_table.newest("newest_trade") - millis(WATERMARK_DELAY))
    )
    last_emitted_end_ms = vwap_table.newest(
        "window_end", among=col("stream_batch") < batch_id
    )
    window_end = col("window.end")
    is_new = lit(True)
    hours = minutes_table.partitions()
    if last_emitted_end_ms is not None:
        is_new = unix_millis(window_end) > last_emitted_end_ms
        first_open_hour = ByHour.of_ms(last_emitted_end_ms - millis(WINDOW_DURATION))
        # A window that crosses an hour boundary also needs minutes from the adjacent partition.
        candidate_hours = {
            int(hour) + offset for hour in affected_hours for offset in (-1, 0, 1)
        }
        hours = [
            hour
            for hour in hours
            if int(hour) in candidate_hours or int(hour) >= first_open_hour
        ]
    should_emit = is_new | (col("stream_batch") == batch_id)
    durations = (
        f"{millis(duration)} milliseconds"
        for duration in (WINDOW_DURATION, SLIDE_DURATION)
    )
    return (
        minutes_table.read(hours)
        .groupBy(*PAIR_KEY, window("minute", *durations))
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS), max_stream_batch())
        .where((window_end <= watermark) & should_emit)
        .select(
            *PAIR_KEY,
            col("window.start").alias("window_start"),
            window_end.alias("window_end"),
            "trade_count",
            "volume",
            (col("turnover") / col("volume")).alias("vwap"),
            is_new.alias("is_new"),
        )
    )
