"""Alert on price jumps between consecutive trades of a pair on an exchange."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ticksieve.functions.trades import MARKET_KEY, TRADE_ORDER
from ticksieve.operators.joins import Lookup
from ticksieve.operators.ordered import with_lookback_columns, assign_balanced_slices
from ticksieve.sources.storage import materialize
from ticksieve.streaming.runner import MicroBatch, start_stream
from ticksieve.tables.catalog import ByNumber, Namespace, Table, TableSpec

PRICE_JUMPS = TableSpec(
    name="price_jumps",
    comment="Trades whose price jumped from that of the trade before.",
    quality="alerts",
    partition=ByNumber("upload", "batch_no"),
    columns=(
        "crypto_pair string, exchange_id int, batch_no int, trade_id string,"
        " trade_time timestamp, price double, previous_price double, price_ratio double"
    ),
)

# Micro-batches alternate between two partitions, so a replay can still read its initial state.
LAST_PRICES = TableSpec(
    name="price_jumps_state",
    comment="The newest trade of each market, with and without the newest upload.",
    quality="state",
    partition=ByNumber("slot", "stream_batch % 2"),
    columns=(
        "crypto_pair string, exchange_id int, trade_time timestamp, price double,"
        " time_without timestamp, price_without double"
    ),
)

LATEST_UPLOAD_TRADES = TableSpec(
    name="price_jumps_upload",
    comment="The trades of the newest upload, of which more may come.",
    quality="state",
    partition=ByNumber("upload", "batch_no"),
    columns=(
        "crypto_pair string, exchange_id int, batch_no int, trade_time timestamp,"
        " trade_id string, price double"
    ),
)

# A group is one market's trades in one upload. Only the saved state's group has is_new = false.
_GROUP_KEYS = (*MARKET_KEY, "is_new", "batch_no")
_PRIOR_UPLOAD_COLUMNS = ("time_without", "price_without")

# Groups up to this size are sorted in a single task, which avoids three shuffles.
MAX_TRADES_PER_TASK = 50_000


def start(
    trades: DataFrame,
    namespace: Namespace,
    interval: timedelta | None = None,
    low_ratio: float = 0.95,
    high_ratio: float = 1.05,
) -> StreamingQuery:
    """Append an alert for each price jump, processing uploads in ascending order.

    A trade is skipped as stale if an earlier upload contains a later trade for the same market.
    State is stored in a table because ``applyInPandasWithState`` would send all of a market's
    trades through a single task.

    An upload can span several micro-batches whose trades interleave in event time, so the latest
    upload is buffered. When a market receives out-of-order trades, only the buffered trades from
    the earliest such timestamp onward are reprocessed, and their alerts are replaced.
    A null upload number defaults to the micro-batch ID.
    """
    alerts_table, state_table, buffer_table = map(
        namespace.table, (PRICE_JUMPS, LAST_PRICES, LATEST_UPLOAD_TRADES)
    )
    upload_col = col("batch_no")

    def detect_jumps(trades_df: DataFrame, boundaries: Lookup) -> DataFrame:
        ratio = col("price") / col("previous_price")
        is_jump = ~ratio.between(low_ratio, high_ratio)
        is_stale = coalesce(col("trade_time") < col("time_before"), lit(False))
        is_skewed = col("trades") > MAX_TRADES_PER_TASK
        current_df = boundaries.join(trades_df).where(~is_stale)
        columns = (*_GROUP_KEYS, *TRADE_ORDER, "price_before")
        group_window = Window.partitionBy(*_GROUP_KEYS).orderBy(*TRADE_ORDER)
        unskewed_df = current_df.where(~is_skewed).select(*columns)
        jumps_df = unskewed_df.withColumns(_previous_trade_columns(group_window)).where(
            is_jump
        )
        if not boundaries.table.where(is_skewed).isEmpty():
            # A duplicate of the previous trade is never a jump, so deduplicate before slicing.
            skewed_df = current_df.where(is_skewed).select(*columns).distinct()
            sliced_df = assign_balanced_slices(
                skewed_df, _GROUP_KEYS, TRADE_ORDER, unique=True
            )
            skewed_jumps_df = with_lookback_columns(
                sliced_df,
                _GROUP_KEYS,
                TRADE_ORDER,
                _previous_trade_columns,
                keep=is_jump,
            )
            jumps_df = jumps_df.unionByName(skewed_jumps_df)
        return jumps_df.withColumn("price_ratio", ratio)

    def write_batch(batch: MicroBatch) -> None:
        incoming_df = batch.rows.fillna({"batch_no": batch.number})
        last_trades_df = materialize(_get_last_trade_per_group(incoming_df))
        first_upload, last_upload = last_trades_df.agg(
            F.min(upload_col), F.max(upload_col)
        ).first()
        state_df = state_table.read([str((batch.number - 1) % 2)])
        if last_upload is None:
            state_table.overwrite(batch.stamped(state_df))
            return
        buffered_uploads = buffer_table.partitions()
        buffered_df = buffer_table.read([str(first_upload)]).where(
            col("stream_batch") < batch.number
        )
        continues_upload = (
            str(first_upload) in buffered_uploads and not buffered_df.isEmpty()
        )
        overlaps = (
            _find_overlapping_markets(
                incoming_df.where(upload_col == first_upload), state_df
            )
            if continues_upload
            else None
        )
        pending_df, baseline_df = incoming_df, state_df
        if overlaps is not None:
            reprocess_df, baseline_df = _get_trades_to_reprocess(
                buffered_df, state_df, overlaps
            )
            pending_df = pending_df.unionByName(reprocess_df.select(pending_df.columns))
            last_trades_df = _get_last_trade_per_group(pending_df)
        pending_df = pending_df.withColumn("is_new", lit(True))
        boundaries = Lookup(
            _get_group_boundaries(last_trades_df, baseline_df), _GROUP_KEYS
        )
        if overlaps is None:
            batch.append(alerts_table, detect_jumps(pending_df, boundaries))
        else:
            _overwrite_alert_partitions(
                alerts_table,
                batch,
                detect_jumps(pending_df, boundaries),
                first_upload,
                overlaps,
            )
        prices_df = _get_last_prices(boundaries.table, last_upload)
        if continues_upload and first_upload == last_upload:
            prior_upload_df = state_df.select(*MARKET_KEY, *_PRIOR_UPLOAD_COLUMNS)
            prices_df = prices_df.drop(*_PRIOR_UPLOAD_COLUMNS).join(
                prior_upload_df, list(MARKET_KEY), "left"
            )
        state_table.overwrite(batch.stamped(prices_df))
        batch.append(buffer_table, incoming_df.where(upload_col == last_upload))
        # Retain the batch's first upload, since a replay would need it.
        buffer_table.drop(
            [name for name in buffered_uploads if int(name) < first_upload]
        )

    input_df = trades.where(col("exchange_id").isNotNull()).select(
        *MARKET_KEY, "batch_no", *TRADE_ORDER
    )
    return start_stream(
        namespace,
        "price_jumps",
        input_df,
        write_batch,
        [alerts_table, state_table, buffer_table],
        interval,
    )


def _find_overlapping_markets(
    incoming_df: DataFrame, state_df: DataFrame
) -> Lookup | None:
    """Return markets where a continued upload overlaps processed trades, or None if none do.

    The ``since`` column holds each market's earliest overlapping trade time.
    """
    latest_df = state_df.select(
        *MARKET_KEY, col("trade_time").alias("newest"), "time_without"
    )
    late_df = (
        Lookup(latest_df, MARKET_KEY)
        .join(incoming_df)
        .where(_is_in_order())
        .where("trade_time <= newest")
    )
    overlap_starts_df = late_df.groupBy(*MARKET_KEY, "time_without").agg(
        F.min("trade_time").alias("since")
    )
    overlaps = Lookup(overlap_starts_df, MARKET_KEY)
    return None if overlaps.table.isEmpty() else overlaps


def _get_trades_to_reprocess(
    buffered_df: DataFrame, state_df: DataFrame, overlaps: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Return the buffered trades to reprocess and each market's latest trade before them."""
    affected_df = overlaps.join(buffered_df)
    needs_reprocessing = col("trade_time") >= col("since")
    last_unaffected_df = (
        affected_df.where(_is_in_order() & ~needs_reprocessing)
        .groupBy(*MARKET_KEY)
        .agg(F.max(struct(*TRADE_ORDER)).alias("last"))
    )
    rolled_back_df = (
        overlaps.join(state_df, "left_semi")
        .join(last_unaffected_df, list(MARKET_KEY), "left")
        .select(
            *MARKET_KEY,
            coalesce("last.trade_time", "time_without").alias("trade_time"),
            coalesce("last.price", "price_without").alias("price"),
        )
        .dropna(subset="trade_time")
    )
    unchanged_df = overlaps.join(state_df, "left_anti").select(rolled_back_df.columns)
    return affected_df.where(needs_reprocessing), rolled_back_df.union(unchanged_df)


def _is_in_order() -> Column:
    """Check that a trade in the latest upload does not predate its market's earlier uploads."""
    return isnull("time_without") | (col("trade_time") >= col("time_without"))


def _overwrite_alert_partitions(
    alerts_table: Table,
    batch: MicroBatch,
    jumps_df: DataFrame,
    upload: int,
    overlaps: Lookup,
) -> None:
    """Overwrite the batch's upload partitions, preserving the unaffected alerts of ``upload``."""
    existing_df = alerts_table.read([str(upload)]).where(
        col("stream_batch") < batch.number
    )
    unaffected_df = overlaps.join(existing_df, "left").where(
        "since IS NULL OR trade_time < since"
    )
    columns = [*alerts_table.contents().columns, "stream_batch"]
    combined_df = unaffected_df.select(columns).union(
        batch.stamped(jumps_df).select(columns)
    )
    alerts_table.overwrite(combined_df, clear=[str(upload)])


def _get_last_prices(boundaries_df: DataFrame, latest_upload: int) -> DataFrame:
    """Return each market's latest trade, both overall and before ``latest_upload``."""
    is_latest_upload = col("batch_no") == latest_upload
    return boundaries_df.where("is_last").select(
        *MARKET_KEY,
        col("time_after").alias("trade_time"),
        col("price_after").alias("price"),
        *(
            when(is_latest_upload, col(f"{name}_before"))
            .otherwise(col(f"{name}_after"))
            .alias(f"{name}_without")
            for name in ("time", "price")
        ),
    )


def _previous_trade_columns(series: WindowSpec) -> dict[str, Column]:
    return {"previous_price": coalesce(lag("price").over(series), "price_before")}


def _get_last_trade_per_group(trades_df: DataFrame) -> DataFrame:
    """Return the row count and the last trade's time and price for each group of new trades."""
    return (
        trades_df.groupBy(*MARKET_KEY, "batch_no")
        .agg(F.max(struct(*TRADE_ORDER)).alias("last"), count("*").alias("trades"))
        .withColumn("is_new", lit(True))
        .select(*_GROUP_KEYS, "trades", "last.trade_time", "last.price")
    )


def _get_group_boundaries(last_trades_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return each group's size and its market's latest trade time and price before and after it."""
    group_ends_df = last_trades_df.unionByName(
        state_df.select(*MARKET_KEY, "trade_time", "price", lit(False).alias("is_new")),
        allowMissingColumns=True,
    )
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("is_new", "batch_no")
    latest_trade = F.max(struct("trade_time", "is_new", "batch_no", "price"))
    latest_before = latest_trade.over(
        market_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_after = latest_trade.over(
        market_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return group_ends_df.select(
        *_GROUP_KEYS,
        "trades",
        latest_before["trade_time"].alias("time_before"),
        latest_before["price"].alias("price_before"),
        latest_after["trade_time"].alias("time_after"),
        latest_after["price"].alias("price_after"),
        lead("is_new").over(market_window).isNull().alias("is_last"),
    )
