"""Tables that batch jobs derive from the clean trades."""

from pyspark.sql import DataFrame

from ticksieve.operators.candles import pair_candles
from ticksieve.operators.duplicates import deduplicate
from ticksieve.operators.quality import MARKET_RULES, filter_valid
from ticksieve.tables.catalog import ByDate, Namespace, TableSpec

PAIR_CANDLES = TableSpec(
    name="pair_candles_1m",
    comment="Minute candles of each pair, over all exchanges.",
    quality="gold",
    partition=ByDate("trade_date", "candle_start"),
    columns=(
        "crypto_pair string, candle_start timestamp, candle_end timestamp, open double,"
        " high double, low double, close double, volume double, volume_usd double,"
        " trade_count bigint, vwap double"
    ),
)

UNIQUE_TRADES = TableSpec(
    name="trades_unique",
    comment="The first delivery of each clean trade, with the number of its copies.",
    quality="silver",
    partition=ByDate("trade_date", "trade_time"),
    columns=(
        "exchange_id int, crypto_pair string, trade_id string, trade_time timestamp,"
        " price double, size double, copies bigint"
    ),
)


def write_pair_candles(trades: DataFrame, namespace: Namespace) -> DataFrame:
    """Rebuild the table of one-minute candles per pair, and return its contents."""
    table = namespace.table(PAIR_CANDLES)
    table.replace(table.packed(pair_candles(filter_valid(trades, MARKET_RULES))))
    return table.contents()


def write_unique_trades(clean_df: DataFrame, namespace: Namespace) -> DataFrame:
    """Rebuild the deduplicated trades table from ``clean_df``, and return its contents."""
    table = namespace.table(UNIQUE_TRADES)
    table.replace(deduplicate(clean_df))
    return table.contents()
