"""Table definitions for the trade pipeline's layers: bronze, silver, quarantine and gold."""

from ticksieve.tables.catalog import ByDate, TableSpec

_ENRICHED_COLUMNS_DDL = (
    "trade_id string, event_type string, crypto_pair string, price double, size double,"
    " trade_value_usd double, trade_time timestamp, exchange_id int, conditions array<int>,"
    " ingest_time timestamp, enriched_at timestamp"
)

# Lineage columns: the remaining source message fields, plus backfill and correction history.
_HISTORY_COLUMNS_DDL = (
    "trade_timestamp_ms bigint, received_timestamp_ms bigint, batch_no int, backfilled boolean,"
    " correction_id bigint,"
    " uncorrected struct<event_type: string, price: double, size: double,"
    " trade_timestamp_ms: bigint>"
)

BRONZE = TableSpec(
    name="trades_bronze",
    comment="Every decoded trade message, as it landed.",
    quality="bronze",
    partition=ByDate("ingest_date", "ingest_time"),
    columns=(
        "event_type string, crypto_pair string, price double, size double,"
        " trade_timestamp_ms bigint, conditions array<int>, trade_id string, exchange_id int,"
        " received_timestamp_ms bigint, trade_time timestamp, ingest_time timestamp"
    ),
    optional="batch_no int, source_file string",
    holds_messages=True,
)

SILVER = TableSpec(
    name="trades_silver",
    comment="Trades that passed every quality rule.",
    quality="silver",
    partition=ByDate("trade_date", "trade_time"),
    columns=_ENRICHED_COLUMNS_DDL,
    optional=_HISTORY_COLUMNS_DDL,
    holds_messages=True,
)

# Partitioned by ingestion date, because the trade time itself may be invalid.
QUARANTINE = TableSpec(
    name="trades_quarantine",
    comment="Messages that failed a quality rule, with the reason.",
    quality="quarantine",
    partition=ByDate("ingest_date", "ingest_time"),
    columns=(
        f"{_ENRICHED_COLUMNS_DDL}, quarantine_reason string, quarantined_at timestamp,"
        " failed_rules array<string>"
    ),
    optional=_HISTORY_COLUMNS_DDL,
    holds_messages=True,
)

GOLD = TableSpec(
    name="candles_1m",
    comment="Open, high, low, close and volume of the clean trades in each minute.",
    quality="gold",
    partition=ByDate("trade_date", "candle_start"),
    columns=(
        "candle_start timestamp, candle_end timestamp, open double, high double, low double,"
        " close double, volume_btc double, volume_usd double, trade_count bigint"
    ),
)

LAYERS = (BRONZE, SILVER, QUARANTINE, GOLD)
