"""Transform wire messages into enriched trades. All functions support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp

from ticksieve.functions.numbers import round_to_cents
from ticksieve.functions.times import from_epoch_ms
from ticksieve.functions.trades import turnover
from ticksieve.sources.wire import WIRE_FIELDS

MESSAGE_COLUMNS = tuple(column for _, column in WIRE_FIELDS.values())

ENRICHED_COLUMNS = (
    "trade_id",
    "event_type",
    "crypto_pair",
    "price",
    "size",
    "trade_value_usd",
    "trade_time",
    "exchange_id",
    "conditions",
    "ingest_time",
    "enriched_at",
)


def select_channel(messages: DataFrame, channel: str) -> DataFrame:
    """Filter wire messages to one subscription channel, given as ``<event type>.<pair>``."""
    event_type, separator, pair = channel.partition(".")
    if not separator:
        raise ValueError(f"a channel is written <event type>.<pair>, not {channel!r}")
    return messages.where((col("ev") == event_type) & (col("pair") == pair))


def normalize(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Rename wire fields to readable column names and add ``trade_time`` and ``ingest_time``.

    No rows are dropped, and any other columns are appended unchanged. ``now`` overrides the
    current timestamp.
    """
    return messages.select(
        *(col(key).alias(column) for key, (_, column) in WIRE_FIELDS.items()),
        from_epoch_ms(col("t")).alias("trade_time"),
        audit_timestamp(now).alias("ingest_time"),
        *(column for column in messages.columns if column not in WIRE_FIELDS),
    )


def enrich(bronze: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``trade_value_usd`` and ``enriched_at`` to every trade, including invalid ones.

    ``ENRICHED_COLUMNS`` come first. The remaining columns are retained so that quarantined rows
    still have the raw timestamps needed to repair them.
    """
    enriched = bronze.withColumns(
        {
            "trade_value_usd": round_to_cents(turnover()),
            "enriched_at": audit_timestamp(now),
        }
    )
    extra_columns = (
        column for column in enriched.columns if column not in ENRICHED_COLUMNS
    )
    return enriched.select(*ENRICHED_COLUMNS, *extra_columns)


def audit_timestamp(now: Column | None = None) -> Column:
    """Return the value for an audit column: ``now`` if given, otherwise the current timestamp."""
    return current_timestamp() if now is None else now
