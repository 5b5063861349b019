"""Versioned trade history table for point-in-time queries."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ticksieve.functions.trades import TRADE_KEY
from ticksieve.operators.history import get_versions_as_of, build_trade_versions
from ticksieve.operators.quality import TRADE_RULES, Rule
from ticksieve.tables.catalog import ByDate, Namespace, TableSpec

TRADE_HISTORY = TableSpec(
    name="trades_history",
    comment="Every clean version of each trade, with the period in which it held.",
    quality="silver",
    partition=ByDate("trade_date", "trade_time"),
    columns=(
        "exchange_id int, crypto_pair string, trade_id string, version_no bigint, price double,"
        " size double, trade_time timestamp, correction_id bigint, valid_from timestamp,"
        " valid_to timestamp, event_type string, trade_value_usd double"
    ),
)


def write_history(
    messages: DataFrame,
    notices: DataFrame,
    namespace: Namespace,
    rules: Sequence[Rule] = TRADE_RULES,
) -> DataFrame:
    """Rebuild the history from all enriched ``messages`` and all ``notices``, and return it."""
    table = namespace.table(TRADE_HISTORY)
    table.replace(build_trade_versions(messages, notices, rules))
    return table.contents()


def read_as_of(
    namespace: Namespace,
    as_of: datetime | None = None,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Read the clean trades for ``days`` (default: all), corrected up to ``as_of`` (default: now).

    The result has the columns required by ``build_candles`` and the other market operators.
    """
    versions_df = get_versions_as_of(namespace.table(TRADE_HISTORY).read(days), as_of)
    value_cols = ("event_type", "price", "size", "trade_value_usd", "trade_time")
    return versions_df.select(*TRADE_KEY, *value_cols, "correction_id")
