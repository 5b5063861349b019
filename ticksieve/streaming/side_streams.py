"""Streams that run alongside the table layers, and the validation rules for their input."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticksieve.operators.quality import MARKET_RULES, TRADE_RULES, filter_valid
from ticksieve.operators.trades import enrich
from ticksieve.streaming import (
    bursts,
    dedup,
    live_candles,
    price_jumps,
    rule_metrics,
    sliding_vwap,
    ticker,
)
from ticksieve.tables.catalog import Namespace

SIDE_STREAMS = {
    "dedup": (dedup.start, TRADE_RULES),
    "live_candles": (live_candles.start, MARKET_RULES),
    "ticker": (ticker.start, MARKET_RULES),
    "rule_metrics": (rule_metrics.start, ()),
    "price_jumps": (price_jumps.start, MARKET_RULES),
    "sliding_vwap": (sliding_vwap.start, MARKET_RULES),
    "bursts": (bursts.start, MARKET_RULES),
}


def start_side_stream(
    name: str,
    bronze_df: DataFrame,
    namespace: Namespace,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name`` on a stream of normalised, unvalidated messages."""
    start, rules = SIDE_STREAMS[name]
    return start(filter_valid(enrich(bronze_df), rules), namespace, interval)
