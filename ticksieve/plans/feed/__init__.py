"""Feed health queries: duplicates, latency, outages and missing trades."""

from pyspark.sql import DataFrame, SparkSession

from ticksieve.operators import duplicates, feed_health, lateness, sketches
from ticksieve.operators.quality import filter_valid
from ticksieve.operators.trades import normalize
from ticksieve.plans.inputs import load_enriched_messages, load_clean_trades
from ticksieve.sources.capture import Capture


def trade_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find trades that were redelivered with a different price, size or time."""
    return duplicates.find_version_conflicts(load_clean_trades(spark, folder))


def late_trade_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find clean trades dropped from their candle for arriving behind the two-minute watermark."""
    return lateness.find_late_trades(load_clean_trades(spark, folder))


def watermark_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the trades and candles that would be lost under each of seven watermark delays."""
    return lateness.losses_by_delay(load_clean_trades(spark, folder))


def exchange_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined, duplicate and delayed messages per exchange."""
    exchanges = Capture(spark, folder).exchanges()
    return feed_health.exchange_scorecard(
        load_enriched_messages(spark, folder), exchanges
    )


def backfill_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report matching, mismatched and missing trades between feed and backfill, per exchange."""
    backfill = filter_valid(normalize(Capture(spark, folder).backfill()))
    return duplicates.compare_with_backfill(load_clean_trades(spark, folder), backfill)


def feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages in which an exchange sent no messages for more than ten minutes."""
    return feed_health.find_feed_gaps(load_enriched_messages(spark, folder))


def trade_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing trades from gaps in the trade ID sequence."""
    return feed_health.find_id_gaps(load_enriched_messages(spark, folder))


def approx_feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trade-to-receipt latency percentiles per exchange and hour."""
    return sketches.feed_latency(load_clean_trades(spark, folder))


def approx_distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct trade and pair counts per exchange, by day and overall."""
    return sketches.distinct_trades(load_clean_trades(spark, folder))
