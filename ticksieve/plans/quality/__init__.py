"""Data quality queries for the feed: validation rules, their results and failure causes."""

from pyspark.sql import DataFrame, SparkSession

from ticksieve.functions.trades import TRADE_KEY
from ticksieve.jobs.load import (
    load_messages,
    reconcile_layers,
    write_silver_and_quarantine,
)
from ticksieve.operators import feed_health, quality, wire_audit
from ticksieve.operators.trades import select_channel
from ticksieve.plans.inputs import load_enriched_messages
from ticksieve.sources.capture import Capture
from ticksieve.sources.wire import WIRE_FIELDS
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.layers import QUARANTINE

STRICT_RULES = (
    *quality.TRADE_RULES,
    quality.FINITE_NUMBERS,
    quality.LISTED_EXCHANGE,
    quality.LISTED_PAIR,
    quality.NOT_IN_FUTURE,
)


def channel_filter(
    spark: SparkSession, folder: str, channel: str = "XT.X:BTC-USD"
) -> DataFrame:
    """Return the raw, unvalidated messages for one subscription channel."""
    return select_channel(Capture(spark, folder).messages(), channel).select(
        *WIRE_FIELDS
    )


def split_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver and quarantine, then check per upload that each bronze row appears exactly once."""
    namespace = Namespace.scratch(spark, "reconciliation")
    load_messages(Capture(spark, folder).messages(), namespace)
    return reconcile_layers(namespace)


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return pass and fail counts for each of the four standard rules."""
    return quality.rule_report(load_enriched_messages(spark, folder))


def custom_rule_split(
    spark: SparkSession, folder: str, rules: tuple[quality.Rule, ...] = STRICT_RULES
) -> DataFrame:
    """Validate the feed against ``rules`` and return quarantined rows with all their failed rules."""
    capture = Capture(spark, folder)
    namespace = Namespace.scratch(spark, "rules")
    messages = load_enriched_messages(spark, folder)
    flagged_messages = quality.with_listing_flags(
        messages, capture.exchanges(), capture.pairs()
    )
    write_silver_and_quarantine(flagged_messages, namespace, rules)
    columns = (
        "price",
        "size",
        "trade_timestamp_ms",
        "quarantine_reason",
        "failed_rules",
    )
    return namespace.table(QUARANTINE).read().select(*TRADE_KEY, *columns)


def quarantine_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return 15-minute windows with more than three failed messages and a failure rate above 10%."""
    return quality.quarantine_alerts(load_enriched_messages(spark, folder))


def trade_time_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages whose timestamp is missing or in the wrong unit, with the repaired value."""
    return feed_health.repair_timestamps(load_enriched_messages(spark, folder))


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return landed lines that don't parse correctly, with their raw text and failure reason."""
    return wire_audit.find_malformed_lines(Capture(spark, folder).lines())


def wire_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys and value types observed in the feed, and the uploads they appear in."""
    return wire_audit.profile_schema_drift(Capture(spark, folder).lines())
