"""Loaders for the three views of a capture's messages that the queries use as input."""

from pyspark.sql import DataFrame, SparkSession

from ticksieve.operators.quality import MARKET_RULES, filter_valid
from ticksieve.operators.trades import enrich, normalize
from ticksieve.sources.capture import Capture


def load_enriched_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Load and enrich all messages without validating them."""
    return enrich(normalize(Capture(spark, folder).messages()))


def load_clean_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Load the messages that pass the four standard rules, as stored in the silver layer."""
    return filter_valid(load_enriched_messages(spark, folder))


def load_market_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean trades that also have a non-null pair and a finite price and size."""
    return filter_valid(load_enriched_messages(spark, folder), MARKET_RULES)
