"""Table maintenance queries. Each one writes its input tables first, then runs its job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from ticksieve.functions.trades import TRADE_KEY
from ticksieve.jobs import corrections
from ticksieve.jobs.backfill import merge_backfill
from ticksieve.jobs.compaction import compact
from ticksieve.jobs.derived import write_pair_candles, write_unique_trades
from ticksieve.jobs.history import TRADE_HISTORY, read_as_of, write_history
from ticksieve.jobs.load import rebuild_gold, write_silver_and_quarantine
from ticksieve.jobs.upkeep import apply_corrections_and_backfill
from ticksieve.operators.duplicates import VERSION_COLUMNS
from ticksieve.operators.quality import filter_valid
from ticksieve.operators.trades import enrich, normalize
from ticksieve.plans.inputs import load_enriched_messages, load_clean_trades
from ticksieve.sources.capture import Capture
from ticksieve.sources.replay import replay_messages
from ticksieve.sources.wire import UPLOAD_SCHEMA
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.layers import GOLD, SILVER


def quarantine_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess quarantined messages after upstream corrections and return the outcome of each."""
    correction_notices = Capture(spark, folder).corrections()
    return corrections.reprocess_quarantine(
        correction_notices, _build_silver_and_quarantine(spark, folder)
    )


def silver_corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge amendments and cancellations into the silver table and return the result."""
    namespace = _build_silver_and_quarantine(spark, folder)
    corrections.merge_into_silver(Capture(spark, folder).corrections(), namespace)
    columns = ("price", "size", "trade_time", "trade_value_usd", "correction_id")
    return namespace.table(SILVER).read().select(*TRADE_KEY, *columns)


def backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill silver with trades the live feed missed and return the inserted rows."""
    inserted = merge_backfill(
        Capture(spark, folder).backfill(), _build_silver_and_quarantine(spark, folder)
    )
    return inserted.select(*TRADE_KEY, *VERSION_COLUMNS)


def gold_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gold table after propagating corrections, recovered trades and a backfill."""
    capture = Capture(spark, folder)
    namespace = _build_silver_and_quarantine(spark, folder)
    rebuild_gold(namespace)
    apply_corrections_and_backfill(capture.corrections(), capture.backfill(), namespace)
    return namespace.table(GOLD).contents()


def candles_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Restate and return the stored one-minute pair candles affected by corrections."""
    namespace = Namespace.scratch(spark, "restated")
    messages = load_enriched_messages(spark, folder)
    write_pair_candles(messages, namespace)
    return corrections.restate_candles(
        messages, Capture(spark, folder).corrections(), namespace
    )


def trade_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every clean version of each trade with its validity period (SCD Type 2)."""
    versions = _build_trade_history(spark, folder).table(TRADE_HISTORY).contents()
    return versions.drop("event_type", "trade_value_usd")


def trades_as_of(
    spark: SparkSession, folder: str, moment: datetime = datetime(2025, 3, 10)
) -> DataFrame:
    """Return clean trades from the history table, with corrections applied as of ``moment``."""
    return read_as_of(_build_trade_history(spark, folder), moment)


def silver_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Append each upload to silver, compact the table and return daily summary statistics."""
    namespace = Namespace.scratch(spark, "compaction")
    silver = namespace.table(SILVER)
    with replay_messages(Capture(spark, folder).messages()) as replay:
        for upload_path in replay.waiting():
            messages = spark.read.schema(UPLOAD_SCHEMA).parquet(upload_path)
            silver.append(filter_valid(enrich(normalize(messages))))
    compact(namespace)
    return (
        silver.read()
        .groupBy("trade_date")
        .agg(
            count("*").alias("trade_count"),
            count_distinct("crypto_pair").alias("pair_count"),
            F.min("trade_time").alias("first_trade"),
            F.max("trade_time").alias("last_trade"),
        )
    )


def silver_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return deduplicated clean trades: the first delivery of each and its copy count."""
    return write_unique_trades(
        load_clean_trades(spark, folder), Namespace.scratch(spark, "unique")
    )


def _build_trade_history(spark: SparkSession, folder: str) -> Namespace:
    namespace = Namespace.scratch(spark, "history")
    write_history(
        load_enriched_messages(spark, folder),
        Capture(spark, folder).corrections(),
        namespace,
    )
    return namespace


def _build_silver_and_quarantine(spark: SparkSession, folder: str) -> Namespace:
    namespace = Namespace.scratch(spark, "upkeep")
    write_silver_and_quarantine(load_enriched_messages(spark, folder), namespace)
    return namespace
