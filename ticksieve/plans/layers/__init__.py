"""Queries for the medallion pipeline from landed files to gold, both end to end and per stage."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticksieve.functions.times import DAY, MIN_EPOCH_MS, millis
from ticksieve.functions.trades import TRADE_KEY
from ticksieve.jobs.compaction import compact
from ticksieve.jobs.landing import reconcile_uploads
from ticksieve.jobs.load import full_refresh, count_rows_by_layer
from ticksieve.jobs.retention import expire_old_rows
from ticksieve.jobs.top_up import ingest_missing_messages
from ticksieve.jobs.upgrade import add_fields
from ticksieve.operators.candles import gold_candles
from ticksieve.operators.joins import union_all
from ticksieve.operators.quality import quarantine
from ticksieve.operators.trades import ENRICHED_COLUMNS, MESSAGE_COLUMNS, normalize
from ticksieve.plans.inputs import load_enriched_messages, load_clean_trades
from ticksieve.sources.capture import Capture
from ticksieve.sources.replay import replay_lines, replay_messages
from ticksieve.sources.storage import materialize, create_scratch_folder
from ticksieve.sources.wire import WIRE_FIELDS, Field, read_landed, stream_uploads
from ticksieve.streaming.runner import NO_TRIGGER_DELAY, process_arrivals
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.layers import BRONZE, GOLD, QUARANTINE, SILVER

# Exclude the audit timestamps from results, since they depend on when the job ran.
_TRADE_COLUMNS = [
    name for name in ENRICHED_COLUMNS if name not in ("ingest_time", "enriched_at")
]


def medallion_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all layers in batch mode and return gold, including late trades and open windows."""
    namespace = Namespace.scratch(spark, "refresh")
    with replay_lines(Capture(spark, folder).lines()) as replay:
        full_refresh(replay.land(), namespace)
    return namespace.table(GOLD).contents()


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed files in batch mode, keeping the feed's original field names."""
    landing_path = f"{create_scratch_folder(spark, 'landing').path}/files"
    Capture(spark, folder).lines().select("raw_line").write.text(landing_path)
    return read_landed(spark, landing_path).select(*WIRE_FIELDS)


def bronze_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return all messages with normalized column names and a trade timestamp."""
    return normalize(Capture(spark, folder).messages()).select(
        *MESSAGE_COLUMNS, "trade_time"
    )


def enriched_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return all messages with their dollar value, before validation."""
    return load_enriched_messages(spark, folder).select(*_TRADE_COLUMNS)


def silver_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that pass the four standard rules, in batch mode."""
    return load_clean_trades(spark, folder).select(*_TRADE_COLUMNS)


def quarantine_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that fail a rule, with their quarantine reason, in batch mode."""
    return quarantine(load_enriched_messages(spark, folder)).select(
        *_TRADE_COLUMNS, "quarantine_reason"
    )


def candles_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gold one-minute candles directly from clean trades, without intermediate tables."""
    return gold_candles(load_clean_trades(spark, folder))


def _union_silver_and_quarantine(namespace: Namespace) -> DataFrame:
    silver, quarantined = (
        table.read().withColumn("layer", lit(table.quality()))
        for table in map(namespace.table, (SILVER, QUARANTINE))
    )
    return silver.unionByName(quarantined, allowMissingColumns=True)
