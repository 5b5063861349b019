"""Datasets for the price, volume and data quality charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticksieve.functions.times import HOUR
from ticksieve.jobs.load import load_messages
from ticksieve.jobs.report import write_report
from ticksieve.jobs.series import read_series, update_series
from ticksieve.jobs.zoom import read_rollups, update_rollups
from ticksieve.operators import charts, outlines, sketches
from ticksieve.operators.quality import is_valid, quarantine
from ticksieve.plans.inputs import (
    load_enriched_messages,
    load_clean_trades,
    load_market_trades,
)
from ticksieve.sources.capture import Capture
from ticksieve.sources.replay import replay_lines
from ticksieve.sources.wire import read_landed
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.layers import SILVER


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files, write the datasets of all six charts and return their sizes."""
    namespace = Namespace.scratch(spark, "report")
    with replay_lines(Capture(spark, folder).lines()) as replay:
        load_messages(read_landed(spark, replay.land()), namespace)
    return write_report(namespace)


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price of every clean trade, numbered chronologically within each pair."""
    return charts.price_series(load_clean_trades(spark, folder))


def volume_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of every clean trade, numbered chronologically within each pair."""
    return charts.volume_series(load_clean_trades(spark, folder))


def stored_price_series(
    spark: SparkSession, folder: str, after_upload: int = 10
) -> DataFrame:
    """Read the price series from its table after an initial load and an incremental update."""
    return read_series(
        _build_incremental_outlines(spark, folder, after_upload), "price"
    )


def stored_volume_series(
    spark: SparkSession, folder: str, after_upload: int = 10
) -> DataFrame:
    """Read the volume series from its table after an initial load and an incremental update."""
    return read_series(_build_incremental_outlines(spark, folder, after_upload), "size")


def zoomed_price_line(
    spark: SparkSession, folder: str, after_upload: int = 10
) -> DataFrame:
    """Return the price line at one hour per pixel, from stored rollups and newer uploads."""
    return outlines.price_line(
        read_rollups(_build_partial_outlines(spark, folder, after_upload), HOUR)
    )


def zoomed_volume_bars(
    spark: SparkSession, folder: str, after_upload: int = 10
) -> DataFrame:
    """Return hourly volume and maximum trade size, from stored rollups and newer uploads."""
    return outlines.volume_bars(
        read_rollups(_build_partial_outlines(spark, folder, after_upload), HOUR)
    )


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count clean trades in 15 equal-width bins of dollar value."""
    return charts.value_histogram(load_clean_trades(spark, folder))


def price_volume_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return one point per clean trade for the price versus volume scatter plot."""
    return charts.price_volume_points(load_clean_trades(spark, folder))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of clean and quarantined messages."""
    return charts.quality_summary(load_enriched_messages(spark, folder), is_valid())


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined messages by reason."""
    return charts.quarantine_reasons(quarantine(load_enriched_messages(spark, folder)))


def volume_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily volume by pair and price level, for feeds too large to plot by trade."""
    return charts.volume_by_price(
        load_market_trades(spark, folder), Capture(spark, folder).pairs()
    )


def price_chart_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample to at most four trades per pair and 15 minutes, keeping the price line's shape."""
    return charts.downsample_prices(load_market_trades(spark, folder))


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic uniform sample of 500 trades per exchange, small enough to plot."""
    return sketches.sample_per_exchange(load_market_trades(spark, folder))


def _build_incremental_outlines(
    spark: SparkSession, folder: str, after_upload: int
) -> Namespace:
    namespace = Namespace.scratch(spark, "series")
    is_initial_load = col("batch_no") <= after_upload
    for batch_filter in (is_initial_load, ~is_initial_load):
        namespace.table(SILVER).append(
            load_clean_trades(spark, folder).where(batch_filter)
        )
        update_series(namespace)
    return namespace


def _build_partial_outlines(
    spark: SparkSession, folder: str, after_upload: int
) -> Namespace:
    namespace = Namespace.scratch(spark, "zoom")
    is_initial_load = col("batch_no") <= after_upload
    namespace.table(SILVER).append(
        load_clean_trades(spark, folder).where(is_initial_load)
    )
    update_rollups(namespace)
    namespace.table(SILVER).append(
        load_clean_trades(spark, folder).where(~is_initial_load)
    )
    return namespace
