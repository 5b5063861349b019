"""Side stream queries, each run against a replay of the capture's uploads."""

from pyspark.sql import DataFrame, SparkSession

from ticksieve.operators.trades import normalize
from ticksieve.sources.capture import Capture
from ticksieve.sources.replay import replay_messages
from ticksieve.sources.wire import stream_uploads
from ticksieve.streaming import bursts, live_candles
from ticksieve.streaming.dedup import DEDUPLICATED_TRADES
from ticksieve.streaming.price_jumps import PRICE_JUMPS
from ticksieve.streaming.rule_metrics import RULE_METRICS
from ticksieve.streaming.runner import NO_TRIGGER_DELAY, process_arrivals
from ticksieve.streaming.side_streams import start_side_stream
from ticksieve.streaming.sliding_vwap import SLIDING_VWAP
from ticksieve.streaming.ticker import TICKER
from ticksieve.tables.catalog import Namespace


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per clean trade version, with the upload it first arrived in."""
    return (
        _run_stream_per_upload(spark, folder, "dedup")
        .table(DEDUPLICATED_TRADES)
        .contents()
    )


def stream_live_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one-minute candles per pair and exchange, updated after every upload."""
    return live_candles.read(_run_stream_per_upload(spark, folder, "live_candles"))


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest trade per pair and exchange, upserted after every upload."""
    return _run_stream_per_upload(spark, folder, "ticker").table(TICKER).contents()


def stream_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics per rule and upload, flagging failure rates above 2%."""
    return (
        _run_stream_per_upload(spark, folder, "rule_metrics")
        .table(RULE_METRICS)
        .contents()
    )


def stream_price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades whose price differs by more than 5% from their market's previous trade."""
    return (
        _run_stream_per_upload(spark, folder, "price_jumps")
        .table(PRICE_JUMPS)
        .contents()
    )


def stream_sliding_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's volume-weighted average price for every closed five-minute window."""
    return (
        _run_stream_on_backlog(spark, folder, "sliding_vwap")
        .table(SLIDING_VWAP)
        .contents()
    )


def stream_trade_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs of ten or more trades in a market with no gap longer than one second."""
    return bursts.read(_run_stream_on_backlog(spark, folder, "bursts"))


def _run_stream_per_upload(
    spark: SparkSession, folder: str, stream_name: str
) -> Namespace:
    """Run a stream while the uploads land, processing one upload per micro-batch."""
    namespace = Namespace.scratch(spark, stream_name)
    with replay_messages(Capture(spark, folder).messages()) as replay:
        messages = normalize(stream_uploads(spark, replay.landing))
        process_arrivals(
            [start_side_stream(stream_name, messages, namespace, NO_TRIGGER_DELAY)],
            replay.steps(),
        )
    return namespace


def _run_stream_on_backlog(
    spark: SparkSession, folder: str, stream_name: str
) -> Namespace:
    """Process all uploads at once, for streams whose result doesn't depend on batch boundaries."""
    namespace = Namespace.scratch(spark, stream_name)
    with replay_messages(Capture(spark, folder).messages()) as replay:
        messages = normalize(stream_uploads(spark, replay.land()))
        start_side_stream(stream_name, messages, namespace).awaitTermination()
    return namespace
