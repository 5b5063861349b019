"""Command-line interface with one subcommand per job. See ``python -m ticksieve --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from ticksieve.jobs import corrections, derived, load
from ticksieve.jobs.backfill import merge_backfill
from ticksieve.jobs.compaction import compact
from ticksieve.jobs.history import read_as_of, write_history
from ticksieve.jobs.landing import STATUS_IN_ORDER, reconcile_files
from ticksieve.jobs.repair import repair_gold
from ticksieve.jobs.report import write_report
from ticksieve.jobs.retention import expire_old_rows
from ticksieve.jobs.series import update_series
from ticksieve.jobs.top_up import ingest_missing_messages
from ticksieve.jobs.upgrade import add_fields
from ticksieve.jobs.upkeep import apply_corrections_and_backfill
from ticksieve.jobs.zoom import read_rollups, update_rollups
from ticksieve.operators.outlines import price_line, volume_bars
from ticksieve.operators.quality import FINITE_NUMBERS, NOT_IN_FUTURE
from ticksieve.operators.trades import enrich
from ticksieve.plans.directory import QUERIES
from ticksieve.session import build_session
from ticksieve.sources.wire import Field
from ticksieve.streaming import medallion
from ticksieve.streaming.runner import stream_table
from ticksieve.streaming.side_streams import SIDE_STREAMS, start_side_stream
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.layers import BRONZE, SILVER

_EXTRA_RULES = {rule.name: rule for rule in (FINITE_NUMBERS, NOT_IN_FUTURE)}
_CHARTS = {"price": price_line, "volume": volume_bars}

Job = Callable[[Namespace, argparse.Namespace], DataFrame | None]


def run(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Stream new landing files through all layers, then stop."""
    medallion.run_available(args.landing, namespace, _build_settings(args))
    return load.count_rows_by_layer(namespace)


def watch(namespace: Namespace, args: argparse.Namespace) -> None:
    """Stream the landing directory through all layers until a query fails or is stopped."""
    trigger_interval = timedelta(seconds=args.every)
    queries = medallion.start_continuous(
        args.landing, namespace, _build_settings(args), trigger_interval
    )
    try:
        namespace.spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


def refresh(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Rebuild all four layers in batch from the landing files."""
    load.full_refresh(args.landing, namespace, _build_settings(args))
    return load.count_rows_by_layer(namespace)


def check_landing(namespace: Namespace, args: argparse.Namespace) -> None:
    """List landing files not ingested into bronze exactly once, and fail if there are any."""
    files_df = reconcile_files(
        args.landing, namespace, _build_settings(args), args.uploads
    )
    mismatched_df = files_df.where(col("status") != STATUS_IN_ORDER)
    if mismatch_count := mismatched_df.count():
        mismatched_df.orderBy("batch_no", "source_file").show(args.rows, truncate=False)
        raise SystemExit(
            f"{mismatch_count} of {files_df.count()} files don't agree with bronze"
        )
    print(f"all {files_df.count()} files agree with bronze")


def top_up_bronze(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Ingest messages appended to already-read files or excluded by a narrower subscription."""
    ingested_df = ingest_missing_messages(
        args.landing, namespace, _build_settings(args), args.uploads
    )
    medallion.catch_up(namespace, _build_settings(args))
    return ingested_df.groupBy("batch_no").count().orderBy("batch_no")


def add_field(namespace: Namespace, args: argparse.Namespace) -> None:
    """Add a column to the schema, decoded from the given key of future messages."""
    added = add_fields(namespace, [Field(args.key, args.column, args.type)])
    print(args.column, "was added" if added else "was there already")


def summary(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Count the rows in each layer."""
    return load.count_rows_by_layer(namespace)


def reconcile(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Reconcile bronze against silver plus quarantine for each upload batch."""
    return load.reconcile_layers(namespace).orderBy("batch_no")


def report(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Write the six chart datasets as tables."""
    return write_report(namespace)


def series(namespace: Namespace, args: argparse.Namespace) -> None:
    """Incrementally update the price and volume series for changed silver partitions."""
    print("updated:", ", ".join(update_series(namespace)) or "nothing")


def outlines(namespace: Namespace, args: argparse.Namespace) -> None:
    """Incrementally update the chart rollups for changed silver partitions."""
    print("updated:", ", ".join(update_rollups(namespace)) or "nothing")


def chart(namespace: Namespace, args: argparse.Namespace) -> None:
    """Export the price line or volume bars for a time range at any bucket width."""
    bucket_width = timedelta(seconds=args.seconds)
    rollups_df = read_rollups(namespace, bucket_width, args.start, args.end, args.pairs)
    _CHARTS[args.kind](rollups_df).write.parquet(args.output)


def correct(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Merge amendments and cancellations into silver, and reprocess quarantined rows."""
    corrections_df = namespace.spark.read.parquet(args.notices)
    rules = _build_settings(args).rules
    medallion.catch_up(namespace, _build_settings(args))
    corrections.merge_into_silver(corrections_df, namespace, rules)
    return (
        corrections.reprocess_quarantine(corrections_df, namespace, rules)
        .groupBy("outcome")
        .count()
    )


def backfill(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Insert backfill trades that are missing from silver."""
    backfill_df = namespace.spark.read.parquet(args.messages)
    rules = _build_settings(args).rules
    corrections_df = (
        namespace.spark.read.parquet(args.notices) if args.notices else None
    )
    return (
        merge_backfill(backfill_df, namespace, rules, corrections_df).groupBy().count()
    )


def repair(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Upsert gold candles that are out of sync with silver."""
    return (
        repair_gold(namespace, _build_settings(args), args.days)
        .groupBy("upsert_kind")
        .count()
    )


def upkeep(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Merge corrections and a backfill, then repair gold."""
    corrections_df, backfill_df = map(
        namespace.spark.read.parquet, (args.notices, args.messages)
    )
    repairs_df = apply_corrections_and_backfill(
        corrections_df, backfill_df, namespace, _build_settings(args), args.days
    )
    return repairs_df.groupBy("upsert_kind").count()


def compact_silver(namespace: Namespace, args: argparse.Namespace) -> None:
    """Compact small files in silver's daily partitions."""
    medallion.catch_up(namespace, _build_settings(args))
    print("compacted:", ", ".join(compact(namespace)) or "nothing")


def expire_rows(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Delete old rows from bronze, silver and quarantine, retaining all of gold."""
    return expire_old_rows(
        namespace, args.trades_before, args.uploads_before, _build_settings(args)
    )


def pair_candles(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Rebuild the per-pair minute candles from silver."""
    return (
        derived.write_pair_candles(namespace.table(SILVER).read(), namespace)
        .groupBy()
        .count()
    )


def restate(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Restate only the per-pair minute candles affected by corrections."""
    if not namespace.table(SILVER).read().where("backfilled").isEmpty():
        raise RuntimeError(
            "restating reads bronze, which lacks the backfills; run pair-candles"
        )
    messages_df = enrich(namespace.table(BRONZE).read())
    corrections_df = namespace.spark.read.parquet(args.notices)
    return (
        corrections.restate_candles(messages_df, corrections_df, namespace)
        .groupBy()
        .count()
    )


def unique_trades(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Rebuild the deduplicated trades table from silver."""
    return (
        derived.write_unique_trades(namespace.table(SILVER).read(), namespace)
        .groupBy()
        .count()
    )


def history(namespace: Namespace, args: argparse.Namespace) -> DataFrame:
    """Rebuild the history table with every version of each bronze trade."""
    messages_df = enrich(namespace.table(BRONZE).read())
    corrections_df = namespace.spark.read.parquet(args.notices)
    rules = _build_settings(args).rules
    return (
        write_history(messages_df, corrections_df, namespace, rules).groupBy().count()
    )


def as_of(namespace: Namespace, args: argparse.Namespace) -> None:
    """Export a point-in-time snapshot of the corrected trades from the history table."""
    read_as_of(namespace, args.moment, args.days).write.parquet(args.output)


def side_stream(namespace: Namespace, args: argparse.Namespace) -> None:
    """Run a side stream on new bronze rows."""
    # Files outside an upload directory have no batch_no, so fall back to the bronze micro-batch ID.
    batch_no = coalesce("batch_no", col("stream_batch").cast("int"))
    bronze_df = stream_table(namespace, BRONZE, args.name).withColumn(
        "batch_no", batch_no
    )
    trigger_interval = None if args.every is None else timedelta(seconds=args.every)
    start_side_stream(
        args.name, bronze_df, namespace, trigger_interval
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "query":
        result_df = QUERIES[args.name](spark, args.capture)
        if args.output:
            result_df.write.parquet(args.output)
            return
    else:
        result_df = args.job(Namespace(spark, args.namespace, args.location), args)
    if result_df is not None:
        result_df.show(args.rows, truncate=40)


def _build_settings(args: argparse.Namespace) -> medallion.Settings:
    return medallion.Settings(
        max_files=args.max_files or None,
        channel=args.channel,
        extra_rules=[_EXTRA_RULES[name] for name in args.rule],
        watermark_delay=timedelta(seconds=args.watermark),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ticksieve", description="Jobs on a crypto trade feed."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    namespace_parser = argparse.ArgumentParser(add_help=False)
    namespace_parser.add_argument("namespace", help="database that holds the tables")
    namespace_parser.add_argument(
        "--location", help="folder of the database, if not the catalog's"
    )
    # All jobs that validate rows or finalize candles must use the same settings.
    settings_parser = argparse.ArgumentParser(
        add_help=False, parents=[namespace_parser]
    )
    settings_parser.add_argument(
        "--max-files", type=int, default=1, help="per micro-batch; 0 for all"
    )
    settings_parser.add_argument(
        "--channel", help="take only this subscription, such as XT.X:BTC-USD"
    )
    settings_parser.add_argument(
        "--watermark", type=float, default=120, help="its delay in seconds"
    )
    settings_parser.add_argument(
        "--rule",
        action="append",
        default=[],
        choices=_EXTRA_RULES,
        help="check this rule too",
    )
    landing_parser = argparse.ArgumentParser(add_help=False, parents=[settings_parser])
    landing_parser.add_argument(
        "landing", help="folder in which the JSON-lines files land"
    )

    def add_command(
        name: str, job: Job, parent_parser: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=[parent_parser], help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        return command

    add_command("run", run, landing_parser)
    add_command("watch", watch, landing_parser).add_argument(
        "--every", type=float, default=10, help="seconds between micro-batches"
    )
    add_command("refresh", refresh, landing_parser)
    add_command("check-landing", check_landing, landing_parser).add_argument(
        "--uploads", nargs="+", type=int, metavar="N", help="check only these"
    )
    add_command("top-up", top_up_bronze, landing_parser).add_argument(
        "--uploads", nargs="+", type=int, metavar="N", help="top up only these"
    )
    command = add_command("add-field", add_field, namespace_parser)
    command.add_argument("key", help="as the feed spells it")
    command.add_argument("column", help="its name in the tables")
    command.add_argument("type", help="in SQL, such as bigint or array<string>")
    add_command("summary", summary, namespace_parser)
    add_command("reconcile", reconcile, namespace_parser)
    add_command("report", report, namespace_parser)
    add_command("series", series, namespace_parser)
    add_command("outlines", outlines, namespace_parser)
    command = add_command("chart", chart, namespace_parser)
    command.add_argument("kind", choices=_CHARTS)
    command.add_argument(
        "seconds", type=float, help="the time that a pixel or a bar stands for"
    )
    command.add_argument(
        "output", help="new folder to write the chart's rows to, as Parquet"
    )
    command.add_argument("--start", type=datetime.fromisoformat, help="in UTC")
    command.add_argument(
        "--end", type=datetime.fromisoformat, help="in UTC, and not included"
    )
    command.add_argument("--pairs", nargs="+", metavar="PAIR", help="chart only these")
    add_command("correct", correct, settings_parser).add_argument(
        "notices", help="Parquet file or folder"
    )
    command = add_command("backfill", backfill, settings_parser)
    command.add_argument("messages", help="Parquet file or folder")
    command.add_argument("--notices", help="the corrections merged so far, as Parquet")
    add_command("repair", repair, settings_parser).add_argument(
        "--days", nargs="+", metavar="YYYY-MM-DD"
    )
    command = add_command("upkeep", upkeep, settings_parser)
    command.add_argument("notices", help="all corrections so far, as Parquet")
    command.add_argument("messages", help="the backfill, as Parquet")
    command.add_argument(
        "--days", nargs="+", metavar="YYYY-MM-DD", help="repair only these"
    )
    add_command("compact", compact_silver, settings_parser)
    command = add_command("expire", expire_rows, settings_parser)
    command.add_argument(
        "trades_before", type=datetime.fromisoformat, help="for silver, in UTC"
    )
    command.add_argument("uploads_before", type=int, help="for bronze and quarantine")
    add_command("pair-candles", pair_candles, namespace_parser)
    add_command("restate", restate, namespace_parser).add_argument(
        "notices", help="Parquet file or folder"
    )
    add_command("unique-trades", unique_trades, namespace_parser)
    add_command("history", history, settings_parser).add_argument(
        "notices", help="all corrections, as Parquet"
    )
    command = add_command("as-of", as_of, namespace_parser)
    command.add_argument("moment", type=datetime.fromisoformat, help="in UTC")
    command.add_argument("output", help="new folder to write the trades to, as Parquet")
    command.add_argument(
        "--days", nargs="+", metavar="YYYY-MM-DD", help="read only these"
    )
    command = add_command("stream", side_stream, namespace_parser)
    command.add_argument("name", choices=SIDE_STREAMS)
    command.add_argument(
        "--every", type=float, help="keep running, with seconds between batches"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    command = subparsers.add_parser(
        "query", help="Run a ready-made query over a capture."
    )
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument("capture", help="folder with the capture's Parquet tables")
    command.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    return parser
