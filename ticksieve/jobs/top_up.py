"""Ingest messages that are missing from bronze, from files the stream has already processed.

The stream reads each file once. It misses data appended later, which happens when files are written
in place rather than moved in, and it does not reprocess files when the subscription is widened. A
full refresh would fix both, but it rewrites every table and is not allowed once rows have expired.
This job only appends to bronze, so the streaming job propagates the rows downstream as usual.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, isnull, least, lit

from ticksieve.jobs.landing import reconcile_files
from ticksieve.operators.joins import Lookup
from ticksieve.operators.trades import MESSAGE_COLUMNS, normalize, audit_timestamp
from ticksieve.sources.storage import materialize
from ticksieve.sources.wire import list_landed_files, read_landed
from ticksieve.streaming import medallion
from ticksieve.streaming.medallion import Settings
from ticksieve.streaming.runner import require_idle
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.layers import BRONZE

_FILE_KEY = ["source_file"]
_MESSAGE_KEY = ["batch_no", *_FILE_KEY, *MESSAGE_COLUMNS, "trade_time"]


def ingest_missing_messages(
    landing_path: str,
    namespace: Namespace,
    settings: Settings = Settings(),
    uploads: Collection[int] | None = None,
) -> DataFrame:
    """Append the messages missing from bronze for ``uploads`` (default: all), and return them.

    The stream first ingests all new files; files that land later are left to the stream. Messages
    are compared by occurrence count, so a repeated or interrupted run adds no duplicates. Expired
    uploads are excluded.

    A file that no longer contains one of its stored messages is treated as rewritten and skipped,
    because its new messages may be modified versions of the old ones. A line that was partially
    written when first read is exempt: its all-null row is kept, and the full message is appended.
    """
    require_idle(namespace)
    spark = namespace.spark
    bronze = namespace.table(BRONZE)
    landed_files_df = materialize(
        list_landed_files(spark, landing_path).select(_FILE_KEY)
    )
    backlog_df = medallion.new_messages(
        landing_path, namespace, replace(settings, max_files=None)
    )
    medallion.start_bronze(backlog_df, namespace).awaitTermination()

    reconciliation_df = reconcile_files(landing_path, namespace, settings, uploads)
    incomplete_df = reconciliation_df.where("missing_count > 0").join(
        landed_files_df, _FILE_KEY, "left_semi"
    )
    incomplete_files = Lookup(incomplete_df.select(_FILE_KEY), _FILE_KEY)
    is_affected = _build_upload_filter(incomplete_df)
    added_fields = namespace.added_fields.read()
    messages = normalize(
        settings.subscribed(read_landed(spark, landing_path, added=added_fields))
    )
    landed_df, bronze_df = (
        incomplete_files.join(df.where(is_affected), "left_semi")
        for df in (messages, bronze.read())
    )
    missing_df = _find_missing_messages(
        landed_df, bronze_df, [field.column for field in added_fields]
    )
    missing_df = materialize(missing_df.withColumn("ingest_time", audit_timestamp()))
    bronze.append(missing_df)
    return missing_df


def _build_upload_filter(files_df: DataFrame) -> Column:
    """Build a ``batch_no`` predicate that lets Spark prune the files of other uploads."""
    batch_numbers = {
        row.batch_no for row in files_df.select("batch_no").distinct().collect()
    }
    in_batches = col("batch_no").isin(sorted(batch_numbers - {None}))
    return in_batches | isnull("batch_no") if None in batch_numbers else in_batches


def _find_missing_messages(
    landed_df: DataFrame, bronze_df: DataFrame, added_cols: Sequence[str]
) -> DataFrame:
    """Return the multiset difference ``landed_df`` minus ``bronze_df``, skipping rewritten files.

    Rows stored before a column in ``added_cols`` was introduced have no value for it, so they match
    any copy of their message. The copies with the highest values are assumed to be the new ones.
    """
    landed_signed_df, bronze_signed_df = (
        df.select(*_MESSAGE_KEY, *added_cols, lit(sign).alias("_excess"))
        for df, sign in ((landed_df, 1), (bronze_df, -1))
    )
    excess = col("_excess")
    net_counts_df = (
        landed_signed_df.union(bronze_signed_df)
        .groupBy(*_MESSAGE_KEY, *added_cols)
        .agg(F.sum(excess).alias("_excess"))
    )
    message_window = Window.partitionBy(_MESSAGE_KEY)
    preceding_window = message_window.orderBy(
        *map(desc, added_cols), excess
    ).rowsBetween(Window.unboundedPreceding, -1)
    preceding_excess = coalesce(
        F.sum(greatest(excess, lit(0))).over(preceding_window), lit(0)
    )
    missing_count = F.sum(excess).over(message_window)
    mismatched_df = materialize(
        net_counts_df.where(excess != 0).withColumns(
            {
                "_lacking": missing_count,
                "_copies": least(excess, missing_count - preceding_excess),
            }
        )
    )
    is_malformed = reduce(and_, map(isnull, MESSAGE_COLUMNS))
    rewritten_files_df = (
        mismatched_df.where((col("_lacking") < 0) & ~is_malformed)
        .select(_FILE_KEY)
        .distinct()
    )
    return (
        Lookup(rewritten_files_df, _FILE_KEY)
        .join(mismatched_df.where("_copies > 0"), "left_anti")
        .selectExpr("*", "explode(sequence(1, _copies)) AS _copy_no")
        .select(*_MESSAGE_KEY, *added_cols)
    )
