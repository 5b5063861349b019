"""Reconcile the landing folder with bronze to verify that each message was ingested exactly once.

The stream tracks files by path and reads each one once, so it cannot detect files that were later
modified or deleted, or rows lost from bronze. These checks compare message contents instead. They
are read-only and exclude expired uploads. While the stream is running, the newest files may be
reported as discrepancies because they have not been ingested yet.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from ticksieve.operators.joins import join_null_safe
from ticksieve.operators.reconciliation import compare_messages
from ticksieve.operators.trades import normalize
from ticksieve.sources.storage import materialize
from ticksieve.sources.wire import list_landed_files, read_landed
from ticksieve.streaming.medallion import Settings
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.expiry import Expiry
from ticksieve.tables.layers import BRONZE

COUNT_COLUMNS = ("landed_count", "bronze_count", "missing_count", "surplus_count")

STATUS_IN_ORDER = "in_order"


def reconcile_uploads(
    landing_path: str,
    namespace: Namespace,
    settings: Settings = Settings(),
    uploads: Collection[int] | None = None,
) -> DataFrame:
    """Compare landed files with bronze per ``batch_no``, for ``uploads`` (default: all).

    ``landed_count`` counts the subscribed messages decoded from the files, ``bronze_count`` the
    stored messages, ``missing_count`` the landed messages with no match in bronze, and
    ``surplus_count`` the reverse. Duplicates and all-null rows are included in the counts.
    """
    return materialize(
        _compare_landing_to_bronze(
            landing_path, namespace, settings, uploads, ["batch_no"]
        )
    )


def reconcile_files(
    landing_path: str,
    namespace: Namespace,
    settings: Settings = Settings(),
    uploads: Collection[int] | None = None,
) -> DataFrame:
    """Like ``reconcile_uploads``, but per ``source_file``, with its size, age and ``status``.

    - ``in_order``: bronze matches the file's messages exactly.
    - ``unread``: bronze has none of its messages. The next stream run ingests the file, unless
      that path was already processed, in which case a full refresh is needed.
    - ``differs``: the file or bronze was modified after ingestion. A full refresh fixes this, and
      ``ingest_missing_messages`` adds the missing rows if the file was only appended to.
    - ``removed``: bronze has its messages, but the file is no longer in the landing folder. A full
      refresh would drop them.
    """
    comparison_df = _compare_landing_to_bronze(
        landing_path, namespace, settings, uploads, ["batch_no", "source_file"]
    )
    status = (
        when(isnull("file_bytes"), "removed")
        .when(expr("missing_count = 0 AND surplus_count = 0"), STATUS_IN_ORDER)
        .when(col("bronze_count") == 0, "unread")
        .otherwise("differs")
    )
    files_df = list_landed_files(namespace.spark, landing_path).drop("batch_no")
    joined_df = join_null_safe(comparison_df, files_df, ["source_file"], "left")
    return materialize(joined_df.withColumn("status", status))


def _compare_landing_to_bronze(
    landing_path: str,
    namespace: Namespace,
    settings: Settings,
    uploads: Collection[int] | None,
    keys: Sequence[str],
) -> DataFrame:
    spark = namespace.spark
    is_selected = _is_selected_upload(namespace, uploads)
    bronze_df = namespace.table(BRONZE).read().where(is_selected)
    landed_df = normalize(settings.subscribed(read_landed(spark, landing_path))).where(
        is_selected
    )
    comparison_df = compare_messages(
        {"landed_count": landed_df, "bronze_count": bronze_df}, keys
    )
    # Files with only blank lines yield no messages, but must still appear in the result.
    files_df = list_landed_files(spark, landing_path).where(is_selected).select(*keys)
    return (
        comparison_df.withColumnRenamed("lost_count", "missing_count")
        .unionByName(files_df.withColumns(dict.fromkeys(COUNT_COLUMNS, lit(0))))
        .groupBy(*keys)
        .agg(*(F.sum(count_col).alias(count_col) for count_col in COUNT_COLUMNS))
    )


def _is_selected_upload(
    namespace: Namespace, uploads: Collection[int] | None
) -> Column:
    """Build a predicate that matches the requested, unexpired uploads.

    For landed data it depends only on the file path, so Spark can prune the other files.
    """
    is_requested = lit(True) if uploads is None else col("batch_no").isin(list(uploads))
    return is_requested & Expiry.of(namespace).spares_upload()
