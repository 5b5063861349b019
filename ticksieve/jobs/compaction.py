"""Compact the small files produced by appends into fewer, larger files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ticksieve.functions.hashes import row_hash
from ticksieve.session import overridden
from ticksieve.streaming.runner import require_readers_caught_up
from ticksieve.tables.catalog import Namespace, TableSpec
from ticksieve.tables.layers import SILVER

SMALL_FILE_BYTES = 32 * 2**20

# Target shuffle bytes per write task. The resulting Parquet file is about half this size.
_TARGET_BYTES_PER_TASK = 128 * 2**20


def compact(
    namespace: Namespace,
    spec: TableSpec = SILVER,
    sort_by: Sequence[str] = ("crypto_pair", "trade_time"),
) -> list[str]:
    """Compact each partition that has multiple small files, and return those partitions.

    Large files are not read or rewritten, so cost scales with the appended data rather than the
    partition size. Streams that read the table must have caught up (see ``medallion.catch_up``).

    New files are staged and validated against the table before they are swapped in, so a failed
    or interrupted run leaves every row readable. Sorting within files enables page skipping for
    queries that filter on one pair.
    """
    require_readers_caught_up(namespace, spec)
    table = namespace.table(spec)
    small_files_df = table.files().where(col("length") < SMALL_FILE_BYTES)
    fragmented_df = small_files_df.groupBy("partition").count().where("count > 1")
    partitions = sorted(row["partition"] for row in fragmented_df.collect())
    if not partitions:
        return []
    source_df = table.read(partitions).where(
        col("_metadata.file_size") < SMALL_FILE_BYTES
    )
    partition = spec.partition.name

    def verify_checksums(staged_df: DataFrame) -> None:
        if _compute_partition_checksums(
            staged_df, partition
        ) != _compute_partition_checksums(source_df, partition):
            raise RuntimeError(f"the rewritten rows differ from those of {table.name}")

    conf_overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TARGET_BYTES_PER_TASK
    }
    with overridden(namespace.spark, conf_overrides):
        compacted_df = table.packed(source_df)
        table.overwrite(
            compacted_df,
            sort_by=sort_by,
            check=verify_checksums,
            spare_bytes=SMALL_FILE_BYTES,
        )
    return partitions


def _compute_partition_checksums(rows: DataFrame, partition: str) -> list[Row]:
    """Return the row count and an order-independent checksum for each partition."""
    checksum = F.sum(row_hash(rows.drop("rewritten_at").schema))
    by_partition = rows.groupBy(col(partition).cast("string"))
    return sorted(by_partition.agg(count("*"), checksum).collect())
