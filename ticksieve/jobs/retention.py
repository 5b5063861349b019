"""Expire old rows from bronze, silver and quarantine. Gold retains its full history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from ticksieve.functions.times import millis, since_epoch
from ticksieve.streaming.medallion import Settings, catch_up
from ticksieve.streaming.runner import has_checkpoint, require_readers_caught_up
from ticksieve.tables.catalog import Namespace, TableSpec
from ticksieve.tables.expiry import Expiry
from ticksieve.tables.layers import BRONZE, GOLD, LAYERS, QUARANTINE, SILVER


def expire_old_rows(
    namespace: Namespace,
    trades_before: datetime,
    uploads_before: int,
    settings: Settings = Settings(),
) -> DataFrame:
    """Delete old rows, free their storage, and return expired and remaining row counts per layer.

    Silver drops trades before ``trades_before``, which is treated as UTC if naive. Timestamps in
    bronze and quarantine may themselves be invalid, so those tables drop uploads numbered below
    ``uploads_before``; rows without an upload number are retained. The pipeline's streams catch up
    first, and nothing is deleted from a table until the next layer and any side streams have read
    it. Only partitions with both expired and retained rows are rewritten.

    A cutoff that deletes rows is recorded as the namespace's ``Expiry``. After that, backfills and
    corrections do not write older trades to silver, and reconciliations exclude the expired rows.
    """
    catch_up(namespace, settings)
    for spec, stream_name in ((BRONZE, "split"), (SILVER, "gold")):
        require_readers_caught_up(namespace, spec)
        _require_downstream_started(namespace, spec, stream_name)
    cutoff_ms = -millis(-since_epoch(trades_before))
    upload_expiry = Expiry(uploads_before=uploads_before)
    time_expiry = Expiry(trades_before_ms=cutoff_ms)
    expiry_by_layer = {
        BRONZE: upload_expiry,
        SILVER: time_expiry,
        QUARANTINE: upload_expiry,
    }
    counts = []
    for spec in LAYERS:
        table = namespace.table(spec)
        expired_count = (
            0
            if spec is GOLD
            else _delete_expired_rows(namespace, spec, expiry_by_layer[spec])
        )
        counts.append((table.quality(), expired_count, table.read().count()))
    schema = "layer string, expired_count bigint, row_count bigint"
    return namespace.spark.createDataFrame(counts, schema)


def _delete_expired_rows(namespace: Namespace, spec: TableSpec, expiry: Expiry) -> int:
    table = namespace.table(spec)
    is_retained = expiry.spares_time() & expiry.spares_upload()
    partition = col(spec.partition.name).cast("string").alias("partition")
    counts_df = (
        table.read()
        .groupBy(partition)
        .agg(count_if(~is_retained).alias("old"), count_if(is_retained).alias("kept"))
    )
    affected_partitions = counts_df.where("old > 0").collect()
    if affected_partitions:
        # Record the cutoff first, so other jobs don't treat the deleted rows as lost or cancelled.
        expiry.record(namespace)
        partitions_to_rewrite = [
            row.partition for row in affected_partitions if row.kept
        ]
        table.overwrite(
            table.read(partitions_to_rewrite).where(is_retained),
            clear=[row.partition for row in affected_partitions],
        )
    return sum(row.old for row in affected_partitions)


def _require_downstream_started(
    namespace: Namespace, spec: TableSpec, stream_name: str
) -> None:
    """Raise if the table has stream-written rows but its downstream stream has never started."""
    streamed_df = namespace.table(spec).read().where("stream_batch IS NOT NULL")
    if not has_checkpoint(namespace, stream_name) and not streamed_df.isEmpty():
        raise RuntimeError(
            f"let the stream {stream_name} catch up on {spec.name} first"
        )
