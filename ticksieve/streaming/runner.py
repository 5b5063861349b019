"""Start streams that write micro-batches to a namespace's tables with exactly-once semantics."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.streaming import StreamingQuery

from ticksieve.functions.times import millis
from ticksieve.operators.joins import shuffle_partitions
from ticksieve.session import overridden
from ticksieve.sources.storage import Folder
from ticksieve.tables.catalog import Namespace, Table, TableSpec

# Trigger interval that starts each micro-batch as soon as the previous one finishes.
NO_TRIGGER_DELAY = timedelta(0)

# Session config key for the state partition count of a new low-cardinality stream.
STATE_PARTITIONS_KEY = "spark.ticksieve.statePartitions"


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. Spark replays the same rows after a failure."""

    rows: DataFrame
    number: int
    replayed: bool

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows derived from this batch, skipping any written by an earlier attempt."""
        df = self.stamped(df)
        if self.replayed:
            df = table.missing(df, among=col("stream_batch") == self.number)
        table.append(df)

    def stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("stream_batch", lit(self.number).cast("bigint"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a micro-batch; lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def stream_table(namespace: Namespace, spec: TableSpec, reader: str) -> DataFrame:
    """Return a streaming DataFrame of a table's existing rows and later appends.

    Registers the stream ``reader`` so that ``require_readers_caught_up`` can check its progress.
    """
    reader_folder = (_readers_folder(namespace, spec) / reader).create()
    if not has_checkpoint(namespace, reader):
        namespace.table(spec).finish_swaps()
        (reader_folder / str(time.time_ns() // 10**6)).create()
    return namespace.table(spec).read_stream(_get_reader_start_ms(reader_folder))


def start_stream(
    namespace: Namespace,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    tables: Sequence[Table],
    interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name``, passing each micro-batch to ``write_batch``.

    With an ``interval``, the stream runs until stopped; otherwise it stops once it has caught up.
    A stream with no checkpoint requires ``tables`` to be empty, to avoid writing duplicates.
    """
    checkpoint = _checkpoint_folder(namespace) / name
    started_id, committed_id = _get_last_batch_ids(checkpoint)
    if started_id is None:
        for table in tables:
            if table.partitions() and not table.read().isEmpty():
                raise RuntimeError(
                    f"{table.name} holds rows that the stream {name} didn't write"
                )
    uncommitted_id = started_id if started_id != committed_id else None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(MicroBatch(batch_df, batch_id, replayed=batch_id == uncommitted_id))

    writer = (
        stream_df.writeStream.queryName(f"{namespace.name}.{name}")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(process_batch)
    )
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{millis(interval)} milliseconds")
    # The query copies the session config at startup, so the override applies for its lifetime.
    cache_coalescing_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with overridden(namespace.spark, cache_coalescing_conf):
        return writer.start()


def limit_state_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Limit the number of state partitions for a stream started in this context.

    Use this when ``df`` is aggregated into a few thousand groups. Each state partition writes
    files in every micro-batch, and Spark can't coalesce the partitions later. The count is read
    from ``STATE_PARTITIONS_KEY`` and defaults to a small fraction of the session's shuffle
    partitions.
    """
    default = max(2, shuffle_partitions(df) // 64)
    num_partitions = df.sparkSession.conf.get(STATE_PARTITIONS_KEY, str(default))
    return overridden(df.sparkSession, {"spark.sql.shuffle.partitions": num_partitions})


def process_arrivals(
    queries: Sequence[StreamingQuery], arrivals: Iterable[object]
) -> None:
    """Process available data with each query in order after every arrival, then stop them all."""
    try:
        for _ in arrivals:
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def pin_stream_settings(namespace: Namespace, name: str, settings: str) -> None:
    """Record the settings that a stream's state depends on, and raise if they have changed."""
    settings_folder = _checkpoint_folder(namespace) / "_settings" / name
    recorded = settings_folder.names()
    if recorded and settings not in recorded:
        raise RuntimeError(
            f"the stream {name} began with {recorded[0]} and can't use {settings}"
        )
    (settings_folder / settings).create()


def has_checkpoint(namespace: Namespace, name: str) -> bool:
    """Return whether the stream ``name`` has a checkpoint in the namespace."""
    return _get_last_batch_ids(_checkpoint_folder(namespace) / name)[0] is not None


def require_idle(namespace: Namespace) -> None:
    """Raise if a stream in the namespace is active in this session or has an uncommitted batch."""
    active_names = {query.name for query in namespace.spark.streams.active}
    folder = _checkpoint_folder(namespace)
    for name in folder.names():
        started_id, committed_id = _get_last_batch_ids(folder / name)
        if f"{namespace.name}.{name}" in active_names or started_id != committed_id:
            raise RuntimeError(
                f"let the stream {name} of {namespace.name} catch up and stop first"
            )


def require_readers_caught_up(namespace: Namespace, spec: TableSpec) -> None:
    """Raise unless all streams are idle and the table's readers have consumed all of its rows.

    Streams skip rewritten rows, so a reader would miss any rows rewritten before it reads them.
    """
    require_idle(namespace)
    namespace.table(spec).finish_swaps()
    readers_folder = _readers_folder(namespace, spec)
    for reader in readers_folder.names():
        if has_checkpoint(namespace, reader) and _has_unread_rows(
            namespace, spec, reader
        ):
            raise RuntimeError(f"let the stream {reader} catch up on {spec.name} first")


def _has_unread_rows(namespace: Namespace, spec: TableSpec, reader: str) -> bool:
    table = namespace.table(spec)
    start_ms = _get_reader_start_ms(_readers_folder(namespace, spec) / reader)
    files_df = (
        table.read()
        .where(table.is_streamed(start_ms))
        .select("_metadata.file_path")
        .distinct()
    )
    # Spark's file source log lists the processed files. File names include a random component.
    source_log = _checkpoint_folder(namespace) / reader / "sources" / "0"
    processed_df = namespace.spark.read.schema("path string").json(source_log.path)

    def get_path_suffix(path_col: str) -> Column:
        return substring_index(path_col, "=", -1)

    unread_df = files_df.join(
        processed_df,
        get_path_suffix("file_path") == get_path_suffix("path"),
        "left_anti",
    )
    return not unread_df.isEmpty()


def _readers_folder(namespace: Namespace, spec: TableSpec) -> Folder:
    return _checkpoint_folder(namespace) / "_readers" / spec.name


def _get_reader_start_ms(reader_folder: Folder) -> int:
    return max(map(int, reader_folder.names()), default=0)


def _checkpoint_folder(namespace: Namespace) -> Folder:
    return namespace.folder / "_progress"


def _get_last_batch_ids(checkpoint: Folder) -> tuple[int | None, int | None]:
    """Return the IDs of a stream's last started and last committed micro-batches."""
    started_id, committed_id = (
        max(
            (int(name) for name in (checkpoint / log).names() if name.isdigit()),
            default=None,
        )
        for log in ("offsets", "commits")
    )
    return started_id, committed_id
