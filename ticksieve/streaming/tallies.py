"""Streaming state stored as a table of partial aggregates, supporting arbitrarily late trades.

Each micro-batch appends its partial aggregates in one statement without reading existing state,
so a late trade adds just one row. Aggregates are merged by key on read. The stream periodically
compacts them to keep the row count bounded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ticksieve.operators.joins import join_null_safe
from ticksieve.streaming.runner import MicroBatch
from ticksieve.tables.catalog import Namespace, TableSpec

CONSOLIDATE_EVERY = 32


@dataclass(frozen=True)
class PartialAggregateTable:
    """A table of partial aggregates to which each micro-batch appends at most one row per key.

    ``merge`` combines rows within their partitions and must include ``max_stream_batch()`` in its
    aggregations.
    """

    spec: TableSpec
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    def add(
        self, namespace: Namespace, batch: MicroBatch, aggregates_df: DataFrame
    ) -> None:
        """Append the batch's partial aggregates, skipping any written by an earlier attempt."""
        table = namespace.table(self.spec)
        if batch.replayed:
            table.finish_swaps()
            # A replay may sum in a different order, so match its rows by key rather than by value.
            written_keys_df = (
                table.read()
                .where(col("stream_batch") == batch.number)
                .select(*self.keys)
            )
            aggregates_df = join_null_safe(
                aggregates_df, written_keys_df, self.keys, "left_anti"
            )
        elif (batch.number + 1) % CONSOLIDATE_EVERY == 0:
            # Compact before appending, so only batches that can no longer be replayed are merged.
            self._consolidate(namespace)
        table.append(table.packed(batch.stamped(aggregates_df)))

    def read(self, namespace: Namespace) -> DataFrame:
        """Return the merged aggregates of all micro-batches so far."""
        return self.merge(namespace.table(self.spec).read())

    def _consolidate(self, namespace: Namespace) -> None:
        """Compact the partitions that have received appends since their last compaction."""
        table = namespace.table(self.spec)
        multi_file_partitions = (
            table.files().groupBy("partition").count().where("count > 1").collect()
        )
        candidates_df = table.read([row.partition for row in multi_file_partitions])
        if partitions_to_compact := table.partitions_of(
            candidates_df.where("rewritten_at IS NULL")
        ):
            table.overwrite(
                table.packed(self.merge(table.read(partitions_to_compact))),
                copy_in=True,
            )


def max_stream_batch() -> Column:
    """Return the aggregate expression that preserves the highest ``stream_batch`` in a merge."""
    return F.max("stream_batch").alias("stream_batch")
