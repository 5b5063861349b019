"""Deterministically shuffle a corpus into shards whose row counts differ by at most one.

Rows are numbered in id order. A Feistel permutation maps each row number to a position, and
positions are assigned to shards round-robin. The mapping from row number to shard and slot is
invertible, so a data loader can resume at any slot, and a new epoch or shard count needs no
renumbering. Assignment ignores the text, so duplicates are distributed like any other rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, xxhash64

from ticksieve.llm.feistel import Permutation
from ticksieve.llm.numbering import add_row_numbers
from ticksieve.llm.tasks import ship_library


@dataclass(frozen=True)
class ShardPlan:
    """The shard and slot assignment of ``n_rows`` numbered rows. Use a new ``seed`` per epoch."""

    n_rows: int
    n_shards: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_shards < 1:
            raise ValueError("there must be at least one shard")

    def shard_size(self, shard: int) -> int:
        return len(range(shard, self.n_rows, self.n_shards))

    def row_numbers(self, shard: int, slots: np.ndarray) -> np.ndarray:
        """Return the row numbers assigned to the given ``slots`` of ``shard``."""
        positions = np.asarray(slots, np.int64) * self.n_shards + shard
        return Permutation(self.n_rows, self.seed).inverse(positions)

    def place(self, numbered_df: DataFrame) -> DataFrame:
        """Derive ``shard`` and ``slot`` from ``row_number``, the only column sent to Python."""
        ship_library(numbered_df.sparkSession)
        permutation = Permutation(self.n_rows, self.seed)

        @arrow_udf("long")
        def permute(row_numbers: pa.Array) -> pa.Array:
            return pa.array(permutation(row_numbers.to_numpy()))

        permuted_df = numbered_df.drop("shard", "slot").withColumn(
            "slot", permute("row_number")
        )
        shard, slot = (
            expr(f"slot {operator} {self.n_shards}") for operator in ("%", "DIV")
        )
        return permuted_df.withColumns({"shard": shard.cast("int"), "slot": slot})

    def write(
        self, sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
    ) -> None:
        """Write ``sharded_df`` as Parquet under ``<path>/shard=<n>``; ``path`` must not exist.

        Each file holds one contiguous, sorted range of a shard's slots and has its own write task.
        """
        files_per_shard = max(math.ceil(self.shard_size(0) / rows_per_file), 1)
        partition_id = expr(
            f"CAST(shard * {files_per_shard} + slot DIV {rows_per_file} AS INT)"
        )
        partitioned_df = sharded_df.repartitionById(
            self.n_shards * files_per_shard, partition_id
        )
        partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0
) -> tuple[ShardPlan, DataFrame]:
    """Return the shard plan, and ``docs`` with ``row_number``, ``shard`` and ``slot`` added.

    All three are zero-based and contiguous, and replace existing columns of the same name. The
    result depends on the rows and ``seed``, not on row order or partitioning. Every row gets its
    own slot regardless of its text: null ids are numbered first, duplicate ids are ordered by a
    content hash, and identical rows get consecutive numbers. Empty input gives an empty result.
    ``docs`` is read several times and must not change between reads.
    """
    plan = ShardPlan(docs.count(), n_shards, seed)
    nested_df = docs.select("doc_id", struct("*").alias("row"))
    hashed_df = nested_df.withColumn("contents", xxhash64(col("row").cast("string")))
    numbered_df = add_row_numbers(hashed_df, [], "doc_id", "contents", "number")
    rows_df = numbered_df.select(
        col("row").withField("row_number", col("number") - 1).alias("row")
    )
    return plan, plan.place(rows_df.select("row.*"))
