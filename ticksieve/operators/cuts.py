"""Range-partition rows into slices of roughly equal size, using fixed boundaries.

Spark's range partitioning resamples on every run, so its partitions must be materialized if they
are needed twice. Fixed boundaries assign a row to the same slice in every scan. One scan can then
aggregate the slices and another can shuffle them, without materializing rows in between.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ticksieve.operators.joins import shuffle_partitions

SLICE = "_slice"

# Sampling affects only how balanced the slices are. A sampled row represents at most
# 1/_SAMPLE_DENSITY of its task's rows, and the merged sample collected to the driver is bounded.
_SAMPLE_DENSITY = 128
_SUMMARY_PER_SLICE = 100
_MAX_SUMMARY_ROWS = 500_000
# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Cuts:
    """Range boundaries: the inclusive upper bound of every slice except the last.

    There are fewer boundaries than shuffle partitions.
    """

    schema: StructType
    ends: Sequence[Mapping[str, object]]

    @classmethod
    def of(cls, df: DataFrame) -> "Cuts":
        """Compute boundaries ordered by all columns, in one scan and without a prior row count."""
        num_slices = shuffle_partitions(df)
        sample_size = min(_SUMMARY_PER_SLICE * num_slices, _MAX_SUMMARY_ROWS)
        sorted_df = _weighted_sample(df, sample_size).orderBy("row").limit(sample_size)
        sample = sorted_df.select(
            to_json("row", _TIMESTAMP_OPTIONS).alias("row"), "weight"
        ).collect()
        if not sample:
            return cls(df.schema, [])
        cumulative_weights = np.cumsum([entry.weight for entry in sample])
        indices = np.unique(
            np.searchsorted(
                cumulative_weights,
                np.arange(1, num_slices) / num_slices * cumulative_weights[-1],
            )
        )
        return cls(df.schema, [json.loads(sample[index].row) for index in indices])

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def slices(self) -> int:
        return len(self.ends) + 1

    def on(self, columns: Sequence[str]) -> "Cuts":
        """Project onto ``columns``, so that sort orders with a common prefix can share one scan."""
        bounds = [{name: bound.get(name) for name in columns} for bound in self.ends]
        return Cuts(StructType([self.schema[name] for name in columns]), bounds)

    def repeat(self) -> bool:
        """Return whether any value is frequent enough to be the upper bound of several slices."""
        return len(set(map(json.dumps, self.ends))) < len(self.ends)

    def slice(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column: the number of boundaries less than the row's sort key."""
        sort_key = col("_position")
        slice_id = col(SLICE)
        sliced_df = df.select(
            "*", self.position().alias("_position"), lit(0).alias(SLICE)
        )
        # Binary search, unrolled so that Spark can generate code for it.
        for step in (
            2**power for power in reversed(range(len(self.ends).bit_length()))
        ):
            is_above_bound = self.end(step - 1) < sort_key
            sliced_df = sliced_df.withColumn(
                SLICE, when(is_above_bound, slice_id + step).otherwise(slice_id)
            )
        # The generator blocks predicate pushdown. Inlined into a filter, the search expression
        # would double in size with every step.
        return sliced_df.select(*df.columns, explode(array(slice_id)).alias(SLICE))

    def position(self) -> Column:
        """Return the row's sort key as a struct comparable with the boundaries."""
        return struct(*self.columns)

    def end(self, offset: int = 0) -> Column:
        """Return the upper bound of the slice ``offset`` after the row's, or null if there is none."""
        return get(self._in_order, col(SLICE) + offset)

    def slices_with_this_end(self) -> Column:
        """Count the slices that have the same upper bound as the row's slice."""
        return size(F.filter(self._in_order, lambda bound: bound == self.end()))

    @cached_property
    def _in_order(self) -> Column:
        return sort_array(constant_array(self.ends, self.schema))


def constant_array(
    rows: Sequence[Mapping[str, object] | None], schema: StructType
) -> Column:
    """Build a constant array of structs that Spark parses at planning time rather than per row."""
    return from_json(
        lit(json.dumps(rows, default=str)), ArrayType(schema), _TIMESTAMP_OPTIONS
    )


def _weighted_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` rows, each with a ``weight`` for the rows it represents.

    Each task lowers its sampling rate as it reads more rows. Sampled rows are randomly assigned to
    ``sample_size`` buckets, and each bucket keeps its total weight and one row, drawn in proportion
    to its weight (Efraimidis and Spirakis, 2006). Both are aggregates, so per-task results merge.
    """
    row_index_sql = f"monotonically_increasing_id() % {2**_ROW_BITS}"
    return (
        df.selectExpr(
            "struct(*) AS row", f"1 + {row_index_sql} DIV {_SAMPLE_DENSITY} AS weight"
        )
        # Spark adds the partition index to each seed, so the seeds are spaced far apart.
        .where("rand(0) * weight < 1")
        .selectExpr(
            "*",
            f"floor(rand({2**32}) * {sample_size}) AS lot",
            f"rand({2**33}) AS draw",
        )
        .groupBy("lot")
        .agg(
            expr("max_by(row, log1p(-draw) / weight) AS row"),
            expr("sum(weight) AS weight"),
        )
    )
