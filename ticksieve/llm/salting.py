"""Salted joins that distribute the rows of skewed keys across tasks.

A key's salt count is its row count divided by the average rows per task, rounded up. A column has
fewer keys with multiple salts than there are tasks, and only those keys are collected or broadcast.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ticksieve.operators.joins import shuffle_partitions

_MIN_ROWS_PER_SALT = 1000


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join ``rows`` to a materialized ``lookup_df`` that has one row per ``key``.

    ``count_col`` is the column of ``lookup_df`` that holds each key's row count in ``rows``.
    """
    rows_per_task = _share_of_a_task(
        rows, lookup_df.agg(F.sum(count_col)).first()[0] or 0
    )
    salt_count = ceil(col(count_col) / rows_per_task)
    hot_keys_df = lookup_df.where(col(count_col) > rows_per_task).select(
        key, salt_count.alias("_salts")
    )
    # Hash the partition id too, since it is all that distinguishes duplicate rows.
    row_hash = xxhash64(spark_partition_id(), *rows.columns)
    salted_df = _with_salt_count(rows, hot_keys_df, key)
    return _join(
        salted_df, lookup_df.withColumn("_salts", salt_count), [key], row_hash, "inner"
    )


@dataclass(frozen=True)
class Hubs:
    """Graph nodes with too many edges for one task. ``salts`` maps each to its salt count."""

    salts: Mapping[int, int]
    ends: Sequence[str]

    @classmethod
    def of(cls, edges: DataFrame, *endpoint_cols: str) -> "Hubs":
        """Find the hubs in materialized ``edges``, whose ``endpoint_cols`` hold 64-bit node ids."""
        edge_count = edges.count()
        rows_per_task = _share_of_a_task(edges, edge_count)
        if edge_count <= rows_per_task:
            return cls({}, endpoint_cols)
        degrees_df = (
            edges.select(explode(array(*endpoint_cols)).alias("node"))
            .groupBy("node")
            .count()
        )
        hubs = degrees_df.where(col("count") > rows_per_task).collect()
        return cls(
            {node: math.ceil(degree / rows_per_task) for node, degree in hubs},
            endpoint_cols,
        )

    def join(
        self,
        edges: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join ``edges`` to ``lookup_df``. ``keys[0]`` must be an endpoint column."""
        if not self.salts:
            return edges.join(lookup_df, list(keys), how)
        salt_counts = pa.table(
            {keys[0]: list(self.salts), "_salts": list(self.salts.values())}
        )
        hot_keys_df = edges.sparkSession.createDataFrame(salt_counts)
        edges, lookup_df = (
            _with_salt_count(df, hot_keys_df, keys[0]) for df in (edges, lookup_df)
        )
        return _join(edges, lookup_df, keys, xxhash64(*self.ends), how)


def _share_of_a_task(rows: DataFrame, row_count: int) -> int:
    return max(row_count // shuffle_partitions(rows), _MIN_ROWS_PER_SALT)


def _with_salt_count(rows: DataFrame, hot_keys_df: DataFrame, key: str) -> DataFrame:
    return rows.join(broadcast(hot_keys_df), key, "left").fillna({"_salts": 1})


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_hash: Column,
    how: str,
) -> DataFrame:
    """Salt ``rows`` by ``row_hash`` and join them to ``lookup_df``, replicated once per salt."""
    salted_df = rows.withColumn("_salt", pmod(row_hash, "_salts")).drop("_salts")
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return salted_df.join(replicated_df.drop("_salts"), [*keys, "_salt"], how).drop(
        "_salt"
    )
