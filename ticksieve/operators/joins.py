"""Join and union helpers, including a lookup join that handles skewed keys."""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ticksieve.operators.key_filter import KeyBloomFilter
from ticksieve.sources.storage import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# Minimum share of the sample for a key to count as hot. This caps the number of hot keys at 1,000.
_HOT_SHARE = 0.001
_SAMPLE_FRACTION = 0.01


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(right_aliases[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


class Lookup:
    """A table with at most one row per key, for joining to large and possibly skewed DataFrames.

    The table is materialized once and its size is estimated. A small table is broadcast. Otherwise
    both sides are shuffled, and hot keys are salted across tasks. Joins are null-safe.

    With ``rare_matches``, a large table broadcasts a Bloom filter of its keys, and only rows that
    pass the filter are shuffled. A left or anti join then scans the input twice, so the input
    must be deterministic.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], rare_matches: bool = False
    ):
        self.table = materialize(table)
        self.keys = list(keys)
        self._rare_matches = rare_matches
        has_null_key = reduce(or_, map(isnull, keys))
        stats_df = self.table.agg(
            F.sum(_estimate_row_bytes(table)), bool_or(has_null_key), count("*")
        )
        size_bytes, self._has_null_key, self._count = stats_df.first()
        self.is_small = (size_bytes or 0) <= MAX_BROADCAST_BYTES

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table using ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return self._join(rows, broadcast(self.table), self.keys, how)
        if not self._rare_matches:
            return self._shuffle_join(rows, how)
        candidates_df, unmatched_df = self._key_filter.split(rows)
        joined_df = self._shuffle_join(candidates_df, how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all matching ``rows`` without shuffling them. May include false positives."""
        return (
            self.join(rows, "left_semi")
            if self.is_small
            else self._key_filter.split(rows)[0]
        )

    @cached_property
    def _key_filter(self) -> KeyBloomFilter:
        return KeyBloomFilter(self.table, self.keys, self._count)

    def _shuffle_join(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys_df = broadcast(self._hot_keys(rows))

        def with_salt_count(df: DataFrame) -> DataFrame:
            hashed_df = df.withColumn("_key_hash", self._key_hash())
            return (
                hashed_df.join(hot_keys_df, "_key_hash", "left")
                .fillna({"_salts": 1})
                .drop("_key_hash")
            )

        # Salt by partition ID so that duplicate rows spread out and task retries get the same salts.
        partition_hash = xxhash64(spark_partition_id())
        salted_df = with_salt_count(rows).withColumn(
            "_salt", pmod(partition_hash, "_salts").cast("int")
        )
        replicated_df = with_salt_count(self.table).withColumn(
            "_salt", explode(sequence(lit(0), col("_salts") - 1))
        )
        joined_df = self._join(
            salted_df, replicated_df.drop("_salts"), [*self.keys, "_salt"], how
        )
        return joined_df.drop("_salt", "_salts")

    def _join(
        self, rows: DataFrame, table: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self._has_null_key:
            return join_null_safe(rows, table, keys, how)
        joined_df = rows.join(table, keys, how)
        return joined_df.select(
            *rows.columns, *(c for c in joined_df.columns if c not in rows.columns)
        )

    def _key_hash(self) -> Column:
        """Hash the join keys, cast to the table's types so that both sides hash consistently."""
        schema = self.table.schema
        return xxhash64(*(col(key).try_cast(schema[key].dataType) for key in self.keys))

    def _hot_keys(self, rows: DataFrame) -> DataFrame:
        """Return each hot key's hash and salt count, with a few salts per partition it would fill."""
        sample_df = rows.select(*self.keys).sample(_SAMPLE_FRACTION, seed=0)
        key_counts_df = materialize(
            sample_df.groupBy(self._key_hash().alias("_key_hash")).count()
        )
        sample_size = key_counts_df.agg(F.sum("count")).first()[0] or 1
        share = col("count") / sample_size
        return key_counts_df.where(share >= _HOT_SHARE).select(
            "_key_hash",
            ceil(share * shuffle_partitions(rows) * 4).cast("int").alias("_salts"),
        )


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in df.schema),
        lit(16),
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in Spark's internal row format. Map types are not supported."""
    base_bytes = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            base_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            base_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
        return coalesce(array_bytes, base_bytes)
    if isinstance(kind, StringType | BinaryType):
        return coalesce(base_bytes + octet_length(value), base_bytes)
    return base_bytes
