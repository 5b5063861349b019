"""Source-to-target reconciliation: verify that each message occurs equally often on both sides."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from ticksieve.functions.hashes import row_hash
from ticksieve.functions.numbers import sum_if
from ticksieve.operators.joins import Lookup, join_null_safe, union_all
from ticksieve.operators.trades import MESSAGE_COLUMNS
from ticksieve.sources.storage import materialize


def compare_messages(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Compare the first of ``tables`` (the source) with the union of the others (the targets).

    For each group of ``keys``, the result has each table's row count under its name, then
    ``lost_count`` (source messages missing from the targets) and ``surplus_count`` (the reverse).
    Full messages are compared, including duplicates, so missing and extra rows can't cancel out.
    The result is materialized, so later changes to the inputs don't affect it.

    A single scan computes row counts and checksums per group. This resolves the groups that match
    or are absent from one side. Only the messages of the other groups are rescanned and shuffled.
    """
    messages = union_all(
        df.select(*keys, *MESSAGE_COLUMNS, lit(index).alias("place"))
        for index, df in enumerate(tables.values())
    )
    counts = [
        count_if(col("place") == index).alias(name) for index, name in enumerate(tables)
    ]
    source_count, *target_counts = map(col, tables)
    target_count = reduce(add, target_counts)
    message_hash = row_hash(messages.select(*MESSAGE_COLUMNS).schema)
    checksum_diff = F.sum(
        when(col("place") == 0, message_hash).otherwise(-message_hash)
    )
    groups = materialize(
        messages.groupBy(*keys).agg(*counts, checksum_diff.alias("balance"))
    )
    needs_row_diff = (
        (source_count > 0)
        & (target_count > 0)
        & ((source_count != target_count) | (col("balance") != 0))
    )
    count_diffs = {
        "lost_count": source_count - target_count,
        "surplus_count": target_count - source_count,
    }
    resolved = groups.where(~needs_row_diff).select(
        *keys,
        *tables,
        *(_clamp_to_zero(diff).alias(name) for name, diff in count_diffs.items())
    )
    unresolved = groups.where(needs_row_diff).select(*keys, *tables)
    if unresolved.isEmpty():
        return resolved
    unmatched_counts = (
        Lookup(unresolved.select(*keys), keys)
        .join(messages, "left_semi")
        .groupBy(*keys, *MESSAGE_COLUMNS)
        .agg(*counts)
        .groupBy(*keys)
        .agg(
            *(sum_if(diff > 0, diff).alias(name) for name, diff in count_diffs.items())
        )
    )
    return resolved.unionByName(
        materialize(join_null_safe(unresolved, unmatched_counts, keys))
    )


def _clamp_to_zero(count: Column) -> Column:
    return greatest(count, lit(0))
