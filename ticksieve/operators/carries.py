"""Partition series by slice, carrying in the totals of the preceding and following slices."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add, and_, mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructType

from ticksieve.operators.cuts import SLICE, Cuts, constant_array

# Aggregated values by field name; a field is omitted if there were no values to aggregate.
_Totals = dict[str, object]


class Total(NamedTuple):
    """A numeric aggregate, defined over a column, two partial totals, and n copies of a value."""

    of: Callable[[Column | str], Column]
    of_two: Callable[[object, object], object]
    of_copies: Callable[[object, int], object]

    def merge(self, left: _Totals, right: _Totals) -> _Totals:
        combined = {
            name: self.of_two(left[name], right[name])
            for name in left.keys() & right.keys()
        }
        return left | right | combined


SUM = Total(F.sum, add, mul)
MAX = Total(F.max, max, lambda value, copies: value)


class SlicesWithCarries(NamedTuple):
    """Rows with their ``SLICE``, and structs of their series' totals before and after it."""

    rows: DataFrame
    before: Column
    after: Column


def slice_with_carries(
    df: DataFrame,
    keys: Sequence[str],
    boundaries: Cuts,
    values: Mapping[str, Column],
    aggregator: Total,
) -> SlicesWithCarries:
    """Aggregate ``values`` per slice in one scan, and repartition ``df`` by slice in another.

    Only a slice's first and last series can extend into another slice, so one row per slice is
    collected. A row that is the upper bound of several slices is a hot row, with too many
    duplicates for one task. If ``boundaries`` cover all columns, the duplicates are counted rather
    than shuffled, and each of those slices regenerates its share of them.
    """
    sliced_df = boundaries.slice(df)
    is_first_series, is_last_series = (
        reduce(and_, (col(key).eqNullSafe(bound[key]) for key in keys), lit(True))
        for bound in (boundaries.end(-1), boundaries.end())
    )

    def aggregate_where(
        name: str, condition: Column, agg_func: Callable = aggregator.of
    ) -> Column:
        fields = (
            agg_func(when(condition, value)).alias(field)
            for field, value in values.items()
        )
        return struct(*fields).alias(name)

    if boundaries.repeat() and set(df.columns) == set(boundaries.columns):
        is_hot_row = boundaries.position().eqNullSafe(boundaries.end(1))
        totals_df = sliced_df.groupBy(SLICE).agg(
            aggregate_where("first", is_first_series & ~is_hot_row),
            aggregate_where("last", is_last_series & ~is_hot_row),
            aggregate_where("crowded", is_hot_row, F.max),
            count_if(is_hot_row).alias("copies"),
            bool_or(is_hot_row & is_first_series).alias("crowded_is_first"),
            when(bool_or(is_hot_row), boundaries.slices_with_this_end())
            .otherwise(0)
            .alias("parts"),
        )
    else:
        boundary_aggs = (
            aggregate_where("first", is_first_series),
            aggregate_where("last", is_last_series),
        )
        totals_df = sliced_df.groupBy(SLICE).agg(*boundary_aggs, lit(0).alias("parts"))

    first_totals, last_totals, hot_row_counts = _collect_slice_totals(
        totals_df, boundaries.slices, aggregator
    )
    boundary_keys = boundaries.on(keys).ends
    is_single_series = [
        False,
        *(lower == upper for lower, upper in zip(boundary_keys, boundary_keys[1:])),
        False,
    ]
    totals_before = _propagate_carries(last_totals, is_single_series, aggregator)
    totals_after = _propagate_carries(
        first_totals[::-1], is_single_series[::-1], aggregator
    )[::-1]

    def lookup_carry(totals_by_slice: list[_Totals]) -> Column:
        return constant_array(totals_by_slice, totals_df.schema["first"].dataType)[
            col(SLICE)
        ]

    if any(hot_row_counts):
        partitioned_df = _shuffle_with_hot_rows(
            sliced_df.where(~is_hot_row), hot_row_counts, boundaries
        )
    else:
        partitioned_df = sliced_df.repartitionById(boundaries.slices, SLICE)
    return SlicesWithCarries(
        partitioned_df,
        when(is_first_series, lookup_carry(totals_before)),
        when(is_last_series, lookup_carry(totals_after)),
    )


def _collect_slice_totals(
    totals_df: DataFrame, num_slices: int, aggregator: Total
) -> tuple[list[_Totals], list[_Totals], list[int]]:
    """Collect the totals of each slice's first and last series, and its number of hot row copies."""
    first_totals = [{}] * num_slices
    last_totals = [{}] * num_slices
    hot_row_counts = [0] * num_slices
    slice_stats = [row.asDict(recursive=True) for row in totals_df.collect()]
    for stats in slice_stats:
        first_totals[stats[SLICE]], last_totals[stats[SLICE]] = _drop_null_totals(
            stats["first"]
        ), _drop_null_totals(stats["last"])
    for stats in slice_stats:
        for offset in range(stats["parts"]):
            slice_id, copies = (
                stats[SLICE] + offset,
                (stats["copies"] + offset) // stats["parts"],
            )
            hot_totals = {
                n: aggregator.of_copies(v, copies)
                for n, v in _drop_null_totals(stats["crowded"]).items()
            }
            if copies:
                hot_row_counts[slice_id], last_totals[slice_id] = (
                    copies,
                    aggregator.merge(last_totals[slice_id], hot_totals),
                )
                if offset > 0 or stats["crowded_is_first"]:
                    first_totals[slice_id] = aggregator.merge(
                        first_totals[slice_id], hot_totals
                    )
    return first_totals, last_totals, hot_row_counts


def _drop_null_totals(totals: _Totals) -> _Totals:
    return {name: value for name, value in totals.items() if value is not None}


def _propagate_carries(
    outgoing_totals: list[_Totals], is_single_series: list[bool], aggregator: Total
) -> list[_Totals]:
    """Return each slice's carry-in, given the totals of the series that continues into the next."""
    carries: list[_Totals] = [{}]
    for totals, spans_slice in zip(outgoing_totals[:-1], is_single_series):
        carries.append(aggregator.merge(carries[-1], totals) if spans_slice else totals)
    return carries


def _shuffle_with_hot_rows(
    regular_df: DataFrame, hot_row_counts: list[int], boundaries: Cuts
) -> DataFrame:
    """Shuffle ``regular_df`` plus at most one hot row per slice, then explode it into its copies."""
    counts = constant_array(
        [{"n": n} for n in hot_row_counts], StructType().add("n", LongType())
    )
    slices_df = regular_df.sparkSession.range(boundaries.slices).select(
        col("id").cast("int").alias(SLICE)
    )
    hot_rows_df = slices_df.select(
        inline(array(boundaries.end())), SLICE, counts[col(SLICE)]["n"].alias("_copies")
    )
    return (
        regular_df.withColumn("_copies", lit(1))
        .unionByName(hot_rows_df.where("_copies > 0"))
        .repartitionById(boundaries.slices, SLICE)
        .selectExpr("*", "explode(sequence(1, _copies)) AS _copy_no")
        .select(regular_df.columns)
    )
