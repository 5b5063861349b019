"""Skew-resistant window computations that avoid sending a whole ordered series to one task.

``Window.partitionBy(pair)`` sends a pair to a single task, and one pair can be a third of the
feed. These operators split each series into consecutive slices and process them in parallel,
exchanging only a few rows per slice.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ticksieve.operators.carries import (
    MAX,
    SUM,
    SlicesWithCarries,
    Total,
    slice_with_carries,
)
from ticksieve.operators.cuts import SLICE, Cuts
from ticksieve.operators.joins import join_null_safe, shuffle_partitions
from ticksieve.sources.storage import materialize

ColumnNames = Sequence[str]

# Enough halvings to underflow the largest double to zero, even excluding one full slice's decay.
_HALVINGS_TO_ZERO = 3_200


def assign_balanced_slices(
    rows: DataFrame, keys: ColumnNames, order: ColumnNames, unique: bool = False
) -> DataFrame:
    """Add a ``SLICE`` ID that is non-decreasing within each series and balances the row counts.

    Use this for series with unbounded density. If density is bounded, such as one row per minute,
    deriving slices from the ordering column is cheaper. The range boundaries are sampled, so the
    result must be evaluated only once.

    If the rows are known to be ``unique``, Spark picks the number of slices by size in bytes.
    Otherwise there is one slice per shuffle partition, because duplicate rows compress so well
    in a shuffle that they would be coalesced into one task.
    """
    return _repartition_by_slice(_range_partition(rows, keys, order, unique), unique)


def number_rows(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    output_column: str,
    keep: ColumnNames,
    boundaries: Cuts | None = None,
) -> DataFrame:
    """Return ``keys``, a 1-based row number within each series, and the columns in ``keep``.

    The output is sorted within and across partitions. The input is scanned three times, shuffled
    once and never materialized, so ``rows`` must be deterministic.

    Passing ``boundaries`` skips the first scan. They must be defined on ``keys`` and a prefix of
    ``order``; unless they cover all columns, rows that tie on the boundary columns go to one task.
    If they are omitted, the ``keep`` columns break ties.
    """
    rows = rows.select(*dict.fromkeys([*keys, *order, *keep]))
    boundaries = boundaries or Cuts.of(rows)
    slices = slice_with_carries(rows, keys, boundaries, {output_column: lit(1)}, SUM)
    slice_window = _slice_window(
        keys, list(dict.fromkeys([*order, *boundaries.columns[len(keys) :]]))
    )
    row_offset = coalesce(slices.before[output_column], lit(0))
    return slices.rows.select(
        *keys,
        (row_offset + row_number().over(slice_window)).alias(output_column),
        *keep,
    )


def running_sums(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    values: ColumnNames,
    unique: bool = False,
) -> DataFrame:
    """Add an inclusive running sum ``<value>_so_far`` and ``<value>_total`` for each of ``values``.

    Input marked ``unique`` is assumed to come from an aggregation and is materialized to avoid
    recomputation. Other input is scanned three times, as in ``number_rows``.
    """
    slices = (_carries_from_stored_slices if unique else _carries_from_boundaries)(
        rows, keys, order, values, SUM
    )
    slice_window = _slice_window(keys, order)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_columns = {}
    for value in values:
        preceding_sum, following_sum = (
            coalesce(carry[value], lit(0)) for carry in slices[1:]
        )
        sum_columns[f"{value}_so_far"] = preceding_sum + F.sum(value).over(
            _cumulative_window(slice_window)
        )
        sum_columns[f"{value}_total"] = (
            preceding_sum + F.sum(value).over(full_slice_window) + following_sum
        )
    return slices.rows.withColumns(sum_columns).select(*rows.columns, *sum_columns)


def running_max(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the running maximum of the numeric ``value_column``, including the current row."""
    slices = _carries_from_boundaries(rows, keys, order, [value_column], MAX)
    local_max = F.max(value_column).over(_cumulative_window(_slice_window(keys, order)))
    cumulative_max = greatest(slices.before[value_column], local_max)
    return slices.rows.select(*rows.columns, cumulative_max.alias(output_column))


def with_lookback_columns(
    sliced_df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    reach: int = 1,
    keep: Column | None = None,
) -> DataFrame:
    """Add the window columns from ``build_columns``, which may look back at most ``reach`` rows.

    ``sliced_df`` must have a ``SLICE`` column that is non-decreasing in ``order``. The first pass
    runs within each slice. The second corrects each slice's first rows using only boundary rows.
    ``keep`` filters the result and is applied early so that most rows skip the second pass.
    """
    slice_window = _slice_window(keys, order)
    first_pass_df = sliced_df.withColumns(
        {
            **build_columns(slice_window),
            "_place": row_number().over(slice_window),
            "_at_end": lead(lit(True), reach).over(slice_window).isNull(),
        }
    )
    is_slice_start = col("_place") <= reach
    is_boundary = is_slice_start | col("_at_end")
    if keep is not None:
        first_pass_df = first_pass_df.where(is_boundary | keep)
    boundary_window = Window.partitionBy(*keys, when(~is_boundary, col(SLICE))).orderBy(
        SLICE, "_place"
    )
    corrected_df = first_pass_df.withColumns(
        {
            name: when(is_slice_start, cross_slice_value).otherwise(col(name))
            for name, cross_slice_value in build_columns(boundary_window).items()
        }
    ).drop(SLICE, "_place", "_at_end")
    return corrected_df if keep is None else corrected_df.where(keep)


def decayed_sums(
    sliced_df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    decay_factors: Mapping[str, float],
) -> DataFrame:
    """Replace each column ``x`` in ``decay_factors`` with ``y[i] = decay * y[i - 1] + x[i]``.

    The recurrence is linear, so each slice is computed from a zero initial state and the
    contribution of earlier slices is added afterwards. ``decay`` must be between 0 and 1, and slices
    must be short enough to keep ``decay ** slice_length`` well within the range of a double.
    """
    slice_window = _slice_window(keys, order)
    step = col("_step")
    local_sums_df = materialize(
        sliced_df.withColumn("_step", row_number().over(slice_window)).withColumns(
            {
                name: F.pow(decay, step)
                * F.sum(col(name) * F.pow(decay, -step)).over(
                    _cumulative_window(slice_window)
                )
                for name, decay in decay_factors.items()
            }
        )
    )
    final_states_df = local_sums_df.groupBy(*keys, SLICE).agg(
        F.max(step).alias("_steps"),
        *(max_by(name, step).alias(name) for name in decay_factors),
    )
    # Older slices decay to zero, which bounds the collected list regardless of series length.
    lookback_steps = math.ceil(
        _HALVINGS_TO_ZERO / -math.log2(max(decay_factors.values()))
    )
    steps_before = coalesce(
        F.sum("_steps").over(_preceding_slices_window(keys)), lit(0)
    )
    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy("_steps_before")
        .rangeBetween(-lookback_steps, -1)
    )
    preceding_states = collect_list(struct("_steps", *decay_factors)).over(
        lookback_window
    )

    def compute_initial_state(name: str) -> Column:
        return aggregate(
            "_earlier",
            lit(0.0),
            lambda acc, state: acc * F.pow(decay_factors[name], state._steps)
            + state[name],
        )

    initial_states_df = (
        final_states_df.withColumn("_steps_before", steps_before)
        .withColumn("_earlier", preceding_states)
        .select(
            *keys,
            SLICE,
            *(
                compute_initial_state(name).alias(f"_start_{name}")
                for name in decay_factors
            ),
        )
    )
    return (
        join_null_safe(local_sums_df, initial_states_df, [*keys, SLICE])
        .withColumns(
            {
                name: col(name) + col(f"_start_{name}") * F.pow(decay, step)
                for name, decay in decay_factors.items()
            }
        )
        .drop(SLICE, "_step", *(f"_start_{name}" for name in decay_factors))
    )


def top_n_per_group(
    rows: DataFrame,
    keys: ColumnNames,
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their rank in ``rank_column``.

    Spark applies the group limit in each task before the shuffle, but only up to a configured
    threshold. A larger ``limit`` is rejected because it would send whole groups to single tasks.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if limit > int(rows.sparkSession.conf.get(config_key)):
        raise ValueError(f"raise {config_key} to at least {limit}")
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, rank).where(col(rank_column) <= limit)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_slices_window(keys: ColumnNames) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _slice_window(keys: ColumnNames, order: ColumnNames) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE).orderBy(*order)


def _range_partition(
    rows: DataFrame, keys: ColumnNames, order: ColumnNames, unique: bool
) -> DataFrame:
    """Range-partition ``rows`` and store the partition ID in ``SLICE``."""
    if unique:
        partitioned_df = rows.repartitionByRange(*keys, *order)
    else:
        # Use the input partition ID as the last range key so that duplicate rows can span slices.
        with_partition_id_df = rows.withColumn("_origin", spark_partition_id())
        partitioned_df = with_partition_id_df.repartitionByRange(
            shuffle_partitions(rows), *keys, *order, "_origin"
        )
    return partitioned_df.drop("_origin").withColumn(SLICE, spark_partition_id())


def _repartition_by_slice(sliced_df: DataFrame, unique: bool) -> DataFrame:
    """Repartition for per-slice windows. Unique rows rely on Spark's own window shuffle."""
    return (
        sliced_df
        if unique
        else sliced_df.repartitionById(shuffle_partitions(sliced_df), SLICE)
    )


def _carries_from_boundaries(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    values: ColumnNames,
    aggregator: Total,
) -> SlicesWithCarries:
    boundaries = Cuts.of(rows.select(*dict.fromkeys([*keys, *order, *rows.columns])))
    return slice_with_carries(
        rows, keys, boundaries, {name: col(name) for name in values}, aggregator
    )


def _carries_from_stored_slices(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    values: ColumnNames,
    aggregator: Total,
) -> SlicesWithCarries:
    sliced_df = materialize(_range_partition(rows, keys, order, unique=True))
    following_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def aggregate_over(window: WindowSpec) -> Column:
        return struct(
            *(aggregator.of(value).over(window).alias(value) for value in values)
        )

    carries_df = (
        sliced_df.groupBy(*keys, SLICE)
        .agg(*(aggregator.of(value).alias(value) for value in values))
        .select(
            *keys,
            SLICE,
            aggregate_over(_preceding_slices_window(keys)).alias("_before"),
            aggregate_over(following_slices_window).alias("_after"),
            count("*").over(Window.partitionBy(*keys)).alias("_slices"),
        )
    )
    # Only a slice's first and last series can span slices, so at most two rows per task are broadcast.
    cross_slice_carries_df = broadcast(
        carries_df.where(col("_slices") > 1).drop("_slices")
    )
    joined_df = join_null_safe(
        sliced_df, cross_slice_carries_df, [*keys, SLICE], "left"
    )
    return SlicesWithCarries(joined_df, col("_before"), col("_after"))
