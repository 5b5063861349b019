"""Test that sliced windows and salted joins match plain ones and stay balanced under key skew."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    floor,
    lit,
    spark_partition_id,
    when,
)

from tests.compare import assert_same_rows
from tests.messages import make_enriched_df, message
from ticksieve.operators import charts, joins, ordered
from ticksieve.operators.cuts import Cuts
from ticksieve.operators.joins import Lookup, join_null_safe
from ticksieve.operators.ordered import SLICE
from ticksieve.operators.outliers import sigma_clipped_prices
from ticksieve.session import overridden

pytestmark = pytest.mark.usefixtures("many_slices")


def make_ordered_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture(scope="module")
def series(spark):
    """Return a skewed DataFrame with a hot key, a null key and many keys with one to three rows."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 300
        + [None] * 90
        + [f"k{n}" for n in range(20) for _ in range(n % 3 + 1)]
    )
    times = rng.sample(range(-2_000, 2_000), len(keys))
    rows = [(key, at, rng.randrange(-50, 100)) for key, at in zip(keys, times)]
    return spark.createDataFrame(
        rows, "key string, at bigint, value bigint"
    ).checkpoint()


@pytest.fixture(scope="module")
def half_copies(spark):
    """Return a DataFrame in which half the rows are duplicates of a single row."""
    skewed_id = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(40_000, numPartitions=16).select(
        skewed_id.alias("key"), skewed_id.alias("at")
    )


def get_largest_task_share(df, task_id_col) -> float:
    task_counts_df = df.select(task_id_col.alias("task")).groupBy("task").count()
    counts = [row["count"] for row in task_counts_df.collect()]
    return max(counts) / sum(counts)


def test_row_numbers(series):
    row_number = F.row_number().over(make_ordered_window()).cast("bigint")
    expected = series.select("key", row_number.alias("n"), "value")
    assert_same_rows(
        ordered.number_rows(series, ["key"], ["at"], "n", ["value"]), expected
    )


@pytest.mark.parametrize("slices", [1, 2, 7, 33])
def test_row_numbers_are_sorted_with_duplicates_nulls_and_nan(spark, slices):
    rng = random.Random(3)
    edge_values = [None, float("nan"), float("inf"), 1.0, 2.0]
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(40), rng.choice(edge_values))
        for _ in range(600)
    ]
    rows += (
        [("a", 7, float("nan"))] * 500
        + [(None, None, None)] * 300
        + [("b", 39, 9.0)] * 200
    )
    df = spark.createDataFrame(rows, "key string, at bigint, value double")
    row_number = (
        F.row_number()
        .over(Window.partitionBy("key").orderBy("at", "value"))
        .cast("bigint")
    )
    expected = (
        df.select("key", row_number.alias("n"), "at", "value")
        .orderBy("key", "n")
        .collect()
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": slices}):
        actual = ordered.number_rows(
            df, ["key"], ["at"], "n", ["at", "value"]
        ).collect()
    assert repr(actual) == repr(expected)


def test_number_rows_distributes_duplicates_across_tasks(half_copies):
    numbered_df = ordered.number_rows(
        half_copies, ["key"], ["at"], "n", ["at"]
    ).checkpoint()
    duplicate_stats = numbered_df.where("key = 0").agg(
        count_distinct("n"), F.min("n"), F.max("n")
    )
    assert tuple(duplicate_stats.first()) == (20_000, 1, 20_000)
    assert get_largest_task_share(numbered_df, spark_partition_id()) < 0.3


@pytest.mark.parametrize("tasks", [1, 5])
def test_range_boundaries_are_balanced_regardless_of_input_partitioning(spark, tasks):
    # Use sorted input so a partition's sparsely sampled tail differs from its densely sampled head.
    df = spark.range(200_000, numPartitions=tasks).union(
        spark.range(-300, 0, numPartitions=3)
    )
    boundaries = Cuts.of(df)
    assert boundaries.slices == 7 and not boundaries.repeat()
    assert get_largest_task_share(boundaries.slice(df), col(SLICE)) < 1.5 / 7


def test_price_and_volume_series_share_boundaries_with_many_versions_of_one_trade(
    spark,
):
    rng = random.Random(5)
    rows = [message(rng.randrange(50)) for _ in range(200)]
    rows += [message(25, p=rng.choice([1.0, 2.0]), s=rng.random()) for _ in range(600)]
    trades = make_enriched_df(spark, rows).checkpoint()
    boundaries = charts.compute_series_boundaries(trades)
    for build_series, value_col in (
        (charts.price_series, "price"),
        (charts.volume_series, "size"),
    ):
        row_number = (
            F.row_number()
            .over(Window.orderBy("trade_time", "trade_id", value_col))
            .cast("bigint")
        )
        expected = trades.select(
            "crypto_pair", row_number.alias("point_no"), "trade_time", value_col
        )
        actual = build_series(trades, boundaries).checkpoint()
        assert actual.collect() == expected.collect()
        assert get_largest_task_share(actual, spark_partition_id()) < 0.35


@pytest.mark.parametrize("slices", [2, 40])
def test_running_aggregates_with_many_duplicates(spark, slices):
    rng = random.Random(4)
    rows = [(rng.choice("abc"), at, rng.randrange(-9, 99)) for at in range(300)]
    rows += [("a", 900, 3)] * 400 + [("b", -1, 50)] * 300 + [("b", 150, 120)] * 500
    df = spark.createDataFrame(rows, "key string, at bigint, value bigint").checkpoint()
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy("at", "value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sum_cols = {
        "value_so_far": F.sum("value").over(running_window),
        "value_total": F.sum("value").over(key_window),
    }
    with overridden(spark, {"spark.sql.shuffle.partitions": slices}):
        running_sums_df = ordered.running_sums(df, ["key"], ["at", "value"], ["value"])
        running_max_df = ordered.running_max(
            df, ["key"], ["at", "value"], "value", "top"
        )
    assert_same_rows(running_sums_df, df.withColumns(sum_cols))
    assert_same_rows(
        running_max_df, df.withColumn("top", F.max("value").over(running_window))
    )


@pytest.mark.parametrize("unique", [False, True])
def test_running_sums(series, unique):
    expected = series.withColumns(
        {
            "value_so_far": F.sum("value").over(make_ordered_window()),
            "value_total": F.sum("value").over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(
        ordered.running_sums(series, ["key"], ["at"], ["value"], unique), expected
    )


def test_running_max_without_partition_keys(series):
    expected = series.withColumn("top", F.max("value").over(Window.orderBy("at")))
    assert_same_rows(ordered.running_max(series, [], ["at"], "value", "top"), expected)


@pytest.mark.parametrize("slice_width", [1, 40, 500])
@pytest.mark.parametrize("keep", [None, "recent > 200"])
def test_lookback_spans_slices_smaller_than_window_frame(series, slice_width, keep):
    def build_columns(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-5, 0))}

    sliced_df = series.withColumn(SLICE, floor(col("at") / slice_width))
    actual = ordered.with_lookback_columns(
        sliced_df, ["key"], ["at"], build_columns, 5, keep and expr(keep)
    )
    assert_same_rows(
        actual,
        series.withColumns(build_columns(make_ordered_window())).where(keep or "true"),
    )


def test_decayed_sums_match_sequential_recurrence(spark, series):
    expected, state = [], {}
    for key, at, value in series.orderBy("at").collect():
        state[key] = 0.9 * state.get(key, 0.0) + abs(value)
        expected.append((key, at, state[key]))
    sliced_df = series.withColumns(
        {"value": F.abs("value"), SLICE: floor(col("at") / 300)}
    )
    assert_same_rows(
        ordered.decayed_sums(sliced_df, ["key"], ["at"], {"value": 0.9}),
        spark.createDataFrame(expected, "key string, at bigint, value double"),
    )


def test_decayed_sums_drop_only_terms_that_underflow_to_zero(spark):
    values = [1e200 if at % 1_000 == 0 else 0.0 for at in range(3_000)]
    expected = list(accumulate(values, lambda acc, x: 0.1 * acc + x))
    df = spark.createDataFrame(list(enumerate(values)), "at bigint, value double")
    sliced_df = df.withColumn(SLICE, floor(col("at") / 30))
    actual = (
        ordered.decayed_sums(sliced_df, [], ["at"], {"value": 0.1})
        .orderBy("at")
        .collect()
    )
    assert [row.value for row in actual] == pytest.approx(
        expected, rel=1e-9, abs=1e-300
    )


def test_top_n_rejects_limit_too_large_to_push_below_shuffle(series):
    with pytest.raises(ValueError):
        ordered.top_n_per_group(series, ["key"], ["at"], 10**6, "place")


def test_compressible_duplicates_stay_distributed_with_aqe_coalescing(
    spark, half_copies
):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        running_sums_df = ordered.running_sums(
            half_copies, ["key"], ["at"], ["at"]
        ).checkpoint()
    assert get_largest_task_share(running_sums_df, spark_partition_id()) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_bytes", [-1, 2**20])
def test_lookup_join_matches_null_safe_join(series, monkeypatch, how, max_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    lookup_df = series.groupBy("key").count().where("count <> 2")
    lookup = Lookup(lookup_df, ["key"])
    assert lookup.is_small == (max_bytes > 0)
    assert_same_rows(
        lookup.join(series, how), join_null_safe(series, lookup_df, ["key"], how)
    )


def test_lookup_size_estimate_includes_binary_value_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    assert not Lookup(
        spark.range(1).withColumn("payload", lit(bytes(1_000))), ["id"]
    ).is_small


def test_salted_lookup_join_distributes_hot_key_across_tasks(
    spark, half_copies, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = Lookup(half_copies.select("key").distinct(), ["key"]).join(
            half_copies
        )
        assert joined_df.count() == 40_000
        assert get_largest_task_share(joined_df, spark_partition_id()) < 0.35


def test_distributed_sigma_clipping_matches_in_task_clipping(spark):
    rng = random.Random(2)
    prices = [round(rng.gauss(100, 1), 2) for _ in range(200)] + [
        1.0,
        115.0,
        400.0,
        9_000.0,
    ]
    rows = [message(n, p=p, s=rng.uniform(1, 2)) for n, p in enumerate(prices)]
    rows += [message(n, p=p, pair="X:ETH-USD") for n, p in enumerate(prices[:50])]
    rows += [message(n, pair="X:FLAT-USD", p=0.1) for n in range(30)]
    trades = make_enriched_df(spark, rows)
    in_task_df = sigma_clipped_prices(trades)
    assert in_task_df.agg(F.max("rounds")).first()[0] >= 3
    assert_same_rows(sigma_clipped_prices(trades, levels_per_task=10), in_task_df)


@pytest.mark.parametrize("levels_per_task", [100, 1])
def test_sigma_clipping_bound_is_inclusive_on_both_code_paths(spark, levels_per_task):
    # With 49 trades at the base price, the four higher-priced trades are exactly 3.5 standard
    # deviations from the mean. With 50, they exceed that bound.
    rng = random.Random(0)
    rows = [
        message(pair=f"{base_count}-{n}", p=price)
        for n in range(20)
        for base_count in (49, 50)
        for base_price in [round(rng.uniform(1, 500), 2)]
        for price in [base_price] * base_count + [base_price * 1.1] * 4
    ]
    clipped = sigma_clipped_prices(
        make_enriched_df(spark, rows), levels_per_task=levels_per_task
    ).collect()
    actual = {(row.trade_count, row.kept_count, row.rounds) for row in clipped}
    assert actual == {(53, 53, 0), (54, 50, 1)}
