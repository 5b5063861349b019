"""Compare sketch estimates against exact results computed with pandas."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from tests.compare import assert_same_rows
from tests.messages import make_enriched_df, message
from ticksieve.operators import sketches
from ticksieve.operators.quality import MARKET_RULES, filter_valid


@pytest.fixture(scope="module")
def trades(spark):
    """Return two days of trades with null exchanges and IDs, a frequent round lot and one-third duplicates."""
    rng = random.Random(3)
    rows = []
    for index in range(24_000):
        row = message(
            rng.uniform(0, 50_000),
            pair=rng.choice(
                ["X:BTC-USD"] * 50 + ["X:ETH-USD"] * 9 + [f"rare{index % 40}"]
            ),
            p=rng.lognormvariate(4, 1),
            s=rng.choices([1.0, 2.0, 3.0, rng.random()], [100, 11, 4, 885])[0],
            i=rng.choice([str(index // 2)] * 30 + [None, ""]),
            x=rng.choice([1] * 90 + [2] * 9 + [None]),
        )
        received_ms = row["t"] + int(rng.expovariate(0.01)) - 20
        rows.append(row | {"r": rng.choice([received_ms] * 50 + [None])})
    rows += [message(9, s=0.25)] * 12_000
    return (
        filter_valid(make_enriched_df(spark, rows), MARKET_RULES)
        .repartition(5)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def exact(trades) -> pd.DataFrame:
    return trades.toPandas().fillna({"exchange_id": -1})


def assert_rank_within_tolerance(
    values: pd.Series, estimate: float, quantile: float, tolerance: float
) -> None:
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    max_error = tolerance * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - max_error <= quantile * len(values) <= max_rank + max_error
    )


def test_value_quantiles(trades, exact):
    actual = sketches.value_quantiles(trades).toPandas().set_index("crypto_pair")
    groups = (exact["price"] * exact["size"]).groupby(exact["crypto_pair"])
    assert actual["trade_count"].to_dict() == groups.size().to_dict()
    for pair, values in groups:
        for percentile in (50, 90, 99):
            assert_rank_within_tolerance(
                values, actual.loc[pair, f"p{percentile}"], percentile / 100, 0.001
            )


def test_feed_latency(trades, exact):
    actual = sketches.feed_latency(trades).toPandas().fillna({"exchange_id": -1})
    actual = actual.set_index(["exchange_id", "hour_start"])
    received = exact.dropna(subset="received_timestamp_ms")
    hour = pd.to_datetime(received["received_timestamp_ms"], unit="ms").dt.floor("h")
    latency = received["received_timestamp_ms"] - received["trade_timestamp_ms"]
    groups = latency.groupby([received["exchange_id"], hour])
    assert actual["message_count"].to_dict() == groups.size().to_dict()
    assert actual["max_ms"].to_dict() == groups.max().to_dict()
    for key, values in groups:
        for percentile in (50, 95, 99):
            assert_rank_within_tolerance(
                values, actual.loc[key, f"p{percentile}_ms"], percentile / 100, 0.002
            )


def test_distinct_trades(trades, exact):
    trades_with_ids = exact[
        (exact["exchange_id"] > 0) & (exact["trade_id"].fillna("") != "")
    ]
    actual = sketches.distinct_trades(trades).collect()
    assert len(actual) == 2 * 3
    for row in actual:
        group = trades_with_ids[trades_with_ids["exchange_id"] == row.exchange_id]
        if row.trade_date:
            group = group[group["trade_time"].dt.date == row.trade_date]
        assert row.message_count == len(group)
        distinct_count = len(group.drop_duplicates(["crypto_pair", "trade_id"]))
        assert row.distinct_trades == pytest.approx(distinct_count, rel=0.05, abs=3)
        assert row.distinct_pairs == pytest.approx(
            group["crypto_pair"].nunique(), rel=0.05, abs=3
        )


def test_frequent_sizes(trades, exact):
    actual = {
        (row.crypto_pair, row.size): row
        for row in sketches.frequent_sizes(trades).collect()
    }
    totals = exact["crypto_pair"].value_counts()
    assert ("X:BTC-USD", 1.0) in actual
    for (pair, size), count in exact.value_counts(["crypto_pair", "size"]).items():
        total = totals[pair]
        if (pair, size) in actual:
            assert total >= 200 and count >= total / 200
            assert actual[pair, size].estimated_count == pytest.approx(
                count, abs=total / 200
            )
            assert actual[pair, size].pair_trade_count == total
        else:
            assert total < 200 or count < total / 100


def test_sample_has_expected_size_and_distribution_despite_duplicates(trades, exact):
    sample = sketches.sample_per_exchange(trades).toPandas().fillna({"exchange_id": -1})
    for exchange, population in exact.groupby("exchange_id"):
        exchange_sample = sample[sample["exchange_id"] == exchange]
        assert len(exchange_sample) == min(len(population), 500)
        assert (
            exchange_sample["weight"] == len(population) / len(exchange_sample)
        ).all()
        sample_counts = exchange_sample["price"].value_counts()
        assert (
            sample_counts <= population["price"].value_counts()[sample_counts.index]
        ).all()
        for column in ("trade_time", "price", "size"):
            thresholds = population[column].to_numpy()
            cdfs = [
                np.searchsorted(np.sort(pdf[column]), thresholds) / len(pdf)
                for pdf in (exchange_sample, population)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() < 0.1


def test_sample_is_independent_of_input_order(trades):
    reordered = trades.repartitionByRange(3, "price")
    assert_same_rows(*map(sketches.sample_per_exchange, (trades, reordered)))


def test_sample_prefilter_reduces_shuffle_without_changing_result(spark, monkeypatch):
    trade_number = when(col("id") % 3 == 0, col("id") % 30).otherwise(col("id"))
    large_df = spark.range(300_000).select(
        lit(1).alias("exchange_id"),
        lit("X:BTC-USD").alias("crypto_pair"),
        trade_number.cast("string").alias("trade_id"),
        timestamp_seconds(trade_number).alias("trade_time"),
        *(lit(1.0).alias(name) for name in ("price", "size")),
    )
    original_prefilter = sketches._contenders
    shuffled_counts = []

    def spy_prefilter(df, size):
        shuffled_counts.append(original_prefilter(df, size).distinct().count())
        return original_prefilter(df, size)

    monkeypatch.setattr(sketches, "_contenders", spy_prefilter)
    prefiltered_sample = sketches.sample_per_exchange(large_df, size=50)
    assert shuffled_counts[0] < 300_000 / 7
    monkeypatch.setattr(sketches, "_contenders", lambda df, size: df)
    assert_same_rows(
        prefiltered_sample, sketches.sample_per_exchange(large_df, size=50)
    )
