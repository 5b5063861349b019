"""Evaluate the models on held-out rows of a recorded capture and on synthetic trades."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    lit,
    pmod,
    size,
    when,
)

from tests.compare import assert_same_rows
from tests.messages import make_enriched_df, message, collect_sorted_rows, seconds
from ticksieve.functions.times import DAY, HOUR, MINUTE, period_index, period_start
from ticksieve.models.activity import forecast_activity
from ticksieve.models.anomalies import score_candles
from ticksieve.models.regimes import find_regimes
from ticksieve.models.sides import predict_sides, tick_features
from ticksieve.operators.outliers import bad_ticks
from ticksieve.plans import learning
from ticksieve.plans.inputs import load_market_trades
from ticksieve.sources.capture import Capture

TEST_DAY = date(2025, 3, 10)


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def test_side_model_beats_majority_class_baseline(spark, folder):
    labelled_pdf = (
        learning.trade_side_model(spark, folder).toPandas().dropna(subset="known_side")
    )
    accuracy = (labelled_pdf["known_side"] == labelled_pdf["predicted_side"]).mean()
    assert len(labelled_pdf) > 1_000
    assert (
        accuracy > labelled_pdf["known_side"].value_counts(normalize=True).max() + 0.2
    )


def test_side_model_predicts_held_out_and_unlabelled_rows_without_label_leakage(
    spark, odd_folder
):
    trades_df = load_market_trades(spark, odd_folder)
    is_held_out = pmod(period_index("trade_time", HOUR), 5) == 0
    side_codes = array_intersect(coalesce("conditions", array()), lit([1, 2]))
    predicted_df = predict_sides(trades_df)
    assert (
        predicted_df.count()
        == trades_df.where(is_held_out | (size(side_codes) != 1)).count()
    )
    relabelled_conditions = when(is_held_out, lit([1])).otherwise(col("conditions"))
    relabelled_df = predict_sides(
        trades_df.withColumn("conditions", relabelled_conditions)
    )
    assert_same_rows(relabelled_df.drop("known_side"), predicted_df.drop("known_side"))


def test_side_model_falls_back_to_tick_test_without_labels(spark):
    trades_df = make_enriched_df(
        spark, [message(n, p=p, c=None) for n, p in enumerate([5.0, 4.0, 4.0, 6.0])]
    )
    sides = collect_sorted_rows(predict_sides(trades_df), "trade_id", "predicted_side")
    assert sides[1:] == [("at1", "sell"), ("at2", "sell"), ("at3", "buy")]


def test_forecast_beats_previous_hour_and_mean_baselines(spark, folder):
    forecast_pdf = learning.activity_forecast(spark, folder).toPandas()
    actual, predicted = (
        np.log1p(
            forecast_pdf.pivot(index="hour_start", columns="crypto_pair", values=column)
        )
        for column in ("trade_count", "predicted_count")
    )
    trades_pdf = (
        load_market_trades(spark, folder).select("crypto_pair", "trade_time").toPandas()
    )
    counts = pd.crosstab(
        trades_pdf["trade_time"].dt.floor("h"), trades_pdf["crypto_pair"]
    )
    hours = pd.date_range(end=actual.index[-1], periods=72, freq="h")
    history = np.log1p(
        counts.reindex(index=hours, columns=actual.columns, fill_value=0)
    )
    assert np.allclose(actual, history[48:])

    def mse(prediction) -> float:
        return ((history[48:] - prediction) ** 2).to_numpy().mean()

    assert mse(predicted) < 0.95 * min(
        mse(history.shift()[48:]), mse(history[:48].mean())
    )


def test_forecast_has_no_lookahead_bias(spark, odd_folder):
    trades_df = load_market_trades(spark, odd_folder)
    pairs_df = Capture(spark, odd_folder).pairs()
    cutoff = lit("2025-03-10 04:00:00Z").cast("timestamp")
    full_forecast_df, truncated_forecast_df = (
        forecast_activity(df, pairs_df, TEST_DAY)
        .where(col("hour_start") <= cutoff)
        .drop("trade_count")
        for df in (trades_df, trades_df.where(col("trade_time") < cutoff))
    )
    assert full_forecast_df.count() == 5 * pairs_df.count()
    assert_same_rows(full_forecast_df, truncated_forecast_df)


def test_regimes_are_compact_and_hours_are_assigned_to_nearest_centroid(spark, folder):
    regimes_pdf = learning.activity_regimes(spark, folder).toPandas()
    features = regimes_pdf[["log_trades", "log_value", "log_range"]]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[regimes_pdf["regime"] == regime].mean(axis=0) for regime in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == regimes_pdf["regime"]).mean() > 0.98
    assert (
        squared_distances[np.arange(len(regimes_pdf)), regimes_pdf["regime"]].sum()
        < 0.5 * (points**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_find_regimes_handles_fewer_hours_than_clusters(spark):
    rows = [message(n, p=100.0 + n) for n in range(5)] + [
        message(3_600 + n) for n in range(9)
    ]
    rows += [message(7_200 + n) for n in range(4)]
    regimes_df = find_regimes(make_enriched_df(spark, rows))
    columns = ("log_trades", "log_value", "log_range", "regime")
    assert collect_sorted_rows(regimes_df, seconds("hour_start"), *columns) == [
        pytest.approx((0, math.log(5), math.log(102), math.log1p(10_000 * 4 / 104), 0)),
        pytest.approx((3_600, math.log(9), math.log(100), 0, 1)),
    ]


def test_detects_and_distinguishes_bad_tick_and_sell_off(spark):
    rng = random.Random(4)
    rows = [message(0, pair="X:RARE-USD")]
    price = 100.0
    for minute in range(200):
        is_sell_off = minute == 150
        for n in range(200 if is_sell_off else 4):
            price *= 0.9997 if is_sell_off else math.exp(rng.gauss(0, 1e-4))
            rows.append(message(60 * minute + n / 4, p=price, s=rng.uniform(0.5, 2)))
    rows.append(message(60 * 50 + 0.1, p=3 * price, s=0.1))
    scored_df = score_candles(make_enriched_df(spark, rows))
    assert scored_df.count() == 201
    assert collect_sorted_rows(
        scored_df.dropna(subset=["finding"]), seconds("candle_start"), "finding"
    ) == [
        (60 * 50, "feed fault"),
        (60 * 150, "market event"),
    ]
    assert collect_sorted_rows(
        scored_df.where("crypto_pair = 'X:RARE-USD'"), "score"
    ) == [(None,)]


def test_most_candles_with_bad_ticks_are_classified_as_feed_faults(spark, folder):
    candle_start = period_start("trade_time", MINUTE).alias("candle_start")
    bad_ticks_df = bad_ticks(load_market_trades(spark, folder)).select(
        "crypto_pair", candle_start
    )
    scored_df = learning.anomalous_candles(spark, folder).dropna(subset=["score"])
    faults_df = scored_df.where("finding = 'feed fault'")
    true_positives = faults_df.join(
        bad_ticks_df, bad_ticks_df.columns, "left_semi"
    ).count()
    assert (
        true_positives
        > 0.75 * scored_df.join(bad_ticks_df, bad_ticks_df.columns, "left_semi").count()
    )
    assert true_positives > 0.75 * faults_df.count()


def test_side_features_are_independent_of_time_bucket_width(spark):
    rng = random.Random(0)
    prices = [99.0, 100.0, 101.0]
    exchanges = [1, 2, None]
    rows = [
        message(rng.randrange(40) * 200, p=rng.choice(prices), x=rng.choice(exchanges))
        for _ in range(80)
    ]
    trades_df = make_enriched_df(spark, rows).withColumn("known_side", lit("buy"))
    by_day_df, by_minute_df = (
        tick_features(trades_df, lit(False), width) for width in (DAY, MINUTE)
    )
    assert_same_rows(by_minute_df, by_day_df)
    uptick_df = make_enriched_df(spark, [message(0), message(3_600, p=101.0)])
    uptick_df = uptick_df.withColumn("known_side", lit("buy"))
    assert collect_sorted_rows(
        tick_features(uptick_df, lit(False)), seconds("trade_time"), "next_here"
    ) == [
        (0, 1),
        (3_600, 0),
    ]
