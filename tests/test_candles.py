"""Test candles and charts on eighteen synthetic trades against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from tests.messages import make_enriched_df, message, collect_sorted_rows, seconds
from ticksieve.operators import charts
from ticksieve.operators.candles import (
    PRICES,
    build_candles,
    fill_gaps,
    gold_candles,
    value_bars,
)
from ticksieve.operators.quality import is_valid, filter_valid, quarantine

# (trade id, offset in seconds, event type, price, size), in arrival order.
SAMPLE_TRADES = [
    ("t02", 10, "XT", 67010.0, 0.01),
    ("t01", 0, "XT", 67000.0, 0.02),
    ("t03", 25, "XT", 67050.5, 0.1),
    ("t04", 40, "XT", 66980.0, 0.005),
    ("t05", 59.999, "XT", 67020.0, 0.25),
    ("t06", 60, "XT", 67030.0, 0.04),
    ("t07", 70, "XT", None, 0.01),
    ("t08", 80, "XT", 67100.0, 0.5),
    ("t09", 95, "XT", 66950.25, 0.02),
    ("t11", 110, "XT", 67060.0, 0.03),
    ("t10", 110, "XT", 67040.0, 0.015),
    ("t12", 120, "XT", 67070.0, 0.001),
    ("t13", 130, "XT", 67080.0, 0.0),
    ("t14", 140, "XT", 67200.0, 0.3),
    ("t15", 150, "XQ", 99000.0, 0.01),
    ("t16", 160, "XT", 67150.0, 0.06),
    ("t17", 170, "XT", 67005.0, 0.08),
    ("t18", 179, "XT", 67110.0, 0.002),
]


@pytest.fixture(scope="module")
def trades(spark):
    rows = (
        message(offset, i=trade_id, ev=ev, p=p, s=s, batch_no=arrival_index)
        for arrival_index, (trade_id, offset, ev, p, s) in enumerate(SAMPLE_TRADES)
    )
    return make_enriched_df(spark, rows)


@pytest.mark.parametrize("partitions", [1, 5])
def test_candles_use_trade_time_order_regardless_of_partitioning(trades, partitions):
    gold_df = gold_candles(filter_valid(trades).repartition(partitions))
    columns = (*PRICES, F.round("volume_btc", 9), "volume_usd", "trade_count")
    assert collect_sorted_rows(
        gold_df, seconds("candle_start"), seconds("candle_end"), *columns
    ) == [
        (0, 60, 67000.0, 67050.5, 66980.0, 67020.0, 0.385, 25805.05, 5),
        (60, 120, 67030.0, 67100.0, 66950.25, 67060.0, 0.605, 40587.61, 5),
        (120, 180, 67070.0, 67200.0, 67005.0, 67110.0, 0.443, 29750.69, 5),
    ]


def test_candles_support_arrival_order(trades):
    candles_df = build_candles(filter_valid(trades), order_by=["batch_no"])
    assert collect_sorted_rows(candles_df, seconds("candle_start"), "open", "close")[
        :2
    ] == [
        (0, 67010.0, 67020.0),
        (60, 67030.0, 67040.0),
    ]


def test_quality_charts_count_valid_and_quarantined_trades(trades):
    assert collect_sorted_rows(charts.quality_summary(trades, is_valid()), "*") == [
        ("Clean (Silver)", 15, 15 / 18),
        ("Quarantined", 3, 3 / 18),
    ]
    assert collect_sorted_rows(charts.quarantine_reasons(quarantine(trades)), "*") == [
        ("Invalid price", 1),
        ("Invalid size", 1),
        ("Unexpected event type", 1),
    ]


def test_histogram_includes_empty_bins(trades):
    bins = collect_sorted_rows(charts.value_histogram(filter_valid(trades)), "*")
    assert [count for *_, count in bins] == [
        8,
        2,
        2,
        0,
        0,
        0,
        0,
        1,
        0,
        1,
        0,
        0,
        0,
        0,
        1,
    ]
    assert (bins[0][1], bins[-1][2]) == (67.07, pytest.approx(33550.0))


def test_histogram_uses_one_bin_for_equal_values_and_excludes_non_finite(spark):
    trades_df = make_enriched_df(
        spark, [message(p=p) for p in (100.0, 100.0, math.nan, math.inf)]
    )
    assert collect_sorted_rows(charts.value_histogram(trades_df), "*") == [
        (0, 100.0, 100.0, 2)
    ]


def test_price_series_is_in_chronological_order(trades, many_slices):
    expected = [p for _, _, ev, p, s in sorted(SAMPLE_TRADES) if p and s and ev == "XT"]
    series = charts.price_series(filter_valid(trades)).collect()
    assert [(row.point_no, row.price) for row in series] == list(
        enumerate(expected, start=1)
    )


def test_fills_gaps_of_at_most_thirty_minutes(spark):
    trades_df = make_enriched_df(
        spark, [message(60 * minute, p=minute + 1.0) for minute in (0, 31, 63)]
    )
    actual = collect_sorted_rows(
        fill_gaps(build_candles(trades_df)), seconds("candle_start"), "close", "filled"
    )
    filled_rows = [(60 * minute, 1.0, True) for minute in range(1, 31)]
    assert actual == [
        (0, 1.0, False),
        *filled_rows,
        (60 * 31, 32.0, False),
        (60 * 63, 64.0, False),
    ]


def test_value_bars_keep_cent_precision_after_huge_trade(spark, many_slices):
    values = [0.1] * 10 + [1e11 + 0.99, 0.01, 0.5]
    trades_df = make_enriched_df(
        spark, [message(n, p=value) for n, value in enumerate(values)]
    )
    assert collect_sorted_rows(
        value_bars(trades_df, dollars=1), "bar_no", "trade_count"
    ) == [
        (0, 10),
        (1, 1),
        (10**11 + 1, 1),
        (10**11 + 2, 1),
    ]


@pytest.mark.parametrize(
    ("price", "size", "next_bar"),
    [
        (1e9, 1e9, 2 * 10**13),
        (4e23, 1.0, 8 * 10**18),
        (5e23, 1.0, None),
        (1e200, 1e200, None),
    ],
)
def test_bar_number_after_huge_trade_is_exact_or_null_on_overflow(
    spark, price, size, next_bar
):
    trades_df = make_enriched_df(
        spark, [message(0, p=price, s=size), message(1), message(2)]
    )
    assert set(collect_sorted_rows(value_bars(trades_df), "bar_no", "trade_count")) == {
        (0, 1),
        (next_bar, 2),
    }
