import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_millis

from tests.messages import make_enriched_df, message, collect_sorted_rows
from ticksieve.functions.numbers import round_to_cents
from ticksieve.functions.times import (
    MIN_EPOCH_MS,
    HOUR,
    MAX_EPOCH_MS,
    from_epoch_ms,
    period_start,
    utc_date,
)
from ticksieve.functions.trades import trade_side

near_half_cents = st.builds(
    lambda mills, ulps: mills / 1000 + ulps * math.ulp(mills / 1000),
    st.integers(-(10**14), 10**14).map(lambda n: 10 * n + 5),
    st.integers(-2, 2),
)


def collect_rounded_amounts(spark, amounts: list[float]) -> list[float]:
    df = spark.createDataFrame(pa.table({"amount": pa.array(amounts, pa.float64())}))
    return df.select(round_to_cents(col("amount"))).toArrow().column(0).to_pylist()


@settings(max_examples=15, deadline=None)
@given(st.lists(near_half_cents | st.floats(-1e13, 1e13), min_size=100, max_size=200))
def test_round_to_cents_rounds_shortest_decimal_repr_half_up(spark, amounts):
    expected = [
        float(Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a in amounts
    ]
    assert collect_rounded_amounts(spark, amounts) == expected


def test_round_to_cents_handles_edge_cases(spark):
    rounded = collect_rounded_amounts(
        spark, [1.005, -1.005, -0.001, 1e300, math.inf, math.nan, None]
    )
    assert list(map(repr, rounded)) == [
        "1.01",
        "-1.01",
        "0.0",
        "1e+300",
        "inf",
        "nan",
        "None",
    ]


def test_out_of_range_timestamps_are_null_and_periods_round_down(spark):
    values = [
        MIN_EPOCH_MS - 1,
        MIN_EPOCH_MS,
        -1,
        0,
        MAX_EPOCH_MS,
        MAX_EPOCH_MS + 1,
        2**63 - 1,
    ]
    timestamp = from_epoch_ms(col("ms"))
    result_df = spark.createDataFrame(pa.table({"ms": values})).select(
        unix_millis(period_start(timestamp, HOUR)), utc_date(timestamp).cast("string")
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (None, None),
        (MIN_EPOCH_MS, "0001-01-01"),
        (-3_600_000, "1969-12-31"),
        (0, "1970-01-01"),
        (MAX_EPOCH_MS - 3_599_999, "9999-12-31"),
        (None, None),
        (None, None),
    ]


def test_trade_side_requires_exactly_one_of_buy_and_sell_codes(spark):
    condition_codes = [[2], [None, 1, 1], [1, 2], [], None, [None, 7]]
    trades_df = make_enriched_df(
        spark, [message(n, c=c) for n, c in enumerate(condition_codes)]
    )
    sides = [
        side for _, side in collect_sorted_rows(trades_df, "trade_time", trade_side())
    ]
    assert sides == ["buy", "sell", None, None, None, None]
