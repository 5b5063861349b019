"""Boundary tests: synthetic trades exactly at each query's limits, with hand-computed results."""

import math
from datetime import date

import pytest

from tests import odd_capture
from tests.messages import START_MS, message, collect_sorted_rows, seconds
from ticksieve.plans import feed, market, quality

HOUR, DAY = 3_600, 86_400
MIDNIGHT_OFFSET = 8 * HOUR


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, rows):
        messages = [{"batch_no": 1, **row} for row in rows]
        return query(spark, odd_capture.write(tmp_path, {"trade_messages": messages}))

    return run_query


def test_daily_summary_twap_weights_only_last_of_tied_trades(run):
    rows = [
        message(0, i="a", p=10.0, s=3.0, x=None),
        message(0, i="b", p=20.0),
        message(6 * HOUR, p=40.0, x=2),
        message(MIDNIGHT_OFFSET, p=50.0),
        message(MIDNIGHT_OFFSET + 2 * DAY, p=60.0),
    ]
    columns = ("trade_date", "close", "exchange_count", "vwap", "twap", "close_ratio")
    assert collect_sorted_rows(run(market.daily_pair_summary, rows), *columns) == [
        (date(2024, 3, 13), 40, 2, 18, 25, None),
        (date(2024, 3, 14), 50, 1, 50, 50, 1.25),
        (date(2024, 3, 16), 60, 1, 60, 60, None),
    ]


def test_impact_window_is_exactly_one_minute_before_and_after(run):
    def make_trades(pair: str, offset_seconds: float) -> list[dict]:
        large = message(100, pair=pair, s=100.0)
        tied = message(100, pair=pair, i="z", p=9_999.99)
        before = message(100 - offset_seconds, pair=pair, p=80.0)
        after = message(100 + offset_seconds, pair=pair)
        return [large, tied, before, after]

    result_df = run(
        market.large_trade_impact, make_trades("in", 60) + make_trades("out", 60.001)
    )
    assert collect_sorted_rows(
        result_df, "crypto_pair", "price_before", "price_after", "impact_ratio"
    ) == [
        ("in", 80, 100, 1.25),
        ("out", None, None, None),
    ]


def test_trade_is_late_when_window_end_equals_watermark(run):
    rows = [
        message(90, r=1),
        message(0, r=1),
        message(59.999, r=2),
        message(60, r=2),
        message(-0.001, r=2),
        message(-5_000, r=None),
    ]
    result_df = run(feed.watermark_sizing, rows)
    assert collect_sorted_rows(
        result_df, "delay_seconds", "late_count", "late_share", "candles_affected"
    ) == [
        *((delay, 2, 0.4, 2) for delay in (0, 10, 30)),
        *((delay, 0, 0, 0) for delay in (120, 300, 900, 3600)),
    ]


def test_feed_gap_must_exceed_ten_minutes(run):
    rows = [
        message(r=START_MS + ms, ev=None) for ms in (0, 600_000, 600_000, 1_200_001)
    ]
    result_df = run(feed.feed_silences, [*rows, message(r=START_MS + 900_000, x=None)])
    assert collect_sorted_rows(result_df, seconds("silent_from"), "silent_ms") == [
        (600, 600_001)
    ]


def test_time_repair_tolerance_is_exactly_one_day(run):
    timestamps = {
        "at the bound": START_MS + 1000 * DAY,
        "beyond": START_MS + 1000 * DAY + 1,
        "in seconds": START_MS // 1000 - DAY,
        "in micros": (START_MS + 1000 * DAY) * 1000 + 999,
        "in nanos": START_MS * 10**6 - 1,
        "missing": None,
        "vast": 2**63 - 1,
    }
    rows = [
        message(i=name, t=timestamp, r=START_MS)
        for name, timestamp in timestamps.items()
    ]
    result_df = run(quality.trade_time_repair, rows)
    assert collect_sorted_rows(
        result_df, "trade_id", seconds("trade_time"), "repair_kind"
    ) == [
        ("beyond", 0, "received"),
        ("in micros", DAY, "microseconds"),
        ("in nanos", -0.001, "nanoseconds"),
        ("in seconds", -DAY, "seconds"),
        ("missing", 0, "received"),
        ("vast", 0, "received"),
    ]


def test_volatility_spans_empty_windows_but_not_midnight(run):
    prices = {
        0: 1.0,
        299.999: 100.0,
        300: 200.0,
        MIDNIGHT_OFFSET - 0.001: 50.0,
        MIDNIGHT_OFFSET: 999.0,
    }
    result_df = run(
        market.realized_volatility,
        [message(offset, p=price) for offset, price in prices.items()],
    )
    assert collect_sorted_rows(
        result_df, "trade_date", "return_count", "volatility", "max_drawdown"
    ) == [(date(2024, 3, 13), 2, pytest.approx(math.sqrt(5) * math.log(2)), 0.75)]


def test_top_movers_require_five_trades_per_hour_and_break_ties_by_name(run):
    def make_trades(
        pair: str, close: float, close_offset: float = HOUR - 0.001
    ) -> list[dict]:
        return [
            *(message(n, pair=pair) for n in range(4)),
            message(close_offset, pair=pair, p=close),
        ]

    gainers = [row for pair in "fedcbZ" for row in make_trades(pair, 110.0)]
    others = (
        make_trades("flat", 100.0)
        + make_trades("four", 500.0, HOUR)
        + make_trades("down", 99.0)
    )
    result_df = run(market.top_movers, gainers + others)
    assert collect_sorted_rows(result_df, "direction", "place", "crypto_pair") == [
        ("down", 1, "down"),
        *(("up", rank, pair) for rank, pair in enumerate("Zbcde", start=1)),
    ]
