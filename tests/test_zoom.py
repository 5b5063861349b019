"""Test that rollup-based charts match the trades for any time range, bucket width and table state."""

import math
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import unix_millis

from tests.failures import interrupted
from tests.messages import START_MS, make_enriched_df, message, collect_sorted_rows
from ticksieve.cli import main
from ticksieve.functions.times import DAY, HOUR, MINUTE, SECOND, millis
from ticksieve.jobs.zoom import ROLLUPS, split_time_range, read_rollups, update_rollups
from ticksieve.operators.outlines import price_line, volume_bars
from ticksieve.tables.layers import SILVER

DAYS = ["2024-03-13", "2024-03-14", "2024-03-15"]


@pytest.fixture
def trades(spark, namespace) -> list[dict]:
    """Load and roll up three days of trades with time and price ties, duplicates and unplottable rows."""
    rng = random.Random(0)
    offsets = [*range(0, 2000, 10), *range(0, 180_000, 450)]
    rows = [
        message(
            offset, pair=rng.choice("AB"), p=rng.randint(1, 6), s=rng.randint(1, 9) / 4
        )
        for offset in rng.choices(offsets, k=900)
    ]
    unplottable_rows = [
        message(7, p=math.nan),
        message(8, s=math.inf),
        message(9, pair=None),
    ]
    namespace.table(SILVER).append(
        make_enriched_df(spark, rows + unplottable_rows).coalesce(1)
    )
    assert update_rollups(namespace) == DAYS
    return rows


def timestamp_at(offset_seconds: float) -> datetime:
    return datetime.fromtimestamp(START_MS / 1000 + offset_seconds, UTC)


def assert_chart_matches_trades(
    namespace, trades, width: timedelta, start: float, end: float, pairs=None
) -> None:
    buckets = defaultdict(list)
    for trade in sorted(trades, key=lambda trade: (trade["t"], trade["i"], trade["p"])):
        if start * 1000 <= trade["t"] - START_MS < end * 1000 and trade["pair"] in (
            pairs or "AB"
        ):
            buckets[trade["pair"], trade["t"] - trade["t"] % millis(width)].append(
                trade
            )
    expected_points, expected_bars = set(), []
    for (pair, bucket_start), bucket_trades in buckets.items():
        extremes = (
            agg_func(bucket_trades, key=lambda trade: trade["p"])
            for agg_func in (min, max)
        )
        expected_points |= {
            (pair, trade["t"], trade["p"])
            for trade in (bucket_trades[0], bucket_trades[-1], *extremes)
        }
        sizes = [trade["s"] for trade in bucket_trades]
        expected_bars.append((pair, bucket_start, sum(sizes), max(sizes), len(sizes)))

    rollups_df = read_rollups(
        namespace, width, timestamp_at(start), timestamp_at(end), pairs
    ).checkpoint()
    trade_time_ms = unix_millis("trade_time")
    period_start_ms = unix_millis("period_start")
    assert collect_sorted_rows(
        price_line(rollups_df), "crypto_pair", trade_time_ms, "price"
    ) == sorted(expected_points)
    metric_columns = ("volume", "largest_size", "trade_count")
    assert collect_sorted_rows(
        volume_bars(rollups_df), "crypto_pair", period_start_ms, *metric_columns
    ) == sorted(expected_bars)


@given(st.integers(-500, 500), st.integers(-500, 500))
def test_split_time_range_covers_range_exactly_and_prefers_coarse_buckets(start, end):
    segments = list(split_time_range(start, end, [4, 20, 100]))
    covered_ms = [
        ms for segment in segments for ms in range(segment.start_ms, segment.end_ms)
    ]
    assert covered_ms == list(range(start, end))
    span_limit_by_width = {0: 2 * 4, 4: 2 * 20, 20: 2 * 100, 100: math.inf}
    for start_ms, end_ms, width in segments:
        assert end_ms - start_ms < span_limit_by_width[width]
        assert not width or start_ms % width == end_ms % width == 0


def test_chart_matches_trades_for_any_range_and_bucket_width(namespace, trades):
    assert_chart_matches_trades(namespace, trades, DAY, 10.0005, 175_050)
    assert_chart_matches_trades(namespace, trades, 7 * MINUTE, 70, 1990, ["B"])
    assert_chart_matches_trades(namespace, trades, 45 * SECOND, 0, 900)
    assert_chart_matches_trades(namespace, trades, HOUR, 900, 0)
    with pytest.raises(ValueError):
        read_rollups(namespace, timedelta(0))


def test_fully_covered_days_are_not_read_from_silver(namespace, trades):
    (middle_day_uri,) = (
        path for path in namespace.table(SILVER).read().inputFiles() if DAYS[1] in path
    )
    # Corrupt the file without changing its size, so the chart query fails if it opens the file.
    file = Path(middle_day_uri.removeprefix("file:"))
    file.write_bytes(bytes(file.stat().st_size))
    assert_chart_matches_trades(namespace, trades, 8 * HOUR, 15, 175_000)
    assert update_rollups(namespace) == []


def test_chart_is_up_to_date_before_and_after_interrupted_update(
    spark, namespace, trades
):
    silver = namespace.table(SILVER)
    late_trade = message(170_001, pair="A", p=50.0)
    silver.append(make_enriched_df(spark, [late_trade]))
    silver.drop(DAYS[:1])
    remaining_trades = [
        trade
        for trade in [*trades, late_trade]
        if trade["t"] >= START_MS + millis(8 * HOUR)
    ]
    assert_chart_matches_trades(namespace, remaining_trades, HOUR, 0, 180_000)
    with interrupted(ROLLUPS):
        update_rollups(namespace)
    assert_chart_matches_trades(namespace, remaining_trades, HOUR, 0, 180_000)
    assert update_rollups(namespace) == [DAYS[0], DAYS[2]]
    assert_chart_matches_trades(namespace, remaining_trades, HOUR, 0, 180_000)
    assert update_rollups(namespace) == []


def test_cli_updates_rollups_and_writes_chart(spark, namespace, tmp_path, capsys):
    namespace.table(SILVER).append(
        make_enriched_df(spark, map(message, (0, 30, 90, 4000)))
    )
    main(["outlines", namespace.name])
    assert f"updated: {DAYS[0]}\n" in capsys.readouterr().out
    output_path = str(tmp_path / "bars")
    main(
        [
            "chart",
            namespace.name,
            "volume",
            "3600",
            output_path,
            "--start",
            "2024-03-13T16:00:10",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "trade_count") == [
        (1,),
        (2,),
    ]
