"""Test that side streams produce the same results across restarts and failures."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tests.compare import assert_same_rows, query_duckdb
from tests.failures import INJECTED_FAILURE_MESSAGE, dying_at, interrupted
from tests.messages import make_df, message, collect_sorted_rows, seconds
from tests.odd_capture import BATCH_NUMBERS
from ticksieve.operators.trades import normalize
from ticksieve.plans.cross_check import build_expected_sql
from ticksieve.sources.capture import Capture
from ticksieve.sources.replay import replay_messages
from ticksieve.sources.wire import stream_uploads
from ticksieve.streaming import (
    bursts,
    dedup,
    live_candles,
    price_jumps,
    rule_metrics,
    sliding_vwap,
    tallies,
    ticker,
)
from ticksieve.streaming.side_streams import start_side_stream
from ticksieve.tables.catalog import Table

# Stream name -> (reference query name, output tables in write order).
STREAMS = {
    "dedup": ("stream_dedup", [dedup.DEDUPLICATED_TRADES]),
    "live_candles": ("stream_live_candles", [live_candles.LIVE_CANDLES]),
    "ticker": ("stream_latest_prices", [ticker.TICKER]),
    "rule_metrics": ("stream_rule_metrics", [rule_metrics.RULE_METRICS]),
    "price_jumps": (
        "stream_price_jumps",
        [
            price_jumps.PRICE_JUMPS,
            price_jumps.LAST_PRICES,
            price_jumps.LATEST_UPLOAD_TRADES,
        ],
    ),
    "sliding_vwap": (
        "stream_sliding_vwap",
        [sliding_vwap.MINUTE_SUMS, sliding_vwap.SLIDING_VWAP],
    ),
    "bursts": ("stream_trade_bursts", [bursts.RUNS]),
}
RESULT_READERS = {
    "dedup": lambda namespace: namespace.table(dedup.DEDUPLICATED_TRADES).contents(),
    "live_candles": live_candles.read,
    "ticker": lambda namespace: namespace.table(ticker.TICKER).contents(),
    "rule_metrics": lambda namespace: namespace.table(
        rule_metrics.RULE_METRICS
    ).contents(),
    "price_jumps": lambda namespace: namespace.table(
        price_jumps.PRICE_JUMPS
    ).contents(),
    "sliding_vwap": lambda namespace: namespace.table(
        sliding_vwap.SLIDING_VWAP
    ).contents(),
    "bursts": bursts.read,
}


def catch_up(name: str, landing_path: str, namespace) -> None:
    messages = normalize(stream_uploads(namespace.spark, landing_path))
    start_side_stream(name, messages, namespace).awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_restart_and_batch_replay_are_idempotent(spark, odd_folder, namespace, name):
    query_name, specs = STREAMS[name]
    with replay_messages(Capture(spark, odd_folder).messages()) as replay:
        catch_up(name, replay.land(up_to=BATCH_NUMBERS[0]), namespace)
        # The remaining uploads form one micro-batch. Inject a failure after each table write in turn.
        for spec in specs:
            with interrupted(spec):
                catch_up(name, replay.land(), namespace)
        catch_up(name, replay.landing, namespace)
    assert_same_rows(
        RESULT_READERS[name](namespace),
        query_duckdb(odd_folder, build_expected_sql(query_name)),
    )


def test_price_jumps_match_duckdb_when_markets_are_split_across_slices(
    spark, odd_folder, namespace, many_slices, monkeypatch
):
    monkeypatch.setattr(price_jumps, "MAX_TRADES_PER_TASK", 10)
    with replay_messages(Capture(spark, odd_folder).messages()) as replay:
        for _ in replay.steps(uploads=2):
            catch_up("price_jumps", replay.landing, namespace)
    expected = query_duckdb(odd_folder, build_expected_sql("stream_price_jumps"))
    assert_same_rows(RESULT_READERS["price_jumps"](namespace), expected)


@pytest.mark.parametrize("name", ["rule_metrics", "price_jumps"])
def test_upload_can_span_multiple_micro_batches(
    spark, odd_folder, namespace, tmp_path, name
):
    query_name, specs = STREAMS[name]
    messages = Capture(spark, odd_folder).messages()
    upload = col("batch_no")
    bucket = pmod(F.hash("i", "t"), lit(3))
    is_split_upload = upload == BATCH_NUMBERS[1]
    batch_filters = [
        (upload < BATCH_NUMBERS[1]) | (is_split_upload & (bucket == 0)),
        is_split_upload & (bucket == 1),
        (is_split_upload & (bucket == 2)) | (upload > BATCH_NUMBERS[1]),
    ]
    for batch_id, batch_filter in enumerate(batch_filters):
        messages.where(batch_filter).write.parquet(str(tmp_path / str(batch_id)))
        if batch_id == 2:
            with interrupted(specs[0]):
                catch_up(name, str(tmp_path), namespace)
        catch_up(name, str(tmp_path), namespace)
    assert_same_rows(
        RESULT_READERS[name](namespace),
        query_duckdb(odd_folder, build_expected_sql(query_name)),
    )


@pytest.mark.parametrize("name", ["dedup", "live_candles", "sliding_vwap", "bursts"])
def test_micro_batch_does_not_read_or_write_unaffected_partitions(
    spark, namespace, name
):
    hour = 3_600
    uploads = [
        (1000, 1),
        (4 * hour + 1000, 1),
        (4 * hour + 1500, 1),
        (4 * hour + 2000, 2),
    ]
    rows = [message(second, batch_no=upload) for second, upload in uploads]
    tables = [namespace.table(spec) for spec in STREAMS[name][1]]
    with replay_messages(make_df(spark, rows)) as replay:
        catch_up(name, replay.land(up_to=1), namespace)
        first_hour_files = [
            Path(path.removeprefix("file:"))
            for table in tables
            for path in table.read(table.partitions()[:1])
            .select("_metadata.file_path")
            .first()
        ]
        original_contents = [path.read_bytes() for path in first_hour_files]
        # Deliberately corrupt the files so that any attempt to read them fails.
        for path in first_hour_files:
            path.write_bytes(bytes(path.stat().st_size))
        catch_up(name, replay.land(), namespace)
    for path, content in zip(first_hour_files, original_contents):
        assert path.read_bytes() == bytes(len(content))
        path.write_bytes(content)
    assert not tables[-1].read().where("stream_batch = 1").isEmpty()
    if name == "sliding_vwap":
        assert not tables[-1].was_rewritten()


@pytest.mark.parametrize("name", ["live_candles", "sliding_vwap", "bursts"])
def test_late_trades_and_compaction_avoid_per_partition_drops(
    spark, odd_folder, namespace, monkeypatch, name
):
    query_name, specs = STREAMS[name]
    monkeypatch.setattr(tallies, "CONSOLIDATE_EVERY", 3)
    monkeypatch.delattr(Table, "drop")
    with replay_messages(Capture(spark, odd_folder).messages()) as replay:
        for _ in replay.steps():
            catch_up(name, replay.landing, namespace)
    assert all(namespace.table(spec).was_rewritten() for spec in specs)
    assert_same_rows(
        RESULT_READERS[name](namespace),
        query_duckdb(odd_folder, build_expected_sql(query_name)),
    )


@pytest.mark.parametrize("step", [0, 2])
def test_compaction_interrupted_twice_counts_each_trade_exactly_once(
    spark, namespace, monkeypatch, step
):
    def drop_partition_and_fail(table: Table, *args) -> None:
        table.drop(table.partitions()[:1])
        raise OSError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(tallies, "CONSOLIDATE_EVERY", 3)
    monkeypatch.setattr(Table, "_copy_in", drop_partition_and_fail)
    rows = [
        message(second, batch_no=upload)
        for upload in (1, 2, 3)
        for second in (0, 3_600)
    ]
    with replay_messages(make_df(spark, rows)) as replay:
        for upload in (1, 2):
            catch_up("live_candles", replay.land(up_to=upload), namespace)
        for expected_failure in (
            pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE),
            dying_at(step),
        ):
            replay.land()
            with expected_failure:
                catch_up("live_candles", replay.landing, namespace)
            assert collect_sorted_rows(live_candles.read(namespace), "trade_count") == [
                (2,),
                (2,),
            ]
        catch_up("live_candles", replay.landing, namespace)
    assert collect_sorted_rows(live_candles.read(namespace), "trade_count") == [
        (3,),
        (3,),
    ]


def test_out_of_order_upload_part_reprocesses_only_subsequent_trades(
    spark, namespace, tmp_path
):
    upload_parts = [
        [
            message(0, p=100.0),
            message(1, p=200.0),
            message(3, p=300.0),
            message(0, x=2),
        ],
        [message(4, p=400.0), message(5, p=500.0, x=2)],
        [message(2, p=295.0)],
    ]
    for batch_id, rows in enumerate(upload_parts):
        make_df(spark, rows).fillna({"batch_no": 1}).write.parquet(
            str(tmp_path / str(batch_id))
        )
        catch_up("price_jumps", str(tmp_path), namespace)
        assert namespace.table(price_jumps.PRICE_JUMPS).was_rewritten() == (
            batch_id == 2
        )
    alerts = namespace.table(price_jumps.PRICE_JUMPS).read()
    actual = collect_sorted_rows(alerts, "price", "previous_price", "stream_batch")
    assert actual == [(200, 100, 0), (295, 200, 2), (400, 300, 2), (500, 100, 1)]


def test_late_trade_merges_two_runs_into_one_burst_across_midnight(spark, namespace):
    midnight = 8 * 3_600
    times = [midnight + offset for offset in (*range(-6, -1), *range(0, 5))]
    rows = [message(second, batch_no=1) for second in times] + [
        message(midnight - 1, batch_no=2)
    ]
    with replay_messages(make_df(spark, rows)) as replay:
        catch_up("bursts", replay.land(up_to=1), namespace)
        assert bursts.read(namespace).isEmpty()
        catch_up("bursts", replay.land(), namespace)
    columns = (seconds("first_trade"), seconds("last_trade"), "trade_count")
    actual = collect_sorted_rows(bursts.read(namespace), *columns)
    assert actual == [(midnight - 6, midnight + 4, 11)]


def test_closed_window_is_rewritten_only_for_late_trades(spark, namespace):
    day = 86_400
    uploads = [(0, 1), (200, 1), (3 * day, 2), (-200, 3)]
    rows = [message(second, batch_no=upload) for second, upload in uploads]
    with replay_messages(make_df(spark, rows)) as replay:
        for _ in replay.steps():
            catch_up("sliding_vwap", replay.landing, namespace)
    windows = namespace.table(sliding_vwap.SLIDING_VWAP).read()
    assert collect_sorted_rows(
        windows, seconds("window_end"), "trade_count", "stream_batch"
    ) == [
        *((end, 1, 2) for end in (-180, -120, -60, 0)),
        (60, 2, 2),
        *((end, 1, 1) for end in (120, 180)),
        *((end, 2, 1) for end in (240, 300)),
        *((end, 1, 1) for end in (360, 420, 480)),
    ]
