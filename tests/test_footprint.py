"""How many rows the jobs shuffle, and what their tasks hold in memory."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_capture
from tests.compare import assert_same_rows, query_duckdb
from tests.messages import (
    MESSAGE_SCHEMA,
    CORRECTION_SCHEMA,
    make_enriched_df,
    message,
    make_correction,
    collect_sorted_rows,
)
from tests.task_log import Task, logged_tasks
from ticksieve.jobs.backfill import merge_backfill
from ticksieve.operators import joins, key_filter
from ticksieve.operators.duplicates import find_missed_trades
from ticksieve.plans import charts, live, quality, upkeep
from ticksieve.plans.cross_check import build_expected_sql
from ticksieve.plans.inputs import load_clean_trades
from ticksieve.session import overridden, limit_split_size
from ticksieve.sources.capture import Capture
from ticksieve.sources.replay import replay_messages
from ticksieve.streaming import price_jumps
from ticksieve.tables.layers import SILVER

NUM_TRADES = 6_000


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    """Made-up trades; every upload has some of each of three days, and a third are in one pair."""
    trades = [
        message(
            n % 3 * 86_400 + n / 100,
            i=str(n),
            pair="X:BTC-USD" if n % 3 == 0 else f"X:C{n % 50}-USD",
            p=200.0 if n % 401 == 0 else 100.0,
            batch_no=9 + n * 4 // NUM_TRADES,
        )
        for n in range(NUM_TRADES)
    ]
    notices = [make_correction(n, str(n), new_p=101.0) for n in range(0, 60, 3)]
    tables = {
        "trade_messages": (trades, MESSAGE_SCHEMA),
        "trade_corrections": (
            [*notices, make_correction(60, "60", "cancel")],
            CORRECTION_SCHEMA,
        ),
        "backfill_messages": ([*trades[:10], message(1, i="missed")], MESSAGE_SCHEMA),
    }
    folder = tmp_path_factory.mktemp("feed")
    odd_capture.write(folder, odd_capture.generate_tables())
    for name, (rows, schema) in tables.items():
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def tasks_of(spark, feed, tmp_path):
    """Run a query on the feed, check its result, and return its tasks."""

    def run(query) -> list[Task]:
        with logged_tasks(spark, tmp_path) as tasks:
            result = query(spark, feed).toArrow()
        assert_same_rows(result, query_duckdb(feed, build_expected_sql(query.__name__)))
        return tasks

    return run


@pytest.fixture
def large_lookups(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffled_rows(tasks: list[Task]) -> int:
    return sum(task.rows_shuffled for task in tasks)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("kind", ["double", "float"])
def test_a_filtered_lookup_equals_a_plain_join(spark, large_lookups, how, kind):
    odd = [None, float("nan"), -0.0, 0.0, 3.0, 3.0]
    keys = [*odd, *map(float, range(-500, 500))]
    rows = spark.createDataFrame(list(enumerate(keys)), f"at int, key {kind}")
    entries = [(key, "found") for key in [*odd[:3], *map(float, range(3, 600, 6))]]
    table = spark.createDataFrame(entries, "key double, value string")
    joined = joins.Lookup(table, ["key"], rare_matches=True).join(rows, how)
    assert_same_rows(joined, joins.join_null_safe(rows, table, ["key"], how))


def test_upkeep_does_not_shuffle_the_trades_that_it_leaves_alone(
    tasks_of, large_lookups
):
    assert count_shuffled_rows(tasks_of(upkeep.gold_after_corrections)) < NUM_TRADES / 4


def get_write_task_memory(tasks: list[Task]) -> set[int]:
    """The bytes held by each task that stores much of the feed straight from a scan."""
    storing = (task for task in tasks if task.rows_written > NUM_TRADES / 10)
    return {task.peak_bytes for task in storing if not task.rows_fetched}


def test_the_split_is_stored_for_a_retry_without_holding_its_rows(tasks_of):
    assert get_write_task_memory(tasks_of(upkeep.quarantine_reprocess)) == {0}


def test_a_task_may_meet_more_partitions_than_it_keeps_open(spark, namespace):
    trades = make_enriched_df(
        spark, [message(n % 40 * 86_400, i=str(n)) for n in range(200)]
    ).coalesce(1)
    silver = namespace.table(SILVER)
    silver.replace(trades)
    assert len(silver.read().inputFiles()) == 40
    columns = ("trade_id", "trade_time")
    assert_same_rows(silver.read().select(*columns), trades.select(*columns))


def test_the_layers_are_loaded_without_holding_their_rows(tasks_of):
    assert get_write_task_memory(tasks_of(quality.split_reconciliation)) == {0}


def test_silver_is_appended_to_for_volumes_without_holding_its_rows(tasks_of):
    assert get_write_task_memory(tasks_of(charts.stored_volume_series)) == {0}


def test_a_merge_shuffles_only_the_trades_that_may_have_a_notice(
    tasks_of, large_lookups
):
    assert (
        count_shuffled_rows(tasks_of(upkeep.silver_corrections_merge)) < NUM_TRADES / 10
    )


def test_only_the_crowded_markets_are_sliced_to_find_jumps(tasks_of, monkeypatch):
    monkeypatch.setattr(price_jumps, "MAX_TRADES_PER_TASK", 100)
    # Slicing shuffles a trade three times, and a third of the feed needs it.
    assert count_shuffled_rows(tasks_of(live.stream_price_jumps)) < 2.3 * NUM_TRADES


def test_a_large_upload_can_be_read_by_several_tasks(spark):
    ids = spark.range(200_000, numPartitions=1).selectExpr("sha2(string(id), 256) AS i")
    with replay_messages(ids.selectExpr("i", "1 AS batch_no")) as replay:
        (file,) = spark.read.parquet(*replay.waiting()).inputFiles()
        assert pq.read_metadata(file.removeprefix("file://")).num_row_groups > 1


def test_dropping_repeats_does_not_shuffle_the_stored_trades(tasks_of, large_lookups):
    # A new trade is shuffled to merge its copies, as a hash for the filter, and into its hour.
    assert count_shuffled_rows(tasks_of(live.stream_dedup)) < 3.2 * NUM_TRADES


def test_a_backfill_neither_holds_nor_shuffles_silver(tasks_of, large_lookups):
    tasks = tasks_of(upkeep.backfill_merge)
    assert get_write_task_memory(tasks) == {0}
    assert count_shuffled_rows(tasks) < NUM_TRADES / 10


@pytest.fixture
def long_feed(spark, tmp_path_factory):
    """Made-up trades in 24 files, each over 40 days, in a session with one task for them all."""
    folder = tmp_path_factory.mktemp("long")
    (files := folder / "trade_messages.parquet").mkdir()
    for file in range(24):
        trades = [message(day * 86_400, i=f"{file}-{day}") for day in range(40)]
        pq.write_table(
            pa.Table.from_pylist(trades, MESSAGE_SCHEMA), files / f"{file}.parquet"
        )
    with overridden(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield str(folder)


def assert_written_by_three_tasks(tasks: list[Task]) -> None:
    """Spark counts each file of the long feed as 4 MB, so eight of them fill a task."""
    assert max(task.rows_written for task in tasks) == 8 * 40


def test_a_long_feed_is_loaded_in_shares_that_a_task_can_sort(
    spark, long_feed, tmp_path
):
    with logged_tasks(spark, tmp_path) as tasks:
        (upload,) = quality.split_reconciliation(spark, long_feed).collect()
    assert tuple(upload)[1:] == (24 * 40, 24 * 40, 0, 0, 0)
    # Three tasks store bronze; their three small files then make one share for silver.
    stored = sorted(task.rows_written for task in tasks if task.rows_written)
    assert stored == [8 * 40, 8 * 40, 8 * 40, 24 * 40]


@pytest.mark.parametrize(("own", "within"), [("1g", str(32 * 2**20)), ("16m", "16m")])
def test_small_splits_only_lower_the_limit_and_put_it_back(spark, own, within):
    setting = "spark.sql.files.maxPartitionBytes"
    with overridden(spark, {setting: own}):
        with limit_split_size(spark):
            assert spark.conf.get(setting) == within
        assert spark.conf.get(setting) == own


def test_a_long_feed_is_appended_in_shares_that_a_task_can_sort(
    spark, long_feed, namespace, tmp_path
):
    silver = namespace.table(SILVER)
    trades = load_clean_trades(spark, long_feed)
    with logged_tasks(spark, tmp_path) as tasks:
        silver.append(trades)
    columns = ("trade_id", "trade_time")
    assert_same_rows(silver.read().select(*columns), trades.select(*columns))
    assert_written_by_three_tasks(tasks)


def test_a_long_feed_is_backfilled_in_shares_that_a_task_can_sort(
    spark, long_feed, tmp_path
):
    backfill = pa.Table.from_pylist(
        [message(0, i="0-0"), message(1, i="missed")], MESSAGE_SCHEMA
    )
    pq.write_table(backfill, f"{long_feed}/backfill_messages.parquet")
    with logged_tasks(spark, tmp_path) as tasks:
        inserted = upkeep.backfill_merge(spark, long_feed).collect()
    assert [row.trade_id for row in inserted] == ["missed"]
    assert_written_by_three_tasks(tasks)


def test_a_large_backfill_is_read_in_shares_that_a_task_can_sort(
    spark, long_feed, namespace, tmp_path
):
    backfill = Capture(spark, long_feed).messages().drop("batch_no")
    with logged_tasks(spark, tmp_path) as tasks:
        inserted = merge_backfill(backfill, namespace)
    assert collect_sorted_rows(inserted, "trade_id") == collect_sorted_rows(
        backfill, "i"
    )
    assert max(task.rows_scanned for task in tasks) == 8 * 40


@pytest.mark.parametrize("limit", [joins.MAX_BROADCAST_BYTES, -1])
def test_only_the_missed_trades_of_a_backfill_are_shuffled_whole(
    spark, monkeypatch, tmp_path, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    # Made-up condition codes that don't compress, 4 MB in all.
    trades = [message(n, c=Random(n).sample(range(2**31), 2_000)) for n in range(500)]
    backfill = make_enriched_df(spark, trades)
    known = make_enriched_df(spark, map(message, range(1, 500)))
    with logged_tasks(spark, tmp_path) as tasks:
        missed = collect_sorted_rows(
            find_missed_trades(backfill, known), "trade_id", "conditions"
        )
    assert missed == [("at0", trades[0]["c"])]
    assert sum(task.bytes_shuffled for task in tasks) < 400_000


def test_a_full_key_filter_lets_no_known_trade_count_as_missed(
    spark, large_lookups, monkeypatch
):
    monkeypatch.setattr(key_filter, "_MAX_BLOCKS", 1)
    repeats = [message(n, p=1.0, r=None) for n in range(1_000)]
    backfill = make_enriched_df(spark, [*repeats, *map(message, range(1_000))])
    known = make_enriched_df(spark, map(message, range(500, 1_500)))
    missed = collect_sorted_rows(
        find_missed_trades(backfill, known), "trade_id", "price"
    )
    assert missed == sorted((f"at{n}", 100.0) for n in range(500))
