from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.failures import dying_at, interrupted
from tests.messages import (
    CORRECTION_SCHEMA,
    START_MS,
    make_enriched_df,
    make_df,
    message,
    make_correction,
    collect_sorted_rows,
    seconds,
)
from ticksieve.jobs import compaction
from ticksieve.jobs.backfill import merge_backfill
from ticksieve.jobs.corrections import (
    merge_into_silver,
    reprocess_quarantine,
    restate_candles,
)
from ticksieve.jobs.derived import PAIR_CANDLES, write_pair_candles
from ticksieve.jobs.load import write_silver_and_quarantine
from ticksieve.jobs.repair import repair_gold
from ticksieve.jobs.report import write_report
from ticksieve.jobs.upkeep import apply_corrections_and_backfill
from ticksieve.operators import joins
from ticksieve.session import overridden
from ticksieve.sources.storage import Folder
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.layers import GOLD, QUARANTINE, SILVER

SECONDS_PER_DAY = 86_400


def read_silver_rows(namespace) -> list[tuple]:
    columns = ("trade_id", seconds("trade_time"), "price", "size")
    return collect_sorted_rows(namespace.table(SILVER).read(), *columns)


def read_quarantine_rows(namespace) -> list[tuple]:
    return collect_sorted_rows(
        namespace.table(QUARANTINE).read(), "trade_id", "quarantine_reason"
    )


def test_merge_corrections_is_idempotent_after_interruption(spark, namespace):
    rows = [
        message(0),
        message(1),
        message(1),
        message(2),
        message(SECONDS_PER_DAY),
        message(5 * SECONDS_PER_DAY),
    ]
    write_silver_and_quarantine(make_enriched_df(spark, rows), namespace)
    unaffected_files = {
        path for path in namespace.table(SILVER).read().inputFiles() if "03-18" in path
    }
    corrections = [
        make_correction(1, "at0", "cancel"),
        make_correction(2, "at1", new_s=-1.0),
        make_correction(3, f"at{SECONDS_PER_DAY}", new_t=START_MS + 3_000, new_p=7.0),
    ]
    corrections_df = make_df(spark, corrections, CORRECTION_SCHEMA)
    with interrupted(QUARANTINE):
        merge_into_silver(corrections_df, namespace)
    for _ in range(2):
        merge_into_silver(corrections_df, namespace)
        assert [row[1:] for row in read_silver_rows(namespace)] == [
            (2, 100, 1),
            (5 * SECONDS_PER_DAY, 100, 1),
            (3, 7, 1),
        ]
        assert read_quarantine_rows(namespace) == [("at1", "Invalid size")] * 2
    assert unaffected_files and unaffected_files <= set(
        namespace.table(SILVER).read().inputFiles()
    )


@pytest.mark.parametrize("step", [0, 1, 2])
def test_corrections_lose_no_rows_on_failure_during_file_moves(spark, namespace, step):
    write_silver_and_quarantine(
        make_enriched_df(
            spark, [message(0), message(SECONDS_PER_DAY), *[message(1, p=None)] * 2]
        ),
        namespace,
    )
    corrections = [
        make_correction(1, "at0", new_t=START_MS + 1000 * SECONDS_PER_DAY),
        make_correction(2, "at1", new_s=2.0),
    ]
    corrections_df = make_df(spark, corrections, CORRECTION_SCHEMA)
    for job in (merge_into_silver, reprocess_quarantine):
        with dying_at(step):
            job(corrections_df, namespace)
    assert read_silver_rows(namespace) == [
        ("at0", SECONDS_PER_DAY, 100, 1),
        (f"at{SECONDS_PER_DAY}", SECONDS_PER_DAY, 100, 1),
    ]
    assert read_quarantine_rows(namespace) == [("at1", "Invalid price")] * 2


def test_later_amendment_applies_to_original_trade(spark, namespace):
    write_silver_and_quarantine(make_enriched_df(spark, [message(0)]), namespace)
    corrections = [
        make_correction(1, "at0", new_p=7.0),
        make_correction(2, "at0", new_s=3.0),
    ]
    for count in (1, 2):
        merge_into_silver(
            make_df(spark, corrections[:count], CORRECTION_SCHEMA), namespace
        )
    assert read_silver_rows(namespace) == [("at0", 0, 100.0, 3.0)]


def test_reprocess_quarantine_recovers_each_row_exactly_once(spark, namespace):
    rows = [message(n, p=None) for n in (0, 0, 1, 2, 3)] + [message(0)]
    write_silver_and_quarantine(make_enriched_df(spark, rows), namespace)
    corrections = [
        make_correction(1, "at0", new_p=100.0),
        make_correction(2, "at1", new_p=5.0, new_ev="XQ"),
        make_correction(3, "at2", "cancel"),
    ]
    corrections_df = make_df(spark, corrections, CORRECTION_SCHEMA)
    merge_into_silver(corrections_df, namespace)
    with interrupted(SILVER):
        reprocess_quarantine(corrections_df, namespace)
    reprocess_quarantine(corrections_df, namespace)
    outcomes = collect_sorted_rows(
        reprocess_quarantine(corrections_df, namespace), "trade_id", "outcome"
    )

    assert outcomes == [
        ("at1", "still_bad"),
        ("at2", "cancelled"),
        ("at3", "no_correction"),
    ]
    assert read_silver_rows(namespace) == [("at0", 0, 100.0, 1.0)] * 3
    assert read_quarantine_rows(namespace) == [
        ("at1", "Unexpected event type"),
        ("at2", "Invalid price"),
        ("at3", "Invalid price"),
    ]


def test_backfill_is_idempotent(spark, namespace):
    write_silver_and_quarantine(
        make_enriched_df(spark, [message(0), message(1, s=0.0)]), namespace
    )
    backfill_rows = [
        message(0, p=5.0),
        message(1),
        message(1),
        message(2, i=""),
        message(3, p=None),
    ]
    backfill_df = make_df(spark, backfill_rows).drop("batch_no")
    assert collect_sorted_rows(merge_backfill(backfill_df, namespace), "trade_id") == [
        ("at1",)
    ]
    assert merge_backfill(backfill_df, namespace).isEmpty()
    assert read_silver_rows(namespace) == [
        ("at0", 0, 100.0, 1.0),
        ("at1", 1, 100.0, 1.0),
    ]
    assert read_quarantine_rows(namespace) == [
        ("at1", "Invalid size"),
        ("at3", "Invalid price"),
    ]


def test_corrections_after_backfill_do_not_duplicate_trades(spark, namespace):
    live_rows = [message(0, p=None), message(1), message(3, p=None)]
    backfill_rows = [message(0), *(message(n, p=None) for n in (1, 2, 2, 3))]
    write_silver_and_quarantine(make_enriched_df(spark, live_rows), namespace)
    merge_backfill(make_df(spark, backfill_rows).drop("batch_no"), namespace)
    corrections_df = make_df(
        spark,
        [make_correction(n, f"at{n}", new_p=7.0) for n in range(4)],
        CORRECTION_SCHEMA,
    )
    for _ in range(2):
        merge_into_silver(corrections_df, namespace)
        reprocess_quarantine(corrections_df, namespace)
        assert read_silver_rows(namespace) == [
            (f"at{n}", n, 7.0, 1.0) for n in range(4)
        ]
        assert read_quarantine_rows(namespace) == []


def test_upkeep_reruns_do_not_reinsert_cancelled_trades(spark, namespace):
    live_rows = [message(0), message(1), message(2, p=None), message(500)]
    write_silver_and_quarantine(make_enriched_df(spark, live_rows), namespace)
    backfill_rows = [*map(message, range(5)), message(5, p=None), message(6, s=None)]
    backfill_df = make_df(spark, backfill_rows).drop("batch_no")
    corrections = [make_correction(n, f"at{n}", "cancel") for n in (0, 3)] + [
        make_correction(1, "at1", new_s=-1.0)
    ]
    corrections += [make_correction(n, f"at{n}", new_p=7.0) for n in (2, 4, 5, 6)]
    corrections_df = make_df(spark, corrections, CORRECTION_SCHEMA)
    with interrupted(SILVER, skip=2):
        apply_corrections_and_backfill(corrections_df, backfill_df, namespace)
    for expected_repairs in ([(0, "insert")], []):
        repairs_df = apply_corrections_and_backfill(
            corrections_df, backfill_df, namespace
        )
        assert (
            collect_sorted_rows(repairs_df, seconds("candle_start"), "upsert_kind")
            == expected_repairs
        )
        assert [row[1:3] for row in read_silver_rows(namespace)] == [
            (2, 7),
            (4, 7),
            (5, 7),
            (500, 100),
        ]
        assert read_quarantine_rows(namespace) == [("at1", "Invalid size")] * 2 + [
            ("at6", "Invalid size")
        ]


def test_restate_upserts_changed_candles_and_deletes_empty_ones(spark, namespace):
    messages_df = make_enriched_df(
        spark, [message(0), message(60), message(SECONDS_PER_DAY), message(120, p=None)]
    )
    write_pair_candles(messages_df, namespace)
    corrections = [
        make_correction(1, "at0", new_p=9.0),
        make_correction(2, f"at{SECONDS_PER_DAY}", "cancel"),
        make_correction(3, "at120", new_p=4.0),
    ]
    restate_candles(
        messages_df, make_df(spark, corrections, CORRECTION_SCHEMA), namespace
    )
    candles_df = namespace.table(PAIR_CANDLES).read()
    actual = collect_sorted_rows(candles_df, seconds("candle_start"), "close", "vwap")
    assert actual == [(0, 9, 9), (60, 100, 100), (120, 4, 4)]


def test_repair_gold_applies_corrections_only_to_selected_days(spark, namespace):
    write_silver_and_quarantine(
        make_enriched_df(
            spark, map(message, (0, 60, SECONDS_PER_DAY, SECONDS_PER_DAY + 500))
        ),
        namespace,
    )
    repair_gold(namespace)
    corrections = [
        make_correction(1, "at0", "cancel"),
        make_correction(2, "at60", new_p=9.0),
        make_correction(3, f"at{SECONDS_PER_DAY}", new_p=9.0),
    ]
    merge_into_silver(make_df(spark, corrections, CORRECTION_SCHEMA), namespace)
    repairs_df = repair_gold(namespace, days=["2024-03-13"])
    candle_start = seconds("candle_start")
    assert collect_sorted_rows(repairs_df, candle_start, "upsert_kind") == [
        (0, "delete"),
        (60, "update"),
    ]
    assert collect_sorted_rows(namespace.table(GOLD).read(), candle_start, "close") == [
        (60, 9),
        (SECONDS_PER_DAY, 100),
    ]


def test_report_is_overwritten_even_when_quarantine_is_empty(spark, namespace):
    for rows in ([message(0), message(1, p=None)], [message(2), message(1)]):
        write_silver_and_quarantine(make_enriched_df(spark, rows), namespace)
        write_report(namespace)
    assert spark.table(f"{namespace.name}.chart_quarantine_reasons").isEmpty()
    series_df = spark.table(f"{namespace.name}.chart_volume_series")
    assert collect_sorted_rows(series_df, "point_no", seconds("trade_time")) == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, -1])
def test_series_are_written_in_chronological_order(
    spark, namespace, many_slices, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    write_silver_and_quarantine(
        make_enriched_df(spark, [message(n * 37 % 200) for n in range(200)]), namespace
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        write_report(namespace)
    for name in ("price", "volume"):
        files = sorted(
            spark.table(f"{namespace.name}.chart_{name}_series").inputFiles()
        )
        parts = [
            pq.read_table(path.removeprefix("file:"))["point_no"] for path in files
        ]
        assert [n for part in parts for n in part.to_pylist()] == list(range(1, 201))


@pytest.fixture
def fragmented(spark, namespace):
    table = namespace.table(SILVER)
    for batch_no in range(3):
        table.append(
            make_enriched_df(
                spark,
                [message(batch_no), message(0), message(SECONDS_PER_DAY + batch_no)],
            )
        )
    return table


def test_compaction_preserves_rows_and_writes_one_file_per_partition(
    namespace, fragmented
):
    rows_before = fragmented.contents().toArrow()
    assert compaction.compact(namespace) == ["2024-03-13", "2024-03-14"]
    assert_same_rows(fragmented.contents(), rows_before)
    assert fragmented.files().count() == 2
    for path in fragmented.read().inputFiles():
        trade_times = (
            pq.ParquetFile(path.removeprefix("file:")).read()["trade_time"].to_pylist()
        )
        assert trade_times == sorted(trade_times)
    assert compaction.compact(namespace) == []


@pytest.mark.parametrize("deaths", [[], [0], [2], [3]])
def test_compaction_does_not_rewrite_large_files(spark, namespace, monkeypatch, deaths):
    def list_large_files() -> set[tuple]:
        paths = (Path(path.removeprefix("file:")) for path in table.read().inputFiles())
        return {
            (path, path.stat().st_mtime_ns)
            for path in paths
            if path.stat().st_size >= 15_000
        }

    table = namespace.table(SILVER)
    for trade_count in (2000, 2000, 1, 1):
        table.append(
            make_enriched_df(spark, map(message, range(trade_count))).coalesce(1)
        )
    monkeypatch.setattr(compaction, "SMALL_FILE_BYTES", 15_000)
    rows_before = table.contents().toArrow()
    large_files_before = list_large_files()
    for step in deaths:
        with dying_at(step):
            compaction.compact(namespace)
        assert_same_rows(table.contents(), rows_before)
    assert compaction.compact(namespace) == ([] if deaths else ["2024-03-13"])
    assert_same_rows(table.contents(), rows_before)
    assert (
        len(large_files_before) == 2
        and list_large_files() == large_files_before
        and table.files().count() == 3
    )


@pytest.mark.parametrize("renames", range(3))
def test_compaction_preserves_rows_when_any_rename_fails(
    spark, namespace, fragmented, renames
):
    rows_before = fragmented.contents().toArrow()
    original_move_to = Folder.move_to
    allowed_renames = iter(range(renames))

    def failing_move_to(folder: Folder, target: Folder) -> None:
        if next(allowed_renames, None) is None:
            raise OSError("interrupted for the test")
        original_move_to(folder, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", failing_move_to)
        compaction.compact(namespace)
    assert_same_rows(
        Namespace(spark, namespace.name).table(SILVER).contents(), rows_before
    )


def test_compaction_does_not_commit_rewrite_with_missing_rows(
    namespace, fragmented, monkeypatch
):
    monkeypatch.setattr(fragmented, "packed", lambda df: df.where("trade_id <> 'at2'"))
    with pytest.raises(RuntimeError, match="rows differ"):
        compaction.compact(namespace)
    assert fragmented.read().count() == 9
