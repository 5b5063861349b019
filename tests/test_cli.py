import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.messages import (
    CORRECTION_SCHEMA,
    WIRE_TYPES,
    land,
    message,
    make_correction,
    collect_sorted_rows,
    seconds,
)
from ticksieve.cli import main
from ticksieve.plans.directory import QUERIES


def test_daily_workflow_end_to_end(spark, tmp_path, capsys):
    landing_dir, corrections_path, backfill_path = (
        str(tmp_path / name) for name in ("in", "notices", "backfill")
    )
    land(
        tmp_path / "in", [message(0), message(1, p=None), message(2, r=0), message(200)]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [make_correction(1, "at1", new_p=90.0)], CORRECTION_SCHEMA
        ),
        corrections_path,
    )
    pq.write_table(
        pa.Table.from_pylist([message(3)], pa.schema(WIRE_TYPES)), backfill_path
    )

    def run_cli(command: str, *args: str) -> None:
        main([command, "desk", *args, "--location", str(tmp_path / "desk")])

    run_cli("run", landing_dir, "--rule", "not_ahead")
    run_cli("stream", "rule_metrics")
    run_cli("reconcile")
    run_cli("correct", corrections_path)
    run_cli("restate", corrections_path)
    run_cli("backfill", backfill_path)
    run_cli("backfill", backfill_path, "--notices", corrections_path)
    for command in (
        "repair",
        "compact",
        "pair-candles",
        "unique-trades",
        "report",
        "summary",
    ):
        run_cli(command)
    run_cli("upkeep", corrections_path, backfill_path)
    with pytest.raises(RuntimeError, match="run pair-candles"):
        run_cli("restate", corrections_path)

    assert "compacted: 2024-03-13" in capsys.readouterr().out
    gold_df = spark.table("desk.candles_1m")
    assert collect_sorted_rows(
        gold_df, seconds("candle_start"), "low", "trade_count"
    ) == [(0, 90.0, 3)]
    alerts_df = spark.table("desk.rule_metrics").where("alert")
    assert collect_sorted_rows(alerts_df, "rule_name") == [("valid_price",)]
    assert spark.table("desk.chart_price_series").count() == 4


def test_lists_queries_and_writes_query_output(spark, odd_folder, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "rule_report", odd_folder, "--output", str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).count() == 4
