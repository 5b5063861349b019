"""Compare each built-in query that has reference SQL against the DuckDB result."""

import pytest

from tests import odd_capture
from tests.compare import assert_same_rows, query_duckdb
from ticksieve.operators import indicators, joins
from ticksieve.plans.cross_check import list_queries_with_sql, build_expected_sql
from ticksieve.plans.directory import QUERIES
from ticksieve.session import overridden

LOOKUP_QUERIES = [
    "bad_ticks",
    "backfill_merge",
    "backfill_reconciliation",
    "candles_restated",
    "custom_rule_split",
    "gold_after_corrections",
    "large_trade_impact",
    "price_series",
    "silver_corrections_merge",
    "stream_dedup",
    "trade_conflicts",
    "trade_history",
]


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    return odd_capture.write(tmp_path_factory.mktemp("empty"), {})


def assert_query_matches_duckdb(spark, name: str, data_path: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_path),
        query_duckdb(data_path, build_expected_sql(name)),
    )


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_query_matches_duckdb_with_broadcast_disabled(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_query_matches_duckdb(spark, name, odd_folder)


def test_correlation_matches_duckdb_with_small_tiles_and_blocks(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(indicators, "_PAIRS_PER_TILE", 50)
    monkeypatch.setattr(indicators, "_HOURS_PER_BLOCK", 20)
    assert_query_matches_duckdb(spark, "return_correlation", str(data_dir / "sf0.01"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_capture(spark, empty_folder, name):
    if name in list_queries_with_sql():
        assert_query_matches_duckdb(spark, name, empty_folder)
    else:
        assert QUERIES[name](spark, empty_folder).isEmpty()
