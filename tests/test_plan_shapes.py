"""Test the physical plan properties that the queries need in order to scale."""

import re

import pytest

from ticksieve.models import activity
from ticksieve.plans import charts, feed, layers, learning, market, quality


@pytest.fixture
def plan(spark, odd_folder, capsys):
    def explain(query) -> str:
        query(spark, odd_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def test_candles_are_partially_aggregated_before_single_shuffle(plan):
    plan_text = plan(layers.candles_1m)
    assert nodes(plan_text, "Exchange") == 1
    assert "partial_min" in plan_text and "Python" not in plan_text


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(ev,XT), EqualTo(pair,X:BTC-USD)" in plan(quality.channel_filter)
    assert "EqualTo(ev,XT)" in plan(layers.silver_trades)
    assert "ReadSchema: struct<x:int,r:bigint>" in plan(feed.feed_silences)


def test_forecast_pushes_down_time_range_filter(plan, monkeypatch):
    def explain_and_checkpoint(df):
        df.explain("formatted")
        return df.checkpoint()

    monkeypatch.setattr(activity, "materialize", explain_and_checkpoint)
    bounds_pattern = (
        r"GreaterThanOrEqual\(t,1741392000000\), LessThanOrEqual\(t,1741651199999\)"
    )
    assert re.search(
        f"PushedFilters: .*{bounds_pattern}", plan(learning.activity_forecast)
    )


@pytest.fixture
def with_jobs_explained(spark, monkeypatch):
    """Also print the plans collected while a query is built, and block other materialization."""
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def explain_and_collect(df):
        df.explain("formatted")
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", explain_and_collect)
    for method_name in ("count", "checkpoint", "toArrow", "isEmpty", "persist"):
        monkeypatch.setattr(dataframe_cls, method_name, None)


@pytest.mark.parametrize(
    "query",
    [
        charts.price_series,
        charts.volume_series,
        market.value_bars,
        feed.watermark_sizing,
    ],
)
def test_global_ordering_uses_three_scans_and_no_materialization(
    plan, with_jobs_explained, query
):
    job_plans = plan(query)
    assert nodes(job_plans, "Scan parquet") == 3
    assert job_plans.count("REPARTITION_BY_NUM") == 1
    assert not re.search("rangepartitioning|Join", job_plans)


@pytest.mark.parametrize("query", [charts.price_series, charts.volume_series])
def test_series_queries_shuffle_once(plan, query):
    assert nodes(plan(query), "Exchange") == 1


@pytest.mark.parametrize(
    "query", [layers.quarantine_trades, charts.price_volume_points]
)
def test_row_level_queries_do_not_shuffle(plan, query):
    assert nodes(plan(query), "Exchange") == 0


@pytest.mark.parametrize(
    "query", [quality.rule_report, charts.quality_summary, market.candle_rollups]
)
def test_reports_scan_feed_once(plan, query):
    assert nodes(plan(query), "Scan") == 1


@pytest.mark.parametrize("query", [market.largest_trades, charts.scatter_sample])
def test_top_n_limit_is_applied_before_shuffle(plan, query):
    assert nodes(plan(query), "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "query",
    [market.return_correlation, market.large_trade_impact, charts.value_histogram],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(plan, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(query))
