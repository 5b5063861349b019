import math

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, timestamp_millis, unix_millis

from tests.compare import assert_same_rows
from tests.messages import (
    MESSAGE_SCHEMA,
    START_MS,
    make_enriched_df,
    make_df,
    message,
    collect_sorted_rows,
)
from ticksieve.operators.quality import (
    TRADE_RULES,
    Rule,
    filter_valid,
    quarantine,
    reconcile,
    rule_report,
)
from ticksieve.operators.trades import ENRICHED_COLUMNS, enrich, normalize

QUARANTINE_REASON_CASES = [
    *(({"p": p}, "Invalid price") for p in (None, 0.0, -1.0)),
    *(({"s": s}, "Invalid size") for s in (None, 0.0, -1.0)),
    *(
        ({"t": t}, "Missing trade time")
        for t in (None, START_MS * 10**3, START_MS * 10**6)
    ),
    *(({"ev": ev}, "Unexpected event type") for ev in (None, "", "xt", "XQ")),
    ({"p": None, "s": None, "t": None, "ev": None}, "Invalid price"),
    ({"s": 0.0, "t": None}, "Invalid size"),
    ({"t": None, "ev": "XQ"}, "Missing trade time"),
    *(({key: None}, None) for key in ("pair", "c", "i", "x", "r")),
    *(
        (overrides, None)
        for overrides in ({"t": 0}, {"p": math.nan}, {"p": math.inf}, {"s": 1e-9})
    ),
]

number_strategy = st.none() | st.floats()
message_strategy = st.fixed_dictionaries(
    {
        "ev": st.sampled_from(["XT", "XT", "XQ", None]),
        "p": number_strategy,
        "s": number_strategy,
        "t": st.none() | st.integers(-(2**63), 2**63 - 1),
    }
)


def test_enrich_adds_trade_time_value_and_audit_timestamps(spark):
    now = timestamp_millis(lit(5))
    trades = enrich(
        normalize(make_df(spark, [message(p=67234.5, s=0.00123)]), now), now
    )
    assert tuple(trades.columns[: len(ENRICHED_COLUMNS)]) == ENRICHED_COLUMNS
    timestamps_ms = map(unix_millis, ("trade_time", "ingest_time", "enriched_at"))
    assert collect_sorted_rows(trades, "trade_value_usd", *timestamps_ms) == [
        (82.7, START_MS, 5, 5)
    ]


def test_quarantine_reason_comes_from_first_failed_rule(spark):
    rows = [
        message(batch_no=n, **overrides)
        for n, (overrides, _) in enumerate(QUARANTINE_REASON_CASES)
    ]
    trades = make_enriched_df(spark, rows)
    actual = collect_sorted_rows(quarantine(trades), "batch_no", "quarantine_reason")
    actual += collect_sorted_rows(filter_valid(trades), "batch_no", lit(None))
    assert sorted(actual) == [
        (n, reason) for n, (_, reason) in enumerate(QUARANTINE_REASON_CASES)
    ]


@settings(max_examples=8, deadline=None)
@given(st.lists(message_strategy, min_size=20, max_size=60))
def test_quarantine_split_does_not_drop_or_duplicate_rows(spark, messages):
    trades = make_enriched_df(spark, messages * 2)
    columns = ("event_type", "price", "size", "trade_timestamp_ms")
    combined_df = (
        filter_valid(trades).select(*columns).union(quarantine(trades).select(*columns))
    )
    assert_same_rows(combined_df, trades.select(*columns))


def test_nan_price_is_not_pruned_when_parquet_stats_show_no_positive_price(
    spark, tmp_path
):
    rows = [message(0, p=math.nan), message(1, p=-1.0)]
    pq.write_table(
        pa.Table.from_pylist(rows, MESSAGE_SCHEMA), tmp_path / "messages.parquet"
    )
    trades = normalize(spark.read.parquet(str(tmp_path)))
    assert collect_sorted_rows(filter_valid(trades), "trade_id") == [("at0",)]


def test_custom_rule_fails_on_null_and_defaults_to_unknown_reason(spark):
    rules = [*TRADE_RULES, Rule("home_exchange", "exchange_id = 1")]
    trades = make_enriched_df(
        spark, [message(0), message(1, x=None), message(2, x=2, s=0.0)]
    )
    assert collect_sorted_rows(
        quarantine(trades, rules), "trade_id", "quarantine_reason", "failed_rules"
    ) == [
        ("at1", "Unknown", ["home_exchange"]),
        ("at2", "Invalid size", ["valid_size", "home_exchange"]),
    ]
    report = rule_report(trades, rules).where("rule_name = 'home_exchange'")
    assert collect_sorted_rows(
        report, "passed_count", "failed_count", "failed_alone_count"
    ) == [(1, 2, 1)]


def test_reconcile_detects_lost_and_surplus_rows_when_counts_match(spark):
    first, second, invalid = (message(batch_no=1, p=p) for p in (math.nan, 1.0, None))
    bronze = make_enriched_df(spark, [first, first, second, invalid])
    silver = make_enriched_df(spark, [first, second, second])
    report = reconcile(bronze, silver, make_enriched_df(spark, [invalid]))
    assert collect_sorted_rows(report, "*") == [(1, 4, 3, 1, 1, 1)]


def test_reconcile_distinguishes_null_positions(spark):
    override_pairs = [
        ({"p": None}, {"s": None}),
        ({"c": [1, None]}, {"c": [None, 1]}),
        ({}, {}),
    ]
    bronze, silver = (
        make_enriched_df(
            spark,
            [
                message(batch_no=n, p=1.0) | c[side]
                for n, c in enumerate(override_pairs)
            ],
        )
        for side in (0, 1)
    )
    report = reconcile(bronze, silver, silver.limit(0))
    actual = collect_sorted_rows(report, "batch_no", "lost_count", "surplus_count")
    assert actual == [(0, 1, 1), (1, 1, 1), (2, 0, 0)]
