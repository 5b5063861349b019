"""Test the version history of corrected trades and point-in-time (as-of) reads."""

from datetime import datetime, timedelta

from pyspark.sql.functions import spark_partition_id, unix_micros

from tests.compare import assert_same_rows, query_duckdb
from tests.messages import (
    CORRECTION_SCHEMA,
    make_enriched_df,
    make_df,
    message,
    make_correction,
    collect_sorted_rows,
)
from ticksieve.cli import main
from ticksieve.jobs.history import read_as_of, write_history
from ticksieve.jobs.load import load_messages
from ticksieve.operators import history
from ticksieve.operators.corrections import apply_corrections
from ticksieve.operators.quality import filter_valid
from ticksieve.plans.cross_check import build_expected_sql
from ticksieve.plans.inputs import load_enriched_messages
from ticksieve.plans.upkeep import trade_history
from ticksieve.sources.capture import Capture


def test_correction_closes_version_and_valid_amendment_opens_new_one(spark, namespace):
    messages_df = make_enriched_df(
        spark, [message(0), message(1, p=None), message(2), message(2)]
    )
    corrections = [
        make_correction(10, "at0", new_p=7.0),
        make_correction(20, "at0", "cancel"),
        make_correction(30, "at0", new_s=3.0),
        make_correction(31, "at0", new_s=-1.0, issued_at=30),
        make_correction(15, "at0", "AMEND", new_p=9.0),
        make_correction(40, "at1", new_p=5.0),
    ]
    versions_df = write_history(
        messages_df, make_df(spark, corrections, CORRECTION_SCHEMA), namespace
    )
    validity_columns = (unix_micros("valid_from"), unix_micros("valid_to"))
    assert collect_sorted_rows(
        versions_df, "trade_id", "version_no", "price", "size", *validity_columns
    ) == [
        ("at0", 0, 100, 1, None, 10),
        ("at0", 1, 7, 1, 10, 20),
        ("at0", 3, 100, 3, 30, 30),
        ("at1", 1, 5, 1, 40, None),
        *[("at2", 0, 100, 1, None, None)] * 2,
    ]


def test_read_as_of_matches_applying_corrections_up_to_that_time(
    spark, odd_folder, namespace
):
    messages_df = load_enriched_messages(spark, odd_folder)
    corrections_df = Capture(spark, odd_folder).corrections()
    write_history(messages_df, corrections_df, namespace)
    for as_of in (
        *(datetime(1970, 1, 1) + timedelta(microseconds=n) for n in (-1, 1)),
        None,
    ):
        issued_df = corrections_df.where(
            f"issued_at <= TIMESTAMP_NTZ '{as_of or datetime.max}'"
        )
        result_df = read_as_of(namespace, as_of)
        assert_same_rows(
            result_df,
            filter_valid(apply_corrections(messages_df, issued_df)).select(
                result_df.columns
            ),
        )


def test_history_is_unchanged_with_two_versions_per_block(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(history, "VERSIONS_PER_BLOCK", 2)
    expected = query_duckdb(odd_folder, build_expected_sql("trade_history"))
    assert_same_rows(trade_history(spark, odd_folder), expected)


def test_versions_of_skewed_trade_are_spread_across_partitions(spark, many_slices):
    corrections_df = make_df(
        spark,
        [make_correction(n, "at0", new_p=n) for n in range(1, 3000)],
        CORRECTION_SCHEMA,
    )
    versions_df = history.build_trade_versions(
        make_enriched_df(spark, [message(0)]), corrections_df
    )
    rows = versions_df.select(
        "version_no", "price", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in rows) == [(n, n or 100) for n in range(3000)]
    partition_ids = [row.task for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 750


def test_history_and_as_of_commands(spark, tmp_path, namespace):
    load_messages(make_df(spark, [message(0), message(86_400)]), namespace)
    corrections_path = str(tmp_path / "notices")
    output_path = str(tmp_path / "then")
    make_df(
        spark, [make_correction(n, "at0", new_p=n) for n in (5, 9)], CORRECTION_SCHEMA
    ).write.parquet(corrections_path)
    main(["history", namespace.name, corrections_path])
    main(
        [
            "as-of",
            namespace.name,
            "1970-01-01 00:00:00.000005",
            output_path,
            "--days",
            "2024-03-13",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "trade_id", "price"
    ) == [("at0", 5)]
