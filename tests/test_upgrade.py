"""Test schema evolution: adding message fields to a job that has already run."""

import pytest

from tests.messages import (
    CORRECTION_SCHEMA,
    make_df,
    land,
    message,
    make_correction,
    collect_sorted_rows,
    seconds,
)
from ticksieve.cli import main
from ticksieve.jobs.backfill import merge_backfill
from ticksieve.jobs.corrections import merge_into_silver, reprocess_quarantine
from ticksieve.jobs.load import full_refresh
from ticksieve.jobs.upgrade import add_fields
from ticksieve.sources.wire import Field, read_landed
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.layers import BRONZE, SILVER

SEQUENCE_FIELD = Field("seq", "feed_seq", "bigint")


def read_feed_sequences(namespace, spec) -> list[tuple]:
    return collect_sorted_rows(
        namespace.table(spec).read(), seconds("trade_time"), "feed_seq"
    )


def test_full_refresh_populates_new_column_and_maintenance_jobs_preserve_it(
    spark, tmp_path, namespace
):
    land(tmp_path, [message(0, seq=1), message(1, p=None, seq=2)])
    full_refresh(str(tmp_path), namespace)
    main(["add-field", namespace.name, "seq", "feed_seq", "bigint"])
    assert read_feed_sequences(Namespace(spark, namespace.name), BRONZE) == [
        (0, None),
        (1, None),
    ]

    upgraded = Namespace(spark, namespace.name)
    full_refresh(str(tmp_path), upgraded)
    corrections = make_df(
        spark,
        [make_correction(n, f"at{n}", new_p=7.0) for n in (0, 1)],
        CORRECTION_SCHEMA,
    )
    merge_into_silver(corrections, upgraded)
    reprocess_quarantine(corrections, upgraded)
    merge_backfill(make_df(spark, [message(2)]).selectExpr("*", "3 AS seq"), upgraded)
    assert read_feed_sequences(upgraded, SILVER) == [(0, 1), (1, 2), (2, 3)]


def test_added_fields_support_arbitrary_keys_and_nested_types(spark, tmp_path):
    land(
        tmp_path,
        [message(0) | {"a.b`c": {"hops": [1, 2]}, "batch_no": "own", "Seq": 7}],
    )
    added_fields = [
        Field("a.b`c", "route", "struct<hops: array<int>>"),
        Field("batch_no", "feed_batch", "string"),
        SEQUENCE_FIELD,
    ]
    messages = read_landed(spark, str(tmp_path), added=added_fields)
    assert collect_sorted_rows(messages, "route.hops", "feed_batch", "feed_seq") == [
        ([1, 2], "own", None)
    ]


def test_add_fields_rejects_all_fields_if_any_is_invalid(namespace):
    add_fields(namespace, [SEQUENCE_FIELD])
    invalid_fields = [
        Field("seq", "feed_seq", "string"),
        Field("T", "other_time", "bigint"),
        Field("cost", "price", "double"),
        Field("why", "quarantine_reason", "string"),
        Field("venue", "place", "string"),
        Field("n", "n int, m", "int"),
        Field("tags", "tags", "array<map<string, int>>"),
    ]
    for field in invalid_fields:
        with pytest.raises(ValueError):
            add_fields(namespace, [Field("Venue", "venue", "string"), field])
    assert namespace.added_fields.read() == [SEQUENCE_FIELD]
