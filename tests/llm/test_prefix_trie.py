"""Tests for the prefix trie. All conversations are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from tests.llm.corpus import sort_rows
from tests.llm.plain_trie import group_conversations, build_reference_trie
from ticksieve.llm import burst_trie
from ticksieve.llm.prefix_trie import (
    number_turns,
    build_prefix_trie,
    build_trie_from_numbered_turns,
    with_end_digests,
)

TURNS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.utf8(), "text": pa.utf8()}
)


def make_turns_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )
    conflicting_columns = dict.fromkeys(
        ["position", "count", "depth", "tokens", "said"], lit("extra")
    )
    return spark.createDataFrame(table).withColumns(conflicting_columns)


def make_branching_rows() -> list[tuple]:
    """Return turn rows for duplicates of one conversation, its prefixes, and branches at every depth."""
    rng = random.Random(0)
    base_turns = ["a" * rng.randint(1, 9) for _ in range(12)]
    conversations = [base_turns] * 40 + [base_turns[:4]] * 15 + [["alone"] * 23]
    conversations += [
        base_turns[: rng.randint(0, 12)] + rng.choices(["x", "ÿÿ"], k=rng.randint(0, 5))
        for _ in range(150)
    ]
    conv_ids = rng.sample(range(-9000, 9000), len(conversations))
    return [
        (conv_id, 10 * turn, "user", text)
        for conv_id, turns in zip(conv_ids, conversations)
        for turn, text in enumerate(turns)
    ]


@pytest.mark.parametrize(("capacity", "segment_turns"), [(60, 512), (25, 4)])
def test_trie_matches_reference_across_capacities_and_segment_sizes(
    spark, monkeypatch, capacity, segment_turns
):
    def map_batches_spy(shards_df, *args):
        container_stats_df = shards_df.groupBy("container").agg(
            count("*"), F.sum(size("sizes") + 1)
        )
        loads.extend(
            load
            for _, member_count, load in container_stats_df.collect()
            if member_count > 1
        )
        return original_map_batches(shards_df, *args)

    loads = []
    original_map_batches = burst_trie.map_batches
    rows = make_branching_rows()
    monkeypatch.setattr(burst_trie, "map_batches", map_batches_spy)
    trie = build_trie_from_numbered_turns(
        number_turns(make_turns_df(spark, rows)), capacity, segment_turns
    )
    assert sort_rows(with_end_digests(trie).collect()) == sort_rows(
        build_reference_trie(group_conversations(rows))
    )
    assert 0 < max(loads) <= capacity
    expected_depths = {
        conv_id: len(turns) for conv_id, turns in group_conversations(rows).items()
    }
    assert sort_rows(trie.ends.select("member", "depth").collect()) == sort_rows(
        expected_depths.items()
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 10**6
    rows = [
        (1, None, None, None),
        (1, -5, "user", long_text),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (3, 0, "", None),
        (3, 1, "user", long_text + "!"),
        (4, 0, "a:", "b"),
        (5, 0, "a", ":b"),
        *((6, 1, "user", text) for text in ("é", "z", "a")),
        *((7, turn, "user", text) for turn, text in enumerate(("a", "z", "é"))),
        *[(8, None, "user", "a")] * 30,
        (None, 0, "user", "of no conversation"),
    ]
    actual = with_end_digests(build_prefix_trie(make_turns_df(spark, rows))).collect()
    assert sort_rows(actual) == sort_rows(
        build_reference_trie(group_conversations(rows))
    )


def test_empty_input(spark):
    assert with_end_digests(build_prefix_trie(make_turns_df(spark, []))).isEmpty()
