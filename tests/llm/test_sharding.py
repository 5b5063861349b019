import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, spark_partition_id

from tests.llm.corpus import documents, make_edge_case_rows, sort_rows
from ticksieve.llm import queries
from ticksieve.llm.feistel import Permutation
from ticksieve.llm.sharding import ShardPlan, shuffle_into_shards
from ticksieve.llm.words import mix64


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    assignments = sorted((row.slot, row.shard) for row in rows)
    assert assignments == [divmod(position, n_shards) for position in range(len(rows))]


@given(st.integers(0, 3000), st.integers(-(2**70), 2**70))
def test_permutation_is_bijective_and_inverse_round_trips(size, seed):
    permutation = Permutation(size, seed)
    indices = np.arange(size)
    assert sorted(permutation(indices)) == list(indices)
    assert (permutation.inverse(permutation(indices)) == indices).all()


@pytest.mark.parametrize(
    ("size", "half_bits"), [(300, 5), (10**11, 19), (2**63 - 1, 32)]
)
def test_permutation_matches_reference_feistel_network_with_cycle_walking(
    size, half_bits
):
    def hash64(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def permute(index: int) -> int:
        left, right = divmod(index, 2**half_bits)
        for round_number in range(1, 9):
            left, right = (
                right,
                left ^ hash64(right ^ hash64(hash64(7) + round_number)) % 2**half_bits,
            )
        index = left << half_bits | right
        return index if index < size else permute(index)

    indices = [*range(50), size - 1]
    assert Permutation(size, seed=7)(indices).tolist() == list(map(permute, indices))
    with pytest.raises(ValueError):
        Permutation(size)([-1])


def test_permutation_is_uncorrelated_across_adjacent_indices_and_seeds():
    indices = np.arange(100_000)
    order_a, order_b = (Permutation(len(indices), seed)(indices) for seed in (0, 1))
    for first, second in (
        (order_a, indices),
        (order_a, order_b),
        (order_a[1:], order_a[:-1]),
    ):
        assert abs(np.corrcoef(first, second)[0, 1]) < 0.02
    assert np.bincount(order_a[:8000] % 16).max() < 600


def test_assigns_every_row_a_slot_regardless_of_input_order_and_partitioning(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, "the same") for n in range(-20, 80)),
        (100, "long " * 10**6),
    ]
    plan, sharded_df = shuffle_into_shards(documents(spark, rows), n_shards=7, seed=3)
    actual = sharded_df.collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(rows)
    assert {row.label for row in actual} == {"extra"}
    assert_shards_balanced_and_contiguous(actual, 7)
    doc_ids = [row.doc_id for row in sorted(actual, key=lambda row: row.row_number)]
    assert doc_ids == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert all(
        plan.row_numbers(row.shard, [row.slot]) == row.row_number for row in actual
    )
    assert Counter(row.shard for row in actual) == {
        n: plan.shard_size(n) for n in range(7)
    }

    _, rerun_df = shuffle_into_shards(
        documents(spark, rows[::-1], partitions=1), 7, seed=3
    )
    assert sort_rows(rerun_df.collect()) == sort_rows(actual)
    assert_shards_balanced_and_contiguous(
        ShardPlan(plan.n_rows, 200, seed=4).place(sharded_df).collect(), 200
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark, many_slices):
    docs_df = documents(spark, [(1, "copy")] * 3000 + [(n, None) for n in range(3000)])
    _, sharded_df = shuffle_into_shards(
        docs_df.withColumn("a.map", create_map("doc_id", "text")), 4
    )
    actual = sharded_df.select(
        "shard", "slot", spark_partition_id().alias("task")
    ).collect()
    assert_shards_balanced_and_contiguous(actual, 4)
    assert max(Counter(row.task for row in actual).values()) < 1500


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    plan, sharded_df = shuffle_into_shards(
        documents(spark, [(n, str(n)) for n in range(50)]), 2
    )
    plan.write(sharded_df, str(tmp_path / "epoch"), rows_per_file=10)
    files = sorted((tmp_path / "epoch" / "shard=1").glob("*.parquet"))
    slots = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in files]
    assert slots == [list(range(start, min(start + 10, 25))) for start in (0, 10, 20)]


def test_empty_input(spark):
    assert shuffle_into_shards(documents(spark, []), 3)[1].isEmpty()


def test_report_matches_reference_on_recorded_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    texts_by_id = dict(
        queries.table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    actual = queries.shuffled_shards(spark, corpus_dir).collect()
    assert_shards_balanced_and_contiguous(actual, 16)
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text in texts_by_id.items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    ]
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)
