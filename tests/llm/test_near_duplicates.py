import math
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, sort_rows
from ticksieve.llm import near_duplicates, queries, salting
from ticksieve.llm.components import connected_components
from ticksieve.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ticksieve.llm.parity_sketch import SimilarityConfig, bit_sketch
from ticksieve.llm.salting import Hubs, salted_join
from ticksieve.llm.scratch import workspace
from ticksieve.session import overridden


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(
    rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        intersection = len(shingle_sets[a] & shingle_sets[b])
        union = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection
        if (
            intersection
            and groups[a] != groups[b]
            and 100 * intersection >= similarity.percent * union
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    ids_by_group = defaultdict(list)
    for (doc_id, _), group in zip(rows, groups):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    return sort_rows(
        (doc_id, len(shingle_set), min(ids_by_group[group], default=None))
        for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups)
    )


def collect_duplicate_groups(
    spark, rows, similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    groups_df = find_near_duplicate_groups(documents(spark, rows), similarity)
    return sort_rows(groups_df.drop("text_hash").collect())


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def test_groups_match_brute_force(spark):
    passage = generate_text(1, 60)
    texts = [
        *(
            apply_random_edits(generate_text(2, 150), seed, seed % 7)
            for seed in range(60)
        ),
        *(
            apply_random_edits(generate_text(3, 520), seed, seed)[: 4200 - 40 * seed]
            for seed in range(20)
        ),
        *(f"{generate_text(100 + n, n)} {passage}" for n in range(40)),
        # A transitive chain in which only adjacent texts meet the similarity threshold.
        *(make_numbered_words(1000 + 10 * n, 1100 + 10 * n) for n in range(25)),
        # Sets of 384 and 512 shingles just meet the threshold, as do 480 and 640 across two bands.
        *(make_numbered_words(5000, 5004 + size) for size in (384, 512)),
        *(make_numbered_words(6000, 6004 + size) for size in (479, 640)),
        *(make_numbered_words(7000, 7004 + size) for size in (480, 640)),
        *("Short text", "short\tTEXT", "short text too", "É", "é", "", ""),
        *[generate_text(4, 70)] * 50,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert collect_duplicate_groups(spark, rows) == brute_force_groups(rows)


def test_texts_not_matched_to_a_leader_are_still_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PAIRS_PER_POSTING", 10**9)
    monkeypatch.setattr(near_duplicates, "_TEXTS_PER_TILE", 4)
    monkeypatch.setattr(near_duplicates, "_MAX_OUTSIDERS", 6)
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices("abcdefg", k=rng.randint(1, 14)))) for n in range(150)
    ]
    similarity = SimilarityConfig(words=2, percent=50)
    assert collect_duplicate_groups(spark, rows, similarity) == brute_force_groups(
        rows, similarity
    )


def test_templated_pages_produce_few_candidate_pairs(spark, monkeypatch):
    def make_page(seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(
            f"w{n}" if n % 10 else f"w{n}-{rng.randrange(2)}" for n in range(400)
        )

    def spy_verify(pairs_df, *args):
        pairs_df = pairs_df.checkpoint()
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    candidate_counts = []
    original_verify = near_duplicates._verify
    rows = [(n, make_page(n)) for n in range(400)]
    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    assert collect_duplicate_groups(spark, rows) == brute_force_groups(rows)
    assert candidate_counts[-1] < 0.04 * math.comb(len(rows), 2)


def test_salted_join_spreads_skewed_key_across_tasks(spark, many_slices):
    skewed_df = spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").count().checkpoint(), "key", "count"
        )
        actual = joined_df.selectExpr("id", "spark_partition_id() AS task").collect()
    assert sorted(row.id for row in actual) == list(range(20_000))
    assert np.bincount([row.task for row in actual]).max() < 8000


def test_hub_join_spreads_high_degree_node_across_tasks(spark, many_slices):
    edges_df = spark.range(1, 20_001).selectExpr(
        "id AS a", "IF(id % 2 = 0, 0, -id) AS b"
    )
    names_df = spark.range(-100, 1).selectExpr("id AS b", "string(id) AS name")
    hubs = Hubs.of(edges_df, "a", "b")
    assert hubs.salts == {0: 4}
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = hubs.join(edges_df, names_df, ["b"], "left")
        actual = joined_df.selectExpr(
            "b", "a", "name", "spark_partition_id() AS task"
        ).collect()
    expected = edges_df.join(names_df, "b", "left").collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)
    assert np.bincount([row.task for row in actual if row.b == 0]).max() < 8000


def test_salting_leaders_does_not_change_groups(spark, monkeypatch):
    def spy_hubs_of(edges_df, *endpoint_cols):
        recorded_hubs.append(original_hubs_of(edges_df, *endpoint_cols))
        return recorded_hubs[-1]

    recorded_hubs, original_hubs_of = [], Hubs.of
    monkeypatch.setattr(Hubs, "of", spy_hubs_of)
    monkeypatch.setattr(salting, "_share_of_a_task", lambda df, total: 5)
    rows = [
        (seed, apply_random_edits(generate_text(2, 150), seed, seed % 7))
        for seed in range(60)
    ]
    assert collect_duplicate_groups(spark, rows) == brute_force_groups(rows)
    assert any(hubs.salts for hubs in recorded_hubs)


@given(st.integers(0, 10**13), st.integers(1, 100_000))
def test_prefilter_task_size_is_bounded_for_any_corpus_size(n_keys, n_partitions):
    n_buckets, n_tasks = near_duplicates._plan_buckets_and_tasks(n_keys, n_partitions)
    assert (
        n_keys <= n_buckets * near_duplicates._KEYS_PER_BUCKET
        and n_buckets <= n_tasks * 16
    )
    assert n_tasks >= min(n_buckets, n_partitions)


@given(st.integers(0, 60), st.integers(1, 700), st.integers(0, 60))
def test_sketch_distances_never_exceed_symmetric_difference(only_a, common, only_b):
    similarity = SimilarityConfig(words=1)
    texts = [
        make_numbered_words(0, only_a + common),
        make_numbered_words(only_a, only_a + common + only_b),
    ]
    a, b = similarity.shingle_sets(pa.array(texts))
    differing_bits = bit_sketch(a, 1) ^ bit_sketch(b, 1)
    assert np.unpackbits(differing_bits.view(np.uint8)).sum() <= only_a + only_b
    keys_a, keys_b = (
        set(similarity.segment_keys(shingle_set, 1, 0)) for shingle_set in (a, b)
    )
    assert len(keys_a - keys_b) <= only_a + only_b


def test_sets_with_too_few_nonempty_segments_share_a_key():
    skewed_sets = [
        np.arange(start, start + 20, dtype=np.uint64) * 977 for start in (1, 2)
    ]
    keys_a, keys_b = (
        set(SimilarityConfig().segment_keys(shingle_set, 0, 6))
        for shingle_set in skewed_sets
    )
    assert keys_a & keys_b


def test_connected_components_of_long_path_across_partitions(spark, many_slices):
    nodes = random.Random(0).sample(range(1000), 60)
    pairs = [*zip(nodes, nodes[1:]), (2000, 2001), (5000, 5000)]
    edges_df = spark.createDataFrame(pairs, "a long, b long")
    with workspace(spark, "test") as materialize:
        components = dict(
            connected_components(edges_df.repartition(7), materialize).collect()
        )
    assert components == {
        **{node: min(nodes) for node in nodes if node != min(nodes)},
        2001: 2000,
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 0, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
    ]
    docs = documents(spark, [*rows, (8, ""), (9, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8, 9]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert collect_duplicate_groups(spark, []) == []
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_duplicate_groups_match_brute_force_on_recorded_corpus(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    rows = queries.table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    assert sort_rows(
        queries.duplicate_groups(spark, sf_dir).collect()
    ) == brute_force_groups(rows)
