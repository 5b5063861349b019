import hashlib
import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, sort_rows
from ticksieve.llm import positional_index, queries
from ticksieve.llm.decontamination import search_contamination, find_contamination
from ticksieve.llm.positional_index import Phrases, PositionalIndex


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return sort_rows(results)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def collect_contamination(contamination_df) -> list[tuple]:
    return sort_rows(
        contamination_df.select("doc_id", "n_words", "n_hit", "items").collect()
    )


def test_hits_match_brute_force_search(spark):
    item = generate_text(1, 30)
    words = item.split()
    items = [(2, item), (10, item), (3, "One"), (4, None), (5, "?!"), (2, "x y")]
    items.append((None, generate_text(2, 12)))
    texts = [
        f"{generate_text(3, 20)} {item.upper()} {generate_text(4, 20)}",
        " ".join(words[:9]),
        " ".join(words[9:18]),
        "-".join(words[5:15]),
        generate_text(2, 12),
        "x y x x y",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_contamination(result_df) == brute_force_contamination(rows, items)
    assert sort_rows(result_df.where("doc_id = 5").first().spans) == [(0, 2), (3, 5)]


@pytest.mark.parametrize(("pass_bytes", "passes"), [(1000, 1), (70, 2)])
def test_stored_index_is_scanned_once_per_batch_of_blocks(
    spark, tmp_path, pass_bytes, passes
):
    rng = random.Random(0)

    def generate_rows(count: int, max_words: int) -> list[tuple]:
        lengths = [rng.randint(0, max_words) for _ in range(count)]
        return [
            (n, " ".join(rng.choices("abcd", k=length)))
            for n, length in enumerate(lengths)
        ]

    rows = generate_rows(80, 25)
    items = generate_rows(12, 9)
    PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), shard_bytes=200
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    spy = patch.object(
        PositionalIndex, "search", autospec=True, side_effect=PositionalIndex.search
    )
    with spy as mock_search:
        result_df = search_contamination(
            index, make_benchmark_df(spark, items), 4, 0, 20, pass_bytes
        )
    assert mock_search.call_count == passes
    assert sum(len(call.args[1]) for call in mock_search.call_args_list) > 3
    assert collect_contamination(result_df) == brute_force_contamination(
        rows, items, window=4
    )


def test_proximity_search_allows_slop_but_not_across_documents(spark, tmp_path):
    texts = [
        "red green blue",
        "red green and blue",
        "red green a b c blue",
        "red green",
        "blue",
    ]
    index = PositionalIndex.build(
        documents(spark, enumerate(texts), 1), str(tmp_path / "index")
    )
    phrases = Phrases.windows([7], ["Red, green, blue"], 3)

    def find_matches(slop: int) -> list[tuple]:
        matches_df = index.search([phrases], slop).join(
            index.documents(), ["shard", "slot"]
        )
        return sort_rows(matches_df.select("doc_id", "start", "end").collect())

    assert find_matches(0) == [(0, 0, 3)]
    assert find_matches(1) == [(0, 0, 3), (1, 0, 4)]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert collect_contamination(result_df) == [(1, 2, 0, []), (2, 0, 0, [])]


def test_benchmark_overlap_matches_brute_force_on_recorded_corpus(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    rows = queries.table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    items = (
        queries.table(spark, sf_dir, "benchmark").select("item_id", "text").collect()
    )
    expected = [
        (doc_id, n_words, n_hit, len(ids), digest.hexdigest(), n_hit > 0)
        for doc_id, n_words, n_hit, ids in brute_force_contamination(rows, items)
        for digest in [hashlib.sha256(",".join(ids).encode())]
    ]
    assert sort_rows(queries.benchmark_overlap(spark, sf_dir).collect()) == sort_rows(
        expected
    )


def test_chunked_shard_preserves_word_positions():
    texts = [
        "",
        "Alpha beta " * 250_000,
        " " * 3_000_000,
        "gamma, ALPHA",
        "beta delta " * 250_000,
    ]
    batch = pa.record_batch({"doc_id": range(5), "text_hash": range(5), "text": texts})
    postings, doc_metadata = positional_index._build_shard_rows(0, batch)
    words_per_doc = [re.findall("[a-z]+", text.lower()) for text in texts]
    all_words = np.array([word for words in words_per_doc for word in words])
    assert sorted(postings["term"].to_pylist()) == ["alpha", "beta", "delta", "gamma"]
    for term, positions in zip(
        postings["term"].to_pylist(), postings["positions"].to_pylist()
    ):
        assert np.array_equal(
            np.frombuffer(positions, "<i4"), np.flatnonzero(all_words == term)
        )
    assert [n_words for _, _, n_words in doc_metadata["documents"][0]] == list(
        map(len, words_per_doc)
    )
