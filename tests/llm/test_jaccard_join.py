from itertools import combinations

from pyspark.sql.functions import xxhash64

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, sort_rows
from tests.llm.test_near_duplicates import (
    apply_random_edits,
    make_numbered_words,
    shingles,
)
from ticksieve.llm import near_duplicates
from ticksieve.llm.jaccard_join import jaccard_join


def index(set_a: set, set_b: set) -> float:
    return len(set_a & set_b) / max(len(set_a | set_b), 1)


def test_links_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TEXTS_PER_TILE", 8)
    texts = [
        *(
            apply_random_edits(generate_text(2, 150), seed, seed % 7)
            for seed in range(40)
        ),
        *(f"{generate_text(100 + n, n)} {generate_text(1, 60)}" for n in range(20)),
        # Sets of 480 and 640 shingles just meet the threshold across two bands; 479 and 640 miss it.
        *(make_numbered_words(6000, 6004 + size) for size in (479, 640)),
        *(make_numbered_words(7000, 7004 + size) for size in (480, 640)),
        # Both texts fall into the same two bands.
        *(
            apply_random_edits(make_numbered_words(8000, 8860), seed, 10)
            for seed in range(2)
        ),
        *("Short text", "short\tTEXT", "short text too", "", ""),
        *[generate_text(4, 70)] * 30,
        apply_random_edits(generate_text(4, 70), 0, 1),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = documents(spark, rows)
    shingle_sets = {text or "": shingles(text) for _, text in rows}
    similarities = {
        pair: index(*map(shingle_sets.get, pair))
        for pair in combinations(sorted(shingle_sets), 2)
    }
    expected_links = {
        frozenset(pair): value for pair, value in similarities.items() if value >= 0.75
    }

    def get_class_id(text: str) -> int | None:
        return min(
            (n for n, other in rows if (other or "") == text and n is not None),
            default=None,
        )

    def count_links(text: str) -> int:
        all_texts = [other or "" for _, other in rows]
        n_matches = sum(
            other == text or frozenset((other, text)) in expected_links
            for other in all_texts
        )
        return n_matches - 1 if shingle_sets[text] else 0

    members_df, links_df = jaccard_join(docs)
    assert sort_rows(members_df.drop("text_hash").collect()) == sort_rows(
        (
            n,
            len(shingle_sets[text or ""]),
            get_class_id(text or ""),
            count_links(text or ""),
        )
        for n, text in rows
    )
    text_by_hash = dict(
        docs.dropna(subset="text").select(xxhash64("text"), "text").collect()
    )
    actual_links = [
        (text_by_hash[row.text_hash_a], text_by_hash[row.text_hash_b], row)
        for row in links_df.collect()
    ]
    assert len(actual_links) == len(expected_links) > 100
    assert {
        frozenset((a, b)): row.jaccard for a, b, row in actual_links
    } == expected_links
    assert all(
        (row.class_a, row.class_b) == (get_class_id(a), get_class_id(b))
        for a, b, row in actual_links
    )


def test_empty_input_returns_no_members_or_links(spark):
    assert all(df.isEmpty() for df in jaccard_join(documents(spark, [])))
