import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ticksieve.llm.tasks import split_batches
from ticksieve.llm.words import (
    ALPHANUMERIC_LOWERCASE_TABLE,
    WHITESPACE_TABLE,
    split_words,
)

TEXTS = st.lists(st.text("aAb1 \t\n\x0b.É 😀\x00", max_size=12), max_size=6)


def tokenize_to_lists(texts: pa.Array, translation_table: bytes) -> list[list[str]]:
    words = split_words(texts, translation_table)
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_split_words_matches_reference_regexes(texts, arrow_type):
    sliced = pa.array(["before", *texts], arrow_type).slice(1)
    assert tokenize_to_lists(sliced, WHITESPACE_TABLE) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    ascii_lowercased = [text.encode().lower().decode() for text in texts]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        for text in ascii_lowercased
    ]
    assert tokenize_to_lists(sliced, ALPHANUMERIC_LOWERCASE_TABLE) == expected


@given(TEXTS)
def test_split_batches_limits_size_without_splitting_texts(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        chunk["text"].to_pylist() for chunk in split_batches([batch], max_bytes=10)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= 10 for chunk in chunks
    )
