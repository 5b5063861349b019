"""Per-document text statistics: word, symbol, line and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from ticksieve.llm.documents import select_texts
from ticksieve.llm.tasks import Columns, map_texts
from ticksieve.llm.words import (
    WHITESPACE_TABLE,
    TokenizedBatch,
    factorize,
    segment_sums,
    split_words,
    text_bytes,
)

# Byte values counted within words. Each UTF-8 code point has exactly one non-continuation byte.
_COUNTED_BYTES = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_marks": b"!?",
}
# Letters, optionally in quotes or brackets, followed by at most one punctuation mark.
_PLAIN_WORD = (
    r"""^["'(\[«“„¿¡]*[\pL\pM]+(?:['’-][\pL\pM]+)*["')\]»”]*[.,;:!?]?["')»”]*$"""
)
_SENTENCE_END = r"""[\pL\pN)][.!?。]["')»”]*[ \t\r]*$"""

COUNT_COLUMNS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_plain_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_sentence_lines",
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``COUNT_COLUMNS`` for each full text.

    All counts are zero for an empty text. Words are split on ASCII whitespace. ``n_repeat_words``
    counts the words covered by any trigram that occurs more than once in the text. Lines are split
    on line feeds, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line, and ``n_sentence_lines`` counts lines that end a sentence.
    """
    return map_texts(
        select_texts(docs), _count, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )


def safe_ratio(numerator_col: str, denominator_col: str) -> Column:
    """Divide one count column by another, treating a zero denominator as one so 0 / 0 is zero."""
    return col(numerator_col) / greatest(col(denominator_col), lit(1))


def _count(batch: pa.Array) -> Columns:
    words = split_words(batch, WHITESPACE_TABLE)
    vocab_bytes, offsets = text_bytes(words.vocabulary)
    counts = {
        name: words.total(
            segment_sums(
                np.isin(np.arange(256), list(byte_values))[vocab_bytes], offsets
            )
        )
        for name, byte_values in _COUNTED_BYTES.items()
    }
    doc_indices = words.owners()
    return {
        **counts,
        "n_words": words.counts,
        "n_plain_words": words.total(_regex_mask(words.vocabulary, _PLAIN_WORD)),
        "n_distinct_words": _count_distinct_per_text(
            doc_indices, words.codes, len(batch)
        ),
        "n_repeat_words": _count_repeated_words(words, doc_indices),
        **_count_lines(batch),
    }


def _count_repeated_words(words: TokenizedBatch, doc_indices: np.ndarray) -> np.ndarray:
    codes = words.codes.astype(np.int64)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    _, bigrams = factorize(
        (doc_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    _, trigrams = factorize(bigrams.astype(np.int64) * vocab_size + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(codes), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)


def _count_lines(batch: pa.Array) -> Columns:
    lines_per_doc = pc.split_pattern(batch, "\n")
    lines = lines_per_doc.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    is_nonblank = _regex_mask(lines.dictionary, r"[^\x20\x09-\x0D]")[codes]
    doc_indices = pc.list_parent_indices(lines_per_doc).to_numpy()[is_nonblank]
    codes = codes[is_nonblank]
    n_lines = np.bincount(doc_indices, minlength=len(batch))
    ends_sentence = _regex_mask(lines.dictionary, _SENTENCE_END)[codes]
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct_per_text(doc_indices, codes, len(batch)),
        "n_sentence_lines": np.bincount(
            doc_indices[ends_sentence], minlength=len(batch)
        ),
    }


def _count_distinct_per_text(
    doc_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(doc_indices.astype(np.int64) << 32 | codes)
    is_first = np.diff(pairs, prepend=-1) != 0
    return np.bincount(pairs[is_first] >> 32, minlength=n_texts)


def _regex_mask(values: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(values, pattern).to_numpy(zero_copy_only=False)
