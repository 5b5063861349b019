"""Vectorized tokenization of text batches, without creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = 0x20
_WHITESPACE = b" \t\n\v\f\r"


def make_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a byte table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256))
    if fold_case:
        table = table.lower()
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in table)


WHITESPACE_TABLE = make_translation_table(_WHITESPACE, fold_case=False)
WHITESPACE_LOWERCASE_TABLE = make_translation_table(_WHITESPACE, fold_case=True)
# The next two tables treat every non-ASCII character as part of a word.
ALPHANUMERIC_LOWERCASE_TABLE = make_translation_table(
    (b for b in range(128) if not chr(b).isalnum()), fold_case=True
)
LETTERS_LOWERCASE_TABLE = make_translation_table(
    (b for b in range(128) if not chr(b).isalpha()), fold_case=True
)


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, given per vocabulary entry, over the words of each text."""
        return segment_sums(vocab_values[self.codes], self.bounds)


def split_words(texts: pa.Array, table: bytes) -> TokenizedBatch:
    """Translate ``texts`` with ``table`` and split them into words on the resulting spaces."""
    data, offsets = text_bytes(texts)
    translated = data.tobytes().translate(table)
    is_word_byte = np.frombuffer(translated, np.uint8) != _SPACE
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = make_string_array(
        translated.replace(b" ", b""), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedBatch(
        words.indices.to_numpy(), words.dictionary, np.searchsorted(starts, offsets)
    )


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Return the buffer offset of each string or binary value, followed by the end offset."""
    if len(texts) == 0:
        return np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offset_bytes = np.frombuffer(texts.buffers()[1], np.uint8)
    width = 8 if is_large else 4
    sliced_bytes = offset_bytes[
        texts.offset * width : (texts.offset + len(texts) + 1) * width
    ]
    return sliced_bytes.view(np.int64 if is_large else np.int32).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their zero-based offsets."""
    offsets = text_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def make_string_array(
    data: object, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from a ``data`` buffer and value ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def make_list_array(values: object, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``. Empty segments sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    if is_nonempty.any():
        sums[is_nonempty] = np.add.reduceat(
            values, offsets[:-1][is_nonempty], dtype=dtype
        )
    return sums


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
