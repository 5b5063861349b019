"""Tokenize documents and split long ones into pieces that fit in a training sequence."""

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from ticksieve.llm.documents import sanitize_text
from ticksieve.llm.tasks import Columns, map_batches, split_batches, stage_cache
from ticksieve.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    make_string_array,
    text_bytes,
)

ID_BYTES = 4

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_LENGTH = 32
_CHUNKS_PER_CALL = 4096


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class CachingEncoder:
    """A tokenizer that caches the token ids of text chunks.

    Byte-level BPE never merges across the start of whitespace, so a text can be split there without
    changing its token ids. Most chunks recur, so caching avoids most of the work. Other tokenizer
    types receive each text as a single chunk. Special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._can_cut:
            is_boundary[1:-1] |= _word_end_mask(data)[:-1] & (
                (data[1:] == 0x20) | (data[1:] == 0x0A)
            )
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = make_string_array(data, chunk_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._ids(distinct_chunks), pa.binary())
        id_bytes, id_offsets = text_bytes(encoded.take(chunks.indices))
        return (
            id_bytes.view("<u4"),
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // ID_BYTES,
        )

    def _ids(self, chunks: list[str]) -> list[bytes]:
        token_ids = list(map(self._cache.get, chunks))
        miss_indices = [index for index, ids in enumerate(token_ids) if ids is None]
        for start in range(0, len(miss_indices), _CHUNKS_PER_CALL):
            batch_indices = miss_indices[start : start + _CHUNKS_PER_CALL]
            uncached_chunks = [chunks[index] for index in batch_indices]
            encodings = self._tokenizer.encode_batch_fast(
                uncached_chunks, add_special_tokens=False
            )
            for index, chunk, encoding in zip(
                batch_indices, uncached_chunks, encodings
            ):
                token_ids[index] = array("I", encoding.ids).tobytes()
                if (
                    len(chunk) <= _MAX_CACHED_LENGTH
                    and len(self._cache) < _MAX_CACHED_CHUNKS
                ):
                    self._cache[chunk] = token_ids[index]
        return token_ids


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the last byte of each character that is known not to be whitespace."""
    mask = (data > 0x20) & (data < 0x7F)
    mask[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return mask


def _get_encoder(path: str) -> CachingEncoder:
    cache = stage_cache()
    if path not in cache:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache[path] = CachingEncoder(path)
    return cache[path]


def tokenize_into_pieces(
    docs: DataFrame,
    max_tokens: int = 2048,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each document piece.

    ``eos_token_id`` is appended to every document, so a null or empty text gives one single-token
    piece. Only documents longer than ``max_tokens`` are split: the remainder comes first, followed
    by full-length pieces. ``ids`` holds little-endian unsigned 32-bit integers. ``tokenizer_path``
    must point to a ``tokenizers`` library file that every executor can read.
    """
    path = tokenizer_path or default_tokenizer()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            ids, offsets = _get_encoder(path).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
            )
            starts = np.maximum(ends - max_tokens, 0)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": starts,
                "length": ends - starts,
                "ids": make_string_array(
                    ids, lengths_to_offsets(ends - starts) * ID_BYTES, pa.binary()
                ),
            }

    texts_df = docs.select(docs["doc_id"].cast("long"), sanitize_text().alias("text"))
    return map_batches(
        texts_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )
