"""Shingle sets and their parity sketches.

Each shingle is XORed into one sketch bucket, selected by its hash. Shingles common to two sets
cancel out, and every other shingle changes one bucket, so the Hamming distance between two sketches
is a lower bound on the size of the sets' symmetric difference. Two variants are used:

- *segment* sketch: each bucket is a 64-bit word that takes the full shingle hash. Sets that differ
  in at most ``d`` shingles agree on one of any ``d + 1`` segments, so segments serve as join keys;
- *bit* sketch: each bucket is one bit. It is small enough to send with every candidate pair.

Only sketches of equal width are comparable, so sets are grouped into size bands, one per width.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ticksieve.llm.words import (
    WHITESPACE_LOWERCASE_TABLE,
    run_starts,
    mix64,
    split_words,
)

_FIRST_BAND_BITS = 9


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for texts to match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text.

        A non-empty text shorter than the shingle size produces a single shingle.
        """
        words = split_words(texts, WHITESPACE_LOWERCASE_TABLE)
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Zero-pad each text so that shingles do not cross text boundaries.
        padding = self.words - 1
        padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.owners()] = hashes[
            words.codes
        ]
        factors = mix64(np.arange(1, self.words + 1, dtype=np.uint64)) | np.uint64(1)
        end = len(padded) - padding
        shingles = mix64(
            sum(padded[i : end + i] * factor for i, factor in enumerate(factors))
        )
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        for start, count in zip(starts.tolist(), counts.tolist()):
            sorted_shingles = np.sort(shingles[start : start + count])
            yield sorted_shingles[run_starts(sorted_shingles)]

    def links(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return whether the intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * union_size

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Return ``(band, max_difference)`` for each size band in which a set is compared.

        A pair is compared in the band of its larger set, so a set is assigned to its own band,
        which is listed first, and to the bands of any larger sets it could match.
        """
        if size == 0:
            return []
        max_size = size * 100 // self.percent
        return [
            (
                band,
                self.max_difference(
                    size, min(max_size, 1 << (_FIRST_BAND_BITS + band))
                ),
            )
            for band in range(_band_for_size(size), _band_for_size(max_size) + 1)
        ]

    def max_difference(self, size: int, other_size: int) -> int:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def segment_keys(
        self, shingles: np.ndarray, band: int, max_difference: int
    ) -> np.ndarray:
        """Return a join key for each non-empty segment, derived from its band, index and value.

        A set with too few non-empty segments for the pigeonhole principle could match a set that
        shares none of them. The other set would also have too few, so both get a fallback key.
        """
        # Two shingles per segment at the band's maximum size, and fewer for low thresholds.
        bits = _FIRST_BAND_BITS + band - 1 + (0 if self.percent >= 70 else 2)
        segment_ids = shingles >> np.uint64(64 - bits)
        starts = run_starts(segment_ids)
        keys = np.bitwise_xor.reduceat(shingles, starts) + segment_ids[starts]
        if len(keys) <= max_difference:
            keys = np.append(keys, np.uint64(0))
        return mix64(keys ^ np.uint64(band)).view(np.int64)


def intersection_and_union_sizes(left: pa.Buffer, right: pa.Buffer) -> tuple[int, int]:
    """Return the intersection and union sizes of two ``shingle_sets`` results, given as bytes."""
    merged = np.concatenate(
        [np.frombuffer(buffer, np.uint64) for buffer in (left, right)]
    )
    merged.sort(kind="stable")
    intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return intersection_size, len(merged) - intersection_size


def bit_sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """Return a set's parity bits as 64-bit words: two bits per shingle at the band's max size."""
    width = 2 << (_FIRST_BAND_BITS + band)
    bucket_counts = np.bincount(
        (shingles % np.uint64(width)).astype(np.int64), minlength=width
    )
    return np.packbits(bucket_counts & 1).view(np.int64)


def _band_for_size(size: int) -> int:
    return max((size - 1).bit_length() - _FIRST_BAND_BITS, 0)
