"""Exact cosine nearest-neighbour search over sparse vectors, using a block-max inverted index."""

from dataclasses import dataclass

import numpy as np

from ticksieve.llm.words import lengths_to_offsets, concat_ranges, segment_sums

_BLOCK_SIZE = 256
# A posting list is long if its term is in more than this fraction of examples, up to _MAX_LONG_LISTS lists.
_LONG_POSTINGS_FRACTION = 0.02
_MAX_LONG_LISTS = 768
_MAX_SCORES_PER_CHUNK = 2**20
# Similarities are quantized with this scale, so that floating-point summation order can't break a tie.
_SCORE_SCALE = 10**10


@dataclass(frozen=True)
class Vectors:
    """CSR sparse vectors: vector ``i``'s distinct ``terms`` and positive ``weights`` start at ``bounds[i]``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def squares(self) -> np.ndarray:
        """Return the squared L2 norm of each vector."""
        return segment_sums(self.weights**2, self.bounds)

    def take(self, indices: np.ndarray) -> "Vectors":
        sizes = np.diff(self.bounds)[indices]
        entries = concat_ranges(self.bounds[indices], sizes)
        return Vectors(
            self.terms[entries], self.weights[entries], lengths_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> "Vectors":
        """Return the same vectors with only the entries selected by ``mask``."""
        return Vectors(
            self.terms[mask], self.weights[mask], lengths_to_offsets(mask)[self.bounds]
        )

    def units(self) -> "Vectors":
        norms = np.sqrt(self.squares())
        return Vectors(self.terms, self.weights / norms[self.owners()], self.bounds)


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index whose long posting lists are split into blocks of examples.

    A search scans its short posting lists in full. A block's maximum weights bound what the long
    lists can add to the score of any example in it. The block with the highest upper bound is scored
    first, then only those whose bound reaches the current k-th best score (Ding and Suel, 2011).
    """

    # Each term's posting list of example positions and weights; empty for terms with long lists.
    short_lists: Vectors
    # Each term's row in ``blocks`` and ``maxima``, or -1 if its posting list is short.
    long_rows: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    # The original example id at each position.
    numbers: np.ndarray

    @classmethod
    def build(cls, examples: Vectors, n_terms: int) -> "BlockMaxIndex":
        """Index all terms of ``examples``. Term ids must be less than ``n_terms``."""
        example_ids = np.argsort(
            _find_dominant_terms(examples.units(), n_terms), kind="stable"
        )
        sorted_examples = examples.take(example_ids).units()
        terms = sorted_examples.terms
        positions = sorted_examples.owners()
        lengths = np.bincount(terms, minlength=n_terms)
        long_terms = np.argsort(-lengths, kind="stable")[:_MAX_LONG_LISTS]
        long_terms = long_terms[
            lengths[long_terms] > _LONG_POSTINGS_FRACTION * len(examples)
        ]
        long_rows = np.full(n_terms, -1, np.int32)
        long_rows[long_terms], lengths[long_terms] = np.arange(len(long_terms)), 0
        is_long = long_rows[terms] >= 0
        blocks = np.zeros(
            (max(-(-len(examples) // _BLOCK_SIZE), 1), len(long_terms), _BLOCK_SIZE)
        )
        block, column = np.divmod(positions[is_long], _BLOCK_SIZE)
        blocks[block, long_rows[terms[is_long]], column] = sorted_examples.weights[
            is_long
        ]
        short_entries = np.flatnonzero(~is_long)[
            np.argsort(terms[~is_long], kind="stable")
        ]
        return cls(
            Vectors(
                positions[short_entries].astype(np.int32),
                sorted_examples.weights[short_entries],
                lengths_to_offsets(lengths),
            ),
            long_rows,
            blocks,
            blocks.max(axis=2).T,
            np.append(
                example_ids, np.arange(len(example_ids), len(blocks) * _BLOCK_SIZE)
            ),
        )

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` example ids and cosine similarities: best first, ties by id.

        If fewer than ``k`` examples share a term with a query, the rest of its row has similarity 0.
        """
        n_positions = len(self.numbers)
        chunks = np.array_split(
            np.arange(len(queries)),
            len(queries) * n_positions // _MAX_SCORES_PER_CHUNK + 1,
        )
        top_k = np.vstack(
            [self._best(queries.take(chunk).units(), k) for chunk in chunks]
        )
        scaled_scores, reversed_ids = np.divmod(
            np.sort(top_k, axis=1)[:, ::-1], n_positions
        )
        return n_positions - 1 - reversed_ids, scaled_scores / _SCORE_SCALE

    def _best(self, queries: Vectors, k: int) -> np.ndarray:
        """Return each query's top ``k`` examples as integer keys that sort by score, then by id."""
        partial_scores = self._short_scores(queries).reshape(
            len(queries), len(self.blocks), _BLOCK_SIZE
        )
        long_entries = queries.where(self.long_rows[queries.terms] >= 0)
        weights = np.zeros((len(queries), len(self.maxima)))
        weights[long_entries.owners(), self.long_rows[long_entries.terms]] = (
            long_entries.weights
        )
        upper_bounds = (
            partial_scores.max(axis=2) + weights @ self.maxima
        ) * _SCORE_SCALE
        is_top_block = upper_bounds.argmax(axis=1)[:, None] == np.arange(
            len(self.blocks)
        )
        top_k = np.zeros((len(queries), k), np.int64)
        for is_candidate in (is_top_block, ~is_top_block & (upper_bounds > 0)):
            for block in range(len(self.blocks)):
                meets_threshold = upper_bounds[:, block] + 1 >= top_k[:, 0] // len(
                    self.numbers
                )
                rows = np.flatnonzero(is_candidate[:, block] & meets_threshold)
                block_keys = self._score(
                    block, weights[rows], partial_scores[rows, block]
                )
                top_k[rows] = np.partition(
                    np.hstack([top_k[rows], block_keys]), -k, axis=1
                )[:, -k:]
        return top_k

    def _short_scores(self, queries: Vectors) -> np.ndarray:
        starts = self.short_lists.bounds[queries.terms]
        lengths = self.short_lists.bounds[queries.terms + 1] - starts
        postings = concat_ranges(starts, lengths)
        n_positions = len(self.numbers)
        flat_indices = (
            np.repeat(queries.owners() * n_positions, lengths)
            + self.short_lists.terms[postings]
        )
        products = (
            np.repeat(queries.weights, lengths) * self.short_lists.weights[postings]
        )
        return np.bincount(flat_indices, products, len(queries) * n_positions)

    def _score(
        self, block: int, weights: np.ndarray, partial_scores: np.ndarray
    ) -> np.ndarray:
        scaled_scores = np.rint(
            (partial_scores + weights @ self.blocks[block]) * _SCORE_SCALE
        ).astype(np.int64)
        example_ids = self.numbers[block * _BLOCK_SIZE : (block + 1) * _BLOCK_SIZE]
        return scaled_scores * len(self.numbers) + (len(self.numbers) - 1 - example_ids)


def _find_dominant_terms(unit_vectors: Vectors, n_terms: int) -> np.ndarray:
    """Return the term contributing most to each example's similarity to the others. Sorting by it tightens the bounds."""
    contributions = (
        unit_vectors.weights
        * np.bincount(unit_vectors.terms, unit_vectors.weights, n_terms)[
            unit_vectors.terms
        ]
    )
    ascending_order = np.argsort(contributions, kind="stable")
    dominant_terms = np.zeros(len(unit_vectors), np.int64)
    dominant_terms[unit_vectors.owners()[ascending_order]] = unit_vectors.terms[
        ascending_order
    ]
    return dominant_terms
