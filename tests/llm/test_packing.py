import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, sort_rows
from ticksieve.llm.packing import (
    DOT_PRODUCT,
    RESIDUAL_NORM,
    BestFit,
    SequenceLimits,
    pack_pieces,
    assemble_sequences,
)
from ticksieve.llm.queries import build_packing_plan
from ticksieve.llm.token_pieces import (
    CachingEncoder,
    default_tokenizer,
    tokenize_into_pieces,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(default_tokenizer())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("as'1. \n\t\ré \u0085 漢😀\x1f", max_size=20), max_size=4))
def test_chunked_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_packing_places_each_piece_once_and_nearly_fills_sequences(spark, ids_of):
    boundary_rows = [(700, " a" * 2047), (701, " a" * 2048)]
    rows = [
        *((n, generate_text(n, 5 + 3 * n)) for n in range(200)),
        *boundary_rows,
        *make_edge_case_rows(),
    ]
    placements = build_packing_plan(documents(spark, rows)).collect()

    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*ids_of(text), 0], "<u4")
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 2048 + 1, len(token_ids) + 1, 2048),
        ]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    assert sort_rows(row[:5] for row in placements) == sort_rows(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 2


@given(
    st.lists(st.integers(0, 9), max_size=40),
    st.sampled_from([RESIDUAL_NORM, DOT_PRODUCT]),
)
def test_best_fit_respects_token_document_and_attention_limits(lengths, heuristic):
    lengths = np.array(lengths, np.int64)
    sequence_ids, _ = BestFit(
        SequenceLimits(tokens=16, documents=3, attention=100), heuristic
    ).place(lengths)
    for piece_lengths in (
        lengths[sequence_ids == sequence_id] for sequence_id in set(sequence_ids)
    ):
        assert (
            piece_lengths.sum() <= 16
            and len(piece_lengths) <= 3
            and (piece_lengths**2).sum() <= 100
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 32), max_size=60),
    st.sampled_from([RESIDUAL_NORM, DOT_PRODUCT]),
)
def test_best_fit_matches_brute_force_search(lengths, heuristic):
    limits, weights = (64, 4, 1024), (1.0, 0.5, 0.25)

    def placement_cost(residual: list[int], demand: tuple) -> float:
        normalized = [
            (r / limit, d / limit) for r, d, limit in zip(residual, demand, limits)
        ]
        terms = [
            (r - d) ** 2 if heuristic == RESIDUAL_NORM else -r * d
            for r, d in normalized
        ]
        return sum(weight * term for weight, term in zip(weights, terms))

    residuals, expected = [], [None] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        demand = (lengths[piece], 1, lengths[piece] ** 2)
        candidates = [
            n
            for n, residual in enumerate(residuals)
            if all(map(int.__ge__, residual, demand))
        ]
        sequence_id = min(
            candidates,
            key=lambda n: placement_cost(residuals[n], demand),
            default=len(residuals),
        )
        residuals += [limits] * (sequence_id == len(residuals))
        expected[piece] = sequence_id, limits[0] - residuals[sequence_id][0]
        residuals[sequence_id] = [
            available - used for available, used in zip(residuals[sequence_id], demand)
        ]
    placements = BestFit(SequenceLimits(*limits), heuristic, weights).place(
        np.array(lengths, np.int64)
    )
    assert list(zip(*placements)) == expected


def test_heuristics_select_tightest_or_best_aligned_sequence():
    lengths = np.array([8, 6, 2])
    assert BestFit(SequenceLimits(10), RESIDUAL_NORM).place(lengths)[0].tolist() == [
        0,
        1,
        0,
    ]
    assert BestFit(SequenceLimits(10), DOT_PRODUCT).place(lengths)[0].tolist() == [
        0,
        1,
        1,
    ]
    with pytest.raises(ValueError, match="fits no sequence"):
        BestFit(SequenceLimits(10, attention=50)).place(lengths)


def test_assembled_sequences_preserve_token_ids_across_shards(spark, ids_of):
    rows = [(1, "the same row")] * 30 + [(n, generate_text(n, n)) for n in range(2, 30)]
    pieces_df = tokenize_into_pieces(documents(spark, rows), max_tokens=32)
    packed_df = pack_pieces(
        pieces_df, BestFit(SequenceLimits(32, documents=4)), shard_pieces=10
    )
    sequences = assemble_sequences(packed_df).collect()
    assert all(len(row.offsets) <= 4 and len(row.ids) <= 4 * 32 for row in sequences)
    actual_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert sorted(actual_ids) == sorted(
        token_id for _, text in rows for token_id in [*ids_of(text), 0]
    )


def test_empty_input(spark):
    assert build_packing_plan(documents(spark, [])).isEmpty()
