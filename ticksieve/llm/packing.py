"""Best-fit decreasing vector bin packing of token pieces into training sequences.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths of its pieces. Each piece, longest first, is assigned to the best-fitting sequence
with enough capacity in all three. Spark hash-partitions the pieces into shards of bounded size, so
that every shard follows the corpus's length distribution, and packs the shards in parallel.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ticksieve.llm.scratch import materialize
from ticksieve.llm.tasks import Columns, map_groups

RESIDUAL_NORM = "residual_norm"
DOT_PRODUCT = "dot_product"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence. ``attention`` defaults to the cost of a full-length piece."""

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], np.int64
        )


@dataclass(frozen=True)
class BestFit:
    """Strategy for choosing among the sequences with enough capacity for a piece.

    Demand and remaining capacity are normalized by the limits, and ``weights`` scales each of the
    three dimensions. ``RESIDUAL_NORM`` minimizes the norm of the remaining capacity;
    ``DOT_PRODUCT`` maximizes its dot product with the piece's demand. Ties go to the sequence that
    was opened first.
    """

    limits: SequenceLimits = SequenceLimits()
    rule: str = RESIDUAL_NORM
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if self.rule not in (RESIDUAL_NORM, DOT_PRODUCT):
            raise ValueError(f"unknown rule {self.rule!r}")

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based sequence index and the offset within it for each of ``lengths``."""
        capacity = self.limits.vector()
        demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
        if (demands > capacity).any():
            raise ValueError(
                f"a piece of {lengths.max()} tokens fits no sequence of {self.limits}"
            )
        scale = np.array(self.weights) / capacity.astype(float) ** 2
        sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
        remaining = np.zeros((3, len(lengths)), np.int64)
        n_sequences = 0
        for piece_index in np.argsort(-lengths, kind="stable"):
            demand = demands[piece_index]
            candidates = np.flatnonzero(remaining[0, :n_sequences] >= demand[0])
            residual = remaining[:, candidates] - demand[:, None]
            if self.rule == RESIDUAL_NORM:
                costs = scale @ residual.astype(float) ** 2
            else:
                costs = -(scale * demand) @ remaining[:, candidates]
            costs[(residual < 0).any(axis=0)] = np.inf
            if len(costs) and costs.min() < np.inf:
                selected = candidates[costs.argmin()]
            else:
                selected = n_sequences
                n_sequences = n_sequences + 1
                remaining[:, selected] = capacity
            sequence_indices[piece_index], offsets[piece_index] = (
                selected,
                capacity[0] - remaining[0, selected],
            )
            remaining[:, selected] -= demand
        return sequence_indices, offsets


def pack_pieces(
    pieces: DataFrame, strategy: BestFit = BestFit(), shard_pieces: int = 10_000
) -> DataFrame:
    """Pack ``pieces`` into sequences by their ``length``, adding ``sequence_id`` and ``offset``.

    Every row, including duplicates, is assigned exactly once, and sequences have no gaps. Other
    columns are passed through; existing ``sequence_id`` and ``offset`` columns are replaced. A null
    length counts as 0, and a piece that exceeds a limit on its own raises an error. Each shard has
    about ``shard_pieces`` pieces and leaves its last sequence partly empty. Empty input gives an
    empty result.
    """
    nested = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        coalesce(col("length").cast("long"), lit(0)).alias("length"),
        monotonically_increasing_id().alias("serial"),
    )
    # Materialize so that the generated ids are stable across task retries.
    with_ids = materialize(nested, "pieces")
    is_full = col("length") == strategy.limits.tokens
    if strategy.limits.vector()[2] < strategy.limits.tokens**2:
        is_full = lit(False)
    partial_pieces = with_ids.where(~is_full)
    n_shards = max(1, math.ceil(partial_pieces.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by("serial")
        sequence_indices, offsets = strategy.place(shard["length"].to_numpy())
        # Use the ``serial`` of one of its pieces as each sequence's globally unique id.
        _, first_piece_indices = np.unique(sequence_indices, return_index=True)
        sequence_ids = shard["serial"].to_numpy()[first_piece_indices]
        return {
            "row": shard["row"],
            "sequence_id": sequence_ids[sequence_indices],
            "offset": offsets,
        }

    sharded = partial_pieces.withColumn(
        "shard", pmod(xxhash64("serial"), lit(n_shards))
    )
    schema = (
        f"{StructType([with_ids.schema['row']]).toDDL()}, sequence_id long, offset long"
    )
    packed = map_groups(sharded, "shard", pack_shard, schema)
    full_pieces = with_ids.where(is_full).select("row", "serial", lit(0).cast("long"))
    return packed.union(full_pieces).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into one row per sequence.

    Each row has the sequence's concatenated token ``ids`` and the ``offsets`` of its pieces.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
        )
    )
