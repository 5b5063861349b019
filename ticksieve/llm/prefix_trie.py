"""A trie of shared conversation prefixes, with the tokens saved by prefix sharing.

Each turn is hashed to a 128-bit id of its role and text, so texts are read once and are shuffled
only to break ties between turns. The ids are inserted into a burst trie. Conversations are split
into segments, each attached to the node reached by the preceding segments, so row size stays
bounded regardless of conversation length.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    md5,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from ticksieve.llm.burst_trie import NODE_COLUMNS, TURN_ID_BYTES, Trie, build_burst_trie
from ticksieve.llm.documents import sanitize_text
from ticksieve.llm.numbering import add_row_numbers
from ticksieve.llm.scratch import Materializer, materialize, workspace
from ticksieve.llm.tasks import Columns, map_batches
from ticksieve.operators.joins import Lookup, shuffle_partitions

SEGMENT_TURNS = 512
# Container capacity defaults to a quarter of an average task's turns, clamped to these bounds.
_CAPACITIES = (256, 2**17)
_IDS_PER_CHUNK = 4096
_NODE_KEY = ["conv_id", "depth"]


def build_prefix_trie(turns: DataFrame, tokens: Column | None = None) -> Trie:
    """Build the prefix trie of ``turns`` (columns ``conv_id``, ``turn``, ``role`` and ``text``).

    Each distinct prefix of turns is a node, starting with the root at ``depth`` 0, and its members
    are the conversations with that prefix. ``nodes`` contains the smallest member as ``conv_id``,
    the parent's ``conv_id``, ``n_convs``, ``n_children``, and the subtree totals ``n_leaves`` and
    ``saved_tokens`` (the tokens skipped if each node's turn is processed only once). Empty input
    produces no nodes. See ``number_turns`` for how nulls and duplicate rows are handled.
    """
    return build_trie_from_numbered_turns(number_turns(turns, tokens))


def number_turns(turns: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``position``, ``turn_id`` and ``tokens``.

    Turns are ordered by ``turn`` (nulls first), then by role and text; duplicate rows count as
    separate turns. A null role or text is treated as empty, and texts are compared in full. Rows
    with a null ``conv_id`` are dropped, and other columns are ignored. The ``tokens`` expression
    must depend only on role and text; it defaults to the text's length in UTF-8 bytes.
    """
    role = sanitize_text("role")
    text = sanitize_text()
    normalized_df = turns.select(
        col("conv_id").cast("long"),
        "turn",
        struct(role.alias("role"), text.alias("text")).alias("said"),
        (octet_length(text) if tokens is None else tokens).cast("long").alias("tokens"),
    ).dropna(subset="conv_id")
    duplicate_keys_df = (
        normalized_df.groupBy("conv_id", "turn").count().where("count > 1")
    )
    digest = sha2(concat_ws(":", F.length("said.role"), "said.role", "said.text"), 256)
    encoded_df = (
        Lookup(duplicate_keys_df, ["conv_id", "turn"])
        .join(normalized_df, "left")
        .select(
            "conv_id",
            "turn",
            when(isnotnull("count"), col("said")).alias("tie_break"),
            unhex(substring(digest, 1, 2 * TURN_ID_BYTES)).alias("turn_id"),
            coalesce("tokens", lit(0)).alias("tokens"),
        )
    )
    return add_row_numbers(
        encoded_df, ["conv_id"], "turn", "tie_break", "position"
    ).drop("turn")


def build_trie_from_numbered_turns(
    turns: DataFrame, capacity: int | None = None, segment_turns: int = SEGMENT_TURNS
) -> Trie:
    """Build the prefix trie from a ``number_turns`` result, whose positions must have no gaps.

    A row at position 0 is a placeholder that registers a conversation which may have no turns.
    ``capacity`` and ``segment_turns`` are the maximum turns per container and per segment. They
    bound the work per task and do not affect the result.
    """
    with workspace(turns.sparkSession, "prefix-trie") as materializer:
        segments = materializer(_split_into_segments(turns, segment_turns))
        total_size, max_start = segments.agg(
            F.sum(size("sizes") + 1), F.max("start")
        ).first()
        if capacity is None:
            capacity = sorted(
                [*_CAPACITIES, (total_size or 0) // (4 * shuffle_partitions(turns))]
            )[1]
        if max_start:
            subtries = build_burst_trie(
                segments.where("start > 0"), capacity, materializer
            )
            segments = materializer(
                _with_descendant_totals(segments, subtries.nodes.where("depth = start"))
            )
        trie = build_burst_trie(segments, capacity, materializer)
        nodes = (
            _merge_boundary_nodes(trie.nodes, segment_turns, materializer)
            if max_start
            else trie.nodes
        )
        return Trie(
            materialize(nodes.select(*NODE_COLUMNS), "trie-nodes"),
            materialize(trie.ends, "trie-ends"),
        )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversation ids ending at each node.

    The ids are hashed in ascending order, joined by commas. For a skewed node, they are sorted and
    serialized in chunks across many tasks. SHA-256 cannot be parallelized, so a single task then
    streams those chunks through the hash.
    """
    members = array_join(sort_array(collect_list("member")).cast("array<string>"), ",")
    chunks = (
        trie.ends.groupBy(*_NODE_KEY, expr(f"member DIV {_IDS_PER_CHUNK} AS chunk"))
        .agg(members.cast("binary").alias("members"))
        .repartition(shuffle_partitions(trie.ends), *_NODE_KEY)
        .sortWithinPartitions(*_NODE_KEY, "chunk")
        .drop("chunk")
    )
    digests = map_batches(
        chunks, _digest_chunks, "conv_id long, depth long, ends_sha256 string"
    )
    empty_digest = {"ends_sha256": hashlib.sha256().hexdigest()}
    return trie.nodes.join(digests, _NODE_KEY, "left").fillna(empty_digest)


def _split_into_segments(turns: DataFrame, length: int) -> DataFrame:
    """Split conversations into segments for ``build_burst_trie``.

    A full segment is always followed by another segment, which may be empty.
    """
    position = col("position")
    segment_start = (
        greatest(position - 1, lit(0)) - greatest(position - 1, lit(0)) % length
    )
    starts = array_distinct(array(segment_start, position - position % length))
    turn = when(position > col("start"), struct(position, "turn_id", "tokens"))
    segments = (
        turns.withColumn("start", explode(starts))
        .groupBy("conv_id", "start")
        .agg(sort_array(collect_list(turn)).alias("own"))
        .select(
            "conv_id",
            "start",
            unhex(array_join(transform("own.turn_id", F.hex), "")).alias("turns"),
            col("own.tokens").alias("sizes"),
        )
    )
    window = Window.partitionBy("conv_id").orderBy("start")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hashes = (
        bit_xor(xxhash64(lit(salt), "start", "turns")).over(preceding)
        for salt in (0, 1)
    )
    return segments.withColumns(
        {
            "root": unhex(md5(concat_ws(":", "start", *prefix_hashes))),
            "goes_on": size("sizes") == length,
            **dict.fromkeys(("leaves", "saved"), lit(0).cast("long")),
        }
    )


def _with_descendant_totals(segments: DataFrame, roots: DataFrame) -> DataFrame:
    """Propagate each subtrie's totals to the earlier segments of its root's smallest member."""
    descending_window = Window.partitionBy("conv_id").orderBy(desc("start"))
    later_segments = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {"leaves": "n_leaves", "saved": "saved_tokens"}
    join_keys = ["conv_id", "start"]
    return (
        segments.join(roots.select(*join_keys, *totals.values()), join_keys, "left")
        .withColumns(
            {name: F.sum(total).over(later_segments) for name, total in totals.items()}
        )
        .select(segments.columns)
        .fillna(0, list(totals))
    )


def _merge_boundary_nodes(
    nodes: DataFrame, length: int, materializer: Materializer
) -> DataFrame:
    """Merge the two rows of each segment boundary node: one has its parent, one its children."""
    nodes = materializer(nodes)
    is_end = expr(f"depth = start + {length}")
    is_start = expr("depth = start AND start > 0")
    end_columns = ["parent_conv_id", "saved_tokens"]
    end_nodes = nodes.where(is_end).select(*_NODE_KEY, *end_columns)
    boundary_nodes = nodes.where(is_start).drop(*end_columns).join(end_nodes, _NODE_KEY)
    return nodes.where(~is_end & ~is_start).unionByName(boundary_nodes)


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, chunks in groupby(rows, key=lambda row: row[:2]):
            digest = hashlib.sha256(next(chunks)[2])
            for *_, members in chunks:
                digest.update(b"," + members)
            yield *node_key, digest.hexdigest()

    digests = iter_digests()
    while output_rows := list(islice(digests, _IDS_PER_CHUNK)):
        yield dict(zip((*_NODE_KEY, "ends_sha256"), zip(*output_rows)))
