"""A burst trie (Heinz, Zobel and Williams, 2002) over a Spark table of sequences of turn ids.

Initially, one *container* holds all sequences under a root. A container too large for one task
*bursts*: its node becomes a *burst node* (``head`` in column names), and its sequences are split into
one container per next turn id. The remaining containers are partitioned into shards, sorted and built
into subtries. No task sees all of a burst node's members; its statistics are summed from the containers below.

A sequence is a row with a ``conv_id``, the id (``root``) and depth (``start``) of the node above it, its
``turns`` (concatenated ids), their ``sizes``, and a ``goes_on`` continuation flag. A continued sequence
does not end at a leaf, and carries the ``leaves`` and ``saved`` token counts it contributes further down.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    first,
    get,
    isnotnull,
    lead,
    least,
    lit,
    md5,
    size,
    substr,
    unhex,
    when,
)

from ticksieve.llm.scratch import Materializer
from ticksieve.llm.tasks import Columns, map_batches
from ticksieve.operators.joins import Lookup, shuffle_partitions, union_all

TURN_ID_BYTES = 16
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

# A subtrie's root node also stores the ``path`` through the burst nodes above it.
_SUBTRIE_SCHEMA = (
    f"{', '.join(f'{name} long' for name in NODE_COLUMNS)}, start long, ends array<long>,"
    " path struct<root: binary, turns: binary, sizes: array<long>>"
)
_NODES_PER_BATCH = 10_000
_TURNS_PER_CHUNK = 256


@dataclass(frozen=True)
class Trie:
    """The trie's ``nodes``, and ``ends``, which maps each sequence (``member``) to its terminal node.

    A node is identified by its smallest member, ``conv_id``, and its ``depth``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_burst_trie(sequences: DataFrame, capacity: int, keep: Materializer) -> Trie:
    """Build the tries under all roots, including each node's ``start``. ``capacity`` is in turns."""
    with_level = _add_burst_level(
        sequences, *_find_burst_nodes(sequences, capacity, keep)
    )
    ends_at_burst_node = col("level") > size("sizes")
    shards = (
        with_level.where(~ends_at_burst_node)
        .withColumn("container", _node_id(col("level")))
        .repartition(shuffle_partitions(sequences), "container")
        .sortWithinPartitions("container", "turns", "conv_id")
    )
    subtrie_nodes = keep(map_batches(shards, _build_shard_subtries, _SUBTRIE_SCHEMA))
    burst_node_sequences = keep(
        with_level.where(ends_at_burst_node).withColumn("head", _node_id(size("sizes")))
    )
    with_burst_parent = subtrie_nodes.select("*", "path.*").withColumn(
        "head", _node_id(size("sizes"))
    )
    burst_nodes = keep(
        _build_burst_nodes(
            with_burst_parent.where("path IS NOT NULL"), burst_node_sequences, keep
        )
    )
    conv_id_lookup = Lookup(
        burst_nodes.select("head", col("conv_id").alias("head_conv_id")), ["head"]
    )
    subtrie_roots = conv_id_lookup.join(with_burst_parent.where("path IS NOT NULL"))
    node_dfs = [
        burst_nodes,
        subtrie_roots.withColumn("parent_conv_id", col("head_conv_id")),
        subtrie_nodes.where("path IS NULL"),
    ]
    ends = subtrie_nodes.select(
        "conv_id", "depth", explode("ends").alias("member")
    ).union(
        conv_id_lookup.join(burst_node_sequences.where("NOT goes_on")).selectExpr(
            "head_conv_id", "start + size(sizes)", "conv_id"
        )
    )
    return Trie(union_all(df.select(*NODE_COLUMNS, "start") for df in node_dfs), ends)


def _node_id(level: Column) -> Column:
    """Return the id of the node reached by a sequence's first ``level`` turns."""
    prefix = substr("turns", lit(1), level * TURN_ID_BYTES)
    return unhex(md5(concat("root", prefix)))


def _find_burst_nodes(
    sequences: DataFrame, capacity: int, keep: Materializer
) -> tuple[Lookup, int]:
    """Return the burst node ids and the maximum number of burst nodes on any sequence's path.

    A long prefix shared by many conversations bursts at every turn, so each pass measures container
    sizes several levels ahead, covering four times as many levels as the previous pass.
    """
    burst_dfs = []
    candidates = sequences
    levels = range(2)
    max_level = 0
    while True:
        last_level = least(size("sizes"), lit(levels[-1]))
        containers = (
            candidates.withColumn(
                "level", explode(F.sequence(lit(levels.start), last_level))
            )
            .groupBy(_node_id(col("level")).alias("head"), "level")
            .agg(F.sum(size("sizes") + 1).alias("load"), count("*").alias("members"))
        )
        burst_dfs.append(keep(containers.where(f"load > {capacity} AND members > 1")))
        max_level = burst_dfs[-1].agg(F.max("level") + 1).first()[0] or max_level
        if max_level < levels.stop:
            return (
                Lookup(
                    union_all(burst_dfs).select("head", lit(1).alias("is_head")),
                    ["head"],
                ),
                max_level,
            )
        frontier = Lookup(
            burst_dfs[-1].where(col("level") == levels[-1]).select("head"), ["head"]
        )
        longer_sequences = sequences.where(size("sizes") >= levels.stop)
        candidates = frontier.join(
            longer_sequences.withColumn("head", _node_id(lit(levels[-1]))), "left_semi"
        )
        levels = range(levels.stop, levels.stop + 4 * len(levels))


def _add_burst_level(
    sequences: DataFrame, burst_nodes: Lookup, max_level: int
) -> DataFrame:
    """Add ``level``, the number of burst nodes on each path. They form a prefix, so binary search works."""
    with_level = sequences.withColumn("level", lit(0))
    level = col("level")
    for step in (2**power for power in reversed(range(max_level.bit_length()))):
        probe_level = least(level + step - 1, size("sizes"))
        joined = burst_nodes.join(
            with_level.withColumn("head", _node_id(probe_level)), "left"
        )
        next_level = when(isnotnull("is_head"), probe_level + 1).otherwise(level)
        with_level = joined.withColumn("level", next_level).drop("head", "is_head")
    return with_level


def _build_burst_nodes(
    tops: DataFrame, burst_node_sequences: DataFrame, keep: Materializer
) -> DataFrame:
    """Build the burst nodes from the subtrie roots (``tops``) and the sequences ending at burst nodes."""
    common_columns = ("head", "start", "conv_id", "struct(root, turns, sizes) AS path")
    containers = tops.selectExpr(
        *common_columns,
        "n_convs AS members",
        "n_leaves AS leaves",
        "saved_tokens AS saved",
        "1 AS tops",
        "false AS goes_on",
    )
    # Pre-aggregate the rows directly under each burst node, so only the sums are exploded to its ancestors.
    partial_aggregates = keep(
        containers.union(
            burst_node_sequences.selectExpr(
                *common_columns, "1", "leaves", "saved", "0", "goes_on"
            )
        )
        .groupBy("head", "start")
        .agg(
            F.min("conv_id").alias("smallest"),
            first("path").alias("path"),
            F.max("goes_on").alias("goes_on"),
            *(
                F.sum(name).alias(name)
                for name in ("members", "leaves", "saved", "tops")
            ),
        )
    )
    level = col("level")
    is_direct = level == size("sizes")
    ancestor_rows = (
        partial_aggregates.select("*", "path.*")
        .withColumn("level", explode(F.sequence(lit(0), size("sizes"))))
        .withColumns(
            {
                "head": _node_id(level),
                "tokens": coalesce(get("sizes", level - 1), lit(0)),
                "tops": when(is_direct, col("tops")).otherwise(0),
                "next_turn": when(
                    ~is_direct,
                    substr("turns", level * TURN_ID_BYTES + 1, lit(TURN_ID_BYTES)),
                ),
            }
        )
        .drop("path", "root", "turns", "sizes")
    )
    burst_nodes = ancestor_rows.groupBy("head").agg(
        F.min("smallest").alias("conv_id"),
        F.sum("members").alias("n_convs"),
        (F.sum("tops") + count_distinct("next_turn")).alias("n_children"),
    )
    bottom_up_window = Window.partitionBy("smallest", "start").orderBy(level.desc())

    def accumulate_upwards(contribution_expr: str) -> Column:
        """Propagate each node's contribution once, via the partial aggregate with its smallest member."""
        return F.sum(expr(f"IF(smallest = conv_id, {contribution_expr}, 0)")).over(
            bottom_up_window
        )

    return (
        Lookup(burst_nodes, ["head"])
        .join(ancestor_rows)
        .withColumns(
            {
                "depth": col("start") + level,
                "parent_conv_id": lead("conv_id").over(bottom_up_window),
                "leaves": col("leaves")
                + accumulate_upwards("INT(n_children = 0 AND NOT goes_on)"),
                "saved": col("saved") + accumulate_upwards("(n_convs - 1) * tokens"),
            }
        )
        .groupBy("head", "start", *NODE_COLUMNS[:5])
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )


@dataclass(slots=True)
class _Node:
    parent: "_Node | None"
    start: int
    depth: int
    tokens: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    path: tuple | None = None

    @property
    def parent_conv_id(self) -> int | None:
        return self.parent and self.parent.conv_id

    def take(self, sequence: dict) -> None:
        """Count a sequence whose last turn is this node."""
        self.n_convs += 1
        self.n_leaves += sequence["leaves"]
        self.saved_tokens += sequence["saved"]
        if not sequence["goes_on"]:
            self.ends.append(sequence["conv_id"])

    def close(self) -> None:
        """Finalize this node's totals and add them to its parent. All children must be closed first."""
        self.n_leaves += bool(self.ends) and not self.n_children
        self.saved_tokens += (self.n_convs - 1) * self.tokens
        if parent := self.parent:
            parent.conv_id = min(parent.conv_id, self.conv_id)
            parent.n_convs += self.n_convs
            parent.n_children += 1
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens


def _build_shard_subtries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), _TURNS_PER_CHUNK)
        for row in batch.slice(offset, _TURNS_PER_CHUNK).to_pylist()
    )
    containers = groupby(rows, key=lambda row: row["container"])
    nodes = (node for _, sequences in containers for node in _build_subtrie(sequences))
    while node_batch := list(islice(nodes, _NODES_PER_BATCH)):
        yield {
            name: list(map(attrgetter(name), node_batch))
            for name in (*NODE_COLUMNS, "start", "ends", "path")
        }


def _build_subtrie(container: Iterable[dict]) -> list[_Node]:
    """Build a subtrie from sorted sequences, adding nodes only past the prefix shared with the previous one."""
    nodes: list[_Node] = []
    path: list[_Node] = []
    previous_turns = b""
    for sequence in container:
        turns = sequence["turns"]
        sizes = sequence["sizes"]
        level = sequence["level"]
        del path[1 + _common_prefix_length(previous_turns, turns, level) :]
        for depth in range(level + len(path), len(sizes) + 1):
            parent = path[-1] if path else None
            start = sequence["start"]
            tokens = sizes[depth - 1] if depth else 0
            path.append(
                _Node(parent, start, start + depth, tokens, sequence["conv_id"])
            )
            nodes.append(path[-1])
        path[-1].take(sequence)
        previous_turns = turns
    if level:
        nodes[0].path = (
            sequence["root"],
            turns[: (level - 1) * TURN_ID_BYTES],
            sizes[: level - 1],
        )
    for node in reversed(nodes):
        node.close()
    return nodes


def _common_prefix_length(left: bytes, right: bytes, skip_turns: int) -> int:
    """Return the length in turns of two sequences' common prefix, after the first ``skip_turns``."""
    offsets = range(
        skip_turns * TURN_ID_BYTES, min(len(left), len(right)), TURN_ID_BYTES
    )
    for n_shared, offset in enumerate(offsets):
        if (
            left[offset : offset + TURN_ID_BYTES]
            != right[offset : offset + TURN_ID_BYTES]
        ):
            return n_shared
    return len(offsets)
