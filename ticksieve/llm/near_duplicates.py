"""Near-duplicate detection by an exact Jaccard join on word shingles, using parity sketches.

Matching pairs are edges, and their connected components are the near-duplicate groups.

1. *Prefilter.* A text with more unique segments than the maximum allowed difference has no match.
   This prunes most of a corpus at a few bytes per segment. Exact duplicates count as one text.
2. *Pigeonhole join.* Each remaining text emits postings for its rarest segments, one more than the
   maximum allowed difference. Two matching texts are guaranteed to share a posting key.
3. *Verify.* A candidate pair must pass the Hamming bound on its bit sketches, followed by an exact
   comparison of its shingles.

A near-duplicate group is never expanded into all its pairs. Its members are compared with one
leader per segment, which resolves most texts. Those that still share a segment with another group
are *unresolved*: typically heavy edits of a common original, or short texts with a common passage.
They are joined again on the finest-grained sketch, in which every shingle is a segment, since that
also bounds their overlap. That pass compares every remaining pair of texts in different groups, so
the groups equal those of the full join. For hot keys shared by many groups, as with pages generated
from one template, the comparison is partitioned into tiles, and each tile emits only the pairs that
pass the Hamming bound. Shingles and texts are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ticksieve.llm.components import connected_components
from ticksieve.llm.documents import (
    DOCUMENT_KEY,
    deduplicate_by_key,
    select_texts,
    exclude_documents,
)
from ticksieve.llm.parity_sketch import (
    SimilarityConfig,
    bit_sketch,
    intersection_and_union_sizes,
)
from ticksieve.llm.salting import Hubs, salted_join
from ticksieve.llm.scratch import Materializer, materialize, workspace
from ticksieve.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    split_batches,
)
from ticksieve.llm.words import (
    lengths_to_offsets,
    make_list_array,
    run_starts,
    make_string_array,
    text_bytes,
)
from ticksieve.operators.joins import Lookup, shuffle_partitions

# Target bucket size for the prefilter. The minimum bucket count keeps all cores busy.
_KEYS_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 64
_MAX_BUCKETS_PER_TASK = 16
_KEYS_PER_FLUSH = 500_000
# Sentinel owner for a key that occurs in multiple texts.
_SHARED_KEY_MARKER = 0
# Compare with leaders first if the average posting would otherwise produce more pairs than this.
_PAIRS_PER_POSTING = 1
# A key is hot if more than this many of its texts are outside its largest component.
_MAX_OUTSIDERS = 16
_TEXTS_PER_TILE = 1024

_POSTING_COLUMNS = ("key", "node", "band", "size", "alone", "largest")
# The column order is the sort order for leader selection.
_TEXT_COLUMNS = ("alone", "node", "band", "size", "largest", "component")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own.
    A text that is null or has no words matches nothing. Duplicate rows match like any other copies.
    Rows with a null id are included, and a group of only such rows has a null ``component_id``.
    """
    groups = _compute_groups(docs, similarity)
    return groups.select("doc_id", "n_shingles", "component_id", "text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each group and all columns.

    If several rows share that id, an arbitrary one is kept. Texts without words belong to no group
    and are kept, except that rows with the same id and text are always deduplicated.
    """
    key_counts = (
        _compute_groups(docs, similarity).groupBy(*DOCUMENT_KEY, "is_first").count()
    )
    excluded_keys = key_counts.where("NOT is_first OR count > 1")
    duplicate_keys = key_counts.where("is_first AND count > 1")
    unique_docs = exclude_documents(docs, excluded_keys)
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(deduplicate_by_key(docs, duplicate_keys))
    )


def find_similar_text_pairs(
    docs: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``DOCUMENT_KEY`` and ``n_shingles``, and all matching pairs of distinct texts.

    Each pair has the text hashes ``a`` and ``b``, with ``a < b``, and their ``jaccard`` index.
    """
    shingle_counts, sketches = _build_candidate_sketches(docs, similarity, keep)
    postings = keep(_segment_postings(sketches, similarity, keep))
    postings = postings.withColumn("component", col("node"))
    postings = keep(
        salted_join(
            postings, keep(_find_cross_component_keys(postings)), "key", "holders"
        )
    )
    # Deduplicate pairs, which can appear in either order and in every band that both texts share.
    ordered_pair = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    candidates = _remaining_pairs(postings, sketches, similarity, keep)
    pairs = candidates.groupBy(*ordered_pair).agg(F.min("band").alias("band"))
    return shingle_counts, _verify(pairs, False, sketches, similarity, keep)


def _compute_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with workspace(docs.sparkSession, "near-duplicates") as keep:
        shingle_counts, sketches = _build_candidate_sketches(docs, similarity, keep)
        components = _find_connected_components(sketches, similarity, keep)
        return materialize(
            _assign_component_ids(shingle_counts, components, keep), "near-duplicates"
        )


def _build_candidate_sketches(
    docs: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` for all rows, and sketches for the texts that pass the prefilter."""
    texts = select_texts(docs)
    shingle_counts = keep(_count_shingles(texts, similarity))
    candidate_lookup = Lookup(
        _find_candidate_texts(texts, shingle_counts, similarity), ["text_hash"]
    )
    candidate_texts = candidate_lookup.join(
        texts.drop("doc_id"), "left_semi"
    ).dropDuplicates(["text_hash"])
    return shingle_counts.drop("bands"), keep(
        _build_sketches(candidate_texts, similarity)
    )


def _count_shingles(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def count_batch(batch: pa.Array) -> Columns:
        sizes = [len(shingles) for shingles in similarity.shingle_sets(batch)]
        return {
            "n_shingles": sizes,
            "bands": [similarity.bands(size) for size in sizes],
        }

    schema = "n_shingles long, bands array<struct<band: int, max_difference: long>>"
    return map_texts(rows, count_batch, schema)


def _find_candidate_texts(
    rows: DataFrame, shingle_counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``text_hash`` of each text with too few unique segments to rule out a match."""
    total_shingles = shingle_counts.agg(F.sum("n_shingles")).first()[0] or 0
    buckets, tasks = _plan_buckets_and_tasks(total_shingles, shuffle_partitions(rows))
    emit_owners = partial(_emit_key_owners, similarity=similarity, buckets=buckets)
    key_owners = map_batches(
        rows.drop("doc_id"), emit_owners, "bucket int, keys binary, owners binary"
    )
    # Partition by bucket id, because hash partitioning so few buckets would cause heavy skew.
    partitioned = key_owners.repartitionById(tasks, "bucket")
    bucket_counts = map_groups(
        partitioned, "bucket", _count_unique_keys, "owner long, own_keys long"
    )
    unique_key_counts = bucket_counts.groupBy("owner").agg(
        F.sum("own_keys").alias("own_keys")
    )
    text_bands = shingle_counts.select("text_hash", inline("bands")).distinct()
    return (
        text_bands.withColumn("owner", col("text_hash").bitwiseXOR(col("band")))
        .join(unique_key_counts, "owner", "left")
        .where(coalesce("own_keys", lit(0)) <= col("max_difference"))
        .select("text_hash")
        .distinct()
    )


def _plan_buckets_and_tasks(keys: int, partitions: int) -> tuple[int, int]:
    """Choose the prefilter's bucket and task counts so that both have a bounded size.

    A text produces a partial count in every bucket that holds one of its unique keys, so more
    buckets mean more partial counts, up to one per key.
    """
    buckets = max(_MIN_BUCKETS, math.ceil(keys / _KEYS_PER_BUCKET))
    buckets_per_task = min(max(buckets // partitions, 1), _MAX_BUCKETS_PER_TASK)
    return buckets, math.ceil(buckets / buckets_per_task)


def _emit_key_owners(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, buckets: int
) -> Iterator[Columns]:
    """Yield each key with its owner (a text and band), packed into one row per bucket per flush."""
    keys: list[np.ndarray] = []
    owners: list[int] = []
    n_buffered = 0
    for batch in split_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        for text_hash, shingles in zip(batch["text_hash"].to_pylist(), shingle_sets):
            for band, max_difference in similarity.bands(len(shingles)):
                keys.append(similarity.segment_keys(shingles, band, max_difference))
                owners.append(text_hash ^ band)
                n_buffered += len(keys[-1])
        if n_buffered >= _KEYS_PER_FLUSH:
            yield _pack_key_owners(keys, owners, buckets)
            keys, owners, n_buffered = [], [], 0
    if keys:
        yield _pack_key_owners(keys, owners, buckets)


def _pack_key_owners(
    keys_by_owner: list[np.ndarray], owners: list[int], buckets: int
) -> Columns:
    # Combine map-side so that even a hot key is shuffled only once per flush.
    keys, owners = _resolve_key_owners(
        np.concatenate(keys_by_owner), np.repeat(owners, list(map(len, keys_by_owner)))
    )
    bucket_ids = ((keys >> 32) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
    offsets = lengths_to_offsets(counts)
    # The low 32 bits are enough within a bucket: a collision only keeps a text from being pruned.
    return {
        "bucket": nonempty_buckets,
        "keys": make_string_array(
            keys[order].astype(np.int32), offsets * 4, pa.binary()
        ),
        "owners": make_string_array(owners[order], offsets * 8, pa.binary()),
    }


def _count_unique_keys(key_owners: pa.Table) -> Columns:
    keys, owners = (
        text_bytes(key_owners[name].combine_chunks())[0] for name in ("keys", "owners")
    )
    _, owners = _resolve_key_owners(keys.view(np.int32), owners.view(np.int64))
    owners, counts = np.unique(owners[owners != _SHARED_KEY_MARKER], return_counts=True)
    return {"owner": owners, "own_keys": counts}


def _resolve_key_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys, each with its sole owner or ``_SHARED_KEY_MARKER``."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    sorted_owners = owners[order]
    is_shared = np.minimum.reduceat(sorted_owners, starts) != np.maximum.reduceat(
        sorted_owners, starts
    )
    # Preserve the input order so that each owner's keys stay contiguous, which compresses well.
    is_selected, has_single_owner = np.zeros((2, len(keys)), bool)
    is_selected[order[starts]] = True
    has_single_owner[order[starts[~is_shared]]] = True
    return (
        keys[is_selected],
        np.where(has_single_owner, owners, _SHARED_KEY_MARKER)[is_selected],
    )


def _build_sketches(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build both sketches per text and band. Only the row for a text's own band has its shingles."""

    def sketch_batch(batch: pa.Array) -> Columns:
        shingle_sets = list(similarity.shingle_sets(batch))
        bands_by_text = [similarity.bands(len(shingles)) for shingles in shingle_sets]
        entries = [
            (shingles, *band_spec)
            for shingles, text_bands in zip(shingle_sets, bands_by_text)
            for band_spec in text_bands
        ]
        keys = [similarity.segment_keys(*entry) for entry in entries]
        fields = {
            "band": pa.array([band for _, band, _ in entries], pa.int32()),
            "max_difference": pa.array(
                [max_difference for _, _, max_difference in entries], pa.int64()
            ),
            "keys": pa.array(keys, pa.list_(pa.int64())),
            "bits": pa.array(
                [bit_sketch(*entry[:2]) for entry in entries], pa.list_(pa.int64())
            ),
        }
        bands = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return {
            "size": list(map(len, shingle_sets)),
            "shingles": [shingles.tobytes() for shingles in shingle_sets],
            "bands": make_list_array(
                bands, lengths_to_offsets(list(map(len, bands_by_text)))
            ),
        }

    band_schema = (
        "band: int, max_difference: long, keys: array<long>, bits: array<long>"
    )
    schema = f"size long, shingles binary, bands array<struct<{band_schema}>>"
    sketches = map_texts(rows, sketch_batch, schema)
    return sketches.select("*", posexplode("bands")).select(
        col("text_hash").alias("node"),
        "size",
        "col.*",
        when(col("pos") == 0, col("shingles")).alias("shingles"),
    )


def _find_connected_components(
    sketches: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Return ``node``, ``size`` and ``component`` for each text connected to a smaller node."""
    components = sketches.select("node", col("node").alias("component")).limit(0)

    def filter_unresolved(postings: DataFrame) -> DataFrame:
        labeled = postings.select(*_POSTING_COLUMNS).join(components, "node", "left")
        labeled = labeled.withColumn("component", coalesce("component", "node"))
        return salted_join(
            labeled, keep(_find_cross_component_keys(labeled)), "key", "holders"
        )

    def merge_components(pairs: DataFrame, one_each: bool) -> DataFrame:
        edges = _verify(pairs, one_each, sketches, similarity, keep)
        return connected_components(edges.select("a", "b").union(components), keep)

    postings = keep(_segment_postings(sketches, similarity, keep))
    components = merge_components(
        _leader_pairs(filter_unresolved(postings)), one_each=True
    )
    unresolved_nodes = keep(filter_unresolved(postings).select("node").distinct())
    if not unresolved_nodes.isEmpty():
        postings = keep(
            _shingle_postings(sketches.join(unresolved_nodes, "node"), similarity, keep)
        )
        unresolved_postings = keep(filter_unresolved(postings))
        if (
            unresolved_postings.agg(avg("outsiders")).first()[0] or 0
        ) > _PAIRS_PER_POSTING:
            components = merge_components(
                _leader_pairs(unresolved_postings), one_each=True
            )
            unresolved_postings = keep(filter_unresolved(unresolved_postings))
        components = merge_components(
            _remaining_pairs(unresolved_postings, sketches, similarity, keep),
            one_each=False,
        )
    return components.join(sketches.select("node", "size").distinct(), "node")


def _rank_keys_by_frequency(sketches: DataFrame, keep: Materializer) -> DataFrame:
    """Return the ``keys`` shared by multiple texts, ranked rarest first within each text.

    ``rarer`` is the number of the text's keys ranked before this one, ``alone`` is the number of
    keys unique to the text, and ``smallest`` is the size of the smallest text with the key.
    """
    # Count before exploding so that the array isn't copied to every exploded row.
    with_key_count = sketches.withColumn("n_keys", F.size("keys"))
    metadata_columns = ["node", "band", "size", "max_difference", "n_keys"]
    keys = with_key_count.select(*metadata_columns, explode("keys").alias("key"))
    key_stats = keys.groupBy("key").agg(
        F.count("*").alias("count"), F.min("size").alias("smallest")
    )
    rank_window = Window.partitionBy("node", "band").orderBy("count", "key")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return salted_join(
        keys, keep(key_stats.where("count > 1")), "key", "count"
    ).withColumns(
        {
            "alone": col("n_keys") - F.count("*").over(full_window),
            "rarer": col("n_keys")
            - F.count("*").over(full_window)
            + row_number().over(rank_window)
            - 1,
        }
    )


def _segment_postings(
    sketches: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Return each text's rarest segments per band, with the size of its ``largest`` possible match."""
    rarest_keys = _rank_keys_by_frequency(sketches, keep).where(
        "rarer <= max_difference"
    )
    max_match_size = expr(f"size * 100 DIV {similarity.percent}")
    return rarest_keys.withColumn("largest", max_match_size).select(*_POSTING_COLUMNS)


def _shingle_postings(
    sketches: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Return postings for each text's rarest shingles.

    If a shingle is the rarest that two texts share, their overlap is at most the number of
    shingles ranked at or after it. A later rank therefore lowers ``largest``, the maximum size of
    a matching text.
    """
    percent = similarity.percent
    max_match_size = least(
        expr(f"size * 100 DIV {percent}"),
        expr(f"(size - rarer) * {100 + percent} DIV {percent} - size"),
    )
    metadata_columns = ["node", "band", "size", "max_difference"]

    def decode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = text_bytes(batch["shingles"])
            keys = make_list_array(data.view(np.int64), offsets // 8)
            yield {**{name: batch[name] for name in metadata_columns}, "keys": keys}

    shingle_sets = sketches.where("shingles IS NOT NULL").select(
        *metadata_columns, "shingles"
    )
    schema = "node long, band int, size long, max_difference long, keys array<long>"
    return (
        _rank_keys_by_frequency(
            map_batches(shingle_sets, decode_shingles, schema), keep
        )
        .withColumn("largest", max_match_size)
        .where(f"largest >= smallest AND 100 * largest >= {percent} * size")
        .select(*_POSTING_COLUMNS)
    )


def _find_cross_component_keys(postings: DataFrame) -> DataFrame:
    """Return the keys that span multiple components, with their ``leader`` and ``outsiders`` count.

    The leader comes from the component with the most postings for the key. It is that component's
    text with the fewest unique keys, which is the original if the others are edited copies of it.
    ``outsiders`` counts the postings in other components, and ``holders`` counts all postings.
    ``crowd`` is a fingerprint of the key's texts, so keys with the same texts share a value.
    """
    component_stats = postings.groupBy("key", "component").agg(
        F.count("*").alias("texts"),
        F.min(struct(*_TEXT_COLUMNS)).alias("text"),
        bit_xor(xxhash64("node", "band")).alias("crowd"),
    )
    key_stats = component_stats.groupBy("key").agg(
        F.min(struct(-col("texts"), "text"))["text"].alias("leader"),
        (F.sum("texts") - F.max("texts")).alias("outsiders"),
        F.sum("texts").alias("holders"),
        bit_xor("crowd").alias("crowd"),
    )
    return key_stats.where("outsiders > 0")


def _leader_pairs(postings: DataFrame) -> DataFrame:
    outsiders = postings.where("component != leader.component")
    return _filter_candidate_pairs(
        outsiders.select(struct(*_TEXT_COLUMNS).alias("a"), col("leader").alias("b"))
    )


def _remaining_pairs(
    postings: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return the cross-component pairs that share a key, pruning some that cannot match."""
    postings = postings.withColumn(
        "is_outsider", col("component") != col("leader.component")
    )
    is_hot_key = col("outsiders") > _MAX_OUTSIDERS
    text_struct = struct(*_TEXT_COLUMNS, "is_outsider")
    outsiders, all_texts = (
        side.select("tile", text_struct.alias(name))
        for side, name in zip(_assign_tiles(postings.where(~is_hot_key), "key"), "ab")
    )
    pairs = _filter_candidate_pairs(
        outsiders.join(all_texts, "tile").where(
            "a.component != b.component AND (NOT b.is_outsider OR a.node < b.node)"
        )
    )
    if postings.where(is_hot_key).isEmpty():
        return pairs
    # The keys of a shared passage all have the same texts, so group them to compare those only once.
    group_columns = [
        "crowd",
        "holders",
        "outsiders",
        "node",
        "size",
        "component",
        "is_outsider",
    ]
    hot_key_texts = (
        postings.where(is_hot_key)
        .groupBy(*group_columns, col("band").alias("own_band"))
        .agg(F.max("largest").alias("largest"))
        .join(sketches.select("node", "band", "bits"), "node")
        .where("band >= own_band")
    )
    probe_side, build_side = _assign_tiles(keep(hot_key_texts), "crowd", "band")
    tiles = probe_side.withColumn("asks", lit(True)).union(
        build_side.withColumn("asks", lit(False))
    )
    filter_tile = partial(_filter_pairs_by_sketch, similarity=similarity)
    hot_key_pairs = map_groups(tiles, "tile", filter_tile, "band int, a long, b long")
    return pairs.drop("rank").union(hot_key_pairs).distinct()


def _assign_tiles(postings: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Replicate a key's outsiders and all its texts so that each pair shares one bounded ``tile``."""
    n_rows, n_columns = (
        ceil(col(count_column) / _TEXTS_PER_TILE)
        for count_column in ("outsiders", "holders")
    )

    def add_tile(df: DataFrame, row: Column, column: Column) -> DataFrame:
        with_indices = df.select("*", row.alias("row"), column.alias("column"))
        return with_indices.select(
            *df.columns, struct(*keys, "row", "column").alias("tile")
        )

    def explode_range(count: Column) -> Column:
        return explode(sequence(lit(0), count - 1))

    return (
        add_tile(
            postings.where("is_outsider"),
            pmod("node", n_rows),
            explode_range(n_columns),
        ),
        add_tile(postings, explode_range(n_rows), pmod("node", n_columns)),
    )


def _filter_pairs_by_sketch(tile: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Return the candidate pairs in a tile whose bit sketches are within the Hamming bound."""
    column_names = (
        "node",
        "size",
        "largest",
        "component",
        "is_outsider",
        "own_band",
        "asks",
    )
    node, size, max_match_size, component, is_outsider, own_band, is_probe = (
        tile[name].to_numpy() for name in column_names
    )
    band = tile["band"][0].as_py()
    bits = (
        tile["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
    build_indices = np.flatnonzero(~is_probe)
    pair_chunks = [np.zeros((2, 0), np.int64)]
    for a in np.flatnonzero(is_probe):
        b = build_indices[
            (component[build_indices] != component[a])
            & (size[build_indices] <= max_match_size[a])
        ]
        b = b[
            (size[a] <= max_match_size[b])
            & (np.maximum(own_band[b], own_band[a]) == band)
        ]
        b = b[~is_outsider[b] | (node[a] < node[b])]
        hamming_distance = np.bitwise_count(bits[b] ^ bits[a]).sum(
            axis=1, dtype=np.int64
        )
        b = b[hamming_distance <= similarity.max_difference(size[a], size[b])]
        pair_chunks.append(np.stack([np.full(len(b), node[a]), node[b]]))
    a_nodes, b_nodes = np.hstack(pair_chunks)
    return {"band": np.full(len(a_nodes), band), "a": a_nodes, "b": b_nodes}


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs that pass the size filter, with the band where both have a sketch."""
    size_filtered = pairs.where("a.size <= b.largest AND b.size <= a.largest")
    return size_filtered.selectExpr(
        "greatest(a.band, b.band) AS band",
        "a.node AS a",
        "b.node AS b",
        "b.alone AS rank",
    ).distinct()


def _verify(
    pairs: DataFrame,
    one_each: bool,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return ``a``, ``b`` and ``jaccard`` for the pairs that meet the similarity threshold.

    With ``one_each``, only the top-ranked candidate for each ``a`` gets the exact comparison.
    """

    def alias_for_side(side: str, *columns: str) -> list[Column]:
        return [
            col("node").alias(side),
            *(col(c).alias(f"{c}_{side}") for c in columns),
        ]

    candidates = keep(pairs)
    # Leaders skew the join keys: each appears in as many pairs as its group has members.
    hot_keys = Hubs.of(candidates, "a", "b")
    for side in "ab":
        bit_sketches = sketches.select("band", *alias_for_side(side, "size", "bits"))
        candidates = hot_keys.join(candidates, bit_sketches, [side, "band"])
    xor_bit_counts = zip_with(
        "bits_a", "bits_b", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = aggregate(
        xor_bit_counts, lit(0).cast("long"), lambda acc, x: acc + x
    )
    total_size = col("size_a") + col("size_b")
    percent = similarity.percent
    candidates = candidates.where(
        hamming_distance * (100 + percent) <= total_size * (100 - percent)
    )
    if one_each:
        candidates = candidates.groupBy("a").agg(
            F.min(struct("rank", "b"))["b"].alias("b")
        )
    candidates = keep(candidates.select("a", "b"))
    shingle_sets = sketches.where("shingles IS NOT NULL")
    for side in "ab":
        candidates = hot_keys.join(
            candidates, shingle_sets.select(*alias_for_side(side, "shingles")), [side]
        )

    def filter_by_jaccard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingle_pairs = zip(batch["shingles_a"], batch["shingles_b"])
            overlaps = [
                intersection_and_union_sizes(a.as_buffer(), b.as_buffer())
                for a, b in shingle_pairs
            ]
            intersection_sizes, union_sizes = (
                np.array(overlaps, np.int64).reshape(-1, 2).T
            )
            is_match = similarity.links(intersection_sizes, union_sizes)
            matched_nodes = {
                side: batch[side].filter(pa.array(is_match)) for side in "ab"
            }
            yield {
                **matched_nodes,
                "jaccard": intersection_sizes[is_match] / union_sizes[is_match],
            }

    return keep(
        map_batches(candidates, filter_by_jaccard, "a long, b long, jaccard double")
    )


def _assign_component_ids(
    shingle_counts: DataFrame, components: DataFrame, keep: Materializer
) -> DataFrame:
    """Return every row with its ``component_id`` and an ``is_first`` flag for each group's first row."""
    join_keys = ["text_hash", "n_shingles"]
    text_components = components.select("node", "size", "component").toDF(
        *join_keys, "component"
    )
    joined = Lookup(text_components, join_keys).join(shingle_counts, "left")
    labeled = keep(joined.withColumn("component", coalesce("component", "text_hash")))
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    nonempty_docs = labeled.where("n_shingles > 0")
    representatives = nonempty_docs.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    grouped = salted_join(
        nonempty_docs, keep(representatives), "component", "rows"
    ).select(
        *DOCUMENT_KEY,
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("is_first"),
    )
    empty_docs = labeled.where("n_shingles = 0")
    return grouped.union(
        empty_docs.select(*DOCUMENT_KEY, "n_shingles", "doc_id", lit(True))
    )
