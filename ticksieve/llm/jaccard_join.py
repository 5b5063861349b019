"""Jaccard similarity self-join that returns matching pairs, to review or rank near duplicates.

Exact duplicates form one equivalence *class* that enters the join once, so they are never expanded
into pairs. Similar but distinct texts are: a thousand light edits of one page produce half a
million pairs. To deduplicate, use ``near_duplicates``, which finds the same groups without
enumerating the pairs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ticksieve.llm.near_duplicates import find_similar_text_pairs
from ticksieve.llm.parity_sketch import SimilarityConfig
from ticksieve.llm.scratch import materialize, workspace
from ticksieve.operators.joins import Lookup


class JaccardJoinResult(NamedTuple):
    """The output tables of ``jaccard_join``.

    ``members`` has ``doc_id``, ``text_hash``, ``n_shingles``, ``class_id`` and ``n_links`` for
    every input row. ``class_id`` is the smallest ``doc_id`` with the same text, and ``n_links`` is
    the number of other rows that match this one, including its exact duplicates.

    ``links`` has one row per matching pair of classes: ``class_a``, ``class_b``, ``text_hash_a``
    and ``text_hash_b`` (smaller hash first), and their ``jaccard`` index.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all pairs of similar documents in ``docs``, comparing their full texts.

    A null text or one with no words matches nothing, not even its exact duplicates. Repeated rows
    count as exact duplicates. A class whose ids are all null has a null ``class_id`` and is
    identified by its ``text_hash``. Empty input returns two empty tables.
    """
    with workspace(docs.sparkSession, "jaccard-join") as materializer:
        shingle_counts, pairs = find_similar_text_pairs(docs, similarity, materializer)
        class_aggs = (F.min("doc_id").alias("class"), count("*").alias("copies"))
        classes = materializer(shingle_counts.groupBy("text_hash").agg(*class_aggs))
        class_lookup = Lookup(classes, ["text_hash"])
        for side in "ab":
            joined = class_lookup.join(pairs.withColumnRenamed(side, "text_hash"))
            pairs = joined.withColumnsRenamed(
                {name: f"{name}_{side}" for name in classes.columns}
            )
        pairs = materializer(pairs)
        links = pairs.select(
            "class_a", "class_b", "text_hash_a", "text_hash_b", "jaccard"
        )
        members = Lookup(_count_links(classes, pairs), ["text_hash"]).join(
            shingle_counts
        )
        n_links = (
            when(col("n_shingles") > 0, col("n_links")).otherwise(0).alias("n_links")
        )
        members = members.select(
            "doc_id", "text_hash", "n_shingles", "class_id", n_links
        )
        return JaccardJoinResult(
            materialize(members, "jaccard-members"), materialize(links, "jaccard-links")
        )


def _count_links(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``n_links`` per class: its size minus one, plus the sizes of all linked classes."""
    link_counts = classes.select(
        "text_hash", "class", (col("copies") - 1).alias("partners")
    )
    for side, other_side in ("ab", "ba"):
        side_counts = links.select(
            f"text_hash_{side}", f"class_{side}", f"copies_{other_side}"
        )
        link_counts = link_counts.union(side_counts)
    return link_counts.groupBy("text_hash").agg(
        F.min("class").alias("class_id"), F.sum("partners").alias("n_links")
    )
