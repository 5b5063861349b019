"""Predefined queries over a corpus: a folder of Parquet tables, such as ``documents``.

Each query applies one operator to a whole table with production settings. Large outputs, such as
token ids and payloads, are reduced to checksums so that runs can be compared.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from ticksieve.llm.clustering import cluster_vectors, quantize
from ticksieve.llm.decontamination import find_contamination
from ticksieve.llm.documents import sanitize_text
from ticksieve.llm.language_id import identify_languages
from ticksieve.llm.near_duplicates import find_near_duplicate_groups
from ticksieve.llm.packing import pack_pieces
from ticksieve.llm.prefix_trie import build_prefix_trie, with_end_digests
from ticksieve.llm.quality_classifier import score_quality
from ticksieve.llm.quality_rules import evaluate_quality
from ticksieve.llm.scratch import materialize
from ticksieve.llm.secret_scan import scan_secrets
from ticksieve.llm.sharding import shuffle_into_shards
from ticksieve.llm.token_pieces import tokenize_into_pieces
from ticksieve.llm.toxicity import score_toxicity
from ticksieve.llm.warc import Archive
from ticksieve.operators.joins import Lookup
from ticksieve.sources.storage import create_scratch_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from the corpus in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece when packed into 2048-token sequences."""
    return build_packing_plan(table(spark, folder, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read each URL back via the index, and return payload sizes and digests."""
    pages = table(spark, folder, "pages")
    archive = Archive.write(pages, create_scratch_folder(spark, "archive").path)
    metrics = {
        "payload_bytes": length("payload").cast("long"),
        "sha256": sha2("payload", 256),
    }
    records = materialize(
        archive.records(pages).withColumns(metrics).drop("payload"), "records"
    )
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*metrics)
    referenced_df = responses.select(
        col("record_id").alias("refers_to_record"), *metrics
    ).join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    resolved_df = Lookup(referenced_df.distinct(), ["refers_to_record"]).join(
        revisits, "left"
    )
    digest = col("sha256").alias("payload_digest")
    result_df = responses.unionByName(resolved_df)
    return result_df.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with a 25% holdout and a decision threshold of 0.3."""
    labels = _load_training_labels(spark, folder, "toxic")
    scored_df = score_toxicity(table(spark, folder, "documents"), labels)
    return scored_df.select(*_prediction_columns(0.3), "terms", "evidence")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, with a 25% holdout and a decision threshold of 0.7."""
    labels = _load_training_labels(spark, folder, "quality")
    return score_quality(table(spark, folder, "documents"), labels).select(
        *_prediction_columns(0.7)
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(table(spark, folder, "documents")).drop(
        "text_hash"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of plaintext secrets, and the spans of all, encoded or not."""
    plaintext = F.filter("findings", lambda finding: size(finding["encodings"]) == 0)

    def count_by_kind(kind: str) -> Column:
        return size(F.filter(plaintext, lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return scan_secrets(table(spark, folder, "documents"), with_names=True).select(
        "doc_id",
        *(
            count_by_kind(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 10-gram overlap with the benchmark and a digest of matched items."""
    overlap_df = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out of training."""
    docs = table(spark, folder, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    predictions = identify_languages(docs, docs.where(~held_out)).withColumn(
        "held_out", held_out
    )
    language = col("language").alias("lang_pred")
    return predictions.select("doc_id", "held_out", language, "score", "rejected")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts used by the quality rules and whether each document passes the filter."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(table(spark, folder, "documents"))
    return quality_df.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row count and return each one's shard and slot."""
    _, sharded_df = shuffle_into_shards(table(spark, folder, "documents"), n_shards=16)
    return sharded_df.select(
        "doc_id",
        (octet_length(sanitize_text()).cast("long") + 1).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of 16 clusters, using three iterations."""
    vectors = quantize(table(spark, folder, "embeddings"), dimensions=64, scale=64)
    clustering = cluster_vectors(vectors, k=16, rounds=3, seed=1)
    inertias = clustering.inertias()
    serialized_centroids = (
        ",".join(map(str, centroid)) for centroid in clustering.centroids
    )
    digests = [
        hashlib.sha256(centroid.encode()).hexdigest()
        for centroid in serialized_centroids
    ]

    def to_long_or_null(value: int | None) -> Column:
        return lit(value if value is not None and value < 2**63 else None).cast("long")

    cluster = col("cluster")
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": array(*map(to_long_or_null, inertias)).cast(
                "array<long>"
            )[cluster],
            "inertia": to_long_or_null(None if None in inertias else sum(inertias)),
            "centroid_sha256": lit(digests).cast("array<string>")[cluster],
        }
    )


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix and the tokens saved by sharing it."""
    return with_end_digests(build_prefix_trie(table(spark, folder, "conversations")))


def _is_held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return whether a row is in the holdout fold, or null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def _load_training_labels(
    spark: SparkSession, folder: str, label_column: str
) -> DataFrame:
    labels = table(spark, folder, "labels").where(~_is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        _is_held_out().alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
