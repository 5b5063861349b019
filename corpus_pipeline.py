"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages except the last preserve their
input columns, including any extra ones. Every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py /data/corpus /data/sequences
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ticksieve.llm.decontamination import find_contamination
from ticksieve.llm.documents import exclude_documents
from ticksieve.llm.near_duplicates import drop_near_duplicates
from ticksieve.llm.quality_rules import evaluate_quality
from ticksieve.llm.queries import build_packing_plan, table
from ticksieve.llm.scratch import interim_results, workspace, write_table
from ticksieve.llm.secret_scan import redact_secrets
from ticksieve.session import build_session
from ticksieve.sources.storage import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Keep duplicates."""
    return exclude_documents(docs, evaluate_quality(docs).where("NOT kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, ordering null ids last."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Keep null texts."""
    contamination_df = find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contamination_df.where("n_hit > 0"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    length = coalesce(F.length("text"), col("n_chars"))
    return redacted_df.withColumn(
        "n_chars", length.cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2048-token sequence. A null text counts as one token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory.

    Intermediate outputs are cleaned up; only the final stage's output is retained.
    """
    docs = table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    result_path = f"{create_scratch_folder(spark, last_name).path}/rows"
    with workspace(spark, "stages") as materialize:
        for _, stage in cleaning_stages:
            with interim_results(spark):
                docs = materialize(stage(spark, docs, sf_dir))
        with interim_results(spark):
            return write_table(last_stage(spark, docs, sf_dir), result_path)


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(build_session(), corpus).write.parquet(output)
