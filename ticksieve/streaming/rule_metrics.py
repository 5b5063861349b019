"""Record data quality metrics per upload and rule, and alert on high failure rates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from ticksieve.operators.quality import TRADE_RULES, Rule, rule_report
from ticksieve.sources.storage import materialize
from ticksieve.streaming.runner import MicroBatch, cached, start_stream
from ticksieve.tables.catalog import ByNumber, Namespace, TableSpec

RULE_METRICS = TableSpec(
    name="rule_metrics",
    comment="Passed and failed messages per upload and quality rule.",
    quality="metrics",
    partition=ByNumber("upload_thousand", "batch_no DIV 1000"),
    columns=(
        "batch_no int, rule_name string, passed_count bigint, failed_count bigint,"
        " running_failed_count bigint, alert boolean"
    ),
)


def start(
    messages: DataFrame,
    namespace: Namespace,
    interval: timedelta | None = None,
    rules: Sequence[Rule] = TRADE_RULES,
    alert_percent: int = 2,
) -> StreamingQuery:
    """Append one row per upload and rule, processing uploads in ascending order.

    If a micro-batch contains more messages for an upload that is already recorded, that upload's
    metrics and all later running counts are recomputed and upserted.
    """
    table = namespace.table(RULE_METRICS)
    failed = col("failed_count")
    passed = col("passed_count")
    keys = ["batch_no", "rule_name"]
    # Each rule's window partition has only one row per upload.
    cumulative_window = Window.partitionBy("rule_name").orderBy("batch_no")

    def write_batch(batch: MicroBatch) -> None:
        stored_df = table.read()
        is_current_batch = col("stream_batch") == batch.number
        if (
            batch.replayed
            and not stored_df.where(
                is_current_batch & isnotnull("rewritten_at")
            ).isEmpty()
        ):
            return
        previous_df = stored_df.where(~is_current_batch).select(*keys, passed, failed)
        with cached(rule_report(batch.rows, rules, keys=["batch_no"])) as counts_df:
            is_affected = col("batch_no") >= lit(
                counts_df.agg(F.min("batch_no")).first()[0]
            )
            metrics_df = (
                previous_df.unionByName(counts_df.select(previous_df.columns))
                .groupBy(*keys)
                .agg(
                    F.sum(passed).alias("passed_count"),
                    F.sum(failed).alias("failed_count"),
                )
                .withColumn(
                    "running_failed_count", F.sum(failed).over(cumulative_window)
                )
                .withColumn("alert", failed * 100 > (failed + passed) * alert_percent)
                .where(is_affected)
            )
            if previous_df.where(is_affected).isEmpty():
                batch.append(table, metrics_df)
            else:
                table.upsert(materialize(batch.stamped(metrics_df)), keys)

    return start_stream(
        namespace, "rule_metrics", messages, write_batch, [table], interval
    )
