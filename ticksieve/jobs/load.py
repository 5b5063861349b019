"""Batch load the medallion layers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from ticksieve.operators.candles import gold_candles
from ticksieve.operators.joins import Lookup, union_all
from ticksieve.operators.quality import (
    TRADE_RULES,
    Rule,
    filter_valid,
    quarantine,
    reconcile,
)
from ticksieve.operators.trades import enrich, normalize
from ticksieve.sources.wire import list_landed_files, read_landed
from ticksieve.streaming import medallion
from ticksieve.streaming.medallion import Settings
from ticksieve.streaming.runner import (
    has_checkpoint,
    require_idle,
    require_readers_caught_up,
)
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.expiry import Expiry
from ticksieve.tables.layers import BRONZE, GOLD, LAYERS, QUARANTINE, SILVER


def full_refresh(
    landing_path: str, namespace: Namespace, settings: Settings = Settings()
) -> None:
    """Rebuild all four tables from the landed files. Gold then covers all trades in every minute.

    Every file present when the refresh starts is loaded, regardless of age. If the streaming job
    has a checkpoint, it first catches up on those files so that it can resume without ingesting
    them twice; files that land later are left to the stream. Raises if rows have expired, because
    a refresh would restore them.
    """
    if Expiry.of(namespace) != Expiry():
        raise RuntimeError(
            "rows have expired, and would come back; use a new namespace"
        )
    processed_files = (
        _ingest_pending_files(landing_path, namespace, settings)
        if has_checkpoint(namespace, "bronze")
        else None
    )
    added_fields = namespace.added_fields.read()
    messages = settings.subscribed(
        read_landed(namespace.spark, landing_path, added=added_fields)
    )
    if processed_files is not None:
        messages = processed_files.join(messages, "left_semi")
    load_messages(messages, namespace, settings.rules)
    rebuild_gold(namespace, settings)


def load_messages(
    messages: DataFrame, namespace: Namespace, rules: Sequence[Rule] = TRADE_RULES
) -> None:
    """Overwrite bronze from wire-format ``messages``, then rebuild silver and quarantine."""
    require_readers_caught_up(namespace, BRONZE)
    require_readers_caught_up(namespace, SILVER)
    bronze = namespace.table(BRONZE)
    bronze.replace(normalize(messages))
    write_silver_and_quarantine(enrich(bronze.read()), namespace, rules)


def write_silver_and_quarantine(
    enriched_df: DataFrame, namespace: Namespace, rules: Sequence[Rule] = TRADE_RULES
) -> None:
    """Overwrite silver with the rows that pass all ``rules``, and quarantine with the rest."""
    require_readers_caught_up(namespace, SILVER)
    namespace.table(SILVER).replace(filter_valid(enriched_df, rules))
    namespace.table(QUARANTINE).replace(quarantine(enriched_df, rules))


def rebuild_gold(namespace: Namespace, settings: Settings = Settings()) -> None:
    """Overwrite gold with candles computed from all of silver, including open windows."""
    require_idle(namespace)
    _require_full_history(namespace)
    silver = namespace.table(SILVER)
    gold = namespace.table(GOLD)
    gold.replace(gold.packed(gold_candles(silver.read(), settings.candle_width)))


def reconcile_layers(namespace: Namespace) -> DataFrame:
    """Reconcile bronze against silver and quarantine for each upload.

    The tables use different retention cutoffs, so only messages retained under both are compared.
    """
    expiry = Expiry.of(namespace)
    is_retained = expiry.spares_time() & expiry.spares_upload()
    layers = (BRONZE, SILVER, QUARANTINE)
    return reconcile(
        *(namespace.table(spec).read().where(is_retained) for spec in layers)
    )


def count_rows_by_layer(
    namespace: Namespace, gold_filter: Column | None = None
) -> DataFrame:
    """Return each layer's row count, source message count and row count relative to bronze.

    If ``gold_filter`` is given, only the gold rows that match it are counted.
    """
    count_dfs = []
    for spec in LAYERS:
        table = namespace.table(spec)
        message_count = F.sum("trade_count") if spec is GOLD else count("*")
        rows = table.read()
        count_dfs.append(
            (
                rows.where(gold_filter)
                if spec is GOLD and gold_filter is not None
                else rows
            ).agg(
                lit(table.quality()).alias("layer"),
                count("*").alias("row_count"),
                coalesce(message_count, lit(0)).alias("message_count"),
            )
        )
    rows = col("row_count")
    # The unpartitioned window is safe because it covers only four rows, one per layer.
    bronze_count = F.max(when(col("layer") == BRONZE.quality, rows)).over(
        Window.partitionBy()
    )
    return union_all(count_dfs).withColumn(
        "share_of_bronze", try_divide(rows, bronze_count)
    )


def _ingest_pending_files(
    landing_path: str, namespace: Namespace, settings: Settings
) -> Lookup:
    """Run the streaming job, and return the files it has processed and will not read again."""
    # Bronze may not list every processed file: some had no messages matching the old subscription.
    landed_files_df = list_landed_files(namespace.spark, landing_path).select(
        "source_file"
    )
    medallion.run_available(landing_path, namespace, replace(settings, max_files=None))
    ingested_files_df = namespace.table(BRONZE).read().select("source_file")
    return Lookup(landed_files_df.union(ingested_files_df).distinct(), ["source_file"])


def _require_full_history(namespace: Namespace) -> None:
    if Expiry.of(namespace).trades_before_ms is not None:
        raise RuntimeError(
            "rows have expired, so gold would lose history; use a new namespace"
        )
