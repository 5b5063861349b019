"""Backfill gaps in silver caused by dropped connections, using refetched trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from ticksieve.operators.corrections import apply_corrections
from ticksieve.operators.duplicates import find_missed_trades
from ticksieve.operators.quality import (
    TRADE_RULES,
    Rule,
    is_valid,
    filter_valid,
    quarantine,
)
from ticksieve.operators.trades import enrich, normalize
from ticksieve.session import limit_split_size
from ticksieve.sources.storage import materialize
from ticksieve.streaming.runner import require_idle
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.expiry import Expiry
from ticksieve.tables.layers import QUARANTINE, SILVER


def merge_backfill(
    messages: DataFrame,
    namespace: Namespace,
    rules: Sequence[Rule] = TRADE_RULES,
    notices: DataFrame | None = None,
) -> DataFrame:
    """Append valid backfilled trades that are missing from silver, and return the inserted rows.

    Invalid rows are quarantined. Writes to both tables are append-only and idempotent. If
    corrections have been merged, pass their ``notices``: cancelled trades are also absent from
    silver and would otherwise be reinserted. Trades older than silver's retention cutoff were
    deleted intentionally and are skipped.
    """
    require_idle(namespace)
    silver = namespace.table(SILVER)
    quarantine_table = namespace.table(QUARANTINE)
    audit_cols = dict.fromkeys(("ingest_time", "enriched_at"), current_timestamp())
    column_mapping = {
        field.key: field.column for field in namespace.added_fields.read()
    }
    normalized_df = normalize(messages.withColumnsRenamed(column_mapping))
    # Add audit timestamps last, so rows quarantined by an earlier run match as duplicates.
    backfill_df = (
        enrich(normalized_df).drop(*audit_cols).withColumn("backfilled", lit(True))
    )
    if notices is not None:
        backfill_df = apply_corrections(backfill_df, notices)

    # Tasks aggregate their input, so cap the split size to bound memory on large backfills.
    with limit_split_size(messages.sparkSession):
        invalid_df = quarantine_table.missing(
            backfill_df.where(~is_valid(rules)), col("backfilled")
        )
        quarantine_table.append(quarantine(invalid_df.withColumns(audit_cols), rules))

        missing_df = find_missed_trades(
            filter_valid(backfill_df, rules), known=silver.read()
        )
        inserted_df = materialize(
            missing_df.where(Expiry.of(namespace).spares_time()).withColumns(audit_cols)
        )
    silver.append(silver.packed(inserted_df))
    return inserted_df
