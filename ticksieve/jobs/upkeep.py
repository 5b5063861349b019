"""Routine namespace maintenance: apply upstream corrections and backfills in a single job."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ticksieve.jobs.backfill import merge_backfill
from ticksieve.jobs.corrections import merge_into_silver, reprocess_quarantine
from ticksieve.jobs.repair import repair_gold
from ticksieve.streaming.medallion import Settings, catch_up
from ticksieve.tables.catalog import Namespace


def apply_corrections_and_backfill(
    notices: DataFrame,
    backfill: DataFrame,
    namespace: Namespace,
    settings: Settings = Settings(),
    days: Collection[str] | None = None,
) -> DataFrame:
    """Merge all ``notices`` to date and a ``backfill``, and return the gold repairs for ``days``.

    Corrections are applied first, so the backfill inserts only the trades that are still missing.
    Every step is idempotent, so an interrupted run can simply be restarted.
    """
    catch_up(namespace, settings)
    merge_into_silver(notices, namespace, settings.rules)
    reprocess_quarantine(notices, namespace, settings.rules)
    merge_backfill(backfill, namespace, settings.rules, notices)
    return repair_gold(namespace, settings, days)
