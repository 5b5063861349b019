"""Resync gold with silver after late-arriving trades, backfills and corrections."""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    unix_millis,
    when,
)

from ticksieve.functions.times import MIN_EPOCH_MS, millis, add_duration
from ticksieve.operators.candles import GOLD_COLUMNS, PRICES, gold_candles
from ticksieve.sources.storage import materialize
from ticksieve.streaming.medallion import Settings
from ticksieve.streaming.runner import require_idle
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.expiry import Expiry
from ticksieve.tables.layers import GOLD, SILVER


def repair_gold(
    namespace: Namespace,
    settings: Settings = Settings(),
    days: Collection[str] | None = None,
) -> DataFrame:
    """Recompute the closed candles for ``days`` (default: all), and upsert those that differ.

    Returns the changed candles with ``late_count``, the number of trades missing from gold, and
    ``upsert_kind``: ``insert``, ``update``, or ``delete`` for a candle with no remaining trades.
    Candles that are still open in the stream or that contain expired trades are skipped.
    """
    require_idle(namespace)
    silver = namespace.table(SILVER)
    gold = namespace.table(GOLD)
    max_time_ms = silver.newest("trade_time")
    watermark = (
        MIN_EPOCH_MS
        if max_time_ms is None
        else max_time_ms - millis(settings.watermark_delay)
    )
    stored_df = gold.read(days).select(
        "candle_start", struct(*GOLD_COLUMNS).alias("stored")
    )
    is_fully_retained = Expiry.of(namespace).spares_time("candle_start")
    upsert_kind = (
        when(col("stored").isNull(), "insert")
        .when(col("trade_count").isNull(), "delete")
        .when(~_matches_stored(), "update")
    )
    candle_end = add_duration("candle_start", settings.candle_width)
    late_count = coalesce("trade_count", lit(0)) - coalesce(
        "stored.trade_count", lit(0)
    )
    repairs_df = materialize(
        gold_candles(silver.read(days), settings.candle_width)
        .join(stored_df, "candle_start", "full")
        .where(col("stored").isNotNull() | (unix_millis(candle_end) <= watermark))
        .withColumns(
            {
                "candle_end": candle_end,
                "late_count": late_count,
                "upsert_kind": upsert_kind,
            }
        )
        .where(col("upsert_kind").isNotNull() & is_fully_retained)
        .select(*GOLD_COLUMNS, "late_count", "upsert_kind")
    )
    gold.upsert(repairs_df, ["candle_start"], delete=col("upsert_kind") == "delete")
    return repairs_df


def _matches_stored() -> Column:
    """Check that a candle equals the stored one, allowing for floating-point summation error."""

    def is_equal(name: str) -> Column:
        return col(name).eqNullSafe(col(f"stored.{name}"))

    def is_close(name: str) -> Column:
        return F.abs(try_divide(name, f"stored.{name}") - 1) < 1e-9

    exact_checks = [is_equal(name) for name in (*PRICES, "trade_count")]
    approx_checks = [
        is_equal(name) | is_close(name).eqNullSafe(True)
        for name in ("volume_btc", "volume_usd")
    ]
    return reduce(and_, exact_checks + approx_checks)
