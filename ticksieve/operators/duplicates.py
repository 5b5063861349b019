"""Deduplicate trades within the live feed and reconcile the feed with a backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, struct, when

from ticksieve.functions.times import MINUTE, period_index
from ticksieve.functions.trades import TRADE_KEY, has_trade_key
from ticksieve.operators.joins import Lookup

# Two messages for a trade are the same version if they match on these columns.
VERSION_COLUMNS = ("trade_time", "price", "size")


def deduplicate(trades: DataFrame) -> DataFrame:
    """Return the first delivery of each trade, with its delivery count in ``copies``.

    Messages without a trade key can't be identified as duplicates, so all of them are kept.
    """
    first_delivery = F.min(struct("batch_no", *_receipt_order_fields()))
    deduplicated_df = (
        trades.where(has_trade_key())
        .groupBy(*TRADE_KEY)
        .agg(first_delivery.alias("first"), count("*").alias("copies"))
        .select(
            *TRADE_KEY, *(f"first.{column}" for column in VERSION_COLUMNS), "copies"
        )
    )
    unkeyed_df = trades.where(~has_trade_key()).select(
        *TRADE_KEY, *VERSION_COLUMNS, lit(1).alias("copies")
    )
    return deduplicated_df.unionByName(unkeyed_df)


def find_version_conflicts(trades: DataFrame) -> DataFrame:
    """Return trades delivered in more than one version, with flags for the columns that differ."""
    keyed_df = trades.where(has_trade_key())
    diff_flags = {
        "price_differs": "price",
        "size_differs": "size",
        "time_differs": "trade_time",
    }
    # Comparing min and max finds the few conflicts in one shuffle; only their versions are counted.
    conflicts_df = (
        keyed_df.groupBy(*TRADE_KEY)
        .agg(
            *(
                (F.min(column) != F.max(column)).alias(flag)
                for flag, column in diff_flags.items()
            )
        )
        .where(" OR ".join(diff_flags))
    )
    return (
        Lookup(conflicts_df, TRADE_KEY, rare_matches=True)
        .join(keyed_df.select(*TRADE_KEY, *VERSION_COLUMNS))
        .groupBy(*TRADE_KEY, *diff_flags)
        .agg(
            count("*").alias("message_count"),
            count_distinct(*VERSION_COLUMNS).alias("version_count"),
        )
        .select(*TRADE_KEY, "message_count", "version_count", *diff_flags)
    )


def find_missed_trades(backfill: DataFrame, known: DataFrame) -> DataFrame:
    """Return the first received message of each backfilled trade that is missing from ``known``."""
    other_columns = [
        column
        for column in backfill.columns
        if column not in (*TRADE_KEY, *VERSION_COLUMNS)
    ]
    other_columns.remove("received_timestamp_ms")
    keyed_df = backfill.where(has_trade_key())
    # The backfill is the smaller side, so use its keys to prefilter known trades before any shuffle.
    backfill_lookup = Lookup(keyed_df.select(*TRADE_KEY).distinct(), TRADE_KEY)
    known_keys_df = backfill_lookup.candidates(known.select(*TRADE_KEY)).distinct()
    missing_lookup = Lookup(
        backfill_lookup.table.join(known_keys_df, list(TRADE_KEY), "left_anti"),
        TRADE_KEY,
    )
    # Selecting the first message sorts whole rows, so filter out known trades beforehand.
    first_messages_df = (
        missing_lookup.candidates(keyed_df)
        .groupBy(*TRADE_KEY)
        .agg(F.min(struct(*_receipt_order_fields(), *other_columns)).alias("first"))
        .select(*TRADE_KEY, "first.*")
        .select(backfill.columns)
    )
    return first_messages_df.join(missing_lookup.table, list(TRADE_KEY), "left_semi")


def compare_with_backfill(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Count trades by exchange and reconciliation ``status``.

    The status is ``match`` if both sides share a version of the trade, ``differs`` if both have
    the trade but share no version, and otherwise ``only_backfill`` or ``only_live``. A backfill
    covers only some minutes, so live-only trades are counted only within those minutes.
    """
    minute = period_index("trade_time", MINUTE).alias("minute")
    live, backfill = (
        df.where(has_trade_key()).select(*TRADE_KEY, *VERSION_COLUMNS, minute)
        for df in (live, backfill)
    )
    true_lit = lit(True)
    minute_lookup = Lookup(
        backfill.select("minute", true_lit.alias("covered")).distinct(), ["minute"]
    )
    backfill_keys_df = backfill.select(*TRADE_KEY, true_lit.alias("fetched")).distinct()
    backfill_lookup = Lookup(backfill_keys_df, TRADE_KEY, rare_matches=True)
    in_scope_df = minute_lookup.join(backfill_lookup.join(live, "left"), "left").where(
        "covered OR fetched"
    )
    is_live = col("is_live")
    is_backfill = col("is_backfill")
    versions_df = (
        in_scope_df.select(*TRADE_KEY, *VERSION_COLUMNS, true_lit.alias("is_live"))
        .union(backfill.select(*TRADE_KEY, *VERSION_COLUMNS, ~true_lit))
        .groupBy(*TRADE_KEY, *VERSION_COLUMNS)
        .agg(bool_or(is_live).alias("is_live"), bool_or(~is_live).alias("is_backfill"))
    )
    status = (
        when(bool_or(is_live & is_backfill), "match")
        .when(~bool_or(is_backfill), "only_live")
        .when(~bool_or(is_live), "only_backfill")
        .otherwise("differs")
    )
    return (
        versions_df.groupBy(*TRADE_KEY)
        .agg(status.alias("status"))
        .groupBy("exchange_id", "status")
        .agg(count("*").alias("trade_count"))
    )


def _receipt_order_fields() -> list:
    """Return struct fields that sort messages by receipt time (nulls last), then by version."""
    received_ms = col("received_timestamp_ms")
    return [received_ms.isNull().alias("not_received"), received_ms, *VERSION_COLUMNS]
