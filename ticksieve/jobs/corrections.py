"""Apply upstream amendments and cancellations to the stored tables.

Each job takes all notices issued so far. A row that moves between tables is first inserted into
the target, if not already present, and then deleted from the source, so an interrupted or repeated
run neither loses nor duplicates it. A row whose corrected time is before silver's retention cutoff
is treated as expired and is not written to silver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ticksieve.functions.times import MINUTE, period_start
from ticksieve.functions.trades import TRADE_KEY, PAIR_KEY
from ticksieve.jobs.derived import PAIR_CANDLES
from ticksieve.operators.candles import PRICES, pair_candles
from ticksieve.operators.corrections import (
    AMEND,
    AMENDABLE_COLUMNS,
    CANCEL,
    apply_amendments,
    get_latest_notices,
)
from ticksieve.operators.duplicates import find_missed_trades
from ticksieve.operators.joins import Lookup
from ticksieve.operators.quality import (
    MARKET_RULES,
    TRADE_RULES,
    Rule,
    is_valid,
    filter_valid,
    quarantine,
)
from ticksieve.sources.storage import materialize
from ticksieve.streaming.runner import require_readers_caught_up
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.expiry import Expiry
from ticksieve.tables.layers import QUARANTINE, SILVER


def merge_into_silver(
    notices: DataFrame, namespace: Namespace, rules: Sequence[Rule] = TRADE_RULES
) -> None:
    """Apply updates and deletes to silver, and quarantine rows that an amendment makes invalid.

    Only date partitions containing a changed row, before or after correction, are rewritten. The
    gold stream must have caught up (see ``medallion.catch_up``).
    """
    require_readers_caught_up(namespace, SILVER)
    silver = namespace.table(SILVER)
    quarantine_table = namespace.table(QUARANTINE)
    latest_notices = get_latest_notices(notices)
    notice_id = col("notice_id")
    correction_id = col("correction_id")
    is_pending = notice_id.isNotNull() & ~notice_id.eqNullSafe(correction_id)
    pending_df = materialize(latest_notices.join(silver.read()).where(is_pending))
    source_partitions = silver.partitions_of(pending_df)
    if not source_partitions:
        return
    amended_df = apply_amendments(pending_df.where(col("notice_kind") == AMEND))
    valid_df = filter_valid(amended_df, rules).where(Expiry.of(namespace).spares_time())

    invalid_df = quarantine_table.missing(
        amended_df.where(~is_valid(rules)), among=correction_id.isNotNull()
    )
    quarantine_table.append(quarantine(invalid_df, rules))

    affected_partitions = {*source_partitions, *silver.partitions_of(valid_df)}
    existing_df = silver.read(affected_partitions)
    unchanged_df = (
        latest_notices.join(existing_df, "left")
        .where(~is_pending)
        .select(existing_df.columns)
    )
    silver.overwrite(
        unchanged_df.unionByName(valid_df.select(existing_df.columns)),
        clear=source_partitions,
    )


def reprocess_quarantine(
    notices: DataFrame, namespace: Namespace, rules: Sequence[Rule] = TRADE_RULES
) -> DataFrame:
    """Amend and revalidate quarantined rows, and move those that now pass to silver.

    Returns every row that was in quarantine, with its ``outcome``: ``no_correction``,
    ``cancelled``, ``recovered`` or ``still_bad``. Only ``recovered`` rows leave quarantine;
    ``still_bad`` rows are updated with their amended values and failure reason. A recovered row
    is not inserted if it would duplicate a backfilled trade.
    """
    require_readers_caught_up(namespace, QUARANTINE)
    silver = namespace.table(SILVER)
    quarantine_table = namespace.table(QUARANTINE)
    quarantined_df = quarantine_table.read()
    notice_kind = col("notice_kind")
    outcome = col("outcome")
    revalidated_df = materialize(
        apply_amendments(
            get_latest_notices(notices).join(quarantined_df, "left")
        ).withColumn(
            "outcome",
            when(notice_kind.isNull(), "no_correction")
            .when(notice_kind == CANCEL, "cancelled")
            .when(is_valid(rules), "recovered")
            .otherwise("still_bad"),
        )
    )
    is_recovered = outcome == "recovered"
    should_insert = is_recovered & Expiry.of(namespace).spares_time()
    recovered_df = _exclude_backfilled_trades(
        revalidated_df.where(should_insert), silver.read()
    )
    silver.append(silver.missing(recovered_df, among=col("correction_id").isNotNull()))

    partitions = quarantine_table.partitions_of(
        revalidated_df.where(notice_kind == AMEND)
    )
    affected_df = revalidated_df.where(quarantine_table.holds(partitions))
    invalid_df = quarantine(
        affected_df.where(outcome == "still_bad"), rules, col("quarantined_at")
    )
    unchanged_df = affected_df.where(outcome.isin("no_correction", "cancelled"))
    quarantine_table.overwrite(unchanged_df.unionByName(invalid_df), clear=partitions)

    return revalidated_df.select(
        *TRADE_KEY,
        outcome,
        col("notice_id").alias("correction_id"),
        "event_type",
        "price",
        "size",
        "trade_time",
        when(is_recovered, col("trade_value_usd")).alias("trade_value_usd"),
    )


def restate_candles(
    enriched_df: DataFrame, notices: DataFrame, namespace: Namespace
) -> DataFrame:
    """Recompute stored pair candles that contain a corrected trade, before or after correction.

    ``enriched_df`` must contain all messages as received, including invalid ones, because an
    amendment can make them valid. Candles with no remaining trades are deleted. Returns the
    restated candles, with their previously stored trade count as ``old_trade_count``.
    """
    table = namespace.table(PAIR_CANDLES)
    keys = [*PAIR_KEY, "candle_start"]
    latest_notices = get_latest_notices(notices)

    def select_valid_trades(messages: DataFrame) -> DataFrame:
        return filter_valid(messages, MARKET_RULES).select(
            *TRADE_KEY,
            "trade_time",
            "price",
            "size",
            "trade_value_usd",
            period_start("trade_time", MINUTE).alias("candle_start"),
        )

    required_cols = {*TRADE_KEY, *AMENDABLE_COLUMNS, "trade_time", "trade_value_usd"}
    matched_df = materialize(
        latest_notices.join(enriched_df.select(*sorted(required_cols)))
    )
    amended_df = select_valid_trades(
        apply_amendments(matched_df.where(col("notice_kind") == AMEND))
    )
    affected_candles = Lookup(
        select_valid_trades(matched_df).union(amended_df).select(*keys).distinct(), keys
    )
    unchanged_df = latest_notices.join(
        affected_candles.join(select_valid_trades(enriched_df), "left_semi"),
        "left_anti",
    )
    old_counts_df = table.read(table.partitions_of(affected_candles.table)).select(
        *keys, col("trade_count").alias("old_trade_count")
    )
    restated_df = materialize(
        affected_candles.table.join(
            pair_candles(unchanged_df.unionByName(amended_df)), keys, "left"
        )
        .join(old_counts_df, keys, "left")
        .fillna(0, ["old_trade_count", "trade_count"])
    )
    table.upsert(restated_df, keys, delete=col("trade_count") == 0)
    return restated_df.select(
        *keys, "old_trade_count", "trade_count", *PRICES, "volume"
    )


def _exclude_backfilled_trades(
    recovered_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Drop recovered rows that would duplicate a backfilled trade.

    A backfilled row replaces a missed trade, so it must remain the only row for its trade key.
    """
    is_backfilled = col("backfilled")
    silver_backfill_df = silver_df.where(is_backfilled)
    recovered_backfill_df = recovered_df.where(is_backfilled)
    if silver_backfill_df.isEmpty() and recovered_backfill_df.isEmpty():
        return recovered_df
    live_df = Lookup(silver_backfill_df.select(*TRADE_KEY), TRADE_KEY).join(
        recovered_df.where(is_backfilled.isNull()), "left_anti"
    )
    known_keys_df = silver_df.select(*TRADE_KEY).union(live_df.select(*TRADE_KEY))
    return materialize(
        live_df.unionByName(find_missed_trades(recovered_backfill_df, known_keys_df))
    )
