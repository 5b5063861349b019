"""Apply upstream correction notices that amend or cancel trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ticksieve.functions.numbers import round_to_cents
from ticksieve.functions.times import from_epoch_ms
from ticksieve.functions.trades import TRADE_KEY, turnover
from ticksieve.operators.joins import Lookup

AMEND = "amend"
CANCEL = "cancel"

# Maps each amendable trade column to the notice field that holds its new value.
AMENDABLE_COLUMNS = {
    "event_type": "new_ev",
    "price": "new_p",
    "size": "new_s",
    "trade_timestamp_ms": "new_t",
}
# Notice columns other than the trade key. The first two define the order of a trade's notices.
NOTICE_COLUMNS = ("issued_at", "notice_id", "notice_kind", *AMENDABLE_COLUMNS.values())


def filter_valid_notices(notices: DataFrame) -> DataFrame:
    """Return amend and cancel notices with a non-null trade key, renamed for ``apply_amendments``."""
    return (
        notices.withColumnsRenamed(dict(zip(("x", "pair", "i"), TRADE_KEY)))
        .where(col("kind").isin(AMEND, CANCEL))
        .dropna(subset=list(TRADE_KEY))
        .withColumnsRenamed({"correction_id": "notice_id", "kind": "notice_kind"})
        .select(*TRADE_KEY, *NOTICE_COLUMNS)
    )


def get_latest_notices(notices: DataFrame) -> Lookup:
    """Return a lookup table of the latest amend or cancel notice for each trade.

    Joining it adds ``notice_id``, ``notice_kind`` and the new values.
    """
    latest_df = (
        filter_valid_notices(notices)
        .groupBy(*TRADE_KEY)
        .agg(F.max(struct(*NOTICE_COLUMNS)).alias("last"))
    )
    lookup_df = latest_df.select(*TRADE_KEY, "last.*").drop("issued_at")
    return Lookup(lookup_df, TRADE_KEY, rare_matches=True)


def apply_corrections(trades: DataFrame, notices: DataFrame) -> DataFrame:
    """Drop cancelled trades and update amended ones, using each trade's latest notice."""
    joined_df = get_latest_notices(notices).join(trades, "left")
    active_df = joined_df.where(~col("notice_kind").eqNullSafe(CANCEL))
    return apply_amendments(active_df).drop("notice_id", "notice_kind")


def apply_amendments(joined_df: DataFrame) -> DataFrame:
    """Overwrite trade columns with the non-null values of the joined amendment, if any.

    The original values are preserved in ``uncorrected``, and every amendment is applied to those.
    This makes the operation idempotent, and a later amendment fully supersedes an earlier one.
    """
    current_values = struct(*AMENDABLE_COLUMNS)
    audit_columns = {"correction_id": lit(None), "uncorrected": lit(None)}
    audit_columns.update(
        {name: col(name) for name in audit_columns if name in joined_df.columns}
    )
    original_values = coalesce(audit_columns["uncorrected"], current_values)
    is_amended = col("notice_kind") == AMEND
    updates = {
        column: when(
            is_amended, coalesce(notice_field, original_values[column])
        ).otherwise(col(column))
        for column, notice_field in AMENDABLE_COLUMNS.items()
    }
    updates["uncorrected"] = when(is_amended, original_values).otherwise(
        audit_columns["uncorrected"]
    )
    updates["correction_id"] = when(is_amended, col("notice_id")).otherwise(
        audit_columns["correction_id"]
    )
    derived_columns = {
        "trade_time": from_epoch_ms(col("trade_timestamp_ms")),
        "trade_value_usd": round_to_cents(turnover()),
    }
    return (
        joined_df.withColumns(updates)
        .withColumns(derived_columns)
        .drop(*AMENDABLE_COLUMNS.values())
    )
