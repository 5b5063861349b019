"""Data quality rules, filters for valid and quarantined rows, and quality reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from ticksieve.functions.times import MINUTE, from_epoch_ms, period_start, add_duration
from ticksieve.operators.joins import Lookup
from ticksieve.operators.reconciliation import compare_messages
from ticksieve.operators.trades import audit_timestamp


@dataclass(frozen=True)
class Rule:
    """A named SQL condition on a trade. A row fails if the condition is false or null."""

    name: str
    condition: str
    reason: str = "Unknown"

    def fails(self) -> Column:
        return ~coalesce(expr(self.condition), lit(False))


# The standard rules, in order of precedence for the quarantine reason. Spark treats NaN as greater
# than zero, but Parquet statistics exclude it, so pushing down a bare "> 0" could drop NaN rows.
TRADE_RULES = (
    Rule("valid_price", "price > 0 OR isnan(price)", "Invalid price"),
    Rule("valid_size", "size > 0 OR isnan(size)", "Invalid size"),
    Rule("valid_trade_time", "trade_time IS NOT NULL", "Missing trade time"),
    Rule("valid_event_type", "event_type = 'XT'", "Unexpected event type"),
)

FINITE_NUMBERS = Rule(
    "finite_numbers",
    "abs(price) < double('inf') AND abs(size) < double('inf')",
    "Not finite",
)
HAS_PAIR = Rule("has_pair", "crypto_pair IS NOT NULL", "Missing pair")

# A single far-future trade would permanently advance the watermark and make all real trades late.
NOT_IN_FUTURE = Rule(
    "not_ahead",
    "CAST(trade_timestamp_ms AS DECIMAL(20, 0)) - received_timestamp_ms <= 60000",
)

# These two rules require the columns added by ``with_listing_flags``.
LISTED_EXCHANGE = Rule("listed_exchange", "exchange_listed", "Unlisted exchange")
LISTED_PAIR = Rule("listed_pair", "pair_listed", "Unlisted pair")

# Rules a row must pass to be included in a pair's price and volume metrics.
MARKET_RULES = (*TRADE_RULES, FINITE_NUMBERS, HAS_PAIR)


def is_valid(rules: Sequence[Rule] = TRADE_RULES) -> Column:
    """Return a non-null boolean column that is true if the row passes every rule."""
    return coalesce(_combine_conditions(rules), lit(False))


def filter_valid(trades: DataFrame, rules: Sequence[Rule] = TRADE_RULES) -> DataFrame:
    """Return the rows that pass every rule."""
    return trades.where(_combine_conditions(rules))


def quarantine(
    trades: DataFrame, rules: Sequence[Rule] = TRADE_RULES, now: Column | None = None
) -> DataFrame:
    """Return exactly the rows that ``filter_valid`` rejects.

    ``failed_rules`` lists every rule that a row fails, and ``quarantine_reason`` comes from the
    first failed rule.
    """
    return trades.where(~is_valid(rules)).withColumns(
        {
            "quarantine_reason": coalesce(*(when(r.fails(), r.reason) for r in rules)),
            "quarantined_at": audit_timestamp(now),
            "failed_rules": array_compact(
                array(*(when(r.fails(), r.name) for r in rules))
            ),
        }
    )


def with_listing_flags(
    trades: DataFrame, exchanges: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add ``exchange_listed`` and ``pair_listed``: true if listed, otherwise null."""
    lookups = (
        (
            exchanges,
            col("exchange_id").try_cast("int"),
            "exchange_id",
            "exchange_listed",
        ),
        (pairs, col("pair"), "crypto_pair", "pair_listed"),
    )
    for reference_df, key_expr, join_key, flag in lookups:
        lookup_df = reference_df.select(
            key_expr.alias(join_key), lit(True).alias(flag)
        ).dropna()
        trades = Lookup(lookup_df, [join_key]).join(trades, "left")
    return trades


def rule_report(
    trades: DataFrame, rules: Sequence[Rule] = TRADE_RULES, keys: Sequence[str] = ()
) -> DataFrame:
    """Count passes and failures per rule and ``keys``. A row counts under every rule it fails."""
    failed_rule_count = reduce(add, (rule.fails().cast("int") for rule in rules))
    total = count("*")
    rule_metrics = (
        struct(
            lit(rule.name).alias("rule_name"),
            (total - count_if(rule.fails())).alias("passed_count"),
            count_if(rule.fails()).alias("failed_count"),
            count_if(rule.fails() & (failed_rule_count == 1)).alias(
                "failed_alone_count"
            ),
            try_divide(count_if(rule.fails()), total).alias("failed_share"),
        )
        for rule in rules
    )
    metrics_df = trades.groupBy(*keys).agg(array(*rule_metrics).alias("results"))
    return metrics_df.select(*keys, inline("results"))


def quarantine_alerts(
    trades: DataFrame,
    rules: Sequence[Rule] = TRADE_RULES,
    window_duration: timedelta = 15 * MINUTE,
    max_count: int = 3,
    max_percent: int = 10,
) -> DataFrame:
    """Return the windows where failures exceed both ``max_count`` and ``max_percent`` of messages.

    Messages are windowed by receipt time, since the trade time itself may be invalid.
    """
    received_at = from_epoch_ms(col("received_timestamp_ms"))
    message_count = col("message_count")
    failed_count = col("quarantined_count")
    return (
        trades.where(received_at.isNotNull())
        .groupBy(period_start(received_at, window_duration).alias("window_start"))
        .agg(
            count("*").alias("message_count"),
            count_if(~is_valid(rules)).alias("quarantined_count"),
        )
        .where(
            (failed_count > max_count)
            & (failed_count * 100 > message_count * max_percent)
        )
        .select(
            "window_start",
            add_duration("window_start", window_duration).alias("window_end"),
            message_count,
            failed_count,
            (failed_count / message_count).alias("quarantined_share"),
        )
    )


def reconcile(
    bronze: DataFrame, silver: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count each table's rows, and the messages lost or added by the quality split, per upload."""
    tables = {
        "bronze_count": bronze,
        "silver_count": silver,
        "quarantine_count": quarantined,
    }
    return compare_messages(tables, ["batch_no"])


def _combine_conditions(rules: Sequence[Rule]) -> Column:
    return reduce(and_, (expr(rule.condition) for rule in rules), lit(True))
