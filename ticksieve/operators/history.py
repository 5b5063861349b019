"""Version history of corrected trades, with a validity interval per version (SCD Type 2).

Silver keeps only the latest version of a trade. Audits, and backtests that must avoid look-ahead
bias, need a point-in-time view of the trades.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline_outer,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_micros,
)

from ticksieve.functions.times import from_utc_ntz, since_epoch
from ticksieve.functions.trades import TRADE_KEY
from ticksieve.operators.corrections import (
    CANCEL,
    NOTICE_COLUMNS,
    apply_amendments,
    filter_valid_notices,
)
from ticksieve.operators.joins import Lookup, shuffle_partitions
from ticksieve.operators.ordered import number_rows
from ticksieve.operators.quality import TRADE_RULES, Rule, filter_valid
from ticksieve.sources.storage import materialize

# Versions are processed in blocks so that a trade with many notices can't overload a single task.
VERSIONS_PER_BLOCK = 64


def build_trade_versions(
    messages: DataFrame, notices: DataFrame, rules: Sequence[Rule] = TRADE_RULES
) -> DataFrame:
    """Return one row for each version of the enriched ``messages`` that passes ``rules``.

    ``version_no`` 0 is the message as delivered, and a trade's n-th notice creates version n. An
    amendment is applied to the delivered values; a cancellation produces no row. A version is
    effective from ``valid_from``, when its notice ``correction_id`` was issued, until ``valid_to``,
    when the next one was; null means unbounded. Include invalid messages in the input, since an
    amendment can make them valid.
    """
    blocks_df = materialize(_version_blocks(notices))
    block = col("block")
    first_block_lookup = Lookup(blocks_df.where(block == 0).drop("block"), TRADE_KEY)
    joined_df = first_block_lookup.join(messages, "left")
    overflow_blocks_df = blocks_df.where(block > 0)
    if not overflow_blocks_df.isEmpty():
        max_block_lookup = Lookup(
            overflow_blocks_df.groupBy(*TRADE_KEY).agg(F.max(block).alias("block")),
            TRADE_KEY,
        )
        exploded_df = max_block_lookup.join(messages).withColumn(
            "block", explode(sequence(lit(1), block))
        )
        repartitioned_df = exploded_df.repartition(shuffle_partitions(exploded_df))
        overflow_joined_df = (
            Lookup(overflow_blocks_df, [*TRADE_KEY, "block"])
            .join(repartitioned_df)
            .drop("block")
        )
        joined_df = joined_df.unionByName(overflow_joined_df)
    versions = joined_df.select(*messages.columns, inline_outer("versions"))
    amended_df = apply_amendments(
        versions.where(~col("notice_kind").eqNullSafe(CANCEL))
    )
    return (
        filter_valid(amended_df, rules)
        .fillna({"version_no": 0})
        .drop("notice_id", "notice_kind")
    )


def get_versions_as_of(
    versions: DataFrame, moment: datetime | None = None
) -> DataFrame:
    """Return the versions effective as of ``moment`` (inclusive), or the current ones if omitted.

    A naive ``moment`` is treated as UTC. The cutoff applies to corrections, not to trade times.
    """
    if moment is None:
        return versions.where(isnull("valid_to"))
    as_of = timestamp_micros(lit(since_epoch(moment) // timedelta(microseconds=1)))
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    return versions.where(
        has_started & (isnull("valid_to") | (col("valid_to") > as_of))
    )


def _version_blocks(notices: DataFrame) -> DataFrame:
    """Collect each version's notice and validity interval into ``versions``, per trade and block."""
    numbered_df = materialize(
        number_rows(
            filter_valid_notices(notices),
            TRADE_KEY,
            NOTICE_COLUMNS[:2],
            "version_no",
            NOTICE_COLUMNS,
        )
    )
    issued_at = from_utc_ntz("issued_at")
    valid_from_df = numbered_df.withColumn("valid_from", issued_at).drop("issued_at")
    # Self-join on the version number to find the next notice; a window would sort all of a trade's
    # notices in one task.
    previous_version_no = (col("version_no") - 1).alias("version_no")
    valid_to_df = numbered_df.select(
        *TRADE_KEY, previous_version_no, issued_at.alias("valid_to")
    )
    versions = valid_from_df.join(valid_to_df, [*TRADE_KEY, "version_no"], "full")
    version_struct = struct(
        *(name for name in versions.columns if name not in TRADE_KEY)
    )
    block = expr(f"version_no DIV {VERSIONS_PER_BLOCK}").alias("block")
    return versions.groupBy(*TRADE_KEY, block).agg(
        collect_list(version_struct).alias("versions")
    )
