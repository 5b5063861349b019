"""Price and volume charts for any time range and resolution, without scanning all of its trades.

A rollup table stores silver pre-aggregated at several widths. A query reads the middle of its range
from the widest rollups that fit, the unaligned edges from narrower ones, and only the remaining
seconds from silver. Days that have changed since the last rollup update are also read from silver.
Results therefore always reflect the current trades, and an update only makes queries cheaper.
"""

from collections.abc import Collection, Iterator, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lit,
    timestamp_millis,
    to_date,
    unix_date,
)

from ticksieve.functions.times import (
    DAY,
    MIN_EPOCH_MS,
    HOUR,
    MAX_EPOCH_MS,
    MINUTE,
    millis,
    since_epoch,
)
from ticksieve.jobs.series import compute_file_checksums
from ticksieve.operators.outlines import OUTLINE_COLUMNS, to_outlines, merge
from ticksieve.operators.quality import MARKET_RULES, filter_valid
from ticksieve.tables.catalog import ByDate, Namespace, TableSpec
from ticksieve.tables.layers import SILVER

# Each width evenly divides the next, and the last evenly divides a day.
ROLLUP_WIDTHS = (MINUTE, 15 * MINUTE, 4 * HOUR)

ROLLUPS = TableSpec(
    name="outlines",
    comment="Each pair's first, last, lowest and highest trade and its volume, at several widths.",
    quality="gold",
    partition=ByDate("trade_date", "period_start"),
    columns=OUTLINE_COLUMNS,
)

ROLLUP_DAYS = TableSpec(
    name="outlined_days",
    comment="A checksum of the files of silver that each day's outlines came from.",
    quality="gold",
    partition=ByDate("trade_date", "day_start"),
    columns="day_start timestamp, silver_files bigint",
)


class TimeRange(NamedTuple):
    """The range ``[start_ms, end_ms)``, read from rollups of ``width_ms``, or raw trades if 0."""

    start_ms: int
    end_ms: int
    width_ms: int = 0

    def holds(self, time_col: str) -> Column:
        """Return a filter for ``time_col`` in this range, with a partition pruning predicate."""
        bounds = (self.start_ms, self.end_ms - 1)
        dates = (date_from_unix_date(lit(ms // millis(DAY))) for ms in bounds)
        timestamps = (timestamp_millis(lit(ms)) for ms in bounds)
        return col("trade_date").between(*dates) & col(time_col).between(*timestamps)


def split_time_range(
    start_ms: int, end_ms: int, widths_ms: Sequence[int]
) -> Iterator[TimeRange]:
    """Split a time range into as few aligned periods as the ascending ``widths_ms`` allow."""
    if start_ms >= end_ms:
        return
    if not widths_ms:
        yield TimeRange(start_ms, end_ms)
        return
    *narrower_widths, width = widths_ms
    aligned_start = -(-start_ms // width) * width
    aligned_end = end_ms // width * width
    if aligned_start >= aligned_end:
        yield from split_time_range(start_ms, end_ms, narrower_widths)
        return
    yield from split_time_range(start_ms, aligned_start, narrower_widths)
    yield TimeRange(aligned_start, aligned_end, width)
    yield from split_time_range(aligned_end, end_ms, narrower_widths)


def update_rollups(namespace: Namespace) -> list[str]:
    """Recompute the rollups for changed silver days in a single scan, and return those days.

    Safe to run while the streams are active. Files are listed before they are read and checksums are
    written last, so a day stays stale if it receives data during the update or the update is interrupted.
    """
    silver, rollups, rollup_days = map(namespace.table, (SILVER, ROLLUPS, ROLLUP_DAYS))
    checksums = compute_file_checksums(silver)
    stale_days = sorted(
        day
        for day, is_fresh in _get_freshness_by_day(checksums, namespace).items()
        if not is_fresh
    )
    if not stale_days:
        return []
    trades = filter_valid(silver.read(stale_days), MARKET_RULES)
    aggregated = merge(merge(to_outlines(trades), ROLLUP_WIDTHS[:1]), ROLLUP_WIDTHS)
    # This sort order lets a query for a single width or pair skip most row groups.
    sort_columns = ["width_ms", "crypto_pair", "period_start"]
    rollups.overwrite(
        rollups.packed(aggregated), clear=stale_days, sort_by=sort_columns
    )
    day_start = timestamp_millis(unix_date(to_date("day")).cast("bigint") * millis(DAY))
    updated_checksums = checksums.where(col("day").isin(stale_days)).withColumn(
        "day_start", day_start
    )
    rollup_days.overwrite(updated_checksums, clear=stale_days)
    return stale_days


def read_rollups(
    namespace: Namespace,
    width: timedelta,
    start: datetime | None = None,
    end: datetime | None = None,
    pairs: Collection[str] | None = None,
) -> DataFrame:
    """Return silver's trades in ``[start, end)``, aggregated into periods of ``width``.

    Periods are epoch-aligned, so the first and last may be partial. Naive datetimes are UTC. Omitting
    ``start``, ``end`` or ``pairs`` disables that filter. Trades without a pair or finite numbers are
    excluded. A ``width`` that is not a whole number of minutes is computed entirely from silver.
    """
    if millis(width) < 1:
        raise ValueError("a period must last at least a millisecond")
    start_ms = MIN_EPOCH_MS if start is None else _ceil_epoch_ms(start)
    end_ms = MAX_EPOCH_MS + 1 if end is None else _ceil_epoch_ms(end)
    usable_widths_ms = [
        millis(rollup_width)
        for rollup_width in ROLLUP_WIDTHS
        if not width % rollup_width
    ]
    rollup_ranges = [
        part
        for part in split_time_range(start_ms, end_ms, usable_widths_ms)
        if part.width_ms
    ]

    silver = namespace.table(SILVER)
    rollups = namespace.table(ROLLUPS)
    freshness = _get_freshness_by_day(compute_file_checksums(silver), namespace)
    is_fresh = silver.holds([day for day in freshness if freshness[day]])
    pair_filter = lit(True) if pairs is None else col("crypto_pair").isin(list(pairs))

    range_filters = (
        part.holds("period_start") & (col("width_ms") == part.width_ms)
        for part in rollup_ranges
    )
    stored_rollups = rollups.read().where(
        is_fresh & pair_filter & reduce(or_, range_filters, lit(False))
    )
    trades = silver.read().where(
        pair_filter & TimeRange(start_ms, end_ms).holds("trade_time")
    )
    if rollup_ranges:
        head = TimeRange(start_ms, rollup_ranges[0].start_ms)
        tail = TimeRange(rollup_ranges[-1].end_ms, end_ms)
        trades = trades.where(
            ~is_fresh | head.holds("trade_time") | tail.holds("trade_time")
        )
    trade_rollups = to_outlines(filter_valid(trades, MARKET_RULES))
    return merge(
        trade_rollups.union(stored_rollups.select(trade_rollups.columns)), [width]
    )


def _get_freshness_by_day(
    checksums: DataFrame, namespace: Namespace
) -> dict[str, bool]:
    """Map each day in silver or the rollups to whether its current and recorded checksums match."""
    rollup_days = namespace.table(ROLLUP_DAYS).read()
    recorded_checksums = rollup_days.select(
        col("trade_date").cast("string"), "silver_files"
    )
    checksums_match = (count("*") == 2) & (
        F.min("silver_files") == F.max("silver_files")
    )
    return dict(
        checksums.union(recorded_checksums)
        .groupBy("day")
        .agg(checksums_match)
        .collect()
    )


def _ceil_epoch_ms(timestamp: datetime) -> int:
    """Convert ``timestamp`` to epoch milliseconds, rounding up."""
    return -millis(-since_epoch(timestamp))
