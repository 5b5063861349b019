"""Price and volume series tables, updated incrementally from silver by date partition.

A late trade shifts the row number of every later point for its pair, so storing global row numbers
would require a full rewrite on each update. Instead, points are numbered within their pair and day,
and a small table stores the point count per pair and day. Readers add the cumulative count as an
offset. An update therefore sorts only the changed silver partitions, and a chart reads only the
days it needs.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from ticksieve.functions.times import DAY, period_index
from ticksieve.functions.trades import PAIR_KEY, TRADE_ORDER
from ticksieve.operators.cuts import Cuts
from ticksieve.operators.joins import Lookup
from ticksieve.operators.ordered import number_rows
from ticksieve.streaming.runner import require_idle
from ticksieve.tables.catalog import ByDate, Namespace, Table, TableSpec
from ticksieve.tables.layers import SILVER

SERIES_SPECS = {
    value_col: TableSpec(
        name=f"series_{value_col}",
        comment=f"Every clean trade's {value_col}, numbered within its pair and day.",
        quality="gold",
        partition=ByDate("trade_date", "trade_time"),
        columns=f"crypto_pair string, day_point_no bigint, trade_time timestamp, {value_col} double",
    )
    for value_col in ("price", "size")
}

SERIES_DAYS = TableSpec(
    name="series_days",
    comment="The points of each pair and day, and a checksum of the files that they came from.",
    quality="gold",
    partition=ByDate("trade_date", "first_time"),
    columns="crypto_pair string, first_time timestamp, point_count bigint, silver_files bigint",
)


def update_series(namespace: Namespace) -> list[str]:
    """Incrementally update both series from silver, and return the days that were recomputed.

    Changes are detected from silver's file names, which are never reused. This covers appends,
    corrections, backfills and expiry without opening files in unchanged partitions; compacted days
    are also recomputed. Checksums are written last, so the next run recovers from an interruption.
    """
    require_idle(namespace)
    silver = namespace.table(SILVER)
    counts_table = namespace.table(SERIES_DAYS)
    silver.finish_swaps()
    checksums_df = compute_file_checksums(silver)
    processed_df = (
        counts_table.read()
        .select(col("trade_date").cast("string"), "silver_files")
        .distinct()
    )
    unmatched_df = (
        checksums_df.union(processed_df)
        .groupBy("day", "silver_files")
        .count()
        .where("count = 1")
    )
    changed_days = sorted({row.day for row in unmatched_df.collect()})
    if not changed_days:
        return []

    trades = silver.read(changed_days).withColumn(
        "day_no", period_index("trade_time", DAY)
    )
    # Put the day first so each task writes to few date partitions, which limits the file count.
    keys = ("day_no", *PAIR_KEY)
    boundaries = Cuts.of(trades.select(*keys, *TRADE_ORDER, "size"))
    for value_col, spec in SERIES_SPECS.items():
        order_by = ("trade_time", "trade_id", value_col)
        series_boundaries = boundaries.on([*keys, *order_by])
        points_df = number_rows(
            trades,
            keys,
            order_by,
            "day_point_no",
            ["trade_time", value_col],
            series_boundaries,
        )
        namespace.table(spec).overwrite(points_df, clear=changed_days)

    by_day = trades.groupBy(col("trade_date").cast("string").alias("day"), *PAIR_KEY)
    counts_df = by_day.agg(
        F.min("trade_time").alias("first_time"), count("*").alias("point_count")
    )
    counts_table.overwrite(
        counts_table.packed(counts_df.join(checksums_df, "day")), clear=changed_days
    )
    return changed_days


def read_series(
    namespace: Namespace, value_col: str = "price", days: Collection[str] | None = None
) -> DataFrame:
    """Read the ``price`` or ``size`` series for ``days`` (default: all), as of the last update.

    The columns match ``charts.price_series``. ``point_no`` counts from the pair's oldest trade in
    silver, regardless of which days are read.
    """
    counts_table = namespace.table(SERIES_DAYS)
    join_keys = [*PAIR_KEY, "trade_date"]
    # This window is small: the counts table has one row per pair and day.
    running_total = F.sum("point_count").over(
        Window.partitionBy(*PAIR_KEY).orderBy("trade_date")
    )
    offsets_df = counts_table.read().select(
        *join_keys, (running_total - col("point_count")).alias("earlier")
    )
    if days is not None:
        offsets_df = offsets_df.where(counts_table.holds(days))
    points_df = Lookup(offsets_df, join_keys).join(
        namespace.table(SERIES_SPECS[value_col]).read(days)
    )
    point_no = col("earlier") + col("day_point_no")
    return points_df.select(
        *PAIR_KEY, point_no.alias("point_no"), "trade_time", value_col
    )


def compute_file_checksums(silver: Table) -> DataFrame:
    """Return a checksum of the current file listing for each ``day``, as ``silver_files``."""
    by_day = silver.files().groupBy(col("partition").alias("day"))
    return by_day.agg(bit_xor(xxhash64("name", "length")).alias("silver_files"))
