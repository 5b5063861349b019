"""Sampling and approximate aggregates. Mergeable sketches need one pass and minimal shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_percentile,
    call_function,
    col,
    count,
    explode,
    expm1,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    rand,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from ticksieve.functions.times import HOUR, from_epoch_ms, period_start, utc_date
from ticksieve.functions.trades import PAIR_KEY, has_trade_key, turnover
from ticksieve.operators.joins import Lookup
from ticksieve.operators.ordered import top_n_per_group

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 4_000

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14

# Expected number of occurrences in the pilot sample of a trade with enough duplicates to be
# selected despite a high initial draw.
_EXPECTED_SAMPLE_HITS = 60
_MIN_SAMPLE_HITS = 10


def value_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of trade value per pair."""
    quantiles = _quantiles(turnover(), {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return trades.groupBy(*PAIR_KEY).agg(count("*").alias("trade_count"), *quantiles)


def feed_latency(trades: DataFrame) -> DataFrame:
    """Estimate trade-to-receipt latency percentiles per exchange and hour of receipt."""
    received_at = from_epoch_ms(col("received_timestamp_ms"))
    latency = col("received_timestamp_ms") - col("trade_timestamp_ms")
    return (
        trades.where(received_at.isNotNull())
        .groupBy("exchange_id", period_start(received_at, HOUR).alias("hour_start"))
        .agg(
            count("*").alias("message_count"),
            *_quantiles(latency, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
            F.max(latency).alias("max_ms"),
        )
    )


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Estimate distinct trades and pairs per exchange and day. Exchange totals have a null date."""
    hashes = {
        "distinct_trades": xxhash64("crypto_pair", "trade_id"),
        "distinct_pairs": xxhash64("crypto_pair"),
    }
    daily_sketches = (
        trades.where(has_trade_key())
        .groupBy("exchange_id", utc_date("trade_time").alias("trade_date"))
        .agg(
            count("*").alias("message_count"),
            *(
                hll_sketch_agg(key, _REGISTER_BITS).alias(name)
                for name, key in hashes.items()
            ),
        )
    )
    exchange = col("exchange_id")
    day = col("trade_date")
    return daily_sketches.groupingSets(
        [[exchange, day], [exchange]], exchange, day
    ).agg(
        F.sum("message_count").alias("message_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashes),
    )


def frequent_sizes(
    trades: DataFrame, inverse_support: int = 100, min_trades: int = 200
) -> DataFrame:
    """Find the sizes that account for at least ``1 / inverse_support`` of a pair's trades.

    Every size that meets the threshold is reported, and none below half of it. The frequent-items
    sketch overestimates a count by less than a seventh of the threshold.
    """
    top_k = call_function(
        "approx_top_k", col("size"), lit(2 * inverse_support), lit(20 * inverse_support)
    )
    total = col("pair_trade_count")
    estimate = col("count")
    return (
        trades.groupBy(*PAIR_KEY)
        .agg(top_k.alias("top"), count("*").alias("pair_trade_count"))
        .where(total >= min_trades)
        .select(*PAIR_KEY, total, inline("top"))
        .where(4 * inverse_support * estimate >= 3 * total)
        .select(
            *PAIR_KEY,
            col("item").alias("size"),
            estimate.alias("estimated_count"),
            total,
        )
    )


def sample_per_exchange(trades: DataFrame, size: int = 500, seed: int = 0) -> DataFrame:
    """Return a uniform sample of ``size`` trades per exchange, each with its sampling ``weight``.

    Each trade gets an exponential draw derived from its content hash, and the lowest draws are
    selected, so the sample is independent of input order and partitioning. Duplicates get
    independent draws: the minimum of ``n`` draws is one draw divided by ``n``, and the others are
    exponential offsets from it. For heavily duplicated trades, only the lowest ``size`` offsets
    matter. They are generated from uniform draws bounded by the next order statistic, which is
    computed from a sum of exponential spacings (Renyi, 1953).
    """
    trade_columns = (
        "exchange_id",
        *PAIR_KEY,
        "trade_id",
        "trade_time",
        "price",
        "size",
    )
    copies = col("copies")
    copy_no = col("copy_no")
    exchange_counts = Lookup(trades.groupBy("exchange_id").count(), ["exchange_id"])
    content_hash = xxhash64(lit(seed), *trade_columns).alias("contents")
    hashed_trades = exchange_counts.join(trades.select(*trade_columns, content_hash))
    spacing_sum = aggregate(
        sequence(lit(1), lit(size + 1)),
        lit(0.0),
        lambda acc, n: acc - ln(_uniform_draw(-n)) / (copies - n),
    )
    draw_offset = when(
        copy_no > 0, -log1p(-col("ceiling") * _uniform_draw(copy_no))
    ).otherwise(0)
    draws = (
        _contenders(hashed_trades, size)
        .groupBy(*trade_columns, "contents", "count")
        .agg(count("*").alias("copies"))
        .withColumn(
            "ceiling", when(copies > size + 1, -expm1(-spacing_sum)).otherwise(1.0)
        )
        .withColumn("copy_no", explode(sequence(lit(0), least(copies - 1, lit(size)))))
        .withColumn("draw", -ln(_uniform_draw(lit(0))) / copies + draw_offset)
    )
    sample = top_n_per_group(
        draws, ["exchange_id"], ["draw", *trade_columns[1:]], size, "place"
    )
    weight = col("count") / least("count", lit(size))
    return sample.select(*trade_columns, weight.alias("weight"))


def _uniform_draw(index: Column) -> Column:
    """Derive a deterministic uniform draw in (0, 1) from the ``contents`` hash and ``index``."""
    return (shiftrightunsigned(xxhash64("contents", index), 12) + 0.5) / 2.0**52


def _contenders(hashed_trades: DataFrame, size: int) -> DataFrame:
    """Prefilter each exchange's ``count`` trades to about ``sqrt(count * size)`` sample candidates.

    Selected trades have draws below ``(2 * size + 100) / count``. A trade with a high initial draw
    qualifies only if it has many duplicates, in which case a small pilot sample detects it. Each
    bound fails with probability below 1e-15, so in practice the filter doesn't change the result.
    """
    rate = sqrt(_EXPECTED_SAMPLE_HITS * (2 * size + 100) / col("count"))
    pilot_counts = (
        hashed_trades.where((rate < 1) & (rand(0) < rate)).groupBy("contents").count()
    )
    heavy_hitters = pilot_counts.where(
        f"count >= {_MIN_SAMPLE_HITS}"
    ).withColumnRenamed("count", "sightings")
    has_low_draw = (rate >= 1) | (-ln(_uniform_draw(lit(0))) < rate)
    flagged_trades = Lookup(heavy_hitters, ["contents"]).join(hashed_trades, "left")
    return flagged_trades.where(has_low_draw | isnotnull("sightings"))


def _quantiles(value: Column, shares: dict[str, float]) -> list[Column]:
    """Return one named column per quantile, all computed from a single sketch."""
    estimates = approx_percentile(value, list(shares.values()), _QUANTILE_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(shares)]
