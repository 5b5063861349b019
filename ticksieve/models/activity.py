"""Forecast each listed pair's trade count one hour ahead.

A single linear model for all pairs predicts ``ln(1 + trades)`` from the pair's baseline level, its
recent deviations from that baseline, and the time of day. Counts for low-activity pairs are mostly
noise, so the features also include interaction terms scaled by the pair's activity.
"""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    pmod,
    sequence,
    sin,
    timestamp_millis,
)

from ticksieve.functions.times import HOUR, millis, period_index
from ticksieve.functions.trades import PAIR_KEY
from ticksieve.sources.storage import materialize

_RECENT_HOURS = 6


def forecast_activity(
    trades: DataFrame, pairs: DataFrame, day: date, training_hours: int = 48
) -> DataFrame:
    """Return the actual and predicted trade count for each pair and hour of ``day``.

    The model is fitted on the ``training_hours`` before ``day``, and each prediction uses only
    data from earlier hours.
    """
    if training_hours <= _RECENT_HOURS:
        raise ValueError(f"training needs more than {_RECENT_HOURS} hours")
    forecast_start = (day - date(1970, 1, 1)).days * 24
    first_hour = forecast_start - training_hours
    last_hour = forecast_start + 23
    hour, hour_ms = col("hour"), millis(HOUR)
    counts_df = (
        # Filter on the stored timestamp for predicate pushdown, which the derived hour would block.
        trades.where(
            col("trade_timestamp_ms").between(
                first_hour * hour_ms, (last_hour + 1) * hour_ms - 1
            )
        )
        .select(*PAIR_KEY, period_index("trade_time", HOUR).alias("hour"))
        .groupBy(*PAIR_KEY, hour)
        .agg(count("*").alias("trade_count"))
    )
    all_hours = explode(sequence(lit(first_hour), lit(last_hour))).alias("hour")
    features = _feature_columns()
    hourly_df = materialize(
        pairs.select(col("pair").alias(*PAIR_KEY), all_hours)
        .join(counts_df, [*PAIR_KEY, "hour"], "left")
        .fillna(0, ["trade_count"])
        .withColumn("label", log1p("trade_count"))
        .withColumns(features)
        .where(hour >= first_hour + _RECENT_HOURS)
    )
    predicted_log_count = _fit(hourly_df.where(hour < forecast_start), list(features))
    return hourly_df.where(hour >= forecast_start).select(
        *PAIR_KEY,
        timestamp_millis(hour.cast("bigint") * millis(HOUR)).alias("hour_start"),
        "trade_count",
        expm1(greatest(predicted_log_count, lit(0.0))).alias("predicted_count"),
    )


def _feature_columns() -> dict[str, Column]:
    window = Window.partitionBy(*PAIR_KEY).orderBy("hour")

    def trailing_mean(num_hours: int) -> Column:
        return avg("label").over(window.rowsBetween(-num_hours, -1))

    baseline = avg("label").over(window.rowsBetween(Window.unboundedPreceding, -1))
    activity = 1 - exp(-baseline)
    last_hour_deviation = trailing_mean(1) - baseline
    recent_deviation = trailing_mean(_RECENT_HOURS) - baseline
    angle = pmod("hour", 24) * (2 * math.pi / 24)
    return {
        "usual": baseline,
        "active": activity,
        "last_hour": last_hour_deviation,
        "last_hour_if_active": last_hour_deviation * activity,
        "recent": recent_deviation,
        "recent_if_active": recent_deviation * activity,
        "clock_sin": sin(angle) * activity,
        "clock_cos": cos(angle) * activity,
    }


def _fit(training_df: DataFrame, features: list[str]) -> Column:
    """Fit the regression and return the predicted log count as a column expression.

    Falls back to the pair's baseline if the training labels have no variance.
    """
    if not training_df.agg(F.max("label") > F.min("label")).first()[0]:
        return col("usual")
    assembled_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        training_df
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(assembled_df)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
