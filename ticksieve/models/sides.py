"""Classify trades as buys or sells from the surrounding price moves.

A buyer pays the ask and a seller hits the bid, so an uptick suggests a buy (the tick test, Lee and
Ready, 1991). A logistic regression combines that signal with the preceding and following moves.
The model works on *ticks*: a market's trades within one millisecond, which are nearly always fills
of a single order.
"""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lit,
    pmod,
    signum,
    unix_micros,
    when,
)

from ticksieve.functions.times import HOUR, MINUTE, period_index
from ticksieve.functions.trades import TRADE_KEY, MARKET_KEY, PAIR_KEY, trade_side
from ticksieve.operators.joins import Lookup
from ticksieve.operators.ordered import SLICE, with_lookback_columns
from ticksieve.sources.storage import materialize

_TICK = (*MARKET_KEY, "trade_time")
_LOOKBACK_TICKS = 4
_FEATURES = (
    "last_move",
    "last_change",
    "from_other_exchange",
    "next_here",
    "next_elsewhere",
)


def predict_sides(trades: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Return ``predicted_side`` for each trade that has no ``known_side`` or is held out.

    Every ``hold_out_every``-th hour is held out of training, so that accuracy can be evaluated
    on the output.
    """
    is_held_out = pmod(period_index("trade_time", HOUR), hold_out_every) == 0
    to_predict = is_held_out | isnull("known_side")
    trades = trades.select(
        *TRADE_KEY, "trade_time", "price", trade_side().alias("known_side")
    )
    ticks_df = materialize(tick_features(trades, to_predict))
    predicted_side = (
        when(_fit(ticks_df) >= 0, "buy").otherwise("sell").alias("predicted_side")
    )
    prediction_lookup = Lookup(
        ticks_df.where("to_predict").select(*_TICK, predicted_side), _TICK
    )
    return prediction_lookup.join(trades.where(to_predict))


def tick_features(
    trades: DataFrame, to_predict: Column, slice_width: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return one row per tick, with training label counts and the signs of nearby price moves."""
    label = when(~to_predict, col("known_side"))
    ticks_df = trades.groupBy(*_TICK).agg(
        (F.min("price") / 2 + F.max("price") / 2).alias("price"),
        count_if(label == "buy").alias("buys"),
        count_if(label == "sell").alias("sells"),
        bool_or(to_predict).alias("to_predict"),
    )
    sort_keys = ("trade_time", "exchange_id")
    price = col("price")
    exchange = col("exchange_id")

    def lag_features(window: WindowSpec) -> dict[str, Column]:
        lags = range(1, _LOOKBACK_TICKS + 1)
        directions = [signum(price - lag(price, n).over(window)) for n in lags]
        is_other_exchange = [lag(exchange, n).over(window) != exchange for n in lags]
        return {
            "last_move": directions[0],
            "last_change": coalesce(
                *(when(direction != 0, direction) for direction in directions)
            ),
            "from_other_exchange": coalesce(*map(when, is_other_exchange, directions)),
        }

    def lead_features(reversed_window: WindowSpec) -> dict[str, Column]:
        next_move = signum(lag(price).over(reversed_window) - price)
        is_same_exchange = lag(exchange).over(reversed_window) == exchange
        return {
            "next_here": when(is_same_exchange, next_move),
            "next_elsewhere": when(~is_same_exchange, next_move),
        }

    slice_index = period_index("trade_time", slice_width)
    reverse_sort_keys = {
        "earlier": -unix_micros("trade_time"),
        "lacks_exchange": exchange.isNull(),
        "lower_exchange": -exchange.cast("bigint"),
    }
    reversed_ticks_df = ticks_df.withColumns({**reverse_sort_keys, SLICE: -slice_index})
    with_lead_df = with_lookback_columns(
        reversed_ticks_df, PAIR_KEY, list(reverse_sort_keys), lead_features
    )
    return (
        with_lookback_columns(
            with_lead_df.withColumn(SLICE, slice_index),
            PAIR_KEY,
            sort_keys,
            lag_features,
            _LOOKBACK_TICKS,
        )
        .fillna(0.0, list(_FEATURES))
        .select(*_TICK, *_FEATURES, "buys", "sells", "to_predict")
    )


def _fit(ticks_df: DataFrame) -> Column:
    """Fit the classifier and return the log-odds of a buy as a column expression.

    Falls back to the plain tick test unless the training data contains both classes. Each feature
    is -1, 0 or 1, so input of any size aggregates to at most 486 weighted examples.
    """
    training_df = materialize(
        ticks_df.groupBy(*_FEATURES)
        .agg(F.sum("buys").alias("1"), F.sum("sells").alias("0"))
        .unpivot(list(_FEATURES), ["0", "1"], "label", "weight")
        .where(col("weight") > 0)
        .withColumn("label", col("label").cast("double"))
    )
    if training_df.select("label").distinct().count() < 2:
        return col("last_change")
    assembled_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        assembled_df
    )
    terms = (
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
