"""Queries that fit models on a capture and return predictions for the same capture."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticksieve.models.activity import forecast_activity
from ticksieve.models.anomalies import score_candles
from ticksieve.models.regimes import find_regimes
from ticksieve.models.sides import predict_sides
from ticksieve.plans.inputs import load_market_trades
from ticksieve.sources.capture import Capture


def trade_side_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the side (buy or sell) of unlabeled trades and of trades in every fifth hour."""
    return predict_sides(load_market_trades(spark, folder))


def activity_forecast(
    spark: SparkSession, folder: str, day: date = date(2025, 3, 10)
) -> DataFrame:
    """Return hourly trade counts and one-hour-ahead forecasts for each listed pair on ``day``."""
    return forecast_activity(
        load_market_trades(spark, folder), Capture(spark, folder).pairs(), day
    )


def activity_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the hours of all pairs into four regimes by activity, trade value and price range."""
    return find_regimes(load_market_trades(spark, folder))


def anomalous_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Score each one-minute candle for anomalous price change, range and volume within its pair."""
    return score_candles(load_market_trades(spark, folder))
