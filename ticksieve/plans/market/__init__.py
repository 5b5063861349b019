"""Candles, indicators and other per-pair metrics."""

from pyspark.sql import DataFrame, SparkSession

from ticksieve.jobs.derived import write_pair_candles
from ticksieve.operators import candles, indicators, market, outliers, sketches
from ticksieve.plans.inputs import load_enriched_messages, load_market_trades
from ticksieve.sources.capture import Capture
from ticksieve.tables.catalog import Namespace


def pair_candles_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table of one-minute candles for each pair in the multi-pair feed."""
    return write_pair_candles(
        load_enriched_messages(spark, folder), Namespace.scratch(spark, "candles")
    )


def candle_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Return five-minute, hourly and daily candles per pair."""
    return candles.rollup_candles(load_market_trades(spark, folder))


def candles_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return one-minute candles per pair, filling gaps of up to 30 minutes."""
    return candles.fill_gaps(candles.pair_candles(load_market_trades(spark, folder)))


def value_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return dollar bars: one candle for every $50,000 traded in a pair."""
    return candles.value_bars(load_market_trades(spark, folder))


def daily_pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's daily close, turnover, average prices and day-over-day change."""
    return market.daily_summary(load_market_trades(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five gainers and losers per hour."""
    return market.top_movers(load_market_trades(spark, folder))


def market_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily turnover and market share by sector and exchange, with subtotals."""
    capture = Capture(spark, folder)
    return market.volume_rollup(
        load_market_trades(spark, folder), capture.pairs(), capture.exchanges()
    )


def largest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest trades per pair and day."""
    return market.largest_trades(load_market_trades(spark, folder))


def buy_sell_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly buy and sell volume per pair."""
    return market.buy_sell_flow(load_market_trades(spark, folder))


def condition_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return trade counts and turnover by condition code and exchange."""
    return market.condition_breakdown(load_market_trades(spark, folder))


def cross_exchange_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest- and highest-priced exchanges and their spread, per pair and minute."""
    return market.exchange_spread(load_market_trades(spark, folder))


def large_trade_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price just before and one minute after each trade of $10,000 or more."""
    return market.large_trade_impact(load_market_trades(spark, folder))


def candle_moving_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bollinger Bands (20 candles, two standard deviations) of one-minute closes."""
    return indicators.bollinger_bands(load_market_trades(spark, folder))


def candle_ema(spark: SparkSession, folder: str) -> DataFrame:
    """Return exponential moving averages and the relative strength of one-minute closes."""
    return indicators.exponential_averages(load_market_trades(spark, folder))


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's daily volatility and maximum drawdown, from five-minute closes."""
    return indicators.realized_volatility(load_market_trades(spark, folder))


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of hourly returns for every combination of two listed pairs."""
    pairs = Capture(spark, folder).pairs()
    return indicators.return_correlation(load_market_trades(spark, folder), pairs)


def bad_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades that deviate by more than 20% from their pair's hourly median price."""
    return outliers.bad_ticks(load_market_trades(spark, folder))


def clipped_reference_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return an hourly reference price per pair, with outliers removed by sigma clipping."""
    return outliers.sigma_clipped_prices(load_market_trades(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper percentiles of each pair's trade values."""
    return sketches.value_quantiles(load_market_trades(spark, folder))


def frequent_trade_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trade sizes that account for roughly 1% or more of a pair's trades."""
    return sketches.frequent_sizes(load_market_trades(spark, folder))
