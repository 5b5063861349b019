"""Column expressions and keys for normalised trade messages."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, when

PAIR_KEY = ("crypto_pair",)

# A market is one pair on one exchange.
MARKET_KEY = ("crypto_pair", "exchange_id")

# Composite key of a trade. Trade IDs alone are not unique across exchanges and pairs.
TRADE_KEY = ("exchange_id", "crypto_pair", "trade_id")

# Sort order for trade series. Timestamps often tie, and arrival order is non-deterministic.
TRADE_ORDER = ("trade_time", "trade_id", "price")

# Condition codes that identify the taker side.
SELL_CODE = 1
BUY_CODE = 2


def has_trade_key() -> Column:
    """Check that all trade key columns are populated. The result is never null."""
    return (
        col("exchange_id").isNotNull()
        & col("crypto_pair").isNotNull()
        & col("trade_id").isNotNull()
        & (col("trade_id") != "")
    )


def turnover() -> Column:
    """Return the unrounded USD value of the trade."""
    return col("price") * col("size")


def trade_side() -> Column:
    """Return ``buy`` or ``sell``, or null if the condition codes indicate neither side or both."""
    is_buy, is_sell = (
        array_contains("conditions", code).eqNullSafe(True)
        for code in (BUY_CODE, SELL_CODE)
    )
    return when(is_buy & ~is_sell, "buy").when(is_sell & ~is_buy, "sell")
