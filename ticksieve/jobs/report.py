"""Build the datasets for all six charts from the silver and quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ticksieve.operators import charts
from ticksieve.operators.joins import union_all
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.layers import QUARANTINE, SILVER


def write_report(namespace: Namespace) -> DataFrame:
    """Write each dataset to the table ``chart_<dataset>``.

    Returns each dataset's row count and the number of messages those rows represent.
    """
    silver_df = namespace.table(SILVER).read()
    quarantined_df = namespace.table(QUARANTINE).read()
    outcomes_df = silver_df.select(lit(True).alias("clean")).union(
        quarantined_df.select(lit(False))
    )
    boundaries = charts.compute_series_boundaries(silver_df)
    datasets = {
        "price_series": (
            "Price over time.",
            charts.price_series(silver_df, boundaries),
        ),
        "volume_series": (
            "Volume per trade.",
            charts.volume_series(silver_df, boundaries),
        ),
        "value_histogram": (
            "Distribution of trade values.",
            charts.value_histogram(silver_df),
        ),
        "price_volume_points": (
            "Price versus volume.",
            charts.price_volume_points(silver_df),
        ),
        "quality_summary": (
            "Clean versus quarantined messages.",
            charts.quality_summary(outcomes_df, col("clean")),
        ),
        "quarantine_reasons": (
            "Why messages were quarantined.",
            charts.quarantine_reasons(quarantined_df),
        ),
    }
    count_dfs = []
    for name, (comment, df) in datasets.items():
        saved_df = namespace.save(f"chart_{name}", comment, df)
        message_count = (
            F.sum("trade_count") if "trade_count" in saved_df.columns else count("*")
        )
        count_dfs.append(
            saved_df.agg(
                lit(name).alias("dataset"),
                count("*").alias("row_count"),
                coalesce(message_count, lit(0)).alias("message_count"),
            )
        )
    return union_all(count_dfs)
