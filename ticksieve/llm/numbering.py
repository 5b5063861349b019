"""Exact row numbering for wide rows, with any number of ties in the sort key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from ticksieve.operators.cuts import Cuts
from ticksieve.operators.ordered import number_rows
from ticksieve.sources.storage import materialize


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    tiebreak_column: str,
    output_column: str,
) -> DataFrame:
    """Number the rows in each ``keys`` group from 1, by ``order_column`` and ``tiebreak_column``.

    ``tiebreak_column`` is dropped from the result. Range partition boundaries use only ``keys`` and
    ``order_column``, so the two scans that plan the single shuffle read no other columns. If more
    rows tie on those than one task should process, all rows are materialized with a unique id, so
    that a boundary can fall even between identical rows.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, tiebreak_column)
    ]
    sort_columns = [order_column, tiebreak_column]
    boundaries = Cuts.of(df.select(*keys, order_column))
    if boundaries.repeat():
        df = materialize(df.withColumn("_serial", monotonically_increasing_id()))
        sort_columns.append("_serial")
        boundaries = Cuts.of(df.select(*keys, *sort_columns))
    return number_rows(df, keys, sort_columns, output_column, value_columns, boundaries)
