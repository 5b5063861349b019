"""Helpers for building small test inputs. All trades are synthetic."""

import json
import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from ticksieve.operators.trades import enrich, normalize

# 2024-03-13 16:00:00 UTC
START_MS = 1_710_345_600_000

WIRE_TYPES = [
    ("ev", pa.string()),
    ("pair", pa.string()),
    ("p", pa.float64()),
    ("s", pa.float64()),
    ("t", pa.int64()),
    ("c", pa.list_(pa.int32())),
    ("i", pa.string()),
    ("x", pa.int32()),
    ("r", pa.int64()),
]
MESSAGE_SCHEMA = pa.schema([*WIRE_TYPES, ("batch_no", pa.int32())])
CORRECTION_SCHEMA = pa.schema(
    [
        ("correction_id", pa.int64()),
        ("issued_at", pa.timestamp("us")),
        ("x", pa.int32()),
        ("pair", pa.string()),
        ("i", pa.string()),
        ("kind", pa.string()),
        ("new_ev", pa.string()),
        ("new_p", pa.float64()),
        ("new_s", pa.float64()),
        ("new_t", pa.int64()),
    ]
)


def message(second: float = 0, **changes) -> dict:
    """Build a valid trade message ``second`` seconds after ``START_MS``, overriding fields with ``changes``."""
    event_time_ms = START_MS + round(second * 1000)
    defaults = {
        "ev": "XT",
        "pair": "X:BTC-USD",
        "p": 100.0,
        "s": 1.0,
        "t": event_time_ms,
        "c": [2],
    }
    return {**defaults, "i": f"at{second}", "x": 1, "r": event_time_ms + 100, **changes}


def make_correction(
    correction_id: int, trade_id: str, kind: str = "amend", **overrides
) -> dict:
    """Build a correction for a trade created by ``message``. Higher IDs have a later ``issued_at``."""
    trade_key = {"x": 1, "pair": "X:BTC-USD", "i": trade_id}
    return {
        "correction_id": correction_id,
        "issued_at": correction_id,
        **trade_key,
        "kind": kind,
        **overrides,
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = MESSAGE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def make_enriched_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return enrich(normalize(make_df(spark, rows)))


def land(landing_dir: Path, records: Iterable[dict | str], days_old: int = 0) -> Path:
    """Write a JSON Lines file to ``landing_dir`` and return its path.

    The file gets the latest modification time in the directory unless backdated with ``days_old``.
    """
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_index = sum(1 for _ in landing_dir.iterdir())
    temp_path = landing_dir / f".{file_index}.json"
    text = "".join(
        (record if isinstance(record, str) else json.dumps(record)) + "\n"
        for record in records
    )
    temp_path.write_text(text, encoding="utf-8")
    os.utime(temp_path, (1_700_000_000 + file_index - days_old * 86_400,) * 2)
    return temp_path.rename(landing_dir / f"{file_index}.json")


def seconds(column: str):
    """Convert a timestamp column to seconds since ``START_MS``."""
    return ((unix_millis(column) - START_MS) / 1000).alias(column)


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect ``columns`` as a sorted list of tuples, with nulls first."""
    return sorted(map(tuple, df.select(*columns).collect()), key=_nulls_first_key)


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
