"""Reader for captures: feed recordings and related tables, stored as Parquet in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticksieve.sources.wire import UPLOAD_SCHEMA, WIRE_SCHEMA

CAPTURE_SCHEMAS = {
    "trade_messages": UPLOAD_SCHEMA,
    "trade_lines": "line_id bigint, batch_no int, raw_line string",
    "backfill_messages": WIRE_SCHEMA,
    "trade_corrections": (
        "correction_id bigint, issued_at timestamp_ntz, x int, pair string, i string,"
        " kind string, new_ev string, new_p double, new_s double, new_t bigint"
    ),
    "pairs": "pair string, sector string, price_band double",
    "exchanges": "exchange_id bigint, exchange_name string, home_region string",
}


@dataclass(frozen=True)
class Capture:
    """Reader for a capture's tables, each stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def messages(self) -> DataFrame:
        """Read the decoded, unvalidated messages for all pairs, with their upload numbers."""
        return self._read("trade_messages")

    def lines(self) -> DataFrame:
        """Read the raw text lines of one subscription's landed files."""
        return self._read("trade_lines")

    def backfill(self) -> DataFrame:
        """Read the messages that were refetched after dropped connections."""
        return self._read("backfill_messages")

    def corrections(self) -> DataFrame:
        """Read the correction notices that amend or cancel trades."""
        return self._read("trade_corrections")

    def pairs(self) -> DataFrame:
        """Read the pair reference table, with one row per listed pair."""
        return self._read("pairs")

    def exchanges(self) -> DataFrame:
        """Read the exchange reference table, with one row per listed exchange."""
        return self._read("exchanges")

    def _read(self, table_name: str) -> DataFrame:
        reader = self.spark.read.schema(CAPTURE_SCHEMAS[table_name])
        return reader.parquet(f"{self.folder}/{table_name}.parquet")
