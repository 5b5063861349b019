"""The feed's message schema and readers for its landing folders."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

# Maps each trade message key to its SQL type and table column name.
WIRE_FIELDS = {
    "ev": ("string", "event_type"),
    "pair": ("string", "crypto_pair"),
    "p": ("double", "price"),
    "s": ("double", "size"),
    "t": ("bigint", "trade_timestamp_ms"),
    "c": ("array<int>", "conditions"),
    "i": ("string", "trade_id"),
    "x": ("int", "exchange_id"),
    "r": ("bigint", "received_timestamp_ms"),
}
WIRE_SCHEMA = ", ".join(
    f"{key} {sql_type}" for key, (sql_type, _) in WIRE_FIELDS.items()
)
UPLOAD_SCHEMA = f"{WIRE_SCHEMA}, batch_no int"
CORRUPT_RECORD_COLUMN = "_corrupt_record"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": False,
    # By default a carriage return also ends a line, although JSON treats it as whitespace.
    "lineSep": "\n",
    "recursiveFileLookup": True,
}

# By default a file stream silently skips files a week older than the newest one it has seen, which
# can drop backlog files moved into the landing folder. This limit covers any modification time.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": f"{10_000 * 366}d"}


@dataclass(frozen=True)
class Field:
    """An additional message field: its JSON ``key``, output column name and SQL type."""

    key: str
    column: str
    kind: str


def read_landed(
    spark: SparkSession,
    landing_path: str,
    keep_corrupt: bool = False,
    added: Sequence[Field] = (),
) -> DataFrame:
    """Read all JSON Lines files under ``landing_path``, mapping ``added`` fields to their columns.

    Each object produces one row, including objects in an array. Values of the wrong type become
    null and invalid JSON becomes a row of nulls, so no line can fail the read. Text after a
    line's first value is ignored, and doubles accept NaN and infinities, quoted or unquoted.
    With ``keep_corrupt``, ``_corrupt_record`` holds the raw text of lines that didn't fully parse.
    """
    if keep_corrupt:
        added = [*added, Field(CORRUPT_RECORD_COLUMN, CORRUPT_RECORD_COLUMN, "string")]
    return _select_message_columns(
        spark.read.schema(_build_schema(added))
        .options(**_JSON_OPTIONS)
        .json(landing_path),
        added,
    )


def stream_landed(
    spark: SparkSession,
    landing_path: str,
    max_files: int | None = 1,
    added: Sequence[Field] = (),
) -> DataFrame:
    """Like ``read_landed``, but stream up to ``max_files`` new files per micro-batch (None for all).

    A file is new if the stream hasn't read its path, regardless of its modification time.
    """
    reader = spark.readStream.schema(_build_schema(added)).options(
        **_JSON_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _select_message_columns(reader.json(landing_path), added)


def stream_uploads(spark: SparkSession, landing_path: str) -> DataFrame:
    """Stream decoded messages that land as Parquet, one folder per upload.

    Each micro-batch reads all new files, so it contains only whole uploads provided that each
    upload's folder is moved into place after it is fully written.
    """
    reader = spark.readStream.schema(UPLOAD_SCHEMA).option("recursiveFileLookup", True)
    return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(landing_path)


def list_landed_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """List ``batch_no``, ``source_file``, ``file_bytes`` and ``modified_at`` for the current files.

    No files are opened. Like the readers, this skips hidden and zero-byte files.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_path)
    )
    return listing.select(
        *_source_metadata_columns(),
        col("length").alias("file_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def _build_schema(added: Sequence[Field]) -> str:
    return ", ".join(
        [
            WIRE_SCHEMA,
            *(f"{_quote_identifier(field.key)} {field.kind}" for field in added),
        ]
    )


def _select_message_columns(messages: DataFrame, added: Sequence[Field]) -> DataFrame:
    added_columns = (
        col(_quote_identifier(field.key)).alias(field.column) for field in added
    )
    return messages.select(*WIRE_FIELDS, *added_columns, *_source_metadata_columns())


def _quote_identifier(key: str) -> str:
    return "`" + key.replace("`", "``") + "`"


def _source_metadata_columns() -> list[Column]:
    """Return columns for the upload number (from an ``upload=<n>`` folder, if any) and file path."""
    path = col("_metadata.file_path")
    upload = substring_index(substring_index(path, "/upload=", -1), "/", 1)
    return [upload.try_cast("int").alias("batch_no"), path.alias("source_file")]
