"""Detect malformed lines and schema drift, which parsing with a fixed schema would hide."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, make_valid_utf8, when

from ticksieve.functions.json_lines import count_keys, get_line_error
from ticksieve.sources.wire import WIRE_FIELDS

_FIELD_TYPES = {key: data_type for key, (data_type, _) in WIRE_FIELDS.items()}

# Map each column type to a regex that matches only valid values, and an example value.
_INT = "-?(?:0|[1-9][0-9]{0,8})"
_PLAIN_VALUE_PATTERNS = {
    "string": (r'"[^"\\\x00-\x1f]*+"', ""),
    "double": (r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?", 0),
    "int": (_INT, 0),
    "bigint": ("-?(?:0|[1-9][0-9]{0,17})", 0),
    "array<int>": (rf"\[(?:{_INT}(?:, ?{_INT})*+)?\]", []),
}


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that can't be parsed without data loss, with the error type in ``problem``.

    The error types are ``not_json``, ``not_message`` (neither an object nor an array of objects)
    and ``wrong_type`` (a value doesn't match its field's type). Missing and unknown keys are
    allowed, as are the NaN and infinity literals that the reader accepts.
    """
    field_types = _FIELD_TYPES

    @arrow_udf("string")
    def validate_lines(batch: pa.Array) -> pa.Array:
        return pa.array(
            [get_line_error(line, field_types) for line in batch.to_pylist()],
            pa.string(),
        )

    # Mark the UDF nondeterministic so that Spark calls it once, and only after the first filter.
    error_type = validate_lines.asNondeterministic()(make_valid_utf8("raw_line"))
    return (
        lines.where(~_matches_expected_format(col("raw_line")))
        .select("line_id", "batch_no", error_type.alias("problem"), "raw_line")
        .where(col("problem").isNotNull())
    )


def profile_schema_drift(lines: DataFrame) -> DataFrame:
    """Report the message count and the first and last upload per top-level key and JSON type."""
    line = col("raw_line")
    placeholder = json.dumps(
        {
            key: _PLAIN_VALUE_PATTERNS[data_type][1]
            for key, data_type in _FIELD_TYPES.items()
        }
    )
    # Lines in the expected format share one schema, so Python parses just one of them per upload.
    canonical_line = when(_matches_expected_format(line), placeholder).otherwise(
        make_valid_utf8(line)
    )
    return (
        lines.groupBy("batch_no", canonical_line.alias("line"))
        .agg(count("*").alias("copies"))
        .mapInArrow(
            count_keys,
            "batch_no int, key_name string, json_type string, message_count bigint",
        )
        .groupBy("key_name", "json_type")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
        .withColumn("in_schema", col("key_name").isin(*WIRE_FIELDS))
    )


def _matches_expected_format(line: Column) -> Column:
    """Check for a single JSON object with exactly the schema's keys, in order, and plain values."""
    field_patterns = (
        f'"{key}": ?{_PLAIN_VALUE_PATTERNS[data_type][0]}'
        for key, data_type in _FIELD_TYPES.items()
    )
    return line.rlike(r"\A\{" + ", ?".join(field_patterns) + r"\}\z")
