"""Strict validation of individual JSON lines.

Spark's JSON functions ignore trailing text and don't distinguish ``1`` from ``1.0`` or ``1e0``.
These checks need to detect both, so they run in Python, and only on atypical lines.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
# Literals that Spark's JSON reader parses as doubles, whether quoted or unquoted.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_STRING_OR_BRACKET = re.compile(_STRING_PATTERN + "|[][{}]", re.DOTALL)
_STRING_OR_NON_FINITE = re.compile(
    "|".join([f"({_STRING_PATTERN})", *map(re.escape, _NON_FINITE_LITERALS)]), re.DOTALL
)
# Three nesting levels: the message array, a message, and its conditions array.
_MAX_PARSE_DEPTH = 3
_INTEGER_BITS = {"int": 32, "bigint": 64}


def get_line_error(line: str, field_types: dict[str, str]) -> str | None:
    """Return the first of ``not_json``, ``not_message`` or ``wrong_type`` that applies, or None."""
    if not line.strip(" \t\r\n"):
        return None
    try:
        items = _parse_items(line)
    except ValueError:
        return "not_json"
    if any(type(item) is not dict for item in items):
        return "not_message"
    types_match = all(
        _matches_type(item.get(key), sql_type)
        for item in items
        for key, sql_type in field_types.items()
    )
    return None if types_match else "wrong_type"


def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate ``(batch_no, line, copies)`` rows into partial message counts per key and JSON type."""
    for batch in batches:
        counts = Counter()
        for batch_no, line, line_count in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            try:
                items = _parse_items(line)
            except ValueError:
                continue
            for item in items:
                if type(item) is dict:
                    counts[
                        batch_no, tuple(item), tuple(map(type, item.values()))
                    ] += line_count
        rows = [
            # A JSON escape can produce a lone surrogate, which UTF-8 can't encode.
            (
                batch_no,
                key.encode(errors="replace").decode(),
                _JSON_TYPES[value_type],
                count,
            )
            for (batch_no, keys, value_types), count in counts.items()
            for key, value_type in zip(keys, value_types)
        ]
        if rows:
            arrow_types = (pa.int32(), pa.string(), pa.string(), pa.int64())
            columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*rows), arrow_types)
            ]
            yield pa.record_batch(
                columns, ["batch_no", "key_name", "json_type", "message_count"]
            )


def _parse_items(line: str) -> list:
    line = _STRING_OR_NON_FINITE.sub(lambda match: match[1] or " 0.5 ", line)
    try:
        value = _parse_json(line)
    except RecursionError:
        value = _parse_json(_prune_deep_values(line))
    return value if type(value) is list else [value]


def _parse_json(text: str) -> object:
    return json.loads(text, parse_int=_parse_integer)


def _prune_deep_values(line: str) -> str:
    """Validate deeply nested arrays and objects, innermost first, and replace them with empty ones."""
    stack: list[list[str]] = [[]]
    offset = 0
    for match in _STRING_OR_BRACKET.finditer(line):
        token = match.group()
        stack[-1].append(line[offset : match.start()])
        offset = match.end()
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > _MAX_PARSE_DEPTH:
                _parse_json(value)
                value = value[0] + value[-1]
            stack[-1].append(value)
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return "".join([*stack[0], line[offset:]])


def _parse_integer(digits: str) -> int | float:
    """Parse an integer literal, falling back to float above 20 characters.

    Python rejects integers with thousands of digits, and none over 20 fits an integer column anyway.
    """
    return int(digits) if len(digits) <= 20 else float(digits)


def _matches_type(value: object, sql_type: str) -> bool:
    if value is None or sql_type == "string":
        return True
    if sql_type == "double":
        return type(value) in (int, float) or value in _NON_FINITE_LITERALS
    if sql_type == "array<int>":
        return type(value) is list and all(
            _matches_type(element, "int") for element in value
        )
    bound = 2 ** (_INTEGER_BITS[sql_type] - 1)
    return type(value) is int and -bound <= value < bound
