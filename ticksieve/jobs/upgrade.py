"""Schema evolution: add new feed fields without reloading data that is already ingested."""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql.types import ArrayType, DataType, StructType

from ticksieve.operators.corrections import AMENDABLE_COLUMNS
from ticksieve.sources.wire import CORRUPT_RECORD_COLUMN, WIRE_FIELDS, Field
from ticksieve.streaming.runner import require_idle
from ticksieve.tables.catalog import Namespace
from ticksieve.tables.layers import LAYERS

# Types that JSON decodes to, Parquet can store and the jobs can compare (maps are not orderable).
_PRIMITIVE_TYPES = set(
    "boolean byte short integer long float double decimal string date timestamp".split()
)
# Temporary columns that jobs add to a table's rows during processing.
_RESERVED_COLUMNS = {
    *WIRE_FIELDS,
    *AMENDABLE_COLUMNS.values(),
    "notice_id",
    "notice_kind",
    "outcome",
}


def add_fields(namespace: Namespace, fields: Sequence[Field]) -> list[Field]:
    """Register ``fields`` for decoding and add their columns to bronze, silver and quarantine.

    Returns the newly added fields; the operation is idempotent. No data files are rewritten, so
    existing rows are null in the new columns until a full refresh decodes their files again. The
    streams must be stopped. They resume from their checkpoints, keeping their open candles and
    watermark. If any field conflicts with another key or column, it is rejected and no fields are
    added.
    """
    require_idle(namespace)
    tables = [namespace.table(spec) for spec in LAYERS if spec.holds_messages]
    existing_fields = namespace.added_fields.read()
    new_fields = [
        field
        for field in dict.fromkeys(map(_validate_field, fields))
        if field not in existing_fields
    ]
    used_keys = {
        *WIRE_FIELDS,
        CORRUPT_RECORD_COLUMN,
        "_metadata",
        *(field.key for field in existing_fields),
    }
    used_columns = _RESERVED_COLUMNS.union(*(table.read().columns for table in tables))
    _require_unused_names([field.key for field in new_fields], used_keys, "key")
    _require_unused_names(
        [field.column for field in new_fields], used_columns, "column"
    )
    if new_fields:
        # Once the fields are registered, tables evolve their schema on open, so an interruption is safe.
        namespace.added_fields.extend(new_fields)
    for table in tables:
        table.widen([*existing_fields, *new_fields])
    return new_fields


def _validate_field(field: Field) -> Field:
    """Validate the field and normalize its type name, so that ``long`` and ``BIGINT`` are equal."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", field.column):
        raise ValueError(f"not a column name in lower case: {field.column!r}")
    data_type = DataType.fromDDL(field.kind)
    if not _is_supported_type(data_type):
        raise ValueError(f"the type of {field.column} is not supported: {field.kind}")
    return replace(field, kind=data_type.simpleString())


def _is_supported_type(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_supported_type(data_type.elementType)
    if isinstance(data_type, StructType):
        field_checks = (
            field.name.isidentifier() and _is_supported_type(field.dataType)
            for field in data_type
        )
        return len(data_type) > 0 and all(field_checks)
    return data_type.typeName() in _PRIMITIVE_TYPES


def _require_unused_names(
    names: list[str], used_names: set[str], name_type: str
) -> None:
    """Raise if a name is already in use, ignoring case because Spark is case-insensitive."""
    seen = {name.lower() for name in used_names}
    for name in names:
        if name.lower() in seen:
            raise ValueError(f"the {name_type} {name!r} is in use")
        seen.add(name.lower())
