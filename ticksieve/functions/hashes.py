"""Row hashes that can be summed into a checksum to compare two datasets without a shuffle."""

from pyspark.sql import Column
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import ArrayType, StructType

from ticksieve.functions.numbers import widen_to_decimal


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of the columns in ``schema``, cast to decimal for safe summing.

    Spark's hash skips nulls, so a null indicator is also hashed for each column.
    """
    hash_inputs = []
    for field in schema:
        is_nested = isinstance(field.dataType, (ArrayType, StructType))
        column = col(field.name)
        hash_inputs += [column.isNull(), column.cast("string") if is_nested else column]
    return widen_to_decimal(xxhash64(*hash_inputs))
