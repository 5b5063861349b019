"""Materialize intermediate tables in shared cluster storage, so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ticksieve.session import overridden
from ticksieve.sources.storage import create_scratch_folder, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    # The upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python hold each batch off-heap, and text columns make batches large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_active_materializer: ContextVar[Materializer | None] = ContextVar(
    "interim", default=None
)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist, and read it back."""
    spark = df.sparkSession
    with overridden(spark, _WRITE_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new scratch folder, which is retained because the result reads from it."""
    if materializer := _active_materializer.get():
        return materializer(df)
    return write_table(df, f"{create_scratch_folder(df.sparkSession, label).path}/rows")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the block exits."""
    with temporary_folder(spark, label) as folder:
        yield lambda df: write_table(df, f"{folder.path}/{uuid.uuid4().hex}")


@contextmanager
def interim_results(spark: SparkSession) -> Iterator[None]:
    """Redirect ``materialize`` calls in the block to temporary tables that are deleted on exit."""
    with workspace(spark, "interim") as materializer:
        reset_token = _active_materializer.set(materializer)
        try:
            yield
        finally:
            _active_materializer.reset(reset_token)
