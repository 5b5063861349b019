"""Partitioned Parquet tables in Spark's catalog, shared by streaming and batch jobs.

Streams append through ``foreachBatch`` instead of Spark's file sink, because the sink's metadata
log would hide files that a batch job later corrects or compacts in the same folder. Appends use
``INSERT INTO``, which Spark commits only when all of its tasks have succeeded. Updates write
whole partitions to a staging folder and then swap them in. Concurrent writers to the same table
are not supported.
"""

import re
import secrets
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract,
    substring_index,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.types import StructType

from ticksieve.functions.times import HOUR, millis, period_index, utc_date
from ticksieve.operators.joins import join_null_safe
from ticksieve.session import overridden, limit_split_size, unsorted_writes
from ticksieve.sources.storage import (
    Folder,
    materialize,
    create_scratch_folder,
    temporary_folder_in,
)
from ticksieve.sources.wire import UNLIMITED_FILE_AGE_OPTIONS, Field
from ticksieve.tables.added_fields import AddedFields

# Every table records the micro-batch that wrote a row, and when its partition was rewritten.
_AUDIT_COLUMNS_DDL = "stream_batch bigint, rewritten_at timestamp"


@dataclass(frozen=True)
class ByDate:
    """Partition a table by the UTC date of its timestamp column ``time``."""

    name: str
    time: str
    kind = "date"

    def value(self) -> Column:
        return utc_date(self.time)


@dataclass(frozen=True)
class ByHour:
    """Partition a table by the epoch hour of ``time``, for streams that update their rows."""

    name: str
    time: str
    kind = "int"

    def value(self) -> Column:
        return period_index(self.time, HOUR).cast(self.kind)

    @staticmethod
    def of_ms(epoch_ms: int) -> int:
        return epoch_ms // millis(HOUR)


@dataclass(frozen=True)
class ByNumber:
    """Partition a table by an integer SQL expression over its columns."""

    name: str
    expression: str
    kind = "int"

    def value(self) -> Column:
        return expr(self.expression).cast(self.kind)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Writers may omit the ``optional`` columns, which default to null."""

    name: str
    comment: str
    quality: str
    partition: ByDate | ByHour | ByNumber
    columns: str
    optional: str = ""
    # Whether the table stores messages, in which case it includes the namespace's added fields.
    holds_messages: bool = False


class Namespace:
    """A catalog database and the folder that stores its tables and streaming checkpoints.

    Tables are registered on first use, so reusing the same ``location`` recovers them even
    with an in-memory catalog.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        if not re.fullmatch(r"\w+(\.\w+)?", name):
            raise ValueError(f"not a database name: {name!r}")
        self.spark = spark
        self.name = name
        requested_uri = location and Folder(spark, location).uri()
        location_clause = (
            f"LOCATION {_quote_string_literal(requested_uri)}" if requested_uri else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} {location_clause}")
        self.folder = Folder(
            spark, unquote(spark.catalog.getDatabase(name).locationUri)
        )
        if requested_uri and requested_uri != self.folder.uri():
            raise ValueError(f"the database {name} already lies in {self.folder.path}")
        self.added_fields = AddedFields(self.folder / "_added_fields")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Namespace":
        """Create a uniquely named scratch namespace in the cluster's shared folder."""
        return cls(
            spark,
            f"{prefix}_{uuid.uuid4().hex[:12]}",
            create_scratch_folder(spark, prefix).path,
        )

    def table(self, spec: TableSpec) -> "Table":
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(self, spec)
        return self._tables[spec.name]

    def save(self, name: str, comment: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the report table ``name`` with ``df`` and return the saved table."""
        qualified_name = f"{self.name}.{name}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({df.schema.toNullable().toDDL()})"
            f" USING parquet COMMENT {_quote_string_literal(comment)}"
            f" LOCATION {_quote_string_literal(f'{self.folder.path}/{name}')}"
        )
        df.write.insertInto(qualified_name, overwrite=True)
        return self.spark.table(qualified_name)


class Table:
    """A table in a namespace. Partitions are identified by their value as a string."""

    def __init__(self, namespace: Namespace, spec: TableSpec):
        self.spark = namespace.spark
        self.spec = spec
        self.name = f"{namespace.name}.{spec.name}"
        self._folder = (namespace.folder / spec.name).create()
        self._swaps = namespace.folder / "_swaps" / spec.name
        optional_ddl = ", ".join(filter(None, [spec.optional, _AUDIT_COLUMNS_DDL]))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}"
            f" ({spec.columns}, {optional_ddl}, {spec.partition.name} {spec.partition.kind})"
            f" USING parquet PARTITIONED BY ({spec.partition.name}) COMMENT {_quote_string_literal(spec.comment)}"
            f" LOCATION {_quote_string_literal(self._folder.path)}"
            f" TBLPROPERTIES ('quality' = {_quote_string_literal(spec.quality)})"
        )
        if self.partitions():
            self.spark.catalog.recoverPartitions(self.name)
        self._fields = self.spark.table(self.name).schema.fields[:-1]
        self._optional = set(StructType.fromDDL(optional_ddl).names)
        if spec.holds_messages:
            self.widen(namespace.added_fields.read())

    def widen(self, fields: Sequence[Field]) -> None:
        """Add any missing ``fields`` as optional columns. Existing rows read them as null."""
        existing = {field.name for field in self._fields}
        if new_columns := [
            f"{f.column} {f.kind}" for f in fields if f.column not in existing
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(new_columns)})"
            )
            self._fields = self.spark.table(self.name).schema.fields[:-1]
        self._optional.update(field.column for field in fields)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all), including unfinished swaps."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        for swap in self._unfinished_swaps():
            superseded = set(_list_partition_values(swap / "new")).difference(
                _list_partition_values(swap / "emptied")
            )
            staged_df = self.spark.read.schema(df.schema).parquet((swap / "new").path)
            is_retained = ~self.holds(superseded)
            for min_bytes in (swap / "spared").names():
                is_retained |= col("_metadata.file_size") >= int(min_bytes)
            df = df.where(is_retained).unionByName(staged_df)
        return df if partitions is None else df.where(self.holds(partitions))

    def holds(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching stored rows in any of ``partitions``."""
        partition = self.spec.partition
        values = ", ".join(
            f"CAST({_quote_string_literal(value)} AS {partition.kind})"
            for value in partitions
        )
        return expr(f"{partition.name} IN ({values})") if values else lit(False)

    def read_stream(self, start_ms: int) -> DataFrame:
        """Stream the rows that existed at ``start_ms`` and those appended since."""
        stream_df = self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS).table(
            self.name
        )
        return stream_df.where(self.is_streamed(start_ms))

    @staticmethod
    def is_streamed(start_ms: int) -> Column:
        """Exclude rows rewritten since the stream started: their files are new, but not the data."""
        rewritten_at = col("rewritten_at")
        return rewritten_at.isNull() | (rewritten_at < timestamp_millis(lit(start_ms)))

    def newest(self, column: str, among: Column | None = None) -> int | None:
        """Return the maximum of ``column`` in epoch ms. It must increase with the partition value."""
        for partition in reversed(self.partitions()):
            df = self.read([partition]).where(lit(True) if among is None else among)
            max_ms = df.agg(unix_millis(F.max(column))).first()[0]
            if max_ms is not None:
                return max_ms
        return None

    def files(self) -> DataFrame:
        """List each data file's partition, name and size in bytes, without reading its contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        partition = regexp_extract("path", "=([^/]+)/[^/]+$", 1)
        name = substring_index("path", "/", -1).alias("name")
        return reader.load(self._folder.path).select(
            partition.alias("partition"), name, "length"
        )

    def contents(self) -> DataFrame:
        """Return all rows with only the required columns."""
        return self.read().select(*StructType.fromDDL(self.spec.columns).names)

    def was_rewritten(self) -> bool:
        """Return whether any row was written by an overwrite rather than an append."""
        if not self.partitions():
            return False
        return not self.read().where("rewritten_at IS NOT NULL").isEmpty()

    def quality(self) -> str:
        """Return the ``quality`` table property, which identifies the table's layer."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('quality')").first()[
            "value"
        ]

    def partitions(self) -> list[str]:
        """List the partitions that have been written to, in ascending order."""
        folders = [self._folder, *(swap / "new" for swap in self._unfinished_swaps())]
        values = {
            value for folder in folders for value in _list_partition_values(folder)
        }
        return sorted(values, key=int if self.spec.partition.kind == "int" else str)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``, collecting one row per partition."""
        values_df = df.select(self.spec.partition.value().alias("value")).distinct()
        return sorted(
            row[0] for row in values_df.select(col("value").cast("string")).collect()
        )

    def missing(self, df: DataFrame, among: Column) -> DataFrame:
        """Return ``df`` minus the stored rows matching ``among``, with ``EXCEPT ALL`` semantics.

        These are the rows that an interrupted append has yet to write.
        """
        stored_df = self.read().where(among)
        if stored_df.isEmpty():
            return df
        input_columns = set(df.columns) - {"rewritten_at"}
        columns = [field.name for field in self._fields if field.name in input_columns]
        return materialize(df.select(columns).exceptAll(stored_df.select(columns)))

    def append(self, df: DataFrame) -> None:
        """Append ``df``; streams that read the table will see its rows as new."""
        self.finish_swaps()
        session = df.sparkSession
        with _unique_write_attempt(session), unsorted_writes(session), limit_split_size(
            session
        ):
            self._conform(df.drop("rewritten_at")).write.insertInto(self.name)
        # A stream writes through its own session, so the caller's cached file listing is stale.
        self.spark.catalog.refreshTable(self.name)

    def overwrite(
        self,
        df: DataFrame,
        clear: Collection[str] = (),
        sort_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        copy_in: bool = False,
        spare_bytes: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``clear``.

        Rows are first staged, with each file sorted by ``sort_by``, and ``check`` can reject them
        by raising, leaving the table unchanged. After that the change is committed: if the
        application crashes while moving files, readers load the rest from staging and the next
        writer completes the swap. Existing files of at least ``spare_bytes`` are retained.

        Moving files takes one statement per partition. ``copy_in`` uses one dynamic overwrite but
        writes the rows twice, which suits the small partitions that a stream updates.
        """
        partition_col = self.spec.partition.name
        output_df = self._conform(
            df.withColumn("rewritten_at", _current_timestamp_column())
        )
        with temporary_folder_in(self._swaps) as swap:
            staging = swap / "new"
            sorted_df = (
                output_df.sortWithinPartitions(partition_col, *sort_by)
                if sort_by
                else output_df
            )
            with unsorted_writes(df.sparkSession), limit_split_size(df.sparkSession):
                sorted_df.write.partitionBy(partition_col).parquet(staging.path)
            if check is not None:
                check(self.spark.read.schema(output_df.schema).parquet(staging.path))
            self.finish_swaps()
            for value in set(clear).intersection(self.partitions()):
                (staging / f"{partition_col}={value}").create()
            if spare_bytes is not None:
                (swap / "spared" / str(spare_bytes)).create()
            (swap / "ready").create()
            if copy_in and not clear and spare_bytes is None:
                self._copy_in(swap, output_df.schema)
            self.finish_swaps()

    def drop(self, partitions: Collection[str]) -> None:
        """Truncate each of ``partitions`` with a static overwrite, which no Spark config affects."""
        null_values = ", ".join("NULL" for _ in self._fields)
        for value in partitions:
            if (self._folder / f"{self.spec.partition.name}={value}").names():
                with _unique_write_attempt(self.spark):
                    self.spark.sql(
                        f"INSERT OVERWRITE {self.name} {self._clause(value)}"
                        f" SELECT {null_values} WHERE false"
                    )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, preserving its comment and ``quality`` property."""
        self.overwrite(df, clear=self.partitions())

    def upsert(
        self, df: DataFrame, keys: Sequence[str], delete: Column | None = None
    ) -> None:
        """Upsert ``df`` on ``keys``; input rows matching ``delete`` delete their keys instead.

        Only partitions present in ``df`` are rewritten, so a key must not move between partitions.
        ``df`` is read several times and should be materialized or cached.
        """
        partitions = self.partitions_of(df)
        if not partitions:
            return
        unchanged_df = join_null_safe(
            self.read(partitions), df.select(*keys), keys, "left_anti"
        )
        upserts_df = df if delete is None else df.where(~delete)
        merged_df = self._conform(upserts_df).unionByName(unchanged_df)
        to_clear = () if delete is None else partitions
        self.overwrite(
            self.packed(merged_df), clear=to_clear, copy_in=len(partitions) > 1
        )

    def packed(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition to avoid small files; Spark splits large partitions."""
        partition = self.spec.partition
        return df.withColumn(partition.name, partition.value()).hint(
            "rebalance", partition.name
        )

    def finish_swaps(self) -> None:
        """Move staged partitions into the table. Writer only; every step is idempotent."""
        column = self.spec.partition.name
        for swap in self._unfinished_swaps():
            staging, truncate_markers = swap / "new", swap / "emptied"
            values = _list_partition_values(staging)
            for value in set(values).difference(
                _list_partition_values(truncate_markers)
            ):
                for min_bytes in map(int, (swap / "spared").names()):
                    (self._folder / f"{column}={value}").merge_into(
                        staging / f"{column}={value}", min_bytes
                    )
                self.drop([value])
                (truncate_markers / f"{column}={value}").create()
            non_empty = [
                value for value in values if (staging / f"{column}={value}").names()
            ]
            self._register(non_empty)
            for value in non_empty:
                (staging / f"{column}={value}").merge_into(
                    self._folder / f"{column}={value}"
                )
            self.spark.catalog.refreshTable(self.name)
            (swap / "ready").move_to(swap / "done")

    def _copy_in(self, swap: Folder, schema: StructType) -> None:
        writer = self.spark.read.schema(schema).parquet((swap / "new").path).write
        dynamic_writer = writer.option("partitionOverwriteMode", "dynamic")
        dynamic_writer.parquet(self._folder.path, "overwrite", self.spec.partition.name)
        self._register(_list_partition_values(swap / "new"))
        self.spark.catalog.refreshTable(self.name)
        (swap / "ready").move_to(swap / "done")

    def _register(self, partitions: Collection[str]) -> None:
        if partitions:
            partition_clauses = " ".join(map(self._clause, partitions))
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )

    def _unfinished_swaps(self) -> list[Folder]:
        swaps = (self._swaps / name for name in self._swaps.names())
        return [swap for swap in swaps if "ready" in swap.names()]

    def _clause(self, value: str) -> str:
        return (
            f"PARTITION ({self.spec.partition.name} = {_quote_string_literal(value)})"
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        missing_columns = self._optional.difference(df.columns)
        select_exprs = (
            f"CAST({'NULL' if field.name in missing_columns else field.name}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._fields
        )
        partition = self.spec.partition
        return df.selectExpr(*select_exprs).withColumn(
            partition.name, partition.value()
        )


def _list_partition_values(folder: Folder) -> list[str]:
    """Parse the partition values from the names of the subfolders in ``folder``."""
    return [name.partition("=")[2] for name in folder.names()]


def _unique_write_attempt(spark: SparkSession) -> AbstractContextManager[None]:
    """Use a random attempt ID, as the default would also commit files left by a killed write."""
    return overridden(
        spark, {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    )


def _current_timestamp_column() -> Column:
    """Return the current time in whole milliseconds, lossless in every Parquet timestamp type."""
    return timestamp_millis(lit(time.time_ns() // 10**6))


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
