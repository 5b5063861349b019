"""Run NumPy and Arrow code in Spark tasks, on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticksieve.llm.words import text_offsets
from ticksieve.sources.storage import create_scratch_folder

Columns = Mapping[str, object]
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

BATCH_BYTES = 2 * 2**20

_shipped_to: set[str] = set()
_stage_caches: dict[int, dict] = {}


def ship_library(spark: SparkSession) -> None:
    """Distribute this library's source to the executors, so they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source_path in sorted(package_dir.rglob("*.py")):
            zip_file.write(source_path, source_path.relative_to(package_dir.parent))
    sc.addPyFile(
        create_scratch_folder(spark, "code").write_file(
            "ticksieve.zip", archive.getvalue()
        )
    )
    _shipped_to.add(sc.applicationId)


def stage_cache() -> dict:
    """Return a cache shared by the current stage's tasks on this Python worker.

    Spark reuses Python workers for the whole session, so plain module-level state would hold memory
    during all later jobs. This cache is cleared as soon as the worker moves to another stage.
    """
    stage_id = TaskContext.get().stageId()
    if stage_id not in _stage_caches:
        _stage_caches.clear()
        _release_memory()
    return _stage_caches.setdefault(stage_id, {})


def map_batches(rows: DataFrame, job: BatchTransform, schema: str) -> DataFrame:
    """Apply ``job`` to each partition's batches. It must yield the ``schema`` columns by name."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stage_cache()
        yield from (_to_record_batch(columns, arrow_schema) for columns in job(batches))
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the ``schema`` columns that ``compute`` derives from it."""
    passthrough_fields = [field for field in rows.schema if field.name != "text"]
    passthrough_cols = [field.name for field in passthrough_fields]

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, batch_bytes):
            yield {
                **{name: batch[name] for name in passthrough_cols},
                **compute(batch["text"]),
            }

    passthrough_ddl = [
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in passthrough_fields
    ]
    return map_batches(rows, transform_batches, ", ".join([*passthrough_ddl, schema]))


def map_groups(
    rows: DataFrame, key: str, compute: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``compute`` to each group. The caller must bound group size."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        stage_cache()
        result = _to_record_batch(compute(group), arrow_schema)
        if group.nbytes > BATCH_BYTES:
            _release_memory()
        return pa.Table.from_batches([result])

    return rows.groupBy(key).applyInArrow(process_group, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text`` each. A longer text gets its own batch."""
    for batch in batches:
        offsets = text_offsets(batch["text"])
        start = 0
        while start < batch.num_rows:
            max_end = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            )
            end = max(max_end, start + 1)
            yield batch.slice(start, end - start)
            start = end


def _release_memory() -> None:
    """Release unused memory to the OS, since idle workers count toward executor memory too."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        _to_arrow_array(columns[field.name], field.type) for field in arrow_schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
