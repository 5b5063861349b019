from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, timestamp_seconds, unix_date

from tests.failures import dying_at
from tests.messages import collect_sorted_rows
from ticksieve.session import overridden
from ticksieve.sources.storage import get_shared_root, temporary_folder
from ticksieve.tables.catalog import ByDate, Namespace, TableSpec

NOTES_SPEC = TableSpec(
    name="notes",
    comment="It's a test table.",
    quality="silver",
    partition=ByDate("day", "at"),
    columns="name string, at timestamp, value int",
)


def make_notes_df(spark, *rows):
    """Build a notes DataFrame from (name, days since epoch, value) tuples."""
    df = spark.createDataFrame(list(rows), "name string, days bigint, value int")
    return df.select(
        "name", timestamp_seconds(col("days") * 86_400).alias("at"), "value"
    )


def read_stored_rows(table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "name", unix_date("day"), "value")


def test_upsert_inserts_updates_and_deletes_without_rewriting_other_partitions(
    spark, namespace
):
    table = namespace.table(NOTES_SPEC)
    table.append(
        make_notes_df(spark, ("a", 0, 1), (None, 0, 2), ("b", 1, 3), ("c", 2, 4))
    )
    untouched_files = {
        path for path in table.read().inputFiles() if "1970-01-03" in path
    }
    changes_df = make_notes_df(spark, (None, 0, 20), ("d", 0, 5), ("b", 1, None))
    table.upsert(changes_df, ["name"], delete=isnull("value"))
    assert read_stored_rows(table) == [
        (None, 0, 20),
        ("a", 0, 1),
        ("c", 2, 4),
        ("d", 0, 5),
    ]
    assert untouched_files and untouched_files <= set(table.read().inputFiles())
    assert table.newest("at") == 2 * 86_400_000


def test_replace_works_with_millisecond_parquet_timestamps(spark, namespace):
    table = namespace.table(NOTES_SPEC)
    with overridden(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MILLIS"}
    ):
        table.append(make_notes_df(spark, ("a", 0, 1), ("b", 1, 2)))
        table.replace(make_notes_df(spark, ("c", 1, 3)))
    assert read_stored_rows(table) == [("c", 1, 3)]


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, tmp_path):
    table = Namespace(spark, "forgotten", str(tmp_path / "with space")).table(
        NOTES_SPEC
    )
    table.append(make_notes_df(spark, ("a", 0, 1), ("b", 1, 2)))
    table.replace(make_notes_df(spark, ("c", 1, 3)))
    spark.sql("DROP TABLE forgotten.notes")

    reopened = Namespace(spark, "forgotten", str(tmp_path / "with space")).table(
        NOTES_SPEC
    )
    assert read_stored_rows(reopened) == [("c", 1, 3)]
    assert reopened.quality() == "silver"
    assert spark.catalog.getTable("forgotten.notes").description == NOTES_SPEC.comment


def test_failed_overwrite_leaves_table_unchanged(spark, namespace):
    table = namespace.table(NOTES_SPEC)
    table.append(make_notes_df(spark, ("a", 0, 1)))
    failing_df = make_notes_df(spark, ("b", 0, 2), ("c", 0, 3)).where(
        "assert_true(value < 3) IS NULL"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert read_stored_rows(table) == [("a", 0, 1)]


@pytest.mark.parametrize("step", range(6))
def test_overwrite_recovers_from_crash_while_moving_files(spark, namespace, step):
    table = namespace.table(NOTES_SPEC)
    table.append(
        make_notes_df(spark, ("a", 0, 1), ("b", 1, 2), ("c", 2, 3), ("d", 3, 4))
    )
    updated_df = make_notes_df(
        spark, ("a", 1, 10), ("b", 1, 20), ("c", 2, 30)
    ).repartition(1)
    with dying_at(step):
        table.overwrite(updated_df, clear=["1970-01-01"])
    reopened = Namespace(spark, namespace.name).table(NOTES_SPEC)
    expected = [("a", 1, 10), ("b", 1, 20), ("c", 2, 30), ("d", 3, 4)]
    assert read_stored_rows(reopened) == expected
    reopened.overwrite(reopened.read(["1970-01-02"]))
    assert read_stored_rows(reopened) == expected
    assert spark.table(reopened.name).count() == 4


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrite_ignores_partition_overwrite_mode_and_removes_stale_files(
    spark, namespace, mode
):
    table = namespace.table(NOTES_SPEC)
    table.append(make_notes_df(spark, ("a", 0, 1), ("b", 1, 2)))
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        table.overwrite(make_notes_df(spark, ("c", 1, 3)))
    assert read_stored_rows(table) == [("a", 0, 1), ("c", 1, 3)]
    namespace_dir = Path(namespace.folder.path.removeprefix("file:"))
    assert len(list(namespace_dir.rglob("*.parquet"))) == 2


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, namespace):
    table = namespace.table(NOTES_SPEC)
    orphaned_task_dir = (
        f"{namespace.folder.path}/notes/_temporary/0/task_1_0000_m_000000"
    )
    make_notes_df(spark, ("ghost", 0, 0)).write.parquet(
        f"{orphaned_task_dir}/day=1970-01-01"
    )
    table.append(make_notes_df(spark, ("a", 0, 1)))
    assert read_stored_rows(table) == [("a", 0, 1)]


def test_missing_rows_account_for_duplicate_counts(spark, namespace):
    table = namespace.table(NOTES_SPEC)
    table.append(make_notes_df(spark, ("a", 0, 1), ("b", 0, 2)))
    source_df = make_notes_df(spark, ("a", 0, 1), ("a", 0, 1), ("b", 0, 2))
    assert collect_sorted_rows(table.missing(source_df, col("value") == 1), "name") == [
        ("a",),
        ("b",),
    ]


def test_namespace_rejects_invalid_name_and_conflicting_location(
    spark, namespace, tmp_path
):
    with pytest.raises(ValueError, match="not a database name"):
        Namespace(spark, "x LOCATION '/'")
    with pytest.raises(ValueError, match="already lies in"):
        Namespace(spark, namespace.name, str(tmp_path))
    assert Namespace(spark, namespace.name).folder.path == namespace.folder.path


def test_temporary_folder_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with temporary_folder(spark, "test") as folder:
        assert folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        (folder / "inner").create()
        assert folder.names() == ["inner"]
    assert folder.names() == []


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
