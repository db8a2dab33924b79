"""Tests for input discovery, output writes, scratch tables and the versioned table store."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import rows, table
from zonepulse.sources import files
from zonepulse.sources.scratch import materialize, get_shared_dir
from zonepulse.sources.store import StoredTable, TableStore
from zonepulse.sources.tables import write_parquet

ITEMS_TABLE = StoredTable("items", "shelf int, item string", group="shelf")


def items(spark, *records):
    return table(spark, ITEMS_TABLE.schema, records)


def test_expand_inputs_accepts_files_directories_and_globs(spark, tmp_path):
    for name in (
        "a.parquet",
        "b.parquet",
        "notes.txt",
        "_hidden.parquet",
        "deeper/c.parquet",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()

    def list_file_names(*inputs):
        paths = files.expand_inputs(
            spark, [f"{tmp_path}/{entry}" for entry in inputs], ".parquet"
        )
        return [files.name_of(path) for path in paths]

    assert list_file_names("") == ["a.parquet", "b.parquet"]
    assert list_file_names("b.parquet", "*/*.parquet", "nothing*") == [
        "b.parquet",
        "c.parquet",
    ]
    with pytest.raises(FileNotFoundError):
        list_file_names("a.parquet", "missing.parquet")
    for inputs in ([], ["nothing*"]):
        with pytest.raises(ValueError, match="No .parquet input"):
            list_file_names(*inputs)


def test_rerun_overwrites_table_and_backs_up_previous_version(spark, tmp_path):
    output_path = str(tmp_path / "table.parquet")
    write_parquet(spark.range(2), output_path)
    assert rows(
        write_parquet(
            spark.read.parquet(output_path).withColumn("id", F.col("id") + 5),
            output_path,
        )
    ) == [(5,), (6,)]
    (backup,) = (tmp_path / "_replaced").iterdir()
    assert rows(spark.read.parquet(str(backup))) == [(0,), (1,)]


def test_failed_write_preserves_previous_table_and_removes_temp_files(spark, tmp_path):
    output_path = str(tmp_path / "table.parquet")
    write_parquet(spark.range(2), output_path)
    with pytest.raises(PySparkException):
        write_parquet(spark.range(2).select((1 / F.col("id")).alias("id")), output_path)
    assert rows(spark.read.parquet(output_path)) == [(0,), (1,)]
    assert [path.name for path in tmp_path.iterdir()] == ["table.parquet"]


def test_readers_and_writers_recover_from_interrupted_overwrite(spark, tmp_path):
    output_path = tmp_path / "table.parquet"
    pending_backup = tmp_path / "_replacing.table.parquet"
    write_parquet(spark.range(2), str(output_path))
    output_path.rename(pending_backup)
    assert list(
        map(files.name_of, files.expand_inputs(spark, str(tmp_path), ".parquet"))
    ) == [output_path.name]
    spark.range(1).write.parquet(str(pending_backup))
    write_parquet(spark.range(3), str(output_path))
    assert not pending_backup.exists()
    assert sorted(
        spark.read.parquet(str(backup)).count()
        for backup in (tmp_path / "_replaced").iterdir()
    ) == [1, 2]


def test_many_tasks_write_one_file_per_small_partition(spark, tmp_path):
    with TableStore(spark, str(tmp_path)).update() as update:
        update.overwrite(
            ITEMS_TABLE,
            spark.range(320, numPartitions=16).selectExpr(
                "int(id % 5) AS shelf", "'x' AS item"
            ),
        )
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 5


def test_unrelated_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").read_text() == "precious"


def test_write_text_overwrites_only_when_allowed(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_text(spark, path, "one")
    files.write_text(spark, path, "zwölf")
    with pytest.raises(FileExistsError):
        files.write_text(spark, path, "three", replace=False)
    assert files.read_text(spark, path) == "zwölf"
    assert [
        backup.read_text() for backup in tmp_path.glob("_replaced/note.json.*")
    ] == ["one"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_update_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read(ITEMS_TABLE).count() == 0
    with store.update() as update:
        update.overwrite(ITEMS_TABLE, items(spark, (1, "a"), (2, "b")))
    with store.update() as update:
        affected_partitions = update.merge(
            ITEMS_TABLE,
            items(spark, (2, "c"), (3, "d")),
            lambda stored_df, new_df: stored_df.union(new_df),
        )
    assert affected_partitions == ["2", "3"]
    assert rows(store.read(ITEMS_TABLE)) == [(1, "a"), (2, "b"), (2, "c"), (3, "d")]
    assert rows(store.snapshot(1).read(ITEMS_TABLE)) == [(1, "a"), (2, "b")]
    assert (
        store.snapshot(1).read(ITEMS_TABLE, ["1"]).inputFiles()
        == store.snapshot(2).read(ITEMS_TABLE, ["1"]).inputFiles()
    )


def test_aborted_update_leaves_rows_and_metadata_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.update() as update:
        update.overwrite(ITEMS_TABLE, items(spark, (1, "a")))
    with pytest.raises(InterruptedError), store.update() as update:
        update.overwrite(ITEMS_TABLE, items(spark, (2, "b")), ["1"])
        update.marks["done"] = True
        raise InterruptedError
    snapshot = TableStore(spark, str(tmp_path)).snapshot()
    assert (rows(snapshot.read(ITEMS_TABLE)), snapshot.marks) == ([(1, "a")], {})


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), TableStore(
        spark, str(tmp_path)
    ).update() as slow_update:
        slow_update.marks["writer"] = "slower"
        with TableStore(spark, str(tmp_path)).update() as fast_update:
            fast_update.marks["writer"] = "faster"
    assert TableStore(spark, str(tmp_path)).snapshot().marks == {"writer": "faster"}


def test_latest_version_is_found_for_any_history_length(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for version in range(10):
        assert store.latest_version() == version
        with store.update() as update:
            update.marks["step"] = version


def test_store_expires_only_superseded_directories_from_current_run(spark, tmp_path):
    def write_item(store, shelf, item):
        with store.update() as update:
            update.overwrite(ITEMS_TABLE, items(spark, (shelf, item)))
        (path,) = store.snapshot().read(ITEMS_TABLE, [str(shelf)]).inputFiles()
        return Path(path.removeprefix("file://"))

    previous_run_path = write_item(TableStore(spark, str(tmp_path)), 1, "a")
    store = TableStore(spark, str(tmp_path), keep_versions=1)
    active_path, *rewritten_paths = [
        write_item(store, 2, "b"),
        *(write_item(store, 1, item) for item in "cde"),
    ]
    assert [
        path.exists() for path in (previous_run_path, active_path, *rewritten_paths)
    ] == [True, True, False, True, True]
