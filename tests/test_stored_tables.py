"""Tests for table storage under reruns and crashes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leasewatch.storage.scratch import new_scratch_path, get_checkpoint_folder
from leasewatch.storage.tables import (
    BatchLog,
    HashPartitioner,
    KeyedTable,
    load_table,
    overwrite_table,
    list_superseded_folders,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df

SCHEMA = "name string, amount int"


def test_overwrite_replaces_entire_table_even_with_empty_input(spark, tmp_path):
    table_path = f"{tmp_path}/new folder"
    stored_df = overwrite_table(
        make_df(spark, SCHEMA, [("a", 1), ("b", 2)]), table_path
    )
    assert_same_rows(
        overwrite_table(stored_df.filter("amount > 1"), table_path), [("b", 2)]
    )
    overwrite_table(make_df(spark, SCHEMA, []), table_path)
    assert_same_rows(load_table(spark, table_path), [])


def test_missing_table_loads_as_empty_only_when_schema_is_given(spark, tmp_path):
    assert_same_rows(load_table(spark, f"{tmp_path}/missing", SCHEMA), [])
    with pytest.raises(FileNotFoundError):
        load_table(spark, f"{tmp_path}/missing")


def test_uncommitted_writes_are_ignored_and_no_files_are_deleted(spark, tmp_path):
    stored_df = overwrite_table(make_df(spark, SCHEMA, [("a", 1)]), str(tmp_path))
    with pytest.raises(PySparkException):
        overwrite_table(
            stored_df.withColumn("amount", F.raise_error("crash").cast("int")),
            str(tmp_path),
        )
    # Simulate a partial write from a killed job and an unrelated user file.
    (tmp_path / "0000000001-full-dead").mkdir()
    (tmp_path / "0000000001-full-dead" / "part-0.parquet").write_bytes(b"PAR1")
    (tmp_path / "notes.txt").write_text("keep")
    existing_paths = set(tmp_path.rglob("*"))

    assert_same_rows(load_table(spark, str(tmp_path)), [("a", 1)])
    overwrite_table(make_df(spark, SCHEMA, [("b", 2)]), str(tmp_path))
    assert_same_rows(load_table(spark, str(tmp_path)), [("b", 2)])
    assert existing_paths <= set(tmp_path.rglob("*"))


@pytest.mark.parametrize("max_changes", [2, 16])
def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, max_changes):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], max_changes)
    changes = [
        ([("a", 1), ("a", 2), ("b", 3), (None, 4)], ["z"]),
        ([("a", 5)], []),
        ([("c", 6), ("c", 6)], ["b", "c"]),
        ([(None, 7)], []),
        ([("b", 8)], ["a"]),
    ]
    expected = []
    for rows, deleted_keys in changes:
        table.upsert(
            make_df(spark, SCHEMA, rows),
            make_df(spark, "name string", list(zip(deleted_keys))),
        )
        affected_keys = {*deleted_keys, *(name for name, _ in rows)}
        expected = [row for row in expected if row[0] not in affected_keys] + rows
        assert_same_rows(table.read(), expected)

    superseded_folders = list_superseded_folders(spark, str(tmp_path))
    assert bool(superseded_folders) == (max_changes < len(changes))
    assert not any(
        folder in path
        for folder in superseded_folders
        for path in table.read().inputFiles()
    )


def test_read_prunes_partitions_before_and_after_compaction(spark, tmp_path):
    partitioner = HashPartitioner("name", 8)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], 2, partitioner)
    table.upsert(make_df(spark, SCHEMA, [(str(number), 0) for number in range(50)]))
    for amount in (1, 2, 3):
        updates_df = make_df(spark, SCHEMA, [("7", amount)])
        table.upsert(updates_df)
        (partition,) = partitioner.touched_by(updates_df)
        partition_df = table.read({partition})
        assert_same_rows(partition_df.filter("name = '7'"), updates_df)
        assert all(f"/{partition}/" in path for path in partition_df.inputFiles())
    assert table.read().count() == 50
    with pytest.raises(ValueError, match="another number of buckets"):
        table.read(HashPartitioner("name", 9).touched_by(updates_df))


def test_batch_log_appends_idempotently_and_reads_only_requested_batches(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1, 2):
        log.append(make_df(spark, SCHEMA, [("a", batch_id)]), batch_id)
    batches_df = log.read_named_in(
        make_df(spark, "batch_id int", [(1,), (2,), (2,), (None,)])
    )
    assert_same_rows(batches_df, [("a", 1), ("a", 2)])
    assert not any("/0000000000-" in path for path in batches_df.inputFiles())
    with pytest.raises(ValueError, match="holds changes"):
        load_table(spark, str(tmp_path))


def test_scratch_paths_are_unique_and_under_checkpoint_folder(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path
    assert second_path.startswith(get_checkpoint_folder(spark))
