"""Tests for tables that are written incrementally in batches."""

import pytest
from pyspark.errors import PySparkException

from streetpulse.plans.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_and_clean_up,
)
from streetpulse.settings import BATCH_BYTES_PER_CORE
from streetpulse.sources.folders import Folder
from streetpulse.sources.stored import (
    KeyedTable,
    RevisedTable,
    StoredTable,
    read_parquet,
    save_table,
)
from tests.compare import assert_same


def rows(spark, *exprs: str, count: int = 1):
    return spark.range(count, numPartitions=1).selectExpr(*exprs)


def batches_on_disk(table_dir) -> list[int]:
    return sorted(
        int(path.name.removeprefix("batch=")) for path in table_dir.glob("batch=*")
    )


def test_append_skips_duplicate_batch_and_rejects_older_batch(spark, tmp_path):
    for batch_id, value in [(0, 1), (1, 2), (1, 3)]:
        StoredTable(spark, tmp_path).append(rows(spark, f"{value} AS value"), batch_id)
    assert_same(spark.read.parquet(str(tmp_path)), [(1, 0), (2, 1)])
    with pytest.raises(ValueError, match="past batch 0"):
        StoredTable(spark, tmp_path).append(rows(spark, "4 AS value"), 0)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    save_table(rows(spark, "id"), tmp_path)
    with pytest.raises(PySparkException):
        save_table(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id"),
            tmp_path,
        )
    assert_same(read_parquet(spark, tmp_path), [(0,)])
    assert_same(save_table(rows(spark, "id + 5 AS id"), tmp_path), [(5,)])


def test_replace_deletes_only_outdated_batches_from_same_writer(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    save_table(rows(spark, "0 AS version"), tmp_path)
    table = StoredTable(spark, tmp_path)
    for version in range(1, 5):
        table.replace(rows(spark, f"{version} AS version"))
    assert batches_on_disk(tmp_path) == [3, 4]
    assert [
        path.name
        for path in tmp_path.glob("_outdated-*")
        if any(path.glob("*.parquet"))
    ] == ["_outdated-0"]
    assert (tmp_path / "notes.txt").exists()
    assert_same(StoredTable(spark, tmp_path).read(through=3), [(3,)])


def test_rerun_overwrites_table_for_plain_parquet_readers_and_preserves_unrelated_files(
    spark, tmp_path
):
    unrelated_file = tmp_path / "batch=77" / "_notes"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not the table's")
    for version in range(3):
        save_table(rows(spark, f"{version} AS version"), tmp_path)
    assert_same(spark.read.parquet(str(tmp_path)).select("version"), [(2,)])
    assert unrelated_file.exists()


def test_compaction_respects_batch_size_limit_and_tolerates_batch_id_gaps(
    spark, configure, tmp_path
):
    table = StoredTable(spark, tmp_path)
    for batch_id in (3, 14, 17, 20):
        table.merge(rows(spark, "id"), batch_id)
    assert batches_on_disk(tmp_path) == [17, 20]
    configure(BATCH_BYTES_PER_CORE, 1)
    for batch_id in (31, 32):
        table.merge(rows(spark, "id"), batch_id)
    assert batches_on_disk(tmp_path) == [17, 20, 31, 32]
    assert table.read().count() == 6


def test_checkpointer_retains_only_last_two_iterations(spark):
    checkpointer = IterationCheckpointer()
    files = [
        checkpointer.materialize(rows(spark, "id")).inputFiles()[0] for _ in range(4)
    ]
    assert [Folder(spark, file).exists() for file in files] == [
        False,
        False,
        True,
        True,
    ]


def test_materialize_and_clean_up_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def compute():
        intermediates.append(materialize(rows(spark, "id")))
        return intermediates[0].selectExpr("id + 1 AS id")

    assert_same(materialize_and_clean_up(spark, compute), [(1,)])
    assert not Folder(spark, intermediates[0].inputFiles()[0]).exists()


def test_merge_upserts_rows_and_compacts_batches(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    for batch_id in range(33):
        table.merge(
            rows(
                spark,
                f"if(id = 0, -1, {batch_id // 2}) AS key",
                f"{100 - batch_id} AS value",
                count=2,
            ),
            batch_id,
        )
    expected = [(-1, 68), (16, 68), *((key, 99 - 2 * key) for key in range(16))]
    assert_same(KeyedTable(spark, tmp_path, ["key"]).read(), expected)
    assert_same(read_parquet(spark, tmp_path), expected)
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=15",
        "batch=31",
        "batch=32",
    }
    assert batches_on_disk(tmp_path)[0] == 15


def test_revise_writes_only_changed_rows_and_supports_soft_deletes(spark, tmp_path):
    table = RevisedTable(spark, tmp_path, ["id"])
    table.revise(rows(spark, "id", "'old' AS value", count=3), None, 14)
    changes = table.revise(
        rows(spark, "id", "if(id = 0, 'old', 'new') AS value", count=2),
        table.read(),
        15,
    )
    assert_same(changes, [(1, "new", True), (2, "old", False)])
    assert_same(table.read(), [(0, "old"), (1, "new")])
    table.revise(
        rows(spark, "id", "'none' AS value", count=0), table.read().filter("id = 1"), 16
    )
    assert_same(table.read(), [(0, "old")])
    assert_same(read_parquet(spark, tmp_path), [(0, "old")])
