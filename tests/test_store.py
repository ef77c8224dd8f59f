"""Tests for atomic table writes and for storing intermediate results in the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tests.faults import stopped_before
from tillroll import workspace
from tillroll.sources.files import HadoopFiles
from tillroll.sources.store import Batch, Table


def months(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "id bigint, month string")


def test_read_missing_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match=tmp_path.name):
        table.read()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(
    spark, tmp_path, file_format
):
    table = Table(spark, str(tmp_path / "two words"), file_format=file_format)
    table.replace(spark.range(2))
    snapshot = table.read()
    assert table.replace(months(spark, (7, ""), (8, None))) == 2
    assert_rows(Table(spark, table.path).read(), [(7, ""), (8, None)])
    assert_rows(snapshot, [(0,), (1,)])
    assert_rows(table.read(version=1), [(0,), (1,)])


def test_interrupted_write_is_not_visible_and_is_listed_for_cleanup(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(2))
    with stopped_before("numbers", version=2):
        table.append(spark.range(5))
    assert table.read().count() == 2
    (orphaned_folder,) = table.superseded_folders()
    assert spark.read.parquet(orphaned_folder).count() == 5


def test_batch_append_is_idempotent_per_writer_even_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    batches = [Batch("a", 0), Batch("a", 0), Batch("b", 0), Batch("a", 1)]
    assert [table.append(spark.range(3), batch) for batch in batches] == [3, 0, 3, 3]
    table.compact()
    assert table.read_last_write().isEmpty()
    assert table.append(spark.range(3), Batch("a", 1)) == 0
    assert (table.read().count(), len(table.folders())) == (9, 1)


def test_append_records_only_new_folders_and_all_versions_stay_readable(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), partition_by=["month"])
    for row_id in range(1, 4):
        table.append(months(spark, (row_id, f"0{row_id}")))
    table.replace_partitions(["02"], months(spark, (4, "02")))
    for row_id in range(5, 7):
        table.append(months(spark, (row_id, "01")))

    folder_counts = [
        file.read_text().count("_writes/")
        for file in sorted(tmp_path.glob("_versions/*.json"))
    ]
    assert folder_counts == [1, 1, 1, 3, 1, 1]
    reopened = Table(spark, str(tmp_path))
    ids = [
        sorted(row.id for row in reopened.read(version).collect())
        for version in (1, 3, 4, 6)
    ]
    assert ids == [[1], [1, 2, 3], [1, 3, 4], [1, 3, 4, 5, 6]]
    assert_rows(reopened.read_partitions(["01"]), [(1, "01"), (5, "01"), (6, "01")])


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="month"):
        table.append(months(spark, (1, "01")))


def test_replace_partitions_overwrites_or_empties_only_target_partitions(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), partition_by=["month"])
    table.replace(months(spark, (1, "01"), (2, "02"), (3, "02"), (4, None)))
    (january_folder,) = [folder for folder in table.folders() if folder.endswith("=01")]

    table.replace_partitions(
        ["02", None], months(spark, (5, "02")), staying=table.read().filter("id = 3")
    )

    assert_rows(table.read(), [(1, "01"), (3, "02"), (5, "02")])
    assert january_folder in table.folders()
    assert_rows(table.read_partitions([None]), [])
    assert_rows(table.read_partitions([None], version=1), [(4, None)])


def test_table_opened_by_path_preserves_format_and_partitioning(spark, tmp_path):
    Table(spark, str(tmp_path), file_format="orc", partition_by=["month"]).replace(
        months(spark, (1, "01"), (2, "02"))
    )
    table = Table(spark, str(tmp_path))
    table.append(months(spark, (3, "01")))
    table.compact()
    assert_rows(table.read_partitions(["01"]), [(1, "01"), (3, "01")])
    assert [name.rpartition(".")[2] for name in table.read().inputFiles()] == [
        "orc",
        "orc",
    ]


def test_version_cannot_be_published_twice(spark, tmp_path):
    files = HadoopFiles(spark, str(tmp_path))
    files.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        files.create_text("1.json", "second")
    assert files.read_text("1.json") == "first"


def test_checkpoints_use_configured_shared_folder(spark):
    shared_folder = Path(spark.conf.get(workspace.SHARED_FOLDER_CONF_KEY))
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    checkpointed, count = workspace.checkpoint_counted(spark.range(5))
    assert count == checkpointed.count() == 5
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints
    assert Path(workspace.unique_folder_path(spark, "scratch")).parent == shared_folder


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_CONF_KEY):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for _ in range(2):
        table.replace(spark.range(2))
    for read in (spark.read.parquet, pq.read_table):
        with pytest.raises(Exception, match="READ-ME-FIRST"):
            read(str(tmp_path))


def test_retention_removes_only_expired_folders_from_current_run(spark, tmp_path):
    Table(spark, str(tmp_path), partition_by=["month"]).replace(
        months(spark, (0, "01"))
    )
    table = Table(spark, str(tmp_path))
    table.keep_versions(2)
    table.append(months(spark, (9, "02")))
    for row_id in range(1, 5):
        table.replace_partitions(["01"], months(spark, (row_id, "01")))
    assert_rows(table.read(), [(4, "01"), (9, "02")])
    assert sorted(
        spark.read.parquet(folder).first().id for folder in table.superseded_folders()
    ) == [0, 3]
