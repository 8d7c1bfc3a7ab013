from pathlib import Path

import duckdb
import pytest

from tallyloom.errors import IncompleteTableError, WarehouseError
from tallyloom.sources.folder import TableFolder
from tests.support.spark import inject_read_failure, values


@pytest.fixture
def folder(spark, target):
    return TableFolder(spark, target)


def test_replace_overwrites_rows_and_schema(spark, folder):
    assert folder.replace("things", spark.range(5)) == 5
    assert folder.replace("things", spark.sql("SELECT 'x' AS label")) == 1
    assert folder.read("things").dtypes == [("label", "string")]
    assert values(folder.read("things")) == ["x"]
    assert folder.names() == ["things"]


def test_empty_partitioned_table_is_readable(spark, folder):
    assert (
        folder.replace("things", spark.range(0).selectExpr("id", "1 AS part"), ["part"])
        == 0
    )
    assert folder.read("things").columns == ["id", "part"]
    assert values(folder.read("things")) == []


def test_partially_written_table_is_incomplete(spark, folder):
    with pytest.raises(Exception, match="power cut"):
        folder.replace("things", inject_read_failure(spark.range(5)))
    assert not folder.is_complete("things")
    with pytest.raises(IncompleteTableError):
        folder.read("things")
    assert folder.replace("things", spark.range(2)) == 2


def test_failed_write_leaves_table_unchanged(spark, folder):
    folder.replace("things", spark.range(1))
    with pytest.raises(Exception, match="power cut"):
        folder.replace("things", inject_read_failure(spark.range(5)))
    assert values(folder.read("things")) == [0]
    assert folder.superseded() == []


def test_previous_version_is_readable_during_and_after_replace(spark, folder):
    folder.replace("things", spark.range(1))
    previous_df = folder.read("things")
    previous_directory = folder.directory("things")
    folder.replace("things", previous_df.selectExpr("id + 7 AS id"))
    assert (values(previous_df), values(folder.read("things"))) == ([0], [7])
    assert folder.superseded() == [previous_directory]


def test_unmanaged_files_are_not_overwritten(spark, folder):
    notes_path = Path(folder.location("things")) / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    with pytest.raises(WarehouseError, match="not a warehouse table"):
        folder.replace("things", spark.range(1))
    assert notes_path.read_text() == "keep me"


def test_writes_bloom_filter_for_lookup_columns(spark, folder):
    folder.replace(
        "things",
        spark.range(0, 999, 1, 1).selectExpr("id", "string(id) AS code"),
        lookup_by=["code"],
    )
    column_chunks = duckdb.table_function(
        "parquet_metadata", [f"{folder.directory('things')}/*.parquet"]
    )
    assert column_chunks.filter("bloom_filter_offset > 0").project(
        "path_in_schema"
    ).fetchall() == [("code",)]


def test_replaces_only_given_partitions(spark, folder):
    folder.replace(
        "things",
        spark.createDataFrame([("old", 1), ("old", 2)], "label string, part int"),
        ["part"],
    )
    folder.replace_partitions(
        "things", spark.sql("SELECT 2 AS part, 'new' AS label"), ["part"]
    )
    assert sorted(values(folder.read("things"))) == [("new", 2), ("old", 1)]
