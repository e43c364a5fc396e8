"""Tests for work directories, stored tables and the model registry."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from slopefit import GradientDescentRegressionModel, ModelRegistry, StoredTable
from slopefit.errors import NoUsableModelError
from slopefit.sources import stored_table
from slopefit.sources.files import SharedPath, work_folder
from slopefit.sources.stored_table import KeyedTable
from tests.compare import assert_same_rows, get_physical_plan
from tests.faults import SimulatedCrash, stopping_before_commit


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = work_folder(spark, "job")
    second = work_folder(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "spark://cluster.example:7077"])
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = SharedPath(spark, f"{tmp_path}/new/note.txt")
    file.create_text("första")
    with pytest.raises(FileExistsError):
        file.create_text("second")
    assert file.read_text() == "första"


def test_append_accumulates_rows_and_replace_supersedes_them(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    reader = StoredTable(spark, str(tmp_path), "id bigint")
    assert reader.read().count() == 0
    table.append(spark.range(2), {"load": 1})
    table.append(spark.range(5, 6), {"load": 2})
    snapshot_df = reader.read()
    assert_same_rows(reader.read(lambda metadata: metadata["load"] == 2), [(5,)])
    table.replace(spark.range(9, 10), {"load": 3})
    assert_same_rows(reader.read(), [(9,)])
    assert_same_rows(snapshot_df, [(0,), (1,), (5,)])
    assert reader.note == {"load": 3}
    assert_same_rows(spark.read.parquet(*table.replaced_folders()), [(0,), (1,), (5,)])


@pytest.mark.parametrize("schema", [None, "id bigint"])
def test_direct_parquet_read_never_returns_replaced_rows(spark, tmp_path, schema):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="read-with-StoredTable"):
        (spark.read.schema(schema) if schema else spark.read).parquet(
            str(tmp_path)
        ).collect()
    assert_same_rows(spark.read.parquet(*table.live_folders()), [(0,)])


def test_consolidate_compacts_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "_MERGED_AT_ONCE", 3)
    table = StoredTable(spark, str(tmp_path))
    for load_id in range(10):
        df = spark.range(load_id, load_id + 1).selectExpr("id", "id % 2 AS odd")
        table.append(df, {"load": load_id}, partition_by=["odd"])
        table.consolidate()
    assert len(table.live_folders()) == 2 and table.note == {"load": 9}
    assert_same_rows(table.read(), [(load_id, load_id % 2) for load_id in range(10)])


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(SimulatedCrash), stopping_before_commit():
        StoredTable(spark, str(tmp_path)).replace(spark.range(50))
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [(0,)])


def test_keyed_table_merges_on_read_and_auto_compacts(spark, tmp_path):
    def get_max_per_id(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    table = KeyedTable(spark, str(tmp_path), get_max_per_id, max_writes=2)
    for value in (1, 2):
        table.upsert(spark.range(value, value + 2).withColumn("value", F.lit(value)))
    assert_same_rows(table.current(), [(1, 1), (2, 2), (3, 2)])
    table.upsert(spark.range(2).withColumn("value", F.lit(3)), {"load": 3})
    assert_same_rows(table.current(), [(0, 3), (1, 3), (2, 2), (3, 2)])
    assert "Exchange" not in get_physical_plan(table.current()) and table.note == {
        "load": 3
    }


def test_registry_publishes_and_rolls_back(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    reader = ModelRegistry(spark, str(tmp_path))
    first_version = registry.register(
        GradientDescentRegressionModel.of([1.0]), rmse=0.5
    )
    with pytest.raises(NoUsableModelError):
        reader.load()
    with pytest.raises(NoUsableModelError):
        registry.publish(first_version + 1)
    registry.publish(registry.register(GradientDescentRegressionModel.of([2.0])))
    assert reader.load().terms == [2.0, 0.0]
    registry.publish(first_version)
    assert (reader.load().terms, reader.details(first_version)) == (
        [1.0, 0.0],
        {"rmse": 0.5},
    )
