"""Tests for table storage, warehouse layers and scratch directories."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull

from tests.support import rows
from vitalstrata.operators.frames import literal_table
from vitalstrata.sources import tables
from vitalstrata.sources.scratch import create_scratch_folder, get_shared_folder
from vitalstrata.sources.tables import TableNotFoundError
from vitalstrata.sources.warehouse import LayerNames, Warehouse


def make_key_value_df(spark, values: dict):
    return literal_table(spark, values.items(), "key int, value string")


def test_failed_write_preserves_existing_data(spark, warehouse):
    table = warehouse.omop.table("t")
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('disk on fire'), id) AS id"
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(failing_df)
    with pytest.raises(TableNotFoundError):
        table.read()

    table.replace(spark.range(2), note="first")
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(failing_df, note="second")
    assert rows(table.read()) == [(0,), (1,)] and table.properties()["note"] == "first"


def test_self_overwrite_keeps_previous_snapshot_readable(spark, warehouse):
    before_df = warehouse.omop.write("t", spark.range(2))
    after_df = warehouse.omop.write("t", before_df.selectExpr("id + 10 AS id"))
    assert rows(before_df) == [(0,), (1,)] and rows(after_df) == [(10,), (11,)]
    (unused_folder,) = warehouse.omop.table("t").unused_folders()
    assert rows(spark.read.parquet(unused_folder)) == rows(before_df)


@pytest.mark.parametrize("starting_size", [3, 5000])
def test_upserts_and_deletes_are_preserved_across_compactions(
    spark, warehouse, monkeypatch, starting_size
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    rng = random.Random(4)
    table = warehouse.omop.table("t")
    expected = {key: str(rng.random()) for key in range(starting_size)}
    table.upsert(make_key_value_df(spark, expected), ["key"])
    initial_folder = table.compact()
    for step in range(6):
        changes = {
            key: rng.choice([None, f"v{step}"]) for key in rng.sample(range(-3, 5), 4)
        }
        table.upsert(
            make_key_value_df(spark, changes), ["key"], delete_where=isnull("value")
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert (initial_folder in table.unused_folders()) == (
        starting_size == 3
    ), "small changes must not rewrite a table"
    assert dict(spark.read.parquet(table.compact()).collect()) == expected


def test_row_appended_after_delete_is_visible(spark, warehouse):
    table = warehouse.omop.table("t")
    table.append(make_key_value_df(spark, {1: "a"}))
    table.append(make_key_value_df(spark, {2: "b"}))
    table.upsert(
        make_key_value_df(spark, {1: None}), ["key"], delete_where=isnull("value")
    )
    table.append(make_key_value_df(spark, {1: "c"}))
    assert rows(table.read()) == [(1, "c"), (2, "b")]


def test_unsafe_table_names_stay_within_layer_directory(spark, warehouse):
    names = ["..", "../outside", "_hidden", "a b*", "é%41", "資" * 300, "資" * 301]
    warehouse.raw.write_all(
        {name: spark.range(size) for size, name in enumerate(names)}
    )
    assert [path.name for path in Path(warehouse.root).iterdir()] == ["raw"]
    assert sorted(warehouse.raw.table_names()) == names
    assert [warehouse.raw.read(name).count() for name in names] == list(
        range(len(names))
    )


def test_published_layer_is_queryable_with_sql(spark, warehouse):
    layer = warehouse.layer("published")
    layer.write("t", make_key_value_df(spark, {1: "a", 2: "b"}))
    layer.table("t").upsert(make_key_value_df(spark, {2: "c"}), ["key"])
    layer.publish()
    assert rows(spark.sql("SELECT * FROM published.t")) == [(1, "a"), (2, "c")]


def test_published_views_reflect_subsequent_writes(spark, warehouse):
    warehouse.layer("followed").write("t", make_key_value_df(spark, {1: "a"}))
    warehouse.layer("followed").publish()
    layer = warehouse.layer("followed")
    layer.write("t", make_key_value_df(spark, {2: "b", 3: "c"}))
    layer.table("t").append(make_key_value_df(spark, {4: "d"}))
    for changes in ({2: None, 5: "e"}, {5: "f"}):
        layer.table("t").upsert(
            make_key_value_df(spark, changes), ["key"], delete_where=isnull("value")
        )
    assert rows(spark.table("followed.t")) == [(3, "c"), (4, "d"), (5, "f")]
    layer.table("later").replace(make_key_value_df(spark, {}), partition_by=["value"])
    assert spark.table("followed.later").columns == ["key", "value"]


def test_repeated_appends_compact_small_parts_without_rewriting_large_file(
    spark, warehouse
):
    table = warehouse.omop.table("t")
    table.replace(spark.range(100, 200_000, numPartitions=1))
    (large_file,) = table.read().inputFiles()
    for i in range(100):
        table.append(spark.range(i, i + 1, numPartitions=1), last=i)
    df, properties = warehouse.omop.table("t").read_with_properties()
    assert (
        len({Path(file).parent for file in df.inputFiles()}) <= tables.MAX_PARTS
        and large_file in df.inputFiles()
    )
    assert df.count() == df.distinct().count() == 200_000 and properties["last"] == 99


def test_warehouse_error_lists_missing_settings(spark):
    with pytest.raises(ValueError, match="root, curated"):
        Warehouse(spark, "", LayerNames(curated=" "))


def test_scratch_folder_is_created_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(create_scratch_folder(session)).parent == tmp_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
