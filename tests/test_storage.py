"""Test table and model storage: atomic overwrites, idempotent writes, lookup and catalog recovery."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coppice import runtime
from coppice.config import Hyperparameters
from coppice.errors import NotFoundError
from coppice.runtime import create_local_df
from coppice.sources import warehouse as storage
from coppice.sources.folders import Folder
from coppice.sources.registry import VERSIONS, ModelStore, Registry
from coppice.sources.warehouse import Batch, Warehouse
from tests.awkward_tables import random_tree
from tests.helpers import collect_column, make_forest, drop_catalog_entries, stop

SETTING = Hyperparameters(3, 3, 2)


def ids(df):
    return sorted(collect_column(df, "id"))


def test_schema_is_created_if_missing(spark):
    assert not spark.catalog.databaseExists("made_on_demand")
    Warehouse(spark, "spark_catalog.made_on_demand").save_table(
        "numbers", spark.range(3)
    )
    assert ids(spark.table("made_on_demand.numbers")) == [0, 1, 2]
    with pytest.raises(NotFoundError):
        Warehouse(spark, "made_on_demand").load_table("absent")


def test_schema_location_can_contain_spaces(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA oddly_placed LOCATION '{tmp_path}/two words'")
    warehouse = Warehouse(spark, "oddly_placed")
    for size in (1, 2, 3):
        warehouse.save_table("numbers", spark.range(size))
    drop_catalog_entries(warehouse)
    assert ids(warehouse.load_table("numbers")) == [0, 1, 2]
    assert [path.name for path in tmp_path.iterdir()] == ["two words"]


def test_overwrite_can_read_from_target_table(spark, warehouse):
    warehouse.save_table("numbers", spark.range(3))
    for _ in range(3):
        warehouse.save_table(
            "numbers", warehouse.load_table("numbers").selectExpr("id + 1 AS id")
        )
    result_df = warehouse.save_table(
        "numbers", warehouse.load_table("numbers").withColumn("note", F.lit("new"))
    )
    assert sorted(result_df.collect()) == [(3, "new"), (4, "new"), (5, "new")]


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.save_table("numbers", spark.range(2))
    warehouse.save_table("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.save_table(
            "numbers",
            spark.range(100).selectExpr(
                "if(id < 90, id, raise_error('stopped')) AS id"
            ),
        )
    assert ids(warehouse.load_table("numbers")) == [0, 1, 2]
    drop_catalog_entries(warehouse)
    assert ids(warehouse.load_table("numbers")) == [0, 1, 2]


def test_interruption_before_commit_preserves_existing_table(
    spark, warehouse, monkeypatch
):
    warehouse.save_table("numbers", spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", stop)
        warehouse.save_table("numbers", spark.range(9))
    assert ids(
        warehouse.save_table(
            "numbers", warehouse.load_table("numbers").filter("id > 0")
        )
    ) == [1, 2]


def test_snapshots_remain_readable_after_overwrites(spark, warehouse):
    snapshots = [
        warehouse.save_table("numbers", spark.range(size)) for size in range(1, 5)
    ]
    assert [len(ids(snapshot)) for snapshot in snapshots] == [1, 2, 3, 4]


def test_batch_appends_are_idempotent_and_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "FAN_IN", 3)
    for batch_id in [*range(10), 9]:
        warehouse.append(
            "log", spark.range(batch_id, batch_id + 1), Batch("numbers", batch_id)
        )
    warehouse.append(
        "log", spark.range(10, 11).withColumn("note", F.lit("new")), Batch("notes", 0)
    )
    assert sorted(part.level for part in warehouse.log("log").latest().parts) == [
        0,
        0,
        2,
    ]
    drop_catalog_entries(warehouse)
    expected = [*((batch_id, None) for batch_id in range(10)), (10, "new")]
    assert sorted(warehouse.load_table("log").collect()) == expected
    assert sorted(spark.table(warehouse.name("log")).collect()) == expected
    with pytest.raises(ValueError, match="another type"):
        warehouse.append("log", spark.range(1).selectExpr("string(id) AS id"))


@pytest.mark.parametrize("settles", [False, True])
def test_merge_keeps_latest_change_and_rewrites_base_files_only_on_compaction(
    spark, warehouse, monkeypatch, settles
):
    def merge(*rows):
        warehouse.merge(
            "notes",
            create_local_df(spark, rows, "id bigint, at int, deleted boolean"),
            "id",
            ["at"],
        )

    if settles:
        monkeypatch.setattr(storage, "SETTLE_BYTES", 0)
    base_files = set(warehouse.save_table("notes", spark.range(4)).inputFiles())
    merge((1, 5, False), (2, 5, True), (7, 5, False))
    merge((1, 6, False), (2, 4, False), (7, 4, True))
    warehouse.append("notes", spark.range(2, 9, 3))
    expected = [(0, None), (1, 6), (3, None), (5, None), (7, 5), (8, None)]
    assert sorted(warehouse.load_table("notes").collect()) == expected
    assert sorted(spark.table(warehouse.name("notes")).collect()) == expected
    assert base_files.isdisjoint(warehouse.load_table("notes").inputFiles()) == settles
    warehouse.save_table("notes", spark.range(3))
    assert ids(spark.table(warehouse.name("notes"))) == [0, 1, 2]


def test_model_versions_increment_once_per_run_and_round_trip(warehouse):
    store = ModelStore(warehouse)
    rng = random.Random(0)
    forests = [make_forest([random_tree(rng, 3) for _ in range(3)]) for _ in range(3)]
    first = store.register("model", forests[0], SETTING, "monday")
    assert store.register("model", forests[1], SETTING, "monday") == first
    second = store.register("model", forests[1], SETTING, "tuesday")
    other = store.register("other", forests[2], SETTING, "tuesday")
    assert [version.model_version for version in (first, second, other)] == [
        "1",
        "2",
        "1",
    ]

    drop_catalog_entries(warehouse)
    loaded = store.registry().forests([first, second, other])
    for version, forest in zip((first, second, other), forests):
        assert loaded[version.version_id].to_nodes() == forest.to_nodes()


def test_promotion_moves_only_the_champion_alias(spark, warehouse, awkward_dir):
    store = ModelStore(warehouse).copy_from(Registry.read(spark, awkward_dir))
    before = dict(
        warehouse.load_table(VERSIONS).select("version_id", "aliases").collect()
    )
    store.promote([store.registry().find("first", "1")])
    after = dict(
        warehouse.load_table(VERSIONS).select("version_id", "aliases").collect()
    )
    assert after == before | {1: ["Champion"], 4: [], 5: ["Old"]}


def test_version_resolution_prefers_pinned_then_champion_then_latest(
    spark, awkward_dir
):
    registry = Registry.read(spark, awkward_dir)
    lookups = [("first", "10"), ("first", None), ("second", None)]
    resolved = [
        (choice.version.model_version, choice.chosen_by)
        for choice in (registry.choose(*args) for args in lookups)
    ]
    assert resolved == [("10", "pinned"), ("9", "champion"), ("100", "latest")]
    assert registry.choose("first", "09") is None and registry.choose("unknown") is None


def test_only_small_tables_are_collected_or_broadcast(spark):
    with pytest.raises(ValueError, match="at most 9 rows"):
        runtime.collect_small(spark.range(10), max_rows=9)
    small_df, large_df = (
        runtime.broadcast_if_small(spark.range(10), max_rows) for max_rows in (10, 9)
    )
    assert ids(small_df) == ids(large_df) == list(range(10))
    assert not small_df.inputFiles()
    assert (
        all(
            spark.conf.get("spark.checkpoint.dir") in path
            for path in large_df.inputFiles()
        )
        and large_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    class FakeClusterSession:
        master = "yarn"
        conf = {}

        @property
        def sparkContext(self):
            return self

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(FakeClusterSession())


def test_table_created_outside_warehouse_is_not_overwritten(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.name("numbers"))
    with pytest.raises(ValueError, match="left alone"):
        warehouse.save_table("numbers", spark.range(9).toDF("other"))
    assert ids(warehouse.load_table("numbers")) == [0, 1, 2]
