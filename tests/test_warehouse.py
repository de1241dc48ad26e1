"""Tests for atomic warehouse commits and DataFrame staging."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.sources import scratch
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.warehouse import Append, Replace, Warehouse, read_table
from tests.support import collect_by_key, get_file_stats, rows, utc


def ids(df):
    return sorted(row[0] for row in rows(df))


def test_append_adds_rows_and_replace_overwrites_table(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.publish({"numbers": Append(spark.range(2))})
    warehouse.publish({"numbers": Append(spark.range(2, 3))}, marks={"last": 2})
    snapshot_df = read_table(spark, out_dir, "numbers")

    warehouse.publish({"numbers": Replace(spark.range(7, 8))})

    assert ids(snapshot_df) == [0, 1, 2]
    assert ids(read_table(spark, out_dir, "numbers")) == [7]
    assert Warehouse(spark, out_dir).mark("last") == 2
    parent_dirs = [Path(path).parent.name for path in warehouse.unused_paths()]
    assert parent_dirs == ["_commits", "_commits", "numbers", "numbers"]
    assert not set(warehouse.unused_paths()) & set(warehouse.paths("numbers"))


def test_failed_write_commits_no_tables_or_marks(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.publish({"good": Append(spark.range(1))})
    failing_df = spark.range(1).select(F.raise_error("lost").cast("bigint").alias("id"))

    with pytest.raises(PySparkException):
        warehouse.publish(
            {"good": Append(spark.range(5)), "bad": Append(failing_df)},
            marks={"done": 1},
        )

    for reader in (warehouse, warehouse.reopened()):
        assert ids(reader.read("good")) == [0]
        assert not reader.holds("bad") and reader.mark("done") is None


def test_uncommitted_writes_are_visible_only_within_transaction(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    with warehouse.all_or_nothing():
        warehouse.publish({"first": Append(spark.range(2))})
        warehouse.publish({"second": Append(warehouse.read("first"))})
        assert not warehouse.reopened().holds("first")
    assert ids(warehouse.reopened().read("second")) == [0, 1]


def test_rejects_commit_from_stale_writer(spark, out_dir):
    stale_writer = Warehouse(spark, out_dir)
    concurrent_writer = Warehouse(spark, out_dir)
    concurrent_writer.publish({"numbers": Append(spark.range(1))})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"numbers": Append(spark.range(5))})
    assert ids(read_table(spark, out_dir, "numbers")) == [0]


def test_input_tables_are_imported_once_without_modifying_source_files(
    spark, inputs, out_dir
):
    data_dir = inputs(
        inventory=[{"inventory_id": 1, "film_id": 5}], films=[{"film_id": 5}]
    )
    stats_before = get_file_stats(data_dir)
    warehouse = Warehouse(spark, out_dir, inputs=data_dir)

    for new_id in (2, 3):
        warehouse.publish(
            {"inventory": Append(spark.range(new_id, new_id + 1).toDF("inventory_id"))}
        )

    inventory_df = read_table(spark, out_dir, "inventory")
    assert collect_by_key(inventory_df, "inventory_id", "film_id") == {
        1: 5,
        2: None,
        3: None,
    }
    assert ids(read_table(spark, out_dir, "films")) == [5]
    assert ids(Warehouse(spark, out_dir, inputs=out_dir).read("films")) == [5]
    assert get_file_stats(data_dir) == stats_before


def test_rejects_append_with_extra_columns_and_read_of_unknown_table(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.publish({"numbers": Append(spark.range(1))})
    with pytest.raises(ValueError, match="surplus"):
        warehouse.publish(
            {"numbers": Append(spark.range(1).withColumn("surplus", F.lit(1)))}
        )
    with pytest.raises(KeyError):
        warehouse.read("nowhere")


def test_append_sets_record_ts_to_run_date_for_new_rows(spark, out_dir):
    initial_df = spark.range(1).withColumn("record_ts", F.lit(date(2026, 10, 7)))
    Warehouse(spark, out_dir).publish({"numbers": Replace(initial_df)})

    warehouse = Warehouse(spark, out_dir, run_at=utc("2026-11-30 23:59"))
    warehouse.publish({"numbers": Append(spark.range(1, 2))})

    dates = collect_by_key(warehouse.read("numbers"), "id", "record_ts")
    assert dates == {0: date(2026, 10, 7), 1: date(2026, 11, 30)}


def test_partition_overwrite_preserves_files_in_other_partitions(spark, out_dir):
    def create_df(*records):
        return create_literal_df(spark, records, "id int, part string")

    warehouse = Warehouse(spark, out_dir)
    warehouse.publish(
        {"split": Replace(create_df((1, "a"), (2, "b"), (3, "c")), "part")}
    )
    unchanged_paths = [
        path for path in warehouse.paths("split") if path.endswith("part=a")
    ]

    warehouse.publish({"split": Replace(create_df((4, "b")), "part", only=["b", "c"])})

    assert collect_by_key(warehouse.read("split"), "id", "part") == {1: "a", 4: "b"}
    assert warehouse.paths("split")[:1] == unchanged_paths
    assert [path[-6:] for path in warehouse.unused_paths()[1:]] == ["part=b", "part=c"]
    with pytest.raises(ValueError, match="outside"):
        warehouse.publish({"split": Replace(create_df((5, "a")), "part", only=["b"])})


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3))
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR)).as_uri()
    assert ids(staged_df) == [0, 1, 2]
    assert all(path.startswith(checkpoint_uri) for path in staged_df.inputFiles())


def test_temporary_staging_deletes_only_its_own_files_on_exit(spark):
    staged_df = scratch.stage(spark.range(1))
    with scratch.staged_briefly(spark.range(1)) as temp_df:
        temp_file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert temp_file.exists()
    assert not temp_file.parent.exists()
    assert ids(staged_df) == [0]


@pytest.mark.parametrize("master", ["yarn", "spark://master.example:7077"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
