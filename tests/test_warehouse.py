"""Tests for warehouse tables, upserts and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.builders import make_df, values
from tillhouse.errors import StorageError
from tillhouse.schemas import Table
from tillhouse.session import run_together
from tillhouse.sources.scratch import scratch_space, get_shared_folder, stage
from tillhouse.sources.upsert_table import UpsertTable
from tillhouse.sources.warehouse import Warehouse

NUMBERS_TABLE = Table("numbers", {"id": "bigint"})
PAIRS_TABLE = Table("pairs", {"key": "string", "value": "int"}, key=("key",))


def make_pairs_df(spark, mapping):
    return make_df(
        spark,
        PAIRS_TABLE.columns,
        ({"key": key, "value": value} for key, value in mapping.items()),
    )


def test_sql_queries_reflect_every_table_write(spark, warehouse):
    def sum_ids():
        return spark.sql(
            f"SELECT sum(id) FROM {warehouse.sql_name(NUMBERS_TABLE)}"
        ).first()[0]

    warehouse.create(NUMBERS_TABLE)
    assert sum_ids() is None
    warehouse.append(NUMBERS_TABLE, spark.range(4))
    warehouse.create(NUMBERS_TABLE)
    assert sum_ids() == 6
    warehouse.replace(NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE).filter("id > 2"))
    assert sum_ids() == 3
    reopened = Warehouse(spark, warehouse.location)
    reopened.replace(
        NUMBERS_TABLE, reopened.read(NUMBERS_TABLE).selectExpr("id * 3 AS id")
    )
    assert sum_ids() == 9


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.replace])
def test_failed_write_leaves_table_unchanged(spark, warehouse, tmp_path, write):
    warehouse.append(NUMBERS_TABLE, spark.range(1))
    failing_df = spark.range(0, 40, numPartitions=4).selectExpr(
        "if(id < 39, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        write(warehouse, NUMBERS_TABLE, failing_df)
    assert values(warehouse.read(NUMBERS_TABLE)) == [0]


def test_named_batch_append_is_idempotent_and_limits_rows_per_file(spark, warehouse):
    for _ in range(2):
        warehouse.append(
            NUMBERS_TABLE,
            spark.range(0, 5, numPartitions=1),
            batch="monday",
            batch_size=2,
        )
    stored_df = warehouse.read(NUMBERS_TABLE)
    assert (
        warehouse.batches(NUMBERS_TABLE),
        stored_df.count(),
        len(stored_df.inputFiles()),
    ) == (["monday"], 5, 3)


@pytest.mark.parametrize("name", ["_hidden", "../elsewhere"])
def test_rejects_hidden_and_path_traversal_names(spark, warehouse, name):
    with pytest.raises(StorageError):
        warehouse.append(NUMBERS_TABLE, spark.range(1), batch=name)
    with pytest.raises(StorageError):
        warehouse.create(Table(name, NUMBERS_TABLE.columns))


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, warehouse):
    table = UpsertTable(warehouse, PAIRS_TABLE, compact_after=2)
    expected = {}
    for revision, changes in enumerate(
        [{"a": 1, None: 1}, {"a": 2, "b": 2}, {None: 3}, {"b": None}]
    ):
        for _ in range(2):
            table.upsert(make_pairs_df(spark, changes), revision)
        assert dict(values(table.as_before(revision))) == expected
        expected |= changes
        assert sorted(values(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(warehouse.batches(PAIRS_TABLE)) <= 3


def test_precedence_columns_override_upsert_order(spark, warehouse):
    table = UpsertTable(warehouse, PAIRS_TABLE, precedence=["value"])
    table.upsert(make_pairs_df(spark, {"a": 5, "b": 1}))
    table.upsert(make_pairs_df(spark, {"a": 4, "b": 2}))
    assert sorted(values(table.read())) == [("a", 5), ("b", 2)]


def test_scratch_space_is_under_checkpoint_dir_and_cleaned_up(spark):
    with scratch_space(spark) as scratch_dir:
        assert stage(spark.range(3), scratch_dir).count() == 3
        assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch_dir).exists()
    assert Path(scratch_dir).parent.exists()


def test_cluster_never_falls_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/spark-warehouse"},
        sparkContext=spark_context,
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
    fake_spark.conf["spark.sql.warehouse.dir"] = "hdfs:///warehouse"
    assert get_shared_folder(fake_spark) == "hdfs:///warehouse"


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "nightly")
    assert run_together(
        spark, lambda: sc.getLocalProperty("purpose"), spark.range(2).count
    ) == ["nightly", 2]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, spark.range(2).count, lambda: 1 / 0)
