"""Test table overwrites, failure recovery, catalog registration and checkpoint directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from sojourn.sources.catalog import describe_table, register_table
from sojourn.sources.scratch import CHECKPOINT_SETTING, materialize, get_checkpoint_dir
from sojourn.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.inspecting import simulate_restart
from tests.made_up import make_df

SCHEMA = "key bigint, value bigint"


def make_failing_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame that raises an error only when its last partition is evaluated."""
    value_expr = "if(id = 99, raise_error('lost'), id) AS value"
    return spark.range(0, 100, 1, 4).selectExpr("id AS key", value_expr)


@pytest.mark.parametrize("table_format", ["parquet", "orc", "avro"])
def test_overwrite_replaces_data_and_schema_using_two_directories(
    spark, tmp_path, table_format
):
    warehouse_dir = tmp_path / "the team's tables"
    warehouse = Warehouse(
        spark, str(warehouse_dir), f"formats_{table_format}", table_format
    )
    for i in range(3):
        assert_same_rows(
            warehouse.overwrite("t", make_df(spark, "a int", [(i,)])), [(i,)]
        )
    warehouse.overwrite("t", warehouse.table("t").selectExpr("a", "'new' AS b"))
    assert_same_rows(spark.table(f"formats_{table_format}.t"), [(2, "new")])
    assert describe_table(spark, warehouse.qualified("t"))["type"] == "EXTERNAL"
    assert sorted(path.name for path in (warehouse_dir / "t").iterdir()) == ["a", "b"]


def test_failed_overwrite_preserves_previous_table(spark, warehouse):
    warehouse.overwrite("t", make_df(spark, SCHEMA, [(1, 1)]))
    warehouse.overwrite("t", make_df(spark, SCHEMA, [(2, 2)]))
    for _ in range(2):
        with pytest.raises(SparkRuntimeException):
            warehouse.overwrite("t", make_failing_df(spark))
    assert_same_rows(spark.table(warehouse.qualified("t")), [(2, 2)])
    assert_same_rows(simulate_restart(warehouse).table("t"), [(2, 2)])
    assert_same_rows(
        warehouse.overwrite("t", make_df(spark, SCHEMA, [(3, 3)])), [(3, 3)]
    )


def test_register_table_updates_schema_only_when_replacing(spark, warehouse, tmp_path):
    table = warehouse.qualified("t")
    location = str(tmp_path / "files")
    make_df(spark, "a int", [(1,)]).write.parquet(location)
    register_table(spark, table, location, replace=False)
    assert_same_rows(spark.table(table), [(1,)])
    make_df(spark, "a int, b int", [(2, 3)]).write.mode("overwrite").parquet(location)
    register_table(spark, table, location, replace=False)
    assert_same_rows(spark.table(table), [(2,)])
    register_table(spark, table, location, replace=True)
    warehouse.make_current()
    assert_same_rows(spark.table(table), [(2, 3)])
    assert_same_rows(spark.sql("SELECT * FROM t"), [(2, 3)])


def test_overwrite_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.range(1).write.saveAsTable(warehouse.qualified("t"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.overwrite("t", spark.range(5))
    assert spark.table(warehouse.qualified("t")).count() == 1


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
