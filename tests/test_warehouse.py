"""Tests for warehouse tables, Spark session configuration and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from tallyhouse import Warehouse
from tallyhouse.session import CHECKPOINT_DIR_CONF, get_shared_dir, materialize
from tallyhouse.sources.warehouse import CommitConflict
from tests.support import assert_rows, reopen_warehouse


def test_replaces_and_appends_tables_in_one_commit(spark, warehouse):
    warehouse.commit(
        replace={"a": spark.range(1)}, append={"b": spark.range(1)}, marks={"m": 1}
    )
    warehouse.commit(replace={"a": spark.range(5, 6)}, append={"b": spark.range(5, 6)})
    latest = reopen_warehouse(warehouse)
    assert (latest.version, latest.table_names, latest.mark("m")) == (2, ["a", "b"], 1)
    assert_rows(latest.read("a"), [(5,)])
    assert_rows(latest.read("b"), [(0,), (5,)])
    assert_rows(Warehouse(spark, warehouse.root, version=1).read("a"), [(0,)])


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.commit(replace={"a": spark.range(1)})
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('disk full') AS bigint) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(replace={"a": spark.range(9), "b": failing_df}, marks={"m": 1})
    for snapshot in (warehouse, reopen_warehouse(warehouse)):
        assert (
            snapshot.table_names,
            snapshot.mark("m"),
            snapshot.read("a").count(),
        ) == (["a"], None, 1)


def test_stale_writer_raises_commit_conflict(spark, warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.commit(replace={"a": spark.range(1)})
    with pytest.raises(CommitConflict):
        stale_writer.commit(replace={"a": spark.range(2)})
    assert reopen_warehouse(warehouse).read("a").count() == 1


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.commit(append={"a": spark.range(1)})
    with pytest.raises(ValueError, match="has columns"):
        warehouse.commit(
            append={"a": spark.range(1).selectExpr("CAST(id AS int) AS id")}
        )


def test_append_and_compaction_leave_attached_source_unchanged(
    spark, warehouse, tmp_path
):
    source_path = str(tmp_path / "source")
    spark.range(2).write.parquet(source_path)
    warehouse.attach("a", source_path, "id bigint")
    warehouse.commit(append={"a": spark.range(2, 4)})
    warehouse.compact("a")
    assert_rows(warehouse.read("a"), spark.range(4))
    assert len(warehouse.read("a").inputFiles()) == 1
    assert spark.read.parquet(source_path).count() == 2


def test_partitioned_appends_read_as_one_table(spark, warehouse):
    df = spark.range(6).selectExpr("id % 2 AS parity", "id")
    warehouse.commit(append={"a": df.filter("id < 3")}, partition_by={"a": ["parity"]})
    warehouse.commit(append={"a": df.limit(0)})
    warehouse.commit(append={"a": df.filter("id >= 3")})
    assert_rows(warehouse.read("a"), df)
    assert all("/parity=" in path for path in warehouse.read("a").inputFiles())


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF)
    assert {
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    } == {True}
    assert Warehouse.open(spark, None).root.startswith(checkpoint_dir)


def test_explicit_config_overrides_defaults(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
