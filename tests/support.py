"""Test helpers for writing small tables and comparing results."""

from __future__ import annotations

import os
import re
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import Warehouse
from tallyhouse.sources.tables import SCHEMAS, table_path


@cache
def _to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_arrow_table(rows, ddl: str) -> pa.Table:
    schema = _to_arrow_schema(ddl)
    row_dicts = [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows]
    return pa.Table.from_pylist(row_dicts, schema)


def frame(spark, rows, ddl: str):
    """Create a DataFrame from tuples or dicts, filling omitted columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), ddl), table_path(data_dir, name)
        )
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: list) -> None:
    """Add a Parquet file to a table directory, with a later mtime than the existing files."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_arriving"
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), staging_path)
    os.utime(staging_path, (1_700_000_000 + part_number,) * 2)
    staging_path.rename(table_dir / f"part-{part_number:04d}.parquet")


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list to a multiset of rows, rounding doubles to 11 significant digits."""
    if hasattr(rows, "toArrow"):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, missing rows {missing}"


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    with duckdb.connect() as db:
        for name in SCHEMAS:
            db.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        result = db.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())


def get_physical_plan(df) -> str:
    """Return the physical plan of ``df`` (the final plan if ``df`` itself has been collected)."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, log_dir: Path, action) -> int:
    """Count the shuffle records ``action`` writes, using an event log saved in ``log_dir``."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    return sum_task_metric(log_dir, "Shuffle Records Written")


def sum_task_metric(log_dir: Path, metric: str) -> int:
    """Sum a task metric over the event log :func:`count_shuffled_rows` saved in ``log_dir``."""
    return sum(
        map(int, re.findall(rf'"{metric}":(\d+)', (log_dir / "events").read_text()))
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at_commit(number: int = 1, after_publishing: bool = False):
    """Interrupt the enclosed job at its n-th commit, after all its data files are written."""
    original_publish, calls = Warehouse._publish, []

    def failing_publish(warehouse, *args):
        calls.append(args)
        if len(calls) < number or after_publishing:
            original_publish(warehouse, *args)
        if len(calls) == number:
            raise InterruptedError("stopped by the test")

    with patch.object(Warehouse, "_publish", failing_publish):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def count_rewritten_files(warehouse: Warehouse, table_name: str) -> tuple[int, int]:
    """Return how many of a table's files the last commit removed and how many it retained."""
    latest = reopen_warehouse(warehouse)
    previous = Warehouse(warehouse.spark, warehouse.root, latest.version - 1)
    old_files, new_files = (
        {*snapshot.read(table_name).inputFiles()} for snapshot in (previous, latest)
    )
    return len(old_files - new_files), len(old_files & new_files)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)
