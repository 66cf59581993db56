"""A directory of Parquet tables with atomic multi-table commits.

Parquet has no transactions, but order lines must stay consistent with stock after a crash. A job
therefore writes its output to new directories and then publishes a small manifest that lists the
directories of every table. Until the manifest appears, readers see the previous snapshot. Nothing
is overwritten or deleted.

Large tables are partitioned, one directory per partition, so a commit can replace only some of
the partitions.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from functools import partial
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import (
    resolve_hadoop_path,
    run_concurrently,
    new_scratch_dir,
    session_setting,
)
from tallyhouse.sources.splits import PartitionSubset, PartitionSpec

logger = logging.getLogger(__name__)

_PARTITION_COLUMN = "_part"
_SMALL_FILE_ROWS = 50_000
# With one open writer per partition, a task can copy rows without sorting them, avoiding spills.
_MAX_OPEN_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "32"


class CommitConflict(RuntimeError):
    """Another job committed after this one opened the warehouse. Reopen it and retry."""


class Warehouse:
    """A snapshot of the tables under ``root`` at the latest commit or an earlier ``version``.

    Supports any number of concurrent readers and a single writer.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = _CommitLog(spark, f"{self.root}/_commits")
        self.version = self._commits.latest() if version is None else version
        manifest = (
            self._commits.read(self.version)
            if self.version
            else {"tables": {}, "marks": {}}
        )
        self._tables: dict[str, dict] = manifest["tables"]
        self._marks: dict[str, Any] = manifest["marks"]

    @classmethod
    def open(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at ``root``, defaulting to an empty one in shared scratch storage."""
        return cls(spark, root or new_scratch_dir(spark, "warehouse"))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        """The names of all tables, sorted."""
        return sorted(self._tables)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the progress marker most recently committed under ``name``."""
        return self._marks.get(name, default)

    def read(self, name: str, parts: Collection[int] | None = None) -> DataFrame:
        """Read a table or selected partitions at this version, isolated from later commits."""
        if name not in self:
            raise KeyError(
                f"No table {name!r} in {self.root}; it has {self.table_names}."
            )
        metadata = self._tables[name]
        base_path = f"{self.root}/{name}"
        schema = StructType.fromJson(metadata["schema"])
        paths = [
            f"{base_path}/{f}"
            for f in metadata["folders"]
            if parts is None or _parse_partition_id(f) in parts
        ]
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        managed_df = (
            reader.parquet(*paths).select(*schema.names)
            if paths
            else create_empty_df(self.spark, schema)
        )
        if not metadata["attached"]:
            return managed_df
        external_df = self.spark.read.schema(schema).parquet(metadata["attached"])
        if parts is not None:
            external_df = external_df.filter(
                PartitionSpec(*metadata["split"]).lies_in(
                    {*parts} - {*metadata["rewritten"]}
                )
            )
        elif metadata["rewritten"]:
            external_df = external_df.filter(
                ~PartitionSpec(*metadata["split"]).part().isin(metadata["rewritten"])
            )
        return external_df.unionByName(managed_df)

    def section(self, name: str, keys_df: DataFrame) -> PartitionSubset:
        """Return the partitions that ``keys_df`` maps to, or the whole table if it has no spec."""
        if not (spec := self._tables[name]["split"]):
            return PartitionSubset(self.read(name))
        partition_ids = frozenset(
            row[0]
            for row in keys_df.select(PartitionSpec(*spec).part()).distinct().collect()
        )
        return PartitionSubset(self.read(name, partition_ids), partition_ids)

    def attach(
        self,
        name: str,
        path: str,
        schema: StructType | str,
        partition_spec: PartitionSpec | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Register external Parquet data as the initial contents of a new table, without copying.

        The warehouse never writes to ``path``, and nothing else should once it is attached.
        """
        if name in self:
            raise ValueError(f"Table {name!r} already exists in {self.root}.")
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self._publish(
            {
                name: {
                    **_new_table_metadata(schema, (), partition_spec),
                    "attached": path,
                }
            },
            marks or {},
        )

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame | PartitionSubset] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        marks: Mapping[str, Any] | None = None,
        partition_by: Mapping[str, Sequence[str]] | None = None,
        split_by: Mapping[str, PartitionSpec] | None = None,
    ) -> None:
        """Atomically replace tables or partitions, append to other tables and record ``marks``.

        Missing tables are created with the layout given in ``partition_by`` and ``split_by``.
        """
        replace, append = replace or {}, append or {}
        if overlap := replace.keys() & append.keys():
            raise ValueError(f"Cannot both replace and append to {sorted(overlap)}.")
        # Treat an append as a replacement of zero partitions.
        changes = {
            name: PartitionSubset(df, frozenset()) for name, df in append.items()
        }
        changes |= {
            name: data if isinstance(data, PartitionSubset) else PartitionSubset(data)
            for name, data in replace.items()
        }
        commit_dir = f"_commit=v{self.version + 1}-{uuid.uuid4().hex}"
        write_tasks = []
        for name, (df, partition_ids, unchanged_df) in changes.items():
            metadata = self._tables.get(name)
            if metadata is None:
                layout = (partition_by or {}).get(name, ()), (split_by or {}).get(name)
                metadata = _new_table_metadata(df.schema, *layout)
            elif partition_ids is None:
                metadata = _new_table_metadata(
                    df.schema, metadata["partition_by"], metadata["split"]
                )
            else:
                _validate_schema(name, StructType.fromJson(metadata["schema"]), df)
                metadata = _drop_partitions(metadata, partition_ids)
            write_tasks.append(
                partial(
                    _write_data_files,
                    df,
                    unchanged_df,
                    metadata,
                    f"{self.root}/{name}",
                    commit_dir,
                )
            )
        copies_rows = any(subset.untouched is not None for subset in changes.values())
        with (
            session_setting(self.spark, *_MAX_OPEN_WRITERS_CONF)
            if copies_rows
            else nullcontext()
        ):
            updated_metadata = run_concurrently(self.spark, write_tasks)
        self._publish(dict(zip(changes, updated_metadata)), marks or {})

    def compact(self, name: str, sort_by: Sequence[str] = ()) -> None:
        """Compact a table fragmented by many small appends into evenly sized files.

        Sorting by ``sort_by`` preserves data skipping on those columns.
        """
        df = self.read(name)
        self.commit(
            replace={name: df.orderBy(*sort_by) if sort_by else df.hint("rebalance")}
        )

    def _publish(self, tables: Mapping[str, dict], marks: Mapping[str, Any]) -> None:
        manifest = {
            "tables": {**self._tables, **tables},
            "marks": {**self._marks, **marks},
        }
        self._commits.create(self.version + 1, manifest)
        self.version += 1
        self._tables, self._marks = manifest["tables"], manifest["marks"]
        logger.info(
            "Published version %d of %s: %s", self.version, self.root, ", ".join(tables)
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.read.schema(schema).parquet().limit(0)


def _new_table_metadata(
    schema: StructType, partition_by: Sequence[str], partition_spec: Sequence | None
) -> dict:
    return {
        "schema": schema.jsonValue(),
        "partition_by": list(partition_by),
        "split": partition_spec,
        "attached": None,
        "rewritten": [],
        "folders": [],
    }


def _drop_partitions(table: dict, parts: Collection[int]) -> dict:
    """Return table metadata without the given partitions.

    Their rows in attached data are not deleted; ``rewritten`` filters them out on read.
    """
    return {
        **table,
        "folders": [
            folder
            for folder in table["folders"]
            if _parse_partition_id(folder) not in parts
        ],
        "rewritten": sorted({*table["rewritten"], *parts}) if table["attached"] else [],
    }


def _parse_partition_id(folder: str) -> int | None:
    partition_id = folder.partition(f"/{_PARTITION_COLUMN}=")[2]
    return int(partition_id) if partition_id else None


def _validate_schema(name: str, table_schema: StructType, rows: DataFrame) -> None:
    expected = {field.name: field.dataType.simpleString() for field in table_schema}
    if expected != dict(rows.dtypes):
        raise ValueError(
            f"Table {name!r} has columns {expected}, not {dict(rows.dtypes)}."
        )


def _avoids_small_files(rows: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Check whether writing ``rows`` without a shuffle would avoid small files, on average."""
    rows_per_file = rows.groupBy(F.spark_partition_id(), *partition_cols).count()
    return (rows_per_file.select(F.avg("count")).first()[0] or 0) > _SMALL_FILE_ROWS


def _write_data_files(
    rows: DataFrame, untouched: DataFrame | None, table: dict, base: str, folder: str
) -> dict:
    """Write ``rows`` and ``untouched`` to a new directory and return the updated table metadata.

    ``untouched`` rows are shuffled only if they would otherwise produce small files.
    """
    partition_exprs = (
        {_PARTITION_COLUMN: PartitionSpec(*table["split"]).part()}
        if table["split"]
        else {}
    )
    partition_cols = [*partition_exprs, *table["partition_by"]]
    written_dirs = [folder]
    if untouched is not None and not _avoids_small_files(
        untouched.withColumns(partition_exprs), partition_cols
    ):
        rows = rows.unionByName(untouched)
        untouched = None
    rows = rows.withColumns(partition_exprs)
    if partition_cols:
        # Rebalancing writes few files per partition while still splitting skewed partitions.
        rows = rows.hint("rebalance", *map(F.col, partition_cols))
    if untouched is not None:
        rows = rows.unionByName(untouched.withColumns(partition_exprs))
    rows.write.parquet(f"{base}/{folder}", partitionBy=partition_cols or None)
    if table["split"]:
        file_system, path = resolve_hadoop_path(rows.sparkSession, f"{base}/{folder}")
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        written_dirs = [
            f"{folder}/{name}" for name in names if name.startswith(_PARTITION_COLUMN)
        ]
    return {**table, "folders": [*table["folders"], *written_dirs]}


class _CommitLog:
    """Versioned JSON manifests, accessed through the same file system connectors as the data."""

    def __init__(self, spark: SparkSession, folder: str):
        self._fs, self._folder = resolve_hadoop_path(spark, folder)

    def latest(self) -> int:
        sorted_statuses = self._fs.globStatus(self._folder.suffix("/*.json"))
        if not sorted_statuses:
            return 0
        return int(sorted_statuses[-1].getPath().getName().removesuffix(".json"))

    def read(self, version: int) -> dict:
        stream = self._fs.open(self._file(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, version: int, manifest: dict) -> None:
        temp_path = self._folder.suffix(f"/{uuid.uuid4().hex}.draft")
        target_path = self._file(version)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise CommitConflict(
                f"{target_path.toString()} was published by another job."
            )

    def _file(self, version: int) -> JavaObject:
        return self._folder.suffix(f"/{version:012d}.json")
