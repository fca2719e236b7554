"""Versioned Parquet tables with atomic commits and snapshot isolation.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Every result is therefore
written to a new directory, and a small versioned manifest lists the directories that make up each table::

    <location>/write=<id>/table=fact_sales/year=2009/invoice_block=3/part-*.parquet
    <location>/_published/0000000007.json

Creating the manifest is the only step visible to readers. It commits all tables in a transaction atomically
and records the delivery that was applied, which makes jobs idempotent. Files are never deleted.
Each location supports one writer at a time; on a version conflict, the later writer fails without committing.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from starmart.filesystem import HadoopDirectory
from starmart.operators.lookups import join_null_safe
from starmart.operators.rows import create_literal_df
from starmart.scratch import new_scratch_path

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

PartitionBy = str | Sequence[str] | None

# Deliveries and streams compact a partition once it spans more than this many directories.
MAX_FOLDERS = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _TableFiles:
    """A table's data directories, relative to the store root. Partition columns must be integers."""

    schema: StructType
    partition_by: tuple[str, ...]
    folders: tuple[str, ...]

    def plus(self, other: _TableFiles) -> _TableFiles:
        return replace(self, folders=self.folders + other.folders)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns so that a write produces few, evenly sized files."""
        return rows.hint("rebalance", *self.partition_by)

    def partitions(self) -> Counter[str]:
        """Return the number of directories per partition."""
        return Counter(map(_get_partition_path, self.folders))

    def split(self, partitions: Collection[str]) -> tuple[_TableFiles, _TableFiles]:
        """Split the directories into those in the given partitions and the rest."""
        matching = tuple(
            folder
            for folder in self.folders
            if _get_partition_path(folder) in partitions
        )
        remaining = tuple(
            folder
            for folder in self.folders
            if _get_partition_path(folder) not in partitions
        )
        return replace(self, folders=matching), replace(self, folders=remaining)


def _get_partition_path(folder: str) -> str:
    return "/".join(folder.split("/")[2:])


def _format_partition_segment(column: str, value: int | None) -> str:
    return f"{column}={_NULL_PARTITION if value is None else value}"


def _normalize_partition_columns(partition_by: PartitionBy) -> tuple[str, ...]:
    return (
        (partition_by,) if isinstance(partition_by, str) else tuple(partition_by or ())
    )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _to_json(tables: Mapping[str, _TableFiles]) -> dict[str, Any]:
    return {
        name: {
            "schema": files.schema.jsonValue(),
            "partition_by": files.partition_by,
            "folders": files.folders,
        }
        for name, files in tables.items()
    }


def _from_json(tables: Mapping[str, Any]) -> dict[str, _TableFiles]:
    return {
        name: _TableFiles(
            StructType.fromJson(entry["schema"]),
            _normalize_partition_columns(entry["partition_by"]),
            tuple(entry["folders"]),
        )
        for name, entry in tables.items()
    }


def _new_write_folder_name() -> str:
    return f"write={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


class Snapshot(Mapping[str, DataFrame]):
    """The tables at one version, keyed by name and unaffected by later commits."""

    def __init__(
        self, spark: SparkSession, location: str, tables: Mapping[str, _TableFiles]
    ) -> None:
        self.spark = spark
        self._location = location
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(f"{self._location} has no table {name}")
        return self._read(self._tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for external tools and retention."""
        return self._paths(self._tables[name])

    def schema(self, name: str) -> StructType:
        return self._tables[name].schema

    def read_partitions(
        self, name: str, column: str, values: Iterable[int | None]
    ) -> DataFrame:
        """Read the partitions where ``column`` is in ``values``. Other directories are pruned without being listed."""
        files = self._tables[name]
        segments = {_format_partition_segment(column, value) for value in values}
        if column not in files.partition_by:
            raise ValueError(f"Table {name} is not partitioned by {column}")
        matching_files, _ = files.split(
            {
                partition
                for partition in files.partitions()
                if segments & set(partition.split("/"))
            }
        )
        return self._read(matching_files)

    def _paths(self, files: _TableFiles) -> list[str]:
        return [f"{self._location}/{folder}" for folder in files.folders]

    def _read(self, files: _TableFiles) -> DataFrame:
        if not files.folders:
            return create_literal_df(self.spark, [], files.schema)
        reader = self.spark.read.schema(files.schema).option("basePath", self._location)
        return reader.parquet(*self._paths(files)).select(*files.schema.names)


class Transaction(Snapshot):
    """Uncommitted changes on top of the ``before`` snapshot. Until commit, only the transaction sees its writes."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Mapping[str, _TableFiles],
        draft_dir: HadoopDirectory | None,
    ) -> None:
        super().__init__(spark, location, tables)
        self.before = Snapshot(spark, location, tables)
        self._draft = draft_dir
        self.resumed: set[str] = set()
        for filename in draft_dir.names("*.json") if draft_dir else []:
            completed_tables = _from_json(draft_dir.read_json(filename))
            self._tables.update(completed_tables)
            self.resumed.update(completed_tables)
            log.info(
                "Took over %s from an earlier attempt", ", ".join(completed_tables)
            )

    def replace(
        self, name: str, rows: DataFrame, partition_by: PartitionBy = None
    ) -> DataFrame:
        """Create or overwrite a table, and return a DataFrame over the written files."""
        self._record(
            {name: self._write(name, rows, _normalize_partition_columns(partition_by))}
        )
        return self[name]

    def replace_several(
        self,
        rows: DataFrame,
        target: Column,
        columns: Mapping[str, Sequence[str]],
        partition_by: PartitionBy = None,
    ) -> None:
        """Overwrite several tables in one pass, routing rows by ``target`` and keeping each table's ``columns``."""
        routed_df = rows.withColumn("table", target)
        masked_cols = {}
        for name in rows.columns:
            tables_with_col = [
                table for table, table_cols in columns.items() if name in table_cols
            ]
            if len(tables_with_col) < len(columns):
                masked_cols[name] = when(col("table").isin(tables_with_col), col(name))

        write_dir = _new_write_folder_name()
        partition_cols = _normalize_partition_columns(partition_by)
        routed_df.withColumns(masked_cols).write.parquet(
            f"{self._location}/{write_dir}", partitionBy=["table", *partition_cols]
        )
        schemas = {
            table: StructType([rows.schema[name] for name in table_cols])
            for table, table_cols in columns.items()
        }
        self._record(
            {
                table: self._found(write_dir, table, schema, partition_cols)
                for table, schema in schemas.items()
            }
        )

    def take_out_partition(self, name: str, value: int | None) -> DataFrame:
        """Detach one partition from the table and return its rows. Other partitions are not rewritten."""
        return self.take_out_partitions(name, [[value]])

    def take_out_partitions(
        self, name: str, partitions: Iterable[Sequence[int | None]]
    ) -> DataFrame:
        """Like :meth:`take_out_partition`, with each partition specified by one value per partition column."""
        existing_files = self._tables[name]
        if not existing_files.partition_by:
            raise ValueError(f"Table {name} has no partitions")
        detached_files, retained_files = existing_files.split(
            {
                "/".join(
                    map(_format_partition_segment, existing_files.partition_by, values)
                )
                for values in partitions
            }
        )
        self._record({name: retained_files})
        return self._read(detached_files)

    def append(
        self, name: str, rows: DataFrame, partition_by: PartitionBy = None
    ) -> DataFrame:
        """Append rows by column name, creating the table if needed, and return a DataFrame over the new files."""
        if name not in self:
            return self.replace(name, rows, partition_by)
        new_files = self._write_more(name, rows)
        self._record({name: self._tables[name].plus(new_files)})
        return self._read(new_files)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key_cols: Sequence[str],
        partition_by: PartitionBy = None,
    ) -> DataFrame:
        """Like :meth:`append`, but replace existing rows with the same key, using null-safe equality.

        Only partitions that receive rows are rewritten, so the key must determine the partition.
        """
        if name not in self:
            return self.replace(name, rows, partition_by)
        new_files = self._write_more(name, rows)
        affected_files, retained_files = self._tables[name].split(
            new_files.partitions()
        )
        if affected_files.folders:
            unmatched_df = join_null_safe(
                self._read(affected_files),
                self._read(new_files).select(*key_cols),
                key_cols,
                "left_anti",
            )
            retained_files = retained_files.plus(
                self._write_more(name, affected_files.clustered(unmatched_df))
            )
        self._record({name: retained_files.plus(new_files)})
        return self._read(new_files)

    def compact(self, name: str, max_folders: int = 0) -> None:
        """Compact the partitions that span more than ``max_folders`` directories."""
        existing_files = self._tables[name]
        fragmented_files, retained_files = existing_files.split(
            {
                partition
                for partition, count in existing_files.partitions().items()
                if count > max_folders
            }
        )
        if fragmented_files.folders:
            self._record(
                {
                    name: retained_files.plus(
                        self._write_more(
                            name, existing_files.clustered(self._read(fragmented_files))
                        )
                    )
                }
            )

    def manifest(self) -> dict[str, Any]:
        return _to_json(self._tables)

    def _write_more(self, name: str, rows: DataFrame) -> _TableFiles:
        existing_files = self._tables[name]
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in existing_files.schema
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"Table {name} holds {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return self._write(
            name, rows.select(*expected_dtypes), existing_files.partition_by
        )

    def _write(
        self, name: str, rows: DataFrame, partition_by: tuple[str, ...]
    ) -> _TableFiles:
        write_dir = _new_write_folder_name()
        rows.write.parquet(
            f"{self._location}/{write_dir}/table={name}",
            partitionBy=list(partition_by) or None,
        )
        return self._found(write_dir, name, rows.schema, partition_by)

    def _found(
        self,
        write_dir: str,
        name: str,
        schema: StructType,
        partition_by: tuple[str, ...],
    ) -> _TableFiles:
        pattern = "/".join(
            [f"table={name}", *(f"{column}=*" for column in partition_by)]
        )
        subdirs = HadoopDirectory(self.spark, f"{self._location}/{write_dir}").names(
            pattern
        )
        return _TableFiles(
            schema, partition_by, tuple(f"{write_dir}/{subdir}" for subdir in subdirs)
        )

    def _record(self, tables: Mapping[str, _TableFiles]) -> None:
        if self._draft:
            self._draft.create_json(f"{min(tables)}.json", _to_json(tables))
        self._tables.update(tables)
        log.info("Prepared %s", ", ".join(tables))


class Store:
    """The committed tables at a location, which defaults to a temporary path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = str(location or new_scratch_path(spark, "store")).rstrip("/")
        self._published = HadoopDirectory(spark, f"{self.location}/_published")
        self._last_seen = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables at the latest version."""
        _, manifest = self._latest()
        return Snapshot(self.spark, self.location, _from_json(manifest["tables"]))

    def read(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def replace(
        self, name: str, rows: DataFrame, partition_by: PartitionBy = None
    ) -> DataFrame:
        """Overwrite one table in its own transaction, and return a DataFrame over the written files."""
        with self.change() as txn:
            return txn.replace(name, rows, partition_by)

    def has_applied(self, delivery_id: str, batch: int = 0) -> bool:
        """Return whether this delivery, or this micro-batch of a stream, has been committed."""
        _, manifest = self._latest()
        return manifest["deliveries"].get(delivery_id, -1) >= batch

    @contextmanager
    def change(
        self, delivery_id: str | None = None, batch: int = 0, resume: bool = False
    ) -> Iterator[Transaction]:
        """Commit all writes in the ``with`` block atomically, or none of them if the block raises.

        With ``resume``, tables completed by an interrupted attempt at the same delivery are reused and
        listed in ``Transaction.resumed``. A resumable transaction may write each table only once.
        """
        version, manifest = self._latest()
        deliveries = manifest["deliveries"]
        if delivery_id is not None:
            if deliveries.get(delivery_id, -1) >= batch:
                raise ValueError(
                    f"Delivery {delivery_id} was already applied to {self.location}"
                )
            deliveries[delivery_id] = batch

        attempt_id = quote(f"{version}-{delivery_id}", safe="")
        draft_dir = (
            HadoopDirectory(self.spark, f"{self.location}/_drafts/{attempt_id}")
            if resume
            else None
        )
        txn = Transaction(
            self.spark, self.location, _from_json(manifest["tables"]), draft_dir
        )
        yield txn
        new_manifest = {"tables": txn.manifest(), "deliveries": deliveries}
        self._published.create_json(_manifest_name(version + 1), new_manifest)
        log.info("Published version %d of %s", version + 1, self.location)

    def _latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and manifest. List manifests once, then probe forward from the cached version."""
        version = self._last_seen or int(
            (self._published.last_name("*.json") or "0").removesuffix(".json")
        )
        while self._published.has(_manifest_name(version + 1)):
            version += 1
        self._last_seen = version
        if not version:
            return 0, {"tables": {}, "deliveries": {}}
        return version, self._published.read_json(_manifest_name(version))
