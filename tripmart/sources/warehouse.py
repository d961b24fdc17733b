"""A file-based warehouse of bronze, silver and gold tables, published in the session catalog.

Tables are never overwritten in place. Data is written to a new folder, a commit marker records
that the write is complete, and only then is the catalog entry updated::

    <root>/<layer>/<table>/snapshot=2/patch=0/year=2018   from the latest full overwrite
    <root>/<layer>/<table>/snapshot=2/patch=0/year=2019   superseded by patch 1
    <root>/<layer>/<table>/snapshot=2/patch=1/year=2019   from a later partition overwrite

Each SQL name is a view over the current version's backing table, switched by one ``ALTER VIEW``.
An interrupted job therefore leaves the previous version active. The markers also let a new session
discover tables without a persistent metastore. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.session import TASK_INPUT_BYTES, using_setting
from tripmart.sources.filesystem import FileSystem, ManagedFolder, escape_glob

LAYERS = ("bronze", "silver", "gold")
_PUBLISHED_MARKER = "_PUBLISHED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARQUET_OPTIONS = {
    # Hexadecimal ids make up most of a trip record. Zstandard halves their size; Snappy cannot.
    "compression": "zstd",
    # A row group is the smallest unit that a task can read.
    "parquet.block.size": TASK_INPUT_BYTES,
}


@dataclass(frozen=True)
class Table:
    """A table's name and physical layout."""

    layer: str
    name: str
    partition_by: str | None = None
    # Sort columns, applied across files. End with a high-cardinality column to split skewed keys.
    cluster_by: tuple[str, ...] = ()
    # Rebalance by partition before writing, to avoid one file per task and partition.
    gather: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        partition_columns = [self.partition_by] if self.partition_by else []
        if self.cluster_by:
            sort_columns = [*partition_columns, *self.cluster_by]
            return df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        return df.hint("rebalance", *partition_columns) if self.gather else df


class Version(NamedTuple):
    """A table version. Patch 0 is a full snapshot; later patches overwrite some partitions."""

    snapshot: int
    patch: int

    def __str__(self) -> str:
        return f"snapshot={self.snapshot}/patch={self.patch}"


@dataclass(frozen=True)
class _TableSnapshot:
    """The state of a table, resolved from its published versions."""

    version: Version
    schema: StructType
    partition_by: str | None
    # The folder of the last full write, and each partition's latest path keyed by ``column=value``.
    folder: str
    partitions: dict[str, str]


class Warehouse:
    """The tables under ``root``, exposed in SQL as ``<namespace_prefix><layer>.<name>``."""

    _ENTRY_TAG = "__version_"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        namespace_prefix: str = "",
    ):
        self.spark = spark
        self.file_format = file_format
        self._prefix = namespace_prefix
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._own_folders: dict[str, ManagedFolder] = {}

    def create_layers(self, layers: Iterable[str] = LAYERS) -> None:
        """Create the namespaces that do not exist yet."""
        for layer in layers:
            location = _quote_sql_string(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._prefix}{layer} LOCATION {location}"
            )

    def qualified_name(self, table: Table) -> str:
        return f"{self._prefix}{table.layer}.{table.name}"

    def stream_checkpoint(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        return f"{self._home(table)}/_stream"

    def version(self, table: Table) -> Version | None:
        """Return the latest published version, or None if the table has never been published."""
        for version in reversed(self._versions(table)):
            if self._files.exists(
                f"{self._folder(table, version)}/{_PUBLISHED_MARKER}"
            ):
                return version
        return None

    def exists(self, table: Table) -> bool:
        return self.version(table) is not None

    def partitions(self, table: Table) -> list[str | None]:
        """Return the table's partition values as strings, including those of empty partitions."""
        return [_parse_partition_value(name) for name in self._stored(table).partitions]

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        return self._scan(self._stored(table))

    def replace(self, table: Table, df: DataFrame, arrange: bool = True) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the stored table.

        With ``arrange=False``, each task writes its own rows without a shuffle.
        """
        version = self._next_snapshot(table)
        self._save_version(table, table.arrange(df) if arrange else df, version)
        return self._scan(self._publish(table, version, df.schema))

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        clear: Iterable[int] = (),
        arrange: bool = True,
    ) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged.

        The partitions in ``clear`` are overwritten even if ``df`` has no rows for them.
        """
        if table.partition_by is None:
            raise ValueError(f"{table.name} is not partitioned")
        snapshot = self._ensured(table, df.schema).version.snapshot
        max_patch = max(
            v.patch for v in self._versions(table) if v.snapshot == snapshot
        )
        version = Version(snapshot, max_patch + 1)
        folder = self._save_version(
            table, table.arrange(df) if arrange else df, version
        )
        for value in clear:
            self._files.make_folder(f"{folder}/{table.partition_by}={value}")
        self._publish(table, version, df.schema)

    def append(self, table: Table, df: DataFrame, arrange: bool = True) -> None:
        """Append ``df`` to the table. A failure may leave a partial write, so pass only new rows.

        Files are written to a staging folder and then moved into the table. If they were written
        in place, a failed job's incomplete output would be committed along with the next job's.
        """
        stored = self._ensured(table, df.schema)
        with self._files.make_temporary_folder(
            f"{self._home(table)}/_{uuid.uuid4().hex}"
        ) as tmp:
            staging_path = f"{tmp}/rows"
            self._save(table, table.arrange(df) if arrange else df, staging_path)
            for path in self._files.glob(
                staging_path, "*=*/part-*" if table.partition_by else "part-*"
            ):
                partition, _, file_name = path.removeprefix(
                    f"{staging_path}/"
                ).rpartition("/")
                folder = stored.partitions.get(
                    partition, f"{stored.folder}/{partition}"
                )
                self._files.make_folder(folder)
                self._files.rename(path, f"{folder}/{file_name}")
        self.register(table)

    def ensure(self, table: Table, schema: StructType) -> DataFrame:
        """Read the table, creating it empty if missing. An existing table must match ``schema``."""
        return self._scan(self._ensured(table, schema))

    def register(self, table: Table) -> str:
        """Point the table's SQL view at its current files and return the backing table's name."""
        return self._register(table, self._stored(table))

    def superseded_folders(self, table: Table) -> list[str]:
        """List the folders of superseded or abandoned writes, for a retention policy to delete."""
        if not self.exists(table):
            return []
        stored = self._stored(table)
        active = {
            stored.folder,
            *(path.rsplit("/", 1)[0] for path in stored.partitions.values()),
        }
        older = [
            version for version in self._versions(table) if version < stored.version
        ]
        return [
            path
            for version in older
            if (path := self._folder(table, version)) not in active
        ]

    def retire(self, table: Table) -> None:
        """Delete only those superseded folders that were written by this instance."""
        for path in self._own_folders.keys() & self.superseded_folders(table):
            self._own_folders.pop(path).remove()

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _folder(self, table: Table, version: Version) -> str:
        return f"{self._home(table)}/{version}"

    def _versions(self, table: Table) -> list[Version]:
        """List all versions, including unpublished ones, oldest first."""
        paths = self._files.glob(self._home(table), "snapshot=*/patch=*")
        matches = (
            re.findall(r"snapshot=(\d+)/patch=(\d+)", path)[-1] for path in paths
        )
        return sorted(Version(int(snapshot), int(patch)) for snapshot, patch in matches)

    def _next_snapshot(self, table: Table) -> Version:
        return Version(
            max(self._versions(table), default=Version(0, 0)).snapshot + 1, 0
        )

    def _partitions_in(self, folder: str, column: str | None) -> dict[str, str]:
        paths = self._files.glob(folder, f"{column}=*") if column else []
        return {path.rsplit("/", 1)[1]: path for path in paths}

    def _marker(self, table: Table, version: Version) -> dict:
        return json.loads(
            self._files.read_text(f"{self._folder(table, version)}/{_PUBLISHED_MARKER}")
        )

    def _stored(self, table: Table) -> _TableSnapshot:
        """Load the current snapshot from the latest marker, which lists every patched partition."""
        if (version := self.version(table)) is None:
            raise LookupError(
                f"{table.layer}.{table.name} has not been built in {self.root}"
            )
        marker = self._marker(table, version)
        base_folder = self._folder(table, version._replace(patch=0))
        partitions = self._partitions_in(base_folder, marker["partition_by"])
        for name, patch in marker["patched"].items() if version.patch else ():
            partitions[name] = (
                f"{self._folder(table, version._replace(patch=patch))}/{name}"
            )
        schema = StructType.fromJson(marker["schema"])
        return _TableSnapshot(
            version, schema, marker["partition_by"], base_folder, partitions
        )

    def _ensured(self, table: Table, schema: StructType) -> _TableSnapshot:
        if not self.exists(table):
            return self._publish(table, self._next_snapshot(table), schema)
        stored = self._stored(table)
        actual = (stored.schema.simpleString(), stored.partition_by)
        if actual != (expected := (schema.simpleString(), table.partition_by)):
            raise ValueError(f"{table.name} is stored as {actual}, not as {expected}")
        return stored

    def _scan(self, stored: _TableSnapshot) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(stored.schema)
        if not stored.partitions:
            return reader.load(escape_glob(stored.folder))
        paths = [escape_glob(path) for path in stored.partitions.values()]
        snapshot_folder = stored.folder.rsplit("/", 1)[0]
        return reader.load(paths, basePath=snapshot_folder).select(stored.schema.names)

    def _save(self, table: Table, df: DataFrame, folder: str) -> None:
        writer = df.write
        if self.file_format == "parquet":
            writer = writer.options(**_PARQUET_OPTIONS)
        # Unlike legacy INT96, TIMESTAMP_MICROS has statistics that let scans skip row groups.
        timestamp_type_key = "spark.sql.parquet.outputTimestampType"
        with using_setting(df.sparkSession, timestamp_type_key, "TIMESTAMP_MICROS"):
            writer.save(folder, self.file_format, "append", table.partition_by)

    def _save_version(self, table: Table, df: DataFrame, version: Version) -> str:
        folder = self._folder(table, version)
        self._own_folders[folder] = self._files.make_own_folder(folder)
        self._save(table, df, folder)
        return folder

    def _publish(
        self, table: Table, version: Version, schema: StructType
    ) -> _TableSnapshot:
        folder, patched = self._folder(table, version), {}
        if version.patch:
            patched = self._marker(table, self.version(table)).get("patched", {})
            patched |= dict.fromkeys(
                self._partitions_in(folder, table.partition_by), version.patch
            )
        marker = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": table.partition_by,
        }
        self._files.write_text(
            f"{folder}/{_PUBLISHED_MARKER}", json.dumps(marker | {"patched": patched})
        )
        stored = self._stored(table)
        self._register(table, stored)
        return stored

    def _register(self, table: Table, stored: _TableSnapshot) -> str:
        """Create a backing table before switching the view, so queries never see partial data."""
        view_name = self.qualified_name(table)
        partition_column = stored.partition_by
        backing_table = f"{view_name}{self._ENTRY_TAG}{uuid.uuid4().hex}"
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        self.create_layers([table.layer])
        self.spark.sql(
            f"CREATE TABLE {backing_table} ({stored.schema.toDDL()}) USING {self.file_format} "
            f"{partition_clause} LOCATION {_quote_sql_string(stored.folder)}"
        )
        if stored.partitions:
            partition_specs = " ".join(
                f"PARTITION ({partition_column} = {_quote_sql_string(_parse_partition_value(partition))}) "
                f"LOCATION {_quote_sql_string(path)}"
                for partition, path in stored.partitions.items()
            )
            self.spark.sql(f"ALTER TABLE {backing_table} ADD {partition_specs}")
        self._switch(table, backing_table)
        return backing_table

    def _switch(self, table: Table, backing_table: str) -> None:
        name = self.qualified_name(table)
        namespace = f"{self._prefix}{table.layer}"
        existing_tables = _list_tables(self.spark, namespace, f"{table.name}*")
        exists = table.name in existing_tables
        if exists and self.spark.catalog.getTable(name).tableType != "VIEW":
            # Rename a conflicting table created elsewhere; dropping it might delete its files.
            self.spark.sql(
                f"ALTER TABLE {name} RENAME TO {name}_replaced_{uuid.uuid4().hex[:8]}"
            )
            exists = False
        self.spark.sql(
            f"{'ALTER' if exists else 'CREATE'} VIEW {name} AS SELECT * FROM {backing_table}"
        )
        for candidate in existing_tables:
            is_backing_table = re.fullmatch(
                rf"{table.name}__(version|scratch)_[0-9a-f]{{32}}", candidate
            )
            if is_backing_table and f"{namespace}.{candidate}" != backing_table:
                self.spark.sql(f"DROP TABLE {namespace}.{candidate}")


class ScratchWarehouse(Warehouse):
    """A temporary warehouse whose table names never collide with persistent tables.

    If any layer has persistent tables, it uses the ``scratch_bronze``, ``scratch_silver`` and
    ``scratch_gold`` namespaces instead.
    """

    _ENTRY_TAG = "__scratch_"

    def __init__(self, spark: SparkSession, root: str):
        def has_persistent_tables(layer: str) -> bool:
            names = (
                _list_tables(spark, layer, "*")
                if spark.catalog.databaseExists(layer)
                else []
            )
            scratch_names = {
                name.split(self._ENTRY_TAG)[0]
                for name in names
                if self._ENTRY_TAG in name
            }
            return any(
                name.split(self._ENTRY_TAG)[0] not in scratch_names for name in names
            )

        prefix = "scratch_" if any(map(has_persistent_tables, LAYERS)) else ""
        super().__init__(spark, root, namespace_prefix=prefix)


def _list_tables(spark: SparkSession, namespace: str, pattern: str) -> list[str]:
    tables = spark.sql(f"SHOW TABLES IN {namespace} LIKE '{pattern}'").collect()
    return [row.tableName for row in tables if not row.isTemporary]


def _parse_partition_value(folder_name: str) -> str | None:
    value = unquote(folder_name.split("=", 1)[1])
    return None if value == _NULL_PARTITION else value


def _quote_sql_string(value: str | None) -> str:
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
