"""Warehouse tables, addressed as 'layer.name' from Python and SQL."""

import json
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from filmstrata.folders import Folder
from filmstrata.functions.names import quoted
from filmstrata.operators.counts import table_row_counts
from filmstrata.scratch import scratch_path
from filmstrata.sources.changes import DELETES, SERIAL, Part, current_rows_sql
from filmstrata.sources.versions import SUCCESS_MARKER_GLOB, Version, VersionedFolder

ROOT_SETTING = "spark.filmstrata.warehouse.root"
PREFIX_SETTING = "spark.filmstrata.warehouse.prefix"
FORMAT_SETTING = "spark.filmstrata.warehouse.format"

FORMATS = ("parquet", "orc")

# Compact change sets into the base table once they reach this fraction of its size or this count.
FOLD_SHARE = 0.25
MAX_CHANGE_SETS = 256

_KEYS_FILE = "_keys.json"
_VIEW_COMMENT = "Kept current by filmstrata"


class SchemaChangeError(ValueError):
    """An overwrite would change a table's column names or types."""


class TableNotFoundError(LookupError):
    """The table has no committed version."""


def compact_files(df: DataFrame, max_files: int | None = None) -> DataFrame:
    """Coalesce or rebalance `df` to reduce the number of output files.

    With `max_files`, partitions are coalesced without a shuffle. Otherwise, Spark rebalances the
    rows into files of its advisory partition size, regardless of table size.
    """
    return df.hint("rebalance") if max_files is None else df.coalesce(max_files)


class Warehouse:
    """Manages the tables under `root`. Each layer is a Spark database named prefix + layer.

    Each write goes to a new directory, and the catalog is updated once it commits. Readers never
    see a partial write, a failed write leaves existing data intact, and a table can be rebuilt
    from itself. Old versions are retained; `folder(table).superseded()` lists them.

    To avoid rewriting a large table for a few rows, `append` and `upsert` store change sets,
    which are merged on read in both Python and SQL.

    Tables are written in `file_format` and can be read from any of `FORMATS`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.file_format = file_format
        self._prefix = prefix
        self._parts: dict[Version, Part] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, file_format: str = "parquet") -> "Warehouse":
        """Create an empty warehouse in shared scratch storage, with a unique database prefix."""
        return cls(
            spark,
            scratch_path(spark, "warehouse"),
            f"run_{uuid4().hex[:12]}_",
            file_format,
        )

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Warehouse":
        """Return the warehouse configured for the session, falling back to a scratch warehouse."""
        file_format = spark.conf.get(FORMAT_SETTING, "parquet")
        if root := spark.conf.get(ROOT_SETTING, None):
            return cls(spark, root, spark.conf.get(PREFIX_SETTING, ""), file_format)
        return cls.scratch(spark, file_format)

    def sql_name(self, table: str) -> str:
        """Return the table's quoted SQL identifier, including the database prefix."""
        return ".".join(map(quoted, (self._prefix + table).split(".")))

    def path(self, table: str) -> str:
        """Return the table's root directory."""
        layer, name = table.split(".")
        return f"{self.root}/{layer}/{name}"

    def folder(self, table: str) -> VersionedFolder:
        """Return the `VersionedFolder` that stores the table's versions."""
        return VersionedFolder(self.spark, self.path(table), self.file_format)

    def tables(self) -> list[str]:
        """List the names of all tables with a committed version."""
        markers = Folder(self.spark, self.root).glob(
            f"*/[A-Za-z]*/{SUCCESS_MARKER_GLOB}"
        )
        return sorted({".".join(marker.split("/")[-4:-2]) for marker in markers})

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self.folder(table).latest() is not None

    def last_write(self, table: str) -> Version:
        """Return the table's latest change set, or its latest version if it has no change sets."""
        base = self._latest(table)
        return self._changes(table, base).latest() or base

    def label(self, table: str) -> str:
        """Return the label of the last write, or an empty string if the table does not exist."""
        return self.last_write(table).label if self.exists(table) else ""

    def stored_format(self, table: str) -> str:
        """Return the file format of the table's latest version."""
        return self._format_of(self._latest(table))

    def read(self, table: str) -> DataFrame:
        """Read the table as of its latest commit, including commits from other sessions."""
        base = self._latest(table)
        statement = self._overlay(table, base)
        return (
            self.spark.sql(statement)
            if statement
            else self.spark.read.load(*self._part(base))
        )

    def replace(self, df: DataFrame, table: str, label: str = "") -> DataFrame:
        """Replace the table's rows and schema, and return the stored table."""
        self._write(self.folder(table), df, label)
        return self.publish(table)

    def overwrite(self, df: DataFrame, table: str, label: str = "") -> DataFrame:
        """Replace the table's rows, rejecting changes to column names or types."""
        return self.replace(
            self._conformed(df, table) if self.exists(table) else df, table, label
        )

    def append(self, df: DataFrame, table: str, label: str = "") -> None:
        """Append rows to an existing table, filling columns missing on either side with nulls."""
        self._change(
            df.unionByName(self.read(table).limit(0), True), table, [], label, "true"
        )

    def upsert(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        label: str = "",
        live: str = "true",
    ) -> None:
        """Upsert `df` into an existing table, replacing all rows with matching keys.

        `keys` are SQL expressions compared with null-safe equality. A row that fails the SQL
        predicate `live` is a tombstone: it deletes its key and is not inserted.
        """
        self._change(self._conformed(df, table), table, list(keys), label, live)

    def fold(self, table: str) -> DataFrame:
        """Compact any change sets into a new base version, and return the table."""
        last_write = self.last_write(table)
        df = self.read(table)
        return (
            df
            if last_write == self._latest(table)
            else self.replace(df, table, last_write.label)
        )

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Return (table_name, row_count) for each of the given tables."""
        return table_row_counts({table: self.read(table) for table in tables})

    def create_layer(self, layer: str) -> None:
        """Create the layer's database if it does not exist."""
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {self.sql_name(layer)} LOCATION :path"
        )
        self.spark.sql(statement, {"path": f"{self.root}/{layer}"})

    def publish(self, table: str) -> DataFrame:
        """Register the current snapshot in the catalog and return it. Runs after every write."""
        base = self._latest(table)
        if statement := self._overlay(table, base):
            self.publish_view(table, statement)
            return self.spark.sql(statement)
        part = self._part(base)
        name = self.sql_name(table)
        kind = self._catalog_kind(table)
        if kind == "TABLE" and self._is_described_like(name, part):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION :path", {"path": part.path}
            )
        else:
            if kind:
                self.spark.sql(f"DROP {kind} {name}")
            self.spark.catalog.createTable(name, *part)
        return self.spark.read.load(*part)

    def publish_view(self, table: str, statement: str) -> None:
        """Register the table in the catalog as a view defined by `statement`."""
        name = self.sql_name(table)
        if self._catalog_kind(table) == "TABLE":
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT '{_VIEW_COMMENT}' AS {statement}"
        )

    def _catalog_kind(self, table: str) -> str | None:
        """Ensure the table's layer exists, and return 'TABLE', 'VIEW' or None if unregistered."""
        name = self.sql_name(table)
        catalog = self.spark.catalog
        self.create_layer(table.split(".")[0])
        if not catalog.tableExists(name):
            return None
        entry = catalog.getTable(name)
        if entry.tableType != "EXTERNAL" and entry.description != _VIEW_COMMENT:
            # Dropping a managed table would delete files that the warehouse did not write.
            raise ValueError(
                f"The catalog has another table named {name}; choose a prefix."
            )
        return "TABLE" if entry.tableType == "EXTERNAL" else "VIEW"

    def _is_described_like(self, name: str, part: Part) -> bool:
        [(description,)] = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {name} AS JSON"
        ).collect()
        same_schema = (
            self.spark.table(name).schema.simpleString() == part.schema.simpleString()
        )
        return same_schema and json.loads(description)["provider"] == part.file_format

    def _conformed(self, df: DataFrame, table: str) -> DataFrame:
        target_df = self.read(table)
        if sorted(target_df.dtypes) != sorted(df.dtypes):
            raise SchemaChangeError(
                f"{table} would lose {sorted(set(target_df.dtypes) - set(df.dtypes))} "
                f"and gain {sorted(set(df.dtypes) - set(target_df.dtypes))}."
            )
        return df.select(*map(quoted, target_df.columns))

    def _change(
        self, df: DataFrame, table: str, keys: list[str], label: str, live: str
    ) -> None:
        changes = self._changes(table, self._latest(table))
        if changes.latest() and self._keys(changes) != keys:
            self.fold(table)
        base = self._latest(table)
        changes = self._changes(table, base)
        folder = Folder(self.spark, changes.path)
        previous = changes.latest()
        if not previous:
            folder.write_text(_KEYS_FILE, json.dumps(keys))
        metadata_columns = {
            SERIAL: lit(previous.number if previous else 0),
            DELETES: ~expr(live),
        }
        change_set_count = self._write(
            changes, df.withColumns(metadata_columns), label
        ).number
        threshold_bytes = FOLD_SHARE * Folder(self.spark, base.path).size_in_bytes()
        if (
            change_set_count >= MAX_CHANGE_SETS
            or folder.size_in_bytes() >= threshold_bytes
        ):
            self.fold(table)
        else:
            self.publish(table)

    def _changes(self, table: str, base: Version) -> VersionedFolder:
        path = f"{self.path(table)}/changes-after-{base.number}"
        return VersionedFolder(self.spark, path, self.file_format)

    def _keys(self, changes: VersionedFolder) -> list[str]:
        return json.loads(Folder(self.spark, changes.path).read_text(_KEYS_FILE))

    def _overlay(self, table: str, base: Version) -> str | None:
        changes = self._changes(table, base)
        parts = [self._part(version) for version in changes.versions()]
        return (
            current_rows_sql(self._part(base), parts, self._keys(changes))
            if parts
            else None
        )

    def _write(self, folder: VersionedFolder, df: DataFrame, label: str) -> Version:
        version = folder.write(df, label)
        self._parts[version] = Part(
            version.path, self.file_format, df.schema.toNullable()
        )
        return version

    def _part(self, version: Version) -> Part:
        if version not in self._parts:
            file_format = self._format_of(version)
            schema = self.spark.read.load(version.path, file_format).schema
            self._parts[version] = Part(version.path, file_format, schema)
        return self._parts[version]

    def _format_of(self, version: Version) -> str:
        return Folder(self.spark, version.path).last_match("part-*").rpartition(".")[2]

    def _latest(self, table: str) -> Version:
        version = self.folder(table).latest()
        if version is None:
            raise TableNotFoundError(f"There is no table {table} under {self.root}.")
        return version
