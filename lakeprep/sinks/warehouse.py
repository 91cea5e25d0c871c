"""Catalog tables backed by files at known storage locations.

A ``Warehouse`` names tables ``catalog.schema.table``, keeps each table's files
at ``<root>/<catalog>/<schema>/<table>`` and registers them in the session
catalog as external tables of the format they were written in. Every write is
recorded in a write-history table, the counterpart of a table's commit log.

An overwrite writes a new folder below the table's location and then re-points
the name, so a write that fails leaves the old rows in place.

Names may be given as ``t``, ``s.t`` or ``c.s.t`` (parts may be quoted with
backticks); missing parts come from the warehouse defaults. Identifiers are
quoted and literals escaped in every statement.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.session import hadoop_path, local_path, path_exists

HISTORY_TABLE = "write_history"
HISTORY_SCHEMA = (
    "table_name STRING, qualified_name STRING, version BIGINT, operation STRING, "
    "flow STRING, num_rows BIGINT, written_at TIMESTAMP"
)


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of NULL


def _partition_text(value) -> str:
    """A partition value as folder names spell it."""
    if value is None:
        return NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)


def quote_ident(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def split_name(name: str | tuple[str, ...]) -> list[str]:
    """Split a dotted name into parts; backtick-quoted parts may hold dots."""
    if isinstance(name, tuple):
        return list(name)
    parts, cur, quoted, i = [], [], False, 0
    while i < len(name):
        ch = name[i]
        if ch == "`":
            if quoted and i + 1 < len(name) and name[i + 1] == "`":
                cur.append("`")
                i += 2
                continue
            quoted = not quoted
        elif ch == "." and not quoted:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    parts.append("".join(cur))
    if quoted or any(p == "" for p in parts) or not 1 <= len(parts) <= 3:
        raise ValueError(f"not a table name: {name!r}")
    return parts


@dataclass(frozen=True)
class TableName:
    catalog: str
    schema: str
    table: str

    @property
    def sql(self) -> str:
        return ".".join(quote_ident(p) for p in (self.catalog, self.schema, self.table))

    @property
    def schema_sql(self) -> str:
        return f"{quote_ident(self.catalog)}.{quote_ident(self.schema)}"

    def __str__(self) -> str:
        return f"{self.catalog}.{self.schema}.{self.table}"


def _norm(path: str) -> str:
    p = local_path(path)
    while "//" in p:
        p = p.replace("//", "/")
    return p.rstrip("/")


class SchemaChangeError(ValueError):
    """A write would change the type of an existing column."""


class SelfReadError(ValueError):
    """A query reads the table it is about to overwrite."""


class Warehouse:
    """Tables of one storage root, registered in the session catalog."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: str = "spark_catalog",
        schema: str = "training",
        fmt: str = "parquet",
        new: bool = False,
    ):
        """``new=True`` declares ``root`` a fresh folder for tables of its own.

        No earlier write history is looked for, and a name that is still
        registered over another root is taken over instead of written to.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog
        self.schema = schema
        self.fmt = fmt
        self._new = new
        self._written: set[str] = set()
        # Partitions whose files this object wrote outside the table's own folder.
        self._moved: dict[tuple[TableName, tuple], str] = {}
        # Catalog facts this object has established, so repeated writes skip
        # repeated catalog lookups. A warehouse assumes it is the only writer
        # of its tables.
        self._locations: dict[TableName, str | None] = {}
        self._partitions: dict[TableName, tuple[str, ...]] = {}
        self._schemas: set[tuple[str, str]] = set()
        self._providers: dict[TableName, str] = {}
        self._versions: dict[str, int] | None = {} if new else None
        self._pending: list[tuple] = []
        self._defer_depth = 0
        self._history_registered = False

    # -- names and locations -------------------------------------------------
    def name(self, name: str | tuple[str, ...] | TableName) -> TableName:
        """The full name, in lower case as the session catalog keeps it."""
        if isinstance(name, TableName):
            return name
        parts = [part.lower() for part in split_name(name)]
        if len(parts) == 1:
            return TableName(self.catalog, self.schema, parts[0])
        if len(parts) == 2:
            return TableName(self.catalog, parts[0], parts[1])
        return TableName(*parts)

    def location(self, name) -> str:
        n = self.name(name)
        return f"{self.root}/{n.catalog}/{n.schema}/{n.table}"

    def registered_location(self, name) -> str | None:
        """Storage location of the name's catalog entry, or None if it is not registered."""
        n = self.name(name)
        if n in self._locations:
            return self._locations[n]
        loc = None
        if self.spark.catalog.tableExists(n.sql):
            rows = {
                r["col_name"]: r["data_type"]
                for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {n.sql}")
                .filter(F.col("col_name").isin("Location", "Provider"))
                .collect()
            }
            loc = rows.get("Location")
            if rows.get("Provider"):
                self._providers[n] = rows["Provider"].lower()
        self._locations[n] = loc
        return loc

    def table_format(self, name) -> str:
        """File format the table is registered with (this warehouse's default if unknown)."""
        n = self.name(name)
        self.registered_location(n)
        return self._providers.get(n, self.fmt)

    def note_registered(self, name, location: str | None, partition_by: tuple[str, ...] | None = None) -> None:
        """Record a registration made outside ``register`` (None: the name was dropped)."""
        n = self.name(name)
        self._locations[n] = location
        if partition_by is None:
            self._partitions.pop(n, None)
        else:
            self._partitions[n] = tuple(partition_by)

    def exists(self, name) -> bool:
        """The name is registered, for a fresh warehouse over its own root."""
        loc = self.registered_location(name)
        return loc is not None and (not self._new or self._owns(name, loc))

    def _owns(self, name, location: str) -> bool:
        return f"{_norm(location)}/".startswith(f"{_norm(self.location(name))}/")

    def _check_name(self, n: TableName) -> None:
        """Refuse names that the session catalog would refuse only after the files were written."""
        if n.catalog == "spark_catalog" and not all(re.fullmatch(r"\w+", part, re.ASCII) for part in (n.schema, n.table)):
            raise ValueError(f"the session catalog allows only letters, digits and '_' in names: {n}")

    def table(self, name) -> DataFrame:
        return self.spark.table(self.name(name).sql)

    # -- namespaces ----------------------------------------------------------
    def create_schema(self, schema: str | None = None, comment: str | None = None, catalog: str | None = None) -> None:
        """Create a namespace if it does not exist, optionally with a comment."""
        key = (catalog or self.catalog, schema or self.schema)
        if comment is None and key in self._schemas:
            return
        ns = f"{quote_ident(key[0])}.{quote_ident(key[1])}"
        stmt = f"CREATE SCHEMA IF NOT EXISTS {ns}"
        if comment is not None:
            stmt += f" COMMENT {quote_literal(comment)}"
        self.spark.sql(stmt)
        self._schemas.add(key)

    # -- registration --------------------------------------------------------
    def register(
        self,
        name,
        location: str | None = None,
        fmt: str | None = None,
        replace: bool = True,
        partitioned: bool | None = None,
        schema: T.StructType | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> TableName:
        """Name a folder of table files, by default the table's latest; nothing is copied.

        Without ``schema`` the files' own is adopted, and partition values get
        the types that they look like.
        """
        n = self.name(name)
        self._check_name(n)
        loc = location or self._latest_files(n)
        self.create_schema(n.schema, catalog=n.catalog)
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {n.sql}")
        columns = f"({_column_list(schema)})" if schema else ""
        parts = f"PARTITIONED BY ({', '.join(map(quote_ident, partition_by))})" if schema and partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {n.sql} {columns} USING {fmt or self.fmt} {parts} LOCATION {quote_literal(loc)}"
        )
        self._locations[n] = loc
        self._providers[n] = (fmt or self.fmt).lower()
        self._partitions.pop(n, None)
        if partitioned is None:
            partitioned = bool(self.partition_columns(n))
        if partitioned:
            self.spark.sql(f"ALTER TABLE {n.sql} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {n.sql}")
        return n

    def _latest_files(self, n: TableName) -> str:
        """The newest folder that an overwrite left below the table's location, or the location itself."""
        base = self.location(n)
        if not path_exists(self.spark, base):
            return base
        files, folder = hadoop_path(self.spark, base)
        versions = [(f.getModificationTime(), f.getPath().getName()) for f in files.listStatus(folder) if re.fullmatch("[0-9a-f]{12}", f.getPath().getName())]
        return f"{base}/{max(versions)[1]}" if versions else base

    def partition_columns(self, n: TableName) -> list[str]:
        if n not in self._partitions:
            cols = self.spark.catalog.listColumns(n.sql)
            self._partitions[n] = tuple(c.name for c in cols if c.isPartition)
        return list(self._partitions[n])

    # -- writes --------------------------------------------------------------
    def _check_not_reading(self, df: DataFrame, n: TableName) -> None:
        if df.isStreaming:
            return
        plan = _norm(plan_text(df))
        folders = {_norm(self.location(n)), _norm(self.registered_location(n) or self.location(n))}
        reads = [rf"Relation {re.escape(str(n))}\[", *(re.escape(folder) + r"(?=[/,\]\s]|$)" for folder in folders)]
        for read in reads:
            if re.search(read, plan):
                raise SelfReadError(f"the query reads its own target {n}; write it to another table first")

    def _align_for_append(self, df: DataFrame, n: TableName) -> DataFrame:
        """Add new columns to the table; refuse type changes; order columns as the table's."""
        self.add_columns(df.schema, n)
        target = self.table(n).schema
        return df.select(
            *(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
              for f in target.fields)
        )

    def check_columns(self, schema: T.StructType, n: TableName) -> list[T.StructField]:
        """The fields that the table lacks; a changed type is an error."""
        current = {f.name: f for f in self.table(n).schema.fields}
        new_fields = []
        for f in schema.fields:
            old = current.get(f.name)
            if old is None:
                new_fields.append(f)
            elif old.dataType != f.dataType:
                raise SchemaChangeError(
                    f"column {f.name} of {n} is {old.dataType.simpleString()}, "
                    f"the write brings {f.dataType.simpleString()}"
                )
        return new_fields

    def add_columns(self, schema: T.StructType, n: TableName) -> None:
        """Add the columns of ``schema`` that the table lacks; older rows read them as NULL."""
        new_fields = self.check_columns(schema, n)
        if new_fields:
            self.spark.sql(f"ALTER TABLE {n.sql} ADD COLUMNS ({_column_list(new_fields)})")

    def write(
        self,
        df: DataFrame,
        name,
        mode: str = "overwrite",
        partition_by: tuple[str, ...] | list[str] = (),
        fmt: str | None = None,
        flow: str | None = None,
    ) -> TableName:
        """Write a batch DataFrame to a table's location and (re-)register it.

        ``overwrite`` replaces the contents; ``append`` adds rows, creating the
        table when it is missing and adding columns the table lacks, and goes to
        wherever the name is registered. Partition values keep their declared
        type; an empty string can't name a partition and is an error. The row
        count is taken during the write itself and recorded in the history.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown write mode {mode!r}")
        n = self.name(name)
        fmt = fmt or self.fmt
        self._check_name(n)
        self._check_not_reading(df, n)
        self.create_schema(n.schema, catalog=n.catalog)
        exists = self.exists(n)
        if mode == "append" and exists:
            current = tuple(self.partition_columns(n))
            if partition_by and tuple(partition_by) != current:
                raise SchemaChangeError(
                    f"{n} is partitioned by {list(current)}; an append cannot use {list(partition_by)}"
                )
            df = self._align_for_append(df, n)
            partition_by = current
            fmt = self.table_format(n)
        for column in partition_by:
            if isinstance(df.schema[column].dataType, T.StringType):
                empty = F.raise_error(F.lit(f"partition column {column} of {n} holds an empty string"))
                df = df.withColumn(column, F.when(F.col(column) == "", empty).otherwise(F.col(column)))
        if partition_by:
            # About one file per partition value; adaptive execution splits large values.
            df = df.hint("rebalance", *partition_by)
        obs = Observation()
        observed = df.observe(obs, F.count(F.lit(1)).alias("num_rows"))
        writer = observed.write.format(fmt).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        replaced = self.registered_location(n) if exists else None
        if mode == "append" and exists:
            location = replaced
        else:
            location = f"{self.location(n)}/{uuid.uuid4().hex[:12]}"
        if location == replaced and partition_by:
            observed.write.insertInto(n.sql)  # partitions may lie in folders of their own
        else:
            writer.save(location)
        if mode == "overwrite" or not exists:
            self._written.add(_norm(location))
            self.register(n, location, fmt, replace=True, partitioned=bool(partition_by),
                          schema=df.schema if partition_by else None, partition_by=tuple(partition_by))
            self._partitions[n] = tuple(partition_by)
            self._forget_partitions(n)
            if replaced and _norm(replaced) in self._written:
                self._delete_replaced(replaced, location)
        else:
            self.spark.sql(f"REFRESH TABLE {n.sql}")
        self.record_write(n, mode, flow, int(obs.get["num_rows"]), table_name=self._given(name))
        return n

    def _forget_partitions(self, n: TableName) -> None:
        """Delete the partitions of a replaced or dropped table that lie in folders of their own."""
        for key in [k for k in self._moved if k[0] == n]:
            delete_tree(self.spark, self._moved.pop(key))

    def _delete_replaced(self, old: str, new: str) -> None:
        """Delete the files that an overwrite replaced.

        A table that was created empty or by a stream lies in the folder that
        holds the new one too, so its own files are deleted one by one.
        """
        if not _norm(new).startswith(f"{_norm(old)}/"):
            delete_tree(self.spark, old)
            self._written.discard(_norm(old))
            return
        files, folder = hadoop_path(self.spark, old)
        for entry in files.listStatus(folder):
            if entry.getPath().getName() != new.rsplit("/", 1)[1]:
                files.delete(entry.getPath(), True)

    def replace_partitions(
        self,
        df: DataFrame,
        name,
        touched: list[tuple],
        flow: str | None = None,
        operation: str = "replace_partitions",
        expected: tuple[int, int] | None = None,
    ) -> int:
        """Put the rows of ``df`` in place of the partitions ``touched``; all others keep their files.

        ``df`` may read the table itself: new files are written first, then each
        partition is pointed to them, and a partition without rows is dropped. A
        failed write, or one whose count and checksum are not the ``expected``
        ones (see ``checksum``), leaves the table as it is. Replaced files are
        deleted if this warehouse object wrote them. Returns the rows written.
        """
        n = self.name(name)
        columns = self.partition_columns(n)
        location = f"{self.location(n)}/{uuid.uuid4().hex[:12]}"
        obs = Observation()
        df = df.select(*self.table(n).columns)
        df.observe(obs, *checksum(df.columns)).write.format(self.table_format(n)).partitionBy(*columns).save(location)
        found = (int(obs.get["num_rows"]), int(obs.get["checksum"]))
        if expected is not None and found != tuple(expected):
            delete_tree(self.spark, location)
            raise ValueError(f"{n}: {found[0]} rows with checksum {found[1]} were written, expected {expected}")
        specs = {tuple(map(_partition_text, values)): self._partition(columns, values) for values in touched}
        filled = self.partition_folders(location, columns) if found[0] else {}
        there = {tuple(unquote(part.split("=", 1)[1]) for part in row.partition.split("/")) for row in self.spark.sql(f"SHOW PARTITIONS {n.sql}").collect()}
        add = [f"{specs[v]} LOCATION {quote_literal(filled[v])}" for v in specs if v in filled and v not in there]
        drop = [specs[v] for v in specs if v in there and v not in filled]
        move = [f"ALTER TABLE {n.sql} {specs[v]} SET LOCATION {quote_literal(filled[v])}" for v in specs if v in there and v in filled]
        if add:
            self.spark.sql(f"ALTER TABLE {n.sql} ADD {' '.join(add)}")
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(self.spark.sql, move))
        if drop:
            self.spark.sql(f"ALTER TABLE {n.sql} DROP {', '.join(drop)}")
        own = _norm(self.registered_location(n)) in self._written
        for values in there & specs.keys():
            folder = "/".join(f"{c}={v}" for c, v in zip(columns, values, strict=True))
            old = self._moved.pop((n, values), None) or (f"{self.registered_location(n)}/{folder}" if own else None)
            if old:
                delete_tree(self.spark, old)
        self._moved.update({(n, values): path for values, path in filled.items()})
        self.spark.sql(f"REFRESH TABLE {n.sql}")
        self.record_write(n, operation, flow, found[0], table_name=self._given(name))
        return found[0]

    @staticmethod
    def _partition(columns: list[str], values: tuple) -> str:
        texts = ("NULL" if _partition_text(v) == NULL_PARTITION else quote_literal(_partition_text(v)) for v in values)
        return "PARTITION (" + ", ".join(f"{quote_ident(c)} = {t}" for c, t in zip(columns, texts, strict=True)) + ")"

    def add_partitions(self, name, folders: dict[tuple, str]) -> None:
        """Register folders as partitions, by their values; a partition that is there keeps its folder."""
        n = self.name(name)
        columns = self.partition_columns(n)
        if folders:
            added = " ".join(f"{self._partition(columns, v)} LOCATION {quote_literal(path)}" for v, path in folders.items())
            self.spark.sql(f"ALTER TABLE {n.sql} ADD IF NOT EXISTS {added}")
        self.spark.sql(f"REFRESH TABLE {n.sql}")

    def rename(self, old, new) -> None:
        """Give a table the name of another one, whose catalog entry goes; all files stay."""
        old, new = self.name(old), self.name(new)
        self.spark.sql(f"DROP TABLE IF EXISTS {new.sql}")
        self.spark.sql(f"ALTER TABLE {old.sql} RENAME TO {quote_ident(new.schema)}.{quote_ident(new.table)}")
        for known in (self._locations, self._partitions, self._providers):
            known[new] = known.pop(old)
        self._locations[old] = None

    def partition_folders(self, location: str, columns: list[str]) -> dict[tuple, str]:
        """The folders that a partitioned write made, by their partition values."""
        found = {(): location}
        for _ in columns:
            deeper = {}
            for values, path in found.items():
                files, folder = hadoop_path(self.spark, path)
                for entry in files.listStatus(folder):
                    if entry.isDirectory() and "=" in entry.getPath().getName():
                        deeper[(*values, unquote(entry.getPath().getName().split("=", 1)[1]))] = str(entry.getPath())
            found = deeper
        return found

    @staticmethod
    def _given(name) -> str:
        if isinstance(name, TableName):
            return name.table
        return split_name(name)[-1]

    def overwrite(self, df: DataFrame, name, **kw) -> TableName:
        return self.write(df, name, mode="overwrite", **kw)

    def append(self, df: DataFrame, name, **kw) -> TableName:
        return self.write(df, name, mode="append", **kw)

    # -- typed tables and inserts ---------------------------------------------
    def create_table(
        self,
        name,
        columns: str | T.StructType,
        fmt: str | None = None,
        partition_by: tuple[str, ...] = (),
        location: str | None = None,
    ) -> TableName:
        """Create an empty table with declared columns at its location, if missing.

        A table that exists keeps its rows, wherever it is stored.
        """
        n = self.name(name)
        self._check_name(n)
        self.create_schema(n.schema, catalog=n.catalog)
        if isinstance(columns, T.StructType):
            columns = _column_list(columns)
        if self.exists(n):
            return n
        if self.registered_location(n):  # over another root, see ``new``
            self.spark.sql(f"DROP TABLE {n.sql}")
        stmt = f"CREATE TABLE {n.sql} ({columns}) USING {fmt or self.fmt}"
        if partition_by:
            stmt += " PARTITIONED BY (" + ", ".join(quote_ident(c) for c in partition_by) + ")"
        location = location or self.location(n)
        made = not path_exists(self.spark, location)
        self.spark.sql(f"{stmt} LOCATION {quote_literal(location)}")
        self.note_registered(n, location, tuple(partition_by))
        self._providers[n] = (fmt or self.fmt).lower()
        if made:
            self._written.add(_norm(location))
        return n

    def insert(self, df: DataFrame, name, flow: str | None = None) -> TableName:
        """Insert rows by column name, cast to the table's declared types.

        Casting follows ANSI rules, so a value that does not fit fails the
        insert; the job then aborts and none of its files are committed.
        """
        n = self.name(name)
        target = self.table(n).schema
        obs = Observation()
        with ansi_mode(self.spark):  # a cast keeps the mode in which it was built
            cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields]
            observed = df.select(*cols).observe(obs, F.count(F.lit(1)).alias("num_rows"))
            observed.write.insertInto(n.sql)
        self.spark.sql(f"REFRESH TABLE {n.sql}")
        self.record_write(n, "insert", flow, int(obs.get["num_rows"]), table_name=self._given(name))
        return n

    def insert_values(self, rows: list[tuple], name, flow: str | None = None) -> TableName:
        """Insert literal rows, checked against the table's declared types."""
        n = self.name(name)
        schema = self.table(n).schema
        df = self.spark.createDataFrame(rows, schema, verifySchema=True)
        return self.insert(df, n, flow)

    # -- removal -------------------------------------------------------------
    def drop(self, name, purge: bool = False) -> None:
        """Drop the catalog entry if it exists; its files stay unless ``purge``.

        A purge deletes the table's own folder, and only a folder this
        warehouse object wrote itself; otherwise it is refused and the table
        stays as it is.
        """
        n = self.name(name)
        location = self.registered_location(n) if purge else None
        if location is not None and _norm(location) not in self._written:
            raise PermissionError(f"refusing to delete {location}: not written by this warehouse")
        self.spark.sql(f"DROP TABLE IF EXISTS {n.sql}")
        self.note_registered(n, None)
        if location is not None:
            self._forget_partitions(n)
            delete_tree(self.spark, location)
            self._written.discard(_norm(location))
            files, folder = hadoop_path(self.spark, self.location(n))
            if files.exists(folder) and not len(files.listStatus(folder)):
                files.delete(folder, False)

    # -- inspection ----------------------------------------------------------
    def tables(self, schema: str | None = None, catalog: str | None = None) -> DataFrame:
        """Tables of one namespace: ``schema_name, table_name``."""
        ns = f"{quote_ident(catalog or self.catalog)}.{quote_ident(schema or self.schema)}"
        return (
            self.spark.sql(f"SHOW TABLES IN {ns}")
            .filter(~F.col("isTemporary"))
            .select(F.col("namespace").alias("schema_name"), F.col("tableName").alias("table_name"))
        )

    def namespaces(self) -> DataFrame:
        return self.spark.sql(f"SHOW NAMESPACES IN {quote_ident(self.catalog)}").select(
            F.col("namespace").alias("schema_name")
        )

    def list_catalog(self) -> DataFrame:
        """Every table of every namespace, and each temporary view once."""
        names = [r.schema_name for r in self.namespaces().collect()]
        frames = [
            self.spark.sql(f"SHOW TABLES IN {quote_ident(self.catalog)}.{quote_ident(ns)}")
            for ns in names
        ]
        if not frames:
            frames = [self.spark.sql("SHOW TABLES")]
        listing = frames[0]
        for f in frames[1:]:
            listing = listing.unionByName(f)
        return listing.select(
            F.col("namespace").alias("schema_name"),
            F.col("tableName").alias("table_name"),
            F.col("isTemporary").alias("is_temporary"),
        ).distinct()

    def describe(self, name) -> DataFrame:
        """Column names and lower-case type names, in column order."""
        fields = self.table(name).schema.fields
        rows = [(f.name, f.dataType.simpleString()) for f in fields]
        return self.spark.createDataFrame(rows, "col_name STRING, data_type STRING")

    # -- write history -------------------------------------------------------
    def _history_name(self) -> TableName:
        return TableName(self.catalog, self.schema, HISTORY_TABLE)

    def record_write(self, n: TableName, operation: str, flow: str | None, num_rows: int, table_name: str) -> None:
        """Append one history row; the version is the count of earlier writes of the table.

        Inside ``deferred_history()`` the row is kept until the block ends and
        then written together with the block's other rows.
        """
        hist = self._history_name()
        if n == hist:
            return
        version = self._next_version(str(n), self.location(hist))
        written_at = datetime.now(timezone.utc)
        self._pending.append((table_name, str(n), version, operation, flow, num_rows, written_at))
        if self._defer_depth == 0:
            self.flush_history()

    @contextmanager
    def deferred_history(self) -> Iterator[None]:
        """Write the history rows of a block of writes at its end, in one write, even if it fails."""
        self._defer_depth += 1
        try:
            yield
        finally:
            self._defer_depth -= 1
            if self._defer_depth == 0:
                self.flush_history()

    def flush_history(self) -> None:
        if not self._pending:
            return
        hist = self._history_name()
        loc = self.location(hist)
        rows, self._pending = self._pending, []
        self.spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1).write.format("parquet").mode("append").save(loc)
        self._written.add(_norm(loc))
        if not self._history_registered or not self.exists(hist):
            self.register(hist, loc, "parquet", replace=True, partitioned=False)
            self._history_registered = True

    def _next_version(self, qualified: str, loc: str) -> int:
        """Version of the next write of a table: earlier writes are counted once, then tracked here."""
        if self._versions is None:
            self._versions = {}
            if path_exists(self.spark, loc):
                counts = self.spark.read.parquet(loc).groupBy("qualified_name").count().collect()
                self._versions = {r["qualified_name"]: r["count"] for r in counts}
        version = self._versions.get(qualified, 0)
        self._versions[qualified] = version + 1
        return version

    def history(self, name=None) -> DataFrame:
        """Write history: ``table_name, version, operation, flow, num_rows, written_at``."""
        self.flush_history()
        hist = self._history_name()
        if not self.exists(hist):
            return self.spark.createDataFrame([], HISTORY_SCHEMA).drop("qualified_name")
        self.spark.sql(f"REFRESH TABLE {hist.sql}")
        h = self.table(hist)
        if name is not None:
            h = h.filter(F.col("qualified_name") == str(self.name(name)))
        return h.select("table_name", "version", "operation", "flow", "num_rows", "written_at")


def checksum(columns: list[str]) -> tuple[Column, Column]:
    """Aggregates that are equal for equal rows in any order: ``num_rows`` and ``checksum``."""
    return F.count(F.lit(1)).alias("num_rows"), F.coalesce(F.sum(F.xxhash64(*columns).bitwiseAND((1 << 31) - 1)), F.lit(0)).alias("checksum")


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder and its contents, on local disk or any Hadoop file system."""
    files, folder = hadoop_path(spark, path)
    files.delete(folder, True)


def _column_list(fields: T.StructType | list[T.StructField]) -> str:
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in fields)


def plan_text(df: DataFrame) -> str:
    """The query's plan with the tables and folders that it reads, also in subqueries and behind cached tables."""
    spark, key = df.sparkSession, "spark.sql.maxMetadataStringLength"
    before = spark.conf.getAll.get(key)
    spark.conf.set(key, str(1 << 24))
    try:
        return df._jdf.queryExecution().toString()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class ansi_mode:
    """Run a block with ANSI SQL casting on, then restore the earlier setting."""

    KEY = "spark.sql.ansi.enabled"

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.prev = self.spark.conf.get(self.KEY, None)
        self.spark.conf.set(self.KEY, "true")

    def __exit__(self, *exc):
        if self.prev is None:
            self.spark.conf.unset(self.KEY)
        else:
            self.spark.conf.set(self.KEY, self.prev)
        return False
