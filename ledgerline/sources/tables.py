"""A store of named tables for the Silver and Gold layers.

Parquet tables cannot be merged in place, and Spark refuses to overwrite a
table that the same query reads.  Each write therefore goes to a new,
immutable version folder ``<root>/<name>/v00001, v00002, ...``; only after
Spark has committed the whole folder is the catalog table moved to it with
``ALTER TABLE ... SET LOCATION``.  Readers always see a complete version:
a write that stops halfway leaves an uncommitted folder that nothing points
to, and the previous version stays readable until the new one is complete.
A session whose catalog does not know a table finds its latest complete
version in storage, so stored tables outlive the session that wrote them.
Older versions are kept, as a table format's history would be.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"/v(\d+)/?$")


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


@dataclass
class TableStore:
    """Tables of one catalog database whose data lives under ``root``.

    ``partitioning`` maps a table name to the columns its files are
    partitioned by, e.g. ``{"factsales_gold": ["DateKey"]}``: a filter on the
    date dimension then prunes fact partitions at run time (dynamic partition
    pruning).  Tables not named are written unpartitioned.
    """

    spark: SparkSession
    root: str
    database: str
    partitioning: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} LOCATION '{self.root}/_catalog'"
        )

    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def _known(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def exists(self, name: str) -> bool:
        """Whether the table is stored; registers it where the catalog lacks it."""
        if self._known(name):
            return True
        complete = [v for v, done in self._versions(name).items() if done]
        if not complete:
            return False
        path = self.version_path(name, max(complete))
        df = self.spark.read.parquet(path)
        self._point(name, path, df.schema, [c for c in self.partitioning.get(name, []) if c in df.columns])
        return True

    def _versions(self, name: str) -> dict[int, bool]:
        """Version folders in storage, and whether Spark committed each."""
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return {}
        paths = [s.getPath() for s in fs.listStatus(folder)]
        found = {_VERSION.search(p.toString()): p for p in paths}
        return {int(m.group(1)): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for m, p in found.items() if m}

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        rows = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
            .filter("col_name = 'Location'")
            .collect()
        )
        return rows[0]["data_type"] if rows else None

    def version(self, name: str) -> int:
        """Current version number; 0 for a table not written yet."""
        location = self.location(name)
        match = _VERSION.search(location or "")
        return int(match.group(1)) if match else 0

    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:05d}"

    def read_version(self, name: str, version: int) -> DataFrame:
        """An earlier committed version, read by location."""
        return self.spark.read.parquet(self.version_path(name, version))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the table's next version and return the table."""
        version = max([self.version(name), *self._versions(name)]) + 1
        path = self.version_path(name, version)
        by = [c for c in self.partitioning.get(name, []) if c in df.columns]
        writer = df.write.mode("errorifexists")
        if by:
            writer = writer.partitionBy(*by)
        writer.parquet(path)
        self._point(name, path, df.schema, by)
        return self.read(name)

    def merge(self, name: str, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Store ``combine(rows, batch)``, where ``rows`` are the table's rows."""
        return self.write(name, combine(self.read(name), batch))

    def superseded(self, name: str) -> list[str]:
        """Folders of earlier versions, which no reader of the current table needs."""
        current = self.version(name)
        return [self.version_path(name, v) for v in sorted(self._versions(name)) if v != current]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to an append-only table (such as an audit log)."""
        path = self.version_path(name, 1)
        df.write.mode("append").parquet(path)
        if self.exists(name):
            self.spark.catalog.refreshTable(self.qualified(name))
        else:
            self._point(name, path, df.schema)
        return self.read(name)

    def add_missing_columns(self, name: str, fields: T.StructType) -> DataFrame:
        """Add each field that the table lacks, comparing names in any letter
        case.  Existing rows read NULL in the new columns; no data is
        rewritten.  Running it again changes nothing."""
        present = {c.lower() for c in self.read(name).columns}
        missing = [f for f in fields.fields if f.name.lower() not in present]
        if missing:
            columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in missing)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({columns})")
        return self.read(name)

    def _point(self, name: str, path: str, schema: T.StructType, partition_by=()) -> None:
        table = self.qualified(name)
        if not partition_by and self._known(name) and self._same_columns(self.read(name).schema, schema):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(table)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        ordered = [f for f in schema.fields if f.name not in partition_by] + [schema[c] for c in partition_by]
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in ordered)
        partitioned = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{partitioned} LOCATION '{path}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(table)

    @staticmethod
    def _same_columns(a: T.StructType, b: T.StructType) -> bool:
        def shape(s: T.StructType):
            return {(f.name.lower(), f.dataType.simpleString()) for f in s.fields}

        return shape(a) == shape(b)
