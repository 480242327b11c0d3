"""Parquet tables in the session's catalog, changed in place partition by partition.

A warehouse is one database of the catalog, so its tables can be queried by name from any
session. The data of each load goes to a folder of its own::

    <root>/tables/<table>/load=<id>/<partition>/part-*.parquet

and the catalog says for each partition in which of these folders it lies. A merge writes the new
contents of the partitions it touches and then points the catalog at them; all others keep their
files. A load that stops half way leaves every partition either old or new, and merging the same
rows again finishes it. Superseded folders stay until an operator removes them.

The catalog must outlive the application if the tables shall: on a cluster that is its metastore.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starling.functions.hashing import pack_hashes, row_codes, unpack_hashes
from starling.operators.merge import keyed, match_keys

LOAD = "load"
# Up to so many changed rows, a merge sends their keys to every task instead of shuffling the table.
FEW_CHANGES = 1_000_000
STATEMENTS_AT_ONCE = 16


def database_for(root: str) -> str:
    """A database name for a folder: its last part and a digest of the whole path."""
    last = re.sub(r"\W+", "_", root.rstrip("/").rsplit("/", 1)[-1]).lower()
    return f"{last}_{hashlib.sha256(root.encode()).hexdigest()[:8]}"


class Tables:
    """The tables of one database, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.database = database or database_for(self.root)
        if not spark.catalog.databaseExists(self.database):
            if self._files(f"{self.root}/tables"):
                raise RuntimeError(f"{self.root} holds tables that the catalog doesn't know; use the metastore they were made with")
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def _files(self, pattern: str) -> list[str]:
        """Names of the files and folders that match a pattern."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [status.getPath().getName() for status in found or []]

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame | None:
        """The table as later queries find it, None if there is none."""
        return self.spark.table(self.name(table)) if self.exists(table) else None

    def create(self, table: str, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty typed table if there is none."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        partitioned = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet {partitioned} "
                       f"LOCATION '{self.root}/tables/{table}/{LOAD}=none'")

    def drop(self, table: str) -> None:
        """Forget a table; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def partitions(self, table: str) -> set[str]:
        """The partitions that hold rows, as ``column=value``."""
        return {unquote(r[0]) for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}

    def folders(self, table: str) -> list[str]:
        """The folders that hold the table's rows now. They never change, so what
        ``snapshot`` reads from them stays as it is."""
        return sorted({file.rsplit("/", 1)[0] for file in self.read(table).inputFiles()})

    def snapshot(self, table: str, folders: list[str]) -> DataFrame:
        """The rows in some of the folders the table has or had."""
        schema = self.read(table).schema
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(StructType(schema.fields).add(LOAD, "string")).option("basePath", f"{self.root}/tables/{table}")
                .parquet(*folders).select(schema.names))

    def moves(self, table: str, before: Sequence[str]) -> DataFrame:
        """How many rows the table gained and lost since it had the folders ``before``, as
        ``rows_added`` and ``rows_removed``. Repeats count.

        Folders that it had then and has now are not read. Of the others whole rows are compared
        by a fingerprint of 128 bits."""
        now, before = set(self.folders(table)), set(before)
        came, went = (self.snapshot(table, sorted(folders)) for folders in (now - before, before - now))
        if not now - before or not before - now:  # nothing to compare
            return came.agg(F.count("*").alias("rows_added")).join(went.agg(F.count("*").alias("rows_removed")))
        codes = row_codes(came.columns)
        net = (came.select(*codes, F.lit(1).alias("n")).union(went.select(*codes, F.lit(-1).alias("n")))
               .groupBy("_code0", "_code1").agg(F.sum("n").alias("n")))
        return net.select(*(F.coalesce(F.sum(F.greatest(sign * F.col("n"), F.lit(0))), F.lit(0)).alias(name)
                            for name, sign in (("rows_added", 1), ("rows_removed", -1))))

    @staticmethod
    def _gathered(rows: DataFrame, partition_by: str) -> DataFrame:
        """Rows dealt so that each partition gets few files; adaptive execution splits one that is
        unusually large."""
        # streams with state run without adaptive execution, which ignores the hint
        adaptive = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        deal = lambda df: df.hint("rebalance", partition_by) if adaptive else df.repartition(partition_by)
        return unpack_hashes(deal(pack_hashes(rows))).select(rows.columns) if "row_hash" in rows.columns else deal(rows)

    def _write(self, table: str, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = f"{self.root}/tables/{table}/{LOAD}={uuid.uuid4().hex[:12]}"
        writer = rows.write.option("compression", "zstd")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
        return folder

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace a table without partitions as a whole, in one step for its readers."""
        self.create(table, rows.schema)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{self._write(table, rows)}'")

    def append(self, table: str, rows: DataFrame, load: str) -> bool:
        """Add the rows of one load, unless the table has that load already; earlier rows stay untouched."""
        self.create(table, StructType(rows.schema.fields).add(LOAD, "string"), LOAD)
        if f"{LOAD}={load}" in self.partitions(table):
            return False
        self._point(table, self._write(table, self._gathered(rows.withColumn(LOAD, F.lit(load)), LOAD), LOAD), {f"{LOAD}={load}"})
        return True

    def _point(self, table: str, folder: str, touched: set[str]) -> None:
        """Let the catalog take the touched partitions from a folder; those not there are empty now."""
        spec = lambda partition: "PARTITION (`{}`='{}')".format(*partition.split("=", 1))
        written = {unquote(name): name for name in self._files(f"{folder}/*=*")}
        known = self.partitions(table)
        alter = f"ALTER TABLE {self.name(table)}"
        places = {p: f"{spec(p)}{{}} LOCATION '{folder}/{name}'" for p, name in written.items()}
        statements = [f"{alter} {places[p].format(' SET')}" for p in written.keys() & known]
        if new := sorted(written.keys() - known):
            statements.append(f"{alter} ADD IF NOT EXISTS " + " ".join(places[p].format("") for p in new))
        if gone := sorted((touched & known) - written.keys()):
            statements.append(f"{alter} DROP IF EXISTS " + ", ".join(map(spec, gone)))
        with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
            list(pool.map(self.spark.sql, statements))

    def merge(self, table: str, changes: DataFrame, keys: Sequence[str], derived: dict[str, Column] | None = None) -> bool:
        """Put rows in place of all stored rows with their keys (SQL expressions, never NULL).

        ``changes`` has all columns of the table but those that ``derived`` computes from them. Only partitions that gain or lose a row are
        written. Returns whether there was anything to change."""
        target = self.read(table)
        (partition_by,) = [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition]
        derived = derived or {}
        changes = changes.select([c for c in target.columns if c not in derived])
        whole = lambda rows: rows.withColumns(derived).select(target.columns)
        if not self.partitions(table):
            self._point(table, self._write(table, whole(self._gathered(changes, partition_by)), partition_by), set())
            return True
        changes = changes.checkpoint()  # read several times below
        count = changes.count()
        if not count:
            return False
        changed, few = keyed(changes, keys), count <= FEW_CHANGES
        if few:
            changed = F.broadcast(changed)
        replaced = match_keys(keyed(target, keys), changed, "left_semi", len(keys))
        # as many values as there are partitions, however many rows
        values = [r[0] for r in replaced.select(partition_by).union(changes.select(partition_by)).distinct().collect()]
        near = keyed(target.where(F.col(partition_by).isin(values)), keys)
        kept = match_keys(near, changed, "left_anti", len(keys)).select(target.columns)
        # few changes leave the other rows in the order of their files, so only the changes are dealt
        rows = (kept.union(whole(self._gathered(changes, partition_by))) if few
                else self._gathered(kept.union(whole(changes)), partition_by))
        folder = self._write(table, rows, partition_by)
        self._point(table, folder, {f"{partition_by}={value}" for value in values})
        return True
