"""Catalog tables on plain Parquet: append, replace, upsert and registration.

Each silver or gold table lives in its own folder as numbered versions
(``v000001``, ``v000002``, ...).  A write always goes to a new folder and only a
folder whose job committed -- marked by Spark's ``_SUCCESS`` file -- is ever read
or registered.  So a write that stopped half way never becomes visible, a reader
never sees a table that is being rewritten, and a re-run simply writes the next
folder.  Old and incomplete folders are left in place, but for :meth:`TableStore.discard_older`,
which removes what the same store object wrote before.

An upsert writes its batch only, as changes beside the current version
(``v000002-changes``).  Readers take the newest change of each key over the stored
row; every few batches the changes so far are written together with the new one.  Once the changes are no longer small beside the version, the next upsert
writes both together as a new version, so over time each row is rewritten few times.

Bronze tables are append-only and partitioned by load day, so a day's batch is
read by partition pruning.  A faulty day is withdrawn: its loads are noted in a small
table beside the bronze table, and no reader sees them again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{6})$")
COMMIT_MARKER = "_SUCCESS"
DELETED = "_deleted"
LOAD = "_load"
MOST_CHANGES = 6
TOGETHER = "-all"
WITHDRAWN = "_withdrawn"
REWRITTEN = "~"
STAGED = "incoming"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 20


def _same_keys(keys: Sequence[str]) -> str:
    return " AND ".join(f"s.`{k}` <=> c.`{k}`" for k in keys)


class TableStore:
    """Versioned Parquet tables under ``root``, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str, rewrite_share: float = 0.5):
        """``rewrite_share``: how large a table's changes may grow, as a share of the table, before it is rewritten."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.rewrite_share = rewrite_share
        self._written_here: set[str] = set()
        if not spark.sparkContext.getCheckpointDir():
            # Upserts checkpoint their input batch; without a session setting the
            # store keeps those checkpoints beside its own tables.
            configured = spark.conf.get("spark.checkpoint.dir", None)
            spark.sparkContext.setCheckpointDir(configured or f"{self.root}/_checkpoints")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ---------------------------------------------------------------- layout
    def folder(self, name: str) -> str:
        """``silver.customers_master`` lives in ``<root>/silver/customers_master``."""
        return f"{self.root}/{name.replace('.', '/')}"

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def versions(self, name: str) -> list[tuple[int, str, bool]]:
        """All version folders of a table: (number, path, committed), oldest first."""
        base = self.folder(name)
        if not self._exists(base):
            return []
        out = []
        for status in self._fs.listStatus(self._Path(base)):
            leaf = status.getPath().getName()
            m = _VERSION.match(leaf)
            if status.isDirectory() and m:
                path = f"{base}/{leaf}"
                out.append((int(m.group(1)), path, self._exists(f"{path}/{COMMIT_MARKER}")))
        return sorted(out)

    def incomplete_versions(self, name: str) -> list[str]:
        """Version folders whose write never committed; they are never read."""
        return [p for _, p, ok in self.versions(name) if not ok]

    def current_path(self, name: str) -> str | None:
        committed = [p for _, p, ok in self.versions(name) if ok]
        return committed[-1] if committed else None

    def next_version_path(self, name: str) -> str:
        vs = self.versions(name)
        n = (vs[-1][0] + 1) if vs else 1
        return f"{self.folder(name)}/v{n:06d}"

    def _next_change_path(self, version: str, keys: Sequence[str]) -> str:
        base = f"{version}-changes/{'+'.join(keys)}"
        return f"{base}/c{len(self._fs.listStatus(self._Path(base))) + 1 if self._exists(base) else 1:06d}"

    def _bytes(self, path: str) -> int:
        return self._fs.getContentSummary(self._Path(path)).getLength() if self._exists(path) else 0

    def changes(self, name: str) -> tuple[list[str], list[str]]:
        """Key columns and committed changes, oldest first, that apply to a table's current version."""
        base = f"{self.current_path(name)}-changes"
        if not self._exists(base):
            return [], []
        # the folder between names the keys, so that any reader knows them
        keys = self._fs.listStatus(self._Path(base))[0].getPath().getName()
        found = [f"{base}/{keys}/{s.getPath().getName()}" for s in self._fs.listStatus(self._Path(f"{base}/{keys}"))]
        found = sorted(p for p in found if self._exists(f"{p}/{COMMIT_MARKER}"))
        whole = [i for i, p in enumerate(found) if p.endswith(TOGETHER)]  # these hold all changes before them
        return keys.split("+"), found[whole[-1] if whole else 0:]

    # ----------------------------------------------------------------- reads
    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _query(self, name: str) -> str:
        """SQL for a table's rows: those of its version without changed keys, and the newest change of each key."""
        stored = f"SELECT * FROM parquet.`{self.current_path(name)}`"
        keys, parts = self.changes(name)
        if not parts:
            return stored
        return (f"{self._changed(keys, parts)} SELECT s.* FROM ({stored}) s LEFT ANTI JOIN changed c ON {_same_keys(keys)} "
                f"UNION ALL SELECT * EXCEPT ({DELETED}) FROM changed WHERE NOT {DELETED}")

    @staticmethod
    def _changed(keys: Sequence[str], parts: list[str]) -> str:
        """The newest change of each key, as a common table expression."""
        every = " UNION ALL ".join(f"SELECT *, {i} AS _part FROM parquet.`{p}`" for i, p in enumerate(parts))
        if len(parts) == 1:  # a part has each key once
            return f"WITH changed AS (SELECT * EXCEPT (_part) FROM ({every}))"
        # not by rank, for which Spark sorts every part before the shuffle to find repeated keys
        newest = f"max(_part) OVER (PARTITION BY {', '.join(f'`{k}`' for k in keys)})"
        return (f"WITH changed AS (SELECT * EXCEPT (_newest, _part) FROM (SELECT *, {newest} AS _newest FROM ({every})) "
                f"WHERE _part = _newest)")

    def read(self, name: str) -> DataFrame | None:
        return self.spark.sql(self._query(name)) if self.exists(name) else None

    def every_version(self, name: str) -> DataFrame:
        """A table's rows with those that changes have replaced or deleted since; no key is looked up."""
        return self.spark.read.parquet(self.current_path(name), *self.changes(name)[1])

    def count(self, name: str) -> int:
        df = self.read(name)
        return 0 if df is None else df.count()

    # ---------------------------------------------------------------- writes
    def _written(self, df: DataFrame, path: str) -> int:
        """Write ``df`` to a new folder; return its rows, observed during the write."""
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self._written_here.add(path)
        return int(obs.get["rows"])

    def replace(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the table's next version, point the catalog at it; return its rows."""
        rows = self._written(df, self.next_version_path(name))
        self.register(name)
        return rows

    def replace_part(self, name: str, part: str, df: DataFrame) -> int:
        """Write a new version of one part of a table (such as one load day); return its rows.

        Parts live in ``<table folder>/<part>/vNNNNNN`` and are versioned like
        tables, so re-writing a part never touches the other parts and never
        deletes the earlier version.  Parts are not registered in the catalog;
        :meth:`read_parts` reads the newest committed version of each.
        """
        return self._written(df, self.next_version_path(f"{name}.{part}"))

    def read_parts(self, name: str) -> DataFrame | None:
        """The newest committed version of every part of ``name``, as one DataFrame."""
        base = self.folder(name)
        if not self._exists(base):
            return None
        paths = []
        for status in self._fs.listStatus(self._Path(base)):
            if status.isDirectory():
                current = self.current_path(f"{name}.{status.getPath().getName()}")
                if current:
                    paths.append(current)
        return self.spark.read.parquet(*paths) if paths else None

    def staged(self, df: DataFrame) -> DataFrame:
        """The same rows, written once, so that later steps do not compute them again."""
        path = f"{self.root}/{STAGED}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._written_here.add(path)
        return self.spark.read.parquet(path)

    def upsert(self, name: str, source: DataFrame, keys: Sequence[str], newest: str | None = None, staged: bool = False,
               counted: bool = True) -> int | None:
        """Replace rows whose keys match ``source`` and insert the rest; return the table's rows after it.

        A NULL key matches NULL.  ``source`` must hold one row per key, else a ValueError is raised and the table
        stays as it was.  Rows with a true ``_deleted`` column remove their key instead.  With ``newest``, a
        stored row stays when its value in that column is higher than the new row's.  Only the batch is
        written, unless the table's changes have outgrown it or the batch brings new columns.  ``staged`` tells that
        ``source`` comes from :meth:`staged`, so it is not written once more.  Counting the table means looking up
        every stored key among the changes; with ``counted`` false that is left out, and the result may be None.
        """
        source = source if staged else self.staged(source)
        if not source.groupBy(*keys).count().where("count > 1").isEmpty():
            raise ValueError(f"several new rows of {name} have the same {', '.join(keys)}")
        if DELETED not in source.columns:
            source = source.withColumn(DELETED, F.lit(False))
        target = self.read(name)
        if target is None:
            return self.replace(name, source.where(~F.col(DELETED)).drop(DELETED))
        same = F.expr(_same_keys(keys))
        if newest is not None and not self.every_version(name).where(F.col(newest) > source.agg(F.min(newest)).scalar()).isEmpty():
            later = target.alias("s").join(source.alias("c"), same & (F.col(f"s.{newest}") > F.col(f"c.{newest}"))) \
                .select(*[f"c.{k}" for k in keys])
            source = source.alias("s").join(later.alias("c"), same, "left_anti")
        path, (used, parts) = self.current_path(name), self.changes(name)
        outgrown = sum(map(self._bytes, parts)) > self.rewrite_share * self._bytes(path)
        if outgrown or set(source.columns) != {*target.columns, DELETED} or (used and used != list(keys)):
            if used == list(keys):  # stored rows meet the keys of all changes at once
                changed = self.spark.sql(f"{self._changed(keys, parts)} SELECT * FROM changed")
                target = self.spark.read.parquet(path).alias("s").join(
                    changed.select(*keys).union(source.select(*keys)).alias("c"), same, "left_anti")
                changed = changed.alias("s").join(source.alias("c"), same, "left_anti")
                kept = target.unionByName(changed.where(~F.col(DELETED)).drop(DELETED))
            else:
                kept = target.alias("s").join(source.alias("c"), same, "left_anti")
            rows = kept.unionByName(source.where(~F.col(DELETED)).drop(DELETED), allowMissingColumns=True)
            return self.replace(name, rows)
        source, place = source.select(*target.columns, DELETED), self._next_change_path(path, keys)
        if len(parts) >= MOST_CHANGES:
            before = self.spark.sql(f"{self._changed(keys, parts)} SELECT * FROM changed").alias("s")
            source, place = before.join(source.alias("c"), same, "left_anti").unionByName(source), place + TOGETHER
        self._written(source, place)
        self.register(name)
        return self.count(name) if counted else None

    def append(self, name: str, df: DataFrame, partition_by: str, load: str | None = None) -> str:
        """Append rows to a partitioned table (bronze), creating it when absent.

        Columns that the table does not have yet are added; rows stored before have NULL there.  A column may
        not change its type.  Every append has its own partition, named ``load`` if given: appending a load
        that the table already holds does nothing, so a load can be run again.
        """
        path, current = self.folder(name), self.read_appended(name)
        if current is None and df.isEmpty():
            return path
        if current is not None:
            if load is not None and self._appended(name).where(F.split_part(F.col(LOAD), F.lit(REWRITTEN), F.lit(1)) == load).limit(1).count():
                return path
            stored = {f.name: f.dataType for f in current.schema}
            changed = [f.name for f in df.schema if f.dataType != stored.get(f.name, f.dataType)]
            if changed:
                raise ValueError(f"{name} has other types for {', '.join(changed)}")
        load = load or f"x{uuid.uuid4().hex}"
        self._write_loads(df.withColumn(LOAD, F.lit(load)), [partition_by, LOAD], path)
        self._written_here.add(f"{path}/{LOAD}={load}")
        self._register_appended(name, path)
        return path

    def _write_loads(self, df: DataFrame, partition_by: Sequence[str], path: str) -> None:
        """Add rows to a partitioned folder.

        A task keeps the files of a few partitions open side by side; with one at a time, as is Spark's
        default, it would first sort all its rows by partition and spill them when they are many.
        """
        before = self.spark.conf.get(OPEN_FILES)
        self.spark.conf.set(OPEN_FILES, MOST_OPEN_FILES)
        try:
            df.write.mode("append").partitionBy(*partition_by).parquet(path)
        finally:
            self.spark.conf.set(OPEN_FILES, before)

    def _appended(self, name: str) -> DataFrame | None:
        path = self.folder(name)
        return self.spark.read.option("mergeSchema", True).parquet(path) if self._exists(path) else None

    def read_appended(self, name: str) -> DataFrame | None:
        """The rows of an append-only table but for withdrawn loads, with every column that any load brought."""
        rows, gone = self._appended(name), self.read_parts(name + WITHDRAWN)
        if rows is None or gone is None:
            return rows
        keys = gone.columns
        return rows.alias("s").join(gone.alias("c"), F.expr(_same_keys(keys)), "left_anti")

    def withdraw(self, name: str, partition_by: str, value) -> None:
        """Take one partition's loads out of an append-only table; later loads of that partition are read as usual.

        Their files stay, so a withdrawal is small whatever the loads hold, and it can be run again.
        """
        rows = self._appended(name)
        if rows is not None:
            loads = rows.where(F.col(partition_by) == F.lit(value)).select(partition_by, LOAD).distinct()
            self.replace_part(name + WITHDRAWN, f"part={value}", loads)
            self._register_appended(name, self.folder(name))

    def rewrite_loads(self, name: str, loads: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of some loads of an append-only table by ``change`` of them.

        ``loads`` holds the partition column and ``_load``.  The new rows are noted as withdrawn until all are
        written; then one commit withdraws the old ones instead, so readers see either.
        """
        token, path, keys = uuid.uuid4().hex[:12], self.folder(name), loads.columns
        new = loads.withColumn(LOAD, F.concat(LOAD, F.lit(REWRITTEN + token)))
        self.replace_part(name + WITHDRAWN, f"part={token}", new)
        rows = self.read_appended(name)
        rows = change(rows.alias("s").join(loads.alias("c"), F.expr(_same_keys(keys)), "left_semi").select(*rows.columns))
        self._write_loads(rows.withColumn(LOAD, F.concat(LOAD, F.lit(REWRITTEN + token))), keys, path)
        self._written_here |= {f"{path}/{LOAD}={r[0]}" for r in new.select(LOAD).distinct().collect()}
        self.replace_part(name + WITHDRAWN, f"part={token}", loads)
        self._register_appended(name, path)

    # -------------------------------------------------------------- removal
    def discard_older(self, name: str) -> list[str]:
        """Delete a table's former versions, changes and withdrawn loads that this object wrote; return those that stay.

        What earlier runs wrote is not deleted here: its folders are returned for whoever looks after the storage.
        """
        base, gone, current = self.folder(name), self.read_parts(name + WITHDRAWN), self.current_path(name)
        if gone is None and current is None:
            return []
        if gone is None:
            older = [p for _, p, _ in self.versions(name) if p != current]
            older += [f"{p}-changes" for p in older if self._exists(f"{p}-changes")]
            own = {p for p in self._written_here if p.startswith(f"{base}/") and not p.startswith(current)}
        else:
            older = [(f"{base}/{gone.columns[0]}={part}/{LOAD}={load}", f"{base}/{LOAD}={load}") for part, load in gone.collect()]
            own = {p for p, written in older if written in self._written_here}
            older = [p for p, _ in older]
        self._delete(own)
        return [p for p in older if self._exists(p) and self._fs.getContentSummary(self._Path(p)).getFileCount()]

    def discard_staged(self) -> None:
        """Delete the staged rows that this object wrote; DataFrames made from them can't be used any more."""
        self._delete({p for p in self._written_here if p.startswith(f"{self.root}/{STAGED}/")})

    def _delete(self, own: set[str]) -> None:
        for path in own:
            self._fs.delete(self._Path(path), True)
        self._written_here -= own

    # --------------------------------------------------------------- catalog
    def register(self, name: str) -> None:
        """Let the catalog's ``name`` show the table's current rows."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {self._query(name)}")

    def _register_appended(self, name: str, path: str) -> None:
        """Create the database and an external table at ``path``, or bring its columns and partitions up to date."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
        self.spark.catalog.createTable(name, path=path, source="parquet", mergeSchema="true")
        self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        gone = self.read_parts(name + WITHDRAWN)
        for load in [] if gone is None else gone.collect():  # one row for each withdrawn load
            place = ", ".join(f"`{k}` = '{v}'" for k, v in load.asDict().items())
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({place})")
