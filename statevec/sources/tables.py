"""Stored layer tables: append-only raw history and replaced tables.

Tables live under one root folder and are named in a catalog schema.

* The raw table is an external Parquet table that only ever grows by
  appends: loading the same files twice stores them twice.
* Every other table is *replaced* as a whole. Its rows are written to a new
  version folder first; only after that write has succeeded is the catalog
  name repointed (``CREATE OR REPLACE VIEW``), which swaps rows and schema in
  one catalog step. A failed write therefore leaves the previous version in
  place, and readers never see a half-written table.

The format is a parameter (Parquet by default); nothing here depends on a
transactional table format being installed.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and streaming checkpoints of this session.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``, or the
    one set on the SparkContext). Only when neither is set and Spark runs in
    local mode does it fall back to a fresh temporary folder, registered as
    the checkpoint folder; on a cluster an unset folder is an error, since a
    machine-local folder would not be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="statevec-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """A unique, time-ordered id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables under ``root``, registered in catalog schema ``database``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "statevec",
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _check_name(database)
        self.fmt = fmt
        self._made_here: dict[str, str] = {}
        self._own_paths: set[str] = set()
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.database}")

    @classmethod
    def for_run(cls, spark: SparkSession, prefix: str = "run") -> "TableStore":
        """A fresh store for one run under the session's shared work folder."""
        run_id = new_run_id()
        root = f"{work_root(spark)}/statevec/{prefix}_{run_id}"
        return cls(spark, root, database=f"{prefix}_{run_id}")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{_check_name(name)}"

    def path(self, name: str) -> str:
        return f"{self.root}/{_check_name(name)}"

    def exists(self, name: str) -> bool:
        """True when the table is stored under the root, whichever session
        or store wrote it; it is then registered in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name)) or self._reopen(name)

    has = exists

    def read(self, name: str) -> DataFrame:
        """Scan a whole table, also one written by an earlier session."""
        self.exists(name)
        return self.spark.table(self.qualified(name))

    def _reopen(self, name: str) -> bool:
        """Register a table that storage holds and the catalog doesn't know."""
        fs, served = self._fs_path(f"{self.path(name)}/_served")
        if fs.exists(served):
            source, *columns = (st.getPath().getName().split("=", 1)[1] for st in sorted(fs.listStatus(served), key=lambda st: st.getPath().getName()))
            version = self._read_pointer(source)
            if version is not None:
                self._point_view(name, version, columns)
            return version is not None
        version = self._read_pointer(name)
        if version is not None:
            self._point_view(name, version)
            return True
        fs, folder = self._fs_path(self.path(name))
        if not fs.exists(folder) or all(st.getPath().getName()[0] in "_." for st in fs.listStatus(folder)):
            return False
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} USING {self.fmt} LOCATION '{self.path(name)}'")
        if any(c.isPartition for c in self.spark.catalog.listColumns(self.qualified(name))):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
        return True

    # Append-only tables --------------------------------------------------

    def create_if_absent(self, name: str, schema: StructType) -> None:
        """Create an external table at ``path(name)`` unless it exists.

        A folder left by an earlier session is adopted, not overwritten.
        """
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) "
            f"USING {self.fmt} LOCATION '{self.path(name)}'"
        )

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows; the table is created from ``df``'s schema if absent."""
        self.create_if_absent(name, df.schema)
        columns = self.read(name).columns
        df.select(*columns).write.insertInto(self.qualified(name))

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df``; others stay.

        The table is created partitioned by ``partition_by`` if absent. Each
        touched partition is swapped as a whole, so rewriting one day of a
        table costs that day, not the table.
        """
        if not self.exists(name):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            parts = ", ".join(f"`{c}`" for c in partition_by)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) "
                f"USING {self.fmt} PARTITIONED BY ({parts}) LOCATION '{self.path(name)}'"
            )
        columns = self.spark.table(self.qualified(name)).columns
        (
            df.select(*columns)
            .write.format(self.fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .save(self.path(name))
        )
        # register partitions created by this write with the catalog
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(self.qualified(name))

    # Versions numbered by micro-batch --------------------------------------

    def write_batch_version(
        self,
        df: DataFrame,
        name: str,
        batch_id: int,
        serve: tuple[str, list[str]] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the version of ``name`` for micro-batch ``batch_id``
        and make it current. Writing the same batch again overwrites that
        version, so a replayed batch leaves the same table. ``serve`` names a
        second table to repoint at the chosen columns of the same version,
        so a table derived by projection costs no write of its own."""
        version = f"{self.path(name)}/b_{batch_id:012d}"
        self._own_paths.add(version)
        df.write.format(self.fmt).mode("overwrite").save(version)
        self._write_pointer(name, version)
        self._point_view(name, version)
        if serve is not None:
            served, columns = serve
            # empty files name the source and columns for later sessions
            for i, part in enumerate([name, *columns]):
                fs, note = self._fs_path(f"{self.path(served)}/_served/{i:03d}={part}")
                fs.create(note, True).close()
            self._point_view(served, version, columns)
        return self.spark.read.format(self.fmt).load(version)

    def read_before(self, name: str, batch_id: int) -> DataFrame | None:
        """The newest version of ``name`` written for a batch before ``batch_id``."""
        fs, folder = self._fs_path(f"{self.path(name)}/_committed")
        if not fs.exists(folder):
            return None
        earlier = [
            n for n in (st.getPath().getName() for st in fs.listStatus(folder))
            if n.startswith("b_") and int(n[2:]) < batch_id
        ]
        if not earlier:
            return None
        return self.spark.read.format(self.fmt).load(f"{self.path(name)}/{max(earlier)}")

    # Staging -----------------------------------------------------------------

    def stage(self, df: DataFrame, key: str, reuse: bool = False) -> DataFrame:
        """Write ``df`` to the staging folder ``key`` and read it back.

        Staging cuts the lineage (a lost executor recomputes from the staged
        files, not the whole plan). With ``reuse``, a complete earlier
        staging of the same key is read instead of writing again.
        """
        path = f"{self.root}/_staging/{key}"
        fs, done = self._fs_path(f"{path}/_SUCCESS")
        if not (reuse and fs.exists(done)):
            self._own_paths.add(path)
            df.write.format(self.fmt).mode("overwrite").save(path)
        return self.spark.read.format(self.fmt).load(path)

    def drop_stage(self, key: str) -> None:
        """Remove the staging folders under ``key`` that this store wrote in
        this run."""
        prefix = f"{self.root}/_staging/{key}"
        for path in [p for p in self._own_paths if p == prefix or p.startswith(prefix + "/")]:
            fs, hadoop_path = self._fs_path(path)
            fs.delete(hadoop_path, True)
            self._own_paths.discard(path)

    def prune_batch_versions(self, name: str, batch_id: int) -> None:
        """Remove versions of ``name`` older than the newest one written for a
        batch before ``batch_id`` (the one a replay of ``batch_id`` starts
        from), if this store wrote them in this run."""
        fs, folder = self._fs_path(f"{self.path(name)}/_committed")
        if not fs.exists(folder):
            return
        ids = sorted(
            int(n[2:]) for n in (st.getPath().getName() for st in fs.listStatus(folder))
            if n.startswith("b_") and int(n[2:]) < batch_id
        )
        for old in ids[:-1]:
            version = f"{self.path(name)}/b_{old:012d}"
            if version in self._own_paths:
                marker_fs, marker = self._fs_path(f"{self.path(name)}/_committed/b_{old:012d}")
                marker_fs.delete(marker, False)
                data_fs, data = self._fs_path(version)
                data_fs.delete(data, True)
                self._own_paths.discard(version)

    # Replaced tables ------------------------------------------------------

    def replace(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        observation: Observation | None = None,
    ) -> Observation:
        """Replace a table's rows and schema with ``df``.

        Writes a new version folder, then repoints the catalog name. Returns
        an Observation holding ``row_count`` (rows written), gathered during
        the write itself rather than by a second pass. An ``observation``
        passed in must already be attached to ``df`` with ``df.observe``.
        """
        counter = Observation(f"write_{name}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(counter, F.count(F.lit(1)).alias("row_count"))
        version = f"{self.path(name)}/v_{new_run_id()}"
        writer = observed.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(version)
        self._write_pointer(name, version)
        self._point_view(name, version)
        previous = self._made_here.get(name)
        self._made_here[name] = version
        if previous is not None:
            self._remove_own_version(previous)
        return counter

    def _point_view(self, name: str, version: str, columns: list[str] | None = None) -> None:
        cols = ", ".join(f"`{c}`" for c in columns) if columns else "*"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS "
            f"SELECT {cols} FROM {self.fmt}.`{version}`"
        )

    # Commit markers: after a version folder is completely written, an empty
    # file named after it is created under ``_committed``. Version names sort
    # by time, so the greatest marker names the current version. Markers are
    # only ever added, so a crash at any point leaves a consistent table.

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hadoop_path

    def _write_pointer(self, name: str, version: str) -> None:
        marker = f"{self.path(name)}/_committed/{version.rsplit('/', 1)[-1]}"
        fs, path = self._fs_path(marker)
        fs.create(path, True).close()

    def _read_pointer(self, name: str) -> str | None:
        fs, folder = self._fs_path(f"{self.path(name)}/_committed")
        if not fs.exists(folder):
            return None
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        if not names:
            return None
        return f"{self.path(name)}/{max(names)}"

    def _remove_own_version(self, path: str) -> None:
        """Delete a superseded version folder this store wrote in this run."""
        fs, hadoop_path = self._fs_path(path)
        fs.delete(hadoop_path, True)
