"""Published tables: each write is a new snapshot folder, made current by a publish log.

A table is replaced by writing its new rows to a fresh folder and then
appending to a small publish log. Readers take the latest logged
snapshot of a name. A load that is refused, or a job that dies half way,
never touches the current snapshot, so a table is never seen empty or partly
loaded; a rerun publishes an identical snapshot. Older snapshots stay where
they are (keeping or expiring them is an operations decision).
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("published_ns", T.LongType()),
])


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh temporary folder
    of its own; a cluster session must name a shared folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="epipanel-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's outputs."""
    return f"{shared_folder(spark)}/epipanel-runs/{label}-{uuid.uuid4().hex[:12]}"


_AND = "\n"  # between the folders of a table that rows were added to


class TableStore:
    """Named Parquet tables under ``root``, replaced by publishing new snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/_publish_log"
        self._staged: set[str] = set()
        self._together: dict[str, str] | None = None  # what is published inside ``together``
        self._entries: list[str] = []  # files of the log that _current was read from
        self._current: dict[str, str] = {}

    def _path(self, folder: str):
        """``folder`` and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _log_entries(self) -> list[str]:
        files, path = self._path(self._log)
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return sorted(name for name in names if name.startswith("part-"))

    def stage(self, name: str, df: DataFrame, *folders: str) -> str:
        """Write ``df`` as a new, not yet current, snapshot of ``name``; return its folder.

        Rows go to one folder per value of the columns ``folders``, if any are named.

        Readers keep seeing the current snapshot until :meth:`commit`; one that
        fails its checks is removed with :meth:`discard`.
        """
        location = f"{self.root}/{name}/snapshot-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(*folders).parquet(location)
        self._staged.add(location)
        return location

    def discard(self, location: str) -> None:
        """Delete a snapshot that this store object has staged and not committed."""
        if location not in self._staged:
            raise ValueError(f"{location} is not a snapshot staged here")
        files, path = self._path(location)
        files.delete(path, True)
        self._staged.remove(location)

    def commit(self, name: str, location: str) -> None:
        """Make a staged snapshot the current one."""
        self.commit_all({name: location})

    def commit_all(self, locations: dict[str, str]) -> None:
        """Make several staged snapshots current together: one file added to the log, so readers see all or none."""
        if self._together is not None:
            self._together.update(locations)
            return
        now = time.time_ns()
        before = self._log_entries()
        rows = self.spark.createDataFrame([(name, at, now) for name, at in locations.items()], _LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self._log)
        self._staged.difference_update(*[at.split(_AND) for at in locations.values()])
        after = self._log_entries()
        if before == self._entries and len(after) == len(before) + 1:  # nobody else has published meanwhile
            self._entries = after
            self._current.update(locations)

    def publish(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the new snapshot of ``name`` and make it current."""
        location = self.stage(name, df)
        self.commit(name, location)
        return location

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to ``name`` and return them; its earlier rows are neither read nor written again."""
        location = self.stage(name, df)
        self.commit_added(name, location)
        return self.spark.read.parquet(location)

    def commit_added(self, name: str, location: str) -> None:
        """Make a staged snapshot current in addition to the rows of ``name`` so far."""
        current = self.location(name)
        self.commit(name, location if current is None else current + _AND + location)

    @contextmanager
    def together(self) -> Iterator[None]:
        """What is published inside becomes current at once at the end, or not at all if anything fails.

        This store reads it before that; others don't.
        """
        self._together = {}
        try:
            yield
            published, self._together = self._together, None
            self.commit_all(published)
        except BaseException:
            for location in {part for at in (self._together or {}).values() for part in at.split(_AND)} & self._staged:
                self.discard(location)
            raise
        finally:
            self._together = None

    def location(self, name: str) -> str | None:
        """Folder of the current snapshot of ``name``, or None if never published; several ones, a line each, after additions."""
        if self._together and name in self._together:
            return self._together[name]
        entries = self._log_entries()
        if entries != self._entries:
            latest = F.max_by("location", F.struct("published_ns", "location")).alias("location")
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log)
            self._current = {r["table_name"]: r["location"] for r in log.groupBy("table_name").agg(latest).collect()}
            self._entries = entries
        return self._current.get(name)

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def read(self, name: str) -> DataFrame:
        """The current rows of ``name``."""
        location = self.location(name)
        if location is None:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return self.spark.read.parquet(*location.split(_AND))

    def register_view(self, name: str) -> DataFrame:
        """Make the current rows of ``name`` readable by name in this session."""
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df

    def row_count(self, name: str) -> int:
        """Rows of the current snapshot (answered from Parquet footers)."""
        return self.read(name).count()
