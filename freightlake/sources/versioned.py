"""Versioned Parquet tables with a commit log, for restartable incremental loads.

Plain Parquet cannot be updated in place, so a table that is upserted again and again is kept as a
sequence of immutable versions::

    <path>/data/<run>/      full table contents of one version
    <path>/commits/<run>/   one row: version, folder, last batch, watermark, source state, time

A version counts only once its commit row exists, which is written after the data. A job that dies
between the two leaves a folder that nobody reads. Every write has a folder of its own, so writers never
disturb readers or each other; when two runs commit the same version, the later one counts.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = ("version bigint, folder string, batch_id bigint, watermark timestamp_ntz, source string, "
                 "changes string, changes_until timestamp, committed_at timestamp_ntz")


class VersionedTable:
    """A table stored as committed versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self) -> DataFrame:
        """The commit log, one row per commit (empty before the first)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits/*")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def latest_commit(self, source: str | None = None) -> Row | None:
        """The newest commit, or the newest of those that started from this ``source`` state."""
        log = self.commits() if source is None else self.commits().where(F.col("source") == source)
        return log.orderBy(F.desc("version"), F.desc("committed_at")).first()

    def read(self, commit: Row | None = None) -> DataFrame:
        """Contents of ``commit``, or of the newest one."""
        commit = commit or self.latest_commit()
        if commit is None:
            raise ValueError(f"no committed version under {self.path}")
        return self.spark.read.parquet(commit["folder"])

    def write_version(self, df: DataFrame) -> str:
        """Write the data of a new version, not yet visible to readers; returns its folder."""
        folder = f"{self.path}/data/{uuid4().hex}"
        df.write.parquet(folder)
        return folder

    def record_commit(self, folder: str, version: int, batch_id: int | None = None,
                      watermark: dt.datetime | None = None, source: str | None = None,
                      changes: tuple[str | None, dt.datetime | None] = (None, None)) -> Row:
        """Make a written version visible by adding its commit row."""
        row = (version, folder, batch_id, watermark, source, *changes, dt.datetime.now())
        entry = self.spark.createDataFrame([row], COMMIT_SCHEMA)
        entry.coalesce(1).write.parquet(f"{self.path}/commits/{uuid4().hex}")
        return entry.first()

    def commit(self, df: DataFrame, version: int, **state) -> Row:
        """Write ``df`` as ``version`` and commit it; ``state`` goes to :meth:`record_commit`."""
        return self.record_commit(self.write_version(df), version, **state)

    def has_data(self, commit: Row) -> bool:
        """Whether the version's files are still there; expired versions lose them."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(commit["folder"])
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def remove_data(self, folder: str) -> None:
        """Delete the files of a version that this run has written."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
