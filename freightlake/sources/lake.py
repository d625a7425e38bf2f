"""Lake tables: Parquet datasets under one root folder, published in the session catalog.

Every run writes a table into a folder of its own and then points the catalog table at it. A result
that is still being read keeps its files, and runs side by side do not disturb each other; old folders
are left for a retention job to remove. The root is ``spark.freightlake.lake.dir`` when the session sets
it; otherwise a folder below the session's warehouse directory, one per source folder and library version,
so that runs over different inputs never share state.
"""

from __future__ import annotations

import hashlib
import os
import re
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from freightlake import __version__
from freightlake.session import ensure_checkpoint_dir

LAKE_DIR_CONF = "spark.freightlake.lake.dir"
DATABASE_CONF = "spark.freightlake.database"
DEFAULT_DATABASE = "freightlake"
_PUBLISHING = threading.Lock()


def _source_tag(source_dir: str) -> str:
    normalized = source_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(normalized)) or "source"
    digest = hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


class Lake:
    """A root folder holding the bronze, silver, gold, stage and serving tables of a run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Each lake has a database of its own, so publishing a table never replaces one of the
        # same name that belongs to someone else.
        prefix = spark.conf.get(DATABASE_CONF, DEFAULT_DATABASE)
        self.database = re.sub(r"\W", "_", f"{prefix}_{os.path.basename(self.root)}").lower()
        ensure_checkpoint_dir(spark, f"{self.root}/_checkpoints")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Lake":
        """The lake that belongs to the raw tables in ``source_dir``."""
        configured = spark.conf.get(LAKE_DIR_CONF, None)
        if configured:
            return cls(spark, f"{configured.rstrip('/')}/{_source_tag(source_dir)}")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return cls(spark, f"{warehouse}/freightlake-{__version__}/{_source_tag(source_dir)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_folder(self, name: str) -> str:
        """A path below ``name`` that no other run uses."""
        return self.path(f"{name}/run-{uuid4().hex}")

    def write_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new contents of table ``name``; returns the rows as written."""
        folder = self.new_folder(name)
        df.write.partitionBy(*(partition_by or [])).parquet(folder)
        self.publish(name, folder, partitioned=bool(partition_by))
        return self.spark.read.schema(df.schema).parquet(folder)

    def create_database(self) -> None:
        """Make sure that the lake's catalog database exists."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def publish(self, name: str, folder: str, partitioned: bool = False) -> None:
        """Make the Parquet files in ``folder`` the contents of the catalog table ``name``.

        A table of the same columns is pointed at the new files in one step, so readers always find it. Only a
        partitioned table, or one with other columns, is dropped and created anew, and a managed one never is.
        """
        table = f"`{self.database}`.`{name}`"
        with _PUBLISHING:
            self.create_database()
            if self.spark.catalog.tableExists(table):
                if not partitioned and self.spark.table(table).schema == self.spark.read.parquet(folder).schema:
                    self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
                    self.spark.catalog.refreshTable(table)
                    return
                if self.spark.catalog.getTable(table).tableType == "MANAGED":
                    raise ValueError(f"{table} has other columns and its own files; drop it first")
                self.spark.sql(f"DROP TABLE {table}")  # an external table: its files stay
            self.spark.catalog.createTable(table, path=folder, source="parquet")
            if partitioned:
                self.spark.catalog.recoverPartitions(table)

    def read_table(self, name: str) -> DataFrame:
        """The published contents of table ``name``."""
        return self.spark.table(f"`{self.database}`.`{name}`")
