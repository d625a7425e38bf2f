"""Raw input tables: one Parquet dataset per entity under a source folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def raw_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table as it is stored, undeclared columns included."""
    return spark.read.parquet(raw_path(source_dir, name))


def file_state(spark: SparkSession, source_dir: str, names: list[str],
               until: dt.datetime | None = None) -> tuple[str, dt.datetime | None]:
    """A hash over path, size and time of the tables' files, and the newest file's time.

    Only the file listing is read. With ``until``, files written later are left out, which tells
    whether a source has only gained files since then.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([raw_path(source_dir, name) for name in names]).select("path", "length", "modificationTime"))
    if until is not None:
        files = files.where(F.col("modificationTime") <= F.lit(until))
    count, mixed, newest = files.agg(F.count("*"), F.expr("bit_xor(xxhash64(path, length, modificationTime))"),
                                     F.max("modificationTime")).first()
    return f"{count}-{(mixed or 0) & 0xFFFFFFFFFFFFFFFF:016x}", newest


class RawTables:
    """Lazy handles on the five raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @property
    def shipments(self) -> DataFrame:
        return self.table("raw_shipments")

    @property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def ports(self) -> DataFrame:
        return self.table("raw_ports")

    @property
    def events(self) -> DataFrame:
        return self.table("raw_events")

    @property
    def changes(self) -> DataFrame:
        return self.table("shipment_changes")


def read_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Scan a catalog table by name, qualified by ``namespace`` (``catalog.schema``) if given."""
    return spark.table(f"{namespace}.{name}" if namespace else name)


def conform(df: DataFrame, fields: list[tuple[str, str]], optional: set[str] | frozenset = frozenset(),
            table_name: str = "input") -> DataFrame:
    """Bind rows to a declared schema: the declared columns only, in order and type.

    Adds ``missing_fields``: the names of the row's required columns that are NULL, joined by commas, and
    empty for a complete row. Columns not in ``optional`` are required. A declared column that is absent is
    an error at once, a value that cannot be converted when it is read.
    """
    missing = [name for name, _ in fields if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks declared columns: {', '.join(missing)}")
    gaps = [F.when(F.col(name).isNull(), F.lit(name)) for name, _ in fields if name not in optional]
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in fields],
                     F.concat_ws(",", *gaps).alias("missing_fields"))


class CatalogTables(RawTables):
    """The five raw tables read by name from a catalog namespace."""

    def __init__(self, spark: SparkSession, namespace: str, source_dir: str):
        super().__init__(spark, source_dir)
        self.namespace = namespace

    def register(self, names: list[str]) -> None:
        """Register the source folder's files under the names that the namespace lacks."""
        for name in names:
            if not self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
                self.spark.catalog.createTable(f"{self.namespace}.{name}", path=raw_path(self.source_dir, name), source="parquet")
            self.spark.catalog.refreshTable(f"{self.namespace}.{name}")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.namespace)
