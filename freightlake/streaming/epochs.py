"""Results of micro-batches as plain Parquet, one partition folder ``epoch=<number>`` each.

Spark may repeat the last micro-batch after a restart. It then replaces its own folder, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def append_epoch(rows: DataFrame, folder: str, epoch: int) -> None:
    """Write the rows of one micro-batch."""
    rows.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")


def has_epoch(spark: SparkSession, folder: str, epoch: int) -> bool:
    """Whether the rows of this micro-batch were written to the end."""
    files, path = _file_system(spark, f"{folder}/epoch={epoch}/_SUCCESS")
    return files.exists(path)


def read_epochs(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All rows written so far; none before the first micro-batch. `schema` may include ``epoch``."""
    files, path = _file_system(spark, folder)
    files.mkdirs(path)
    return spark.read.schema(schema).parquet(folder)
