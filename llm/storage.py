"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from freightlake.session import checkpoint_dir, ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the checkpoint folder, or else in the warehouse."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}-{uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a written table: lineage ends here, and Spark knows the table's size."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession, new_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint()
