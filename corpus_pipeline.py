"""From raw documents to packed training sequences.

Low-quality and toxic documents go, boilerplate lines are cut, one document of each group of near copies
stays, and the rest is packed. Each stage works on the written result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from llm.near_copies import drop_near_copies
from llm.packing import pack
from llm.quality import fit_quality_model, keep_good
from llm.site_lines import drop_site_lines
from llm.storage import written
from llm.toxicity import drop_toxic, fit_toxicity_model


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return drop_toxic(docs, fit_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def documents_without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    return drop_site_lines(docs).select(docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    return pack(docs)


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("site_lines", documents_without_boilerplate),
    ("near_copies", different_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed documents of a folder of tables, each stage written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
