"""Codes that were most likely meant by misspelt ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one_letter(code: Column) -> Column:
    """The code itself and all its versions that lack one character."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(code)),
                          lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code))))
    return F.array_distinct(F.when(F.length(code) > 0, F.concat(F.array(code), shorter)).otherwise(F.array(code)))


def nearest_codes(unknown: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """Each unknown code with its likeliest known one: at most one edit away, letter case and outer blanks aside.

    Both tables hold `column` once per code; `known` also has `uses`, which decides between codes at the same
    distance, then the alphabet does. Codes one edit apart have a version lacking one character in common, so
    only codes that share such a version are compared. Returns `unknown` with suggested_code, edits and
    candidates (known codes at that distance); without a match they are NULL, NULL and 0.
    """
    plain = F.upper(F.trim(column)).alias("plain")
    left = unknown.select(F.col(column).alias("code"), plain).withColumn("version", F.explode(_without_one_letter(F.col("plain"))))
    right = known.select(F.col(column).alias("suggested_code"), "uses", plain.alias("other")) \
                 .withColumn("version", F.explode(_without_one_letter(F.col("other"))))
    pairs = (left.join(right, "version").withColumn("edits", F.levenshtein("plain", "other")).where("edits <= 1")
             .select("code", "suggested_code", "uses", "edits").distinct())
    found = (pairs.groupBy("code", "edits").agg(F.min(F.struct((-F.col("uses")).alias("rank"), "suggested_code")).alias("first"),
                                               F.count(F.lit(1)).alias("candidates"))
             .groupBy("code").agg(F.min(F.struct("edits", "first", "candidates")).alias("best")))
    return (unknown.join(found, unknown[column] == found["code"], "left")
            .select(*[unknown[name] for name in unknown.columns], F.col("best.first.suggested_code"), F.col("best.edits"),
                    F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates")))
