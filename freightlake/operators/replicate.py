"""Re-expanding counted rows: the inverse of ``groupBy(all columns).count()``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 100_000


def replicate_rows(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count of 0 or less vanish).

    Counts are first cut into pieces of at most ``chunk``, which are then expanded one by one, so the
    copies of a row are never held in one array.
    """
    cols = [c for c in df.columns if c != count_col]
    starts = F.sequence(F.lit(0).cast("long"), F.col(count_col).cast("long") - 1, F.lit(chunk).cast("long"))
    pieces = df.where(F.col(count_col) > 0).select(*cols, count_col, F.explode(starts).alias("__start"))
    size = F.least(F.lit(chunk), F.col(count_col) - F.col("__start")).cast("int")
    return pieces.select(*cols, F.explode(F.array_repeat(F.lit(0), size)).alias("__copy")).drop("__copy")
