"""Lay a table out as a feed of several files, oldest first, for streaming tests."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def land_in_chunks(df: DataFrame, folder: str, chunks: int, order_col) -> list[str]:
    """Write ``df`` into ``chunks`` files under ``folder`` in ``order_col`` order (a name or Column).

    Each chunk is its own write, so file modification times follow the chunk order and a
    file stream with one file per trigger replays the feed in order. Returns the chunk
    folders, which a test can move under ``folder`` one at a time.
    """
    ranked = df.withColumn("__chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, chunks + 1):
        path = os.path.join(folder, f"chunk-{i:03d}")
        ranked.filter(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.parquet(path)
        paths.append(path)
        time.sleep(0.05)
    return paths
