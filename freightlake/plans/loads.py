"""What a load into a serving table changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = {"lane": ["origin_port", "dest_port", "service_level"], "customer": ["customer_id", "month"], "event": ["shipment_id"]}


def load_entry(load: int, table: str, staged: DataFrame, served: DataFrame, before: DataFrame | None) -> DataFrame:
    """One log row: rows staged and loaded, and keys that the serving table gained and lost since the load before."""
    keys = KEYS[table]
    sides = served.select(*keys, F.lit(1).alias("now"), F.lit(0).alias("then"))
    if before is not None:
        sides = sides.unionByName(before.select(*keys, F.lit(0).alias("now"), F.lit(1).alias("then")))
    changed = sides.groupBy(*keys).agg(F.max("now").alias("now"), F.max("then").alias("then")).agg(
        F.count_if(F.col("now") > F.col("then")).alias("added_keys"), F.count_if(F.col("now") < F.col("then")).alias("lost_keys"))
    rows = lambda df, name: df.agg(F.count(F.lit(1)).alias(name)).withColumn("load", F.lit(load))
    counted = rows(staged, "staged_rows").join(rows(served, "loaded_rows"), "load").join(changed.withColumn("load", F.lit(load)), "load")
    return counted.select("load", F.lit(table).alias("table_name"), "staged_rows", "loaded_rows", "added_keys", "lost_keys")


def load_entry_sql(table: str, keys: list[str], before: str, after: str) -> str:
    """SQL for the log rows of two loads of one table, first with the rows `before`, then with those `after`."""
    names = ", ".join(keys)
    missing = "(SELECT CAST(count(*) AS BIGINT) FROM (SELECT {0} FROM ({1}) x EXCEPT SELECT {0} FROM ({2}) y) d)"
    count = "(SELECT CAST(count(*) AS BIGINT) FROM ({0}) n)"
    return f"""SELECT 1 AS load, '{table}' AS table_name, {count.format(before)} AS staged_rows, {count.format(before)} AS loaded_rows,
       {count.format(before)} AS added_keys, CAST(0 AS BIGINT) AS lost_keys
UNION ALL SELECT 2, '{table}', {count.format(after)}, {count.format(after)}, {missing.format(names, after, before)}, {missing.format(names, before, after)}"""
