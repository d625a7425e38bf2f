"""Incremental silver loads from the shipment change batches.

Applying batches b1 < b2 < ... one after another with an upsert that has no recency test
leaves, per shipment, the newest valid row of the highest batch that holds a valid row
for it (and the old silver row otherwise). That closed form lets any run of consecutive
batches be applied as one set-based step: one aggregate picks each shipment's row across
all the batches, one anti join plus union merges it into silver. A restartable load
commits after each step; ``batches_per_commit`` trades commit granularity against the
number of full rewrites of silver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.operators.latest import latest_per_key
from freightlake.operators.merge import upsert
from freightlake.plans.silver import (SHIP_COLS_SQL, SILVER_SHIPMENTS_SQL, TIE_COLUMNS,
                                      TIE_ORDER_SQL, clean_shipments, silver_sql,
                                      valid_shipment_rows)
from freightlake.schemas import SHIPMENT_COLUMNS


def batch_shipments(changes: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
    """The 17 shipment columns of the change rows in ``batch_ids`` (pushed into the scan)."""
    return changes.filter(F.col("batch_id").isin(list(batch_ids))).select(*SHIPMENT_COLUMNS)


def clean_batch(changes: DataFrame, batch_id: int, ports: DataFrame) -> DataFrame:
    """One change batch cleaned by the silver rules."""
    return clean_shipments(batch_shipments(changes, [batch_id]), ports)


def last_batch_wins(changes: DataFrame, batch_ids: Sequence[int], ports: DataFrame) -> DataFrame:
    """Per shipment, the newest valid row of the highest of ``batch_ids`` holding one."""
    rows = valid_shipment_rows(
        changes.filter(F.col("batch_id").isin(list(batch_ids))), ports)
    picked = latest_per_key(rows.select(*SHIPMENT_COLUMNS, "batch_id"), ["shipment_id"],
                            ["batch_id", "updated_at"], TIE_COLUMNS)
    return picked.select(*SHIPMENT_COLUMNS)


def apply_batches(silver: DataFrame, changes: DataFrame, batch_ids: Sequence[int],
                  ports: DataFrame) -> DataFrame:
    """Silver after upserting ``batch_ids`` in ascending order, computed in one step.

    The picked change rows (one per changed shipment) are checkpointed: the upsert reads
    them twice, as keys for the anti join and as rows for the union, and their stored size
    lets the adaptive planner broadcast the keys so silver is not shuffled.
    """
    picked = last_batch_wins(changes, batch_ids, ports).checkpoint()
    return upsert(silver, picked, ["shipment_id"], validate=False)


def valid_batch_maxima(changes: DataFrame, batch_ids: Sequence[int], ports: DataFrame) -> DataFrame:
    """Per batch: the greatest updated_at among its valid rows (one small row per batch)."""
    rows = valid_shipment_rows(changes.filter(F.col("batch_id").isin(list(batch_ids))), ports)
    return rows.groupBy("batch_id").agg(F.max("updated_at").alias("max_valid_updated_at"))


def running_watermarks(start: dt.datetime | None, maxima: dict[int, dt.datetime | None],
                       batch_ids: Sequence[int]) -> list[tuple[int, dt.datetime | None, dt.datetime | None]]:
    """(batch_id, watermark before it, watermark after it) for each batch in order.

    A batch applies its valid rows above the watermark before it; the watermark then rises
    to the greatest applied updated_at, which is the batch's greatest valid updated_at
    whenever that exceeds the watermark.
    """
    out = []
    current = start
    for b in sorted(batch_ids):
        before = current
        top = maxima.get(b)
        if top is not None and (current is None or top > current):
            current = top
        out.append((b, before, current))
    return out


def apply_batches_above_watermark(silver: DataFrame, changes: DataFrame,
                                  watermarks: Sequence[tuple[int, dt.datetime | None, dt.datetime | None]],
                                  ports: DataFrame) -> DataFrame:
    """Silver after the watermark load of the given batches, in one set-based step."""
    spark = changes.sparkSession
    bounds = spark.createDataFrame([(b, before) for b, before, _ in watermarks],
                                   "batch_id bigint, __watermark timestamp_ntz")
    ids = [b for b, _, _ in watermarks]
    rows = valid_shipment_rows(changes.filter(F.col("batch_id").isin(ids)), ports)
    above = (rows.join(F.broadcast(bounds), "batch_id")
                 .filter(F.col("__watermark").isNull() | (F.col("updated_at") > F.col("__watermark"))))
    picked = latest_per_key(above.select(*SHIPMENT_COLUMNS, "batch_id"), ["shipment_id"],
                            ["batch_id", "updated_at"], TIE_COLUMNS).select(*SHIPMENT_COLUMNS)
    return upsert(silver, picked.checkpoint(), ["shipment_id"], validate=False)


def chunks(items: Sequence[int], size: int | None) -> list[list[int]]:
    items = list(items)
    if not items:
        return []
    if size is None or size <= 0:
        return [items]
    return [items[i:i + size] for i in range(0, len(items), size)]


# --- the same results in SQL ---------------------------------------------------------------------

VALID_CHANGES_SQL = """
  SELECT * FROM shipment_changes
  WHERE weight_kg > 0
    AND origin_port IN (SELECT port_code FROM raw_ports)
    AND dest_port IN (SELECT port_code FROM raw_ports)"""


def _merge_sql(valid_rows: str) -> str:
    return f"""
WITH silver AS ({SILVER_SHIPMENTS_SQL}),
picked AS (
  SELECT {SHIP_COLS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id
                                 ORDER BY batch_id DESC, updated_at DESC, {TIE_ORDER_SQL}) AS rn
    FROM ({valid_rows}) v
  ) r WHERE rn = 1
)
SELECT * FROM picked
UNION ALL
SELECT * FROM silver s WHERE NOT EXISTS (SELECT 1 FROM picked p WHERE p.shipment_id = s.shipment_id)"""


SILVER_UPSERT_SQL = _merge_sql(
    f"SELECT * FROM ({VALID_CHANGES_SQL}) c "
    "WHERE batch_id = (SELECT min(batch_id) FROM shipment_changes)")

INCREMENTAL_UPSERT_SQL = _merge_sql(VALID_CHANGES_SQL)

WATERMARK_INCREMENTAL_LOAD_SQL = _merge_sql(f"""
  WITH valid AS ({VALID_CHANGES_SQL}),
  start AS (SELECT max(updated_at) AS w FROM ({SILVER_SHIPMENTS_SQL}) s),
  maxima AS (SELECT batch_id, max(updated_at) AS m FROM valid GROUP BY 1),
  marks AS (
    SELECT b.batch_id,
           greatest((SELECT w FROM start),
                    coalesce((SELECT max(m) FROM maxima x WHERE x.batch_id < b.batch_id),
                             (SELECT w FROM start))) AS before
    FROM (SELECT DISTINCT batch_id FROM shipment_changes) b
  )
  SELECT v.* FROM valid v JOIN marks k ON k.batch_id = v.batch_id
  WHERE k.before IS NULL OR v.updated_at > k.before""")

STREAM_SILVER_UPSERT_SQL = silver_sql(
    f"(SELECT {SHIP_COLS_SQL} FROM raw_shipments UNION ALL "
    f"SELECT {SHIP_COLS_SQL} FROM shipment_changes) all_versions")
