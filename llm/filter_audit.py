"""How document filters interact: what each one removes, in every order in which they can be applied.

A document is reduced to a mask with one bit per filter that it fails. Equal masks are counted together, so
the orders are enumerated over at most 32 cells per language. A recursive query extends each sequence of
filters by every filter not yet used and measures the new step from the cells and the bits applied before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import written

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def failed_filters(text: Column) -> Column:
    """Bits of the filters that judge a text by itself: length, variety, capitals, symbols."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failures = [n_words < 100, 100 * distinct < 80 * n_words, 100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((failed.cast("int") * (1 << bit) for bit, failed in enumerate(failures)), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per language (`part`) and mask of failed filters: documents, good ones and toxic ones.

    A text fails the last filter if a smaller doc_id has the same text anywhere in the table. Copies are
    counted per text, language and label before they meet, so a text with many copies costs no more than others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("doc_id"),
                       F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       failed_filters(text).alias("fails"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["digest", "fails", "part", "good", "toxic"]
    copies = (rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
              .groupBy(*kind, "doc_id").agg(F.count("*").alias("n"))
              .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
              .withColumn("smallest", F.expr("min(first.doc_id) OVER (PARTITION BY digest)")))
    first = F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("fails"), first.alias("n")),
                              F.struct((F.col("fails") + REPEATED).alias("fails"), (F.col("n") - first).alias("n"))))
    return (copies.select("part", "good", "toxic", split.alias("cell")).where("cell.n > 0").groupBy("part", "cell.fails").agg(
        F.sum("cell.n").alias("n"), F.sum(F.when(F.col("good"), F.col("cell.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("cell.n")).otherwise(0)).alias("toxic")))


def total(value: str, condition: str) -> str:
    """SQL for a sum over the mask cells that meet a condition."""
    return f"aggregate(filter(cells, cell -> {condition}), 0L, (sum, cell) -> sum + cell.{value})"


REMOVED = "cell.fails & applied = 0 AND cell.fails & bit <> 0"
#: `steps` has one row per language and sequence of filters; a full order's steps are its prefixes.
ORDERS_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT part, '' AS filters, 0 AS step, 0 AS applied, 0L AS kept, 0L AS removed, 0L AS redundant,
           0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
    FROM {{cells}}
    UNION ALL
    SELECT part, concat(filters, letter), step + 1, applied | bit, {total("n", "cell.fails & (applied | bit) = 0")},
           {total("n", REMOVED)}, {total("n", "cell.fails & applied <> 0 AND cell.fails & bit <> 0")},
           {total("n", "cell.fails = bit")}, {total("good", REMOVED)}, {total("toxic", REMOVED)}
    FROM (SELECT steps.*, cells, substr('{FILTERS}', place + 1, 1) AS letter, shiftleft(1, place) AS bit
          FROM steps JOIN {{cells}} USING (part)
          LATERAL VIEW explode(filter(sequence(0, {len(FILTERS) - 1}), i -> applied & shiftleft(1, i) = 0)) AS place)
),
orders AS (
    SELECT part, filters AS filter_order, explode(sequence(1, {len(FILTERS)})) AS step
    FROM steps WHERE step = {len(FILTERS)}
)
SELECT part, filter_order, orders.step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, right(filters, 1)) AS shapley
FROM orders JOIN steps USING (part) WHERE steps.filters = left(filter_order, orders.step)
"""


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each of the 120 orders, per language.

    Null texts count as empty, a null language as '', a null doc_id as the greatest one. Of repeated rows with
    the smallest id none is a copy of the other. Documents without label lose neither good nor toxic ones. An
    empty table gives no rows. Over some 3,000 languages need a higher `spark.sql.cteRecursionRowLimit`.
    """
    cells = mask_cells(docs, labels).groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    return docs.sparkSession.sql(ORDERS_SQL, cells=written(cells, "filter-masks"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(*(spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels")))
