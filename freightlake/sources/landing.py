"""Landing tables whose schema grows under control.

Each delivery is written to a folder of its own and then entered in the table's log, with the schema that
the table has from then on. New columns and wider whole numbers are accepted; any other difference in type
refuses the delivery as a whole, and the log says why.
"""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

LOG = "delivery int, accepted boolean, changes array<string>, reason string, folder string, schema string, logged_at timestamp"


def merged_schema(table: StructType, delivery: StructType) -> tuple[StructType, list[str], list[str]]:
    """The table's schema after a delivery, the changes that this takes, and the differences that forbid it."""
    fields, changes, conflicts = {field.name: field for field in table}, [], []
    for field in delivery:
        known = fields.get(field.name)
        kinds = {type(field.dataType), type(known.dataType)} if known else set()
        if known is None:
            changes.append(f"added {field.name} {field.dataType.simpleString()}")
        elif known.dataType == field.dataType:
            continue
        elif kinds == {IntegerType, LongType}:
            if isinstance(known.dataType, LongType):
                continue
            changes.append(f"widened {field.name} from int to bigint")
        else:
            conflicts.append(f"{field.name} is {known.dataType.simpleString()}, delivered as {field.dataType.simpleString()}")
            continue
        fields[field.name] = StructField(field.name, field.dataType)
    return StructType(list(fields.values())), changes, conflicts


class LandingTable:
    """A table under ``path`` that takes deliveries with drifting schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.entries: list[Row] = []

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LandingTable:
        """The table as its log left it."""
        table = cls(spark, path)
        table.entries = table.log().orderBy("delivery").collect()
        return table

    def log(self) -> DataFrame:
        """One row per delivery: accepted or not, the schema changes it brought, or the reason of the refusal."""
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log")

    @property
    def accepted(self) -> list[Row]:
        return [entry for entry in self.entries if entry["accepted"]]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.accepted[-1]["schema"])) if self.accepted else StructType()

    def deliver(self, rows: DataFrame) -> Row:
        """Append a delivery, or refuse it and leave the table as it was; returns the log entry."""
        schema, changes, conflicts = merged_schema(self.schema, rows.schema)
        folder = None if conflicts else f"{self.path}/data/{uuid4().hex}"
        if folder:
            rows.write.parquet(folder)
        entry = (len(self.entries) + 1, not conflicts, [] if conflicts else changes, "; ".join(conflicts) or None, folder,
                 None if conflicts else schema.json())
        row = self.spark.createDataFrame([entry], LOG.rsplit(",", 1)[0]).withColumn("logged_at", F.current_timestamp())
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        self.entries.append(row.first())
        return self.entries[-1]

    def read(self) -> DataFrame:
        """All accepted rows in the table's current schema; columns that came later are NULL in older rows."""
        folders = [entry["folder"] for entry in self.accepted]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)
