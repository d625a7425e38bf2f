"""Landing tables accept added and widened columns and refuse what does not fit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightlake.sources.landing import LandingTable


@pytest.fixture
def table(spark, tmp_path):
    return LandingTable(spark, str(tmp_path / "landing"))


def test_added_and_widened_columns(spark, table):
    table.deliver(spark.createDataFrame([("a", 1)], "id string, km int"))
    entry = table.deliver(spark.createDataFrame([(1 << 40, "b", "x")], "km bigint, id string, note string"))
    assert entry["accepted"] and entry["changes"] == ["widened km from int to bigint", "added note string"]
    table.deliver(spark.createDataFrame([("c", 3)], "id string, km int"))
    assert table.read().dtypes == [("id", "string"), ("km", "bigint"), ("note", "string")]
    assert sorted(map(tuple, table.read().collect())) == [("a", 1, None), ("b", 1 << 40, "x"), ("c", 3, None)]


def test_a_refused_delivery_leaves_the_table_as_it_was(spark, table):
    table.deliver(spark.createDataFrame([("a", 1.5)], "id string, cost double"))
    entry = table.deliver(spark.createDataFrame([("b", "2", 7)], "id string, cost string, extra int"))
    assert not entry["accepted"] and entry["changes"] == [] and entry["reason"] == "cost is double, delivered as string"
    assert list(map(tuple, table.read().collect())) == [("a", 1.5)]
    assert [row.accepted for row in table.log().orderBy("delivery").collect()] == [True, False]


def test_a_reopened_table_goes_on(spark, table):
    rows = spark.range(3).select(F.col("id").cast("int").alias("id"))
    table.deliver(rows)
    again = LandingTable.open(spark, table.path)
    assert again.deliver(spark.range(2))["changes"] == ["widened id from int to bigint"]
    assert again.read().count() == 5 and table.log().count() == 2


def test_an_empty_table_has_no_rows(table):
    assert table.read().count() == 0 and table.schema.names == []
