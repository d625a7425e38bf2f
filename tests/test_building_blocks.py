"""Small building blocks: conforming, catalog reads, previews, time arithmetic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlake.functions.measures import add_duration, hours_between, parse_timestamp
from freightlake.operators.preview import preview
from freightlake.schemas import PORT_FIELDS
from freightlake.sources.raw import conform, read_table


def test_conform_orders_columns_and_names_gaps(spark):
    df = spark.createDataFrame([("EMEA", "Port 1", "P001", "Italy")],
                               "region string, port_name string, port_code string, country string")
    out = conform(df, PORT_FIELDS)
    assert out.columns == [name for name, _ in PORT_FIELDS] + ["missing_fields"]
    with_null = df.withColumns({"country": F.lit(None).cast("string"), "region": F.lit(None).cast("string")})
    assert {r.missing_fields for r in conform(with_null, PORT_FIELDS).collect()} == {"country,region"}
    assert {r.missing_fields for r in conform(with_null, PORT_FIELDS, optional={"country", "region"}).collect()} == {""}
    with pytest.raises(ValueError):
        conform(df.drop("region"), PORT_FIELDS)


def test_read_table_by_qualified_name(spark):
    spark.range(3).createOrReplaceTempView("three_rows")
    assert read_table(spark, "three_rows").count() == 3
    spark.sql("CREATE DATABASE IF NOT EXISTS freight_test")
    spark.range(2).write.mode("overwrite").saveAsTable("freight_test.two_rows")
    assert read_table(spark, "two_rows", "freight_test").count() == 2


def test_preview_with_and_without_order(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 7, 2]], "v int")
    assert [r.v for r in preview(df, 3, ["v"]).collect()] == [1, 2, 3]
    assert preview(df, 4).count() == 4


def test_time_arithmetic_is_zone_free(spark):
    # 2025-03-09 02:30 does not exist in New York (the test session's zone): it must survive.
    df = spark.createDataFrame([("2025-03-09T02:30:00",), (None,)], "t string")
    parsed = df.select(parse_timestamp("t").alias("ts"))
    assert [r.ts for r in parsed.collect()] == [dt.datetime(2025, 3, 9, 2, 30), None]
    moved = parsed.select(add_duration("ts", 1, 2, 3).alias("m"),
                          hours_between(F.col("ts"), add_duration("ts", 0, 1, 30)).alias("h"))
    first = moved.first()
    assert first.m == dt.datetime(2025, 3, 10, 4, 33) and first.h == 1.5


def test_rate_card_prices_in_cents(spark):
    from freightlake.functions.rating import rate_shipments
    df = spark.createDataFrame(
        [("S1", 1000, "20GP", "Standard"), ("S2", 1000, "40GP", "Express"), ("S3", 333, "40HC", "express")],
        "shipment_id string, distance_km int, container_type string, service_level string")
    got = {r.shipment_id: (r.base_cost_usd, r.fuel_surcharge_usd, r.total_cost_usd)
           for r in rate_shipments(df, 0.105).collect()}
    # 1000 km x 0.55 = 550.00; fuel 10.5% = 57.75
    assert got["S1"] == (550.0, 57.75, 607.75)
    # 1000 km x 0.75 x 1.2 = 900.00; fuel 94.50
    assert got["S2"] == (900.0, 94.5, 994.5)
    # Lower-case 'express' is not the Express service: 333 x 0.75 = 249.75; fuel 26.22375 -> 26.22
    assert got["S3"] == (249.75, 26.22, 275.97)
