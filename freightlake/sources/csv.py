"""Lossless CSV exchange files: write with a header, read back against a declared schema.

Spark's CSV defaults lose data: they trim spaces on write, read empty strings as NULL and
cut timestamps to milliseconds. The options below keep every value:

* NULL is written as the marker ``\\N`` and an empty string as ``""``, so they stay apart;
* no whitespace trimming on either side;
* quotes are escaped by doubling (RFC 4180) and records may span lines;
* zone-less timestamps carry all six fraction digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlake.schemas import struct_type

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

WRITE_ONLY_OPTIONS = {
    "emptyValue": '""',
}

READ_ONLY_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "maxCharsPerColumn": "-1",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a folder of CSV files with a header; the folder must be new.

    ``single_file`` funnels the write through one task; use it only for small tables.
    """
    out = df.coalesce(1) if single_file else df
    out.write.options(**CSV_OPTIONS).options(**WRITE_ONLY_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with explicit column names and types."""
    return (spark.read.schema(struct_type(fields))
            .options(**CSV_OPTIONS).options(**READ_ONLY_OPTIONS)
            .csv(path))
