"""Serving conversions from the text form of a staged value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_date(c: str | Column, field: str = "value") -> Column:
    """Text read as a zone-less time and cut to its date; unreadable text fails the load."""
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    parsed = text.try_cast("timestamp_ntz").cast("date")
    return (F.when(text.isNull(), F.lit(None).cast("date"))
             .when(parsed.isNull(), F.raise_error(F.concat(
                 F.lit(f"cannot convert {field} to a date: "), text)).cast("date"))
             .otherwise(parsed))


def lenient_timestamp(c: str | Column) -> Column:
    """Text read as a zone-less time; text that is not a valid time becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string").try_cast("timestamp_ntz")
