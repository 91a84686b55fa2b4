"""Headerless delimited extracts read back under their named layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airpulse.functions.parsing import typed
from airpulse.schemas import LAYOUT_SEPARATORS, LAYOUTS


def delimited_scan(spark: SparkSession, path: str, layout: str, sep: str | None = None
                   ) -> DataFrame:
    """Load headerless delimited text under the named layout's schema.

    Fields are read as text by position and typed afterwards: an empty field
    is null, delays and flags may carry decimals (``-8.00``, ``0.00``)."""
    fields = LAYOUTS[layout]
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in fields])
    raw = (spark.read.schema(text_schema)
           .option("sep", sep or LAYOUT_SEPARATORS[layout]).option("header", False)
           .option("mode", "PERMISSIVE").option("nullValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return raw.select(*[typed(raw[n], t).alias(n) for n, t in fields])
