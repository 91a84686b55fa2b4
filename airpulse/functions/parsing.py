"""Typing text fields without failing on bad input.

Spark runs with ANSI casts, where ``cast('-8.00' as int)`` raises. These
helpers go through ``try_cast`` so a field that does not parse becomes null
(and can then be quarantined) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_int(text: Column) -> Column:
    """An integer written plainly or with a zero fraction (``3``, ``1.00``); else null."""
    return F.when(text.rlike(WHOLE_TEXT), F.substring_index(text, ".", 1).try_cast("int"))


def to_long(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def to_double(text: Column) -> Column:
    """A plain decimal number such as ``-8.00`` (no exponent, no NaN); else null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def to_date(text: Column) -> Column:
    """A real ``yyyy-MM-dd`` calendar date; else null."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def typed(text: Column, data_type: T.DataType) -> Column:
    """``text`` converted to ``data_type``, null when it does not parse."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.IntegerType):
        return to_int(text)
    if isinstance(data_type, T.LongType):
        return to_long(text)
    if isinstance(data_type, T.DoubleType):
        return to_double(text)
    if isinstance(data_type, T.DateType):
        return to_date(text)
    return text.try_cast(data_type)
