"""Type-aware projections used before columns are stacked into one long table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.FloatType, T.DoubleType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_missing(name: str, dtype: T.DataType) -> Column:
    """Null, or NaN in a floating column. Empty strings are values."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_text(name: str, dtype: T.DataType) -> Column:
    """The value as text: integers as digits, booleans as true/false, text as stored,
    timestamps as microseconds since 1970 so that no time zone merges two instants.

    NaN becomes null so that it counts as missing, not as a value.
    """
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, FLOATING):
        return F.when(~F.isnan(c), c.cast("string"))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    return c.cast("string")


def numeric_outcome(name: str, dtype: T.DataType) -> Column:
    """The outcome as a number for rates: numbers as doubles, booleans as 1/0.

    Text outcomes have no rate, so they map to null; the independence test
    still uses their text form.
    """
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.BooleanType):
        return c.cast("double")
    if isinstance(dtype, FLOATING):
        return F.when(~F.isnan(c), c.cast("double"))
    if isinstance(dtype, (T.NumericType,)):
        return c.cast("double")
    return F.lit(None).cast("double")


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def utc_month(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp in UTC."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def distinct_estimate(name: str, dtype: T.DataType, lg_k: int = 14) -> Column:
    """HyperLogLog estimate of distinct non-missing values (DataSketches, mergeable).

    The sketch takes integers and text; other types are counted by their text
    form, and NaN is left out as missing. With ``lg_k`` 14 the relative
    standard error is about 0.8%, and small counts are exact.
    """
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType)):
        value = c
    elif isinstance(dtype, (T.ByteType, T.ShortType)):
        value = c.cast("int")
    else:
        value = as_text(name, dtype)
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))
