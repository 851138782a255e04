"""Rendering typed values as text for reports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _shortest_double_text(values: pd.Series) -> pd.Series:
    # Python's float repr is the shortest text that reads back to the same double.
    return values.map(lambda v: repr(float(v)))


def value_text(c: str | Column, data_type: T.DataType) -> Column:
    """Text form of a typed value.

    Integers as digits, doubles in shortest round-trip form, timestamps as
    ``YYYY-MM-DD HH:MM:SS.ffffff`` in the session time zone and strings as stored.
    Only meant for small results such as per-column summaries: doubles are
    formatted by a vectorised Python function.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.when(col.isNotNull(), _shortest_double_text(col.cast("double")))
    if isinstance(data_type, T.TimestampType) or isinstance(data_type, T.TimestampNTZType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")
