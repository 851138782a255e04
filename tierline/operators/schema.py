"""Conforming DataFrames to declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The input lacks a column the declared schema needs."""


_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def declared(*fields: tuple, comments: Mapping[str, str] | None = None) -> T.StructType:
    """Build a nullable StructType from ``(name, type)`` pairs, with optional column comments."""
    comments = comments or {}
    out = []
    for name, data_type in fields:
        if isinstance(data_type, str):
            data_type = _SIMPLE_TYPES[data_type.lower()]
        meta = {"comment": comments[name]} if name in comments else {}
        out.append(T.StructField(name, data_type, True, meta))
    return T.StructType(out)


def conform(
    df: DataFrame,
    schema: T.StructType,
    generated: Mapping[str, Column] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in declared order and types.

    Columns bind by name, ignoring letter case, so ``RateCodeId`` fills
    ``RatecodeId``.  Columns named in ``generated`` are computed from their
    expression over the input instead (generated columns).  ``strict`` casts
    raise on bad values (ANSI); otherwise they give NULL.  Column comments in
    the schema's metadata travel with the result.
    """
    generated = dict(generated or {})
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name in generated:
            expr = generated[field.name].cast(field.dataType)
        else:
            source = by_lower.get(field.name.lower())
            if source is None:
                raise SchemaMismatch(f"input has no column {field.name!r}; columns are {df.columns}")
            src = F.col(f"`{source}`")
            expr = src.cast(field.dataType) if strict else src.try_cast(field.dataType)
        cols.append(expr.alias(field.name, metadata=dict(field.metadata or {})))
    return df.select(cols)
