"""Reading delivered text as typed values.

Delivered files carry every field as text.  These helpers decide, with plain
JVM-side column expressions, whether a piece of text is a well-formed value of
a declared type and turn it into that type.  They never call Python per row.

A value *parses* as a type when its text has the type's shape:

* INT / BIGINT: an optional sign and decimal digits, within the type's range;
* DOUBLE: an optional sign, digits with an optional fraction, and an optional
  exponent (no NaN, Infinity or type suffixes);
* TIMESTAMP: ``YYYY-MM-DD HH:MM:SS`` with up to six fraction digits, read as
  UTC and a real calendar instant;
* STRING: anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

SPARK_TYPES = {
    "INT": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp",
    "STRING": "string",
}

# Types tried by schema inference, narrowest first.
INFERENCE_ORDER = ("INT", "BIGINT", "DOUBLE", "TIMESTAMP")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\r\f\u000b"


def _padded(pattern: str) -> str:
    """``pattern`` with white space allowed around the value."""
    return rf"^[{WHITE_SPACE}]*{pattern[1:-1]}[{WHITE_SPACE}]*$"


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_exact(c: str | Column, type_name: str) -> Column:
    """The value of text ``c`` as ``type_name``, or NULL when it does not parse.

    The text is taken as it is; surrounding white space makes it unparseable.
    """
    text = _col(c)
    type_name = type_name.upper()
    if type_name == "STRING":
        return text
    if type_name in ("INT", "BIGINT"):
        shape = text.rlike(INT_PATTERN)
    elif type_name == "DOUBLE":
        shape = text.rlike(DOUBLE_PATTERN)
    elif type_name == "TIMESTAMP":
        shape = text.rlike(TIMESTAMP_PATTERN)
    else:
        raise ValueError(f"unsupported declared type {type_name!r}")
    # try_cast enforces the numeric range and the calendar.
    return F.when(shape, text.try_cast(SPARK_TYPES[type_name]))


def parse_trimmed(c: str | Column, type_name: str) -> Column:
    """The value of text ``c`` as ``type_name`` after removing surrounding white space.

    Empty text and text that does not parse give NULL; strings are kept as
    delivered.  The casts pass over white space themselves, so no text is copied to
    trim it.  Integers need no shape check: the cast accepts exactly a sign and digits
    within range.
    """
    text, type_name = _col(c), type_name.upper()
    if type_name == "STRING":
        return text
    value = text.try_cast(SPARK_TYPES[type_name])
    if type_name in ("INT", "BIGINT"):
        return value
    return F.when(text.rlike(_padded(DOUBLE_PATTERN if type_name == "DOUBLE" else TIMESTAMP_PATTERN)), value)


def is_blank(c: str | Column) -> Column:
    """True for NULL or text that is empty after removing white space."""
    text = _col(c)
    return text.isNull() | (strip_space(text) == "")


def is_unparseable(c: str | Column, type_name: str) -> Column:
    """True for non-blank text that does not parse as ``type_name`` even after trimming."""
    if type_name.upper() == "STRING":
        return F.lit(False)
    return ~is_blank(c) & parse_trimmed(c, type_name).isNull()


def is_padded(c: str | Column, type_name: str) -> Column:
    """True for text that parses as ``type_name`` only once surrounding white space is removed."""
    if type_name.upper() == "STRING":
        return F.lit(False)
    text = _col(c)
    return (
        text.isNotNull()
        & parse_exact(text, type_name).isNull()
        & parse_trimmed(text, type_name).isNotNull()
    )
