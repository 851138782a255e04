"""File sources: full scans, incremental (streaming) scans and file inventories."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_NAME = "FileName"
CREATED_ON = "CreatedOn"
LANDED_AT = "LandedAt"


def read_files(
    spark: SparkSession,
    path: str | Sequence[str],
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every file under ``path`` (a file, a folder or several of them).

    Every run reads all files, old and new.  Filters and projections applied
    later are pushed into the scan by Catalyst.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths)


def decoded_path(path: Column) -> Column:
    """A file path as written, from the URI form (``%20`` for a space) that scans report."""
    return F.when(F.contains(path, F.lit("%")), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)


def relative_file(col: str, root: str) -> Column:
    """The part of a file path after the folder ``root`` (with or without a ``file:`` scheme)."""
    bare = root[len("file:"):] if root.startswith("file:") else root
    pattern = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + re.escape(bare.lstrip("/").rstrip("/")) + r"/(.*)$"
    return F.regexp_extract(F.col(col), pattern, 1)


def provenance_columns(landed_at: bool = False) -> dict[str, Column]:
    """Source file path and load time (and optionally the file's modification time).

    Must be applied directly on a file scan.  The load time is one value per
    query or streaming micro-batch.
    """
    cols = {
        FILE_NAME: decoded_path(F.col("_metadata.file_path")),
        CREATED_ON: F.current_timestamp(),
    }
    if landed_at:
        cols[LANDED_AT] = F.col("_metadata.file_modification_time")
    return cols


def with_provenance(df: DataFrame, landed_at: bool = False) -> DataFrame:
    """``df`` with :func:`provenance_columns` appended."""
    return df.withColumns(provenance_columns(landed_at))


def text_schema(names: Sequence[str]) -> T.StructType:
    """A schema reading every named column as text."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def csv_options(header_check: bool = True) -> dict[str, str]:
    """Reader options for delivered CSV files.

    The header is required.  ``header_check`` compares each file's header with
    the schema's column names and refuses a file whose columns are in another
    order (instead of silently reading misplaced values).  Values are read as
    delivered: surrounding white space is kept, a doubled quote inside a quoted
    field is one quote, and empty fields become NULL.
    """
    return {
        "header": "true",
        "enforceSchema": "false" if header_check else "true",
        "mode": "PERMISSIVE",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_csv_text(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    recursive: bool = True,
) -> DataFrame:
    """Batch-read delivered CSV files with every column as text."""
    return (
        spark.read.schema(text_schema(names))
        .options(**csv_options())
        .option("recursiveFileLookup", str(recursive).lower())
        .csv(path)
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of the first-landed CSV file under ``path``.

    The earliest file by modification time fixes the column order that later
    files must follow.
    """
    first = list_files(spark, path).orderBy("modified_at", "path").select("path").first()
    if first is None:
        raise FileNotFoundError(f"no files under {path}")
    return spark.read.option("header", "true").option("inferSchema", "false").csv(first["path"]).columns


def stream_csv_text(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Incrementally read CSV files landing under ``path`` (any depth), every column as text.

    Each file is read once, whatever its modification time, tracked by path in
    the query's checkpoint; files are taken oldest modification time first.  Adds ``FileName``,
    ``CreatedOn`` and ``LandedAt`` (the file's modification time).
    """
    reader = (
        spark.readStream.schema(text_schema(names))
        .options(**csv_options())
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
        # By default, files a week older than the newest one seen are never read.
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_provenance(reader.csv(path), landed_at=True)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of the files under ``root`` at any depth: path, size and modification time.

    File contents are not read: only listing metadata is selected, and the
    binary-file source skips the content column when it is not needed.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("length").cast("bigint").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
