"""Delivered ride files: typing their text, checking it, and batch views of the change feed.

A delivery line holds the 19 ride fields as text.  :func:`typed_rides` turns
them into declared types (surrounding white space ignored, unparseable text
NULL), binding header names to declared names case-insensitively.  The other
functions analyse a table of delivered lines (``landing_file``, ``landed_at``,
``line_no`` and the text fields) with ordinary grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.dates import date_parts
from tierline.functions.parsing import is_padded, is_unparseable, parse_trimmed
from tierline.operators.changes import latest_per_key
from tierline.operators.quality import check_fail_rules, drop_violations
from tierline.operators.running import running
from tierline.taxi import schemas as S

TYPED_FIELDS = S.RIDE_FIELDS


def _source_column(df: DataFrame, name: str) -> str:
    by_lower = {c.lower(): c for c in df.columns}
    if name.lower() not in by_lower:
        raise ValueError(f"delivered data has no column {name!r}")
    return by_lower[name.lower()]


def typed_rides(text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ride fields of delivered text in declared types, plus the ``keep`` columns as they are."""
    cols = [
        parse_trimmed(F.col(f"`{_source_column(text, n)}`"), t.upper()).cast(t).alias(n)
        for n, t in TYPED_FIELDS
    ]
    return text.select(*cols, *[F.col(k) for k in keep])


def change_rows(rides: DataFrame) -> DataFrame:
    """The change view's columns: business columns, ``CreatedOn``, pickup date parts (before rules)."""
    extra = [c for c in ("LandedAt", "FileName") if c in rides.columns]
    return rides.select(*S.BUSINESS_COLUMNS, "CreatedOn", *extra).withColumns(date_parts("PickupTime"))


def delivered_rides(deliveries: DataFrame) -> DataFrame:
    """Delivered lines typed, with ``LandedAt`` (file landing time) and ``FileName`` (landing file)."""
    return typed_rides(
        deliveries.withColumns(
            {"LandedAt": F.col("landed_at"), "FileName": F.col("landing_file"), "CreatedOn": F.current_timestamp()}
        ),
        keep=("FileName", "CreatedOn", "LandedAt", "landing_file", "landed_at", "line_no"),
    )


def backfill_silver(deliveries: DataFrame) -> DataFrame:
    """All delivered changes applied in one batch pass: the latest valid version per ride key.

    Checks the fail rule over every line first; each line's sequence is its
    file's landing time, ties settled as in the incremental upsert.
    """
    rides = delivered_rides(deliveries)
    check_fail_rules(rides.select("RideId"), S.RIDE_RULES)
    changes = drop_violations(change_rows(rides), S.RIDE_RULES)
    latest = latest_per_key(changes, S.RIDE_KEYS, S.RIDE_SEQUENCE, S.RIDE_TIE_BREAK)
    return latest.select(*S.SILVER_INC_STORED.fieldNames())


# -- checks of delivered text --------------------------------------------------
def _non_string_fields() -> list[tuple[str, str]]:
    return [(n, t) for n, t in S.DELIVERY_TYPES.items() if t != "STRING"]


def unparseable_values(deliveries: DataFrame) -> DataFrame:
    """Per non-text field: values that do not parse as its type, and values that parse only when trimmed."""
    fields = _non_string_fields()
    counts = deliveries.agg(
        *[F.count_if(is_unparseable(F.col(n), t)).alias(f"b{i}") for i, (n, t) in enumerate(fields)],
        *[F.count_if(is_padded(F.col(n), t)).alias(f"p{i}") for i, (n, t) in enumerate(fields)],
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.col(f"b{i}").cast("bigint").alias("bad_values"),
                        F.col(f"p{i}").cast("bigint").alias("padded_values"),
                    )
                    for i, (n, _) in enumerate(fields)
                ]
            )
        )
    )


def parse_errors(deliveries: DataFrame) -> DataFrame:
    """One row per delivered field value that does not parse as its declared type (raw text kept)."""
    fields = _non_string_fields()
    cells = F.array(
        *[
            F.when(
                is_unparseable(F.col(n), t),
                F.struct(F.lit(n).alias("column_name"), F.col(n).alias("raw_value")),
            )
            for n, t in fields
        ]
    )
    return (
        deliveries.select("landing_file", "line_no", F.filter(cells, lambda c: c.isNotNull()).alias("_bad"))
        .where(F.size("_bad") > 0)
        .select("landing_file", "line_no", F.inline("_bad"))
    )


def first_unparseable(batch: DataFrame) -> tuple[str, str, str] | None:
    """(file, column, raw value) of one unparseable value in a batch of delivered text, or ``None``."""
    fields = _non_string_fields()
    cells = F.array(
        *[F.when(is_unparseable(F.col(n), t), F.struct(F.lit(n).alias("c"), F.col(n).alias("v"))) for n, t in fields]
    )
    bad = (
        batch.select("FileName", F.filter(cells, lambda c: c.isNotNull()).alias("_bad"))
        .where(F.size("_bad") > 0)
        .select("FileName", F.col("_bad")[0].alias("_cell"))
        .orderBy("FileName")
        .limit(1)
        .collect()
    )
    if not bad:
        return None
    return bad[0]["FileName"], bad[0]["_cell"]["c"], bad[0]["_cell"]["v"]


# -- reports over the change feed ---------------------------------------------
def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per delivered file: lines picked up before the latest pickup of strictly earlier files."""
    lines = deliveries.select(
        "landing_file", "landed_at", parse_trimmed(F.col("PickupTime"), "TIMESTAMP").alias("pickup")
    )
    per_file = lines.groupBy("landing_file", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("pickup").isNull()).alias("null_pickup_lines"),
        F.min("pickup").alias("min_pickup"),
        F.max("pickup").alias("max_pickup"),
    )
    marks = running(per_file, "landed_at", "max_pickup", how="max", inclusive=False, out="watermark")
    # One mark per file: adaptive execution broadcasts them if they are small,
    # and splits a file that holds a large share of the lines if not.
    per_file_marks = marks.select("landing_file", "watermark")
    late = (
        lines.join(per_file_marks, "landing_file")
        .where(F.col("pickup") < F.col("watermark"))
        .groupBy("landing_file")
        .agg(F.count(F.lit(1)).alias("late_lines"))
    )
    return marks.join(late, "landing_file", "left").select(
        "landing_file",
        "landed_at",
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        F.col("null_pickup_lines").cast("bigint").alias("null_pickup_lines"),
        "watermark",
        "min_pickup",
        "max_pickup",
    )


def _valid(rides: DataFrame):
    return S.VALID_TOTAL_AMOUNT.met & S.VALID_TRIP_DISTANCE.met


def ride_versions(deliveries: DataFrame) -> DataFrame:
    """Per ride key: versions delivered, valid versions, files, and the file whose version silver keeps."""
    rides = delivered_rides(deliveries)
    winner = F.struct(*[F.col(c) for c in S.RIDE_SEQUENCE + S.RIDE_TIE_BREAK], F.col("landing_file").alias("_file"))
    per_file = rides.groupBy(*S.RIDE_KEYS, "landing_file").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(_valid(rides)).alias("_valid"),
        F.max(F.when(_valid(rides), winner)).alias("_best"),
    )
    return per_file.groupBy(*S.RIDE_KEYS).agg(
        F.sum("_lines").cast("bigint").alias("versions"),
        F.sum("_valid").cast("bigint").alias("valid_versions"),
        F.count(F.lit(1)).alias("files"),
        F.max("_best").alias("_best"),
    ).select(*S.RIDE_KEYS, "versions", "valid_versions", "files", F.col("_best._file").alias("winning_file"))


def replay_steps(deliveries: DataFrame) -> DataFrame:
    """Applying files one at a time in landing order: per file, change rows, inserted and updated keys, silver size.

    A key is inserted by the first file holding a valid version of it and
    updated by every later file holding one (a later landing always wins).
    Fails, as the upsert would, if any line lacks a positive ride id.
    """
    rides = delivered_rides(deliveries)
    check_fail_rules(rides.select("RideId"), S.RIDE_RULES)
    valid = rides.where(_valid(rides))
    keyed = valid.groupBy(*S.RIDE_KEYS, "landing_file", "landed_at").agg(F.count(F.lit(1)).alias("_n"))
    first = keyed.groupBy(*S.RIDE_KEYS).agg(F.min("landed_at").alias("_first"))
    cond = None
    for k in S.RIDE_KEYS:
        c = keyed[k].eqNullSafe(first[k])
        cond = c if cond is None else cond & c
    marked = keyed.join(first, cond).select(
        "landing_file", "landed_at", (F.col("landed_at") == F.col("_first")).alias("_new"), "_n"
    )
    per_file = marked.groupBy("landing_file", "landed_at").agg(
        F.sum("_n").alias("change_rows"),
        F.count_if("_new").alias("inserted"),
        F.count_if(~F.col("_new")).alias("updated"),
    )
    files = deliveries.select("landing_file", "landed_at").distinct()
    steps = files.join(per_file, ["landing_file", "landed_at"], "left").select(
        "landing_file",
        "landed_at",
        F.coalesce("change_rows", F.lit(0)).cast("bigint").alias("change_rows"),
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
    )
    return running(steps, "landed_at", "inserted", how="sum", inclusive=True, out="silver_rows").select(
        "landing_file", "landed_at", "change_rows", "inserted", "updated",
        F.col("silver_rows").cast("bigint").alias("silver_rows"),
    )


def correction_log(deliveries: DataFrame) -> DataFrame:
    """Every delivered correction that changed a ride in silver, with values before and after.

    Per ride key and file, the file's own winning valid version is found with
    a map-side ``max(struct)``; a window over each key's files in landing
    order (at most one row per file holding the key) pairs every version with
    the one it replaced.  Rows appear where pickup zone, distance or amount
    differ.  Fails, as the upsert would, if any line lacks a positive ride id.
    """
    rides = delivered_rides(deliveries)
    check_fail_rules(rides.select("RideId"), S.RIDE_RULES)
    rides = rides.where(_valid(rides))
    order = [F.col(c) for c in S.RIDE_SEQUENCE + S.RIDE_TIE_BREAK]
    best = rides.groupBy(*S.RIDE_KEYS, "landing_file").agg(
        F.max(F.struct(*order, F.col("landed_at").alias("_landed"))).alias("_v")
    )
    versions = best.select(
        *S.RIDE_KEYS,
        "landing_file",
        F.col("_v._landed").alias("landed_at"),
        F.col("_v.PickupLocationId").alias("PickupLocationId"),
        F.col("_v.TripDistance").alias("TripDistance"),
        F.col("_v.TotalAmount").alias("TotalAmount"),
        F.col("_v").alias("_rank"),
    )
    w = Window.partitionBy(*S.RIDE_KEYS).orderBy("_rank")
    measured = ("PickupLocationId", "TripDistance", "TotalAmount")
    paired = versions.select(
        *S.RIDE_KEYS,
        "landing_file",
        "landed_at",
        *[F.lag(c).over(w).alias(f"before_{c}") for c in measured],
        *[F.col(c).alias(f"after_{c}") for c in measured],
        F.lag("landing_file").over(w).alias("_previous"),
    )
    changed = None
    for c in measured:
        d = ~F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}"))
        changed = d if changed is None else changed | d
    return paired.where(F.col("_previous").isNotNull() & changed).drop("_previous")
