"""Cab shifts, kept current while ride files keep landing.

A shift is a longest run of a cab's rides in which no pickup is more than
``PAUSE`` after the one before.  A line may land late and still join a shift, or
two of them, but not if its pickup lies more than ``LATENESS`` before the latest
one of the files that landed earlier.  So older shifts are final: only the rides
of shifts that can still change are kept, the others leave one row each.

The bound follows landing times, not batches.  Any grouping of files into batches,
and any restart, gives the same shifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.parsing import strip_space
from tierline.operators.quality import drop_violations
from tierline.operators.running import running
from tierline.plans.tables import Lake, TableSpec
from tierline.streaming.runs import run_to_completion
from tierline.taxi import schemas as S
from tierline.taxi.incremental import IncrementalRides

#: Microseconds between two pickups of one shift, at most.
PAUSE = 4 * 3600 * 1_000_000
#: Microseconds that a pickup may lie before the latest one that landed earlier.
LATENESS = 31 * 24 * 3600 * 1_000_000

_RIDE = S.declared(("cab", "string"), ("PickupTime", "timestamp"), ("RideId", "int"), ("VendorId", "int"))
OPEN_RIDES = TableSpec("cab_shift_open_rides", _RIDE, published=False, keys=tuple(_RIDE.fieldNames()))
ENDED_SHIFTS = TableSpec(
    "cab_shifts_ended",
    S.declared(("cab", "string"), ("shift_start", "timestamp"), ("last_pickup", "timestamp"), ("rides", "bigint"), ("LoadBatch", "bigint")),
    published=False,
)
LINES_TAKEN = TableSpec(
    "cab_shift_lines",
    S.declared(("FileName", "string"), ("lines", "bigint"), ("too_late", "bigint"), ("LoadBatch", "bigint")),
    published=False,
)
# One row, in microseconds: the latest landing time, and the latest pickup landed before it and up to it
PROGRESS = TableSpec("cab_shift_progress", S.declared(("landed", "bigint"), ("before", "bigint"), ("latest", "bigint")), published=False)


def shift_lines(bronze: DataFrame) -> DataFrame:
    """The delivered lines that count for shifts: valid rides with an id, a pickup time and a cab."""
    cab = F.upper(strip_space("CabNumber")).alias("cab")
    lines = drop_violations(bronze, S.DROP_RULES).select(cab, "PickupTime", "RideId", "VendorId", "LandedAt", "FileName")
    return lines.where("RideId is not null and PickupTime is not null and cab <> ''")


def with_shifts(rides: DataFrame) -> DataFrame:
    """``rides`` with the first and last pickup of the shift that each belongs to.

    Pickups in one stretch of the clock that is as long as a pause belong together.
    So only the stretches of a cab are put in order, however many rides it has.
    """
    rides = rides.withColumn("stretch", F.expr(f"unix_micros(PickupTime) div {PAUSE}"))
    stretches = rides.groupBy("cab", "stretch").agg(F.min("PickupTime").alias("first"), F.max("PickupTime").alias("last"))
    in_order = Window.partitionBy("cab").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(pause.isNull() | (pause > PAUSE), F.col("first"))
    shifts = stretches.withColumn("begins", begins).withColumn("shift_start", F.max("begins").over(in_order))
    last = F.max("last").over(Window.partitionBy("cab", "shift_start"))
    return rides.join(shifts.select("cab", "stretch", "shift_start", last.alias("last_pickup")), ["cab", "stretch"]).drop("stretch")


def shifts_of(rides: DataFrame) -> DataFrame:
    """One row for each shift of ``rides`` (see :func:`with_shifts`); a ride that was delivered repeatedly counts once."""
    shift = ["cab", "shift_start", "last_pickup"]
    return rides.select(*shift, "RideId", "VendorId").distinct().groupBy(*shift).agg(F.count("*").alias("rides"))


def _take(lake: Lake, new_rows: DataFrame, batch_id: int) -> None:
    """Add a batch of bronze rows to the shifts.

    A small batch is stored beside the open rides.  Once many wait there, shifts that
    no later line can join are closed and their rides leave the table.
    """
    if lake.committed(PROGRESS.name, batch_id):
        return
    lines = shift_lines(new_rows)
    known = lake.read(PROGRESS).first() or (None, None, None)
    landed, before, latest = (F.lit(v).cast("bigint") for v in known)

    # Per landing time, the latest pickup of all that landed earlier
    files = lines.groupBy("LandedAt").agg(F.max(F.unix_micros("PickupTime")).alias("own"))
    files = running(files, "LandedAt", "own", "max", inclusive=False, out="in_batch")
    at = F.unix_micros("LandedAt")
    files = files.withColumn("earlier", F.greatest("in_batch", F.when(at > landed, latest).otherwise(before)))
    now = files.agg(
        F.greatest(F.max(at), landed), F.greatest(F.max("earlier"), before), F.greatest(F.max("own"), latest)
    ).first()

    late = F.coalesce(F.unix_micros("PickupTime") < F.col("earlier") - LATENESS, F.lit(False))
    lines = lines.join(files.select("LandedAt", "earlier"), "LandedAt").withColumn("late", late)
    counts = lines.groupBy("FileName").agg(F.count("*").alias("lines"), F.count_if("late").alias("too_late"))
    lake.append(LINES_TAKEN, counts.withColumn("LoadBatch", F.lit(batch_id).cast("bigint")), batch_id)

    rides = lines.where("not late").select(*_RIDE.fieldNames()).distinct()
    if lake.takes_changes(OPEN_RIDES, rides):
        lake.write_changes(OPEN_RIDES, rides, batch_id)
    else:
        placed = with_shifts(lake.read(OPEN_RIDES).unionByName(rides).distinct())
        final = F.coalesce(F.unix_micros("last_pickup") < F.lit(now[1]).cast("bigint") - LATENESS - PAUSE, F.lit(False))
        lake.append(ENDED_SHIFTS, shifts_of(placed.where(final)).withColumn("LoadBatch", F.lit(batch_id).cast("bigint")), batch_id)
        lake.write_snapshot(OPEN_RIDES, placed.where(~final).select(*_RIDE.fieldNames()), batch_id)
    lake.overwrite(PROGRESS, lake.spark.createDataFrame([tuple(now)], PROGRESS.schema), batch_id)


def follow_shifts(pipe: IncrementalRides) -> DataFrame:
    """Take the bronze rows added since the last run into the shifts; returns all shifts, also those still open."""
    if pipe.bronze_ready():
        run_to_completion(pipe.follow_bronze(lambda rows, batch_id: _take(pipe.lake, rows, batch_id), "cab_shifts"))
    return cab_shifts(pipe.lake)


def cab_shifts(lake: Lake) -> DataFrame:
    """Every shift so far: ``cab``, ``shift_start``, ``last_pickup`` and its number of ``rides``."""
    still_open = shifts_of(with_shifts(lake.read(OPEN_RIDES)))
    stored = lake.latest(OPEN_RIDES.name)
    # A batch that stopped half way may have closed shifts whose rides are still among the open ones
    ended = lake.read(ENDED_SHIFTS).where(F.col("LoadBatch") <= (stored["batch_id"] if stored else -1))
    return ended.drop("LoadBatch").unionByName(still_open)


def late_lines(lake: Lake) -> DataFrame:
    """Per delivered file: the ``lines`` that count for shifts, and how many of them came ``too_late`` to join one."""
    return lake.read(LINES_TAKEN).groupBy("FileName").agg(F.sum("lines").alias("lines"), F.sum("too_late").alias("too_late"))
