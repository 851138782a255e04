"""What silver held at earlier times: ride versions with their validity, and daily gold as it was reported.

A ride's *version* at a landing time is the greatest valid line that the files
landed at that time hold for its key, ties settled as in the silver upsert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.dates import use_utc
from tierline.operators.changes import latest_per_key, split_by_keys
from tierline.operators.quality import enforce
from tierline.operators.summaries import summarize
from tierline.plans.tables import Lake
from tierline.streaming.runs import run_to_completion
from tierline.taxi import reports as R
from tierline.taxi import schemas as S
from tierline.taxi.deliveries import change_rows, delivered_rides
from tierline.taxi.incremental import IncrementalRides

_VERSION_ORDER = [c for c in S.RIDE_TIE_BREAK if c in S.BUSINESS_COLUMNS]
_DETAILS = [c for c in S.BUSINESS_COLUMNS if c not in S.RIDE_KEYS]


def with_validity(versions: DataFrame) -> DataFrame:
    """Add ``valid_to`` and ``repeats`` to rides with ``valid_from``, one row per key and landing time.

    ``repeats`` marks a version equal to its key's previous one.  It ends nothing,
    but is kept: a file that lands late may bring another version between the two.
    """
    by_key = Window.partitionBy(*S.RIDE_KEYS)
    forward = by_key.orderBy("valid_from")
    same = F.lag(F.lit(True)).over(forward).isNotNull()
    for c in _DETAILS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(forward))
    later = by_key.orderBy(F.desc("valid_from")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.when(~F.col("repeats"), F.col("valid_from")), ignorenulls=True).over(later)
    return versions.withColumn("repeats", same).withColumn("valid_to", following)


def extend_history(history: DataFrame | None, rides: DataFrame) -> DataFrame:
    """The stored history after adding valid ``rides`` (``LandedAt`` names their landing time).

    Only the stored versions of rides that occur in ``rides`` are worked out
    anew.  The result is the same however the files are grouped into calls.
    """
    columns = [*S.BUSINESS_COLUMNS, "valid_from"]
    versions = rides.withColumnRenamed("LandedAt", "valid_from").select(*columns)
    others = None
    if history is not None:
        touched, others = split_by_keys(history, versions, S.RIDE_KEYS)
        versions = versions.unionByName(touched.select(*columns))
    versions = latest_per_key(versions, [*S.RIDE_KEYS, "valid_from"], (), _VERSION_ORDER)
    extended = with_validity(versions).select(*S.RIDE_HISTORY.schema.fieldNames())
    return extended if others is None else others.unionByName(extended)


def refresh_history(pipe: IncrementalRides) -> DataFrame:
    """Add the bronze rows that are new since the last call to the history table; returns the history.

    One row per version that differs from the one before it: the ride's columns,
    ``valid_from``, and ``valid_to``, which is NULL while the version is current.
    A row that breaks the fail rule stops the refresh and leaves the table as it was.
    """
    lake = pipe.lake

    def extend(batch: DataFrame, batch_id: int) -> None:
        if lake.committed(S.RIDE_HISTORY.name, batch_id):
            return
        valid = enforce(batch, S.RIDE_RULES)
        stored = lake.read(S.RIDE_HISTORY) if lake.latest(S.RIDE_HISTORY.name) else None
        lake.write_snapshot(S.RIDE_HISTORY, extend_history(stored, valid), batch_id)

    use_utc(pipe.spark)
    if pipe.bronze_ready():
        run_to_completion(pipe.follow_bronze(extend, "history"))
    return lake.read(S.RIDE_HISTORY).where(~F.col("repeats")).drop("repeats")


def daily_gold_as_of(deliveries: DataFrame) -> DataFrame:
    """The daily gold summary as it stood at the end of every day on which a file landed.

    Each ride version counts from its landing day until the day of the next one.
    Versions with the same span and pickup day are summed first, so that only
    these few sums, not the rides, are repeated for every day of their span.
    Fails, as the upsert would, if any line lacks a positive ride id.
    """
    valid = enforce(change_rows(delivered_rides(deliveries)), S.RIDE_RULES)
    landed = valid.withColumn("_from", F.to_date("LandedAt"))
    daily = latest_per_key(landed, [*S.RIDE_KEYS, "_from"], S.RIDE_SEQUENCE, S.RIDE_TIE_BREAK)
    by_key = Window.partitionBy(*S.RIDE_KEYS).orderBy("_from")
    spans = summarize(daily.withColumn("_next", F.lead("_from").over(by_key)), ["_from", "_next", *R.DATE_KEYS])

    days = deliveries.select(F.to_date("landed_at").alias("as_of")).distinct()
    newest = days.agg(F.max("as_of")).first()[0]
    last = F.coalesce(F.date_sub("_next", 1), F.lit(newest).cast("date"))
    return (
        spans.withColumn("as_of", F.explode(F.sequence("_from", last)))
        .join(days, "as_of")
        .groupBy("as_of", *R.DATE_KEYS)
        .agg(*[F.sum(c).alias(c) for c in ("TotalRides", "TotalDistance", "TotalAmount")])
    )


def route_changes(deliveries: DataFrame) -> DataFrame:
    """What each landing day changed in the route summary: inserted, updated and deleted routes with their new sums.

    No day's summary is recomputed.  A ride's new version adds its values to its route,
    and takes those of the version before from the route where they were counted.
    Sums are exact decimals, so values that only moved about leave no change.
    Fails, as the upsert would, if any line lacks a positive ride id.
    """
    valid = enforce(change_rows(delivered_rides(deliveries)), S.RIDE_RULES)
    landed = valid.withColumn("as_of", F.to_date("LandedAt"))
    daily = latest_per_key(landed, [*S.RIDE_KEYS, "as_of"], S.RIDE_SEQUENCE, S.RIDE_TIE_BREAK)

    def counted(sign: int) -> Column:
        sums = [(sign * F.col(c).cast("decimal(28,10)")).cast("decimal(28,10)").alias(c) for c in ("TripDistance", "TotalAmount")]
        return F.struct(*R.ROUTE_KEYS, F.lit(sign).alias("rides"), *sums)

    before = F.lag(counted(-1)).over(Window.partitionBy(*S.RIDE_KEYS).orderBy("as_of"))
    moved = daily.select("as_of", F.array_compact(F.array(counted(1), before)).alias("moved")).select("as_of", F.inline("moved"))
    measures = {"TotalRides": "rides", "TotalDistance": "TripDistance", "TotalAmount": "TotalAmount"}
    steps = moved.groupBy("as_of", *R.ROUTE_KEYS).agg(*[F.sum(c).alias(f"_{n}") for n, c in measures.items()])
    so_far = Window.partitionBy(*R.ROUTE_KEYS).orderBy("as_of")
    states = steps.select("*", *[F.sum(f"_{n}").over(so_far).alias(n) for n in measures])
    change = F.when(F.col("TotalRides") == F.col("_TotalRides"), "insert").when(F.col("TotalRides") == 0, "delete").otherwise("update")
    new = [F.when(F.col("TotalRides") > 0, F.col(n).cast("long" if n == "TotalRides" else "double")).alias(n) for n in measures]
    changed = states.where("_TotalRides <> 0 or _TotalDistance <> 0 or _TotalAmount <> 0")
    return changed.select("as_of", *R.ROUTE_KEYS, change.alias("change"), *new)


def publish_route_changes(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Append the changes of every landing day since the last call to the stored feed; returns the feed.

    Call it when a landing day is over: later files of a published day are not looked at again.
    """
    feed, day = S.ROUTE_CHANGES, F.datediff("as_of", F.lit("1970-01-01").cast("date")).cast("bigint")
    landed = deliveries.agg(F.max(F.to_date("landed_at")).alias("as_of")).select(day).first()[0]
    last = lake.latest(feed.name)
    if landed is not None and (last is None or last["batch_id"] < landed):
        changes = route_changes(deliveries)
        new = changes if last is None else changes.where(day > last["batch_id"])
        lake.append(feed, new.withColumn("LoadBatch", F.lit(landed).cast("bigint")), landed)
    return lake.read(feed).drop("LoadBatch")
