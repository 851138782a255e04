"""Full-recompute ride pipeline: raw Parquet -> bronze -> silver -> gold.

Every run rereads all raw files and replaces every table.  The fail rule
(``Valid_RideId``) is checked over all raw rows before anything is written, so
a failed run leaves every published table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.dates import date_parts, use_utc
from tierline.operators.quality import check_fail_rules, drop_violations
from tierline.operators.schema import conform
from tierline.operators.summaries import summarize
from tierline.plans.tables import Lake
from tierline.sources.files import read_files, with_provenance
from tierline.taxi import schemas as S


def typed_rides(raw: DataFrame) -> DataFrame:
    """The 19 raw ride columns in declared types and names."""
    return conform(raw, S.RIDE_SCHEMA)


def bronze_rides(raw: DataFrame) -> DataFrame:
    """Raw rides as they are, in declared types, stamped with source file and load time."""
    return conform(with_provenance(raw), S.BRONZE_SCHEMA)


def silver_projection(bronze: DataFrame) -> DataFrame:
    """The eight business columns, generated pickup date parts and a fresh load time."""
    stamped = bronze.select(*S.BUSINESS_COLUMNS, F.current_timestamp().alias("CreatedOn"))
    return conform(stamped, S.SILVER_SCHEMA, generated=date_parts("PickupTime"))


def silver_rides(bronze: DataFrame) -> DataFrame:
    """Silver rows of ``bronze`` after the drop rules (the fail rule is checked separately)."""
    return drop_violations(silver_projection(bronze), S.RIDE_RULES)


def check_ride_ids(rides: DataFrame) -> None:
    """Fail the run when any row lacks a positive ``RideId`` (reads only that column)."""
    check_fail_rules(rides.select("RideId"), [S.VALID_RIDE_ID])


def validated_silver(raw: DataFrame) -> DataFrame:
    """Batch silver rides of ``raw`` as a lazy plan, after checking the fail rule.

    Equivalent to the stored silver table of :func:`run_batch` (``CreatedOn``
    aside) without writing anything: reports over the silver rides use it.
    """
    check_ride_ids(raw)
    return silver_rides(typed_rides(raw))


def gold_by_location(silver: DataFrame) -> DataFrame:
    return summarize(silver, ["PickupLocationId", "DropLocationId"])


def gold_by_date(silver: DataFrame) -> DataFrame:
    return summarize(silver, ["PickupYear", "PickupMonth", "PickupDay"])


@dataclass
class BatchRun:
    lake: Lake
    bronze_rows: int
    silver_rows: int

    def silver(self) -> DataFrame:
        return self.lake.read(S.RIDES_SILVER)

    def bronze(self) -> DataFrame:
        return self.lake.read(S.RIDES_BRONZE)


def run_batch(spark: SparkSession, raw_path: str, lake: Lake) -> BatchRun:
    """Rebuild bronze, silver and both gold tables from every raw ride file under ``raw_path``.

    Raises :class:`~tierline.operators.quality.ExpectationFailed` naming
    ``Valid_RideId`` before any write when a raw row lacks a positive ride id.
    """
    use_utc(spark)
    raw = read_files(spark, raw_path)
    check_ride_ids(raw)
    bronze_rows = lake.overwrite(S.RIDES_BRONZE, bronze_rides(raw))
    silver = silver_rides(lake.read(S.RIDES_BRONZE))
    silver_rows = lake.overwrite(S.RIDES_SILVER, silver)
    stored = lake.read(S.RIDES_SILVER)
    lake.overwrite(S.GOLD_BY_LOCATION, gold_by_location(stored))
    lake.overwrite(S.GOLD_BY_DATE, gold_by_date(stored))
    return BatchRun(lake, bronze_rows, silver_rows)
