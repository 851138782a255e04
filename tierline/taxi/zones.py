"""Zone dimension: a bronze copy of the zone lookup and a validated, unstored view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.quality import drop_violations, rule_metrics
from tierline.plans.tables import Lake
from tierline.sources.files import read_files
from tierline.taxi import schemas as S


def valid_zones(zones: DataFrame) -> DataFrame:
    """Zone rows with a positive ``LocationId`` (rule ``Valid_LocationId``, drop)."""
    return drop_violations(zones, S.ZONE_RULES)


def zone_rule_metrics(zones: DataFrame) -> DataFrame:
    """Passed and dropped counts of ``Valid_LocationId``."""
    return rule_metrics(zones, S.ZONE_RULES)


def run_zones(spark: SparkSession, zones_path: str, lake: Lake) -> DataFrame:
    """Overwrite the zone bronze table from ``zones_path`` and define the validated view.

    The passed and dropped counts of ``Valid_LocationId`` are written to the
    ``zone_rule_metrics`` table.  The view is a catalog view over the bronze
    table when the lake has a database (so it always shows the table's current
    contents); the returned DataFrame reads it.
    """
    raw = read_files(spark, zones_path)
    lake.overwrite(S.ZONES_BRONZE, raw)
    # Rows the view drops, kept with every refresh (one small aggregation).
    lake.overwrite(S.ZONE_RULE_METRICS, zone_rule_metrics(lake.read(S.ZONES_BRONZE, raw.schema)))
    if lake.database:
        rule = S.VALID_LOCATION_ID.predicate
        lake.publish_view(
            S.ZONES_SILVER,
            f"SELECT * FROM {lake.qualified(S.ZONES_BRONZE.name)} WHERE coalesce({rule}, false)",
            S.ZONES_VIEW_COMMENT,
        )
        return lake.table(S.ZONES_SILVER)
    return valid_zones(lake.read(S.ZONES_BRONZE, raw.schema))


def zone_name_conflicts(zones: DataFrame) -> DataFrame:
    """Zone names shared by several valid location ids or differing only in case / white space.

    The name key is (Zone, Borough) with surrounding white space removed and
    letters lower-cased (accents kept).
    """
    keyed = valid_zones(zones).select(
        F.lower(F.regexp_replace("Zone", r"^\s+|\s+$", "")).alias("zone_key"),
        F.lower(F.regexp_replace("Borough", r"^\s+|\s+$", "")).alias("borough_key"),
        "LocationId",
        "Zone",
        "Borough",
    )
    return (
        keyed.groupBy("zone_key", "borough_key")
        .agg(
            F.array_sort(F.collect_set("LocationId")).alias("location_ids"),
            F.count_distinct("Zone", "Borough").alias("variants"),
        )
        .where((F.size("location_ids") > 1) | (F.col("variants") > 1))
    )
