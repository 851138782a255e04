"""Declared schemas, comments and rules of the taxi-ride datasets."""

from __future__ import annotations

from pyspark.sql import types as T

from tierline.operators.quality import DROP, FAIL, Expectation
from tierline.operators.schema import declared
from tierline.plans.tables import TableSpec

# Ride fields in source order with their declared types.
RIDE_FIELDS = (
    ("RideId", "int"),
    ("VendorId", "int"),
    ("PickupTime", "timestamp"),
    ("DropTime", "timestamp"),
    ("PickupLocationId", "int"),
    ("DropLocationId", "int"),
    ("CabNumber", "string"),
    ("DriverLicenseNumber", "string"),
    ("PassengerCount", "int"),
    ("TripDistance", "double"),
    ("RatecodeId", "int"),
    ("PaymentType", "int"),
    ("TotalAmount", "double"),
    ("FareAmount", "double"),
    ("Extra", "double"),
    ("MtaTax", "double"),
    ("TipAmount", "double"),
    ("TollsAmount", "double"),
    ("ImprovementSurcharge", "double"),
)
RIDE_COLUMNS = tuple(n for n, _ in RIDE_FIELDS)

# Declared types of delivered text fields, by name as spelled in the delivery header.
DELIVERY_TYPES = {
    ("RateCodeId" if n == "RatecodeId" else n): t.upper() for n, t in RIDE_FIELDS
}

RIDE_KEY_COMMENT = "this is the primary key column"
SILVER_KEY_COMMENT = "This is the primary key column"
RIDES_BRONZE_COMMENT = "Live Bronze table for YellowTaxis"
ZONES_BRONZE_COMMENT = "Live Bronze table for Taxi Zones"
ZONES_VIEW_COMMENT = "Validated view of the taxi zones"

RIDE_SCHEMA = declared(*RIDE_FIELDS, comments={"RideId": RIDE_KEY_COMMENT})

BRONZE_SCHEMA = declared(
    *RIDE_FIELDS,
    ("FileName", "string"),
    ("CreatedOn", "timestamp"),
    comments={"RideId": RIDE_KEY_COMMENT},
)

BUSINESS_FIELDS = (
    ("RideId", "int"),
    ("VendorId", "int"),
    ("PickupTime", "timestamp"),
    ("DropTime", "timestamp"),
    ("PickupLocationId", "int"),
    ("DropLocationId", "int"),
    ("TripDistance", "double"),
    ("TotalAmount", "double"),
)
BUSINESS_COLUMNS = tuple(n for n, _ in BUSINESS_FIELDS)
DATE_FIELDS = (("PickupYear", "int"), ("PickupMonth", "int"), ("PickupDay", "int"))

SILVER_SCHEMA = declared(
    *BUSINESS_FIELDS,
    *DATE_FIELDS,
    ("CreatedOn", "timestamp"),
    comments={"RideId": SILVER_KEY_COMMENT},
)

SILVER_INC_SCHEMA = declared(
    *BUSINESS_FIELDS,
    ("CreatedOn", "timestamp"),
    *DATE_FIELDS,
    comments={"RideId": SILVER_KEY_COMMENT},
)

# Incremental tables also keep where each row came from and when its file
# landed (the change sequence), and which micro-batch loaded it.
BRONZE_INC_SCHEMA = declared(
    *RIDE_FIELDS,
    ("FileName", "string"),
    ("CreatedOn", "timestamp"),
    ("LandedAt", "timestamp"),
    ("LoadBatch", "bigint"),
    comments={"RideId": RIDE_KEY_COMMENT},
)
SILVER_INC_STORED = declared(
    *BUSINESS_FIELDS,
    ("CreatedOn", "timestamp"),
    *DATE_FIELDS,
    ("LandedAt", "timestamp"),
    ("FileName", "string"),
    comments={"RideId": SILVER_KEY_COMMENT},
)

HISTORY_SCHEMA = declared(
    *BUSINESS_FIELDS,
    ("valid_from", "timestamp"),
    ("valid_to", "timestamp"),
    ("repeats", "boolean"),
    comments={"RideId": SILVER_KEY_COMMENT},
)

ZONE_SCHEMA = declared(
    ("LocationId", "int"), ("Borough", "string"), ("Zone", "string"), ("service_zone", "string")
)

# Data-quality rules of the ride and zone datasets.
VALID_TOTAL_AMOUNT = Expectation("Valid_TotalAmount", "TotalAmount IS NOT NULL AND TotalAmount > 0", DROP)
VALID_TRIP_DISTANCE = Expectation("Valid_TripDistance", "TripDistance > 0", DROP)
VALID_RIDE_ID = Expectation("Valid_RideId", "RideId IS NOT NULL AND RideId > 0", FAIL)
VALID_LOCATION_ID = Expectation("Valid_LocationId", "LocationId IS NOT NULL AND LocationId > 0", DROP)

RIDE_RULES = (VALID_TOTAL_AMOUNT, VALID_TRIP_DISTANCE, VALID_RIDE_ID)
DROP_RULES = (VALID_TOTAL_AMOUNT, VALID_TRIP_DISTANCE)
ZONE_RULES = (VALID_LOCATION_ID,)

# Upsert of ride changes: key, sequence (landing time of the source file) and
# the order that settles versions tied within one file.
RIDE_KEYS = ("RideId", "VendorId")
RIDE_SEQUENCE = ("LandedAt",)
RIDE_TIE_BREAK = (
    "PickupTime",
    "DropTime",
    "PickupLocationId",
    "DropLocationId",
    "TripDistance",
    "TotalAmount",
    "CreatedOn",
    "FileName",
)

# Published datasets.
RIDES_BRONZE = TableSpec("rides_bronze", BRONZE_SCHEMA, ("VendorId",), RIDES_BRONZE_COMMENT, spread_rows=True)
RIDES_SILVER = TableSpec("rides_silver", SILVER_SCHEMA, ("PickupLocationId",))
GOLD_BY_LOCATION = TableSpec("gold_by_location")
GOLD_BY_DATE = TableSpec("gold_by_date")
ZONES_BRONZE = TableSpec("zones_bronze", ZONE_SCHEMA, (), ZONES_BRONZE_COMMENT)
ZONES_SILVER = "zones_silver"
ZONE_RULE_METRICS = TableSpec("zone_rule_metrics")
#: Silver is worked out from these rows by sorting them; a task reads at least one block.
SORTED_ROWS = 250_000
RIDES_BRONZE_INC = TableSpec(
    "rides_bronze_inc", BRONZE_INC_SCHEMA, ("VendorId",), RIDES_BRONZE_COMMENT, spread_rows=True, block_rows=SORTED_ROWS
)
PARTNER_BRONZE = TableSpec(
    "partner_rides_bronze",
    declared(*RIDE_FIELDS, ("extra_fields", T.MapType(T.StringType(), T.StringType())), ("FileName", "string"), ("CreatedOn", "timestamp"), ("LoadBatch", "bigint")),
    ("VendorId",),
    spread_rows=True,
)
RIDES_SILVER_INC = TableSpec("rides_silver_inc", SILVER_INC_STORED, ("PickupLocationId",), keys=RIDE_KEYS)
DAILY_ACTIVITY = TableSpec("daily_activity")
ROUTE_CHANGES = TableSpec(
    "gold_by_location_changes",
    declared(
        ("as_of", "date"), ("PickupLocationId", "int"), ("DropLocationId", "int"), ("change", "string"),
        ("TotalRides", "bigint"), ("TotalDistance", "double"), ("TotalAmount", "double"), ("LoadBatch", "bigint"),
    ),
)
RIDES_SEED = TableSpec("rides_seed", SILVER_INC_STORED, published=False, block_rows=SORTED_ROWS)
RIDE_HISTORY = TableSpec("ride_history", HISTORY_SCHEMA)
GOLD_BY_DATE_INC = TableSpec("gold_by_date_inc")
GOLD_BY_ZONE = TableSpec("gold_by_zone")
RULE_METRICS_INC = TableSpec("rule_metrics_inc")
PARSE_ERRORS = TableSpec("delivery_parse_errors")
DROPPED_RIDES = TableSpec("dropped_rides")
