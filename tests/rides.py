"""Hand-sized rides for pipeline tests (made up for the tests)."""

import datetime as dt
import os

RIDE_COLUMNS = [
    "RideId", "VendorId", "PickupTime", "DropTime", "PickupLocationId", "DropLocationId", "CabNumber",
    "DriverLicenseNumber", "PassengerCount", "TripDistance", "RatecodeId", "PaymentType", "TotalAmount",
    "FareAmount", "Extra", "MtaTax", "TipAmount", "TollsAmount", "ImprovementSurcharge",
]
RIDE_DDL = (
    "RideId bigint, VendorId int, PickupTime timestamp, DropTime timestamp, PickupLocationId int, "
    "DropLocationId int, CabNumber string, DriverLicenseNumber string, PassengerCount int, TripDistance double, "
    "RatecodeId int, PaymentType int, TotalAmount double, FareAmount double, Extra double, MtaTax double, "
    "TipAmount double, TollsAmount double, ImprovementSurcharge double"
)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def ride(ride_id, vendor, pickup, pick_loc, drop_loc, distance, amount):
    start = ts(pickup) if pickup else None
    end = start + dt.timedelta(minutes=12) if start else None
    return (ride_id, vendor, start, end, pick_loc, drop_loc, " 7k42", "LIC1", 1, distance, 1, 1, amount,
            amount, 0.0, 0.5, 1.0, 0.0, 0.3)


# Two deliveries: the first has a corrected ride, a repeated id under another
# vendor, two rows the drop rules remove and a ride with no zone; the second
# moves a ride to another zone, carries an invalid correction and a new ride.
FILE_1 = [
    ride(1, 1, "2022-03-01 08:00", 1, 2, 2.0, 10.0),
    ride(2, 1, "2022-03-01 09:00", 1, 2, 3.0, 20.0),
    ride(2, 2, "2022-03-01 23:59", 2, 1, 1.0, 5.0),
    ride(3, 1, "2022-03-02 00:00", 2, 1, 0.0, 7.0),
    ride(4, 1, "2022-03-02 01:00", 2, 1, 4.0, None),
    ride(5, 1, "2022-03-02 02:00", 99, 1, 6.0, 30.0),
]
FILE_2 = [
    ride(1, 1, "2022-03-01 08:00", 2, 2, 2.5, 12.0),
    ride(2, 1, "2022-03-01 09:00", 1, 2, 3.0, -20.0),
    ride(6, 1, "2022-03-02 03:00", 3, 1, 1.5, 8.0),
]
ZONES = [(1, "North", "Alpha", "Boro Zone"), (2, "South", "Beta", "Boro Zone"), (3, "South", "Beta", None),
         (0, "North", "Void", None), (None, "North", "Void", None)]
ZONE_DDL = "LocationId int, Borough string, Zone string, service_zone string"

CSV_HEADER = [("RateCodeId" if c == "RatecodeId" else c) for c in RIDE_COLUMNS]


def csv_text(value):
    if value is None:
        return ""
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return str(value)


def write_csv(root, name, rows, landed, header=None, replace=None):
    """Write one delivered CSV file with modification time ``landed``; ``replace`` maps column -> text."""
    header = header or CSV_HEADER
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fields = dict(zip(CSV_HEADER, (csv_text(v) for v in r)))
            fields.update(replace or {})
            fh.write(",".join(fields[c] for c in header) + "\n")
    epoch = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (epoch, epoch))
    return path
