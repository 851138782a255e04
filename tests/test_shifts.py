"""Cab shifts from landing files equal a plain walk over all lines, however the files are batched."""

import datetime as dt
import random

import pytest

from rides import ZONE_DDL, ZONES, ride, write_csv
from tierline.plans.tables import Lake
from tierline.taxi import shifts
from tierline.taxi.incremental import IncrementalRides

START = dt.datetime(2024, 1, 1)


def line(ride_id, vendor, pickup, cab, distance=1.0):
    """A delivered ride, made up for the test."""
    fields = list(ride(ride_id, vendor, None, 1, 2, distance, 9.0))
    fields[2], fields[6] = pickup, cab
    return tuple(fields)


def made_up_files():
    """Busy and idle cabs, repeats, corrected times, late lines, and lines that don't count."""
    rng, files = random.Random(5), []
    for day in range(0, 120, 15):
        start, lines = START + dt.timedelta(days=day), []
        for _ in range(90):
            pickup = start + dt.timedelta(days=-rng.choice([0, 0, 0, 1, 20, 30, 31, 32, 45]), minutes=30 * rng.randrange(96))
            cab = rng.choice([" a1", "A1 ", "b2", "c3", "", " "])
            lines.append(line(rng.randrange(1, 90), rng.choice([1, None]), rng.choice([pickup, pickup, pickup, None]), cab, rng.choice([0.0, 1.0, 2.0])))
        lines += [line(1000 + h, 1, start + dt.timedelta(hours=h), "never pauses") for h in range(0, 360, 3)]
        for second, cab in ((0, "longest pause"), (1, "a second more")):
            lines += [line(n, 2, start + dt.timedelta(hours=4 * n, seconds=second * n), cab) for n in range(1, 4)]
        files.append((start + dt.timedelta(days=3), lines))
    files[4] = (files[3][0], files[4][1])  # two files that land at the same time
    return files


def walked(files):
    """Shifts and the number of lines that came too late, line by line."""
    kept, late = {}, 0
    for landed, lines in files:
        earlier = [r[2] for at, rows in files if at < landed for r in rows if counts(r)]
        for r in filter(counts, lines):
            if earlier and r[2] < max(earlier) - dt.timedelta(days=31):
                late += 1
            else:
                kept.setdefault(r[6].strip().upper(), []).append((r[2], r[:2]))
    found = set()
    for cab, rides in kept.items():
        rides.sort(key=lambda x: x[0])
        run = [rides[0]]
        for following in rides[1:] + [(dt.datetime.max, None)]:
            if following[0] - run[-1][0] > dt.timedelta(hours=4):
                found.add((cab, run[0][0], run[-1][0], len({key for _, key in run})))
                run = []
            run.append(following)
    return found, late


def counts(r):
    return r[2] is not None and r[9] > 0 and r[6].strip() != ""


@pytest.mark.parametrize("files_at_once", [1, 8])
def test_shifts_equal_a_walk_over_all_lines(spark, scratch, files_at_once):
    files = made_up_files()
    expected, late = walked(files)
    zones = spark.createDataFrame(ZONES, ZONE_DDL)
    pipe = IncrementalRides(spark, f"{scratch}/landing", Lake(spark, f"{scratch}/lake"), lambda: zones)
    for i in range(0, len(files), files_at_once):
        for n, (landed, lines) in enumerate(files[i : i + files_at_once], start=i):
            write_csv(pipe.landing, f"{n:02}.csv", lines, landed)
        pipe.run_bronze()
        found = shifts.follow_shifts(pipe)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    assert late > 0 and shifts.late_lines(pipe.lake).agg({"too_late": "sum"}).first()[0] == late
    if files_at_once == 1:
        assert pipe.lake.read(shifts.ENDED_SHIFTS).count() > 0  # older shifts keep no rides


def test_a_batch_stopped_at_any_write_is_taken_once(spark, scratch, monkeypatch):
    files = made_up_files()
    zones = spark.createDataFrame(ZONES, ZONE_DDL)
    pipe = IncrementalRides(spark, f"{scratch}/landing", Lake(spark, f"{scratch}/lake"), lambda: zones)
    write = pipe.lake.record
    stops = [shifts.LINES_TAKEN.name, shifts.ENDED_SHIFTS.name, shifts.OPEN_RIDES.name]

    def stopping(name, *args, **kwargs):
        version = write(name, *args, **kwargs)
        if name in stops:
            stops.remove(name)
            raise RuntimeError("stopped for the test")
        return version

    for part, stopped in ((files[:5], False), (files[5:], True)):
        for landed, lines in part:
            write_csv(pipe.landing, f"{files.index((landed, lines)):02}.csv", lines, landed)
        pipe.run_bronze()
        if stopped:
            monkeypatch.setattr(pipe.lake, "record", stopping)
            while stops:
                with pytest.raises(Exception, match="stopped for the test"):
                    shifts.follow_shifts(pipe)
        found = shifts.follow_shifts(pipe)
    expected, late = walked(files)
    assert {tuple(r) for r in found.collect()} == expected
    assert shifts.late_lines(pipe.lake).agg({"too_late": "sum"}).first()[0] == late
