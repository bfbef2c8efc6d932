"""Outages and the comparison of sent readings with the archive, on small made-up series."""

import datetime as dt
import random

from airsift.operators.quality import compare_readings, outages

SCHEMA = "site string, parameter string, ts timestamp, value double"


def test_outages_equal_a_walk_along_each_series(spark):
    r = random.Random(6)
    rows = []
    for series in ("A", "B", "C"):
        ts = dt.datetime(2024, 1, 1)
        for _ in range(120):
            ts += dt.timedelta(hours=r.choice([1, 12, 24, 25, 60, 900]))
            rows += [(series, "NO2", ts, r.choice([1.0, None, None]))] * r.choice([1, 1, 2])
    rows += [("D", "NO2", dt.datetime(2024, 5, 1), None)]
    expected = set()
    for series in "ABC":
        last, silent = None, 0
        for ts in sorted({t for s, _, t, _ in rows if s == series}):
            if not any(v is not None for s, _, t, v in rows if (s, t) == (series, ts)):
                silent += 1
                continue
            if last and ts - last > dt.timedelta(hours=24):
                expected.add((series, "NO2", last, ts, (ts - last).total_seconds() / 3600, silent))
            last, silent = ts, 0
    assert {tuple(x) for x in outages(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_sent_readings_are_new_same_or_different(spark):
    at = [dt.datetime(2024, 1, 1, h) for h in range(5)]
    archive = spark.createDataFrame([("A", "NO2", at[0], 1.0), ("A", "NO2", at[1], None), ("A", "NO2", at[2], 5.0)], SCHEMA)
    sent = spark.createDataFrame([("A", "NO2", at[0], 1.0), ("A", "NO2", at[0], 2.0), ("A", "NO2", at[1], None),
                                  ("A", "NO2", at[2], None), ("A ", "NO2", at[0], 1.0), ("A", "NO2", at[4], None)], SCHEMA)
    got = sorted((x.site, x.ts.hour, x.value or 0, x.status) for x in compare_readings(sent, archive).collect())
    assert got == [("A", 0, 1.0, "same"), ("A", 0, 2.0, "different"), ("A", 1, 0, "same"), ("A", 2, 0, "different"),
                   ("A", 4, 0, "new"), ("A ", 0, 1.0, "new")]
