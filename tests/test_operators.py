"""Hand-worked cases and brute-force comparisons for the readings operators."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airsift.operators import exceedance as ex
from airsift.operators import polar as pl
from airsift.operators import statistics as st
from airsift.operators import wind as wn
from airsift.operators.quantiles import _value_range, exact_mean, order_statistic_table
from airsift.operators.rolling import rolling_mean
from airsift.operators.selection import DateRange, select_readings
from airsift.plans import statistics

SCHEMA = "site string, parameter string, ts timestamp, value double, seq long"


def readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def hourly(values, site="A", parameter="PM2.5", start=dt.datetime(2023, 1, 1), step=dt.timedelta(hours=1)):
    return [(site, parameter, start + i * step, v, i) for i, v in enumerate(values)]


def test_nulls_and_strict_limits(spark):
    enriched = ex.enrich(readings(spark, hourly([None, 10.0, 12.0, None, 2.0])), 10.0, 8.0)
    got = [r.roll24 for r in enriched.orderBy("ts").collect()]
    assert got == [None, 10.0, 11.0, 11.0, 8.0]
    s = ex.exceedance_summary(enriched, 10.0, 8.0).first()
    assert (s.Valid_1h, s.Exceed_1h, s.Pct_1h) == (3, 1, 33.33)
    assert (s.Valid_24h, s.Exceed_24h, s.Pct_24h) == (4, 3, 75.0)


def test_rows_not_hours_and_restart(spark):
    rows = hourly([float(v) for v in range(1, 26)], step=dt.timedelta(days=1))
    enriched = ex.enrich(readings(spark, rows), 10.0, 8.0).orderBy("ts").collect()
    assert [r.roll24 for r in enriched[-2:]] == [12.5, 13.5]
    last_day = rows[-1][2].strftime("%Y-%m-%d")
    sel = select_readings(readings(spark, rows), "PM2.5", None, DateRange(last_day, last_day))
    assert [r.roll24 for r in ex.enrich(sel, 10.0, 8.0).collect()] == [25.0]


def test_end_of_range_keeps_2359_only(spark):
    day = dt.datetime(2023, 5, 1)
    rows = [("A", "PM2.5", day.replace(hour=23, minute=59), 1.0, 0),
            ("A", "PM2.5", day.replace(hour=23, minute=59, second=30), 2.0, 1)]
    sel = select_readings(readings(spark, rows), "PM2.5", None, DateRange("2023-05-01", "2023-05-01"))
    assert [r.value for r in sel.collect()] == [1.0]


def test_empty_site_list_selects_nothing(spark):
    sel = select_readings(readings(spark, hourly([1.0])), "PM2.5", [], DateRange("2023-01-01", "2023-01-01"))
    assert sel.count() == 0


def brute_rolling(values, window=24):
    out = []
    for i in range(len(values)):
        frame = [v for v in values[max(0, i - window + 1): i + 1] if v is not None]
        out.append(sum(frame) / len(frame) if frame else None)
    return out


@pytest.mark.parametrize("bucket_hours", [1, 5, 48])
def test_rolling_matches_brute_force_across_buckets(spark, bucket_hours):
    rnd = random.Random(bucket_hours)
    rows, expected = [], {}
    for site in ["A", "B", "C"]:
        t = dt.datetime(2023, 3, 1)
        series = []
        for i in range(300):
            t += dt.timedelta(minutes=rnd.choice([15, 60, 60, 180, 0]))
            v = None if rnd.random() < 0.1 else round(rnd.uniform(-1, 30), 1)
            series.append((t, i, v))
        series.sort()
        expected[site] = brute_rolling([v for _, _, v in series])
        rows += [(site, "PM2.5", t, v, i) for t, i, v in series]
    rnd.shuffle(rows)
    out = rolling_mean(readings(spark, rows), ["site"], bucket_seconds=bucket_hours * 3600, count_col="n")
    got = {}
    for r in out.orderBy("site", "ts", "seq").collect():
        got.setdefault(r.site, []).append(r.roll24)
    for site, exp in expected.items():
        assert len(got[site]) == len(exp)
        for a, b in zip(got[site], exp):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_describe_statistics_and_rounding(spark):
    rows = hourly([1.0, 2.0, 3.0, 10.0, None])
    d = st.describe(readings(spark, rows), ["site"]).first()
    assert (d.N, d.Missing, d.Mean, d.SD, d.Median) == (4, 1, 4.0, 4.082, 2.5)
    assert (d.P05, d.P25, d.P75, d.P95) == (1.15, 1.75, 4.75, 8.95)
    r = readings(spark, hourly([0.0625])).select(F.rint(F.col("value") * 1000) / 1000).first()[0]
    assert r == 0.062


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(7)
    groups = {g: rnd.choice(np.round(rnd.normal(10, 5, 50), 1), size=int(rnd.integers(1, 80))) for g in range(20)}
    rows = [(str(g), float(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, value double")
    qs = [0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    got = {r.g: r for r in order_statistic_table(df, ["g"], "value", qs, [f"q{i}" for i in range(6)]).collect()}
    for g, vs in groups.items():
        for i, q in enumerate(qs):
            assert got[str(g)][f"q{i}"] == pytest.approx(float(np.quantile(vs, q)), abs=1e-12)


def test_quantiles_of_a_large_group_are_shared_by_tasks(spark):
    values = spark.range(1_000_000).select(F.lit("A").alias("g"), (F.pmod(F.col("id") * 7919, F.lit(1_000_003)) / 1000 - 300).alias("value"))
    got = order_statistic_table(values, ["g"], "value", [0.0, 0.05, 0.5, 0.99, 1.0], list("abcde")).first()
    expected = np.quantile(np.arange(1_000_000) * 7919 % 1_000_003 / 1000 - 300, [0.0, 0.05, 0.5, 0.99, 1.0])
    assert list(got)[1:] == pytest.approx(expected.tolist(), abs=1e-12)
    ranges = values.groupBy(_value_range(F.col("value"))).count()
    assert ranges.count() > 1000 and ranges.agg(F.max("count")).first()[0] < 2000


def test_quantiles_with_null_keys_and_infinite_values(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("B", float("inf")), ("B", -2.0), ("B", 0.0), ("C", None)], "g string, value double")
    got = {r.g: r.q for r in order_statistic_table(df, ["g"], "value", [0.5], ["q"]).collect()}
    assert got == {None: 2.0, "B": 0.0}


def test_means_of_large_sums_are_exact(spark):
    values = [9_000_000.0625 + d for d in (-0.000001, 0.000001, -5.5, 5.5)] * 500
    df = spark.createDataFrame([(v,) for v in values], "value double")
    assert df.agg(exact_mean("value")).first()[0] == 9_000_000.0625
    many = spark.range(3_000_000).select((F.lit(8262.5) + F.when(F.col("id") % 2 == 0, 0.1).otherwise(-0.1)).alias("value"))
    assert many.agg(exact_mean(F.round("value", 1))).first()[0] == 8262.5


def test_means_of_odd_values(spark):
    def mean(*values):
        return spark.createDataFrame([(v,) for v in values], "value double").agg(exact_mean("value")).first()[0]

    assert mean(None) is None
    assert mean(-1.5, None, -2.0) == -1.75
    assert mean(1e20, 1e20) == 1e20
    assert mean(1 / 3, 2.0) == pytest.approx(7 / 6)
    assert mean(float("inf"), 1.0) == float("inf")
    assert math.isnan(mean(float("nan"), 1.0))


def test_whiskers_and_outliers(spark):
    rows = hourly([1.0, 2.0, 3.0, 10.0, None], step=dt.timedelta(days=1))
    df = ex.calendar_parts(readings(spark, rows))
    b = st.box_stats(df, ["site"]).first()
    assert (b.q1, b.q3, b.whisker_lo, b.whisker_hi, b.n_outliers) == (1.75, 4.75, 1.0, 4.75, 1)
    assert [r.value for r in st.box_outliers(df, ["site"]).collect()] == [10.0]


@pytest.mark.parametrize("period, groups", [("weekday", {"Sun", "Mon"}), ("month", {"Jan"}), ("season", {"Winter"})])
def test_boxes_by_other_periods(spark, tmp_path, period, groups):
    values = [1.0, 2.0, 3.0, 2.5, 1.5, 50.0] * 8
    spark.createDataFrame(hourly(values), SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/readings.parquet")
    boxes = statistics.box_stats(spark, str(tmp_path), period=period).collect()
    assert {r[period] for r in boxes} == groups and sum(r.n for r in boxes) == 48
    assert sum(r.n_outliers for r in boxes) == statistics.box_outliers(spark, str(tmp_path), period=period).count() == 8
    assert {r[period] for r in statistics.violin_density(spark, str(tmp_path), period=period).collect()} == groups


def test_violin_density_matches_formula(spark):
    values = [1.0, 2.0, 2.0, 3.5, 7.0, 8.0]
    df = ex.calendar_parts(readings(spark, hourly(values, step=dt.timedelta(days=1))))
    got = st.violin_density(df, ["site"]).orderBy("point").collect()
    v = np.array(values)
    h = v.std(ddof=1) * len(v) ** (-0.2)
    xs = np.linspace(v.min(), v.max(), 100)
    dens = np.exp(-(((xs[:, None] - v[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
    assert len(got) == 100
    assert all(r.x == pytest.approx(x) and r.density == pytest.approx(d) for r, x, d in zip(got, xs, dens))
    assert got[0].median == 2.75
    assert st.violin_density(df.where("value < 3"), ["site"]).count() == 0


def test_pivot_gaps(spark):
    rows = [("A", "PM2.5", dt.datetime(2023, 1, 1, 0), 20.0, 0), ("B", "PM2.5", dt.datetime(2023, 1, 1, 1), 20.0, 1)]
    counts = ex.exceedance_counts_by_period(ex.enrich(readings(spark, rows), 10.0, 8.0))
    piv = {(r.flag, r.period_kind, r.period): r for r in ex.exceedance_pivot(counts, ["A", "B"]).collect()}
    assert piv[("1h", "hour", "0")]["A"] == 1 and piv[("1h", "hour", "0")]["B"] == 0
    assert piv[("1h", "hour", "1")]["A"] == 0 and piv[("1h", "hour", "1")]["B"] == 1
    assert piv[("1h", "hour", "5")]["A"] is None


def test_duplicate_times_multiply_pairs(spark):
    t = dt.datetime(2023, 6, 1)
    rows = [("A", "WindSpeed", t, 3.0, 0), ("A", "WindSpeed", t, 4.0, 1)] + [
        ("A", "WindDirection", t, float(d), 2 + i) for i, d in enumerate([10, 20, 30])
    ]
    pairs = wn.wind_pairs(readings(spark, rows), "WindSpeed", "WindDirection", F.lit(True))
    assert pairs.count() == 6


def test_direction_sectors(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 22.5, 22.6, 360.0, -1.0, 361.0]], "wd double")
    assert [r.s for r in df.select(wn.direction_sector(F.col("wd")).alias("s")).collect()] == [0, 0, 1, 15, None, None]


def test_speed_bins_and_rose(spark):
    t0 = dt.datetime(2023, 6, 1)
    pairs = spark.createDataFrame(
        [("A", t0 + dt.timedelta(hours=i), float(i), 10.0, "Summer") for i in range(101)],
        "site string, ts timestamp, ws double, wd double, season string",
    )
    rose = wn.wind_rose(pairs, ["site"]).where("dir_bin = 0").orderBy("spd_bin").collect()
    assert [r.n for r in rose] == [20] * 5
    assert rose[0].pct == pytest.approx(19.802, abs=1e-3)
    assert rose[4].spd_hi == 99.0
    full = wn.wind_rose(pairs, ["site"])
    assert full.count() == 80
    assert full.agg(F.sum("pct")).first()[0] <= 100.0


def test_minimum_pairs(spark):
    def pairs(n):
        return spark.createDataFrame(
            [("A", dt.datetime(2023, 6, 1, i), 1.0 + i, 10.0, "Summer") for i in range(n)],
            "site string, ts timestamp, ws double, wd double, season string",
        )

    assert wn.wind_rose(pairs(9), ["site"]).count() == 0
    assert wn.wind_rose(pairs(10), ["site"]).count() == 80


def dense_blur(z, sigma):
    taps = pl.gaussian_kernel(sigma)
    n = z.shape[0]

    def reflect(j):
        return -j - 1 if j < 0 else (2 * n - 1 - j if j >= n else j)

    def along(a, axis):
        out = np.zeros_like(a)
        for i in range(n):
            for d, w in taps:
                j = reflect(i + d)
                if axis == 0:
                    out[i, :] += w * a[j, :]
                else:
                    out[:, i] += w * a[:, j]
        return out

    return along(along(z, 0), 1)


@pytest.mark.parametrize("sigma", [0.5, 2.0, 6.0])
def test_blur_matches_dense_mirror_convolution(spark, sigma):
    n = 30
    rnd = np.random.default_rng(3)
    z = np.zeros((n, n))
    for r, c in rnd.integers(0, n, size=(25, 2)):
        z[r, c] = rnd.uniform(1, 5)
    cells = spark.createDataFrame(
        [("A", int(r), int(c), float(z[r, c])) for r in range(n) for c in range(n) if z[r, c] != 0],
        "site string, r int, c int, v double",
    )
    got = np.zeros((n, n))
    for row in pl.gaussian_blur(cells, ["site"], n, sigma, ["v"]).collect():
        got[row.r, row.c] = row.v
    assert np.allclose(got, dense_blur(z, sigma), atol=1e-12)
    assert got.sum() == pytest.approx(z.sum())


def test_surface_single_cell_case(spark):
    triples = spark.createDataFrame(
        [("A", dt.datetime(2023, 6, 1, i % 24), 5.0, 45.0, 7.0, "Summer") for i in range(30)],
        "site string, ts timestamp, ws double, wd double, pollutant double, season string",
    )
    groups = pl.polar_groups(triples, ["site"], 30)
    cells = pl.cell_stats(pl.grid_cells(triples, groups, ["site"], 100), ["site"])
    assert [(r.r, r.c, r["count"]) for r in cells.collect()] == [(85, 85, 30)]
    surf = pl.surface(cells, groups, ["site"], "mean", 100, 2.0)
    kept = sorted((r.r, r.c, r.z) for r in surf.where("z is not null").collect())
    assert [(r, c) for r, c, _ in kept] == [(83, 84), (83, 85), (84, 83), (84, 84), (85, 83)]
    assert all(z == pytest.approx(7.0) for _, _, z in kept)
    assert surf.count() == 10000
    assert pl.polar_groups(triples.limit(29), ["site"], 30).count() == 0


def test_count_surface_keeps_total(spark):
    rnd = random.Random(5)
    triples = spark.createDataFrame(
        [("A", dt.datetime(2023, 6, 1), rnd.uniform(0, 8), rnd.uniform(0, 360), 1.0, "Summer") for _ in range(200)],
        "site string, ts timestamp, ws double, wd double, pollutant double, season string",
    )
    groups = pl.polar_groups(triples, ["site"], 30)
    cells = pl.cell_stats(pl.grid_cells(triples, groups, ["site"], 60), ["site"], stats=())
    blurred = pl.gaussian_blur(cells.select("site", "r", "c", F.col("count").cast("double").alias("k")), ["site"], 60, 2.0, ["k"])
    assert blurred.agg(F.sum("k")).first()[0] == pytest.approx(200.0)
    const = pl.surface(pl.cell_stats(pl.grid_cells(triples, groups, ["site"], 60), ["site"]), groups, ["site"], "mean", 60, 2.0)
    assert all(r.z == pytest.approx(1.0) for r in const.where("z is not null").collect())


def test_season_counts_zero_fill(spark):
    rows = hourly([1.0, None, 2.0], start=dt.datetime(2023, 7, 1))
    got = {r.season: r.n for r in st.season_counts(ex.calendar_parts(readings(spark, rows))).collect()}
    assert got == {"Spring": 0, "Summer": 2, "Autumn": 0, "Winter": 0}


def test_profile_lists_every_hour(spark):
    rows = hourly([1.0, 2.0, -3.0], start=dt.datetime(2023, 7, 1, 5))
    prof = st.profile(ex.calendar_parts(readings(spark, rows)), ["site"], "hour").orderBy("hour").collect()
    assert len(prof) == 24
    assert prof[0].n == 0 and prof[0].mean is None
    assert prof[7].p25 == -3.0 and prof[7].band_p25 is None


def test_threshold_band(spark):
    enriched = ex.enrich(readings(spark, hourly([5.0, 20.0])), 10.0, 8.0)
    ts = {(r.kind, r.seq): r for r in ex.threshold_series(enriched, 10.0, 30.0).collect()}
    assert ts[("1h", 0)].band_hi == pytest.approx(21.0) and ts[("1h", 0)].band_lo == 10.0
    assert ts[("24h", 0)].band_hi is None


def test_pandas_brute_force_period_stats(spark):
    rnd = np.random.default_rng(11)
    start = pd.Timestamp("2023-01-01")
    times = [start + pd.Timedelta(hours=int(h)) for h in rnd.integers(0, 24 * 400, 600)]
    values = [None if rnd.random() < 0.05 else float(np.round(rnd.normal(20, 6), 1)) for _ in times]
    rows = [("A", "X", t.to_pydatetime(), v, i) for i, (t, v) in enumerate(zip(times, values))]
    got = st.period_stats(ex.calendar_parts(readings(spark, rows)), ["site"], ["hour"]).collect()
    pdf = pd.DataFrame({"h": [t.hour for t in times], "v": values})
    for r in got:
        vs = pdf[pdf.h == int(r.period)].v.dropna()
        assert r.N == len(vs)
        assert r.Median == pytest.approx(round(float(vs.quantile(0.5)), 3), abs=1.001e-3)
        assert r.Mean == pytest.approx(round(float(vs.mean()), 3), abs=1.001e-3)
