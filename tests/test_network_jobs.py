"""Episodes, corrected readings, seasonal profiles, distributions and upload jobs against plain computations."""
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from airsift.operators.exceedance import exceedance_episodes
from airsift.operators.quality import current_readings
from airsift.plans import exceedance, statistics, tables
from tests.conftest import data_dir

START = datetime(2024, 1, 1)


def _series(spark, values, hours=9):
    rows = [("A", "PM2.5", START + timedelta(hours=hours * i), v, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "site string, parameter string, ts timestamp, value double, seq long")


def test_episodes_skip_missing_values_and_cross_days(spark):
    limits = spark.createDataFrame([("PM2.5", 10.0)], "parameter string, limit_1h double")
    got = exceedance_episodes(_series(spark, [12.0, None, 11.0, 10.0, 15.0, None, None, None, 16.0]), limits)
    got = sorted((r.first_seq, r.readings, r.peak, r.mean_excess, r.end_ts) for r in got.collect())
    assert got == [(0, 2, 12.0, 1.5, START + timedelta(hours=18)), (4, 2, 16.0, 5.5, START + timedelta(hours=72))]


def test_episodes_add_up_to_the_exceedances(spark):
    folder = data_dir("sf0.001")
    episodes = exceedance.exceedance_episodes(spark, folder).groupBy("parameter", "site").sum("readings").collect()
    summary = exceedance.network_exceedance_summary(spark, folder).where("exceed_1h > 0").collect()
    assert {tuple(r) for r in episodes} == {(r.parameter, r.site, r.exceed_1h) for r in summary}


def test_the_last_arrival_stands(spark):
    monday, wednesday = datetime(2024, 1, 1), datetime(2024, 1, 3)
    rows = [("A", "NO2", START, 5.0, 1, monday), ("A", "NO2", START, 7.0, 2, wednesday), ("A", "NO2", START, 5.0, 1, monday),
            ("A ", "NO2", START, 1.0, 3, monday), ("A ", "NO2", START, None, 4, wednesday)]
    raw = spark.createDataFrame(rows, "site string, parameter string, ts timestamp, value double, seq long, received_at timestamp")
    got = {r.site: (r.value, r.seq, r.superseded) for r in current_readings(raw).collect()}
    assert got == {"A": (7.0, 2, 1), "A ": (None, 4, 1)}


def test_corrected_archive_has_every_time_once(spark):
    folder = data_dir("sf0.001")
    corrected = tables.corrected_readings(spark, folder)
    times = tables.series_inventory(spark, folder).agg({"distinct_ts": "sum"}).first()[0]
    assert corrected.count() == times == corrected.select("site", "parameter", "ts").distinct().count()


def test_seasonal_profiles_equal_pandas(spark):
    folder = data_dir("sf0.001")
    got = statistics.seasonal_profiles_all_parameters(spark, folder).toPandas()
    assert (got.groupby(["site", "parameter", "season"]).size() == 36).all()
    raw = spark.read.parquet(f"{folder}/readings.parquet").toPandas()
    raw = raw[np.isfinite(raw["value"])]
    season = raw.ts.dt.month.map(lambda m: ["Winter", "Spring", "Summer", "Autumn"][m % 12 // 3])
    for kind, period in (("hour", raw.ts.dt.hour), ("month", raw.ts.dt.month)):
        want = raw.groupby([raw.site, raw.parameter, season.rename("season"), period.rename("period_order")]).value
        want = want.agg(["size", "mean", "std"]).reset_index()
        both = got[(got.period_kind == kind) & (got.n > 0)].merge(want, on=["site", "parameter", "season", "period_order"], suffixes=("", "_w"))
        assert len(both) == len(want) and (both.n == both["size"]).all()
        np.testing.assert_allclose(both["mean"], both["mean_w"], rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(both["sd"], both["std"], rtol=1e-6, atol=1e-6)
    assert not (got.log_lo <= 0).any() and (got.log_lo.notna() == (got.lo > 0)).all()


def test_distributions_hold_the_hourly_boxes(spark):
    folder = data_dir("sf0.001")
    report = statistics.distribution_report(spark, folder).toPandas()
    boxes = statistics.box_stats(spark, folder).toPandas().sort_values(["site", "hour"]).reset_index(drop=True)
    hours = report[report.period_kind == "hour"].sort_values(["site", "period_order"]).reset_index(drop=True)
    columns = ["site", "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "n_outliers"]
    pd.testing.assert_frame_equal(hours[columns], boxes[columns])
    assert (report.groupby(["site", "period_kind"]).n.sum().unstack().nunique(axis=1) == 1).all()
    assert not report.has_curve[report.n < 4].any() and report.has_curve[report.q1 < report.q3][report.n >= 4].all()


@pytest.fixture
def uploaded(spark, tmp_path):
    """A made-up upload with repeated lines."""
    lines = ["site,parameter,timestamp,value", "A,NO2,2024-01-01 00:00,1", "A,NO2,2024-01-01 00:00,1", "A,NO2,never,1", "a,NO2,2024-01-01 00:00,1",
             '"B\nC",NO2,2024-01-01 01:00,2', "A,NO2,never,1", '"B\nC",NO2,2024-01-01 01:00,2', "A,NO2,2024-01-01 00:00,1"]
    lines = "\n".join(lines).split("\n")
    meta = "file_id long, path string, delimiter string, has_header boolean, ts_format string, site_col string, parameter_col string, time_col string, value_col string"
    spark.createDataFrame([(1, "a.csv", ",", True, "auto", None, None, None, None)], meta).write.parquet(str(tmp_path / "upload_files.parquet"))
    rows = [(1, i, line + "\r" * (i % 2)) for i, line in enumerate(lines, start=1)]
    spark.createDataFrame(rows, "file_id long, line_no int, line string").write.parquet(str(tmp_path / "upload_lines.parquet"))
    return str(tmp_path)
