"""Laws between jobs, and checks of the physical plans."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from airsift.operators import exceedance as ex
from airsift.operators.rolling import rolling_mean
from airsift.plans import exceedance, statistics, tables, wind
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_counts_add_up(spark, folder):
    summary = {r.Site: r for r in exceedance.exceedance_summary(spark, folder).collect()}
    for s in summary.values():
        assert s.Exceed_1h <= s.Valid_1h <= s.Valid_24h and s.Exceed_24h <= s.Valid_24h
    by_period = exceedance.exceedance_counts_by_period(spark, folder).groupBy("site", "flag", "period_kind").agg(
        F.sum("exceedances").alias("n")
    )
    for r in by_period.collect():
        assert r.n == (summary[r.site].Exceed_1h if r.flag == "1h" else summary[r.site].Exceed_24h)
    described = {r.Sitename: r for r in statistics.describe_sites(spark, folder).collect()}
    rows = {r.site: r["count"] for r in tables.select_readings(spark, folder).groupBy("site").count().collect()}
    assert {s: d.N + d.Missing for s, d in described.items()} == rows


def test_outliers_match_box_counts(spark, folder):
    box = {(r.site, r.hour): r.n_outliers for r in statistics.box_stats(spark, folder).collect()}
    out = {(r.site, r.hour): r["count"] for r in statistics.box_outliers(spark, folder).groupBy("site", "hour").count().collect()}
    assert {k: v for k, v in box.items() if v} == out


def test_roses_sum_to_at_most_100(spark, folder):
    for r in wind.wind_rose(spark, folder).groupBy("site").agg(F.sum("pct").alias("p")).collect():
        assert r.p <= 100.0 + 1e-9


def test_network_matches_single_parameter(spark, folder):
    net = {r.site: r for r in exceedance.network_exceedance_summary(spark, folder).where("parameter = 'PM2.5'").collect()}
    one = {r.Site: r for r in exceedance.exceedance_summary(spark, folder).collect()}
    assert {s: (r.valid_1h, r.exceed_1h, r.valid_24h, r.exceed_24h) for s, r in net.items()} == {
        s: (r.Valid_1h, r.Exceed_1h, r.Valid_24h, r.Exceed_24h) for s, r in one.items()
    }


@settings(max_examples=5, deadline=None)
@given(parts=hs.integers(min_value=1, max_value=24), bucket_days=hs.sampled_from([1, 3, 7, 30]))
def test_repartitioning_changes_nothing(spark, parts, bucket_days):
    folder = data_dir("sf0.001")
    sel = tables.select_readings(spark, folder)
    base = sorted(tuple(r) for r in ex.enrich(sel, 10.0, 8.0).collect())
    shuffled = sel.repartition(parts)
    rolled = ex.calendar_parts(ex.exceedance_flags(
        rolling_mean(shuffled, ["site"], bucket_seconds=bucket_days * 86400), 10.0, 8.0))
    assert sorted(tuple(r) for r in rolled.select(*ex.ENRICHED_COLUMNS).collect()) == base


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
