"""Every job that has reference SQL gives the same rows as DuckDB on the same tables."""

import pytest

from airsift.plans import exceedance, statistics, tables, wind
from airsift.plans.oracles import oracle_queries
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

MODULES = [tables, exceedance, statistics, wind]
SCALES = ["sf0.01", "odd"]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


CASES = [(n, s) for n in sorted(oracle_queries()) if job(n) is not None for s in SCALES]


# Jobs whose numbers are rounded to 3 (or 2) decimals. Means are exact in the
# library but summed in double precision by DuckDB, so a value on a rounding
# tie may land one unit apart in the last place.
ROUNDED = {
    "describe_sites", "describe_all_series", "period_stats", "period_stats_all_series", "overview_rows",
    "rolling_table", "exceedance_rows_1h", "exceedance_rows_24h", "exceedance_summary",
    "network_exceedance_summary", "polar_season_stats",
}


@pytest.mark.parametrize("name,scale", CASES)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duck(folder, oracle_queries()[name])
    tol = 1.0001e-3 if name in ROUNDED else 1e-6
    assert_same(job(name)(spark, folder), expected, tol=tol)
