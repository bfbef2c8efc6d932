"""Streaming state: late rows revise earlier output, replayed batches change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airsift.operators import exceedance as ex
from airsift.operators import wind as wn
from airsift.streaming.readings import OUT_SCHEMA as OUT
from airsift.streaming.readings import RollingState, WindState
from airsift.streaming.state import BatchLog

SCHEMA = "site string, parameter string, ts timestamp, value double, seq long"


def rows(values, site="A", start=dt.datetime(2023, 3, 1), parameter="PM2.5", seq0=0):
    return [(site, parameter, start + dt.timedelta(hours=i), v, seq0 + i) for i, v in enumerate(values)]


def key(r):
    return (r.site, r.ts, r.seq)


def test_late_row_revises_following_means(spark, tmp_path):
    state = RollingState(spark, str(tmp_path / "state"))
    early = rows([float(v) for v in range(1, 41)])
    # The late row belongs before the others' 10th row by time.
    late = [("A", "PM2.5", dt.datetime(2023, 3, 1, 9, 30), 100.0, 1000)]
    state.process(spark.createDataFrame(early, SCHEMA), 0)
    before = {key(r): r.roll24 for r in state.enriched().collect()}
    state.process(spark.createDataFrame(late, SCHEMA), 1)
    after = {key(r): r.roll24 for r in state.enriched().collect()}
    expected = {key(r): r.roll24 for r in ex.enrich(spark.createDataFrame(early + late, SCHEMA), 10.0, 8.0).collect()}
    assert after == pytest.approx(expected)
    changed = [k for k in before if before[k] != pytest.approx(after[k])]
    assert len(changed) == 23


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    state = RollingState(spark, str(tmp_path / "state"))
    batch = spark.createDataFrame(rows([5.0, 15.0, 25.0]), SCHEMA)
    state.process(batch, 0)
    state.process(batch, 0)
    s = state.summary().collect()
    assert [(r.Valid_1h, r.Exceed_1h) for r in s] == [(3, 2)]


def test_batch_log_skips_committed_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    df = spark.createDataFrame([(1,), (2,)], "x int")
    log.append(df, 3)
    log.append(spark.createDataFrame([(9,)], "x int"), 3)
    log.append(df, 4)
    got = sorted((r.x, r.batch_id) for r in log.read("x int").collect())
    assert got == [(1, 3), (1, 4), (2, 3), (2, 4)]
    assert log.committed(3) and not log.committed(5)


def test_wind_pairs_form_across_batches(spark, tmp_path):
    state = WindState(spark, str(tmp_path / "wind"))
    t0 = dt.datetime(2023, 6, 1)
    speeds = [("A", "WindSpeed", t0 + dt.timedelta(hours=i), 1.0 + i % 7, i) for i in range(20)]
    directions = [("A", "WindDirection", t0 + dt.timedelta(hours=i), float(i * 17 % 360), 100 + i) for i in range(20)]
    state.process(spark.createDataFrame(speeds, SCHEMA), 0)
    state.process(spark.createDataFrame(directions, SCHEMA), 1)
    rose = sorted(tuple(r) for r in state.rose().collect())
    pairs = wn.wind_pairs(spark.createDataFrame(speeds + directions, SCHEMA), "WindSpeed", "WindDirection", F.lit(True))
    assert rose == sorted(tuple(r) for r in wn.wind_rose(pairs, ["site"]).collect())
    assert len(rose) == 80 and {r[7] for r in rose} == {20}


@pytest.mark.parametrize("kind", [RollingState, WindState])
def test_only_summaries_of_a_batch_stay_in_memory(spark, tmp_path, monkeypatch, kind):
    frame, kept = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.count()) or persist(df, *level))
    kind(spark, str(tmp_path / "state")).process(spark.createDataFrame(rows([float(v) for v in range(50)]), SCHEMA), 0)
    assert max(kept, default=0) <= 1


def test_rows_before_a_batch_are_found_without_gathering_whole_sites(spark, tmp_path, monkeypatch, capsys):
    state = RollingState(spark, str(tmp_path / "state"))
    append = state.out.append
    monkeypatch.setattr(state.out, "append", lambda df, batch_id: df.explain() or append(df, batch_id))
    # Site A measures every hour, B once in 40 days, C several times at once and D only from the second batch on.
    b = [("B", "PM2.5", dt.datetime(2020, 1, 1) + dt.timedelta(days=40 * i), float(i), 200 + i) for i in range(30)]
    c = [("C", "PM2.5", dt.datetime(2023, 3, 1 + i // 20), i / 4, 300 + i) for i in range(60)]
    early = rows([float(v) for v in range(100)]) + b + c
    late = [(site, "PM2.5", dt.datetime(2023, 3, 3), 90.0, 250 + i) for i, site in enumerate("ABCD")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        state.process(spark.createDataFrame(early, SCHEMA), 0)
        state.process(spark.createDataFrame(late, SCHEMA), 1)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans and "SortMergeJoin" not in plans and "ShuffledHashJoin" not in plans
    expected = {key(r): r.roll24 for r in ex.enrich(spark.createDataFrame(early + late, SCHEMA), 10.0, 8.0).collect()}
    assert {key(r): r.roll24 for r in state.enriched().collect()} == pytest.approx(expected)


def test_compaction_keeps_results_and_later_revisions(spark, tmp_path):
    state = RollingState(spark, str(tmp_path / "state"))
    first = rows([float(v) for v in range(1, 31)])
    state.process(spark.createDataFrame(first, SCHEMA), 0)
    state.process(spark.createDataFrame([("A", "PM2.5", dt.datetime(2023, 3, 1, 4, 30), 50.0, 500)], SCHEMA), 1)
    state.compact()
    late = [("A", "PM2.5", dt.datetime(2023, 3, 1, 20, 30), 70.0, 700)]
    state.process(spark.createDataFrame(late, SCHEMA), 2)
    everything = first + [("A", "PM2.5", dt.datetime(2023, 3, 1, 4, 30), 50.0, 500)] + late
    expected = {key(r): r.roll24 for r in ex.enrich(spark.createDataFrame(everything, SCHEMA), 10.0, 8.0).collect()}
    got = {key(r): r.roll24 for r in state.enriched().collect()}
    assert got == pytest.approx(expected)
    # 31 current rows kept by compaction, plus the 10 rows batch 2 recomputed
    # (without compaction the log would hold 30 + 26 + 10 versions).
    assert state.out.read(OUT).count() == 31 + 10
