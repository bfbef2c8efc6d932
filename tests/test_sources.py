"""Workbook loading, report datasets and the CSV export, checked by round trips."""

import csv
import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from airsift.plans import report
from airsift.session import compiled_methods
from airsift.sources.workbooks import unreadable_workbooks, workbook_parts, workbook_readings
from tests.conftest import data_dir

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def xlsx(sheet_rows, strings, notes_first_in_parts=True):
    """A minimal workbook whose first listed sheet lives in part sheet2.xml; cells are (ref, type, text)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="Data" sheetId="1" r:id="rId7"/>'
                   f'<sheet name="Notes" sheetId="2" r:id="rId8"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId8" Type="x/worksheet" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId7" Type="x/worksheet" Target="worksheets/sheet2.xml"/>'
                   '<Relationship Id="rId9" Type="x/sharedStrings" Target="sharedStrings.xml"/></Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" if "|" not in s else
                      "<si>" + "".join(f"<r><t>{p}</t></r>" for p in s.split("|")) + "</si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        rows = []
        for r, cells in sheet_rows:
            cs = []
            for ref, t, text in cells:
                if t == "inlineStr":
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>')
                elif t == "s":
                    cs.append(f'<c r="{ref}" t="s"><v>{text}</v></c>')
                else:
                    cs.append(f'<c r="{ref}"><v>{text}</v></c>')
            rows.append(f'<row r="{r}">{"".join(cs)}</row>')
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {NS}><sheetData>{''.join(rows)}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   f"<is><t>notes</t></is></c></row></sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_first_sheet_shared_strings_and_times(spark):
    # Made-up station readings for the test.
    strings = ["Sitename", "Parameter", "datetime", "value", "Site|One", "PM2.5", "NA", "not recorded"]
    rows = [
        (1, [("A1", "s", "0"), ("B1", "s", "1"), ("C1", "s", "2"), ("D1", "s", "3")]),
        (2, [("A2", "s", "4"), ("B2", "s", "5"), ("C2", "n", "45357.5"), ("D2", "n", "12.5")]),
        (3, [("A3", "s", "4"), ("B3", "s", "5"), ("C3", "inlineStr", "2024-03-08 06:00:00"), ("D3", "s", "6")]),
        (4, [("A4", "s", "4"), ("C4", "s", "7"), ("D4", "n", "1")]),
        (5, [("A5", "inlineStr", "Two"), ("B5", "s", "5"), ("C5", "n", "45358"), ("D5", "inlineStr", " 3.25 ")]),
        (6, [("A6", "s", "4"), ("B6", "s", "5"), ("C6", "inlineStr", "2024-03-08 07:00:00"), ("D6", "n", "2")]),
    ]
    wb = spark.createDataFrame(
        [("up/a.xlsx", xlsx(rows, strings))], "path string, content binary"
    )
    got = {r.row_no: r for r in workbook_readings(workbook_parts(wb)).collect()}
    assert sorted(got) == [2, 3, 5, 6]
    assert got[2].site == "SiteOne" and got[2].parameter == "PM2.5"
    assert got[2].ts == dt.datetime(1899, 12, 30) + dt.timedelta(days=45357.5) and got[2].value == 12.5
    assert got[3].ts == dt.datetime(2024, 3, 8, 6, 0) and got[3].value is None
    assert got[5].ts == dt.datetime(2024, 3, 7, 0, 0) and got[5].value == 3.25


def test_selection_report_writes_eleven_tables(spark):
    out = {r.table_name: r.rows for r in report.selection_report(spark, data_dir("sf0.001")).collect()}
    assert set(out) == {"Raw_Data", "Rolling_24h", "Exceedances_1h", "Exceedances_24h", "Stats_Overall",
                        "Stats_Hourly", "Stats_Daily", "Stats_Monthly", "Stats_Seasonal", "Exc_Summary", "Thresholds"}
    assert out["Raw_Data"] == out["Rolling_24h"] and out["Thresholds"] == 2
    assert out["Stats_Overall"] == out["Exc_Summary"]


def test_empty_selection_report_keeps_columns(spark):
    spec = report.SelectionSpec(parameter="no such parameter")
    out = {r.table_name: r.rows for r in report.selection_report(spark, data_dir("sf0.001"), spec).collect()}
    assert len(out) == 11 and out["Raw_Data"] == 0 and out["Thresholds"] == 2


def test_export_csv_round_trip(spark):
    folder = data_dir("sf0.001")
    rows = report.export_selection_csv(spark, folder).orderBy("row_no").collect()
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    sel = report.prepare(spark, folder).selection.orderBy("site", "ts", "seq").collect()
    assert len(sel) == len(rows)
    for r, s in zip(rows, sel):
        assert r.Sitename == s.site and r.datetime == s.ts.strftime("%Y-%m-%d %H:%M")
        assert (r.value is None and s.value is None) or float(r.value) == s.value
        assert r.value is None or r.value == repr(s.value)


@pytest.mark.parametrize("name,tasks", [("Quay, \"old\"", range(2, 99)), ("Quay\nold", range(1, 2))])  # made-up names
def test_one_export_file_is_read_by_many_tasks(spark, tmp_path, name, tasks):
    spark.range(5000).select(
        F.lit(name).alias("site"), F.lit("PM2.5").alias("parameter"), F.timestamp_seconds(F.col("id") * 60).alias("ts"),
        F.col("id").cast("double").alias("value"), F.col("id").alias("seq"),
    ).write.parquet(str(tmp_path / "readings.parquet"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536b")
    try:
        rows = report.export_selection_csv(spark, str(tmp_path), report.SelectionSpec(first="1970-01-01", last="1970-01-09"))
        assert rows.rdd.getNumPartitions() in tasks
        got = [(r.row_no, r.Sitename, float(r.value)) for r in rows.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == [(i + 1, name, float(i)) for i in range(5000)]


def test_method_size_is_limited_for_a_while_only(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with pytest.raises(KeyError), compiled_methods(spark):
        assert spark.conf.get(name) == "8000"
        raise KeyError
    assert spark.conf.get(name) == before != "8000"


def test_export_file_parses_with_csv_module(spark, tmp_path):
    folder = data_dir("sf0.001")
    df = report.export_frame(report.prepare(spark, folder).selection)
    out = report.write_single_csv(df, str(tmp_path / "export"))
    files = [p for p in (tmp_path / "export").iterdir() if p.suffix == ".csv"]
    assert len(files) == 1 and out
    with open(files[0], newline="") as fh:
        parsed = list(csv.reader(fh))
    assert parsed[0] == ["Sitename", "Parameter", "datetime", "value"]
    assert len(parsed) - 1 == df.count()


def test_export_keeps_the_order_of_many_parts(spark, tmp_path):
    n = 60_000
    rows = spark.range(n).selectExpr("format_string('%06d', id) Sitename", "if(id % 7 = 0, null, 'a, \"b\"') note").repartition(20).orderBy("Sitename")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report.write_single_csv(rows, str(tmp_path / "long"))
        report.write_single_csv(rows.limit(0), str(tmp_path / "none"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    with open(tmp_path / "long" / "rows.csv", newline="") as fh:
        assert list(csv.reader(fh)) == [["Sitename", "note"], *[[f"{k:06d}", "" if k % 7 == 0 else 'a, "b"'] for k in range(n)]]
    assert (tmp_path / "none" / "rows.csv").read_text() == "Sitename,note\n"


def logger_workbook(header, rows):
    """A workbook of text cells, but for numbers; made up for the test."""
    def cells(r, values):
        return (r, [(f"{'ABCDEF'[k]}{r}", "n" if isinstance(v, float) else "inlineStr", v) for k, v in enumerate(values) if v is not None])

    return xlsx([cells(r, values) for r, values in enumerate([header, *rows], start=1)], [])


def test_date_and_time_cells_are_paired_where_most_parse(spark):
    header = ["Monitor", "DATE", "TIME", "Variable", "Timestamp", "Value"]
    paired = [["A", 45358.0, 0.75, "NO2", "2030-01-01 00:00", 1.0], ["A", "07/03/2024 ", "14:00", "NO2", None, 2.0],
              ["A", "2024-03-08", 0.5, "NO2", None, "NA"], ["A", "TBD", 0.5, "NO2", "2030-01-01 00:00", 4.0]]
    shifts = [["B", 45358.0, "morning", "NO2", "2024-03-07 06:00:00", 5.0], ["B", 45359.0, 0.25, "NO2", "2024-03-08 06:00:00", 6.0]]
    files = spark.createDataFrame([("a", logger_workbook(header, paired)), ("b", logger_workbook(header, shifts))], "path string, content binary")
    got = {(r.path, r.row_no): (r.ts, r.value) for r in workbook_readings(workbook_parts(files)).collect()}
    assert got == {
        ("a", 2): (dt.datetime(2024, 3, 7, 18), 1.0), ("a", 3): (dt.datetime(2024, 7, 3, 14), 2.0), ("a", 4): (dt.datetime(2024, 3, 8, 12), None),
        ("b", 2): (dt.datetime(2024, 3, 7, 6), 5.0), ("b", 3): (dt.datetime(2024, 3, 8, 6), 6.0),
    }


def test_a_long_sheet_is_read_within_fixed_memory():
    import tracemalloc

    from airsift.sources import workbooks

    content = logger_workbook(["Site", "Value"], [["A", 1.5]] * 150_000)
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0]
    cells = sum(1 for _ in workbooks._file_rows("a", content))
    peak = tracemalloc.get_traced_memory()[1] - before
    tracemalloc.stop()
    assert cells == 300_002 and peak < 3_000_000


def test_a_workbook_that_breaks_off_loads_nothing(spark):
    whole = logger_workbook(["Site", "Parameter", "datetime", "value"], [["A", "NO2", 45358.0, 1.0]] * 3)
    broken = logger_workbook(["Site", "Parameter", "datetime", "value"], [["A", "NO2", 45358.0, 1.0]] * 3 + [["<", "NO2", 1.0, 1.0]])
    parts = workbook_parts(spark.createDataFrame([("a", whole), ("b", broken)], "path string, content binary"))
    assert [r.path for r in unreadable_workbooks(parts).collect()] == ["b"]
    assert {r.path for r in workbook_readings(parts).collect()} == {"a"}


def test_export_keeps_names_as_they_are(spark):
    # made-up station names for the test
    from airsift.session import new_output_dir
    from airsift.sources.report import write_single_csv

    names = ["Mast ", " Mast", 'a "b"', "c, d", "two\nlines"]
    rows = spark.createDataFrame([(n, "NO2", "2024-01-01 00:00", "1.5") for n in names], "Sitename string, Parameter string, datetime string, value string")
    out = write_single_csv(rows, new_output_dir(spark, "names"))
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(out)
    assert sorted(r.Sitename for r in back.collect()) == sorted(names)


def test_pivot_takes_any_station_name(spark):
    from airsift.operators.exceedance import exceedance_pivot

    counts = spark.createDataFrame([("St. Mary", "1h", "hour", "3", 3, 5)], "site string, flag string, period_kind string, period string, period_order int, exceedances long")
    got = {(r.flag, r.period): r for r in exceedance_pivot(counts, ["St. Mary", "a`b"]).where("period_kind = 'hour'").collect()}
    assert got["1h", "3"]["St. Mary"] == 5 and got["1h", "3"]["a`b"] == 0 and got["1h", "4"]["a`b"] is None


def test_damaged_workbooks_are_reported_and_stop_nothing(spark):
    # Made-up bytes that are no workbook.
    files = spark.createDataFrame([("a.xlsx", bytearray(b"PK damaged")), ("b.xlsx", bytearray())], "path string, content binary")
    parts = workbook_parts(files)
    assert sorted(r.path for r in unreadable_workbooks(parts).collect()) == ["a.xlsx", "b.xlsx"]
    assert workbook_readings(parts).count() == 0
