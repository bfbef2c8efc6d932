"""Workbook (XLSX) uploads: the first sheet of each file as typed readings.

A workbook is a zip of XML parts. The only per-file Python is in ``_cells``:
it opens the zip, follows the workbook's own sheet listing to the first
sheet's part, and streams that sheet's cells and the shared-string table as
rows, in batches of fixed size. Resolving shared strings, naming columns from
row 1, guessing roles, pairing date and time cells, voting the time format and
pivoting cells into readings are Spark joins and aggregates. One file is one
task, as a zip cannot be split.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift.functions.columns import finite_or_null, null_token_to_null, parse_number
from airsift.session import materialize
from airsift.sources.uploads import ROLE_PATTERNS, combined_time, guess_role, parsed_times

CELL_SCHEMA = "path string, kind string, row_no int, col_no int, cell_type string, text string"

_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_REF = re.compile(r"([A-Z]+)([0-9]+)")

# Days from the spreadsheet epoch (1899-12-30) to 1970-01-01.
EPOCH_OFFSET_DAYS = 25569

# Cells and strings handed to Spark together.
BATCH_ROWS = 20_000

# Ship the cell reader to Python workers by value, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet_part(z: zipfile.ZipFile) -> tuple[str, str | None]:
    """The zip path of the first sheet in workbook order, and of the shared strings if any."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = next(el for el in wb.iter() if _local(el.tag) == "sheet")
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target, strings = None, None
    for rel in rels.iter():
        if _local(rel.tag) != "Relationship":
            continue
        t = rel.get("Target", "")
        part = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        if rel.get("Id") == rid:
            target = part
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings = part
    if strings is None and "xl/sharedStrings.xml" in z.namelist():
        strings = "xl/sharedStrings.xml"
    return target, strings


def _text_of(el) -> str:
    """Text of a string item or inline string: its <t> runs, phonetic runs excluded."""
    if _local(el.tag) == "t":
        return el.text or ""
    return "".join(_text_of(child) for child in el if _local(child.tag) != "rPh")


def _elements(part, name: str, parent: str) -> Iterator[ET.Element]:
    """The elements called ``name`` in ``parent``; each is forgotten once the next is asked for."""
    holder = None
    for event, el in ET.iterparse(part, events=("start", "end")):
        if event == "start" and _local(el.tag) == parent:
            holder = el
        elif event == "end" and _local(el.tag) == name and holder is not None:
            yield el
            holder.clear()


def _file_rows(path: str, content: bytes) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        sheet, strings = _first_sheet_part(z)
        if strings:
            with z.open(strings) as fh:
                for idx, el in enumerate(_elements(fh, "si", "sst")):
                    yield (path, "string", idx, None, None, _text_of(el))
        with z.open(sheet) as fh:
            for row in _elements(fh, "row", "sheetData"):
                for el in row:
                    m = _REF.match(el.get("r", ""))
                    if not m:
                        continue
                    ctype = el.get("t", "n")
                    if ctype == "inlineStr":
                        text = _text_of(el)
                    else:
                        v = next((c for c in el if _local(c.tag) == "v"), None)
                        text = v.text if v is not None else None
                    yield (path, "cell", int(m.group(2)), _col_number(m.group(1)), ctype, text)


def _sound_rows(path: str, content: bytes) -> Iterator[tuple]:
    """The file's rows; if it breaks off, one more that says why."""
    try:
        yield from _file_rows(path, content)
    except Exception as error:  # a damaged file fails in many ways, and must not stop the others
        yield (path, "unreadable", None, None, None, f"{type(error).__name__}: {error}")


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["path", "kind", "row_no", "col_no", "cell_type", "text"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = _sound_rows(path, bytes(content))
            while chunk := list(itertools.islice(rows, BATCH_ROWS)):
                yield pd.DataFrame(chunk, columns=cols).astype({"row_no": "Int32", "col_no": "Int32"})


def workbook_parts(workbooks: DataFrame) -> DataFrame:
    """Strings and first-sheet cells of all workbooks, or why one cannot be read.

    Files are spread over tasks, opened once and their parts written as a table.
    """
    spread = workbooks.select("path", "content").repartition("path")
    return materialize(spread.mapInPandas(_cells, CELL_SCHEMA), "workbook_parts")


def unreadable_workbooks(parts: DataFrame) -> DataFrame:
    """(path, error) of the workbooks that could not be read."""
    return parts.where(F.col("kind") == "unreadable").select("path", F.col("text").alias("error"))


def _resolved_cells(raw: DataFrame) -> DataFrame:
    """Cells with shared strings resolved: path, row_no, col_no, text, numeric.

    What was read of a workbook before it broke off is left out.
    """
    raw = raw.join(unreadable_workbooks(raw), "path", "left_anti")
    strings = raw.where(F.col("kind") == "string").select("path", F.col("row_no").alias("_idx"), F.col("text").alias("_s"))
    cells = raw.where(F.col("kind") == "cell")
    shared = F.col("cell_type") == "s"
    cells = cells.withColumn("_idx", F.when(shared, F.col("text").try_cast("int")))
    joined = cells.join(strings, ["path", "_idx"], "left")
    return joined.select(
        "path",
        "row_no",
        "col_no",
        F.when(shared, F.col("_s")).otherwise(F.col("text")).alias("text"),
        F.col("cell_type").isin("n").alias("numeric"),
    )


def _guessed_columns(cells: DataFrame) -> DataFrame:
    """Per workbook, the numbers of the columns that play each role, guessed from the names in row 1.

    ``_day`` and ``_clock`` are the last columns named just "date" and "time", in any case.
    """
    header = cells.where(F.col("row_no") == 1).groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("col_no", F.coalesce("text", F.lit("")).alias("name")))).alias("_h")
    )
    roles = header.withColumn("columns", F.transform("_h", lambda h: h["name"]))
    for role, patterns in ROLE_PATTERNS.items():
        at = F.array_position(F.col("columns"), guess_role(F.col("columns"), patterns)).cast("int")
        roles = roles.withColumn(f"_{role}", F.try_element_at(F.col("_h"), at)["col_no"])
    for role, name in (("day", "date"), ("clock", "time")):
        named = F.filter("_h", lambda h: F.lower(h["name"]) == name)
        roles = roles.withColumn(f"_{role}", F.try_element_at(named, F.lit(-1))["col_no"])
    return roles.drop("_h", "columns")


def _day_text(number: Column) -> Column:
    """The date that a day number stands for."""
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), (F.floor(number) - EPOCH_OFFSET_DAYS).cast("int")), "yyyy-MM-dd")


def _clock_text(number: Column) -> Column:
    """The time of day that a fraction of a day stands for, to the second."""
    seconds = F.round(number * 86_400).cast("long")
    return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)


def workbook_readings(parts: DataFrame, header: bool = True) -> DataFrame:
    """Typed readings from ``workbook_parts``: path, row_no, site, parameter, ts, value.

    Row 1 names the columns and roles are guessed from those names. Without a
    ``header``, row 1 is data and columns A to D are site, parameter, time and value.

    If a sheet has a column named date and one named time, each row's pair of
    cells is read as one text, and tried in the known formats, month-first before day-first. If
    more than half of the sheet's rows then have a time, that is ``ts``. Otherwise it is the time column's: a numeric
    cell counts days since 1899-12-30 (UTC), rounded to the millisecond; text
    uses the format that parses more than half of the column's text
    cells, the first such in the known order. Rows without a parsable time
    are dropped.
    """
    cells = _resolved_cells(parts)
    if header:
        data = cells.where(F.col("row_no") > 1).join(_guessed_columns(cells), "path")
    else:
        data = cells.withColumns({f"_{role}": F.lit(at) for at, role in enumerate(ROLE_PATTERNS, start=1)})
        data = data.withColumns({"_day": F.lit(None).cast("int"), "_clock": F.lit(None).cast("int")})
    text = null_token_to_null(F.col("text"))
    number = F.when(F.col("numeric"), F.col("text").try_cast("double"))

    def pick(role: str, c: Column) -> Column:
        return F.max(F.when(F.col("col_no") == F.col(f"_{role}"), c))

    def read(number_text: Column) -> Column:
        return F.when(F.col("numeric"), number_text).otherwise(F.trim(text))

    rows = data.groupBy("path", "row_no").agg(
        pick("site", text).alias("site"),
        pick("parameter", text).alias("parameter"),
        pick("time", number).alias("_tnum"),
        pick("time", F.when(~F.col("numeric"), text)).alias("_ttext"),
        pick("time", F.when(~F.col("numeric"), F.col("text"))).alias("_traw"),
        pick("value", finite_or_null(number)).alias("_vnum"),
        pick("value", F.when(~F.col("numeric"), parse_number(text))).alias("_vtext"),
        F.max(F.col("_day").isNotNull() & F.col("_clock").isNotNull()).alias("_paired"),
        pick("day", read(_day_text(number))).alias("_day"),
        pick("clock", read(_clock_text(number))).alias("_clock"),
    )
    pair = F.when(F.col("_paired"), F.concat(F.coalesce("_day", F.lit("nan")), F.lit(" "), F.coalesce("_clock", F.lit("nan"))))
    rows = (
        rows.withColumn("_pair", pair)
        .withColumns({"_pair_times": parsed_times(F.col("_pair")), "_times": parsed_times(F.col("_ttext"))})
        .withColumn("_pair_ts", combined_time(F.col("_pair_times")))
    )
    vote = rows.groupBy("path").agg(
        (2 * F.count("_pair_ts") > F.count(F.lit(1))).alias("_combined"), F.count("_traw").alias("_n"),
        *[F.count(F.col("_times")[k]).alias(f"_k{k}") for k in range(10)],
    )
    most = F.array(*[2 * F.col(f"_k{k}") > F.col("_n") for k in range(10)])
    vote = vote.select("path", "_combined", F.array_position(most, F.lit(True)).cast("int").alias("_fmt"))
    serial = F.timestamp_millis(
        F.round((F.col("_tnum") - F.lit(float(EPOCH_OFFSET_DAYS))) * F.lit(86_400_000.0)).cast("long")
    )
    from_text = F.when(F.col("_fmt") > 0, F.try_element_at(F.col("_times"), F.col("_fmt")))
    ts = F.when(F.col("_combined"), F.col("_pair_ts")).when(F.col("_tnum").isNotNull(), serial).otherwise(from_text)
    out = rows.join(vote, "path").select(
        "path",
        F.col("row_no").cast("int"),
        F.coalesce("site", F.lit("nan")).alias("site"),
        F.coalesce("parameter", F.lit("nan")).alias("parameter"),
        ts.alias("ts"),
        F.coalesce("_vnum", "_vtext").alias("value"),
    )
    return out.where(F.col("ts").isNotNull())
