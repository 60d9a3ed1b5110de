"""The workbook source on a hand-built workbook with odd cells."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

from pyspark.sql import types as T

from tidemark.sources.workbooks import column_number, parse_workbook, read_workbooks, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"

# Made up for the test: a second sheet listed first in the relationships,
# shared strings with rich-text runs, an inline string, a boolean, an error
# cell, cells without references, an empty row, serial and ISO dates.
SHEET = f"""<worksheet xmlns="{MAIN}"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t> Event TS </t></is></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="str"><v>Ignored</v></c><c r="E1" t="s"><v>2</v></c></row>
<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><v>43466.75</v></c><c r="C2"><v>12</v></c><c r="E2" t="b"><v>1</v></c></row>
<row r="3"><c r="B3" t="str"><v>2019-02-03 04:05:06</v></c><c r="C3" t="e"><v>#N/A</v></c></row>
<row r="5"><c t="s"><v>4</v></c><c><v>43500</v></c><c t="str"><v>7</v></c></row>
<row r="6"></row>
<row r="7"><c r="A7" t="inlineStr"><is><t>Zürich &amp; Co</t></is></c><c r="C7"><v>2.5</v></c></row>
</sheetData></worksheet>"""
STRINGS = f"""<sst xmlns="{MAIN}"><si><t>event_name</t></si><si><t>Seats</t></si><si><t>Sold Out</t></si>
<si><r><t>Evening </t></r><r><t>Set</t></r></si><si><t>Matinee</t></si></sst>"""
BOOK = f"""<workbook xmlns="{MAIN}" xmlns:r="{DOC_REL}"><sheets>
<sheet name="Plan" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId1"/></sheets></workbook>"""
RELS = f"""<Relationships xmlns="{PKG_REL}">
<Relationship Id="rId1" Type="{DOC_REL}/worksheet" Target="worksheets/other.xml"/>
<Relationship Id="rId7" Type="{DOC_REL}/worksheet" Target="/xl/worksheets/plan.xml"/>
<Relationship Id="rId2" Type="{DOC_REL}/sharedStrings" Target="sharedStrings.xml"/></Relationships>"""
OTHER = f"""<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>"""

SCHEMA = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("seats", T.LongType()),
        T.StructField("sold_out", T.BooleanType()),
        T.StructField("missing", T.DoubleType()),
    ]
)


def _workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/plan.xml", SHEET)
        z.writestr("xl/worksheets/other.xml", OTHER)
        z.writestr("xl/sharedStrings.xml", STRINGS)
    return buf.getvalue()


EXPECTED = [
    ("Evening Set", dt.datetime(2019, 1, 1, 18, 0), 12, True, None, 2),
    (None, dt.datetime(2019, 2, 3, 4, 5, 6), None, None, None, 3),
    ("Matinee", dt.datetime(2019, 2, 4), 7, None, None, 5),
    ("Zürich & Co", None, None, None, None, 7),  # 2.5 is not a whole number of seats
]


def test_column_numbers():
    assert [column_number(r) for r in ("A1", "Z9", "AA10", "AZ1", "BA2")] == [0, 25, 26, 51, 52]


def test_parse_odd_cells():
    frames = list(parse_workbook(_workbook(), "plan.xlsx", SCHEMA, batch_rows=2))
    assert [len(f) for f in frames] == [2, 2]
    rows = []
    for f in frames:
        for r in f.itertuples(index=False):
            rows.append(
                (
                    r.event_name,
                    None if r.event_ts is None or str(r.event_ts) == "NaT" else r.event_ts.to_pydatetime(),
                    None if str(r.seats) == "<NA>" else int(r.seats),
                    None if str(r.sold_out) == "<NA>" else bool(r.sold_out),
                    r.missing if r.missing == r.missing else None,
                    int(r.sheet_row),
                )
            )
    assert rows == EXPECTED


def test_read_folder_of_workbooks(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"book{i}.xlsx").write_bytes(_workbook())
    (tmp_path / "notes.txt").write_text("not a workbook")
    df = read_workbooks(spark, str(tmp_path), SCHEMA)
    assert df.schema.fieldNames() == [*SCHEMA.fieldNames(), "source_file", "sheet_row"]
    got = sorted(
        (tuple(r[:5]) + (r.sheet_row,) for r in df.collect()),
        key=lambda r: (r[5], str(r[0])),
    )
    want = sorted([row for row in EXPECTED for _ in range(3)], key=lambda r: (r[5], str(r[0])))
    assert got == want
    assert df.select("source_file").distinct().count() == 3


def test_memory_does_not_grow_with_the_sheet():
    peaks = []
    for n in (2_000, 40_000):
        rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, n + 1))
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("xl/workbook.xml", BOOK)
            z.writestr("xl/_rels/workbook.xml.rels", RELS)
            z.writestr("xl/worksheets/plan.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
        data = buf.getvalue()
        tracemalloc.start()
        assert sum(1 for _ in sheet_rows(data)) == n
        peaks.append(tracemalloc.get_traced_memory()[1] - len(data))
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
