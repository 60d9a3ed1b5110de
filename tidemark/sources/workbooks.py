"""Spreadsheet workbooks (Office Open XML ``.xlsx``) as a Spark source.

Spark lists and reads the files of a folder with its ``binaryFile`` source,
and each task parses its workbooks with ``zipfile`` and ``xml.etree``, so
files are read in parallel and no spreadsheet library is needed. A sheet is
streamed row by row and emitted in batches, so memory stays bounded by one
file's compressed bytes and one batch.

The sheet's first row names the columns. Names are matched to a declared
schema ignoring case, surrounding spaces and the difference between spaces
and underscores; sheet columns the schema lacks are ignored and schema
columns the sheet lacks are NULL. Cells become the schema's types: text,
whole and decimal numbers, booleans, and dates or times from serial day
numbers (the 1900 date system, times rounded to the millisecond) or ISO
text. Empty cells, error cells and cells that do not convert are NULL.
Every row also carries the file it came from and its row number in the
sheet.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
EPOCH = dt.datetime(1899, 12, 30)  # day 0 of the 1900 date system, as spreadsheets count it
BATCH_ROWS = 50_000
SOURCE_COLUMNS = [T.StructField("source_file", T.StringType()), T.StructField("sheet_row", T.IntegerType())]

_REF = re.compile(r"([A-Z]+)")


def _tag(name: str) -> str:
    return f"{{{MAIN_NS}}}{name}"


def column_number(ref: str) -> int:
    """0-based column of a cell reference such as ``'AB12'``."""
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el: ET.Element) -> str:
    """Text of a string item: one <t>, or the <t> of every rich-text run."""
    return "".join(t.text or "" for t in el.iter(_tag("t")))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        data = z.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    return [_text(si) for si in ET.fromstring(data).findall(_tag("si"))]


def _sheet_path(z: zipfile.ZipFile, index: int) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = book.find(_tag("sheets")).findall(_tag("sheet"))
    rid = sheets[index].get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{PACKAGE_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError(f"sheet {index} has no part")


def _cell_value(c: ET.Element, shared: list[str]):
    kind = c.get("t", "n")
    v = c.find(_tag("v"))
    if kind == "inlineStr":
        is_ = c.find(_tag("is"))
        return _text(is_) if is_ is not None else None
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return v.text.strip() == "1"
    if kind == "e":
        return None
    if kind in ("str", "d"):
        return v.text
    return float(v.text)


def sheet_rows(data: bytes, sheet: int = 0) -> Iterator[tuple[int, dict[int, object]]]:
    """(row number, {column: value}) for every row of one sheet, streamed."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        with z.open(_sheet_path(z, sheet)) as f:
            row_tag, cell_tag = _tag("row"), _tag("c")
            auto = 0
            parents: list[ET.Element] = []
            for event, el in ET.iterparse(f, events=("start", "end")):
                if event == "start":
                    parents.append(el)
                    continue
                parents.pop()
                if el.tag != row_tag:
                    continue
                auto = int(el.get("r", auto + 1))
                cells = {}
                col = -1
                for c in el.findall(cell_tag):
                    ref = c.get("r")
                    col = column_number(ref) if ref else col + 1
                    value = _cell_value(c, shared)
                    if value is not None and value != "":
                        cells[col] = value
                yield auto, cells
                parents[-1].clear()  # rows that were read do not stay in memory


def normalize_name(name: str) -> str:
    return re.sub(r"[\s_]+", "_", str(name).strip().lower())


def _to_text(v) -> str | None:
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return str(v)


def _to_float(v) -> float | None:
    if isinstance(v, bool):
        return float(v)
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _to_int(v) -> int | None:
    f = _to_float(v)
    return int(f) if f is not None and f == f and float(f).is_integer() else None


def _to_datetime(v) -> dt.datetime | None:
    if isinstance(v, float):
        ms = round(v * 86_400_000)
        return EPOCH + dt.timedelta(milliseconds=ms)
    if isinstance(v, str):
        try:
            return dt.datetime.fromisoformat(v.strip().replace("T", " "))
        except ValueError:
            return None
    return None


def _to_date(v) -> dt.date | None:
    if isinstance(v, float):
        return (EPOCH + dt.timedelta(days=int(v // 1))).date()
    d = _to_datetime(v)
    return d.date() if d is not None else None


def _to_bool(v) -> bool | None:
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v != 0
    if isinstance(v, str) and v.strip().lower() in ("true", "false", "yes", "no", "1", "0"):
        return v.strip().lower() in ("true", "yes", "1")
    return None


def _converter(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return _to_text
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return _to_int
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return _to_float
    if isinstance(dtype, T.DateType):
        return _to_date
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return _to_datetime
    if isinstance(dtype, T.BooleanType):
        return _to_bool
    raise TypeError(f"workbook cells cannot become {dtype.simpleString()}")


def _pandas_column(values: list, dtype: T.DataType) -> pd.Series:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return pd.Series(values, dtype="Int64")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return pd.Series(values, dtype="float64")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return pd.Series(pd.to_datetime(pd.Series(values, dtype="object")), dtype="datetime64[us]")
    if isinstance(dtype, T.BooleanType):
        return pd.Series(values, dtype="boolean")
    return pd.Series(values, dtype="object")


def parse_workbook(data: bytes, path: str, schema: T.StructType, sheet: int = 0, batch_rows: int = BATCH_ROWS) -> Iterator[pd.DataFrame]:
    """Rows of one workbook as pandas batches with ``schema``'s columns plus
    ``source_file`` and ``sheet_row``."""
    fields = list(schema.fields)
    converters = [_converter(f.dataType) for f in fields]
    wanted = {normalize_name(f.name): i for i, f in enumerate(fields)}
    positions: dict[int, int] | None = None
    batch: list[list] = []

    def frame(rows: list[list]) -> pd.DataFrame:
        cols = list(zip(*rows)) if rows else [[] for _ in range(len(fields) + 2)]
        data_ = {f.name: _pandas_column(list(cols[i]), f.dataType) for i, f in enumerate(fields)}
        data_["source_file"] = pd.Series(list(cols[len(fields)]), dtype="object")
        data_["sheet_row"] = pd.Series(list(cols[len(fields) + 1]), dtype="Int32")
        return pd.DataFrame(data_)

    for number, cells in sheet_rows(data, sheet):
        if positions is None:
            if not cells:
                continue
            positions = {}
            for col, name in cells.items():
                i = wanted.get(normalize_name(_to_text(name)))
                if i is not None and i not in positions.values():
                    positions[col] = i
            continue
        if not cells:
            continue
        row = [None] * len(fields)
        for col, i in positions.items():
            if col in cells:
                row[i] = converters[i](cells[col])
        batch.append([*row, path, number])
        if len(batch) >= batch_rows:
            yield frame(batch)
            batch = []
    if batch:
        yield frame(batch)


def read_workbooks(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sheet: int = 0,
    glob: str = "*.xlsx",
    recursive: bool = True,
) -> DataFrame:
    """Every workbook under ``path`` (first sheet by default) as one table
    with ``schema``'s columns, ``source_file`` and ``sheet_row``."""
    out_schema = T.StructType([*schema.fields, *SOURCE_COLUMNS])
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select("path", "content")
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                yield from parse_workbook(bytes(content), file_path, schema, sheet)

    return files.mapInPandas(parse, out_schema)

