"""Distributed scan of intake workbooks (.xlsx) into raw sheet rows.

Workbooks are read with Spark's ``binaryFile`` source, so listing, splitting
into tasks and retrying lost tasks are Spark's; each workbook is decoded on
an executor inside ``mapInArrow`` with the standard library's ``zipfile``
and a streaming XML parser. A task holds one workbook's bytes at a time and
never the whole sheet as a tree, so scale comes from many workbooks in
parallel.

Decoding follows the file format: the active sheet is found through the
workbook's view and relationships; cells may hold shared strings, inline
strings (rich text runs are joined), cached formula results, numbers or
booleans; numbers styled as dates become dates (1900 and 1904 epochs);
``_xHHHH_`` escapes are decoded. Sheet rows before ``first_row`` (headers)
and wholly empty rows are skipped.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normflat.sources.tables import SHEET_CELLS

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

SHEET_SCAN = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("src_row", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in SHEET_CELLS[:8]],
    T.StructField("foundation_date", T.DateType()),
    *[T.StructField(c, T.StringType()) for c in SHEET_CELLS[8:]],
])

DATE_COLUMN = "foundation"

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes of spreadsheet strings."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``C7``."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n - 1


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", code, re.IGNORECASE))


def _text_of(elem) -> str:
    """Text of a string item: its ``t`` children or rich-text runs, phonetic runs left out."""
    parts = []
    for child in elem:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            t = child.find(_q("t"))
            if t is not None:
                parts.append(t.text or "")
    return unescape("".join(parts))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, elem in ET.iterparse(z.open("xl/sharedStrings.xml"), events=("end",)):
        if elem.tag == _q("si"):
            out.append(_text_of(elem))
            elem.clear()
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell formats that display dates."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = root.find(_q("numFmts"))
    if fmts is not None:
        for f in fmts.findall(_q("numFmt")):
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    out = set()
    xfs = root.find(_q("cellXfs"))
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(_q("xf"))):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                out.add(i)
    return out


def _active_sheet(z: zipfile.ZipFile) -> tuple[str, bool]:
    """Zip path of the active worksheet and whether the 1904 date system is used."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find(_q("workbookPr"))
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    view = wb.find(f"{_q('bookViews')}/{_q('workbookView')}")
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheets = wb.findall(f"{_q('sheets')}/{_q('sheet')}")
    rid = sheets[min(active, len(sheets) - 1)].get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall(f"{{{PKG_REL_NS}}}Relationship") if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    return path, date1904


def serial_to_date(serial: float, date1904: bool) -> dt.date:
    """Spreadsheet day number to a date (1900 system counts the phantom 1900-02-29)."""
    base = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
    return base + dt.timedelta(days=int(serial))


def decode_workbook(content: bytes, first_row: int = 5, width: int = 10,
                    date_col: int = 7) -> Iterator[tuple[int, list, dt.date | None]]:
    """Yield ``(sheet_row, cells, date)`` for each non-empty row from ``first_row`` on.

    ``cells`` are the texts of the first ``width`` columns (None when empty);
    a date-styled number in column ``date_col`` is returned as ``date``
    instead of text.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    sheet_path, date1904 = _active_sheet(z)
    shared = _shared_strings(z)
    date_styles = _date_styles(z)
    rows = None
    for event, elem in ET.iterparse(z.open(sheet_path), events=("start", "end")):
        if elem.tag == _q("sheetData"):
            rows = elem
        if event == "start" or elem.tag != _q("row"):
            continue
        rows.clear()  # forgets the rows before; this one is still held by ``elem``
        r = int(elem.get("r"))
        if r < first_row:
            continue
        cells: list = [None] * width
        date = None
        for pos, c in enumerate(elem.findall(_q("c"))):
            ref = c.get("r")
            col = column_index(ref) if ref else pos
            if col >= width:
                continue
            kind = c.get("t", "n")
            v = c.find(_q("v"))
            vt = v.text if v is not None else None
            if kind == "s":
                value = shared[int(vt)] if vt is not None else None
            elif kind == "inlineStr":
                is_ = c.find(_q("is"))
                value = _text_of(is_) if is_ is not None else None
            elif kind == "str":
                value = unescape(vt) if vt is not None else None
            elif kind == "b":
                value = None if vt is None else ("TRUE" if vt == "1" else "FALSE")
            elif kind == "d":
                if col == date_col and vt:
                    date = dt.date.fromisoformat(vt[:10])
                    value = None
                else:
                    value = vt
            elif kind == "e":
                value = vt
            else:
                if vt is not None and int(c.get("s", "0")) in date_styles and col == date_col:
                    date = serial_to_date(float(vt), date1904)
                    value = None
                else:
                    value = vt
            cells[col] = value
        if date is None and all(x is None for x in cells):
            continue
        yield r, cells, date


#: Rows of a workbook that are handed on at once, while the rest is still being parsed.
BATCH_ROWS = 5000


def _strip_scheme(p: str) -> str:
    return re.sub(r"^file:(//)?", "", p)


def _decoder(root: str, first_row: int):
    root_path = _strip_scheme(root).rstrip("/")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                full = _strip_scheme(path)
                rel = full[len(root_path) + 1:] if full.startswith(root_path + "/") else full
                for rows in batched(decode_workbook(content, first_row), BATCH_ROWS):
                    cols = {"src_file": [rel] * len(rows), "src_row": [r for r, _, _ in rows], "foundation_date": [date for _, _, date in rows]}
                    cols |= {c: [cells[i] for _, cells, _ in rows] for i, c in enumerate(SHEET_CELLS)}
                    yield pa.RecordBatch.from_pydict({n: cols[n] for n in SHEET_SCAN.names}, schema=_ARROW_SCHEMA)

    return decode


_ARROW_SCHEMA = pa.schema(
    [("src_file", pa.string()), ("src_row", pa.int64())]
    + [(c, pa.string()) for c in SHEET_CELLS[:8]]
    + [("foundation_date", pa.date32())]
    + [(c, pa.string()) for c in SHEET_CELLS[8:]]
)


def read_workbooks(spark: SparkSession, root: str, first_row: int = 5) -> DataFrame:
    """Raw sheet rows of every ``.xlsx`` workbook under ``root``.

    ``src_file`` is the workbook path relative to ``root``; ``src_row`` the
    sheet row number. Cells come back as text exactly as stored; a date cell
    in column H comes back in ``foundation_date``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )
    out = files.mapInArrow(_decoder(root, first_row), SHEET_SCAN)
    return out.select(*[F.col(f.name) for f in SHEET_SCAN.fields])
