"""Write table rows as workbooks (.xlsx), in parallel.

Every task writes the workbooks of its own rows, a bounded number of rows each. A
workbook appears under its name only when it is complete, and a repeated task writes the
same workbooks again, so a lost executor leaves neither half a file nor a second copy.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from normflat.session import local_path
from normflat.sources.xlsx import MAIN_NS, PKG_REL_NS, REL_NS

WORKBOOK_ROWS = 5000

# Characters that XML cannot hold or changes on reading, and text that looks like an escape.
_ESCAPED = re.compile("[^\t\n\x20-\uFFFD\U00010000-\U0010FFFF]|_(?=x[0-9A-Fa-f]{4}_)")

_TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_PARTS = {
    "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                           '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                           f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPES}.sheet.main+xml"/>'
                           f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_TYPES}.worksheet+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" Type="{REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets><sheet name="Makers" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" Type="{REL_NS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
}


def escape_text(text: str) -> str:
    """Text of a cell as XML, with ``_xHHHH_`` for what XML cannot hold."""
    return escape(_ESCAPED.sub(lambda m: f"_x{ord(m[0]):04X}_", text))


def _row(number: int, cells: Sequence[str | None]) -> str:
    texts = [f'<c r="{chr(65 + k)}{number}" t="inlineStr"><is><t xml:space="preserve">{escape_text(v)}</t></is></c>'
             for k, v in enumerate(cells) if v is not None]
    return f'<row r="{number}">{"".join(texts)}</row>'


def encode_workbook(header: Sequence[str], rows: Sequence[Sequence[str | None]], first_row: int = 5) -> bytes:
    """A workbook of one sheet: ``header`` above ``first_row``, then the rows.

    A null leaves its cell out; an empty text is a cell without characters.
    """
    lines = [_row(first_row - 1, header), *(_row(first_row + k, cells) for k, cells in enumerate(rows))]
    sheet = f'<worksheet xmlns="{MAIN_NS}"><sheetData>{"".join(lines)}</sheetData></worksheet>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in {**_PARTS, "xl/worksheets/sheet1.xml": sheet}.items():
            z.writestr(name, f'<?xml version="1.0" encoding="UTF-8"?>{text}')
    return out.getvalue()


def write_workbooks(rows: DataFrame, key: str, cells: list[str], folder: str, workbook_rows: int = WORKBOOK_ROWS) -> int:
    """Write ``cells`` of all rows to workbooks in ``folder``, ordered by ``key``; returns how many there are.

    ``key`` is a whole number that no two rows share. Each workbook is named for its
    first key. ``folder`` may be on any storage that Arrow and Spark both reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", local_path(folder)))
        files.create_dir(base, recursive=True)
        for batch in batches:
            for at in range(0, batch.num_rows, workbook_rows):
                part = batch.slice(at, workbook_rows)
                content = encode_workbook(cells, list(zip(*(c.to_pylist() for c in part.columns[1:]))))
                name = f"{base}/from-{part.column(0)[0].as_py()}"
                unfinished = f"{name}.{uuid.uuid4().hex}"
                with files.open_output_stream(unfinished) as out:
                    out.write(content)
                files.move(unfinished, f"{name}.xlsx")
                yield pa.RecordBatch.from_pydict({"rows": pa.array([part.num_rows], pa.int64())})

    ordered = rows.select(key, *cells).repartition(key).sortWithinPartitions(key)
    return ordered.mapInArrow(write, "rows long").count()
