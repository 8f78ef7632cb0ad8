"""The workbook decoder on small workbooks built here by hand (made-up rows)."""

from __future__ import annotations

import datetime as dt
import zipfile

import pyarrow as pa

from normflat.sources.xlsx import _decoder, decode_workbook, read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build(path, sheet_rows: str, shared: list[str], date1904: bool = False, active: int = 1) -> None:
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    sst += "<si><r><t>Rich </t></r><r><rPr><b/></rPr><t>text</t></r><rPh><t>phonetic</t></rPh></si>"
    files = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": (
            f'<?xml version="1.0"?><workbook {MAIN} {REL}><workbookPr date1904="{int(date1904)}"/>'
            f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>'
            '<sheet name="Cover" sheetId="1" r:id="rId1"/><sheet name="Data" sheetId="2" r:id="rId2"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            f'<?xml version="1.0"?><Relationships xmlns="{PKG}">'
            f'<Relationship Id="rId1" Type="{DOC}/worksheet" Target="worksheets/cover.xml"/>'
            f'<Relationship Id="rId2" Type="{DOC}/worksheet" Target="worksheets/data.xml"/></Relationships>'),
        "xl/styles.xml": (
            f'<?xml version="1.0"?><styleSheet {MAIN}><numFmts count="1"><numFmt numFmtId="164" formatCode="d/m/yyyy"/>'
            '</numFmts><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs></styleSheet>'),
        "xl/sharedStrings.xml": f'<?xml version="1.0"?><sst {MAIN}>{sst}</sst>',
        "xl/worksheets/cover.xml": (f'<?xml version="1.0"?><worksheet {MAIN}><sheetData><row r="5">'
                                    '<c r="A5" t="inlineStr"><is><t>wrong sheet</t></is></c></row></sheetData></worksheet>'),
        "xl/worksheets/data.xml": f'<?xml version="1.0"?><worksheet {MAIN}><sheetData>{sheet_rows}</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)


ROWS = (
    '<row r="1"><c r="A1" t="inlineStr"><is><t>Header</t></is></c></row>'
    '<row r="5"><c r="A5" t="s"><v>0</v></c><c r="C5" t="inlineStr"><is><t xml:space="preserve"> Ada\tLind </t></is></c>'
    '<c r="H5" s="1"><v>10000</v></c><c r="I5" t="str"><f>IF(1,"Y","N")</f><v>Y</v></c>'
    '<c r="J5" t="s"><v>1</v></c></row>'
    '<row r="6"></row>'
    '<row r="7"><c r="A7" t="s"><v>2</v></c><c r="H7" t="inlineStr"><is><t>1/2/1927</t></is></c>'
    '<c r="I7" s="2"><v>1.5</v></c><c r="K7" t="inlineStr"><is><t>beyond J</t></is></c></row>'
    '<row r="8"><c r="K8" t="inlineStr"><is><t>only beyond J</t></is></c></row>'
)
SHARED = ["Aster", "2021: 1_x000D_\n2022: 2", "Borealis"]


def test_decode_active_sheet_from_row_five(tmp_path):
    path = tmp_path / "a.xlsx"
    build(path, ROWS, SHARED)
    rows = list(decode_workbook(path.read_bytes()))
    assert [r for r, _, _ in rows] == [5, 7]
    r5, r7 = rows[0][1], rows[1][1]
    assert r5[0] == "Aster" and r5[1] is None and r5[2] == " Ada\tLind "
    assert r5[7] is None and rows[0][2] == dt.date(1927, 5, 18)
    assert r5[8] == "Y" and r5[9] == "2021: 1\r\n2022: 2"
    assert r7[0] == "Borealis" and r7[7] == "1/2/1927" and rows[1][2] is None and r7[8] == "1.5"


def test_1904_dates_and_rich_text(tmp_path):
    path = tmp_path / "b.xlsx"
    build(path, '<row r="5"><c r="A5" t="s"><v>3</v></c><c r="H5" s="1"><v>0</v></c></row>', SHARED, date1904=True)
    ((r, cells, date),) = list(decode_workbook(path.read_bytes()))
    assert cells[0] == "Rich text" and date == dt.date(1904, 1, 1)


def test_scan_many_workbooks(spark, tmp_path):
    for day, name in [("2024-05-13", "a"), ("2024-05-14", "b")]:
        (tmp_path / "intake" / day).mkdir(parents=True)
        build(tmp_path / "intake" / day / f"{name}.xlsx", ROWS, SHARED)
    df = read_workbooks(spark, str(tmp_path))
    got = sorted((r["src_file"], r["src_row"], r["brand"], r["foundation_date"]) for r in df.collect())
    assert got == [
        ("intake/2024-05-13/a.xlsx", 5, "Aster", dt.date(1927, 5, 18)),
        ("intake/2024-05-13/a.xlsx", 7, "Borealis", None),
        ("intake/2024-05-14/b.xlsx", 5, "Aster", dt.date(1927, 5, 18)),
        ("intake/2024-05-14/b.xlsx", 7, "Borealis", None),
    ]


def test_a_large_workbook_comes_in_several_batches(tmp_path):
    rows = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c></row>' for r in range(1, 12_006))
    build(tmp_path / "large.xlsx", rows, [])
    files = pa.RecordBatch.from_pydict({"path": ["/in/large.xlsx"], "content": [(tmp_path / "large.xlsx").read_bytes()]})
    batches = list(_decoder("/in", 5)(iter([files])))
    assert [b.num_rows for b in batches] == [5000, 5000, 2001]
    assert [r for b in batches for r in b.column("src_row").to_pylist()] == list(range(5, 12_006))
    assert batches[2].column("brand")[0].as_py() == "10005" and batches[2].column("src_file")[0].as_py() == "large.xlsx"
