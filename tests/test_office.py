"""Office Open XML codecs on hand-written parts, round trips, broken files, and the Spark readers."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from campusflow.sinks.workbook import build_workbook, column_letters
from campusflow.sources import office as O
from campusflow.sources.ooxml import column_index, read_document_tables, read_workbook

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def zip_of(parts: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def handmade_workbook() -> bytes:
    """Two sheets in a non-default folder, shared and inline strings, sparse cells out of order."""
    return zip_of(
        {
            "_rels/.rels": f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Type="{REL}/officeDocument" Target="book/main.xml"/></Relationships>',
            "book/main.xml": f'<workbook {NS}><sheets><sheet name="09.02" sheetId="1" r:id="a"/><sheet name="说明" sheetId="2" r:id="b"/></sheets></workbook>',
            "book/_rels/main.xml.rels": f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Type="{REL}/worksheet" Target="s/one.xml"/><Relationship Id="b" Type="{REL}/worksheet" Target="/book/s/two.xml"/><Relationship Id="c" Type="{REL}/sharedStrings" Target="strings.xml"/></Relationships>',
            "book/strings.xml": f'<sst {NS}><si><t>用户名</t></si><si><r><t>教学</t></r><r><t>楼302</t></r></si><si><t>NA</t></si></sst>',
            "book/s/one.xml": f'<worksheet {NS}><sheetData>'
            '<row r="1"><c r="C1" t="inlineStr"><is><t>地点</t></is></c><c r="A1" t="s"><v>0</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2" t="s"><v>1</v></c><c r="E2"><v>9</v></c></row>'
            '<row r="3"><c r="B3"><v>1.5</v></c><c r="C3" t="inlineStr"><is><t></t></is></c></row>'
            "</sheetData></worksheet>",
            "book/s/two.xml": f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>',
        }
    )


def test_column_references():
    assert [column_index(r) for r in ["A1", "Z9", "AA3", "AB10"]] == [0, 25, 26, 27]
    assert [column_letters(i) for i in [0, 25, 26, 27, 701, 702]] == ["A", "Z", "AA", "AB", "ZZ", "AAA"]


def test_handmade_workbook():
    status, sheets = read_workbook(handmade_workbook())
    assert status == "loaded"
    name, header, rows = sheets[0]
    assert name == "09.02"
    assert header == ["用户名", None, "地点"]
    assert rows == [["NA", None, "教学楼302"], [None, "1.5", None]]
    status, sheets = read_workbook(handmade_workbook(), {"说明", "10.01"})
    assert [s[0] for s in sheets] == ["说明"] and sheets[0][1] == ["note"]


def test_round_trip():
    header = ["课程名称", "教学形式", "x"]
    rows = [["甲 <&> \"乙\"", "无", ""], ["第二行\n换行", None, "3"]]
    status, sheets = read_workbook(build_workbook("课表", header, rows))
    assert status == "loaded"
    assert sheets[0][0] == "课表" and sheets[0][1] == header
    assert sheets[0][2] == [["甲 <&> \"乙\"", "无", None], ["第二行\n换行", None, "3"]]


def test_statuses():
    header_only = build_workbook("Sheet1", ["a", "b"], [])
    no_workbook = zip_of({"hello.txt": "hi"})
    good = build_workbook("Sheet1", ["a"], [["1"]])
    broken = bytearray(good)
    i = broken.find(b"PK\x01\x02")
    crc_at = i + 16  # central directory CRC of the first member
    broken[crc_at] ^= 0xFF
    got = {
        "zero": read_workbook(b"")[0],
        "html": read_workbook(b"<html><body>not a workbook</body></html>")[0],
        "header_only": read_workbook(header_only)[0],
        "no_workbook": read_workbook(no_workbook)[0],
        "good": read_workbook(good)[0],
    }
    assert got == {"zero": "missing", "html": "corrupt", "header_only": "empty", "no_workbook": "error", "good": "loaded"}
    assert read_workbook(bytes(broken))[0] in ("corrupt", "error")


W = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'


def cell(text, span=None, vmerge=None):
    pr = ""
    if span or vmerge is not None:
        pr = "<w:tcPr>" + (f'<w:gridSpan w:val="{span}"/>' if span else "") + (
            "<w:vMerge/>" if vmerge == "continue" else ('<w:vMerge w:val="restart"/>' if vmerge else "")
        ) + "</w:tcPr>"
    paras = "".join(f"<w:p><w:r><w:t xml:space=\"preserve\">{t}</w:t></w:r></w:p>" for t in text.split("|"))
    return f"<w:tc>{pr}{paras}</w:tc>"


def handmade_document() -> bytes:
    nested = f"<w:tbl><w:tr>{cell('inner')}</w:tr></w:tbl>"
    table1 = (
        "<w:tbl>"
        f"<w:tr>{cell('日期')}{cell('内容')}{cell('地点')}</w:tr>"
        f"<w:tr>{cell('5月1日', vmerge='restart')}{cell('开班', span=2)}</w:tr>"
        f"<w:tr>{cell('', vmerge='continue')}{cell(' 第一段|第二段 ')}<w:tc><w:p><w:r><w:t>外</w:t></w:r></w:p>{nested}</w:tc></w:tr>"
        "</w:tbl>"
    )
    table2 = f"<w:tbl><w:tr>{cell('x')}</w:tr></w:tbl>"
    body = f"<w:document {W}><w:body><w:p/>{table1}<w:p/>{table2}</w:body></w:document>"
    return zip_of({"word/document.xml": body})


def test_handmade_document():
    tables = read_document_tables(handmade_document())
    assert len(tables) == 2
    assert tables[0] == [["日期", "内容", "地点"], ["5月1日", "开班", "开班"], ["5月1日", " 第一段\n第二段 ", "外"]]
    assert tables[1] == [["x"]]
    assert read_document_tables(b"not a zip") is None
    assert read_document_tables(zip_of({"a.txt": "x"})) is None


FILES = "path string, modified timestamp, length long, content binary"


def landed(spark, files):
    t = dt.datetime(2024, 9, 2)
    return spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, c in files], FILES)


def test_spark_audit_rows_and_listing(spark):
    files = landed(
        spark,
        [
            ("l/sys/a.xlsx", build_workbook("Sheet1", ["序号", "用户名"], [["1", "ann"], ["2", None]])),
            ("l/sys/_tmp_b.xlsx", build_workbook("Sheet1", ["序号", "用户名"], [])),
            ("l/sys/c.xlsx", b""),
            ("l/sys/d.XLSX", build_workbook("Sheet1", ["x"], [["1"]])),
            ("l/sys/sub/e.xlsx", b"<html/>"),
        ],
    )
    listing = sorted(r.name for r in O.list_files(files, "l/sys", "xlsx").collect())
    assert listing == ["_tmp_b.xlsx", "a.xlsx", "c.xlsx"]
    decoded = O.decode_workbooks(files.where(O.ends_with(files.path, "xlsx")))
    audit = {r.path: (r.status, r.n_rows) for r in O.workbook_audit(decoded).collect()}
    assert audit == {
        "l/sys/a.xlsx": ("loaded", 2),
        "l/sys/_tmp_b.xlsx": ("empty", None),
        "l/sys/c.xlsx": ("missing", None),
        "l/sys/sub/e.xlsx": ("corrupt", None),
    }
    rows = O.workbook_rows(decoded).orderBy("row_no").collect()
    assert [(r.row_no, r.cells) for r in rows] == [(1, ["1", "ann"]), (2, ["2", None])]
    with pytest.raises(FileNotFoundError):
        O.list_files(files, "l/sys", "docx")


def test_spark_decoders_agree_with_direct_decoding(spark, sf001):
    """Brute force: decode every landed file in plain Python and compare with the Spark job."""
    from campusflow.plans import office as P
    from campusflow.sources.tables import read_table

    files = read_table(spark, sf001, "office_files").collect()
    want_audit, want_rows = {}, set()
    for f in files:
        if f.path.endswith(".xlsx"):
            status, sheets = read_workbook(bytes(f.content))
            want_audit[f.path] = status
            if status == "loaded":
                for i, r in enumerate(sheets[0][2], start=1):
                    want_rows.add((f.path, i, tuple(r)))
    got_audit = {r.path: r.status for r in P.workbook_file_audit(spark, sf001).collect()}
    assert got_audit == want_audit
    got_rows = {(r.path, r.row_no, tuple(r.cells)) for r in P.workbook_sheet_rows(spark, sf001).collect()}
    assert got_rows == want_rows
    want_docs = set()
    for f in files:
        if f.path.endswith(".docx"):
            for t, rows in enumerate(read_document_tables(bytes(f.content)) or [], start=1):
                for r, cells in enumerate(rows, start=1):
                    want_docs.add((f.path, t, r, tuple(c.strip() for c in cells)))
    got_docs = {(r.doc, r.table_no, r.row_no, tuple(r.cells)) for r in P.doc_table_rows(spark, sf001).collect()}
    assert got_docs == want_docs


def test_dated_sheets(spark):
    book = handmade_workbook()
    files = landed(spark, [("l/p01/duty/batch002/w.xlsx", book), ("l/p01/duty/batch002/bad.xlsx", b"x")])
    days = [dt.date(2024, 9, 2), dt.date(2024, 9, 3)]
    decoded = O.decode_workbooks(files, O.sheet_names(days))
    rows = O.dated_rows(decoded, days).collect()
    assert [(r.path, r.day, r.row_no, r.location) for r in rows] == [
        ("l/p01/duty/batch002/w.xlsx", dt.date(2024, 9, 2), 1, None),
        ("l/p01/duty/batch002/w.xlsx", dt.date(2024, 9, 2), 2, None),
    ]
    status = {(r.path, r.day): (r.read_ok, r.n_rows) for r in O.dated_status(files.select("path"), decoded, days).collect()}
    assert status == {
        ("l/p01/duty/batch002/w.xlsx", days[0]): (True, 2),
        ("l/p01/duty/batch002/w.xlsx", days[1]): (False, None),
        ("l/p01/duty/batch002/bad.xlsx", days[0]): (False, None),
        ("l/p01/duty/batch002/bad.xlsx", days[1]): (False, None),
    }


def test_docx_import_rejects_unreadable(spark, sf001):
    from campusflow.plans import office as P

    files = spark.read.parquet(f"{sf001}/office_files.parquet").select("path", "content")
    torn = spark.createDataFrame([("landing/torn.docx", b"PK torn")], "path string, content binary")
    t = P.docx_import_tables(files.unionByName(torn))
    rejects = {r.doc: r.reason for r in t["timetable_rejects"].collect()}
    assert rejects["landing/torn.docx"] == "unreadable"
    imported = {r.doc for r in t["timetable_import"].select("doc").distinct().collect()}
    assert not set(rejects) & imported
    docs = {r.doc for r in P.doc_table_rows(spark, sf001).select("doc").distinct().collect()}
    assert imported <= docs
