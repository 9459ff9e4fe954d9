"""Timetable import on hand-made documents: every derived column and every reject reason."""

from __future__ import annotations

import datetime as dt

from campusflow.operators.timetable import warnings
from campusflow.plans.timetable import import_tables

SCHEMA = "doc string, table_no int, row_no int, cells array<string>"
HEADER = ["日期", "时间", "内容", "主讲人", "职务职称", "上课地点"]


def doc(name, tables):
    out = []
    for t, rows in enumerate(tables, start=1):
        for r, cells in enumerate(rows, start=1):
            out.append((name, t, r, cells))
    return out


def run(spark, rows):
    t = import_tables(spark.createDataFrame(rows, SCHEMA))
    return t


FIXTURE = [
    ["24日", "上午", "报到"],
    ["5月25日", "下午", "统计"],
    ["26", "晚上", "研讨8：30—10:00"],
    ["7号", "中午", "写作"],
    ["6月2日（周一）", "夜间", "阅读"],
    ["", "14:30-16:30", "实践"],
    ["3日", "早晚", "09:00至10:30"],
    ["4日", "下午", "甲（9:00～9:45）乙10:00-10:45"],
    ["2024年2月30日", "下午", "考试9:00 - 10:00"],
]
EXPECTED = [
    ("报到", "2025/None/24 9:00:00", "2025/None/24 11:00:00"),
    ("统计", "2025/05/25 14:00:00", "2025/05/25 16:00:00"),
    ("研讨", "2025/05/26 8:30:00", "2025/05/26 10:00:00"),
    ("写作", "2025/05/07 14:00:00", "2025/05/07 16:00:00"),
    ("阅读", "2025/06/01 18:00:00", "2025/06/01 20:00:00"),
    ("实践", "2025/06/01 9:00:00", "2025/06/01 11:00:00"),
    ("未命名课程", "2025/06/03 09:00:00", "2025/06/03 10:30:00"),
    ("甲（）乙", "2025/06/04 9:00:00", "2025/06/04 9:45:00"),
    ("考试9:00 - 10:00", "2025/02/30 14:00:00", "2025/02/30 16:00:00"),
]


def test_fixture_document(spark):
    rows = [HEADER] + [c + ["张三", "教授", "教学楼302"] for c in FIXTURE]
    t = run(spark, doc("d.docx", [rows]))
    got = t["timetable_import"].orderBy("row_no").collect()
    assert [(r.title, r.start_text, r.end_text) for r in got] == EXPECTED
    assert [r.row_no for r in got if r.start_ts is None] == [2, 10]
    assert got[1].start_ts == dt.datetime(2025, 5, 25, 14, 0)
    assert {r.form for r in got} == {"无"} and {r.staff_audit for r in got} == {""}
    warn = {r.row_no: r.warnings for r in warnings(t["lessons"]).collect()}
    assert warn[2] == ["no_month_yet", "invalid_time"]
    assert warn[7] == ["day_defaulted", "slot_defaulted"]
    assert warn[6] == ["day_defaulted"]


def test_people(spark):
    rows = [HEADER, ["5月1日", "上午", "a", "张　三", "教授", "教学楼\n302"], ["2日", "上午", "b", "李 四", "", "报告厅 A"], ["3日", "上午", "c", "", "教授", ""]]
    got = run(spark, doc("p.docx", [rows]))["timetable_import"].orderBy("row_no").collect()
    assert [(r.teacher, r.teacher_status, r.location) for r in got] == [("张三", "校内", "教学楼302"), ("李四", "校外", "报告厅 A"), ("", "", "")]


def test_structure_and_rejects(spark):
    good = ["5月1日", "上午", "课", "张三", "教授", "楼"]
    blank = ["", " ", "　", "", "", ""]
    docs = []
    docs += doc("alias.docx", [[["日 期", "时段", "课程内容", "教　师", "职称", "授课地点"], good, blank]])
    docs += doc("repeat.docx", [[HEADER, good], [HEADER, ["2日", "上午", "x", "a", "", "b"]]])
    docs += doc("respelled.docx", [[HEADER, good], [["日期时间", "时间", "内容", "主讲人", "职务职称", "上课地点"], ["3日", "上午", "y", "a", "", "b"]]])
    docs += doc("wide.docx", [[HEADER, good], [HEADER + ["备注"], good + [""]]])
    docs += doc("longrow.docx", [[HEADER, good, good + ["extra"]]])
    docs += doc("header_only.docx", [[HEADER]])
    docs += doc("no_location.docx", [[HEADER[:5], good[:5]]])
    docs += doc("no_month.docx", [[HEADER, ["1日", "上午", "a", "b", "c", "d"]]])
    docs += doc("blank_first.docx", [[blank], [HEADER, good]])
    docs += doc("duplicate.docx", [[["日期", "时间", "内容", "主讲人", "职务", "职称", "上课地点"], good[:5] + ["x"] + good[5:]]])
    docs += doc("short.docx", [[HEADER, ["5月1日", "上午"]]])
    t = run(spark, docs)
    rejects = {r.doc: (r.reason, r.detail) for r in t["timetable_rejects"].collect()}
    assert rejects == {
        "wide.docx": ("width_mismatch", None),
        "longrow.docx": ("width_mismatch", None),
        "header_only.docx": ("no_rows", None),
        "no_location.docx": ("missing_column", "上课地点"),
        "no_month.docx": ("no_month", None),
        "duplicate.docx": ("duplicate_column", "职务职称"),
    }
    imported = {}
    for r in t["timetable_import"].collect():
        imported.setdefault(r.doc, []).append(r)
    assert set(imported) == {"alias.docx", "repeat.docx", "respelled.docx", "blank_first.docx", "short.docx"}
    assert len(imported["alias.docx"]) == 1
    assert len(imported["repeat.docx"]) == 2
    assert {r.start_text for r in imported["repeat.docx"]} == {"2025/05/01 9:00:00", "2025/05/02 9:00:00"}
    assert len(imported["respelled.docx"]) == 3
    short = imported["short.docx"][0]
    assert (short.title, short.teacher, short.location) == ("未命名课程", "", "")
    padded = {r.doc: r.cells for r in t["numbered_doc_rows"].collect() if r.doc == "short.docx"}
    assert padded["short.docx"] == ["5月1日", "上午", "", "", "", ""]


def test_every_document_imported_or_rejected(spark, sf001):
    from campusflow.plans import timetable as P

    status = P.timetable_doc_status(spark, sf001)
    docs = P.doc_header_map(spark, sf001).select("doc").distinct()
    assert status.count() == docs.count()
    imported = P.timetable_import(spark, sf001).select("doc").distinct()
    rejected = P.timetable_rejects(spark, sf001).select("doc")
    assert imported.intersect(rejected).count() == 0
    assert imported.union(rejected).distinct().count() == docs.count()


def test_workbooks_decode_back(spark, sf001, scratch):
    from campusflow.plans import timetable as P
    from pyspark.sql import functions as F

    from campusflow.operators.timetable import EXPORT_HEADER
    from campusflow.sources.ooxml import read_workbook

    books = P.timetable_workbooks(spark, sf001).limit(3).collect()
    assert books
    for b in books:
        status, sheets = read_workbook(bytes(b.content))
        name, header, rows = sheets[0]
        assert status == "loaded" and name == "课表" and header == EXPORT_HEADER
        lessons = P.timetable_import(spark, sf001).where(F.col("doc") == b.doc).orderBy("table_no", "row_no").collect()
        assert [r[0] for r in rows] == [x.title for x in lessons]
        assert [r[4] for r in rows] == [x.start_text for x in lessons]
        assert b.name.startswith("课表_") and b.name.endswith(".xlsx")
    paths = P.run_timetable_import(spark, sf001, scratch)
    import os

    written = [n for _, _, names in os.walk(paths["timetable_workbooks"]) for n in names if n.endswith(".xlsx")]
    assert len(written) == P.timetable_workbooks(spark, sf001).count()


def test_teacher_weekly_load(spark):
    from campusflow.operators.timetable import teacher_weekly_load

    t = dt.datetime
    rows = [
        ("d1", "甲", t(2024, 12, 29, 9), t(2024, 12, 29, 11)),  # Sunday: ISO 2024 week 52
        ("d1", "甲", t(2024, 12, 30, 9), t(2024, 12, 30, 10, 30)),  # Monday: ISO 2025 week 1
        ("d2", "甲", t(2025, 1, 5, 14), t(2025, 1, 5, 15)),  # Sunday of the same week
        ("d2", "甲", t(2025, 1, 2, 14), t(2025, 1, 2, 13)),  # ends before it starts: no hours
        ("d2", "甲", None, t(2025, 1, 2, 13)),  # no start: no week
        ("d3", "", t(2025, 1, 2, 9), t(2025, 1, 2, 10)),  # no teacher
        ("d3", "乙", t(2025, 1, 2, 9), None),
    ]
    df = spark.createDataFrame(rows, "doc string, teacher string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = sorted(tuple(r) for r in teacher_weekly_load(df).collect())
    assert got == [
        ("乙", 2025, 1, dt.date(2024, 12, 30), 1, 1, 0.0),
        ("甲", 2024, 52, dt.date(2024, 12, 23), 1, 1, 2.0),
        ("甲", 2025, 1, dt.date(2024, 12, 30), 3, 2, 2.5),
    ]
