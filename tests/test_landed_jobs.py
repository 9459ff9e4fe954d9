"""Jobs that start from a landing folder write all their tables, and a rerun changes nothing.

All files and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from campusflow.plans import comments, office
from campusflow.session import shared_dir
from campusflow.sinks.workbook import build_workbook
from campusflow.sources.office import read_landed

DUTY = ["日期", "节次", "班级", "课程", "教师", "值班员", "上课地点"]
EXPORT = ["日期", "节次", "班级", "课程", "教师", "发布状态", "上课地点", "备注"]


@pytest.fixture()
def landing(scratch):
    """A landing folder with log, duty and timetable workbooks, one of them damaged."""
    booking = ["", "1", "c", "k", "t"]
    files = {
        "syslog/batch001/syslog_2024-09-02.xlsx": build_workbook("s", ["id", "用户名"], [["1", "ann"], ["2", "bo"], ["3", "ann"]]),
        "syslog/batch001/syslog_2024-09-03.xlsx": build_workbook("s", ["用户名", "id"], [["ann", "4"], [None, "5"]]),
        "syslog/batch001/syslog_2024-09-04.xlsx": b"<html></html>",
        "duty/batch001/week.xlsx": build_workbook("09.02", DUTY, [[*booking, "w", "教学楼302"], [*booking, "w", "999"]]),
        "school/batch001/timetable_2024-09-02.xlsx": build_workbook("Sheet1", EXPORT, [[*booking, "已发布", "教学楼303", ""]]),
    }
    for name, content in files.items():
        path = f"{scratch}/landing/office/p01/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content)
    return f"{scratch}/landing"


def read(spark, path, *columns):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*columns).collect())


def test_login_job_from_a_landing_folder(spark, landing, scratch):
    files = read_landed(spark, landing)
    before = set(os.listdir(shared_dir(spark)))
    for _ in range(2):
        paths = office.run_login_activity_from_workbooks(spark, files, f"{scratch}/out")
        assert read(spark, paths["login_activity"], "user", "n") == [("ann", 3), ("bo", 1)]
        audit = read(spark, paths["workbook_audit"], "path", "status", "n_rows")
        assert [row[1:] for row in audit] == [("loaded", 3), ("loaded", 2), ("corrupt", None)]
    assert set(os.listdir(shared_dir(spark))) == before


def test_room_job_from_a_landing_folder(spark, landing, scratch):
    registry = spark.createDataFrame([("S01001", 302, "a"), ("S01001", 303, "b")], "site string, room long, address string")
    paths = office.run_room_operations_from_workbooks(spark, read_landed(spark, landing), registry, f"{scratch}/out")
    day = dt.date(2024, 9, 2)
    columns = ["site", "day", "status", "timetable_auto", "duty_auto", "duty_manual", "n_on", "n_off"]
    assert read(spark, paths["room_operations"], *columns) == [("S01001", day, "mismatch", [303], [302], [999], 1, 2)]
    assert read(spark, paths["power_on_plan"], "room", "v") == [(302, "1")]
    assert read(spark, paths["power_off_plan"], "room", "v") == [(302, "0"), (303, "0")]
    assert read(spark, paths["mismatch_alerts"], "site", "day") == [("S01001", day)]
    assert read(spark, paths["workbook_audit"], "status", "n_rows") == [("loaded", 1), ("loaded", 2)]


def test_timetable_job_writes_what_the_query_returns(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/office_files.parquet").select("path", "content")
    damaged = spark.createDataFrame([("landing/torn.docx", b"PK torn")], "path string, content binary")
    files = files.unionByName(damaged)
    paths = office.run_timetable_import_from_docx(spark, files, f"{scratch}/out")
    imported = office.timetable_import_from_docx(spark, sf001)
    written = spark.read.parquet(paths["timetable_import"])
    assert written.count() == imported.count() > 0 and written.exceptAll(imported).isEmpty()
    assert ("landing/torn.docx", "unreadable") in read(spark, paths["timetable_rejects"], "doc", "reason")
    books = sum(len(names) for _, _, names in os.walk(paths["timetable_workbooks"]))
    assert books == imported.select("doc").distinct().count()


def test_newer_pages_replace_older_ones(spark, scratch):
    at = lambda day: dt.datetime(2025, 1, day)
    store = f"{scratch}/pages"
    schema = "oid long, page int, fetched_at timestamp, body string"
    first = spark.createDataFrame([(1, 1, at(1), "a"), (1, 2, at(3), "b"), (1, 1, at(1), "a")], schema)
    second = spark.createDataFrame([(1, 1, at(2), "new"), (1, 2, at(2), "late"), (2, 1, at(2), None)], schema)
    for landed in (first, second, second, first):
        comments.merge_latest_pages(spark, landed, store, buckets=4)
    rows = spark.read.parquet(store).select("oid", "page", "body").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, "new"), (1, 2, "b"), (2, 1, None)]


def test_whole_folder_run_reports_every_file(spark, landing, scratch):
    """Hidden, empty and damaged files and expected ones that never came; a rerun leaves the same tables."""
    document = (
        '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"><w:body><w:tbl>%s</w:tbl></w:body></w:document>'
    )
    row = lambda *cells: "<w:tr>%s</w:tr>" % "".join(f"<w:tc><w:p><w:r><w:t>{c}</w:t></w:r></w:p></w:tc>" for c in cells)
    table = row("日期", "时间", "内容", "主讲人", "职务职称", "上课地点") + row("5月8日", "上午", "课", "王", "教授", "302")
    with zipfile.ZipFile(f"{landing}/plan.docx", "w") as file:
        file.writestr("word/document.xml", document % table)
    extra = {"office/p01/syslog/batch001/_x.xlsx": build_workbook("s", ["id", "用户名"], [["9", "ann"]]), "office/.gone.xlsx": b"", "torn.docx": b"PK", "notes.txt": b"hi", "UP.XLSX": b""}
    for name, content in extra.items():
        with open(f"{landing}/{name}", "wb") as file:
            file.write(content)
    registry = spark.createDataFrame([("S01001", 302, "a"), ("S01001", 303, "b")], "site string, room long, address string")
    results = []
    for _ in range(2):
        paths = office.run_office_folder(spark, landing, registry, f"{scratch}/out", expected=["notes.txt", "office/late.xlsx"])
        results.append({name: sorted(map(repr, spark.read.parquet(p).collect())) for name, p in paths.items() if name != "timetable_workbooks"})
        assert os.listdir(paths["timetable_workbooks"]) == ["课表_plan.xlsx"]
    assert results[0] == results[1]
    status = {r.path.rsplit("/", 1)[-1]: (r.length, r.status, r.n_rows) for r in spark.read.parquet(paths["file_status"]).collect()}
    assert len(status) == 12
    assert status["_x.xlsx"][1:] == ("loaded", 1) and status["plan.docx"][1:] == ("loaded", 2)
    assert status[".gone.xlsx"] == (0, "missing", None) and status["late.xlsx"] == (None, "missing", None)
    assert status["torn.docx"] == (2, "unreadable", None) and status["notes.txt"] == (2, "ignored", None)
    assert status["UP.XLSX"] == (0, "ignored", None) and status["syslog_2024-09-04.xlsx"][1:] == ("corrupt", None)
    assert read(spark, paths["login_activity"], "user", "n") == [("ann", 4), ("bo", 1)]
    assert spark.read.parquet(paths["power_on_plan"]).count() == 1 and spark.read.parquet(paths["timetable_import"]).count() == 1
