"""Damaged files, odd values and late rows that a job must take in its stride.

All files and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from campusflow.functions import text as T
from campusflow.sinks.workbook import build_workbook
from campusflow.sources.ooxml import read_document_tables, read_workbook
from campusflow.streaming import logins, rooms

W = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'


def document(cell: str, head: str = "") -> bytes:
    body = f"{head}<w:document {W}><w:body><w:tbl><w:tr><w:tc><w:p>{cell}</w:p></w:tc></w:tr></w:tbl></w:body></w:document>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("word/document.xml", body)
    return out.getvalue()


def test_tab_stops_are_no_text_and_hyphens_stay():
    cell = "<w:pPr><w:tabs><w:tab w:val='left'/></w:tabs></w:pPr><w:r><w:t>8:30</w:t><w:noBreakHyphen/><w:t>10:00</w:t></w:r>"
    assert read_document_tables(document(cell)) == [[["8:30-10:00"]]]


def test_unknown_encoding_and_encryption_do_not_end_the_job():
    assert read_document_tables(document("", '<?xml version="1.0" encoding="no-such"?>')) is None
    locked = bytearray(document("<w:r/>"))
    locked[6] |= 1
    locked[locked.index(b"PK\x01\x02") + 8] |= 1
    assert read_document_tables(bytes(locked)) is None
    assert read_workbook(bytes(locked))[0] in ("corrupt", "error")


def test_bad_first_sheet_leaves_the_day_sheets():
    parts = zipfile.ZipFile(io.BytesIO(build_workbook("note", ["a"], [["1"]])))
    sheet = next(n for n in parts.namelist() if "worksheets/" in n)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name in parts.namelist():
            data = parts.read(name).decode()
            if name == "xl/workbook.xml":
                data = data.replace("</sheets>", '<sheet name="10.01" sheetId="2" r:id="rId99"/></sheets>')
            if name == "xl/_rels/workbook.xml.rels":
                data = data.replace("</Relationships>", '<Relationship Id="rId99" Type="x/worksheet" Target="worksheets/day.xml"/></Relationships>')
            zf.writestr(name, "<broken" if name == sheet else data)
        zf.writestr("xl/worksheets/day.xml", parts.read(sheet))
    assert read_workbook(out.getvalue(), {"10.01"}) == ("error", [("10.01", ["a"], [["1"]])])


def test_lesson_times_ignore_summer_time_and_epochs_out_of_range_are_null(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(T.parse_lesson_ts(F.lit("2024/03/10 2:30:00")).alias("t"), T.epoch_text(F.lit(1725148800000)).alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.t, row.e) == (dt.datetime(2024, 3, 10, 2, 30), None)


def test_login_row_inside_the_lateness_counts_in_every_open_window(spark, scratch):
    def land(day, path):
        row = ("S", day, path, "s", 1, dt.datetime(2025, 1, 20), ["序号", "用户名"], ["1", "ann"])
        spark.createDataFrame([row], logins.LOG_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        return logins.run_login_counts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")

    land(dt.date(2025, 1, 11), "new")
    found = land(dt.date(2025, 1, 2), "late")
    assert found.where(F.col("window_end") <= dt.date(2025, 1, 11)).count() == 9


def test_settled_day_loses_its_old_alert(spark, scratch):
    day = dt.date(2024, 10, 8)
    registry = spark.createDataFrame([("S", 303, "dev")], "site string, room long, address string")
    reads = [("S", day, source, True, None, dt.datetime(2024, 10, 8)) for source in ("timetable", "duty")]
    spark.createDataFrame(reads, rooms.READS_SCHEMA).write.parquet(f"{scratch}/reads")

    def land(source, cells):
        spark.createDataFrame([("S", day, source, "x", 1, cells)], rooms.BOOKINGS_SCHEMA).write.mode("append").parquet(f"{scratch}/bookings")
        rooms.run_room_checks(spark, f"{scratch}/reads", f"{scratch}/bookings", registry, f"{scratch}/out", f"{scratch}/ck")
        return spark.read.parquet(f"{scratch}/out/mismatch_alerts").where("site is not null").count()

    booked = ["d", "1", "c", "k", "t", "已发布", "教学楼303"]
    assert land("timetable", booked) == 1
    assert land("duty", booked) == 0
