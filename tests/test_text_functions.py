"""Column helpers on hand-picked values, including Unicode white space and digits."""

from __future__ import annotations

from pyspark.sql import functions as F

from campusflow.functions import text as T


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_strip_matches_python(spark):
    samples = ["  a b  ", "　甲　", "\n乙\t", "\x1c丙\x1f", " x ", "", "x"]
    got = [r["r"] for r in spark.createDataFrame([(s,) for s in samples], "v string").select(T.strip_text("v").alias("r")).collect()]
    assert got == [s.strip() for s in samples]


def test_header_key_removes_all_space(spark):
    assert one(spark, T.header_key("v"), "日 期") == "日期"
    assert one(spark, T.header_key("v"), "教　师") == "教师"


def test_pad2_never_truncates(spark):
    assert one(spark, T.pad2("v"), "5") == "05"
    assert one(spark, T.pad2("v"), "123") == "123"


def test_teacher_and_location(spark):
    assert one(spark, T.clean_teacher("v"), "张　三") == "张三"
    assert one(spark, T.clean_teacher("v"), " 李 四\n（特邀）") == "李四\n（特邀）"
    assert one(spark, T.clean_teacher("v"), None) is None
    assert one(spark, T.clean_location("v"), "教学楼\r\n302") == "教学楼302"
    assert one(spark, T.clean_location("v"), " 报告厅 A ") == "报告厅 A"


def test_month_and_day(spark):
    assert one(spark, T.month_of("v"), "5月8日") == "05"
    assert one(spark, T.month_of("v"), "8日") is None
    # Digits are kept as written: a full-width month is padded, not converted.
    assert one(spark, T.month_of("v"), "２０２４年２月３０日") == "0２"
    assert one(spark, T.day_of("v"), "5月8日") == "08"
    assert one(spark, T.day_of("v"), "7号") == "07"
    assert one(spark, T.day_of("v"), "6月2日（周一）") == "01"
    assert one(spark, T.day_of("v"), "") == "01"


def test_ranges_and_titles(spark):
    df = spark.createDataFrame([("研讨8：30—10:00",), ("甲（9:00～9:45）乙10:00-10:45",), ("考试9:00 - 10:00",), ("09:00至10:30",)], "v string")
    s, e = T.explicit_range(F.col("v"))
    rows = df.select(s.alias("s"), e.alias("e"), T.clean_title("v").alias("t")).collect()
    assert [(r.s, r.e, r.t) for r in rows] == [
        ("8:30", "10:00", "研讨"),
        ("9:00", "9:45", "甲（）乙"),
        (None, None, "考试9:00 - 10:00"),
        ("09:00", "10:30", "未命名课程"),
    ]


def test_daypart_rules(spark):
    df = spark.createDataFrame([(x,) for x in ["上午", "早晚", "中午", "下午", "晚上", "夜间", "全天", None]], "v string")
    s, e, d = T.daypart_range(F.col("v"))
    rows = df.select(s.alias("s"), e.alias("e"), d.alias("d")).collect()
    assert [(r.s, r.d) for r in rows] == [
        ("9:00", False), ("9:00", False), ("14:00", False), ("14:00", False),
        ("18:00", False), ("18:00", False), ("9:00", True), ("9:00", True),
    ]


def test_room_number(spark):
    values = ["教学楼302", "教学楼２０２", "教学楼0202", "教学2号楼305", "教学楼303、304", "教学楼", None, "楼٣٠٢"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.r for r in df.select(T.room_number("v").alias("r")).collect()]
    assert got == [302, 202, 202, 2, 303, None, None, None]


def test_epoch_text_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, T.epoch_text(F.col("v")), 1700000000, "v bigint") == "2023-11-15 06:13:20"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_teacher_status(spark):
    df = spark.createDataFrame([("", "教授"), ("张三", "教授"), ("李四", " "), ("王五", None)], "t string, j string")
    got = [r.s for r in df.select(T.teacher_status("t", "j").alias("s")).collect()]
    assert got == ["", "校内", "校外", "校外"]


def test_names(spark):
    df = spark.createDataFrame([("a/b/研修日程_1.docx",), ("x.y.z",)], "p string")
    rows = df.select(T.export_name("p").alias("e"), T.folder_of("p").alias("f"), T.file_name("p").alias("n")).collect()
    assert [(r.e, r.f, r.n) for r in rows] == [("课表_研修日程_1.xlsx", "a/b", "研修日程_1.docx"), ("课表_x.y.xlsx", "", "x.y.z")]


def test_replies_json(spark):
    df = spark.createDataFrame([([("u", 'a,"b"\n😀', 1, "t")],), ([],), (None,)], "r array<struct<user:string,content:string,like_count:bigint,time:string>>")
    got = [x.j for x in df.select(T.replies_json("r").alias("j")).collect()]
    import json

    assert json.loads(got[0]) == [{"user": "u", "content": 'a,"b"\n😀', "like_count": 1, "time": "t"}]
    assert got[1:] == ["[]", "[]"]


def test_day_keys_and_device_address(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2025, 1, 9), "10.0.", "7")], "d date, p string, s string")
    row = df.select(T.day_file_key("d").alias("f"), T.day_sheet_key("d").alias("s"), T.device_address("p", "s").alias("a")).first()
    assert tuple(row) == ("2025-01-09", "01.09", "10.0.7")
