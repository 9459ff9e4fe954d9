"""Operators of the timetable import: rows of Word tables -> fixed lesson import rows.

Input ``doc, table_no, row_no, cells`` has one row per table row of a document.  The
first non-blank row of the document is the header; it maps, through aliases, to six
required columns.  A document failing a check is rejected whole with one reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions import text as T
from campusflow.operators.common import SCAN_BLOCK, blocked_fill_forward, snapshot

# Canonical header names in the order their absence is reported.
REQUIRED = ["日期", "时间", "内容", "主讲人", "职务职称", "上课地点"]
# Accepted spellings of each canonical name, compared after removing all white space.
ALIASES = {
    "日期": ["日期", "日期时间"],
    "时间": ["时间", "时段", "上课时间"],
    "内容": ["内容", "教学内容", "课程内容", "授课内容"],
    "主讲人": ["主讲人", "教师", "讲师", "授课教师"],
    "职务职称": ["职务职称", "职称", "职务", "身份"],
    "上课地点": ["上课地点", "地点", "授课地点"],
}
# Columns of the import workbook, in order.
EXPORT_HEADER = ["课程名称", "教学形式", "授课教师", "教师身份", "开始时间", "结束时间", "上课地点", "教职工是否听课"]
FORM = "无"
UNNAMED = "未命名课程"

FIELD = {"日期": "date_cell", "时间": "slot_cell", "内容": "title_cell", "主讲人": "teacher_cell", "职务职称": "job_cell", "上课地点": "location_cell"}

REJECT_ORDER = ["unreadable", "width_mismatch", "no_rows", "duplicate_column", "missing_column", "no_month"]


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def alias_map() -> Column:
    """Literal map: spelling (white space removed) -> canonical name."""
    pairs = []
    for canonical, names in ALIASES.items():
        for name in names:
            pairs += [F.lit(name), F.lit(canonical)]
    return F.create_map(*pairs)


def stripped_rows(cells: DataFrame) -> DataFrame:
    """Cells stripped of Unicode white space at both ends; ``blank`` marks all-empty rows."""
    stripped = F.transform("cells", lambda c: F.coalesce(T.strip_text(c), F.lit("")))
    return cells.select("doc", "table_no", "row_no", stripped.alias("cells")).withColumn(
        "blank", ~F.exists("cells", lambda c: c != "")
    )


def table_firsts(nonblank: DataFrame) -> DataFrame:
    """Per (doc, table_no): the first non-blank row's number and cells."""
    return nonblank.groupBy("doc", "table_no").agg(
        F.min_by(F.struct("row_no", "cells"), F.col("row_no")).alias("f")
    ).select("doc", "table_no", F.col("f.row_no").alias("first_row"), F.col("f.cells").alias("first_cells"))


def doc_headers(firsts: DataFrame) -> DataFrame:
    """Per document: the header (first non-blank row), its place and its canonical mapping.

    Works on the per-table table, which is small next to the rows.
    """
    h = firsts.groupBy("doc").agg(F.min_by(F.struct("table_no", "first_row", "first_cells"), F.col("table_no")).alias("h"))
    canon = F.transform("header", lambda n: F.element_at(alias_map(), T.header_key(n)))
    docs = h.select(
        "doc",
        F.col("h.table_no").alias("h_table"),
        F.col("h.first_row").alias("h_row"),
        F.col("h.first_cells").alias("header"),
    ).withColumn("canon", canon)
    required = F.array(*[F.lit(c) for c in REQUIRED])
    dup = F.get(F.filter(required, lambda c: F.size(F.filter("canon", lambda x: x == c)) > 1), 0)
    # array_contains is null, not false, when the array holds nulls (unknown names).
    missing = F.get(F.filter(required, lambda c: ~F.array_contains(F.array_compact("canon"), c)), 0)
    cols = [
        (F.array_position("canon", F.lit(c)) - 1).cast("int").alias(f"{FIELD[c]}_pos") for c in REQUIRED
    ]
    return docs.select("*", dup.alias("dup_name"), missing.alias("missing_name"), *cols)


def header_map(docs: DataFrame) -> DataFrame:
    """``doc, position, name, canonical`` for each header name."""
    return docs.select("doc", F.posexplode(F.arrays_zip("header", "canon")).alias("position", "z")).select(
        "doc", F.col("position").cast("int"), F.col("z.header").alias("name"), F.col("z.canon").alias("canonical")
    )


def table_info(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """Per (doc, table_no): whether its first row is the header or repeats it, and width checks."""
    positions = [f"{f}_pos" for f in FIELD.values()]
    d = docs.select("doc", "h_table", "h_row", "header", *positions)
    later = F.col("table_no") > F.col("h_table")
    return firsts.join(d, "doc").select(
        "doc",
        "table_no",
        "first_row",
        "header",
        "h_table",
        *positions,
        (F.col("table_no") == F.col("h_table")).alias("is_header_table"),
        (later & (F.col("first_cells") == F.col("header"))).alias("repeats_header"),
        (later & (F.size("first_cells") != F.size("header"))).alias("width_off"),
    )


def data_rows(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Non-blank rows other than the header and a later table's exact repeat of it.

    ``cells`` are padded with '' on the right to the header width; longer rows keep
    their length and flag ``too_long``.  The six named cells are added (null when the
    document lacks the column).
    """
    positions = [f"{f}_pos" for f in FIELD.values()]
    info = snapshot(
        tables.select("doc", "table_no", "first_row", "header", "is_header_table", "repeats_header", *positions)
    )
    joined = rows.where(~F.col("blank")).join(info, ["doc", "table_no"])
    is_first = F.col("row_no") == F.col("first_row")
    keep = ~(is_first & (F.col("is_header_table") | F.col("repeats_header")))
    width = F.size("header")
    pad = F.array_repeat(F.lit(""), F.greatest(width - F.size("cells"), F.lit(0)))
    padded = F.concat("cells", pad)
    fields = [
        F.when(F.col(f"{f}_pos") >= 0, F.get(padded, F.col(f"{f}_pos"))).alias(f) for f in FIELD.values()
    ]
    return joined.where(keep).select(
        "doc",
        "table_no",
        "row_no",
        padded.alias("cells"),
        (F.size("cells") > width).alias("too_long"),
        *fields,
    )


def doc_checks(rows: DataFrame) -> DataFrame:
    """Per document with data rows: row count, any over-long row, any month in a date cell."""
    return rows.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or("too_long").alias("any_long"),
        F.bool_or(T.month_of(F.col("date_cell")).isNotNull()).alias("any_month"),
    )


def rejects(docs: DataFrame, tables: DataFrame, checks: DataFrame) -> DataFrame:
    """``doc, reason, detail``: the first failed check of each rejected document."""
    widths = tables.groupBy("doc").agg(F.bool_or("width_off").alias("first_width_off"))
    j = docs.select("doc", "dup_name", "missing_name").join(widths, "doc", "left").join(checks, "doc", "left")
    reason = (
        F.when(F.coalesce("first_width_off", F.lit(False)) | F.coalesce("any_long", F.lit(False)), "width_mismatch")
        .when(F.coalesce("n_rows", F.lit(0)) == 0, "no_rows")
        .when(F.col("dup_name").isNotNull(), "duplicate_column")
        .when(F.col("missing_name").isNotNull(), "missing_column")
        .when(~F.coalesce("any_month", F.lit(False)), "no_month")
    )
    detail = F.when(reason == "duplicate_column", F.col("dup_name")).when(reason == "missing_column", F.col("missing_name"))
    return j.select("doc", reason.alias("reason"), detail.alias("detail")).where(F.col("reason").isNotNull())


def lesson_dates(rows: DataFrame, year: str = "2025") -> DataFrame:
    """Month carried down the document, day and date text of each data row.

    The carry is a blocked scan per document, so a very long document is spread over
    many tasks.
    """
    d = F.col("date_cell")
    base = rows.withColumn("_m", T.month_of(d)).withColumn("day", T.day_of(d))
    block = F.struct(F.col("table_no"), F.floor(F.col("row_no") / SCAN_BLOCK))
    filled = blocked_fill_forward(base, ["doc"], block, ["table_no", "row_no"], "_m", "month")
    return filled.drop("_m").withColumn("date_text", T.lesson_date(F.col("month"), F.col("day"), year))


def lesson_rows(dated: DataFrame) -> DataFrame:
    """All derived lesson columns of imported data rows (dated rows of kept documents)."""
    start_r, end_r = T.explicit_range(F.col("title_cell"))
    start_p, end_p, defaulted = T.daypart_range(F.col("slot_cell"))
    has_range = start_r.isNotNull()
    start = F.when(has_range, start_r).otherwise(start_p)
    end = F.when(has_range, end_r).otherwise(end_p)
    teacher = F.coalesce(T.clean_teacher(F.col("teacher_cell")), F.lit(""))
    out = dated.select(
        "*",
        T.clean_title(F.col("title_cell")).alias("title"),
        F.lit(FORM).alias("form"),
        teacher.alias("teacher"),
        T.teacher_status(teacher, F.col("job_cell")).alias("teacher_status"),
        T.clock_text(F.col("date_text"), start).alias("start_text"),
        T.clock_text(F.col("date_text"), end).alias("end_text"),
        F.coalesce(T.clean_location(F.col("location_cell")), F.lit("")).alias("location"),
        F.lit("").alias("staff_audit"),
        (~has_range & defaulted).alias("slot_defaulted"),
    )
    return out.withColumn("start_ts", T.parse_lesson_ts(F.col("start_text"))).withColumn(
        "end_ts", T.parse_lesson_ts(F.col("end_text"))
    )


IMPORT_COLUMNS = [
    "doc",
    "table_no",
    "row_no",
    "title",
    "form",
    "teacher",
    "teacher_status",
    "start_text",
    "end_text",
    "location",
    "staff_audit",
    "start_ts",
    "end_ts",
]


def warnings(lessons: DataFrame) -> DataFrame:
    """Rows whose date or time was guessed, with the warnings in a fixed order."""
    w = F.array_compact(
        F.array(
            F.when(F.col("month").isNull(), F.lit("no_month_yet")),
            F.when(F.regexp_extract(F.col("date_cell"), T.DAY, 1) == "", F.lit("day_defaulted")),
            F.when(F.col("slot_defaulted"), F.lit("slot_defaulted")),
            F.when(F.col("start_ts").isNull() | F.col("end_ts").isNull(), F.lit("invalid_time")),
        )
    )
    return lessons.select("doc", "table_no", "row_no", w.alias("warnings")).where(F.size("warnings") > 0)


def doc_status(nonblank_docs: DataFrame, reject_rows: DataFrame, lessons: DataFrame) -> DataFrame:
    """One line per document with a non-blank row: imported with its lessons, or rejected."""
    per = lessons.groupBy("doc").agg(
        F.count(F.lit(1)).alias("lessons"), F.min("start_ts").alias("first_start"), F.max("start_ts").alias("last_start")
    )
    j = nonblank_docs.join(reject_rows.select("doc", "reason"), "doc", "left").join(per, "doc", "left")
    rejected = F.col("reason").isNotNull()
    return j.select(
        "doc",
        F.when(rejected, "rejected").otherwise("imported").alias("status"),
        "reason",
        F.when(rejected, F.lit(0)).otherwise(F.coalesce("lessons", F.lit(0))).cast("long").alias("lessons"),
        F.when(~rejected, F.col("first_start")).alias("first_start"),
        F.when(~rejected, F.col("last_start")).alias("last_start"),
        F.when(~rejected, T.export_name(F.col("doc"))).alias("export_name"),
    )


def teacher_load(lessons: DataFrame) -> DataFrame:
    """Per teacher: lessons, documents, scheduled hours and lessons as an inside teacher."""
    valid = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts"))
    secs = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts"))
    return (
        lessons.where(F.col("teacher") != "")
        .groupBy("teacher")
        .agg(
            F.count(F.lit(1)).alias("lessons"),
            F.count_distinct("doc").alias("documents"),
            F.coalesce(F.sum(F.when(valid, secs / 3.6e9)), F.lit(0.0)).cast("double").alias("hours"),
            F.count(F.when(F.col("teacher_status") == "校内", 1)).alias("internal"),
        )
    )


def teacher_weekly_load(lessons: DataFrame) -> DataFrame:
    """Per teacher and ISO week of the lesson start: lessons, documents and hours.

    ``teacher, iso_year, iso_week, week_start, lessons, documents, hours``.  The week
    starts on Monday; its ISO year is the year of its Thursday.  Lessons without a
    teacher or a start time cannot be placed in a week and are left out; hours count
    lessons whose end is after their start.
    """
    valid = F.col("end_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts"))
    secs = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts"))
    week_start = F.to_date(F.date_trunc("week", F.col("start_ts")))
    return (
        lessons.where((F.col("teacher") != "") & F.col("start_ts").isNotNull())
        .groupBy("teacher", week_start.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("lessons"),
            F.count_distinct("doc").alias("documents"),
            F.coalesce(F.sum(F.when(valid, secs / 3.6e9)), F.lit(0.0)).cast("double").alias("hours"),
        )
        .select(
            "teacher",
            F.year(F.date_add("week_start", 3)).alias("iso_year"),
            F.weekofyear("week_start").alias("iso_week"),
            "week_start",
            "lessons",
            "documents",
            "hours",
        )
    )


def schedule_conflicts(lessons: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Pairs of lessons of the same teacher whose times overlap (touching ends do not).

    An interval join: each lesson is listed under every time bucket it covers, pairs
    are formed only inside (teacher, bucket) and kept in the bucket holding the later
    start, so each overlapping pair appears once and non-overlapping lessons of the
    same teacher far apart are never paired.
    """
    size = bucket_minutes * 60 * 1_000_000
    valid = (
        lessons.where(
            (F.col("teacher") != "")
            & F.col("start_ts").isNotNull()
            & F.col("end_ts").isNotNull()
            & (F.col("end_ts") > F.col("start_ts"))
        )
        .select("teacher", "doc", "table_no", "row_no", "start_ts", "end_ts")
        .withColumn("s", F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col("start_ts")))
        .withColumn("e", F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col("end_ts")))
    )
    buckets = valid.withColumn(
        "bucket", F.explode(F.sequence(F.floor(F.col("s") / size), F.floor((F.col("e") - 1) / size)))
    )
    a = buckets.alias("a")
    b = buckets.alias("b")
    ka = F.struct(F.col("a.doc"), F.col("a.table_no"), F.col("a.row_no"))
    kb = F.struct(F.col("b.doc"), F.col("b.table_no"), F.col("b.row_no"))
    later = F.greatest(F.col("a.s"), F.col("b.s"))
    pairs = a.join(
        b,
        (F.col("a.teacher") == F.col("b.teacher"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (ka < kb)
        & (F.col("a.s") < F.col("b.e"))
        & (F.col("b.s") < F.col("a.e"))
        & (F.floor(later / size) == F.col("a.bucket")),
    )
    return pairs.select(
        F.col("a.teacher").alias("teacher"),
        F.col("a.doc").alias("doc_a"),
        F.col("a.table_no").alias("table_no_a"),
        F.col("a.row_no").alias("row_no_a"),
        F.col("b.doc").alias("doc_b"),
        F.col("b.table_no").alias("table_no_b"),
        F.col("b.row_no").alias("row_no_b"),
        F.greatest(F.col("a.start_ts"), F.col("b.start_ts")).alias("overlap_start"),
        F.least(F.col("a.end_ts"), F.col("b.end_ts")).alias("overlap_end"),
    )
