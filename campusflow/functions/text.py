"""Column -> Column text helpers built only from Spark built-ins.

Patterns are Java regular expressions.  ``(?U)`` makes ``\\s`` match Unicode white space;
``\\x1c-\\x1f`` are added so that stripping matches Python's ``str.strip``.  ``\\p{Nd}``
is any Unicode decimal digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.isspace() sees it.
WS = r"(?U)[\s\x1c-\x1f]"
# White space at either end of the text.
STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# A month: digits right before 月.
MONTH = r"(\p{Nd}+)月"
# A day: digits at the very end, optionally followed by one 日 or 号.
DAY = r"(\p{Nd}+)[日号]?\z"
# A clock range such as 8:30—10:00: 1-2 digits, ':' or '：', 2 digits, one separator, again.
RANGE = r"(\p{Nd}{1,2}[:：]\p{Nd}{2})[—\-～至](\p{Nd}{1,2}[:：]\p{Nd}{2})"
# A run of decimal digits.
DIGITS = r"\p{Nd}+"

# Full-width digits and their ASCII forms.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove Unicode white space at both ends (Spark's trim keeps U+3000 and newlines)."""
    return F.regexp_replace(_col(c), STRIP, "")


def header_key(c) -> Column:
    """Remove all Unicode white space, for comparing header names."""
    return F.regexp_replace(_col(c), WS, "")


def pad2(c) -> Column:
    """Left-pad with '0' to length 2 without ever truncating (lpad would truncate)."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(2)), "0")


def clean_teacher(c) -> Column:
    """Drop every U+0020 and U+3000, then strip; inner newlines stay, null stays null."""
    return strip_text(F.translate(_col(c), " 　", ""))


def clean_location(c) -> Column:
    """Drop CR and LF, then strip; inner spaces stay."""
    return strip_text(F.translate(_col(c), "\r\n", ""))


def month_of(c) -> Column:
    """Digits right before the first 月, padded to two; null when there is none."""
    return pad2(F.nullif(F.regexp_extract(_col(c), MONTH, 1), F.lit("")))


def day_of(c) -> Column:
    """Digits at the end of the (stripped) text, optionally before 日/号, padded; else '01'."""
    return F.coalesce(pad2(F.nullif(F.regexp_extract(_col(c), DAY, 1), F.lit(""))), F.lit("01"))


def lesson_date(month, day, year: str = "2025") -> Column:
    """'<year>/<month or None>/<day>' as the import writes it."""
    return F.concat_ws("/", F.lit(str(year)), F.coalesce(_col(month), F.lit("None")), _col(day))


def explicit_range(title) -> tuple[Column, Column]:
    """First clock range in the title as (start, end), full-width colons made ASCII; null if none."""
    t = _col(title)
    start = F.nullif(F.regexp_extract(t, RANGE, 1), F.lit(""))
    end = F.nullif(F.regexp_extract(t, RANGE, 2), F.lit(""))
    return F.translate(start, "：", ":"), F.translate(end, "：", ":")


def daypart_range(slot) -> tuple[Column, Column, Column]:
    """(start, end, defaulted) from the part of day named in the slot text; first rule wins."""
    s = F.coalesce(_col(slot), F.lit(""))
    morning = s.contains("上午") | s.contains("早")
    afternoon = s.contains("午")
    evening = s.contains("晚") | s.contains("夜")
    start = (
        F.when(morning, "9:00").when(afternoon, "14:00").when(evening, "18:00").otherwise("9:00")
    )
    end = F.when(morning, "11:00").when(afternoon, "16:00").when(evening, "20:00").otherwise("11:00")
    defaulted = ~(morning | afternoon | evening)
    return start, end, defaulted


def clock_text(date_text, clock) -> Column:
    """'<date_text> <H:MM>:00'."""
    return F.concat(_col(date_text), F.lit(" "), _col(clock), F.lit(":00"))


def parse_lesson_ts(text) -> Column:
    """Typed copy of a lesson time text; null when it is not a valid date and time."""
    return F.translate(_col(text), "/", "-").try_cast("timestamp_ntz")


def clean_title(c) -> Column:
    """Remove every clock range, strip, and use '未命名课程' when nothing is left."""
    stripped = strip_text(F.regexp_replace(F.coalesce(_col(c), F.lit("")), RANGE, ""))
    return F.coalesce(F.nullif(stripped, F.lit("")), F.lit("未命名课程"))


def room_number(c) -> Column:
    """First run of decimal digits as a LONG; full-width digits convert, other kinds give null."""
    run = F.nullif(F.regexp_extract(_col(c), DIGITS, 0), F.lit(""))
    return F.translate(run, FULLWIDTH_DIGITS, ASCII_DIGITS).try_cast("long")


def epoch_text(c, tz: str = "Asia/Shanghai") -> Column:
    """Epoch seconds shown as 'yyyy-MM-dd HH:mm:ss' in zone ``tz``, whatever the session zone.

    Null for values outside the years 1 to 9999, such as milliseconds.
    """
    c = F.when(_col(c).between(-62_135_510_400, 253_402_214_400), _col(c))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), _col(c).cast("decimal(20,6)")
    )
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")


def teacher_status(teacher, job_title) -> Column:
    """'' for no teacher; '校内' when the job title is non-blank; else '校外'."""
    jt = strip_text(F.coalesce(_col(job_title), F.lit("")))
    return F.when(_col(teacher) == "", "").when(jt != "", "校内").otherwise("校外")


def reply_count(c) -> Column:
    """Number of replies kept; a missing list counts as empty."""
    return F.coalesce(F.size(_col(c)), F.lit(0))


def replies_json(c) -> Column:
    """Replies as a compact JSON array, null fields kept; '[]' when there are none."""
    return F.coalesce(F.to_json(_col(c), {"ignoreNullFields": "false"}), F.lit("[]"))


def day_file_key(day) -> Column:
    """'yyyy-MM-dd', the day as file names carry it."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def day_sheet_key(day) -> Column:
    """'MM.dd', the day as duty sheet names carry it."""
    return F.date_format(_col(day), "MM.dd")


def device_address(prefix, suffix) -> Column:
    """A device address: network prefix + the room's suffix."""
    return F.concat(_col(prefix), _col(suffix))


def file_name(path) -> Column:
    """The name after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)\z", 1)


def folder_of(path) -> Column:
    """The path up to (not including) its last '/'."""
    return F.regexp_extract(_col(path), r"\A(.*)/[^/]*\z", 1)


def export_name(path) -> Column:
    """'课表_' + file name without its last extension + '.xlsx'."""
    stem = F.regexp_replace(file_name(path), r"\.[^.]*\z", "")
    return F.concat(F.lit("课表_"), stem, F.lit(".xlsx"))


def unix_day_ts(day) -> Column:
    """00:00 UTC of a DATE as a TIMESTAMP, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * 86400)


def utc_date(ts) -> Column:
    """The UTC calendar date of a TIMESTAMP, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
