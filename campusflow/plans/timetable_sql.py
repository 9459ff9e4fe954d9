r"""Reference SQL (DuckDB dialect) for the timetable import, over ``timetable_cells``.

DuckDB's ``\s`` is ASCII-only, so the Unicode white space class is written out.  The
month carry is a plain window with IGNORE NULLS here (the Spark job uses a blocked
scan), and conflicts are a plain self-join on the teacher (the Spark job buckets by
time), so the two state the same results in different ways.
"""

# Unicode white space as Python's str.isspace() sees it.
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_RANGE = r"(\p{Nd}{1,2}[:：]\p{Nd}{2})[—\-～至](\p{Nd}{1,2}[:：]\p{Nd}{2})"

_CANON = """CASE regexp_replace(n, '{ws}', '', 'g')
    WHEN '日期' THEN '日期' WHEN '日期时间' THEN '日期'
    WHEN '时间' THEN '时间' WHEN '时段' THEN '时间' WHEN '上课时间' THEN '时间'
    WHEN '内容' THEN '内容' WHEN '教学内容' THEN '内容' WHEN '课程内容' THEN '内容' WHEN '授课内容' THEN '内容'
    WHEN '主讲人' THEN '主讲人' WHEN '教师' THEN '主讲人' WHEN '讲师' THEN '主讲人' WHEN '授课教师' THEN '主讲人'
    WHEN '职务职称' THEN '职务职称' WHEN '职称' THEN '职务职称' WHEN '职务' THEN '职务职称' WHEN '身份' THEN '职务职称'
    WHEN '上课地点' THEN '上课地点' WHEN '地点' THEN '上课地点' WHEN '授课地点' THEN '上课地点'
    END""".replace("{ws}", _WS)


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _pad2(expr: str) -> str:
    return f"lpad({expr}, greatest(length({expr}), 2)::INTEGER, '0')"


_BASE = (
    r"""
WITH rows_ AS (
    SELECT doc, table_no, row_no, list_transform(cells, lambda c: coalesce(__STRIP_C__, '')) AS cells
    FROM timetable_cells
), nb AS (
    SELECT * FROM rows_ WHERE list_bool_or(list_transform(cells, lambda c: c <> ''))
), firsts AS (
    SELECT doc, table_no, min(row_no) AS first_row FROM nb GROUP BY doc, table_no
), fr AS (
    SELECT f.doc, f.table_no, f.first_row, nb.cells AS first_cells
    FROM firsts f JOIN nb ON f.doc = nb.doc AND f.table_no = nb.table_no AND f.first_row = nb.row_no
), hdr AS (
    SELECT doc, table_no AS h_table, first_row AS h_row, first_cells AS header,
           list_transform(first_cells, lambda n: __CANON__) AS canon
    FROM (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY table_no) AS rn FROM fr) WHERE rn = 1
), tinfo AS (
    SELECT fr.doc, fr.table_no, fr.first_row, h.header, h.h_table,
           fr.table_no > h.h_table AND fr.first_cells = h.header AS repeats,
           fr.table_no > h.h_table AND len(fr.first_cells) <> len(h.header) AS width_off
    FROM fr JOIN hdr h ON fr.doc = h.doc
), data AS (
    SELECT nb.doc, nb.table_no, nb.row_no,
           CASE WHEN len(nb.cells) < len(t.header) THEN list_resize(nb.cells, len(t.header), '') ELSE nb.cells END AS cells,
           len(nb.cells) > len(t.header) AS too_long
    FROM nb JOIN tinfo t ON nb.doc = t.doc AND nb.table_no = t.table_no
    WHERE NOT (nb.row_no = t.first_row AND (nb.table_no = t.h_table OR t.repeats))
), fields AS (
    SELECT d.*,
           d.cells[list_position(h.canon, '日期')] AS date_cell,
           d.cells[list_position(h.canon, '时间')] AS slot_cell,
           d.cells[list_position(h.canon, '内容')] AS title_cell,
           d.cells[list_position(h.canon, '主讲人')] AS teacher_cell,
           d.cells[list_position(h.canon, '职务职称')] AS job_cell,
           d.cells[list_position(h.canon, '上课地点')] AS location_cell,
           list_position(h.canon, '日期') IS NOT NULL AS has_date
    FROM data d JOIN hdr h ON d.doc = h.doc
), checks AS (
    SELECT doc, count(*) AS n_rows, bool_or(too_long) AS any_long,
           bool_or(regexp_matches(date_cell, '\p{Nd}+月')) AS any_month
    FROM fields GROUP BY doc
), widths AS (
    SELECT doc, bool_or(width_off) AS w FROM tinfo GROUP BY doc
), dm AS (
    SELECT doc,
           list_filter(['日期', '时间', '内容', '主讲人', '职务职称', '上课地点'],
                       lambda c: len(list_filter(canon, lambda x: x = c)) > 1)[1] AS dup_name,
           list_filter(['日期', '时间', '内容', '主讲人', '职务职称', '上课地点'],
                       lambda c: NOT list_contains(canon, c))[1] AS missing_name
    FROM hdr
), rej0 AS (
    SELECT h.doc,
           CASE WHEN coalesce(w.w, false) OR coalesce(c.any_long, false) THEN 'width_mismatch'
                WHEN coalesce(c.n_rows, 0) = 0 THEN 'no_rows'
                WHEN dm.dup_name IS NOT NULL THEN 'duplicate_column'
                WHEN dm.missing_name IS NOT NULL THEN 'missing_column'
                WHEN NOT coalesce(c.any_month, false) THEN 'no_month' END AS reason,
           dm.dup_name, dm.missing_name
    FROM hdr h LEFT JOIN widths w ON h.doc = w.doc LEFT JOIN checks c ON h.doc = c.doc LEFT JOIN dm ON h.doc = dm.doc
), rejects AS (
    SELECT doc, reason,
           CASE WHEN reason = 'duplicate_column' THEN dup_name WHEN reason = 'missing_column' THEN missing_name END AS detail
    FROM rej0 WHERE reason IS NOT NULL
), dated AS (
    SELECT *,
           last_value(m IGNORE NULLS) OVER (PARTITION BY doc ORDER BY table_no, row_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month,
           coalesce(__PAD_DAY__, '01') AS day
    FROM (SELECT *, __PAD_MONTH__ AS m,
                 nullif(regexp_extract(date_cell, '(\p{Nd}+)[日号]?$', 1), '') AS dd
          FROM fields WHERE has_date)
), lessons0 AS (
    SELECT d.*, '2025/' || coalesce(d.month, 'None') || '/' || d.day AS date_text,
           nullif(regexp_extract(title_cell, '__RANGE__', 1), '') AS rs,
           nullif(regexp_extract(title_cell, '__RANGE__', 2), '') AS re_,
           CASE WHEN contains(slot_cell, '上午') OR contains(slot_cell, '早') THEN 1
                WHEN contains(slot_cell, '午') THEN 2
                WHEN contains(slot_cell, '晚') OR contains(slot_cell, '夜') THEN 3 ELSE 0 END AS part
    FROM dated d WHERE d.doc NOT IN (SELECT doc FROM rejects)
), lessons AS (
    SELECT *,
           date_text || ' ' || coalesce(replace(rs, '：', ':'), CASE part WHEN 2 THEN '14:00' WHEN 3 THEN '18:00' ELSE '9:00' END) || ':00' AS start_text,
           date_text || ' ' || coalesce(replace(re_, '：', ':'), CASE part WHEN 2 THEN '16:00' WHEN 3 THEN '20:00' ELSE '11:00' END) || ':00' AS end_text,
           coalesce(nullif(__STRIP_TITLE__, ''), '未命名课程') AS title,
           coalesce(__STRIP_TEACHER__, '') AS teacher,
           coalesce(__STRIP_LOCATION__, '') AS location
    FROM lessons0
), imported AS (
    SELECT *,
           CASE WHEN teacher = '' THEN '' WHEN coalesce(__STRIP_JOB__, '') <> '' THEN '校内' ELSE '校外' END AS teacher_status,
           try_strptime(start_text, '%Y/%m/%d %H:%M:%S') AS start_ts,
           try_strptime(end_text, '%Y/%m/%d %H:%M:%S') AS end_ts,
           '无' AS form, '' AS staff_audit
    FROM lessons
)
""".replace("__STRIP_C__", _strip("c"))
    .replace("__CANON__", _CANON)
    .replace("__PAD_DAY__", _pad2("dd"))
    .replace("__PAD_MONTH__", _pad2("nullif(regexp_extract(date_cell, '(\\p{Nd}+)月', 1), '')"))
    .replace("__RANGE__", _RANGE)
    .replace("__STRIP_TITLE__", _strip(f"regexp_replace(title_cell, '{_RANGE}', '', 'g')"))
    .replace("__STRIP_TEACHER__", _strip("translate(teacher_cell, ' 　', '')"))
    .replace("__STRIP_LOCATION__", _strip("translate(location_cell, chr(13) || chr(10), '')"))
    .replace("__STRIP_JOB__", _strip("job_cell"))
)

DOC_HEADER_MAP = _BASE + """
SELECT doc, (pos - 1)::INT AS position, name, canonical FROM (
    SELECT doc, unnest(header) AS name, unnest(canon) AS canonical, generate_subscripts(header, 1) AS pos FROM hdr
)
"""

NUMBERED_DOC_ROWS = _BASE + "SELECT doc, table_no, row_no, cells FROM data"

TIMETABLE_REJECTS = _BASE + "SELECT doc, reason, detail FROM rejects"

LESSON_DATES = _BASE + "SELECT doc, table_no, row_no, month, day, '2025/' || coalesce(month, 'None') || '/' || day AS date_text FROM dated"

LESSON_TIMES = _BASE + "SELECT doc, table_no, row_no, start_text, end_text, start_ts, end_ts FROM imported"

LESSON_TITLES = _BASE + "SELECT doc, table_no, row_no, title FROM imported"

LESSON_PEOPLE = _BASE + "SELECT doc, table_no, row_no, teacher, teacher_status, location FROM imported"

TIMETABLE_IMPORT = _BASE + """
SELECT doc, table_no, row_no, title, form, teacher, teacher_status, start_text, end_text, location, staff_audit,
       start_ts, end_ts
FROM imported
"""

IMPORT_WARNINGS = _BASE + """
SELECT doc, table_no, row_no, w AS warnings FROM (
    SELECT doc, table_no, row_no,
           list_filter([CASE WHEN month IS NULL THEN 'no_month_yet' END,
                        CASE WHEN dd IS NULL THEN 'day_defaulted' END,
                        CASE WHEN rs IS NULL AND part = 0 THEN 'slot_defaulted' END,
                        CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN 'invalid_time' END],
                       lambda x: x IS NOT NULL) AS w
    FROM imported
) WHERE len(w) > 0
"""

TIMETABLE_DOC_STATUS = _BASE + """
, per AS (SELECT doc, count(*) AS lessons, min(start_ts) AS first_start, max(start_ts) AS last_start FROM imported GROUP BY doc)
SELECT h.doc, CASE WHEN r.reason IS NULL THEN 'imported' ELSE 'rejected' END AS status, r.reason,
       (CASE WHEN r.reason IS NULL THEN coalesce(p.lessons, 0) ELSE 0 END)::BIGINT AS lessons,
       CASE WHEN r.reason IS NULL THEN p.first_start END AS first_start,
       CASE WHEN r.reason IS NULL THEN p.last_start END AS last_start,
       CASE WHEN r.reason IS NULL
            THEN '课表_' || regexp_replace(regexp_extract(h.doc, '([^/]*)$', 1), '\\.[^.]*$', '') || '.xlsx' END AS export_name
FROM hdr h LEFT JOIN rejects r ON h.doc = r.doc LEFT JOIN per p ON h.doc = p.doc
"""

LESSONS_PER_TEACHER = _BASE + """
SELECT teacher, count(*)::BIGINT AS lessons, count(DISTINCT doc)::BIGINT AS documents,
       coalesce(sum(CASE WHEN end_ts > start_ts THEN (epoch(end_ts) - epoch(start_ts)) / 3600.0 END), 0)::DOUBLE AS hours,
       count(*) FILTER (WHERE teacher_status = '校内')::BIGINT AS internal
FROM imported WHERE teacher <> '' GROUP BY teacher
"""

TEACHER_WEEKLY_LOAD = _BASE + """
SELECT teacher, year(week_start + INTERVAL 3 DAY)::INTEGER AS iso_year, weekofyear(week_start)::INTEGER AS iso_week,
       week_start, lessons, documents, hours
FROM (
    SELECT teacher, CAST(date_trunc('week', start_ts) AS DATE) AS week_start, count(*)::BIGINT AS lessons,
           count(DISTINCT doc)::BIGINT AS documents,
           coalesce(sum(CASE WHEN end_ts > start_ts THEN (epoch(end_ts) - epoch(start_ts)) / 3600.0 END), 0)::DOUBLE AS hours
    FROM imported WHERE teacher <> '' AND start_ts IS NOT NULL
    GROUP BY teacher, CAST(date_trunc('week', start_ts) AS DATE)
)
"""

TEACHER_SCHEDULE_CONFLICTS = _BASE + """
, v AS (SELECT * FROM imported WHERE teacher <> '' AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts)
SELECT a.teacher, a.doc AS doc_a, a.table_no AS table_no_a, a.row_no AS row_no_a,
       b.doc AS doc_b, b.table_no AS table_no_b, b.row_no AS row_no_b,
       greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end
FROM v a JOIN v b ON a.teacher = b.teacher
 AND (a.doc, a.table_no, a.row_no) < (b.doc, b.table_no, b.row_no)
 AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
"""
