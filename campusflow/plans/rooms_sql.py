r"""Reference SQL (DuckDB dialect) for the room jobs, over tables registered under their names."""

_ROOMS = r"""
WITH loc AS (
    SELECT site, day, source, cells[7] AS location FROM room_bookings
    WHERE source = 'duty' OR (source = 'timetable' AND cells[6] = '已发布' AND contains(cells[7], '教学'))
), r AS (
    SELECT site, day, source,
           TRY_CAST(translate(nullif(regexp_extract(location, '\p{Nd}+', 0), ''), '０１２３４５６７８９', '0123456789') AS BIGINT) AS room
    FROM loc
), rooms AS (
    SELECT DISTINCT site, day, source, room FROM r WHERE room IS NOT NULL
), reg AS (
    SELECT DISTINCT site, room FROM room_registry
), split AS (
    SELECT rooms.site, rooms.day, rooms.source, rooms.room,
           CASE WHEN reg.room IS NOT NULL AND rooms.room NOT IN (101, 102, 103, 106, 309)
                THEN 'automatic' ELSE 'manual' END AS kind
    FROM rooms LEFT JOIN reg ON rooms.site = reg.site AND rooms.room = reg.room
), status AS (
    SELECT site, day,
           bool_or(read_ok) FILTER (WHERE source = 'timetable') AS tt_ok,
           bool_or(read_ok) FILTER (WHERE source = 'duty') AS duty_ok
    FROM source_reads GROUP BY site, day
), sets AS (
    SELECT site, day,
           list_sort(list_distinct(list(room) FILTER (WHERE kind = 'automatic' AND source = 'timetable'))) AS tt,
           list_sort(list_distinct(list(room) FILTER (WHERE kind = 'automatic' AND source = 'duty'))) AS du,
           list_sort(list_distinct(list(room) FILTER (WHERE kind = 'manual' AND source = 'duty'))) AS dm
    FROM split GROUP BY site, day
), rec AS (
    SELECT st.site, st.day,
           CASE WHEN st.tt_ok THEN coalesce(s.tt, []::BIGINT[]) END AS t,
           CASE WHEN st.duty_ok THEN coalesce(s.du, []::BIGINT[]) END AS d,
           CASE WHEN st.duty_ok THEN coalesce(s.dm, []::BIGINT[]) END AS dm
    FROM status st LEFT JOIN sets s ON st.site = s.site AND st.day = s.day
), recon AS (
    SELECT site, day,
           CASE WHEN t IS NULL OR d IS NULL THEN 'source_missing' WHEN t = d THEN 'match' ELSE 'mismatch' END AS status,
           t AS timetable_auto, d AS duty_auto,
           CASE WHEN t IS NOT NULL AND d IS NOT NULL
                THEN list_sort(list_filter(t, lambda x: NOT list_contains(d, x))) END AS only_timetable,
           CASE WHEN t IS NOT NULL AND d IS NOT NULL
                THEN list_sort(list_filter(d, lambda x: NOT list_contains(t, x))) END AS only_duty,
           dm AS duty_manual
    FROM rec
), power_on AS (
    SELECT s.site, s.day, s.room, g.address, '17' AS o, '1' AS v, '0' AS id
    FROM split s
    JOIN (SELECT DISTINCT site, day FROM source_reads WHERE source = 'duty' AND read_ok) ok
      ON s.site = ok.site AND s.day = ok.day
    JOIN room_registry g ON s.site = g.site AND s.room = g.room
    WHERE s.source = 'duty' AND s.kind = 'automatic'
), power_off AS (
    SELECT d.site, d.day, g.room, g.address, '17' AS o, '0' AS v, '0' AS id
    FROM (SELECT DISTINCT site, day FROM source_reads) d JOIN room_registry g ON d.site = g.site
)
"""

ROOMS_IN_USE = _ROOMS + "SELECT site, day, source, room FROM rooms"

ROOM_IDLE_DAYS = _ROOMS + """
, checked AS (
    SELECT site, day FROM source_reads WHERE read_ok GROUP BY site, day HAVING count(DISTINCT source) = 2
)
SELECT g.site, g.room, count(c.day)::BIGINT AS days_checked,
       count(c.day) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM rooms r WHERE r.site = g.site AND r.room = g.room AND r.day = c.day))::BIGINT AS idle_days
FROM (SELECT DISTINCT site, room FROM room_registry) g LEFT JOIN checked c ON c.site = g.site
GROUP BY g.site, g.room
"""

ROOM_SPLIT = _ROOMS + "SELECT site, day, source, room, kind FROM split"

ROOM_RECONCILIATION = _ROOMS + """
SELECT site, day, status, timetable_auto, duty_auto, only_timetable, only_duty FROM recon
"""

POWER_ON_PLAN = _ROOMS + "SELECT * FROM power_on"

POWER_OFF_PLAN = _ROOMS + "SELECT * FROM power_off"

MISMATCH_ALERTS = _ROOMS + r"""
, fmt AS (
    SELECT site, day, status,
           CASE WHEN timetable_auto IS NULL THEN '[]' WHEN len(timetable_auto) = 0 THEN 'set()'
                ELSE '{' || array_to_string(timetable_auto, ', ') || '}' END AS a,
           CASE WHEN duty_auto IS NULL THEN '[]' WHEN len(duty_auto) = 0 THEN 'set()'
                ELSE '{' || array_to_string(duty_auto, ', ') || '}' END AS b
    FROM recon WHERE status <> 'match'
)
SELECT site, day, status, '课表不一致' AS subject, '校园' || a || '；' || chr(10) || '文件' || b AS body FROM fmt
"""

ROOM_OPERATIONS = _ROOMS + """
SELECT r.site, r.day, r.status, r.timetable_auto, r.duty_auto, r.duty_manual,
       coalesce(n_on.n, 0)::BIGINT AS n_on, coalesce(n_off.n, 0)::BIGINT AS n_off
FROM recon r
LEFT JOIN (SELECT site, day, count(*) AS n FROM power_on GROUP BY site, day) n_on
  ON r.site = n_on.site AND r.day = n_on.day
LEFT JOIN (SELECT site, count(*) AS n FROM room_registry GROUP BY site) n_off ON r.site = n_off.site
"""

TIMETABLE_SLICE = """
SELECT site, day, row_no, cells[3] AS class, cells[4] AS course, cells[7] AS location
FROM room_bookings
WHERE source = 'timetable' AND day BETWEEN DATE '2024-09-02' AND DATE '2025-01-19' AND cells[6] = '已发布'
"""

REGISTRY_CHECK = """
SELECT site, room, count(*)::BIGINT AS n, list_sort(list(address)) AS addresses
FROM room_registry GROUP BY site, room HAVING count(*) > 1
"""

ROOM_USAGE_SUMMARY = _ROOMS + """
, per_day AS (
    SELECT site, room, day, min(kind) AS kind,
           bool_or(source = 'timetable') AS tt, bool_or(source = 'duty') AS du
    FROM split GROUP BY site, room, day
)
SELECT site, room, min(kind) AS kind,
       count(*) FILTER (WHERE tt)::BIGINT AS timetable_days,
       count(*) FILTER (WHERE du)::BIGINT AS duty_days,
       count(*) FILTER (WHERE tt AND du)::BIGINT AS both_days
FROM per_day GROUP BY site, room
"""

SITE_RECONCILIATION_SUMMARY = _ROOMS + """
SELECT site, count(*)::BIGINT AS days,
       count(*) FILTER (WHERE status = 'match')::BIGINT AS n_match,
       count(*) FILTER (WHERE status = 'mismatch')::BIGINT AS n_mismatch,
       count(*) FILTER (WHERE status = 'source_missing')::BIGINT AS n_missing
FROM recon GROUP BY site
"""

SOURCE_READ_FAILURES = """
SELECT site, source, detail, count(*)::BIGINT AS n, min(day) AS first_day, max(day) AS last_day
FROM source_reads WHERE NOT read_ok GROUP BY site, source, detail
"""

ALERT_HISTORY = _ROOMS + """
SELECT site, min(day) AS start_day, max(day) AS end_day, count(*)::BIGINT AS days,
       count(*) FILTER (WHERE status = 'mismatch')::BIGINT AS mismatch_days,
       count(*) FILTER (WHERE status = 'source_missing')::BIGINT AS missing_days,
       (max(day) - min(day) + 1)::INTEGER AS calendar_days
FROM (
    SELECT site, day, status,
           sum(CASE WHEN status = 'match' THEN 1 ELSE 0 END)
               OVER (PARTITION BY site ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM recon
) WHERE status <> 'match'
GROUP BY site, run
"""

POWER_PLAN_DIFF = _ROOMS + """
SELECT p.site, p.day, p.room, p.address
FROM power_on p
JOIN (SELECT DISTINCT site, day FROM source_reads WHERE source = 'timetable' AND read_ok) ok
  ON p.site = ok.site AND p.day = ok.day
WHERE NOT EXISTS (
    SELECT 1 FROM split s
    WHERE s.site = p.site AND s.day = p.day AND s.room = p.room AND s.source = 'timetable' AND s.kind = 'automatic'
)
"""

ROOM_TERMINAL_USE = _ROOMS + r"""
, logs AS (
    SELECT DISTINCT site, day, path, row_no, cells[list_position(header, '终端编号')] AS terminal FROM log_rows
), used AS (
    SELECT site, day, TRY_CAST(nullif(regexp_extract(terminal, '[0-9]+$'), '') AS BIGINT) AS room, count(*) AS n_rows FROM logs GROUP BY ALL
), compared AS (
    SELECT site, day FROM source_reads WHERE read_ok GROUP BY site, day HAVING count(DISTINCT source) = 2
    INTERSECT SELECT site, day FROM log_rows
), booked AS (SELECT DISTINCT site, day, room FROM rooms),
every AS (SELECT site, day, room FROM booked UNION SELECT site, day, room FROM used WHERE room IS NOT NULL)
SELECT e.site, e.day, e.room, coalesce(u.n_rows, 0)::BIGINT AS n_rows,
       CASE WHEN b.room IS NULL THEN 'unbooked' WHEN u.room IS NULL THEN 'unused' ELSE 'used' END AS status
FROM every e JOIN compared USING (site, day)
LEFT JOIN booked b ON (e.site, e.day, e.room) = (b.site, b.day, b.room)
LEFT JOIN used u ON (e.site, e.day, e.room) = (u.site, u.day, u.room)
WHERE (e.site, e.room) IN (SELECT (site, room) FROM room_registry)
"""
