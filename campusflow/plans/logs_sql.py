"""Reference SQL (DuckDB dialect) for the log jobs, over tables registered under their names.

Used by the tests to check the Spark jobs; each constant states what one job returns
for the default window (as_of 2025-01-20, ten days).
"""

_WINDOW_USERS = """
WITH w AS (
    SELECT * FROM log_rows WHERE day >= DATE '2025-01-10' AND day < DATE '2025-01-20'
), files AS (
    SELECT site, path, min(header) AS header FROM w GROUP BY site, path
), names AS (
    SELECT site, path, unnest(header) AS name, generate_subscripts(header, 1) AS pos FROM files
), firsts AS (
    SELECT site, name, path, pos,
           row_number() OVER (PARTITION BY site, name ORDER BY path, pos) AS rn
    FROM names
), layout AS (
    SELECT site, name, row_number() OVER (PARTITION BY site ORDER BY path, pos) - 1 AS position
    FROM firsts WHERE rn = 1
), ucol AS (
    SELECT site, name AS ucol FROM layout WHERE position = 1
), u AS (
    SELECT DISTINCT w.site, w.path, w.row_no, w.cells[list_position(w.header, ucol.ucol)] AS "user"
    FROM w LEFT JOIN ucol USING (site)
)
"""

LOGIN_ACTIVITY = _WINDOW_USERS + """
SELECT site, "user", count(*)::BIGINT AS n FROM u WHERE "user" IS NOT NULL GROUP BY site, "user"
"""

LOG_TOTALS = _WINDOW_USERS + """
SELECT site, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE "user" IS NULL)::BIGINT AS null_users,
       count(DISTINCT "user")::BIGINT AS distinct_users
FROM u GROUP BY site
"""

LOGIN_REPORT = _WINDOW_USERS + """
, counts AS (
    SELECT site, "user", count(*) AS n FROM u WHERE "user" IS NOT NULL GROUP BY site, "user"
), totals AS (
    SELECT site, count(*) AS total_rows, count(DISTINCT "user") AS distinct_users FROM u GROUP BY site
)
SELECT site, 1::INT AS line_no, '总数据行数: ' || total_rows AS line FROM totals
UNION ALL SELECT site, 2::INT, '登录涉及人数： ' || distinct_users FROM totals
UNION ALL SELECT site, 3::INT, '' FROM totals
UNION ALL
SELECT site, (3 + row_number() OVER (PARTITION BY site ORDER BY n DESC, "user"))::INT,
       "user" || ' 出现次数: ' || n
FROM counts
"""

_ALL_LAYOUT = """
WITH files AS (
    SELECT site, path, min(header) AS header FROM log_rows GROUP BY site, path
), names AS (
    SELECT site, path, unnest(header) AS name, generate_subscripts(header, 1) AS pos FROM files
), firsts AS (
    SELECT site, name, path, pos,
           row_number() OVER (PARTITION BY site, name ORDER BY path, pos) AS rn
    FROM names
), layout AS (
    SELECT site, name, (row_number() OVER (PARTITION BY site ORDER BY path, pos) - 1)::INT AS position
    FROM firsts WHERE rn = 1
)
"""

MERGED_LOG_COLUMNS = _ALL_LAYOUT + "SELECT site, position, name FROM layout"

MERGED_LOG = _ALL_LAYOUT + """
, names_per_site AS (
    SELECT site, list(name ORDER BY position) AS names FROM layout GROUP BY site
), once AS (
    SELECT DISTINCT site, day, path, row_no, landed_at, header, cells FROM log_rows
)
SELECT o.site, o.day, o.path, o.row_no, o.landed_at,
       list_transform(s.names, lambda x: o.cells[list_position(o.header, x)]) AS cells
FROM once o JOIN names_per_site s USING (site)
"""

ROWS_PER_FILE = """
SELECT path, min(site) AS site, min(day) AS day, min(landed_at) AS landed_at,
       count(DISTINCT row_no)::BIGINT AS n_rows
FROM log_rows GROUP BY path
"""

_USER_ROWS = """
WITH u AS (
    SELECT DISTINCT site, day, path, row_no, cells[list_position(header, '用户名')] AS "user" FROM log_rows
)
"""

DAILY_ACTIVE_USERS = _USER_ROWS + """
SELECT site, day, count(*)::BIGINT AS n_rows, count(DISTINCT path)::BIGINT AS n_files,
       count(DISTINCT "user")::BIGINT AS distinct_users
FROM u GROUP BY site, day
"""

WEEKLY_SITE_ACTIVITY = _USER_ROWS + """
SELECT site, date_trunc('week', day)::DATE AS week_start, count(*)::BIGINT AS n_rows,
       count(DISTINCT day)::BIGINT AS n_days, count(DISTINCT "user")::BIGINT AS distinct_users
FROM u GROUP BY ALL
"""

USER_DAILY_LOGINS = _USER_ROWS + """
SELECT site, "user", day, count(*)::BIGINT AS n FROM u WHERE "user" IS NOT NULL GROUP BY site, "user", day
"""

LOG_TIME_CHECK = """
WITH t AS (
    SELECT DISTINCT site, day, path, row_no, cells[list_position(header, '操作时间')] AS tx FROM log_rows
), p AS (
    SELECT *, CASE WHEN regexp_full_match(tx, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?')
                     OR regexp_full_match(tx, '([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?')
              THEN try_strptime(regexp_replace(tx, '/', '-', 'g')
                                || CASE WHEN length(tx) - length(replace(tx, ':', '')) = 1 THEN ':00' ELSE '' END,
                                '%Y-%m-%d %H:%M:%S') END AS ts
    FROM t
)
SELECT path, min(site) AS site, min(day) AS day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE ts IS NULL)::BIGINT AS unreadable,
       count(*) FILTER (WHERE ts IS NOT NULL AND CAST(ts AS DATE) <> day)::BIGINT AS other_day
FROM p GROUP BY path
"""

LATE_LOG_FILES = """
WITH f AS (SELECT path, min(site) AS site, min(day) AS day, min(landed_at) AS landed_at FROM log_rows GROUP BY path),
g AS (SELECT *, epoch(landed_at) - epoch(CAST(day + 1 AS TIMESTAMP)) AS late FROM f)
SELECT path, site, day, landed_at, floor(late / 86400)::INT AS days_late,
       CAST(day + 1 AS DATE) AS first_window_end, CAST(day + 10 AS DATE) AS last_window_end
FROM g WHERE late >= 86400
"""

LOGIN_SESSIONS = """
WITH t AS (
    SELECT DISTINCT site, path, row_no, cells[list_position(header, '用户名')] AS "user",
           cells[list_position(header, '操作时间')] AS tx FROM log_rows
), p AS (
    SELECT site, "user",
           try_strptime(regexp_replace(tx, '/', '-', 'g')
                        || CASE WHEN length(tx) - length(replace(tx, ':', '')) = 1 THEN ':00' ELSE '' END,
                        '%Y-%m-%d %H:%M:%S') AS ts
    FROM t
    WHERE regexp_full_match(tx, '[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?')
), b AS (
    SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM p WHERE "user" IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY site, "user" ORDER BY ts)
), s AS (
    SELECT *, sum(begins) OVER (PARTITION BY site, "user" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS no FROM b
)
SELECT site, "user", min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS n_rows FROM s GROUP BY site, "user", no
"""

MISSING_LOG_DAYS = """
WITH span AS (SELECT unnest(generate_series(DATE '2024-09-02', DATE '2025-01-19', INTERVAL 1 DAY))::DATE AS day),
absent AS (
    SELECT site, day FROM (SELECT DISTINCT site FROM log_rows), span
    EXCEPT SELECT site, day FROM log_rows
), runs AS (
    SELECT site, day, day - row_number() OVER (PARTITION BY site ORDER BY day)::INT AS run FROM absent
)
SELECT site, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS days FROM runs GROUP BY site, run
"""

USER_NAME_VARIANTS = f"""
WITH t AS (
    SELECT DISTINCT site, path, row_no, cells[list_position(header, '用户名')] AS "user" FROM log_rows
), a AS (
    SELECT site, "user", count(*) AS n,
           lower(translate(regexp_replace("user", '[\\s\\x0B\\x1C-\\x1F\\x85\\p{{Z}}]', '', 'g'),
                           '{"".join(map(chr, range(0xFF01, 0xFF5F)))}',
                           '{"".join(map(chr, range(0x21, 0x7F))).replace("'", "''")}')) AS account
    FROM t WHERE "user" IS NOT NULL GROUP BY ALL
)
SELECT site, account, list("user" ORDER BY "user") AS names, sum(n)::BIGINT AS n_rows
FROM a GROUP BY site, account HAVING count(*) > 1
"""
