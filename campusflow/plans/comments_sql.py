r"""Reference SQL (DuckDB dialect) for the comment export, over tables registered under their names.

Defaults: time zone Asia/Shanghai, cap 10000.  The crawl run is stated with a window
(a usable page is taken when its number equals its rank among usable pages), the
opposite way round from the Spark job's gap join, so the two check each other.
"""

_ITEM = '{"rpid":"BIGINT","count":"BIGINT","like":"BIGINT","ctime":"BIGINT","member":{"uname":"VARCHAR"},"content":{"message":"VARCHAR"}}'

_BASE = r"""
WITH lk AS (
    SELECT bvid, body, row_number() OVER (PARTITION BY bvid ORDER BY fetched_at DESC, body DESC) AS rn
    FROM video_lookups
), lv AS (
    SELECT bvid, CASE WHEN json_valid(body) THEN body END AS vb FROM lk WHERE rn = 1
), vid AS (
    SELECT bvid,
           coalesce(json_type(vb) = 'OBJECT', false) AS obj,
           TRY_CAST(json_extract(vb, '$.code') AS BIGINT) AS code,
           json_extract_string(vb, '$.message') AS message,
           TRY_CAST(json_extract(vb, '$.data.aid') AS BIGINT) AS aid
    FROM lv
), videos AS (
    SELECT bvid,
           CASE WHEN NOT obj THEN 'bad_json'
                WHEN code IS NULL OR code <> 0 THEN 'api_error'
                WHEN aid IS NULL OR aid = 0 THEN 'zero_id' ELSE 'ok' END AS status,
           aid, message
    FROM vid
), oids AS (
    SELECT DISTINCT aid AS oid FROM videos WHERE status = 'ok'
), lp AS (
    SELECT oid, page, fetched_at, body,
           row_number() OVER (PARTITION BY oid, page ORDER BY fetched_at DESC, body DESC) AS rn
    FROM comment_pages
), pv AS (
    SELECT oid, page, CASE WHEN json_valid(body) THEN body END AS vb FROM lp WHERE rn = 1
), pj AS (
    SELECT oid, page,
           coalesce(json_type(vb) = 'OBJECT', false) AS obj,
           json_transform(CASE WHEN json_type(vb) = 'OBJECT' THEN vb END, '{"data":{"replies":[__ITEM__]}}') AS j,
           json_type(CASE WHEN json_type(vb) = 'OBJECT' THEN vb END, '$.data') AS data_type
    FROM pv
), pages AS (
    SELECT oid, page, j.data.replies AS items,
           CASE WHEN NOT obj THEN 'bad_json'
                WHEN data_type IS NULL OR data_type = 'NULL' THEN 'no_data'
                WHEN j.data.replies IS NULL THEN 'no_replies'
                WHEN list_bool_or(list_transform(j.data.replies, lambda x:
                        x IS NULL OR x.rpid IS NULL OR x.count IS NULL OR x."like" IS NULL OR x.ctime IS NULL
                        OR x.member.uname IS NULL OR x.content.message IS NULL)) THEN 'bad_item'
                WHEN len(j.data.replies) = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM pj
), okp AS (
    SELECT p.oid, p.page, len(p.items) AS n, p.items,
           row_number() OVER (PARTITION BY p.oid ORDER BY p.page) AS rk
    FROM pages p JOIN oids o ON p.oid = o.oid WHERE p.status = 'ok'
), consecutive AS (
    SELECT oid, page, n, items, sum(n) OVER (PARTITION BY oid ORDER BY page) AS running_total
    FROM okp WHERE page = rk
), run AS (
    SELECT * FROM consecutive WHERE running_total - n < 10000
), roots AS (
    SELECT oid, page, pos::INT AS pos, it.rpid AS rpid, it.member.uname AS "user", it.content.message AS content,
           it."like" AS like_count,
           strftime(timezone('Asia/Shanghai', to_timestamp(it.ctime)), '%Y-%m-%d %H:%M:%S') AS time,
           it.count AS declared_count
    FROM (SELECT oid, page, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM run)
), lr AS (
    SELECT oid, root, body, row_number() OVER (PARTITION BY oid, root ORDER BY fetched_at DESC, body DESC) AS rn
    FROM reply_pages WHERE page = 1
), rv AS (
    SELECT oid, root, CASE WHEN json_valid(body) THEN body END AS vb FROM lr WHERE rn = 1
), rj AS (
    SELECT oid, root,
           json_transform(CASE WHEN json_type(vb) = 'OBJECT' THEN vb END, '{"data":{"replies":[__ITEM__]}}') AS j,
           json_type(CASE WHEN json_type(vb) = 'OBJECT' THEN vb END, '$.data') AS data_type
    FROM rv
), rp AS (
    SELECT oid, root,
           (j IS NOT NULL AND data_type IS NOT NULL AND data_type <> 'NULL' AND j.data.replies IS NOT NULL
            AND NOT list_bool_or(list_transform(j.data.replies, lambda x:
                    x IS NULL OR x."like" IS NULL OR x.ctime IS NULL OR x.member.uname IS NULL OR x.content.message IS NULL))
           ) AS usable,
           j.data.replies AS items
    FROM rj
), rp2 AS (
    SELECT oid, root, usable,
           CASE WHEN usable THEN list_transform(items[1:20], lambda x: {
               'user': x.member.uname, 'content': x.content.message, 'like_count': x."like",
               'time': strftime(timezone('Asia/Shanghai', to_timestamp(x.ctime)), '%Y-%m-%d %H:%M:%S')}) END AS replies
    FROM rp
), threads AS (
    SELECT r.*,
           CASE WHEN r.declared_count = 0 THEN [] ELSE coalesce(p.replies, []) END AS sub_comments,
           CASE WHEN p.usable IS NULL THEN 'none' WHEN p.usable THEN 'ok' ELSE 'bad' END AS reply_page
    FROM roots r LEFT JOIN rp2 p ON r.oid = p.oid AND r.rpid = p.root
)
""".replace("__ITEM__", _ITEM)

VIDEO_RESOLUTION = _BASE + """
SELECT bvid, status, CASE WHEN status = 'ok' THEN aid END AS oid,
       CASE WHEN status = 'api_error' THEN coalesce(message, '未知错误') END AS message
FROM videos
"""

LATEST_PAGES = _BASE + "SELECT oid, page, fetched_at, body FROM lp WHERE rn = 1"

PAGE_VALIDITY = _BASE + """
SELECT oid, page, status, (CASE WHEN status = 'ok' THEN len(items) ELSE 0 END)::INT AS n_items FROM pages
"""

CRAWL_PAGE_RUN = _BASE + "SELECT oid, page, n::INT AS n, running_total::BIGINT AS running_total FROM run"

ROOT_COMMENTS = _BASE + "SELECT * FROM roots"

REPLY_THREADS = _BASE + "SELECT oid, page, pos, rpid, sub_comments AS replies FROM threads"

COMMENT_THREADS = _BASE + """
SELECT oid, page, pos, rpid, "user", content, like_count, time, declared_count,
       len(sub_comments)::INT AS reply_count, sub_comments
FROM threads
"""

COMMENT_TOTALS = _BASE + """
, taken AS (SELECT oid, count(*) AS pages, sum(n) AS comments, max(page) AS last_page FROM run GROUP BY oid),
reps AS (SELECT oid, sum(len(sub_comments)) AS replies FROM threads GROUP BY oid),
base AS (
    SELECT o.oid, coalesce(t.pages, 0) AS pages, coalesce(t.comments, 0) AS comments,
           coalesce(r.replies, 0) AS replies, coalesce(t.last_page, 0) + 1 AS next_page
    FROM oids o LEFT JOIN taken t ON o.oid = t.oid LEFT JOIN reps r ON o.oid = r.oid
)
SELECT b.oid, b.pages::BIGINT AS pages, b.comments::BIGINT AS comments, b.replies::BIGINT AS replies,
       CASE WHEN b.comments >= 10000 THEN 'cap' WHEN p.status IS NULL THEN 'missing' ELSE p.status END AS stop
FROM base b LEFT JOIN pages p ON b.oid = p.oid AND b.next_page = p.page
"""

COMMENTER_COUNTS = _BASE + """
, users AS (
    SELECT oid, "user", 1 AS c, 0 AS r FROM threads
    UNION ALL
    SELECT oid, s."user", 0, 1 FROM (SELECT oid, unnest(sub_comments) AS s FROM threads)
)
SELECT oid, "user", sum(c)::BIGINT AS n_comments, sum(r)::BIGINT AS n_replies FROM users GROUP BY oid, "user"
"""

REPLY_TRUNCATION = _BASE + """
SELECT oid, page, pos, rpid, declared_count, len(sub_comments)::INT AS reply_count,
       CASE WHEN reply_page = 'none' THEN 'no_reply_page'
            WHEN reply_page = 'bad' THEN 'bad_reply_page'
            WHEN declared_count > 20 AND len(sub_comments) = 20 THEN 'cut_at_20'
            ELSE 'short_page' END AS reason
FROM threads WHERE declared_count > len(sub_comments)
"""

COMMENTS_PER_DAY = _BASE + """
, d AS (
    SELECT oid, CAST(substr(time, 1, 10) AS DATE) AS local_date, 1 AS c, 0 AS r FROM threads
    UNION ALL
    SELECT oid, CAST(substr(s.time, 1, 10) AS DATE), 0, 1 FROM (SELECT oid, unnest(sub_comments) AS s FROM threads)
)
SELECT oid, local_date, sum(c)::BIGINT AS n_comments, sum(r)::BIGINT AS n_replies FROM d GROUP BY oid, local_date
"""

REPEATED_COMMENTS = _BASE + """
SELECT oid, rpid, count(*)::BIGINT AS n, list_sort(list_distinct(list(page)))::INT[] AS pages
FROM roots GROUP BY oid, rpid HAVING count(*) > 1
"""

COMMENT_TERMS = _BASE + r"""
, texts AS (
    SELECT row_number() OVER () AS id, oid, text
    FROM (SELECT oid, content AS text FROM threads
          UNION ALL SELECT oid, unnest(list_transform(sub_comments, lambda r: r.content)) FROM threads)
    WHERE text IS NOT NULL
), terms AS (
    SELECT id, oid, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS term FROM texts
    UNION SELECT id, oid, unnest(list_filter(list_transform(range(1, length(text)), lambda i: substring(text, i, 2)),
                                             lambda p: regexp_full_match(p, '[\x{4E00}-\x{9FFF}]{2}'))) FROM texts
), counts AS (SELECT oid, term, count(*) AS n_texts FROM terms GROUP BY oid, term),
spread AS (SELECT term, count(*) AS n_videos FROM counts GROUP BY term)
SELECT oid, term, n_texts, n_videos, n_texts * ln(1 + (SELECT count(DISTINCT oid) FROM texts) / n_videos) AS score
FROM counts JOIN spread USING (term)
"""

COMMENT_CSV_EXPORT = _BASE + """
SELECT oid, "user", content, like_count, time, len(sub_comments)::INT AS reply_count,
       to_json(sub_comments)::VARCHAR AS replies_json
FROM threads
"""

# Runs are found by joining each sighting with the crawls before and after it, not by windows.
COMMENT_HISTORY = r"""
WITH landed AS (
    SELECT DISTINCT ON (oid, crawl_at, page) oid, crawl_at, page, CASE WHEN json_valid(body) THEN body END AS body
    FROM comment_crawls WHERE oid IS NOT NULL AND crawl_at IS NOT NULL AND page IS NOT NULL
    ORDER BY oid, crawl_at, page, fetched_at DESC
), parsed AS (
    SELECT oid, crawl_at, page, json_type(body) = 'OBJECT' AS obj, json_type(body, '$.data') AS data_type,
           json_transform(CASE WHEN json_type(body) = 'OBJECT' THEN body END, '{"data":{"replies":[__ITEM__]}}').data.replies AS items
    FROM landed
), pages AS (
    SELECT oid, crawl_at, page, items,
           obj AND data_type <> 'NULL' AND (items IS NULL OR len(items) = 0) AS ends,
           len(items) > 0 AND len(list_filter(items, lambda x: x.rpid IS NULL OR x.count IS NULL OR x."like" IS NULL
               OR x.ctime IS NULL OR x.member.uname IS NULL OR x.content.message IS NULL)) = 0 AS usable
    FROM parsed WHERE page >= 1
), crawls AS (
    SELECT e.oid, e.crawl_at, e.page AS end_page, row_number() OVER (PARTITION BY e.oid ORDER BY e.crawl_at) AS k
    FROM pages e
    WHERE e.ends AND e.page - 1 = (SELECT count(*) FROM pages p
        WHERE p.oid = e.oid AND p.crawl_at = e.crawl_at AND p.page < e.page AND p.usable)
), items AS (
    SELECT oid, k, crawl_at, page, unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM pages JOIN crawls USING (oid, crawl_at) WHERE page < end_page
), seen AS (
    SELECT DISTINCT ON (oid, item.rpid, k) oid, item.rpid AS rpid, k, crawl_at,
           item.content.message AS content, item."like" AS like_count
    FROM items ORDER BY oid, item.rpid, k, page DESC, pos DESC
), firsts AS (
    SELECT s.* FROM seen s LEFT JOIN seen b ON b.oid = s.oid AND b.rpid = s.rpid AND b.k = s.k - 1 AND b.content = s.content
    WHERE b.k IS NULL
), lasts AS (
    SELECT s.*, n.crawl_at AS valid_to, o.k IS NOT NULL AS stays
    FROM seen s LEFT JOIN crawls n ON n.oid = s.oid AND n.k = s.k + 1
    LEFT JOIN seen o ON o.oid = s.oid AND o.rpid = s.rpid AND o.k = s.k + 1
    WHERE o.content IS DISTINCT FROM s.content
)
SELECT f.oid, f.rpid, f.crawl_at AS valid_from, l.valid_to, f.content, l.k - f.k + 1 AS n_crawls, l.like_count,
       CASE WHEN l.valid_to IS NULL THEN NULL WHEN l.stays THEN 'edited' ELSE 'gone' END AS ended_by
FROM firsts f ASOF JOIN lasts l ON f.oid = l.oid AND f.rpid = l.rpid AND f.k <= l.k
""".replace("__ITEM__", _ITEM)
