"""Operators of the login-log pipeline.

Input rows have the shape of decoded log workbooks:
``site, day, path, row_no, landed_at, header ARRAY<STRING>, cells ARRAY<STRING>``,
one row per data row of one workbook, ``cells`` aligned with that file's ``header``.

A file landed twice repeats its rows under the same ``(path, row_no)``; such copies
count once.  A re-export under another path counts again.
"""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.text import header_key, unix_day_ts
from campusflow.operators.common import blocked_running_sum, in_parts, snapshot

USER_HEADER = "用户名"
# log2 of the number of sketch buckets used for approximate distinct counts.
SKETCH_LG_K = 14
TIME_HEADER = "操作时间"


def cell_by_name(name) -> Column:
    """The row's cell under header ``name`` (a Column or text); null where the file lacks it."""
    name = F.lit(name) if isinstance(name, str) else name
    return F.get(F.col("cells"), (F.array_position(F.col("header"), name) - 1).cast("int"))


def trailing_days(df: DataFrame, as_of: dt.date, days: int = 10, col: str = "day") -> DataFrame:
    """Keep rows whose ``col`` lies in [as_of - days, as_of - 1]; as_of itself is excluded.

    Written on the bare column, so the filter reaches the Parquet scan and prunes
    ``day=`` partitions.
    """
    start = as_of - dt.timedelta(days=days)
    return df.where((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(as_of)))


def landed_once(df: DataFrame) -> DataFrame:
    """One row per (path, row_no): a file landed twice counts once.

    Rows are dealt out by file first, so that no task sorts its whole input only to find
    that nearly all rows differ, and later counts per file or day combine early.  A very
    long file is cut into blocks, if its rows are named by numbers.
    """
    block = F.shiftright(F.col("row_no").try_cast("bigint"), 16)
    blocks = in_parts(df.withColumn("_block", block), "path", "_block")
    return blocks.dropDuplicates(["row_no", "path", "_block"]).drop("_block")


def merged_layout(rows: DataFrame) -> DataFrame:
    """Merged column layout per site: header names in order of first appearance.

    Files are taken by path in code-point order, each header left to right; a name is
    listed once, at its first appearance.  Returns ``site, position INT, name``.
    Only one header per file travels (partial aggregation by file), so the layout
    costs a scan of the header column, not of the rows.
    """
    # Spark would drop a plain distinct() before min() and then sort all rows to find the
    # minimum; with a count it first reduces them to one header per file by hashing.
    headers = rows.groupBy("site", "path", "header").agg(F.count(F.lit(1)).alias("_n")).where("_n > 0")
    files = headers.groupBy("site", "path").agg(F.min("header").alias("header"))
    names = files.select("site", "path", F.posexplode("header").alias("pos", "name"))
    first = names.groupBy("site", "name").agg(F.min(F.struct("path", "pos")).alias("first"))
    order = Window.partitionBy("site").orderBy("first")
    return first.select(
        "site", (F.row_number().over(order) - 1).cast("int").alias("position"), "name"
    )


def layout_name_at(layout: DataFrame, position: int) -> DataFrame:
    """``site, column_name``: the merged column at ``position`` of each site's layout."""
    return layout.where(F.col("position") == position).select("site", F.col("name").alias("column_name"))


def with_user_by_position(rows: DataFrame, layout: DataFrame, position: int = 1) -> DataFrame:
    """Add ``user``: the merged column at ``position``, read by header name from each row.

    A site whose layout is narrower than ``position`` has no user column: all null.
    """
    names = snapshot(layout_name_at(layout, position), "layout")
    return rows.join(names, "site", "left").withColumn("user", cell_by_name(F.col("column_name")))


def with_user_by_header(rows: DataFrame, header: str = USER_HEADER) -> DataFrame:
    """Add ``user``: the row's cell under the header named exactly ``header``."""
    return rows.withColumn("user", cell_by_name(header))


def login_counts(users: DataFrame) -> DataFrame:
    """``site, user, n``: rows per exact user text; null users are not counted."""
    return (
        landed_once(users.select("site", "path", "row_no", "user"))
        .where(F.col("user").isNotNull())
        .groupBy("site", "user")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def totals_per_site(users: DataFrame) -> DataFrame:
    """``site, total_rows, null_users, distinct_users`` for rows carrying ``user``."""
    return (
        landed_once(users.select("site", "path", "row_no", "user"))
        .groupBy("site")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(F.col("user").isNull(), 1)).alias("null_users"),
            F.count_distinct("user").alias("distinct_users"),
        )
    )


def report_lines(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Text report lines per site: totals, distinct users, a blank, then users by frequency.

    ``site, line_no INT, line``.  User lines are ordered by count descending, ties by
    user text in code-point order.
    """
    head = totals.select(
        "site",
        F.array(
            F.struct(F.lit(1).alias("line_no"), F.format_string("总数据行数: %d", "total_rows").alias("line")),
            F.struct(F.lit(2).alias("line_no"), F.format_string("登录涉及人数： %d", "distinct_users").alias("line")),
            F.struct(F.lit(3).alias("line_no"), F.lit("").alias("line")),
        ).alias("lines"),
    ).select("site", F.inline("lines"))
    users = frequency_ranks(counts).select(
        "site",
        (F.col("rank") + 3).alias("line_no"),
        F.concat(F.col("user"), F.lit(" 出现次数: "), F.col("n").cast("string")).alias("line"),
    )
    return head.unionByName(users).select("site", F.col("line_no").cast("int"), "line")


def frequency_ranks(counts: DataFrame) -> DataFrame:
    """``site, user, n, rank``: 1, 2, ... per site by ``n`` descending, ties by user text.

    A site's users are not numbered in one task.  The rows are range-partitioned on
    (site, n descending, user), so every partition holds one contiguous slice of that
    order and a site with very many users spans many partitions; each row's number is
    its place inside its partition plus the rows of the same site in earlier
    partitions.  The slices are written once so both uses see the same slice numbers.
    """
    ranged = snapshot(
        counts.select("site", "user", "n")
        .repartitionByRange(F.col("site"), F.desc("n"), F.col("user"))
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_neg_n", -F.col("n"))
        .withColumn("_one", F.lit(1))
    )
    ranked = blocked_running_sum(ranged, ["site"], F.col("_slice"), ["_neg_n", "user"], "_one", "rank")
    return ranked.select("site", "user", "n", "rank")


def aligned_rows(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Rows aligned to their site's merged layout: one cell per merged column, by name.

    ``site, day, path, row_no, landed_at, cells``; null where a file lacks a name.
    """
    names = layout.groupBy("site").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "name"))), lambda s: s["name"]).alias(
            "names"
        )
    )
    aligned = rows.join(snapshot(names, "layout"), "site", "left").select(
        "site",
        "day",
        "path",
        "row_no",
        "landed_at",
        F.transform(
            "names",
            lambda n: F.get(F.col("cells"), (F.array_position(F.col("header"), n) - 1).cast("int")),
        ).alias("cells"),
    )
    return landed_once(aligned)


def rows_per_file(rows: DataFrame) -> DataFrame:
    """``path, site, day, landed_at, n_rows``: distinct data rows of each landed file."""
    return rows.groupBy("path").agg(
        F.min("site").alias("site"),
        F.min("day").alias("day"),
        F.min("landed_at").alias("landed_at"),
        F.count_distinct("row_no").alias("n_rows"),
    )


def daily_activity(users: DataFrame) -> DataFrame:
    """``site, day, n_rows, n_files, distinct_users`` per file day."""
    return (
        landed_once(users.select("site", "day", "path", "row_no", "user"))
        .groupBy("site", "day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("path").alias("n_files"),
            F.count_distinct("user").alias("distinct_users"),
        )
    )


def approx_distinct(c: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Approximate distinct non-null values: a mergeable HLL sketch (Apache DataSketches).

    Small groups stay in the sketch's exact-coupon modes, so they are counted almost
    exactly; large groups have a relative standard error of about 1.04 / 2^(lg_k/2)
    (0.8 % at the default), far inside a 5 % bound.  Sketches merge map-side, so only
    one sketch per group and partition is shuffled.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double")


def approx_daily_activity(users: DataFrame) -> DataFrame:
    """``site, day, n_rows, approx_users``: exact rows, sketched distinct users."""
    return (
        landed_once(users.select("site", "day", "path", "row_no", "user"))
        .groupBy("site", "day")
        .agg(F.count(F.lit(1)).alias("n_rows"), approx_distinct(F.col("user")).alias("approx_users"))
    )


def weekly_activity(users: DataFrame) -> DataFrame:
    """``site, week_start, n_rows, n_days, distinct_users`` per ISO week, named by its Monday."""
    week = F.date_trunc("week", "day").cast("date").alias("week_start")
    return (
        landed_once(users.select("site", "day", "path", "row_no", "user"))
        .groupBy("site", week)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("day").alias("n_days"),
            F.count_distinct("user").alias("distinct_users"),
        )
    )


def user_daily_counts(users: DataFrame) -> DataFrame:
    """``site, user, day, n``: rows per user and file day."""
    return (
        landed_once(users.select("site", "day", "path", "row_no", "user"))
        .where(F.col("user").isNotNull())
        .groupBy("site", "user", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# year-month-day or year/month/day, a space, hour:minute[:second]; one separator kind.
TIME_SHAPE = r"\A([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?\z"


def parse_log_time(c: Column) -> Column:
    """The log time text as TIMESTAMP_NTZ; null when unreadable or not a valid date and time."""

    def part(i):
        return F.nullif(F.regexp_extract(c, TIME_SHAPE, i), F.lit("")).cast("int")

    sec = F.coalesce(part(7), F.lit(0))
    return F.when(
        c.rlike(TIME_SHAPE),
        F.try_make_timestamp_ntz(part(1), part(3), part(4), part(5), part(6), sec),
    )


def time_check(rows: DataFrame) -> DataFrame:
    """Per file: ``path, site, day, n_rows, unreadable, other_day`` for the '操作时间' cell."""
    ts = parse_log_time(cell_by_name(TIME_HEADER))
    checked = landed_once(rows.select("site", "day", "path", "row_no", ts.alias("ts")))
    return checked.groupBy("path").agg(
        F.min("site").alias("site"),
        F.min("day").alias("day"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("unreadable"),
        F.count(F.when(F.col("ts").isNotNull() & (F.to_date("ts") != F.col("day")), 1)).alias("other_day"),
    )


def late_files(files: DataFrame, window_days: int = 10) -> DataFrame:
    """Files whose earliest landing is on or after day + 2 at 00:00 UTC.

    ``files`` has ``path, site, day, landed_at`` (earliest landing per path).  Adds the
    whole days late, counted from day + 1, and the first and last window end that
    include the file's day.
    """
    next_day = F.unix_seconds(unix_day_ts(F.col("day"))) + 86400
    late = F.unix_seconds(F.col("landed_at")) - next_day
    return files.where(late >= 86400).select(
        "path",
        "site",
        "day",
        "landed_at",
        F.floor(late / 86400).cast("int").alias("days_late"),
        F.date_add("day", 1).alias("first_window_end"),
        F.date_add("day", window_days).alias("last_window_end"),
    )


def login_sessions(users: DataFrame, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """``site, user, start_ts, end_ts, n_rows``: each user's rows, split where nothing follows within ``pause``.

    ``users`` has ``site, user, path, row_no`` and the row's time ``ts``; rows without user
    or time are left out.  Sessions are first formed inside each day, so that a user with
    very many rows is spread over tasks.  Only the first and last session of a day can
    touch another day; these few are then joined in order.
    """
    rows = landed_once(users.select("site", "user", "path", "row_no", "ts"))
    rows = rows.where(F.col("user").isNotNull() & F.col("ts").isNotNull()).withColumn("_day", F.to_date("ts"))
    keys = ["site", "user", "_day"]
    rows = in_parts(rows.drop("path", "row_no"), *keys)
    in_day = Window.partitionBy(*keys).orderBy("ts")
    rows = rows.withColumn("_new", _begins_session(F.col("ts"), F.lag("ts").over(in_day), pause))
    rows = rows.withColumn("_no", F.sum("_new").over(in_day))
    formed = rows.groupBy(*keys, "_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_rows")
    )
    last = F.max("_no").over(Window.partitionBy(*keys))
    formed = snapshot(formed.withColumn("_edge", (F.col("_no") == 1) | (F.col("_no") == last)), "day-sessions")

    over_days = Window.partitionBy("site", "user").orderBy("start_ts")
    edges = in_parts(formed.where("_edge"), "site", "user")
    edges = edges.withColumn("_new", _begins_session(F.col("start_ts"), F.lag("end_ts").over(over_days), pause))
    edges = edges.withColumn("_no", F.sum("_new").over(over_days))
    joined = edges.groupBy("site", "user", "_no").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_rows").alias("n_rows")
    )
    return joined.drop("_no").unionByName(formed.where("NOT _edge").drop("_day", "_no", "_edge"))


def _begins_session(start: Column, end_before: Column, pause: dt.timedelta) -> Column:
    """1 where a new session begins, else 0."""
    return F.when(start <= end_before + F.lit(pause), 0).otherwise(1)


def missing_days(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``site, first_day, last_day, days``: runs of days from ``start`` to ``end`` without any row of the site.

    A gap lies between two neighbouring days with rows, or between one and an end of the span.
    """
    one = dt.timedelta(days=1)
    inside = F.col("day").between(F.lit(start), F.lit(end))
    present = rows.select("site", "day").where(inside).distinct()
    ends = rows.select("site").distinct().select("site", F.explode(F.array(F.lit(start - one), F.lit(end + one))).alias("day"))
    following = F.lead("day").over(Window.partitionBy("site").orderBy("day"))
    gaps = present.unionByName(ends).withColumn("_next", following).where(F.datediff("_next", "day") > 1)
    return gaps.select(
        "site",
        F.date_add("day", 1).alias("first_day"),
        F.date_sub("_next", 1).alias("last_day"),
        (F.datediff("_next", "day") - 1).cast("long").alias("days"),
    )


# Full-width forms of the printable ASCII characters, and the characters they stand for.
_WIDE = "".join(map(chr, range(0xFF01, 0xFF5F)))
_PLAIN = "".join(map(chr, range(0x21, 0x7F)))


def account_of(user: Column) -> Column:
    """The user text without white space, with full-width characters as ASCII and A-Z in lower case."""
    return F.translate(header_key(user), _WIDE + ascii_uppercase, _PLAIN.lower() + ascii_lowercase)


def name_variants(users: DataFrame) -> DataFrame:
    """``site, account, names, n_rows`` for accounts that appear under several spellings."""
    spellings = login_counts(users).groupBy("site", account_of(F.col("user")).alias("account"))
    found = spellings.agg(F.array_sort(F.collect_list("user")).alias("names"), F.sum("n").alias("n_rows"))
    return found.where(F.size("names") > 1)


def daily_user_summaries(users: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``site, day, users``: a mergeable sketch of each day's distinct users, null where all users are null."""
    return users.groupBy("site", "day").agg(F.hll_sketch_agg("user", lg_k).alias("users"))


def window_users(summaries: DataFrame, days: int) -> DataFrame:
    """``site, window_end, n_days, approx_users`` for every window of ``days`` days before its end.

    Works on the daily summaries alone: a day's sketch goes to the windows that hold the day.
    """
    ends = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("window_end")
    merged = summaries.select("site", "users", ends).groupBy("site", "window_end")
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).cast("double")
    return merged.agg(F.count(F.lit(1)).alias("n_days"), estimate.alias("approx_users"))
