"""Web-visit analytics: de-duplicating double fires, sessions and channel reports.

The visit log holds ``(user_id, visit_time, medium)`` entries.  Tracking
fires twice now and then, so the analyses first drop entries that come within
ten seconds of the previous one: either of the whole log (the rule the
channel reports are defined on) or of the same user.  Whole-log ordering is
done with the bucketed sequence operators, never with a single-partition
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.operators.sequence import gaps_in_order, nulls_first, previous_row, running_sum
from quarry.session import write_named
from quarry.sources.tables import read_table, with_row_identity

TEN_SECONDS_US = 10 * 1_000_000
THIRTY_MINUTES_US = 30 * 60 * 1_000_000
# Rate card: price per visit of each paid medium, in dollars.
RATE_CARD = {"Facebook": "1.00", "Google": "1.00", "Direct": "1.00"}


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "visit_log").select("user_id", "visit_time", "medium")
    return with_row_identity(log).withColumn("t_us", F.unix_micros("visit_time"))


def _whole_log_gaps(spark: SparkSession, data_dir: str, from_epoch: bool) -> DataFrame:
    log = _log(spark, data_dir)
    return gaps_in_order(log, [], "t_us", [F.col("user_id"), *nulls_first("medium")], "_row", from_epoch=from_epoch)


def per_user_kept(log: DataFrame, min_gap_us: int = TEN_SECONDS_US) -> DataFrame:
    """Entries of ``log`` more than ``min_gap_us`` after the same user's previous entry.

    ``log`` has ``user_id, visit_time, medium`` and a unique row identity ``_row``.
    """
    log = log.withColumn("t_us", F.unix_micros("visit_time"))
    return _kept(gaps_in_order(log, ["user_id"], "t_us", nulls_first("medium"), "_row"), min_gap_us)


def _kept(gapped: DataFrame, min_gap_us: int) -> DataFrame:
    keep = F.col("gap_us").isNull() | (F.col("gap_us") > min_gap_us)
    return gapped.where(keep).select("user_id", "visit_time", "medium", "gap_us")


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry with the time since the previous entry of the whole log.

    Order: visit_time, user_id, medium (NULL first); the first entry's gap is
    measured from the epoch.
    """
    return _whole_log_gaps(spark, data_dir, from_epoch=True).select("user_id", "visit_time", "medium", "gap_us")


VISIT_GAPS_SQL = """
SELECT user_id, visit_time, medium,
       CAST(epoch_us(visit_time) - coalesce(lag(epoch_us(visit_time)) OVER w, 0) AS BIGINT) AS gap_us
FROM visit_log WINDOW w AS (ORDER BY visit_time, user_id, medium NULLS FIRST)
"""


def debounced_log(spark: SparkSession, data_dir: str, min_gap_us: int = TEN_SECONDS_US) -> DataFrame:
    """Entries more than ``min_gap_us`` after the previous entry of the whole log (not written)."""
    return _kept(_whole_log_gaps(spark, data_dir, from_epoch=False), min_gap_us)


def visit_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop entries within ten seconds of the previous entry of the whole log.

    The gap is to the previous raw entry, kept or not, and users are ignored.
    The filtered log is written, so the reports built on it start from files.
    """
    return write_named(debounced_log(spark, data_dir), "visit_debounce")


VISIT_DEBOUNCE_SQL = """
WITH g AS (
  SELECT user_id, visit_time, medium,
         epoch_us(visit_time) - lag(epoch_us(visit_time)) OVER (ORDER BY visit_time, user_id, medium NULLS FIRST) AS gap_us
  FROM visit_log)
SELECT user_id, visit_time, medium, CAST(gap_us AS BIGINT) AS gap_us FROM g
WHERE gap_us IS NULL OR gap_us > 10000000
"""


def visit_debounce_per_user(spark: SparkSession, data_dir: str, min_gap_us: int = TEN_SECONDS_US) -> DataFrame:
    """Drop each user's entries within ten seconds of that user's previous entry."""
    log = with_row_identity(read_table(spark, data_dir, "visit_log").select("user_id", "visit_time", "medium"))
    return per_user_kept(log, min_gap_us)


VISIT_DEBOUNCE_PER_USER_SQL = """
WITH g AS (
  SELECT user_id, visit_time, medium,
         epoch_us(visit_time) - lag(epoch_us(visit_time)) OVER (PARTITION BY user_id ORDER BY visit_time, medium NULLS FIRST) AS gap_us
  FROM visit_log)
SELECT user_id, visit_time, medium, CAST(gap_us AS BIGINT) AS gap_us FROM g
WHERE gap_us IS NULL OR gap_us > 10000000
"""


def visit_gap_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest kept gap of the de-duplicated log, and its time span."""
    kept = visit_debounce(spark, data_dir)
    agg = kept.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_kept"),
        F.min("gap_us").alias("min_gap_us"),
        F.max("gap_us").alias("max_gap_us"),
        F.min("visit_time").alias("first_time"),
        F.max("visit_time").alias("last_time"),
    )
    return agg.withColumn("span_us", (F.unix_micros("last_time") - F.unix_micros("first_time")).cast("bigint"))


VISIT_GAP_SPAN_SQL = """
WITH g AS (
  SELECT visit_time,
         epoch_us(visit_time) - lag(epoch_us(visit_time)) OVER (ORDER BY visit_time, user_id, medium NULLS FIRST) AS gap_us
  FROM visit_log),
k AS (SELECT * FROM g WHERE gap_us IS NULL OR gap_us > 10000000)
SELECT CAST(count(*) AS BIGINT) AS n_kept, CAST(min(gap_us) AS BIGINT) AS min_gap_us, CAST(max(gap_us) AS BIGINT) AS max_gap_us,
       min(visit_time) AS first_time, max(visit_time) AS last_time,
       CAST(epoch_us(max(visit_time)) - epoch_us(min(visit_time)) AS BIGINT) AS span_us
FROM k
"""


def visit_first_last_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first and last raw entry (by time, then medium with NULL first).

    A pure aggregation: ``min``/``max`` of a (time, medium) sort key are
    computed partially on every task, so a very active user costs nothing
    extra.
    """
    log = read_table(spark, data_dir, "visit_log")
    key = F.struct(F.col("visit_time").alias("t"), *[c.alias(f"m{i}") for i, c in enumerate(nulls_first("medium"))])
    agg = log.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.min(key).alias("first"), F.max(key).alias("last")
    )
    return agg.select(
        "user_id",
        "n_rows",
        F.col("first.t").alias("first_time"),
        F.col("first.m1").alias("first_medium"),
        F.col("last.t").alias("last_time"),
        F.col("last.m1").alias("last_medium"),
    )


VISIT_FIRST_LAST_MEDIUM_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows,
       first(visit_time ORDER BY visit_time, medium NULLS FIRST) AS first_time,
       first(medium ORDER BY visit_time, medium NULLS FIRST) AS first_medium,
       last(visit_time ORDER BY visit_time, medium NULLS FIRST) AS last_time,
       last(medium ORDER BY visit_time, medium NULLS FIRST) AS last_medium
FROM visit_log GROUP BY user_id
"""


def sessions_of(entries: DataFrame, gap_us: int = THIRTY_MINUTES_US) -> DataFrame:
    """Group per-user entries (distinct times per user) into sessions.

    A session starts at a user's first entry and at every entry more than
    ``gap_us`` after the user's previous entry.  Session numbers come from a
    bucketed running count, so a user with a huge history is not one task.
    """
    e = entries.select("user_id", "visit_time", "medium").withColumn("t_us", F.unix_micros("visit_time"))
    e = previous_row(e, ["user_id"], "t_us", ["t_us"], THIRTY_MINUTES_US)
    starts = F.col("prev_t_us").isNull() | ((F.col("t_us") - F.col("prev_t_us")) > gap_us)
    e = e.withColumn("_start", starts.cast("int"))
    e = running_sum(e, ["user_id"], "t_us", "_start", THIRTY_MINUTES_US, "session_no")
    return e.groupBy("user_id", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("visit_time").alias("session_start"),
        F.max("visit_time").alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("n_entries"),
        F.min_by("medium", "t_us").alias("first_medium"),
        F.max_by("medium", "t_us").alias("last_medium"),
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user: a new one starts after 30 minutes without an entry.

    Built on the per-user de-duplicated log; a gap of exactly 30 minutes
    continues the session.
    """
    # Written first: the session steps read their input more than once.
    return sessions_of(write_named(visit_debounce_per_user(spark, data_dir), "visit_debounce_per_user"))


VISIT_SESSIONS_SQL = """
WITH g AS (
  SELECT user_id, visit_time, medium,
         epoch_us(visit_time) - lag(epoch_us(visit_time)) OVER (PARTITION BY user_id ORDER BY visit_time, medium NULLS FIRST) AS gap_us
  FROM visit_log),
d AS (SELECT user_id, visit_time, medium FROM g WHERE gap_us IS NULL OR gap_us > 10000000),
s AS (
  SELECT *, CASE WHEN lag(visit_time) OVER (PARTITION BY user_id ORDER BY visit_time) IS NULL
                   OR epoch_us(visit_time) - epoch_us(lag(visit_time) OVER (PARTITION BY user_id ORDER BY visit_time)) > 1800000000
                 THEN 1 ELSE 0 END AS new_session
  FROM d),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY visit_time ROWS UNBOUNDED PRECEDING) AS session_no FROM s)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(visit_time) AS session_start, max(visit_time) AS session_end,
       CAST(count(*) AS BIGINT) AS n_entries,
       first(medium ORDER BY visit_time) AS first_medium, last(medium ORDER BY visit_time) AS last_medium
FROM n GROUP BY user_id, session_no
"""


def channel_cost(spark: SparkSession, data_dir: str, rate_card: dict[str, str] | None = None) -> DataFrame:
    """Daily cost per paid medium by UTC date, one row per (day, medium) even when 0.

    The calendar runs from the earliest to the latest kept visit.  Its bounds
    are scalar subqueries, and it is built from them by ``sequence``, so no
    join ever pairs every row with every day.
    """
    rates = rate_card or RATE_CARD
    kept = visit_debounce(spark, data_dir).select(F.to_date("visit_time").alias("day"), "medium")
    paid = list(rates)
    counts = kept.where(F.col("medium").isin(paid)).groupBy("day", "medium").agg(F.count(F.lit(1)).alias("visits"))
    bounds = kept.select(F.struct(F.min("day").alias("lo"), F.max("day").alias("hi"))).scalar()
    card = spark.createDataFrame([(m, r) for m, r in rates.items()], "medium string, rate string").select(
        "medium", F.col("rate").cast("decimal(10,2)").alias("rate")
    )
    days = spark.range(1).select(F.explode(F.sequence(bounds.getField("lo"), bounds.getField("hi"))).alias("day"))
    grid = days.select("day", F.explode(F.array(*[F.lit(m) for m in paid])).alias("medium"))
    out = grid.join(counts, ["day", "medium"], "left").select(
        "day",
        "medium",
        F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
    )
    out = out.join(F.broadcast(card), "medium")
    return out.select("day", "medium", "visits", (F.col("visits") * F.col("rate")).cast("decimal(20,2)").alias("cost"))


CHANNEL_COST_SQL = """
WITH g AS (
  SELECT user_id, visit_time, medium,
         epoch_us(visit_time) - lag(epoch_us(visit_time)) OVER (ORDER BY visit_time, user_id, medium NULLS FIRST) AS gap_us
  FROM visit_log),
k AS (SELECT CAST(visit_time AS DATE) AS day, medium FROM g WHERE gap_us IS NULL OR gap_us > 10000000),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k),
media AS (SELECT * FROM (VALUES ('Facebook'), ('Google'), ('Direct')) m(medium)),
c AS (SELECT day, medium, count(*) AS visits FROM k GROUP BY day, medium)
SELECT d.day, m.medium, CAST(coalesce(c.visits, 0) AS BIGINT) AS visits,
       CAST(coalesce(c.visits, 0) * 1.00 AS DECIMAL(20,2)) AS cost
FROM days d CROSS JOIN media m LEFT JOIN c ON c.day = d.day AND c.medium = m.medium
"""


def channel_share(spark: SparkSession, data_dir: str, zone: str = "Asia/Singapore") -> DataFrame:
    """Percentage of each local day's kept visits that came from each medium."""
    kept = visit_debounce(spark, data_dir)
    local = kept.select(F.to_date(F.from_utc_timestamp("visit_time", zone)).alias("local_date"), "medium")
    per = local.groupBy("local_date", "medium").agg(F.count(F.lit(1)).alias("visits"))
    # The day total is a window over the (day, medium) counts, a handful of rows per day.
    total = F.sum("visits").over(Window.partitionBy("local_date"))
    per = per.withColumn("total", total)
    return per.where(F.col("medium").isNotNull()).select(
        "local_date",
        "medium",
        F.col("visits").cast("bigint"),
        F.col("total").cast("bigint"),
        (F.lit(100.0) * F.col("visits") / F.col("total")).alias("pct"),
    )


CHANNEL_SHARE_SQL = """
WITH g AS (
  SELECT user_id, visit_time, medium,
         epoch_us(visit_time) - lag(epoch_us(visit_time)) OVER (ORDER BY visit_time, user_id, medium NULLS FIRST) AS gap_us
  FROM visit_log),
k AS (SELECT CAST(timezone('Asia/Singapore', visit_time) AS DATE) AS local_date, medium FROM g
      WHERE gap_us IS NULL OR gap_us > 10000000),
t AS (SELECT local_date, count(*) AS total FROM k GROUP BY local_date)
SELECT k.local_date, k.medium, CAST(count(*) AS BIGINT) AS visits, CAST(t.total AS BIGINT) AS total,
       100.0 * count(*) / t.total AS pct
FROM k JOIN t ON k.local_date = t.local_date WHERE k.medium IS NOT NULL
GROUP BY k.local_date, k.medium, t.total
"""


def channel_attribution(
    spark: SparkSession, data_dir: str, first_weight: str = "0.4", last_weight: str = "0.6"
) -> DataFrame:
    """Credit each user's one order 40% to their first visit's medium and 60% to their last.

    First and last visit per user are found by ``min``/``max`` of a sort key
    (partial aggregation); the two credits per user are then summed per medium.
    """
    kept = visit_debounce(spark, data_dir)
    key = F.struct(F.col("visit_time").alias("t"), *[c.alias(f"m{i}") for i, c in enumerate(nulls_first("medium"))])
    users = kept.groupBy("user_id").agg(F.min(key).getField("m1").alias("first"), F.max(key).getField("m1").alias("last"))
    credits = users.select(
        F.inline(
            F.array(
                F.struct(F.col("first").alias("medium"), F.lit(first_weight).cast("decimal(2,1)").alias("w")),
                F.struct(F.col("last").alias("medium"), F.lit(last_weight).cast("decimal(2,1)").alias("w")),
            )
        )
    )
    n_users = users.select(F.count(F.lit(1))).scalar()
    per = credits.groupBy("medium").agg(F.sum("w").cast("decimal(20,1)").alias("attribution"))
    return per.select("medium", "attribution", (F.lit(100.0) * F.col("attribution").cast("double") / n_users).alias("pct"))


CHANNEL_ATTRIBUTION_SQL = """
WITH g AS (
  SELECT user_id, visit_time, medium,
         epoch_us(visit_time) - lag(epoch_us(visit_time)) OVER (ORDER BY visit_time, user_id, medium NULLS FIRST) AS gap_us
  FROM visit_log),
k AS (SELECT * FROM g WHERE gap_us IS NULL OR gap_us > 10000000),
u AS (SELECT user_id, first(medium ORDER BY visit_time, medium NULLS FIRST) AS f,
             last(medium ORDER BY visit_time, medium NULLS FIRST) AS l FROM k GROUP BY user_id),
c AS (SELECT f AS medium, 0.4 AS w FROM u UNION ALL SELECT l, 0.6 FROM u)
SELECT medium, CAST(sum(w) AS DECIMAL(20,1)) AS attribution,
       100.0 * CAST(sum(w) AS DOUBLE) / (SELECT count(*) FROM u) AS pct
FROM c GROUP BY medium
"""


def channel_cost_sessions(spark: SparkSession, data_dir: str, rate_card: dict[str, str] | None = None) -> DataFrame:
    """Daily cost per paid medium counting visits as sessions, by UTC date of the session start.

    A session (see :func:`visit_sessions`) is credited to the medium of its
    first entry.  One row per day from the first to the last session start
    and per paid medium, also when no session started that day.
    """
    rates = rate_card or RATE_CARD
    paid = list(rates)
    sessions = visit_sessions(spark, data_dir).select(
        F.to_date("session_start").alias("day"), F.col("first_medium").alias("medium")
    )
    counts = sessions.where(F.col("medium").isin(paid)).groupBy("day", "medium").agg(F.count(F.lit(1)).alias("sessions"))
    bounds = sessions.select(F.struct(F.min("day").alias("lo"), F.max("day").alias("hi"))).scalar()
    days = spark.range(1).select(F.explode(F.sequence(bounds.getField("lo"), bounds.getField("hi"))).alias("day"))
    grid = days.select("day", F.explode(F.array(*[F.lit(m) for m in paid])).alias("medium"))
    card = spark.createDataFrame(list(rates.items()), "medium string, rate string").select(
        "medium", F.col("rate").cast("decimal(10,2)").alias("rate")
    )
    out = grid.join(counts, ["day", "medium"], "left").join(F.broadcast(card), "medium")
    n = F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint")
    return out.select("day", "medium", n.alias("sessions"), (n * F.col("rate")).cast("decimal(20,2)").alias("cost"))


CHANNEL_COST_SESSIONS_SQL = (
    "WITH sess AS (" + VISIT_SESSIONS_SQL.strip() + """),
s AS (SELECT CAST(session_start AS DATE) AS day, first_medium AS medium FROM sess),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
media AS (SELECT * FROM (VALUES ('Facebook'), ('Google'), ('Direct')) m(medium)),
c AS (SELECT day, medium, count(*) AS n FROM s GROUP BY day, medium)
SELECT d.day, m.medium, CAST(coalesce(c.n, 0) AS BIGINT) AS sessions, CAST(coalesce(c.n, 0) * 1.00 AS DECIMAL(20,2)) AS cost
FROM days d CROSS JOIN media m LEFT JOIN c ON c.day = d.day AND c.medium = m.medium
"""
)
