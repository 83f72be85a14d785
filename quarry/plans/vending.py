"""Drink-station analytics: which flavor sits in which slot, and what people prefer.

Each station logs one line per dispense with the levels of its three flavor
slots after the dispense, but never which flavor is in which slot.  The jobs
here load the logs, infer the slot a dispense used (the level that fell) and
the slot that was refilled (the level that rose), carry flavor names forward
within refill epochs, and turn every flavored dispense into preference
scores: 2 for the chosen flavor and -1 for each stocked flavor passed over.

Every per-station sequence step uses the bucketed operators of
:mod:`quarry.operators.sequence`, so one station with a huge log is spread
over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.functions.binning import equal_width_bin_sql
from quarry.operators.histogram import histogram
from quarry.operators.sequence import dense_index, fill_around, previous_row, running_sum
from quarry.session import fresh_dir, write_named
from quarry.sources.tables import read_table

SLOTS = (1, 2, 3)
FULL_LEVEL = 500
WATER = "water"
# Lines per bucket of a station's log in the sequence operators.
LINE_BUCKET = 4096

VEND_COLUMNS = [
    "station_id", "line_no", "timestamp", "flavor_name", "amount_vended_L", "tank_level_after",
    "flav1_lvl_after", "flav2_lvl_after", "flav3_lvl_after", "country",
]


def typed_dispenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed dispense table, lazily (see :func:`vend_load`)."""
    log = read_table(spark, data_dir, "vend_log")
    stations = read_table(spark, data_dir, "stations").select(F.col("id").alias("station_id"), "country")
    # Rows with the same (station_id, line_no) are copies of one line.
    unique = log.dropDuplicates(["station_id", "line_no"])
    levels = F.split(F.col("flavor_levels_after"), ",", -1)
    typed = unique.select(
        "station_id", "line_no", "timestamp", "flavor_name", "amount_vended_L", "tank_level_after",
        *[F.trim(levels.getItem(i - 1)).cast("int").alias(f"flav{i}_lvl_after") for i in SLOTS],
    )
    return typed.join(stations, "station_id").select(*VEND_COLUMNS)


def vend_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dispense logs into one typed table and write it.

    Copies of a line are kept once, the three slot levels are split out of
    their comma-joined text (spaces trimmed), and the station's country is
    attached.  ``line_no``, not ``timestamp``, is the order within a station.
    """
    return write_named(typed_dispenses(spark, data_dir), "vend_load")


VEND_LOAD_CTE = """
vl AS (SELECT DISTINCT ON (station_id, line_no) * FROM vend_log),
vend AS (
  SELECT vl.station_id, vl.line_no, vl.timestamp, vl.flavor_name, vl.amount_vended_L, vl.tank_level_after,
         CAST(trim(split_part(flavor_levels_after, ',', 1)) AS INTEGER) AS flav1_lvl_after,
         CAST(trim(split_part(flavor_levels_after, ',', 2)) AS INTEGER) AS flav2_lvl_after,
         CAST(trim(split_part(flavor_levels_after, ',', 3)) AS INTEGER) AS flav3_lvl_after,
         s.country
  FROM vl JOIN stations s ON vl.station_id = s.id)
"""

VEND_LOAD_SQL = f"WITH {VEND_LOAD_CTE} SELECT * FROM vend"


def slot_events(dispenses: DataFrame) -> DataFrame:
    """Add ``used_slot`` and ``refill_slot`` to typed dispenses.

    delta_i is the previous line's level of slot i minus this line's (a
    station's first line compares with full slots).  The used slot is the
    first with the largest delta; the refilled slot is the first with the
    smallest delta when that delta is negative.
    """
    lvl = [f"flav{i}_lvl_after" for i in SLOTS]
    d = previous_row(dispenses, ["station_id"], "line_no", lvl, LINE_BUCKET)
    deltas = [F.coalesce(F.col(f"prev_{c}"), F.lit(FULL_LEVEL)) - F.col(c) for c in lvl]
    d = d.withColumns({f"_d{i}": deltas[i - 1] for i in SLOTS})
    hi = F.greatest(*[F.col(f"_d{i}") for i in SLOTS])
    lo = F.least(*[F.col(f"_d{i}") for i in SLOTS])
    used = F.when(F.col("_d1") == hi, 1).when(F.col("_d2") == hi, 2).otherwise(3)
    low_slot = F.when(F.col("_d1") == lo, 1).when(F.col("_d2") == lo, 2).otherwise(3)
    refill = F.when(lo < 0, low_slot)
    return d.withColumn("used_slot", used.cast("int")).withColumn("refill_slot", refill.cast("int")).drop(
        *[f"prev_{c}" for c in lvl], *[f"_d{i}" for i in SLOTS]
    )


def vend_slot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every dispense: the slot it used and the slot, if any, that was refilled."""
    return slot_events(typed_dispenses(spark, data_dir)).select("station_id", "line_no", "used_slot", "refill_slot")


SLOT_EVENTS_CTE = VEND_LOAD_CTE + """,
lagged AS (
  SELECT *,
    coalesce(lag(flav1_lvl_after) OVER w, 500) - flav1_lvl_after AS d1,
    coalesce(lag(flav2_lvl_after) OVER w, 500) - flav2_lvl_after AS d2,
    coalesce(lag(flav3_lvl_after) OVER w, 500) - flav3_lvl_after AS d3
  FROM vend WINDOW w AS (PARTITION BY station_id ORDER BY line_no)),
events AS (
  SELECT *,
    CAST(CASE WHEN d1 = greatest(d1, d2, d3) THEN 1 WHEN d2 = greatest(d1, d2, d3) THEN 2 ELSE 3 END AS INTEGER) AS used_slot,
    CAST(CASE WHEN least(d1, d2, d3) >= 0 THEN NULL WHEN d1 = least(d1, d2, d3) THEN 1
              WHEN d2 = least(d1, d2, d3) THEN 2 ELSE 3 END AS INTEGER) AS refill_slot
  FROM lagged)
"""

VEND_SLOT_EVENTS_SQL = f"WITH {SLOT_EVENTS_CTE} SELECT station_id, line_no, used_slot, refill_slot FROM events"


def slot_labels(events: DataFrame) -> DataFrame:
    """Add ``slot1_label`` to ``slot3_label``, the inferred flavor in each slot, to every dispense.

    For slot s an epoch starts at a station's first line and at every line
    that refills s.  A line observes its flavor for s when s is the used slot
    and the flavor is not water.  The label is the last observation of the
    epoch so far, else the epoch's first observation, else NULL.

    Refills without an observation are marked by an empty note, so the last
    note so far and the next one ahead never reach into another epoch.
    """
    notes = {}
    for i in SLOTS:
        refill = F.coalesce(F.col("refill_slot") == i, F.lit(False))
        seen = F.when((F.col("used_slot") == i) & (F.col("flavor_name") != WATER), F.col("flavor_name"))
        notes[f"_so_far{i}"] = F.when(refill | seen.isNotNull(), F.struct(seen.alias("flavor")))
        # Seen from before it, a refill ends the epoch whatever it observes.
        notes[f"_ahead{i}"] = F.when(refill | seen.isNotNull(), F.struct(F.when(~refill, seen).alias("flavor")))
    so_far, ahead = [f"_so_far{i}" for i in SLOTS], [f"_ahead{i}" for i in SLOTS]
    filled = fill_around(events.withColumns(notes), ["station_id"], "line_no", so_far, ahead, LINE_BUCKET)
    labels = {f"slot{i}_label": F.coalesce(f"_so_far{i}.flavor", f"_ahead{i}.flavor") for i in SLOTS}
    return filled.withColumns(labels).drop(*so_far, *ahead)


def by_slot(labelled: DataFrame) -> DataFrame:
    """One row per dispense and slot, with the slot's level and label."""
    slots = [F.struct(F.lit(i).alias("slot"), F.col(f"flav{i}_lvl_after").alias("level"), F.col(f"slot{i}_label").alias("label")) for i in SLOTS]
    return labelled.select("station_id", "line_no", "flavor_name", F.inline(F.array(*slots)))


def labelled_dispenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispenses with their slot labels, written: the input of every scoring job.

    The slot events are written first as well.  Each sequence step reads its
    input twice (rows and per-bucket summaries); starting the chain from
    written tables keeps the raw log from being re-read for every branch and
    lets a lost executor resume from the last written step.
    """
    events = write_named(slot_events(typed_dispenses(spark, data_dir)), "vend_slot_events")
    return write_named(slot_labels(events), "vend_slot_labels")


def labelled_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled dispenses with one row per slot."""
    return by_slot(labelled_dispenses(spark, data_dir))


def vend_slot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which flavor sits in each of a station's three slots, at every dispense."""
    return labelled_dispenses(spark, data_dir).select("station_id", "line_no", *[f"slot{i}_label" for i in SLOTS])


SLOT_LABELS_CTE = SLOT_EVENTS_CTE + """,
long AS (
  SELECT station_id, line_no, flavor_name, s.slot,
         CASE s.slot WHEN 1 THEN flav1_lvl_after WHEN 2 THEN flav2_lvl_after ELSE flav3_lvl_after END AS level,
         CASE WHEN refill_slot = s.slot THEN 1 ELSE 0 END AS refill,
         CASE WHEN used_slot = s.slot AND flavor_name <> 'water' THEN flavor_name END AS obs
  FROM events CROSS JOIN (VALUES (1), (2), (3)) s(slot)),
ep AS (SELECT *, sum(refill) OVER (PARTITION BY station_id, slot ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS epoch FROM long),
lab AS (
  SELECT *, coalesce(
      last(obs IGNORE NULLS) OVER (PARTITION BY station_id, slot, epoch ORDER BY line_no ROWS UNBOUNDED PRECEDING),
      first(obs IGNORE NULLS) OVER (PARTITION BY station_id, slot, epoch ORDER BY line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS label
  FROM ep)
"""

VEND_SLOT_LABELS_SQL = f"""WITH {SLOT_LABELS_CTE}
SELECT station_id, line_no, max(label) FILTER (WHERE slot = 1) AS slot1_label,
       max(label) FILTER (WHERE slot = 2) AS slot2_label, max(label) FILTER (WHERE slot = 3) AS slot3_label
FROM lab GROUP BY station_id, line_no
"""


def choice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (station_id, line_no, slot, flavor, score) ratings."""
    long = labelled_slots(spark, data_dir)
    score = (
        F.when(F.col("flavor_name") == WATER, F.lit(None))
        .when(F.col("label") == F.col("flavor_name"), F.lit(2))
        .when(F.col("level") > 0, F.lit(-1))
    )
    scored = long.withColumn("score", score.cast("int"))
    return scored.where(F.col("score").isNotNull() & F.col("label").isNotNull()).select(
        "station_id", "line_no", "slot", F.col("label").alias("flavor"), "score"
    )


def vend_choice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference scores of every flavored dispense; the ratings table is written.

    Per dispense and slot, first match wins: water gives none, the slot's
    label equal to the dispensed flavor gives 2, a slot still stocked gives -1,
    anything else none.
    """
    return write_named(choice_scores(spark, data_dir), "vend_ratings")


SCORES_CTE = SLOT_LABELS_CTE + """,
scores AS (
  SELECT station_id, line_no, slot, label AS flavor,
         CAST(CASE WHEN flavor_name = 'water' THEN NULL WHEN label = flavor_name THEN 2 WHEN level > 0 THEN -1 END AS INTEGER) AS score
  FROM lab)
"""

VEND_CHOICE_SCORES_SQL = f"WITH {SCORES_CTE} SELECT * FROM scores WHERE score IS NOT NULL AND flavor IS NOT NULL"


def flavor_scores(ratings: DataFrame) -> DataFrame:
    """Count and mean score per (station_id, flavor)."""
    return ratings.groupBy("station_id", "flavor").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("score").cast("double").alias("mean_score")
    )


def station_flavor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean preference score of each flavor at each station that scored it."""
    return flavor_scores(choice_scores(spark, data_dir))


STATION_FLAVOR_SCORES_SQL = f"""WITH {SCORES_CTE}
SELECT station_id, flavor, CAST(count(*) AS BIGINT) AS n, avg(score) AS mean_score
FROM scores WHERE score IS NOT NULL AND flavor IS NOT NULL GROUP BY station_id, flavor
"""


def flavor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flavors ranked by the plain mean of station means: every station weighs the same."""
    per_station = flavor_scores(choice_scores(spark, data_dir))
    per_flavor = per_station.groupBy("flavor").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_stations"), F.avg("mean_score").alias("mean_score")
    )
    # The rank window runs over one row per flavor.
    rank = F.row_number().over(Window.orderBy(F.col("mean_score").desc(), F.col("flavor")))
    return per_flavor.select("flavor", "n_stations", "mean_score", rank.cast("int").alias("rank"))


FLAVOR_LEADERBOARD_SQL = f"""WITH {SCORES_CTE},
sf AS (SELECT station_id, flavor, avg(score) AS m FROM scores WHERE score IS NOT NULL AND flavor IS NOT NULL GROUP BY 1, 2),
fl AS (SELECT flavor, count(*) AS n_stations, avg(m) AS mean_score FROM sf GROUP BY flavor)
SELECT flavor, CAST(n_stations AS BIGINT) AS n_stations, mean_score,
       CAST(row_number() OVER (ORDER BY mean_score DESC, flavor) AS INTEGER) AS rank FROM fl
"""


def station_flavor_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's best and worst scoring flavors, every tie kept."""
    per = flavor_scores(choice_scores(spark, data_dir))
    w = Window.partitionBy("station_id")
    marked = per.select(
        "station_id", "flavor", "mean_score",
        F.max("mean_score").over(w).alias("_hi"), F.min("mean_score").over(w).alias("_lo"),
    )
    tops = marked.where(F.col("mean_score") == F.col("_hi")).select("station_id", "flavor", F.lit("max").alias("extreme"), "mean_score")
    bottoms = marked.where(F.col("mean_score") == F.col("_lo")).select("station_id", "flavor", F.lit("min").alias("extreme"), "mean_score")
    return tops.unionByName(bottoms)


STATION_FLAVOR_EXTREMES_SQL = f"""WITH {SCORES_CTE},
sf AS (SELECT station_id, flavor, avg(score) AS m FROM scores WHERE score IS NOT NULL AND flavor IS NOT NULL GROUP BY 1, 2),
mk AS (SELECT *, max(m) OVER (PARTITION BY station_id) AS hi, min(m) OVER (PARTITION BY station_id) AS lo FROM sf)
SELECT station_id, flavor, 'max' AS extreme, m AS mean_score FROM mk WHERE m = hi
UNION ALL
SELECT station_id, flavor, 'min', m FROM mk WHERE m = lo
"""


def country_flavor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispenses per country and flavor as a full cross table, 0 where none.

    The grid is every present country times every present flavor, built by
    exploding the (small) distinct flavor list per country row rather than
    by joining without a key.
    """
    d = typed_dispenses(spark, data_dir).where(F.col("country").isNotNull())
    counts = d.groupBy("country", "flavor_name").agg(F.count(F.lit(1)).alias("n"))
    flavors = counts.select(F.sort_array(F.collect_set("flavor_name"))).scalar()
    grid = counts.select("country").distinct().select("country", F.explode(flavors).alias("flavor_name"))
    return grid.join(counts, ["country", "flavor_name"], "left").select(
        "country", "flavor_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


COUNTRY_FLAVOR_COUNTS_SQL = f"""WITH {VEND_LOAD_CTE},
v AS (SELECT * FROM vend WHERE country IS NOT NULL),
c AS (SELECT country, flavor_name, count(*) AS n FROM v GROUP BY 1, 2)
SELECT a.country, b.flavor_name, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT country FROM v) a CROSS JOIN (SELECT DISTINCT flavor_name FROM v) b
LEFT JOIN c ON c.country = a.country AND c.flavor_name = b.flavor_name
"""


def vend_time_histogram(spark: SparkSession, data_dir: str, bins: int = 152) -> DataFrame:
    """Dispenses per product in ``bins`` equal time bins over the product's own span."""
    d = typed_dispenses(spark, data_dir).select(
        "flavor_name", F.unix_micros(F.col("timestamp").cast("timestamp")).alias("t_us")
    )
    h = histogram(d, "t_us", bins, ["flavor_name"], edges=False)
    def as_ts(c: str):
        return F.timestamp_micros(F.col(c).cast("bigint")).cast("timestamp_ntz")

    return h.select("flavor_name", "bin", as_ts("lo").alias("t_min"), as_ts("hi").alias("t_max"), "n")


VEND_TIME_HISTOGRAM_SQL = f"""WITH {VEND_LOAD_CTE},
v AS (SELECT flavor_name, epoch_us(timestamp) AS t FROM vend),
r AS (SELECT flavor_name, min(t) AS lo, max(t) AS hi FROM v GROUP BY flavor_name),
b AS (SELECT v.flavor_name, {equal_width_bin_sql("v.t", "r.lo", "r.hi", 152)} AS bin
      FROM v JOIN r ON v.flavor_name = r.flavor_name),
c AS (SELECT flavor_name, bin, count(*) AS n FROM b GROUP BY 1, 2)
SELECT r.flavor_name, CAST(g.bin AS INTEGER) AS bin, make_timestamp(r.lo) AS t_min, make_timestamp(r.hi) AS t_max,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM r CROSS JOIN range(1, 153) g(bin) LEFT JOIN c ON c.flavor_name = r.flavor_name AND c.bin = g.bin
"""


def vend_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: log time span and how many lines are stamped before the line before them."""
    log = read_table(spark, data_dir, "vend_log").dropDuplicates(["station_id", "line_no"]).select(
        "station_id", "line_no", "timestamp"
    )
    d = previous_row(log, ["station_id"], "line_no", ["timestamp"], LINE_BUCKET)
    agg = d.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("timestamp") < F.col("prev_timestamp")).cast("bigint").alias("n_out_of_order"),
    )
    span = (F.unix_micros(F.col("last_ts").cast("timestamp")) - F.unix_micros(F.col("first_ts").cast("timestamp"))) / 1_000_000
    return agg.select(
        "station_id", "n_rows", "first_ts", "last_ts", F.floor(span).cast("bigint").alias("span_seconds"), "n_out_of_order"
    )


VEND_TIME_CHECK_SQL = """
WITH v AS (SELECT DISTINCT ON (station_id, line_no) station_id, line_no, timestamp FROM vend_log),
l AS (SELECT *, lag(timestamp) OVER (PARTITION BY station_id ORDER BY line_no) AS prev FROM v)
SELECT station_id, CAST(count(*) AS BIGINT) AS n_rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       CAST(floor((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1000000) AS BIGINT) AS span_seconds,
       CAST(count(*) FILTER (WHERE timestamp < prev) AS BIGINT) AS n_out_of_order
FROM l GROUP BY station_id
"""


def vend_export_entry_num(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed dispense table as CSV with a dense 0-based ``entry_num``.

    ``entry_num`` follows (station_id, line_no) with no gaps.  The CSV folder
    has a header line; the returned table is read back from it.
    """
    d = dense_index(typed_dispenses(spark, data_dir), ["station_id", "line_no"], "entry_num")
    out = d.select("entry_num", *VEND_COLUMNS)
    path = fresh_dir(spark, "vend_export")
    out.write.option("header", True).csv(path)
    return spark.read.schema(out.schema).option("header", True).csv(path)


VEND_EXPORT_ENTRY_NUM_SQL = f"""WITH {VEND_LOAD_CTE}
SELECT CAST(row_number() OVER (ORDER BY station_id, line_no) - 1 AS BIGINT) AS entry_num, * FROM vend
"""


def vend_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a slot stood empty, from its first empty line to the line after its last.

    Only lines at which a slot is empty, or was so on the line before, matter.
    Counting the periods begun so far numbers them, and one aggregation per
    period finds its start, length and end.
    """
    levels = [f"flav{i}_lvl_after" for i in SLOTS]
    lines = previous_row(vend_load(spark, data_dir), ["station_id"], "line_no", levels, LINE_BUCKET)
    is_empty = lambda level: F.coalesce(F.col(level) <= 0, F.lit(False))
    states = [F.struct(F.lit(i).alias("slot"), is_empty(c).alias("empty"), is_empty(f"prev_{c}").alias("was_empty")) for i, c in zip(SLOTS, levels)]
    slots = lines.select("station_id", "line_no", "timestamp", F.inline(F.array(*states))).where("empty or was_empty")
    begun = slots.withColumn("begins", (F.col("empty") & ~F.col("was_empty")).cast("int"))
    periods = running_sum(begun, ["station_id", "slot"], "line_no", "begins", LINE_BUCKET, "period")
    line = F.struct("line_no", "timestamp")
    found = periods.groupBy("station_id", "slot", "period").agg(
        F.min(line).alias("start"), F.count_if("empty").cast("bigint").alias("n_rows"), F.min(F.when(~F.col("empty"), line)).alias("end")
    )
    return found.select(
        "station_id", "slot", F.col("start.line_no").alias("start_line"), F.col("start.timestamp").alias("start_time"),
        "n_rows", F.col("end.line_no").alias("end_line"), F.col("end.timestamp").alias("end_time"),
    )


VEND_STOCKOUTS_SQL = f"""WITH {VEND_LOAD_CTE},
l AS (SELECT station_id, line_no, timestamp, s.slot,
             coalesce(CASE s.slot WHEN 1 THEN flav1_lvl_after WHEN 2 THEN flav2_lvl_after ELSE flav3_lvl_after END <= 0, false) AS empty
      FROM vend CROSS JOIN (VALUES (1), (2), (3)) s(slot)),
n AS (SELECT *, lead(line_no) OVER w AS next_line, lead(timestamp) OVER w AS next_time,
             count(*) FILTER (WHERE NOT empty) OVER (PARTITION BY station_id, slot ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS filled
      FROM l WINDOW w AS (PARTITION BY station_id, slot ORDER BY line_no))
SELECT station_id, slot, min(line_no) AS start_line, first(timestamp ORDER BY line_no) AS start_time, CAST(count(*) AS BIGINT) AS n_rows,
       last(next_line ORDER BY line_no) AS end_line, last(next_time ORDER BY line_no) AS end_time
FROM n WHERE empty GROUP BY station_id, slot, filled
"""


def flavor_station_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flavor with its mean score at every station, NULL where it has none.

    Every station lists its score of each flavor (flavors are few), and the
    lists are regrouped by flavor, so all rows name the same stations.
    """
    scores = write_named(station_flavor_scores(spark, data_dir), "flavor_scores")
    flavors = scores.select(F.collect_set("flavor")).scalar()
    known = F.map_from_entries(F.collect_list(F.struct("flavor", "mean_score"))).alias("known")
    cells = scores.groupBy("station_id").agg(known).select("station_id", "known", F.explode(flavors).alias("flavor"))
    cell = F.struct("station_id", F.try_element_at("known", F.col("flavor")).alias("score"))
    rows = cells.groupBy("flavor").agg(F.array_sort(F.collect_list(cell)).alias("cells"))
    return rows.select("flavor", F.col("cells.station_id").alias("station_ids"), F.col("cells.score").alias("scores"))


FLAVOR_STATION_MATRIX_SQL = f"""WITH {SCORES_CTE},
sf AS (SELECT station_id, flavor, avg(score) AS m FROM scores WHERE score IS NOT NULL AND flavor IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT f.flavor, s.station_id FROM (SELECT DISTINCT flavor FROM sf) f CROSS JOIN (SELECT DISTINCT station_id FROM sf) s)
SELECT flavor, list(station_id ORDER BY station_id) AS station_ids, list(m ORDER BY station_id) AS scores
FROM grid LEFT JOIN sf USING (flavor, station_id) GROUP BY flavor
"""
