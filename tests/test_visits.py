import tempfile

import pandas as pd
import pytest

from quarry.plans import visits
from tests.oracle import assert_same

CASES = [
    (visits.visit_gaps, visits.VISIT_GAPS_SQL),
    (visits.visit_debounce, visits.VISIT_DEBOUNCE_SQL),
    (visits.visit_debounce_per_user, visits.VISIT_DEBOUNCE_PER_USER_SQL),
    (visits.visit_gap_span, visits.VISIT_GAP_SPAN_SQL),
    (visits.visit_first_last_medium, visits.VISIT_FIRST_LAST_MEDIUM_SQL),
    (visits.visit_sessions, visits.VISIT_SESSIONS_SQL),
    (visits.channel_cost, visits.CHANNEL_COST_SQL),
    (visits.channel_share, visits.CHANNEL_SHARE_SQL),
    (visits.channel_attribution, visits.CHANNEL_ATTRIBUTION_SQL),
    (visits.channel_cost_sessions, visits.CHANNEL_COST_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


# Twenty-one visits of three users in March 2021 (UTC): day, time and medium.
VISITS = {
    1: "10 03:10:10 Google; 11 12:10:26 Direct; 12 14:13:11 Facebook; 12 23:34:47 Google; 14 02:31:32 Direct; 14 08:21:04 Facebook; "
       "15 12:20:42 Google; 15 13:30:37 Direct; 16 20:05:23 Facebook; 18 06:10:26 Google",
    2: "11 08:56:19 Direct; 12 19:43:58 Facebook; 14 01:10:37 Direct; 14 01:10:39 Google; 14 16:10:26 Facebook; 14 21:10:26 Google; "
       "14 23:15:41 Direct; 15 02:10:26 Direct",
    3: "14 04:21:04 Facebook; 14 05:19:57 Direct; 14 07:48:00 Google",
}


def _write_visits(spark, rows):
    folder = tempfile.mkdtemp(prefix="visits-")
    log = spark.createDataFrame(rows, "user_id long, time string, medium string")
    log.selectExpr("user_id", "timestamp(time) AS visit_time", "medium").write.parquet(f"{folder}/visit_log.parquet")
    return folder


def test_known_answers(spark):
    entries = [(user, *entry.split(" ")) for user, text in VISITS.items() for entry in text.split("; ")]
    folder = _write_visits(spark, [(user, f"2021-03-{day} {time}", medium) for user, day, time, medium in entries])
    kept = visits.visit_debounce(spark, folder)
    assert kept.count() == 20
    assert kept.where("user_id = 2 AND visit_time = '2021-03-14 01:10:39'").count() == 0
    assert visits.visit_gap_span(spark, folder).first()["min_gap_us"] == (33 * 60 + 4) * 1_000_000
    cost = visits.channel_cost(spark, folder).where("day = '2021-03-13' AND medium = 'Google'").first()
    assert cost["cost"] == 0
    share = visits.channel_share(spark, folder).where("local_date = '2021-03-14' AND medium = 'Direct'").first()
    assert (share["visits"], share["total"], share["pct"]) == (3, 6, 50)
    credit = {r["medium"]: float(r["attribution"]) for r in visits.channel_attribution(spark, folder).collect()}
    assert credit == {"Facebook": 0.4, "Direct": 1.0, "Google": 1.6}


def test_a_pause_of_half_an_hour(spark):
    # Made-up visits: pauses of exactly thirty minutes, and of a second more.
    times = ["10:00:00", "10:30:00", "11:00:01"]
    folder = _write_visits(spark, [(1, f"2021-03-14 {t}", "Direct") for t in times])
    assert_same(visits.visit_sessions(spark, folder), _one_file(folder), visits.VISIT_SESSIONS_SQL)


def _one_file(folder):
    """A folder with the visit table as a single file, which DuckDB reads."""
    out = tempfile.mkdtemp(prefix="visits-")
    pd.read_parquet(f"{folder}/visit_log.parquet").to_parquet(f"{out}/visit_log.parquet")
    return out
