import random
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import visits
from quarry.streaming import bars as sbars
from quarry.streaming import packets as spackets
from quarry.streaming import visits as svisits
from quarry.streaming.common import run_to_end
from tests.oracle import assert_same

CASES = [
    (spackets.packet_stream_counts, spackets.PACKET_STREAM_COUNTS_SQL),
    (svisits.visit_stream_sessions, svisits.VISIT_STREAM_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _split_into(spark, df, name, landing, parts, order_col):
    """Write ``df`` as ``parts`` files of a landing folder, later parts holding earlier rows."""
    n = df.count()
    ordered = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{landing}/{name}-{i:03d}.parquet"
        paths.append((ordered.where(F.col("_k") == i).drop("_k"), path))
    assert n > 0
    return paths


def test_visit_sessions_survive_restart_and_disorder(spark, sf001):
    log = spark.read.parquet(f"{sf001}/visit_log.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="vs-") + "/out"
    pieces = _split_into(spark, log, "visit_log", landing, 3, "visit_time")
    for i, (piece, path) in enumerate(pieces):
        piece.coalesce(1).write.parquet(path + ".dir")
        import glob
        import shutil

        produced = glob.glob(path + ".dir/*.parquet")[0]
        shutil.copy(produced, path)
        # A restart between arrivals: a new query on the same checkpoint.
        run_to_end(svisits.start_visit_sessions(spark, landing, "visit_log", out))
    got = svisits.current_sessions(spark, out)
    want = visits.visit_sessions(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_packet_counts_survive_restart(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/packet_lines.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="pc-") + "/out"
    import glob
    import shutil

    for piece, path in _split_into(spark, lines, "packet_lines", landing, 3, "line_id"):
        piece.coalesce(1).write.parquet(path + ".dir")
        shutil.copy(glob.glob(path + ".dir/*.parquet")[0], path)
        for q in spackets.start_packet_counts(spark, landing, "packet_lines", out):
            run_to_end(q)
    got = spackets.current_counts(spark, out)
    assert_same(got, sf001, spackets.PACKET_STREAM_COUNTS_SQL)


def test_bar_files_load_once_across_restarts(spark, tmp_path):
    # Made-up bar files, dropped one by one; the last is for an earlier day, one is a partial upload, one has no lines.
    landing, out = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    header = "line_no,time_text,open,high,low,close,volume_btc,volume_currency,weighted_price\n"
    load = lambda: run_to_end(sbars.start_bar_stream(spark, str(landing), f"{out}/bars", f"{out}/checkpoint", files_per_batch=1))
    line = "{},{},1.5,NaN,,2,3,4,5\n"
    (landing / "kraken-2024-03-02.csv").write_text(header + line.format(1, "00:00:00") + line.format(2, "00:01:00"))
    load()
    (landing / "kraken-2024-03-03.csv.part").write_text("1,00:0")
    (landing / "kraken-2024-03-04.csv").write_text(header)
    (landing / "kraken-2024-03-01.csv").write_text(header + line.format(1, "24:00:00"))
    load()
    load()
    rows = sorted((r.source, r.line_no, str(r.date_time), r.market, r.open, r.high != r.high, r.low) for r in spark.read.parquet(f"{out}/bars").collect())
    assert rows == [
        ("kraken-2024-03-01.csv", 1, "None", "kraken", 1.5, True, None),
        ("kraken-2024-03-02.csv", 1, "2024-03-02 00:00:00", "kraken", 1.5, True, None),
        ("kraken-2024-03-02.csv", 2, "2024-03-02 00:01:00", "kraken", 1.5, True, None),
    ]
    (landing / "kraken-2024-03-05.csv").write_text(header + "1,00:00:00,x,1,1,1,1,1,1\n")
    with pytest.raises(Exception):
        load()
    assert spark.read.parquet(f"{out}/bars").count() == 3


def test_bursts_do_not_depend_on_the_order_of_arrival():
    dice = random.Random(2)
    for _ in range(200):
        entries = [(dice.randint(0, 60) * 5_000_000, dice.choice([None, "a", "b"])) for _ in range(dice.randint(1, 12))]
        whole = svisits.join_bursts(*map(list, zip(*[(t, t, m) for t, m in entries])))
        dice.shuffle(entries)
        bursts = ([], [], [])
        for t, m in entries:
            bursts = svisits.join_bursts(bursts[0] + [t], bursts[1] + [t], bursts[2] + [m])
        assert bursts == whole


def test_a_batch_stores_few_rows_for_a_busy_user(spark, tmp_path):
    # Made-up log: one user with 500 entries in 25 seconds, and a last one after midnight.
    rows = spark.range(501).selectExpr("7L user_id", "timestamp_micros(86390000000 + IF(id = 500, 32000000, id * 50000)) visit_time", "'m' medium")
    svisits.write_days(rows, f"{tmp_path}/days", 0)
    stored = spark.read.parquet(f"{tmp_path}/days/rows/*").collect()
    assert sorted((r.day, len(r.starts)) for r in stored) == [(0, 1), (1, 3)]
    (session,) = svisits.current_sessions(spark, str(tmp_path)).collect()
    assert session.n_entries == 1
