import pytest
from pyspark.sql import functions as F

from quarry.plans import loans
from tests.oracle import assert_same

CASES = [
    (loans.loan_top_clients, loans.LOAN_TOP_CLIENTS_SQL),
    (loans.loans_of_early_clients, loans.LOANS_OF_EARLY_CLIENTS_SQL),
    (loans.heavy_missers_mean, loans.HEAVY_MISSERS_MEAN_SQL),
    (loans.largest_loans, loans.LARGEST_LOANS_SQL),
    (loans.payments_by_loan_type, loans.PAYMENTS_BY_LOAN_TYPE_SQL),
    (loans.payment_histogram, loans.PAYMENT_HISTOGRAM_SQL),
    (loans.borrowers_joined_running, loans.BORROWERS_JOINED_RUNNING_SQL),
    (loans.december_missed_rate, loans.DECEMBER_MISSED_RATE_SQL),
    (loans.december_missed_share, loans.DECEMBER_MISSED_SHARE_SQL),
    (loans.loan_constraint_check, loans.LOAN_CONSTRAINT_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_histogram_counts_add_up(spark, sf001):
    hist = loans.payment_histogram(spark, sf001).toPandas()
    assert list(hist["bin"]) == list(range(1, 41))
    n = spark.read.parquet(f"{sf001}/loan_payments.parquet").where(F.col("payment_amount").isNotNull()).count()
    assert hist["n"].sum() == n


def test_quantiles_within_rank_error(spark, sf001):
    got = loans.payment_quantiles_approx(spark, sf001).toPandas()
    pay = spark.read.parquet(f"{sf001}/loan_payments.parquet").toPandas()
    ln = spark.read.parquet(f"{sf001}/loans.parquet").toPandas()
    joined = pay.merge(ln[["loan_id", "loan_type"]], on="loan_id")
    for _, row in got.iterrows():
        grp = joined[joined["loan_type"].isna()] if row["loan_type"] is None else joined[joined["loan_type"] == row["loan_type"]]
        vals = sorted(grp["payment_amount"].dropna())
        assert row["n"] == len(vals)
        for p, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks, col
            assert any(abs(r - p * len(vals)) <= 0.01 * len(vals) + 1 for r in ranks)
