"""Loan book analytics: borrowers, their loans and the monthly payments.

Every job takes ``(spark, data_dir)`` and reads ``borrowers``, ``loans`` and
``loan_payments`` from ``data_dir``.  Payments are by far the largest table, so
the jobs reduce them per ``loan_id`` (partial aggregation, before any shuffle)
and only then join the much smaller per-loan result to loans and borrowers.
Each job has a SQL statement of the same result beside it, used as a test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.functions.binning import equal_width_bin_sql
from quarry.operators.histogram import histogram
from quarry.operators.ranking import top_k
from quarry.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "borrowers"),
        read_table(spark, data_dir, "loans"),
        read_table(spark, data_dir, "loan_payments"),
    )


def _payments_per_loan(payments: DataFrame) -> DataFrame:
    """Per loan: payment rows, non-NULL amounts and their sum."""
    return payments.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("payment_amount").alias("amounts"),
        F.sum("payment_amount").alias("amount_sum"),
    )


def loan_top_clients(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` borrowers with the highest mean payment over all their loans.

    Only payments of loans that belong to a known borrower count; every
    payment row counts, repeats included.  Ties go to the smaller client_id.
    """
    borrowers, loans, payments = _tables(spark, data_dir)
    per_loan = _payments_per_loan(payments)
    per_client = (
        per_loan.join(loans.select("loan_id", "client_id"), "loan_id")
        .join(borrowers.select("client_id"), "client_id")
        .groupBy("client_id")
        .agg((F.sum("amount_sum") / F.sum("amounts")).alias("mean_payment"))
        .where(F.col("mean_payment").isNotNull())
    )
    ranked = top_k(per_client, k, [F.col("mean_payment").desc(), F.col("client_id").asc()])
    return ranked.select("client_id", "mean_payment", "rank")


LOAN_TOP_CLIENTS_SQL = """
WITH j AS (
  SELECT b.client_id, p.payment_amount
  FROM borrowers b JOIN loans l ON b.client_id = l.client_id
  JOIN loan_payments p ON l.loan_id = p.loan_id),
m AS (SELECT client_id, avg(payment_amount) AS mean_payment FROM j GROUP BY client_id
      HAVING count(payment_amount) > 0)
SELECT client_id, mean_payment,
       CAST(row_number() OVER (ORDER BY mean_payment DESC, client_id) AS INTEGER) AS rank
FROM m ORDER BY mean_payment DESC, client_id LIMIT 5
"""


def loans_of_early_clients(spark: SparkSession, data_dir: str, before: str = "2001-01-01") -> DataFrame:
    """Distinct loans with at least one payment, given to borrowers who joined before ``before``."""
    borrowers, loans, payments = _tables(spark, data_dir)
    early = borrowers.where(F.col("joined") < F.lit(before).cast("date")).select("client_id")
    paid = payments.select("loan_id")
    loans_early = loans.select("loan_id", "client_id").join(early, "client_id").join(paid, "loan_id", "left_semi")
    return loans_early.agg(F.count_distinct("loan_id").cast("bigint").alias("n_loans"))


LOANS_OF_EARLY_CLIENTS_SQL = """
SELECT CAST(count(DISTINCT l.loan_id) AS BIGINT) AS n_loans
FROM borrowers b JOIN loans l ON b.client_id = l.client_id
JOIN loan_payments p ON l.loan_id = p.loan_id
WHERE b.joined < DATE '2001-01-01'
"""


def heavy_missers_mean(
    spark: SparkSession, data_dir: str, max_score: int = 700, min_missed: int = 50
) -> DataFrame:
    """Mean missed-payment count of low-score borrowers who missed more than ``min_missed``.

    One row: how many borrowers qualify and the mean of their missed counts.
    """
    borrowers, loans, payments = _tables(spark, data_dir)
    missed_per_loan = payments.where(F.col("missed") == 1).groupBy("loan_id").agg(F.count(F.lit(1)).alias("m"))
    low = borrowers.where(F.col("credit_score") < max_score).select("client_id")
    per_client = (
        missed_per_loan.join(loans.select("loan_id", "client_id"), "loan_id")
        .join(low, "client_id")
        .groupBy("client_id")
        .agg(F.sum("m").alias("missed"))
        .where(F.col("missed") > min_missed)
    )
    return per_client.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clients"),
        F.avg("missed").cast("double").alias("mean_missed"),
    )


HEAVY_MISSERS_MEAN_SQL = """
WITH c AS (
  SELECT b.client_id, count(*) AS missed
  FROM borrowers b JOIN loans l ON b.client_id = l.client_id
  JOIN loan_payments p ON l.loan_id = p.loan_id
  WHERE p.missed = 1 AND b.credit_score < 700
  GROUP BY b.client_id HAVING count(*) > 50)
SELECT CAST(count(*) AS BIGINT) AS n_clients, CAST(avg(missed) AS DOUBLE) AS mean_missed FROM c
"""


def largest_loans(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest loans by amount, ties to the smaller loan_id."""
    loans = read_table(spark, data_dir, "loans").select("loan_id", "client_id", "loan_amount")
    return top_k(loans, k, [F.col("loan_amount").desc(), F.col("loan_id").asc()])


LARGEST_LOANS_SQL = """
SELECT loan_id, client_id, loan_amount,
       CAST(row_number() OVER (ORDER BY loan_amount DESC, loan_id) AS INTEGER) AS rank
FROM loans ORDER BY loan_amount DESC, loan_id LIMIT 10
"""


def payments_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan type (NULL as its own type): payment rows, total and mean amount."""
    _, loans, payments = _tables(spark, data_dir)
    per_loan = _payments_per_loan(payments)
    return (
        per_loan.join(loans.select("loan_id", "loan_type"), "loan_id")
        .groupBy("loan_type")
        .agg(
            F.sum("rows").cast("bigint").alias("n_payments"),
            F.sum("amount_sum").alias("total_amount"),
            F.try_divide(F.sum("amount_sum"), F.sum("amounts")).alias("mean_amount"),
        )
    )


PAYMENTS_BY_LOAN_TYPE_SQL = """
SELECT l.loan_type, CAST(count(*) AS BIGINT) AS n_payments,
       sum(p.payment_amount) AS total_amount, avg(p.payment_amount) AS mean_amount
FROM loan_payments p JOIN loans l ON p.loan_id = l.loan_id
GROUP BY l.loan_type
"""


def payment_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Payment amounts in ``bins`` equal-width bins between the smallest and largest amount."""
    payments = read_table(spark, data_dir, "loan_payments")
    return histogram(payments, "payment_amount", bins).select("bin", "lower", "upper", "n")


PAYMENT_HISTOGRAM_SQL = f"""
WITH r AS (SELECT min(payment_amount) AS lo, max(payment_amount) AS hi FROM loan_payments),
b AS (
  SELECT {equal_width_bin_sql("p.payment_amount", "r.lo", "r.hi", 40)} AS bin
  FROM loan_payments p, r WHERE p.payment_amount IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
       r.lo + (g.bin - 1) * ((r.hi - r.lo) / 40) AS lower,
       r.lo + g.bin * ((r.hi - r.lo) / 40) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(1, 41) g(bin) CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
"""


def borrowers_joined_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers per year joined, with the running total over the years."""
    borrowers = read_table(spark, data_dir, "borrowers")
    per_year = borrowers.groupBy(F.year("joined").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    # The window runs over one row per year, never over borrowers.
    running = F.sum("n").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_year.select("year", F.col("n").cast("bigint"), running.cast("bigint").alias("running"))


BORROWERS_JOINED_RUNNING_SQL = """
WITH y AS (SELECT CAST(year(joined) AS INTEGER) AS year, count(*) AS n FROM borrowers GROUP BY 1)
SELECT year, CAST(n AS BIGINT) AS n,
       CAST(sum(n) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
FROM y
"""


def december_missed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the percentage of December payments that were missed."""
    payments = read_table(spark, data_dir, "loan_payments")
    dec = payments.where(F.month("payment_date") == 12)
    return dec.groupBy(F.year("payment_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("dec_payments"),
        F.count_if(F.col("missed") == 1).cast("bigint").alias("dec_missed"),
    ).withColumn("pct_missed", F.lit(100.0) * F.col("dec_missed") / F.col("dec_payments"))


DECEMBER_MISSED_RATE_SQL = """
SELECT CAST(year(payment_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS dec_payments,
       CAST(count(*) FILTER (WHERE missed = 1) AS BIGINT) AS dec_missed,
       100.0 * count(*) FILTER (WHERE missed = 1) / count(*) AS pct_missed
FROM loan_payments WHERE month(payment_date) = 12 GROUP BY 1
"""


def december_missed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of the year's missed payments that fell in December.

    NULL when the year has no missed December payment, as when the December
    side of the ratio is absent altogether.
    """
    payments = read_table(spark, data_dir, "loan_payments")
    missed = payments.where(F.col("missed") == 1)
    per_year = missed.groupBy(F.year("payment_date").cast("int").alias("year")).agg(
        F.count_if(F.month("payment_date") == 12).cast("bigint").alias("dec_missed"),
        F.count(F.lit(1)).cast("bigint").alias("year_missed"),
    )
    pct = F.when(F.col("dec_missed") > 0, F.lit(100.0) * F.col("dec_missed") / F.col("year_missed"))
    return per_year.withColumn("pct", pct.cast("double"))


DECEMBER_MISSED_SHARE_SQL = """
SELECT CAST(year(payment_date) AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE month(payment_date) = 12) AS BIGINT) AS dec_missed,
       CAST(count(*) AS BIGINT) AS year_missed,
       CASE WHEN count(*) FILTER (WHERE month(payment_date) = 12) > 0
            THEN 100.0 * count(*) FILTER (WHERE month(payment_date) = 12) / count(*) END AS pct
FROM loan_payments WHERE missed = 1 GROUP BY 1
"""


def loan_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the loan tables' keys, references and date order.

    Rules: ``orphan_client`` (loan of an unknown borrower), ``ends_before_start``,
    ``orphan_loan`` (payments of an unknown loan, n = its rows),
    ``repeated_payment`` (a payment row stored k > 1 times, n = k - 1) and
    ``duplicate_key`` (a loan_id or client_id stored more than once).
    Each rule is a join or a grouped count; none collects rows.
    """
    borrowers, loans, payments = _tables(spark, data_dir)

    def rule(df: DataFrame, name: str, id_col: str, n: F.Column) -> DataFrame:
        return df.select(F.lit(name).alias("rule"), F.col(id_col).cast("bigint").alias("id"), n.cast("bigint").alias("n"))

    orphan_client = rule(
        loans.join(borrowers.select("client_id"), "client_id", "left_anti"), "orphan_client", "loan_id", F.lit(1)
    )
    ends_before = rule(loans.where(F.col("loan_end") < F.col("loan_start")), "ends_before_start", "loan_id", F.lit(1))
    orphan_loan = rule(
        payments.groupBy("loan_id").agg(F.count(F.lit(1)).alias("k")).join(loans.select("loan_id"), "loan_id", "left_anti"),
        "orphan_loan",
        "loan_id",
        F.col("k"),
    )
    repeated = rule(
        payments.groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1),
        "repeated_payment",
        "loan_id",
        F.col("k") - 1,
    )
    dup_loan = rule(
        loans.groupBy("loan_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1), "duplicate_key", "loan_id", F.col("k")
    )
    dup_client = rule(
        borrowers.groupBy("client_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1),
        "duplicate_key",
        "client_id",
        F.col("k"),
    )
    return orphan_client.unionByName(ends_before).unionByName(orphan_loan).unionByName(repeated).unionByName(
        dup_loan
    ).unionByName(dup_client)


LOAN_CONSTRAINT_CHECK_SQL = """
SELECT 'orphan_client' AS rule, CAST(l.loan_id AS BIGINT) AS id, CAST(1 AS BIGINT) AS n
FROM loans l WHERE NOT EXISTS (SELECT 1 FROM borrowers b WHERE b.client_id = l.client_id)
UNION ALL
SELECT 'ends_before_start', loan_id, 1 FROM loans WHERE loan_end < loan_start
UNION ALL
SELECT 'orphan_loan', p.loan_id, count(*) FROM loan_payments p
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = p.loan_id) GROUP BY p.loan_id
UNION ALL
SELECT 'repeated_payment', loan_id, count(*) - 1 FROM loan_payments
GROUP BY loan_id, payment_amount, payment_date, missed HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key', loan_id, count(*) FROM loans GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key', client_id, count(*) FROM borrowers GROUP BY client_id HAVING count(*) > 1
"""


def payment_quantiles_approx(
    spark: SparkSession, data_dir: str, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment amounts per loan type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    aggregation is partial on every task and never sorts a whole group; with
    ``accuracy = 10000`` the rank error is at most 1/10000 of the group size.
    """
    _, loans, payments = _tables(spark, data_dir)
    joined = payments.select("loan_id", "payment_amount").join(loans.select("loan_id", "loan_type"), "loan_id")
    q = F.percentile_approx("payment_amount", list(probabilities), accuracy)
    agg = joined.groupBy("loan_type").agg(F.count("payment_amount").alias("n"), q.alias("q")).where(F.col("n") > 0)
    names = ["q50", "q90", "q99"]
    return agg.select(
        "loan_type", F.col("n").cast("bigint"), *[F.col("q")[i].cast("double").alias(nm) for i, nm in enumerate(names)]
    )
