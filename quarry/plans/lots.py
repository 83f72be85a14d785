"""Order-size ratios per traded symbol.

Orders are line items joined to their part: the symbol is the part's brand,
the quantity the line's quantity, and a symbol's minimum lot is the smallest
part size of that brand.  The ratios say how much of the trading happens at
the minimum lot and below ten lots, by order count and by quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.sources.tables import read_table

SMALL_LOTS = 10


def lot_size_ratios(spark: SparkSession, data_dir: str, small_lots: int = SMALL_LOTS) -> DataFrame:
    """Per symbol: orders, and shares at the minimum lot and below ``small_lots`` lots.

    Line items are first reduced to (part, quantity) counts on every task,
    so the join to parts and the final aggregation see far fewer rows than
    the line-item table holds.
    """
    lines = read_table(spark, data_dir, "lineitem")
    parts = read_table(spark, data_dir, "part").select("p_partkey", F.col("p_brand").alias("symbol"), "p_size")
    minimum = parts.groupBy("symbol").agg(F.min("p_size").alias("minimum"))
    per_part = lines.groupBy(F.col("l_partkey").alias("p_partkey"), F.col("l_quantity").alias("q")).agg(
        F.count(F.lit(1)).alias("c")
    )
    orders = per_part.join(parts.select("p_partkey", "symbol"), "p_partkey").join(minimum, "symbol")
    at_min = F.col("q") == F.col("minimum")
    small = F.col("q") < small_lots * F.col("minimum")
    agg = orders.groupBy("symbol").agg(
        F.sum("c").alias("n"),
        F.sum(F.when(at_min, F.col("c")).otherwise(0)).alias("n_min"),
        F.sum(F.when(small, F.col("c")).otherwise(0)).alias("n_small"),
        F.sum(F.col("q") * F.col("c")).alias("qty"),
        F.sum(F.when(at_min, F.col("q") * F.col("c")).otherwise(0)).alias("qty_min"),
        F.sum(F.when(small, F.col("q") * F.col("c")).otherwise(0)).alias("qty_small"),
    )

    def share(a: str, b: str):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    return agg.select(
        "symbol",
        F.col("n").cast("bigint").alias("n_orders"),
        share("n_min", "n").alias("min_count_ratio"),
        share("n_small", "n").alias("small_count_ratio"),
        share("qty_min", "qty").alias("min_qty_ratio"),
        share("qty_small", "qty").alias("small_qty_ratio"),
    )


LOT_SIZE_RATIOS_SQL = """
WITH m AS (SELECT p_brand AS symbol, min(p_size) AS minimum FROM part GROUP BY p_brand),
o AS (SELECT p.p_brand AS symbol, l.l_quantity AS q, m.minimum FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
      JOIN m ON m.symbol = p.p_brand)
SELECT symbol, CAST(count(*) AS BIGINT) AS n_orders,
       coalesce(count(*) FILTER (WHERE q = minimum) / count(*), 0) AS min_count_ratio,
       coalesce(count(*) FILTER (WHERE q < 10 * minimum) / count(*), 0) AS small_count_ratio,
       coalesce(sum(CASE WHEN q = minimum THEN q ELSE 0 END) / nullif(sum(q), 0), 0) AS min_qty_ratio,
       coalesce(sum(CASE WHEN q < 10 * minimum THEN q ELSE 0 END) / nullif(sum(q), 0), 0) AS small_qty_ratio
FROM o GROUP BY symbol
"""
