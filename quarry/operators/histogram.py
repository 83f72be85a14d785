"""Equal-width histograms, overall or per group, with empty bins kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from quarry.functions.binning import equal_width_bin


def histogram(
    df: DataFrame,
    value: str,
    bins: int = 40,
    group_cols: Sequence[str] = (),
    edges: bool = True,
) -> DataFrame:
    """Count the non-NULL values of ``value`` in ``bins`` equal-width bins.

    Each group gets its own range (smallest to largest value).  The output has
    every bin of every group, empty bins with ``n = 0``; with ``edges`` it also
    carries the bin edges ``lower`` and ``upper``, otherwise the range ``lo``
    and ``hi``.

    Plan: one partial/final aggregation for the ranges (one row per group),
    one for the bin counts, then a join of the two small results.  The raw
    rows are shuffled once, already reduced to (group, bin) counts.
    """
    keys = list(group_cols)
    data = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    if keys:
        ranges = data.groupBy(*keys).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
        # All ranges as one map value: rows find theirs without being moved.
        entry = F.struct(F.struct(*keys).alias("key"), F.struct("lo", "hi").alias("value"))
        own = F.try_element_at(ranges.select(F.map_from_entries(F.collect_list(entry))).scalar(), F.struct(*keys))
        counted = data.select(*keys, "_v", own["lo"].alias("lo"), own["hi"].alias("hi"))
    else:
        # One range for the whole column: an uncorrelated scalar subquery,
        # evaluated once and inlined into the projection.
        rng = data.select(F.struct(F.min("_v").alias("lo"), F.max("_v").alias("hi"))).scalar()
        ranges = (
            df.sparkSession.range(1)
            .select(rng.getField("lo").alias("lo"), rng.getField("hi").alias("hi"))
            .where(F.col("lo").isNotNull())
        )
        counted = data.select("_v", rng.getField("lo").alias("lo"), rng.getField("hi").alias("hi"))
    counts = (
        counted.select(*keys, equal_width_bin(F.col("_v"), F.col("lo"), F.col("hi"), bins).alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_bins = ranges.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    out = all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        F.col("lo"),
        F.col("hi"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    if edges:
        return out.drop("lo", "hi")
    return out.drop("lower", "upper")
