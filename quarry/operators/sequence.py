"""Ordered-sequence windows that never put a whole sequence on one task.

A plain ``lag`` or running total over ``Window.orderBy(t)`` (or over a key
that holds a third of the data) moves every row of the sequence to a single
task.  The operators here split the order column into fixed-width buckets:

1. the window runs within ``(keys, bucket)``, so the work is spread over as
   many tasks as there are buckets;
2. one summary row per non-empty ``(keys, bucket)`` carries the bucket's
   boundary (its last row, its total, its last non-NULL value) to the next
   non-empty bucket through a second window over the summaries only.

The summary has at most ``span / width`` rows per key, which is small and
does not grow with the number of rows, so the second window is cheap even
when it has no partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.session import write_named

MINUTE_US = 60 * 1_000_000


def _bucketed(df: DataFrame, order_col: str, width: int, keys: Sequence[str] = (), hot_rows: int | None = None) -> DataFrame:
    """Add ``_bkt``, a bucket id that never decreases along ``order_col``.

    Buckets are ``width`` wide.  With ``hot_rows``, a bucket holding more rows
    than that is cut into equal slices of its width, as many as its row count
    needs, so a burst inside one bucket is spread over several window
    partitions.  The per-bucket counts come from one partial aggregation.  Only
    buckets above the limit are sent to every task, at most one for each
    ``hot_rows`` rows and normally none, so no row moves to learn its slice.
    The id is then a (bucket, slice) pair, exact for any long order value.
    """
    q = f"`{order_col}`"
    off = F.expr(f"pmod({q}, {int(width)})")
    coarse = F.expr(f"({q} - pmod({q}, {int(width)})) div {int(width)}")
    if hot_rows is None:
        return df.withColumn("_bkt", coarse)
    d = df.withColumn("_coarse", coarse).withColumn("_off", off)
    counts = d.groupBy(*keys, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
    split = F.ceil(F.col("_n") / F.lit(hot_rows)).cast("decimal(20,0)")
    hot = counts.where(F.col("_n") > hot_rows).select(*keys, "_coarse", split.alias("_split"))
    d = d.join(F.broadcast(hot), [*keys, "_coarse"], "left")
    slices = F.coalesce("_split", F.lit(1).cast("decimal(20,0)"))
    part = F.floor(F.col("_off").cast("decimal(20,0)") * slices / F.lit(int(width)))
    return d.withColumn("_bkt", F.struct("_coarse", part.alias("part"))).drop("_coarse", "_off", "_split")


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    cols: Sequence[str],
    width: int,
    prefix: str = "prev_",
    hot_rows: int | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``cols``: its value on the previous row.

    Rows with the same ``keys`` are ordered by ``order_col``, then by the
    columns ``tie_break``; together these must be unique.  The first row of
    every key gets NULLs.
    """
    keys = list(keys)
    d = _bucketed(df, order_col, width, keys, hot_rows)
    inner = Window.partitionBy(*keys, "_bkt").orderBy(order_col, *tie_break)
    payload = F.struct(*[F.col(c) for c in cols])
    d = d.withColumn("_prev_in", F.lag(payload).over(inner))
    summary = d.groupBy(*keys, "_bkt").agg(F.max_by(payload, F.struct(order_col, *tie_break)).alias("_last"))
    outer = Window.partitionBy(*keys).orderBy("_bkt")
    summary = summary.select(*keys, "_bkt", F.lag("_last").over(outer).alias("_prev_bkt"))
    d = d.join(summary, [*keys, "_bkt"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bkt"))
    d = d.withColumns({f"{prefix}{c}": prev.getField(c) for c in cols})
    return d.drop("_bkt", "_prev_in", "_prev_bkt")


def running_sum(
    df: DataFrame, keys: Sequence[str], order_col: str, value: str, width: int, out: str, hot_rows: int | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one.

    ``(keys, order_col)`` must be unique.
    """
    keys = list(keys)
    d = _bucketed(df, order_col, width, keys, hot_rows)
    inner = Window.partitionBy(*keys, "_bkt").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in", F.sum(value).over(inner))
    summary = d.groupBy(*keys, "_bkt").agg(F.sum(value).alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_bkt", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_carry"))
    d = d.join(summary, [*keys, "_bkt"])
    return d.withColumn(out, F.col("_in") + F.col("_carry")).drop("_bkt", "_in", "_carry")


def fill_forward(df: DataFrame, keys: Sequence[str], order_col: str, value: str, width: int, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` up to and including this row.

    ``(keys, order_col)`` must be unique.
    """
    keys = list(keys)
    d = _bucketed(df, order_col, width)
    inner = Window.partitionBy(*keys, "_bkt").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in", F.last(value, ignorenulls=True).over(inner))
    tagged = F.when(F.col(value).isNotNull(), F.struct(F.col(order_col).alias("o"), F.col(value).alias("v")))
    summary = d.groupBy(*keys, "_bkt").agg(F.max(tagged).getField("v").alias("_lastv"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_bkt", F.last("_lastv", ignorenulls=True).over(before).alias("_carry"))
    d = d.join(summary, [*keys, "_bkt"])
    return d.withColumn(out, F.coalesce(F.col("_in"), F.col("_carry"))).drop("_bkt", "_in", "_carry")


def fill_around(
    df: DataFrame, keys: Sequence[str], order_col: str, so_far: Sequence[str], ahead: Sequence[str], width: int
) -> DataFrame:
    """Fill many columns in one pass over the rows.

    Each column of ``so_far`` becomes its last non-NULL value up to and
    including this row, each of ``ahead`` its first non-NULL value after this
    row.  ``(keys, order_col)`` must be unique.
    """
    keys = list(keys)
    d = _bucketed(df, order_col, width)
    group = [*keys, "_bkt"]
    upwards = Window.partitionBy(*group).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What lies ahead comes before in descending order, where a growing frame costs one step a row.
    downwards = Window.partitionBy(*group).orderBy(F.desc(order_col)).rowsBetween(Window.unboundedPreceding, -1)
    placed = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col(order_col).alias("o"), F.col(c).alias("v")))
    summary = d.groupBy(*group).agg(
        *[F.max(placed(c)).getField("v").alias(f"_to_{c}") for c in so_far],
        *[F.min(placed(c)).getField("v").alias(f"_to_{c}") for c in ahead],
    )
    earlier = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.desc("_bkt")).rowsBetween(Window.unboundedPreceding, -1)
    from_other = {c: earlier for c in so_far} | {c: later for c in ahead}
    carried = summary.select(*group, *[F.last(f"_to_{c}", ignorenulls=True).over(w).alias(f"_from_{c}") for c, w in from_other.items()])
    inside = {c: upwards for c in so_far} | {c: downwards for c in ahead}
    d = d.select(*[c for c in d.columns if c not in inside], *[F.last(c, ignorenulls=True).over(w).alias(c) for c, w in inside.items()])
    d = d.join(carried, group)
    return d.withColumns({c: F.coalesce(c, f"_from_{c}") for c in inside}).drop("_bkt", *[f"_from_{c}" for c in inside])


def nulls_first(c: str) -> list[Column]:
    """Sort key parts that order NULL before every value of ``c``."""
    return [F.col(c).isNotNull(), F.col(c)]


def gaps_in_order(
    df: DataFrame,
    keys: Sequence[str],
    time_us: str,
    tie_break: Sequence[Column],
    row_id: str,
    width: int = MINUTE_US,
    from_epoch: bool = False,
    hot_rows: int = 2_000_000,
) -> DataFrame:
    """Add ``gap_us``: this row's time minus that of the previous row in order.

    Rows are ordered within ``keys`` by ``time_us`` (integer microseconds),
    then by ``tie_break``, then by ``row_id`` (a unique row identity, so exact
    repeats stay separate rows).  The first row of a key gets NULL, or its
    time since the epoch with ``from_epoch``.  Also adds ``first_at_time``:
    whether the row is the first of its (keys, time) tie group.

    Only the time matters for a gap, so the ordering work runs on the distinct
    (keys, time) values: a row that is not first of its tie group has gap 0,
    and the first one's gap is measured to the previous distinct time.  The tie
    groups are resolved by a partial aggregation (``min`` of the sort key), so
    a time or key carrying a third of the rows is never sorted on one task.
    """
    keys = list(keys)
    sort_key = F.struct(*[c.alias(f"_t{i}") for i, c in enumerate(tie_break)], F.col(row_id).alias("_id"))
    d = df.withColumn("_sk", sort_key)
    times = d.groupBy(*keys, time_us).agg(F.min("_sk").alias("_first_sk"))
    # Without keys a bucket holds everyone's rows, so a burst may need slices.
    times = previous_row(times, keys, time_us, [time_us], width, prefix="_prev_", hot_rows=None if keys else hot_rows)
    d = d.join(times, [*keys, time_us])
    prev = F.col(f"_prev_{time_us}")
    if from_epoch:
        prev = F.coalesce(prev, F.lit(0).cast("bigint"))
    first = F.col("_sk").eqNullSafe(F.col("_first_sk"))
    gap = F.when(first, F.col(time_us) - prev).otherwise(F.lit(0).cast("bigint"))
    return d.withColumn("gap_us", gap.cast("bigint")).withColumn("first_at_time", first).drop(
        "_sk", "_first_sk", f"_prev_{time_us}"
    )


def dense_index(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: a gap-free 0-based row number in ascending order of the columns ``order``.

    Rows are sorted into ranges and written with their range and their place
    in it.  A range starts where the ranges before it end, so the only window
    runs over one row per range, and a key with very many rows is spread over
    several ranges.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition above bit 33 and the row's place in it below.
    placed = write_named(ranged.withColumn("_id", F.monotonically_increasing_id()), "ranged-rows")
    part = F.shiftright("_id", 33)
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return numbered.withColumn(out, (F.col("_start") + place).cast("bigint")).drop("_part", "_id", "_start")
