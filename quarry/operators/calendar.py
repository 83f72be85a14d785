"""Dense calendars: per-series counts with empty days or minutes filled with 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def zero_fill_days(counts: DataFrame, series_cols: Sequence[str], day: str = "day", n: str = "n") -> DataFrame:
    """One row per series and day from the series' first to its last day.

    ``counts`` holds ``(series..., day, n)`` for days with rows.  The calendar
    of each series is expanded from its own bounds with ``sequence``, one
    small array per series, and joined back to the counts.
    """
    keys = list(series_cols)
    spans = counts.groupBy(*keys).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    grid = spans.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(day))
    return grid.join(counts, [*keys, day], "left").select(
        *keys, day, F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
    )


def zero_fill_minutes(counts: DataFrame, series_cols: Sequence[str], minute: str = "minute", n: str = "n") -> DataFrame:
    """One row per series and minute from the series' first to its last minute.

    The grid is expanded in two steps, days and then the minutes of each day,
    so a series spanning months never becomes one huge array, and the second
    step runs in parallel over (series, day) rows.
    """
    keys = list(series_cols)
    spans = counts.groupBy(*keys).agg(F.min(minute).alias("_lo"), F.max(minute).alias("_hi"))
    days = spans.select(
        *keys, "_lo", "_hi", F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias("_day")
    )
    day_start = F.col("_day").cast("timestamp_ntz")
    first = F.greatest(day_start, F.col("_lo"))
    last = F.least(day_start + F.expr("INTERVAL 1439 MINUTES"), F.col("_hi"))
    grid = days.select(*keys, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias(minute))
    return grid.join(counts, [*keys, minute], "left").select(
        *keys, minute, F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
    )
