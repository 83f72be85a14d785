"""Reshaping and set operations on DataFrames.

Wide tables are produced only as the last step; everything upstream stays
long, which is what Spark partitions and aggregates well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def pivot_wide(
    long: DataFrame,
    index: Sequence[str],
    column: str,
    value: Column,
    values: Sequence | None = None,
    fill: object | None = None,
) -> DataFrame:
    """One row per ``index``, one column per distinct ``column`` value, cells = ``value``.

    ``value`` is an aggregate such as ``F.count(F.lit(1))`` or ``F.avg("x")``.
    Passing ``values`` avoids the extra job that finds the distinct column
    values.  Empty cells are NULL, or ``fill`` when given (0 for counts).
    """
    grouped = long.groupBy(*index)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    wide = pivoted.agg(value)
    if fill is not None:
        wide = wide.na.fill(fill)
    return wide


def unpivot_long(wide: DataFrame, index: Sequence[str], columns: Sequence[str], name: str = "name", value: str = "value") -> DataFrame:
    """The inverse of :func:`pivot_wide`: one row per (index, column)."""
    return wide.unpivot(list(index), list(columns), name, value)


def transpose(wide: DataFrame, index: str, name: str = "name") -> DataFrame:
    """Swap rows and columns of a small aggregate: ``index`` values become columns.

    Done as an unpivot to long form and a pivot back, so there is no row limit.
    """
    value_cols = [c for c in wide.columns if c != index]
    long = wide.unpivot([index], value_cols, name, "_v")
    return long.groupBy(name).pivot(index).agg(F.first("_v"))


def keyed_update(base: DataFrame, patch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite ``base`` cells with the non-NULL cells of ``patch`` on matching keys.

    Rows of ``patch`` with no matching key are ignored and no row is added,
    as an in-place update by key would do.  ``patch`` keys must be unique.
    """
    keys = list(keys)
    patched = [c for c in patch.columns if c not in keys and c in base.columns]
    renamed = patch.select(*keys, *[F.col(c).alias(f"_p_{c}") for c in patched])
    joined = base.join(renamed, keys, "left")
    return joined.select(
        *[F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in patched else F.col(c) for c in base.columns]
    )


def union_distinct(*frames: DataFrame) -> DataFrame:
    """SQL ``UNION``: the rows of all frames, by column name, each distinct row once."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.distinct()


def set_comparison(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row comparing two sets of rows: sizes, one-sided differences and equality."""
    da, db = a.distinct(), b.distinct()
    only_a = da.exceptAll(db).select(F.count(F.lit(1))).scalar()
    only_b = db.exceptAll(da).select(F.count(F.lit(1))).scalar()
    n_a = da.select(F.count(F.lit(1))).scalar()
    n_b = db.select(F.count(F.lit(1))).scalar()
    return a.sparkSession.range(1).select(
        n_a.alias("n_a"), n_b.alias("n_b"), only_a.alias("only_in_a"), only_b.alias("only_in_b"),
        ((only_a == 0) & (only_b == 0)).alias("equal"),
    )
