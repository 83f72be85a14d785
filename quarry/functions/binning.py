"""Equal-width binning as plain column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``x`` among ``bins`` equal-width bins over ``[lo, hi]``.

    Bin b covers ``[lo + (b-1)w, lo + bw)`` with ``w = (hi - lo) / bins``; the
    last bin also holds ``hi``.  When ``lo = hi`` every value is in bin 1.
    ``width_bucket`` would put ``hi`` in bin ``bins + 1`` and return NULL for a
    constant column, hence the explicit formula.
    """
    width = (hi - lo) / F.lit(bins)
    near = F.greatest(F.lit(1), F.least(F.floor((x - lo) / width) + F.lit(1), F.lit(bins)))
    # The division may round across an edge, so the edges themselves decide.
    exact = (
        F.when((near < bins) & (x >= lo + near * width), near + 1)
        .when((near > 1) & (x < lo + (near - 1) * width), near - 1)
        .otherwise(near)
    )
    return F.when(x.isNull(), F.lit(None)).when(hi == lo, F.lit(1)).otherwise(exact).cast("int")


def equal_width_bin_sql(x: str, lo: str, hi: str, bins: int) -> str:
    """The SQL text for :func:`equal_width_bin`."""
    width = f"(({hi} - {lo}) / {bins})"
    near = f"greatest(1, least(CAST(floor(({x} - {lo}) / {width}) AS BIGINT) + 1, {bins}))"
    return (
        f"CASE WHEN {hi} = {lo} THEN 1 WHEN {near} < {bins} AND {x} >= {lo} + {near} * {width} THEN {near} + 1 "
        f"WHEN {near} > 1 AND {x} < {lo} + ({near} - 1) * {width} THEN {near} - 1 ELSE {near} END"
    )
