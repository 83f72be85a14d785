"""How many texts Spark hands to a Python worker at once."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Rows and bytes of a batch.  Spark's own limit of 10,000 rows can be a gigabyte of long texts.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1_000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
}


UNITS = {"": 0, "b": 0, "k": 10, "kb": 10, "m": 20, "mb": 20, "g": 30, "gb": 30, "t": 40, "tb": 40, "p": 50, "pb": 50}


def as_number(setting: str) -> int:
    """The value of a setting such as ``1000``, ``-1``, ``64m`` or ``8MB``."""
    number, unit = re.fullmatch(r"\s*(-?\d+)\s*([a-z]*)\s*", setting.lower()).groups()
    return int(number) << UNITS[unit]


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's batch limits to ``BATCH_LIMITS``, so that workers stay small; lower ones are kept.

    The limits hold for whatever the session runs from now on.  They change no result.
    """
    for name, most in BATCH_LIMITS.items():
        given = as_number(spark.conf.get(name))
        if not 0 < given <= most:
            spark.conf.set(name, most)
