"""A stored table that grows by batches and names one of its columns by lasting surrogate keys.

Layout under a root folder (any Hadoop file system)::

    keys/load=<id>/     names first seen in a load, with their new keys
    rows/load=<id>/     the load's rows, with keys in place of names
    loaded/load=<id>/   the batch's label, written last

Readers take only loads with a label, so a load that fails leaves nothing
behind that anybody reads; its batch can be loaded again.  Written keys are
never changed.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import read_if_exists, write_table


class KeyedStore:
    """Rows whose column ``name`` is stored as ``key``, a random UUID for each distinct text."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: str):
        self.spark, self.root, self.name, self.key = spark, root.rstrip("/"), name, key

    def loads(self) -> dict[str, str]:
        """The folder id of every stored batch, by its label."""
        marks = read_if_exists(self.spark, f"{self.root}/loaded", "batch string, load string")
        return {} if marks is None else {r.batch: r.load for r in marks.collect()}

    def _stored(self, kind: str) -> DataFrame | None:
        folders = [f"{self.root}/{kind}/load={load}" for load in self.loads().values()]
        return self.spark.read.parquet(*folders) if folders else None

    def keys(self) -> DataFrame:
        """(name, key) of every name that a stored row ever had."""
        found = self._stored("keys")
        return self.spark.createDataFrame([], f"{self.name} string, {self.key} string") if found is None else found

    def rows(self) -> DataFrame | None:
        """All stored rows; None before the first batch."""
        return self._stored("rows")

    def append(self, batch: str, rows: DataFrame) -> bool:
        """Store ``rows`` as one batch; False, and no change, if a batch of this label is stored already.

        Known names keep their keys and only others get new ones.  NULL names
        have a NULL key.
        """
        if batch in self.loads():
            return False
        load, known = uuid.uuid4().hex, self.keys()
        unseen = rows.select(self.name).where(F.col(self.name).isNotNull()).distinct().join(known, self.name, "left_anti")
        # Written before use: uuid() gives another value whenever it runs.
        added = write_table(unseen.withColumn(self.key, F.expr("uuid()")), f"{self.root}/keys/load={load}")
        write_table(rows.join(known.unionByName(added), self.name, "left").drop(self.name), f"{self.root}/rows/load={load}")
        write_table(self.spark.createDataFrame([(batch,)], "batch string"), f"{self.root}/loaded/load={load}")
        return True
