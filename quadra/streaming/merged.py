"""A keyed table that a stream keeps up to date: one full version and the few batches after it.

Every micro-batch adds a small folder with the rows it changed. After a number of
batches all of them are merged into a new version, which replaces the old one in one
step, so reading costs the same however many batches ever ran.

::

    versions/<name>                       a full version, up to and including batch u
    published/                            which version is current, and its u
    changes/after=<u>/batch_id=<n>        rows changed by batch n since then
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadra.sources import files

MERGE_AFTER = 20


class MergedTable:
    """The latest row for every value of ``keys``. ``schema`` is that of the changed rows, without batch ids."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema: T.StructType, merge_after: int = MERGE_AFTER):
        self.spark, self.folder, self.keys, self.schema, self.merge_after = spark, folder, keys, schema, merge_after
        self.values = [c for c in schema.fieldNames() if c not in keys]

    def _version(self) -> tuple[str | None, int]:
        current = files.current_version(self.spark, self.folder)
        return (current.path, current.batch_id) if current else (None, -1)

    def holds(self, batch_id: int) -> bool:
        """Whether the current full version already contains the batch."""
        return batch_id <= self._version()[1]

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Take over the rows of one batch. A batch that is replayed changes nothing."""
        _, upto = self._version()
        if batch_id <= upto:
            return
        changed.write.mode("overwrite").parquet(os.path.join(self.folder, "changes", f"after={upto}", f"batch_id={batch_id}"))
        if batch_id - upto >= self.merge_after:
            files.publish_version(self.read(), self.folder, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """The table after all batches, or as it was ``before`` one that no full version contains yet."""
        path, upto = self._version()
        with_batch = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        try:
            rows = self.spark.read.schema(with_batch).parquet(os.path.join(self.folder, "changes", f"after={upto}"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], with_batch)
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        if path:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(path).withColumn("batch_id", F.lit(upto).cast("long")))
        return self._merged(rows).select(*self.schema.fieldNames())

    def _merged(self, rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*self.keys).agg(F.max(F.struct("batch_id", *self.values)).alias("_newest"))
        return newest.select(*self.keys, *[F.col("_newest")[c].alias(c) for c in self.values])


class SummedTable(MergedTable):
    """Totals for every value of ``keys``, to which each batch adds, or subtracts by negative numbers."""

    def _merged(self, rows: DataFrame) -> DataFrame:
        totals = rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.values])
        return totals.filter(" OR ".join(f"{c} <> 0" for c in self.values))
