"""Tables that a stream adds to batch by batch and that stay cheap to read.

Each micro-batch writes a folder named by its id, overwritten on retry.  Every few batches, the finished
ones are folded into one base table.  A base counts only once its number is noted, which
happens after it is written, so readers switch to it as a whole, and a stop at any point leaves
the base before it with the batches that followed.  Folders up to the latest base's number are
not read any more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches between two bases.
FOLD_EVERY = 10


def batch_folder(out: str, table: str, batch_id: int) -> str:
    return f"{out}/{table}/batch_id={batch_id}"


def written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batches' rows of one table; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class FoldedTable:
    """Rows below `out`; `fold` reduces them to those that count, and folding twice or in parts gives the same."""

    out: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def _base(self, spark: SparkSession, below: int | None) -> int | None:
        """The number of the latest base that holds only batches below this one."""
        noted = written(spark, f"{self.out}/bases_noted", "n long, batch_id long")
        return noted.where(F.lit(True) if below is None else F.col("batch_id") < below).agg(F.max("batch_id")).first()[0]

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        """The folded rows of all batches, or of those below this number."""
        base = self._base(spark, below)
        batches = written(spark, f"{self.out}/batches", f"{self.schema}, batch_id long")
        if base is not None:
            batches = batches.where(F.col("batch_id") > base)
        if below is not None:
            batches = batches.where(F.col("batch_id") < below)
        rows = batches.drop("batch_id")
        if base is not None:
            rows = rows.union(spark.read.schema(self.schema).parquet(batch_folder(self.out, "bases", base)))
        return self.fold(rows)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and return them; now and then fold all batches so far into a new base."""
        spark = rows.sparkSession
        folder = batch_folder(self.out, "batches", batch_id)
        rows.write.mode("overwrite").parquet(folder)
        if (batch_id + 1) % FOLD_EVERY == 0 and self._base(spark, batch_id + 1) != batch_id:
            self.read(spark, below=batch_id + 1).write.mode("overwrite").parquet(batch_folder(self.out, "bases", batch_id))
            spark.range(1).select(F.col("id").alias("n")).write.mode("overwrite").parquet(batch_folder(self.out, "bases_noted", batch_id))
        return spark.read.schema(self.schema).parquet(folder)
