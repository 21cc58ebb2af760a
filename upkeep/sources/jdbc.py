"""Reading the snapshot tables from a relational database over JDBC.

Each table is read in parallel ranges of its `id` (Spark's partitioned JDBC
read), and cast to the declared schema so downstream jobs see the same types
as from files.  The id bounds are read first with one small aggregate query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.model import Model
from upkeep.schema import COLUMNS, TABLES


def jdbc_url(host: str, port: int, database: str, vendor: str = "postgresql") -> str:
    return f"jdbc:{vendor}://{host}:{port}/{database}"


def range_options(lo: int | None, hi: int | None, partitions: int) -> dict[str, str]:
    """Options that split a JDBC read into `partitions` ranges of id (none for an empty table)."""
    if lo is None or hi is None or partitions <= 1:
        return {}
    return {"partitionColumn": "id", "lowerBound": str(lo), "upperBound": str(int(hi) + 1),
            "numPartitions": str(partitions)}


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """The table's declared columns, in order and types, matching source names case-insensitively
    (databases often report upper-case names and narrower integer or decimal types)."""
    by_name = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_name[n.lower()]).cast(t).alias(n) for n, t in COLUMNS[table]])


def read_jdbc(spark: SparkSession, url: str, table: str, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """One table read in `partitions` id ranges and cast to its declared schema."""
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}")
              .options(**props).load().first())
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
              .options(**range_options(lo, hi, partitions)))
    return cast_to_schema(reader.load(), table)


def read_model_jdbc(spark: SparkSession, url: str, partitions: int = 8,
                    properties: dict[str, str] | None = None) -> Model:
    return Model(**{t: read_jdbc(spark, url, t, partitions, properties) for t in TABLES})
