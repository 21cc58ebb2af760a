"""The model: an immutable bundle of the seven snapshot tables."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from upkeep.schema import FEEDS, SCHEMAS, TABLES, column_names


# Timestamps in text formats: ISO-8601 without zone, to the microsecond.
TEXT_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# NULL in CSV files, as in PostgreSQL's COPY text format.
CSV_NULL = "\\N"


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    ext = {"parquet": "parquet", "json": "json", "csv": "csv"}[fmt]
    return f"{path.rstrip('/')}/{name}.{ext}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table or feed with its declared schema; no inference, no repair.

    Parquet, JSON lines and CSV give identical rows: in CSV, NULL is written
    as \\N and an empty string as "", and surrounding spaces are kept.
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("multiLine", "true").option("escape", '"')
                  .option("nullValue", CSV_NULL).option("emptyValue", "")
                  .option("timestampNTZFormat", TEXT_TIMESTAMP))
    elif fmt == "json":
        reader = reader.option("timestampNTZFormat", TEXT_TIMESTAMP)
    return reader.format(fmt).load(table_path(path, name, fmt)).select(*column_names(name))


@dataclass(frozen=True)
class Model:
    departments: DataFrame
    teams: DataFrame
    users: DataFrame
    team_members: DataFrame
    equipment: DataFrame
    requests: DataFrame
    request_notes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> "Model":
        return cls(**{t: read_table(spark, path, t, fmt) for t in TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Model":
        return replace(self, **tables)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def read_feed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a change feed as delivered: a row may come again as an equal copy with the same seq.

    Jobs drop the copies after they have filtered, so filters reach the scan and
    only the rows that a job needs are shuffled.
    """
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}")
    return read_table(spark, path, name, fmt)
