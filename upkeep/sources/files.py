"""File sources and sinks: typed loads, partitioned snapshot writes, JSON-lines export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upkeep.model import CSV_NULL, TEXT_TIMESTAMP, Model, table_path
from upkeep.schema import SCHEMAS, TABLES, column_names


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Model:
    """The seven snapshot tables with their declared schemas, from Parquet, JSON lines or CSV."""
    return Model.load(spark, path, fmt)


def loaded_summary(m: Model) -> DataFrame:
    """One row per table: table_name, row_count, column_count (declared columns)."""
    frames = [m.table(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count",
                      F.lit(len(column_names(t))).cast("int").alias("column_count"))
              for t in TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_model(m: Model, path: str, fmt: str = "parquet", tables: tuple[str, ...] = TABLES) -> None:
    """Write tables as `<path>/<table>.<fmt>` in a form `load_tables` reads back exactly.

    CSV quotes every value, writes NULL as \\N and keeps surrounding spaces.
    """
    for t in tables:
        writer = m.table(t).write.option("timestampNTZFormat", TEXT_TIMESTAMP)
        if fmt == "csv":
            writer = (writer.option("header", "true").option("quoteAll", "true").option("escape", '"')
                      .option("nullValue", CSV_NULL).option("ignoreLeadingWhiteSpace", "false")
                      .option("ignoreTrailingWhiteSpace", "false"))
        elif fmt == "json":
            writer = writer.option("ignoreNullFields", "false")
        writer.format(fmt).save(table_path(path, t, fmt))


MONTH_COLUMN = "scheduled_month"


def write_requests_by_month(requests: DataFrame, folder: str) -> None:
    """Persist requests as Parquet partitioned by scheduled month ('yyyy-MM'; NULL dates apart).

    A rebalance on the month lets AQE split a heavy month into several files,
    and rows are sorted by scheduled_date inside files so Parquet statistics
    prune date ranges.
    """
    (requests.withColumn(MONTH_COLUMN, F.date_format("scheduled_date", "yyyy-MM"))
     .hint("rebalance", MONTH_COLUMN)
     .sortWithinPartitions(MONTH_COLUMN, "scheduled_date")
     .write.partitionBy(MONTH_COLUMN).parquet(folder))


def read_requests_by_month(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType([*SCHEMAS["requests"].fields, T.StructField(MONTH_COLUMN, T.StringType(), True)])
    return spark.read.schema(schema).parquet(folder)


def board_json_lines(board: DataFrame) -> DataFrame:
    """(id, line): each board row as a JSON object with every key present, NULL as null."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": TEXT_TIMESTAMP}
    return board.select("id", F.to_json(F.struct(*board.columns), options).alias("line"))


def export_json_lines(board: DataFrame, folder: str) -> DataFrame:
    """Write the board as JSON-lines text files into `folder`; return (id, line) read back from them."""
    board_json_lines(board).select("line").write.text(folder)
    spark = board.sparkSession
    lines = spark.read.text(folder).withColumnRenamed("value", "line")
    return lines.select(F.get_json_object("line", "$.id").cast("bigint").alias("id"), "line")
