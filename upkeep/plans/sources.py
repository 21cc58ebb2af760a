"""Runnable source and sink jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.clock import AS_OF
from upkeep.model import Model, read_feed
from upkeep.operators.views import request_board
from upkeep.session import new_folder
from upkeep.sources import files, payloads


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the seven tables with their declared schemas; report rows and declared columns."""
    return files.loaded_summary(files.load_tables(spark, path, fmt))


LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({n} AS INTEGER) AS column_count FROM {t}"
    for t, n in (("departments", 3), ("teams", 4), ("users", 8), ("team_members", 4), ("equipment", 15),
                 ("requests", 15), ("request_notes", 5)))


def write_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Persist the requests snapshot partitioned by scheduled month into a new folder.

    Returns one row per written partition, counted from the folder itself.
    """
    target = out or new_folder(spark, "requests_by_month")
    files.write_requests_by_month(Model.load(spark, path).requests, target)
    written = files.read_requests_by_month(spark, target)
    return written.groupBy(files.MONTH_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


WRITE_TABLES_SQL = """
SELECT strftime(scheduled_date, '%Y-%m') AS scheduled_month, count(*) AS rows FROM requests GROUP BY 1
"""


def export_json(spark: SparkSession, path: str, out: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Export the request board as JSON lines (explicit nulls) into a new folder; return (id, line)."""
    m = Model.load(spark, path)
    board = request_board(m, as_of).select(
        "id", "subject", "description", "type", "equipment_id", "team_id", "assigned_to", "stage", "priority",
        "scheduled_date", "completed_date", "duration", "created_by", "created_at", "updated_at",
        "equipment_name", "equipment_category", "team_name", "assigned_to_name", "assigned_to_avatar",
        "created_by_name", "is_overdue")
    return files.export_json_lines(board, out or new_folder(spark, "request_board_json"))


def ingest_payloads(spark: SparkSession, path: str) -> DataFrame:
    return payloads.ingest_payloads(read_feed(spark, path, "api_calls"))
