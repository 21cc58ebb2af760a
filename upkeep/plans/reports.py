"""Runnable report jobs: counts, KPIs, dashboard, calendar roll-ups and rankings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.clock import AS_OF
from upkeep.model import Model
from upkeep.operators import reports as R


def report_by_team(spark: SparkSession, path: str) -> DataFrame:
    """Requests per team, in total and per stage; idle teams have zeros."""
    return R.report_by_team(Model.load(spark, path)).orderBy(F.col("total_requests").desc(), "team_id")


_STAGE_COUNTS = """
count(r.id) AS total_requests,
count(*) FILTER (WHERE r.stage = 'new') AS new_count,
count(*) FILTER (WHERE r.stage = 'in_progress') AS in_progress_count,
count(*) FILTER (WHERE r.stage = 'repaired') AS repaired_count,
count(*) FILTER (WHERE r.stage = 'scrap') AS scrap_count
"""

REPORT_BY_TEAM_SQL = f"""
SELECT t.id AS team_id, t.name AS team_name, {_STAGE_COUNTS}
FROM teams t LEFT JOIN requests r ON r.team_id = t.id
GROUP BY t.id, t.name
"""


def report_by_category(spark: SparkSession, path: str) -> DataFrame:
    return R.report_by_category(Model.load(spark, path)).orderBy(
        F.col("total_requests").desc(), F.col("category").asc_nulls_last())


REPORT_BY_CATEGORY_SQL = f"""
SELECT e.category, {_STAGE_COUNTS}
FROM equipment e LEFT JOIN requests r ON r.equipment_id = e.id
GROUP BY e.category
"""


def kpi_total_equipment(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.kpi(Model.load(spark, path), as_of, "total_equipment")


KPI_TOTAL_EQUIPMENT_SQL = """
SELECT count(*) FILTER (WHERE status IS NOT NULL AND status <> 'scrapped') AS value FROM equipment
"""


def kpi_active_requests(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.kpi(Model.load(spark, path), as_of, "active_requests")


KPI_ACTIVE_REQUESTS_SQL = """
SELECT count(*) FILTER (WHERE stage IS NOT NULL AND stage NOT IN ('repaired', 'scrap')) AS value
FROM requests
"""


def kpi_overdue_requests(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.kpi(Model.load(spark, path), as_of, "overdue_requests")


KPI_OVERDUE_REQUESTS_SQL = """
SELECT count(*) FILTER (WHERE stage IS NOT NULL AND stage NOT IN ('repaired', 'scrap')
                        AND scheduled_date < DATE '2025-06-30') AS value
FROM requests
"""


def kpi_completed_this_month(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.kpi(Model.load(spark, path), as_of, "completed_this_month")


KPI_COMPLETED_THIS_MONTH_SQL = """
SELECT count(*) FILTER (WHERE stage = 'repaired' AND completed_date >= DATE '2025-06-01'
                        AND completed_date < DATE '2025-07-01') AS value
FROM requests
"""


def stage_counts(spark: SparkSession, path: str) -> DataFrame:
    return R.stage_counts(Model.load(spark, path))


STAGE_COUNTS_SQL = 'SELECT stage, count(*) AS "count" FROM requests GROUP BY stage'


def kanban_counts(spark: SparkSession, path: str) -> DataFrame:
    return R.kanban_counts(Model.load(spark, path).requests).orderBy("lane").select("stage", "count")


KANBAN_COUNTS_SQL = """
SELECT s.stage, count(r.id) AS "count"
FROM (VALUES ('new'), ('in_progress'), ('repaired'), ('scrap')) s(stage)
LEFT JOIN requests r ON r.stage = s.stage
GROUP BY s.stage
"""


def team_member_counts(spark: SparkSession, path: str) -> DataFrame:
    return R.team_member_counts(Model.load(spark, path)).orderBy("name", "id")


TEAM_MEMBER_COUNTS_SQL = """
SELECT t.id, t.name, t.description, t.created_at, count(DISTINCT u.id) AS member_count
FROM teams t
LEFT JOIN team_members m ON m.team_id = t.id
LEFT JOIN users u ON u.id = m.user_id
GROUP BY t.id, t.name, t.description, t.created_at
"""


def equipment_open_counts(spark: SparkSession, path: str) -> DataFrame:
    from upkeep.operators.views import open_request_counts
    return open_request_counts(Model.load(spark, path))


EQUIPMENT_OPEN_COUNTS_SQL = """
SELECT e.id AS equipment_id,
       count(r.id) FILTER (WHERE r.stage IS NOT NULL AND r.stage NOT IN ('repaired', 'scrap')) AS open_requests
FROM equipment e LEFT JOIN requests r ON r.equipment_id = e.id
GROUP BY e.id
"""


def dashboard(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One record: KPIs, stage counts and the five newest requests, over one snapshot."""
    return R.dashboard(Model.load(spark, path), as_of)


def recent_requests(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    return R.recent_requests(Model.load(spark, path), n)


RECENT_REQUESTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY r.created_at DESC, r.id DESC) AS INTEGER) AS rank,
       r.id, r.subject, r.stage, r.type, r.created_at, e.name AS equipment_name
FROM (SELECT * FROM requests ORDER BY created_at DESC, id DESC LIMIT 5) r
LEFT JOIN equipment e ON e.id = r.equipment_id
"""


def urgent_alerts(spark: SparkSession, path: str, as_of: dt.date = AS_OF, n: int = 5) -> DataFrame:
    return R.urgent_alerts(Model.load(spark, path), as_of, n)


URGENT_ALERTS_SQL = """
WITH c AS (
  SELECT *, coalesce(scheduled_date < DATE '2025-06-30', false) AS is_overdue FROM requests
  WHERE stage IN ('new', 'in_progress')
    AND (priority IN ('critical', 'high') OR scheduled_date < DATE '2025-06-30')
  ORDER BY created_at DESC, id DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY c.created_at DESC, c.id DESC) AS INTEGER) AS rank,
       c.id, c.subject, c.priority, c.stage, c.scheduled_date, c.created_at, c.is_overdue,
       e.name AS equipment_name
FROM c LEFT JOIN equipment e ON e.id = c.equipment_id
"""


def team_workload(spark: SparkSession, path: str) -> DataFrame:
    return R.team_workload(Model.load(spark, path))


TEAM_WORKLOAD_SQL = """
WITH mem AS (
  SELECT m.team_id, count(DISTINCT m.user_id) AS n FROM team_members m
  WHERE m.user_id IN (SELECT id FROM users) GROUP BY m.team_id),
ast AS (SELECT team_id, count(*) AS n FROM equipment GROUP BY team_id),
opn AS (SELECT team_id, count(*) AS n FROM requests
        WHERE stage IS NOT NULL AND stage NOT IN ('repaired', 'scrap') GROUP BY team_id)
SELECT t.id AS team_id, t.name,
       CAST(coalesce(mem.n, 0) AS BIGINT) AS members, CAST(coalesce(ast.n, 0) AS BIGINT) AS assets,
       CAST(coalesce(opn.n, 0) AS BIGINT) AS open_requests,
       CASE WHEN coalesce(opn.n, 0) > 5 THEN 'high' WHEN coalesce(opn.n, 0) > 2 THEN 'medium'
            ELSE 'low' END AS band
FROM teams t
LEFT JOIN mem ON mem.team_id = t.id LEFT JOIN ast ON ast.team_id = t.id
LEFT JOIN opn ON opn.team_id = t.id
"""


def calendar_day_summary(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return R.calendar_day_summary(Model.load(spark, path).requests, as_of)


CALENDAR_DAY_SUMMARY_SQL = """
SELECT scheduled_date, count(*) AS events,
       bool_or(coalesce(stage IS NOT NULL AND stage NOT IN ('repaired', 'scrap')
                        AND scheduled_date < DATE '2025-06-30', false)) AS has_overdue,
       CAST(greatest(count(*) - 3, 0) AS BIGINT) AS overflow
FROM requests WHERE scheduled_date IS NOT NULL GROUP BY scheduled_date
"""


def calendar_grid(spark: SparkSession, path: str,
                  months: Sequence[tuple[int, int]] = ((2025, 2), (2025, 6)),
                  as_of: dt.date = AS_OF) -> DataFrame:
    return R.calendar_grid(Model.load(spark, path), months, as_of).orderBy("month", "cell")


CALENDAR_GRID_SQL = """
WITH months(month, first) AS (VALUES ('2025-02', DATE '2025-02-01'), ('2025-06', DATE '2025-06-01')),
cells AS (
  SELECT month, first, CAST(c AS INTEGER) AS cell,
         CAST(first - CAST(dayofweek(first) AS INTEGER) + CAST(c AS INTEGER) AS DATE) AS date
  FROM months, range(0, 42) t(c)),
days AS (
  SELECT scheduled_date, count(*) AS events,
         bool_or(coalesce(stage IS NOT NULL AND stage NOT IN ('repaired', 'scrap')
                          AND scheduled_date < DATE '2025-06-30', false)) AS has_overdue
  FROM requests WHERE scheduled_date IS NOT NULL GROUP BY scheduled_date)
SELECT c.month, c.cell, c.date, date_trunc('month', c.date) = c.first AS in_month,
       date_trunc('month', c.date) = c.first AND c.date = DATE '2025-06-30' AS is_today,
       CAST(CASE WHEN date_trunc('month', c.date) = c.first THEN coalesce(d.events, 0) ELSE 0 END AS BIGINT)
         AS events,
       CASE WHEN date_trunc('month', c.date) = c.first THEN coalesce(d.has_overdue, false) ELSE false END
         AS has_overdue,
       CAST(CASE WHEN date_trunc('month', c.date) = c.first THEN greatest(coalesce(d.events, 0) - 3, 0) ELSE 0 END
         AS BIGINT) AS overflow
FROM cells c LEFT JOIN days d ON d.scheduled_date = c.date
"""


def equipment_top_open(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    return R.equipment_top_open(Model.load(spark, path), n)


EQUIPMENT_TOP_OPEN_SQL = """
SELECT equipment_id, rank, request_id, type, subject, stage_label FROM (
  SELECT r.equipment_id, CAST(row_number() OVER (PARTITION BY r.equipment_id
           ORDER BY r.created_at DESC, r.id DESC) AS INTEGER) AS rank,
         r.id AS request_id, r.type, r.subject, replace(r.stage, '_', ' ') AS stage_label
  FROM requests r
  WHERE r.stage IS NOT NULL AND r.stage NOT IN ('repaired', 'scrap')
    AND r.equipment_id IN (SELECT id FROM equipment)) x
WHERE rank <= 3
"""


def team_equipment_preview(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    return R.team_equipment_preview(Model.load(spark, path), n)


TEAM_EQUIPMENT_PREVIEW_SQL = """
SELECT team_id, rank, equipment_id, name, category, status, more FROM (
  SELECT e.team_id, CAST(row_number() OVER (PARTITION BY e.team_id
           ORDER BY e.name ASC NULLS LAST, e.id) AS INTEGER) AS rank,
         e.id AS equipment_id, e.name, e.category, e.status,
         CAST(greatest(count(*) OVER (PARTITION BY e.team_id) - 5, 0) AS BIGINT) AS more
  FROM equipment e WHERE e.team_id IN (SELECT id FROM teams)) x
WHERE rank <= 5
"""


def calendar_day_preview(spark: SparkSession, path: str, as_of: dt.date = AS_OF, n: int = 3) -> DataFrame:
    return R.calendar_day_preview(Model.load(spark, path).requests, as_of, n)


CALENDAR_DAY_PREVIEW_SQL = """
SELECT scheduled_date, rank, request_id, type, subject, priority, is_overdue FROM (
  SELECT scheduled_date, CAST(row_number() OVER (PARTITION BY scheduled_date
           ORDER BY priority DESC NULLS FIRST, id) AS INTEGER) AS rank,
         id AS request_id, type, subject, priority,
         coalesce(stage IS NOT NULL AND stage NOT IN ('repaired', 'scrap')
                  AND scheduled_date < DATE '2025-06-30', false) AS is_overdue
  FROM requests WHERE scheduled_date IS NOT NULL) x
WHERE rank <= 3
"""


def calendar_day_agenda(spark: SparkSession, path: str) -> DataFrame:
    return R.calendar_day_agenda(Model.load(spark, path).requests)


CALENDAR_DAY_AGENDA_SQL = """
SELECT scheduled_date,
       CAST(row_number() OVER (PARTITION BY scheduled_date ORDER BY
         CASE WHEN priority = 'critical' THEN 0 WHEN priority = 'high' THEN 1
              WHEN priority = 'low' THEN 3 ELSE 2 END, id) AS INTEGER) AS rank,
       id AS request_id, priority, stage, subject
FROM requests WHERE scheduled_date IS NOT NULL
"""


def kanban_lanes(spark: SparkSession, path: str) -> DataFrame:
    return R.kanban_lanes(Model.load(spark, path).requests)


KANBAN_LANES_SQL = """
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY created_at DESC, id DESC) AS position,
       id AS request_id
FROM requests WHERE stage IN ('new', 'in_progress', 'repaired', 'scrap')
"""
