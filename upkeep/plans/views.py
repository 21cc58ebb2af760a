"""Runnable list and lookup jobs: each reads the snapshot at `path` and returns a DataFrame.

The `*_SQL` constants state the same results in plain SQL over the tables,
for cross-checking the Spark plans with another engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.clock import AS_OF
from upkeep.model import Model
from upkeep.operators import views as V



def users_list(spark: SparkSession, path: str) -> DataFrame:
    """All users without the credential, by name (NULL last) then id."""
    return V.users_list(Model.load(spark, path)).orderBy(*V.by_name())


USERS_LIST_SQL = "SELECT id, name, email, role, avatar, created_at FROM users"


def users_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Users named by any request's assignee."""
    m = Model.load(spark, path)
    keys = m.requests.select(F.col("assigned_to").alias("id")).where(F.col("id").isNotNull())
    return V.users_lookup(m, keys)


USERS_LOOKUP_SQL = """
SELECT id, name, email, role, avatar, created_at FROM users
WHERE id IN (SELECT assigned_to FROM requests WHERE assigned_to IS NOT NULL)
"""


def users_assignable(spark: SparkSession, path: str) -> DataFrame:
    return V.users_assignable(Model.load(spark, path)).orderBy(*V.by_name())


USERS_ASSIGNABLE_SQL = """
SELECT id, name, email, avatar FROM users WHERE role IN ('technician', 'manager', 'admin')
"""


def users_technicians(spark: SparkSession, path: str) -> DataFrame:
    return V.users_technicians(Model.load(spark, path))


USERS_TECHNICIANS_SQL = """
SELECT id, name, email, role, avatar, created_at FROM users WHERE role = 'technician'
"""


def departments_list(spark: SparkSession, path: str) -> DataFrame:
    return V.departments_list(Model.load(spark, path)).orderBy("name", "id")


DEPARTMENTS_LIST_SQL = "SELECT id, name, created_at FROM departments"


def equipment_filter(spark: SparkSession, path: str, department_id: int | None = 2,
                     category: str | None = "machine", team_id: int | None = None,
                     status: str | None = "active") -> DataFrame:
    """Assets matching the optional filters (defaults: department 2, machines, active)."""
    eq = V.equipment_filter(Model.load(spark, path).equipment, department_id, category, team_id, status)
    return eq.select("id", "name", "category", "department_id", "team_id", "status").orderBy(*V.by_name())


EQUIPMENT_FILTER_SQL = """
SELECT id, name, category, department_id, team_id, status FROM equipment
WHERE department_id = 2 AND category = 'machine' AND status = 'active'
"""


def equipment_search(spark: SparkSession, path: str, text: str = "PUMP") -> DataFrame:
    """Assets whose name or serial number contains `text`, ignoring case."""
    eq = V.equipment_search(Model.load(spark, path).equipment, text)
    return eq.select("id", "name", "serial_number")


EQUIPMENT_SEARCH_SQL = """
SELECT id, name, serial_number FROM equipment
WHERE name ILIKE '%PUMP%' ESCAPE '\\' OR serial_number ILIKE '%PUMP%' ESCAPE '\\'
"""


def equipment_selectable(spark: SparkSession, path: str) -> DataFrame:
    return V.equipment_selectable(Model.load(spark, path).equipment).select("id", "name", "status")


EQUIPMENT_SELECTABLE_SQL = """
SELECT id, name, status FROM equipment WHERE status IS DISTINCT FROM 'scrapped'
"""


def request_filter(spark: SparkSession, path: str, stage: str | None = "in_progress",
                   team_id: int | None = 5, type: str | None = None,
                   equipment_id: int | None = None) -> DataFrame:
    """Requests matching the optional filters (defaults: in progress, team 5), newest first."""
    df = V.request_filter(Model.load(spark, path).requests, stage, team_id, type, equipment_id)
    return df.select("id", "stage", "team_id", "type", "equipment_id", "created_at").orderBy(*V.newest_first())


REQUEST_FILTER_SQL = """
SELECT id, stage, team_id, type, equipment_id, created_at FROM requests
WHERE stage = 'in_progress' AND team_id = 5
"""


def requests_open(spark: SparkSession, path: str) -> DataFrame:
    return V.requests_open(Model.load(spark, path).requests).select("id", "stage")


REQUESTS_OPEN_SQL = """
SELECT id, stage FROM requests WHERE stage IS NOT NULL AND stage NOT IN ('repaired', 'scrap')
"""


def requests_overdue(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return V.requests_overdue(Model.load(spark, path).requests, as_of).select("id", "is_overdue")


REQUESTS_OVERDUE_SQL = """
SELECT id, coalesce(stage IS NOT NULL AND stage NOT IN ('repaired', 'scrap')
                    AND scheduled_date < DATE '2025-06-30', false) AS is_overdue
FROM requests
"""


def request_board(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every request with names and the overdue flag, newest first."""
    df = V.request_board(Model.load(spark, path), as_of)
    return df.select(*V.BOARD_REQUEST_COLUMNS, "equipment_name", "equipment_category", "team_name",
                     "assigned_to_name", "assigned_to_avatar", "created_by_name", "is_overdue").orderBy(*V.newest_first())


REQUEST_BOARD_SQL = """
SELECT r.id, r.subject, r.type, r.equipment_id, r.team_id, r.assigned_to, r.stage, r.priority,
       r.scheduled_date, r.created_by, r.created_at,
       e.name AS equipment_name, e.category AS equipment_category, t.name AS team_name,
       a.name AS assigned_to_name, a.avatar AS assigned_to_avatar, c.name AS created_by_name,
       coalesce(r.stage IS NOT NULL AND r.stage NOT IN ('repaired', 'scrap')
                AND r.scheduled_date < DATE '2025-06-30', false) AS is_overdue
FROM requests r
LEFT JOIN equipment e ON e.id = r.equipment_id
LEFT JOIN teams t ON t.id = r.team_id
LEFT JOIN users a ON a.id = r.assigned_to
LEFT JOIN users c ON c.id = r.created_by
"""


def request_detail(spark: SparkSession, path: str) -> DataFrame:
    """Each request with names and its notes nested newest first."""
    return V.request_detail(Model.load(spark, path))


def request_note_history(spark: SparkSession, path: str) -> DataFrame:
    df = V.request_note_history(Model.load(spark, path))
    return df.orderBy(F.col("request_id").asc_nulls_last(), F.col("created_at").desc_nulls_last(),
                      F.col("id").desc())


REQUEST_NOTE_HISTORY_SQL = """
SELECT n.id, n.request_id, n.user_id, n.note, n.created_at, u.name AS user_name
FROM request_notes n LEFT JOIN users u ON u.id = n.user_id
"""


def equipment_catalog(spark: SparkSession, path: str) -> DataFrame:
    df = V.equipment_catalog(Model.load(spark, path))
    return df.select("id", "name", "serial_number", "category", "status", "department_id", "team_id",
                     "department_name", "team_name", "assigned_to_name", "technician_name",
                     "open_requests").orderBy(*V.by_name())


_OPEN_COUNTS = """
(SELECT equipment_id, count(*) AS n FROM requests
 WHERE stage IS NOT NULL AND stage NOT IN ('repaired', 'scrap') GROUP BY equipment_id)
"""

EQUIPMENT_CATALOG_SQL = f"""
SELECT e.id, e.name, e.serial_number, e.category, e.status, e.department_id, e.team_id,
       d.name AS department_name, t.name AS team_name, a.name AS assigned_to_name,
       k.name AS technician_name, CAST(coalesce(o.n, 0) AS BIGINT) AS open_requests
FROM equipment e
LEFT JOIN departments d ON d.id = e.department_id
LEFT JOIN teams t ON t.id = e.team_id
LEFT JOIN users a ON a.id = e.assigned_to
LEFT JOIN users k ON k.id = e.default_technician_id
LEFT JOIN {_OPEN_COUNTS} o ON o.equipment_id = e.id
"""


def equipment_detail(spark: SparkSession, path: str) -> DataFrame:
    """Catalog rows of every asset named by a request."""
    m = Model.load(spark, path)
    keys = m.requests.select(F.col("equipment_id").alias("id"))
    return V.equipment_detail(m, keys).select(
        "id", "name", "serial_number", "category", "status", "department_name", "team_name",
        "assigned_to_name", "technician_name", "open_requests")


EQUIPMENT_DETAIL_SQL = f"""
SELECT e.id, e.name, e.serial_number, e.category, e.status,
       d.name AS department_name, t.name AS team_name, a.name AS assigned_to_name,
       k.name AS technician_name, CAST(coalesce(o.n, 0) AS BIGINT) AS open_requests
FROM equipment e
LEFT JOIN departments d ON d.id = e.department_id
LEFT JOIN teams t ON t.id = e.team_id
LEFT JOIN users a ON a.id = e.assigned_to
LEFT JOIN users k ON k.id = e.default_technician_id
LEFT JOIN {_OPEN_COUNTS} o ON o.equipment_id = e.id
WHERE e.id IN (SELECT equipment_id FROM requests)
"""


def equipment_history(spark: SparkSession, path: str) -> DataFrame:
    df = V.equipment_history(Model.load(spark, path))
    return df.select("equipment_id", "id", "subject", "type", "stage", "priority", "created_at",
                     "team_name", "assigned_to_name").orderBy("equipment_id", *V.newest_first())


EQUIPMENT_HISTORY_SQL = """
SELECT r.equipment_id, r.id, r.subject, r.type, r.stage, r.priority, r.created_at,
       t.name AS team_name, a.name AS assigned_to_name
FROM requests r
LEFT JOIN teams t ON t.id = r.team_id
LEFT JOIN users a ON a.id = r.assigned_to
WHERE r.equipment_id IN (SELECT id FROM equipment)
"""


def calendar_events(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return V.calendar_events(Model.load(spark, path), as_of).orderBy(*V.calendar_order())


_CALENDAR_SELECT = """
SELECT r.id, r.subject, r.type, r.scheduled_date, r.stage, r.priority, r.assigned_to,
       e.id AS equipment_id, e.name AS equipment_name, t.id AS team_id, t.name AS team_name,
       a.name AS assigned_to_name,
       coalesce(r.stage IS NOT NULL AND r.stage NOT IN ('repaired', 'scrap')
                AND r.scheduled_date < DATE '2025-06-30', false) AS is_overdue
FROM requests r
LEFT JOIN equipment e ON e.id = r.equipment_id
LEFT JOIN teams t ON t.id = r.team_id
LEFT JOIN users a ON a.id = r.assigned_to
"""

CALENDAR_EVENTS_SQL = _CALENDAR_SELECT + "WHERE r.scheduled_date IS NOT NULL"


def calendar_month(spark: SparkSession, path: str, year: int = 2025, month: int = 6,
                   as_of: dt.date = AS_OF) -> DataFrame:
    return V.calendar_month(Model.load(spark, path), year, month, as_of).orderBy(*V.calendar_order())


CALENDAR_MONTH_SQL = _CALENDAR_SELECT + (
    "WHERE r.scheduled_date >= DATE '2025-06-01' AND r.scheduled_date < DATE '2025-07-01'")


def calendar_range(spark: SparkSession, path: str, start: dt.date = dt.date(2025, 5, 15),
                   end: dt.date = dt.date(2025, 7, 15), as_of: dt.date = AS_OF) -> DataFrame:
    return V.calendar_range(Model.load(spark, path), start, end, as_of).orderBy(*V.calendar_order())


CALENDAR_RANGE_SQL = _CALENDAR_SELECT + (
    "WHERE r.scheduled_date BETWEEN DATE '2025-05-15' AND DATE '2025-07-15'")


def team_roster(spark: SparkSession, path: str) -> DataFrame:
    return V.team_roster(Model.load(spark, path)).orderBy("team_id", *V.by_name())


TEAM_ROSTER_SQL = """
SELECT DISTINCT m.team_id, u.id, u.name, u.email, u.avatar, u.role
FROM team_members m JOIN users u ON u.id = m.user_id JOIN teams t ON t.id = m.team_id
"""


def team_detail(spark: SparkSession, path: str) -> DataFrame:
    return V.team_detail(Model.load(spark, path))
