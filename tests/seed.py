"""A small hand-built model: 5 departments, 3 teams, 5 users, 5 assets, 4 requests, 2 notes.

Names, e-mails and hashes are made up for the tests.  as_of is 2025-01-01 and
all requests share one created_at, so "newest first" is decided by id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from upkeep.model import Model
from upkeep.schema import SCHEMAS

AS_OF = dt.date(2025, 1, 1)
T0 = dt.datetime(2024, 12, 1, 9, 0, 0)


def d(days: int) -> dt.date:
    return AS_OF + dt.timedelta(days=days)


def seed_rows() -> dict[str, list[tuple]]:
    return {
        "departments": [(1, "Production", T0), (2, "IT", T0), (3, "Administration", T0), (4, "Logistics", T0),
                        (5, "Maintenance", T0)],
        "teams": [(1, "Mechanics", None, T0), (2, "Electricians", "Wiring", T0), (3, "IT Support", None, T0)],
        # Users, e-mails and hashes are made up for the tests.
        "users": [(1, "Mara Lind", "mara@example.test", "hash-1", "manager", None, T0, T0),
                  (2, "Ivo Kern", "ivo@example.test", "hash-2", "technician", None, T0, T0),
                  (3, "Ada  Rusk", "ada@example.test", "hash-3", "technician", "", T0, T0),
                  (4, "Tom", "tom@example.test", "hash-4", "technician", "https://img.test/4.png", T0, T0),
                  (5, None, "eve@example.test", "hash-5", "user", None, T0, T0)],
        "team_members": [(1, 1, 2, T0), (2, 2, 3, T0), (3, 3, 4, T0)],
        "equipment": [
            (1, "Lathe", "SN-1", "machine", 1, None, 1, 2, dt.date(2023, 1, 15), dt.date(2025, 1, 15), "Hall A",
             "active", None, T0, T0),
            (2, "Press", "SN-2", "machine", 5, None, 2, 3, dt.date(2022, 5, 20), dt.date(2027, 5, 20), "Hall B",
             "maintenance", None, T0, T0),
            (3, "Laptop", "SN-3", "computer", 2, None, 3, 4, dt.date(2024, 2, 10), dt.date(2026, 2, 10), "",
             "active", None, T0, T0),
            (4, "Van", None, "vehicle", 4, None, 1, 2, dt.date(2021, 11, 1), dt.date(2024, 11, 1), None,
             "active", None, T0, T0),
            (5, "Old pump", "SN-5", "machine", 1, None, 1, None, dt.date(2015, 1, 1), dt.date(2016, 1, 1), None,
             "scrapped", None, T0, T0)],
        "requests": [
            (1, "Service lathe", None, "preventive", 1, 1, 2, "new", "medium", d(5), None, None, 1, T0, T0),
            (2, "Laptop down", None, "corrective", 3, 3, 4, "in_progress", "critical", d(-2), None, None, 5, T0, T0),
            (3, "Van brakes", None, "corrective", 4, 1, 2, "repaired", "high", d(-10), None, 2.5, 1, T0, T0),
            (4, "Pump leak", None, "corrective", 5, 1, None, "scrap", "low", d(-30), None, None, 1, T0, T0)],
        "request_notes": [(1, 2, 4, "Checked the battery", T0), (2, 3, 2, "Pads replaced", T0)],
    }


def seed_model(spark: SparkSession, rows: dict[str, list[tuple]] | None = None) -> Model:
    data = rows or seed_rows()
    frames = {}
    for t, r in data.items():
        schema = SCHEMAS[t]
        fixed = [tuple(_cast(v, f.dataType.typeName()) for v, f in zip(row, schema.fields)) for row in r]
        frames[t] = spark.createDataFrame(fixed, schema)
    return Model(**frames)


def _cast(v, type_name):
    import decimal
    if v is not None and type_name == "decimal":
        return decimal.Decimal(str(v))
    return v


def frame(spark: SparkSession, name: str, rows: list[tuple]):
    """A feed or table frame with its declared schema."""
    schema = SCHEMAS[name]
    fixed = [tuple(_cast(v, f.dataType.typeName()) for v, f in zip(row, schema.fields)) for row in rows]
    return spark.createDataFrame(fixed, schema)
