"""Declarative description of the maintenance schema.

One table of facts drives the read schemas, the integrity checks and the
delete cascades: columns and types, required columns, enum domains, text
length limits, unique keys and foreign keys with their delete actions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
DURATION = T.DecimalType(5, 2)


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "departments": [("id", LONG), ("name", STRING), ("created_at", TS)],
    "teams": [("id", LONG), ("name", STRING), ("description", STRING), ("created_at", TS)],
    "users": [
        ("id", LONG), ("name", STRING), ("email", STRING), ("password_hash", STRING),
        ("role", STRING), ("avatar", STRING), ("created_at", TS), ("updated_at", TS),
    ],
    "team_members": [("id", LONG), ("team_id", LONG), ("user_id", LONG), ("joined_at", TS)],
    "equipment": [
        ("id", LONG), ("name", STRING), ("serial_number", STRING), ("category", STRING),
        ("department_id", LONG), ("assigned_to", LONG), ("team_id", LONG),
        ("default_technician_id", LONG), ("purchase_date", DATE), ("warranty_expiry", DATE),
        ("location", STRING), ("status", STRING), ("notes", STRING),
        ("created_at", TS), ("updated_at", TS),
    ],
    "requests": [
        ("id", LONG), ("subject", STRING), ("description", STRING), ("type", STRING),
        ("equipment_id", LONG), ("team_id", LONG), ("assigned_to", LONG), ("stage", STRING),
        ("priority", STRING), ("scheduled_date", DATE), ("completed_date", DATE),
        ("duration", DURATION), ("created_by", LONG), ("created_at", TS), ("updated_at", TS),
    ],
    "request_notes": [
        ("id", LONG), ("request_id", LONG), ("user_id", LONG), ("note", STRING), ("created_at", TS),
    ],
}

FEED_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "stage_moves": [
        ("seq", LONG), ("request_id", LONG), ("actor_id", LONG), ("stage", STRING),
        ("ts", TS), ("received_at", TS),
    ],
    "request_intake": [
        ("seq", LONG), ("actor_id", LONG), ("subject", STRING), ("description", STRING),
        ("type", STRING), ("equipment_id", LONG), ("team_id", LONG), ("assigned_to", LONG),
        ("scheduled_date", DATE), ("priority", STRING), ("received_at", TS),
    ],
    "api_calls": [
        ("seq", LONG), ("method", STRING), ("route", STRING), ("path_id", LONG),
        ("path_user_id", LONG), ("actor_id", LONG), ("body", STRING), ("received_at", TS),
    ],
}

# Loads from outside, whose rows know no ids.
BULK_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "asset_register": [
        ("line", LONG), ("name", STRING), ("serial_number", STRING), ("category", STRING), ("department", STRING),
        ("team", STRING), ("technician_email", STRING), ("purchase_date", DATE), ("warranty_expiry", DATE),
        ("location", STRING), ("status", STRING),
    ],
}

TABLES: tuple[str, ...] = tuple(COLUMNS)
FEEDS: tuple[str, ...] = tuple(FEED_COLUMNS)

SCHEMAS: dict[str, T.StructType] = {t: _struct(c) for t, c in {**COLUMNS, **FEED_COLUMNS, **BULK_COLUMNS}.items()}

# Allowed values of the six enum columns, and the default used on insert.
ROLES = ("admin", "manager", "technician", "user")
CATEGORIES = ("machine", "vehicle", "computer", "other")
STATUSES = ("active", "maintenance", "scrapped")
TYPES = ("corrective", "preventive")
STAGES = ("new", "in_progress", "repaired", "scrap")
PRIORITIES = ("low", "medium", "high", "critical")

ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("users", "role"): ROLES,
    ("equipment", "category"): CATEGORIES,
    ("equipment", "status"): STATUSES,
    ("requests", "type"): TYPES,
    ("requests", "stage"): STAGES,
    ("requests", "priority"): PRIORITIES,
}

DEFAULTS: dict[tuple[str, str], str] = {
    ("users", "role"): "user",
    ("equipment", "category"): "other",
    ("equipment", "status"): "active",
    ("requests", "type"): "corrective",
    ("requests", "stage"): "new",
    ("requests", "priority"): "medium",
}

# Columns declared NOT NULL besides the primary key.
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("name", "email", "password_hash"),
    "departments": ("name",),
    "teams": ("name",),
    "team_members": ("team_id", "user_id"),
    "equipment": ("name",),
    "requests": ("subject", "equipment_id"),
    "request_notes": ("request_id", "note"),
}

# Maximum text lengths in characters (VARCHAR(n) columns).
MAX_LENGTH: dict[tuple[str, str], int] = {
    ("users", "name"): 100,
    ("users", "email"): 100,
    ("users", "password_hash"): 255,
    ("users", "role"): 20,
    ("users", "avatar"): 255,
    ("departments", "name"): 100,
    ("teams", "name"): 100,
    ("equipment", "name"): 100,
    ("equipment", "serial_number"): 100,
    ("equipment", "category"): 20,
    ("equipment", "location"): 255,
    ("equipment", "status"): 20,
    ("requests", "subject"): 255,
    ("requests", "type"): 20,
    ("requests", "stage"): 20,
    ("requests", "priority"): 20,
}

# Unique keys beyond the primary key; NULLs never collide.
UNIQUE: dict[str, tuple[tuple[str, ...], ...]] = {
    "users": (("email",),),
    "equipment": (("serial_number",),),
    "team_members": (("team_id", "user_id"),),
}


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    on_delete: str  # "cascade" or "set_null"


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("equipment", "department_id", "departments", "set_null"),
    ForeignKey("team_members", "team_id", "teams", "cascade"),
    ForeignKey("equipment", "team_id", "teams", "set_null"),
    ForeignKey("requests", "team_id", "teams", "set_null"),
    ForeignKey("team_members", "user_id", "users", "cascade"),
    ForeignKey("equipment", "assigned_to", "users", "set_null"),
    ForeignKey("equipment", "default_technician_id", "users", "set_null"),
    ForeignKey("requests", "assigned_to", "users", "set_null"),
    ForeignKey("requests", "created_by", "users", "set_null"),
    ForeignKey("request_notes", "user_id", "users", "set_null"),
    ForeignKey("requests", "equipment_id", "equipment", "cascade"),
    ForeignKey("request_notes", "request_id", "requests", "cascade"),
)

# The note a scrap move appends to its request.
SCRAP_NOTE = "Equipment marked as scrapped - no longer usable"


def column_names(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()
