"""Runnable integrity jobs over the snapshot, and the intake defaults and id jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upkeep.model import Model, read_feed
from upkeep.operators import quality as Q
from upkeep.session import new_folder


def check_required(spark: SparkSession, path: str) -> DataFrame:
    return Q.check_required(Model.load(spark, path))


def check_domains(spark: SparkSession, path: str) -> DataFrame:
    return Q.check_domains(Model.load(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return Q.check_unique(Model.load(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return Q.check_foreign_keys(Model.load(spark, path))


def check_bounds(spark: SparkSession, path: str) -> DataFrame:
    return Q.check_bounds(Model.load(spark, path))


def integrity_audit(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write every violation of the seven tables to a new folder and return the written table."""
    target = out or new_folder(spark, "integrity_audit")
    Q.integrity_audit(Model.load(spark, path)).write.parquet(target)
    return spark.read.parquet(target)


def apply_defaults(spark: SparkSession, path: str) -> DataFrame:
    return Q.apply_defaults(read_feed(spark, path, "request_intake").dropDuplicates(["seq"])).select(
        "seq", "subject", "description", "type", "priority", "stage", "equipment_id", "team_id",
        "assigned_to", "created_at", "updated_at")


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    """Ids for the intake batch, dense from the highest request id + 1 in seq order."""
    m = Model.load(spark, path)
    batch = read_feed(spark, path, "request_intake").select("seq").distinct()
    return Q.assign_ids(batch, Q.start_after(m.requests)).select("seq", "id")


CHECK_REQUIRED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id AS row_id, '{c}' AS column_name, 'required' AS rule "
    f"FROM {t} WHERE {c} IS NULL"
    for t, cols in Q.REQUIRED.items() for c in cols)

CHECK_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id AS row_id, '{c}' AS column_name, {c} AS value FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)})"
    for (t, c), vals in Q.ENUMS.items())

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{fk.table}' AS table_name, id AS row_id, '{fk.column}' AS column_name, "
    f"{fk.column} AS missing_id FROM {fk.table} "
    f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT id FROM {fk.parent})"
    for fk in Q.FOREIGN_KEYS)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id AS row_id, '{','.join(k)}' AS key_name, "
    f"count(*) OVER (PARTITION BY {', '.join(k)}) AS copies FROM {t} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} QUALIFY copies > 1"
    for t, k in [*[(t, k) for t, keys in Q.UNIQUE.items() for k in keys],
                 ("users", ("id",)), ("equipment", ("id",)), ("team_members", ("id",))])

CHECK_BOUNDS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, id AS row_id, '{c}' AS column_name, 'length' AS rule "
     f"FROM {t} WHERE length({c}) > {n}" for (t, c), n in Q.MAX_LENGTH.items()]
    + ["SELECT 'equipment', id, 'warranty_expiry', 'date_order' FROM equipment "
       "WHERE warranty_expiry < purchase_date",
       "SELECT 'requests', id, 'duration', 'duration' FROM requests WHERE abs(duration) >= 1000"])

INTEGRITY_AUDIT_SQL = " UNION ALL ".join([
    CHECK_REQUIRED_SQL,
    f"SELECT table_name, row_id, column_name, 'domain' AS rule FROM ({CHECK_DOMAINS_SQL})",
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, id AS row_id, '{','.join(k)}' AS column_name, 'unique' AS rule "
        f"FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} "
        f"QUALIFY count(*) OVER (PARTITION BY {', '.join(k)}) > 1"
        for t, keys in Q.UNIQUE.items() for k in keys),
    f"SELECT table_name, row_id, column_name, 'foreign_key' AS rule FROM ({CHECK_FOREIGN_KEYS_SQL})",
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, id AS row_id, '{c}' AS column_name, 'length' AS rule "
        f"FROM {t} WHERE length({c}) > {n}" for (t, c), n in Q.MAX_LENGTH.items()),
])

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT seq, nullif(subject, '') AS subject, nullif(description, '') AS description,
       coalesce(nullif(type, ''), 'corrective') AS type, coalesce(nullif(priority, ''), 'medium') AS priority,
       'new' AS stage, nullif(equipment_id, 0) AS equipment_id, nullif(team_id, 0) AS team_id,
       nullif(assigned_to, 0) AS assigned_to, received_at AS created_at, received_at AS updated_at
FROM request_intake
"""

ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(id), 0) FROM requests) + row_number() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT seq FROM request_intake)
"""
