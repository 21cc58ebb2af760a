"""Runnable change jobs: apply a batch from the change feeds to the snapshot at `path`.

Each job writes the tables it changed, its rejects and its summary as Parquet
into a new folder (never over the snapshot it reads) and returns the summary
read back from that folder.  The folder defaults to a new one under the
session's checkpoint root; pass `out` to choose it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.clock import AS_OF, NOW
from upkeep.model import Model, read_feed, read_table
from upkeep.operators import changes as C
from upkeep.operators import cleaning, planning, register
from upkeep.session import new_folder

# Base of the generated avatar address of new users.
AVATAR_BASE = "https://img.example.net/avatar?name="


def persist(spark: SparkSession, change: C.Change, label: str, out: str | None = None) -> DataFrame:
    """Write changed tables, rejects and summary under one new folder; return the summary.

    The writes are independent Spark jobs, submitted together so small ones
    share the cluster instead of queueing behind each other.
    """
    target = out or new_folder(spark, label)
    outputs = {t: change.model.table(t) for t in change.changed}
    if change.rejects is not None:
        outputs["rejects"] = change.rejects
    outputs["summary"] = change.summary
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        done = [pool.submit(df.write.parquet, f"{target}/{name}") for name, df in outputs.items()]
        for f in done:
            f.result()
    return spark.read.parquet(f"{target}/summary")


def _api(spark: SparkSession, path: str) -> DataFrame:
    return read_feed(spark, path, "api_calls")


def create_requests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Intake job over the request_intake feed."""
    m = Model.load(spark, path)
    return persist(spark, C.create_requests(m, read_feed(spark, path, "request_intake")), "create_requests", out)


def move_stage(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Board job over the stage_moves feed."""
    m = Model.load(spark, path)
    return persist(spark, C.move_stage(m, read_feed(spark, path, "stage_moves")), "move_stage", out)


def scrap_cascade(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.scrap_cascade(m, read_feed(spark, path, "stage_moves")), "scrap_cascade", out)


def patch_requests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.patch_requests(m, _api(spark, path)), "patch_requests", out)


def add_notes(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.add_notes(m, _api(spark, path)), "add_notes", out)


def delete_requests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    ids = C.delete_ids(_api(spark, path), "/requests/:id")
    return persist(spark, C.delete_requests(m, ids), "delete_requests", out)


def create_equipment(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.create_equipment(m, _api(spark, path)), "create_equipment", out)


def replace_equipment(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.replace_equipment(m, _api(spark, path)), "replace_equipment", out)


def delete_equipment(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    ids = C.delete_ids(_api(spark, path), "/equipment/:id")
    return persist(spark, C.delete_equipment(m, ids), "delete_equipment", out)


def create_teams(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.create_teams(m, _api(spark, path)), "create_teams", out)


def update_teams(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.update_teams(m, _api(spark, path)), "update_teams", out)


def delete_teams(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    ids = C.delete_ids(_api(spark, path), "/teams/:id")
    return persist(spark, C.delete_teams(m, ids), "delete_teams", out)


def add_members(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.add_members(m, _api(spark, path)), "add_members", out)


def remove_members(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    api = _api(spark, path)
    pairs = api.where((F.col("method") == "DELETE") & (F.col("route") == "/teams/:id/members/:userId")).select(
        F.col("path_id").alias("team_id"), F.col("path_user_id").alias("user_id"))
    return persist(spark, C.remove_members(m, pairs), "remove_members", out)


def create_departments(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.create_departments(m, _api(spark, path)), "create_departments", out)


def rename_departments(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.rename_departments(m, _api(spark, path)), "rename_departments", out)


def delete_departments(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    ids = C.delete_ids(_api(spark, path), "/departments/:id")
    return persist(spark, C.delete_departments(m, ids), "delete_departments", out)


def register_users(spark: SparkSession, path: str, out: str | None = None,
                   avatar_base: str = AVATAR_BASE) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.register_users(m, _api(spark, path), avatar_base), "register_users", out)


def replace_users(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    return persist(spark, C.replace_users(m, _api(spark, path)), "replace_users", out)


def delete_users(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    m = Model.load(spark, path)
    ids = C.delete_ids(_api(spark, path), "/users/:id")
    return persist(spark, C.delete_users(m, ids), "delete_users", out)


def clean_snapshot(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Remove the rows that the schema forbids, keep them apart with their reasons, and settle the references to them."""
    return persist(spark, cleaning.clean_snapshot(Model.load(spark, path)), "clean_snapshot", out)


def merge_users(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge accounts of one e-mail address and point everything at the account that stays."""
    return persist(spark, cleaning.merge_users(Model.load(spark, path)), "merge_users", out)


MERGE_USERS_SQL = """
WITH k AS (SELECT id, nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS address FROM users),
g AS (SELECT id, min(id) OVER (PARTITION BY address) AS keep FROM k WHERE address IS NOT NULL),
refs AS (SELECT user_id AS id FROM team_members UNION ALL SELECT assigned_to FROM equipment
         UNION ALL SELECT default_technician_id FROM equipment UNION ALL SELECT assigned_to FROM requests
         UNION ALL SELECT created_by FROM requests UNION ALL SELECT user_id FROM request_notes)
SELECT g.id AS user_id, g.keep AS merged_into, count(refs.id) AS references_moved
FROM g LEFT JOIN refs ON refs.id = g.id WHERE g.id <> g.keep GROUP BY ALL
"""


def balance_assignments(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Assign the open requests that nobody has to the least loaded members of their teams."""
    return persist(spark, planning.balance_assignments(Model.load(spark, path)), "balance_assignments", out)


def plan_preventive(spark: SparkSession, path: str, out: str | None = None, as_of: dt.date = AS_OF, now: dt.datetime = NOW) -> DataFrame:
    """Plan the next preventive check-up of every asset in service, on days when its team has room."""
    return persist(spark, planning.plan_preventive(Model.load(spark, path), as_of, now), "plan_preventive", out)


def sync_asset_register(spark: SparkSession, path: str, out: str | None = None, now: dt.datetime = NOW) -> DataFrame:
    """Bring the assets in line with an outside register that knows names instead of ids."""
    change = register.sync_asset_register(Model.load(spark, path), read_table(spark, path, "asset_register"), now)
    return persist(spark, change, "sync_asset_register", out)
