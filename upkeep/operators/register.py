"""Outside registers of assets, whose lines name departments, teams and people instead of ids."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.functions.dates import ntz
from upkeep.functions.predicates import in_domain
from upkeep.model import Model
from upkeep.operators.changes import Change, first_reason, rows_of, with_changes, with_new_ids
from upkeep.operators.views import left_join
from upkeep.schema import CATEGORIES, MAX_LENGTH, STATUSES
from upkeep.session import pinned

# What a line says about an asset, once its names are ids.
REGISTERED = ("name", "serial_number", "category", "department_id", "team_id", "default_technician_id",
              "purchase_date", "warranty_expiry", "location", "status")


def _resolve(lines: DataFrame, column: str, table: DataFrame, key: str, into: str) -> DataFrame:
    """Add the id of the row that holds the key, and whether several do (`_several_<into>`)."""
    holders = table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(column)).agg(
        F.min("id").alias(into), (F.count(F.lit(1)) > 1).alias(f"_several_{into}"))
    return left_join(lines, holders, column, "line")


def sync_asset_register(m: Model, lines: DataFrame, now: dt.datetime) -> Change:
    """Update the assets that the register's lines name by serial number and insert the others.

    Text compares exactly.  A line without name or serial number, with a value that the schema forbids,
    with a key that several rows hold, or with the serial number of an earlier good line is rejected.  An
    asset takes all values of its line, missing ones too.  Running it again changes nothing.
    """
    d = lines
    for column, table, key, into in (("serial_number", m.equipment, "serial_number", "equipment_id"), ("department", m.departments, "name", "department_id"),
                                     ("team", m.teams, "name", "team_id"), ("technician_email", m.users, "email", "default_technician_id")):
        d = _resolve(d, column, table, key, into)
    missing = [F.col(c).isNull() | (F.col(c) == "") for c in ("name", "serial_number")]
    invalid = [~in_domain("category", CATEGORIES), ~in_domain("status", STATUSES),
               *[F.char_length(c) > MAX_LENGTH["equipment", c] for c in ("name", "serial_number", "location")]]
    several = [F.coalesce(f"_several_{c}", F.lit(False)) for c in ("equipment_id", "department_id", "team_id", "default_technician_id")]
    either = lambda conditions: reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])
    d = d.withColumn("reason", first_reason((either(missing), "missing"), (either(invalid), "invalid"), (either(several), "ambiguous")))
    first = d.where(F.col("reason").isNull()).groupBy("serial_number").agg(F.min("line").alias("_first"))
    d = left_join(d, first, "serial_number", "line").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_first") < F.col("line"), F.lit("repeated"))))
    stored = m.equipment.select(F.col("id").alias("equipment_id"), F.struct(*REGISTERED).alias("_stored"))
    d = pinned(left_join(d, stored, "equipment_id", "line").withColumn("_new", F.struct(*REGISTERED)))

    good = d.where(F.col("reason").isNull())
    added = pinned(with_new_ids(good.where(F.col("equipment_id").isNull()), m.equipment, order="line"))
    changed = good.where(F.col("equipment_id").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_stored")))
    updated = with_changes("equipment", m.equipment, changed.select(F.col("equipment_id").alias("id"), "_new"),
                           updated_at=ntz(now), **{c: F.col(f"_new.{c}") for c in REGISTERED})
    blank = {c: F.lit(None).cast("string") for c in ("assigned_to", "notes")}
    inserted = rows_of("equipment", added.select("id", *REGISTERED).withColumns(blank | {"created_at": ntz(now), "updated_at": ntz(now)}))
    accepted = F.col("reason").isNull()
    action = F.when(~accepted, F.lit("rejected")).when(F.col("equipment_id").isNull(), F.lit("inserted")).when(
        F.col("_new").eqNullSafe(F.col("_stored")), F.lit("unchanged")).otherwise(F.lit("updated"))
    summary = d.join(added.select("line", "id"), "line", "left").select(
        "line", action.alias("action"), "reason", F.when(accepted, F.coalesce("equipment_id", "id")).alias("equipment_id"),
        *[F.when(accepted, F.col(c)).alias(c) for c in ("department_id", "team_id", "default_technician_id")])
    rejects = d.where(~accepted).select(*lines.columns, "reason")
    return Change(m.with_tables(equipment=updated.unionByName(inserted)), summary, rejects, ("equipment",))
