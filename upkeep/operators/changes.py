"""Workflow rules as set-based change jobs.

Each job takes the model and a batch of changes (rows with a unique, increasing
`seq`) and returns a `Change`: the new model, a per-row or per-key summary and
the rejects `(seq, reason)`.  Checks read the snapshot at the start of the
batch; rows with the same key apply in `seq` order.  Per-key "last write wins"
is a partial aggregate of `max(struct(seq, value))`, never a window over a key,
so a hot key costs one row per map task.  New ids are dense in `seq` order from
the table's highest id + 1 (`assign_ids`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.functions import json_body as J
from upkeep.functions.predicates import blank_to_null, zero_to_null
from upkeep.functions.text import uri_component
from upkeep.model import Model
from upkeep.operators.quality import assign_ids, start_after
from upkeep.operators.ranking import last_before
from upkeep.operators.views import join_key, left_join, spread_column
from upkeep.schema import CATEGORIES, COLUMNS, PRIORITIES, ROLES, SCRAP_NOTE, STAGES, STATUSES, TYPES, \
    column_names
from upkeep.session import pinned, sent_if_small


@dataclass(frozen=True)
class Change:
    model: Model
    summary: DataFrame
    rejects: DataFrame | None = None
    changed: tuple[str, ...] = field(default=())


# --- shared pieces -----------------------------------------------------------

def calls(api_calls: DataFrame, method: str, route: str) -> DataFrame:
    """One route's calls, one row per seq, with the decoded body in `_m`."""
    return (api_calls.where((F.col("method") == method) & (F.col("route") == route))
            .dropDuplicates(["seq"]).withColumn("_m", J.parse_body("body")))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that holds, else NULL."""
    expr = None
    for cond, reason in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr


def kind(reason: str = "reason") -> Column:
    return F.when(F.col(reason).isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("kind")


def exists_in(df: DataFrame, column: str, parent: DataFrame, flag: str) -> DataFrame:
    """Left join a `flag` that is true when `df[column]` is an id of `parent`."""
    ids = parent.select(F.col("id").alias("_key"), F.lit(True).alias(flag))
    return df.withColumn("_key", join_key(column, spread_column(df))).join(ids, "_key", "left").drop("_key")


def with_new_ids(accepted: DataFrame, table: DataFrame, order: str | Sequence[str] = "seq") -> DataFrame:
    """`accepted` with ids dense in `order` after the table's highest id."""
    return assign_ids(accepted, start_after(table), order=order)


def rows_of(table: str, df: DataFrame) -> DataFrame:
    """Select the table's declared columns, in order and with declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in COLUMNS[table]])


def with_changes(table: str, base: DataFrame, changes: DataFrame, **new: Column) -> DataFrame:
    """`base` with the columns in `new` set on the rows that `changes` (one row per id) names; others stay.

    One left join, so the table is read and shuffled once.
    """
    hit = base.join(changes.withColumn("_hit", F.lit(True)), "id", "left")
    return rows_of(table, hit.select(*[
        F.when(F.col("_hit"), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
        for c in column_names(table)]))


def replace_rows(table: str, base: DataFrame, updated: DataFrame) -> DataFrame:
    """`base` with the rows of `updated` (same id) swapped in."""
    keep = base.join(updated.select("id"), "id", "left_anti")
    return rows_of(table, keep).unionByName(rows_of(table, updated))


def last_per_key(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """For each key, the values of its row with the largest seq (partial aggregate)."""
    agg = df.groupBy(key).agg(F.max(F.struct(F.col("seq"), *[F.col(v) for v in values])).alias("_w"))
    return agg.select(key, "_w.seq", *[F.col(f"_w.{v}").alias(v) for v in values])


def _null_out(df: DataFrame, columns: Sequence[str], ids: DataFrame) -> DataFrame:
    """`df` with each of `columns` NULL where it holds one of `ids`."""
    cols = df.columns
    for column in columns:
        hit = ids.select(F.col("id").alias(column), F.lit(True).alias("_hit"))
        df = left_join(df, hit, column).withColumn(column, F.when(F.col("_hit").isNull(), F.col(column))).select(cols)
    return df


def _count_by(ids: DataFrame, key: str, *references: tuple[DataFrame, str, str]) -> DataFrame:
    """Per deleted id, how many rows of each (rows, column, name) point to it (0 when none).

    All references are counted in one aggregate, so a task holds one table of counts however
    many columns point to the deleted rows.
    """
    names = [name for _, _, name in references]
    held = reduce(DataFrame.union, [df.select(F.col(column).alias(key), F.lit(name).alias("_name"))
                                    .where(F.col(key).isNotNull()) for df, column, name in references])
    counts = held.groupBy(key).agg(*[F.count(F.when(F.col("_name") == name, 1)).alias(name) for name in names])
    return ids.select(F.col("id").alias(key)).join(counts, key, "left").select(
        key, *[F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias(name) for name in names])


def _existing(ids: DataFrame, table: DataFrame) -> DataFrame:
    return ids.where(F.col("id").isNotNull()).distinct().join(table.select("id"), "id", "left_semi")


def delete_ids(api_calls: DataFrame, route: str) -> DataFrame:
    return (api_calls.where((F.col("method") == "DELETE") & (F.col("route") == route))
            .select(F.col("path_id").alias("id")).where(F.col("id").isNotNull()).distinct())


# --- requests ----------------------------------------------------------------

def create_requests(m: Model, intake: DataFrame, assets: DataFrame | None = None) -> Change:
    """Validate request submissions, auto-fill team and assignee from the asset, append them.

    `assets` gives each submission's asset as it was at that moment (seq and the
    `_asset_*` columns), for an intake without copies; without it the asset is read from the model.
    """
    b = (intake.dropDuplicates(["seq"]) if assets is None else intake).select(
        "seq", "actor_id", "subject", blank_to_null("description").alias("description"),
        F.coalesce(blank_to_null("type"), F.lit("corrective")).alias("type"),
        F.coalesce(blank_to_null("priority"), F.lit("medium")).alias("priority"),
        zero_to_null("equipment_id").alias("equipment_id"),
        zero_to_null("team_id").alias("given_team_id"),
        zero_to_null("assigned_to").alias("given_assigned_to"),
        "scheduled_date", "received_at")
    asset = m.equipment.select(F.col("id").alias("equipment_id"), F.col("team_id").alias("_asset_team"),
                               F.col("default_technician_id").alias("_asset_tech"),
                               F.col("status").alias("_asset_status"), F.lit(True).alias("_asset_found"))
    d = left_join(b, asset, "equipment_id") if assets is None else b.join(assets, "seq", "left")
    d = d.select(
        "*", F.coalesce("given_team_id", "_asset_team").alias("team_id"),
        F.coalesce("given_assigned_to", "_asset_tech").alias("assigned_to"),
        F.col("actor_id").alias("created_by"))
    d = exists_in(d, "team_id", m.teams, "_team_found")
    d = exists_in(d, "assigned_to", m.users, "_assignee_found")
    d = exists_in(d, "created_by", m.users, "_creator_found")
    reason = first_reason(
        (F.col("subject").isNull() | (F.col("subject") == "") | F.col("equipment_id").isNull(), "missing_fields"),
        (F.col("_asset_found").isNull(), "unknown_equipment"),
        (F.col("_asset_status") == "scrapped", "scrapped_equipment"),
        (~F.col("type").isin(*TYPES) | ~F.col("priority").isin(*PRIORITIES)
         | (F.char_length("subject") > 255), "invalid_value"),
        ((F.col("team_id").isNotNull() & F.col("_team_found").isNull())
         | (F.col("assigned_to").isNotNull() & F.col("_assignee_found").isNull())
         | (F.col("created_by").isNotNull() & F.col("_creator_found").isNull()), "unknown_reference"))
    d = pinned(d.withColumn("reason", reason))
    accepted = with_new_ids(d.where(F.col("reason").isNull()), m.requests)
    new_rows = accepted.select(
        "id", "subject", "description", "type", "equipment_id", "team_id", "assigned_to",
        F.lit("new").alias("stage"), "priority", "scheduled_date", F.lit(None).cast("date").alias("completed_date"),
        F.lit(None).cast("decimal(5,2)").alias("duration"), "created_by",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    requests = rows_of("requests", m.requests).unionByName(rows_of("requests", new_rows))
    ok = F.col("reason").isNull()
    summary = d.join(accepted.select("seq", "id"), "seq", "left").select(
        "seq", kind(), "reason", "id",
        *[F.when(ok, F.col(c)).alias(c) for c in ("equipment_id", "team_id", "assigned_to", "type", "priority")],
        F.when(ok, F.lit("new")).alias("stage"), F.when(ok, F.col("created_by")).alias("created_by"),
        F.when(ok, F.col("received_at")).alias("created_at"))
    return Change(m.with_tables(requests=requests), summary,
                  d.where(~ok).select("seq", "reason"), ("requests",))


def scrap_notes(events: DataFrame, notes: DataFrame) -> DataFrame:
    """One scrap note per event (seq, request_id, actor_id, received_at), ids after the notes'."""
    with_ids = with_new_ids(events.select("seq", "request_id", "actor_id", "received_at"), notes)
    return with_ids.select("id", "request_id", F.col("actor_id").alias("user_id"),
                           F.lit(SCRAP_NOTE).alias("note"), F.col("received_at").alias("created_at"))


def scrap_assets(equipment: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Mark the listed assets 'scrapped'; their updated_at stays."""
    hit = asset_ids.select(F.col("id"), F.lit(True).alias("_scrap")).distinct()
    out = equipment.join(hit, "id", "left")
    return rows_of("equipment", out.withColumn(
        "status", F.when(F.col("_scrap"), F.lit("scrapped")).otherwise(F.col("status"))))


# Columns of a request that a move sets.
MOVED = ("stage", "updated_at", "completed_date")


def latest_moves(accepted: DataFrame) -> DataFrame:
    """What accepted moves make of each request, and the seq that decided it.

    `accepted` carries the request's stored asset and completion date (`_asset`, `_completed`).
    """
    stamp = F.when(F.col("stage") == "repaired",
                   F.struct(F.col("seq"), F.coalesce("ts", "received_at").cast("date").alias("d")))
    return accepted.groupBy("request_id").agg(
        F.max(F.struct("seq", "stage", "received_at")).alias("_last"), F.max(stamp).alias("_stamp"),
        F.max("_completed").alias("_completed"), F.max("_asset").alias("_asset"),
        F.count(F.lit(1)).alias("accepted_moves"),
        F.count(F.when(F.col("stage") == "scrap", 1)).alias("scrap_notes")).select(
        "request_id", "_asset", F.col("_last.stage").alias("stage"), F.col("_last.received_at").alias("updated_at"),
        F.coalesce("_stamp.d", "_completed").alias("completed_date"), "accepted_moves", "scrap_notes",
        F.col("_last.seq").alias("moved_seq"), F.col("_stamp.seq").alias("repaired_seq"))


def move_stage(m: Model, moves: DataFrame) -> Change:
    """Apply stage moves: final stage, completion stamps, scrapped assets and scrap notes."""
    mv = moves.dropDuplicates(["seq"]).select("seq", "request_id", "actor_id", "stage", "ts", "received_at")
    known = m.requests.select(F.col("id").alias("request_id"), F.col("equipment_id").alias("_asset"),
                              F.col("completed_date").alias("_completed"), F.lit(True).alias("_known"))
    d = mv.join(known, "request_id", "left").withColumn("reason", first_reason(
        (F.col("stage").isNull() | ~F.col("stage").isin(*STAGES), "invalid_stage"),
        (F.col("_known").isNull(), "unknown_request")))
    d = pinned(d)
    acc = d.where(F.col("reason").isNull())
    per_request = latest_moves(acc)
    scrap_events = acc.where(F.col("stage") == "scrap")
    scrapped = (scrap_events.select(F.col("_asset").alias("id")).distinct()
                .join(m.equipment.select("id"), "id", "left_semi"))
    equipment = scrap_assets(m.equipment, scrapped)
    notes = rows_of("request_notes", m.request_notes).unionByName(
        rows_of("request_notes", scrap_notes(scrap_events, m.request_notes)))
    flagged = per_request.join(scrapped.select(F.col("id").alias("_asset"), F.lit(True).alias("_hit")),
                               "_asset", "left")
    summary = flagged.select("request_id", "stage", "updated_at", "completed_date", "accepted_moves", "scrap_notes",
                             F.coalesce("_hit", F.lit(False)).alias("asset_scrapped"))
    requests = with_changes("requests", m.requests, per_request.select(
        F.col("request_id").alias("id"), *[F.col(c).alias(f"_{c}") for c in MOVED]), **{c: F.col(f"_{c}") for c in MOVED})
    return Change(m.with_tables(requests=requests, equipment=equipment, request_notes=notes), summary,
                  d.where(F.col("reason").isNotNull()).select("seq", "reason"),
                  ("requests", "equipment", "request_notes"))


def scrap_cascade(m: Model, moves: DataFrame) -> Change:
    """Scrap the stored asset of every request moved to 'scrap', one note per move."""
    ev = (moves.where(F.col("stage") == "scrap").dropDuplicates(["seq"])
          .join(m.requests.select(F.col("id").alias("request_id"), F.col("equipment_id").alias("equipment_id")),
                "request_id", "inner"))
    ev = pinned(ev)
    per_asset = (ev.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("notes_added"))
                 .join(m.equipment.select(F.col("id").alias("equipment_id")), "equipment_id", "left_semi"))
    equipment = scrap_assets(m.equipment, per_asset.select(F.col("equipment_id").alias("id")))
    notes = rows_of("request_notes", m.request_notes).unionByName(
        rows_of("request_notes", scrap_notes(ev, m.request_notes)))
    summary = per_asset.select("equipment_id", F.lit("scrapped").alias("status"), "notes_added")
    return Change(m.with_tables(equipment=equipment, request_notes=notes), summary, None,
                  ("equipment", "request_notes"))


# Fields a request patch may set, with how their JSON text converts.
PATCH_FIELDS = ("subject", "description", "type", "equipment_id", "team_id", "assigned_to",
                "scheduled_date", "duration", "priority", "stage")
_PATCH_ENUMS = {"type": TYPES, "priority": PRIORITIES, "stage": STAGES}


# What an update or move of a request comes down to, with the request's stored asset and stage.
CHANGE_COLUMNS = ("seq", "request_id", "actor_id", "received_at", *PATCH_FIELDS, *(f"{f}_set" for f in PATCH_FIELDS),
                  "_snap_asset", "_snap_stage", "reason")
# Of these, what decides whether a row repairs or scraps, and which asset.
EFFECT_COLUMNS = ("seq", "request_id", "stage", "stage_set", "equipment_id", "equipment_id_set", "_snap_asset", "_snap_stage",
                  "on_board")


def _typed(f: str, text: Column) -> Column:
    if f in ("equipment_id", "team_id", "assigned_to"):
        return J.as_long(text)
    if f == "scheduled_date":
        return J.as_date(text)
    if f == "duration":
        return J.as_decimal(text)
    return text


def decide_patches(m: Model, api_calls: DataFrame, assets: DataFrame | None = None) -> DataFrame:
    """Typed fields and the reject reason of each partial request update.

    `assets` gives each row's new asset as it was at that moment (seq and the
    `_asset_*` columns); with it, a row may not name an asset that is not there.
    """
    c = calls(api_calls, "PUT", "/requests/:id").select(
        "seq", F.col("path_id").alias("request_id"), "actor_id", "received_at", "_m")
    cols = []
    invalid = F.lit(False)
    for f in PATCH_FIELDS:
        text = J.raw(F.col("_m"), f)
        value = _typed(f, text)
        bad = text.isNotNull() & value.isNull()
        if f in _PATCH_ENUMS:
            bad = bad | (value.isNotNull() & ~value.isin(*_PATCH_ENUMS[f]))
        invalid = invalid | bad
        cols += [J.has_key(F.col("_m"), f).alias(f"{f}_set"), value.alias(f)]
    d = c.select("*", *cols, invalid.alias("_invalid"))
    snap = m.requests.select(F.col("id").alias("request_id"), F.col("equipment_id").alias("_snap_asset"),
                             F.col("stage").alias("_snap_stage"), F.lit(True).alias("_known"))
    d = left_join(d, snap, "request_id")
    if assets is None:
        target = m.equipment.select(F.col("id").alias("equipment_id"), F.col("status").alias("_asset_status"))
        d = left_join(d, target, "equipment_id").withColumn("_asset_found", F.lit(True))
    else:
        d = d.join(assets, "seq", "left")
    return d.withColumn("reason", first_reason(
        (F.col("_m").isNull(), "malformed"),
        (F.col("_known").isNull(), "unknown_request"),
        (F.col("equipment_id_set") & F.col("equipment_id").isNotNull()
         & (F.col("equipment_id") != F.col("_snap_asset")) & (F.col("_asset_status") == "scrapped"),
         "scrapped_equipment"),
        (F.col("_invalid"), "invalid_value"),
        (F.col("equipment_id").isNotNull() & F.col("_asset_found").isNull(), "unknown_equipment"))).select(
        *CHANGE_COLUMNS, F.lit(False).alias("on_board"), F.col("received_at").cast("date").alias("repaired_on"))


def decide_moves(m: Model, moves: DataFrame) -> DataFrame:
    """Stage moves (one row per seq) in the shape of partial updates that set only the stage."""
    known = m.requests.select(F.col("id").alias("request_id"), F.col("equipment_id").alias("_snap_asset"),
                              F.col("stage").alias("_snap_stage"), F.lit(True).alias("_known"))
    types = dict(COLUMNS["requests"])
    d = left_join(moves, known, "request_id").withColumn("reason", first_reason(
        (F.col("stage").isNull() | ~F.col("stage").isin(*STAGES), "invalid_stage"),
        (F.col("_known").isNull(), "unknown_request")))
    blank = {f: F.lit(None).cast(types[f]) for f in PATCH_FIELDS if f != "stage"}
    return d.withColumns(blank | {f"{f}_set": F.lit(f == "stage") for f in PATCH_FIELDS}).select(
        *CHANGE_COLUMNS, F.lit(True).alias("on_board"), F.coalesce("ts", "received_at").cast("date").alias("repaired_on"))


def with_effects(accepted: DataFrame, order: str = "seq") -> DataFrame:
    """Add to accepted updates and moves whether they repair or scrap, and the asset that the request had before."""
    scanned = last_before(accepted, ["request_id"], order, ["stage", "equipment_id"])
    prev_stage = F.when(F.col("prev_stage").isNotNull(), F.col("prev_stage.v")).otherwise(F.col("_snap_stage"))
    prev_asset = F.when(F.col("prev_equipment_id").isNotNull(), F.col("prev_equipment_id.v")).otherwise(
        F.col("_snap_asset"))
    return scanned.select(
        "*", *[(F.col("stage_set") & (F.col("stage") == stage) & (F.col("on_board") | ~prev_stage.eqNullSafe(stage)))
               .alias(name) for name, stage in (("_repairs", "repaired"), ("_scraps", "scrap"))],
        prev_asset.alias("_prior_asset"))


def patch_requests(m: Model, api_calls: DataFrame) -> Change:
    """Partial request updates: absent keeps, null clears, later seq wins per field."""
    change, _ = change_requests(m, decide_patches(m, api_calls))
    return replace(change, rejects=change.rejects.drop("on_board"))


def change_requests(m: Model, decided: DataFrame) -> tuple[Change, DataFrame]:
    """Apply decided updates and moves in `seq` order; also returns the accepted rows with their effects.

    A row moving the stage into 'repaired' stamps completed_date; into
    'scrap' it scraps the asset the request had before that row and adds a
    note.  A move on the board does so even where the stage stays the same.
    "Before that row" comes from a segmented scan over the accepted
    rows of the same request (`last_before`), falling back to the snapshot.
    """
    d = pinned(decided)
    scanned = pinned(with_effects(d.where(F.col("reason").isNull())))
    latest = scanned.groupBy("request_id").agg(
        *[F.max(F.when(F.col(f"{f}_set"), F.struct(F.col("seq"), F.col(f).alias("v")))).alias(f"_w_{f}")
          for f in PATCH_FIELDS],
        F.max(F.struct("seq", "received_at")).alias("_last"),
        F.max(F.when(F.col("_repairs"), F.struct(F.col("seq"), F.col("repaired_on").alias("d"))))
        .alias("_stamp"))
    new = {f: F.when(F.col(f"_w_{f}").isNotNull(), F.col(f"_w_{f}.v")).otherwise(F.col(f)) for f in PATCH_FIELDS}
    new |= {"completed_date": F.coalesce("_stamp.d", "completed_date"), "updated_at": F.col("_last.received_at")}
    latest = latest.withColumnRenamed("request_id", "id")
    requests = with_changes("requests", m.requests, latest, **new)
    scraps = scanned.where(F.col("_scraps"))
    equipment = scrap_assets(m.equipment, scraps.select(F.col("_prior_asset").alias("id")).join(
        m.equipment.select("id"), "id", "left_semi"))
    notes = rows_of("request_notes", m.request_notes).unionByName(
        rows_of("request_notes", scrap_notes(scraps, m.request_notes)))
    summary = with_changes("requests", m.requests.join(latest.select("id"), "id", "left_semi"), latest, **new).select(
        "id", "subject", "description", "type", "equipment_id", "team_id", "assigned_to", "scheduled_date",
        "duration", "priority", "stage", "completed_date", "updated_at")
    rejects = d.where(F.col("reason").isNotNull()).select(
        "seq", "reason", "on_board")
    return Change(m.with_tables(requests=requests, equipment=equipment, request_notes=notes), summary, rejects,
                  ("requests", "equipment", "request_notes")), scanned


def add_notes(m: Model, api_calls: DataFrame) -> Change:
    c = calls(api_calls, "POST", "/requests/:id/notes").select(
        "seq", F.col("path_id").alias("request_id"), "actor_id", "received_at", "_m", "body")
    note = J.raw(F.col("_m"), "note")
    d = exists_in(c.withColumn("note", note), "request_id", m.requests, "_known")
    d = pinned(d.withColumn("reason", first_reason(
        (F.col("_m").isNull(), "malformed"),
        (F.col("note").isNull() | (F.col("note") == "") | ~J.is_json_text("body", "note"), "missing_note"),
        (F.col("_known").isNull(), "unknown_request"))))
    accepted = with_new_ids(d.where(F.col("reason").isNull()), m.request_notes)
    new_rows = accepted.select("id", "request_id", F.col("actor_id").alias("user_id"), "note",
                               F.col("received_at").alias("created_at"))
    notes = rows_of("request_notes", m.request_notes).unionByName(rows_of("request_notes", new_rows))
    summary = d.join(accepted.select("seq", F.col("id").alias("note_id")), "seq", "left").select(
        "seq", kind(), "reason", "note_id")
    return Change(m.with_tables(request_notes=notes), summary,
                  d.where(F.col("reason").isNotNull()).select("seq", "reason"), ("request_notes",))


def delete_requests(m: Model, ids: DataFrame) -> Change:
    """Delete requests and their notes; unknown ids do nothing."""
    deleted = pinned(_existing(ids, m.requests))
    gone = sent_if_small(deleted)
    notes_hit = m.request_notes.join(gone.select(F.col("id").alias("request_id")), "request_id", "left_semi")
    summary = _count_by(deleted, "request_id", (notes_hit, "request_id", "notes_deleted"))
    requests = m.requests.join(gone, "id", "left_anti")
    notes = m.request_notes.join(gone.select(F.col("id").alias("request_id")), "request_id", "left_anti")
    return Change(m.with_tables(requests=requests, request_notes=notes), summary, None,
                  ("requests", "request_notes"))


# --- equipment ---------------------------------------------------------------

EQUIPMENT_FIELDS = ("name", "serial_number", "category", "department_id", "assigned_to", "team_id",
                    "default_technician_id", "purchase_date", "warranty_expiry", "location", "status", "notes")
_ID_FIELDS = ("department_id", "assigned_to", "team_id", "default_technician_id", "equipment_id",
              "userId", "path_id")
_DATE_FIELDS = ("purchase_date", "warranty_expiry", "scheduled_date")


def _decode_fields(d: DataFrame, fields: Sequence[str], enums: dict[str, tuple[str, ...]]) -> DataFrame:
    """Typed columns for `fields` of `_m`, and `_invalid` when a present value does not convert."""
    cols, invalid = [], F.lit(False)
    for f in fields:
        text = J.raw(F.col("_m"), f)
        value = J.as_long(text) if f in _ID_FIELDS else (J.as_date(text) if f in _DATE_FIELDS else text)
        bad = text.isNotNull() & value.isNull()
        if f in enums:
            bad = bad | (value.isNotNull() & ~value.isin(*enums[f]))
        invalid = invalid | bad
        cols.append(value.alias(f))
    return d.select("*", *cols, invalid.alias("_invalid"))


def create_equipment(m: Model, api_calls: DataFrame) -> Change:
    c = calls(api_calls, "POST", "/equipment").select("seq", "received_at", "_m")
    fields = [f for f in EQUIPMENT_FIELDS if f != "status"]
    d = _decode_fields(c, fields, {})
    # Serial numbers are unique, so an empty one is stored as none.
    d = d.withColumns({"category": F.coalesce(blank_to_null("category"), F.lit("other")),
                       "serial_number": blank_to_null("serial_number")})
    taken = (m.equipment.where(F.col("serial_number").isNotNull() & (F.col("serial_number") != ""))
             .select("serial_number").distinct().withColumn("_taken", F.lit(True)))
    d = left_join(d, taken, "serial_number")
    d = d.withColumn("_pre", first_reason(
        (F.col("_m").isNull(), "malformed"),
        (F.col("name").isNull() | (F.col("name") == ""), "missing_name"),
        (F.col("_invalid") | ~F.col("category").isin(*CATEGORIES), "invalid_value"),
        (F.col("_taken").isNotNull(), "duplicate_serial")))
    first = (d.where(F.col("_pre").isNull() & F.col("serial_number").isNotNull() & (F.col("serial_number") != ""))
             .groupBy("serial_number").agg(F.min("seq").alias("_first")))
    d = left_join(d, first, "serial_number").withColumn("reason", F.coalesce(
        F.col("_pre"), F.when(F.col("_first").isNotNull() & (F.col("_first") < F.col("seq")),
                              F.lit("duplicate_serial"))))
    d = pinned(d)
    accepted = with_new_ids(d.where(F.col("reason").isNull()), m.equipment)
    new_rows = accepted.select("id", *fields, F.lit("active").alias("status"),
                               F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    equipment = rows_of("equipment", m.equipment).unionByName(rows_of("equipment", new_rows))
    ok = F.col("reason").isNull()
    summary = d.join(accepted.select("seq", "id"), "seq", "left").select(
        "seq", kind(), "reason", "id", F.when(ok, F.col("category")).alias("category"),
        F.when(ok, F.lit("active")).alias("status"))
    return Change(m.with_tables(equipment=equipment), summary,
                  d.where(~ok).select("seq", "reason"), ("equipment",))


def _one_claim(d: DataFrame, table: DataFrame, column: str, taken: str) -> DataFrame:
    """Refuse rows that give one row's new `column` value to another row: the first (by seq) to claim a value keeps it."""
    claims = (d.where(F.col("reason").isNull() & F.col(column).isNotNull()).join(table.select("id"), "id", "left_semi")
              .groupBy(column).agg(F.min(F.struct("seq", "id")).alias("_first")))
    return left_join(d, claims, column).withColumn("reason", F.coalesce(
        "reason", F.when((F.col("_first.id") != F.col("id")) & (F.col("_first.seq") < F.col("seq")), F.lit(taken))))


def decide_replacements(m: Model, api_calls: DataFrame) -> DataFrame:
    """Typed fields and the reject reason of each full replacement of an asset, with the sender in `actor_id`."""
    c = calls(api_calls, "PUT", "/equipment/:id").select(
        "seq", F.col("path_id").alias("id"), "actor_id", "received_at", "_m")
    d = _decode_fields(c, EQUIPMENT_FIELDS, {"category": CATEGORIES, "status": STATUSES})
    holders = (m.equipment.where(F.col("serial_number").isNotNull())
               .groupBy("serial_number").agg(F.min("id").alias("_h1"), F.max("id").alias("_h2")))
    d = left_join(d, holders, "serial_number")
    held_by_other = F.col("_h1").isNotNull() & ((F.col("_h1") != F.col("id")) | (F.col("_h2") != F.col("id")))
    d = d.withColumn("reason", first_reason(
        (F.col("_m").isNull(), "malformed"),
        (F.col("_invalid"), "invalid_value"),
        (held_by_other, "duplicate_serial")))
    return _one_claim(d, m.equipment, "serial_number", "duplicate_serial")


def replace_equipment(m: Model, api_calls: DataFrame) -> Change:
    """Full replacement of the 12 editable columns; absent keys become NULL."""
    d = pinned(decide_replacements(m, api_calls))
    acc = d.where(F.col("reason").isNull()).join(m.equipment.select("id"), "id", "left_semi")
    last = last_per_key(acc, "id", [*EQUIPMENT_FIELDS, "received_at"])
    base = m.equipment.select("id", "created_at").join(last, "id", "inner")
    updated = base.select("id", *EQUIPMENT_FIELDS, "created_at", F.col("received_at").alias("updated_at"))
    equipment = replace_rows("equipment", m.equipment, updated)
    summary = updated.select("id", *EQUIPMENT_FIELDS, "updated_at")
    return Change(m.with_tables(equipment=equipment), summary,
                  d.where(F.col("reason").isNotNull()).select("seq", "reason"), ("equipment",))


def delete_equipment(m: Model, ids: DataFrame) -> Change:
    """Delete assets, their requests and those requests' notes."""
    deleted = pinned(_existing(ids, m.equipment))
    gone = sent_if_small(deleted)
    reqs = (m.requests.join(gone.select(F.col("id").alias("equipment_id")), "equipment_id", "left_semi")
            .select("id", "equipment_id"))
    reqs = sent_if_small(pinned(reqs))
    notes_hit = m.request_notes.join(reqs.select(F.col("id").alias("request_id"), "equipment_id"), "request_id")
    summary = _count_by(deleted, "equipment_id", (reqs, "equipment_id", "requests_deleted"),
                        (notes_hit, "equipment_id", "notes_deleted"))
    equipment = m.equipment.join(gone, "id", "left_anti")
    requests = m.requests.join(reqs.select("id"), "id", "left_anti")
    notes = m.request_notes.join(reqs.select(F.col("id").alias("request_id")), "request_id", "left_anti")
    return Change(m.with_tables(equipment=equipment, requests=requests, request_notes=notes), summary, None,
                  ("equipment", "requests", "request_notes"))


# --- teams -------------------------------------------------------------------

def _name_missing() -> Column:
    name = J.raw(F.col("_m"), "name")
    return name.isNull() | (name == "")


def create_teams(m: Model, api_calls: DataFrame) -> Change:
    """Teams with optional initial members; a submission applies fully or not at all."""
    c = calls(api_calls, "POST", "/teams").select("seq", "received_at", "_m")
    members_text = J.raw(F.col("_m"), "memberIds")
    d = c.select("*", J.raw(F.col("_m"), "name").alias("name"),
                 J.raw(F.col("_m"), "description").alias("description"),
                 F.when(members_text.isNotNull(), F.coalesce(J.long_list(members_text),
                                                              F.array(F.lit(None).cast("bigint"))))
                 .alias("_members"))
    entries = d.select("seq", F.posexplode("_members").alias("pos", "user_id"))
    unknown = (entries.join(m.users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
               .select("seq").distinct().withColumn("_unknown", F.lit(True)))
    d = d.join(unknown, "seq", "left")
    d = pinned(d.withColumn("reason", first_reason(
        (F.col("_m").isNull(), "malformed"),
        (_name_missing(), "missing_name"),
        (F.col("_unknown").isNotNull(), "unknown_user"))))
    accepted = with_new_ids(d.where(F.col("reason").isNull()), m.teams)
    new_teams = accepted.select("id", "name", "description", F.col("received_at").alias("created_at"))
    teams = rows_of("teams", m.teams).unionByName(rows_of("teams", new_teams))
    picks = (accepted.select("seq", F.col("id").alias("team_id"), "received_at",
                             F.posexplode_outer("_members").alias("pos", "user_id"))
             .where(F.col("user_id").isNotNull())
             .groupBy("team_id", "user_id").agg(F.min(F.struct("seq", "pos", "received_at")).alias("_f"))
             .select("team_id", "user_id", F.col("_f.received_at").alias("joined_at"),
                     F.col("_f.seq").alias("seq"), F.col("_f.pos").alias("pos")))
    members_new = with_new_ids(picks, m.team_members, order=["seq", "pos"])
    team_members = rows_of("team_members", m.team_members).unionByName(
        rows_of("team_members", members_new.select("id", "team_id", "user_id", "joined_at")))
    added = picks.groupBy("team_id").agg(F.count(F.lit(1)).alias("members_added"))
    summary = (d.join(accepted.select("seq", F.col("id").alias("team_id")), "seq", "left")
               .join(added, "team_id", "left")
               .select("seq", kind(), "reason", "team_id",
                       F.coalesce("members_added", F.lit(0).cast("bigint")).alias("members_added")))
    return Change(m.with_tables(teams=teams, team_members=team_members), summary,
                  d.where(F.col("reason").isNotNull()).select("seq", "reason"), ("teams", "team_members"))


def update_teams(m: Model, api_calls: DataFrame) -> Change:
    c = calls(api_calls, "PUT", "/teams/:id").select("seq", F.col("path_id").alias("id"), "received_at", "_m")
    d = c.select("*", J.raw(F.col("_m"), "name").alias("name"),
                 J.raw(F.col("_m"), "description").alias("description"))
    d = pinned(d.withColumn("reason", first_reason((F.col("_m").isNull(), "malformed"),
                                                   (_name_missing(), "missing_name"))))
    acc = d.where(F.col("reason").isNull()).join(m.teams.select("id"), "id", "left_semi")
    last = last_per_key(acc, "id", ["name", "description"])
    updated = m.teams.select("id", "created_at").join(last, "id").select("id", "name", "description", "created_at")
    teams = replace_rows("teams", m.teams, updated)
    return Change(m.with_tables(teams=teams), updated.select("id", "name", "description"),
                  d.where(F.col("reason").isNotNull()).select("seq", "reason"), ("teams",))


def delete_teams(m: Model, ids: DataFrame) -> Change:
    """Delete teams and their memberships; clear team_id on assets and requests."""
    deleted = pinned(_existing(ids, m.teams))
    gone = sent_if_small(deleted)
    summary = _count_by(deleted, "team_id", (m.team_members, "team_id", "memberships_deleted"),
                        (m.equipment, "team_id", "assets_cleared"), (m.requests, "team_id", "requests_cleared"))
    teams = m.teams.join(gone, "id", "left_anti")
    team_members = m.team_members.join(gone.select(F.col("id").alias("team_id")), "team_id", "left_anti")
    return Change(m.with_tables(teams=teams, team_members=team_members,
                                equipment=_null_out(m.equipment, ["team_id"], gone),
                                requests=_null_out(m.requests, ["team_id"], gone)),
                  summary, None, ("teams", "team_members", "equipment", "requests"))


def add_members(m: Model, api_calls: DataFrame) -> Change:
    c = calls(api_calls, "POST", "/teams/:id/members").select(
        "seq", F.col("path_id").alias("team_id"), "received_at", "_m")
    d = c.withColumn("user_id", J.as_long(J.raw(F.col("_m"), "userId")))
    d = exists_in(d, "team_id", m.teams, "_team_found")
    d = exists_in(d, "user_id", m.users, "_user_found")
    existing = m.team_members.select("team_id", "user_id").distinct().withColumn("_member", F.lit(True))
    d = left_join(d, existing, ["team_id", "user_id"])
    d = d.withColumn("_pre", first_reason(
        (F.col("_m").isNull(), "malformed"),
        (F.col("_team_found").isNull(), "unknown_team"),
        (F.col("_user_found").isNull(), "unknown_user"),
        (F.col("_member").isNotNull(), "already_member")))
    first = (d.where(F.col("_pre").isNull()).groupBy("team_id", "user_id")
             .agg(F.min("seq").alias("_first")))
    d = pinned(left_join(d, first, ["team_id", "user_id"]).withColumn("reason", F.coalesce(
        F.col("_pre"), F.when(F.col("_first") < F.col("seq"), F.lit("already_member")))))
    accepted = with_new_ids(d.where(F.col("reason").isNull()), m.team_members)
    team_members = rows_of("team_members", m.team_members).unionByName(rows_of(
        "team_members", accepted.select("id", "team_id", "user_id", F.col("received_at").alias("joined_at"))))
    summary = d.select("seq", kind(), "reason", "team_id", "user_id")
    return Change(m.with_tables(team_members=team_members), summary,
                  d.where(F.col("reason").isNotNull()).select("seq", "reason"), ("team_members",))


def remove_members(m: Model, pairs: DataFrame) -> Change:
    """Remove every membership row of the given (team_id, user_id) pairs."""
    p = pairs.select("team_id", "user_id").where(F.col("team_id").isNotNull() & F.col("user_id").isNotNull()) \
        .distinct()
    p = pinned(p)
    hit = m.team_members.join(p, ["team_id", "user_id"], "left_semi")
    summary = hit.groupBy("team_id", "user_id").agg(F.count(F.lit(1)).alias("rows_deleted"))
    team_members = m.team_members.join(p, ["team_id", "user_id"], "left_anti")
    return Change(m.with_tables(team_members=rows_of("team_members", team_members)), summary, None,
                  ("team_members",))


# --- departments ---------------------------------------------------------------

def create_departments(m: Model, api_calls: DataFrame) -> Change:
    c = calls(api_calls, "POST", "/departments").select("seq", "received_at", "_m")
    d = c.withColumn("name", J.raw(F.col("_m"), "name"))
    d = pinned(d.withColumn("reason", first_reason((F.col("_m").isNull(), "malformed"),
                                                   (_name_missing(), "missing_name"))))
    accepted = with_new_ids(d.where(F.col("reason").isNull()), m.departments)
    departments = rows_of("departments", m.departments).unionByName(rows_of(
        "departments", accepted.select("id", "name", F.col("received_at").alias("created_at"))))
    summary = d.join(accepted.select("seq", "id"), "seq", "left").select("seq", kind(), "reason", "id", "name")
    return Change(m.with_tables(departments=departments), summary,
                  d.where(F.col("reason").isNotNull()).select("seq", "reason"), ("departments",))


def rename_departments(m: Model, api_calls: DataFrame) -> Change:
    c = calls(api_calls, "PUT", "/departments/:id").select("seq", F.col("path_id").alias("id"), "_m")
    d = c.withColumn("name", J.raw(F.col("_m"), "name"))
    d = pinned(d.withColumn("reason", first_reason((F.col("_m").isNull(), "malformed"),
                                                   (_name_missing(), "missing_name"))))
    acc = d.where(F.col("reason").isNull()).join(m.departments.select("id"), "id", "left_semi")
    last = last_per_key(acc, "id", ["name"])
    updated = m.departments.select("id", "created_at").join(last, "id").select("id", "name", "created_at")
    departments = replace_rows("departments", m.departments, updated)
    return Change(m.with_tables(departments=departments), updated.select("id", "name"),
                  d.where(F.col("reason").isNotNull()).select("seq", "reason"), ("departments",))


def delete_departments(m: Model, ids: DataFrame) -> Change:
    deleted = pinned(_existing(ids, m.departments))
    gone = sent_if_small(deleted)
    summary = _count_by(deleted, "department_id", (m.equipment, "department_id", "assets_cleared"))
    return Change(m.with_tables(departments=m.departments.join(gone, "id", "left_anti"),
                                equipment=_null_out(m.equipment, ["department_id"], gone)),
                  summary, None, ("departments", "equipment"))


# --- users ---------------------------------------------------------------------

def register_users(m: Model, api_calls: DataFrame, avatar_base: str) -> Change:
    """Sign-ups: required fields, unused e-mail (case-sensitive), valid role, generated avatar."""
    c = calls(api_calls, "POST", "/auth/register").select("seq", "received_at", "_m")
    raw = {f: J.raw(F.col("_m"), f) for f in ("name", "email", "password_hash", "role")}
    d = c.select("*", *[v.alias(f) for f, v in raw.items() if f != "role"],
                 F.coalesce(blank_to_null(raw["role"]), F.lit("user")).alias("role"))
    stored = m.users.where(F.col("email").isNotNull()).select("email").distinct().withColumn("_stored", F.lit(True))
    d = left_join(d, stored, "email")
    missing = reduce(lambda a, b: a | b, [F.col(f).isNull() | (F.col(f) == "")
                                          for f in ("name", "email", "password_hash")])
    d = d.withColumn("_pre", first_reason((F.col("_m").isNull(), "malformed"), (missing, "missing_fields"),
                                          (F.col("_stored").isNotNull(), "email_taken")))
    valid_role = F.col("role").isin(*ROLES)
    first = (d.where(F.col("_pre").isNull() & valid_role).groupBy("email").agg(F.min("seq").alias("_first")))
    d = pinned(left_join(d, first, "email").withColumn("reason", F.coalesce(
        F.col("_pre"),
        F.when(F.col("_first") < F.col("seq"), F.lit("email_taken")),
        F.when(~valid_role, F.lit("invalid_value")))))
    d = d.withColumn("avatar", F.concat(F.lit(avatar_base), uri_component("name")))
    accepted = with_new_ids(d.where(F.col("reason").isNull()), m.users)
    new_rows = accepted.select("id", "name", "email", "password_hash", "role", "avatar",
                               F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    users = rows_of("users", m.users).unionByName(rows_of("users", new_rows))
    ok = F.col("reason").isNull()
    summary = d.join(accepted.select("seq", "id"), "seq", "left").select(
        "seq", kind(), "reason", "id", F.when(ok, F.col("role")).alias("role"),
        F.when(ok, F.col("avatar")).alias("avatar"))
    return Change(m.with_tables(users=users), summary, d.where(~ok).select("seq", "reason"), ("users",))


def replace_users(m: Model, api_calls: DataFrame) -> Change:
    c = calls(api_calls, "PUT", "/users/:id").select("seq", F.col("path_id").alias("id"), "received_at", "_m")
    d = c.select("*", *[J.raw(F.col("_m"), f).alias(f) for f in ("name", "email", "role", "avatar")])
    holders = (m.users.where(F.col("email").isNotNull()).groupBy("email")
               .agg(F.min("id").alias("_h1"), F.max("id").alias("_h2")))
    d = left_join(d, holders, "email")
    bad = (F.col("name").isNull() | (F.col("name") == "") | F.col("email").isNull() | (F.col("email") == "")
           | (F.col("role").isNotNull() & ~F.col("role").isin(*ROLES)))
    other = F.col("_h1").isNotNull() & ((F.col("_h1") != F.col("id")) | (F.col("_h2") != F.col("id")))
    d = d.withColumn("reason", first_reason((F.col("_m").isNull(), "malformed"), (bad, "invalid_value"),
                                            (other, "email_taken")))
    d = pinned(_one_claim(d, m.users, "email", "email_taken"))
    acc = d.where(F.col("reason").isNull()).join(m.users.select("id"), "id", "left_semi")
    last = last_per_key(acc, "id", ["name", "email", "role", "avatar", "received_at"])
    updated = (m.users.select("id", "password_hash", "created_at").join(last, "id")
               .select("id", "name", "email", "password_hash", "role", "avatar", "created_at",
                       F.col("received_at").alias("updated_at")))
    users = replace_rows("users", m.users, updated)
    summary = updated.select("id", "name", "email", "role", "avatar", "updated_at")
    return Change(m.with_tables(users=users), summary,
                  d.where(F.col("reason").isNotNull()).select("seq", "reason"), ("users",))


def delete_users(m: Model, ids: DataFrame) -> Change:
    """Delete users, their memberships, and clear the five columns that reference them."""
    deleted = pinned(_existing(ids, m.users))
    gone = sent_if_small(deleted)
    summary = _count_by(deleted, "user_id", (m.team_members, "user_id", "memberships_deleted"),
                        (m.equipment, "assigned_to", "assets_assigned"),
                        (m.equipment, "default_technician_id", "assets_technician"),
                        (m.requests, "assigned_to", "requests_assigned"),
                        (m.requests, "created_by", "requests_created"),
                        (m.request_notes, "user_id", "notes_authored"))
    return Change(m.with_tables(
        users=m.users.join(gone, "id", "left_anti"),
        team_members=m.team_members.join(gone.select(F.col("id").alias("user_id")), "user_id", "left_anti"),
        equipment=_null_out(m.equipment, ["assigned_to", "default_technician_id"], gone),
        requests=_null_out(m.requests, ["assigned_to", "created_by"], gone),
        request_notes=_null_out(m.request_notes, ["user_id"], gone)),
        summary, None, ("users", "team_members", "equipment", "requests", "request_notes"))
