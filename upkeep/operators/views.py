"""Projections, filters and enriched views over the model.

Every view is a lazy DataFrame.  Name lookups are left joins of a fact with a
two-column projection of a dimension whose key is unique, so they never fan
out; Spark broadcasts the small dimensions on its own size check
(`spark.sql.autoBroadcastJoinThreshold`, re-checked by AQE at run time) and
falls back to a shuffled join beyond it, where rows with a NULL key are spread
over many tasks instead of one.  Single-row lookups become `left_semi` joins
with a frame of keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.functions.predicates import is_open, is_overdue
from upkeep.functions.text import like_escape_pattern
from upkeep.model import Model

USER_COLUMNS = ("id", "name", "email", "role", "avatar", "created_at")
BOARD_REQUEST_COLUMNS = (
    "id", "subject", "type", "equipment_id", "team_id", "assigned_to", "stage", "priority",
    "scheduled_date", "created_by", "created_at",
)
CALENDAR_COLUMNS = (
    "id", "subject", "type", "scheduled_date", "stage", "priority", "assigned_to",
    "equipment_id", "equipment_name", "team_id", "team_name", "assigned_to_name", "is_overdue",
)


# Sort orders of the list views; ties end on the unique id.
def newest_first() -> tuple[Column, ...]:
    return F.col("created_at").desc_nulls_last(), F.col("id").desc()


def by_name() -> tuple[Column, ...]:
    return F.col("name").asc_nulls_last(), F.col("id").asc()


def calendar_order() -> tuple[Column, ...]:
    """Date, then priority as text descending with NULL first, then id."""
    return F.col("scheduled_date").asc_nulls_last(), F.col("priority").desc_nulls_first(), F.col("id").asc()


# NULL references are spread over this many negative keys in shuffled joins.
NULL_SPREAD = 4096


def spread_column(df: DataFrame) -> str:
    """The column whose hash spreads rows with a NULL key: the row's own number, else the first column.

    After a join the first column is the join's key, which may be the same in most rows.
    """
    return next((c for c in ("seq", "id") if c in df.columns), df.columns[0])


def join_key(column: str, spread: str) -> Column:
    """`column` as a join key, with NULLs spread over negative values that match no id.

    A NULL reference never matches, but in a shuffled join all NULLs would
    hash to one task; hashing another column of the row spreads them.
    """
    salt = F.pmod(F.xxhash64(F.col(spread)), F.lit(NULL_SPREAD))
    return F.coalesce(F.col(column), -1 - salt)


def left_join(df: DataFrame, side: DataFrame, keys: str | list[str], spread: str | None = None) -> DataFrame:
    """`df` left join `side` on equal `keys`, with rows holding a NULL key spread over tasks.

    A NULL key never matches, so such rows only need to pass through; a salt
    taken from another column of the row (`spread`, default the row's
    seq or id) sends them to many tasks instead of the one a NULL hashes to.
    """
    ks = [keys] if isinstance(keys, str) else list(keys)

    def salted(frame: DataFrame, by: str) -> DataFrame:
        # Computed the same way on both sides, so the salt stays a shuffle key
        # (a constant on one side would be folded into a filter).
        missing = F.lit(False)
        for k in ks:
            missing = missing | F.col(k).isNull()
        salt = F.when(missing, F.pmod(F.xxhash64(F.col(by)), F.lit(NULL_SPREAD))).otherwise(F.lit(0))
        return frame.withColumn("_salt", salt)

    joined = salted(df, spread or spread_column(df)).join(salted(side, side.columns[0]), [*ks, "_salt"], "left")
    return joined.drop("_salt")


def lookup(df: DataFrame, fk: str, dim: DataFrame, **columns: str) -> DataFrame:
    """Left join `dim` on `dim.id == df[fk]`, adding `out=dim_column` pairs (ids are unique)."""
    side = dim.select(F.col("id").alias("_key"), *[F.col(src).alias(out) for out, src in columns.items()])
    keyed = df.withColumn("_key", join_key(fk, spread_column(df)))
    return keyed.join(side, on="_key", how="left").drop("_key")


def _filters(df: DataFrame, **equals: object) -> DataFrame:
    """AND of optional equality filters; None or '' switches a filter off."""
    for c, v in equals.items():
        if v is not None and v != "":
            df = df.where(F.col(c) == F.lit(v))
    return df


# --- users and departments -------------------------------------------------

def users_list(m: Model) -> DataFrame:
    return m.users.select(*USER_COLUMNS)


def users_lookup(m: Model, ids: DataFrame) -> DataFrame:
    """Users whose id appears in `ids.id`; repeated or unknown keys add nothing."""
    return users_list(m).join(ids.select("id").distinct(), on="id", how="left_semi")


def users_assignable(m: Model) -> DataFrame:
    return m.users.where(F.col("role").isin("technician", "manager", "admin")).select(
        "id", "name", "email", "avatar")


def users_technicians(m: Model) -> DataFrame:
    return m.users.where(F.col("role") == "technician").select(*USER_COLUMNS)


def departments_list(m: Model) -> DataFrame:
    return m.departments.select("id", "name", "created_at")


# --- equipment -------------------------------------------------------------

def equipment_filter(equipment: DataFrame, department_id: int | None = None,
                     category: str | None = None, team_id: int | None = None,
                     status: str | None = None) -> DataFrame:
    return _filters(equipment, department_id=department_id, category=category,
                    team_id=team_id, status=status)


def equipment_search(equipment: DataFrame, text: str | None) -> DataFrame:
    """Case-insensitive contains on name or serial number; % and _ in `text` are wildcards."""
    if text is None or text == "":
        return equipment
    pattern = like_escape_pattern(text)
    return equipment.where(F.col("name").ilike(pattern) | F.col("serial_number").ilike(pattern))


def equipment_selectable(equipment: DataFrame) -> DataFrame:
    """Assets that can take a new request: status not exactly 'scrapped' (NULL kept)."""
    return equipment.where(~F.col("status").eqNullSafe("scrapped"))


def open_counts_by_asset(requests: DataFrame) -> DataFrame:
    """(equipment_id, open_requests) for assets with open requests.

    A partial aggregate: the hot asset is pre-combined map-side, so joins
    downstream see one row per asset.
    """
    return requests.where(is_open()).groupBy("equipment_id").agg(F.count(F.lit(1)).alias("open_requests"))


def open_request_counts(m: Model) -> DataFrame:
    """(equipment_id, open_requests) for every asset, 0 when none."""
    return (m.equipment.select(F.col("id").alias("equipment_id"))
            .join(open_counts_by_asset(m.requests), on="equipment_id", how="left")
            .select("equipment_id", F.coalesce("open_requests", F.lit(0)).alias("open_requests")))


def equipment_catalog(m: Model) -> DataFrame:
    """Every asset with department, team, assignee and technician names and open requests."""
    df = lookup(m.equipment, "department_id", m.departments, department_name="name")
    df = lookup(df, "team_id", m.teams, team_name="name")
    df = lookup(df, "assigned_to", m.users, assigned_to_name="name")
    df = lookup(df, "default_technician_id", m.users, technician_name="name")
    counts = open_counts_by_asset(m.requests).withColumnRenamed("equipment_id", "id")
    return df.join(counts, on="id", how="left").withColumn(
        "open_requests", F.coalesce("open_requests", F.lit(0).cast("bigint")))


def equipment_detail(m: Model, ids: DataFrame) -> DataFrame:
    """The catalog restricted to keys in `ids.id`, filtering before the joins."""
    keys = ids.select("id").distinct()
    narrowed = m.with_tables(equipment=m.equipment.join(keys, "id", "left_semi"),
                             requests=m.requests.join(keys.withColumnRenamed("id", "equipment_id"),
                                                      "equipment_id", "left_semi"))
    return equipment_catalog(narrowed)


def only(df: DataFrame, column: str, ids: DataFrame | None) -> DataFrame:
    """Rows whose `column` is among `ids.id` (a semi join), or all rows when `ids` is None."""
    if ids is None:
        return df
    return df.join(ids.select(F.col("id").alias(column)), column, "left_semi")


def equipment_history(m: Model, ids: DataFrame | None = None) -> DataFrame:
    """Requests of existing assets (all, or those in `ids.id`), any stage, with team and assignee names."""
    assets = only(m.equipment.select(F.col("id").alias("equipment_id")), "equipment_id", ids)
    df = m.requests.join(assets, "equipment_id", "left_semi")
    df = lookup(df, "team_id", m.teams, team_name="name")
    return lookup(df, "assigned_to", m.users, assigned_to_name="name")


# --- requests --------------------------------------------------------------

def request_filter(requests: DataFrame, stage: str | None = None, team_id: int | None = None,
                   type: str | None = None, equipment_id: int | None = None) -> DataFrame:
    return _filters(requests, stage=stage, team_id=team_id, type=type, equipment_id=equipment_id)


def requests_open(requests: DataFrame) -> DataFrame:
    return requests.where(is_open())


def requests_overdue(requests: DataFrame, as_of: dt.date) -> DataFrame:
    return requests.withColumn("is_overdue", is_overdue(as_of))


def request_board(m: Model, as_of: dt.date | None, requests: DataFrame | None = None) -> DataFrame:
    """Every request with asset, team, assignee and creator names, and the overdue flag on `as_of`."""
    df = requests if requests is not None else m.requests
    df = lookup(df, "equipment_id", m.equipment, equipment_name="name", equipment_category="category")
    df = lookup(df, "team_id", m.teams, team_name="name")
    df = lookup(df, "assigned_to", m.users, assigned_to_name="name", assigned_to_avatar="avatar")
    df = lookup(df, "created_by", m.users, created_by_name="name")
    return df if as_of is None else df.withColumn("is_overdue", is_overdue(as_of))


def request_note_history(m: Model, notes: DataFrame | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Notes (of the requests in `ids.id`, or all) with their author's name."""
    df = only(notes if notes is not None else m.request_notes, "request_id", ids)
    return lookup(df.select("id", "request_id", "user_id", "note", "created_at"), "user_id", m.users,
                  user_name="name").select("id", "request_id", "user_id", "note", "created_at", "user_name")


def _sorted_list(values: list[Column], sort_key: list[Column], out: list[str],
                 descending: bool = False) -> Column:
    """collect_list of structs sorted by `sort_key` (unique per element), keeping `out` fields."""
    keyed = F.struct(F.struct(*sort_key).alias("k"), F.struct(*values).alias("v"))
    arr = F.sort_array(F.collect_list(keyed), asc=not descending)
    return F.transform(arr, lambda e: F.struct(*[e["v"][c].alias(c) for c in out]))


def request_detail(m: Model, ids: DataFrame | None = None) -> DataFrame:
    """Each request (or those in `ids.id`) with names and its notes nested, newest first; [] when none.

    The notes are grouped by request_id before the join (partial aggregation
    map-side), so the join is one-to-one.
    """
    m = m.with_tables(requests=only(m.requests, "id", ids))
    notes = request_note_history(m, ids=ids)
    key = [F.col("created_at").alias("t"), F.col("id").alias("i")]
    out = ["id", "user_id", "user_name", "note", "created_at"]
    nested = notes.groupBy("request_id").agg(
        _sorted_list([F.col(c) for c in out], key, out, descending=True).alias("notes"))
    board = request_board(m, None)
    empty = F.array().cast("array<struct<id:bigint,user_id:bigint,user_name:string,note:string,"
                           "created_at:timestamp_ntz>>")
    return (board.join(nested.withColumnRenamed("request_id", "id"), "id", "left")
            .select("id", "subject", "stage", "equipment_name", "team_name", "assigned_to_name",
                    "created_by_name", F.coalesce("notes", empty).alias("notes")))


def calendar_events(m: Model, as_of: dt.date, requests: DataFrame | None = None) -> DataFrame:
    """Dated requests as calendar events; the asset and team ids come from the joined rows."""
    df = (requests if requests is not None else m.requests).where(F.col("scheduled_date").isNotNull())
    df = df.select("id", "subject", "type", "scheduled_date", "stage", "priority", "assigned_to",
                   F.col("equipment_id").alias("request_equipment_id"),
                   F.col("team_id").alias("request_team_id"))
    eq = m.equipment.select(F.col("id").alias("request_equipment_id"),
                            F.col("id").alias("equipment_id"), F.col("name").alias("equipment_name"))
    tm = m.teams.select(F.col("id").alias("request_team_id"), F.col("id").alias("team_id"),
                        F.col("name").alias("team_name"))
    df = left_join(left_join(df, eq, "request_equipment_id"), tm, "request_team_id")
    df = lookup(df, "assigned_to", m.users, assigned_to_name="name")
    return df.withColumn("is_overdue", is_overdue(as_of)).select(*CALENDAR_COLUMNS)


def calendar_month(m: Model, year: int, month: int, as_of: dt.date) -> DataFrame:
    """Events scheduled in one month, as a half-open range that Parquet statistics prune."""
    lo = dt.date(year, month, 1)
    hi = dt.date(year + (month == 12), month % 12 + 1, 1)
    reqs = m.requests.where((F.col("scheduled_date") >= F.lit(lo)) & (F.col("scheduled_date") < F.lit(hi)))
    return calendar_events(m, as_of, reqs)


def calendar_range(m: Model, start: dt.date, end: dt.date, as_of: dt.date) -> DataFrame:
    """Events scheduled between two dates, both included."""
    reqs = m.requests.where(F.col("scheduled_date").between(F.lit(start), F.lit(end)))
    return calendar_events(m, as_of, reqs)


# --- teams -----------------------------------------------------------------

def memberships(m: Model, ids: DataFrame | None = None) -> DataFrame:
    """Distinct (team_id, user_id) pairs whose team and user both exist (teams in `ids.id`, or all)."""
    members = only(m.team_members, "team_id", ids)
    return (members.select("team_id", "user_id").dropDuplicates(["team_id", "user_id"])
            .join(m.teams.select(F.col("id").alias("team_id")), "team_id", "left_semi")
            .join(m.users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))


def team_roster(m: Model, ids: DataFrame | None = None) -> DataFrame:
    """Members of every team (or of the teams in `ids.id`)."""
    users = m.users.select(F.col("id").alias("user_id"), "name", "email", "avatar", "role")
    return (memberships(m, ids).join(users, "user_id", "inner")
            .select("team_id", F.col("user_id").alias("id"), "name", "email", "avatar", "role"))


def team_detail(m: Model, ids: DataFrame | None = None) -> DataFrame:
    """Each team (or those in `ids.id`) with its members nested, by name (NULL last) then id; [] when none."""
    roster = team_roster(m, ids)
    key = [F.col("name").isNull().alias("n0"), F.col("name").alias("n"), F.col("id").alias("i")]
    out = ["id", "name", "email", "avatar", "role"]
    nested = roster.groupBy("team_id").agg(_sorted_list([F.col(c) for c in out], key, out).alias("members"))
    empty = F.array().cast("array<struct<id:bigint,name:string,email:string,avatar:string,role:string>>")
    return (only(m.teams, "id", ids).select("id", "name", "description")
            .join(nested.withColumnRenamed("team_id", "id"), "id", "left")
            .withColumn("members", F.coalesce("members", empty)))
