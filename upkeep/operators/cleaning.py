"""Repairs of whole snapshots: rows that the schema forbids, and accounts that belong to one person.

Both jobs settle what a removed row leaves behind.  References are compared as rows
(table, column, value), first shrunk to distinct values, so one join serves all
columns that point to the same kinds of parents, and a value that a third of the rows hold costs
one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.functions.text import trim_ws
from upkeep.model import Model
from upkeep.operators.changes import Change, first_reason, rows_of
from upkeep.operators.views import left_join
from upkeep.schema import COLUMNS, ENUMS, FOREIGN_KEYS, MAX_LENGTH, REQUIRED, UNIQUE, ForeignKey
from upkeep.session import is_small, pinned, sent_if_small

# Parents come before the tables whose rows fall with them.
CLEANING_ORDER = ("departments", "teams", "users", "equipment", "team_members", "requests", "request_notes")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _own_reason(table: str) -> Column:
    """The first rule that a row breaks by itself."""
    domains = {c: values for (t, c), values in ENUMS.items() if t == table}
    return first_reason(
        (_any([F.col(c).isNull() for c in REQUIRED.get(table, ())]), "required"),
        # A value outside its domain is reported as that, however long.
        (_any([F.char_length(c) > n for (t, c), n in MAX_LENGTH.items() if t == table and c not in domains]), "length"),
        (_any([~F.col(c).isin(*values) for c, values in domains.items()]), "domain"))


def _drop_repeats(rows: DataFrame, key: tuple[str, ...]) -> tuple[DataFrame, bool]:
    """Mark rows without a reason that share the key with one of a lower id as 'unique'; also whether few keys repeat."""
    k = list(key)
    first = pinned(rows.where(F.col("reason").isNull() & ~_any([F.col(c).isNull() for c in k])).groupBy(*k)
                   .agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    marked = left_join(rows, sent_if_small(first), k, "id").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_first") < F.col("id"), F.lit("unique")))).drop("_first")
    return marked, is_small(first)


def _missing_parents(rows: DataFrame, keys: list[ForeignKey], parents: dict[str, DataFrame]) -> DataFrame:
    """Each (parent, ref) that `rows` point to and that is not there."""
    pairs = F.array(*[F.struct(F.lit(fk.parent).alias("parent"), F.col(fk.column).alias("ref")) for fk in keys])
    refs = rows.select(F.inline(pairs)).where(F.col("ref").isNotNull()).distinct()
    known = reduce(DataFrame.union, [parents[p].select(F.lit(p).alias("parent"), F.col("id").alias("ref"))
                                     for p in sorted({fk.parent for fk in keys})])
    return pinned(refs.join(known, ["parent", "ref"], "left_anti"))


def _judged(m: Model, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with the reason to remove them, or the columns that lose their value (`cleared`).

    What decides about a row beside the row itself is little as a rule: keys that repeat and
    parents that are missing.  So these are sent to the rows; where they are
    many, the rows are shuffled and kept, for all who read them.
    """
    keys = [fk for fk in FOREIGN_KEYS if fk.table == table]
    rows, light = m.table(table).withColumn("reason", _own_reason(table)), True
    for key in UNIQUE.get(table, ()):
        rows, few = _drop_repeats(rows, key)
        light = light and few
    broken = []
    if keys:
        missing = _missing_parents(rows.where(F.col("reason").isNull()), keys, parents)
        light = light and is_small(missing)
        for fk in keys:
            lost = missing.where(F.col("parent") == fk.parent).select(F.col("ref").alias(fk.column), F.lit(True).alias(f"_lost_{fk.column}"))
            rows = left_join(rows, sent_if_small(lost), fk.column, "id")
            broken.append((fk, F.col(f"_lost_{fk.column}").isNotNull()))
    orphan = _any([lost for fk, lost in broken if fk.on_delete == "cascade"])
    rows = rows.withColumn("reason", F.coalesce("reason", F.when(orphan, F.lit("reference"))))
    cleared = F.array_compact(F.array(*[F.when(F.col("reason").isNull() & lost, F.lit(fk.column)) for fk, lost in broken])
                              .cast("array<string>"))
    rows = rows.select(*[c for c, _ in COLUMNS[table]], "reason", cleared.alias("cleared"))
    return rows if light else pinned(rows)


def clean_snapshot(m: Model) -> Change:
    """Remove the rows that the schema forbids and settle the references to them.

    A row goes for the first of: NULL in a required column, text too long, a value outside its
    domain, a unique key that a lower id holds, an owner (asset, request, team or user) that is missing or
    removed.  Every other reference to such a parent becomes NULL.  The summary has one row for each removed or
    changed row; the rejects keep the removed rows whole, as JSON.  Cleaning the result
    again changes nothing.
    """
    parents, clean, summaries, removed = {}, {}, [], []
    for table in CLEANING_ORDER:
        judged = _judged(m, table, parents)
        stays = judged.where(F.col("reason").isNull())
        parents[table] = stays.select("id")
        found = pinned(judged.where((F.size("cleared") > 0) | F.col("reason").isNotNull()))
        summaries.append(found.select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
            F.when(F.col("reason").isNull(), F.lit("cleared")).otherwise(F.lit("removed")).alias("action"),
            F.coalesce("reason", F.lit("reference")).alias("reason"),
            F.size("cleared").cast("bigint").alias("cleared_columns")))
        removed.append(found.where(F.col("reason").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"), "reason",
            F.to_json(F.struct(*[c for c, _ in COLUMNS[table]]), {"ignoreNullFields": "false"}).alias("row")))
        clean[table] = rows_of(table, stays.withColumns({
            fk.column: F.when(F.array_contains("cleared", fk.column), F.lit(None)).otherwise(F.col(fk.column))
            for fk in FOREIGN_KEYS if fk.table == table and fk.on_delete == "set_null"}))
    return Change(m.with_tables(**clean), reduce(DataFrame.union, summaries), reduce(DataFrame.union, removed), CLEANING_ORDER)


# --- accounts of one person --------------------------------------------------------

def address_key(email: str = "email") -> Column:
    """An e-mail address without white space around it, in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(trim_ws(email)), F.lit(""))


USER_REFERENCES = tuple(fk for fk in FOREIGN_KEYS if fk.parent == "users")


def merge_users(m: Model) -> Change:
    """Merge accounts with the same e-mail address into the one with the lowest id and point everything at it.

    Memberships of the merged person that repeat a team are dropped but for the first; repeated
    memberships of others stay, as do all values of the account that stays.
    """
    keyed = m.users.select("id", address_key().alias("_address"))
    groups = (keyed.where(F.col("_address").isNotNull()).groupBy("_address")
              .agg(F.min("id").alias("merged_into"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    merged = pinned(left_join(keyed, groups, "_address", "id").where("merged_into <> id")
                    .select(F.col("id").alias("user_id"), "merged_into"))
    moved = reduce(DataFrame.union, [m.table(fk.table).select(F.col(fk.column).alias("user_id")) for fk in USER_REFERENCES])
    counts = moved.groupBy("user_id").agg(F.count(F.lit(1)).alias("references_moved"))
    summary = merged.join(counts, "user_id", "left").select(
        "user_id", "merged_into", F.coalesce("references_moved", F.lit(0)).cast("bigint").alias("references_moved"))

    tables = {"users": rows_of("users", m.users.join(merged.select(F.col("user_id").alias("id")), "id", "left_anti"))}
    for fk in USER_REFERENCES:
        rows = tables.get(fk.table, m.table(fk.table))
        found = left_join(rows, merged.select(F.col("user_id").alias(fk.column), "merged_into"), fk.column, "id")
        tables[fk.table] = rows_of(fk.table, found.withColumn(fk.column, F.coalesce("merged_into", fk.column)))

    people = merged.select(F.col("merged_into").alias("user_id")).distinct()
    first = (tables["team_members"].join(people, "user_id", "left_semi").where(F.col("team_id").isNotNull())
             .groupBy("team_id", "user_id").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    members = left_join(tables["team_members"], first, ["team_id", "user_id"], "id")
    tables["team_members"] = rows_of("team_members", members.where(F.col("_first").isNull() | (F.col("_first") == F.col("id"))))
    return Change(m.with_tables(**tables), summary, None, tuple(tables))
