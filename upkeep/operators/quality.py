"""Integrity rules as data-quality jobs, plus insert defaults and id assignment.

Each check scans a table once and returns violation rows
`(table_name, row_id, column_name, ...)`; the rules come from `upkeep.schema`.
Uniqueness is a partial-aggregate count per key joined back to the rows,
references are anti joins against the parent's ids.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upkeep.functions.dates import ntz
from upkeep.functions.predicates import blank_to_null, zero_to_null
from upkeep.model import Model
from upkeep.operators.ranking import positions
from upkeep.schema import COLUMNS, DEFAULTS, ENUMS, FOREIGN_KEYS, MAX_LENGTH, REQUIRED, TABLES, UNIQUE

def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _explode_flags(df: DataFrame, table: str, flags: list[tuple[str, Column, Column]], value_name: str
                   ) -> DataFrame:
    """From one pass over `df`, one row per (row, column) whose flag holds.

    `flags` holds (column_name, condition, value) triples; value is carried
    into the output column `value_name`.
    """
    hits = F.array(*[F.when(cond, F.struct(F.lit(c).alias("column_name"), v.cast("string").alias(value_name)))
                     for c, cond, v in flags])
    return (df.select(F.col("id").alias("row_id"), F.explode(hits).alias("h")).where(F.col("h").isNotNull())
            .select(F.lit(table).alias("table_name"), "row_id", "h.column_name", F.col(f"h.{value_name}")))


def check_required(m: Model) -> DataFrame:
    frames = [
        _explode_flags(m.table(t), t, [(c, F.col(c).isNull(), F.lit(None)) for c in cols], "v")
        .select("table_name", "row_id", "column_name", F.lit("required").alias("rule"))
        for t, cols in REQUIRED.items()]
    return _union(frames)


def check_domains(m: Model) -> DataFrame:
    by_table: dict[str, list[tuple[str, tuple[str, ...]]]] = {}
    for (t, c), values in ENUMS.items():
        by_table.setdefault(t, []).append((c, values))
    frames = [
        _explode_flags(m.table(t), t, [(c, F.col(c).isNotNull() & ~F.col(c).isin(*vals), F.col(c))
                                       for c, vals in cols], "value")
        for t, cols in by_table.items()]
    return _union(frames)


def _duplicates(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Rows whose non-NULL key value is shared by another row, with the number of copies."""
    k = list(key)
    present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in k]))
    counts = present.groupBy(*k).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return (present.select("id", *k).join(counts, k, "inner")
            .select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                    F.lit(",".join(k)).alias("key_name"), "copies"))


def check_unique(m: Model, include_ids: bool = True) -> DataFrame:
    frames = [_duplicates(m.table(t), t, key) for t, keys in UNIQUE.items() for key in keys]
    if include_ids:
        frames += [_duplicates(m.table(t), t, ("id",)) for t in ("users", "equipment", "team_members")]
    return _union(frames)


def check_foreign_keys(m: Model) -> DataFrame:
    frames = []
    for fk in FOREIGN_KEYS:
        parent = m.table(fk.parent).select(F.col("id").alias(fk.column))
        frames.append(
            m.table(fk.table).where(F.col(fk.column).isNotNull()).select("id", fk.column)
            .join(parent, fk.column, "left_anti")
            .select(F.lit(fk.table).alias("table_name"), F.col("id").alias("row_id"),
                    F.lit(fk.column).alias("column_name"), F.col(fk.column).alias("missing_id")))
    return _union(frames)


def _length_flags(table: str) -> list[tuple[str, Column, Column]]:
    return [(c, F.char_length(F.col(c)) > n, F.lit("length"))
            for (t, c), n in MAX_LENGTH.items() if t == table]


def check_lengths(m: Model) -> DataFrame:
    tables = sorted({t for t, _ in MAX_LENGTH})
    return _union([_explode_flags(m.table(t), t, _length_flags(t), "rule") for t in tables])


def check_bounds(m: Model) -> DataFrame:
    """Text over its length, warranty before purchase, |duration| of 1000 or more."""
    extra = {
        "equipment": [("warranty_expiry", F.col("warranty_expiry") < F.col("purchase_date"), F.lit("date_order"))],
        "requests": [("duration", F.abs(F.col("duration")) >= 1000, F.lit("duration"))],
    }
    tables = sorted({t for t, _ in MAX_LENGTH} | set(extra))
    return _union([_explode_flags(m.table(t), t, _length_flags(t) + extra.get(t, []), "rule") for t in tables])


def _row_rules(table: str) -> list[tuple[str, Column, Column]]:
    """Required, domain and length flags of one table, as (column, condition, rule)."""
    flags = [(c, F.col(c).isNull(), F.lit("required")) for c in REQUIRED.get(table, ())]
    flags += [(c, F.col(c).isNotNull() & ~F.col(c).isin(*vals), F.lit("domain"))
              for (t, c), vals in ENUMS.items() if t == table]
    return flags + _length_flags(table)


def integrity_audit(m: Model) -> DataFrame:
    """Every required, domain, unique, reference and length violation of the seven tables.

    Row-local rules (required, domain, length) take one scan per table; unique
    keys are partial-aggregate counts joined back; references are anti joins.
    """
    local = [_explode_flags(m.table(t), t, _row_rules(t), "rule") for t in TABLES if _row_rules(t)]
    unique = check_unique(m, include_ids=False).select(
        "table_name", "row_id", F.col("key_name").alias("column_name"), F.lit("unique").alias("rule"))
    refs = check_foreign_keys(m).select("table_name", "row_id", "column_name", F.lit("foreign_key").alias("rule"))
    return _union([*local, unique, refs])


def apply_defaults(batch: DataFrame, table: str = "requests", now: dt.datetime | None = None) -> DataFrame:
    """Insert defaults for rows bound for `table`, from the schema.

    Empty text becomes NULL and id 0 becomes NULL, as the write routes treat
    them as missing; enum columns get their default when missing (also when
    the batch lacks the column); created_at and updated_at are the row's
    received_at, or `now`.  Other batch columns pass through unchanged.
    """
    present = set(batch.columns)
    if "received_at" in present:
        stamp = F.col("received_at")
    elif now is not None:
        stamp = ntz(now)
    else:
        raise ValueError("apply_defaults needs a received_at column or `now`")
    out: list[Column] = []
    for name, type_ in COLUMNS[table]:
        default = DEFAULTS.get((table, name))
        if name == "id":
            continue
        if name in ("created_at", "updated_at"):
            expr = stamp
        elif name not in present:
            if default is None:
                continue
            expr = F.lit(default)
        elif isinstance(type_, T.StringType):
            expr = blank_to_null(name)
            expr = expr if default is None else F.coalesce(expr, F.lit(default))
        elif isinstance(type_, T.LongType):
            expr = zero_to_null(name)
        else:
            expr = F.col(name)
        out.append(expr.alias(name))
    made = {c for c, _ in COLUMNS[table]}
    return batch.select(*[c for c in batch.columns if c not in made], *out)


def next_id(table: DataFrame) -> Column:
    """Highest id + 1 (1 for an empty table), as a one-row aggregate column."""
    return F.coalesce(F.max("id"), F.lit(0)) + 1


def assign_ids(batch: DataFrame, start: int | DataFrame, order: str | Sequence[str] = "seq",
               name: str = "id") -> DataFrame:
    """Dense ids start, start+1, ... in `order`, independent of partitioning.

    `start` is a number or a one-row frame with column `start` (read as one
    scalar on the driver).
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    if isinstance(start, DataFrame):
        start = int(start.first()["start"])
    return positions(batch, [], [F.col(c) for c in order_cols], name=name, start=start)


def start_after(table: DataFrame) -> DataFrame:
    """One row, column `start`: the table's highest id + 1."""
    return table.agg(next_id(table).alias("start"))
