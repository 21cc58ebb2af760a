"""Shared predicates of the maintenance domain, as Column expressions.

All of them are built-in expressions, so they stay inside whole-stage codegen
and push down to Parquet where the scan allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from upkeep.schema import STAGES


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_open(stage: str | Column = "stage") -> Column:
    """Open: a stored stage that is neither 'repaired' nor 'scrap'.

    A NULL stage is not open; other spellings ('done', 'Repaired') are open,
    because values are compared exactly.  Never NULL.
    """
    s = col(stage)
    return s.isNotNull() & ~s.isin("repaired", "scrap")


def is_overdue(as_of: dt.date, stage: str | Column = "stage",
               scheduled: str | Column = "scheduled_date") -> Column:
    """Open and scheduled strictly before `as_of`; false (never NULL) otherwise."""
    d = col(scheduled)
    return is_open(stage) & d.isNotNull() & (d < F.lit(as_of))


def is_board_stage(stage: str | Column = "stage") -> Column:
    """The four stages a board lane exists for, compared exactly."""
    return col(stage).isin(*STAGES)


def in_domain(c: str | Column, values: tuple[str, ...]) -> Column:
    """True when the value is NULL or exactly one of `values`."""
    x = col(c)
    return x.isNull() | x.isin(*values)


def blank_to_null(c: str | Column) -> Column:
    """An empty string counts as missing, as the write routes treat it."""
    return F.nullif(col(c), F.lit(""))


def zero_to_null(c: str | Column) -> Column:
    """Id 0 counts as missing, as the write routes treat it."""
    return F.nullif(col(c), F.lit(0).cast("bigint"))


def month_range(day: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the month of `day` and first day of the next month (half-open)."""
    first = day.replace(day=1)
    nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
           else first.replace(month=first.month + 1))
    return first, nxt


def in_month(c: str | Column, day: dt.date) -> Column:
    """A half-open date range, which Parquet statistics can prune, unlike month()."""
    lo, hi = month_range(day)
    x = col(c)
    return (x >= F.lit(lo)) & (x < F.lit(hi))
