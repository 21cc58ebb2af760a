"""Jobs that return rows in a stated order do so."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from upkeep.operators.views import join_key, left_join, spread_column
from upkeep.plans import reports, views


def text(value):
    """Ascending text, NULL last."""
    return value is None, value or ""


def newest(row):
    created = row.created_at
    return created is None, -(created.timestamp() if created else 0), -row.id


def by_name(row):
    return text(row.name), row.id


def calendar(row):
    # Priority is text in descending order, NULL first.
    priority = [] if row.priority is None else [-ord(c) for c in row.priority] + [1]
    return row.scheduled_date is None, str(row.scheduled_date), row.priority is not None, priority, row.id


@pytest.mark.parametrize("job, key", [
    (views.users_list, by_name),
    (views.users_assignable, by_name),
    (views.equipment_filter, by_name),
    (views.equipment_catalog, by_name),
    (views.request_filter, newest),
    (views.request_board, newest),
    (views.calendar_events, calendar),
    (views.calendar_month, calendar),
    (reports.report_by_team, lambda r: (-r.total_requests, r.team_id)),
])
def test_rows_come_in_order(spark, job, key):
    rows = job(spark, data_dir("odd")).collect()
    assert len(rows) > 1
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_rows_without_keys_spread_after_chained_joins(spark):
    rows = spark.range(2000).select(F.lit(None).cast("bigint").alias("team"), F.lit(None).cast("bigint").alias("asset"),
                                    F.col("id").alias("seq"))
    for key in ("team", "asset"):
        rows = left_join(rows, spark.range(5).select(F.col("id").alias(key), F.lit(1).alias(f"{key}_found")), key)
    assert rows.select(join_key("team", spread_column(rows))).distinct().count() > 1000
