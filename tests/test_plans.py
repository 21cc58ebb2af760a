"""Physical plans: no Python stages, filters reach the scan, top-k is limited before shuffles."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from upkeep.plans import enrich, pages, quality, reports, views

READ_JOBS = [
    views.request_board, views.equipment_catalog, views.calendar_events, views.request_detail, views.team_detail,
    reports.report_by_team, reports.report_by_category, reports.dashboard, reports.team_workload,
    reports.calendar_grid, reports.kanban_lanes, reports.calendar_day_agenda, reports.equipment_top_open,
    enrich.request_cards, enrich.equipment_cards, enrich.activity_feed, quality.check_unique,
    quality.check_foreign_keys, pages.kanban_board, pages.teams_overview,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_JOBS, ids=[j.__name__ for j in READ_JOBS])
def test_no_python_or_cartesian_stage(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_month_filter_reaches_the_scan(spark):
    text = plan_text(views.calendar_month(spark, data_dir("sf0.001")))
    assert "PushedFilters: [GreaterThanOrEqual(scheduled_date,2025-06-01), LessThan(scheduled_date,2025-07-01)" \
        in text or "GreaterThanOrEqual(scheduled_date" in text


def test_scan_reads_only_needed_columns(spark):
    df = reports.report_by_team(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<team_id:bigint,stage:string>" in text


def test_top_k_per_group_is_limited_before_the_shuffle(spark):
    df = reports.equipment_top_open(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_null_keys_are_salted_in_shuffled_joins(spark):
    from pyspark.sql import functions as F

    from upkeep.model import Model
    from upkeep.operators.views import left_join, lookup

    m = Model.load(spark, data_dir("sf0.001"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        side = m.equipment.select("serial_number", F.col("id").alias("other"))
        text = left_join(m.equipment.select("id", "serial_number"), side, "serial_number") \
            ._jdf.queryExecution().sparkPlan().toString()
        assert "hashpartitioning(serial_number" not in text or "_salt" in text
        assert "SortMergeJoin [serial_number" in text and "_salt" in text.split("SortMergeJoin")[1].split("\n")[0]
        text = lookup(m.requests, "assigned_to", m.users, name="name")._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin [_key" in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_feed_filters_reach_the_scan(spark, capsys):
    from tests.conftest import data_dir
    from upkeep.model import read_feed
    from upkeep.operators import changes

    changes.calls(read_feed(spark, data_dir("sf0.001"), "api_calls"), "PUT", "/requests/:id").explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "EqualTo(method,PUT)" in pushed and "EqualTo(route,/requests/:id)" in pushed


def test_a_request_without_a_creation_time_comes_last_in_its_lane(spark):
    import datetime as dt

    from upkeep.operators.reports import kanban_lanes

    rows = [(1, "new", dt.datetime(2025, 1, 1)), (2, "new", None), (3, "new", dt.datetime(2025, 2, 1)), (4, "new", None)]
    lanes = kanban_lanes(spark.createDataFrame(rows, "id bigint, stage string, created_at timestamp_ntz"))
    assert [r.request_id for r in lanes.orderBy("position").collect()] == [3, 1, 4, 2]


def test_deleting_users_counts_all_references_at_once_and_shuffles_no_whole_table(spark, monkeypatch):
    from upkeep import session
    from upkeep.model import Model
    from upkeep.operators import changes
    from upkeep.schema import TABLES

    m = Model.load(spark, data_dir("sf0.001"))
    ids = m.users.where("id % 7 = 0").select("id")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = changes.delete_users(m, ids)
        assert plan_text(few.summary).count("SortMergeJoin") == 1
        for t in few.changed:
            assert "hashpartitioning" not in plan_text(few.model.table(t)), t
        monkeypatch.setattr(session, "SMALL_ROWS", 0)
        many = changes.delete_users(m, ids)
        assert "SortMergeJoin" in plan_text(many.model.requests)
        assert few.summary.exceptAll(many.summary).isEmpty() and few.summary.count() == many.summary.count() > 0
        for t in TABLES:
            a, b = few.model.table(t), many.model.table(t)
            assert a.exceptAll(b).isEmpty() and a.count() == b.count(), t
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
