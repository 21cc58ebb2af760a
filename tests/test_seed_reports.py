"""Reports on the small hand-built model, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.seed import AS_OF, T0, seed_model, seed_rows
from upkeep.operators import enrich as E
from upkeep.operators import reports as R
from upkeep.operators import views as V


@pytest.fixture(scope="module")
def m(spark):
    return seed_model(spark)


def test_report_by_team(m):
    got = {r.team_id: tuple(r)[2:] for r in R.report_by_team(m).collect()}
    assert got == {1: (3, 1, 0, 1, 1), 2: (0, 0, 0, 0, 0), 3: (1, 0, 1, 0, 0)}


def test_report_by_category(m):
    got = {r.category: tuple(r)[1:] for r in R.report_by_category(m).collect()}
    assert got == {"machine": (2, 1, 0, 0, 1), "computer": (1, 0, 1, 0, 0), "vehicle": (1, 0, 0, 1, 0)}


def test_kpis(m):
    row = R.kpis(m, AS_OF).first()
    assert (row.total_equipment, row.active_requests, row.overdue_requests, row.completed_this_month) == (4, 2, 1, 0)


def test_open_counts_and_workload(m):
    opened = {r.equipment_id: r.open_requests for r in V.open_request_counts(m).collect()}
    assert opened == {1: 1, 2: 0, 3: 1, 4: 0, 5: 0}
    load = {r.team_id: (r.members, r.assets, r.open_requests, r.band) for r in R.team_workload(m).collect()}
    assert load == {1: (1, 3, 1, "low"), 2: (1, 1, 0, "low"), 3: (1, 1, 1, "low")}


def test_recent_and_urgent(m):
    assert [r.id for r in R.recent_requests(m, 5).orderBy("rank").collect()] == [4, 3, 2, 1]
    assert [r.id for r in R.urgent_alerts(m, AS_OF).collect()] == [2]


def test_warranty_labels(m):
    got = {r.equipment_id: (r.days_left, r.band, r.label) for r in E.equipment_warranty(m.equipment, AS_OF).collect()}
    assert got[1] == (14, "warning", "14d left")
    assert got[2][2] == "May 20, 2027" and got[3][2] == "Feb 10, 2026"
    assert got[4][1:] == ("expired", "Expired") and got[5][1:] == ("expired", "Expired")


def test_calendar_grid_january(m):
    rows = R.calendar_grid(m, [(2025, 1)], AS_OF).orderBy("cell").collect()
    assert len(rows) == 42
    assert rows[0].date == dt.date(2024, 12, 29) and rows[-1].date == dt.date(2025, 2, 8)
    with_events = [(r.date, r.events) for r in rows if r.events]
    assert with_events == [(dt.date(2025, 1, 6), 1)]
    assert [r.date for r in rows if r.is_today] == [AS_OF]
    # Request 2 is due 2024-12-30, a padding cell: never shown there.
    assert next(r for r in rows if r.date == dt.date(2024, 12, 30)).events == 0


def test_calendar_month_order(m):
    got = V.calendar_month(m, 2024, 12, AS_OF).orderBy(*V.calendar_order())
    assert [r.id for r in got.collect()] == [4, 3, 2]


def test_kanban_counts_zero_filled(m):
    empty = m.requests.where(F.lit(False))
    got = {r.stage: r["count"] for r in R.kanban_counts(empty).collect()}
    assert got == {"new": 0, "in_progress": 0, "repaired": 0, "scrap": 0}


def test_dashboard_one_record(m):
    row = R.dashboard(m, AS_OF).first()
    assert [s.stage for s in row.stage_counts] == ["in_progress", "new", "repaired", "scrap"]
    assert [r.id for r in row.recent] == [4, 3, 2, 1]


def test_request_detail_nests_notes_newest_first(m):
    rows = {r.id: r for r in V.request_detail(m).collect()}
    assert [n.id for n in rows[2].notes] == [1] and rows[1].notes == []
    assert rows[3].notes[0].user_name == "Ivo Kern"


def test_team_detail_members(m):
    rows = {r.id: r for r in V.team_detail(m).collect()}
    assert [u.id for u in rows[1].members] == [2]


def test_users_assignable_vs_technicians(m):
    assert sorted(r.id for r in V.users_assignable(m).collect()) == [1, 2, 3, 4]
    assert sorted(r.id for r in V.users_technicians(m).collect()) == [2, 3, 4]


def test_single_key_lookups(spark, m):
    keys = spark.createDataFrame([(2,), (2,), (99,)], "id bigint")
    assert [r.id for r in V.request_detail(m, keys).collect()] == [2]
    assert [r.id for r in V.request_note_history(m, ids=keys).collect()] == [1]
    assert [r.id for r in V.team_detail(m, keys).collect()] == [2]
    assert [(r.team_id, r.id) for r in V.team_roster(m, keys).collect()] == [(2, 3)]
    assert [r.id for r in V.equipment_history(m, spark.createDataFrame([(3,)], "id bigint")).collect()] == [2]
    assert [r.id for r in V.users_lookup(m, keys).collect()] == [2]
    assert [r.id for r in V.equipment_detail(m, keys).collect()] == [2]


def test_calendar_grid_leap_february_and_sunday_start(m):
    rows = R.calendar_grid(m, [(2024, 2), (2024, 9)], AS_OF).collect()
    feb = sorted((r for r in rows if r.month == "2024-02"), key=lambda r: r.cell)
    sep = sorted((r for r in rows if r.month == "2024-09"), key=lambda r: r.cell)
    assert len(feb) == len(sep) == 42
    assert feb[0].date == dt.date(2024, 1, 28) and sum(r.in_month for r in feb) == 29
    assert sep[0].date == dt.date(2024, 9, 1) and sep[0].in_month and sum(r.in_month for r in sep) == 30
    assert not any(r.is_today for r in rows)


def test_calendar_range_includes_both_ends(m):
    got = V.calendar_range(m, dt.date(2024, 12, 22), dt.date(2024, 12, 30), AS_OF)
    assert sorted(r.id for r in got.collect()) == [2, 3]


def test_overdue_band_and_month_edges(spark, m):
    from tests.seed import frame

    yesterday, today = AS_OF - dt.timedelta(days=1), AS_OF
    base = dt.datetime(2024, 12, 1)

    def req(i, stage, scheduled, team, completed=None):
        return (i, f"r{i}", None, "corrective", 1, team, None, stage, "medium", scheduled, completed, None, 1,
                base, base)

    reqs = [req(10, "new", yesterday, 1), req(11, "new", today, 1), req(12, "new", None, 1),
            req(13, "repaired", yesterday, 1, dt.date(2025, 1, 10)), req(14, None, yesterday, 1),
            req(15, "repaired", None, 2, dt.date(2024, 1, 10))]
    reqs += [req(20 + k, "in_progress", None, 2) for k in range(3)]
    reqs += [req(30 + k, "done", None, 3) for k in range(6)]
    model = m.with_tables(requests=frame(spark, "requests", reqs))
    flags = {r.id: r.is_overdue for r in V.requests_overdue(model.requests, AS_OF).collect()}
    assert (flags[10], flags[11], flags[12], flags[13], flags[14]) == (True, False, False, False, False)
    bands = {r.team_id: (r.open_requests, r.band) for r in R.team_workload(model).collect()}
    assert bands == {1: (3, "medium"), 2: (3, "medium"), 3: (6, "high")}
    kpis = R.kpis(model, AS_OF).first()
    assert (kpis.overdue_requests, kpis.completed_this_month) == (1, 1)


def test_lists_of_departments_assets_and_open_requests(m):
    assert [tuple(r) for r in V.departments_list(m).where("id > 3").orderBy("id").collect()] == [(4, "Logistics", T0), (5, "Maintenance", T0)]
    assert sorted(r.id for r in V.equipment_selectable(m.equipment).collect()) == [1, 2, 3, 4]
    assert sorted(r.id for r in V.requests_open(m.requests).collect()) == [1, 2]


def test_team_member_counts_skip_unknown_and_repeated_members(spark):
    rows = seed_rows()
    rows["team_members"] += [(4, 1, 3, T0), (5, 1, 3, T0), (6, 1, 99, T0), (7, 99, 2, T0)]
    rows["teams"].append((4, "Nobody", None, T0))
    got = {r.id: r.member_count for r in R.team_member_counts(seed_model(spark, rows)).collect()}
    assert got == {1: 2, 2: 1, 3: 1, 4: 0}


def test_day_preview_ranks_by_priority_text(spark):
    rows = seed_rows()
    day = rows["requests"][1][9]
    rows["requests"] = [(i, "Check", None, "corrective", 3, 3, 4, stage, priority, day, None, None, 5, T0, T0)
                        for i, (stage, priority) in enumerate([("new", "critical"), ("new", "medium"), ("repaired", None), ("new", "low"), ("scrap", "medium")])]
    rows["requests"].append((9, "No day", None, "corrective", 3, 3, 4, "new", None, None, None, None, 5, T0, T0))
    got = R.calendar_day_preview(seed_model(spark, rows).requests, AS_OF).orderBy("rank").collect()
    # No priority comes first, then "medium" twice, then "low" and "critical", which are cut off.
    assert [(r.rank, r.request_id, r.is_overdue) for r in got] == [(1, 2, False), (2, 1, True), (3, 4, False)]


def test_user_profiles_fall_back(spark):
    rows = seed_rows()
    rows["users"] += [(6, "", "", "hash-6", "user", None, T0, T0), (7, "élan", None, "hash-7", "user", None, T0, T0)]
    got = {r.id: (r.display_name, r.initial, r.avatar_url) for r in E.user_profiles(seed_model(spark, rows).users, "https://img.test/u/").collect()}
    assert got[3] == ("Ada  Rusk", "A", "https://img.test/u/3") and got[4] == ("Tom", "T", "https://img.test/4.png")
    assert got[5] == ("eve@example.test", "E", "https://img.test/u/5")
    assert got[6] == ("User", "U", "https://img.test/u/6") and got[7][:2] == ("élan", "É")
