"""Page plans agree with the reports they are built from."""

from __future__ import annotations

from tests.conftest import data_dir
from upkeep.plans import pages, reports


def test_kanban_board_matches_lanes_and_counts(spark):
    folder = data_dir("odd")
    board = pages.kanban_board(spark, folder).collect()
    lanes = {(r.stage, r.position, r.request_id) for r in reports.kanban_lanes(spark, folder).collect()}
    assert {(r.stage, r.position, r.request_id) for r in board} == lanes
    counts = {r.stage: r["count"] for r in reports.kanban_counts(spark, folder).collect()}
    assert {r.stage: r.lane_count for r in board} == {s: c for s, c in counts.items() if c}
    assert all(r.initials and r.priority_label for r in board)


def test_teams_overview_matches_workload_and_preview(spark):
    folder = data_dir("odd")
    rows = {r.team_id: r for r in pages.teams_overview(spark, folder).collect()}
    load = {r.team_id: (r.members, r.assets, r.open_requests, r.band)
            for r in reports.team_workload(spark, folder).collect()}
    assert {k: (r.members, r.assets, r.open_requests, r.band) for k, r in rows.items()} == load
    for r in rows.values():
        assert len(r.asset_preview) == min(r.assets, 5)
        assert r.more_assets == max(r.assets - 5, 0)
        assert [a.rank for a in r.asset_preview] == list(range(1, len(r.asset_preview) + 1))


def test_nested_details_equal_their_flat_lists(spark):
    from upkeep.plans import views

    folder = data_dir("odd")
    roster = {}
    for r in views.team_roster(spark, folder).collect():
        roster.setdefault(r.team_id, []).append((r.id, r.name, r.email, r.avatar, r.role))
    for t in views.team_detail(spark, folder).collect():
        want = sorted(roster.get(t.id, []), key=lambda u: (u[1] is None, (u[1] or "").encode(), u[0]))
        assert [tuple(u) for u in t.members] == want
    notes = {}
    for n in views.request_note_history(spark, folder).collect():
        notes.setdefault(n.request_id, []).append((n.id, n.user_id, n.user_name, n.note, n.created_at))
    for r in views.request_detail(spark, folder).collect():
        want = sorted(notes.get(r.id, []), key=lambda n: (n[4], n[0]), reverse=True)
        assert [tuple(n) for n in r.notes] == want


def test_dashboard_equals_its_parts(spark):
    folder = data_dir("odd")
    d = reports.dashboard(spark, folder).first()
    for name in ("total_equipment", "active_requests", "overdue_requests", "completed_this_month"):
        assert d[name] == getattr(reports, f"kpi_{name}")(spark, folder).first().value
    stages = sorted(((r.stage, r["count"]) for r in reports.stage_counts(spark, folder).collect()),
                    key=lambda s: (s[0] is not None, (s[0] or "").encode()))
    assert [(s.stage, s["count"]) for s in d.stage_counts] == stages
    recent = [r.id for r in reports.recent_requests(spark, folder).orderBy("rank").collect()]
    assert [r.id for r in d.recent] == recent


def test_teams_overview_lists_the_members(spark):
    from tests.conftest import data_dir
    from upkeep.plans import pages, views

    folder = data_dir("sf0.001")
    listed = {r.team_id: sorted(m.id for m in r.member_list) for r in pages.teams_overview(spark, folder).collect()}
    roster = {}
    for r in views.team_roster(spark, folder).collect():
        roster.setdefault(r.team_id, []).append(r.id)
    assert {t: m for t, m in listed.items() if m} == {t: sorted(m) for t, m in roster.items()}
