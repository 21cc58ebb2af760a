"""Each job against the same result stated in SQL and run by DuckDB, on the shared tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from upkeep.plans import changes, enrich, history, quality, reports, streams, views

CASES = [
    (views.users_list, views.USERS_LIST_SQL),
    (views.users_lookup, views.USERS_LOOKUP_SQL),
    (views.users_assignable, views.USERS_ASSIGNABLE_SQL),
    (views.users_technicians, views.USERS_TECHNICIANS_SQL),
    (views.departments_list, views.DEPARTMENTS_LIST_SQL),
    (views.equipment_filter, views.EQUIPMENT_FILTER_SQL),
    (views.equipment_search, views.EQUIPMENT_SEARCH_SQL),
    (views.equipment_selectable, views.EQUIPMENT_SELECTABLE_SQL),
    (views.request_filter, views.REQUEST_FILTER_SQL),
    (views.requests_open, views.REQUESTS_OPEN_SQL),
    (views.requests_overdue, views.REQUESTS_OVERDUE_SQL),
    (views.request_board, views.REQUEST_BOARD_SQL),
    (views.request_note_history, views.REQUEST_NOTE_HISTORY_SQL),
    (views.equipment_catalog, views.EQUIPMENT_CATALOG_SQL),
    (views.equipment_detail, views.EQUIPMENT_DETAIL_SQL),
    (views.equipment_history, views.EQUIPMENT_HISTORY_SQL),
    (views.calendar_events, views.CALENDAR_EVENTS_SQL),
    (views.calendar_month, views.CALENDAR_MONTH_SQL),
    (views.calendar_range, views.CALENDAR_RANGE_SQL),
    (views.team_roster, views.TEAM_ROSTER_SQL),
    (reports.report_by_team, reports.REPORT_BY_TEAM_SQL),
    (reports.report_by_category, reports.REPORT_BY_CATEGORY_SQL),
    (reports.kpi_total_equipment, reports.KPI_TOTAL_EQUIPMENT_SQL),
    (reports.kpi_active_requests, reports.KPI_ACTIVE_REQUESTS_SQL),
    (reports.kpi_overdue_requests, reports.KPI_OVERDUE_REQUESTS_SQL),
    (reports.kpi_completed_this_month, reports.KPI_COMPLETED_THIS_MONTH_SQL),
    (reports.stage_counts, reports.STAGE_COUNTS_SQL),
    (reports.kanban_counts, reports.KANBAN_COUNTS_SQL),
    (reports.team_member_counts, reports.TEAM_MEMBER_COUNTS_SQL),
    (reports.equipment_open_counts, reports.EQUIPMENT_OPEN_COUNTS_SQL),
    (reports.recent_requests, reports.RECENT_REQUESTS_SQL),
    (reports.urgent_alerts, reports.URGENT_ALERTS_SQL),
    (reports.team_workload, reports.TEAM_WORKLOAD_SQL),
    (reports.calendar_day_summary, reports.CALENDAR_DAY_SUMMARY_SQL),
    (reports.equipment_top_open, reports.EQUIPMENT_TOP_OPEN_SQL),
    (reports.team_equipment_preview, reports.TEAM_EQUIPMENT_PREVIEW_SQL),
    (reports.calendar_day_preview, reports.CALENDAR_DAY_PREVIEW_SQL),
    (reports.calendar_day_agenda, reports.CALENDAR_DAY_AGENDA_SQL),
    (reports.kanban_lanes, reports.KANBAN_LANES_SQL),
    (enrich.equipment_warranty, enrich.EQUIPMENT_WARRANTY_SQL),
    (enrich.user_profiles, enrich.USER_PROFILES_SQL),
    (enrich.equipment_cards, enrich.EQUIPMENT_CARDS_SQL),
    (enrich.activity_feed, enrich.ACTIVITY_FEED_SQL),
    (enrich.calendar_labels, enrich.CALENDAR_LABELS_SQL),
    (reports.calendar_grid, reports.CALENDAR_GRID_SQL),
    (quality.check_required, quality.CHECK_REQUIRED_SQL),
    (quality.check_domains, quality.CHECK_DOMAINS_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_bounds, quality.CHECK_BOUNDS_SQL),
    (quality.integrity_audit, quality.INTEGRITY_AUDIT_SQL),
    (quality.apply_defaults, quality.APPLY_DEFAULTS_SQL),
    (quality.assign_ids, quality.ASSIGN_IDS_SQL),
    (history.stage_times, history.STAGE_TIMES_SQL),
    (history.board_history, history.BOARD_HISTORY_SQL),
    (history.equipment_reliability, history.EQUIPMENT_RELIABILITY_SQL),
    (history.equipment_downtime, history.EQUIPMENT_DOWNTIME_SQL),
    (changes.merge_users, changes.MERGE_USERS_SQL),
    (streams.overdue_alerts, streams.OVERDUE_ALERTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)
