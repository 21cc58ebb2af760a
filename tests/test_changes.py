"""Change jobs on the hand-built model, and against one-row-at-a-time replays on the odd tables."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.replays import PATCH_COLUMNS, replay_patches
from tests.seed import frame, seed_model
from upkeep.model import Model, read_feed
from upkeep.operators import changes as C
from upkeep.operators import reports as R
from upkeep.schema import SCRAP_NOTE

AS_OF = dt.date(2025, 1, 1)
RECEIVED = dt.datetime(2025, 1, 2, 10, 0, 0)


@pytest.fixture(scope="module")
def m(spark):
    return seed_model(spark)


def calls(spark, rows):
    """api_calls rows (seq, method, route, path_id, body); the bodies are made up for the test."""
    full = [(s, meth, route, pid, None, 1, body, RECEIVED + dt.timedelta(minutes=i))
            for i, (s, meth, route, pid, body) in enumerate(rows)]
    return frame(spark, "api_calls", full)


def by_seq(df):
    return {r.seq: r for r in df.collect()}


def test_create_requests_auto_fills_and_rejects(spark, m):
    intake = frame(spark, "request_intake", [
        (1, 1, "Fix press", None, None, 2, None, None, None, None, RECEIVED),
        (2, 1, "Pump again", None, None, 5, None, None, None, None, RECEIVED),
        (3, 1, "", None, None, 1, None, None, None, None, RECEIVED),
        (4, 1, "Ghost", None, None, 99, None, None, None, None, RECEIVED),
        (5, 1, "Odd type", None, "urgent", 1, None, None, None, None, RECEIVED),
        (6, 1, "Bad team", None, None, 1, 77, None, None, None, RECEIVED),
        (7, 5, "Team given", None, "", 3, 1, 0, None, "", RECEIVED),
        (8, 1, "No asset", None, None, 0, None, None, None, None, RECEIVED),
        (7, 5, "Team given", None, "", 3, 1, 0, None, "", RECEIVED),
    ])
    ch = C.create_requests(m, intake)
    got = by_seq(ch.summary)
    assert len(got) == 8
    assert (got[1].kind, got[1].id, got[1].team_id, got[1].assigned_to, got[1].stage, got[1].created_by) == \
        ("accepted", 5, 2, 3, "new", 1)
    assert [got[s].reason for s in (2, 3, 4, 5, 6, 8)] == [
        "scrapped_equipment", "missing_fields", "unknown_equipment", "invalid_value", "unknown_reference",
        "missing_fields"]
    assert (got[7].id, got[7].team_id, got[7].assigned_to, got[7].type, got[7].priority) == \
        (6, 1, 4, "corrective", "medium")
    assert ch.model.requests.count() == 6
    assert ch.rejects.count() == 6


def test_move_stage_scrap_repair_and_rejects(spark, m):
    moves = frame(spark, "stage_moves", [
        (10, 2, 4, "scrap", None, RECEIVED),
        (10, 2, 4, "scrap", None, RECEIVED),
        (11, 1, 2, "repaired", dt.datetime(2025, 1, 1, 8, 0), RECEIVED),
        (12, 1, 2, "new", None, RECEIVED + dt.timedelta(hours=1)),
        (13, 99, 2, "new", None, RECEIVED),
        (14, 1, 2, "Done", None, RECEIVED),
        (15, 3, 2, None, None, RECEIVED),
    ])
    ch = C.move_stage(m, moves)
    got = {r.request_id: r for r in ch.summary.collect()}
    assert (got[2].stage, got[2].scrap_notes, got[2].asset_scrapped) == ("scrap", 1, True)
    assert (got[1].stage, got[1].completed_date, got[1].accepted_moves) == ("new", dt.date(2025, 1, 1), 2)
    assert {r.seq: r.reason for r in ch.rejects.collect()} == {13: "unknown_request", 14: "invalid_stage",
                                                               15: "invalid_stage"}
    after = ch.model
    kpis = R.kpis(after, AS_OF).first()
    assert (kpis.total_equipment, kpis.overdue_requests) == (3, 0)
    notes = after.request_notes.where(F.col("note") == SCRAP_NOTE).collect()
    assert [(n.id, n.request_id, n.user_id) for n in notes] == [(3, 2, 4)]


def test_patch_requests_absent_null_and_side_effects(spark, m):
    api = calls(spark, [
        (1, "PUT", "/requests/:id", 1, '{"subject": "New subject", "description": null}'),
        (2, "PUT", "/requests/:id", 1, '{"stage": "repaired", "duration": "3.5"}'),
        (3, "PUT", "/requests/:id", 1, '{"stage": "repaired"}'),
        (4, "PUT", "/requests/:id", 2, '{"equipment_id": "5"}'),
        (5, "PUT", "/requests/:id", 2, '{"equipment_id": 1, "stage": "scrap"}'),
        (6, "PUT", "/requests/:id", 99, "{}"),
        (7, "PUT", "/requests/:id", 1, '{"type": "urgent"}'),
        (8, "PUT", "/requests/:id", 1, '{"stage"'),
        (9, "PUT", "/requests/:id", 3, '{"scheduled_date": "13/03/2025"}'),
    ])
    ch = C.patch_requests(m, api)
    got = {r.id: r for r in ch.summary.collect()}
    one = got[1]
    assert (one.subject, one.description, one.stage, one.duration) == \
        ("New subject", None, "repaired", decimal.Decimal("3.50"))
    assert one.completed_date == (RECEIVED + dt.timedelta(minutes=1)).date()
    assert one.updated_at == RECEIVED + dt.timedelta(minutes=2)
    assert (got[2].equipment_id, got[2].stage) == (1, "scrap")
    assert {r.seq: r.reason for r in ch.rejects.collect()} == {
        4: "scrapped_equipment", 6: "unknown_request", 7: "invalid_value", 8: "malformed", 9: "invalid_value"}
    status = {r.id: r.status for r in ch.model.equipment.collect()}
    assert status[3] == "scrapped" and status[1] == "active"
    assert ch.model.request_notes.where(F.col("note") == SCRAP_NOTE).count() == 1


def test_add_notes(spark, m):
    api = calls(spark, [
        (1, "POST", "/requests/:id/notes", 2, '{"note": "Ordered a part"}'),
        (2, "POST", "/requests/:id/notes", 2, '{"note": ""}'),
        (3, "POST", "/requests/:id/notes", 2, '{"note": 5}'),
        (4, "POST", "/requests/:id/notes", 2, '{"note": "   "}'),
        (5, "POST", "/requests/:id/notes", 99, '{"note": "lost"}'),
        (6, "POST", "/requests/:id/notes", 2, '{"note": '),
    ])
    got = by_seq(C.add_notes(m, api).summary)
    assert [(got[s].kind, got[s].reason, got[s].note_id) for s in range(1, 7)] == [
        ("accepted", None, 3), ("rejected", "missing_note", None), ("rejected", "missing_note", None),
        ("accepted", None, 4), ("rejected", "unknown_request", None), ("rejected", "malformed", None)]


def test_delete_equipment_cascades_two_levels(spark, m):
    ids = spark.createDataFrame([(3,), (3,), (42,)], "id bigint")
    ch = C.delete_equipment(m, ids)
    assert [tuple(r) for r in ch.summary.collect()] == [(3, 1, 1)]
    assert sorted(r.id for r in ch.model.requests.collect()) == [1, 3, 4]
    assert [r.id for r in ch.model.request_notes.collect()] == [2]


def test_delete_users_clears_every_reference(spark, m):
    ch = C.delete_users(m, spark.createDataFrame([(2,)], "id bigint"))
    assert [tuple(r) for r in ch.summary.collect()] == [(2, 1, 0, 2, 2, 0, 1)]
    after = ch.model
    assert after.team_members.count() == 2
    assert {r.id: r.default_technician_id for r in after.equipment.collect()} == {1: None, 2: 3, 3: 4, 4: None,
                                                                                  5: None}
    assert {r.id: r.assigned_to for r in after.requests.collect()} == {1: None, 2: 4, 3: None, 4: None}
    assert {r.id: r.user_id for r in after.request_notes.collect()} == {1: 4, 2: None}


def test_delete_teams_and_departments(spark, m):
    ch = C.delete_teams(m, spark.createDataFrame([(1,)], "id bigint"))
    assert [tuple(r) for r in ch.summary.collect()] == [(1, 1, 3, 3)]
    assert ch.model.requests.where(F.col("team_id").isNull()).count() == 3
    dd = C.delete_departments(m, spark.createDataFrame([(1,), (9,)], "id bigint"))
    assert [tuple(r) for r in dd.summary.collect()] == [(1, 2)]


def test_register_users(spark, m):
    base = "https://img.test/avatar?name="
    api = calls(spark, [
        (1, "POST", "/auth/register", None, '{"name": "Zoë Day", "email": "IVO@example.test", "password_hash": "h"}'),
        (2, "POST", "/auth/register", None, '{"name": "Ivo", "email": "ivo@example.test", "password_hash": "h"}'),
        (3, "POST", "/auth/register", None, '{"name": "A", "email": "new@x.test", "password_hash": "h", "role": "boss"}'),
        (4, "POST", "/auth/register", None, '{"name": "B", "email": "new@x.test", "password_hash": "h"}'),
        (5, "POST", "/auth/register", None, '{"name": "C", "email": "new@x.test", "password_hash": "h"}'),
        (6, "POST", "/auth/register", None, '{"name": "D", "email": "d@x.test", "password_hash": ""}'),
    ])
    got = by_seq(C.register_users(m, api, base).summary)
    assert (got[1].kind, got[1].id, got[1].role, got[1].avatar) == ("accepted", 6, "user", base + "Zo%C3%AB%20Day")
    assert [got[s].reason for s in (2, 3, 4, 5, 6)] == ["email_taken", "invalid_value", None, "email_taken",
                                                        "missing_fields"]
    assert got[4].id == 7


def test_create_equipment_duplicate_serials(spark, m):
    api = calls(spark, [
        (1, "POST", "/equipment", None, '{"name": "Drill", "serial_number": "SN-9"}'),
        (2, "POST", "/equipment", None, '{"name": "Drill 2", "serial_number": "SN-9"}'),
        (3, "POST", "/equipment", None, '{"name": "Drill 3", "serial_number": "SN-1"}'),
        (4, "POST", "/equipment", None, '{"name": "Saw", "category": "Machine"}'),
        (5, "POST", "/equipment", None, '{"name": "", "serial_number": "SN-10"}'),
        (6, "POST", "/equipment", None, '{"name": "Cart", "serial_number": "", "purchase_date": "2024-02-30"}'),
        (7, "POST", "/equipment", None, '{"name": "Cart", "serial_number": "", "team_id": "2"}'),
    ])
    got = by_seq(C.create_equipment(m, api).summary)
    assert [(got[s].reason, got[s].id) for s in range(1, 8)] == [
        (None, 6), ("duplicate_serial", None), ("duplicate_serial", None), ("invalid_value", None),
        ("missing_name", None), ("invalid_value", None), (None, 7)]
    assert (got[1].category, got[1].status) == ("other", "active")


def test_teams_members_and_renames(spark, m):
    api = calls(spark, [
        (1, "POST", "/teams", None, '{"name": "Welders", "memberIds": [1, 2, 2]}'),
        (2, "POST", "/teams", None, '{"name": "Ghosts", "memberIds": [1, 999]}'),
        (3, "POST", "/teams/:id/members", 2, '{"userId": "1"}'),
        (4, "POST", "/teams/:id/members", 2, '{"userId": 1}'),
        (5, "POST", "/teams/:id/members", 1, '{"userId": 2}'),
        (6, "POST", "/teams/:id/members", 9, '{"userId": 2}'),
        (7, "PUT", "/teams/:id", 2, '{"name": "Sparks"}'),
        (8, "PUT", "/teams/:id", 2, '{"name": ""}'),
    ])
    teams = by_seq(C.create_teams(m, api).summary)
    assert (teams[1].team_id, teams[1].members_added, teams[2].reason) == (4, 2, "unknown_user")
    members = by_seq(C.add_members(m, api).summary)
    assert [members[s].reason for s in (3, 4, 5, 6)] == [None, "already_member", "already_member", "unknown_team"]
    renamed = C.update_teams(m, api).summary.collect()
    assert [(r.id, r.name, r.description) for r in renamed] == [(2, "Sparks", None)]


def test_every_batch_row_is_accepted_or_rejected(spark):
    folder = data_dir("odd")
    model = Model.load(spark, folder)
    intake = read_feed(spark, folder, "request_intake")
    ch = C.create_requests(model, intake)
    n = intake.select("seq").distinct().count()
    assert ch.summary.count() == n
    accepted = ch.summary.where(F.col("kind") == "accepted").count()
    assert accepted + ch.rejects.count() == n
    assert ch.model.requests.count() == model.requests.count() + accepted


# --- one-row-at-a-time replays ------------------------------------------------------


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_move_stage_equals_sequential_replay(spark):
    folder = data_dir("odd")
    model = Model.load(spark, folder)
    moves = read_feed(spark, folder, "stage_moves")
    requests = {r["id"]: r for r in _rows(model.requests)}
    assets = {r["id"] for r in _rows(model.equipment.select("id"))}
    state: dict[int, dict] = {}
    scrapped: set[int] = set()
    for mv in sorted(_rows(moves.dropDuplicates(["seq"])), key=lambda r: r["seq"]):
        if mv["stage"] not in ("new", "in_progress", "repaired", "scrap") or mv["request_id"] not in requests:
            continue
        req = requests[mv["request_id"]]
        s = state.setdefault(mv["request_id"], {"completed_date": req["completed_date"], "moves": 0, "notes": 0})
        s["stage"], s["updated_at"] = mv["stage"], mv["received_at"]
        s["moves"] += 1
        if mv["stage"] == "repaired":
            s["completed_date"] = (mv["ts"] or mv["received_at"]).date()
        if mv["stage"] == "scrap":
            s["notes"] += 1
            if req["equipment_id"] in assets:
                scrapped.add(req["equipment_id"])
    want = {k: (v["stage"], v["updated_at"], v["completed_date"], v["moves"], v["notes"],
                requests[k]["equipment_id"] in scrapped) for k, v in state.items()}
    got = {r.request_id: (r.stage, r.updated_at, r.completed_date, r.accepted_moves, r.scrap_notes,
                          r.asset_scrapped) for r in C.move_stage(model, moves).summary.collect()}
    assert got == want


def test_patch_requests_equals_sequential_replay(spark):
    folder = data_dir("odd")
    model = Model.load(spark, folder)
    api = read_feed(spark, folder, "api_calls")
    requests = {r["id"]: dict(r) for r in _rows(model.requests)}
    status = {r["id"]: r["status"] for r in _rows(model.equipment)}
    calls_ = _rows(api.where((F.col("method") == "PUT") & (F.col("route") == "/requests/:id")).dropDuplicates(["seq"]))
    current, touched, scrapped, notes = replay_patches(requests, status, calls_)
    ch = C.patch_requests(model, api)
    got = {r.id: tuple(r[c] for c in PATCH_COLUMNS) for r in ch.summary.collect()}
    want = {k: tuple(current[k][c] for c in PATCH_COLUMNS) for k in touched}
    assert got.keys() == want.keys()
    diff = [(k, got[k], want[k]) for k in got if got[k] != want[k]]
    assert not diff, diff[:3]
    after = {r.id: r.status for r in ch.model.equipment.collect()}
    assert {k for k, v in after.items() if v == "scrapped" and status[k] != "scrapped"} == \
        {k for k in scrapped if status[k] != "scrapped"}
    assert ch.model.request_notes.count() == model.request_notes.count() + notes


def test_replace_equipment_gives_a_serial_to_one_asset(spark, m):
    from upkeep.operators.quality import check_unique

    ch = C.replace_equipment(m, calls(spark, [
        (1, "PUT", "/equipment/:id", 1, '{"name": "Lathe 2", "serial_number": "SN-9", "category": "machine", "status": "active"}'),
        (2, "PUT", "/equipment/:id", 3, '{"name": "Laptop 2", "serial_number": "SN-9", "category": "computer", "status": "active"}'),
        (3, "PUT", "/equipment/:id", 4, '{"name": "Van 2", "serial_number": "SN-2", "category": "vehicle", "status": "active"}'),
        (4, "PUT", "/equipment/:id", 99, '{"name": "Nobody", "serial_number": "SN-7", "category": "vehicle", "status": "active"}'),
        (5, "PUT", "/equipment/:id", 4, '{"name": "Van 3", "serial_number": "SN-7", "category": "vehicle", "status": "active"}')]))
    assert {tuple(r) for r in ch.rejects.collect()} == {(2, "duplicate_serial"), (3, "duplicate_serial")}
    after = {r.id: r for r in ch.model.equipment.collect()}
    assert {k: (r.name, r.serial_number) for k, r in after.items()} == {
        1: ("Lathe 2", "SN-9"), 2: ("Press", "SN-2"), 3: ("Laptop", "SN-3"), 4: ("Van 3", "SN-7"), 5: ("Old pump", "SN-5")}
    assert after[1].location is None and after[1].team_id is None
    assert check_unique(ch.model).count() == 0


def test_replace_users_gives_an_email_to_one_user(spark, m):
    from upkeep.operators.quality import check_unique

    # The addresses are made up for the test.
    ch = C.replace_users(m, calls(spark, [
        (1, "PUT", "/users/:id", 1, '{"name": "Mara", "email": "new@example.test", "role": "manager"}'),
        (2, "PUT", "/users/:id", 2, '{"name": "Ivo", "email": "new@example.test", "role": "technician"}'),
        (3, "PUT", "/users/:id", 3, '{"name": "Ada", "email": "tom@example.test", "role": "technician"}'),
        (4, "PUT", "/users/:id", 4, '{"name": "", "email": "tom@example.test"}'),
        (5, "PUT", "/users/:id", 1, '{"name": "Mara L", "email": "new@example.test", "role": "manager"}')]))
    assert {tuple(r) for r in ch.rejects.collect()} == {(2, "email_taken"), (3, "email_taken"), (4, "invalid_value")}
    after = {r.id: r for r in ch.model.users.collect()}
    assert (after[1].name, after[1].email, after[1].password_hash) == ("Mara L", "new@example.test", "hash-1")
    assert after[2].email == "ivo@example.test"
    assert check_unique(ch.model).count() == 0


def test_rename_departments_keeps_the_last_name(spark, m):
    ch = C.rename_departments(m, calls(spark, [
        (1, "PUT", "/departments/:id", 2, '{"name": "Systems"}'), (2, "PUT", "/departments/:id", 2, '{"name": "Computing"}'),
        (3, "PUT", "/departments/:id", 3, '{"name": ""}'), (4, "PUT", "/departments/:id", 99, '{"name": "Nowhere"}')]))
    assert [tuple(r) for r in ch.summary.collect()] == [(2, "Computing")]
    assert [tuple(r) for r in ch.rejects.collect()] == [(3, "missing_name")]
    assert {r.id: r.name for r in ch.model.departments.collect()} == {
        1: "Production", 2: "Computing", 3: "Administration", 4: "Logistics", 5: "Maintenance"}


def test_remove_members_removes_each_pair_once(spark, m):
    pairs = spark.createDataFrame([(1, 2), (1, 2), (2, 4), (None, 3)], "team_id bigint, user_id bigint")
    ch = C.remove_members(m, pairs)
    assert [tuple(r) for r in ch.summary.collect()] == [(1, 2, 1)]
    assert {(r.team_id, r.user_id) for r in ch.model.team_members.collect()} == {(2, 3), (3, 4)}


def test_null_keys_spread_after_chained_joins(spark, m):
    from upkeep.operators.views import left_join, spread_column

    rows = spark.range(1000).selectExpr("cast(null as bigint) as team_id", "id as seq", "cast(null as bigint) as user_id")
    joined = left_join(rows, m.teams.selectExpr("id as team_id", "name"), "team_id")
    assert spread_column(joined) == "seq"
    assert left_join(joined, m.users.selectExpr("id as user_id", "email"), "user_id").count() == 1000


def test_no_orphans_after_any_delete(spark, m):
    from upkeep.operators.quality import check_foreign_keys, check_required, check_unique

    assert check_foreign_keys(m).count() == 0
    # The seed holds one user without a name; deletes must add nothing to that.
    required = {tuple(r) for r in check_required(m).collect()}
    for job, key in ((C.delete_users, 2), (C.delete_teams, 1), (C.delete_equipment, 3),
                     (C.delete_requests, 2), (C.delete_departments, 1)):
        after = job(m, spark.createDataFrame([(key,)], "id bigint")).model
        assert check_foreign_keys(after).count() == 0, job.__name__
        assert {tuple(r) for r in check_required(after).collect()} <= required, job.__name__
        assert check_unique(after).count() == 0, job.__name__


def test_inserts_keep_the_tables_valid(spark, m):
    from upkeep.operators.quality import integrity_audit

    intake = frame(spark, "request_intake", [
        (1, 1, "Fix press", None, None, 2, None, None, None, None, RECEIVED),
        (2, 5, "Fix laptop", "d", "preventive", 3, None, 4, None, "high", RECEIVED)])
    after = C.create_requests(m, intake).model
    api = calls(spark, [
        (3, "POST", "/equipment", None, '{"name": "Drill", "serial_number": "SN-9", "team_id": 2}'),
        (4, "POST", "/teams", None, '{"name": "Welders", "memberIds": [1, 2]}'),
        (5, "POST", "/requests/:id/notes", 5, '{"note": "New note"}'),
        (6, "POST", "/auth/register", None, '{"name": "Nia", "email": "nia@x.test", "password_hash": "h"}'),
        (7, "POST", "/departments", None, '{"name": "Yard"}')])
    for job in (C.create_equipment, C.create_teams, C.add_notes, C.create_departments):
        after = job(after, api).model
    after = C.register_users(after, api, "https://img.test/a?n=").model
    assert {(r.table_name, r.row_id, r.rule) for r in integrity_audit(after).collect()} == {("users", 5, "required")}
    assert after.requests.count() == 6 and after.teams.count() == 4 and after.team_members.count() == 5


def test_scrap_cascade_agrees_with_move_stage(spark):
    folder = data_dir("odd")
    model = Model.load(spark, folder)
    moves = read_feed(spark, folder, "stage_moves")
    cascade = C.scrap_cascade(model, moves).summary.collect()
    moved = C.move_stage(model, moves)
    before = {r.id for r in model.equipment.collect()}
    notes_added = moved.model.request_notes.count() - model.request_notes.count()
    # Every scrap move adds a note; the summary counts only moves whose asset exists.
    assets_of = {r.id: r.equipment_id for r in model.requests.collect()}
    orphan_moves = {r.seq for r in moves.where(F.col("stage") == "scrap").collect()
                    if r.request_id in assets_of and assets_of[r.request_id] not in before}
    assert sum(r.notes_added for r in cascade) == notes_added - len(orphan_moves)
    scrapped_ids = {r.equipment_id for r in cascade}
    assert scrapped_ids <= before
    after = {r.id: r.status for r in moved.model.equipment.collect()}
    assert all(after[i] == "scrapped" for i in scrapped_ids)
    flagged = {r.request_id for r in moved.summary.collect() if r.asset_scrapped}
    assert {assets_of[i] for i in flagged} == scrapped_ids
