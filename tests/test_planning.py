"""Balanced assignments and planned check-ups against models that take one request or asset at a time."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tests.conftest import data_dir
from tests.seed import T0, frame, seed_model
from upkeep.clock import AS_OF, NOW
from upkeep.model import Model
from upkeep.operators import planning


def one_at_a_time(m: Model) -> list[tuple]:
    users = {r.id: r.role for r in m.users.select("id", "role").collect()}
    teams = {r.id for r in m.teams.select("id").collect()}
    members: dict = {}
    for r in m.team_members.collect():
        if r.team_id in teams and users.get(r.user_id) in planning.ASSIGNABLE_ROLES:
            members.setdefault(r.team_id, set()).add(r.user_id)
    open_requests = [r for r in m.requests.collect() if r.stage not in (None, "repaired", "scrap")]
    start = Counter(r.assigned_to for r in open_requests if r.assigned_to in users)
    loads = {team: {u: start[u] for u in people} for team, people in members.items()}
    out = []
    for r in sorted(open_requests, key=lambda r: (r.created_at, r.id)):
        if r.assigned_to not in users:
            team = loads.get(r.team_id)
            user = min(team, key=lambda u: (team[u], u)) if team else None
            if team:
                team[user] += 1
            out.append((r.id, r.team_id, user, team[user] if team else None))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_assignments_equal_giving_out_one_request_at_a_time(spark, scale):
    m = Model.load(spark, data_dir(scale))
    change = planning.balance_assignments(m)
    rows = sorted(map(tuple, change.summary.collect()))
    assert rows == one_at_a_time(m)
    given = {r[0]: r[2] for r in rows if r[2] is not None}
    stored = {r.id: r.assigned_to for r in m.requests.collect()}
    assert {r.id: r.assigned_to for r in change.model.requests.collect()} == stored | given


def test_one_huge_team_and_a_team_of_one(spark, monkeypatch):
    monkeypatch.setattr(planning, "RUN", 7)
    chance = random.Random(3)
    seed = seed_model(spark)
    # Made-up people and requests: uneven starting loads, many requests of the same moment.
    users = frame(spark, "users", [(i, f"U{i}", f"u{i}@example.test", "hash", chance.choice(["technician", "user", "admin"]), None, T0, T0) for i in range(1, 60)]
                  + [(99, "Solo", "solo@example.test", "hash", "technician", None, T0, T0)])
    members = frame(spark, "team_members", [(i, 1, i, T0) for i in range(1, 60)] + [(100, 2, 99, T0)])
    requests = []
    for i in range(1, 2_000):
        team = 1 if i % 10 else 2
        assignee = chance.choice([None, None, 777, min(chance.randint(1, 59), chance.randint(1, 59))])
        created = T0 + dt.timedelta(hours=chance.randint(0, 20))
        requests.append((i, "Made up", None, "corrective", 1, team, assignee, "new", "low", None, None, None, None, created, created))
    m = seed.with_tables(users=users, team_members=members, requests=frame(spark, "requests", requests))
    assert sorted(map(tuple, planning.balance_assignments(m).summary.collect())) == one_at_a_time(m)


def asset_by_asset(m: Model) -> list[tuple]:
    day = dt.timedelta(days=1)
    users, teams = ({r.id for r in t.select("id").collect()} for t in (m.users, m.teams))
    people = {(r.team_id, r.user_id) for r in m.team_members.collect() if r.team_id in teams and r.user_id in users}
    size = Counter(team for team, _ in people)
    requests = m.requests.collect()
    still_open = [r for r in requests if r.stage not in (None, "repaired", "scrap")]
    booked = Counter((r.team_id, r.scheduled_date) for r in still_open)
    planned = {r.equipment_id for r in still_open if r.type == "preventive"}
    done: dict = {}
    for r in requests:
        if r.type == "preventive" and r.stage == "repaired" and r.completed_date:
            done[r.equipment_id] = max(done.get(r.equipment_id, r.completed_date), r.completed_date)
    due = [(max(done.get(e.id, e.created_at.date()) + 180 * day, AS_OF + day), e.id, e)
           for e in m.equipment.collect() if e.status != "scrapped" and e.id not in planned]
    out = []
    for date, _, e in sorted(due, key=lambda d: d[:2]):
        at = date if size[e.team_id] else None
        while at and booked[e.team_id, at] >= size[e.team_id]:
            at += day
        booked[e.team_id, at] += 1
        out.append((e.id, e.team_id, date, at, e.default_technician_id))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_ups_equal_planning_asset_by_asset(spark, scale):
    m = Model.load(spark, data_dir(scale))
    change = planning.plan_preventive(m, AS_OF, NOW)
    rows = sorted(map(tuple, change.summary.collect()))
    assert rows == asset_by_asset(m)
    before = m.requests.count()
    new = change.model.requests.subtract(m.requests).collect()
    assert change.model.requests.count() == before + len(rows) and len({r.id for r in new}) == len(rows)
    assert sorted((r.equipment_id, r.team_id, r.scheduled_date, r.assigned_to) for r in new) == sorted((a, b, d, e) for a, b, _, d, e in rows)
    # Every asset now has its check-up, so planning again adds none.
    assert planning.plan_preventive(change.model, AS_OF, NOW).summary.count() == 0


def test_small_teams_with_full_days(spark):
    chance = random.Random(5)
    seed = seed_model(spark)
    # Made-up assets and requests: teams of one and three people, with days that are full or over-full.
    members = frame(spark, "team_members", [(1, 1, 1, T0), (2, 1, 1, T0), (3, 2, 1, T0), (4, 2, 2, T0), (5, 2, 3, T0), (6, 3, 777, T0)])
    equipment = [(i, "Made up", None, "machine", 1, None, chance.choice([1, 2, 2, 2, 3, 99, None]), 2, None, None, None, chance.choice(["active", None, "scrapped"]), None,
                  dt.datetime(2025, 1, 1) + dt.timedelta(days=chance.randint(0, 150)), T0) for i in range(1, 400)]
    requests = [(i, "Made up", None, "corrective", 1, chance.choice([1, 2]), None, chance.choice(["new", "repaired"]), "low",
                 AS_OF + dt.timedelta(days=chance.choice([0, 1, 2, 9, 9, 9, 9, 10, 10, 10, 11, 40, chance.randint(0, 300)])), None, None, None, T0, T0) for i in range(1, 150)]
    m = seed.with_tables(team_members=members, equipment=frame(spark, "equipment", equipment), requests=frame(spark, "requests", requests))
    assert sorted(map(tuple, planning.plan_preventive(m, AS_OF, NOW).summary.collect())) == asset_by_asset(m)


def test_nothing_to_plan(spark):
    m = seed_model(spark)
    assert planning.plan_preventive(m.with_tables(equipment=m.equipment.where("false")), AS_OF, NOW).summary.count() == 0
