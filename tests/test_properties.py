"""Random small batches: set-based jobs equal a one-row-at-a-time model, and nothing is lost."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.replays import PATCH_COLUMNS, replay_patches
from tests.seed import frame, seed_model, seed_rows
from upkeep.operators import changes as C
from upkeep.operators.quality import assign_ids
from upkeep.schema import column_names

BASE = dt.datetime(2025, 1, 2, 8, 0, 0)
STAGE_VALUES = ["new", "in_progress", "repaired", "scrap", "Repaired", "done", None, ""]

moves_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(STAGE_VALUES), st.booleans(), st.integers(0, 3)),
    min_size=1, max_size=25)


def replay_moves(moves):
    """One move at a time over the seed's requests."""
    requests = {r[0]: {"equipment_id": r[4], "completed_date": r[10]} for r in seed_rows()["requests"]}
    assets = {r[0] for r in seed_rows()["equipment"]}
    state, scrapped = {}, set()
    for seq, (rid, stage, has_ts, repeat) in enumerate(moves, start=1):
        if stage not in ("new", "in_progress", "repaired", "scrap") or rid not in requests:
            continue
        received = BASE + dt.timedelta(hours=seq)
        ts = BASE - dt.timedelta(days=seq) if has_ts else None
        s = state.setdefault(rid, {"completed": requests[rid]["completed_date"], "moves": 0, "notes": 0})
        s["stage"], s["moves"] = stage, s["moves"] + 1
        if stage == "repaired":
            s["completed"] = (ts or received).date()
        if stage == "scrap":
            s["notes"] += 1
            if requests[rid]["equipment_id"] in assets:
                scrapped.add(requests[rid]["equipment_id"])
    return {rid: (s["stage"], s["completed"], s["moves"], s["notes"], requests[rid]["equipment_id"] in scrapped)
            for rid, s in state.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(moves=moves_strategy)
def test_move_stage_equals_replay(spark, moves):
    m = seed_model(spark)
    rows = []
    for seq, (rid, stage, has_ts, repeat) in enumerate(moves, start=1):
        row = (seq, rid, 2, stage, BASE - dt.timedelta(days=seq) if has_ts else None, BASE + dt.timedelta(hours=seq))
        rows += [row] * (1 + (repeat == 3))
    ch = C.move_stage(m, frame(spark, "stage_moves", rows))
    got = {r.request_id: (r.stage, r.completed_date, r.accepted_moves, r.scrap_notes, r.asset_scrapped)
           for r in ch.summary.collect()}
    assert got == replay_moves(moves)
    accepted = sum(v[2] for v in got.values())
    assert accepted + ch.rejects.count() == len(moves)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seqs=st.sets(st.integers(-10 ** 15, 10 ** 15), min_size=1, max_size=300), parts=st.integers(1, 9))
def test_assign_ids_are_dense_in_seq_order(spark, seqs, parts):
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint").repartition(parts)
    got = {r.seq: r.id for r in assign_ids(df, 7).collect()}
    assert got == {s: 7 + k for k, s in enumerate(sorted(seqs))}



# Patch bodies drawn from a small vocabulary of keys and values, including
# explicit nulls, ids sent as text, bad dates and invalid enum values.
FIELD_VALUES = {
    "stage": ["new", "in_progress", "repaired", "scrap", None, "done"],
    "equipment_id": [1, 2, "3", 5, None, "x"],
    "priority": ["low", "critical", None, "urgent"],
    "subject": ["Patched", "", None],
    "duration": [1.5, "2", None, 1000],
    "scheduled_date": ["2025-02-01", None, "01/02/2025"],
}

body_strategy = st.dictionaries(st.sampled_from(sorted(FIELD_VALUES)), st.none(), max_size=3).flatmap(
    lambda keys: st.fixed_dictionaries({k: st.sampled_from(FIELD_VALUES[k]) for k in keys}))

patch_strategy = st.lists(st.tuples(st.integers(1, 5), st.one_of(body_strategy, st.just("{broken"))),
                          min_size=1, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(patches=patch_strategy)
def test_patch_requests_equals_replay(spark, patches):
    rows = seed_rows()
    m = seed_model(spark, rows)
    calls = [{"seq": seq, "method": "PUT", "route": "/requests/:id", "path_id": rid, "path_user_id": None,
              "actor_id": 1, "body": body if isinstance(body, str) else json.dumps(body),
              "received_at": BASE + dt.timedelta(hours=seq)} for seq, (rid, body) in enumerate(patches, start=1)]
    api = frame(spark, "api_calls", [tuple(c.values()) for c in calls])
    requests = {r[0]: dict(zip(column_names("requests"), r)) for r in rows["requests"]}
    for r in requests.values():
        if r["duration"] is not None:
            r["duration"] = decimal.Decimal(str(r["duration"])).quantize(decimal.Decimal("0.01"))
    status = {r[0]: r[11] for r in rows["equipment"]}
    current, touched, scrapped, notes = replay_patches(requests, status, calls)
    ch = C.patch_requests(m, api)
    got = {r.id: tuple(r[c] for c in PATCH_COLUMNS) for r in ch.summary.collect()}
    assert got == {k: tuple(current[k][c] for c in PATCH_COLUMNS) for k in touched}
    assert ch.model.request_notes.count() == len(rows["request_notes"]) + notes
