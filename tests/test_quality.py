"""Integrity checks on the hand-built model with one planted violation of each kind."""

from __future__ import annotations

import datetime as dt

from tests.seed import seed_model, seed_rows
from upkeep.operators import quality as Q

T = dt.datetime(2024, 12, 1, 9, 0, 0)


def planted(spark):
    rows = seed_rows()
    users = rows["users"]
    # A second user with user 2's e-mail, an invalid role and a name over 100 characters (made up).
    users.append((6, "x" * 101, "ivo@example.test", "hash-6", "Technician", None, T, T))
    rows["team_members"].append((4, 1, 2, T))          # repeats the pair (team 1, user 2)
    rows["team_members"].append((5, 9, 3, T))          # unknown team 9
    eq = list(rows["equipment"][0])
    eq[0], eq[2], eq[9] = 6, "SN-2", dt.date(2020, 1, 1)  # serial taken by asset 2, warranty before purchase
    rows["equipment"].append(tuple(eq))
    rows["request_notes"].append((3, 99, 2, "orphan", T))  # unknown request 99
    return seed_model(spark, rows)


def test_each_planted_violation_is_found_once(spark):
    m = planted(spark)
    audit = sorted((r.table_name, r.row_id, r.column_name, r.rule) for r in Q.integrity_audit(m).collect())
    assert audit == sorted([
        ("users", 5, "name", "required"),
        ("users", 6, "role", "domain"),
        ("users", 6, "name", "length"),
        ("users", 2, "email", "unique"), ("users", 6, "email", "unique"),
        ("team_members", 1, "team_id,user_id", "unique"), ("team_members", 4, "team_id,user_id", "unique"),
        ("team_members", 5, "team_id", "foreign_key"),
        ("equipment", 2, "serial_number", "unique"), ("equipment", 6, "serial_number", "unique"),
        ("request_notes", 3, "request_id", "foreign_key"),
    ])
    bounds = sorted((r.table_name, r.row_id, r.column_name, r.rule) for r in Q.check_bounds(m).collect())
    assert bounds == [("equipment", 6, "warranty_expiry", "date_order"), ("users", 6, "name", "length")]
    copies = {(r.table_name, r.row_id, r.key_name): r.copies for r in Q.check_unique(m).collect()}
    assert copies[("users", 6, "email")] == 2 and copies[("team_members", 4, "team_id,user_id")] == 2
    missing = {(r.table_name, r.row_id): r.missing_id for r in Q.check_foreign_keys(m).collect()}
    assert missing == {("team_members", 5): 9, ("request_notes", 3): 99}
