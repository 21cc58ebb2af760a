"""Cleaned snapshots and merged accounts: plain row-by-row models on the shared tables, and small cases built here."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.seed import T0, seed_model, seed_rows
from upkeep.model import Model
from upkeep.operators import cleaning, quality
from upkeep.schema import COLUMNS, ENUMS, FOREIGN_KEYS, MAX_LENGTH, REQUIRED, TABLES, UNIQUE


def rows_by_id(m: Model, table: str) -> dict[int, dict]:
    return {r.id: r.asDict() for r in m.table(table).collect()}


def plain_clean(tables: dict[str, dict[int, dict]]) -> dict[tuple, tuple]:
    """Remove rows from `tables` one at a time; returns what happened to each row."""
    done = {}

    def remove(table, row_id, reason):
        tables[table].pop(row_id)
        done[table, row_id] = ("removed", reason, 0)

    for table, rows in tables.items():
        for row_id, row in list(rows.items()):
            enums = {c: v for (t, c), v in ENUMS.items() if t == table}
            if any(row[c] is None for c in REQUIRED.get(table, ())):
                remove(table, row_id, "required")
            elif any(len(row[c] or "") > n for (t, c), n in MAX_LENGTH.items() if t == table and c not in enums):
                remove(table, row_id, "length")
            elif any(row[c] is not None and row[c] not in v for c, v in enums.items()):
                remove(table, row_id, "domain")
        for key in UNIQUE.get(table, ()):
            seen = set()
            for row_id in sorted(rows):
                value = tuple(rows[row_id][c] for c in key)
                if None not in value and value in seen:
                    remove(table, row_id, "unique")
                seen.add(value)
    changed = True
    while changed:
        changed = False
        for fk in FOREIGN_KEYS:
            if fk.on_delete == "cascade":
                orphans = [i for i, r in tables[fk.table].items() if r[fk.column] not in tables[fk.parent]]
                for row_id in orphans:
                    remove(fk.table, row_id, "reference")
                    changed = True
    for fk in FOREIGN_KEYS:
        if fk.on_delete == "set_null":
            for row_id, row in tables[fk.table].items():
                if row[fk.column] is not None and row[fk.column] not in tables[fk.parent]:
                    row[fk.column] = None
                    done[fk.table, row_id] = ("cleared", "reference", done.get((fk.table, row_id), (0, 0, 0))[2] + 1)
    return done


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cleaning_equals_removing_rows_one_at_a_time(spark, scale):
    m = Model.load(spark, data_dir(scale))
    tables = {t: rows_by_id(m, t) for t in TABLES}
    everything = {(t, i): dict(r) for t, rows in tables.items() for i, r in rows.items()}
    want = plain_clean(tables)
    change = cleaning.clean_snapshot(m)
    got = {(r.table_name, r.row_id): (r.action, r.reason, r.cleared_columns) for r in change.summary.collect()}
    assert got == want
    for t in TABLES:
        assert rows_by_id(change.model, t) == tables[t], t
    kept_apart = change.rejects.collect()
    assert {(r.table_name, r.row_id): r.reason for r in kept_apart} == {k: v[1] for k, v in want.items() if v[0] == "removed"}
    assert all(f'"id":{r.row_id}' in r.row and all(f'"{c}":' in r.row for c, _ in COLUMNS[r.table_name]) for r in kept_apart)
    assert len(everything) == sum(len(rows) for rows in tables.values()) + len(kept_apart)


def test_a_clean_snapshot_has_no_violations_and_stays_as_it_is(spark):
    clean = cleaning.clean_snapshot(Model.load(spark, data_dir("sf0.001"))).model
    assert quality.integrity_audit(clean).count() == 0
    again = cleaning.clean_snapshot(clean)
    assert again.summary.count() == 0 and again.rejects.count() == 0
    assert rows_by_id(again.model, "requests") == rows_by_id(clean, "requests")


def test_a_removed_asset_takes_its_requests_and_their_notes(spark):
    rows = seed_rows()
    asset = list(rows["equipment"][3])
    asset[3] = "boat"
    rows["equipment"][3] = tuple(asset)
    got = {(r.table_name, r.row_id): r.reason for r in cleaning.clean_snapshot(seed_model(spark, rows)).summary.collect() if r.action == "removed"}
    assert got["equipment", 4] == "domain" and got["requests", 3] == "reference" and got["request_notes", 2] == "reference"


# --- accounts --------------------------------------------------------------------------

def test_merging_accounts_rewrites_every_reference(spark):
    rows = seed_rows()
    # Made-up accounts: 6 and 7 repeat the addresses of 2 and of each other; blank and missing addresses match nothing.
    rows["users"] += [(6, "Ivo K.", " IVO@example.test\t", "hash-6", "user", None, T0, T0), (7, "Ivo", "ivo@EXAMPLE.test", "hash-7", "user", None, T0, T0),
                      (8, "Nobody", "  ", "hash-8", "user", None, T0, T0), (9, "No one", "", "hash-9", "user", None, T0, T0), (10, "None", None, "hash-10", "user", None, T0, T0)]
    rows["team_members"] += [(4, 1, 6, T0), (5, 2, 7, T0), (6, 2, 6, T0), (7, 3, 4, T0), (8, 3, 2, T0), (9, 3, 2, T0)]
    rows["request_notes"] += [(3, 1, 7, "On it", T0), (4, 1, None, "No author", T0)]
    change = cleaning.merge_users(seed_model(spark, rows))
    assert sorted(map(tuple, change.summary.collect())) == [(6, 2, 2), (7, 2, 2)]
    # The merged person keeps the first membership of each team; others keep their repeated ones.
    assert [(r.id, r.team_id, r.user_id) for r in change.model.team_members.orderBy("id").collect()] == [
        (1, 1, 2), (2, 2, 3), (3, 3, 4), (5, 2, 2), (7, 3, 4), (8, 3, 2)]
    assert rows_by_id(change.model, "request_notes")[3]["user_id"] == 2
    assert set(rows_by_id(change.model, "users")) == {1, 2, 3, 4, 5, 8, 9, 10}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_reference_to_a_merged_account_is_left(spark, scale):
    m = Model.load(spark, data_dir(scale))
    change = cleaning.merge_users(m)
    into = {r.user_id: r.merged_into for r in change.summary.collect()}
    assert into
    for fk in cleaning.USER_REFERENCES:
        before, after = rows_by_id(m, fk.table), rows_by_id(change.model, fk.table)
        assert all(after[i][fk.column] == into.get(before[i][fk.column], before[i][fk.column]) for i in after)
        if fk.table != "team_members":
            assert before.keys() == after.keys()
    pairs = [(r["team_id"], r["user_id"]) for r in rows_by_id(change.model, "team_members").values() if r["user_id"] in into.values()]
    assert len(pairs) == len(set(pairs))


def test_cleaning_shuffles_no_whole_table_for_few_broken_rows(spark, monkeypatch):
    from upkeep import session

    m = Model.load(spark, data_dir("sf0.001"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = cleaning.clean_snapshot(m)
        for t in TABLES:
            assert "hashpartitioning" not in few.model.table(t)._jdf.queryExecution().executedPlan().toString(), t
        monkeypatch.setattr(session, "SMALL_ROWS", 0)
        many = cleaning.clean_snapshot(m)
        pairs = [(few.summary, many.summary), (few.rejects, many.rejects), *[(few.model.table(t), many.model.table(t)) for t in TABLES]]
        for a, b in pairs:
            assert a.exceptAll(b).isEmpty() and a.count() == b.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
