"""The register job against a line-by-line model, and the law that a second run changes nothing."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import data_dir
from upkeep.clock import NOW
from upkeep.model import Model, read_table
from upkeep.operators import register
from upkeep.schema import CATEGORIES, STATUSES


def line_by_line(m: Model, lines: list) -> tuple[list[tuple], dict[int, dict]]:
    def holders(table, key):
        found: dict = {}
        for r in table.collect():
            if r[key] is not None:
                found.setdefault(r[key], []).append(r.id)
        return found

    keys = {"serial_number": holders(m.equipment, "serial_number"), "department": holders(m.departments, "name"),
            "team": holders(m.teams, "name"), "technician_email": holders(m.users, "email")}
    assets = {r.id: r.asDict() for r in m.equipment.collect()}
    next_id, used, out = max(assets) + 1, set(), []
    for r in sorted(lines, key=lambda r: r.line):
        found = [keys[c].get(r[c], []) for c in keys]
        reason = None
        if not r.name or not r.serial_number:
            reason = "missing"
        elif r.category not in (None, *CATEGORIES) or r.status not in (None, *STATUSES) or max(len(r.name), len(r.serial_number)) > 100 or len(r.location or "") > 255:
            reason = "invalid"
        elif any(len(ids) > 1 for ids in found):
            reason = "ambiguous"
        elif r.serial_number in used:
            reason = "repeated"
        if reason:
            out.append((r.line, "rejected", reason, None, None, None, None))
            continue
        used.add(r.serial_number)
        asset, department, team, technician = (ids[0] if ids else None for ids in found)
        values = {c: r[c] for c in ("name", "serial_number", "category", "purchase_date", "warranty_expiry", "location", "status")}
        values |= {"department_id": department, "team_id": team, "default_technician_id": technician}
        if asset is None:
            action, asset, next_id = "inserted", next_id, next_id + 1
            assets[asset] = {"id": asset, "assigned_to": None, "notes": None, "created_at": NOW, "updated_at": NOW}
        else:
            action = "unchanged" if all(assets[asset][c] == v for c, v in values.items()) else "updated"
            assets[asset] |= {"updated_at": NOW} if action == "updated" else {}
        assets[asset] |= values
        out.append((r.line, action, None, asset, department, team, technician))
    return out, assets


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_register_equals_taking_one_line_at_a_time(spark, scale):
    m = Model.load(spark, data_dir(scale))
    lines = read_table(spark, data_dir(scale), "asset_register")
    want, assets = line_by_line(m, lines.collect())
    assert len(Counter(r[1] for r in want)) >= 3 and len(Counter(r[2] for r in want)) == 5
    change = register.sync_asset_register(m, lines, NOW)
    assert sorted(map(tuple, change.summary.collect())) == want
    assert {r.id: r.asDict() for r in change.model.equipment.collect()} == assets
    assert {(r.line, r.reason) for r in change.rejects.collect()} == {(r[0], r[2]) for r in want if r[2]}
    again = register.sync_asset_register(change.model, lines, NOW)
    assert {r.action for r in again.summary.collect()} == {"rejected", "unchanged"}
    assert again.summary.where("reason is not null").count() == change.rejects.count()
