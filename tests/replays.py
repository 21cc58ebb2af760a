"""One-row-at-a-time models of the change jobs, used as brute-force answers in tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

PATCH_FIELDS = ("subject", "description", "type", "equipment_id", "team_id", "assigned_to",
                "scheduled_date", "duration", "priority", "stage")
PATCH_COLUMNS = ["subject", "description", "type", "equipment_id", "team_id", "assigned_to", "scheduled_date",
                 "duration", "priority", "stage", "completed_date", "updated_at"]

_ENUMS = {"type": {"corrective", "preventive"}, "priority": {"low", "medium", "high", "critical"},
          "stage": {"new", "in_progress", "repaired", "scrap"}}


def _convert(field, v):
    """(ok, value) for one patch value, following the column's type."""
    if v is None:
        return True, None
    if field in ("equipment_id", "team_id", "assigned_to"):
        if isinstance(v, bool) or isinstance(v, float):
            return False, None
        if isinstance(v, int):
            return True, v
        if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
            return True, int(v)
        return False, None
    if field == "scheduled_date":
        if isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            try:
                return True, dt.date.fromisoformat(v)
            except ValueError:
                return False, None
        return False, None
    if field == "duration":
        if isinstance(v, bool):
            return False, None
        try:
            q = decimal.Decimal(str(v).strip()).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
        except (decimal.InvalidOperation, ValueError):
            return False, None
        return (abs(q) < 1000), (q if abs(q) < 1000 else None)
    text = v if isinstance(v, str) else json.dumps(v)
    if field in _ENUMS:
        return text in _ENUMS[field], text
    return True, text


def replay_patches(requests: dict, status: dict, calls: list[dict]):
    """Apply PUT calls one at a time in seq order.

    Returns (current rows by id, ids touched, assets scrapped, notes added).
    """
    current = {k: dict(v) for k, v in requests.items()}
    touched, scrapped, notes = set(), set(), 0
    for c in sorted(calls, key=lambda r: r["seq"]):
        try:
            body = json.loads(c["body"]) if c["body"] is not None else None
        except json.JSONDecodeError:
            body = None
        if not isinstance(body, dict):
            continue
        rid = c["path_id"]
        if rid not in requests:
            continue
        ok_all, typed = True, {}
        for f in PATCH_FIELDS:
            if f in body:
                ok, val = _convert(f, body[f])
                ok_all &= ok
                typed[f] = val
        target = typed.get("equipment_id")
        if ("equipment_id" in body and target is not None and target != requests[rid]["equipment_id"]
                and status.get(target) == "scrapped"):
            continue
        if not ok_all:
            continue
        row = current[rid]
        prev_stage, prev_asset = row["stage"], row["equipment_id"]
        row.update(typed)
        if "stage" in typed and typed["stage"] == "repaired" and prev_stage != "repaired":
            row["completed_date"] = c["received_at"].date()
        if "stage" in typed and typed["stage"] == "scrap" and prev_stage != "scrap":
            notes += 1
            if prev_asset in status:
                scrapped.add(prev_asset)
        row["updated_at"] = c["received_at"]
        touched.add(rid)
    return current, touched, scrapped, notes
