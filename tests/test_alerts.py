"""Alerts for overdue requests: the same however the moves are cut into batches, once each, also across a stop."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests.conftest import canonical_rows, data_dir, duckdb_rows
from tests.seed import T0, frame
from tests.test_streaming import drop_into, forget_last_batch, split_feed
from upkeep.clock import NOW
from upkeep.model import Model
from upkeep.plans.streams import OVERDUE_ALERTS_SQL
from upkeep.streaming import alerts

HOUR = dt.timedelta(hours=1)


def run(spark, requests, source, out):
    alerts.stream_overdue_alerts(spark, f"{source}/*", requests, out, f"{out}/checkpoint", files_per_trigger=1).awaitTermination()


def test_cut_stream_with_a_stop_gives_the_same_alerts(spark):
    folder = data_dir("odd")
    requests = Model.load(spark, folder).requests
    source, chunks = split_feed(spark, folder, "stage_moves", 4)
    out = tempfile.mkdtemp(prefix="alerts-", dir="/tmp")
    for i, chunk in enumerate(chunks):
        drop_into(chunk, source, i)
        if i == 1:
            run(spark, requests, source, out)
            forget_last_batch(f"{out}/checkpoint")
    run(spark, requests, source, out)
    got = alerts.overdue_alerts(spark, out, requests, NOW)
    assert canonical_rows(got.collect()) == canonical_rows(duckdb_rows(OVERDUE_ALERTS_SQL, folder)[1])


@pytest.mark.parametrize("cut", [0, 1, 2, 3, 4, 5, 6])
def test_moments_of_alerts(spark, cut):
    """Made-up requests, all due on the day of T0, so late from the next midnight on."""
    due, late = T0.date(), dt.datetime.combine(T0.date() + dt.timedelta(days=1), dt.time())
    stored = {1: "new", 2: "repaired", 3: "new", 4: "repaired", 5: None, 6: "new", 7: "done", 8: "scrap"}
    requests = frame(spark, "requests", [(i, "Made up", None, "corrective", 1, 1, 7, stage, "low", None if i == 6 else due, None, None, None, T0, T0)
                                         for i, stage in stored.items()])
    moves = [(1, 3, None, "repaired", None, late - HOUR), (2, 2, None, "new", None, late + HOUR), (3, 4, None, "new", None, late + 2 * HOUR),
             # Request 4 is reopened and closed at one moment; request 8 gets a move that an earlier one overrules.
             (4, 4, None, "repaired", None, late + 2 * HOUR), (9, 8, None, "repaired", None, late + 3 * HOUR), (8, 8, None, "new", None, late + 4 * HOUR)]
    source, out = (tempfile.mkdtemp(prefix="alerts-", dir="/tmp") for _ in range(2))
    for i, part in enumerate((moves[:cut], moves[cut:])):
        if part:
            drop_into(frame(spark, "stage_moves", part), source, i)
    run(spark, requests, source, out)
    found = {r.request_id: (r.alerted_at, r.stage, r.assigned_to) for r in alerts.overdue_alerts(spark, out, requests, late + 9 * HOUR).collect()}
    assert found == {1: (late, "new", 7), 2: (late + HOUR, "new", 7), 7: (late, "done", 7)}
    assert alerts.overdue_alerts(spark, out, requests, late - HOUR).count() == 0
