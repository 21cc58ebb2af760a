"""Results do not depend on the session time zone: all times are wall-clock (timestamp_ntz)."""

from __future__ import annotations

import pytest

from tests.conftest import canonical_rows, data_dir
from upkeep.plans import enrich, reports, streams, views

JOBS = [enrich.activity_feed, enrich.equipment_warranty, reports.kanban_lanes, reports.dashboard,
        views.calendar_month, enrich.calendar_labels, streams.overdue_alerts]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_a_daylight_saving_zone(spark, job):
    folder = data_dir("odd")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = canonical_rows(job(spark, folder).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert canonical_rows(job(spark, folder).collect()) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
