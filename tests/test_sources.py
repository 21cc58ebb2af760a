"""Sources and sinks: exact round trips across formats, partitioned writes and JSON lines."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from tests.conftest import canonical_rows, data_dir
from upkeep.model import Model
from upkeep.schema import SCHEMAS, TABLES
from upkeep.sources import files, payloads


def test_parquet_json_csv_give_identical_rows(spark):
    folder = data_dir("odd")
    m = Model.load(spark, folder)
    for fmt in ("json", "csv"):
        target = tempfile.mkdtemp(prefix=f"model-{fmt}-", dir="/tmp")
        files.write_model(m, target, fmt)
        back = files.load_tables(spark, target, fmt)
        for t in TABLES:
            assert back.table(t).schema == SCHEMAS[t], (fmt, t)
            assert canonical_rows(back.table(t).collect()) == canonical_rows(m.table(t).collect()), (fmt, t)


def test_loaded_summary_counts(spark):
    m = Model.load(spark, data_dir("odd"))
    got = {r.table_name: (r.row_count, r.column_count) for r in files.loaded_summary(m).collect()}
    assert got["requests"][1] == 15 and got["users"][1] == 8 and got["departments"] == (14, 3)


def test_partitioned_requests_read_back_exactly(spark):
    m = Model.load(spark, data_dir("odd"))
    target = tempfile.mkdtemp(prefix="by-month-", dir="/tmp") + "/requests"
    files.write_requests_by_month(m.requests, target)
    back = files.read_requests_by_month(spark, target)
    assert canonical_rows(back.drop(files.MONTH_COLUMN).collect()) == canonical_rows(m.requests.collect())
    months = back.where(F.col("scheduled_date").isNull()).select(files.MONTH_COLUMN).distinct().collect()
    assert [r[0] for r in months] == [None]
    bad = back.where(F.col(files.MONTH_COLUMN) != F.date_format("scheduled_date", "yyyy-MM")).count()
    assert bad == 0


def test_json_lines_keep_every_key(spark):
    # Rows made up for the test, with NULLs and non-ASCII text.
    df = spark.createDataFrame(
        [(1, "Zoë", None, dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 3, 4, 5), True)],
        "id bigint, subject string, team_name string, scheduled_date date, created_at timestamp_ntz, "
        "is_overdue boolean").withColumn("duration", F.lit("2.5").cast("decimal(5,2)"))
    out = files.export_json_lines(df, tempfile.mkdtemp(prefix="json-", dir="/tmp") + "/board")
    row = out.first()
    obj = json.loads(row.line)
    assert row.id == 1
    assert obj == {"id": 1, "subject": "Zoë", "team_name": None, "scheduled_date": "2025-01-02",
                   "created_at": "2025-01-02T03:04:05.000000", "is_overdue": True, "duration": 2.5}
    assert '"duration":2.50' in row.line


def test_ingest_payloads(spark):
    # Call bodies made up for the test, some deliberately truncated.
    rows = [(1, "PUT", "/requests/:id", '{"b": null, "a": 1, "B": "x"}'), (2, "POST", "/teams", '{"name"'),
            (3, "POST", "/teams", None), (4, "DELETE", "/teams/:id", None), (1, "PUT", "/requests/:id",
                                                                             '{"b": null, "a": 1, "B": "x"}'),
            (5, "PUT", "/users/:id", "[1]")]
    df = spark.createDataFrame(rows, "seq bigint, method string, route string, body string")
    got = {r.seq: (r.ok, r.error, r.set_fields, r.null_fields) for r in payloads.ingest_payloads(df).collect()}
    assert got == {1: (True, None, ["B", "a", "b"], ["b"]), 2: (False, "malformed", [], []),
                   3: (False, "malformed", [], []), 5: (False, "malformed", [], [])}


def test_resolve_natural_keys(spark):
    teams = spark.createDataFrame([(1, "Crew"), (2, "Crew"), (3, "Solo")], "id bigint, name string")
    # Addresses made up for the test.
    users = spark.createDataFrame([(1, "a@x.test"), (2, "A@x.test"), (3, "b@x.test"), (4, "b@x.test")],
                                  "id bigint, email string")
    batch = spark.createDataFrame(
        [(1, "Solo", "a@x.test"), (2, "Crew", "a@x.test"), (3, "Solo", "b@x.test"), (4, "solo", "a@x.test"),
         (5, None, "A@x.test"), (6, "Crew", "zz@x.test")], "load_id bigint, team_name string, email string")
    got = {r.load_id: (r.team_id, r.user_id, r.status)
           for r in payloads.resolve_natural_keys(batch, teams, users).collect()}
    assert got == {1: (3, 1, "ok"), 2: (None, 1, "ambiguous"), 3: (3, None, "ambiguous"),
                   4: (None, 1, "missing"), 5: (None, 2, "missing"), 6: (None, None, "ambiguous")}


def test_jdbc_ranges_and_cast(spark):
    from upkeep.sources.jdbc import cast_to_schema, range_options

    assert range_options(1, 100, 4) == {"partitionColumn": "id", "lowerBound": "1", "upperBound": "101",
                                        "numPartitions": "4"}
    assert range_options(None, None, 4) == {} and range_options(1, 9, 1) == {}
    # A frame shaped like a database read: upper-case names and narrower types.
    raw = spark.createDataFrame([(7, "Yard", dt.datetime(2024, 1, 2, 3, 4, 5))],
                                "ID int, NAME string, CREATED_AT timestamp_ntz")
    out = cast_to_schema(raw, "departments")
    assert out.schema == SCHEMAS["departments"] and out.first() == (7, "Yard", dt.datetime(2024, 1, 2, 3, 4, 5))


def test_source_jobs_on_the_odd_tables(spark):
    from upkeep.plans import sources as P

    folder = data_dir("odd")
    requests = Model.load(spark, folder).requests.count()
    lines = P.export_json(spark, folder).collect()
    assert len(lines) == requests
    for row in lines[:500]:
        obj = json.loads(row.line)
        assert len(obj) == 22 and obj["id"] == row.id and obj["is_overdue"] in (True, False)
    parts = P.write_tables(spark, folder).collect()
    assert sum(r.rows for r in parts) == requests
    payloads = P.ingest_payloads(spark, folder).collect()
    for r in payloads:
        assert r.ok == (r.error is None)
        assert r.set_fields == sorted(r.set_fields, key=lambda k: k.encode())
        assert set(r.null_fields) <= set(r.set_fields)
        assert r.ok or (r.set_fields == [] and r.null_fields == [])
