"""Runnable jobs over the past: stage times, the board day by day, asset statuses, reliability and downtime."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from upkeep.clock import AS_OF
from upkeep.model import Model, read_feed
from upkeep.operators import history as H
from upkeep.operators import reliability as R
from upkeep.session import new_folder

# The first day of the shipped history.
FIRST_DAY = dt.date(2023, 1, 1)


def stage_times(spark: SparkSession, path: str) -> DataFrame:
    """How long requests stay in each stage, per team."""
    return H.stage_times(Model.load(spark, path).requests, read_feed(spark, path, "stage_moves"))


_BOARD_MOVES = """
SELECT DISTINCT s.seq, s.request_id, s.stage, s.ts, s.received_at FROM stage_moves s JOIN requests r ON r.id = s.request_id
WHERE s.stage IN ('new', 'in_progress', 'repaired', 'scrap')
"""

STAGE_TIMES_SQL = f"""
WITH m AS (SELECT *, coalesce(ts, received_at) AS moved FROM ({_BOARD_MOVES})),
s AS (SELECT * FROM (SELECT *, lag(stage) OVER (PARTITION BY request_id ORDER BY moved, seq) AS before FROM m)
      WHERE before IS DISTINCT FROM stage),
v AS (SELECT r.team_id, s.stage,
             epoch_us(lead(s.moved) OVER (PARTITION BY s.request_id ORDER BY s.moved, s.seq)) - epoch_us(s.moved) AS us
      FROM s JOIN requests r ON r.id = s.request_id)
SELECT team_id, stage, count(us) AS ended_visits, count(*) - count(us) AS running_visits, avg(us) / 3.6e9 AS mean_hours,
       quantile_cont(us::double, 0.5) / 3.6e9 AS median_hours, quantile_cont(us::double, 0.9) / 3.6e9 AS p90_hours
FROM v GROUP BY team_id, stage
"""


def board_history(spark: SparkSession, path: str, first: dt.date = FIRST_DAY, last: dt.date = AS_OF) -> DataFrame:
    """Requests in each lane of the board at the end of every day."""
    return H.board_history(Model.load(spark, path).requests, read_feed(spark, path, "stage_moves"), first, last)


BOARD_HISTORY_SQL = f"""
WITH days AS (SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{AS_OF}', INTERVAL 1 DAY))::date AS day),
m AS (SELECT *, received_at::date AS arrived, max(seq) OVER (PARTITION BY request_id ORDER BY received_at::date) AS latest
      FROM ({_BOARD_MOVES})),
spans AS (SELECT request_id, stage, arrived AS since FROM m WHERE seq = latest
          UNION ALL SELECT id, stage, DATE '0001-01-01' FROM requests),
lanes AS (SELECT s.stage, greatest(s.since, r.created_at::date) AS since,
                 coalesce(lead(s.since) OVER (PARTITION BY request_id ORDER BY s.since), DATE '9999-01-01') AS until
          FROM spans s JOIN requests r ON r.id = s.request_id)
SELECT d.day, l.stage, count(lanes.stage) AS requests
FROM days d CROSS JOIN (SELECT unnest(['new', 'in_progress', 'repaired', 'scrap']) AS stage) l
LEFT JOIN lanes ON lanes.stage = l.stage AND lanes.since <= d.day AND lanes.until > d.day
GROUP BY d.day, l.stage
"""


def equipment_status_history(spark: SparkSession, path: str) -> DataFrame:
    """Every change of an asset's status in the change feeds, and what caused it."""
    return H.equipment_status_history(Model.load(spark, path), read_feed(spark, path, "stage_moves"), read_feed(spark, path, "api_calls"))


def request_versions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every version of every request, written as a table."""
    versions = H.request_versions(Model.load(spark, path), read_feed(spark, path, "stage_moves"), read_feed(spark, path, "api_calls"))
    folder = out or new_folder(spark, "request_versions")
    versions.write.parquet(folder)
    return spark.read.parquet(folder)


def equipment_reliability(spark: SparkSession, path: str) -> DataFrame:
    """Failures and repairs of every asset, with the mean time between and per repair."""
    return R.equipment_reliability(Model.load(spark, path))


EQUIPMENT_RELIABILITY_SQL = """
WITH f AS (SELECT *, epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY equipment_id ORDER BY created_at, id)) AS gap
           FROM requests WHERE type = 'corrective')
SELECT e.id AS equipment_id, count(f.id) AS failures, avg(f.gap) / 8.64e10 AS days_between_failures,
       count(*) FILTER (WHERE f.stage = 'repaired') AS repairs,
       avg(f.duration::double) FILTER (WHERE f.stage = 'repaired' AND f.duration > 0) AS hours_per_repair
FROM equipment e LEFT JOIN f ON f.equipment_id = e.id GROUP BY e.id
"""


def equipment_downtime(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Days down and outages of every asset in each month with a down day."""
    return R.equipment_downtime(Model.load(spark, path), as_of)


EQUIPMENT_DOWNTIME_SQL = f"""
WITH s AS (SELECT equipment_id, created_at::date AS first,
                  least(CASE WHEN stage = 'repaired' THEN completed_date ELSE DATE '{AS_OF}' END, DATE '{AS_OF}') AS last
           FROM requests WHERE type = 'corrective' AND stage <> 'scrap'
             AND (stage <> 'repaired' OR completed_date >= created_at::date)),
d AS (SELECT DISTINCT equipment_id, unnest(generate_series(first, last, INTERVAL 1 DAY))::date AS day FROM s WHERE last >= first),
r AS (SELECT *, lag(day) OVER (PARTITION BY equipment_id ORDER BY day) AS before FROM d)
SELECT equipment_id, date_trunc('month', day)::date AS month, count(*) AS days_down,
       count(*) FILTER (WHERE before IS NULL OR before < day - 1) AS outages
FROM r WHERE equipment_id IN (SELECT id FROM equipment) GROUP BY ALL
"""
