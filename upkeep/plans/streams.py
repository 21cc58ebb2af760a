"""Runnable streaming jobs: each drains the feed under `path` with an available-now trigger.

Outputs and checkpoints go under `out` (default: a new folder under the
checkpoint root); running again with the same `out` resumes from the
checkpoint and processes only files that arrived since.  `files_per_trigger`
caps the files per micro-batch, which bounds the work of each batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from upkeep.clock import NOW
from upkeep.model import Model
from upkeep.session import new_folder
from upkeep.streaming import alerts
from upkeep.streaming import jobs as S


def feed_location(path: str, feed: str) -> str:
    """The feed's files: `<feed>.parquet` as one file or as a folder of arriving files."""
    return f"{path.rstrip('/')}/{feed}.parquet*"


def stream_request_intake(spark: SparkSession, path: str, out: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    root = out or new_folder(spark, "stream_request_intake")
    m = Model.load(spark, path)
    S.stream_request_intake(spark, feed_location(path, "request_intake"), m.equipment, f"{root}/results",
                            f"{root}/checkpoint", files_per_trigger).awaitTermination()
    return S.intake_results(spark, f"{root}/results")


def stream_stage_changes(spark: SparkSession, path: str, out: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    root = out or new_folder(spark, "stream_stage_changes")
    m = Model.load(spark, path)
    S.stream_stage_changes(spark, feed_location(path, "stage_moves"), m.requests, m.equipment, root,
                           f"{root}/checkpoint", files_per_trigger).awaitTermination()
    return S.stage_change_results(spark, root)


def stream_kanban_counts(spark: SparkSession, path: str, out: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    root = out or new_folder(spark, "stream_kanban_counts")
    m = Model.load(spark, path)
    S.stream_kanban_counts(spark, feed_location(path, "stage_moves"), m.requests, root,
                           f"{root}/checkpoint", files_per_trigger).awaitTermination()
    return S.lane_counts(spark, root, m.requests)


def compact_stage_log(spark: SparkSession, path: str, out: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """The board moves that still have an effect on the tables."""
    root = out or new_folder(spark, "compact_stage_log")
    m = Model.load(spark, path)
    S.stream_move_log(spark, feed_location(path, "stage_moves"), m.requests, f"{root}/log",
                      f"{root}/checkpoint", files_per_trigger).awaitTermination()
    return S.move_log(f"{root}/log").read(spark)


def overdue_alerts(spark: SparkSession, path: str, out: str | None = None, files_per_trigger: int | None = None,
                   now: dt.datetime = NOW) -> DataFrame:
    """One alert for every request that was open after its scheduled date, at the first such moment."""
    root = out or new_folder(spark, "overdue_alerts")
    requests = Model.load(spark, path).requests
    alerts.stream_overdue_alerts(spark, feed_location(path, "stage_moves"), requests, root, f"{root}/checkpoint",
                                 files_per_trigger).awaitTermination()
    return alerts.overdue_alerts(spark, root, requests, now)


OVERDUE_ALERTS_SQL = f"""
WITH r AS (SELECT id, stage, assigned_to, greatest(created_at, scheduled_date + INTERVAL 1 DAY) AS late
           FROM requests WHERE scheduled_date IS NOT NULL),
e AS (SELECT id, late AS moment, -1 AS seq, stage FROM r
      UNION ALL SELECT r.id, greatest(m.received_at, r.late), m.seq, m.stage
      FROM (SELECT DISTINCT seq, request_id, stage, received_at FROM stage_moves
            WHERE stage IN ('new', 'in_progress', 'repaired', 'scrap')) m JOIN r ON r.id = m.request_id),
s AS (SELECT id, moment, arg_max(stage, seq) OVER (PARTITION BY id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS stage FROM e),
f AS (SELECT id, min(moment) AS moment, arg_min(stage, moment) AS stage FROM s
      WHERE stage NOT IN ('repaired', 'scrap') AND moment <= TIMESTAMP '{NOW}' GROUP BY id)
SELECT f.id AS request_id, f.moment AS alerted_at, f.stage, r.assigned_to FROM f JOIN r ON r.id = f.id
"""
