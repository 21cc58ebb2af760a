"""Whole-page refreshes composed from the operators: the work board and the teams page.

Each is one Spark plan over one snapshot, replacing the per-team and
per-request round trips of an interactive page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.clock import AS_OF
from upkeep.model import Model
from upkeep.operators import enrich as E
from upkeep.operators import reports as R
from upkeep.operators import views as V


def kanban_board(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every card of the four lanes: lane, position, lane count and the card's display fields."""
    m = Model.load(spark, path)
    # Positions are ranked on the narrow request rows; the card fields join by id afterwards.
    lanes = R.kanban_lanes(m.requests)
    cards = E.request_cards(m, V.request_board(m, as_of)).select(
        F.col("id").alias("request_id"), "subject", "type", "priority", "priority_label", "initials",
        "first_name", "date_label", "equipment_name", "team_name", "is_overdue")
    # Exactly four lane rows, so broadcasting them is bounded.
    counts = R.kanban_counts(m.requests).select("stage", F.col("count").alias("lane_count"), "lane")
    return lanes.join(cards, "request_id").join(F.broadcast(counts), "stage").select(
        "lane", "stage", "lane_count", "position", "request_id", "subject", "type", "priority",
        "priority_label", "initials", "first_name", "date_label", "equipment_name", "team_name",
        "is_overdue").orderBy("lane", "position")


def teams_overview(spark: SparkSession, path: str, preview: int = 5) -> DataFrame:
    """Each team with its members by name, workload band, first assets by name and the remainder."""
    m = Model.load(spark, path)
    load = R.team_workload(m)
    first = R.team_equipment_preview(m, preview)
    nested = first.groupBy("team_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "equipment_id", "name", "category", "status")))
        .alias("asset_preview"), F.max("more").alias("more_assets"))
    desc = V.team_detail(m).select(F.col("id").alias("team_id"), "description", F.col("members").alias("member_list"))
    empty = F.array().cast("array<struct<rank:int,equipment_id:bigint,name:string,category:string,status:string>>")
    return (load.join(desc, "team_id", "left").join(nested, "team_id", "left")
            .select("team_id", "name", "description", "members", "member_list", "assets", "open_requests", "band",
                    F.coalesce("asset_preview", empty).alias("asset_preview"),
                    F.coalesce("more_assets", F.lit(0).cast("bigint")).alias("more_assets"))
            .orderBy(F.col("name").asc_nulls_last(), "team_id"))
