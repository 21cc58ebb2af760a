"""Counts, KPIs, calendar roll-ups, board lanes and top-k reports.

Aggregates are computed on the base tables before any join (partial
aggregation combines hot keys map-side), and the small results are joined to
their dimension.  KPIs that share a table are one conditional aggregate, so
one scan serves them all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from upkeep.functions.predicates import in_month, is_board_stage, is_open, is_overdue
from upkeep.model import Model
from upkeep.operators.ranking import beside, positions, top_n
from upkeep.operators.views import lookup, memberships
from upkeep.schema import STAGES

STAGE_COUNT_COLUMNS = ("new_count", "in_progress_count", "repaired_count", "scrap_count")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _stage_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_requests"),
        *[_count_if(F.col("stage") == s).alias(f"{s}_count") for s in STAGES])


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def report_by_team(m: Model) -> DataFrame:
    """Requests per team, in total and per stage; idle teams show zeros."""
    counts = _stage_counts(m.requests.where(F.col("team_id").isNotNull()), "team_id")
    return (m.teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
            .join(counts, "team_id", "left")
            .select("team_id", "team_name", *[_zero(c) for c in ("total_requests", *STAGE_COUNT_COLUMNS)]))


def report_by_category(m: Model) -> DataFrame:
    """Requests per stored asset category; counted per asset first, then per category."""
    per_asset = _stage_counts(m.requests, "equipment_id").withColumnRenamed("equipment_id", "id")
    cols = ("total_requests", *STAGE_COUNT_COLUMNS)
    return (m.equipment.select("id", "category").join(per_asset, "id", "left")
            .groupBy("category")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols]))


def stage_facts(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Per stored stage: requests, overdue ones and ones completed in the month of `as_of`.

    One tiny aggregate serves the request KPIs and the stage counts, so a
    dashboard scans the requests once for both.
    """
    return requests.groupBy("stage").agg(
        F.count(F.lit(1)).alias("count"),
        _count_if(is_overdue(as_of)).alias("overdue"),
        _count_if(in_month("completed_date", as_of)).alias("completed_in_month"))


def _request_kpis() -> list[Column]:
    """The request KPIs as aggregates over `stage_facts` rows."""
    def total(c: str, cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("bigint")

    return [total("count", is_open()).alias("active_requests"),
            total("overdue", F.lit(True)).alias("overdue_requests"),
            total("completed_in_month", F.col("stage") == "repaired").alias("completed_this_month")]


def _total_equipment(m: Model) -> DataFrame:
    return m.equipment.agg(
        _count_if(F.col("status").isNotNull() & (F.col("status") != "scrapped")).alias("total_equipment"))


def kpis(m: Model, as_of: dt.date) -> DataFrame:
    """One row: total_equipment, active_requests, overdue_requests, completed_this_month."""
    return beside(_total_equipment(m), stage_facts(m.requests, as_of).agg(*_request_kpis()))


def kpi(m: Model, as_of: dt.date, name: str) -> DataFrame:
    return kpis(m, as_of).select(F.col(name).alias("value"))


def stage_counts(m: Model) -> DataFrame:
    return m.requests.groupBy("stage").agg(F.count(F.lit(1)).alias("count"))


def lanes(spark: SparkSession) -> DataFrame:
    """The four board lanes, in board order."""
    return spark.range(1).select(F.posexplode(F.array(*[F.lit(s) for s in STAGES])).alias("lane", "stage")) \
        .select("stage", "lane")


def kanban_counts(requests: DataFrame) -> DataFrame:
    """Exactly four rows (new, in_progress, repaired, scrap), zero-filled."""
    counts = (requests.where(is_board_stage()).groupBy("stage")
              .agg(F.count(F.lit(1)).alias("count")))
    return (lanes(requests.sparkSession).join(counts, "stage", "left")
            .select("stage", _zero("count"), "lane"))


def assets_of(equipment: DataFrame, top: DataFrame) -> DataFrame:
    """The assets named by a top-n frame: its n ids are broadcast (a bound of n rows),
    so the asset table is filtered where it is read instead of shuffled for n lookups."""
    return equipment.join(F.broadcast(top.select(F.col("equipment_id").alias("id"))), "id", "left_semi")


def recent_requests(m: Model, n: int = 5) -> DataFrame:
    """The n newest requests (created_at, then larger id) with their asset name.

    The limit runs first (TakeOrderedAndProject keeps n rows per task), the
    join only sees n rows.
    """
    top = (m.requests.select("id", "subject", "stage", "type", "created_at", "equipment_id")
           .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()).limit(n))
    top = lookup(top, "equipment_id", assets_of(m.equipment, top), equipment_name="name")
    rank = F.row_number().over(Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()))
    return top.select(rank.alias("rank"), "id", "subject", "stage", "type", "created_at", "equipment_name")


def urgent_alerts(m: Model, as_of: dt.date, n: int = 5) -> DataFrame:
    """The n newest requests that are new or in progress, and critical, high or overdue."""
    overdue = is_overdue(as_of)
    cand = (m.requests.where(F.col("stage").isin("new", "in_progress")
                             & (F.col("priority").isin("critical", "high") | overdue))
            .select("id", "subject", "priority", "stage", "scheduled_date", "created_at", "equipment_id",
                    overdue.alias("is_overdue")))
    order = (F.col("created_at").desc_nulls_last(), F.col("id").desc())
    top = cand.orderBy(*order).limit(n)
    top = lookup(top, "equipment_id", assets_of(m.equipment, top), equipment_name="name")
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "subject", "priority",
                      "stage", "scheduled_date", "created_at", "is_overdue", "equipment_name")


def dashboard(m: Model, as_of: dt.date, n: int = 5) -> DataFrame:
    """One row: the four KPIs, stage counts (stage ascending, NULL first) and the n newest."""
    # KPIs and stage counts come from one aggregate, so the requests are scanned once for both.
    req = stage_facts(m.requests, as_of).agg(
        *_request_kpis(), F.sort_array(F.collect_list(F.struct("stage", "count"))).alias("stage_counts"))
    recent = recent_requests(m, n).agg(F.sort_array(F.collect_list(
        F.struct("rank", "id", "subject", "stage", "type", "created_at", "equipment_name"))).alias("r"))
    recent = recent.select(F.transform("r", lambda e: F.struct(
        *[e[c].alias(c) for c in ("id", "subject", "stage", "type", "created_at", "equipment_name")]))
        .alias("recent"))
    return beside(_total_equipment(m), req, recent).select(
        "total_equipment", "active_requests", "overdue_requests", "completed_this_month",
        "stage_counts", "recent")


def team_member_counts(m: Model) -> DataFrame:
    counts = memberships(m).groupBy("team_id").agg(F.count(F.lit(1)).alias("member_count"))
    return (m.teams.select("id", "name", "description", "created_at")
            .join(counts.withColumnRenamed("team_id", "id"), "id", "left")
            .withColumn("member_count", F.coalesce("member_count", F.lit(0).cast("bigint"))))


def team_workload(m: Model) -> DataFrame:
    """Members, assets and open requests per team, each aggregated on its own, and a band."""
    members = memberships(m).groupBy("team_id").agg(F.count(F.lit(1)).alias("members"))
    assets = m.equipment.groupBy("team_id").agg(F.count(F.lit(1)).alias("assets"))
    open_ = m.requests.where(is_open()).groupBy("team_id").agg(F.count(F.lit(1)).alias("open_requests"))
    df = (m.teams.select(F.col("id").alias("team_id"), "name")
          .join(members, "team_id", "left").join(assets, "team_id", "left").join(open_, "team_id", "left")
          .select("team_id", "name", _zero("members"), _zero("assets"), _zero("open_requests")))
    band = (F.when(F.col("open_requests") > 5, "high").when(F.col("open_requests") > 2, "medium")
            .otherwise("low"))
    return df.withColumn("band", band)


def calendar_day_summary(requests: DataFrame, as_of: dt.date, shown: int = 3) -> DataFrame:
    return (requests.where(F.col("scheduled_date").isNotNull()).groupBy("scheduled_date")
            .agg(F.count(F.lit(1)).alias("events"), F.bool_or(is_overdue(as_of)).alias("has_overdue"))
            .withColumn("overflow", F.greatest(F.col("events") - shown, F.lit(0)).cast("bigint")))


def calendar_grid(m: Model, months: Sequence[tuple[int, int]], as_of: dt.date) -> DataFrame:
    """42 cells per month from the Sunday on or before the 1st, with in-month day summaries.

    The requests scan is narrowed to the grid's date span before aggregating.
    """
    spark = m.requests.sparkSession
    firsts = [dt.date(y, mo, 1) for y, mo in months]
    grid = (spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in firsts])).alias("first"))
            .withColumn("month", F.date_format("first", "yyyy-MM"))
            .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(41))))
            .withColumn("date", F.date_add(F.date_sub("first", F.dayofweek("first") - 1), F.col("cell")))
            .withColumn("in_month", F.trunc("date", "month") == F.col("first"))
            .withColumn("is_today", F.col("in_month") & (F.col("date") == F.lit(as_of))))
    lo = min(firsts)
    hi = max(dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1) for d in firsts)
    reqs = m.requests.where((F.col("scheduled_date") >= F.lit(lo)) & (F.col("scheduled_date") < F.lit(hi)))
    days = calendar_day_summary(reqs, as_of).withColumnRenamed("scheduled_date", "day")
    joined = grid.join(days, (grid["date"] == days["day"]) & grid["in_month"], "left")
    return joined.select(
        "month", F.col("cell").cast("int").alias("cell"), "date", "in_month", "is_today",
        F.coalesce("events", F.lit(0).cast("bigint")).alias("events"),
        F.coalesce("has_overdue", F.lit(False)).alias("has_overdue"),
        F.coalesce("overflow", F.lit(0).cast("bigint")).alias("overflow"))


def equipment_top_open(m: Model, n: int = 3) -> DataFrame:
    """Each existing asset's n newest open requests."""
    reqs = (m.requests.where(is_open())
            .join(m.equipment.select(F.col("id").alias("equipment_id")), "equipment_id", "left_semi"))
    ranked = top_n(reqs, ["equipment_id"], [F.col("created_at").desc_nulls_last(), F.col("id").desc()], n)
    return ranked.select("equipment_id", F.col("rank").cast("int").alias("rank"),
                         F.col("id").alias("request_id"), "type", "subject",
                         F.replace(F.col("stage"), F.lit("_"), F.lit(" ")).alias("stage_label"))


def team_equipment_preview(m: Model, n: int = 5) -> DataFrame:
    """Each team's first n assets by name (NULL last, then id) and how many more it has."""
    assets = (m.equipment.join(m.teams.select(F.col("id").alias("team_id")), "team_id", "left_semi")
              .select("team_id", F.col("id").alias("equipment_id"), "name", "category", "status"))
    ranked = top_n(assets, ["team_id"], [F.col("name").asc_nulls_last(), F.col("equipment_id")], n)
    totals = assets.groupBy("team_id").agg(F.count(F.lit(1)).alias("_total"))
    return (ranked.join(totals, "team_id")
            .select("team_id", F.col("rank").cast("int").alias("rank"), "equipment_id", "name", "category",
                    "status", F.greatest(F.col("_total") - n, F.lit(0)).cast("bigint").alias("more")))


def calendar_day_preview(requests: DataFrame, as_of: dt.date, n: int = 3) -> DataFrame:
    """A day's first n events in calendar order: priority text descending, NULL first, then id."""
    ranked = top_n(requests.where(F.col("scheduled_date").isNotNull()), ["scheduled_date"],
                   [F.col("priority").desc_nulls_first(), F.col("id").asc()], n)
    return ranked.select("scheduled_date", F.col("rank").cast("int").alias("rank"),
                         F.col("id").alias("request_id"), "type", "subject", "priority",
                         is_overdue(as_of).alias("is_overdue"))


def severity(priority: str | Column = "priority") -> Column:
    """0 critical, 1 high, 3 low, 2 for medium, NULL and any other value."""
    p = F.col(priority) if isinstance(priority, str) else priority
    return F.when(p == "critical", 0).when(p == "high", 1).when(p == "low", 3).otherwise(2)


def calendar_day_agenda(requests: DataFrame) -> DataFrame:
    """Every event of each day ranked by severity, then id; even a day holding a third of all requests."""
    df = requests.where(F.col("scheduled_date").isNotNull()).select(
        "scheduled_date", "id", "priority", "stage", "subject")
    ranked = positions(df, ["scheduled_date"], [severity(), F.col("id")], name="rank")
    return ranked.select("scheduled_date", F.col("rank").cast("int").alias("rank"),
                         F.col("id").alias("request_id"), "priority", "stage", "subject")


def kanban_lanes(requests: DataFrame) -> DataFrame:
    """Position within each of the four lanes, newest first (created_at, then larger id); unknown times come last.

    Columns stage, position, request_id; other fields join by id, so that only narrow rows are sorted.
    """
    df = requests.where(is_board_stage()).select("stage", "created_at", "id")
    ranked = positions(df, ["stage"], [F.col("created_at").desc_nulls_last(), F.col("id").desc()])
    return ranked.select("stage", F.col("position").cast("bigint").alias("position"), F.col("id").alias("request_id"))
