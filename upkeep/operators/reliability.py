"""How reliable assets are: failures, repair times and days out of order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upkeep.functions.predicates import is_open
from upkeep.model import Model

MICROS_PER_DAY = 86_400_000_000


def equipment_reliability(m: Model) -> DataFrame:
    """Failures (corrective requests) and repairs of each asset, with the mean time between and per repair.

    The mean gap between successive failures is the span from first to last over one less than their
    number, so an asset's history need not be sorted.
    """
    repaired = F.col("stage") == "repaired"
    hours = F.when(repaired & (F.col("duration") > 0), F.col("duration").cast("double"))
    span = F.timestamp_diff("MICROSECOND", F.min("created_at"), F.max("created_at")) / MICROS_PER_DAY
    failures = m.requests.where(F.col("type") == "corrective").groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("failures"), F.when(F.count(F.lit(1)) > 1, span / (F.count(F.lit(1)) - 1)).alias("days_between_failures"),
        F.count_if(repaired).alias("repairs"), F.avg(hours).alias("hours_per_repair"))
    return m.equipment.select(F.col("id").alias("equipment_id")).join(failures, "equipment_id", "left").select(
        "equipment_id", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"), "days_between_failures",
        F.coalesce("repairs", F.lit(0)).cast("bigint").alias("repairs"), "hours_per_repair")


def equipment_downtime(m: Model, as_of: dt.date) -> DataFrame:
    """Days down and outages of each asset and month with a down day, up to `as_of`.

    An asset is down from the day of a corrective request to the day of its repair, or to `as_of` while
    it is open.  Overlapping requests are merged by counting how many begin and end on each
    day: the asset is down while that running count is above zero.
    """
    end = F.when(F.col("stage") == "repaired", F.col("completed_date")).when(is_open(), F.lit(as_of))
    spans = m.requests.where(F.col("type") == "corrective").select(
        "equipment_id", F.col("created_at").cast("date").alias("first"), end.alias("end")).where(
        (F.col("end") >= F.col("first")) & (F.col("first") <= F.lit(as_of)))
    steps = spans.select("equipment_id", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("n")),
        F.struct(F.date_add(F.least("end", F.lit(as_of)), 1).alias("day"), F.lit(-1).alias("n")))))
    # One row for each asset and day; an asset has no more rows than the calendar has days.
    daily = steps.groupBy("equipment_id", "day").agg(F.sum("n").alias("n"))
    by_day = Window.partitionBy("equipment_id").orderBy("day")
    counted = daily.withColumn("open", F.sum("n").over(by_day))
    turns = counted.where((F.col("open") > 0) != (F.col("open") - F.col("n") > 0))
    outages = turns.withColumn("end", F.date_sub(F.lead("day").over(by_day), 1)).where("open > 0").join(
        m.equipment.select(F.col("id").alias("equipment_id")), "equipment_id", "left_semi")
    months = outages.select("*", F.explode(F.sequence(F.trunc("day", "month"), "end", F.expr("interval 1 month"))).alias("month"))
    days = F.datediff(F.least("end", F.last_day("month")), F.greatest("day", "month")) + 1
    return months.groupBy("equipment_id", "month").agg(
        F.sum(days).alias("days_down"), F.count_if(F.col("day") >= F.col("month")).alias("outages"))
