"""What the change feeds tell about the past: time in each stage, the board day by day, asset statuses.

One request may have a tenth of all moves, so nothing is ordered within a whole request or
asset in one task: either rows shrink to one per request and day first, or values are carried
over sorted parts (`last_before`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upkeep.functions.predicates import is_board_stage
from upkeep.model import Model
from upkeep.operators.changes import decide_moves, decide_patches, decide_replacements, with_effects
from upkeep.operators.ranking import last_before, positions
from upkeep.operators.views import left_join
from upkeep.schema import STAGES
from upkeep.session import pinned

MICROS_PER_HOUR = 3_600_000_000


def board_moves(moves: DataFrame) -> DataFrame:
    """Moves to a lane of the board, each seq once."""
    return moves.where(is_board_stage()).dropDuplicates(["seq"])


# --- time in each stage --------------------------------------------------------------

def _quantile(tenths: int) -> Column:
    """Aggregate of ranked values (`place` from 0, of `n`): exact, interpolated between the two nearest."""
    at = (F.col("n") - 1) * tenths
    low = F.max(F.when(F.col("place") == F.floor(at / 10), F.col("micros")))
    high = F.max(F.when(F.col("place") == F.ceil(at / 10), F.col("micros")))
    return (low + (high - low) * (F.max(at % 10) / 10)) / MICROS_PER_HOUR


def stage_times(requests: DataFrame, moves: DataFrame) -> DataFrame:
    """How long requests stay in each stage, per team: visits, and mean, median and 90th percentile in hours.

    Moves count when they happened (`ts`), however late they arrived.  Successive moves to the same
    stage are one visit, which ends with the next move to another.
    """
    known = requests.select(F.col("id").alias("request_id"), "team_id")
    made = board_moves(moves).select("request_id", "stage", F.struct(F.coalesce("ts", "received_at").alias("time"), "seq").alias("at"))
    made = made.join(known, "request_id").withColumn("stage_set", F.lit(True))
    scanned = last_before(made, ["request_id"], "at", ["stage"])
    starts = pinned(scanned.where(F.col("prev_stage").isNull() | (F.col("prev_stage.v") != F.col("stage"))).select(
        "request_id", "team_id", "at", F.struct("stage", "at.time").alias("visit"), F.lit(True).alias("visit_set")))
    # A visit's start ends the visit before it.
    before = F.col("prev_visit.v")
    ended = last_before(starts, ["request_id"], "at", ["visit"]).where(F.col("prev_visit").isNotNull()).select(
        "team_id", before["stage"].alias("stage"), F.timestamp_diff("MICROSECOND", before["time"], F.col("at.time")).alias("micros"))
    running = starts.groupBy("request_id").agg(F.max(F.struct("at", "visit", "team_id")).alias("last")).select(
        "last.team_id", "last.visit.stage", F.lit(None).cast("bigint").alias("micros"))
    # A NULL team is a group of its own.
    group = F.coalesce(F.col("team_id").cast("string"), F.lit("none")).alias("_team")
    visits = pinned(ended.union(running).select(group, "*"))
    keys = ["_team", "stage"]
    totals = visits.groupBy(*keys).agg(
        F.first("team_id").alias("team_id"), F.count("micros").alias("n"), F.count_if(F.col("micros").isNull()).alias("running_visits"),
        (F.avg("micros") / MICROS_PER_HOUR).alias("mean_hours"))
    ranked = positions(visits.where(F.col("micros").isNotNull()).select(*keys, "micros"), keys, [F.col("micros")], name="place", start=0)
    quantiles = ranked.join(totals.select(*keys, "n"), keys).groupBy(*keys).agg(
        _quantile(5).alias("median_hours"), _quantile(9).alias("p90_hours"))
    return totals.join(quantiles, keys, "left").select(
        "team_id", "stage", F.col("n").alias("ended_visits"), "running_visits", "mean_hours", "median_hours", "p90_hours")


# --- the board day by day --------------------------------------------------------------

def board_history(requests: DataFrame, moves: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Requests in each lane at the end of every day from `first` to `last`.

    A request is in the lane of the move with the largest seq that arrived by then, before any in its
    stored stage, from the day of its creation on.
    """
    from_day = F.greatest(F.col("created_at").cast("date"), F.lit(first))
    stored = requests.select(F.col("id").alias("request_id"), "stage", from_day.alias("day")).where(F.col("day") <= F.lit(last))
    arrived = moves.where(is_board_stage()).select(
        "request_id", F.col("received_at").cast("date").alias("day"), F.struct("seq", "stage").alias("move")).where(F.col("day") <= F.lit(last))
    # One row for each request and day, however many moves arrived.
    daily = arrived.groupBy("request_id", "day").agg(F.max("move").alias("move"))
    known = daily.join(stored.select("request_id", F.col("day").alias("_created")), "request_id").select(
        "request_id", F.greatest("day", "_created").alias("day"), "move")
    lane = F.when(is_board_stage(), F.col("stage"))
    start = stored.select("request_id", "day", F.struct(F.lit(None).cast("bigint").alias("seq"), lane.alias("stage")).alias("move"))
    states = known.unionByName(start).groupBy("request_id", "day").agg(F.max("move").alias("move"))
    # At most one row a day of the calendar.
    by_day = Window.partitionBy("request_id").orderBy("day")
    latest = states.withColumn("now", F.max("move").over(by_day)["stage"]).withColumn("before", F.lag("now").over(by_day))
    changes = latest.where(~F.col("now").eqNullSafe(F.col("before"))).select("day", F.inline(F.array(
        F.struct(F.col("now").alias("stage"), F.lit(1).alias("n")), F.struct(F.col("before").alias("stage"), F.lit(-1).alias("n")))))
    calendar = requests.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), F.array(*map(F.lit, STAGES)).alias("stages"))
    every = calendar.select("day", F.explode("stages").alias("stage"), F.lit(0).alias("n"))
    net = changes.where(F.col("stage").isNotNull()).union(every).groupBy("day", "stage").agg(F.sum("n").alias("n"))
    return net.select("day", "stage", F.sum("n").over(Window.partitionBy("stage").orderBy("day")).alias("requests"))


# --- events of both feeds ------------------------------------------------------------------

def _at(source: str) -> Column:
    """An event's place in the order of all: by arrival, then seq, board moves first."""
    return F.struct("received_at", "seq", F.lit(source != "stage_moves").alias("later"))


def _in_order(decided: DataFrame, source: str) -> DataFrame:
    """The accepted rows with their feed and place."""
    return decided.where(F.col("reason").isNull()).select("*", F.lit(source).alias("source"), _at(source).alias("at"))


def _edits(m: Model, moves: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Accepted board moves and request updates in one shape."""
    return _in_order(decide_moves(m, moves.dropDuplicates(["seq"])), "stage_moves").unionByName(_in_order(decide_patches(m, api_calls), "api_calls"))


# --- versions of requests --------------------------------------------------------------------

VERSIONED = ("equipment_id", "team_id", "assigned_to", "stage", "priority", "scheduled_date")


def request_versions(m: Model, moves: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Every version of every request, with the time from which and to which it was valid.

    The first is the snapshot's.  Each accepted move or update that changes one of the versioned columns
    makes the next; a deletion ends the request for good.
    """
    deleted = api_calls.where((F.col("method") == "DELETE") & (F.col("route") == "/requests/:id")).groupBy(
        F.col("path_id").alias("request_id")).agg(F.min(_at("api_calls")).alias("_gone"))
    edits = left_join(_edits(m, moves, api_calls), deleted, "request_id").where(F.col("_gone").isNull() | (F.col("at") < F.col("_gone")))
    scanned = last_before(edits.select("request_id", "at", *VERSIONED, *[f"{c}_set" for c in VERSIONED]), ["request_id"], "at", VERSIONED)
    stored = m.requests.select(F.col("id").alias("request_id"), *[F.col(c).alias(f"_stored_{c}") for c in VERSIONED])
    before = {c: F.when(F.col(f"prev_{c}").isNull(), F.col(f"_stored_{c}")).otherwise(F.col(f"prev_{c}.v")) for c in VERSIONED}
    after = {c: F.when(F.col(f"{c}_set"), F.col(c)).otherwise(before[c]) for c in VERSIONED}
    changes = reduce(lambda a, b: a | b, [~after[c].eqNullSafe(before[c]) for c in VERSIONED])
    made = scanned.join(stored, "request_id").where(changes).select("request_id", "at", *[v.alias(c) for c, v in after.items()])
    numbered = positions(made, ["request_id"], [F.col("at")], name="version", start=2).select(
        "request_id", "version", F.col("at.received_at").alias("valid_from"), *VERSIONED)
    first = m.requests.select(F.col("id").alias("request_id"), F.lit(1).cast("bigint").alias("version"),
                              F.lit(None).cast("timestamp_ntz").alias("valid_from"), *VERSIONED)
    following = numbered.select("request_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("_next"))
    versions = first.unionByName(numbered).join(following, ["request_id", "version"], "left")
    return left_join(versions, deleted, "request_id").select(
        "request_id", "version", "valid_from", F.coalesce("_next", "_gone.received_at").alias("valid_to"), *VERSIONED)


# --- asset statuses ----------------------------------------------------------------------

def equipment_status_history(m: Model, moves: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Every change of an asset's status by a board move, a request update or a replacement of the asset.

    Events follow each other by arrival, then seq, moves first.  A request scraps the asset that it has at
    that moment.  Rows that the change jobs would refuse change nothing.
    """
    edits = _edits(m, moves, api_calls)
    scraps = with_effects(edits, "at").where("_scraps").select(
        "source", "seq", F.col("_prior_asset").alias("equipment_id"), "at", F.lit("scrapped").alias("status"), "request_id", "actor_id")
    replaced = _in_order(decide_replacements(m, api_calls), "api_calls").select(
        "source", "seq", F.col("id").alias("equipment_id"), "at", "status", F.lit(None).cast("bigint").alias("request_id"), "actor_id")
    stored = m.equipment.select(F.col("id").alias("equipment_id"), F.col("status").alias("_stored"))
    events = scraps.unionByName(replaced).join(stored, "equipment_id").withColumn("status_set", F.lit(True))
    old = F.when(F.col("prev_status").isNull(), F.col("_stored")).otherwise(F.col("prev_status.v"))
    return last_before(events, ["equipment_id"], "at", ["status"]).withColumn("old_status", old).where(
        ~F.col("old_status").eqNullSafe(F.col("status"))).select(
        "source", "seq", "equipment_id", F.col("at.received_at").alias("changed_at"), "old_status",
        F.col("status").alias("new_status"), "request_id", "actor_id")
