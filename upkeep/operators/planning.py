"""Plans that give work to people: who takes the open requests that nobody has, and when assets are checked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upkeep.functions.dates import ntz
from upkeep.functions.predicates import is_open
from upkeep.model import Model
from upkeep.operators.changes import Change, exists_in, rows_of, with_changes, with_new_ids
from upkeep.operators.ranking import last_before, positions
from upkeep.session import pinned

# Roles that may be given requests.
ASSIGNABLE_ROLES = ("technician", "manager", "admin")
# A person's places are made in runs of this many, so that no row holds a long list.
RUN = 1_000


def _candidates(m: Model, assigned: DataFrame) -> DataFrame:
    """Who may take a team's requests, with the open requests they have: team_id, user_id, load."""
    loads = assigned.groupBy(F.col("assigned_to").alias("user_id")).agg(F.count(F.lit(1)).alias("load"))
    people = m.users.where(F.col("role").isin(*ASSIGNABLE_ROLES)).select(F.col("id").alias("user_id"))
    members = m.team_members.select("team_id", "user_id").distinct().join(
        m.teams.select(F.col("id").alias("team_id")), "team_id", "left_semi")
    return members.join(people, "user_id", "left_semi").join(loads, "user_id", "left").select(
        "team_id", "user_id", F.coalesce("load", F.lit(0)).cast("bigint").alias("load"))


def _levels(candidates: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each team, the load that its least loaded people reach when all `requests` are given out: team_id, level.

    Works on the distinct loads of a team, of which there are few however large the team.
    """
    per_load = candidates.groupBy("team_id", "load").agg(F.count(F.lit(1)).alias("n"))
    up_to = Window.partitionBy("team_id").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    steps = per_load.select("team_id", "load", F.sum("n").over(up_to).alias("n"), F.sum(F.col("n") * F.col("load")).over(up_to).alias("held"))
    # Lifting everyone with a lower load to this one takes n * load - held requests.
    reached = steps.join(wanted, "team_id").where(F.col("n") * F.col("load") - F.col("held") <= F.col("requests"))
    return reached.groupBy("team_id").agg(F.max(F.struct("load", "n", "held", "requests")).alias("s")).select(
        "team_id", F.floor((F.col("s.requests") + F.col("s.held")) / F.col("s.n")).alias("level"))


def balance_assignments(m: Model) -> Change:
    """Give every open request without an assignee to the least loaded member of its team.

    Requests are taken oldest first and each goes to the person with the fewest open requests, the
    lowest id among equals.  That order is known beforehand: a person with load 3 offers the places
    4, 5, 6 and so on, and the k-th request takes the k-th place by load and id.  So requests and places
    are numbered per team and joined.  Requests whose team has nobody to take them keep what they have.
    """
    # Only requests with an existing assignee have one.
    open_requests = pinned(exists_in(m.requests.where(is_open()).select("id", "team_id", "assigned_to", "created_at"),
                                     "assigned_to", m.users, "_assigned"))
    candidates = pinned(_candidates(m, open_requests.where(F.col("_assigned"))))
    free = open_requests.where(F.col("_assigned").isNull()).select("id", "team_id", "created_at")
    staffed = candidates.select("team_id").distinct()
    takers = free.join(staffed, "team_id", "left_semi")
    levels = _levels(candidates, takers.groupBy("team_id").agg(F.count(F.lit(1)).alias("requests")))

    # Places up to and with the level; those that no request reaches find no partner below.
    offers = candidates.join(levels, "team_id").where(F.col("load") <= F.col("level"))
    runs = offers.select("*", F.explode(F.sequence("load", "level", F.lit(RUN).cast("bigint"))).alias("_from"))
    places = runs.select("team_id", "user_id", F.explode(F.sequence("_from", F.least("level", F.col("_from") + (RUN - 1)))).alias("before"))
    ranked_places = positions(places, ["team_id"], [F.col("before"), F.col("user_id")], name="turn")
    ranked_requests = positions(takers, ["team_id"], [F.col("created_at"), F.col("id")], name="turn")
    given = pinned(ranked_requests.join(ranked_places, ["team_id", "turn"]).select(
        "id", F.col("user_id").alias("_user"), (F.col("before") + 1).alias("load")))
    summary = free.join(given, "id", "left").select(
        F.col("id").alias("request_id"), "team_id", F.col("_user").alias("assigned_to"), "load")
    requests = with_changes("requests", m.requests, given.select("id", "_user"), assigned_to=F.col("_user"))
    return Change(m.with_tables(requests=requests), summary, None, ("requests",))


# --- preventive check-ups ------------------------------------------------------------

# Days from one check-up of an asset to the next.
INTERVAL = 180


def _due_assets(m: Model, first: dt.date, interval: int) -> DataFrame:
    """Assets in service without an open check-up, with the day from which the next is due, `first` at the earliest."""
    done = F.when(F.col("stage") == "repaired", F.col("completed_date"))
    checks = m.requests.where(F.col("type") == "preventive").groupBy(F.col("equipment_id").alias("id")).agg(
        F.max(done).alias("_done"), F.max(is_open()).alias("_open"))
    in_service = m.equipment.where(~F.col("status").eqNullSafe(F.lit("scrapped"))).join(checks, "id", "left")
    last = F.coalesce("_done", F.col("created_at").cast("date"))
    return in_service.where(~F.coalesce("_open", F.lit(False))).select(
        F.col("id").alias("equipment_id"), "team_id", F.greatest(F.date_add(last, interval), F.lit(first)).alias("due_date"),
        F.col("default_technician_id").alias("assigned_to"))


def _places_before(day: str, first: dt.date) -> Column:
    """A team's free places from `first` up to but not including a day; `taken` of them are booked."""
    return F.col("size") * F.datediff(F.col(day), F.lit(first)) - F.coalesce("taken", F.lit(0))


def _busy_days(m: Model, sizes: DataFrame, first: dt.date) -> DataFrame:
    """The days on which a team has open requests: team_id, day, free (places left), before (free places up to then)."""
    booked = m.requests.where(is_open() & (F.col("scheduled_date") >= F.lit(first))).groupBy(
        "team_id", F.col("scheduled_date").alias("day")).agg(F.count(F.lit(1)).alias("n")).join(sizes, "team_id")
    used = F.least("n", "size")
    earlier = Window.partitionBy("team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return booked.withColumn("taken", F.sum(used).over(earlier)).select(
        "team_id", "day", (F.col("size") - used).alias("free"), _places_before("day", first).alias("before"))


def _turns(due: DataFrame, busy: DataFrame, sizes: DataFrame, first: dt.date) -> DataFrame:
    """The free place that each asset gets, its team's places numbered from 1 on the day `first`.

    Assets take places in a row, but none before their due date.  So an asset's place is its turn, put off by
    the most that any due date up to its own leaves unused.
    """
    per_day = due.groupBy("team_id", F.col("due_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # Only days, not assets, are ordered within a team.
    days = per_day.unionByName(busy.select("team_id", "day", F.col("free").alias("_free")), allowMissingColumns=True)
    days = days.groupBy("team_id", "day").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.max("_free").alias("_free")).join(sizes, "team_id")
    earlier = Window.partitionBy("team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("taken", F.sum(F.coalesce(F.col("size") - F.col("_free"), F.lit(0))).over(earlier))
    unused = _places_before("day", first) - F.coalesce(F.sum("n").over(earlier), F.lit(0))
    days = days.withColumn("unused", unused).where(F.col("n") > 0)
    put_off = F.max("unused").over(Window.partitionBy("team_id").orderBy("day")).alias("put_off")
    delays = days.select("team_id", F.col("day").alias("due_date"), put_off)
    turns = positions(due.select("team_id", "due_date", "equipment_id"), ["team_id"], [F.col("due_date"), F.col("equipment_id")], name="turn")
    return turns.join(delays, ["team_id", "due_date"]).select("team_id", "equipment_id", (F.col("turn") + F.col("put_off")).alias("place"))


def _days_of(places: DataFrame, busy: DataFrame, sizes: DataFrame, first: dt.date) -> DataFrame:
    """The day of each place: counted in whole days from the last busy day that begins before it."""
    at = lambda place, later: F.struct(F.col(place).alias("place"), later.alias("later")).alias("at")
    never = F.lit(None).cast("date")
    busy_day = F.struct("day", "free", "before")
    rows = places.select("team_id", "equipment_id", at("place", never), F.lit(None).cast("struct<day: date, free: bigint, before: bigint>").alias("busy"),
                         F.lit(False).alias("busy_set")).unionByName(
        busy.select("team_id", F.lit(None).cast("bigint").alias("equipment_id"), at("before", F.col("day")), busy_day.alias("busy"), F.lit(True).alias("busy_set")))
    found = last_before(rows, ["team_id"], "at", ["busy"]).where(~F.col("busy_set")).join(sizes, "team_id")
    last = F.col("prev_busy.v")
    # Places left after those of the busy day, or after the day before `first`.
    rest = F.col("at.place") - F.coalesce(last["before"] + last["free"], F.lit(0))
    day = F.date_add(F.coalesce(last["day"], F.date_sub(F.lit(first), 1)), F.greatest(F.ceil(rest / F.col("size")), F.lit(0)).cast("int"))
    return found.select("equipment_id", day.alias("scheduled_date"))


def plan_preventive(m: Model, as_of: dt.date, now: dt.datetime, interval: int = INTERVAL) -> Change:
    """Plan the next check-up of every asset in service, on the first day from its due date on with room in its team.

    A team has one place a day for each of its people; its open requests of that day take one each.  Assets
    choose by due date, then id.  Those without a team, or whose team has nobody, get a request without a date.
    """
    first = as_of + dt.timedelta(days=1)
    due = pinned(_due_assets(m, first, interval))
    members = m.team_members.select("team_id", "user_id").distinct().join(m.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    sizes = pinned(members.join(m.teams.select(F.col("id").alias("team_id")), "team_id", "left_semi").groupBy("team_id").agg(F.count(F.lit(1)).alias("size")))
    busy = pinned(_busy_days(m, sizes, first))
    places = _turns(due.join(sizes.select("team_id"), "team_id", "left_semi"), busy, sizes, first)
    summary = pinned(due.join(_days_of(places, busy, sizes, first), "equipment_id", "left").select(
        "equipment_id", "team_id", "due_date", "scheduled_date", "assigned_to"))
    new = with_new_ids(summary, m.requests, order="equipment_id").select(
        "*", F.lit("Preventive check-up").alias("subject"), F.lit("preventive").alias("type"), F.lit("new").alias("stage"), F.lit("medium").alias("priority"),
        *[F.lit(None).alias(c) for c in ("description", "completed_date", "duration", "created_by")], ntz(now).alias("created_at"), ntz(now).alias("updated_at"))
    requests = rows_of("requests", m.requests).unionByName(rows_of("requests", new))
    return Change(m.with_tables(requests=requests), summary, None, ("requests",))
