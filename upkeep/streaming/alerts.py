"""One alert for every request that is still open after its scheduled date, as board moves arrive.

Arriving moves are also the clock: once one comes in, everything before its arrival is settled.
Each micro-batch therefore writes the alerts that fell due since the batch before it, up to but
not including the latest arrival, as more moves of that very moment may follow.  What falls
due between the last arrival and the time of reading is worked out by the reader.

Moves come in order of arrival, however they are cut into batches.  A repeated move
changes nothing, and one that comes later than its `received_at` counts from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from upkeep.functions.dates import ntz
from upkeep.functions.predicates import is_board_stage, is_open
from upkeep.streaming.folding import FoldedTable, batch_folder, written
from upkeep.streaming.jobs import feed_stream

ALERT = "request_id long, alerted_at timestamp_ntz, stage string, assigned_to long"
# The last move of a request so far, and whether it has had its alert.
STATE = "request_id long, move struct<seq: long, stage: string>, alerted boolean"
BEGINNING = dt.datetime(1, 1, 1)


def _fold(rows: DataFrame) -> DataFrame:
    return rows.groupBy("request_id").agg(F.max("move").alias("move"), F.max("alerted").alias("alerted"))


def _state(out: str) -> FoldedTable:
    return FoldedTable(f"{out}/state", STATE, _fold)


def _clock(spark: SparkSession, out: str, batch_id: int | None = None) -> dt.datetime:
    """The latest arrival that the batches before this one, or all, have seen."""
    seen = written(spark, f"{out}/clock", "at timestamp_ntz, batch_id long")
    seen = seen if batch_id is None else seen.where(F.col("batch_id") == batch_id - 1)
    return seen.agg(F.max("at")).first()[0] or BEGINNING


def _first_overdue(requests: DataFrame, state: DataFrame, moves: DataFrame, start: dt.datetime, in_time: Column) -> DataFrame:
    """The first moment from `start` on, and `in_time`, at which each request without an alert is open and late.

    Every move takes effect when it arrives, but for this question not before `start` or before the request is late.
    """
    late = F.greatest("created_at", F.date_add("scheduled_date", 1).cast("timestamp_ntz"), ntz(start))
    late = requests.where(F.col("scheduled_date").isNotNull()).select(F.col("id").alias("request_id"), "assigned_to", "stage", late.alias("at")).where(in_time)
    waiting = late.join(state, "request_id", "left").where(~F.coalesce("alerted", F.lit(False)))
    stored = F.struct(F.lit(None).cast("bigint").alias("seq"), "stage")
    known = waiting.select("request_id", "at", F.coalesce("move", stored).alias("move"))
    arrived = moves.join(waiting.select("request_id", F.col("at").alias("_late")), "request_id").select(
        "request_id", F.greatest("received_at", "_late").alias("at"), "move").where(in_time)
    moments = known.union(arrived).groupBy("request_id", "at").agg(F.max("move").alias("move")).withColumn("day", F.col("at").cast("date"))
    # The move with the largest seq counts.  It is carried from day to day first, so a request with very many moves is ordered day by day.
    earlier = Window.partitionBy("request_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("request_id", "day").agg(F.max("move").alias("_last")).select(
        "request_id", "day", F.max("_last").over(earlier).alias("_before"))
    so_far = F.max("move").over(Window.partitionBy("request_id", "day").orderBy("at"))
    stages = moments.join(days, ["request_id", "day"]).select("request_id", "at", F.greatest(so_far, F.col("_before"))["stage"].alias("stage"))
    first = stages.where(is_open()).groupBy("request_id").agg(F.min(F.struct("at", "stage")).alias("first"))
    return first.join(requests.select(F.col("id").alias("request_id"), "assigned_to"), "request_id").select(
        "request_id", F.col("first.at").alias("alerted_at"), "first.stage", "assigned_to")


def stream_overdue_alerts(spark: SparkSession, source: str, requests: DataFrame, out: str, checkpoint: str,
                          files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Write the alerts of each micro-batch to a folder below `out` named by its id, overwritten on retry."""
    state = _state(out)

    def alert_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        start = _clock(session, out, batch_id)
        end = max(start, batch.agg(F.max("received_at")).first()[0] or start)
        moves = batch.where(is_board_stage()).select("request_id", "received_at", F.struct("seq", "stage").alias("move"))
        # A retried batch must not see what its first try wrote.
        known = state.read(session, below=batch_id)
        folder = batch_folder(out, "alerts", batch_id)
        _first_overdue(requests, known, moves, start, F.col("at") < ntz(end)).write.mode("overwrite").parquet(folder)
        alerted = session.read.schema(ALERT).parquet(folder).select(
            "request_id", F.lit(None).cast("struct<seq: long, stage: string>").alias("move"), F.lit(True).alias("alerted"))
        state.add(_fold(moves.select("request_id", "move", F.lit(False).alias("alerted")).union(alerted)), batch_id)
        session.range(1).select(ntz(end).alias("at")).write.mode("overwrite").parquet(batch_folder(out, "clock", batch_id))

    writer = feed_stream(spark, source, "stage_moves", files_per_trigger).writeStream.foreachBatch(alert_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def overdue_alerts(spark: SparkSession, out: str, requests: DataFrame, now: dt.datetime) -> DataFrame:
    """All alerts up to `now`: those written, and those due since the last arrival."""
    until = ntz(now)
    sent = written(spark, f"{out}/alerts", ALERT).where(F.col("alerted_at") <= until).drop("batch_id")
    none = spark.createDataFrame([], "request_id long, received_at timestamp_ntz, move struct<seq: long, stage: string>")
    return sent.union(_first_overdue(requests, _state(out).read(spark), none, _clock(spark, out), F.col("at") <= until))
