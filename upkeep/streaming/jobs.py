"""Structured Streaming versions of the intake, board and lane-count jobs.

Each stream reads a change feed as it arrives (a folder of Parquet files, or a
glob), validates rows against a static snapshot with a stream-static join, and
writes with checkpointed, exactly-once sinks, so a stopped or failed query
resumes where it left off.  Redelivered copies (same seq, same values) are
harmless: per-seq outputs are identical and the readers keep one row per seq,
so no unbounded de-duplication state is kept in the stream.

* `stream_request_intake`: stateless validation and auto-fill, appended to a
  Parquet file sink.
* `stream_stage_changes`: each micro-batch writes its decided moves, and the
  requests, scrapped assets and scrap notes that they change, to folders named by
  the batch id (overwritten on retry, so a replayed batch is idempotent).  Each
  value keeps the seq that decided it, so late batches merge into the same tables
  as the batch job makes.
* `stream_kanban_counts`: each micro-batch is reduced to the latest valid move of
  each request, compared with the stage known before it, and written with the new
  counts; the counts are the previous ones plus that batch's changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from upkeep.functions.predicates import blank_to_null, zero_to_null
from upkeep.model import Model
from upkeep.operators.changes import MOVED, first_reason, kind, latest_moves, rows_of, scrap_assets, scrap_notes, \
    with_changes
from upkeep.operators.reports import kanban_counts
from upkeep.operators.views import left_join
from upkeep.schema import SCHEMAS, STAGES
from upkeep.streaming.folding import FoldedTable, batch_folder, written


def feed_stream(spark: SparkSession, location: str, feed: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[feed])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(location)


# --- intake ----------------------------------------------------------------------

def intake_decisions(batch: DataFrame, equipment: DataFrame) -> DataFrame:
    """Validation and auto-fill of request submissions against an asset snapshot (batch or stream)."""
    asset = equipment.select(F.col("id").alias("equipment_id"), F.col("team_id").alias("_asset_team"),
                             F.col("default_technician_id").alias("_asset_tech"),
                             F.col("status").alias("_asset_status"), F.lit(True).alias("_asset_found"))
    b = batch.select("seq", "subject", zero_to_null("equipment_id").alias("equipment_id"),
                     zero_to_null("team_id").alias("_team"), zero_to_null("assigned_to").alias("_assignee"),
                     blank_to_null("type").alias("_type"), blank_to_null("priority").alias("_priority"))
    d = left_join(b, asset, "equipment_id").withColumn("reason", first_reason(
        (F.col("subject").isNull() | (F.col("subject") == "") | F.col("equipment_id").isNull(), "missing_fields"),
        (F.col("_asset_found").isNull(), "unknown_equipment"),
        (F.col("_asset_status") == "scrapped", "scrapped_equipment")))
    ok = F.col("reason").isNull()
    return d.select(
        "seq", kind(), "reason", F.when(ok, F.col("equipment_id")).alias("equipment_id"),
        F.when(ok, F.coalesce("_team", "_asset_team")).alias("team_id"),
        F.when(ok, F.coalesce("_assignee", "_asset_tech")).alias("assigned_to"),
        F.when(ok, F.coalesce("_type", F.lit("corrective"))).alias("type"),
        F.when(ok, F.coalesce("_priority", F.lit("medium"))).alias("priority"),
        F.when(ok, F.lit("new")).alias("stage"))


def stream_request_intake(spark: SparkSession, source: str, equipment: DataFrame, out: str,
                          checkpoint: str, files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    decided = intake_decisions(feed_stream(spark, source, "request_intake", files_per_trigger), equipment)
    writer = decided.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def intake_results(spark: SparkSession, out: str) -> DataFrame:
    """The appended results, one row per seq."""
    return spark.read.parquet(out).dropDuplicates(["seq"])


# --- stage changes -----------------------------------------------------------------

def _decide_moves(moves: DataFrame, requests: DataFrame) -> DataFrame:
    known = requests.select(F.col("id").alias("request_id"), F.col("equipment_id").alias("_asset"),
                            F.col("completed_date").alias("_completed"), F.lit(True).alias("_known"))
    return moves.dropDuplicates(["seq"]).join(known, "request_id", "left").withColumn("reason", first_reason(
        (F.col("stage").isNull() | ~F.col("stage").isin(*STAGES), "invalid_stage"),
        (F.col("_known").isNull(), "unknown_request"))).drop("_known")


DECIDED = "seq long, request_id long, stage string, reason string"
# A changed request as after the batch, with the seq of the moves that set its stage and its completion date.
CHANGED = ("request_id long, stage string, updated_at timestamp_ntz, completed_date date, moved_seq long, "
           "repaired_seq long, equipment_id long")
SCRAPPED = "id long, status string"
NOTED = "seq long, request_id long, actor_id long, received_at timestamp_ntz"


def stream_stage_changes(spark: SparkSession, source: str, requests: DataFrame, equipment: DataFrame, out: str,
                         checkpoint: str, files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Write what each micro-batch of moves changes below `out`: moves, requests, equipment, request_notes."""
    moves = feed_stream(spark, source, "stage_moves", files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decided = batch_folder(out, "moves", batch_id)
        _decide_moves(batch, requests).write.mode("overwrite").parquet(decided)
        accepted = batch.sparkSession.read.parquet(decided).where(F.col("reason").isNull())
        scraps = accepted.where(F.col("stage") == "scrap")
        hit = scraps.select(F.col("_asset").alias("id")).distinct()
        for table, rows in (
                ("requests", latest_moves(accepted).select(
                    *MOVED, "request_id", "moved_seq", "repaired_seq", F.col("_asset").alias("equipment_id"))),
                ("equipment", equipment.select("id").join(hit, "id", "left_semi")
                 .select("id", F.lit("scrapped").alias("status"))),
                ("request_notes", scraps.select("seq", "request_id", "actor_id", "received_at"))):
            rows.write.mode("overwrite").parquet(batch_folder(out, table, batch_id))

    writer = moves.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _merged_requests(spark: SparkSession, out: str) -> DataFrame:
    """Each changed request after all batches: per value, the batch whose deciding seq is the largest."""
    stamp = F.when(F.col("repaired_seq").isNotNull(), F.struct("repaired_seq", "completed_date"))
    return written(spark, f"{out}/requests", CHANGED).groupBy("request_id").agg(
        F.max(F.struct("moved_seq", "stage", "updated_at")).alias("_last"), F.max(stamp).alias("_stamp"),
        F.max("completed_date").alias("_stored"), F.max("equipment_id").alias("equipment_id")).select(
        "request_id", "equipment_id", "_last.stage", "_last.updated_at",
        # Without a repair, all batches carry the stored date.
        F.coalesce("_stamp.completed_date", "_stored").alias("completed_date"))


def stage_change_results(spark: SparkSession, out: str) -> DataFrame:
    """Per request with an accepted move: the same result as the batch board job."""
    # A redelivered move may be in several batches.
    counts = (written(spark, f"{out}/moves", DECIDED).where(F.col("reason").isNull()).dropDuplicates(["seq"])
              .groupBy("request_id").agg(F.count(F.lit(1)).alias("accepted_moves"),
                                         F.count(F.when(F.col("stage") == "scrap", 1)).alias("scrap_notes")))
    scrapped = written(spark, f"{out}/equipment", SCRAPPED).select(
        F.col("id").alias("equipment_id"), F.lit(True).alias("_hit")).distinct()
    return left_join(_merged_requests(spark, out), scrapped, "equipment_id", "request_id").join(
        counts, "request_id").select("request_id", "stage", "completed_date", "accepted_moves", "scrap_notes",
                                     F.coalesce("_hit", F.lit(False)).alias("asset_scrapped"))


def stage_change_tables(spark: SparkSession, out: str, model: Model) -> Model:
    """`model` with the changes of all batches merged in; equals the batch board job's tables."""
    moved = _merged_requests(spark, out).select(F.col("request_id").alias("id"),
                                                *[F.col(c).alias(f"_{c}") for c in MOVED])
    notes = scrap_notes(written(spark, f"{out}/request_notes", NOTED).dropDuplicates(["seq"]), model.request_notes)
    return model.with_tables(
        requests=with_changes("requests", model.requests, moved, **{c: F.col(f"_{c}") for c in MOVED}),
        equipment=scrap_assets(model.equipment, written(spark, f"{out}/equipment", SCRAPPED).select("id")),
        request_notes=rows_of("request_notes", model.request_notes).unionByName(rows_of("request_notes", notes)))


def stage_change_rejects(spark: SparkSession, out: str) -> DataFrame:
    return (written(spark, f"{out}/moves", DECIDED).where(F.col("reason").isNotNull())
            .dropDuplicates(["seq"]).select("seq", "reason"))


# --- lane counts ---------------------------------------------------------------------

# A request's latest move and the stage that it left, as after one batch.
LATEST = "request_id long, seq long, stage string, left_stage string"
COUNTS = "stage string, count long, batch_id long"


def _latest_moves(rows: DataFrame) -> DataFrame:
    """One row for each request, whatever number of batches moved it."""
    return rows.groupBy("request_id").agg(F.max(F.struct("seq", "stage", "left_stage")).alias("m")).select("request_id", "m.*")


def stream_kanban_counts(spark: SparkSession, source: str, requests: DataFrame, out: str, checkpoint: str,
                         files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Four lane counts, written after every micro-batch to a folder named by batch id, overwritten on retry.

    A micro-batch first shrinks to one row per request, its latest valid move, so a
    request with many moves costs one row per task.  That row counts where its seq is
    above those of all earlier batches; the lane it leaves is the one known before it.
    What earlier batches left is folded, so a micro-batch reads about as much after a thousand others as after ten.
    """
    moves = feed_stream(spark, source, "stage_moves", files_per_trigger)
    stored = requests.select(F.col("id").alias("request_id"), F.col("stage").alias("_stored"))
    moved = FoldedTable(f"{out}/latest", LATEST, _latest_moves)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        latest = (batch.where(F.col("stage").isin(*STAGES)).groupBy("request_id")
                  .agg(F.max(F.struct("seq", "stage")).alias("_new")).join(stored, "request_id"))
        # A retried batch must not see what its first try wrote.
        known = moved.read(session, below=batch_id).select("request_id", F.struct("seq", "stage").alias("_old"))
        changes = moved.add(
            latest.join(known, "request_id", "left")
            .where(F.col("_old").isNull() | (F.col("_new.seq") > F.col("_old.seq")))
            .select("request_id", "_new.seq", "_new.stage",
                    F.when(F.col("_old").isNull(), F.col("_stored")).otherwise(F.col("_old.stage")).alias("left_stage")), batch_id)
        steps = changes.select("stage", F.lit(1).alias("n")).union(
            changes.select("left_stage", F.lit(-1))).groupBy("stage").agg(F.sum("n").alias("_change"))
        before = (session.read.parquet(batch_folder(out, "counts", batch_id - 1)) if batch_id
                  else kanban_counts(requests).select("stage", "count"))
        (before.join(steps, "stage", "left")
         .select("stage", (F.col("count") + F.coalesce("_change", F.lit(0))).alias("count"))
         .write.mode("overwrite").parquet(batch_folder(out, "counts", batch_id)))

    writer = moves.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def lane_counts(spark: SparkSession, out: str, requests: DataFrame) -> DataFrame:
    """The counts after the last finished micro-batch (the stored stages before any)."""
    counts = written(spark, f"{out}/counts", COUNTS)
    last = counts.agg(F.max("batch_id")).first()[0]
    if last is None:
        return kanban_counts(requests).select("stage", "count")
    return counts.where(F.col("batch_id") == last).select("stage", "count")


# --- compacted move log ------------------------------------------------------------------

def effective_moves(moves: DataFrame) -> DataFrame:
    """The moves that still have an effect: of each request the last, the last to 'repaired' and all to 'scrap'."""
    row = F.struct(*MOVE_COLUMNS)
    last = moves.groupBy("request_id").agg(F.array_compact(F.array(
        F.max(row), F.max(F.when(F.col("stage") == "repaired", row)))).alias("rows")).select(F.inline("rows"))
    return last.union(moves.where(F.col("stage") == "scrap").select(*MOVE_COLUMNS)).dropDuplicates(["seq"])


MOVE_COLUMNS = [f.name for f in SCHEMAS["stage_moves"].fields]


def move_log(out: str) -> FoldedTable:
    """The compacted log of board moves below `out`."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["stage_moves"].fields)
    return FoldedTable(out, columns, effective_moves)


def stream_move_log(spark: SparkSession, source: str, requests: DataFrame, out: str, checkpoint: str,
                    files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Fold board moves as they arrive into a log that holds only those with an effect.

    The log changes the tables in the same way as all moves would, however the stream is cut and in whatever order it comes.
    """
    known = requests.select(F.col("id").alias("request_id"))
    log = move_log(out)

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(F.col("stage").isin(*STAGES)).join(known, "request_id", "left_semi").select(*MOVE_COLUMNS)
        log.add(effective_moves(valid), batch_id)

    writer = feed_stream(spark, source, "stage_moves", files_per_trigger).writeStream.foreachBatch(fold_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
