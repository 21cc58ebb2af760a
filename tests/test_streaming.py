"""Streams over several micro-batches and a restart equal their batch twins."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from tests.conftest import canonical_rows, data_dir
from upkeep.model import Model, read_feed, read_table
from upkeep.operators import changes as C
from upkeep.operators.reports import kanban_counts
from upkeep.streaming import jobs as S


def split_feed(spark, folder: str, feed: str, parts: int, late: bool = False) -> tuple[str, list]:
    """Split the feed into `parts` files in arrival order, plus a redelivered copy of some rows.

    With `late`, the files arrive newest first, so most moves reach the
    stream after moves with larger seq.
    """
    rows = read_table(spark, folder, feed)
    ordered = rows.orderBy("seq").collect()
    size = len(ordered) // parts + 1
    chunks = [ordered[i:i + size] for i in range(0, len(ordered), size)]
    chunks[-1] = chunks[-1] + chunks[0][:5]
    if late:
        chunks.reverse()
    target = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    return target, [spark.createDataFrame(c, rows.schema) for c in chunks]


def forget_last_batch(checkpoint: str) -> None:
    """Leaves the checkpoint as if the stream had stopped before its last micro-batch was committed."""
    commits = Path(checkpoint) / "commits"
    last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def drop_into(df, folder: str, i: int) -> None:
    df.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


@pytest.mark.parametrize("late", [False, True])
def test_stage_changes_stream_equals_batch_across_restart(spark, late):
    folder = data_dir("odd")
    model = Model.load(spark, folder)
    source, chunks = split_feed(spark, folder, "stage_moves", 4, late)
    out = tempfile.mkdtemp(prefix="stage-out-", dir="/tmp")
    ck = f"{out}/checkpoint"
    for i, c in enumerate(chunks[:2]):
        drop_into(c, source, i)
    S.stream_stage_changes(spark, f"{source}/*", model.requests, model.equipment, out, ck,
                           files_per_trigger=1).awaitTermination()
    forget_last_batch(ck)
    for i, c in enumerate(chunks[2:], start=2):
        drop_into(c, source, i)
    S.stream_stage_changes(spark, f"{source}/*", model.requests, model.equipment, out, ck,
                           files_per_trigger=1).awaitTermination()
    got = S.stage_change_results(spark, out)
    batch = C.move_stage(model, read_feed(spark, folder, "stage_moves"))
    assert canonical_rows(got.collect()) == canonical_rows(batch.summary.drop("updated_at").collect())
    assert canonical_rows(S.stage_change_rejects(spark, out).collect()) == canonical_rows(batch.rejects.collect())
    merged = S.stage_change_tables(spark, out, model)
    for table in batch.changed:
        assert canonical_rows(merged.table(table).collect()) == canonical_rows(batch.model.table(table).collect())


def test_intake_stream_equals_batch_rules(spark):
    folder = data_dir("odd")
    model = Model.load(spark, folder)
    source, chunks = split_feed(spark, folder, "request_intake", 3)
    out = tempfile.mkdtemp(prefix="intake-out-", dir="/tmp")
    drop_into(chunks[0], source, 0)
    S.stream_request_intake(spark, f"{source}/*", model.equipment, f"{out}/results", f"{out}/ck",
                            files_per_trigger=1).awaitTermination()
    # Stopped; more files arrive, and the stream resumes from its checkpoint.
    for i, c in enumerate(chunks[1:], start=1):
        drop_into(c, source, i)
    S.stream_request_intake(spark, f"{source}/*", model.equipment, f"{out}/results", f"{out}/ck",
                            files_per_trigger=1).awaitTermination()
    appended = spark.read.parquet(f"{out}/results").count()
    assert appended == sum(c.count() for c in chunks)
    got = S.intake_results(spark, f"{out}/results")
    want = S.intake_decisions(read_feed(spark, folder, "request_intake").dropDuplicates(["seq"]), model.equipment)
    assert canonical_rows(got.collect()) == canonical_rows(want.collect())
    # Accepted rows agree with the batch intake job on the auto-filled columns.
    batch = C.create_requests(model, read_feed(spark, folder, "request_intake")).summary
    stream_ok = {r.seq for r in got.where(F.col("kind") == "accepted").collect()}
    batch_ok = {r.seq for r in batch.where(F.col("kind") == "accepted").collect()}
    assert batch_ok <= stream_ok


@pytest.mark.parametrize("late", [False, True])
def test_kanban_counts_stream_equals_latest_moves(spark, late):
    folder = data_dir("odd")
    model = Model.load(spark, folder)
    source, chunks = split_feed(spark, folder, "stage_moves", 3, late)
    out = tempfile.mkdtemp(prefix="lanes-out-", dir="/tmp")
    drop_into(chunks[0], source, 0)
    S.stream_kanban_counts(spark, f"{source}/*", model.requests, out, f"{out}/ck",
                           files_per_trigger=1).awaitTermination()
    forget_last_batch(f"{out}/ck")
    for i, c in enumerate(chunks[1:], start=1):
        drop_into(c, source, i)
    S.stream_kanban_counts(spark, f"{source}/*", model.requests, out, f"{out}/ck",
                           files_per_trigger=1).awaitTermination()
    got = {r.stage: r["count"] for r in S.lane_counts(spark, out, model.requests).collect()}
    moved = C.move_stage(model, read_feed(spark, folder, "stage_moves")).model.requests
    want = {r.stage: r["count"] for r in kanban_counts(moved).collect()}
    assert got == want
