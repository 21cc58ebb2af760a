"""Compacted stream tables: laws of the move log, level reading cost, stops at any point."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from upkeep.model import Model, read_feed
from upkeep.operators.changes import move_stage
from upkeep.streaming import folding
from upkeep.streaming.jobs import MOVE_COLUMNS, effective_moves, lane_counts, move_log, stream_kanban_counts, stream_move_log


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def plain_log(m: Model, moves) -> set[tuple]:
    known = {r.id for r in m.requests.select("id").collect()}
    valid = {tuple(r) for r in moves.collect() if r.request_id in known and r.stage in ("new", "in_progress", "repaired", "scrap")}
    last, repaired = {}, {}
    for move in sorted(valid):
        last[move[1]] = move
        if move[3] == "repaired":
            repaired[move[1]] = move
    return {*last.values(), *repaired.values(), *(v for v in valid if v[3] == "scrap")}


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """The moves of the odd tables in 23 files that arrive in no order, some rows in two of them."""
    folder = str(tmp_path_factory.mktemp("moves"))
    moves = read_feed(spark, data_dir("odd"), "stage_moves")
    again = moves.where("seq % 50 = 0")
    moves.union(again).repartition(23, F.xxhash64("seq", F.rand(1))).write.parquet(f"{folder}/stage_moves.parquet")
    return f"{folder}/stage_moves.parquet"


def test_the_log_holds_the_moves_with_an_effect_however_the_stream_is_cut(spark, arrivals, tmp_path):
    m = Model.load(spark, data_dir("odd"))
    moves = read_feed(spark, data_dir("odd"), "stage_moves")
    want = plain_log(m, moves)
    for files in (1, None):
        out = str(tmp_path / f"log-{files}")
        stream_move_log(spark, arrivals, m.requests, out, f"{out}-checkpoint", files).awaitTermination()
        log = move_log(out).read(spark)
        assert log.columns == MOVE_COLUMNS and rows(log) == want
    assert rows(effective_moves(log)) == want
    for table in ("requests", "equipment"):
        assert rows(move_stage(m, log).model.table(table)) == rows(move_stage(m, moves).model.table(table))
    notes = [rows(move_stage(m, x).model.request_notes.drop("id")) for x in (log, moves)]
    assert notes[0] == notes[1]


def test_a_batch_reads_one_base_and_the_few_batches_after_it(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folding, "FOLD_EVERY", 4)
    table = folding.FoldedTable(str(tmp_path), "k long, v long", lambda df: df.groupBy("k").agg(F.max("v").alias("v")))
    for i in range(11):
        table.add(spark.createDataFrame([(i % 3, i), (9, i)], "k long, v long").coalesce(1), i)
        assert rows(table.read(spark)) == {(k, max(v for v in range(i + 1) if v % 3 == k)) for k in range(min(i + 1, 3))} | {(9, i)}
    used = {f.split("/")[-2] for f in table.read(spark).inputFiles()}
    assert {f.split("/")[-3] for f in table.read(spark).inputFiles()} == {"bases", "batches"} and "batch_id=7" in used


@pytest.mark.parametrize("lost", ["bases", "bases_noted"])
def test_a_stop_while_folding_loses_nothing(spark, tmp_path, monkeypatch, lost):
    monkeypatch.setattr(folding, "FOLD_EVERY", 2)
    table = folding.FoldedTable(str(tmp_path), "k long, v long", lambda df: df.groupBy("k").agg(F.max("v").alias("v")))
    real = folding.batch_folder

    def stop(out, name, batch_id):
        if name == lost and batch_id == 3:
            raise InterruptedError
        return real(out, name, batch_id)

    batches = [spark.createDataFrame([(1, i), (i, i)], "k long, v long") for i in range(5)]
    for i in range(3):
        table.add(batches[i], i)
    monkeypatch.setattr(folding, "batch_folder", stop)
    with pytest.raises(InterruptedError):
        table.add(batches[3], 3)
    monkeypatch.setattr(folding, "batch_folder", real)
    assert rows(table.read(spark)) == {(0, 0), (1, 3), (2, 2), (3, 3)}
    # The stream runs the unfinished batch again.
    for i in (3, 3, 4):
        table.add(batches[i], i)
    assert rows(table.read(spark)) == {(0, 0), (1, 4), (2, 2), (3, 3), (4, 4)}


def test_lane_counts_stay_right_over_many_batches(spark, arrivals, tmp_path):
    m = Model.load(spark, data_dir("odd"))
    out = str(tmp_path)
    stream_kanban_counts(spark, arrivals, m.requests, out, f"{out}/checkpoint", 1).awaitTermination()
    after = move_stage(m, read_feed(spark, data_dir("odd"), "stage_moves")).model.requests
    want = {r.stage: r["count"] for r in after.groupBy("stage").count().collect()}
    assert {r.stage: r["count"] for r in lane_counts(spark, out, m.requests).collect()} == {s: want[s] for s in ("new", "in_progress", "repaired", "scrap")}
