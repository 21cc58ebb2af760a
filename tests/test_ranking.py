"""Ranking in sorted parts, dense ids and the segmented scan against brute-force answers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from upkeep.model import read_feed, read_table
from upkeep.operators.quality import assign_ids
from upkeep.operators.ranking import last_before, positions
from upkeep.operators.reports import kanban_lanes


def test_positions_equal_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    # One group holds most rows, as a hot key would.
    rows = [(("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}"), rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, t int, id bigint")
    order = [F.col("t").desc(), F.col("id").desc()]
    got = positions(df, ["g"], order, name="p").select("id", "p")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("p"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.fixture(params=[3, 200])
def parts(spark, request):
    """Sorts into this many parts, which Spark may not merge."""
    merge, count = "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions"
    before = spark.conf.get(count)
    spark.conf.set(merge, "false")
    spark.conf.set(count, str(request.param))
    yield request.param
    spark.conf.unset(merge)
    spark.conf.set(count, before)


def test_assign_ids_dense_for_any_number_of_parts(spark, parts):
    seqs = random.Random(3).sample(range(10 ** 12, 10 ** 12 + 10 ** 9), 3000)
    got = assign_ids(spark.createDataFrame([(s,) for s in seqs], "seq bigint"), 100).collect()
    assert {r.seq: r.id for r in got} == {s: 100 + k for k, s in enumerate(sorted(seqs))}


def test_lanes_of_requests_created_at_one_time(spark, parts):
    df = spark.range(1, 2001).select("id", F.lit("new").alias("stage"),
                                     F.lit("2024-05-01 08:00:00").cast("timestamp_ntz").alias("created_at"))
    got = {r.request_id: r.position for r in kanban_lanes(df).collect()}
    assert got == {i: 2001 - i for i in range(1, 2001)}


def test_assign_ids_on_the_intake_feed(spark):
    folder = data_dir("odd")
    batch = read_feed(spark, folder, "request_intake").select("seq")
    start = read_table(spark, folder, "requests").agg(F.max("id")).first()[0] + 1
    got = sorted((r.seq, r.id) for r in assign_ids(batch, start).collect())
    assert [i for _, i in got] == list(range(start, start + len(got)))


def test_last_before_matches_a_sequential_scan(spark, parts):
    rnd = random.Random(11)
    rows = []
    for seq in range(1500):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 20)}"
        sets = rnd.random() < 0.4
        value = rnd.choice([None, "a", "b", "c"])
        rows.append((key, seq * 13, sets, value))
    df = spark.createDataFrame(rows, "k string, seq bigint, v_set boolean, v string")
    got = last_before(df, ["k"], "seq", ["v"])
    got = {(r.k, r.seq): (None if r.prev_v is None else ("set", r.prev_v.v)) for r in got.collect()}
    last: dict[str, tuple | None] = {}
    for k, seq, sets, value in sorted(rows, key=lambda r: r[1]):
        assert got[(k, seq)] == last.get(k), (k, seq)
        if sets:
            last[k] = ("set", value)
