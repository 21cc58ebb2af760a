"""Mix sources to target weights by a low-discrepancy schedule.

Multiples of the golden ratio, cut to their fractions, fill the unit interval evenly at every
length.  Laid over the sources' cumulative targets, they deal the slots of the mix, so each
source comes up in proportion at any point of the training run.  The k-th slot of a source takes
the k-th block of its documents in shuffled order; all blocks of a source have the same number
of words, and a source whose target exceeds its size starts over.

Only DataFrame functions are used.  A source may hold most of the documents: running totals and
slot numbers come from sorted parts, never from a window over a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.llm.texts import stored
from upkeep.operators.ranking import positions, sorted_parts

GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"
#: The mix has at least this many slots, and blocks of at most this many words.
LEAST_SLOTS, LONGEST_BLOCK = 1 << 14, 1 << 20
#: Slots that share a cell of the lookup from points to sources, on average.
SLOTS_PER_CELL = 16


class Mix(NamedTuple):
    """`documents`: row, doc_id, source, size, number (of its source).
    `sources`: number, source, source_size, target, words (the target in whole words).
    `pieces`: slot (place in the mix), row, doc_id, start (words of the document before), length.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add the sum of `value` over the earlier rows of the same group, summed part by part of a distributed sort."""
    parts = sorted_parts(df, [*map(F.col, group), *order])
    keys = [*group, "_part"]
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(*keys).agg(F.sum(value).alias("_sum")).select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0))).join(offsets, keys)
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_part", "_place", "_offset"))


def source_targets(spark: SparkSession, sized: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Each source's target: its weight's part of `share` times all words, at most `most` times its size.

    What the capped sources leave goes to the others by weight.  All targets are then one level
    times the weight, or the cap where that is lower, and the level rises until nothing is left over.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # UTF-8 sorts by code point.
    numbered = positions(totals, [], [F.col("source").asc_nulls_last()], name="number", start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = stored(spark, numbered.select("number", "source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap")), "sources")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        n, taken, free = sources.agg(F.count_if(full), F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not free:
            break
        level, capped = (wanted - (taken or 0)) / free, n
    target = F.least(F.col("cap").cast("double"), F.lit(level) * F.col("weight"))
    return sources.select("number", "source", "source_size", target.alias("target"), F.floor(target).alias("words"))


def slot_schedule(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """The slots of the mix: slot, number (of the source), block (of that source), width (its words)."""
    total = sources.agg(F.sum("words")).first()[0] or 0
    slots = max(LEAST_SLOTS, -(-total // LONGEST_BLOCK))
    cell = max(1, total * SLOTS_PER_CELL // slots)
    spans = running_total(sources.where("words > 0").select("number", "words"), [], [F.col("number")], "words", "first")
    cells = spans.select("*", F.explode(F.sequence(F.floor(F.col("first") / cell), F.floor((F.col("first") + F.col("words") - 1) / cell))).alias("cell"))
    point = F.floor((F.col("slot") * GOLDEN_RATIO % 1.0) * total)
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point).withColumn("cell", F.floor(F.col("point") / cell))
    dealt = points.join(cells, "cell").where((F.col("point") >= F.col("first")) & (F.col("point") < F.col("first") + F.col("words")))
    ranked = positions(dealt.select("slot", "number"), ["number"], [F.col("slot")], name="block", start=0)
    counts = sources.where("words > 0").select("number", "words").join(ranked.groupBy("number").agg(F.count("*").alias("n")), "number", "left")
    # A source too small for any point still gets a slot, at the end.
    missed = counts.where("n is null").select((F.col("number") + slots).alias("slot"), "number", F.lit(0).cast("long").alias("block"))
    widths = counts.select("number", F.ceil(F.col("words") / F.coalesce("n", F.lit(1))).alias("width"))
    return ranked.select("slot", "number", "block").union(missed).join(widths, "number")


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[int], share: float, most: int = 2, seed: int = 42) -> Mix:
    """Mix the documents (doc_id, text, source) by their sources' weights, given in order of the sources' names and repeated.

    The mix holds `share` times all words; no source, and so no document, is taken more than `most` times.
    A document's size is its number of words; null and empty texts have none and are in no piece.
    A null source is a source, the last.  Repeated rows are mixed each for itself.  An empty
    table gives no sources and no pieces.  Runs over the same rows give the same words.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(spark, docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size")), "document-sizes")
    sources = stored(spark, source_targets(spark, sized, weights, share, most), "source-targets")
    documents = sized.join(sources.select("number", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    shuffled = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    streams = running_total(documents.where("size > 0").select("row", "doc_id", "number", "size"), ["number"], shuffled, "size", "before")
    schedule = slot_schedule(spark, sources)
    widths = schedule.groupBy("number").agg(F.first("width").alias("width"))
    # Written, so that Spark knows its size and need not shuffle the documents by source.
    plans = stored(spark, sources.select("number", "source_size", "words").join(widths, "number"), "source-plans")
    rounds = streams.join(plans, "number").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round"))
    first = F.col("before") + F.col("round") * F.col("source_size")
    spans = rounds.select("row", "doc_id", "number", "width", first.alias("first"), F.least(first + F.col("size"), "words").alias("end")).where("first < end")
    blocks = spans.select("*", F.explode(F.sequence(F.floor(F.col("first") / F.col("width")), F.floor((F.col("end") - 1) / F.col("width")))).alias("block"))
    start = F.greatest("first", F.col("block") * F.col("width"))
    pieces = blocks.join(schedule.select("slot", "number", "block"), ["number", "block"]).select(
        "slot", "row", "doc_id", (start - F.col("first")).alias("start"), (F.least("end", (F.col("block") + 1) * F.col("width")) - start).alias("length"))
    return Mix(documents, sources, pieces)


def taken_words(mix: Mix) -> DataFrame:
    """Each document with its source's size and target and the words that the mix takes of it, repeats counted."""
    taken = mix.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    sources = mix.sources.select("number", "source_size", "target")
    return mix.documents.join(taken, "row", "left").join(sources, "number").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
