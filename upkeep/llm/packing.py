"""Pack token ids into fixed-length training sequences: concatenate and cut.

The first pass encodes each text once and stores its ids with the running total inside its
partition.  The partitions' totals, one number each, give every partition's global offset.  The
second pass cuts each text at the multiples of the sequence length that fall into it.  Only the
last sequence is short, and no data is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.encoding import Pieces, byte_level_encoder, is_byte_level
from upkeep.llm.texts import record_batch, stored

ENCODED = pa.schema([("doc_id", pa.int64()), ("part", pa.int64()), ("before", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


@lru_cache(maxsize=2)
def _packed(spec: str) -> Pieces:
    coder = byte_level_encoder(spec)
    return Pieces(lambda piece: coder.pack(coder.plain(piece)))


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Each text's ids, closed by `end_id`, as little-endian integers of the vocabulary's width (2 or 4 bytes)."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    if not is_byte_level(spec):
        raise ValueError(f"{vocabulary} is not a plain byte-level vocabulary")
    shared = spark.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packed = byte_level_encoder(shared.value), _packed(shared.value)
        end, width = coder.pack([end_id]), coder.kind.itemsize

        def ids(text: str) -> bytes:
            if coder.has_special(text):
                return coder.pack(coder.whole.encode(text, add_special_tokens=False).ids) + end
            first, *rest = coder.cut(text)
            return b"".join([coder.pack(coder.plain(first)), *map(packed.__getitem__, rest), end])

        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            made = [ids(t) for t in batch["text"].to_pylist()]
            lengths = [len(x) // width for x in made]
            before = list(accumulate(lengths, initial=total))
            total = before.pop()
            yield record_batch(ENCODED, (batch["doc_id"], [part] * len(made), before, lengths, made))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, part long, before long, doc_tokens long, ids binary")


def pack_texts(spark: SparkSession, docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the concatenated ids of all texts into sequences of `length` ids; only the last may be shorter.

    One row per piece of a text: doc_id, start (ids of its text before it), length, doc_tokens
    (ids of its text with the end), sequence_id, offset (its place in the sequence) and ids
    (little-endian unsigned 32-bit).  A null or empty text is its end id alone.  Repeated rows are packed each
    for itself.  Other columns are ignored; an empty table gives no pieces.
    """
    encoded = stored(spark, encode_texts(spark, docs, vocabulary, end_id), "encoded-texts")
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("n")).orderBy("part").collect()
    offsets = spark.sparkContext.broadcast(dict(zip([r["part"] for r in totals], accumulate([r["n"] for r in totals], initial=0))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                n = row["doc_tokens"]
                ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // n}").astype("<u4")
                first = offsets.value[row["part"]] + row["before"]
                start = 0
                while start < n:
                    sequence, offset = divmod(first + start, length)
                    size = min(length - offset, n - start)
                    out.append((row["doc_id"], start, size, n, sequence, offset, ids[start : start + size].tobytes()))
                    start += size
            if out:
                yield record_batch(PIECES, zip(*out))

    return encoded.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
