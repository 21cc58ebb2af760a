"""Exact token counts by a two-tier lookup inside the scan; no piece of text is ever shuffled.

The first tier is a broadcast table with the token counts of frequent pieces, taken from a
bounded sample of the texts.  The second is each worker's own memory of the pieces that it had
to encode.  The sample only decides which pieces are cheap: counts never depend on it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.encoding import Pieces, byte_level_encoder, is_byte_level
from upkeep.llm.texts import record_batch

#: Texts that the table of frequent pieces is made from, and its entries.
SAMPLED, FREQUENT = 2_000, 50_000
#: Characters of one sampled text that are looked at.
SAMPLED_CHARACTERS = 20_000

COUNTED = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


@lru_cache(maxsize=2)
def _lengths(spec: str, table) -> Pieces:
    coder = byte_level_encoder(spec)
    return Pieces(lambda piece: len(coder.plain(piece)), table.value)


@lru_cache(maxsize=2)
def _whole(kind: str, spec: bytes):
    """Counts a text's tokens with the vocabulary's own library."""
    if kind == "model":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=spec)
        return lambda text: len(model.encode(text, add_bos=False, add_eos=False))
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(spec.decode())
    model.no_padding()
    model.no_truncation()
    return lambda text: len(model.encode(text, add_special_tokens=False))


def _frequent(docs: DataFrame, spec: str) -> dict[str, int]:
    coder = byte_level_encoder(spec)
    # take() stops at the first partitions that suffice, where a limit would shuffle this many rows of each.
    texts = docs.where("text is not null").select(F.substring("text", 1, SAMPLED_CHARACTERS)).take(SAMPLED)
    counts = Counter(chain.from_iterable(islice(text.split(" "), 1, None) for (text,) in texts))
    return {piece: len(coder.plain(" " + piece)) for piece, _ in counts.most_common(FREQUENT)}


def count_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count UTF-8 bytes and tokens of every text: doc_id, n_bytes, n_tokens.

    `vocabulary` is a file for the `tokenizers` library (.json) or `sentencepiece` (.model).
    Counts equal what that library returns for the whole text, without added special tokens,
    padding or truncation.  Null and empty texts have 0 bytes and tokens.  Each row is counted
    for itself, so repeated rows come back repeated; other columns are ignored.
    """
    with open(vocabulary, "rb") as file:
        spec = file.read()
    kind = "model" if vocabulary.endswith(".model") else "json"
    by_piece = kind == "json" and is_byte_level(spec.decode())
    shared = spark.sparkContext.broadcast(spec)
    table = spark.sparkContext.broadcast(_frequent(docs, spec.decode()) if by_piece else {})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = _whole(kind, shared.value)
        if by_piece:
            spec = shared.value.decode()
            coder, lengths = byte_level_encoder(spec), _lengths(spec, table)

        def tokens(text: str) -> int:
            if not text:
                return 0
            if not by_piece or coder.has_special(text):
                return whole(text)
            first, *rest = coder.cut(text)
            return len(coder.plain(first)) + sum(map(lengths.__getitem__, rest))

        for batch in batches:
            texts = batch["text"].to_pylist()
            yield record_batch(COUNTED, (batch["doc_id"], [len(t.encode()) for t in texts], [tokens(t) for t in texts]))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
