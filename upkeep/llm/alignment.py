"""Align the tokens of two vocabularies over the same text.

All tokens of both vocabularies are intervals of bytes.  Sorted by start, with the running maximum of
their ends, they fall into groups: a group ends where a token starts at or beyond all earlier
ends, which is where tokens of both vocabularies end together.  Tokens of one group are linked.
How many documents link two ids says how well they correspond; those counts cover the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from upkeep.llm.encoding import Pieces, byte_level_encoder, is_byte_level
from upkeep.llm.texts import record_batch, row_numbers, stored

#: Characters of text that are aligned at once; a longer text is aligned by itself.
AT_ONCE = 1_000_000
#: Id pairs whose counts are broadcast, about 50 bytes each; rarer pairs are joined.
BROADCAST_PAIRS = 1 << 18

ALIGNED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
ALIGNED_COLUMNS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"

_SPACED = re.compile(r" +[^ ]*")
_LONG_GAP = re.compile(r" (?!\S)")


class TokenPair:
    """Encodes with both vocabularies and knows each token's length in bytes.

    `byte_spec` is a plain byte-level vocabulary (JSON), `piece_model` a sentencepiece model that puts a
    space before the text and has no piece with a space after another character.  So no token of
    either reaches across a single space, and words can be encoded, and remembered, one by one.
    """

    def __init__(self, byte_spec: str, piece_model: bytes):
        self.coder = byte_level_encoder(byte_spec)
        self.model = SentencePieceProcessor(model_proto=piece_model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces that span words cannot be aligned word by word")
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.length_a = np.zeros(self.coder.whole.get_vocab_size(), np.int64)
        tokens = self.coder.coder.token_byte_values()
        self.length_a[[self.coder.coder.encode_single_token(t) for t in tokens]] = [len(t) for t in tokens]
        self.length_b = np.array([len(b) for b in self.bytes_b])
        self.words_a = Pieces(lambda word: self.coder.pack(self.coder.plain(word)))
        self.words_b = Pieces(self._encode_b)
        self.digits = len(str(max(len(self.length_a), len(self.length_b))))
        numbers = np.array([str(i).encode() for i in range(max(len(self.length_a), len(self.length_b)))], f"S{self.digits + 1}")
        self.numbers = numbers.view(np.uint8).reshape(len(numbers), -1)

    def _encode_b(self, spaced: str) -> bytes:
        """The ids of a word with its space, as 32-bit integers; none where they stand for other bytes than the word's."""
        # The library gives an empty text no space of its own.
        ids = self.model.encode(spaced[1:], add_bos=False, add_eos=False) if spaced != " " else [self.model.piece_to_id("▁")]
        return np.array(ids, "<u4").tobytes() if b"".join(self.bytes_b[i] for i in ids) == spaced.encode() else b""

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both vocabularies' ids of a space and the text; none where either stands for other bytes."""
        if not text:
            return _NONE, _NONE
        spaced = " " + text
        first, *rest = self.coder.cut(spaced)
        a = b"".join([self.coder.pack(self.coder.plain(first)), *map(self.words_a.__getitem__, rest)])
        words = [w[1:] for w in _SPACED.findall(spaced)] if _LONG_GAP.search(spaced) else rest
        b = b"".join(map(self.words_b.__getitem__, words))
        a, b = np.frombuffer(a, self.coder.kind), np.frombuffer(b, "<u4")
        size = len(spaced.encode())
        return (a, b) if self.length_a[a].sum() == size == self.length_b[b].sum() else (_NONE, _NONE)


_NONE = np.zeros(0, "<u4")


@lru_cache(maxsize=1)
def _token_pair(byte_spec: str, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_spec, piece_model)


def _distinct(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of `times` over each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def align(pair: TokenPair, texts: list[str]) -> Iterator[tuple]:
    """For each text: numbers of A and B tokens, of groups and of links, the groups as text, and the linked id pairs with how often."""
    encoded = [pair.encode(t) for t in texts]
    count_a, count_b = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
    a, b = (np.concatenate([_NONE, *(e[side] for e in encoded)]).astype(np.int64) for side in (0, 1))
    end = np.concatenate([np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])])
    start = end - np.concatenate([pair.length_a[a], pair.length_b[b]])
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks) - 1
    group_a, group_b = group[: len(a)], group[len(a) :]
    n_groups = int(breaks.sum())
    # Tokens of both vocabularies cover the same texts, so each group has some of both.
    text_of = np.empty(n_groups, np.int64)
    text_of[group_a] = np.repeat(np.arange(len(texts)), count_a)

    ids = np.concatenate([a, b])
    order = np.argsort(2 * group + side, kind="stable")
    place = (2 * group + side)[order]
    mark = np.full(len(order), ord(";"), np.uint8)
    mark[:-1][place[1:] == place[:-1]] = ord(",")
    mark[:-1][(place[1:] != place[:-1]) & (place[1:] // 2 == place[:-1] // 2)] = ord("|")
    written = pair.numbers[ids[order]]
    written[:, -1] = mark

    # Expand ids within a group once each, however often they repeat there.
    size_a, size_b = len(pair.length_a), len(pair.length_b)
    key_a, times_a = _distinct(group_a * size_a + a, np.ones(len(a), np.int64))
    key_b, times_b = _distinct(group_b * size_b + b, np.ones(len(b), np.int64))
    per_group = np.bincount(key_b // size_b, minlength=n_groups)
    first_b = np.cumsum(per_group) - per_group
    repeats = per_group[key_a // size_a]
    at_a = np.repeat(np.arange(len(key_a)), repeats)
    at_b = np.arange(len(at_a)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + first_b[key_a[at_a] // size_a]
    ids_of_pair = key_a[at_a] % size_a * size_b + key_b[at_b] % size_b
    keys, times = _distinct(text_of[key_a[at_a] // size_a] * (size_a * size_b) + ids_of_pair, times_a[at_a] * times_b[at_b])

    texts_at = np.arange(len(texts) + 1)
    pair_at = np.searchsorted(keys, texts_at * (size_a * size_b))
    token_at = np.concatenate([[0], np.cumsum(count_a + count_b)])
    groups_in = np.bincount(text_of, minlength=len(texts))
    pairs = keys % (size_a * size_b)
    for i in range(len(texts)):
        rows = written[token_at[i] : token_at[i + 1]].tobytes().replace(b"\0", b"")[:-1]
        part = slice(pair_at[i], pair_at[i + 1])
        yield int(count_a[i]), int(count_b[i]), int(groups_in[i]), int(times[part].sum()), rows.decode(), pairs[part], times[part]


def _portions(texts: list[str]) -> Iterator[slice]:
    """Cuts of the list into runs of at most AT_ONCE characters, or one text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > AT_ONCE:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def align_texts(spark: SparkSession, docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Align the tokens of every text (doc_id, text) under a byte-level (A) and a sentencepiece vocabulary (B).

    Both encode a space and the text, without special tokens.  Returns a written table with one row per text: row
    (a number of its own), doc_id, n_a, n_b (tokens), n_groups, n_links (linked pairs of tokens), groups (`a1,a2|b1;a3|b2,b3`:
    the ids of A and B in each group), and pairs and times (distinct linked ids as one number, and how often).  Texts
    that are null or empty, or that a vocabulary does not give back byte for byte, have no tokens.
    Repeated rows are aligned each for itself; other columns are ignored.
    """
    with open(byte_vocabulary, encoding="utf-8") as file:
        byte_spec = file.read()
    if not is_byte_level(byte_spec):
        raise ValueError(f"{byte_vocabulary} is not a plain byte-level vocabulary")
    with open(piece_vocabulary, "rb") as file:
        shared = spark.sparkContext.broadcast((byte_spec, file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, numbers = _token_pair(*shared.value), row_numbers()
        for batch in batches:
            texts, ids = batch["text"].to_pylist(), batch["doc_id"]
            for part in _portions(texts):
                made = list(align(pair, texts[part]))
                rows = [next(numbers) for _ in made]
                yield record_batch(ALIGNED, (rows, ids[part.start : part.stop], *zip(*made)))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(spark, rows.mapInArrow(run, ALIGNED_COLUMNS), "aligned-texts")


def link_counts(spark: SparkSession, aligned: DataFrame, size_b: int) -> DataFrame:
    """For each linked id pair: how many texts link it (n), and whether no partner of its A id is linked by more (best)."""
    counts = stored(spark, aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "link-counts")
    id_a = F.floor(F.col("pair") / size_b)
    # At most one row for each id of the vocabulary.
    most = counts.groupBy(id_a.alias("a")).agg(F.max("n").alias("most"))
    return counts.withColumn("a", id_a).join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_strength(spark: SparkSession, aligned: DataFrame, piece_vocabulary: str) -> DataFrame:
    """For each row of `align_texts` with links: n_best (links to a best partner of their A id) and count_sum (counts over all links).

    The counts of frequent pairs, which make up most links, are broadcast in a table of bounded size; only the rest is joined.
    """
    size_b = SentencePieceProcessor(model_file=piece_vocabulary).get_piece_size()
    counts = stored(spark, link_counts(spark, aligned, size_b), "links")
    power = F.floor(F.log2("n")).cast("int")
    least, room = 0, BROADCAST_PAIRS
    sizes = {r["power"]: r["pairs"] for r in counts.groupBy(power.alias("power")).agg(F.count("*").alias("pairs")).collect()}
    for level in sorted(sizes, reverse=True):
        room -= sizes[level]
        if room < 0:
            least = level + 1
            break
    frequent = F.broadcast(counts.where(power >= least))
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))

    def summed(df: DataFrame) -> DataFrame:
        return df.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    found = summed(links.join(frequent, "pair"))
    if room < 0:
        rest = links.join(frequent.select("pair"), "pair", "left_anti").join(counts.where(power < least), "pair")
        found = found.union(summed(rest)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found
