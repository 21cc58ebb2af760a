"""Ranked search of words, exact, by best-first splitting of document intervals.

Each task turns its documents into blocks of posting lists with the score that every posting
gives.  A sparse table over the lists answers which posting of a list is the largest between two
documents.  The sum of those answers over an item's words bounds every document of an interval.  The
interval with the highest bound is split at the document of its largest posting, which is scored, until no
bound reaches the scores already found.  Short intervals are scored whole.

Items are the queries: words that no item holds are never stored, and a task returns
only its best documents for each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.texts import record_batch, stored, utf8
from upkeep.operators.ranking import top_n

#: Bytes of item texts that are searched for in one pass over the documents.
ITEM_BYTES = 1 << 24
#: Postings in one block, documents of an interval that is scored whole, intervals that are split at once.
BLOCK_POSTINGS, SHORT, AT_ONCE = 1 << 20, 64, 64
#: How strongly a document's length counts, in hundredths, and the scales of the score.
LENGTH_SHARE, SCALE = 90, 1000

FOUND = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
POSTINGS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("tf", pa.list_(pa.int32()))])

#: ASCII letters and digits stay, capitals become small, other ASCII becomes a space; bytes of other scripts stay.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def term_weight(n_docs: int, held_by: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by + 1)))


def find_postings(spark: SparkSession, docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each text: doc_id, n (words), and terms and tf (the vocabulary's words in it, and how often)."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            n, terms, tf = [], [], []
            for text in batch["utf8_text"].to_pylist():
                words = words_of(text)
                found = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                distinct, times = np.unique(found[found >= 0], return_counts=True)
                n.append(len(words))
                terms.append(distinct)
                tf.append(times)
            yield record_batch(POSTINGS, (batch["doc_id"], n, terms, tf))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("utf8_text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>")


class Block:
    """Posting lists of some documents, by term and then document, with a sparse table of the largest posting."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impact: np.ndarray, size: int):
        keys = terms * size + docs
        order = np.argsort(keys)
        self.size, self.keys, self.impact = size, keys[order], impact[order]
        self.docs = self.keys % size
        longest = int(np.bincount(terms).max()) if len(terms) else 1
        self.largest = [np.arange(len(keys), dtype=np.int32)]
        for level in range(longest.bit_length() - 1):
            last, step = self.largest[-1], 1 << level
            left, right = last[:-step], last[step:]
            self.largest.append(np.where(self.impact[left] >= self.impact[right], left, right))

    def find(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The first posting of each term in this document or a later one."""
        return np.searchsorted(self.keys, terms * self.size + docs)

    def largest_between(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest posting of each range and what it adds to a score; 0 for empty ranges."""
        at, value = np.zeros(first.shape, np.int64), np.zeros(first.shape, np.int64)
        length = end - first
        level = np.frexp(length.astype(np.float64))[1] - 1
        for power in np.unique(level[length > 0]):
            here = np.nonzero((level == power) & (length > 0))
            left, right = self.largest[power][first[here]], self.largest[power][end[here] - (1 << int(power))]
            at[here] = np.where(self.impact[left] >= self.impact[right], left, right)
            value[here] = self.impact[at[here]]
        return at, value


def search_block(block: Block, doc_ids: np.ndarray, terms: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of `best` and of the block's documents for an item with these terms; equal scores by id."""
    zero = np.zeros(len(terms), np.int64)
    first, end = block.find(terms, zero)[None], block.find(terms + 1, zero)[None]
    held = first[0] < end[0]
    if not held.any():
        return best
    terms, first, end = terms[held], first[:, held], end[:, held]
    low, high = np.array([0]), np.array([block.size])
    at, value = block.largest_between(first, end)
    bound = value.sum(axis=1)
    while len(low):
        # A document with the k-th score may still win by its id.
        open_ = np.flatnonzero(bound >= (best[0][-1] if len(best[0]) == k else 1))
        if len(open_) > AT_ONCE:
            chosen = open_[np.argpartition(-bound[open_], AT_ONCE)]
            now, later = chosen[:AT_ONCE], chosen[AT_ONCE:]
        else:
            now, later = open_, open_[:0]
        short = high[now] - low[now] <= SHORT
        whole, split = now[short], now[~short]
        scores, docs = _score_whole(block, first[whole], end[whole])
        # The document of the largest posting cuts its interval in two.
        largest = value[split].argmax(axis=1)
        cut = block.docs[at[split, largest]]
        middle = block.find(np.broadcast_to(terms, first[split].shape), cut[:, None])
        held = (middle < end[split]) & (block.docs[np.minimum(middle, len(block.docs) - 1)] == cut[:, None])
        scores = np.concatenate([scores, np.where(held, block.impact[np.minimum(middle, len(block.docs) - 1)], 0).sum(axis=1)])
        docs = np.concatenate([docs, cut])
        best = _keep_best(best, scores, doc_ids[docs], k)
        new_first, new_end = np.concatenate([first[split], middle + held]), np.concatenate([middle, end[split]])
        new_at, new_value = block.largest_between(new_first, new_end)
        low, high = np.concatenate([low[later], low[split], cut + 1]), np.concatenate([high[later], cut, high[split]])
        first, end = np.concatenate([first[later], new_first]), np.concatenate([end[later], new_end])
        at, value = np.concatenate([at[later], new_at]), np.concatenate([value[later], new_value])
        bound = np.concatenate([bound[later], new_value.sum(axis=1)])
    return best


def _score_whole(block: Block, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The scores of all documents that hold a posting of these ranges."""
    length = (end - first).ravel()
    at = np.repeat(first.ravel() - (np.cumsum(length) - length), length) + np.arange(length.sum())
    docs, which = np.unique(block.docs[at], return_inverse=True)
    scores = np.zeros(len(docs), np.int64)
    np.add.at(scores, which, block.impact[at])
    return scores, docs


def _keep_best(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    good = scores >= (best[0][-1] if len(best[0]) == k else 1)
    scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], ids[good]])
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows put together until they hold BLOCK_POSTINGS postings."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch["terms"].flatten())
        if postings >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


#: Stands for a missing id, so that it comes last among equal scores.
NO_ID = np.iinfo(np.int64).max


def best_documents(spark: SparkSession, docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """Each task's k best documents for each of these items (number, distinct words): item, doc_id, score."""
    vocabulary = {word: i for i, word in enumerate(sorted({w for _, words in items for w in words}))}
    postings = stored(spark, find_postings(spark, docs, vocabulary), "postings")
    n_docs, total = postings.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    # One row for each word of the items at most.
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = n
    weights = np.array([term_weight(n_docs, int(n)) for n in held_by], np.int64)
    shared = spark.sparkContext.broadcast((weights, [(i, np.array([vocabulary[w] for w in words], np.int64)) for i, words in items]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        none = np.zeros(0, np.int64)
        best = {i: (none, none) for i, _ in queries}
        for table in _blocks(batches):
            ids = table["doc_id"].fill_null(NO_ID).to_numpy()
            norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // total if n else 0 for n in table["n"].to_pylist()], np.int64)
            lists = table["terms"].combine_chunks()
            doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            term = lists.flatten().to_numpy().astype(np.int64)
            tf = table["tf"].combine_chunks().flatten().to_numpy().astype(np.int64)
            impact = weights[term] * (SCALE**3 * tf // (SCALE * tf + 8 * norm[doc]))
            counts = impact > 0
            block = Block(term[counts], doc[counts], impact[counts], len(ids))
            for i, terms in queries:
                best[i] = search_block(block, ids, terms, k, best[i])
        found = [(i, None if d == NO_ID else int(d), int(s)) for i, kept in best.items() for s, d in zip(*kept)]
        if found:
            yield record_batch(FOUND, zip(*found))

    return postings.mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents (doc_id, text) that score highest for each item (item_id, text): item_id, rank, doc_id, score.

    Words are runs of letters and digits of any script, A-Z in lower case.  A word counts more
    the fewer documents hold it, the more often it occurs in the document and the shorter that is; all in
    whole numbers, so results are exact.  Equal scores rank by doc_id, rows without one last.
    Fewer than k documents come back if fewer share a word with the item; null and empty texts share
    none.  Rows with the same item_id are one item.  Repeated documents rank each for itself.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), utf8().alias("utf8_text")).distinct()
    size = items.agg(F.sum(F.length("utf8_text"))).first()[0] or 0
    passes = max(1, -(-size // ITEM_BYTES))
    found = []
    for part in range(passes):
        texts = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect()
        words: dict[int | None, set[bytes]] = {}
        for item, text in texts:
            words.setdefault(item, set()).update(words_of(text))
        names = list(words)
        best = best_documents(spark, docs, [(i, sorted(words[name])) for i, name in enumerate(names)], k)
        ranked = top_n(best, ["item"], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], k)
        numbered = spark.createDataFrame(list(enumerate(names)), "item long, item_id long")
        found.append(ranked.join(F.broadcast(numbered), "item").select("item_id", "rank", "doc_id", "score"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
