"""Find passages of benchmark items in texts by a prefix-filtered join on word shingles.

An item's windows of consecutive words must occur exactly.  Shingles are ordered by how often the
texts hold them.  For exact containment the necessary prefix of a window is its rarest
shingle alone.  So texts look up rare shingles only; the shingle's place fixes where the window
must start, bounds reject windows that the text is too short for, and the rest is compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.texts import annotated, free_name, record_batch, slices, utf8

WINDOW, SHINGLE = 13, 3
#: Benchmark items that are searched for at once; more take further passes inside the same tasks.
ITEMS_AT_ONCE = 5_000
#: Places in a batch that are compared at once.
COMPARED = 2_000_000

#: A-Z become lower case; other ASCII characters that are no digits or letters separate words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class Windows:
    """The distinct windows of some items, as numbers of words, filed under one shingle each."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for at in range(max(1, len(numbers) - WINDOW + 1) if numbers else 0):
                owners[tuple(numbers[at : at + WINDOW])] |= {item_id} - {None}
        self.windows = list(owners)
        self.owners = list(owners.values())
        self.base = len(self.vocabulary) + 1
        if self.base**SHINGLE >= 1 << 63:
            raise ValueError("too many different words in one group of benchmark items")
        self.lengths = np.array([len(w) for w in self.windows], np.int64)
        self.sizes = sorted({min(SHINGLE, n) for n in self.lengths.tolist()})
        self.words = np.zeros((len(self.windows), WINDOW), np.int64)
        for i, window in enumerate(self.windows):
            self.words[i, : len(window)] = window

    def codes(self, numbers: np.ndarray, size: int) -> np.ndarray:
        """The code of the shingle that starts at each number; 0 where a word is unknown."""
        n = max(0, len(numbers) - size + 1)
        code, known = np.zeros(n, np.int64), np.ones(n, bool)
        for j in range(size):
            code = code * self.base + numbers[j : j + n]
            known &= numbers[j : j + n] > 0
        return np.where(known, code, 0)

    def shingles(self, size: int) -> np.ndarray:
        chosen = self.words[np.minimum(self.lengths, SHINGLE) == size]
        return np.unique(np.concatenate([[0], *(self.codes(w, size) for w in chosen)]))[1:] if len(chosen) else np.zeros(0, np.int64)

    def file(self, counts: dict[int, dict[int, int]]) -> None:
        """File each window under its rarest shingle; counts: occurrences by size and code."""
        self.filed = {}
        for size in self.sizes:
            own = np.flatnonzero(np.minimum(self.lengths, SHINGLE) == size)
            keys, places = [], []
            for w in own:
                codes = self.codes(self.words[w, : self.lengths[w]], size).tolist()
                place = min(range(len(codes)), key=lambda i: (counts[size].get(codes[i], 0), codes[i], i))
                keys.append(codes[place])
                places.append(place)
            order = np.argsort(keys, kind="stable")
            unique, first, many = np.unique(np.array(keys, np.int64)[order], return_index=True, return_counts=True)
            self.filed[size] = unique, first, many, own[order], np.array(places, np.int64)[order]

    def numbered(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' words as numbers (0: not in any item), a 0 after each text, and where each text starts."""
        number = self.vocabulary.get
        parts, starts, at = [], [], 0
        for text in texts:
            words = words_of(text)
            parts.append(np.fromiter(map(number, words, repeat(0)), np.int64, len(words)))
            starts.append(at)
            at += len(words) + 1
        every = np.zeros(at, np.int64)
        for start, part in zip(starts, parts):
            every[start : start + len(part)] = part
        return every, np.array([*starts, at], np.int64)

    def found(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and windows of all occurrences."""
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, (keys, first, many, filed, places) in self.filed.items():
            codes = self.codes(numbers, size)
            at = np.flatnonzero(codes)
            key = np.minimum(np.searchsorted(keys, codes[at]), len(keys) - 1)
            hit = keys[key] == codes[at]
            at, key = at[hit], key[hit]
            for some in np.array_split(np.arange(len(at)), 1 + int(many[key].sum()) // COMPARED):
                n = many[key[some]]
                entry = np.repeat(first[key[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                window, start = filed[entry], np.repeat(at[some], n) - places[entry]
                fits = (start >= 0) & (start + self.lengths[window] <= len(numbers))
                window, start = window[fits], start[fits]
                for j in range(WINDOW):
                    same = (j >= self.lengths[window]) | (numbers[np.minimum(start + j, len(numbers) - 1)] == self.words[window, j])
                    window, start = window[same], start[same]
                starts.append(start)
                windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)

    def search(self, texts: list[bytes]) -> list[tuple[int, list[int], list[str]]]:
        """Each text's number of words, the first and last places of hit stretches in turn, and the items found."""
        numbers, starts = self.numbered(texts)
        at, window = self.found(numbers)
        edges = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + self.lengths[window], -1)
        hit = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
        turns = np.flatnonzero(hit[1:] != hit[:-1])
        items: dict[int, set[str]] = defaultdict(set)
        for text, w in set(zip((np.searchsorted(starts, at, "right") - 1).tolist(), window.tolist())):
            items[text] |= self.owners[w]
        bounds = np.searchsorted(turns, starts)
        return [
            (int(starts[i + 1] - starts[i] - 1), (turns[bounds[i] : bounds[i + 1]] - starts[i]).tolist(), sorted(items.get(i, ())))
            for i in range(len(texts))
        ]


def _rarity(docs: DataFrame, groups: list) -> list[dict[int, dict[int, int]]]:
    """How often the texts hold each shingle of the items, for each group of items."""
    counted = pa.schema([("part", pa.int32()), ("size", pa.int32()), ("code", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {(g, size): w.value.shingles(size) for g, w in enumerate(groups) for size in w.value.sizes}
        totals = {key: np.zeros(len(codes) + 1, np.int64) for key, codes in wanted.items()}
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            for g, shared in enumerate(groups):
                numbers, _ = shared.value.numbered(texts)
                for size in shared.value.sizes:
                    codes, keys = shared.value.codes(numbers, size), wanted[g, size]
                    codes = codes[codes > 0]
                    at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
                    totals[g, size] += np.bincount(np.where(keys[at] == codes, at, len(keys)), minlength=len(keys) + 1)
        for (g, size), total in totals.items():
            seen = np.flatnonzero(total[:-1])
            yield record_batch(counted, (np.full(len(seen), g, np.int32), np.full(len(seen), size, np.int32), wanted[g, size][seen], total[seen]))

    sums = docs.select(utf8().alias("text")).mapInArrow(count, "part int, size int, code long, n long").groupBy("part", "size", "code").agg(F.sum("n").alias("n"))
    counts = [defaultdict(dict) for _ in groups]
    for row in sums.toLocalIterator():
        counts[row["part"]][row["size"]][row["code"]] = row["n"]
    return counts


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, into: str = "passages") -> DataFrame:
    """`docs` with a new column `into`: n_words, n_hit and items (found item ids, in string order).

    A window is 13 consecutive words of an item, or all of a shorter one; each word of a text
    inside an occurrence is hit.  Words are runs of digits, letters and non-ASCII characters,
    with A-Z in lower case.  Null and empty texts have no words, and such items no windows.  Items
    without an id hit words but are not listed; rows that repeat an id belong to one item.
    Rows and all columns of `docs` stay as they are; `into` must be none of them.
    """
    n = benchmark.count()
    groups = []
    parts = -(-n // ITEMS_AT_ONCE)
    numbered = benchmark.select(F.col("item_id").cast("string").alias("item_id"), utf8().alias("text"))
    for part in range(parts):
        own = numbered.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        windows = Windows([(r["item_id"], bytes(r["text"])) for r in own.toLocalIterator()])
        if windows.windows:
            groups.append(windows)
    counts = _rarity(docs, [spark.sparkContext.broadcast(w) for w in groups]) if groups else []
    found = docs
    names = []
    results = pa.struct([("n_words", pa.int64()), ("turns", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
    for windows, count in zip(groups or [Windows([])], counts or [{}]):
        windows.file(count)
        shared = spark.sparkContext.broadcast(windows)
        names.append(free_name(found, "found"))
        found = annotated(found, names[-1], "struct<n_words: bigint, turns: array<bigint>, items: array<string>>", results, lambda texts, shared=shared: shared.value.search(texts))
    if len(names) == 1:
        stretches = f"transform(sequence(0, size(`{names[0]}`.turns) div 2), i -> coalesce(get(`{names[0]}`.turns, 2 * i + 1) - get(`{names[0]}`.turns, 2 * i), 0))"
        n_hit, items = f"aggregate({stretches}, 0L, (a, b) -> a + b)", f"`{names[0]}`.items"
    else:
        places = ", ".join(f"flatten(transform(filter(sequence(0, size(`{x}`.turns)), i -> i % 2 = 0 and i < size(`{x}`.turns)), i -> sequence(`{x}`.turns[i], `{x}`.turns[i + 1] - 1)))" for x in names)
        n_hit, items = f"cast(size(array_distinct(concat({places}))) as bigint)", "array_sort(array_distinct(concat(" + ", ".join(f"`{x}`.items" for x in names) + ")))"
    return found.withColumn(into, F.expr(f"named_struct('n_words', `{names[0]}`.n_words, 'n_hit', {n_hit}, 'items', {items})")).drop(*names)


def contaminated(passages: str = "passages"):
    """Whether hits make up at least a twentieth of a text's words."""
    return (F.col(f"{passages}.n_hit") > 0) & (20 * F.col(f"{passages}.n_hit") >= F.col(f"{passages}.n_words"))
