"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts: up to `DEPTH` preceding words, any words of the vocabulary.  A context
is kept if it is frequent and its next-word distribution diverges from that of its longest proper
suffix.  A word is scored by the longest context kept, smoothed towards the shorter ones and at last
towards the words' own frequencies.  Words never seen in learning are one symbol, whose share the
words seen once and twice tell.

The tree is a table that grows with the texts.  It is keyed by runs of words: a context is a run, and
so is a context with its next word.  Each run tells by how much it changes the log-probability of a
text in which it occurs, so a text's score is a sum over the runs that it shares with the tree.  The most
frequent runs are added up where the text is read.  The others are looked up where their part of the
tree is: a text's runs travel there in arrays, one for each part, and only sums come back.  Runs are
known by 64-bit hashes, which also deal them to the parts; they travel as the numbers of their words,
which pack better.  Only tables of bounded size are broadcast: the most frequent words and runs, and
bitmaps that spare the shuffle most runs that no table holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.texts import discard, parts_for, record_batch, row_numbers, slices, stored, utf8

DEPTH = 3
#: Occurrences that a context needs, and that a context with its next word needs.
CONTEXT_SEEN, NEXT_SEEN = 20, 3
#: Nats of log-likelihood that a context must gain for each of its next words.
GAIN = 3.0
#: Entries of the broadcast table of frequent words.
FREQUENT = 100_000
#: Entries of the broadcast table of frequent runs, 16 bytes each.
FREQUENT_RUNS = 1 << 20
#: Distinct words that a task holds before it passes its counts on, and the same for runs of words.
HELD, RUNS_HELD = 250_000, 1_000_000
#: Bits of a bitmap of runs.  With more runs it lets more pass that the joins then drop.
MARKS = 1 << 26
#: Tokens of the texts for each part of the tree, and how often a context is seen whose next words are dealt to all parts.
PART_TOKENS, SPREAD_SEEN = 1 << 22, 1 << 18
#: The same for looking up: a text's sums come back once from each part, so these parts are larger.
LOOK_UP_TOKENS = 1 << 23
#: Texts whose sums come back together, as a power of two.
BLOCK = 12
#: By how many bits a run's hash turns for each further word.
TURN = 13
#: The token that closes every text; no word holds white space.
END = b"\n"
RARE, BORDER = FREQUENT, FREQUENT + 1

COUNTS = pa.schema([("word", pa.binary()), ("learned", pa.int64()), ("total", pa.int64())])
CODED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("codes", pa.binary()), ("rare", pa.list_(pa.int64()))])
RUNS = pa.schema([("context", pa.int64()), ("word", pa.int64()), ("n", pa.int64())])
#: Arrays of runs for one part: contexts with the numbers of their next words, the hashes of the rare ones, and counts.
PACKED = pa.schema([("part", pa.int64()), ("contexts", pa.binary()), ("codes", pa.binary()), ("rare", pa.binary()), ("n", pa.binary())])
#: Arrays of runs of `size` words in the texts of a block: their texts, the numbers of their words and the hashes of the rare ones.
WANTED = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("size", pa.int64()), ("texts", pa.binary()), ("codes", pa.binary()), ("rare", pa.binary())])
MARKED = pa.schema([("piece", pa.int64()), ("bits", pa.binary())])
SUMS = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("known", pa.binary()), ("base", pa.binary()), ("change", pa.binary())])
MORE = pa.schema([("row", pa.int64()), ("more_known", pa.int64()), ("more_base", pa.float64()), ("more_score", pa.float64())])
PARTIAL = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {True: Counter(), False: Counter()}

    def flush() -> Iterator[pa.RecordBatch]:
        for learned, found in counts.items():
            if found:
                n = list(found.values())
                yield record_batch(COUNTS, (list(found), n if learned else [0] * len(n), n))
            found.clear()

    for batch in batches:
        for text, held_out in zip(batch["text"], batch["held_out"].to_pylist()):
            found = counts[not held_out]
            found.update(text.as_py().lower().split())
            found[END] += 1
            if len(found) > HELD:
                yield from flush()
    yield from flush()


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts' words with a border after each text, and where each text starts."""
    border = np.array([BORDER], "<i4").tobytes()
    starts = np.cumsum([0, *(len(t) // 4 + 1 for t in texts)])
    return np.frombuffer(border.join([*texts, b""]), "<i4").astype(np.int64), starts


def _keys(batch: pa.RecordBatch, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers and the hashes of all texts' words with a border after each text, and where each text starts."""
    codes, starts = _joined(batch["codes"].to_pylist())
    keys = frequent[codes]
    keys[codes == RARE] = batch["rare"].flatten().to_numpy()
    return codes, keys, starts


def _longer(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """As `longer`, for arrays."""
    run = run.view(np.uint64)
    return (run << np.uint64(TURN) | run >> np.uint64(64 - TURN)).view(np.int64) ^ word


def _runs(codes: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: the hash of the run that ends at each word, and whether the run lies in one text."""
    inside = codes != BORDER
    run, whole = keys, inside
    while True:
        yield run, whole
        run = np.concatenate([keys[:1], _longer(run[:-1], keys[1:])])
        whole = np.concatenate([[False], whole[:-1]]) & inside


def _tree_runs(codes: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs that the tree may hold, as `_runs`; of single words only the rare, as frequent ones are known by number."""
    for size, (run, whole) in zip(range(1, DEPTH + 2), _runs(codes, keys)):
        yield run, whole if size > 1 else codes == RARE


def longer(run: str, word: str) -> Column:
    """The hash of a run with one more word."""
    return F.expr(f"(shiftleft({run}, {TURN}) | shiftrightunsigned({run}, {64 - TURN})) ^ {word}")


def part_of(key: str, parts: int) -> Column:
    """The part of the tree to which a hash belongs; hashes in unsigned order are in the order of their parts."""
    return F.expr(f"shiftrightunsigned(shiftrightunsigned({key}, 32) * {parts}L, 32)")


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys >> 32 & 0xFFFFFFFF) * parts >> 32


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in any of the columns."""
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0)]))


def _pieces(values: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    return [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]


def _packed(values: np.ndarray) -> bytes:
    """An array in few bytes: the lowest bytes of all values, then the next ones, which are mostly equal, compressed."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    planes = pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)
    return np.frombuffer(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.tobytes(), kind)


def _column(table: pa.Table, column: str, kind: str) -> np.ndarray:
    """All arrays of a column in one; their bytes are as they were."""
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _packed_column(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.concatenate([_unpacked(p, kind) for p in table[column].to_pylist()])


def _add_marks(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Set two bits for each key in a bitmap, chosen by its lower and its upper half."""
    for half in (keys, keys >> 32 & 0xFFFFFFFF):
        np.bitwise_or.at(marks, (half & (MARKS - 1)) >> 6, np.int64(1) << (half & 63))
    return marks


def _no_marks() -> np.ndarray:
    return np.zeros(MARKS // 64, np.int64)


def _marks(keys: DataFrame) -> np.ndarray:
    """A bitmap of the column `key`.  Every task packs its own; they are put together piece by piece."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = None
        for batch in batches:
            marks = _add_marks(_no_marks() if marks is None else marks, batch["key"].to_numpy())
        if marks is not None:
            yield record_batch(MARKED, (range(64), [_packed(piece) for piece in marks.reshape(64, -1)]))

    def unite(found: pa.Table) -> pa.Table:
        marks = np.zeros(MARKS // 64 // 64, np.int64)
        for bits in found["bits"]:
            marks |= _unpacked(bits.as_py(), "<i8")
        return pa.Table.from_batches([record_batch(MARKED, (found["piece"][:1].to_pylist(), [marks.tobytes()]))])

    pieces = keys.select("key").mapInArrow(mark, "piece long, bits binary").groupBy("piece").applyInArrow(unite, "piece long, bits binary").toArrow()
    marks = _no_marks()
    for piece, bits in zip(pieces["piece"].to_pylist(), pieces["bits"].to_pylist()):
        marks.reshape(64, -1)[piece] = np.frombuffer(bits, "<i8")
    return marks


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = (marks[(keys & (MARKS - 1)) >> 6] >> (keys & 63) & 1).astype(bool)
    upper = keys[found] >> 32 & 0xFFFFFFFF
    found[found] = marks[(upper & (MARKS - 1)) >> 6] >> (upper & 63) & 1
    return found


def _count_runs(size: int, parts: int, model: Callable[[], tuple[np.ndarray, ...]]) -> Callable:
    """Counts of contexts of `size` words with their next words, by task and part, where both may be frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, contexts, suffixes, spread = model()
        held, rows = [], 0

        def flush() -> pa.RecordBatch:
            context, word, code = (np.concatenate(c) for c in zip(*held))
            place = context
            if len(spread):
                wide = spread[np.minimum(np.searchsorted(spread, context), len(spread) - 1)] == context
                place = np.where(wide, _longer(context, word), context)
            # By part, then context, then word.  Runs that this leaves apart are added up later.
            order = np.argsort((place & ~0xFFFF | np.where(code == RARE, word, code) & 0xFFFF).view(np.uint64))
            context, word, code, part = context[order], word[order], code[order], _part_of(place[order], parts)
            first = _starts(context, word)
            n = np.diff(np.append(first, len(order))).astype("<i4")
            context, word, code, part = context[first], word[first], code[first], part[first]
            cut = _starts(part)
            rare = [w[c == RARE].tobytes() for w, c in zip(_pieces(word, cut), _pieces(code, cut))]
            contexts = [c.tobytes() for c in _pieces(context, cut)]
            return record_batch(PACKED, (part[cut], contexts, map(_packed, _pieces(code.astype("<i4"), cut)), rare, map(_packed, _pieces(n, cut))))

        for batch in slices(batches):
            codes, keys, _ = _keys(batch, frequent)
            runs = _runs(codes, keys)
            for _ in range(size):
                run, _ = next(runs)
            _, whole = next(runs)
            # The next word after a context is also one after the context's suffix, at least as often.
            at = np.flatnonzero(whole)
            at = at[_marked(contexts, run[at - 1])]
            at = at[_marked(suffixes, run[at])]
            held.append((run[at - 1], keys[at], codes[at]))
            rows += len(at)
            if rows > RUNS_HELD:
                yield flush()
                held, rows = [], 0
        if rows:
            yield flush()

    return count


def _add_counts(model: Callable[[], tuple[np.ndarray, ...]]) -> Callable:
    """The runs of one part that all tasks together saw often enough."""

    def add(runs: pa.Table) -> pa.Table:
        codes, context = _packed_column(runs, "codes", "<i4"), _column(runs, "contexts", "<i8")
        word = model()[0][codes]
        word[codes == RARE] = _column(runs, "rare", "<i8")
        key = _longer(context, word)
        order = np.argsort(key)
        first = _starts(key[order])
        n = np.add.reduceat(_packed_column(runs, "n", "<i4")[order], first, dtype=np.int64)
        often = n >= NEXT_SEEN
        at = order[first[often]]
        return pa.Table.from_batches([record_batch(RUNS, (context[at], word[at], n[often]))])

    return add


def grown_tree(spark: SparkSession, coded: DataFrame, frequent: np.ndarray, words: DataFrame, parts: int) -> DataFrame:
    """The tree as a table of runs: size, key, change (the log10 factor by which a run changes a text's probability), n (how often it was seen) and is_context.

    A run that is both a context and a context with its next word has two rows, whose changes add up.

    `words` has key, seen and p (its own probability) of every word seen often enough to follow a context.
    """
    contexts = words.where(F.col("seen") >= CONTEXT_SEEN).select(F.col("key").alias("context"), F.lit(0).cast("long").alias("suffix"), "seen")
    parents, seen, tree = words.select("key", "p"), words.select("key"), []
    # Stored tables that shorter runs left: `needed` until the tree is whole, `shorter` until the next counts are.
    needed, shorter = [], []
    for size in range(1, DEPTH + 1):
        spread = np.sort(contexts.where(F.col("seen") >= SPREAD_SEEN).select("context").toArrow()["context"].to_numpy())
        shared = spark.sparkContext.broadcast((frequent, _marks(contexts.select(F.col("context").alias("key"))), _marks(seen), spread))
        model = lambda shared=shared: shared.value
        counts = coded.where("not held_out").select("codes", "rare").mapInArrow(_count_runs(size, parts, model), "part long, contexts binary, codes binary, rare binary, n binary")
        counts = counts.repartition(2 * parts, "part").groupBy("part").applyInArrow(_add_counts(model), "context long, word long, n long")
        counts = stored(spark, counts.join(contexts, "context"), "runs")
        discard(*shorter)
        # What the next words listed leave over goes to all words, as the context's suffix has them.
        states = counts.groupBy("context").agg(F.count("*").alias("words"), F.sum("n").alias("listed"), F.first("seen").alias("all"))
        states = states.select("context", "words", "all", ((F.col("all") - F.col("listed") + F.col("words")) / (F.col("all") + F.col("words"))).alias("left"))
        after = counts.withColumn("key", longer("suffix", "word")).join(parents.withColumnRenamed("p", "before"), "key").join(states, "context")
        after = after.select("context", "word", "n", "words", "all", "left", "before", (F.col("left") * F.col("before") + F.col("n") / (F.col("all") + F.col("words"))).alias("p"))
        after = told = stored(spark, after, "next-words")
        gain = F.sum(F.col("p") * F.log(F.col("p") / F.col("before"))) + F.first("left") * F.log(F.first("left")) * F.greatest(F.lit(0.0), 1 - F.sum("before"))
        kept = after.groupBy("context").agg(F.first("left").alias("left"), F.first("all").alias("all"), (F.first("all") * gain >= GAIN * F.first("words")).alias("tells")).where("tells")
        kept = stored(spark, kept.select("context", "left", "all", "tells"), "contexts")
        after = after.join(kept.select("context", "tells"), "context", "left").withColumn("key", longer("context", "word"))
        change = F.when(F.col("tells"), F.log10(F.col("p") / F.col("before") / F.col("left")))
        # A context that is not kept predicts as its suffix does; longer ones are still tested against that.
        after = stored(spark, after.select("key", "n", F.when(F.col("tells"), F.col("p")).otherwise(F.col("before")).alias("p"), change.alias("change")), "tree")
        discard(told)
        needed += [kept, after]
        shorter = [counts]
        tree += [kept.select(F.lit(size).alias("size"), F.col("context").alias("key"), F.log10("left").alias("change"), F.col("all").alias("n"), F.lit(True).alias("is_context")),
                 after.where("change is not null").select(F.lit(size + 1).alias("size"), "key", "change", "n", F.lit(False).alias("is_context"))]
        parents, seen = after.select("key", "p"), counts.select(longer("context", "word").alias("key"))
        contexts = counts.where(F.col("n") >= CONTEXT_SEEN).select(longer("context", "word").alias("context"), longer("suffix", "word").alias("suffix"), F.col("n").alias("seen"))
        if contexts.isEmpty():
            break
    whole = tree[0]
    for part in tree[1:]:
        whole = whole.union(part)
    whole = stored(spark, whole, "runs-of-tree")
    discard(*needed, *shorter)
    return whole


def _often(count: str) -> Column:
    return F.floor(F.log(count) * 32)


def _least_frequent(rows: DataFrame, count: str, most: int) -> int:
    """The lowest `_often` that at most `most` rows reach, from a histogram."""
    least, reached = 1 << 62, 0
    for often, n in rows.groupBy(_often(count).alias("often")).count().orderBy(F.desc("often")).collect():
        reached += n
        if reached > most:
            break
        least = often
    return least


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a suffix tree learned from the rows that are not held out.

    `docs` needs doc_id and text; other columns are ignored.  One row comes back for each row,
    with held_out, n_tokens (words and one end), n_known (tokens seen in learning), train_tokens,
    base_score (single words with additive smoothing) and score, both log10 probabilities in
    which all words never seen are one symbol.  Null and empty texts consist of the end alone.
    Repeated rows count and are scored each for itself.  With nothing to learn from, scores are 0.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), utf8().alias("text"))
    counts = rows.select("text", "held_out").mapInArrow(_count_words, "word binary, learned long, total long")
    types = counts.groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("total").alias("total")).withColumn("key", F.xxhash64("word"))
    types = stored(spark, types, "word-counts")
    times = lambda k: F.count_if(F.col("learned") == k)
    n, v, once, twice, tokens = types.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0), times(1), times(2), F.coalesce(F.sum("total"), F.lit(0))).first()
    parts = parts_for(tokens, PART_TOKENS, 1)
    # What is taken off every word's count makes room for unseen words.
    discount = once / (once + 2 * twice) if once and twice else 0.5
    unseen = discount * v / n if n else 1.0
    floor = float(np.log10(n + 0.1 * (v + 1)))

    seen = types.where("learned > 0").select("word", "key", "learned")
    least_word = _least_frequent(seen, "learned", FREQUENT)
    frequent = seen.where(_often("learned") >= least_word).toPandas().sort_values(["learned", "word"], ascending=[False, True], ignore_index=True)
    learned = frequent["learned"].to_numpy()
    own = np.where(learned > 0, np.maximum(learned - discount, 0.1) / max(n, 1), unseen)
    index = spark.sparkContext.broadcast({bytes(w): i for i, w in enumerate(frequent["word"])})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, find = row_numbers(), index.value.get
        hashed = lambda word: (xxhash.xxh64_intdigest(word, 42) ^ 1 << 63) - (1 << 63)  # signed, as Spark's xxhash64
        for batch in batches:
            out = []
            for doc_id, apart, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"]):
                tokens = text.as_py().lower().split()
                tokens.append(END)
                codes = np.fromiter((find(t, RARE) for t in tokens), "<i4", len(tokens))
                out.append((next(number), doc_id, apart, codes.tobytes(), [hashed(tokens[i]) for i in np.flatnonzero(codes == RARE)]))
            if out:
                yield record_batch(CODED, zip(*out))

    coded = stored(spark, rows.mapInArrow(encode, "row long, doc_id long, held_out boolean, codes binary, rare array<long>"), "coded-texts")
    keys = np.concatenate([frequent["key"].to_numpy(np.int64), np.zeros(FREQUENT + 2 - len(frequent), np.int64)])
    words = types.where(F.col("learned") >= NEXT_SEEN).select("key", F.col("learned").alias("seen"), ((F.col("learned") - discount) / max(n, 1)).alias("p"))
    tree = grown_tree(spark, coded, keys, words, parts)

    # What a frequent word changes as a context is broadcast with its own frequency.
    single = spark.createDataFrame(frequent[["key"]].reset_index(names="code"), "code long, key long").join(tree.where("size = 1"), "key").select("code", "change").toPandas()
    pad = [0.0, 0.0]  # rare words get their own frequency later; borders have none
    log_own, base, known = (np.concatenate([x, np.zeros(FREQUENT - len(own)), pad]) for x in (np.log10(own), np.log10(learned + 0.1) - floor, (learned > 0).astype(float)))
    log_own[single["code"].to_numpy(np.int64)] += single["change"].to_numpy(float)
    least = _least_frequent(tree, "n", FREQUENT_RUNS)
    common = tree.where(_often("n") >= least).select("key", "change").toArrow().sort_by("key")
    common_keys, common_changes = (common[c].to_numpy() for c in ("key", "change"))
    if len(common_keys):
        first = _starts(common_keys)
        common_keys, common_changes = common_keys[first], np.add.reduceat(common_changes, first)
    others = tree.where(_often("n") < least)
    common_marks = _add_marks(_no_marks(), common_keys)
    model = spark.sparkContext.broadcast((log_own, base, known, keys, common_keys, common_changes, common_marks))
    lookup = spark.sparkContext.broadcast((keys, _marks(others), _marks(tree.where("is_context"))))
    shelves = parts_for(tokens, LOOK_UP_TOKENS, 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_own, base, known, frequent, common, changes, marks = model.value
        for batch in slices(batches):
            codes, keys, starts = _keys(batch, frequent)
            change = log_own[codes]
            for run, whole in _tree_runs(codes, keys) if len(common) else ():
                at = np.flatnonzero(whole)
                at = at[_marked(marks, run[at])]
                place = np.minimum(np.searchsorted(common, run[at]), len(common) - 1)
                change[at] += np.where(common[place] == run[at], changes[place], 0)
            total = lambda values: np.add.reduceat(values, starts[:-1])
            yield record_batch(PARTIAL, (batch["row"], batch["doc_id"], batch["held_out"], np.diff(starts) - 1, total(known[codes]).astype(np.int64), total(base[codes]), total(change)))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rare words and the runs of every text that the parts of the tree may hold."""
        frequent, marks, contexts = lookup.value
        held, found = {}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            for size, runs in held.items():
                row, part, code, word = (np.concatenate(c, axis=-1) for c in zip(*runs))
                block = row >> BLOCK
                order = np.lexsort((row, part.astype(np.min_scalar_type(shelves)), block))
                row, part, block, code, word = row[order], part[order], block[order], code[:, order], word[:, order]
                if len(order):
                    cut = _starts(part, block)
                    ends = [*cut[1:], len(order)]
                    texts = [_packed(np.diff(t, prepend=t.dtype.type(0))) for t in _pieces((row & (1 << BLOCK) - 1).astype("<u2"), cut)]
                    codes = [_packed(code[:, a:b].ravel()) for a, b in zip(cut, ends)]
                    rare = [word[:, a:b][code[:, a:b] == RARE].tobytes() for a, b in zip(cut, ends)]
                    yield record_batch(WANTED, (part[cut], block[cut], [size] * len(cut), texts, codes, rare))

        for batch in slices(batches):
            codes, keys, starts = _keys(batch, frequent)
            rows = np.repeat(batch["row"].to_numpy(), np.diff(starts))
            context = keys
            for size, (run, whole) in enumerate(_tree_runs(codes, keys), 1):
                at = np.flatnonzero(whole)
                if size > 1:
                    at = at[_marked(marks, run[at])]
                    # All that the tree holds is a context or follows one; this drops most runs that the first bitmap lets pass in error.
                    at = at[_marked(contexts, context[at - 1]) | _marked(contexts, run[at])]
                words = at - np.arange(size)[::-1, None]
                held.setdefault(size, []).append((rows[at], _part_of(run[at], shelves), codes[words].astype("<i4"), keys[words]))
                found += words.size
                context = run
            if found > RUNS_HELD:
                yield from flush()
                held, found = {}, 0
        yield from flush()

    def look_up(texts: pa.Table, table: pa.Table) -> pa.Table:
        """What the runs and rare words in one part of the tree add to each text."""
        key, learned, change = (table[c].to_numpy() for c in ("key", "learned", "change"))
        out = []
        if len(key) and len(texts):
            order = np.argsort(key)
            first = _starts(key[order])
            key, learned, change = key[order][first], np.maximum.reduceat(learned[order], first), np.add.reduceat(change[order], first)
            word, seen = learned >= 0, learned > 0  # a run of several words has -1
            known, base = seen.astype("<i4"), np.where(word, np.log10(np.maximum(learned, 0) + 0.1) - floor, 0)
            change = change + np.where(seen, np.log10(np.maximum(learned - discount, 0.1) / max(n, 1)), np.where(word, np.log10(unseen), 0))
            # Each text of a block gets one sum, over runs of all sizes.
            blocks = texts["block"].to_numpy()
            order = np.argsort(blocks, kind="stable")
            for rows in np.split(order, _starts(blocks[order])[1:]):
                hits = []
                for i in rows.tolist():
                    size, text, codes, rare = (texts[c][i].as_py() for c in ("size", "texts", "codes", "rare"))
                    text, codes = np.cumsum(_unpacked(text, "<u2"), dtype="<u2"), _unpacked(codes, "<i4")
                    words = lookup.value[0][codes]
                    words[codes == RARE] = np.frombuffer(rare, "<i8")
                    run, *words = words.reshape(size, -1)
                    for word in words:
                        run = _longer(run, word)
                    place = np.minimum(np.searchsorted(key, run), len(key) - 1)
                    hit = key[place] == run
                    hits.append((text[hit], place[hit]))
                text, place = (np.concatenate(c) for c in zip(*hits))
                if len(text):
                    by_text = np.argsort(text, kind="stable")
                    text, place = text[by_text], place[by_text]
                    first = _starts(text)
                    out.append((int(blocks[rows[0]]), text[first].tobytes(), *(np.add.reduceat(x[place], first).astype(x.dtype).tobytes() for x in (known, base, change))))
        return pa.Table.from_batches([record_batch(SUMS, zip(*out))] if out else [], SUMS)

    def total_by_text(sums: pa.Table) -> pa.Table:
        text = _column(sums, "texts", "<u2")
        known, base, change = (np.bincount(text, _column(sums, c, kind), 1 << BLOCK) for c, kind in (("known", "<i4"), ("base", "<f8"), ("change", "<f8")))
        at = np.unique(text).astype(np.int64)
        return pa.Table.from_batches([record_batch(MORE, ((sums["block"][0].as_py() << BLOCK) + at, known[at].astype(np.int64), base[at], change[at]))])

    partial = coded.mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    # Rare words and the runs that are not broadcast, dealt to the parts as the texts' runs are.
    rare = types.where((F.col("learned") == 0) | (_often("learned") < least_word)).select("key", "learned", F.lit(0.0).alias("change"))
    table = rare.union(others.select("key", F.lit(-1).cast("long"), "change")).select(part_of("key", shelves).alias("part"), "key", "learned", "change")
    runs = coded.select("row", "codes", "rare").mapInArrow(wanted, "part long, block long, size long, texts binary, codes binary, rare binary")
    by_part = lambda df: df.repartition(2 * shelves, "part").groupBy("part")
    sums = by_part(runs).cogroup(by_part(table)).applyInArrow(look_up, "block long, texts binary, known binary, base binary, change binary")
    more = sums.groupBy("block").applyInArrow(total_by_text, "row long, more_known long, more_base double, more_score double")
    plus = lambda name, more: (F.col(name) + F.coalesce(F.col(more), F.lit(0))).alias(name)
    return partial.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "more_known"), F.lit(int(n)).cast("long").alias("train_tokens"), plus("base_score", "more_base"), plus("score", "more_score")
    )
