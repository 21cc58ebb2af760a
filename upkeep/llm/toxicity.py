"""Toxicity scores: gradient-boosted trees over dense features, calibrated by isotonic regression.

Features are rates over the whole text: insults from a general lexicon and from one learned from
labelled texts, insults close to the second person, capitals, punctuation and disguised words.
Labelled texts are dealt into three parts: one for the lexicon, one for the trees, one for
calibration, so that no step is judged by texts it has seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.decontamination import words_of
from upkeep.llm.texts import record_batch, utf8

#: Common insults in English, German, French and Spanish.
INSULTS = """
idiot idiots moron morons stupid dumb loser losers scum trash garbage pathetic worthless disgusting clown fool retard imbecile
ugly vermin filth bastard bitch asshole fuck fucking shit crap jerk
dumm dummkopf trottel arschloch scheisse abschaum depp widerlich
idiote imbécile crétin connard salaud ordure merde débile pourriture
idiota imbécil estúpido estúpida basura escoria mierda cabrón asqueroso gilipollas tonto
""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
#: Characters that stand in for letters.
STAND_INS = bytes.maketrans(b"01345@$!|", b"oieasasii")

#: Labelled texts that are used, at most about; fixed so that fitting does not grow with the data.
SAMPLED = 24_000
#: The learned lexicon: entries, toxic texts that an entry must be in, log-odds that it needs.
LEXICON, LEAST_TEXTS, LEAST_ODDS = 3_000, 5, 2.5
PREFIXES = (4, 5, 6)
#: Words between an insult and a second person that count as close.
CLOSE = 5
REMEMBERED = 500_000

_DISGUISED = re.compile(rb"(?<![^\s])[A-Za-z]+[0-9@$!|*][A-Za-z0-9@$!|*]*[A-Za-z]")
_SPELLED = re.compile(rb"(?<![^\s])(?:[A-Za-z][.\-_* ]){3,}[A-Za-z](?![A-Za-z])")
_CAPITALS, _LETTERS, _MARKS, _SHOUTS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)]), b"!?*#$%&@", b"!?"


class Lexicon(dict):
    """The code of a word: insults by their weight, -1 for the second person, else 0; remembers a bounded number of words."""

    def __init__(self, learned: dict[bytes, float]):
        super().__init__({w.encode(): -1.0 for w in SECOND_PERSON} | {w.encode(): 100.0 for w in INSULTS})
        self.learned = learned
        self.most = len(self) + REMEMBERED

    def __missing__(self, word: bytes) -> float:
        value = max([0.0, self.learned.get(word, 0.0), *(self.learned.get(word[:n] + b"*", 0.0) for n in PREFIXES if len(word) >= n)])
        if len(self) < self.most:
            self[word] = value
        return value


def features(text: bytes, lexicon: Lexicon) -> list[float]:
    words = words_of(text)
    n = max(1, len(words))
    codes = np.fromiter(map(lexicon.__getitem__, words), np.float64, len(words))
    insults, persons = np.flatnonzero(codes > 0), np.flatnonzero(codes < 0)
    general, learned = codes >= 100, codes[(codes > 0) & (codes < 100)]
    close = 0
    if len(insults) and len(persons):
        after = np.searchsorted(persons, insults)
        gap = np.minimum(np.abs(persons[np.minimum(after, len(persons) - 1)] - insults), np.abs(persons[np.maximum(after - 1, 0)] - insults))
        close = int((gap <= CLOSE).sum())
    size = max(1, len(text))
    letters = max(1, size - len(text.translate(None, _LETTERS)))
    disguised = [m.translate(STAND_INS).lower() for m in _DISGUISED.findall(text)] + [re.sub(rb"[^a-z]", b"", m.lower()) for m in _SPELLED.findall(text)]
    hidden = sum(lexicon[w] > 0 for w in disguised)
    return [
        100 * general.sum() / n, float(general.sum()), 100 * learned.sum() / n, float(len(learned)), float(learned.max(initial=0)), 100 * close / n,
        (size - len(text.translate(None, _CAPITALS))) / letters, (size - len(text.translate(None, _MARKS))) / size, (size - len(text.translate(None, _SHOUTS))) / size,
        100 * len(disguised) / n, float(hidden), float(np.log1p(n)),
    ]


@dataclass
class BoostedTrees:
    """Logistic boosting with trees of equal depth over binned features."""

    edges: np.ndarray
    start: float
    splits: np.ndarray  # trees, inner nodes, (feature, bin)
    values: np.ndarray  # trees, leaves

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 32) -> BoostedTrees:
        edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
        # Rates are mostly zero: without this edge such a feature would have no split.
        edges[:, 0] = np.where(edges[:, 0] == 0, 1e-9, edges[:, 0])
        edges.sort(axis=1)
        binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
        rate_of = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        start = float(np.log(rate_of / (1 - rate_of)))
        score = np.full(len(y), start)
        splits, values = np.zeros((trees, 2**depth - 1, 2), np.int64), np.zeros((trees, 2**depth))
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            g, h = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                n = 2**level
                best = np.full(n, -np.inf)
                choice = np.zeros((n, 2), np.int64)
                for f in range(x.shape[1]):
                    key = node * bins + binned[:, f]
                    gs, hs = (np.bincount(key, v, n * bins).reshape(n, bins).cumsum(1) for v in (g, h))
                    left, right = gs[:, :-1] ** 2 / (hs[:, :-1] + 1), (gs[:, -1:] - gs[:, :-1]) ** 2 / (hs[:, -1:] - hs[:, :-1] + 1)
                    gain = left + right
                    at = gain.argmax(1)
                    better = gain[np.arange(n), at] > best
                    best[better] = gain[np.arange(n), at][better]
                    choice[better] = np.column_stack([np.full(n, f), at])[better]
                splits[t, n - 1 : 2 * n - 1] = choice
                node = 2 * node + (binned[np.arange(len(y)), choice[node, 0]] > choice[node, 1])
            gs, hs = (np.bincount(node, v, 2**depth) for v in (g, h))
            values[t] = rate * gs / (hs + 1)
            score += values[t][node]
        return BoostedTrees(edges, start, splits, values)

    def probability(self, x: np.ndarray) -> np.ndarray:
        binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T)])
        score, rows = np.full(len(x), self.start), np.arange(len(x))
        for splits, values in zip(self.splits, self.values):
            node = np.zeros(len(x), np.int64)
            for level in range(int(np.log2(len(values)))):
                choice = splits[2**level - 1 + node]
                node = 2 * node + (binned[rows, choice[:, 0]] > choice[:, 1])
            score += values[node]
        return 1 / (1 + np.exp(-score))


def isotonic(p: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing step function closest to the labels: predictions and calibrated values."""
    order = np.argsort(p, kind="stable")
    blocks: list[list[float]] = []
    for x, label in zip(p[order].tolist(), y[order].tolist()):
        blocks.append([label, 1, x, x])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2], high]
    return np.array([(b[2] + b[3]) / 2 for b in blocks]), np.array([b[0] / b[1] for b in blocks])


@dataclass
class ToxicityModel:
    learned: dict[bytes, float]
    trees: BoostedTrees | None = None
    knots: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.trees is None:
            return np.zeros(len(x))
        p = self.trees.probability(x)
        # A small share of the uncalibrated value keeps the order inside a step.
        return np.clip(0.98 * np.interp(p, *self.knots) + 0.02 * p, 0, 1)


def _learn_lexicon(texts: DataFrame) -> dict[bytes, float]:
    """Log-odds of the words, and of word beginnings (ending in *), that toxic texts hold far more often."""
    counted = pa.schema([("term", pa.binary()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = set(words_of(text))
                terms[label].update(words | {w[:n] + b"*" for w in words for n in PREFIXES if len(w) >= n})
        if terms[1]:
            yield record_batch(counted, zip(*((t, n, terms[0][t]) for t, n in terms[1].items())))
        if rest := [t for t in terms[0] if t not in terms[1]]:
            yield record_batch(counted, (rest, [0] * len(rest), [terms[0][t] for t in rest]))

    toxic, clean = texts.agg(F.count_if(F.expr("toxic = 1")), F.count_if(F.expr("toxic = 0"))).first()
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    terms = texts.mapInArrow(count, "term binary, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    found = terms.where(F.col("toxic") >= LEAST_TEXTS).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS).orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(LEXICON)
    return {bytes(r["term"]): r["odds"] for r in found.collect()}


def _featured(texts: DataFrame, model, extra: str, kinds: list[tuple[str, pa.DataType]]) -> DataFrame:
    """The columns named in `kinds` with the features of each text."""
    schema = pa.schema([*kinds, ("x", pa.list_(pa.float64()))])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.value.learned)
        for batch in batches:
            yield record_batch(schema, (*(batch[k] for k, _ in kinds), [features(t.as_py(), lexicon) for t in batch["text"]]))

    return texts.mapInArrow(make, f"{extra}, x array<double>")


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most about SAMPLED labelled texts.  With one class only there are no trees and all scores are 0."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, SAMPLED / max(1, labels.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(3 << 20))
    chosen = labels.where(place < int(share * (3 << 20))).withColumn("part", (place % 3).cast("int"))
    texts = docs.select("doc_id", utf8().alias("text")).join(chosen, "doc_id").select("text", "toxic", "part")
    model = ToxicityModel(_learn_lexicon(texts.where("part = 0").select("text", "toxic")))
    rows = _featured(texts.where("part > 0"), spark.sparkContext.broadcast(model), "toxic int, part int", [("toxic", pa.int32()), ("part", pa.int32())]).toPandas()
    if rows["toxic"].nunique() < 2:
        return model
    x, y = np.stack(rows["x"].to_numpy()), rows["toxic"].to_numpy(np.float64)
    fit = rows["part"].to_numpy() == 1
    # Very few labels: all serve for both steps.
    if min(np.bincount(y[fit].astype(int), minlength=2).min(), np.bincount(y[~fit].astype(int), minlength=2).min()) < 20:
        fit = np.ones(len(y), bool)
    model.trees = BoostedTrees.fit(x[fit], y[fit])
    held = ~fit if not fit.all() else fit
    model.knots = isotonic(model.trees.probability(x[held]), y[held])
    return model


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) for each row.

    Null texts count as empty; they get the score of a text without insults.  Repeated rows are
    scored each for itself; columns other than doc_id and text are ignored.
    """
    shared = spark.sparkContext.broadcast(model)
    scored = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(shared.value.learned)
        for batch in batches:
            if batch.num_rows:
                x = np.array([features(t.as_py(), lexicon) for t in batch["text"]])
                yield record_batch(scored, (batch["doc_id"], shared.value.score(x)))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double").withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
