"""Language identification by a small convolutional network over bytes.

Texts are read in windows of fixed length.  Filters of several widths slide over the bytes'
embeddings; the strongest answer of each filter in a window feeds a softmax over the
languages.  A text's result averages all of its windows.  The network is trained here, in numpy, on
windows of a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.texts import annotated, free_name, utf8

WINDOW = 256
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4), 8, 8
#: Labelled texts for training, windows taken from each, and training steps of BATCH windows.
SAMPLED, WINDOWS_EACH, STEPS, BATCH = 3_000, 4, 500, 64
#: Windows that go through the network at once.
AT_ONCE = 64
UNDETERMINED = "und"


def windows_of(text: bytes) -> np.ndarray:
    """All windows of a text, the last padded with zeros."""
    n = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(n * WINDOW, b"\0"), np.uint8).reshape(n, WINDOW)


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def untrained(languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        n = len(WIDTHS) * FILTERS
        return ByteNetwork(
            languages, normal(256, EMBEDDING, scale=0.5), [normal(w, EMBEDDING, FILTERS, scale=(w * EMBEDDING) ** -0.5) for w in WIDTHS],
            np.zeros(n, np.float32), normal(n, len(languages), scale=n**-0.5), np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.out, self.out_bias]

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each window, and where it was."""
        best, where = [], []
        for kernel in self.filters:
            width = len(kernel)
            # A byte's share in an answer depends on the byte and its place in the filter only.
            answers = sum((self.embedding @ kernel[j])[windows[:, j : WINDOW - width + 1 + j]] for j in range(width))
            where.append(answers.argmax(1))
            best.append(np.take_along_axis(answers, where[-1][:, None], 1)[:, 0])
        return np.maximum(np.hstack(best) + self.bias, 0), np.hstack(where)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        best = []
        for kernel in self.filters:
            width = len(kernel)
            answers = (self.embedding @ kernel[0])[windows[:, : WINDOW - width + 1]]
            for j in range(1, width):
                answers += (self.embedding @ kernel[j])[windows[:, j : WINDOW - width + 1 + j]]
            best.append(answers.max(1))
        return np.maximum(np.hstack(best) + self.bias, 0)

    def softmax(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.out + self.out_bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        features, where = self.features(windows)
        error = self.softmax(features)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.out.T) * (features > 0)
        embedding, kernels = np.zeros_like(self.embedding), []
        rows = np.arange(len(windows))[:, None]
        for f, kernel in enumerate(self.filters):
            own = slice(f * FILTERS, (f + 1) * FILTERS)
            change = np.zeros_like(kernel)
            for j in range(len(kernel)):
                seen = windows[rows, where[:, own] + j]
                change[j] = np.einsum("nfe,nf->ef", self.embedding[seen], back[:, own])
                np.add.at(embedding, seen, back[:, own, None] * kernel[j].T[None])
            kernels.append(change)
        return [embedding, *kernels, back.sum(0), features.T @ error, error.sum(0)]

    def train(self, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> None:
        """Adam on random batches that hold every language equally often."""
        by_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        first, second = ([np.zeros_like(p) for p in self.parameters()] for _ in range(2))
        for step in range(1, STEPS + 1):
            at = np.array([rng.choice(by_label[k]) for k in rng.integers(len(by_label), size=BATCH)])
            rate = 0.01 * (1 - step / (STEPS + 1))
            for p, g, m, v in zip(self.parameters(), self.gradients(windows[at], labels[at]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """The likeliest language of each text over all its windows, and its share."""
        out = []
        for text in texts:
            windows = windows_of(text)
            total = sum(self.softmax(self.strongest(windows[i : i + AT_ONCE])).sum(0, dtype=np.float64) for i in range(0, len(windows), AT_ONCE))
            best = int(total.argmax())
            out.append((self.languages[best], min(1.0, float(total[best] / len(windows)))))
        return out


def train(docs: DataFrame, learn: Column, seed: int = 0) -> ByteNetwork | None:
    """A network trained on labelled texts that `learn` allows, as many of each language and about SAMPLED in all; None without any.

    Copies of a text count once, so no group of copies can crowd out a language or be left out with it.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("hash"))
    distinct = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not distinct:
        return None
    each = SAMPLED // len(distinct) + 1
    share = F.lit(0.0)
    for language, n in distinct.items():
        share = F.when(F.col("lang") == language, F.lit(min(1.0, each / n))).otherwise(share)
    # From each text a few windows at places that its hash decides.
    places = [F.pmod(F.xxhash64("text", F.lit(i)), F.greatest(F.lit(1), F.length("bytes") - WINDOW)).cast("int") + 1 for i in range(WINDOWS_EACH)]
    sample = labelled.where(F.pmod("hash", F.lit(1 << 30)) < share * (1 << 30)).withColumn("bytes", utf8()).select("lang", "hash", F.array(*(F.substring("bytes", p, WINDOW) for p in places)).alias("windows"))
    sample = sorted(sample.dropDuplicates(["lang", "hash"]).collect(), key=lambda r: (r["lang"], r["hash"]))
    rng = np.random.default_rng(seed)
    languages = sorted({r["lang"] for r in sample})
    windows = np.vstack([windows_of(bytes(w)) for r in sample for w in r["windows"]])
    labels = np.repeat([languages.index(r["lang"]) for r in sample], WINDOWS_EACH)
    network = ByteNetwork.untrained(languages, rng)
    network.train(windows, labels, rng)
    return network


def identify_languages(spark: SparkSession, docs: DataFrame, learn: Column, into: str = "language") -> DataFrame:
    """`docs` with a new column `into`: lang_pred and score (0 to 1).

    The network learns from text and lang of the rows for which `learn` holds; predictions use the
    text alone.  Texts that are null or hold no letter get `und` and score 0, as does everything if
    there is nothing to learn from.  Rows and all columns of `docs` stay; `into` must be none of them.
    """
    network = train(docs, learn)
    if network is None:
        return docs.withColumn(into, F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")))
    return with_languages(spark, docs, network, into)


def holds_letter() -> Column:
    """Whether `text` holds a letter; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def with_languages(spark: SparkSession, docs: DataFrame, network: ByteNetwork, into: str = "language") -> DataFrame:
    """The same with a network that is trained already."""
    shared = spark.sparkContext.broadcast(network)
    results = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
    name = free_name(docs, "predicted")
    found = annotated(docs, name, "struct<lang_pred: string, score: double>", results, lambda texts: shared.value.predict(texts))
    return found.withColumn(into, F.when(holds_letter(), F.col(name)).otherwise(F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")))).drop(name)
