"""Jobs over a folder of tables: each reads whole tables and applies one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm import alignment, decontamination, language, mixing, packing, ranked_search, simhash, suffix_tree, surrogates, token_counts, toxicity, url_rules, vantage
from upkeep.llm.texts import bucket

VOCABULARY = "byte_bpe_50k.json"
OTHER_VOCABULARY = "piece_bpe_32k.model"
#: The longest text, in tokens, that fits a context of this length.
TOKEN_LIMIT = 1024
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
SURROGATE_KEY = "surrogates-1"
#: Weights of the sources in order of their names, repeated, and the mix's size against that of all documents.
SOURCE_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def _vocabulary(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_language_model(spark: SparkSession, path: str) -> DataFrame:
    """Log-probability of every document under a suffix tree learned from nine tenths of them."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    return suffix_tree.score_texts(spark, docs, bucket("doc_id", 10) == 0)


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth."""
    vectors = _read(spark, path, "embeddings").select("vec_id", "embedding")
    return vantage.nearest_vectors(spark, vectors, F.col("vec_id") % 50 == 0, k=5)


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """A calibrated toxicity score for every document; a fifth of the labels is held out."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    labels = _read(spark, path, "labels").where(bucket("doc_id", 5) != 0).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(spark, docs, toxicity.train(spark, docs, labels))
    return scored.select("doc_id", (bucket("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_texts(spark, _read(spark, path, "documents").select("doc_id", "text"), _vocabulary(), 2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counted = token_counts.count_tokens(spark, _read(spark, path, "documents").select("doc_id", "text"), _vocabulary())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of near duplicates."""
    return simhash.near_duplicates(spark, _read(spark, path, "documents").select("doc_id", "text"), size=3, reach=2)


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(spark, _read(spark, path, "pages").select("page_id", "url"), URL_RULES)


def documents_without_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Every document with personal data replaced by surrogates, and how many mentions that were."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(spark, docs, SURROGATE_KEY, count="n_replaced")


def benchmark_passages(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    found = decontamination.find_passages(spark, docs, _read(spark, path, "benchmark").select("item_id", "text"))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"),
    )


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The predicted language of every document; a quarter of the labels is held out."""
    docs = _read(spark, path, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(spark, docs, bucket("doc_id", 4) != 2)
    return found.select("doc_id", (bucket("doc_id", 4) == 2).alias("held_out"), "language.lang_pred", "language.score")


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, with its source's target."""
    docs = _read(spark, path, "documents").select("doc_id", "text", "source")
    return mixing.taken_words(mixing.mix_sources(spark, docs, SOURCE_WEIGHTS, MIX_SHARE))


def vocabulary_alignment(spark: SparkSession, path: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual its links are in the corpus."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    aligned = alignment.align_texts(spark, docs, _vocabulary(), _vocabulary(OTHER_VOCABULARY))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counted = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"))
    strength = alignment.link_strength(spark, aligned, _vocabulary(OTHER_VOCABULARY))
    return counted.join(strength, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def benchmark_search(spark: SparkSession, path: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    return ranked_search.rank_documents(spark, docs, _read(spark, path, "benchmark").select("item_id", "text"), k=10)
