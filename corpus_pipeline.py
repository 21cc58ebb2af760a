"""Turn raw documents into packed training sequences, one operator after the other.

Each stage gets the documents that the one before kept and returns those to go on with; the last
returns the pieces of the packed sequences.  Results are written between stages, so that a
stage never recomputes an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm import decontamination, language, packing, simhash, surrogates
from upkeep.llm.texts import free_name, stored

VOCABULARY = "byte_bpe_50k.json"


def keep_known_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents in no language: null, empty, or without a letter."""
    network = language.train(docs, F.lit(True))
    if network is None:  # no labelled text to learn from says nothing against the texts
        return docs.where(language.holds_letter())
    into = free_name(docs, "language")
    found = language.with_languages(spark, docs, network, into)
    return found.where(F.col(into)["lang_pred"] != language.UNDETERMINED).drop(into)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows without an id stay."""
    groups = simhash.near_duplicates(spark, docs.select("doc_id", "text"), size=3, reach=2)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    # Rows that repeat an id are one document.
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{path}/benchmark.parquet").select("item_id", "text")
    into = free_name(docs, "passages")
    found = decontamination.find_passages(spark, docs, benchmark, into)
    return found.where(~decontamination.contaminated(into)).drop(into)


def replace_personal_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return surrogates.replace_personal_data(spark, docs, "surrogates-1")


def pack(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 2048."""
    return packing.pack_texts(spark, docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), 2048)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the documents below `path`."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, path), f"pipeline-{name.replace(' ', '-')}")
    return docs
