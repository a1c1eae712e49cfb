"""From raw documents to token ids: each stage works on what its predecessor kept.

Documents without a recognisable language go, then toxic ones, then all but one document of each group of
near duplicates. What remains is mixed by source and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibcart.llm import bpe, language, mixing, similar, toxicity
from bibcart.llm.columns import free_name
from bibcart.session import stored
from bibcart.sources.tables import read_table

#: A text that no language reaches this mean probability on is taken for none.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that the documents' own labels teach."""
    found = language.identify_languages(docs, language.train_on_documents(docs), docs.columns)
    lang, score = language.names_of(docs.columns)
    return found.where((F.col(lang) != "und") & (F.col(score) >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the model learned from the labels does not call toxic."""
    machine = toxicity.train_on_labels(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]))
    return toxicity.score_toxicity(docs, machine, docs.columns).where(F.col(free_name("score", docs.columns)) < 0.5).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates, once; documents without an id stay."""
    first = similar.similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn by mixed source weights; one that is drawn in two passes comes twice."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, ["doc_id", "source"]).select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
