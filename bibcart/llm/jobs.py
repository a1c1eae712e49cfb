"""Jobs over a folder of Parquet tables: ``job(spark, root) -> DataFrame``.

Models are learned from fixed shares of the documents, chosen by a checksum of the document id, so that the
rest stays held out for measuring them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibcart.llm import alignment, bpe, chat, language, mixing, nearest, phrases, rank_queue, rules, similar, suffix_tree, toxicity
from bibcart.sources.tables import read_table


def _share(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn for training."""
    return chat.format_chats(read_table(spark, root, "conversations"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return similar.similar_documents(read_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return bpe.encoding_digests(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest.nearest_vectors(read_table(spark, root, "embeddings"), "vec_id % 50 = 0", 5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(_share(4) == 2, F.lit(False))
    network = language.train_on_documents(docs.where(~held_out))
    return (language.identify_languages(docs.select("doc_id", "text"), network, ["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality ledger of every document with the verdicts of the base rules and the current policy."""
    ledger = rules.quality_ledger(read_table(spark, root, "documents", ["doc_id", "text"]), ["doc_id"])
    return (rules.apply_policy(rules.apply_policy(ledger, "base", "base_passed"), "v1")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    (~F.col("base_passed")).alias("base_failed"), "kept", "n_lines", "failed"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the documents is never learned from."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return suffix_tree.score_documents(docs, "crc32(cast(doc_id as string)) % 7 != 2")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the documents are never learned from."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = F.coalesce(_share(5) == 0, F.lit(False))
    machine = toxicity.train_on_labels(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~held_out))
    return (toxicity.score_toxicity(docs, machine, ["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn so that no source dominates and none is repeated much, in reading order of each pass."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    return mixing.mix_sources(docs).drop("text")


def byte_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's byte-level encoding and decoding."""
    return rank_queue.text_digests(read_table(spark, root, "documents", ["doc_id", "text"]))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary line up in every document."""
    return alignment.alignment_digests(read_table(spark, root, "documents", ["doc_id", "text"]))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 strongest phrases among those that occur at least 100 times."""
    return phrases.find_collocations(read_table(spark, root, "documents", ["text", "lang"]))
