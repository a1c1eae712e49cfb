"""Input columns that are named like an operator's own, and hashing of many texts at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bibcart.llm import bpe, language, mixing, rules, toxicity
from bibcart.llm.words import hashed_words, shingle_sets, shingles

CLASHING = ["pass", "block", "place", "passes", "left", "blocks", "cut_block", "cut_place", "_source", "_tokens", "budget",
            "score", "lang_pred", "ids", "decoded", "n_words", "failed", "size", "first", "terms", "toxic"]


@pytest.fixture(scope="module")
def crowded(spark):
    """Made-up documents whose extra columns are named like those of the operators."""
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words here "), F.col("id")).alias("text"),
                                  F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("source"), F.lit("en").alias("lang"))
    return docs.select("*", *(F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in CLASHING))


def _unchanged(found, docs):
    assert len(set(found.columns)) == len(found.columns)
    assert found.select(*docs.columns).distinct().exceptAll(docs).count() == 0


def test_clashing_columns_stay_as_they_are(spark, crowded):
    mixed = mixing.mix_sources(crowded)
    _unchanged(mixed, crowded)
    assert mixed.columns[-3:] == ["pass_", "block_", "place_"] and mixed.count() > 30
    labels = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(crowded, toxicity.train_on_labels(crowded, labels), crowded.columns)
    _unchanged(scored, crowded)
    assert scored.where("score_ between 0 and 1").count() == 40
    network = language.train([b"some words here", b"autres mots encore"] * 20, ["en", "fr"] * 20)
    for net in (network, language.train([], [])):
        named = language.identify_languages(crowded, net, crowded.columns)
        _unchanged(named, crowded)
        assert named.where("lang_pred_ is not null and score_ >= 0").count() == 40
    encoded = bpe.encode_documents(crowded, crowded.columns)
    _unchanged(encoded, crowded)
    assert encoded.where("size(ids_) > 3 and decoded_ like '%words%'").count() == 40


def test_ledger_replaces_clashing_columns(crowded):
    ledger = rules.quality_ledger(crowded, crowded.columns)
    assert len(set(ledger.columns)) == len(ledger.columns)
    assert ledger.where("n_words = 4 and text like 'some words%' and score = concat('score', doc_id)").count() == 40


def test_words_hashed_together_equal_split_words():
    rng = np.random.default_rng(5)
    odd = [None, b"", b" \t\n", b"One", b"one\x00", b"\x00", b"x" * 64, b"x" * 65, b"x" * 66 + b" y", b" a\tb\nc\vd\fe\rf ", "Ä é ö".encode()]
    texts = odd + [bytes(rng.choice(list(b"abC \n\x00"), size)) for size in rng.integers(0, 300, 300)]
    hashes, bounds = hashed_words(texts)
    words = [(text or b"").lower().split() for text in texts]
    assert np.diff(bounds).tolist() == [len(x) for x in words]
    number = dict(zip((word for text in words for word in text), hashes.tolist()))
    assert [number[word] for text in words for word in text] == hashes.tolist() and len(set(number.values())) == len(number)
    for found, a, b in zip(shingle_sets(texts, 5), bounds[:-1], bounds[1:], strict=True):
        assert found.tolist() == shingles(hashes[a:b], 5).tolist()
