"""Operators on documents against brute force, the tokenizer library and held-out labels. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from bibcart.llm import bpe, language, mixing, rules, similar, suffix_tree, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, pass int, n string"
ODD = [None, "", "  \n\t", "one", "one", "One two THREE four", "one two three four", "a b c d e f", "x " * 30000, "ß İ é 'S \x1c <|endoftext|>x"]


def documents(spark, texts, lang=None):
    rows = [(i, t, lang[i] if lang else "en", f"s{i % 3}" if i % 7 else None, 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"n{rng.randrange(10 ** 6)}"
    return " ".join(words)


def shingle_components(texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(rng.choice((8, 40, 200)))] for _ in range(12)]
    family = [edited(rng, base[-1], 6) for _ in range(60)]  # many copies near the threshold, without their original
    texts = ODD + family + [edited(rng, rng.choice(base[:-1]), rng.randrange(6)) for _ in range(80)]
    found = similar.similar_documents(documents(spark, texts)).collect()
    assert sorted(map(tuple, found)) == shingle_components(texts)


def test_similar_documents_without_rows_or_ids(spark):
    assert similar.similar_documents(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e")], "doc_id long, text string")
    assert sorted(r.component_id or 0 for r in similar.similar_documents(rows).collect()) == [0, 0, 4, 4]


def test_encoding_equals_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    parts = ["a", "B", "'s", "'RE", " ", "\n", "<|endoftext|>", "12", ",.!", "é", "Σ", "ing", "tion", "aaaa", " ", "日本"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    found = {r.doc_id: r for r in bpe.encoding_digests(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        shown = library.decode(ids, skip_special_tokens=False)
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (
            len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), shown)))


def test_rare_characters_split_like_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = tokenizers.Tokenizer.from_file(path), bpe.encoder(path)
    # Made-up words around characters of every block, also ones that only new Unicode versions know.
    rare = [0x1C89, 0xA7CB, 0xA7DC, 0x10D50, 0x1E030, 0x2EBF0, 0x31350, 0x11F50, 0x1E4F0, 0x3A3, 0x130]
    texts = [f"a{chr(c)}b1{chr(c)}" for c in [*rare, *range(0x21, 0xD800, 97), *range(0xE000, 0x32000, 331)] if encoder.chunks(chr(c)) == [chr(c)]]
    ids, counts = encoder.encode_chunks(texts)
    ends = counts.cumsum()
    for text, count, end, wanted in zip(texts, counts, ends, library.encode_batch(texts, add_special_tokens=False)):
        assert ids[end - count:end].tolist() == wanted.ids, ascii(text)


def test_quality_ledger_equals_brute_force(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices(["a", "b", "c#", " ", " ", "\n"], k=rng.randrange(120))) for _ in range(300)]
    ledger = rules.quality_ledger(documents(spark, texts), ["doc_id"])
    for row in ledger.collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    few = {r.rule: r for r in rules.ablations(ledger, "v1").collect()}["few_words"]
    assert few.n_failed == ledger.where("n_words < 20").count() and 0 < few.n_only <= few.n_failed


def test_mixing_meets_the_repetition_limit_and_budgets(spark):
    texts = ["a b c d"] * 900 + ["a b"] * 100 + [None, ""]
    rows = [(i, t, "big" if i < 900 else "small" if i < 1000 else None, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens int")
    found = mixing.mix_sources(docs, max_repeats=3.0).collect()
    counts = Counter((r.source, r.doc_id) for r in found)
    assert max(counts.values()) == 3 and sum(s == "small" for s, _ in counts.elements()) == pytest.approx(300, abs=1)
    assert sum(4 if r.source == "big" else 2 for r in found if r.source) == pytest.approx(3800, abs=6)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixing_keeps_a_source_of_one_long_document(spark):
    rows = [(0, "a " * 5000, "long"), *((i, "a b c d", "short") for i in range(1, 500))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = Counter(r.source for r in mixing.mix_sources(docs).collect())
    assert found["long"] == 1 and found["short"] >= 499


def test_language_sample_takes_each_text_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 50)
    monkeypatch.setattr(language, "train", lambda texts, labels: seen.extend(zip(labels, texts)))
    texts = [f"text {i}" for i in range(60) for _ in range(30)]
    language.train_on_documents(documents(spark, texts, ["aa"] * 1800))
    assert len(seen) == len(set(seen)) == 50


def test_language_and_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "ber", "ein"]}
    texts, langs, toxic = [], [], []
    for i in range(400):
        langs.append(("aa", "bb")[i % 2])
        words = ["".join(rng.choices(syllables[langs[-1]], k=2)) for _ in range(30)]
        toxic.append(int(i % 5 == 0))
        texts.append(" ".join(words + ["zorgface"] * toxic[-1]))  # a made-up insult
    docs = documents(spark, texts, langs)
    network = language.train_on_documents(docs.where("doc_id < 300"))
    extra = documents(spark, [None, "", "123 !?"])
    found = language.identify_languages(docs.where("doc_id >= 300"), network, ["doc_id"]).collect()
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.identify_languages(extra, network, ["doc_id"]).collect()} == {"und"}
    labels = spark.createDataFrame(list(enumerate(toxic[:300])), "doc_id long, toxic int")
    machine = toxicity.train_on_labels(docs, labels)
    found = toxicity.score_toxicity(docs.where("doc_id >= 300").unionByName(extra), machine, ["doc_id"]).collect()
    assert np.mean([(r.score >= 0.5) == toxic[r.doc_id] for r in found if r.doc_id >= 300]) > 0.95


def test_toxic_terms_are_found_when_toxic_documents_are_rare():
    rng = random.Random(9)
    draw = lambda: [f"w{rng.randrange(400)}" for _ in range(30)]
    insults = [f"{a}{b}rgface" for a in "bdfgk" for b in "aeio"]  # made-up insults, each in a twentieth of the toxic documents
    words = [draw() for _ in range(3000)] + [draw() + [insults[i % 20]] for i in range(600)]
    labels = np.array([0] * 3000 + [1] * 600)
    machine = toxicity.train([toxicity.hashed_terms(" ".join(w).encode()) for w in words], labels, 0.01)
    found = toxicity.probabilities(machine, [" ".join(draw() + [x]).encode() for x in insults * 5])
    clean = toxicity.probabilities(machine, [" ".join(draw()).encode() for _ in range(500)])
    assert np.mean(found >= 0.5) > 0.9 and np.mean(clean >= 0.5) < 0.01


def test_factorization_machine_learns_a_pair_of_terms():
    rng = random.Random(6)
    words = [[f"w{rng.randrange(40)}" for _ in range(5)] + [w for w in ("insult", "group") if rng.random() < 0.7] for _ in range(3000)]
    labels = np.array([int(("insult" in w) == ("group" in w)) for w in words])  # no sum of weights can tell this
    machine = toxicity.train([toxicity.hashed_terms(" ".join(w).encode()) for w in words], labels, labels.mean())
    found = toxicity.probabilities(machine, [b"w1 insult group", b"w1", b"w1 insult", b"w1 group"])
    both, neither, insult, group = np.log(found / (1 - found))
    assert both > 3 and both + neither > insult + group + 3  # equal for additive weights


def test_stems_are_cut_by_characters_and_at_two_lengths():
    terms = lambda text: set(toxicity.hashed_terms(text.encode()).tolist())
    assert len(terms("réeuxal") & terms("réeuxon")) == 1 and not terms("réeuxal") & terms("réels")  # made-up words
    assert len(terms("réeuxal") & terms("réeuxan")) == 2


def test_pairs_are_learned_from_words_that_are_equally_frequent_under_both_labels():
    rng = random.Random(7)
    kinds = [x.split() for x in ("red crab", "blue toad", "red blue", "crab toad", "red toad", "crab blue", "red blue", "crab toad")]
    texts = [" ".join([f"w{rng.randrange(200)}" for _ in range(20)] + kinds[i % 8]).encode() for i in range(4800)]
    labels = np.array([int(i % 8 < 2) for i in range(4800)])  # each word is in half of the documents of either label
    machine = toxicity.train([toxicity.hashed_terms(text) for text in texts[:4000]], labels[:4000], 0.25)
    assert np.mean((toxicity.probabilities(machine, texts[4000:]) >= 0.5) == labels[4000:]) > 0.97


def tree_scores(rows, training):
    """The suffix tree's score of every text, from plain counters."""
    counts, gains = Counter(), Counter()

    def runs(row):
        """Each token with its contexts of one and two words; a text's first token follows an end."""
        for i, word in enumerate(row):
            yield word, [(row[i - 1] if i else None,)] + ([(row[i - 2] if i > 1 else None, row[i - 1])] if i else [])

    for row in training:
        for word, contexts in runs(row):
            counts.update([(word,), *((*context, word) for context in contexts)])
    total, kinds = (sum(f(n) for run, n in counts.items() if len(run) == 1) for f in (int, bool))

    def chances(word, contexts, less):
        """Smoothed probability in the root and each context; ``less`` occurrences of the token itself are left out."""
        found = [(counts[word,] + 1) / (total + kinds + 1)]
        for context in contexts:
            if counts[context] < 2:
                break
            found.append((counts[(*context, word)] - less) / (counts[context] - less) / 2 + found[-1] / 2)
        return found

    for row in training:
        for word, contexts in runs(row):
            found = chances(word, contexts, 1)
            for context, shorter, longer in zip(contexts, found, found[1:]):
                gains[context] += np.log(longer / shorter)
    for row in rows:
        score = 0
        for word, contexts in runs(row):
            found = chances(word, contexts, 0)
            stay = [k for k in range(1, len(found)) if gains[contexts[k - 1]] > 1e-6]
            score += np.log10(found[max(stay, default=0)])
        yield score


def test_suffix_tree_scores(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK_CHARACTERS", 30_000)
    rng = random.Random(8)
    follows = {w: rng.choices("abcdefghijklmnop", k=3) for w in "abcdefghijklmnop"}
    texts = list(ODD)
    for _ in range(200):
        words = ["a"]
        while len(words) < 40:
            words.append(rng.choice(follows[words[-1]] if rng.random() < 0.8 else "abcdefghijklmnop"))
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in suffix_tree.score_documents(docs, "doc_id % 4 != 1").collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    training = [row for i, row in enumerate(words) if i % 4 != 1]
    counts = Counter(w for row in training for w in row)
    total = sum(counts.values())
    for i, (row, score) in enumerate(zip(words, tree_scores(words, training))):
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in row)
        assert found[i].base_score == pytest.approx(base) and found[i].score == pytest.approx(score, rel=1e-6)
        assert (found[i].held_out, found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
            i % 4 == 1, len(row), sum(counts[w] > 0 for w in row), total)
    held = [found[i] for i in range(len(ODD), len(texts)) if i % 4 == 1]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert suffix_tree.score_documents(docs.limit(0), "true").count() == 0
    blank = suffix_tree.score_documents(documents(spark, [None, ""]), "doc_id = 0").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in blank] == [(1, 1, 1)] * 2
