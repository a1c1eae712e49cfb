"""Byte-level encoding against the public library, token alignment and phrase counts against brute force. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bibcart.llm import alignment, phrases, rank_queue
from bibcart.llm.bpe import byte_letters

PARTS = ["a", "B", "'s", " ", "  ", "\n", "\t", "<|endoftext|>", "<s>", "12", ",.!", "é", "▁", "ing", "the ", " word", "aaaa", "日本", "🙂", "՘", "\x1c", "\0"]
ODD = [None, "", " ", "x " * 40000, "a" * 60000, "abcde" * 20000, "same text", "same text"]


def mixed_texts(seed, number):
    rng = random.Random(seed)
    return ODD + ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(number)]


def numbered(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, block string").repartition(3)


def test_rank_queue_takes_the_lowest_rank_first():
    rng, queue, entered = random.Random(2), rank_queue.RankQueue(), defaultdict(list)
    for number in range(3000):
        rank = rng.choice([rng.randrange(1 << 18), rng.randrange(70)])
        queue.push(rank, np.array([number]))
        entered[rank].append(number)
        if rng.random() < 0.4:
            rank, lists = queue.pop()
            assert rank == min(entered) and [int(x[0]) for x in lists] == entered.pop(rank)


def test_byte_encoding_equals_the_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    encoder = rank_queue.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("library", pat_str=rank_queue.PATTERN, special_tokens={},
                                mergeable_ranks={token: rank for rank, token in encoder.tokens.items()})
    ids, sizes = encoder.encode_words([encoder.tokens[i] for i in range(len(encoder.tokens))])
    assert (sizes == 1).all() and (ids == np.arange(len(ids))).all()  # each token is what its own bytes merge to
    texts = mixed_texts(1, 2000)
    found = {r.doc_id: r for r in rank_queue.text_digests(numbered(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (
            len(ids), *(hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), (text or "").encode())))
    assert rank_queue.text_digests(numbered(spark, [])).count() == 0


def aligned_plainly(texts):
    """Groups and links by comparing all token ends of one text at a time."""
    import sentencepiece
    import tokenizers
    folder = os.environ["TOKENIZER_DIR"]
    a_library = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    found, uses = [], Counter()
    for text in texts:
        whole = f" {text}".encode()
        a = a_library.encode(f" {text}", add_special_tokens=False)
        ids, b = a.ids, b_library.encode(text or "")
        bytes_a = [bytes(letters[x] for x in token) for token in a.tokens]
        bytes_b = [bytes([int(b_library.id_to_piece(i)[3:-1], 16)]) if b_library.is_byte(i) else b_library.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append(None)
            continue
        ends_a, ends_b = ({int(end): i + 1 for i, end in enumerate(np.cumsum([len(x) for x in part]))} for part in (bytes_a, bytes_b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append(",".join(map(str, ids[i:ends_a[end]])) + "|" + ",".join(map(str, b[j:ends_b[end]])))
            i, j = ends_a[end], ends_b[end]
            links.append((ids[i - 1], b[j - 1]))
        uses.update(links)
        found.append((len(ids), len(b), groups, links))
    most = defaultdict(int)
    for (_, b), n in uses.items():
        most[b] = max(most[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else
            (x[0], x[1], len(x[2]), len(x[3]), sum(uses[link] == most[link[1]] for link in x[3]), sum(uses[link] for link in x[3]),
             hashlib.sha256(";".join(x[2]).encode()).hexdigest()) for x in found]


@pytest.mark.parametrize("block", [3000, 12_000_000])
def test_alignment_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", block)
    texts = mixed_texts(5, 1500)
    found = {r[0]: tuple(r)[1:] for r in alignment.alignment_digests(numbered(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == aligned_plainly(texts)


def test_alignment_without_rows(spark):
    assert alignment.alignment_digests(numbered(spark, [])).count() == 0


def collocations_plainly(rows, least, best):
    uses, size = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            uses[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, f in uses.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {q[i:j] for q, b in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * b >= 100 * frequent[q[i:j]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * size[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, size[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("block, least", [(4000, 20), (12_000_000, 100)])
def test_collocations_equal_brute_force(spark, monkeypatch, block, least):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    rng = random.Random(3)
    words = ["a", "B", "b", "the", "of", "x1", "é", "\x1c", "w", "q"]
    rows = [(None, None), ("", None), ("a b", None), ("a b " * 3000, "en")]
    rows += [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randrange(300)))
              + rng.choice(["", "new york city is big"]), rng.choice(["en", "de", None])) for _ in range(400)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, length int").repartition(5)
    assert sorted(map(tuple, phrases.find_collocations(docs, least, 50).collect())) == collocations_plainly(rows, least, 50)


def test_collocations_of_all_chance_hits_and_of_no_rows(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CELLS", 64)  # nearly every cell is taken, so nearly every phrase is counted
    rows = [("a b c d e f g. " * 9 + f"u{i} v{i} w{i}", "en") for i in range(30)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    assert sorted(map(tuple, phrases.find_collocations(docs, 25, 50).collect())) == collocations_plainly(rows, 25, 50)
    assert phrases.find_collocations(docs.limit(0), 25, 50).count() == 0


@pytest.mark.parametrize("cells", [512, 2048])
def test_collocations_of_some_chance_hits(spark, monkeypatch, cells):
    """A phrase may seem to have reached the least count before its own parts have; it is still counted in every text."""
    monkeypatch.setattr(phrases, "CELLS", cells)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    rng = random.Random(5)
    rows = [(" ".join(f"w{int(rng.paretovariate(0.7)) % 40} x{rng.randrange(3)}" for _ in range(60)), "en") for _ in range(300)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    assert sorted(map(tuple, phrases.find_collocations(docs, 25, 2000).collect())) == collocations_plainly(rows, 25, 2000)


def test_scores_beyond_64_bits(spark):
    row = spark.range(1).selectExpr("cast(9876543210987 as decimal(18,0)) a", "cast(123456789012345678 as decimal(18,0)) n",
                                    "cast(98765432109876 as decimal(18,0)) l", "cast(98765432109877 as decimal(18,0)) r")
    assert row.selectExpr(phrases.SCORE).first()[0] == 1000 * 9876543210987 * 123456789012345678 // (98765432109876 * 98765432109877)
