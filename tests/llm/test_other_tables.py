"""Chat repair, vector search and token files against brute force. All rows are made up for the tests."""

import random

import numpy as np

from bibcart.llm import chat, nearest, token_files


def cheapest(roles):
    """Least repair cost by trying every sequence of edits."""
    best = 10 ** 9

    def go(i, state, cost, inserted=0):
        nonlocal best
        if cost >= best:
            return
        if i == len(roles):
            best = min(best, cost + chat.INSERT * len(chat.ENDINGS[state]))
            return
        given = roles[i]
        rename = lambda to: 0 if to == given else chat.NAME_UNKNOWN if given == chat.START else chat.RELABEL
        for role in chat.NEXT[state]:
            go(i + 1, role, cost + rename(role))
            if inserted < 3:
                go(i, role, cost + chat.INSERT, inserted + 1)
        if state != chat.START and not inserted:
            go(i + 1, state, cost + chat.MERGE + rename(state))

    go(0, chat.START, 0)
    return best


def test_repair_is_cheapest_in_any_blocks():
    rng = random.Random(0)
    for _ in range(200):
        roles = [rng.randrange(4) for _ in range(rng.randrange(7))]
        cut = rng.randint(0, len(roles))
        parts = [roles[:cut], roles[cut:]]
        states = chat.border_states([chat.passing_costs(p) for p in parts])
        way = [step for k, part in enumerate(parts) for step in chat.repaired(part, states[k], states[k + 1])]
        cost = chat.INSERT * len(chat.ENDINGS[states[-1]])
        for given, (before, after, merged) in zip(roles, way):
            cost += chat.MERGE if merged else chat.INSERT * len(chat.PATHS[before, after])
            cost += 0 if after == given else chat.NAME_UNKNOWN if given == chat.START else chat.RELABEL
        assert cost == cheapest(roles)


def test_rendered_chats(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", None), (2, 0, "assistant", "yes"), (None, None, None, "?")]
    rows += [(3, t, ("user", "assistant")[t % 2], str(t)) for t in range(2500)]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    chats = {}
    for r in sorted(found, key=lambda r: (r.conv_id or 0, r.turn or 0)):
        chats[r.conv_id] = chats.get(r.conv_id, "") + r.rendered
    assert chats[1] == "<|im_start|>user\nhi\n\nthere<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert chats[2] == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    assert chats[3] == "".join(f"<|im_start|>{('user', 'assistant')[t % 2]}\n{t}<|im_end|>\n" for t in range(2500))
    assert len(found) == len(rows)


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 4]) for i in range(150)] + [(i, [0.25] * 6) for i in range(150, 190)]
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6), (None, [1.0] * 6), (503, []), (504, [1.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 50)
    found = sorted(map(tuple, nearest.nearest_vectors(frame, "vec_id % 10 = 0", 5).collect()))
    whole = {i: np.pad(np.floor(256 * np.array(v)), (0, 6 - len(v))) for i, v in [*vectors, odd[-1]]}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, start=1)]
    assert found == sorted(expected)


def test_token_files_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 7)
    rng = random.Random(1)
    expected = []
    for k in range(4):
        sizes = [rng.choice((0, 1, 3, 40)) for _ in range(k * 10)]
        tokens = [t for n in sizes for t in [5] * n + [9]] + [5] * k
        np.array(tokens, "<u2").tofile(tmp_path / f"{k}.bin")
        expected += [(f"{k}.bin", i, n, True) for i, n in enumerate(sizes)] + ([(f"{k}.bin", len(sizes), k, False)] if k else [])
    found = token_files.count_document_tokens(spark, f"file://{tmp_path}", 9).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.doc_no, r.n_tokens, r.ended) for r in found) == sorted(expected)
