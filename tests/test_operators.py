"""Operator tests on small hand-built rows, with brute-force checks."""

import itertools
import os
import re
from collections import Counter, defaultdict, deque

import pyspark.sql.functions as F
import pytest
from bibcart.functions.text import title_words
from bibcart.operators import bibliography as bib
from bibcart.operators import graph, mining, prediction
from bibcart.sources import text_lines as tl
from bibcart.sources.tables import read_publications

PUB_SCHEMA = "pub_id string, author array<string>, title string, year int, url string"


def pubs(spark, rows):
    return spark.createDataFrame(rows, PUB_SCHEMA)


def test_title_words(spark):
    df = spark.createDataFrame([("Top-k Joins: A/B - nullable?",), (None,)], "title string")
    got = [r[0] for r in df.select(title_words("title")).collect()]
    assert got == [["top-k", "joins", "a", "b", "nullable"], None]


def test_stop_words_keep_repeats(spark):
    p = pubs(spark, [("1", ["x"], "a a b b", 2001, "u")])
    stop = spark.createDataFrame([("B",), (" a",)], "word string")
    got = sorted(tuple(r) for r in bib.keyword_counts(p, stop).collect())
    assert got == [("a", 2)]


def test_name_lookups(spark):
    p = pubs(spark, [("1", ["Ann Lee", "Bo Kim, Jr."], "t1", 2001, "u"),
                     ("2", ["Joann Leeds"], "t2", None, "u"),
                     ("2", ["Joann Leeds"], "t2", None, "u"),
                     ("3", None, "t3", 2002, "u")])
    papers = bib.papers_by_author(p, "ann lee").collect()
    assert sorted(r["pub_id"] for r in papers) == ["1", "2", "2"] and {r["n_papers"] for r in papers} == {3}
    none = bib.papers_by_author(p, "ray").collect()
    assert [(r["pub_id"], r["n_papers"]) for r in none] == [(None, 0)]
    co = {r["coauthor"]: r["n_papers"] for r in bib.coauthor_counts(p, "ANN LEE").collect()}
    assert co == {"Bo Kim, Jr.": 1}
    assert [tuple(r) for r in bib.distinct_coauthor_count(p, "ann").collect()] == [(1, 3)]
    assert [tuple(r) for r in bib.clique_verdict(p, ["ann", "kim"], 1).collect()] == [(1, "YES")]
    assert [tuple(r) for r in bib.clique_verdict(p, ["ann", "kim"], 2).collect()] == [(1, "NO")]


def _brute_records(lines):
    """Records found by a plain scan over each file's joined text."""
    files = defaultdict(list)
    for r in lines:
        files[r["file_name"]].append((r["line_no"], r["line"]))
    out = []
    for name, ls in files.items():
        ls.sort()
        text = "\n".join(l for _, l in ls)
        starts = [0]
        for _, l in ls:
            starts.append(starts[-1] + len(l) + 1)
        for m in re.finditer(r'<([A-Za-z]+) mdate="', text):
            kind = m.group(1)
            end = text.find(f"</{kind}>", m.start())
            if end < 0:
                continue
            line_of = lambda pos: ls[max(i for i, s in enumerate(starts[:-1]) if s <= pos)][0]
            key = re.search(r'\skey="([^"]*)"', text[m.start():text.find(">", m.start()) + 1])
            out.append((name, line_of(m.start()), line_of(end), kind, key.group(1) if key else ""))
    return sorted(out)


def _brute_itemsets(baskets, min_count):
    counts = Counter()
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, len(items) + 1):
            for c in itertools.combinations(items, k):
                counts[c] += 1
    return {c: n for c, n in counts.items() if n >= min_count}


def test_frequent_itemsets_and_rules_brute_force(spark):
    baskets = [["a", "b", "c"], ["a", "b"], ["a"], ["b", "c", "d"], [], ["a", "c"], ["a", "b", "c", "d"]] * 3
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(df, 6).collect()}
    assert got == _brute_itemsets(baskets, 6)
    rules = mining.association_rules(mining.frequent_itemsets(df, 6), 0.2, len(baskets)).collect()
    want = set()
    for items, f in got.items():
        for y in items:
            ante = tuple(x for x in items if x != y)
            if ante and f / got[ante] >= 0.2:
                want.add((ante, y))
    assert {(tuple(r["antecedent"]), r["consequent"]) for r in rules} == want


def test_support_six_of_many(spark):
    df = spark.createDataFrame([(["a"],)] * 6 + [(["z"],)] * 181, "items array<string>")
    got = {tuple(r["items"]) for r in mining.frequent_itemsets(df, 6).collect()}
    assert ("a",) in got
    assert mining.min_count_for(0.004, 1000) == 4 and mining.min_count_for(0.008, 80) == 1


def test_confidence_inclusive(spark):
    df = spark.createDataFrame([(["a", "b"],)] + [(["a"],)] * 4, "items array<string>")
    rules = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"]
             for r in mining.association_rules(mining.frequent_itemsets(df, 1), 0.2, 5).collect()}
    assert rules == {(("a",), "b"): 0.2, (("b",), "a"): 1.0}


def _contains(seq, pattern):
    pos = 0
    for itemset in pattern:
        while pos < len(seq) and not set(itemset) <= set(seq[pos]):
            pos += 1
        if pos == len(seq):
            return False
        pos += 1
    return True


def test_sequential_patterns_brute_force(spark):
    seqs = [[["b", "a", "a"], ["a"]], [["a"], ["b"], ["a", "c"]], [["c"], ["a", "b"]], []]
    df = spark.createDataFrame([(s,) for s in seqs], "sequence array<array<string>>")
    got = {tuple(tuple(b) for b in r["sequence"]): r["freq"] for r in mining.sequential_patterns(df, 2).collect()}
    assert (("a",), ("a",)) in got and (("a", "a"),) not in got
    for pattern, freq in got.items():
        assert freq == sum(_contains([sorted(set(b)) for b in s], pattern) for s in seqs)


def test_sweep_equals_separate_runs(spark):
    baskets = [["a", "b"], ["a"], ["b", "c"], ["a", "b", "c"]] * 5
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    sweep = mining.itemset_sweep(df, (0.2, 0.5))
    for s in (0.2, 0.5):
        one = {tuple(r["items"]): r["freq"] for r in sweep.where(F.col("min_support") == s).collect()}
        assert one == _brute_itemsets(baskets, mining.min_count_for(s, len(baskets)))


def test_backfill_and_hit_rate(spark):
    keys = ["customer_id"]
    cands = spark.createDataFrame([(1, "b")], "customer_id long, item string")
    popular = spark.createDataFrame([(1, "a", 9), (2, "d", 8), (3, "c", 7), (4, "b", 6)],
                                    "rank int, item string, freq long")
    tests = spark.createDataFrame([(1, ["b", "c", "0"], 3)], "customer_id long, test_items array<string>, n long")
    preds = prediction.backfill_popular(cands, tests.select("customer_id", "n"), keys, popular)
    got = {r["item"]: (r["from_rules"], r["popular_rank"]) for r in preds.collect()}
    assert got == {"b": (True, None), "a": (False, 1), "d": (False, 2), "c": (False, 3)}
    rate = prediction.hit_rates(preds, tests, keys).collect()[0]
    assert (rate["n_hits"], rate["n_test"]) == (2, 3) and abs(rate["rate"] - 200 / 3) < 1e-9


def test_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(7, 100 * 26 / 64)], "customer_id long, rate double")
    assert prediction.rate_report_rows(df, ["customer_id"], "bnd").collect()[0]["correct rate"] == "40.63"


def test_text_line_parsing(spark):
    df = spark.createDataFrame([(0, "g/sequences_brand.txt", 0, "a;b, b;"), (1, "g/sequences_brand.txt", 1, ""),
                                (2, "g/baskets_brand.txt", 0, " 1, 2,1 ,"), (3, "g/single_items_brand.txt", 0, "1\t 2  1"),
                                (4, "g/baskets_brand.txt", 1, "  ")],
                               "line_id long, file_name string, line_no long, line string")
    seqs = {r["line_no"]: r["sequence"] for r in tl.parse_sequence_lines(df).collect()}
    assert seqs == {0: [["a"], ["b", "b"]], 1: []}
    baskets = {(r["file_name"], r["line_no"]): r["items"] for r in tl.parse_basket_lines(df).collect()}
    assert baskets[("g/baskets_brand.txt", 0)] == ["1", "2"] and baskets[("g/baskets_brand.txt", 1)] == []
    assert baskets[("g/single_items_brand.txt", 0)] == ["1", "2"]


def _names_graph(rows):
    adj = defaultdict(set)
    for r in rows:
        names = sorted({a.strip() for a in (r["author"] or []) if a is not None and a.strip()})
        for a in names:
            adj[a]
        for a, b in itertools.combinations(names, 2):
            adj[a].add(b)
            adj[b].add(a)
    return adj


def test_components_and_hops_brute_force(spark, small_root):
    p = read_publications(spark, small_root, ["author"])
    adj = _names_graph(p.collect())
    comp, seen = {}, set()
    for v in sorted(adj):
        if v in seen:
            continue
        q, members = deque([v]), []
        seen.add(v)
        while q:
            x = q.popleft()
            members.append(x)
            for y in adj[x] - seen:
                seen.add(y)
                q.append(y)
        for m in members:
            comp[m] = (min(members), len(members))
    got = {r["author"]: (r["component"], r["component_size"]) for r in graph.coauthor_components(p).collect()}
    assert got == comp
    source = sorted(adj, key=lambda a: (-len(adj[a]), a))[0]
    dist, q = {source: 0}, deque([source])
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    got = {r["author"]: r["hops"] for r in graph.coauthor_hop_distance(p, source).collect()}
    assert got == dist


def test_components_chain(spark):
    rows = [(str(i), [f"n{i:02d}", f"n{i + 1:02d}"], "t", 2000, "u") for i in range(12)] + [("x", ["solo"], "t", 2000, "u")]
    got = {r["author"]: (r["component"], r["component_size"]) for r in graph.coauthor_components(pubs(spark, rows)).collect()}
    assert got["n12"] == ("n00", 13) and got["solo"] == ("solo", 1)
