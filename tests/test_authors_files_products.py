"""Centrality, profiles, file imports and recommendations against plain computations. All names, files and baskets are made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from bibcart.operators import bibliography, graph, recommend
from bibcart.plans import file_jobs
from bibcart.sources.text_files import read_numbered_lines


def bylines(seed, rows, names):
    rng = random.Random(seed)
    return [[f" n{int(rng.triangular(0, names, 0))}" for _ in range(rng.choice((1, 1, 2, 3, 6)))] for _ in range(rows)] + [["alone"], None, ["", "a"]]


def test_centrality_is_near_the_direct_solution(spark):
    for seed, rows, names in ((1, 60, 25), (2, 300, 90), (3, 40, 60)):
        authors = bylines(seed, rows, names)
        pubs = spark.createDataFrame([(a,) for a in authors], "author array<string>")
        sets = [{x.strip() for x in a or [] if x.strip()} for a in authors]
        every = sorted(set().union(*sets))
        place = {name: i for i, name in enumerate(every)}
        w = np.zeros((len(every), len(every)))
        for group in sets:
            for a in group:
                for b in group - {a}:
                    w[place[a], place[b]] += 1
        total = w.sum(axis=0)
        step = np.where(total > 0, w / np.where(total > 0, total, 1), 1 / len(every))
        exact = np.linalg.solve(np.eye(len(every)) - 0.85 * step, np.full(len(every), 0.15 / len(every)))
        found = {r.author: r.score for r in graph.author_centrality(pubs).collect()}
        assert set(found) == set(every)
        assert all(abs(found[name] / exact[i] - 1) < 0.001 for name, i in place.items())


def test_centrality_without_co_authors_or_rows(spark):
    pubs = spark.createDataFrame([(["a"],), (["b", "b "],), (None,)], "author array<string>")
    assert {r.author: round(r.score, 9) for r in graph.author_centrality(pubs).collect()} == {"a": 0.5, "b": 0.5}
    assert graph.author_centrality(pubs.limit(0)).count() == 0


def test_profiles_equal_plain_counts(spark):
    rng = random.Random(4)
    rows = [(a, rng.choice(["article", "www"]), " ".join(rng.choices(["Data", "the", "x/y", "graph", "q.", "-", "z1", "z2", "z3", "z4"], k=rng.randrange(6))) or None,
             rng.choice(["V", "W", None]), rng.choice([None, 1999, 2004])) for a in bylines(5, 200, 20)]
    pubs = spark.createDataFrame(rows, "author array<string>, record_type string, title string, venue string, year int")
    papers = defaultdict(list)
    for author, kind, title, venue, year in rows:
        names = {x.strip() for x in author or [] if x.strip()}
        for name in names if kind != "www" else ():
            papers[name].append((names - {name}, title, venue, year))
    best = lambda counts, k: [x for x, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]]
    words = lambda title: [w for w in (title or "").lower().replace("/", " ").replace(".", "").split() if w not in ("-", "the")]
    expected = {}
    for name, own in papers.items():
        years = [y for *_, y in own if y]
        expected[name] = (len(own), min(years, default=None), max(years, default=None), next(iter(best(Counter(v for _, _, v, _ in own if v), 1)), None),
                          best(Counter(c for others, *_ in own for c in others), 5), best(Counter(w for _, t, *_ in own for w in words(t)), 5))
    found = bibliography.author_profiles(pubs, spark.createDataFrame([("The",)], "word string")).collect()
    assert {r.author: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


@pytest.fixture(params=[90, 1 << 20])
def small_splits(spark, request):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_keep_their_numbers_in_any_splits(spark, tmp_path, small_splits):
    files = {"a b+c%.txt": "\n\nüx\n  \nlast", "d.txt": "".join(f"{i}\n" * (i % 3) + "\n" for i in range(40)), "empty.txt": ""}
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    found = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in read_numbered_lines(spark, str(tmp_path), first=1).collect())
    assert found == sorted((name, i, line) for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1))


def test_purchase_files_become_baskets(spark, tmp_path, small_splits):
    files = {"old/baskets_train_brand.txt": "1, 2,2\n\n0\n", "old/baskets_test_brand.txt": "1\n", "old/sequences_product.txt": "1, 2;;3;\n \n", "new/single_items_category.txt": "4  5\t4\n"}
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    found = file_jobs.import_purchase_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [
        ("new", "single_items", "category", 0, [["4", "5", "4"]]), ("old", "baskets_test", "brand", 0, [["1"]]),
        ("old", "baskets_train", "brand", 0, [["1", "2", "2"]]), ("old", "baskets_train", "brand", 1, []), ("old", "baskets_train", "brand", 2, [["0"]]),
        ("old", "sequences", "product", 0, [["1", "2"], ["3"]]), ("old", "sequences", "product", 1, [])]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "uneven")).collect()] == [("old", "brand", "baskets", 3, 1)]


def test_rankings_from_files(spark, tmp_path, small_splits):
    record = lambda kind, key, author, title: f'<{kind} mdate="2020-01-01" key="{key}">\n<author>{author}</author>\n<title>{title}</title>\n<year>2010</year><url>db/conf/icde/x.html</url>\n</{kind}>'
    (tmp_path / "xml").mkdir()
    (tmp_path / "xml" / "a.xml").write_text("<bib>\n" + record("article", "k1", "J&uuml;rg", "The graph.") + record("article", "k1", "J&uuml;rg", "A graph.") + "\n</bib>\n")
    (tmp_path / "xml" / "b.xml").write_text("<bib>\n" + record("book", "k2", "No", "graph") + "\n" + record("inproceedings", "k3", "Al", "Data graph") + "</bib>\n")
    (tmp_path / "stop.txt").write_text("The\na\n\n")
    found = file_jobs.rankings_from_dump_files(spark, str(tmp_path / "xml"), str(tmp_path / "stop.txt"), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [("authors", 1, "Jürg", 2), ("authors", 2, "Al", 1), ("keywords", 1, "graph", 3), ("keywords", 2, "data", 1)]
    lines = [x for part in sorted((tmp_path / "out" / "keywords-lines").glob("part-*")) for x in part.read_text().splitlines()]
    assert lines == ["graph : 3", "data : 1"]


def test_recommendations_equal_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, 1, 2, 3, 4, 5]), rng.randrange(60), f"p{int(rng.triangular(0, 14, 0))}" + " " * rng.randrange(2)) for i in range(260)]
    rows += rows[:9]
    baskets, owned = defaultdict(set), defaultdict(set)
    for _, customer, basket, product in rows:
        baskets[basket].add(product.strip())
        if customer is not None:
            owned[customer].add(product.strip())
    holds = lambda *p: sum(set(p) <= b for b in baskets.values())
    products = sorted(set().union(*baskets.values()))
    expected = []
    for customer, own in owned.items():
        found = []
        for y in set(products) - own:
            links = [(-holds(x, y) / holds(x), x) for x in own if holds(x, y) >= 0.05 * len(baskets) and holds(x, y) >= 0.25 * holds(x)]
            if links:
                found.append((min(links)[0], y, min(links)[1]))
        expected += [(customer, rank, y, -score, x) for rank, (score, y, x) in enumerate(sorted(found)[:3], 1)]
    lines = spark.createDataFrame(rows, "line_id long, customer_id long, basket_id long, product_code string")
    companions = recommend.companion_products(recommend.baskets_of(lines), 0.05, 0.25)
    assert sorted(map(tuple, recommend.recommend_products(lines, companions, 3).collect())) == sorted(expected) and expected
