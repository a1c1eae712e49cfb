"""Pairs of names are counted where they are formed, so long bylines stay short on their way there."""

import random
from collections import Counter
from itertools import combinations

from bibcart.operators import graph


def test_pairs_of_long_bylines_equal_brute_force_and_are_not_shuffled(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1999, 2000]), [f" n{rng.randrange(150)} " for _ in range(rng.choice([0, 1, 2, 3, 90]))]) for _ in range(60)] + [(2001, None)]
    counts = graph.coauthor_pair_counts(spark.createDataFrame(rows, "year int, author array<string>"), "year")
    wanted = Counter((year, *pair) for year, names in rows for pair in combinations(sorted({x.strip() for x in names or []}), 2))
    assert {tuple(r)[:3]: r["n_papers"] for r in counts.collect()} == wanted
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_low" in plan and ", author_a" not in "".join(x for x in plan.split("\n") if "Exchange" in x)


def test_most_shared_pair_counts_only_names_that_can_be_in_it(spark, monkeypatch):
    rng = random.Random(5)
    rows = [[f"n{int(rng.random() ** 3 * 60):02d}" for _ in range(rng.choice([1, 2, 4]))] for _ in range(200)] + [[f"once{i}" for i in range(90)], None]
    wanted = Counter(pair for names in rows for pair in combinations(sorted({*(names or [])}), 2))
    seen, count = [], graph.coauthor_pair_counts
    monkeypatch.setattr(graph, "coauthor_pair_counts", lambda pubs: seen.append(pubs) or count(pubs))
    pubs = spark.createDataFrame([(names,) for names in rows], "author array<string>")
    assert graph.most_shared_pair(pubs, 5) == list(min(wanted, key=lambda pair: (-wanted[pair], pair)))
    assert not any(name.startswith("once") for rows in seen for row in rows.collect() for name in row["author"])
    assert graph.most_shared_pair(pubs.where("size(author) = 1")) == []


def test_most_shared_pair_rules_names_out_among_many_separate_groups(spark, monkeypatch):
    """Frequent names that write alone with changing partners must not hide how much other pairs share."""
    rows = [[f"busy{i}", f"partner{i}-{k}"] for i in range(250) for k in range(9)] + [["x", "y"]] * 8 + [["c", "d"]] * 7
    seen, count = [], graph.coauthor_pair_counts
    monkeypatch.setattr(graph, "coauthor_pair_counts", lambda pubs: seen.append(pubs) or count(pubs))
    assert graph.most_shared_pair(spark.createDataFrame([(names,) for names in rows], "author array<string>")) == ["x", "y"]
    assert not any(name.startswith("partner") for rows in seen for row in rows.collect() for name in row["author"])
