"""Closed itemsets and author teams against brute force on small made-up baskets."""

import random
from itertools import combinations

import pytest

from bibcart.operators import closed_sets
from bibcart.plans import bibliography_jobs as bj
from bibcart.plans import trade_text_jobs as tj


def brute_force(baskets, least):
    """All intersections of baskets with their counts: these are the closed sets."""
    sets = [frozenset(b or ()) - {None} for b in baskets]
    closed = set(sets)
    while len(more := closed | {a & b for a in closed for b in sets}) > len(closed):
        closed = more
    counts = {c: sum(c <= b for b in sets) for c in closed if c}
    return {tuple(sorted(c)): n for c, n in counts.items() if n >= least}


@pytest.mark.parametrize("least, part_items", [(1, 200_000), (3, 200_000), (1, 12), (2, 0)])
def test_closed_itemsets_equal_brute_force(spark, least, part_items):
    rng = random.Random(least)
    baskets = [[f"i{min(rng.randrange(12), rng.randrange(12))}" for _ in range(rng.randrange(9))] for _ in range(40)]
    baskets += [None, [], [None, "i1"], ["only"], ["i1", "i2", "i3"], ["i1", "i2", "i3"]]
    rows = spark.createDataFrame([(b, i if i % 5 else None) for i, b in enumerate(baskets)], "items array<string>, at int")
    found = closed_sets.closed_itemsets(rows, least, "at", part_items).collect()
    assert {tuple(r["items"]): r["freq"] for r in found} == brute_force(baskets, least) and len(found) == len({tuple(r["items"]) for r in found})
    for r in found:
        values = [i for i, b in enumerate(baskets) if i % 5 and set(r["items"]) <= set(b or ())]
        assert (r["low"], r["high"]) == (min(values, default=None), max(values, default=None))


@pytest.mark.parametrize("part_items", [200_000, 300])
def test_long_baskets_are_sent_once_a_group_and_not_once_an_item(spark, monkeypatch, part_items):
    monkeypatch.setattr(closed_sets, "GROUP_ITEMS", 2000)
    rng = random.Random(7)
    baskets = [rng.sample([f"i{i}" for i in range(120)], 80) for _ in range(9)] + [["i1", "i2"], ["i2", "i1"], ["i3"]]
    found = closed_sets.closed_itemsets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), 2, part_items=part_items)
    rows = found.collect()
    assert {tuple(r["items"]): r["freq"] for r in rows} == brute_force(baskets, 2) and len(rows) == len(brute_force(baskets, 2))
    moves = [line for line in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in line]
    assert any("(group" in line for line in moves) and not any("rest" in line for line in moves)


def test_closed_itemsets_of_no_baskets(spark):
    assert closed_sets.closed_itemsets(spark.createDataFrame([], "items array<string>"), 1).count() == 0


def test_expanded_closed_sets_give_all_frequent_sets(spark, tmp_path):
    """Every subset of a row of a support is frequent there, with the largest count of the rows that hold it."""
    lines = ["a,b,c", "a,b", "b,c,a", "", "c , d", "a,b,c,d"]
    spark.createDataFrame([(i, f"group-0/baskets_{level}.txt", i, line) for level in tj.LEVELS for i, line in enumerate(lines, 1)],
                          "line_id long, file_name string, line_no int, line string").write.parquet(str(tmp_path / "trade_text_lines.parquet"))
    found = tj.customer_basket_support_sweep(spark, str(tmp_path), (0.3, 0.5)).collect()
    baskets = [set(line.replace(" ", "").split(",")) - {""} for line in lines]
    for level in tj.LEVELS:
        for support in (0.3, 0.5):
            rows = [(set(r["items"]), r.freq) for r in found if (r.level, r.min_support) == (level, support)]
            expanded = {s: max(n for held, n in rows if held.issuperset(s)) for held, _ in rows for k in range(1, len(held) + 1) for s in combinations(sorted(held), k)}
            counts = {s: sum(b.issuperset(s) for b in baskets) for k in range(1, 5) for s in combinations("abcd", k)}
            assert expanded == {s: n for s, n in counts.items() if n >= support * len(lines)}


def test_author_teams_equal_brute_force(spark, small_root):
    rows = [(r.author, r.year) for r in spark.read.parquet(f"{small_root}/publications.parquet").select("author", "year").collect()]
    names = [{x.strip(" \t\r\n") for x in a or () if x and x.strip(" \t\r\n")} for a, _ in rows]
    teams = [team for team in brute_force(names, 3) if len(team) > 1]
    wanted = {}
    for team in teams:
        years = [year for a, (_, year) in zip(names, rows) if a.issuperset(team)]
        wanted[team] = (len(years), min((y for y in years if y is not None), default=None), max((y for y in years if y is not None), default=None))
    found = {tuple(r.authors): (r.n_papers, r.first_year, r.last_year) for r in bj.author_teams(spark, small_root).collect()}
    assert found == wanted and found
