"""Sequential patterns of sequences with one basket each."""

import random
from collections import Counter
from itertools import combinations

from bibcart.operators import mining


def test_patterns_of_single_baskets_equal_brute_force_without_prefix_projection(spark, monkeypatch):
    monkeypatch.delattr(mining, "PrefixSpan")
    rng = random.Random(3)
    baskets = [sorted({f"i{rng.randrange(9)}" for _ in range(rng.randrange(6))}) for _ in range(60)]
    rows = spark.createDataFrame([([basket] if basket else [],) for basket in baskets], "sequence array<array<string>>")
    found = mining.sequential_patterns(rows, 2, 3).collect()
    counts = Counter(part for basket in baskets for k in (1, 2, 3) for part in combinations(basket, k))
    assert any(len(basket) > 3 for basket in baskets)
    assert {tuple(map(tuple, r["sequence"])): r["freq"] for r in found} == {(part,): n for part, n in counts.items() if n >= 2}
