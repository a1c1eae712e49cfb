"""The level-by-level search for items that share a rule, against all itemsets counted by hand."""

import itertools
import random
from collections import Counter

from bibcart.operators.mining import rule_item_pairs


def brute_force(baskets, min_count, confidence):
    counts = Counter(c for b in baskets for k in range(1, len(b) + 1) for c in itertools.combinations(sorted(b), k))
    pairs = set()
    for items, n in counts.items():
        if len(items) > 1 and n >= min_count and any(n / counts[tuple(x for x in items if x != y)] >= confidence for y in items):
            pairs.update(itertools.permutations(items, 2))
    return pairs


def test_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    for min_count, confidence in ((1, 0.4), (2, 0.5), (3, 0.9), (9, 0.1)):
        weights = [2 ** -k for k in range(8)]
        baskets = [sorted({rng.choices("abcdefgh", weights)[0] for _ in range(rng.randint(0, 7))}) for _ in range(40)]
        frame = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
        found = {tuple(r) for r in rule_item_pairs(frame, min_count, confidence).collect()}
        assert found == brute_force(baskets, min_count, confidence)


def test_long_baskets_at_a_count_of_one(spark):
    frame = spark.createDataFrame([([f"i{k:02}" for k in range(60)],), ([],)], "items array<string>")
    assert rule_item_pairs(frame, 1, 0.1).count() == 60 * 59
