"""Products bought by the same people, against a comparison of all pairs of products."""

import random
from collections import defaultdict
from itertools import permutations

import pytest

from petmart.plans import shopping


def _most_alike(sales, k):
    buyers = defaultdict(set)
    for buyer, product in sales:
        buyers[product].add(buyer)
    found = defaultdict(list)
    for a, b in permutations(buyers, 2):
        shared = len(buyers[a] & buyers[b])
        if shared > 1:
            found[a].append((-shared / len(buyers[a] | buyers[b]), b, shared))
    return {(a, at, b, shared, -s) for a, rows in found.items() for at, (s, b, shared) in enumerate(sorted(rows)[:k], 1)}


@pytest.mark.parametrize("largest", [1, 3, 10])
def test_large_baskets_count_like_all_others(spark, monkeypatch, largest):
    monkeypatch.setattr(shopping, "LARGEST", largest, raising=False)
    rng = random.Random(largest)
    sales = [(buyer, product) for buyer in range(5) for product in range(90) if rng.random() < 0.7]
    sales += [(rng.randrange(5, 40), rng.randrange(90)) for _ in range(150)]
    got = shopping.bought_together(spark.createDataFrame(sales, "sale_customer_id int, sale_product_id int"), 4)
    assert {tuple(r) for r in got.collect()} == _most_alike(sales, 4)
