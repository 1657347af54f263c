"""Record linkage on made-up people: misspelt records find their member, strangers find none."""

import random

import pytest

from petmart.operators import linkage
from petmart.operators.linkage import link_records

COLUMNS = ["first", "last", "zip", "pet", "age"]
SCHEMA = "key int, first string, last string, zip string, pet string, age int"


def people(n: int, seed: int = 5) -> list[tuple]:
    """Made-up people whose first names and towns are shared by several of them."""
    rng = random.Random(seed)

    def word(length: int) -> str:
        return "".join(rng.choice("abdeiklmnorstu") for _ in range(length)).capitalize()

    firsts, towns = [word(6) for _ in range(n // 8)], [str(10000 + i) for i in range(n // 5)]
    return [(k, rng.choice(firsts), word(7), rng.choice(towns), word(6), rng.randint(18, 80)) for k in range(1, n + 1)]


def misspelt(person: tuple) -> tuple:
    key, first, last, town, pet, age = person
    return [
        (key, first, last[0] + last[2:], town, pet, age),
        (key, last, first, town, pet, None),
        (key, first.upper(), f" {last} ", None, pet[1:], age),
        (key, first[0] + "́" + first[1:], last, town, pet, age),
    ][key % 4]


def links(spark, records, members):
    asked, known = spark.createDataFrame(records, SCHEMA), spark.createDataFrame(members, SCHEMA.replace("key", "member"))
    found = link_records(asked, known, "key", "member", COLUMNS, ("first", "last"), ["zip", "pet"])
    assert found.columns == ["key", "member"]
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("common", [linkage.COMMON, 2])
def test_misspelt_records_find_their_member_and_strangers_none(spark, monkeypatch, common):
    monkeypatch.setattr(linkage, "COMMON", common)
    everybody = people(400)
    members = [p for p in everybody if p[0] % 5]
    found = dict(links(spark, [misspelt(p) for p in everybody], members))
    assert len(found) == 400
    right = sum(found[p[0]] == p[0] for p in members)
    wrong = sum(m is not None and m != k for k, m in found.items())
    assert right >= 0.97 * len(members)
    assert wrong <= 0.02 * len(members)


def test_repeated_and_empty_rows(spark):
    members = people(60)
    twin = (999, *members[0][1:])
    records = [members[0], members[0], (1001, None, None, None, None, None), (1002, "", " ", None, None, 30)]
    nobody = (1003, None, None, None, None, None)
    assert links(spark, records, [*members, twin, nobody]) == [(1, 1), (1001, None), (1002, None)]


def test_empty_tables(spark):
    members = people(10)
    assert links(spark, [], members) == []
    assert links(spark, members[:2], []) == [(1, None), (2, None)]
    assert links(spark, [], []) == []
