"""Near-duplicate groups against comparing every pair of shingle sets."""

import random

import pytest

from pricelake.llm import near_duplicates as nd
from pricelake.llm.components import connected_components


def shingles(text):
    words = (text or "").split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group, links = {i: i for i, _ in rows}, dict.fromkeys((i for i, _ in rows), 0)
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((i, group[i], links[i], group[i] == i) for i, _ in rows)


def made_up_documents():
    """Random words with edited copies of some texts; made up for the test."""
    pick = random.Random(3)
    rows = []
    for base in range(12):
        words = [f"w{pick.randrange(500)}" for _ in range(pick.choice([3, 6, 80, 150]))]
        for copy in range(pick.choice([1, 2, 9])):
            changed = list(words)
            for _ in range(copy // 2):
                changed[pick.randrange(len(words))] = f"v{pick.randrange(500)}"
            rows.append((len(rows), " ".join(changed)))
    return [*rows, (900, None), (901, ""), (902, ""), (903, "same"), (904, "same"), (905, "b a"), (906, "a b")]


@pytest.mark.parametrize("block", [nd.BLOCK, 3])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = made_up_documents()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted((r.doc_id, r.class_id, r.n_links, r.kept) for r in nd.near_duplicates(df).collect())
    assert got == expected(rows)


def test_repeated_rows_keep_one(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", "x"), (2, None, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string")
    got = nd.near_duplicates(df).collect()
    assert len(got) == 4
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(1, 1, 2), (None, 1, 2), (2, 2, 0)}
    assert nd.near_duplicates(df.limit(0)).collect() == []


def test_prefix_is_shortened_until_the_target_recall():
    depth = nd.prefix_depth()
    found = lambda k: 1 - (1 - nd.THRESHOLD ** k) ** nd.TREES
    assert found(depth) >= nd.TARGET_RECALL > found(depth + 1)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in got) == [(i, 0) for i in range(41)] + [(100, 100), (101, 100), (102, 100)]
