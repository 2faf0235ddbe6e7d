"""Spelling variants against comparing all pairs of words."""

import random
from collections import Counter

from pricelake.llm.spelling import near_words, spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def slow_variants(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v.encode()), default=None)
        forms[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, counts[w], len(near[w]), counts[forms[w]] if forms[w] else None))
    return out


def test_variants_equal_all_pairs(spark):
    rng = random.Random(2)
    words = [None, "", "kurz"] * 9 + ["tischlein"] * 800 + ["tischlin"] * 100 + ["tischln"] * 15
    for times, size in ((5, 260), (25, 60), (130, 12), (700, 3)):
        for _ in range(size):
            word = "".join(rng.choices("abé", k=rng.randint(5, 8)))
            words += [word] * (times + rng.randint(0, 6))
    rng.shuffle(words)
    table = spark.createDataFrame([(w, "x") for w in words], "word string, form string")
    got = [tuple(r) for r in spelling_variants(table).collect()]
    want = slow_variants(words)
    assert len(got) == len(want) and set(got) == want
    assert ("tischln", "tischlin", "tischlein", 15, 1, 100) in want


def test_every_edit_of_a_word_is_near(spark):
    word = "straße"
    edits = {word[:i] + c + word[i + cut:] for i in range(7) for c in ("", "q", "s") for cut in (0, 1)} - {word}
    table = spark.createDataFrame([(w,) for w in edits | {word}], "word string")
    pairs = [tuple(r) for r in near_words(table).collect()]
    assert {a if b == word else b for a, b in pairs if word in (a, b)} == edits
    assert len(set(pairs)) == len(pairs)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Ärger ÉCOLE don't x2y\nßß"), (None, "Word"), (3, None), (4, ""), (5, "1 2 我")], "doc_id long, text string")
    assert [tuple(r) for r in words_of(docs).collect()] == [
        (1, "Ärger"), (1, "École"), (1, "don"), (1, "t"), (1, "x"), (1, "y"), (1, "ßß"), (None, "word")]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
