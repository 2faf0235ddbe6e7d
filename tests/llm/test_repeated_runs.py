"""Runs against a search over all periods, on short random texts and odd rows."""

import random

from pricelake.llm.repeated_runs import repeated_runs, run_digests


def slow_runs(words):
    """Every maximal stretch of every period, the smallest period of a stretch only."""
    n, found = len(words), {}
    for p in range(1, n // 4 + 1):
        start = 0
        while start < n - p:
            end = start
            while end < n - p and words[end] == words[end + p]:
                end += 1
            if end - start + p >= max(6, 4 * p):
                found.setdefault((start, end - start + p), p)
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def collapsed(words, runs):
    gone = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_a_search_over_all_periods(spark):
    rng = random.Random(11)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "é é é é é é é", "a b " * 9, "a " * 3000,
             "one two three " * 40 + "four " + "one two three " * 40, ("x y " * 5 + "z ") * 6,
             " ".join(str(i) for i in range(40_000)) + " ja nein" * 9]
    for letters in (1, 2, 3, 5):
        for _ in range(250):
            words = rng.choices("abcdefgh"[:letters], k=rng.randint(1, 60))
            if rng.random() < 0.5:
                at, p = rng.randrange(len(words)), rng.randint(1, 8)
                words += (words[at:at + p] or ["a"]) * rng.randint(2, 9) + rng.choices("abc", k=3)
            texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    got = repeated_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string")).collect()
    assert len(got) == len(texts)
    for i, (row, text) in enumerate(zip(got, texts)):
        words = [w.decode() for w in (text or "").encode().split()]
        want = slow_runs(words) if len(words) < 10_000 else [(40_000, 18, 2)]
        assert row.doc_id == (i if i % 9 else None) and row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == sorted(want, key=lambda r: (r[0], r[2])), text
        assert row.text == collapsed(words, want)


def test_strongest_run(spark):
    docs = spark.createDataFrame(
        [(1, "x " + "a b " * 4 + "c " * 8 + "d " * 8), (2, "no runs"), (3, None)], "doc_id long, text string")
    one, two, three = run_digests(docs).collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 9, 8, 1, 8000)
    for row in (two, three):
        assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
        assert len(row.runs_sha256) == len(row.collapsed_sha256) == 64


def test_empty_table(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
