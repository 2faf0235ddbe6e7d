"""Counts against plain Python, decoding against all label sequences, and held-out accuracy on made-up texts."""

import random
from collections import Counter
from itertools import product

import numpy as np

from pricelake.llm.quality import PRIOR, fit_quality, good_documents, judge_quality, train_field, viterbi


def expected(text):
    text = text or ""
    words = text.split()
    lines = [line for line in text.split("\n") if line.split()]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {p for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for p in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def made_up_texts():
    """Prose-like lines, and lists or shouting that count as bad; made up for the test."""
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("aeinorst") for _ in range(pick.randrange(2, 9)))
    rows = []
    for i in range(300):
        good = i % 4 > 0
        join = " " if good else pick.choice([" | ", "!! ", "$$$ "])
        lines = [join.join(word() if good else word().upper() for _ in range(pick.randrange(6, 20))) for _ in range(8)]
        rows.append((i, "\n".join(lines), int(good)))
    return rows


def test_counts(spark):
    texts = ["a b c d e f g h i j k", "x y\n\nx y\n x y\nz", "é#\n" * 30, "one two three four five " * 4, None, "", " \n ",
             "w " * 5000, "a b c d e\na b c d e\nq r s t u v w x y z " + " ".join(map(str, range(60)))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(judge_quality(df, PRIOR).collect())
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            for r in got] == [expected(t) for t in texts]
    assert not any(r.kept for r in got if r.base_failed)


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(0)
    sizes = [1, 6, 3, 6]
    doc = np.repeat(np.arange(4), sizes)
    emission, stay = rng.normal(0, 2, len(doc)), 1.3
    got, at = viterbi(emission, doc, stay), 0
    for n in sizes:
        e = emission[at:at + n]
        score = lambda y: e @ y + stay * np.sum(y[1:] == y[:-1])
        best = max((np.array(y) for y in product((0, 1), repeat=n)), key=score)
        assert (got[at:at + n] == best).all()
        at += n


def test_learns_from_labels(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = fit_quality(df, df.filter("doc_id < 150").select("doc_id", "quality"))
    kept = {r.doc_id for r in judge_quality(df, weights).filter("kept").collect()}
    assert np.mean([(i in kept) == bool(q) for i, _, q in rows if i >= 150]) > 0.97


def test_without_labels_and_clashing_columns(spark):
    assert (train_field(np.zeros((0, 9)), np.zeros(0), np.zeros(0)) == PRIOR).all()
    row = (1, "these are ten plain words that make one short line", "a", None)
    df = spark.createDataFrame([row, row, (None, None, "b", 1)], "doc_id long, text string, kept string, n_words int")
    assert (fit_quality(df, df.selectExpr("doc_id", "null AS quality")) == PRIOR).all()
    assert [tuple(r) for r in good_documents(df, PRIOR).collect()] == [row, row]
    assert judge_quality(df.limit(0), PRIOR).collect() == []
