"""Passage removal against a version that compares all windows of all documents."""

import random

from pricelake.llm.substring_dedup import WINDOW, remove_repeated_passages


def expected(rows):
    starts = {}
    for i, text in rows:
        words = (text or "").split()
        for p in range(len(words) - WINDOW + 1):
            starts.setdefault(tuple(words[p:p + WINDOW]), set()).add(i)
    out = []
    for i, text in rows:
        words = (text or "").split()
        gone = set()
        for p in range(len(words) - WINDOW + 1):
            if min(starts[tuple(words[p:p + WINDOW])]) < i:
                gone.update(range(p, p + WINDOW))
        kept = [w for p, w in enumerate(words) if p not in gone]
        out.append((i, len(words), len(gone), kept))
    return sorted(out)


def made_up_documents(seed):
    """Random words with shared passages of 8 to 40 words at every alignment; made up for the test."""
    pick = random.Random(seed)
    word = lambda: pick.choice(["a", "b", "é", "Zz", "the"]) + str(pick.randrange(60))
    passages = [[word() for _ in range(n)] for n in (8, 12, 13, 14, 20, 40)]
    rows = []
    for i in range(60):
        words = [word() for _ in range(pick.randrange(30))]
        for _ in range(pick.randrange(4)):
            p = pick.choice(passages)
            words += p[pick.randrange(3):] + [word() for _ in range(pick.randrange(9))]
        rows.append((i, pick.choice([" ", "\n", "\t "]).join(words)))
    copy = rows[7][1]
    return [*rows, (60, copy), (61, None), (62, ""), (63, " \n"), (64, "x " * 3000), (65, "x " * 50)]


def test_equals_comparing_all_windows(spark):
    for seed in range(3):
        rows = made_up_documents(seed)
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = sorted((r.doc_id, r.n_words, r.n_removed, (r.text or "").split())
                     for r in remove_repeated_passages(df).collect())
        assert got == expected(rows)


def test_what_is_left_keeps_its_white_space(spark):
    shared = " ".join(f"w{i}" for i in range(13))
    rows = [(1, shared), (2, f"one\ttwo\n\n{shared}  \nthree\n four ")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert remove_repeated_passages(df).filter("doc_id = 2").first().text == "one\ttwo\n\nthree\n four "


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(5, text, 1), (5, text, 2), (None, text, 3)], "doc_id long, text string, spots int")
    got = {(r.doc_id, r.n_removed) for r in remove_repeated_passages(df).collect()}
    assert got == {(5, 0), (None, 20)}
    assert remove_repeated_passages(df).count() == 3
    assert remove_repeated_passages(df.limit(0)).collect() == []


def test_many_rows_without_an_id_keep_their_own_words(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    rows = [(None, f"own{i} {shared if i % 3 else ''} " + " ".join(f"w{i}-{k}" for k in range(i % 17))) for i in range(3000)]
    df = spark.createDataFrame([(1, f"first {shared}"), *rows], "doc_id long, text string").repartition(5)
    for row in remove_repeated_passages(df).collect():
        if row.doc_id is None:
            own = int(row.text.split()[0][3:])
            assert (row.n_removed, len(row.text.split())) == (20 if own % 3 else 0, 1 + own % 17)
        else:
            assert row.n_removed == 0
