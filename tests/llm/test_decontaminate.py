"""Benchmark hits against looking for every window of every item in every document."""

import random
import re

from pricelake.llm.decontaminate import WINDOW, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(len(p), WINDOW)
            for at in range(len(p) - n + 1) if n else ():
                for start in range(len(w) - n + 1):
                    if w[start:start + n] == p[at:at + n]:
                        hit.update(range(start, start + n))
                        found.add(str(item))
        out.append((i, len(w), len(hit), sorted(found), bool(hit)))
    return sorted(out)


def test_equals_looking_for_every_window(spark):
    pick = random.Random(5)
    word = lambda: pick.choice(["a", "B", "É", "é", "x9"]) + str(pick.randrange(30))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate((2, 4, 9, 10, 10, 11, 15, 30, 60))]
    items += [(20, None), (21, " -- "), (22, items[6][1]), (100, items[6][1].upper() + " tail")]
    docs = []
    for i in range(80):  # made-up texts with whole, cut and altered passages
        text = [word() for _ in range(pick.randrange(12))]
        for _ in range(pick.randrange(3)):
            passage = (pick.choice(items)[1] or "").split()
            low = pick.randrange(4)
            text += passage[low:low + pick.choice([8, 9, 10, 11, 50])] + [word()]
        docs.append((i, pick.choice([" ", ", ", "\n", "`"]).join(text)))
    docs += [(200, None), (201, ""), (202, items[7][1] * 2), (203, "a1 " * 5000)]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got) == expected(docs, items)


def test_empty_tables_and_repeated_rows(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, passage, 0), (1, passage, 0), (None, passage, 0)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, passage), (7, passage)], "item_id long, text string")
    assert [(r.n_hit, r["items"]) for r in contamination(docs, items).collect()] == [(12, ["7"])] * 3
    assert [r.contaminated for r in contamination(docs, items.limit(0)).collect()] == [False] * 3
    assert contamination(docs.limit(0), items).collect() == []
