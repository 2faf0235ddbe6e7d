"""Scores against a suffix tree and word frequencies in plain Python."""

import math
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm import suffix_tree_model as sm


def _tokens(text):
    """Words with only A-Z in lower case, and an end."""
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()] + ["\n"]


class PlainTree:
    """The tree over symbols; words below ``least`` occurrences share one."""

    def __init__(self, texts, least):
        self.n = Counter(t for text in texts for t in _tokens(text))
        self.size = sum(self.n.values())
        self.total = self.size + 0.5 * (len(self.n) + 1)
        self.own = {w for w in self.n if self.n[w] >= least} | {"\n"}
        self.root = defaultdict(float, {None: 0.5 / self.total})
        for w, n in self.n.items():
            self.root[self.symbol(w)] += (n + 0.5) / self.total
        self.states = {}
        for length in (1, 2):
            follow = defaultdict(Counter)
            for text in texts:
                for context, symbol in self.places(text):
                    if length == 1 or context[0] != context[1] or context[1] != "\n":
                        follow[context[2 - length:]][symbol] += 1
            grown = {}
            for context, found in follow.items():
                times = found.total()
                shares = {s: (n - sm.DISCOUNT) / times for s, n in found.items() if n >= sm.MIN_PAIR}
                state = shares, 1 - sum(shares.values())
                gain = sum(n * math.log((shares.get(s, 0) + state[1] * self.p(context[1:], s)) / self.p(context[1:], s))
                           for s, n in found.items())
                if times >= sm.MIN_COUNT and gain >= sm.MIN_DIVERGENCE * times:
                    grown[context] = state
            self.states |= grown

    def symbol(self, word):
        return word if word in self.own else None

    def places(self, text):
        before = ("\n", "\n")
        for symbol in map(self.symbol, _tokens(text)):
            yield before, symbol
            before = before[1], symbol

    def p(self, context, symbol):
        if not context:
            return self.root[symbol]
        shares, rest = self.states.get(context, ({}, 1.0))
        return shares.get(symbol, 0.0) + rest * self.p(context[1:], symbol)

    def scores(self, text):
        tokens = _tokens(text)
        base = sum(math.log10((self.n[t] + 0.5) / self.total) for t in tokens)
        score = sum(math.log10(self.p(c, s) * (1 if s else (self.n[t] + 0.5) / self.total / self.root[None]))
                    for t, (c, s) in zip(tokens, self.places(text)))
        return len(tokens), sum(self.n[t] > 0 for t in tokens), self.size, round(base, 6), round(score, 6)


def _rows():
    pick = random.Random(6)
    # Made-up texts, each over the words of one of six languages, with a phrase that often returns.
    word = lambda i: f"{'abcdfg'[i % 6]}{pick.choice(['th', 'er', 'Re', 'é'])}{pick.choice(['', 'É', 'X', pick.randrange(99)])}"
    text = lambda i: " ".join(pick.choice([word(i), word(i), "one Two three"]) for _ in range(pick.randrange(90)))
    rows = [(i, text(i)) for i in range(200)]
    return rows + [(300, None), (301, ""), (302, "one two " * 9000), (3, rows[3][1]), (3, rows[3][1]), (None, "unseen words THER")]


@pytest.mark.parametrize("least, least_row", [(1, 1), (12, 12), (1, 400), (12, 1 << 40)])
def test_scores_equal_the_plain_tree(spark, monkeypatch, least, least_row):
    monkeypatch.setattr(sm, "_least_count", lambda rows, room: least_row if room == sm.TABLE_GRAMS else least)
    rows = _rows()
    df = spark.createDataFrame([(*r, 1.5, "x") for r in rows], "doc_id long, text string, score double, chunk string")
    got = sm.score_texts(df.repartition(3), df.filter("doc_id < 150")).collect()
    tree = PlainTree([t for i, t in rows if i is not None and i < 150], least)
    assert {len(c) for c in tree.states} == {1, 2}
    for context in tree.states:
        assert abs(sum(tree.p(context, s) for s in [*tree.own, None]) - 1) < 1e-9
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6))
                  for r in got) == sorted((str(i), *tree.scores(t)) for i, t in rows)
    held_out = [r for r in got if r.doc_id is not None and 150 <= r.doc_id < 200]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_least_count_fits_the_room(spark):
    counts = [1] * 50 + [2] * 9 + [40, 41, 1000, 1001, 70000]
    rows = spark.createDataFrame([(n,) for n in counts], "n long")
    for room in (0, 1, 2, 3, 4, 5, 13, 14, 63, 64):
        least = sm._least_count(rows, room)
        assert sum(n >= least for n in counts) <= room
    assert [sm._least_count(rows, room) for room in (5, 14, 64)] == [40, 2, 1]


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert sm.score_texts(df.limit(0), df).collect() == []
    row = sm.score_texts(df, df.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)


def test_a_task_holds_one_chunk_at_a_time(spark):
    """No aggregation gathers the rows found for many chunks in memory."""
    texts = spark.createDataFrame([(1, "a b a b"), (2, None)], "doc_id long, text string")
    plan = sm.score_texts(texts, texts)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" not in plan


def test_texts_are_not_stored_for_look_ups(spark, monkeypatch):
    """Tasks that look up rare rows get keys, so none holds texts beside them."""
    kinds, stage = set(), sm.stage
    monkeypatch.setattr(sm, "stage", lambda rows, path: kinds.update(kind for _, kind in rows.dtypes) or stage(rows, path))
    texts = spark.createDataFrame([(1, "a b a b"), (2, None)], "doc_id long, text string")
    assert sm.score_texts(texts, texts).count() == 2
    assert kinds == {"bigint", "double"}


def test_one_key_asks_for_a_rare_state_and_its_next_word():
    """Each place of a text sends one key, though the tree may have two rare rows for it."""
    sent = lambda *value: SimpleNamespace(value=value)
    hashes = np.sort(sm.split_words(pa.array(["a b"])).hashes(lower=True).view(np.int64))
    none, every = (np.zeros(0, np.int64), np.zeros(0)), np.full(1 << sm.CELLS - 6, ~np.uint64(0))
    score = sm._score_frequent(pa.int64(), sent(hashes, np.array([2, 3])), sent(np.array([-9.0, -1, -1, -1, -9]), np.zeros(5)),
                               sent(none, none), SimpleNamespace(value=every), 16, True)
    texts = pa.record_batch([pa.array([1]), pa.array(["a b a b b"])], names=["doc_id", "text"])
    blocks = [b for out in score(iter([texts])) for b in out.column("blocks")[0].as_py()]
    assert sum(b["size"] or 0 for b in blocks) == 6


def test_bit_map_has_the_cell_of_each_key(spark):
    keys = np.arange(-500, 500) * 7919
    bits = sm._bit_map(spark.createDataFrame([(int(k),) for k in [*keys, *keys]], "key long").repartition(3))
    assert sm._may_have(bits, keys).all()
    assert sum(int(b).bit_count() for b in bits[bits > 0]) == len(np.unique(sm._cells(keys)))
    assert not sm._bit_map(spark.createDataFrame([], "key long")).any()
