"""Length buckets against trying all boundaries, and packed batches on small tables."""

from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm.packing import length_buckets, pack


def padding(counts, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in enumerate(counts) if n)


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=9), st.integers(1, 4))
def test_boundaries_have_the_least_padding(counts, buckets):
    used = [i for i, n in enumerate(counts) if n]
    bounds = length_buckets(np.array(counts), buckets)
    if not used:
        assert bounds == []
        return
    best = min(padding(counts, (*c, used[-1])) for k in range(buckets) for c in combinations(used[:-1], k))
    assert padding(counts, bounds) == best and len(bounds) <= buckets and bounds == sorted(set(bounds))


def test_every_token_is_in_one_batch(spark):
    rows = [(i, "w " * (i * 7 % 90)) for i in range(300)] + [(7, "w " * 49), (900, None), (901, ""), (None, "x")]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string"), 32, 4, 100).collect()
    tokens, batches = defaultdict(list), defaultdict(list)
    for r in got:
        tokens[r.doc_id].append((r.first_token, r.n_tokens))
        batches[r.batch_id].append(r)
        assert r.n_tokens <= r.bucket_length
    want = defaultdict(list)
    for i, text in rows:
        n = len((text or "").split()) + 1
        want[i] += [(a, min(32, n - a)) for a in range(0, n, 32)]
    assert {k: sorted(v) for k, v in tokens.items()} == {k: sorted(v) for k, v in want.items()}
    for members in batches.values():
        assert len({r.bucket_length for r in members}) == 1
        assert sorted(r.place for r in members) == list(range(len(members)))
        assert len(members) * members[0].bucket_length <= 100


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string, piece int")).collect() == []
