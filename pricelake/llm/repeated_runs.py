"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period: words that far apart are equal, and no
neighbouring word extends it.  Runs show as maximal pairs: two equal stretches, ``p``
words apart, that differ in the word before and in the word after them form a run of
period ``p``, already at its full length.

The pairs come from the tree of common prefixes of a text's suffixes (its LCP
intervals), read from the leaves up.  Each interval keeps its suffixes in text order,
and the word to their left tells them apart.  Where two intervals join, the smaller
one's suffixes look for their neighbours in the larger one.  More distant partners
needn't be looked at: a suffix between two others has a smaller period with them.

A text is one row, so this runs inside tasks and shuffles nothing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricelake.llm.text_arrays import mix, split_words, steps

#: Least words of a run, and least times that its period fits in.
LEAST_WORDS = 6
LEAST_TIMES = 4
#: Text bytes that a task works on at once (one document at least).
STEP = 1 << 20

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _ranks(symbols: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, … symbols, until no two are equal.

    Equal symbols belong to one text; ``last`` is the end of each symbol's text.  A
    later rank never changes the order of suffixes that an earlier one tells apart.
    """
    order = np.argsort(symbols, kind="stable")
    head = np.ones(len(order), bool)
    head[1:] = symbols[order[1:]] != symbols[order[:-1]]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))
    ranks, width = [rank], 1
    while True:
        single = head & np.append(head[1:], True)
        order = order[~single]
        if not len(order):
            return ranks
        after = order + width
        inside = after < last[order]
        second = np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        group = rank[order]
        by = np.lexsort((second, group))
        order, second, group = order[by], second[by], group[by]
        first = np.ones(len(order), bool)
        first[1:] = group[1:] != group[:-1]
        head = first.copy()
        head[1:] |= second[1:] != second[:-1]
        at = np.arange(len(order))
        begin = np.maximum.accumulate(np.where(first, at, 0))
        rank = rank.copy()
        rank[order] = group + np.maximum.accumulate(np.where(head, at, 0)) - begin
        ranks.append(rank)
        width *= 2


def _common(ranks: list[np.ndarray], last: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes ``a`` and ``b`` share from their start."""
    shared = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x < last[a]) & (y < last[b])
        rank = ranks[level]
        equal = inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)])
        shared[equal] += 1 << level
    return shared


def _join(larger: list[int], smaller: list[int], shared: int, left: np.ndarray, runs: dict) -> list[int]:
    """Two children of an interval as one list; maximal pairs between them go to ``runs``."""
    if len(larger) < len(smaller):
        larger, smaller = smaller, larger
    places = [bisect_left(larger, x) for x in smaller]
    for x, at in zip(smaller, places):
        for y in larger[max(at - 1, 0):at + 1]:
            start, period = min(x, y), abs(x - y)
            length = shared + period
            if length >= max(LEAST_WORDS, LEAST_TIMES * period) and left[x] != left[y]:
                key = start, length
                runs[key] = min(period, runs.get(key, period))
    if len(smaller) == 1:
        larger.insert(places[0], smaller[0])
    else:
        larger += smaller
        larger.sort()
    return larger


def find_runs(symbols: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of several texts as ``start, length, period``, by start, then period.

    ``first`` holds each text's first index in ``symbols``, and their number at the end.
    """
    if not len(symbols):
        return []
    sizes = np.diff(first)
    text, last = np.repeat(np.arange(len(sizes)), sizes), np.repeat(first[1:], sizes)
    ranks = _ranks(mix(symbols.astype(np.uint64) + mix(text)), last)
    # A pair's two stretches are as long as the run less its period.
    shortest = min(max(LEAST_WORDS, LEAST_TIMES * p) - p for p in range(1, LEAST_WORDS))
    level = min(len(ranks) - 1, shortest.bit_length() - 1)
    order = np.argsort(ranks[-1])
    near = ranks[level][order]
    same = near[1:] == near[:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    if not len(order):
        return []
    shared = np.append(_common(ranks, last, order[:-1], order[1:]), 0)
    left = np.where(np.isin(np.arange(len(symbols)), first), -1, np.append(-1, ranks[0][:-1]))

    runs: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, list[int]]] = []
    for suffix, ahead in zip(order.tolist(), shared.tolist()):
        held = [suffix]
        while open_intervals and open_intervals[-1][0] >= max(ahead, shortest):
            depth, others = open_intervals.pop()
            held = _join(others, held, depth, left, runs)
            if depth == ahead:
                break
        if ahead >= shortest:
            open_intervals.append((ahead, held))
        else:
            open_intervals.clear()
    return sorted((start, length, period) for (start, length), period in runs.items())


def _collapse(text: bytes, runs: list[dict]) -> bytes:
    words = text.split()  # of bytes: white space is ASCII
    if runs:
        keep = np.ones(len(words), bool)
        for run in runs:
            keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
        words = compress(words, keep.tolist())
    return b" ".join(words)


def _runs_of_texts(kind: pa.DataType):

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, size=STEP):
            words = split_words(batch.column("text"))
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            runs = find_runs(words.hashes(), words.first)
            owners = np.searchsorted(words.first, [r[0] for r in runs], "right") - 1
            for (start, length, period), owner in zip(runs, owners.tolist()):
                found[owner].append({"start": start - int(words.first[owner]), "length": length, "period": period})
            for row in found:
                row.sort(key=lambda r: (r["start"], r["period"]))
            ends = words.data_start.tolist()
            data = words.data.tobytes()
            texts = [_collapse(data[a:b], row) for a, b, row in zip(ends, ends[1:], found)]
            yield pa.record_batch([
                batch.column("doc_id").cast(kind), pa.array(words.counts.astype(np.int64)), pa.array(found, _RUNS),
                pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "text"])
    return run


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Each text's runs, and the text with every run cut to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (array of ``start, length, period`` in
    words, by start, then period, always the smallest period) and ``text`` (words that
    stay, joined by one space); one row per input row, repeated rows and null ids
    included.  Words end at ASCII white space.  Null and empty texts have no words and
    no runs; other columns are ignored.  A text is held whole by one task.
    """
    kind = documents.schema["doc_id"].dataType
    return documents.select("doc_id", "text").mapInArrow(
        _runs_of_texts(to_arrow_type(kind)),
        f"doc_id {kind.simpleString()}, n_words long, "
        "runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of runs of every text, its strongest run, and digests of all runs and of the collapsed text.

    The strongest run fits its period in most often; of equals the first counts.
    """
    found = repeated_runs(documents)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"),
        r.alias("run"))))["run"]
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")),
        F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"), "n_words")
