"""Document quality from labelled lines: content or boilerplate.

A linear-chain conditional random field labels the lines of a text as content or
boilerplate (lists, symbol runs, shouting, repetition), and Viterbi decoding
finds the most probable labels of the whole sequence.  A document stays if
content lines hold at least half of its words.  Two fixed rules reject very
short and very repetitive texts before that.

The field is trained here on at most ``TRAINING_DOCUMENTS`` labelled documents.
Only their line features reach the driver; labelling runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text_arrays import Words, mix, split_words, steps, windows

#: Labelled documents that training reads, chosen by a hash of their id.
TRAINING_DOCUMENTS = 2000
CONTENT_SHARE = 0.5
MIN_WORDS = 10
MAX_REPEATED = 0.2

_BYTE = np.arange(256)
_NEWLINE = _BYTE == 0x0A
_SYMBOL = np.isin(_BYTE, [ord(c) for c in "#*$%&|<>"])
_UPPER = (_BYTE >= 0x41) & (_BYTE <= 0x5A)
_LOWER = (_BYTE >= 0x61) & (_BYTE <= 0x7A)
_DIGIT = (_BYTE >= 0x30) & (_BYTE <= 0x39)
_SHOUT = np.isin(_BYTE, [ord("!"), ord("?")])
_CHARACTER = (_BYTE & 0xC0) != 0x80

FEATURES = ("bias", "symbols", "capitals", "shouts", "digits", "repeats", "seen_before", "short", "long_words")
#: Weights of each feature for boilerplate before any training, and of staying with a label.
PRIOR = np.array([-3.0, 8.0, 4.0, 8.0, 2.0, 6.0, 3.0, 0.0, 0.0, 1.0])


def _sums(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[end] - total[start]


def _repeated_words(words: Words, hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """Per document: words inside a window of ``width`` words that its text holds twice or more."""
    at, found = windows(hashes, words.first, width)
    keys = found ^ mix(words.doc[at].astype(np.uint64))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    at = at[times[which] > 1]
    edge = np.zeros(len(hashes) + width + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + width, -1)
    return _sums(np.cumsum(edge)[:len(hashes)] > 0, words.first[:-1], words.first[1:])


def _lines(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts per document; per line with a word: its document, words and features."""
    words, lines = split_words(texts), split_words(texts, _NEWLINE)
    hashes, data = words.hashes(), words.data
    first, last = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    full = last > first
    start, end, first, last = lines.start[full], lines.end[full], first[full], last[full]
    doc, n = lines.doc[full], last - first
    keys = lines.hashes()[full] ^ mix(doc.astype(np.uint64))
    seen = np.ones(len(keys), bool)
    seen[np.unique(keys, return_index=True)[1]] = False

    inside = split_white(data)
    row = words.data_start
    counts = {
        "n_words": words.counts, "word_chars": _sums(_CHARACTER[data] & inside, row[:-1], row[1:]),
        "n_symbols": _sums(_SYMBOL[data], row[:-1], row[1:]),
        "n_dup_lines": np.bincount(doc[seen], minlength=len(texts)), "n_repeat_words": _repeated_words(words, hashes)}

    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    chars = np.maximum(_sums(_CHARACTER[data] & inside, start, end), 1)
    upper, lower = _sums(_UPPER[data], start, end), _sums(_LOWER[data], start, end)
    features = np.stack([
        np.ones(len(n)), np.minimum(_sums(_SYMBOL[data], start, end) / n, 1),
        upper / np.maximum(upper + lower, 1), np.minimum(_sums(_SHOUT[data], start, end) / n, 1),
        _sums(_DIGIT[data], start, end) / chars, _sums(again, first, last) / n, seen,
        n < 4, np.minimum(chars / n / 20, 1)], axis=1)
    return counts, doc, n, features


def split_white(data: np.ndarray) -> np.ndarray:
    """Bytes that are no white space."""
    return ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))


def viterbi(emission: np.ndarray, doc: np.ndarray, stay: float) -> np.ndarray:
    """Most probable labels (true: boilerplate) of every document's lines at once.

    ``emission`` is each line's score for boilerplate over content; keeping the
    previous line's label adds ``stay``.
    """
    if not len(doc):
        return np.zeros(0, bool)
    begins = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    sizes = np.diff(np.append(begins, len(doc)))
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    gap = emission[begins].copy()  # best path ending in boilerplate, less the best ending in content
    gaps = np.zeros(len(doc))
    gaps[begins] = gap
    for t in range(1, sizes[0]):
        at = begins[:active[t]] + t
        gap = np.clip(gap[:active[t]], -stay, stay) + emission[at]
        gaps[at] = gap
    labels = np.zeros(len(doc), bool)
    for t in range(sizes[0] - 1, -1, -1):
        at = begins[:active[t]] + t
        ends = sizes[:active[t]] == t + 1
        after = np.where(ends, 0.0, np.where(labels[np.minimum(at + 1, len(doc) - 1)], stay, -stay))
        labels[at] = gaps[at] + after > 0
    return labels


def train_field(features: np.ndarray, doc: np.ndarray, bad: np.ndarray, rounds: int = 120) -> np.ndarray:
    """Weights that maximise the likelihood of the line labels, held near ``PRIOR``.

    ``bad`` labels each line.  Gradients come from forward and backward passes
    over all documents at once.  Without lines the prior is returned.
    """
    weights = PRIOR.copy()
    if not len(doc):
        return weights
    begins = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    sizes = np.diff(np.append(begins, len(doc)))
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    inner = np.ones(len(doc), bool)
    inner[begins] = False
    kept = np.sum(inner[1:] & (bad[1:] == bad[:-1]))
    moment, speed = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        score = np.zeros((len(doc), 2))
        score[:, 1] = features @ weights[:-1]
        step = np.array([[weights[-1], 0.0], [0.0, weights[-1]]])
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, sizes[0]):
            at = begins[:active[t]] + t
            forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + step, axis=1)
        for t in range(sizes[0] - 1, 0, -1):
            at = begins[:active[t]] + t
            backward[at - 1] = np.logaddexp.reduce(step + (score[at] + backward[at])[:, None, :], axis=2)
        both = forward + backward
        total = np.logaddexp(both[:, 0], both[:, 1])
        later = np.flatnonzero(inner)
        stays = sum(np.exp(forward[later - 1, y] + weights[-1] + score[later, y] + backward[later, y] - total[later]).sum()
                    for y in (0, 1))
        gradient = np.append((bad - np.exp(both[:, 1] - total)) @ features, kept - stays) / len(doc)
        gradient -= 1e-3 * (weights - PRIOR)
        gradient[-1] = 0.0  # labels come from whole documents, which say nothing about changes inside
        moment, speed = 0.9 * moment + 0.1 * gradient, 0.99 * speed + 0.01 * gradient ** 2
        weights += 0.2 * (moment / (1 - 0.9 ** k)) / (np.sqrt(speed / (1 - 0.99 ** k)) + 1e-8)
    return weights


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        _, doc, _, features = _lines(batch.column("text"))
        yield pa.record_batch([
            batch.column("doc_id").take(pa.array(doc)), batch.column("quality").take(pa.array(doc)),
            pa.array(list(features), pa.list_(pa.float64()))], names=["doc_id", "quality", "features"])


def fit_quality(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Train on documents with a ``quality`` label (1 good, 0 bad)."""
    chosen = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_DOCUMENTS))
    lines = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
             .mapInArrow(_line_features, "doc_id long, quality int, features array<double>").toArrow())
    if not lines.num_rows:
        return PRIOR.copy()
    features = lines.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return train_field(features, lines.column("doc_id").to_numpy(), lines.column("quality").to_numpy() == 0)


def _judge(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            counts, doc, n, features = _lines(batch.column("text"))
            bad = viterbi(features @ weights[:-1], doc, weights[-1])
            words = counts["n_words"]
            content = np.bincount(doc[~bad], n[~bad], len(words)) / np.maximum(words, 1)
            failed = (words < MIN_WORDS) | (counts["n_repeat_words"] > MAX_REPEATED * words)
            made = {**{k: v.astype(np.int64) for k, v in counts.items()}, "base_failed": failed,
                    "kept": ~failed & (content >= CONTENT_SHARE), "content_share": content}
            yield pa.record_batch([*batch.columns, *map(pa.array, made.values())],
                                  names=[*batch.schema.names, *made])
    return run


_VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, content_share double")


def judge_quality(documents: DataFrame, weights: np.ndarray, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's counts and verdict, with its columns ``keep``.

    Words are runs without white space.  ``n_dup_lines`` are lines with a word
    that equal an earlier line; ``n_repeat_words`` are words in 5-word windows
    that the text holds twice or more.  ``base_failed`` marks texts of fewer than
    10 words or with over a fifth of repeated words; ``kept`` is the verdict.
    Null and empty texts have no words and are not kept.  Repeated rows are
    judged each.
    """
    some = documents.select(*keep, *[c for c in ("text",) if c not in keep])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in some.schema)
    judged = some.mapInArrow(_judge(weights), f"{schema}, {_VERDICT}")
    return judged if "text" in keep else judged.drop("text")


def good_documents(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all their columns."""
    plain = [c if c == "text" else f"_{k}" for k, c in enumerate(documents.columns)]
    judged = judge_quality(documents.toDF(*plain), weights, tuple(plain)).filter("kept")
    return judged.select(*plain).toDF(*documents.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_quality(documents, fit_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet")))
