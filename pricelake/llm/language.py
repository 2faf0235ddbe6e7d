"""Language of a text by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three characters, word
edges as blanks) in order.  Each language has one, counted over all its training
texts.  A text gets the language whose profile is nearest: the out-of-place
distance adds up how far each of the text's n-grams lies from its place there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.text_arrays import steps

PROFILE = 300
_END = "\0"
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all texts as numbers of 21 bits a character, and where each text's begin."""
    joined = "".join((t or "").replace(_END, " ").lower() + " " + _END for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    ends = np.flatnonzero(codes == 0)
    letter = _is_letter()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one blank after each word
    chars = np.where(letter, codes, 0).astype(np.int64)[keep]
    row = np.searchsorted(ends, np.flatnonzero(keep))
    before = np.concatenate([[0], chars[:-1]])
    earlier = np.concatenate([[0, 0], chars[:-2]])[:len(chars)]
    word = chars > 0
    two = (before << 21) | chars
    three = (earlier << 42) | two
    some = (word, word | (before > 0), (before > 0) & ((earlier > 0) | word))
    grams = np.concatenate([chars[some[0]], (two | (1 << 61))[some[1]], (three | (1 << 62))[some[2]]])
    rows = np.concatenate([row[s] for s in some])
    order = np.argsort(rows, kind="stable")
    return grams[order], np.searchsorted(rows[order], np.arange(len(texts) + 1))


def _ranked(grams: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, ties in order of their numbers."""
    found, times = np.unique(grams, return_counts=True)
    return found[np.argsort(-times, kind="stable")[:PROFILE]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        langs = np.array(batch.column("lang").to_pylist())
        texts = np.array(batch.column("text").to_pylist(), object)
        for lang in np.unique(langs):
            found, times = np.unique(_grams(list(texts[langs == lang]))[0], return_counts=True)
            yield pa.record_batch([pa.array([str(lang)] * len(found), pa.string()), pa.array(found), pa.array(times)],
                                  names=["lang", "gram", "n"])


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language in a table of ``text`` and ``lang``; null languages teach nothing."""
    counts = (labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
              .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("place", place).filter(F.col("place") <= PROFILE).collect()
    profiles: dict[str, dict[int, int]] = {}
    for r in rows:
        profiles.setdefault(r.lang, {})[r.place] = r.gram
    return {lang: np.array([p[k] for k in sorted(p)]) for lang, p in sorted(profiles.items())}


def _predict(profiles: dict[str, np.ndarray]):
    langs = list(profiles)
    known = np.unique(np.concatenate([np.zeros(1, np.int64), *profiles.values()]))
    places = np.full((len(known), len(langs)), -1)
    for k, profile in enumerate(profiles.values()):
        places[np.searchsorted(known, profile), k] = np.arange(len(profile))

    def nearest(grams: np.ndarray) -> tuple[str, float]:
        if not len(grams) or not langs:
            return "und", 0.0
        own = _ranked(grams)
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        there = np.where((known[at] == own)[:, None], places[at], -1)
        off = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(off.argmin())
        return langs[best], 1.0 - off[best] / (PROFILE * len(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            grams, first = _grams(batch.column("text").to_pylist())
            found = [nearest(grams[a:b]) for a, b in zip(first, first[1:])]
            yield pa.record_batch([
                *(c for c, name in zip(batch.columns, batch.schema.names) if name != "text"),
                pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*(n for n in batch.schema.names if n != "text"), "lang_pred", "score"])
    return run


def identify_language(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id`` with ``lang_pred`` and ``score`` (1: the text's ranks equal the profile's).

    Texts without letters and null texts are ``und`` with score 0, and so is
    everything if no profile was learned.  Ties go to the language first in
    alphabetical order.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _predict(profiles), f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents, by a hash of the id, teach nothing."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_language(documents, language_profiles(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
