"""Removal of passages that an earlier document already holds, found through difference-cover anchors.

A window is ``WINDOW`` consecutive words of one document.  Every word covered by
a window whose word sequence also starts in a document with a smaller id is
removed; windows are judged on the input, not on what is left.

The method hashes short anchors only at word positions whose remainder modulo
``PERIOD`` lies in a difference cover: any two equal windows, wherever they
start, then hold the same anchor at an offset that is a cover position in both.
So only windows around an anchor that a second document shares are extended to
full windows and compared.

Shuffles carry hashes and positions, never pairs, in compressed bundles for as
many buckets as the corpus needs.  Each task first settles what repeats among
its own documents and sends each hash only for the smallest of them, so a
passage held by a third of all documents gives one entry per step of a task,
not one per document.  Two different windows are taken as equal only if their 64-bit hashes
collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text_arrays import Words, mix, split_words, steps, text_bytes, windows

WINDOW = 13
PERIOD = 7
#: Every difference modulo 7 is a difference of two of these.
COVER = (1, 2, 4)
ANCHOR = WINDOW - PERIOD + 1

#: Anchors only choose what is compared, so they may be shorter than a full hash.
ANCHOR_BITS = np.uint64((1 << 48) - 1)
#: Bytes of text per bucket of hashes or of documents.
BUCKET_BYTES = 8 << 20

_BUNDLES = "bucket int, settled boolean, n int, body binary"
_BUNDLE_SCHEMA = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("n", pa.int32()), ("body", pa.binary())])
_SPOTS = "_id long, _text long, spots array<int>"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes: they cross the network once and are read twice."""
    codec = pa.Codec("zstd")
    for batch in steps(batches):
        texts = batch.column("text")
        data, at = text_bytes(texts)
        bodies = [codec.compress(data[a:b], asbytes=True) for a, b in zip(at, at[1:])]
        yield pa.record_batch([
            *(batch.column(c) for c in ("doc_id", "others", "_id", "_text")), pa.array(bodies, pa.binary()),
            pa.compute.binary_length(texts)], names=["doc_id", "others", "_id", "_text", "body", "size"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    codec = pa.Codec("zstd")
    for batch in steps(batches, "body"):
        sizes = batch.column("size").to_pylist()
        yield batch, pa.array([None if n is None else codec.decompress(b.as_buffer(), n, asbytes=True)
                               for b, n in zip(batch.column("body"), sizes)], pa.binary()).cast(pa.string())


@dataclass
class Spots:
    """Word positions ``at`` in the texts of documents ``id``, with a hash of the words there.

    ``text`` holds the text's own hash if ids are null or repeated, to tell such
    texts apart, and nothing otherwise.
    """

    hash: np.ndarray
    id: np.ndarray
    text: np.ndarray
    at: np.ndarray

    def take(self, which: np.ndarray) -> Spots:
        return Spots(self.hash[which], self.id[which], self.text[which], self.at[which])

    def bundle(self) -> bytes:
        # Equal bytes lie together, which compresses what documents have in common.
        planes = self.hash.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
        steps_at = np.diff(self.at, prepend=0).astype(np.int32)
        parts = (planes, self.id.astype(np.int64), self.text.astype(np.int64), steps_at)
        return pa.compress(b"".join(x.tobytes() for x in parts), "zstd", asbytes=True)

    @staticmethod
    def unbundle(n: int, body: bytes) -> Spots:
        raw = np.frombuffer(pa.decompress(body, n * 28, "zstd"), np.uint8)
        planes = np.ascontiguousarray(raw[:8 * n].reshape(8, n).T)
        return Spots(planes.view(np.uint64).ravel(), raw[8 * n:16 * n].view(np.int64),
                     raw[16 * n:24 * n].view(np.int64), np.cumsum(raw[24 * n:].view(np.int32), dtype=np.int64))

    def same_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order by hash and document; in it, each spot's smallest and largest document of its hash."""
        order = np.lexsort((self.id, self.hash))
        hashes, ids = self.hash[order], self.id[order]
        begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        sizes = np.diff(np.append(begins, len(hashes)))
        return order, np.repeat(ids[begins], sizes), np.repeat(ids[begins + sizes - 1], sizes)


def _repeated(spots: Spots, both: bool) -> tuple[np.ndarray, np.ndarray]:
    """Spots whose words a smaller document has, or with ``both`` any other; and those of the smallest."""
    order, smallest, largest = spots.same_words()
    ids = spots.id[order]
    again = smallest != largest if both else ids != smallest
    return order[again], np.sort(order[ids == smallest])


def _bundles(batch: pa.RecordBatch, row: np.ndarray, at: np.ndarray, hashes: np.ndarray,
             buckets: int, both: bool) -> Iterator[pa.RecordBatch]:
    """What is settled among these documents, and per bucket of hashes what others must see."""
    if not len(row):
        return
    spots = Spots(hashes, batch.column("_id").to_numpy()[row], batch.column("_text").to_numpy()[row], at)
    settled, sent = _repeated(spots, both)
    done = spots.take(np.sort(settled))
    yield from _dealt(done, mix(done.id[:1].view(np.uint64)) % np.uint64(buckets), True)
    yield from _dealt(spots.take(sent), hashes[sent] % np.uint64(buckets), False)


def _dealt(spots: Spots, bucket: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    """The spots as one bundle per bucket; a single bucket holds them all."""
    if not len(spots.at):
        return
    bucket = np.broadcast_to(bucket, len(spots.at)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    parts = [spots.take(which) for which in np.split(order, first[1:])]
    yield pa.record_batch([
        pa.array(found), pa.array([settled] * len(parts)), pa.array([len(p.at) for p in parts], pa.int32()),
        pa.array([p.bundle() for p in parts], pa.binary())], names=["bucket", "settled", "n", "body"])


def _opened(table: pa.Table, settled: bool) -> Spots:
    some = table.filter(pa.compute.equal(table.column("settled"), settled))
    parts = [Spots.unbundle(n, body) for n, body in
             zip(some.column("n").to_pylist(), some.column("body").to_pylist())]
    return Spots(*(np.concatenate([np.zeros(0, kind), *(getattr(p, c) for p in parts)]) for c, kind in
                   (("hash", np.uint64), ("id", np.int64), ("text", np.int64), ("at", np.int64))))


def _meet(buckets: int, both: bool):
    """Per bucket of hashes: the repeated spots, dealt out by document."""
    def run(table: pa.Table) -> pa.Table:
        met = _opened(table, False)
        made = []
        for spots in (_opened(table, True), met.take(np.sort(_repeated(met, both)[0]))):
            spots.hash = np.zeros(len(spots.at), np.uint64)
            made += _dealt(spots, mix(spots.id.view(np.uint64)) % np.uint64(buckets), True)
        return pa.Table.from_batches(made, _BUNDLE_SCHEMA)
    return run


def _by_document(table: pa.Table) -> pa.Table:
    """Per bucket of documents: each document's repeated spots."""
    spots = _opened(table, True)
    spots = spots.take(np.lexsort((spots.at, spots.text, spots.id)))
    new = np.append(True, (spots.id[1:] != spots.id[:-1]) | (spots.text[1:] != spots.text[:-1]))
    first = np.flatnonzero(new[:len(spots.at)])
    return pa.table({"_id": spots.id[first], "_text": spots.text[first], "spots": pa.ListArray.from_arrays(
        pa.array(np.append(first, len(spots.at)).astype(np.int32)), pa.array(spots.at.astype(np.int32)))})


def _anchors(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            words = split_words(batch.column("text"))
            first, hashes = windows(words.hashes(), words.first, ANCHOR)
            at = words.position[first]
            keep = np.isin(at % PERIOD, COVER)
            yield from _bundles(batch, words.doc[first[keep]], at[keep], hashes[keep] & ANCHOR_BITS, buckets, True)
    return run


def _listed(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Word indexes in the batch of each row's spots."""
    lists = batch.column("spots")
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.first[:-1], counts)


def _covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n places lie in [start, start + width) of any start."""
    edge = np.zeros(n + width + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + width, -1)
    return np.cumsum(edge)[:n] > 0


def _extended(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = (batch.filter(batch.column("spots").is_valid()) for batch in batches)
        for batch, texts in _unpacked(shared):
            words = split_words(texts)
            anchors = _listed(batch, words)
            first, hashes = windows(words.hashes(), words.first, WINDOW, seed=2)
            # A window starts at most WINDOW - ANCHOR words before an anchor inside it.
            reach = WINDOW - ANCHOR
            near = _covered(np.maximum(anchors - reach, 0), reach + 1, len(words.start) + 1)[first]
            first, hashes = first[near], hashes[near]
            yield from _bundles(batch, words.doc[first], words.position[first], hashes, buckets, False)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in _unpacked(batches):
        words = split_words(texts)
        gone = _covered(_listed(batch, words), WINDOW, len(words.start))
        removed = np.add.reduceat(np.append(gone, False), np.minimum(words.first[:-1], len(gone)))
        removed = np.where(words.counts > 0, removed, 0)
        # A removed word goes with the white space up to the next word or the text's end.
        upto = np.append(words.start[1:], len(words.data))
        upto = np.minimum(upto, words.data_start[words.doc + 1])
        edge = np.zeros(len(words.data) + 1, np.int8)
        edge[words.start[gone]] += 1
        np.subtract.at(edge, upto[gone], 1)
        keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
        sizes = np.concatenate([[0], np.cumsum(keep)])[words.data_start].astype(np.int32)
        left = pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(sizes.tobytes()), pa.py_buffer(words.data[keep].tobytes()))
        if texts.null_count:
            left = pa.compute.if_else(texts.is_null(), pa.scalar(None, pa.string()), left)
        yield pa.record_batch([batch.column("doc_id"), left, pa.array(words.counts.astype(np.int64)),
                               pa.array(removed.astype(np.int64)), batch.column("others")],
                              names=["doc_id", "text", "n_words", "n_removed", "others"])


def _repeats(bundles: DataFrame, buckets: int, both: bool) -> DataFrame:
    return (bundles.groupBy("bucket").applyInArrow(_meet(buckets, both), _BUNDLES)
            .groupBy("bucket").applyInArrow(_by_document, _SPOTS))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents without the passages that a document with a smaller ``doc_id`` holds.

    Takes any table with an integral ``doc_id`` and a ``text``; returns its
    ``doc_id`` and the columns ``text`` (what is left, other white space
    unchanged), ``n_words``, ``n_removed`` and ``others`` (a struct with the
    table's other columns), one row per input row.

    A null text stays null and has no words.  A null ``doc_id`` counts as larger
    than any other.  Rows that repeat a ``doc_id`` don't remove each other's
    words.  Texts of fewer than 13 words lose nothing.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    ids = documents.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    repeated_ids = not ids.filter("count > 1").isEmpty()
    others = F.struct(F.lit(True).alias("_"), *(F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")))
    keyed = documents.select(
        "doc_id", "text", others.alias("others"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("_id"),
        F.when(F.col("doc_id").isNull() | F.lit(repeated_ids), F.xxhash64("text")).otherwise(0).alias("_text"))
    rest = keyed.schema["others"].dataType.simpleString()
    packed = keyed.mapInArrow(_pack, f"doc_id {kind}, others {rest}, _id long, _text long, body binary, size int")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    shared = _repeats(keyed.select("_id", "_text", "text").mapInArrow(_anchors(buckets), _BUNDLES), buckets, True)
    # A left join here too: both joins then read the same shuffled texts.
    near = packed.join(shared, ["_id", "_text"], "left")
    repeated = _repeats(near.mapInArrow(_extended(buckets), _BUNDLES), buckets, False)
    return (packed.join(repeated, ["_id", "_text"], "left")
            .mapInArrow(_cut, f"doc_id {kind}, text string, n_words long, n_removed long, others {rest}"))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already holds, and a digest of the rest."""
    left = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
