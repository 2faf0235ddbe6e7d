"""Near-duplicate documents: a Jaccard join on word shingles through banded MinHash.

Each text becomes the set of its 5-word shingles.  Two texts are compared if all
MinHash values of any of ``TREES`` bands are equal.  Every band has the same number
of values, set before any data is read: the most, up to ``FULL_DEPTH``, with which a
pair at the threshold similarity is found with probability ``TARGET_RECALL``.  Found
pairs are verified on their whole shingle sets.

Texts with equal shingle sets are one node, counted once and weighted by their
number, so exact copies cost nothing beyond a count.  A bucket's documents
are compared inside tasks, in blocks of bounded size, and a task returns counts
and a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.llm.text_arrays import mix, split_words, steps, windows
from pricelake.session import checkpoint_root

SHINGLE = 5
THRESHOLD = 0.8
TREES = 24
FULL_DEPTH = 8
TARGET_RECALL = 0.9999
#: Documents of one block; two blocks are compared at a time.
BLOCK = 1024
#: Columns of the shingle matrix that a comparison holds at once.
COLUMNS = 4096

_SETS = pa.schema([("_row", pa.int64()), ("node", pa.int64()), ("prefixes", pa.list_(pa.int64()))])
_LINKS = "a long, b long, links long"


def prefix_depth(threshold: float = THRESHOLD, trees: int = TREES, target: float = TARGET_RECALL,
                 depth: int = FULL_DEPTH) -> int:
    """The most MinHash values of a band that still reach the target recall at the threshold."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < target:
        depth -= 1
    return depth


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted, and where each row's begin.

    A text of one to four words is one shingle.
    """
    words = split_words(texts)
    hashes = words.hashes()
    at, found = windows(hashes, words.first, SHINGLE)
    row = words.doc[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = [int(mix(np.bitwise_xor.reduce(
        mix(hashes[words.first[i]:words.first[i + 1]] + np.arange(words.counts[i], dtype=np.uint64)),
        keepdims=True))[0]) for i in short]
    row = np.concatenate([row, short])
    found = np.concatenate([found, np.array(whole, np.uint64)])
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    row, found = row[new], found[new]
    return found, np.searchsorted(row, np.arange(len(texts) + 1))


def _sketch(depth: int):
    factors = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found, first = _shingles(batch.column("text"))
            full = np.flatnonzero(np.diff(first))
            nodes, prefixes = np.zeros(0, np.uint64), np.zeros((0, TREES), np.uint64)
            if len(full):
                at = first[full]
                nodes = mix(np.add.reduceat(mix(found), at) + np.diff(first)[full].astype(np.uint64))
                prefixes = np.zeros((len(full), TREES), np.uint64)
                for k, factor in enumerate(factors):
                    tree = k // depth
                    least = np.minimum.reduceat(found * factor, at)
                    prefixes[:, tree] = mix(prefixes[:, tree] * np.uint64(31) + least + np.uint64(tree + 1))
            offsets = np.arange(0, prefixes.size + 1, TREES, dtype=np.int32)
            yield pa.record_batch([
                batch.column("_row").take(pa.array(full)), pa.array(nodes.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(prefixes.ravel().view(np.int64)))],
                schema=_SETS)
    return run


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets themselves, as bytes."""
    for batch in steps(batches):
        found, first = _shingles(batch.column("text"))
        yield pa.record_batch([
            batch.column("node"), batch.column("weight"), batch.column("prefixes"), batch.column("buckets"),
            pa.array([found[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
            names=["node", "weight", "prefixes", "buckets", "shingles"])


def _compare(table: pa.Table) -> pa.Table:
    """Verified links between the documents of two blocks of one bucket.

    A pair counts in the first band that it shares, and only where
    its two blocks meet.  Returns each linked node's number of linked documents,
    with an edge to the first node of its group in this comparison.
    """
    nodes, keep = np.unique(table.column("node").to_numpy(), return_index=True)
    table = table.take(pa.array(keep))
    weight, block = table.column("weight").to_numpy(), table.column("block").to_numpy()
    low, high, tree = (table.column(c)[0].as_py() for c in ("low", "high", "tree"))
    prefixes = np.stack([np.asarray(x) for x in table.column("prefixes").to_pylist()])
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    n = len(nodes)
    shared = np.zeros((n, n), np.float32)
    members = np.repeat(np.arange(n), sizes)
    columns = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    members, columns = members[order], columns[order]
    for start in range(0, int(columns[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(columns, (start, start + COLUMNS))
        part = np.zeros((n, COLUMNS), np.float32)
        part[members[a:b], columns[a:b] - start] = 1
        shared += part @ part.T
    linked = shared >= THRESHOLD * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= block[:, None] != block[None, :]
    for earlier in range(tree):
        linked &= prefixes[:, None, earlier] != prefixes[None, :, earlier]
    group = np.arange(n)
    while True:
        least = np.where(linked, group[None, :], n).min(axis=1)
        after = np.minimum(group, least)
        after = after[after]
        if (after == group).all():
            break
        group = after
    some = linked.any(axis=1)
    return pa.table({"a": nodes[some], "b": nodes[group[some]], "links": (linked @ weight)[some].astype(np.int64)})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Every document with its group of near duplicates and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of 5-word
    shingles is at least 0.8.  Returns ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` reachable over links), ``n_links`` (other documents linked to this
    one, exact copies included), ``kept`` (true for one row of each group, and its
    repeats) and ``row_hash`` (of ``doc_id`` and ``text``), one row per input row.

    Texts of one to four words are linked only to equal ones.  Null texts and
    texts without words are linked to nothing and kept.  A null ``doc_id`` is
    allowed; its class is null if the whole group has none.
    """
    spark = documents.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    sketches = (keyed.select("_row", "text")
                .mapInArrow(_sketch(prefix_depth()), "_row long, node long, prefixes array<long>").checkpoint())

    # One row per distinct shingle set; copies are its weight.
    sets = sketches.groupBy("node").agg(
        F.count(F.lit(1)).alias("weight"), F.min(F.struct("_row", "prefixes")).alias("first"))
    sets = sets.select("node", "weight", "first._row", "first.prefixes").checkpoint()
    entries = sets.select("node", F.posexplode("prefixes").alias("tree", "prefix"))
    # Buckets with the same documents in several bands are compared once, in the first.
    shared = (entries.groupBy("tree", "prefix")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
              .filter("n > 1").groupBy("n", "who").agg(F.min(F.struct("tree", "prefix")).alias("at"))
              .select("at.tree", "at.prefix", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    buckets = (entries.join(shared, ["tree", "prefix"])
               .groupBy("node").agg(F.collect_list(F.struct("tree", "prefix", "blocks")).alias("buckets")))
    candidates = (sets.join(buckets, "node").join(keyed.select("_row", "text"), "_row")
                  .select("node", "weight", "prefixes", "buckets", "text"))
    compared = (candidates.mapInArrow(
        _set_rows, "node long, weight long, prefixes array<long>, "
                   "buckets array<struct<tree:int,prefix:long,blocks:int>>, shingles binary")
        .select("node", "weight", "prefixes", "shingles", F.explode("buckets").alias("at"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("at.blocks")).cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)).alias("other"))
        .select("node", "weight", "prefixes", "shingles", "block", "at.tree", "at.prefix",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = compared.groupBy("tree", "prefix", "low", "high").applyInArrow(_compare, _LINKS).checkpoint()

    groups = connected_components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    placed = (sets.select("node", "weight").join(groups, "node", "left")
              .join(counts.withColumnRenamed("a", "node"), "node", "left")
              .select("node", F.coalesce("root", "node").alias("root"),
                      (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    rows = keyed.select("doc_id", "_row").join(sketches.select("_row", "node").distinct(), "_row", "left")
    rows = rows.join(placed, "node", "left")
    first = rows.filter("root IS NOT NULL").groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("head"))
    rows = rows.join(first.select("root", "class_id", F.col("head._row").alias("head")), "root", "left")
    return rows.select("doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
                       .alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       (F.col("root").isNull() | (F.col("head") == F.col("_row"))).alias("kept"),
                       F.col("_row").alias("row_hash"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group, the row with the smallest ``doc_id``."""
    first = near_duplicates(documents.select("doc_id", "text")).filter("kept").select(F.col("row_hash").alias("_kept"))
    keyed = documents.withColumn("_kept", F.xxhash64("doc_id", "text"))
    return keyed.join(first.distinct(), "_kept", "left_semi").dropDuplicates(["_kept"]).drop("_kept")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups and link counts of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("row_hash")
