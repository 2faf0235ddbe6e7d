"""Batches of similar length: optimal length buckets and a token budget per batch.

The global histogram of sequence lengths (at most ``MAX_LENGTH`` numbers) goes
to a dynamic program that chooses the bucket boundaries with the least padding
in total.  Inside a bucket, sequences form batches whose padded size stays
within the token budget.

A bucket may hold most of all rows, so it is dealt out by hash to as many parts
as its histogram count asks for, and batches form inside a part.  No task orders
a whole bucket; the price is one batch per part that may stay short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Longest sequence in tokens; longer texts become several sequences.
MAX_LENGTH = 2048
BUCKETS = 12
#: Tokens of one batch, padding included.
BATCH_TOKENS = 65_536
#: Sequences that one part of a bucket holds on average.
PART = 4096


def length_buckets(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least total padding.

    ``counts[i]`` is the number of sequences of length i.  A sequence is padded
    to its range's upper bound; the last bound is the largest length that occurs.
    """
    counts = np.asarray(counts, np.float64)
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    number = np.concatenate([[0], np.cumsum(counts[lengths])])
    tokens = np.concatenate([[0], np.cumsum(counts[lengths] * lengths)])
    n = len(lengths)
    # padding[i, j]: of a range over the occurring lengths i..j, padded to length j
    padding = lengths[None, :] * (number[None, 1:] - number[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(n, -1)] = np.inf
    best, cuts = padding[0], []
    for _ in range(min(buckets, n) - 1):
        total = np.concatenate([[np.inf], best[:-1]])[:, None] + padding
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    bounds, last = [], n - 1
    for first in reversed(cuts):
        bounds.append(int(lengths[last]))
        last = int(first[last]) - 1
    return [*([int(lengths[last])]), *reversed(bounds)]


def pack(documents: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """A training batch for every token of every document.

    A token is a word of the text, or the end of the document.  A document of
    more than ``max_length`` tokens becomes several sequences in a row.  Returns
    one row per sequence: ``doc_id``, ``piece`` (from 0), ``first_token``,
    ``n_tokens``, ``bucket_length`` (its padded length), ``batch_id`` and
    ``place`` (from 0 in the batch).  Sequences of one batch share the bucket
    length, and their padded tokens are at most ``batch_tokens``.

    Null and empty texts are one sequence with the end token alone.  Rows that
    repeat are packed each; a null ``doc_id`` is kept.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must hold one sequence of the largest length")
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    tokens = F.size(words) + 1
    pieces = (documents.select("doc_id", tokens.alias("_all"), F.xxhash64("doc_id", "text").alias("_row"))
              .select("doc_id", "_row", "_all",
                      F.explode(F.sequence(F.lit(0), F.ceil(F.col("_all") / max_length).cast("int") - 1))
                      .alias("piece"))
              .withColumn("first_token", F.col("piece") * max_length)
              .withColumn("n_tokens", F.least(F.col("_all") - F.col("first_token"), F.lit(max_length))))
    counts = np.zeros(max_length + 1)
    for r in pieces.groupBy("n_tokens").count().collect():
        counts[r.n_tokens] = r["count"]
    bounds = length_buckets(counts, buckets) or [max_length]
    upto = np.cumsum(counts)[bounds]
    parts = [int(-(-n // PART)) or 1 for n in np.diff(upto, prepend=0)]

    def of_bucket(values: list[int]):
        out = F.lit(values[-1])
        for bound, value in reversed(list(zip(bounds[:-1], values[:-1]))):
            out = F.when(F.col("n_tokens") <= bound, F.lit(value)).otherwise(out)
        return out

    placed = (pieces.withColumn("bucket_length", of_bucket(bounds))
              .withColumn("_mixed", F.xxhash64("_row", "piece"))
              .withColumn("_part", F.pmod("_mixed", of_bucket(parts))))
    in_part = Window.partitionBy("bucket_length", "_part").orderBy("_mixed", "doc_id")
    number = F.row_number().over(in_part) - 1
    room = F.floor(F.lit(batch_tokens) / F.col("bucket_length"))
    return (placed.withColumn("_number", number)
            .select("doc_id", "piece", "first_token", "n_tokens", "bucket_length",
                    F.concat_ws("-", "bucket_length", "_part", F.floor(F.col("_number") / room)).alias("batch_id"),
                    F.pmod("_number", room).cast("int").alias("place")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length-bucketed training batches over all documents."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
