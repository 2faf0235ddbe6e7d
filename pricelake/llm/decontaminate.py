"""Benchmark passages in documents, found by winnowed word n-gram fingerprints.

A document word is hit if it lies in an occurrence of ``WINDOW`` consecutive
words of a benchmark item (of the whole item, if it has fewer).

Winnowing keeps the smallest ``GRAM``-word hash of every ``GRAM_WINDOW``
consecutive ones, in documents and in items alike.  Two texts that share
``GRAM + GRAM_WINDOW - 1`` = ``WINDOW`` words in a row therefore share a
fingerprint, so only documents with a shared fingerprint are read again, and
their hits extended to exact windows.  Items shorter than a window are below
that guarantee; their few lengths are looked up directly.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.session import checkpoint_root

WINDOW = 10
GRAM = 5
GRAM_WINDOW = WINDOW - GRAM + 1
#: Rows of benchmark fingerprints or windows up to which they are sent to every task.
BROADCAST_ROWS = 1_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _sliding(table: DataFrame, column: str, width: int, join) -> DataFrame:
    """Replace an array by ``join`` over every ``width`` consecutive entries (none if shorter).

    Ranges double in length, so each entry costs about log2(width) steps.
    """
    def after(name: str, by: int) -> Column:
        return F.slice(name, by + 1, F.greatest(F.size(name) - by, F.lit(0)))

    def both(left: str, right: str, by: int, length: int) -> Column:
        kept = F.greatest(F.size(column) - (length - 1), F.lit(0))
        return F.zip_with(F.slice(left, F.lit(1), kept), F.slice(after(right, by), F.lit(1), kept), join)

    spans, length = {1: column}, 1
    while length * 2 <= width:
        table = table.withColumn(f"_{2 * length}", both(spans[length], spans[length], length, 2 * length))
        length *= 2
        spans[length] = f"_{length}"
    whole, done = spans[length], length
    for part in sorted(spans, reverse=True):
        if done + part <= width:
            table = table.withColumn(f"_to{done + part}", both(whole, spans[part], done, done + part))
            done += part
            whole = f"_to{done}"
    table = table.withColumn("_whole", F.col(whole))
    return table.drop(column, *[c for c in table.columns if c != "_whole" and c[1:].removeprefix("to").isdigit()]
                      ).withColumnRenamed("_whole", column)


def _grams(table: DataFrame, width: int) -> DataFrame:
    """Replace the word hashes ``_h`` by the hashes of every ``width`` consecutive words."""
    return _sliding(table, "_h", width, lambda a, b: F.xxhash64(a, b))


def _unnested(table: DataFrame) -> DataFrame:
    """Rows of an outer explode without those of empty arrays.

    An inner explode would have the optimiser test the array's size first, which
    repeats the nested window expressions once per reference.
    """
    return table.filter("_f IS NOT NULL")


def _fingerprints(table: DataFrame) -> DataFrame:
    """``_row`` with each winnowed fingerprint ``_f`` of its word hashes ``_h``."""
    grams = _sliding(_grams(table, GRAM), "_h", GRAM_WINDOW, lambda a, b: F.least(a, b))
    return _unnested(grams.select("_row", F.explode_outer(F.array_distinct("_h")).alias("_f")))


def _hashed(table: DataFrame, text: str) -> DataFrame:
    return (table.withColumn("_words", _words(text))
            .withColumn("_h", F.transform("_words", lambda w: F.xxhash64(w))).drop("_words"))


def _sent(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Occurrences of benchmark windows in documents.

    Returns ``_row`` (the hash of a document's ``doc_id`` and ``text``), the
    occurrence's first word ``start`` and word after the last ``end``, and the
    ``item_id`` of every item with that window.
    """
    docs = documents.select(F.xxhash64("doc_id", "text").alias("_row"), "text")
    items = _hashed(benchmark.select("item_id", F.xxhash64("item_id", "text").alias("_row"), "text"), "text")
    items = items.select("item_id", "_row", "_h").withColumn("_n", F.least(F.size("_h"), F.lit(WINDOW)))
    lengths = [r._n for r in items.filter("_n > 0").select("_n").distinct().collect()] or [WINDOW]  # ten at most
    hits = []
    for n in lengths:
        sized = items.filter(F.col("_n") == n)
        windows = _unnested(_grams(sized, n).select("item_id", F.explode_outer("_h").alias("_f"))).distinct()
        found = _hashed(docs, "text").select("_row", "_h")
        if n == WINDOW:
            prints = _fingerprints(sized).select("_f").distinct()
            near = (_fingerprints(found).join(_sent(prints, prints.count()), "_f", "left_semi")
                    .select("_row").distinct())
            found = _hashed(docs.join(near, "_row", "left_semi"), "text").select("_row", "_h")
        places = _unnested(_grams(found, n).select("_row", F.posexplode_outer("_h").alias("start", "_f")))
        hits.append(places.join(_sent(windows, windows.count()), "_f")
                    .select("_row", "start", (F.col("start") + n).alias("end"), "item_id"))
    out = hits[0]
    for more in hits[1:]:
        out = out.union(more)
    return out


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document's words, those inside benchmark passages, and the items found.

    Takes tables with ``doc_id, text`` and ``item_id, text``.  Returns ``doc_id``,
    ``n_words``, ``n_hit``, ``items`` (distinct item ids as text, sorted; empty if
    none) and ``contaminated``, one row per input row.  Words are runs of digits,
    letters and other characters beyond ASCII, with A-Z read as a-z.  Null texts
    have no words; items without words are never found.
    """
    spark = documents.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    hits = benchmark_hits(documents, benchmark).checkpoint()
    before = Window.partitionBy("_row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("_row", "start", "end").distinct()
    covered = (spans.withColumn("_upto", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
               .groupBy("_row").agg(F.sum(F.greatest(F.col("end") - F.col("_upto"), F.lit(0))).alias("n_hit")))
    named = (hits.select("_row", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("_row").agg(F.array_sort(F.collect_list("item")).alias("items")))
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"),
                            F.size(_words("text")).cast("long").alias("n_words"))
    return (rows.join(covered.join(named, "_row"), "_row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def uncontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage."""
    hit = benchmark_hits(documents, benchmark).select(F.col("_row").alias("_hit")).distinct()
    keyed = documents.withColumn("_hit", F.xxhash64("doc_id", "text"))
    return keyed.join(hit, "_hit", "left_anti").drop("_hit")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
