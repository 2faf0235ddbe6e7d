"""Spelling variants: words one letter apart, led back to their common form.

Near words are found by asymmetric chunks.  The shorter word of a pair (of equal
lengths, the one that sorts first) gives its two halves.  The other word gives its
positional grams that can equal one: where it starts like the first half, or, moved by
the difference in length, ends like the second.  One edit touches one half at most, so
the other one meets its gram.  The edit distance of the words that meet is then computed.

Only the counted vocabulary is joined, never the texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.session import checkpoint_root

#: Letters and occurrences that a word needs to be compared.
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times as frequent a word must be to count as the form of its near word.
FORM_TIMES = 5

LETTERS = r"A-Za-zÀ-ÿ"


def words_of(documents: DataFrame) -> DataFrame:
    """One row ``doc_id, word`` for each run of Latin letters in ``text``, with A-Z in lower case."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", F.explode(F.split(lower, f"[^{LETTERS}]+")).alias("word")).filter("word != ''")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``) that one inserted, deleted or replaced character parts.

    Returns each pair once, as ``a, b``, the shorter word first.
    """
    word, length = F.col("word"), F.length("word")

    def key(size: Column, half: int, chunk: Column) -> Column:
        return F.struct(size.alias("size"), F.lit(half).alias("half"), chunk.alias("chunk"))

    middle = F.floor(length / 2).cast("int")
    halves = F.array(key(length, 0, F.substring(word, F.lit(1), middle)),
                     key(length, 1, F.substring(word, middle + 1, length)))
    grams = []
    for longer in (0, 1):  # characters more than the word that gives the halves
        size = length - longer
        middle = F.floor(size / 2).cast("int")
        grams += [key(size, 0, F.substring(word, F.lit(1), middle)),
                  key(size, 1, F.substring(word, middle + 1 + longer, length))]
    met = (vocabulary.select(word.alias("a"), F.explode(halves).alias("key"))
           .join(vocabulary.select(word.alias("b"), F.explode(F.array(*grams)).alias("key")), "key"))
    middle = F.floor(F.length("a") / 2).cast("int")
    starts_alike = F.substring("a", F.lit(1), middle) == F.substring("b", F.lit(1), middle)
    return met.filter(((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
                      & ((F.col("key.half") == 0) | ~starts_alike)  # a pair that meets twice counts once
                      & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def _last_forms(forms: DataFrame, deepest: int) -> DataFrame:
    """Follow ``word, form`` to the last form, ``root``; each round doubles the steps made."""
    roots, steps = forms.select("word", F.col("form").alias("root")), 1
    while steps < deepest:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
        steps *= 2
    return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every frequent word with its more frequent near word, if it has one.

    ``words`` has one row per occurrence (``word``); null and short words don't count.
    Returns ``word``; ``form``, its near word with most occurrences (of equals the one
    that sorts first) if that has ``FORM_TIMES`` as many; ``root``, the last form of
    forms, or the word itself; ``n`` occurrences; ``n_near`` near words; ``form_n``.
    """
    spark = words.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    vocabulary = (words.filter(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
                  .filter(F.col("n") >= LEAST_COUNT).checkpoint())
    pairs = near_words(vocabulary)
    near = (pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                           F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p"))
            .select("p.*").join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    best_n = -F.col("best.col1")
    is_form = best_n >= FORM_TIMES * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, best_n).alias("form_n")).checkpoint()

    most, deepest = found.agg(F.max("form_n")).first()[0] or 0, 0
    while most >= LEAST_COUNT * FORM_TIMES:  # every step leads to a word FORM_TIMES as frequent
        most, deepest = most // FORM_TIMES, deepest + 1
    roots = _last_forms(found.filter("form IS NOT NULL").select("word", "form"), deepest)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
