"""Secrets in texts: known forms, and strings that look random.

Three known forms are found by pattern: values assigned to a password-like name,
access keys and long hexadecimal numbers.  Other long strings are read through a
sliding window.  Its Shannon entropy is kept up to date from the counts of the two
characters that enter and leave; a string is reported if a window of it exceeds
what its character class allows.  An allow-list holds back random-looking strings
that are no secrets.

Everything is a column expression: texts are neither shuffled nor sent to Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known forms by kind: the pattern, its group that must be long enough, and that group's least length.
KNOWN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),  # shorter runs are in nearly every word
}
#: Characters of the sliding window, which is also the least length of a string that is read.
WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}" % WINDOW
#: Character classes, the first that fits a string counts: pattern and the entropy in bits that a secret exceeds.
CLASSES = (
    (r"^[0-9]+$", math.inf),  # plain numbers
    (r"^([0-9a-f]+|[0-9A-F]+)$", 3.0),
    (r"^[A-Za-z]+$", 3.85),
    (r"^.*$", 3.7),
)
#: Strings that look random and are none: ids, words joined by signs, alphabets and stand-ins.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?([A-Za-z]+|[0-9]+)([-_/+]+([A-Za-z]+|[0-9]+))+[-_/]*$",
    r"(?i)abcdefghij|0123456789|qwertyuiop|example|placeholder|your[-_]",
)


def _spans(text: Column, pattern: str, kind: str, order: int) -> Column:
    """All matches from left to right as ``start, order, end, kind, found``, in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:long,order:int,end:long,kind:string,found:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(none)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` consecutive characters; null for shorter strings.

    With c the count of each character, a window's entropy is log2(window) less the
    sum of c * log2(c) / window.  One step changes two counts of that sum.
    """
    weight = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    change = F.array(*(F.lit(after - before) for before, after in zip(weight, weight[1:])))

    def count(character: Column, part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, character, F.lit("")))

    def slide(state: Column, character: Column) -> Column:
        full = F.length(state["text"]) == window
        kept = F.when(full, F.substring(state["text"], 2, window)).otherwise(state["text"])
        leaves = F.when(full, F.get(change, count(F.substring(state["text"], 1, 1), kept))).otherwise(0.0)
        total = state["total"] - leaves + F.get(change, count(character, kept))
        text = F.concat(kept, character)
        return F.struct(text.alias("text"), total.alias("total"), F.when(
            F.length(text) == window, F.least(state["least"], total)).alias("least"))

    start = F.struct(F.lit("").alias("text"), F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("least"))
    return F.aggregate(F.split(string, ""), start, slide, lambda s: F.lit(math.log2(window)) - s["least"] / window)


def _looks_random(string: Column, allowed: tuple[str, ...]) -> Column:
    bound = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        bound = F.when(string.rlike(pattern), bits).otherwise(bound)
    random = highest_entropy(string) > bound
    for pattern in allowed:
        random = ~string.rlike(pattern) & random
    return random


def find_secrets(documents: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Every text's secrets: ``doc_id`` and ``spans``, an array of ``start, order, end, kind, found``.

    Spans are in characters, ``end`` exclusive, in order of ``start``, then kind.
    Kinds are those of ``KNOWN`` and ``entropy``; ``allowed`` patterns hold back only
    the latter, and a string that overlaps a known form isn't reported again.  One
    row per input row, repeated rows and null ids included; null and empty texts
    have no spans; long texts are read whole; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select(
        "doc_id",
        *(_spans(text, pattern, kind, i).alias(kind) for i, (kind, (pattern, _, _)) in enumerate(KNOWN.items())),
        _spans(text, CANDIDATE, "entropy", len(KNOWN)).alias("entropy"))

    def long_enough(kind: str) -> Column:
        pattern, group, least = KNOWN[kind]
        return F.filter(kind, lambda s: F.length(F.regexp_extract(s["found"], pattern, group)) >= least)

    found = found.select("doc_id", "entropy", F.concat(*map(long_enough, KNOWN)).alias("known"))
    more = F.filter("entropy", lambda s: ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & _looks_random(s["found"], allowed))
    return found.select("doc_id", F.sort_array(F.concat("known", more)).alias("spans"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets: counts by kind, and the spans as text with a digest of the known ones."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(kind) for kind in KNOWN),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "entropy")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("entropy"))
