"""A training corpus from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; it works on
what the stage before has written.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.decontaminate import uncontaminated
from pricelake.llm.near_duplicates import one_of_each_group
from pricelake.llm.packing import pack
from pricelake.llm.quality import fit_quality, good_documents
from pricelake.llm.substring_dedup import remove_repeated_passages
from pricelake.session import work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly content."""
    return good_documents(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def repeated_passage_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    left = remove_repeated_passages(docs).filter("n_removed = 0 OR n_removed < n_words")
    made = {"doc_id": F.col("doc_id"), "text": F.col("text"),
            "n_chars": F.when(F.col("n_removed") > 0, F.length("text"))}
    columns = []
    for field in docs.schema:
        column = made.get(field.name, F.lit(None))
        if field.name not in ("doc_id", "text"):
            column = F.coalesce(column, F.col(f"others.`{field.name}`"))
        columns.append(column.cast(field.dataType).alias(field.name))
    return left.select(*columns)


def benchmark_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return uncontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training batches of similar length that hold every token left."""
    return pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicate_removal", near_duplicate_removal),
    ("repeated_passage_removal", repeated_passage_removal),
    ("benchmark_removal", benchmark_removal),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written before the next starts."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
