"""Catalog registration of the silver tables.

Schemas are created if missing; each table is dropped (files kept) and
re-created as an external Parquet table over its folder with the declared
columns and partitions, then its partitions are synchronised: ``add`` registers
new partition folders, ``full`` also drops vanished ones.  A registered table can
also be synchronised alone, which leaves its definition as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import union_batches

SYNC_ACTIONS = {"add": "ADD", "full": "SYNC"}


def _ddl_columns(table: str) -> str:
    parts = set(schemas.SILVER_PARTITIONS.get(table, []))
    cols = [f"`{f.name}` {f.dataType.simpleString().upper()}"
            for f in schemas.TABLES[table].fields if f.name not in parts]
    cols += [f"`{p}` INT" for p in schemas.SILVER_PARTITIONS.get(table, [])]
    return ", ".join(cols)


def register_table(spark: SparkSession, database: str, table: str, location: str,
                   mode: str = "add") -> None:
    """(Re-)create ``database.table`` over ``location`` and sync its partitions."""
    if mode not in SYNC_ACTIONS:
        raise ValueError("mode must be 'add' or 'full'")
    partitions = schemas.SILVER_PARTITIONS.get(table, [])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    parted = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE `{database}`.`{table}` ({_ddl_columns(table)}) USING parquet "
              f"{parted} LOCATION '{location}' COMMENT 'silver table {table}'")
    if partitions:
        spark.sql(f"MSCK REPAIR TABLE `{database}`.`{table}` {SYNC_ACTIONS[mode]} PARTITIONS")


def sync_partitions(spark: SparkSession, database: str, table: str, mode: str = "full") -> DataFrame:
    """Bring the partition list of a registered table in line with its folders.

    ``full`` lists new folders and drops vanished ones, ``add`` only lists new
    ones.  The table itself and its files stay as they are.  Returns one row per
    partition listed before or after: ``table_name``, the partition columns,
    ``action`` ('added', 'dropped' or 'kept') and ``row_count``, the rows that the
    table now returns for it.
    """
    if mode not in SYNC_ACTIONS:
        raise ValueError("mode must be 'add' or 'full'")
    name = f"`{database}`.`{table}`"
    columns = [(c.name, c.dataType) for c in spark.catalog.listColumns(name) if c.isPartition]
    keys = [c for c, _ in columns]

    def listed(state: str) -> DataFrame:
        values = [F.nullif(F.regexp_extract("partition", f"(?:^|/){c}=([^/]*)", 1), F.lit("__HIVE_DEFAULT_PARTITION__"))
                  .cast(kind).alias(c) for c, kind in columns]
        return spark.sql(f"SHOW PARTITIONS {name}").select(*values, F.lit(state).alias("state"))

    before = listed("before")
    spark.sql(f"MSCK REPAIR TABLE {name} {SYNC_ACTIONS[mode]} PARTITIONS")
    spark.catalog.refreshTable(name)
    rows = spark.table(name).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    seen = before.unionByName(listed("after")).withColumn("row_count", F.lit(0).cast("long"))
    states = F.array_sort(F.collect_set("state"))
    action = (F.when(states == F.array(F.lit("after")), "added").when(states == F.array(F.lit("before")), "dropped")
              .otherwise("kept"))
    return (seen.unionByName(rows, allowMissingColumns=True).groupBy(*keys)
            .agg(action.alias("action"), F.sum("row_count").alias("row_count"))
            .select(F.lit(table).alias("table_name"), *keys, "action", "row_count"))


def sync_tables(spark: SparkSession, database: str, tables: list[str], mode: str = "full") -> DataFrame:
    """:func:`sync_partitions` of several tables; partition columns that a table lacks are NULL."""
    return union_batches([sync_partitions(spark, database, t, mode) for t in tables])


def describe_tables(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """One row per registered table: name, location and number of partitions."""
    rows = []
    for t in tables:
        partitions = schemas.SILVER_PARTITIONS.get(t, [])
        n = spark.sql(f"SHOW PARTITIONS `{database}`.`{t}`").count() if partitions else 0
        location = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{t}`") \
            .filter(F.col("col_name") == "Location").first()
        rows.append((t, location.data_type if location else None, ",".join(partitions), n))
    return spark.createDataFrame(
        rows, "table_name string, location string, partition_columns string, partition_count long")
