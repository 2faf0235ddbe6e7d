"""Read the stored tables of one environment.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a partitioned directory).  Reads always use the declared
schema of ``pricelake.schemas`` so that types never depend on inference, and the
scan is lazy: Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in folder ``root``: ``<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    The table is ``<name>.parquet`` (a file or a folder) or, as the writing jobs
    lay it out, a partitioned folder ``<name>``.
    """
    from pricelake.sources.sinks import path_exists

    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    path = table_path(root, name)
    plain = f"{root.rstrip('/')}/{name}"
    if not path_exists(spark, path) and path_exists(spark, plain):
        path = plain
    return reader.parquet(path)


class TableFolder:
    """Lazy access to the tables of one folder: ``TableFolder(spark, root).market_prices``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Expose the folder's tables as temporary views for ``spark.sql``.

    Views are lazy: each query still scans with the declared schema, and
    Catalyst prunes columns and pushes filters as for the DataFrame API.
    """
    registered = []
    for name in names or list(schemas.TABLES):
        try:
            read_table(spark, root, name).createOrReplaceTempView(name)
        except Exception as error:  # a table the folder does not hold
            if "PATH_NOT_FOUND" not in str(error):
                raise
            continue
        registered.append(name)
    return registered
