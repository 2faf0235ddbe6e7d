"""Statistics that are stored once and then kept current or read, not computed again.

``DailyStatistics`` keeps the daily market statistics up to date from the partitions of
the price history that changed.  ``filter_choices`` answers every choice of day and
category on the dashboard from one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import labels, schemas
from pricelake.functions import channel_type
from pricelake.plans import gold
from pricelake.plans.reports import Day
from pricelake.sources.sinks import in_partitions
from pricelake.sources.versions import VersionedTable

_KEYS = {"channel": ["channel_type"], "region": ["country_cd", "country_nm"]}


class DailyStatistics:
    """Daily statistics of a versioned price table, by ``channel`` or by ``region``.

    For each partition of the prices it stores sums, counts, extremes and the exact set
    of market names of every product and day.  These can be merged, so a change costs
    only its own partitions.  The index remembers which version of a partition was read.
    """

    def __init__(self, prices: VersionedTable, root: str, by: str):
        self.prices, self.by = prices, by
        self.keys = gold.DAILY_KEYS_HEAD + _KEYS[by] + gold.DAILY_KEYS_TAIL
        known = {**{f.name: f.dataType for f in schemas.MARKET_PRICES}, "channel_type": T.StringType()}
        fields = schemas.struct(
            *((k, known[k]) for k in self.keys), ("total", T.DoubleType()), ("n", T.LongType()), ("least", T.DoubleType()),
            ("most", T.DoubleType()), ("markets", T.ArrayType(T.StringType())), ("dt", T.IntegerType()),
            ("read_version", T.IntegerType()))
        self.parts = VersionedTable(prices.spark, root, fields, prices.partitions, "read_version")

    def refresh(self) -> list[tuple]:
        """Compute the partitions that changed since the last time; returns their list."""
        def values(entry):
            return tuple(entry[p] for p in self.prices.partitions)
        current = {values(e): e.version for e in self.prices.index()}
        done = {values(e): e.days[0] for e in self.parts.index()}
        changed = [p for p in current.keys() | done.keys() if current.get(p) != done.get(p)]
        if not changed:
            return []
        versions = self.prices.spark.createDataFrame(
            [(*p, current[p]) for p in changed if p in current], "year int, month int, dt int, read_version int")
        rows, _ = self.prices.holding([], changed)
        rows = gold.channel_rows(rows).withColumn("channel_type", channel_type("market_nm")) if self.by == "channel" \
            else gold.region_rows(rows)
        parts = rows.groupBy(*self.keys, "dt").agg(
            F.sum("price").alias("total"), F.count("*").alias("n"), F.min("price").alias("least"),
            F.max("price").alias("most"), F.collect_set("market_nm").alias("markets"))
        self.parts.replace(parts.join(F.broadcast(versions), list(self.prices.partitions)), changed)  # one row a day
        return sorted(changed, key=str)

    def read(self, built_at: str | None = None) -> DataFrame:
        """The statistics as a full rebuild gives them."""
        return self.parts.read().groupBy(*self.keys).agg(
            (F.sum("total") / F.sum("n")).alias("avg_price"), F.min("least").alias("min_price"),
            F.max("most").alias("max_price"), F.sum("n").alias("record_count"),
            F.size(F.array_distinct(F.flatten(F.collect_list("markets")))).cast("long").alias("market_count"),
        ).withColumn("created_at", gold.build_time(built_at))


def filter_choices(daily: DataFrame, by: str) -> DataFrame:
    """Daily statistics (``by`` channel or region) summed up for every choice of day and category.

    ``every_day`` and ``every_category`` mark the rows of a choice without that filter.
    Partition by them, so that a choice opens only its own rows.
    """
    keys = ["item_nm", "kind_nm", *(["channel_type"] if by == "channel" else ["country_nm"])]
    choices = daily.groupingSets([[*some, *keys] for some in (["res_dt", "category_nm"], ["res_dt"], ["category_nm"], [])],
                                 "res_dt", "category_nm", *keys)
    table = choices.agg(
        F.avg("avg_price").alias("avg_price"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.sum("record_count").cast("long").alias("record_count"), (F.grouping("res_dt") == 1).alias("every_day"),
        (F.grouping("category_nm") == 1).alias("every_category"))
    named = F.coalesce(~F.col("category_nm").isin("", labels.ALL_CATEGORIES), F.lit(False))  # what a filter can name
    return table.filter(F.col("every_category") | named)


def chosen(table: DataFrame, day: Day = None, category: str | None = None) -> DataFrame:
    """The rows of :func:`filter_choices` for one choice; the reports take them as daily statistics."""
    every_category = category in (None, "", labels.ALL_CATEGORIES)
    rows = table.filter(in_partitions(["every_day", "every_category"], [(day is None, every_category)]))
    if day is not None:
        rows = rows.filter(F.col("res_dt") == F.lit(day).cast("date"))
    return rows if every_category else rows.filter(F.col("category_nm") == category)


# Reference SQL (DuckDB).
CHANNEL_FILTER_CHOICES_SQL = f"""
SELECT res_dt, category_nm, item_nm, kind_nm, channel_type, avg(avg_price) AS avg_price, min(min_price) AS min_price,
       max(max_price) AS max_price, CAST(sum(record_count) AS BIGINT) AS record_count,
       grouping(res_dt) = 1 AS every_day, grouping(category_nm) = 1 AS every_category
FROM ({gold.CHANNEL_DAILY_STATS_SQL})
GROUP BY GROUPING SETS ((res_dt, category_nm, item_nm, kind_nm, channel_type), (res_dt, item_nm, kind_nm, channel_type),
                        (category_nm, item_nm, kind_nm, channel_type), (item_nm, kind_nm, channel_type))
HAVING grouping(category_nm) = 1 OR category_nm NOT IN ('', '전체')"""
