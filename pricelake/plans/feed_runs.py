"""Runs of one feed from end to end: ask the service, land the answers, clean and merge them.

The weekly eco run loads one survey day and rebuilds its statistics.  The backfill run
loads whole years of the market survey into the stored history and reports on every
request.  The resumable run keeps a ledger of its calls, so that it can be stopped.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.functions import documents as J
from pricelake.operators import number_rows
from pricelake.plans import collect, gold, silver
from pricelake.session import work_folder
from pricelake.sources import sinks
from pricelake.sources.versions import DayFolder, VersionedTable, merge_rows

REQUEST_CODES = ("product_cls_cd", "country_cd", "category_cd", "item_cd", "kind_cd", "rank_cd")
#: Key segments in the order of REQUEST_CODES.
SEGMENTS = ("product_cls", "country", "category", "item", "kind", "product_rank")


# ------------------------------------------------------------------ weekly eco run

def run_eco_week(requests: DataFrame, transport: collect.Transport, price_codes: DataFrame, store_path: str,
                 prices: VersionedTable | DayFolder, stats_path: str, landed_at: _dt.datetime, concurrency: int = 3,
                 retry_wait: float = 3.0) -> dict[str, int]:
    """Collect eco documents, load their survey days into ``prices``, rebuild the eco statistics.

    Answers land under the survey day they echo.  Only days with a usable item are
    replaced in the price table.  Returns the numbers of new and overwritten
    documents and of price rows loaded.
    """
    spark = requests.sparkSession
    audit = collect.collect_eco_prices(requests, transport, store_path, landed_at, concurrency, retry_wait).first()
    landed = collect.store_landing_logs(spark, store_path)["eco"].filter(
        F.col("landed_at") == F.lit(landed_at).cast("timestamp_ntz"))
    new = sinks.stage(silver.silver_eco_prices(landed, price_codes), work_folder(spark, "eco-week"))
    merge_rows(prices, new, ["res_dt"])
    sinks.write_full(gold.eco_category_stats(prices.read()), stats_path, gold.MART_PARTITIONS["eco_category_stats"])
    return {"new": audit.new_count, "overwritten": audit.overwrite_count, "rows": new.count()}


# ------------------------------------------------------------------ market backfill

def backfill_requests(product_catalog: DataFrame, price_codes: DataFrame, years: Iterable[int],
                      others: DataFrame | None = None) -> DataFrame:
    """One request per year, retail product and coded region, from 1 January to 31 December.

    ``others`` (``year`` and the request's codes) adds requests that the catalog lacks.
    """
    grid = collect.product_request_grid(product_catalog, price_codes, price_codes.limit(0), "backfill")
    years = F.array(*(F.lit(int(y)) for y in years)).cast("array<int>")
    requests = grid.select(F.explode(years).alias("year"), *REQUEST_CODES)
    if others is not None:
        requests = requests.unionByName(others.select("year", *REQUEST_CODES)).distinct()
    year = F.col("year").cast("string")
    return collect.market_parameters(requests).withColumns(
        {"p_startday": F.concat(year, F.lit("-01-01")), "p_endday": F.concat(year, F.lit("-12-31"))})


def run_market_backfill(requests: DataFrame, transport: collect.Transport, price_codes: DataFrame,
                        product_catalog: DataFrame, store_path: str, history: VersionedTable | DayFolder,
                        landed_at: _dt.datetime, concurrency: int = 3,
                        retry_wait: float = collect.RETRY_WAIT) -> DataFrame:
    """Ask for whole years of the market survey and merge the answers into ``history``.

    ``requests`` come from :func:`backfill_requests`.  A failed request doesn't stop the
    others.  Each usable answer lands under its year; its rows replace the same product,
    region and survey day wherever they were filed, and no other partition is written.

    Returns one row per request: its codes and ``year``, ``outcome`` (``missing``: no
    answer, ``unusable``: no JSON list or object, ``empty``: no dated entry, ``loaded``),
    ``rows_added``, and ``rows_replaced`` of the history as it was before.
    """
    spark = requests.sparkSession
    work = work_folder(spark, "backfill")
    fetched = collect.fetch_responses(requests, transport, collect.MARKET_ACTION, collect.MARKET_TIMEOUT,
                                      concurrency=concurrency, retry_wait=retry_wait)
    item = F.from_json(J.valid_text("body"), "struct<data:struct<item:string>>")["data"]["item"]
    key = collect.market_object_key(F.col("year").cast("string"), {s: F.col(c) for s, c in zip(SEGMENTS, REQUEST_CODES)})
    answers = sinks.stage(fetched.select(
        "year", *REQUEST_CODES, key.alias("object_key"), "outcome",
        F.when((F.col("outcome") == "ok") & J.top_level_char(item).isin("[", "{"), item).alias("body")), f"{work}/answers")
    usable = answers.filter(F.col("body").isNotNull()).withColumn("dt", F.col("year").cast("string"))
    collect.land(usable, "market", store_path, landed_at)

    documents = usable.select("object_key", "dt", *(F.col(c).alias(s) for s, c in zip(SEGMENTS, REQUEST_CODES)), "body",
                              F.lit(0).alias("landing_id"), F.lit(landed_at).alias("landed_at"))
    new = sinks.stage(silver.backfilled_market_prices(documents, price_codes, product_catalog, ("object_key",)), f"{work}/rows")
    days = [d for (d,) in sinks.partitions_of(new, ("res_dt",))]
    old, _ = history.holding(days)
    series = list(silver.SERIES_DAY)
    replaced = (new.select("object_key", *series).distinct()
                .join(old.groupBy(*series).agg(F.count("*").alias("n")), series)  # no code of an answer is NULL
                .groupBy("object_key").agg(F.sum("n").alias("rows_replaced")))
    added = new.groupBy("object_key").agg(F.count("*").alias("rows_added"))
    outcome = (F.when(F.col("outcome") == "skip", "missing").when(F.col("body").isNull(), "unusable")
               .when(F.col("rows_added") > 0, "loaded").otherwise("empty"))
    report = sinks.stage(answers.join(added, "object_key", "left").join(replaced, "object_key", "left").select(
        "year", *REQUEST_CODES, outcome.alias("outcome"), F.coalesce("rows_added", F.lit(0)).alias("rows_added"),
        F.coalesce("rows_replaced", F.lit(0)).alias("rows_replaced")), f"{work}/report")
    merge_rows(history, new.drop("object_key"), silver.SERIES_DAY)
    return report


# ------------------------------------------------------------------ resumable run

LEDGER = schemas.struct(("object_key", T.StringType()), ("dt", T.StringType()), ("call", T.IntegerType()),
                        ("answered", T.BooleanType()), ("body", T.StringType()), ("wave", T.IntegerType()))


def ledger_states(spark, ledger_path: str, max_calls: int = 3) -> DataFrame:
    """Each request of a ledger: ``object_key``, ``calls`` made, and ``state`` (answered, failed or open)."""
    calls = sinks.read_parquet_if_exists(spark, ledger_path, LEDGER)
    known = calls.groupBy("object_key").agg(F.max("call").alias("calls"), F.max("answered").alias("answered"))
    return known.select("object_key", "calls", F.when(F.col("answered"), "answered").when(
        F.col("calls") >= max_calls, "failed").otherwise("open").alias("state"))


def run_with_ledger(requests: DataFrame, transport: collect.Transport, action: str, feed: str, ledger_path: str,
                    store_path: str, landed_at: _dt.datetime, calls_per_second: float, max_calls: int = 3,
                    wave_calls: int = 10_000, concurrency: int = 3, waves: int | None = None) -> int:
    """Call the service for every request that isn't settled yet, at most ``max_calls`` times each.

    ``requests`` have a unique ``object_key``, its ``dt`` and the service's parameters;
    the transport also sees ``call``, the number of the call.  Calls are made in waves of
    about ``wave_calls``, one per request, and each wave enters the ledger as a whole: a
    run that stops repeats at most the calls of its last wave, and a request fails only
    after all its calls.  ``waves`` ends a run early.  Answers in valid JSON then land in
    the raw store, each once.  Returns the number of calls made.
    """
    spark = requests.sparkSession
    made = done = 0
    wave = max((int(n.split("=")[1]) for n in sinks.file_names(spark, ledger_path)), default=0)
    while waves is None or done < waves:
        known = ledger_states(spark, ledger_path, max_calls)
        due = (requests.join(known, "object_key", "left").filter(F.coalesce(F.col("state") == "open", F.lit(True)))
               .withColumn("call", F.coalesce("calls", F.lit(0)) + 1).drop("calls", "state"))
        if due.isEmpty():
            break
        wave, done, path = wave + 1, done + 1, f"{ledger_path}/wave={wave + 1}"
        # First calls come before repeated ones.  Only keys are put in order, not the requests.
        last = number_rows(due.select("call", "object_key"), [F.col("call"), F.col("object_key")], kind="long") \
            .filter(F.col("position") == wave_calls).first()
        if last:
            due = due.filter((F.col("call") < last.call) | (F.col("call") == last.call) & (F.col("object_key") <= last.object_key))
        fetched = collect.fetch_responses(due, transport, action, max_attempts=1, concurrency=concurrency,
                                          calls_per_second=calls_per_second)
        answered = F.col("outcome") == "ok"
        (fetched.select("object_key", "dt", "call", answered.alias("answered"), F.when(answered, F.col("body")).alias("body"))
         .write.parquet(path))
        made += spark.read.schema(LEDGER).parquet(path).count()
    store = sinks.read_parquet_if_exists(spark, store_path, schemas.RAW_STORE).filter(F.col("feed") == feed)
    answers = sinks.read_parquet_if_exists(spark, ledger_path, LEDGER).filter("answered")
    collect.land(answers.join(store.select("object_key"), "object_key", "left_anti"), feed, store_path, landed_at)
    return made

