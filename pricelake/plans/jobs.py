"""Jobs that write: silver loads, the market history merge, the gold build, exports.

Every job takes its input DataFrames and output paths as arguments and
returns what it wrote (row counts, reports) so a scheduler can log it.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.plans import gold, quality, silver
from pricelake.operators import union_batches
from pricelake.session import work_folder
from pricelake.sources import sinks

DAY_PARTITIONS = ("year", "month", "dt")


# ------------------------------------------------------------------ silver loads

def load_category_prices(category_docs: DataFrame, price_codes: DataFrame, path: str) -> dict:
    """Clean category documents into ``path``, replacing only the days present.

    Returns the rows written and the rows dropped for a NULL base price, both
    counted while the table is written (no second pass).
    """
    rows = silver.category_price_rows(category_docs, price_codes)
    obs = Observation("category_prices")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("parsed"),
                            F.count_if(F.col("base_pr").isNull()).alias("dropped"))
    sinks.write_days(observed.filter(F.col("base_pr").isNotNull()), path, DAY_PARTITIONS,
                     rebalance=True)
    m = obs.get
    return {"written": m["parsed"] - m["dropped"], "dropped_null_base_pr": m["dropped"]}


def load_region_prices(region_docs: DataFrame, product_catalog: DataFrame, path: str,
                       staging_path: str, day: str | None = None,
                       other_paths: dict[str, str] | None = None) -> dict:
    """Load the newest region day: main categories into ``path`` and, when
    ``other_paths`` names them, livestock and grocery rows into their own tables.

    Rows of the documents' day replace that day's partition.  Rows dated otherwise
    (stale ``lastest_day``) or not at all replace only their own (country_cd,
    product_no, res_dt) inside the existing partitions, never the whole day.  A
    table that gets no rows isn't touched.
    """
    newest = day or silver.latest_region_day(region_docs)
    batch_day = F.try_to_date(F.lit(str(newest).replace("-", "")), "yyyyMMdd")
    rows = sinks.stage(silver.region_price_routes(region_docs, product_catalog, newest),
                       f"{staging_path}/batch")
    written = {}
    for route, target in {"main": path, **(other_paths or {})}.items():
        written[route] = _merge_region_day(rows.filter(F.col("route") == route).drop("route"),
                                           target, f"{staging_path}/{route}", batch_day)
    return {"written": written["main"], "by_route": written, "batch_day": str(newest)}


def _merge_region_day(rows: DataFrame, path: str, staging_path: str, batch_day: Column) -> int:
    n = rows.count()
    if not n:
        return 0
    current = F.coalesce(F.col("res_dt") == batch_day, F.lit(False))
    sinks.write_days(rows.filter(current), path, DAY_PARTITIONS)
    older = rows.filter(~current)
    touched = sinks.partitions_of(older, DAY_PARTITIONS)
    if not touched:
        return n
    existing = sinks.read_parquet_if_exists(rows.sparkSession, path, schemas.REGION_PRICES)
    kept = silver.without_matches(existing.filter(sinks.in_partitions(DAY_PARTITIONS, touched)), older,
                                  ["country_cd", "product_no", "res_dt"])
    kept = sinks.stage(kept, f"{staging_path}/kept")
    merged = kept.unionByName(older.select(*existing.columns))
    sinks.write_days(merged, path, DAY_PARTITIONS)
    return n


def load_region_routes(region_docs: DataFrame, product_catalog: DataFrame, root: str,
                       day: str | None = None) -> dict:
    """Write every route of the newest region day as its own table below ``root``."""
    rows = silver.region_price_routes(region_docs, product_catalog, day).persist()
    counts = {}
    for route in ("main", "livestock", "grocery"):
        part = rows.filter(F.col("route") == route).drop("route")
        sinks.write_days(part, f"{root}/{route}", DAY_PARTITIONS)
        counts[route] = part.count()
    rows.unpersist()
    return counts


def merge_market_history(new_rows: DataFrame, path: str, staging_path: str,
                         window: tuple[_dt.date, _dt.date] | None = None) -> dict:
    """Merge cleaned market rows into the history at ``path``, replacing whole days.

    With a ``window`` (first and last day), only days inside it are replaced whole;
    rows of other days, such as late or wrongly dated ones, replace the same
    observation only.  Only the affected partitions are rewritten: those receiving
    new rows and those holding old rows of a replaced day (stale rows filed under a
    later partition included).  A partition left without rows is overwritten empty.
    Running the merge twice with the same input gives the same table.
    """
    spark = new_rows.sparkSession
    existing = sinks.read_parquet_if_exists(spark, path, schemas.MARKET_PRICES)
    fresh = sinks.stage(new_rows.filter(F.col("res_dt").isNotNull())
                        .select(*silver.MARKET_COLUMNS), f"{staging_path}/new")
    whole = F.lit(True) if window is None else F.col("res_dt").between(*window)
    days = fresh.filter(whole).select("res_dt").distinct()
    single = fresh.filter(~whole)
    # The batch's day range reaches the history scan, where statistics skip files.
    first, last = fresh.agg(F.min("res_dt"), F.max("res_dt")).first()
    near = existing.filter(F.col("res_dt").between(F.lit(first), F.lit(last)))
    replaced = near.join(days, "res_dt", "left_semi").select(*DAY_PARTITIONS)
    if window is not None:
        same = silver.without_matches(near, single, silver.OBSERVATION, "left_semi")
        replaced = replaced.unionByName(same.select(*DAY_PARTITIONS))
    # One small row per touched partition; taken before the old files are replaced.
    stale = set(sinks.partitions_of(replaced, DAY_PARTITIONS))
    affected = stale.union(sinks.partitions_of(fresh, DAY_PARTITIONS))
    kept = existing.filter(sinks.in_partitions(DAY_PARTITIONS, affected)) \
        .join(days, "res_dt", "left_anti").select(*silver.MARKET_COLUMNS)
    if window is not None:
        kept = silver.without_matches(kept, single, silver.OBSERVATION)
    merged = sinks.stage(kept, f"{staging_path}/kept").unionByName(fresh)
    sinks.write_days(merged, path, DAY_PARTITIONS, rebalance=True)
    emptied = sorted(stale.difference(sinks.partitions_of(merged, DAY_PARTITIONS)))
    empty = spark.createDataFrame([], merged.drop(*DAY_PARTITIONS).schema)
    for year, month, dt in emptied:
        empty.write.mode("overwrite").parquet(f"{path}/year={year}/month={month}/dt={dt}")
    return {"new_rows": fresh.count(), "replaced_days": days.count(),
            "emptied_partitions": len(emptied)}


def load_eco_prices(eco_docs: DataFrame, price_codes: DataFrame, path: str, staging_path: str) -> int:
    """Clean eco documents into ``path``, replacing only the survey days present.

    The table is partitioned by month, so the other days of a touched month are
    read and written again.  Returns the number of rows written.
    """
    parts = schemas.SILVER_PARTITIONS["eco_prices"]
    rows = sinks.stage(silver.silver_eco_prices(eco_docs, price_codes), f"{staging_path}/new")
    existing = sinks.read_parquet_if_exists(rows.sparkSession, path, schemas.ECO_PRICES)
    touched = existing.filter(sinks.in_partitions(parts, sinks.partitions_of(rows, parts)))
    kept = silver.without_matches(touched, rows, ["res_dt"])
    merged = sinks.stage(kept, f"{staging_path}/kept").unionByName(rows)
    sinks.write_days(merged, path, parts, rebalance=True)
    return rows.count()


# ---------------------------------------------------------------------- gold

@dataclass
class GoldBuild:
    """What a gold build wrote: mart row counts and the quality report rows."""
    root: str
    row_counts: dict[str, int] = field(default_factory=dict)
    checks: list[tuple[str, int, bool]] = field(default_factory=list)

    @property
    def passed(self) -> bool:
        return all(ok for _, _, ok in self.checks)


def refresh_tables(spark: SparkSession, paths: list[str]) -> None:
    """Drop cached file listings of the given table folders before reading them."""
    for p in paths:
        spark.catalog.refreshByPath(p)


def _write_marts(region_prices: DataFrame, region_points: DataFrame, season_calendar: DataFrame,
                 market_prices: DataFrame, eco_prices: DataFrame, out_root: str,
                 built_at: str | None, parallelism: int) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write every mart under ``out_root`` and read it back; also the row counts."""
    spark = region_prices.sparkSession
    built_at = built_at or _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    marts: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_root}/{name}"
        sinks.write_full(df, path, gold.MART_PARTITIONS[name])
        written = spark.read.schema(df.schema).parquet(path).select(*df.columns)
        counts[name] = written.count()
        marts[name] = written
        return written

    def snapshot_marts() -> None:
        comparison = write("latest_price_comparison", gold.latest_price_comparison(region_prices))
        write("price_rise_top3", gold.price_rise_top3(comparison))
        write("price_drop_top3", gold.price_drop_top3(comparison))
        write("seasonal_region_prices",
              gold.seasonal_region_prices(comparison, region_points, season_calendar))

    tasks = [
        snapshot_marts,
        lambda: write("channel_daily_stats", gold.channel_daily_stats(market_prices, built_at)),
        lambda: write("region_daily_stats", gold.region_daily_stats(market_prices, built_at)),
        lambda: write("eco_category_stats", gold.eco_category_stats(eco_prices, built_at)),
    ]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()
    return {n: marts[n] for n in gold.MART_NAMES}, {n: counts[n] for n in gold.MART_NAMES}


def build_gold(region_prices: DataFrame, region_points: DataFrame, season_calendar: DataFrame,
               market_prices: DataFrame, eco_prices: DataFrame, out_root: str,
               built_at: str | None = None, fail_on_check: bool = False,
               parallelism: int = 4) -> GoldBuild:
    """Rebuild every mart under ``out_root`` from scratch, then run all checks.

    Independent marts are written concurrently (``parallelism`` Spark jobs at a
    time).  The newest region snapshot is written once and read back for the
    three marts that start from it.  Checks run after the build; with
    ``fail_on_check`` a failed check raises once all of them have run.
    """
    marts, counts = _write_marts(region_prices, region_points, season_calendar, market_prices,
                                 eco_prices, out_root, built_at, parallelism)
    report = quality.quality_report(region_prices, marts)
    result = GoldBuild(out_root, counts, [(r.check_name, r.violations, r.passed) for r in report.collect()])
    if fail_on_check and not result.passed:
        failed = [n for n, _, ok in result.checks if not ok]
        raise quality.QualityCheckFailed(f"quality checks failed: {', '.join(failed)}")
    return result


def publish_checked_marts(region_prices: DataFrame, region_points: DataFrame, season_calendar: DataFrame,
                          market_prices: DataFrame, eco_prices: DataFrame, build_root: str,
                          published_root: str, built_at: str | None = None, fail_on_check: bool = False,
                          parallelism: int = 4) -> list[tuple[str, int, int, bool]]:
    """Build every mart under ``build_root``, then replace the published copies of those that pass.

    A mart with violations keeps its earlier copy below ``published_root``, or
    stays absent there.  Returns (mart, rows built, violations, published) for
    each.  With ``fail_on_check`` the run raises after publishing if any mart has
    violations.
    """
    marts, counts = _write_marts(region_prices, region_points, season_calendar, market_prices,
                                 eco_prices, build_root, built_at, parallelism)
    violations = {r.mart_name: r.violations for r in quality.mart_violations(region_prices, marts).collect()}
    passed = [n for n in marts if not violations.get(n)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for future in [pool.submit(sinks.write_full, marts[n], f"{published_root}/{n}", gold.MART_PARTITIONS[n])
                       for n in passed]:
            future.result()
    if fail_on_check and len(passed) < len(marts):
        raise quality.QualityCheckFailed(
            f"marts not published: {', '.join(n for n in marts if n not in passed)}")
    return [(n, counts[n], violations.get(n, 0), n in passed) for n in marts]


def export_mart(mart: DataFrame, path: str) -> int:
    """Export one mart as CSV (header, no index), replacing an earlier export."""
    return sinks.export_csv(mart, path)


# ------------------------------------------------------------------ raw store

RAW_STORE_PARTITIONS = ("feed", "dt")


def compact_raw_store(current: DataFrame, path: str) -> None:
    """Write the current raw store (latest landing per key) partitioned by feed and
    day segment; re-running over the same landings rewrites the same partitions
    with the same rows."""
    sinks.write_days(current.select("feed", "object_key", "landing_id", "landed_at", "body", "dt"),
                     path, RAW_STORE_PARTITIONS, rebalance=True)


def compact_raw_store_since(logs: dict[str, DataFrame], path: str,
                            since: _dt.datetime) -> list[tuple[str, str]]:
    """Recompact only the (feed, day) folders that received landings at or after
    ``since``; every landing of those days takes part, so the latest still wins.

    Returns the recompacted (feed, day) pairs (one small row per touched day).
    """
    from pricelake.plans import raw as raw_docs

    touched = union_batches([docs.filter(F.col("landed_at") >= F.lit(since).cast("timestamp_ntz"))
                             .select(F.lit(feed).alias("feed"), "dt").distinct()
                             for feed, docs in logs.items()]).distinct()
    pairs = sorted((r.feed, r.dt) for r in touched.collect())
    if not pairs:
        return []
    days = sorted({d for _, d in pairs})
    recent = {feed: docs.filter(F.col("dt").isin(days)) for feed, docs in logs.items()}
    current = raw_docs.latest_raw_documents(recent).join(
        F.broadcast(touched), ["feed", "dt"], "left_semi")
    compact_raw_store(current, path)
    return pairs


def land_backfill_days(day_documents: DataFrame, path: str, landed_at: _dt.datetime) -> None:
    """Land each survey day of the yearly backfill as its own object in the raw store,
    replacing only the same keys (other objects of those days stay)."""
    rows = day_documents.select(
        F.lit("market").alias("feed"), "object_key",
        F.lit(None).cast("long").alias("landing_id"),
        F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"), "body", "dt")
    sinks.merge_store_keys(rows, path, work_folder(rows.sparkSession, "land-backfill"))


def publish_silver(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write silver tables into ``root`` with their partition layout (concurrently);
    returns their paths."""
    paths = {name: f"{root}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        for f in [pool.submit(sinks.write_days, df, paths[name], schemas.SILVER_PARTITIONS[name],
                              True)
                  for name, df in tables.items()]:
            f.result()
    return paths


# --------------------------------------------------------------- daily refresh

def run_daily_refresh(tables: dict[str, DataFrame], env_root: str, database: str = "silver",
                      built_at: str | None = None, transport=None,
                      run_day: _dt.date | None = None, fail_on_check: bool = False,
                      eco_products: DataFrame | None = None) -> list[tuple[str, str, int]]:
    """The scheduled day, in order: collect, clean every feed into silver
    (category days replaced, newest region day loaded, market days merged into
    the history, eco survey days replaced), register the silver tables, rebuild every mart and run the
    checks.

    With a ``transport`` every feed is fetched for ``run_day`` and landed in the
    raw store, which the cleaners then read; the weekly eco feed only when
    ``eco_products`` lists the parameters of its requests.  With a ``run_day`` only that day's
    window is cleaned; without one, every landed document is.  Without one, the landing logs in
    ``tables`` (``category_docs``, ``region_docs``, ``market_docs``, ``eco_docs`` if given) are compacted
    into the raw store and cleaned.  ``env_root`` holds the environment:
    ``raw/``, ``silver/<table>`` (the market, region and eco history tables are
    read and updated there) and ``gold/``.  ``tables`` also holds the dimensions.
    With ``fail_on_check`` the run raises once every mart is built and all checks
    have run, if any of them failed.  Returns (step, target, rows) records.
    """
    from pricelake.plans import collect
    from pricelake.plans import raw as raw_docs
    from pricelake.sources import catalog

    spark = tables["price_codes"].sparkSession
    steps: list[tuple[str, str, int]] = []
    store = f"{env_root}/raw"
    if transport is not None and run_day is None:
        run_day = _dt.date.today()
    if transport is not None:
        audits = collect.collect_all_feeds(tables, transport, store, run_day,
                                           _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), eco_products)
        for feed, audit in audits.items():
            a = audit.first()
            steps.append(("collect", feed, int(a.new_count + a.overwrite_count)))
        logs = collect.store_landing_logs(spark, store)
        tables = {**tables, "category_docs": logs["category"], "region_docs": logs["region"],
                  "market_docs": logs["market"], "eco_docs": logs["eco"]}
    else:
        logs = {"category": tables["category_docs"], "region": tables["region_docs"],
                "market": tables["market_docs"]}
        if "eco_docs" in tables:
            logs["eco"] = tables["eco_docs"]
        compact_raw_store(raw_docs.latest_raw_documents(logs), store)
        steps.append(("collect", "raw_store",
                      spark.read.schema(schemas.RAW_STORE).parquet(store).count()))

    silver_root = f"{env_root}/silver"
    paths = {n: f"{silver_root}/{n}" for n in
             ("market_prices", "region_prices", "eco_prices", "category_prices")}
    staging = f"{env_root}/staging"
    # With a run day, only that day's window is cleaned: category prices of the
    # day before, market surveys from ten days back (late landings) to the day.
    category_docs, market_docs = tables["category_docs"], tables["market_docs"]
    window = None
    if run_day is not None:
        asked = run_day - _dt.timedelta(days=1)
        category_docs = silver.within_days(category_docs, asked, asked)
        window = (_dt.date.fromisoformat(str(collect.silver_window(run_day))), run_day)
        market_docs = silver.within_days(market_docs, *window)
    eco_docs = tables.get("eco_docs")
    if eco_docs is not None and run_day is not None:
        eco_docs = silver.within_days(eco_docs, run_day - _dt.timedelta(days=6), run_day)
    # The feeds load into different tables, so their jobs run concurrently.
    with ThreadPoolExecutor(max_workers=4) as pool:
        eco = eco_docs is not None and pool.submit(
            load_eco_prices, eco_docs, tables["price_codes"], paths["eco_prices"], f"{staging}/eco")
        category = pool.submit(load_category_prices, category_docs,
                               tables["price_codes"], paths["category_prices"])
        region = pool.submit(load_region_prices, tables["region_docs"], tables["product_catalog"],
                             paths["region_prices"], f"{staging}/region",
                             other_paths={r: f"{silver_root}/region_prices_{r}"
                                          for r in ("livestock", "grocery")})
        market = pool.submit(merge_market_history, silver.silver_market_prices(
            market_docs, tables["price_codes"], tables["product_catalog"]),
            paths["market_prices"], f"{staging}/market", window)
        steps.append(("silver", "category_prices", category.result()["written"]))
        steps.append(("silver", "region_prices", region.result()["written"]))
        steps.append(("silver", "market_prices", market.result()["new_rows"]))
        if eco:
            steps.append(("silver", "eco_prices", eco.result()))

    for name, path in paths.items():
        catalog.register_table(spark, database, name, path, "full")
        steps.append(("register", f"{database}.{name}", 1))

    refresh_tables(spark, list(paths.values()))
    read = {n: sinks.read_parquet_if_exists(spark, p, schemas.TABLES[n]) for n, p in paths.items()}
    build = build_gold(read["region_prices"], tables["region_points"], tables["season_calendar"],
                       read["market_prices"], read["eco_prices"], f"{env_root}/gold", built_at,
                       fail_on_check)
    steps += [("gold", name, n) for name, n in build.row_counts.items()]
    steps += [("check", name, violations) for name, violations, _ in build.checks]
    return steps
