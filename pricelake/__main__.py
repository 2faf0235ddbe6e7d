"""Command line for scheduled runs.

    python -m pricelake gold    --tables DIR --out DIR [--fail-on-check]
    python -m pricelake publish --tables DIR --build DIR --out DIR [--fail-on-check]
    python -m pricelake refresh --tables DIR --env DIR [--run-day yyyy-MM-dd] [--service URL]
                                [--eco-products FILE] [--fail-on-check]
    python -m pricelake eco     --tables DIR --env DIR --service URL --eco-products FILE [--run-day yyyy-MM-dd]
    python -m pricelake backfill --tables DIR --env DIR --service URL --year yyyy [--year yyyy ...]
    python -m pricelake export  --tables DIR --mart NAME --out DIR
    python -m pricelake report  --tables DIR --name QUERY [--rows N]

``eco`` runs the weekly eco feed, ``backfill`` loads whole years of the market survey into
the history below ``--env``.  ``--eco-products`` is a JSON file with a list of request
parameter sets.  With ``--service`` the refresh first collects the day from the price service; the
credentials come from the environment variables PRICELAKE_CERT_KEY and
PRICELAKE_CERT_ID.  ``--tables`` is a folder of ``<table>.parquet`` datasets.  The Spark master and
settings come from the usual ``spark-submit`` / ``SPARK_CONF`` mechanisms.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os

from pricelake.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="pricelake")
    sub = parser.add_subparsers(dest="command", required=True)
    g = sub.add_parser("gold", help="rebuild every mart and run the checks")
    g.add_argument("--tables", required=True)
    g.add_argument("--out", required=True)
    g.add_argument("--fail-on-check", action="store_true")
    p = sub.add_parser("publish", help="build every mart aside, publish those that pass their checks")
    p.add_argument("--tables", required=True)
    p.add_argument("--build", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--fail-on-check", action="store_true")
    r = sub.add_parser("refresh", help="clean landed documents, merge silver, rebuild gold")
    r.add_argument("--tables", required=True)
    r.add_argument("--env", required=True)
    r.add_argument("--run-day", help="yyyy-MM-dd; clean only this day's window")
    r.add_argument("--service", help="address of the price service to collect from first")
    r.add_argument("--eco-products", help="JSON list of eco request parameters; collects that feed too")
    r.add_argument("--fail-on-check", action="store_true")
    w = sub.add_parser("eco", help="collect and load the weekly eco survey, rebuild its statistics")
    b = sub.add_parser("backfill", help="load whole years of the market survey into the history")
    for feed in (w, b):
        feed.add_argument("--tables", required=True)
        feed.add_argument("--env", required=True)
        feed.add_argument("--service", required=True)
    w.add_argument("--eco-products", required=True)
    w.add_argument("--run-day")
    b.add_argument("--year", type=int, action="append", required=True)
    e = sub.add_parser("export", help="export one mart as CSV")
    e.add_argument("--tables", required=True)
    e.add_argument("--mart", required=True)
    e.add_argument("--out", required=True)
    q = sub.add_parser("report", help="print the first rows of a report or mart")
    q.add_argument("--tables", required=True)
    q.add_argument("--name", required=True)
    q.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    from pricelake import schemas
    from pricelake.plans import collect, feed_runs, from_folder, gold, jobs
    from pricelake.sources.tables import TableFolder
    from pricelake.sources.versions import DayFolder

    t = TableFolder(spark, args.tables)
    run_day = dt.date.fromisoformat(args.run_day) if getattr(args, "run_day", None) else None
    transport = eco_products = None
    if getattr(args, "service", None):
        transport = collect.HttpTransport(args.service, os.environ["PRICELAKE_CERT_KEY"], os.environ["PRICELAKE_CERT_ID"])
    if getattr(args, "eco_products", None):
        eco_products = spark.read.json(args.eco_products, multiLine=True, primitivesAsString=True)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if args.command == "gold":
        build = jobs.build_gold(t.region_prices, t.region_points, t.season_calendar,
                                t.market_prices, t.eco_prices, args.out,
                                fail_on_check=args.fail_on_check)
        print(json.dumps({"marts": build.row_counts, "checks": build.checks}, ensure_ascii=False))
    elif args.command == "publish":
        marts = jobs.publish_checked_marts(t.region_prices, t.region_points, t.season_calendar,
                                           t.market_prices, t.eco_prices, args.build, args.out,
                                           fail_on_check=args.fail_on_check)
        print(json.dumps(marts, ensure_ascii=False))
    elif args.command == "refresh":
        names = ["product_catalog", "price_codes", "region_points", "season_calendar"]
        if transport is None:
            names += ["category_docs", "region_docs", "market_docs"]
        steps = jobs.run_daily_refresh({n: t.read(n) for n in names}, args.env, run_day=run_day,
                                      transport=transport, fail_on_check=args.fail_on_check,
                                      eco_products=eco_products)
        print(json.dumps(steps, ensure_ascii=False))
    elif args.command == "eco":
        prices = DayFolder(spark, f"{args.env}/silver/eco_prices", schemas.ECO_PRICES, schemas.SILVER_PARTITIONS["eco_prices"])
        requests = collect.eco_request_grid(eco_products, collect.ECO_COMMON_PARAMS, (run_day or now.date()).isoformat())
        print(json.dumps(feed_runs.run_eco_week(requests, transport, t.price_codes, f"{args.env}/raw", prices,
                                                f"{args.env}/gold/eco_category_stats", now)))
    elif args.command == "backfill":
        history = DayFolder(spark, f"{args.env}/silver/market_prices", schemas.MARKET_PRICES)
        report = feed_runs.run_market_backfill(
            feed_runs.backfill_requests(t.product_catalog, t.price_codes, args.year), transport, t.price_codes,
            t.product_catalog, f"{args.env}/raw", history, now)
        print(json.dumps([r.asDict() for r in report.groupBy("year", "outcome").agg(
            {"*": "count", "rows_added": "sum", "rows_replaced": "sum"}).orderBy("year", "outcome").collect()]))
    elif args.command == "export":
        if args.mart not in gold.MART_NAMES:
            parser.error(f"--mart must be one of {', '.join(gold.MART_NAMES)}")
        marts = gold.all_marts(t.region_prices, t.region_points, t.season_calendar,
                               t.market_prices, t.eco_prices)
        print(jobs.export_mart(marts[args.mart], args.out))
    else:
        getattr(from_folder, args.name)(spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
