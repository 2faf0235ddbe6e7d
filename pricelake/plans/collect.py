"""Collection from the price service: request grids, fetching, validation, landing.

Requests are rows of a DataFrame whose ``p_*`` columns are the service's
query parameters (other columns are carried along).  ``fetch_responses`` calls
the service from the executors with ``mapInArrow``: the request table is
spread over a fixed number of partitions, which bounds the number of
concurrent calls, and each call is retried by the outcome rules.  Responses are
validated with the raw-document checks and landed in the raw store under the
key their echoed request decides.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import labels, schemas
from pricelake.functions import documents as J
from pricelake.functions import parse_survey_day
from pricelake.operators import bounded_broadcast, latest_per_key
from pricelake.plans import raw, silver
from pricelake.session import work_folder
from pricelake.sources import sinks

# Service actions of the four feeds.
CATEGORY_ACTION = "dailyPriceByCategoryList"
REGION_ACTION = "dailyCountyList"
MARKET_ACTION = "periodRetailProductList"
ECO_ACTION = "EcoPriceList"

# Request timeouts in seconds: default, category backfill, market survey, eco.
DEFAULT_TIMEOUT = 120.0
CATEGORY_BACKFILL_TIMEOUT = 60.0
MARKET_TIMEOUT = 30.0
ECO_TIMEOUT = 10.0

# Parameters every eco request shares unless a parameter set overrides them.
ECO_COMMON_PARAMS = {"p_product_cls_code": "01", "p_countrycode": "all", "p_convert_kg_yn": "N"}

# Seconds before the second try of a request; each further wait is twice as long.
RETRY_WAIT = 1.0

# Bytes of requests that a task turns into Python objects at once.
FETCH_BYTES = 8 << 20

Transport = Callable[[Mapping[str, object], str, float], tuple]


# ----------------------------------------------------------------- request grids

def _one_row_list(df: DataFrame, col: str, with_null: bool = False) -> DataFrame:
    """The distinct values of ``col`` as one array row (optionally plus NULL)."""
    values = F.array_sort(F.collect_set(col))
    if with_null:
        values = F.concat(values, F.array(F.lit(None).cast("string")))
    return df.agg(values.alias("_values"))


def _expand(df: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Pair every row of ``df`` with every value of a one-row list.

    Both sides are code lists of small dimensions (categories, regions), and the
    request grid is by definition their product; the list side is one row.
    """
    paired = df.crossJoin(bounded_broadcast(values))
    return paired.select(*df.columns, F.explode("_values").alias(name))


def category_request_grid(price_codes: DataFrame, region_points: DataFrame) -> DataFrame:
    """Retail class × every category × (wholesale cities + NULL for nationwide)."""
    cats = price_codes.filter(F.col("code_type") == "category") \
        .select(F.lit(labels.RETAIL_CLASS).alias("product_cls_cd"),
                F.col("code").alias("category_cd")).distinct()
    cities = _one_row_list(region_points.filter(F.col("wholesale_yn")), "country_cd", True)
    return _expand(cats, cities, "country_cd")


def region_request_grid(price_codes: DataFrame, region_points: DataFrame,
                        wholesale_only: bool = False) -> DataFrame:
    """One request per coded region (optionally only the wholesale cities)."""
    regions = price_codes.filter(F.col("code_type") == "region").select(
        F.col("code").alias("country_cd"), F.col("name").alias("country_nm")).distinct()
    if wholesale_only:
        cities = region_points.filter(F.col("wholesale_yn")).select("country_cd")
        regions = regions.join(bounded_broadcast(cities), "country_cd", "left_semi")
    return regions


def product_request_grid(product_catalog: DataFrame, price_codes: DataFrame,
                         region_points: DataFrame, mode: str = "daily") -> DataFrame:
    """Every retail product code combination × the regions to ask.

    ``daily`` asks the wholesale cities, ``backfill`` every coded region.
    """
    if mode not in ("daily", "backfill"):
        raise ValueError("mode must be 'daily' or 'backfill'")
    categories = price_codes.filter(F.col("code_type") == "category").select(
        F.col("code").alias("category_cd"))
    retail = product_catalog.filter(F.col("product_cls_cd") == labels.RETAIL_CLASS)
    products = (silver.conform_product_dimension(retail)
                .join(bounded_broadcast(categories), "category_cd", "left_semi")
                .select(F.lit(labels.RETAIL_CLASS).alias("product_cls_cd"), "category_cd",
                        "item_cd", "kind_cd", "rank_cd").distinct())
    if mode == "daily":
        regions = _one_row_list(region_points.filter(F.col("wholesale_yn")), "country_cd")
    else:
        regions = _one_row_list(price_codes.filter(F.col("code_type") == "region")
                                .withColumnRenamed("code", "country_cd"), "country_cd")
    return _expand(products, regions, "country_cd").distinct()


def eco_request_grid(param_sets: DataFrame, common: Mapping[str, str],
                     survey_day: Column | str) -> DataFrame:
    """Eco requests: each listed parameter set, with unset parameters taken from
    ``common``, plus the survey day ``p_regday``."""
    cols = list(dict.fromkeys([*param_sets.columns, *common]))
    out = param_sets
    for c in cols:
        default = F.lit(common[c]) if c in common else F.lit(None).cast("string")
        current = F.col(c) if c in param_sets.columns else F.lit(None).cast("string")
        out = out.withColumn(c, F.coalesce(current, default))
    day = F.lit(survey_day) if isinstance(survey_day, str) else survey_day
    return out.select(*cols).withColumn("p_regday", day.cast("string")).distinct()


# ------------------------------------------------------------------- fetching

def classify_outcome(status: int | None, error: str | None, body: str | None) -> str:
    """ok / skip / retry of one call: client errors skip; 429, server errors,
    timeouts, network errors and unparseable bodies retry."""
    if error in ("timeout", "network") or status is None:
        return "retry"
    if status == 429 or status >= 500:
        return "retry"
    if 400 <= status < 500:
        return "skip"
    try:
        json.loads(body or "", parse_constant=_no_json)
    except ValueError:
        return "retry"
    return "ok"


def _no_json(constant: str):
    raise ValueError(f"{constant} is no JSON")


def fetch_outcome(status: Column, error: Column, body: Column) -> Column:
    """Column form of ``classify_outcome`` for recorded responses."""
    return (F.when(error.isin("timeout", "network") | status.isNull(), F.lit("retry"))
            .when((status == 429) | (status >= 500), F.lit("retry"))
            .when((status >= 400) & (status < 500), F.lit("skip"))
            .when(J.valid_text(body).isNull(), F.lit("retry"))
            .otherwise(F.lit("ok")))


class HttpTransport:
    """GET calls to the price service; credentials stay out of rows and errors."""

    def __init__(self, base_url: str, cert_key: str, cert_id: str):
        self.base_url = base_url
        self._cert = {"p_cert_key": cert_key, "p_cert_id": cert_id}

    def __call__(self, request: Mapping[str, object], action: str, timeout: float) -> tuple:
        params = {k: v for k, v in request.items() if k.startswith("p_") and v is not None}
        query = urllib.parse.urlencode({"action": action, **self._cert, "p_returntype": "json",
                                        **params})
        try:
            with urllib.request.urlopen(f"{self.base_url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as e:
            return e.code, None, f"http {e.code}"
        except TimeoutError:
            return None, None, "timeout"
        except urllib.error.URLError as e:
            kind = "timeout" if "timed out" in str(e.reason) else "network"
            return None, None, kind
        except (OSError, http.client.HTTPException):  # a connection dropped while reading
            return None, None, "network"


def ship_by_value(transport: Transport) -> None:
    """Send this module and the transport's own module to the Python workers by
    value, so that executors need neither package installed to run the calls."""
    pickle_by_value = getattr(cloudpickle, "register_pickle_by_value", None)
    if pickle_by_value is None:
        return
    for name in {__name__, type(transport).__module__}:
        module = sys.modules.get(name)
        if module is not None and name not in ("builtins", "__main__"):
            pickle_by_value(module)


FETCH_FIELDS = [T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
                T.StructField("error", T.StringType()), T.StructField("attempts", T.IntegerType()),
                T.StructField("outcome", T.StringType())]


def fetch_responses(requests: DataFrame, transport: Transport, action: str,
                    timeout: float = DEFAULT_TIMEOUT, max_attempts: int = 3,
                    retry_wait: float = 0.0, concurrency: int = 3,
                    backoff: str = "exponential", calls_per_second: float | None = None) -> DataFrame:
    """Call the service once per request row, retrying ``retry`` outcomes.

    Adds ``status, body, error, attempts, outcome``.  Between tries the call
    waits ``retry_wait`` seconds, doubled after each try with ``backoff``
    'exponential' or the same each time with 'constant'.  ``concurrency``
    partitions bound the simultaneous calls, and share ``calls_per_second`` if
    given.  Spark may re-run a task, so write the result (``sinks.stage``) before
    using it more than once.
    """
    if backoff not in ("exponential", "constant"):
        raise ValueError("backoff must be 'exponential' or 'constant'")
    growth = 2 if backoff == "exponential" else 1
    schema = T.StructType(requests.schema.fields + FETCH_FIELDS)
    ship_by_value(transport)
    pace = concurrency / calls_per_second if calls_per_second else 0.0

    def call(rec: dict, slots: list[float]) -> tuple:
        status = body = error = None
        outcome, attempt = "retry", 0
        while attempt < max_attempts:
            attempt += 1
            if pace:  # the next call of this partition may start one pace after this one
                now = time.monotonic()
                time.sleep(max(slots[0] - now, 0.0))
                slots[0] = max(slots[0], now) + pace
            status, body, error = transport(rec, action, timeout)
            outcome = classify_outcome(status, error, body)
            if outcome != "retry":
                break
            if attempt < max_attempts and retry_wait:
                time.sleep(retry_wait * growth ** (attempt - 1))
        return status, body, error, attempt, outcome

    def run(batches):
        slots = [0.0]
        kinds = (pa.int32(), pa.string(), pa.string(), pa.int32(), pa.string())
        for batch in batches:
            size = max(batch.num_rows * FETCH_BYTES // max(batch.nbytes, 1), 1)
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                results = [call(rec, slots) for rec in part.to_pylist()]
                answers = [pa.array([r[i] for r in results], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns, *answers], names=schema.fieldNames())

    return requests.repartition(concurrency).mapInArrow(run, schema)


# ------------------------------------------------------------------- landing

def region_object_key(body: Column, product_cls: Column, country: Column) -> Column:
    """``raw/api-10/dt=yyyyMMdd/product_cls=…/country=…/data.json`` from the echoed day."""
    day = F.regexp_replace(F.try_variant_get(J.parse(body), "$.condition[0][0]", "string"), "-", "")
    return F.concat(F.lit("raw/api-10/dt="), day, F.lit("/product_cls="), product_cls,
                    F.lit("/country="), country, F.lit("/data.json"))


def market_object_key(day: Column, req: dict[str, Column]) -> Column:
    """Store key of one survey day of a market request."""
    return F.concat(F.lit("raw/api-17/dt="), day, F.lit("/product_cls="), req["product_cls"],
                    F.lit("/country="), req["country"], F.lit("/category="), req["category"],
                    F.lit("/item="), req["item"], F.lit("/kind="), req["kind"],
                    F.lit("/product_rank="), req["product_rank"], F.lit("/data.json"))


def eco_object_key(day: Column, req: dict[str, Column]) -> Column:
    """Store key of an eco response (nationwide)."""
    return F.concat(F.lit("raw/api-13/dt="), day, F.lit("/product_cls="), req["product_cls"],
                    F.lit("/country=all/category="), req["category"], F.lit("/item="), req["item"],
                    F.lit("/kind="), req["kind"], F.lit("/product_rank="), req["product_rank"],
                    F.lit("/data.json"))


def land(documents: DataFrame, feed: str, store_path: str, landed_at: _dt.datetime) -> DataFrame:
    """Land documents (``object_key, dt, body``) in the raw store partition of
    ``feed``; returns the audit of new and replaced keys, computed before writing.

    Of several documents with one key the longest stays, of equally long ones the
    last in text order.
    """
    spark = documents.sparkSession
    work = work_folder(spark, f"land-{feed}")
    docs = sinks.stage(latest_per_key(documents.select("object_key", "dt", "body"), ["object_key"],
                                      [F.length("body").desc(), F.col("body").desc()]), f"{work}/documents")
    # A key contains its day, so only the batch's day folders can hold it.
    days = [r[0] for r in docs.select("dt").distinct().collect()]
    existing = sinks.read_parquet_if_exists(spark, store_path, schemas.RAW_STORE) \
        .filter((F.col("feed") == feed) & F.col("dt").isin(days)).select("object_key").distinct()
    audit = docs.join(existing.withColumn("_seen", F.lit(True)), "object_key", "left").agg(
        F.count_if(F.col("_seen").isNull()).alias("new_count"),
        F.count_if(F.col("_seen")).alias("overwrite_count")).withColumn("feed", F.lit(feed))
    audit = sinks.stage(audit, f"{work}/audit")
    rows = docs.select(F.lit(feed).alias("feed"), "object_key",
                       F.lit(None).cast("long").alias("landing_id"),
                       F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"), "body", "dt")
    sinks.merge_store_keys(rows, store_path, f"{work}/merge", written=True)
    return audit


def collect_category_prices(requests: DataFrame, transport: Transport, store_path: str,
                            landed_at: _dt.datetime, backfill: bool = False,
                            allow_empty: bool = True, concurrency: int = 3,
                            retry_wait: float = RETRY_WAIT) -> DataFrame:
    """Fetch category prices for requests with ``p_regday``, keep the responses
    the validation accepts and land each under the key its echoed request gives."""
    fetched = fetch_responses(requests, transport, CATEGORY_ACTION,
                              CATEGORY_BACKFILL_TIMEOUT if backfill else DEFAULT_TIMEOUT,
                              concurrency=concurrency, retry_wait=retry_wait)
    fetched = sinks.stage(fetched, work_folder(fetched.sparkSession, "fetch-category"))
    ok = fetched.filter(F.col("outcome") == "ok")
    _, kept = raw.category_verdict("body", allow_empty, strict=backfill)
    has_echo, echo = raw.echoed_request("body")
    keyed = ok.filter(kept & has_echo).select(
        raw.category_object_key(echo["regday"], echo["product_cls"], echo["country"],
                                echo["category"]).alias("object_key"),
        echo["regday"].alias("dt"), "body")
    return land(keyed, "category", store_path, landed_at)


def collect_region_prices(requests: DataFrame, transport: Transport, store_path: str,
                          landed_at: _dt.datetime, concurrency: int = 3,
                          retry_wait: float = RETRY_WAIT) -> DataFrame:
    """Fetch all-product prices per region; land responses with a non-empty price array."""
    fetched = fetch_responses(requests.withColumn("p_countycode", F.col("country_cd")), transport,
                              REGION_ACTION, concurrency=concurrency, retry_wait=retry_wait)
    fetched = sinks.stage(fetched, work_folder(fetched.sparkSession, "fetch-region"))
    ok = fetched.filter((F.col("outcome") == "ok") & raw.region_kept("body"))
    key = region_object_key(F.col("body"), F.lit(labels.RETAIL_CLASS), F.col("country_cd"))
    docs = ok.select(key.alias("object_key"),
                     F.regexp_extract(key, r"dt=([0-9]+)", 1).alias("dt"), "body")
    return land(docs, "region", store_path, landed_at)


_MARKET_ITEM = "array<variant>"


def collect_market_prices(requests: DataFrame, transport: Transport, store_path: str,
                          landed_at: _dt.datetime, concurrency: int = 3,
                          retry_wait: float = RETRY_WAIT) -> DataFrame:
    """Fetch market survey prices (``p_startday``..``p_endday`` per request), keep
    responses whose ``data.error_code`` is '000', split the items by survey day and
    land one document per request and day (yearly backfills included)."""
    fetched = fetch_responses(requests, transport, MARKET_ACTION, MARKET_TIMEOUT,
                              concurrency=concurrency, retry_wait=retry_wait)
    fetched = sinks.stage(fetched, work_folder(fetched.sparkSession, "fetch-market"))
    v = J.parse("body")
    code = J.string_value(J.field(v, "$.data.error_code"))
    ok = fetched.filter((F.col("outcome") == "ok") & F.coalesce(code == "000", F.lit(False)))
    item = J.field(v, "$.data.item")
    items = F.when(J.is_array(item), F.try_variant_get(item, "$", _MARKET_ITEM)) \
        .when(J.is_object(item), F.array(item))
    req = {"product_cls": "product_cls_cd", "country": "country_cd", "category": "category_cd",
           "item": "item_cd", "kind": "kind_cd", "product_rank": "rank_cd"}
    entries = ok.select(*req.values(), F.posexplode(items).alias("pos", "entry"))
    yyyy = J.string_value(J.field(F.col("entry"), "$.yyyy"))
    regday = J.string_value(J.field(F.col("entry"), "$.regday"))
    entries = entries.withColumn("day", parse_survey_day(yyyy, regday)) \
        .filter(F.col("day").isNotNull())
    grouped = entries.groupBy(*req.values(), F.date_format("day", "yyyy-MM-dd").alias("dt")).agg(
        F.array_sort(F.collect_list(F.struct("pos", F.to_json("entry").alias("json"))))
        .alias("items"))
    body = F.concat(F.lit("["), F.array_join(F.transform("items", lambda e: e["json"]), ","),
                    F.lit("]"))
    key = market_object_key(F.col("dt"), {k: F.col(c) for k, c in req.items()})
    docs = grouped.select(key.alias("object_key"), "dt", body.alias("body"))
    return land(docs, "market", store_path, landed_at)


def collect_eco_prices(requests: DataFrame, transport: Transport, store_path: str,
                       landed_at: _dt.datetime, concurrency: int = 3, retry_wait: float = 3.0) -> DataFrame:
    """Weekly eco collection: three tries per request, every parsed response landed
    whole under its echoed request, with the audit of new and replaced keys."""
    fetched = fetch_responses(requests, transport, ECO_ACTION, ECO_TIMEOUT, max_attempts=3,
                              retry_wait=retry_wait, concurrency=concurrency, backoff="constant")
    fetched = sinks.stage(fetched, work_folder(fetched.sparkSession, "fetch-eco"))
    ok = fetched.filter(F.col("outcome") == "ok")
    said = F.from_json("body", "struct<condition:array<map<string,string>>>")["condition"]

    def echoed(key: str, fallback: str) -> Column:
        return F.coalesce(F.get(said, F.lit(0))[key], F.col(fallback))
    req = {"product_cls": F.lit(labels.RETAIL_CLASS),
           "category": echoed("p_itemcategorycode", "p_itemcategorycode"),
           "item": echoed("p_itemcode", "p_itemcode"), "kind": echoed("p_kindcode", "p_kindcode"),
           "product_rank": echoed("p_productrankcode", "p_productrankcode")}
    day = echoed("p_regday", "p_regday")
    docs = ok.select(eco_object_key(day, req).alias("object_key"), day.alias("dt"), "body")
    return land(docs, "eco", store_path, landed_at)


# ---------------------------------------------------------------- request days

def with_request_days(requests: DataFrame, feed: str, run_day: _dt.date,
                      backfill_year: int | None = None) -> DataFrame:
    """Add the days to ask for a run on ``run_day``.

    Category prices ask for the day before; market surveys for the day before
    and the run day (an overlap that catches late corrections), or for a whole
    year in backfill; eco prices for the run day.  Region prices ask for the
    run day.
    """
    day = F.lit(run_day).cast("date")
    fmt = "yyyy-MM-dd"
    if feed == "category":
        return requests.withColumn("p_regday", F.date_format(F.date_sub(day, 1), fmt))
    if feed == "market":
        if backfill_year is not None:
            start = F.lit(_dt.date(backfill_year, 1, 1))
            end = F.lit(_dt.date(backfill_year, 12, 31))
        else:
            start, end = F.date_sub(day, 1), day
        return requests.withColumns({"p_startday": F.date_format(start, fmt),
                                     "p_endday": F.date_format(end, fmt)})
    if feed in ("eco", "region"):
        return requests.withColumn("p_regday", F.date_format(day, fmt))
    raise ValueError(f"unknown feed {feed!r}")


def silver_window(run_day: _dt.date, lag_days: int = 10) -> _dt.date:
    """The survey day a market cleaning run processes: ``lag_days`` behind, so that
    late landings of that day have arrived."""
    return run_day - _dt.timedelta(days=lag_days)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the request grids with default parameters.

CATEGORY_REQUEST_GRID_SQL = """
SELECT '01' AS product_cls_cd, c.code AS category_cd, r.country_cd
FROM (SELECT DISTINCT code FROM price_codes WHERE code_type = 'category') c,
     (SELECT DISTINCT country_cd FROM region_points WHERE wholesale_yn
      UNION ALL SELECT NULL) r"""

REGION_REQUEST_GRID_SQL = """
SELECT DISTINCT code AS country_cd, name AS country_nm FROM price_codes WHERE code_type = 'region'"""

PRODUCT_REQUEST_GRID_SQL = """
SELECT DISTINCT '01' AS product_cls_cd, p.category_cd, p.item_cd,
       CASE WHEN length(p.kind_cd) < 2 THEN lpad(p.kind_cd, 2, '0') ELSE p.kind_cd END AS kind_cd,
       CASE WHEN length(p.rank_cd) < 2 THEN lpad(p.rank_cd, 2, '0') ELSE p.rank_cd END AS rank_cd,
       r.country_cd
FROM product_catalog p, (SELECT DISTINCT country_cd FROM region_points WHERE wholesale_yn) r
WHERE p.product_cls_cd = '01'
  AND p.category_cd IN (SELECT code FROM price_codes WHERE code_type = 'category')"""

ECO_REQUEST_GRID_SQL = """
SELECT DISTINCT category_cd AS p_itemcategorycode, item_cd AS p_itemcode, kind_cd AS p_kindcode,
       rank_cd AS p_productrankcode, '01' AS p_product_cls_code, 'all' AS p_countrycode,
       'N' AS p_convert_kg_yn, (SELECT max(res_dt) FROM eco_prices) AS p_regday
FROM eco_prices"""


# ------------------------------------------------------------- whole collection

def category_parameters(grid: DataFrame) -> DataFrame:
    """Service parameters of category requests (a NULL region asks nationwide)."""
    return grid.withColumns({"p_product_cls_code": F.col("product_cls_cd"),
                             "p_item_category_code": F.col("category_cd"),
                             "p_country_code": F.col("country_cd")})


def market_parameters(grid: DataFrame) -> DataFrame:
    """Service parameters of market survey requests."""
    return grid.withColumns({"p_countrycode": F.col("country_cd"), "p_convert_kg_yn": F.lit("N"),
                             "p_itemcategorycode": F.col("category_cd"),
                             "p_itemcode": F.col("item_cd"), "p_kindcode": F.col("kind_cd"),
                             "p_productrankcode": F.col("rank_cd")})


def collect_all_feeds(tables: Mapping[str, DataFrame], transport: Transport, store_path: str,
                      run_day: _dt.date, landed_at: _dt.datetime,
                      eco_products: DataFrame | None = None) -> dict[str, DataFrame]:
    """Collect every feed for ``run_day`` into the raw store; returns each feed's audit.

    ``tables`` holds the dimensions ``price_codes``, ``region_points`` and
    ``product_catalog``.  Eco requests are made only when ``eco_products``, their
    parameter sets, are given.
    """
    codes, points = tables["price_codes"], tables["region_points"]
    audits = {
        "category": collect_category_prices(
            with_request_days(category_parameters(category_request_grid(codes, points)),
                              "category", run_day), transport, store_path, landed_at),
        "region": collect_region_prices(
            with_request_days(region_request_grid(codes, points), "region", run_day),
            transport, store_path, landed_at),
        "market": collect_market_prices(
            with_request_days(market_parameters(product_request_grid(
                tables["product_catalog"], codes, points, "daily")), "market", run_day),
            transport, store_path, landed_at),
    }
    if eco_products is not None:
        requests = eco_request_grid(eco_products, ECO_COMMON_PARAMS, run_day.isoformat())
        audits["eco"] = collect_eco_prices(requests, transport, store_path, landed_at)
    return audits


def store_landing_logs(spark, store_path: str) -> dict[str, DataFrame]:
    """The raw store's documents of every feed as landing logs (key segments as
    columns), ready for the cleaners."""
    from pricelake.functions.documents import key_segment
    from pricelake.sources.raw_files import FEED_SEGMENTS
    store = sinks.read_parquet_if_exists(spark, store_path, schemas.RAW_STORE)
    feeds = {"category": "api-1", "region": "api-10", "market": "api-17", "eco": "api-13"}
    logs = {}
    for feed, api in feeds.items():
        rows = store.filter(F.col("feed") == feed)
        segments = [key_segment("object_key", s).alias(s) for s in FEED_SEGMENTS[api] if s != "dt"]
        logs[feed] = rows.select(
            F.coalesce("landing_id", F.xxhash64("object_key", "landed_at")).alias("landing_id"),
            "object_key", key_segment("object_key", "dt").alias("dt"), *segments, "body",
            "landed_at")
    return logs
