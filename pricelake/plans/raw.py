"""Landed raw documents: validation, echoed requests, store keys, compaction and audit.

The raw store keeps one JSON object per key; every landing of an object is a
row of a landing log (``landing_id``, ``object_key``, key segments, ``body``,
``landed_at``).  The store's current content is the latest landing of each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import documents as J
from pricelake.functions import blank_region_to_all, parse_survey_day, trim_ws
from pricelake.operators import latest_per_key, union_batches

FEEDS = ("category", "region", "market")


def latest_first() -> list[Column]:
    """Order of landings of one key, latest first (landed_at, then landing_id)."""
    return [F.col("landed_at").desc(), F.col("landing_id").desc()]


def latest_landings(docs: DataFrame) -> DataFrame:
    """The current store: the latest landing of each key (landed_at, then landing_id)."""
    return latest_per_key(docs, ["object_key"], latest_first())


# ------------------------------------------------------------------ validation

def category_verdict(body: Column | str, allow_empty: bool = True,
                     strict: bool = False) -> tuple[Column, Column]:
    """Verdict and kept flag of a category price document.

    'corrupt': not JSON or not an object.  Field ``data``: an object is 'ok' when
    its ``error_code`` is the text '000'; a non-empty list is 'no_data' when its
    first element is the text '001', else 'other_list'; anything else 'skip'.
    """
    text = J.valid_text(body)
    answer = F.from_json(text, "data struct<error_code:string>")["data"]
    listed = F.from_json(text, "data array<string>")["data"]
    verdict = (F.when(text.isNull() | (J.top_level_char(body) != "{"), F.lit("corrupt"))
               .when(answer.isNotNull(),
                     F.when(F.coalesce(answer["error_code"] == "000", F.lit(False)), F.lit("ok"))
                     .otherwise(F.lit("skip")))
               .when(F.size(listed) > 0,
                     F.when(F.coalesce(F.get(listed, F.lit(0)) == "001", F.lit(False)), F.lit("no_data"))
                     .otherwise(F.lit("other_list")))
               .otherwise(F.lit("skip")))
    kept = (F.when(verdict == "ok", F.lit(True))
            .when(verdict == "no_data", F.lit(allow_empty))
            .when(verdict == "other_list", F.lit(not strict))
            .otherwise(F.lit(False)))
    return verdict, kept


def validate_category_response(docs: DataFrame, allow_empty: bool = True,
                               strict: bool = False) -> DataFrame:
    """Verdict per landing: 'ok', 'no_data', 'other_list', 'skip' or 'corrupt', and kept."""
    verdict, kept = category_verdict("body", allow_empty, strict)
    return docs.select("landing_id", verdict.alias("verdict"), kept.alias("kept"))


def region_kept(body: Column | str) -> Column:
    """True when the body is a JSON object whose ``price`` is a non-empty array."""
    prices = F.from_json(J.valid_text(body), "price array<string>")["price"]
    return F.coalesce((J.top_level_char(body) == "{") & (F.size(prices) > 0), F.lit(False))


def validate_region_response(docs: DataFrame) -> DataFrame:
    """kept per landing: parses, is an object, and ``price`` is a non-empty array."""
    return docs.select("landing_id", region_kept("body").alias("kept"))


def market_verdict(body: Column | str) -> tuple[Column, Column]:
    """Verdict ('corrupt', 'empty', 'ok', 'skip') and entry count of a market document.

    Entries are counted whatever they hold.  Repeated keys are valid.
    """
    first = J.top_level_char(body)
    n = F.json_array_length(body)
    verdict = (F.when(J.valid_text(body).isNull(), F.lit("corrupt"))
               .when((first == "[") & (n == 0), F.lit("empty"))
               .when(first.isin("[", "{"), F.lit("ok"))
               .otherwise(F.lit("skip")))
    n_items = F.when(first == "[", n).when(first == "{", F.lit(1)).cast("long")
    return verdict, F.when(verdict.isin("ok", "empty"), n_items)


def validate_market_response(docs: DataFrame) -> DataFrame:
    """Verdict and entry count per market survey landing."""
    verdict, n_items = market_verdict("body")
    return docs.select("landing_id", verdict.alias("verdict"), n_items.alias("n_items"))


# ---------------------------------------------------------- echoed requests

ECHO_FIELDS = {"regday": "p_regday", "product_cls": "p_product_cls_code",
               "country": "p_country_code", "category": "p_category_code"}


def echoed_request(body: Column | str) -> tuple[Column, dict[str, Column]]:
    """Whether a category document echoes its request, and the echoed values.

    The request is ``condition[0]`` (an object in a non-empty array).
    Non-empty strings are trimmed; any other value becomes ''; a blank country
    means the nationwide request 'all'.
    """
    conditions = F.from_json(J.valid_text(body), "condition array<string>")["condition"]
    first = F.get(conditions, F.lit(0))
    has = F.coalesce((J.top_level_char(body) == "{") & (J.top_level_char(first) == "{"), F.lit(False))
    values = F.from_json(first, ", ".join(f"{key} variant" for key in ECHO_FIELDS.values()))
    cols = {name: F.coalesce(trim_ws(J.string_value(values[key])), F.lit(""))
            for name, key in ECHO_FIELDS.items()}
    cols["country"] = blank_region_to_all(cols["country"])
    return has, cols


def response_metadata(docs: DataFrame) -> DataFrame:
    """The request each category document echoes (documents without one give no row)."""
    has, cols = echoed_request("body")
    return docs.filter(has).select("landing_id", "object_key",
                                   *[c.alias(n) for n, c in cols.items()])


def category_object_key(regday: Column, product_cls: Column, country: Column,
                        category: Column) -> Column:
    """``raw/api-1/dt=…/product_cls=…[/country=…][/category=…]/data.json``."""
    def segment(name: str, c: Column) -> Column:
        return F.when(c != "", F.concat(F.lit(f"/{name}="), c)).otherwise(F.lit(""))
    return F.concat(F.lit("raw/api-1/dt="), regday, F.lit("/product_cls="), product_cls,
                    segment("country", country), segment("category", category),
                    F.lit("/data.json"))


def raw_object_key(docs: DataFrame) -> DataFrame:
    """Rebuild each category document's key from its echoed request and compare."""
    meta = response_metadata(docs)
    expected = category_object_key(F.col("regday"), F.col("product_cls"), F.col("country"),
                                   F.col("category"))
    return meta.select("landing_id", expected.alias("expected_key"),
                       (expected == F.col("object_key")).alias("matches"))


# ------------------------------------------------------ yearly backfill split

def market_backfill_entries(docs: DataFrame) -> DataFrame:
    """Entries of the current yearly backfill objects (``dt`` is a year) as JSON text, one
    row each, with their survey day (NULL when malformed or impossible) and position."""
    yearly = latest_landings(docs.filter(F.col("dt").rlike(r"^[0-9]{4}$")))
    text = J.valid_text("body")
    entries = F.when(J.top_level_char("body") == "[", F.from_json(text, "array<string>")) \
        .when(J.top_level_char("body") == "{", F.array(text))
    exploded = yearly.select("object_key", "dt", "product_cls", "country", "category", "item", "kind",
                             "product_rank",
                             F.posexplode(entries).alias("pos", "entry"))
    exploded = exploded.filter(J.top_level_char("entry") == "{").withColumn(
        "said", F.from_json("entry", "yyyy variant, regday variant"))
    yyyy, regday = J.string_value(F.col("said.yyyy")), J.string_value(F.col("said.regday"))
    usable = (yyyy != "") & (regday != "")
    return exploded.withColumn("day", F.when(usable, parse_survey_day(yyyy, regday)))


def split_market_backfill(docs: DataFrame) -> DataFrame:
    """One row per (yearly object, survey day): its day key and number of entries."""
    entries = market_backfill_entries(docs).filter(F.col("day").isNotNull())
    day_text = F.date_format("day", "yyyy-MM-dd")
    grouped = entries.groupBy("object_key", "dt", "day", "country", "category", "item", "kind",
                              "product_rank").agg(F.count(F.lit(1)).alias("n_items"))
    day_key = F.replace(F.col("object_key"), F.concat(F.lit("dt="), F.col("dt")),
                        F.concat(F.lit("dt="), day_text))
    return grouped.select("object_key", "day", day_key.alias("day_key"), "country", "category",
                          "item", "kind", "product_rank", "n_items")


def market_backfill_day_documents(docs: DataFrame) -> DataFrame:
    """The per-day documents to land: key, day and the day's entries as a JSON array
    (entries as received, in their original order)."""
    entries = market_backfill_entries(docs).filter(F.col("day").isNotNull())
    day_text = F.date_format("day", "yyyy-MM-dd")
    day_key = F.replace(F.col("object_key"), F.concat(F.lit("dt="), F.col("dt")),
                        F.concat(F.lit("dt="), day_text))
    grouped = entries.groupBy(day_key.alias("object_key"), day_text.alias("dt"), "country",
                              "category", "item", "kind", "product_rank").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.col("entry").alias("json"))))
        .alias("items"))
    body = F.concat(F.lit("["), F.array_join(F.transform("items", lambda e: e["json"]), ","),
                    F.lit("]"))
    return grouped.select("object_key", "dt", "country", "category", "item", "kind",
                          "product_rank", body.alias("body"))


# ------------------------------------------------------------ audit, compaction

def landing_audit(logs: dict[str, DataFrame]) -> DataFrame:
    """Per feed and landing day: keys landed for the first time and overwrites.

    The first landing of a key is the one with the least ``landed_at`` (then
    ``landing_id``), so its day is the day of ``min(landed_at)``; this needs only
    two partial aggregations and no per-key sort, whatever the key's size.
    """
    parts = []
    for feed, docs in logs.items():
        day = F.to_date("landed_at")
        totals = docs.groupBy(day.alias("landed_day")).agg(F.count(F.lit(1)).alias("_all"))
        firsts = (docs.groupBy("object_key").agg(F.min("landed_at").alias("_first"))
                  .groupBy(F.to_date("_first").alias("landed_day"))
                  .agg(F.count(F.lit(1)).alias("new_count")))
        joined = totals.join(firsts, "landed_day", "left").select(
            F.lit(feed).alias("feed"), "landed_day",
            F.coalesce(F.col("new_count"), F.lit(0)).cast("long").alias("new_count"),
            (F.col("_all") - F.coalesce(F.col("new_count"), F.lit(0))).cast("long")
            .alias("overwrite_count"))
        parts.append(joined)
    return union_batches(parts)


def latest_raw_documents(logs: dict[str, DataFrame]) -> DataFrame:
    """The current raw store of all feeds: one row per key, latest landing winning."""
    parts = [docs.select(F.lit(feed).alias("feed"), "object_key", "landing_id", "landed_at",
                         "body", "dt")
             for feed, docs in logs.items()]
    return latest_landings(union_batches(parts))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB JSON functions) for the document checks and the store.

VALIDATE_MARKET_RESPONSE_SQL = """
SELECT landing_id,
       CASE WHEN NOT json_valid(body) THEN 'corrupt'
            WHEN json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN 'empty'
            WHEN json_type(body) IN ('ARRAY', 'OBJECT') THEN 'ok'
            ELSE 'skip' END AS verdict,
       CAST(CASE WHEN NOT json_valid(body) THEN NULL
                 WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)
                 WHEN json_type(body) = 'OBJECT' THEN 1 END AS BIGINT) AS n_items
FROM market_docs"""

VALIDATE_REGION_RESPONSE_SQL = """
SELECT landing_id,
       coalesce(json_valid(body) AND json_type(body) = 'OBJECT'
                AND json_type(body, '$.price') = 'ARRAY'
                AND json_array_length(body, '$.price') > 0, false) AS kept
FROM region_docs"""

VALIDATE_CATEGORY_RESPONSE_SQL = """
WITH d AS (
  SELECT landing_id,
         CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'corrupt'
              WHEN json_type(body, '$.data') IS NULL OR json_type(body, '$.data') = 'NULL' THEN 'skip'
              WHEN json_type(body, '$.data') = 'OBJECT' THEN
                   CASE WHEN json_type(body, '$.data.error_code') = 'VARCHAR'
                             AND json_extract_string(body, '$.data.error_code') = '000'
                        THEN 'ok' ELSE 'skip' END
              WHEN json_type(body, '$.data') = 'ARRAY' THEN
                   CASE WHEN json_array_length(body, '$.data') = 0 THEN 'skip'
                        WHEN json_type(body, '$.data[0]') = 'VARCHAR'
                             AND json_extract_string(body, '$.data[0]') = '001' THEN 'no_data'
                        ELSE 'other_list' END
              ELSE 'skip' END AS verdict
  FROM category_docs)
SELECT landing_id, verdict, verdict IN ('ok', 'no_data', 'other_list') AS kept FROM d"""

_WS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")


def _echo(key: str) -> str:
    path = f"$.condition[0].{key}"
    return (f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' THEN "
            f"regexp_replace(json_extract_string(body, '{path}'), '^{_WS}+|{_WS}+$', '', 'g') "
            f"ELSE '' END")


RESPONSE_METADATA_SQL = f"""
SELECT landing_id, {_echo('p_regday')} AS regday, {_echo('p_product_cls_code')} AS product_cls,
       CASE WHEN {_echo('p_country_code')} = '' THEN 'all' ELSE {_echo('p_country_code')} END
           AS country,
       {_echo('p_category_code')} AS category
FROM category_docs
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.condition') = 'ARRAY' AND json_type(body, '$.condition[0]') = 'OBJECT'"""

RAW_OBJECT_KEY_SQL = f"""
WITH m AS ({RESPONSE_METADATA_SQL.replace('SELECT landing_id,', 'SELECT landing_id, object_key,', 1)}),
k AS (SELECT landing_id, object_key,
             'raw/api-1/dt=' || regday || '/product_cls=' || product_cls
             || CASE WHEN country <> '' THEN '/country=' || country ELSE '' END
             || CASE WHEN category <> '' THEN '/category=' || category ELSE '' END
             || '/data.json' AS expected_key FROM m)
SELECT landing_id, expected_key, expected_key = object_key AS matches FROM k"""

LANDING_AUDIT_SQL = """
WITH l AS (
  SELECT 'category' AS feed, object_key, landing_id, landed_at FROM category_docs
  UNION ALL SELECT 'region', object_key, landing_id, landed_at FROM region_docs
  UNION ALL SELECT 'market', object_key, landing_id, landed_at FROM market_docs),
o AS (SELECT feed, CAST(landed_at AS DATE) AS landed_day,
             row_number() OVER (PARTITION BY feed, object_key ORDER BY landed_at, landing_id) AS k
      FROM l)
SELECT feed, landed_day, CAST(count(*) FILTER (WHERE k = 1) AS BIGINT) AS new_count,
       CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS overwrite_count
FROM o GROUP BY feed, landed_day"""

LATEST_RAW_DOCUMENTS_SQL = """
WITH l AS (
  SELECT 'category' AS feed, object_key, landing_id, landed_at, body FROM category_docs
  UNION ALL SELECT 'region', object_key, landing_id, landed_at, body FROM region_docs
  UNION ALL SELECT 'market', object_key, landing_id, landed_at, body FROM market_docs)
SELECT feed, object_key, landing_id, landed_at, body FROM l
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) = 1"""

SPLIT_MARKET_BACKFILL_SQL = """
WITH d AS (SELECT * FROM market_docs WHERE regexp_full_match(dt, '[0-9]{4}')
           QUALIFY row_number() OVER (PARTITION BY object_key
                                      ORDER BY landed_at DESC, landing_id DESC) = 1),
v AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                     THEN CAST(json_extract(body, '$[*]') AS JSON[])
                     WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN [CAST(body AS JSON)]
                END AS entries FROM d),
e AS (SELECT object_key, dt, country, category, item, kind, product_rank, unnest(entries) AS e FROM v),
f AS (SELECT *, CASE WHEN json_type(e, '$.yyyy') = 'VARCHAR' THEN json_extract_string(e, '$.yyyy') END AS y,
                CASE WHEN json_type(e, '$.regday') = 'VARCHAR' THEN json_extract_string(e, '$.regday') END AS r
      FROM e),
g AS (SELECT *, CASE WHEN y <> '' AND r <> '' AND regexp_full_match(y, '[0-9]{4}')
                          AND regexp_full_match(r, '[0-9]{1,2}/[0-9]{1,2}')
                     THEN try_strptime(y || '-' || split_part(r, '/', 1) || '-' || split_part(r, '/', 2),
                                       '%Y-%m-%d')::DATE END AS day
      FROM f)
SELECT object_key, day, replace(object_key, 'dt=' || dt, 'dt=' || strftime(day, '%Y-%m-%d')) AS day_key,
       country, category, item, kind, product_rank, CAST(count(*) AS BIGINT) AS n_items
FROM g WHERE day IS NOT NULL
GROUP BY object_key, dt, day, country, category, item, kind, product_rank"""
