"""What cleaning the market survey documents loses, blanks or guesses at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake import labels
from pricelake.functions import documents as J
from pricelake.functions import normalize_price, parse_survey_day
from pricelake.operators import bounded_broadcast
from pricelake.plans import silver
from pricelake.plans.raw import latest_landings


def rejected_market_entries(market_docs: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """One row for each fault of the current daily documents and their entries.

    ``reason`` is ``document`` (no JSON list or object; position 0), ``entry`` (no
    object), or what an entry lacks: ``year`` (then assumed), ``date``, ``price``,
    ``market`` or ``product`` (not in the catalog).  ``position`` counts a document's
    elements from 1; ``raw_value`` is the text that couldn't be read.
    """
    docs = latest_landings(market_docs.filter(F.col("dt").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")))
    codes = {s: c for s, c in silver.MARKET_KEY_SEGMENTS.items() if c in silver.PRODUCT_CODES}
    known = silver.conform_product_dimension(product_catalog).select(*silver.PRODUCT_CODES).distinct().withColumn("known", F.lit(True))
    docs = (docs.withColumnsRenamed(codes).join(bounded_broadcast(known), silver.PRODUCT_CODES, "left")
            .withColumn("text", J.valid_text("body")))
    first = J.top_level_char("text")
    listed = F.when(first == "[", F.from_json("text", "array<string>")).when(first == "{", F.array("text"))
    # A VARIANT tells an object from a text that looks like one.
    values = F.try_variant_get(F.try_parse_json("text"), "$", "array<variant>")
    docs = docs.withColumns({"elements": listed, "objects": F.transform(values, J.is_object)})

    unusable = docs.filter(F.col("elements").isNull()).select(
        "landing_id", "object_key", F.lit(0).alias("position"), F.lit("document").alias("reason"),
        F.lit(None).cast("string").alias("raw_value"))
    entries = docs.select("landing_id", "object_key", "known", "objects", F.posexplode("elements").alias("at", "element"))
    entries = entries.withColumn("is_object", F.coalesce(
        F.get("objects", F.col("at")), J.top_level_char("element") == "{", F.lit(False)))
    entries = entries.withColumn("e", F.when(F.col("is_object"), F.from_json("element", silver._MARKET_ENTRY)))
    day = parse_survey_day(F.coalesce("e.yyyy", F.lit(silver.DEFAULT_SURVEY_YEAR)), F.col("e.regday"))
    faults = {"year": (F.col("e.yyyy").isNull(), None), "date": (day.isNull(), F.col("e.regday")),
              "price": (normalize_price("e.price").isNull(), F.col("e.price")),
              "market": (F.col("e.marketname").isNull(), None), "product": (F.col("known").isNull(), None)}

    def fault(reason, condition, value=None):
        value = F.lit(None).cast("string") if value is None else value
        return F.when(condition, F.struct(F.lit(reason).alias("reason"), value.alias("raw_value")))
    found = F.when(F.col("is_object"), F.array(*(fault(r, *f) for r, f in faults.items()))).otherwise(
        F.array(fault("entry", F.lit(True))))
    summary = F.coalesce(F.col("e.countyname").isin(*labels.PSEUDO_REGIONS), F.lit(False))
    return entries.filter(~summary).select(
        "landing_id", "object_key", (F.col("at") + 1).alias("position"),
        F.explode(F.array_compact(found)).alias("f")).select(
        "landing_id", "object_key", "position", "f.reason", "f.raw_value").unionByName(unusable)


# Reference SQL (DuckDB).
REJECTED_MARKET_ENTRIES_SQL = f"""
WITH d AS ({silver._sql_latest('market_docs', "regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')")}),
v AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_extract(body, '$[*]') AS JSON[])
                     WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN [CAST(body AS JSON)] END AS es FROM d),
e AS (SELECT landing_id, object_key, product_cls, category, item, kind, product_rank, unnest(es) AS e,
             CAST(generate_subscripts(es, 1) AS INTEGER) AS position FROM v),
f AS (SELECT landing_id, object_key, position, json_type(e) <> 'OBJECT' AS odd, json_extract_string(e, '$.yyyy') AS yyyy,
             json_extract_string(e, '$.regday') AS regday, json_extract_string(e, '$.price') AS price,
             json_extract_string(e, '$.marketname') AS market, json_extract_string(e, '$.countyname') AS county,
             EXISTS (SELECT 1 FROM {silver._SQL_DIM} p WHERE p.product_cls_cd = e.product_cls AND p.category_cd = e.category
                     AND p.item_cd = e.item AND p.kind_cd = e.kind AND p.rank_cd = e.product_rank) AS known FROM e),
g AS (SELECT * FROM f WHERE odd OR county IS NULL OR county NOT IN ('평균', '평년'))
SELECT landing_id, object_key, 0 AS position, 'document' AS reason, NULL::VARCHAR AS raw_value FROM v WHERE es IS NULL
UNION ALL SELECT landing_id, object_key, position, 'entry', NULL FROM g WHERE odd
UNION ALL SELECT landing_id, object_key, position, 'year', NULL FROM g WHERE NOT odd AND yyyy IS NULL
UNION ALL SELECT landing_id, object_key, position, 'date', regday FROM g
          WHERE NOT odd AND (NOT coalesce(regexp_full_match(coalesce(yyyy, '2025'), '[0-9]{{4}}')
                             AND regexp_full_match(regday, '[0-9]{{1,2}}/[0-9]{{1,2}}'), false)
                OR try_strptime(coalesce(yyyy, '2025') || '-' || split_part(regday, '/', 1) || '-'
                                || split_part(regday, '/', 2), '%Y-%m-%d') IS NULL)
UNION ALL SELECT landing_id, object_key, position, 'price', price FROM g
          WHERE NOT odd AND NOT coalesce(regexp_full_match(
                regexp_replace(price, '[,{silver._WS[1:-1]}]', '', 'g'), '{silver._NUM}'), false)
UNION ALL SELECT landing_id, object_key, position, 'market', NULL FROM g WHERE NOT odd AND market IS NULL
UNION ALL SELECT landing_id, object_key, position, 'product', NULL FROM g WHERE NOT odd AND NOT known"""
