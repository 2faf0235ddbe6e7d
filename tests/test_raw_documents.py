"""Raw document checks, echoed requests and store maintenance on small made-up landings."""

from __future__ import annotations

import datetime as dt

from pricelake.plans import raw

DOCS = "landing_id long, object_key string, dt string, body string, landed_at timestamp_ntz"


def logs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_category_verdicts(spark):
    bodies = [
        '{"data": {"error_code": "000", "item": []}}',
        '{"data": {"error_code": "200"}}',
        '{"data": ["001"]}',
        '{"data": ["900"]}',
        '{"data": []}',
        '{"data": null}',
        '{"other": 1}',
        '{"data": "x"}',
        '[{"data": {"error_code": "000"}}]',
        '{"data": {"error_code": "000"',  # truncated on purpose for the test
    ]
    t0 = dt.datetime(2025, 1, 1)
    df = logs(spark, [(i, f"k{i}", "2025-01-01", b, t0) for i, b in enumerate(bodies)])
    got = {r.landing_id: (r.verdict, r.kept) for r in raw.validate_category_response(df).collect()}
    assert [got[i][0] for i in range(len(bodies))] == [
        "ok", "skip", "no_data", "other_list", "skip", "skip", "skip", "skip", "corrupt", "corrupt"]
    assert [got[i][1] for i in range(4)] == [True, False, True, True]
    strict = {r.landing_id: r.kept for r in
              raw.validate_category_response(df, allow_empty=False, strict=True).collect()}
    assert (strict[2], strict[3]) == (False, False)


def test_market_and_region_verdicts(spark):
    # Bodies 5 ("[{") and 6 ('{"price": [1') are truncated on purpose for the test.
    t0 = dt.datetime(2025, 1, 1)
    market = logs(spark, [(1, "a", "d", "[]", t0), (2, "b", "d", '[{"x": 1}, {"x": 2}]', t0),
                          (3, "c", "d", '{"x": 1}', t0), (4, "d", "d", '"text"', t0),
                          (5, "e", "d", "[{", t0)])
    got = {r.landing_id: (r.verdict, r.n_items) for r in raw.validate_market_response(market).collect()}
    assert got == {1: ("empty", 0), 2: ("ok", 2), 3: ("ok", 1), 4: ("skip", None),
                   5: ("corrupt", None)}
    region = logs(spark, [(1, "a", "d", '{"price": [{"a": 1}]}', t0), (2, "b", "d", '{"price": []}', t0),
                          (3, "c", "d", '{"price": "x"}', t0), (4, "d", "d", '{"p": 1}', t0),
                          (5, "e", "d", '[{"price": [1]}]', t0), (6, "f", "d", '{"price": [1', t0)])
    kept = {r.landing_id: r.kept for r in raw.validate_region_response(region).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_response_metadata_and_key(spark):
    # Body 3 ("{") is truncated on purpose for the test.
    t0 = dt.datetime(2025, 1, 1)
    body = ('{"condition": [{"p_regday": " 2025-01-02 ", "p_product_cls_code": "01", '
            '"p_country_code": "", "p_category_code": 100}], "data": []}')
    df = logs(spark, [(1, "raw/api-1/dt=2025-01-02/product_cls=01/country=all/data.json",
                       "2025-01-02", body, t0),
                      (2, "k", "d", '{"condition": []}', t0), (3, "k2", "d", "{", t0)])
    meta = [tuple(r) for r in raw.response_metadata(df).drop("object_key").collect()]
    assert meta == [(1, "2025-01-02", "01", "all", "")]
    keys = [tuple(r) for r in raw.raw_object_key(df).collect()]
    assert keys == [(1, "raw/api-1/dt=2025-01-02/product_cls=01/country=all/data.json", True)]


def test_landing_audit_and_latest(spark):
    d1, d2 = dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 2, 6)
    docs = logs(spark, [(1, "a", "x", "[1]", d1), (2, "a", "x", "[2]", d2), (3, "b", "x", "[3]", d1),
                        (4, "a", "x", "[4]", d2)])
    audit = {(r.feed, r.landed_day): (r.new_count, r.overwrite_count)
             for r in raw.landing_audit({"market": docs}).collect()}
    assert audit == {("market", dt.date(2025, 1, 1)): (2, 0), ("market", dt.date(2025, 1, 2)): (0, 2)}
    latest = {r.object_key: r.landing_id for r in raw.latest_raw_documents({"market": docs}).collect()}
    assert latest == {"a": 4, "b": 3}


def test_split_market_backfill(spark):
    t0 = dt.datetime(2025, 1, 1)
    body = ('[{"yyyy": "2024", "regday": "1/5", "price": "1"}, {"yyyy": "2024", "regday": "01/05"},'
            ' {"yyyy": "2024", "regday": "2/30"}, {"regday": "3/1"}, {"yyyy": "2024", "regday": "3/1"}]')
    key = "raw/api-17/dt=2024/product_cls=01/country=1/category=100/item=1/kind=01/product_rank=04/data.json"
    df = spark.createDataFrame(
        [(1, key, "2024", "01", "1", "100", "1", "01", "04", body, t0)],
        "landing_id long, object_key string, dt string, product_cls string, country string, "
        "category string, item string, kind string, product_rank string, body string, "
        "landed_at timestamp_ntz")
    rows = sorted((r.day, r.day_key.split("/")[2], r.n_items)
                  for r in raw.split_market_backfill(df).collect())
    assert rows == [(dt.date(2024, 1, 5), "dt=2024-01-05", 2), (dt.date(2024, 3, 1), "dt=2024-03-01", 1)]
    docs = {r.dt: r.body for r in raw.market_backfill_day_documents(df).collect()}
    assert docs["2024-03-01"] == '[{"yyyy":"2024","regday":"3/1"}]'  # keys in the order received


def test_backfill_days_are_landed(spark, scratch_dir):
    from pricelake import schemas
    from pricelake.plans import jobs

    t0 = dt.datetime(2025, 1, 1)
    body = '[{"yyyy": "2024", "regday": "1/5"}, {"yyyy": "2024", "regday": "3/1"}]'
    key = "raw/api-17/dt=2024/product_cls=01/country=1/category=100/item=1/kind=01/product_rank=04/data.json"
    df = spark.createDataFrame([(1, key, "2024", "01", "1", "100", "1", "01", "04", body, t0)],
                               schemas.MARKET_DOCS)
    store = f"{scratch_dir}/raw"
    jobs.land_backfill_days(raw.market_backfill_day_documents(df), store, t0)
    jobs.land_backfill_days(raw.market_backfill_day_documents(df), store, t0)
    landed = sorted((r.dt, r.object_key.split("/")[2]) for r in
                    spark.read.schema(schemas.RAW_STORE).parquet(store).collect())
    assert landed == [("2024-01-05", "dt=2024-01-05"), ("2024-03-01", "dt=2024-03-01")]


def test_incremental_compaction_touches_only_new_days(spark, scratch_dir):
    from pricelake import schemas
    from pricelake.plans import jobs

    d1, d2 = dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 3, 5)
    docs = logs(spark, [(1, "a", "2025-01-01", "[1]", d1), (2, "b", "2025-01-02", "[2]", d1)])
    store = f"{scratch_dir}/store"
    jobs.compact_raw_store(raw.latest_raw_documents({"market": docs}), store)
    more = docs.unionByName(logs(spark, [(3, "a", "2025-01-01", "[3]", d2)]))
    pairs = jobs.compact_raw_store_since({"market": more}, store, d2)
    assert pairs == [("market", "2025-01-01")]
    got = sorted((r.object_key, r.landing_id) for r in
                 spark.read.schema(schemas.RAW_STORE).parquet(store).collect())
    assert got == [("a", 3), ("b", 2)]


def test_verdicts_with_repeated_keys_in_any_session(spark):
    # Bodies made up for the test; the last of a repeated key counts.
    category = {'{"data": {"error_code": "900", "error_code": "000"}}': "ok",
                '{"data": ["900"], "data": ["001"]}': "no_data", '{"a": {"b": 1, "b": 2}, "data": ["900"]}': "other_list",
                '{"data": "000"}': "skip", '{"data": {}}': "skip", '{"data": []}': "skip", '{"data": null}': "skip",
                '{"data": {"error_code": 0}}': "skip", '{"data": [1], "x": 1': "corrupt", '[{"data": ["001"]}]': "corrupt"}
    region = {'{"price": [{"a": 1, "a": 2}]}': True, '{"price": [[]]}': True, '{"price": "[1]"}': False,
              '{"price": {"0": 1}}': False, '{"price": []}': False, '[{"price": [1]}]': False}
    echo = {'{"condition": [{"p_regday": "x", "p_regday": " 2025-01-02 ", "p_country_code": 1101}]}': ("2025-01-02", "all"),
            '{"condition": [["20250102"]]}': None, '{"condition": [{}, 5]}': ("", "all"), '{"condition": {}}': None}
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    try:
        for allowed in ("true", "false"):
            spark.conf.set(setting, allowed)
            for bodies, found in ((category, raw.category_verdict("body")[0]), (region, raw.region_kept("body"))):
                df = spark.createDataFrame([(b,) for b in bodies], "body string")
                assert {r.body: r.found for r in df.select("body", found.alias("found")).collect()} == bodies
            has, cols = raw.echoed_request("body")
            df = spark.createDataFrame([(b,) for b in echo], "body string")
            got = {r.body: (r.regday, r.country) if r.has else None for r in
                   df.select("body", has.alias("has"), *[c.alias(n) for n, c in cols.items()]).collect()}
            assert got == echo
    finally:
        spark.conf.set(setting, before)
