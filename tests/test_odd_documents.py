"""Documents that default session settings refuse, keys of different depth and repeated landings.

All documents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from pricelake import schemas
from pricelake.plans import collect, silver
from pricelake.sources import raw_files
from tests.test_history_and_orders import table


def test_entries_with_repeated_keys_beside_other_elements(spark):
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    body = '[{"price":"1","price":"2"},"x",{"price":"5"}]'
    docs = table(spark, schemas.MARKET_DOCS, [{"landing_id": 1, "object_key": "k", "dt": "2025-01-01", "body": body}])
    try:
        spark.conf.set(setting, "false")
        got = silver.market_entries(docs).select("e.price").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.price for r in got) == ["2", "5"]


def test_keys_of_one_feed_may_differ_in_depth(spark, scratch_dir):
    for key in ("dt=2025-01-01/product_cls=01/country=1/category=100", "dt=2025-01-01/product_cls=01/country=1"):
        os.makedirs(f"{scratch_dir}/raw/api-1/{key}", exist_ok=True)
        with open(f"{scratch_dir}/raw/api-1/{key}/data.json", "w") as f:
            f.write("[]\n")
    got = raw_files.read_raw_objects(spark, scratch_dir, "api-1").collect()
    assert sorted((r.dt, r.category or "", r.body) for r in got) == [("2025-01-01", "", "[]"), ("2025-01-01", "100", "[]")]


def test_one_document_of_a_key_lands(spark, scratch_dir):
    docs = spark.createDataFrame([("k", "d", "[1]"), ("k", "d", "[1,2]"), ("k", "d", "[1,3]"), ("l", "d", "[]")],
                                 "object_key string, dt string, body string")
    for counts in ((2, 0), (0, 2)):
        audit = collect.land(docs, "market", f"{scratch_dir}/raw", dt.datetime(2025, 1, 1)).first()
        assert (audit.new_count, audit.overwrite_count) == counts
        rows = spark.read.schema(schemas.RAW_STORE).parquet(f"{scratch_dir}/raw").collect()
        assert sorted((r.object_key, r.body) for r in rows) == [("k", "[1,3]"), ("l", "[]")]
    assert os.listdir(f"{scratch_dir}/raw/feed=market") == ["dt=d"]


def test_numbers_that_json_lacks_are_asked_again():
    assert collect.classify_outcome(200, None, '{"a":NaN}') == "retry"
    assert collect.classify_outcome(200, None, "[-Infinity]") == "retry"
