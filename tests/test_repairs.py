"""Raw-store merges over many days, strict JSON, and CSV white space."""

import datetime as dt

from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions import documents
from pricelake.sources import sinks


def test_three_years_of_days_land_twice_with_the_same_result(spark, scratch_dir):
    days = [(dt.date(2021, 1, 1) + dt.timedelta(i)).isoformat() for i in range(1095)]
    rows = spark.createDataFrame([(f"market/dt={d}/data.json", d) for d in days], "object_key string, dt string")
    made = {"object_key": F.col("object_key"), "dt": F.col("dt"), "feed": F.lit("market")}
    rows = rows.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.RAW_STORE])
    store = f"{scratch_dir}/store"
    for run in ("a", "b"):
        sinks.merge_store_keys(rows, store, f"{scratch_dir}/{run}")
        assert spark.read.parquet(store).count() == 1095


def test_json_must_be_one_whole_value(spark):
    # Deliberately broken bodies, made up for the test.
    bodies = {'{"a":1}': True, ' [1, 2] ': True, '{"a":1} junk': False, '{"a":1},{"b":2}': False, "[1] ]": False,
              "": False, '{"a"': False, "[]": True}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.ok for r in df.select("body", documents.parse("body").isNotNull().alias("ok")).collect()}
    assert got == bodies


def test_csv_keeps_outer_white_space(spark, scratch_dir):
    rows = [(" a ", 1), ("b,\"c", 2)]
    df = spark.createDataFrame(rows, "x string, n int").repartition(2)
    assert sinks.export_csv(df, f"{scratch_dir}/csv") == 2
    back = spark.read.option("header", True).option("escape", '"').schema("x string, n int").csv(f"{scratch_dir}/csv")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
