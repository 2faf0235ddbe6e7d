"""Streams over a landing folder: same result as the batch jobs, resumable after a stop."""

from __future__ import annotations

import datetime as dt

from pricelake import schemas
from pricelake.plans import raw, silver
from pricelake.streaming import market

KEY = "raw/api-17/dt=2025-01-0{d}/product_cls=01/country=1101/category=100/item=111/kind=01/product_rank=04/data.json"


def landing(i, day, body, minute):
    return (i, KEY.format(d=day), f"2025-01-0{day}", "01", "1101", "100", "111", "01", "04", body,
            dt.datetime(2025, 1, 5, 0, minute))


def entry(market_nm, price, day):
    return (f'{{"itemname": "쌀", "kindname": "일반", "countyname": "서울", "marketname": "{market_nm}",'
            f' "yyyy": "2025", "regday": "1/{day}", "price": "{price}"}}')


def batches(spark):
    first = [landing(1, 1, f"[{entry('A-유통', '1,000', 1)}, {entry('B시장', '900', 1)}]", 1),
             landing(2, 2, "[]", 2)]
    second = [landing(3, 1, f"[{entry('C시장', '1,100', 1)}]", 3),  # later landing of day 1
              landing(4, 3, "[{", 4)]  # truncated on purpose for the test
    third = [landing(5, 2, f"{entry('D시장', '700', 2)}", 5)]
    # Arrives last but landed before landing 3: it must not replace day 1's rows.
    fourth = [landing(6, 1, f"[{entry('E시장', '999', 1)}]", 0)]
    return [spark.createDataFrame(b, schemas.MARKET_DOCS) for b in (first, second, third, fourth)]


def test_streams_resume_and_match_batch(spark, scratch_dir):
    land, parts = f"{scratch_dir}/landings", batches(spark)
    codes = spark.createDataFrame([("region", "1101", "서울")], schemas.PRICE_CODES)
    catalog = spark.createDataFrame([], schemas.PRODUCT_CATALOG)
    parts[0].coalesce(1).write.mode("append").parquet(land)
    for run, new_part in enumerate([parts[1], parts[2], parts[3], None]):
        market.start_validation(spark, land, f"{scratch_dir}/verdicts", f"{scratch_dir}/cp1",
                                files_per_batch=1).awaitTermination()
        market.start_market_silver(spark, land, f"{scratch_dir}/table", f"{scratch_dir}/cp2",
                                   codes, catalog, files_per_batch=1).awaitTermination()
        if new_part is not None:
            new_part.coalesce(1).write.mode("append").parquet(land)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    verdicts = sorted(tuple(r) for r in market.validation_results(spark, f"{scratch_dir}/verdicts").collect())
    expected = sorted(tuple(r) for r in raw.validate_market_response(everything).collect())
    assert verdicts == expected and len(verdicts) == 6
    current = sorted((str(r.res_dt), r.market_nm, r.price)
                     for r in market.current_market_rows(spark, f"{scratch_dir}/table").collect())
    batch = sorted((str(r.res_dt), r.market_nm, r.price)
                   for r in silver.silver_market_prices(everything, codes, catalog).collect())
    assert current == batch == [("2025-01-01", "C시장", 1100.0), ("2025-01-02", "D시장", 700.0)]
