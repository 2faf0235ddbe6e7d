"""The stages on a small corpus whose bad, copied and contaminated documents are known."""

import os
import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, scratch_dir):
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("aeinorst") for _ in range(pick.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, item = prose(60), prose(30)  # made up for the test
    clean = [(i, "\n".join(prose(30) for _ in range(6))) for i in range(40)]
    rows = [*clean, (50, clean[3][1]), (51, clean[4][1] + " end"), (52, "!! ".join(prose(90).upper().split())),
            (53, f"{prose(80)} {passage}"), (54, f"{prose(80)} {passage} {prose(5)}"), (55, f"{prose(50)} {item}"),
            (56, None), (57, ""), clean[7]]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], columns)
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(scratch_dir, "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))

    kept, schema = {}, docs.schema
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch_dir).write.parquet(os.path.join(scratch_dir, name))
        docs = spark.read.parquet(os.path.join(scratch_dir, name))
        assert docs.schema == schema
        kept[name] = sorted(r.doc_id for r in docs.collect())
    ids = [i for i, _ in clean]
    assert kept["quality_rules"] == sorted([*ids, 7, 50, 51, 53, 54, 55])
    assert kept["near_duplicate_removal"] == [*ids, 53, 54, 55]
    assert kept["repeated_passage_removal"] == [*ids, 53, 54, 55]
    assert kept["benchmark_removal"] == [*ids, 53, 54]
    texts = {r.doc_id: r for r in docs.collect()}
    assert passage in texts[53].text and passage not in texts[54].text
    assert texts[54].n_chars == len(texts[54].text) and all(texts[i].text == t for i, t in clean)

    packed = corpus_pipeline.run(spark, scratch_dir).groupBy("doc_id").sum("n_tokens").collect()
    assert {r[0]: r[1] for r in packed} == {i: len(r.text.split()) + 1 for i, r in texts.items()}
