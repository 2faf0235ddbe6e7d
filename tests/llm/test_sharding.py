"""Shard sizes, gapless places and small moves between versions of the slot map."""

import os
from collections import defaultdict

from pricelake.llm.sharding import edit_slot_map, into_slots, place, shard_documents, write_slot_map


def loads(sizes, shards, placed):
    out = dict.fromkeys(range(shards), 0)
    for slot, shard in placed.items():
        out[shard] += sizes[slot]
    return out


def test_a_new_shard_takes_about_its_share():
    sizes = {s: 1000 + s * 37 % 500 for s in range(4096)}
    before = edit_slot_map(sizes, 24)
    after = edit_slot_map(sizes, 25, before)
    for shards, placed in ((24, before), (25, after)):
        load = loads(sizes, shards, placed).values()
        assert max(load) - min(load) <= max(sizes.values())
    moved = sum(sizes[s] for s in sizes if before[s] != after[s])
    assert moved <= 1.2 * sum(sizes.values()) / 25
    fewer = edit_slot_map(sizes, 20, after)
    assert set(fewer.values()) == set(range(20)) and set(fewer) == set(sizes)


def test_places_are_gapless_and_versions_edited(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "map")
    rows = [(i, "é" * (i % 40)) for i in range(3000)] + [(1, "é")] * 3 + [(5000, None), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = shard_documents(docs, folder, 7).collect()
    assert len(got) == len(rows)
    places, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        places[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and set(places) == set(range(7))
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert {r.doc_id: r.size for r in got}[39] == 2 * 39 + 8

    records = into_slots(docs)
    version = write_slot_map(records, folder, 8)
    assert version == 2
    before = {r.doc_id: r.shard for r in got}
    moved = [r for r in place(records, folder, version).collect() if before[r.doc_id] != r.shard]
    assert 0 < sum(r.size for r in moved) < 1.3 * sum(r.size for r in got) / 8


def test_empty_table(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id long, text string, shard int")
    assert shard_documents(empty, os.path.join(scratch_dir, "map"), 3).collect() == []
