"""Shards of near-equal size over a fixed number of virtual slots.

Each record hashes into one of ``SLOTS`` virtual slots for good.  Bytes are
summed per slot, and a small map says which shard holds each slot.  The map is
stored as a table with a version; rebalancing, or a new number of shards, writes
the next version and moves only the slots it has to, so most records stay where
they are.  Only the map and the slot sums (``SLOTS`` rows each) reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.session import work_folder

SLOTS = 4096
SHARDS = 24
#: Bytes that a record needs besides its text.
RECORD_BYTES = 8


def edit_slot_map(slot_bytes: dict[int, int], shards: int, before: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for every slot, near-equal in bytes, moving little of the map ``before``.

    Shards above the mean give up slots, smallest first, until they are not;
    free slots go, largest first, to the shard with the fewest bytes.
    """
    before = before or {}
    mean = sum(slot_bytes.values()) / shards
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    free = []
    for slot in slot_bytes:
        held.get(before.get(slot, -1), free).append(slot)
    load = {}
    for shard, slots in held.items():
        slots.sort(key=lambda s: (-slot_bytes[s], s))
        load[shard] = sum(slot_bytes[s] for s in slots)
        while slots and load[shard] > mean:
            free.append(slots.pop())
            load[shard] -= slot_bytes[free[-1]]
    out = {slot: shard for shard, slots in held.items() for slot in slots}
    heap = [(size, shard) for shard, size in load.items()]
    heapq.heapify(heap)
    for slot in sorted(free, key=lambda s: (-slot_bytes[s], s)):
        size, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (size + slot_bytes[slot], shard))
    return out


def into_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each document's ``size`` in bytes, ``text_crc32`` and ``virtual_slot``."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"))


def write_slot_map(records: DataFrame, folder: str, shards: int, slots: int = SLOTS) -> int:
    """Write the next version of the slot map below ``folder``; returns its number.

    The first version starts from nothing, later ones edit the newest.
    """
    spark = records.sparkSession
    sizes = dict.fromkeys(range(slots), 0)
    sizes.update({r.virtual_slot: r.bytes for r in
                  records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()})
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    before, version = {}, 0
    if exists:
        known = spark.read.parquet(folder)
        version = known.agg(F.max("version")).first()[0]
        before = {r.virtual_slot: r.shard for r in known.filter(F.col("version") == version).collect()}
    rows = [(slot, shard, sizes[slot]) for slot, shard in edit_slot_map(sizes, shards, before).items()]
    (spark.createDataFrame(rows, "virtual_slot int, shard int, bytes long").coalesce(1)
     .write.parquet(f"{folder}/version={version + 1}"))
    return version + 1


def place(records: DataFrame, folder: str, version: int) -> DataFrame:
    """Records of :func:`into_slots` with their ``shard`` and ``slot``, a gapless place in it from 0.

    Places count on from slot to slot, so no task orders a whole shard.
    """
    spark = records.sparkSession
    shard_of = spark.read.parquet(f"{folder}/version={version}").select("virtual_slot", "shard")
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = (records.groupBy("virtual_slot").count().join(shard_of, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("count").over(in_shard), F.lit(0)).alias("_begin")))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("_number", F.row_number().over(in_slot) - 1)
            .join(F.broadcast(begins), "virtual_slot")
            .withColumn("slot", (F.col("_begin") + F.col("_number")).cast("long")).drop("_begin", "_number"))


def shard_documents(documents: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """All documents with their shard, under a new version of the slot map in ``folder``.

    Returns ``doc_id, size, text_crc32, virtual_slot, shard, slot``, one row per
    input row.  A null text counts as empty; repeated rows share a virtual slot
    and get places of their own; a single record larger than the mean shard
    can't be split and leaves its shard larger.
    """
    records = into_slots(documents)
    return place(records, folder, write_slot_map(records, folder, shards))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
