"""Near-duplicate documents by fingerprints that differ in a few bits, found through shared positional bytes.

A fingerprint has eight bytes. Two that differ in at most four bits share the byte at four
or more of the eight places. An inverted index lists the fingerprints under every choice of
four places and their bytes, so reaching a list means reaching that tally, and pairs that
share fewer bytes never meet. Only pairs within one list are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.components import connected
from plantlens.llm.shared import saved, small_batches, table
from plantlens.llm.words import LOWER
from plantlens.workers import ship_by_value

ship_by_value(__name__)

SHINGLE, SEED = 4, 42
MAX_BITS = 4
PLACES = 8
#: Longest list whose fingerprints are compared pair by pair.
CROWD = 1000
#: Shingles whose bits are added up at once.
STEP = 1 << 16


def fingerprint(text: bytes, size: int = SHINGLE) -> bytes:
    """Eight bytes whose bits are set where over half of the text's shingle hashes have them set."""
    words = text.translate(LOWER).split()
    if not words:
        return bytes(PLACES)
    size = min(size, len(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    line = memoryview(b" ".join(words))
    ones = np.zeros(8 * PLACES, np.int64)
    shingles = zip(starts, (ends[size - 1:] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in shingles), ">u8", len(words) - size + 1)
    for start in range(0, len(hashes), STEP):
        ones += np.unpackbits(hashes[start:start + STEP].view(np.uint8)).reshape(-1, 8 * PLACES).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """The fingerprint of each text as a signed 64-bit number: doc_id, bits."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = b"".join(fingerprint((text.as_py() or "").encode(), size) for text in batch.column("text"))
            bits = np.frombuffer(found, ">u8").astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {key}, bits long")


def index(bits: DataFrame) -> DataFrame:
    """List each fingerprint under every choice of the places that two similar ones must share.

    ``key`` is a hash of the places and their bytes. Should two lists ever share one, they
    are read as one, and comparing bits keeps their members apart.
    """
    shared = PLACES - MAX_BITS
    masks = [int.from_bytes(bytes(255 * (i in chosen) for i in range(PLACES)), signed=True) for chosen in combinations(range(PLACES), shared)]
    return (bits.select("bits", F.explode(F.lit(masks)).alias("mask"))
            .select("bits", F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("mask"))).alias("key")))


def near(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS


def linked(bits: np.ndarray) -> np.ndarray:
    """For each fingerprint of one list, the smallest place in it that links within the list lead to."""
    close = np.bitwise_count(bits[:, None] ^ bits) <= MAX_BITS
    low = np.arange(len(bits))
    while True:
        after = np.where(close, low, len(bits)).min(axis=1)
        if (after == low).all():
            return low
        low = after


def links_within(lists: DataFrame) -> DataFrame:
    """Tie the members of each list (members) to one member of their component in it: a, b."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                bits = members.values.to_numpy()
                low = linked(bits)
                moved = low != np.arange(len(bits))
                yield pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(bits[low[moved]])], ["a", "b"])

    return lists.mapInArrow(tie, "a long, b long")


def links_across(bits: DataFrame) -> DataFrame:
    """Links between fingerprints of lists too long to compare pair by pair.

    Two of them lie within four bits of each other exactly if some number lies within two
    bits of both. Each goes to all such numbers, where at most 2,081 can meet, and is tied
    to the smallest one there.
    """
    flips = [0, *(sum(1 << i for i in chosen) for n in range(1, MAX_BITS // 2 + 1) for chosen in combinations(range(8 * PLACES), n))]
    signed = [x - (1 << 64) if x >> 63 else x for x in flips]
    around = bits.select("bits", F.explode(F.lit(signed)).alias("flip")).select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("middle"))
    lowest = around.groupBy("middle").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low < high")
    return around.join(lowest, "middle").where("bits != low").select(F.col("bits").alias("a"), F.col("low").alias("b")).distinct()


def similar_fingerprints(bits: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``bits`` within four bits of each other."""
    tasks = int(bits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = index(bits.repartition(tasks))
    lists = entries.groupBy("key").agg(F.count("*").alias("n"), F.min("bits").alias("a"), F.max("bits").alias("b")).where("n > 1")
    lists = saved(lists, "simhash-lists")
    pairs = lists.where((F.col("n") == 2) & near("a", "b")).select("a", "b")
    longer = saved(lists.where("n > 2").select("key", "n"), "simhash-longer-lists")
    some = entries.join(longer.where(F.col("n") <= crowd).select("key"), "key")
    many = entries.join(longer.where(F.col("n") > crowd).select("key"), "key", "left_semi").select("bits").distinct()
    return (pairs.unionByName(links_within(some.groupBy("key").agg(F.collect_list("bits").alias("members")).select("members")))
            .unionByName(links_across(many)).distinct())


def fingerprint_groups(docs: DataFrame, size: int = SHINGLE, crowd: int = CROWD) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints differ in at most four bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    that links lead to. A text of fewer than ``size`` words is one shingle. Texts that are
    null or have no word get fingerprint zero and are linked like any other. Repeated rows
    each get a row; a null doc_id never names a component unless all of it is null.
    """
    described = saved(fingerprints(docs, size), "simhash")
    distinct = saved(described.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    found = connected(similar_fingerprints(distinct.select("bits"), crowd))
    labelled = distinct.join(found.withColumnRenamed("node", "bits"), "bits", "left").withColumn("low", F.coalesce("low", "bits"))
    names = labelled.groupBy("low").agg(F.min("first").alias("component_id"))
    return (described.join(labelled.join(names, "low").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 2 * PLACES, "0")).alias("fingerprint"), "component_id"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by fingerprint."""
    return fingerprint_groups(table(spark, data_dir, "documents"))
