"""Near-duplicate documents by a grouped prefix join on word shingles, exact at a Jaccard threshold.

Documents are sets of hashed word shingles. All sets are ordered alike, rare shingles
first, so two sets that reach the threshold share a shingle in their prefixes. Sets with
the same size and prefix form one group, and only groups are joined. What is wanted is who
belongs together, not every pair: neighbouring groups are compared first, and what these
links already connect needs no further comparison. All remaining pairs are then verified,
so no link between different components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.llm.components import connected
from plantlens.llm.shared import PIECES, in_pieces, lists, passes, saved, sieve, small_batches, summed, table
from plantlens.llm.words import Words
from plantlens.workers import ship_by_value

ship_by_value(__name__)

COUNT_BITS = 18
OUTLINE_BITS = 512
SHINGLE, PERCENT = 5, 80


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text row and hash of every shingle; a text with fewer words is one shingle."""
    words = Words(texts)
    first, hashes = words.runs(size)
    row, found = [words.text[first]], [hashes]
    counts = np.diff(words.first)
    for fewer in range(1, size):
        first, hashes = words.runs(fewer)
        whole = counts[words.text[first]] == fewer
        row.append(words.text[first][whole])
        found.append(hashes[whole])
    row, found = np.concatenate(row), np.concatenate(found)
    order = np.argsort(row, kind="stable")
    return row[order], found[order]


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each hash bucket occur in all documents.

    The buckets are fixed in number. They only order shingles, so sharing one is harmless.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in small_batches(batches, "text"):
            total += np.bincount(bucket(shingles(batch.column("text"), size)[1]), minlength=len(total))
        yield in_pieces(total)

    found = summed(docs.select("text").mapInArrow(count, PIECES))
    return found if len(found) else np.zeros(1 << COUNT_BITS, np.float32)


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64)


def ordered_sets(texts: pa.Array, size: int, ranks: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted numbers: frequency class, then 56 bits of the hash."""
    row, hashes = shingles(texts, size)
    numbers = ranks[bucket(hashes)] << np.uint64(56) | hashes >> np.uint64(8)
    return [np.unique(x) for x in np.split(numbers, np.searchsorted(row, np.arange(1, len(texts))))]


def set_id(numbers: np.ndarray) -> bytes:
    return hashlib.blake2b(numbers.tobytes(), digest_size=16).digest()


def outline(numbers: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of OUTLINE_BITS places, packed into integers.

    Two outlines differ at no more places than their sets have shingles apart.
    """
    odd = np.bincount((numbers & np.uint64(OUTLINE_BITS - 1)).astype(np.int64), minlength=OUTLINE_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def document_sets(docs: DataFrame, size: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Per document: its set's size, id and outline, and the shingles of its prefix with their id."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = ordered_sets(batch.column("text"), size, ranks)
            prefixes = [x[:len(x) - -(-percent * len(x) // 100) + 1] for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(map(set_id, sets), pa.binary()),
                 pa.array(map(set_id, prefixes), pa.binary()),
                 lists(np.concatenate(prefixes), np.cumsum([0, *map(len, prefixes)])),
                 lists(np.concatenate([outline(x) for x in sets]), np.arange(len(sets) + 1) * (OUTLINE_BITS // 64))],
                ["doc_id", "n", "node", "prefix_id", "prefix", "outline"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {key}, n long, node binary, prefix_id binary, prefix array<long>, outline array<long>")


def verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """The pairs (a, b) of set ids whose sets reach the threshold."""
    pairs = saved(pairs, "near-duplicate-pairs")
    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    low = F.conv(F.hex(F.substring("node", 1, 4)), 16, 10).cast("long")
    found = sieve(wanted.select(low.alias("low")), "low")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = [(set_id(x), x.tobytes()) for x in ordered_sets(batch.column("text"), size, ranks)]
            ids = np.array([int.from_bytes(name[:4]) for name, _ in rows], np.uint64)
            kept = [rows[i] for i in np.flatnonzero(passes(found, ids))]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in kept], pa.binary()) for i in (0, 1)], ["node", "items"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("left", "right"))
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
            total = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64) - both
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * total))

    texts = (docs.select("text").mapInArrow(sets, "node binary, items binary")
             .join(wanted.distinct(), "node", "left_semi").dropDuplicates(["node"]))
    texts = saved(texts, "near-duplicate-sets")
    return saved(pairs.join(texts.select(F.col("node").alias("a"), F.col("items").alias("left")), "a")
                 .join(texts.select(F.col("node").alias("b"), F.col("items").alias("right")), "b")
                 .select("a", "b", "left", "right").mapInArrow(similar, "a binary, b binary"), "near-duplicate-links")


def neighbour_pairs(sets: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """A chain through the sets of each group, and for each group the hub it shares most shingles with.

    The hub of a shingle is the group of about that size with the fewest rarer shingles of its
    own. Edited copies of one text differ more from each other than from the least edited one,
    so hubs connect most of them. Groups with next to nothing in common are left to the full comparison.
    """
    inside = Window.partitionBy("n", "prefix_id").orderBy("node")
    chain = sets.select(F.col("node").alias("a"), F.lag("node").over(inside).alias("b")).where("b is not null")
    sized = tokens.withColumn("about", F.floor(F.log("n") * 4))
    hubs = sized.groupBy("token", "about").agg(F.min(F.struct("place", "group", "n")).alias("hub"), F.count("*").alias("groups"))
    shared = (sized.join(hubs.where("groups > 1").drop("groups"), ["token", "about"])
              .select(F.col("group").alias("a"), F.col("hub.group").alias("b"), "n", F.col("hub.n").alias("m"))
              .where((F.col("a") != F.col("b")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")))
              .groupBy("a", "b").agg(F.count("*").alias("count"), F.first("n").alias("n")).where("50 * count >= n"))
    return chain.unionByName(shared.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))


def shared_by_similar(n: str, m: str, percent: int) -> Column:
    """The fewest shingles that sets of these sizes have in common when they reach the threshold."""
    return F.ceil(F.lit(percent) * (F.col(n) + F.col(m)) / (100 + percent))


def remaining_pairs(sets: DataFrame, tokens: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Every pair that may reach the threshold and is not yet connected.

    Shingles before a shared one are in one set only, or were counted before. So the places of
    the shared shingles bound what two sets have in common, and late ones need no comparison.
    """
    labelled = (sets.join(found, "node", "left")
                .select("group", "node", F.coalesce("low", "node").alias("label"), "n", "outline"))
    labelled = saved(labelled, "near-duplicate-labels")
    rows = tokens.join(labelled.select("group", "label").distinct(), "group")
    open_tokens = rows.groupBy("token").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y").select("token")
    rows = saved(rows.join(open_tokens, "token", "left_semi"), "near-duplicate-tokens")
    x, y = rows.alias("x"), rows.alias("y")
    needed = shared_by_similar("x.n", "y.n", percent)
    rest = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    groups = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.label") < F.col("y.label")) & (rest >= needed))
              .groupBy(F.col("x.group").alias("g"), F.col("x.label").alias("k"), F.col("y.group").alias("h"), F.col("y.label").alias("l"))
              .agg((F.count("*") + F.min(rest) - 1).alias("most"), F.max(needed).alias("needed"))
              .where("most >= needed").drop("most", "needed"))
    one, two = (labelled.select(F.col("group").alias(g), F.col("label").alias(k), F.struct("node", "n", "outline").alias(name))
                for g, k, name in (("g", "k", "one"), ("h", "l", "two")))
    apart = F.aggregate(F.zip_with("one.outline", "two.outline", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda p, q: p + q)
    return (groups.join(one, ["g", "k"]).join(two, ["h", "l"])
            .where(apart <= F.col("one.n") + F.col("two.n") - 2 * shared_by_similar("one.n", "two.n", percent))
            .select(F.col("one.node").alias("a"), F.col("two.node").alias("b")))


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets share at least ``percent`` of their union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to. A
    text of fewer than ``size`` words is one shingle. Documents without words have no shingle
    and stay alone. Repeated rows each get a row; a null doc_id never names a component
    unless all of it is null.
    """
    counts = shingle_counts(docs, size)
    ranks = np.minimum(np.log2(counts / max(1.0, np.median(counts)) + 1) * 16, 255).astype(np.uint64)
    described = saved(document_sets(docs, size, percent, ranks), "near-duplicates")
    filled = described.where("n > 0")
    distinct = (filled.groupBy("node").agg(F.first("n").alias("n"), F.first("prefix_id").alias("prefix_id"), F.first("outline").alias("outline")))
    groups = filled.groupBy("n", "prefix_id").agg(F.min("node").alias("group"), F.first("prefix").alias("prefix"))
    groups = saved(groups, "near-duplicate-groups")
    sets = saved(distinct.join(groups.drop("prefix"), ["n", "prefix_id"]), "near-duplicate-members")
    tokens = groups.select("group", "n", F.posexplode("prefix").alias("place", "token"))
    links = verified(docs, neighbour_pairs(sets, tokens, percent), size, percent, ranks)
    more = verified(docs, remaining_pairs(sets, tokens, connected(links), percent), size, percent, ranks)
    found = connected(links.unionByName(more))
    labelled = described.join(found, "node", "left").withColumn("low", F.coalesce("low", "node"))
    names = labelled.where("n > 0").groupBy("low").agg(F.min("doc_id").alias("component_id"))
    return (labelled.join(names, "low", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 85 percent of their four-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), size=4, percent=85)
