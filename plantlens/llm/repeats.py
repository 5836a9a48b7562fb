"""Removal of long repeated passages, exact to the byte, over a sparse suffix array.

A passage is any string of ``length`` bytes that starts at two places. Every such string
holds an anchor, the place of the smallest hash of ``gram`` bytes, and equal strings have
the same one. So only suffixes that start at anchors whose ``gram`` bytes occur again are
sorted, together with the reversed texts before them. In both orders equal truncations are
neighbours; a string occurs twice where the part before and the part after its anchor both
agree with those of another place. Places with the same surroundings are compared once.

Passages can also be given by their number of words. Then each word is replaced by ``WORD``
bytes of its hash, and strings of so many of these are looked for in the same way. Texts
with hardly any white space are searched by their bytes as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.shared import passes, saved, sieve, small_batches, table
from plantlens.llm.suffixes import deep_shallow_sort
from plantlens.llm.words import BASE, Words, mixed, powers, text_bytes
from plantlens.workers import ship_by_value

ship_by_value(__name__)

LENGTH = 400
GRAM = 100
WORD = 4
PLACE_BITS = 28
SIEVE = 22
BATCH = 1 << 20


def sums_of_bytes(raw: np.ndarray) -> np.ndarray:
    """Up to every position: the sum of a random number per byte times a power of its place."""
    letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[raw] * powers(BASE, len(raw)), dtype=np.uint64)])


def gram_hashes(raw: np.ndarray, gram: int) -> np.ndarray:
    """The hash of the ``gram`` bytes from every position on."""
    total = sums_of_bytes(raw)
    return mixed((total[gram:] - total[:-gram]) * powers(pow(BASE, -1, 1 << 64), len(raw) - gram + 1))


def coded(texts: pa.Array) -> pa.Array:
    """Each text as ``WORD`` bytes per word, equal for equal words in any case."""
    words = Words(texts)
    data = (words.hash >> np.uint64(64 - 8 * WORD)).astype("<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(words.first.astype(np.int64) * WORD), pa.py_buffer(data)])


def anchors(raw: np.ndarray, offsets: np.ndarray, length: int, gram: int, step: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text row, place and hash of the anchors of all strings of ``length`` bytes within one text, at multiples of ``step``."""
    if len(raw) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = gram_hashes(raw, gram)[::step]
    offsets, length, gram = offsets // step, length // step, gram // step
    mask = np.uint64((1 << PLACE_BITS) - 1)
    least, span = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * span <= length - gram + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = length - gram + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:])
    places = []
    for row in np.flatnonzero(np.diff(offsets) >= length):
        found = least[offsets[row]:offsets[row + 1] - length + 1]
        found = (found[np.concatenate([[True], found[1:] != found[:-1]])] & mask).astype(np.int64)
        found = np.unique(found)
        places.append((np.full(len(found), row), found))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows, at = map(np.concatenate, zip(*places))
    return rows, at * step, hashes[at]


def digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def anchor_hashes(docs: DataFrame, length: int, gram: int, step: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH):
            texts = batch.column("text") if step == 1 else coded(batch.column("text"))
            hashes = anchors(*text_bytes(texts), length, gram, step)[2]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["anchor"])

    return docs.select("text").mapInArrow(scan, "anchor long")


def surroundings(docs: DataFrame, found: np.ndarray, length: int, gram: int, step: int) -> DataFrame:
    """Every anchor that may occur again: its text, its place, and the bytes around it.

    A task writes equal surroundings out only once; later rows name them by ``context``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written: set[bytes] = set()
        for batch in small_batches(batches, "text", BATCH):
            raw, offsets = text_bytes(batch.column("text") if step == 1 else coded(batch.column("text")))
            row, at, hashes = anchors(raw, offsets, length, gram, step)
            kept = passes(found, hashes)
            data, texts, rows = raw.tobytes(), {}, []
            for i, place, anchor in zip(row[kept].tolist(), at[kept].tolist(), hashes[kept].view(np.int64).tolist()):
                start, end = int(offsets[i]), int(offsets[i + 1])
                if i not in texts:
                    texts[i] = digest(data[start:end])
                before, after = data[max(start, place - length + gram):place][::-1], data[place:min(end, place + length)]
                name = digest(len(before).to_bytes(2) + before + after)
                new = name not in written
                written.add(name)
                rows.append((texts[i], place - start, anchor, name, before if new else None, after if new else None))
            if rows:
                types = [pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                                 ["text_id", "place", "anchor", "context", "before", "after"])

    return docs.select("text").mapInArrow(
        scan, "text_id binary, place long, anchor long, context binary, before binary, after binary")


def classes(order: np.ndarray, shared: np.ndarray, size: int) -> np.ndarray:
    """Numbers that are equal for strings with the same first ``size`` bytes."""
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(shared < size)
    return out


def covered(anchor: np.ndarray, before: list[bytes], after: list[bytes], counts: np.ndarray, length: int, gram: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach before and after each anchor (0, 0: none does)."""
    left, right = np.zeros(len(anchor), np.int64), np.zeros(len(anchor), np.int64)
    sizes = np.array([[len(x), len(y)] for x, y in zip(before, after)], np.int64)
    twice = (counts > 1) & (sizes.sum(axis=1) >= length)
    left[twice], right[twice] = sizes[twice].T
    sorted_before = deep_shallow_sort(anchor, before)
    sorted_after = deep_shallow_sort(anchor, [x[gram:] for x in after])
    longest = []
    for order, shared in (sorted_before, sorted_after):
        most = np.empty(len(order), np.int64)
        most[order] = np.maximum(shared, np.append(shared[1:], -1))
        longest.append(most)
    able = np.flatnonzero((longest[0] >= 0) & (longest[0] + longest[1] >= length - gram))
    for reach in range(0, length - gram + 1, step) if len(able) else ():
        pair = (classes(*sorted_before, reach)[able] << 32) | classes(*sorted_after, length - gram - reach)[able]
        order = np.argsort(pair)
        same = pair[order][1:] == pair[order][:-1]
        again = able[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        left[again] = np.maximum(left[again], reach)
        right[again] = np.maximum(right[again], length - reach)
    return left, right


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Cut sorted batches into tables of about ``rows`` rows that never part equal values of ``column``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= rows:
            joined = pa.Table.from_batches(held)
            values = joined[column].to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield joined.slice(0, cut)
                held = joined.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def repeated_reach(places: DataFrame, length: int, gram: int, step: int) -> DataFrame:
    """Per context with a repeated string: how far such strings reach around the anchor."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "anchor", 20_000):
            left, right = covered(rows["anchor"].to_numpy(), rows["before"].to_pylist(), rows["after"].to_pylist(), rows["n"].to_numpy(), length, gram, step)
            hit = pa.array(right > 0)
            yield from pa.table({"context": rows["context"], "left": left, "right": right}).filter(hit).to_batches()

    contexts = places.groupBy("context").agg(F.first("anchor").alias("anchor"), F.max("before").alias("before"),
                                             F.max("after").alias("after"), F.count("*").alias("n"))
    return (contexts.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(reach, "context binary, left long, right long"))


def repeated_spans(docs: DataFrame, length: int, gram: int, step: int = 1) -> DataFrame:
    """Per text (text_id): where strings of ``length`` bytes lie that also start elsewhere, sorted by start.

    With a ``step`` of ``WORD``, places and lengths are those of coded texts.
    """
    again = anchor_hashes(docs, length, gram, step).groupBy("anchor").count().where("count > 1")
    places = saved(surroundings(docs, sieve(again, "anchor", SIEVE), length, gram, step), "repeated-places")
    reach = saved(repeated_reach(places, length, gram, step), "repeated-reach")
    return (places.select("text_id", "place", "context").join(reach, "context")
            .select("text_id", F.struct((F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("end")).alias("span"))
            .groupBy("text_id").agg(F.sort_array(F.collect_set("span")).alias("spans")))


def named_texts(docs: DataFrame, step: int) -> DataFrame:
    """The bytes of each text (null: none) and the digests by which spans are found: doc_id, bytes, text_id, coded_id."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"")
            ids = pa.array([digest(x.as_buffer()) for x in texts], pa.binary())
            by_words = ids if step == 1 else pa.array([digest(x.as_buffer()) for x in coded(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, ids, by_words], ["doc_id", "bytes", "text_id", "coded_id"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(name, f"doc_id {key}, bytes binary, text_id binary, coded_id binary")


def with_few_words(docs: DataFrame, words: int) -> DataFrame:
    """Texts in which fewer than ``words`` neighbouring words take ``LENGTH`` bytes somewhere."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH):
            found = Words(batch.column("text"))
            last = np.minimum(np.arange(len(found.start)) + words - 2, found.first[found.text + 1] - 1)
            wide = found.text[found.end[last] - found.start >= LENGTH]
            yield batch.take(pa.array(np.unique(wide)))

    texts = docs.select("text")
    return texts.mapInArrow(choose, texts.schema)


def remove_repeats(docs: DataFrame, words: int | None = None) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every byte inside a string of ``LENGTH`` bytes that also starts elsewhere.

    With ``words``, passages of so many words go instead, whatever their case and white space,
    and strings of ``LENGTH`` bytes only where these hold under a third as many words.
    All copies go, the first one too, and places in the same text count. Returns doc_id, the
    kept bytes, n_bytes, n_removed and n_spans. A null text is empty. Repeated rows are copies
    of each other. What is kept may end inside a character, as passages are strings of bytes.
    """
    if words:
        named = named_texts(docs, WORD).join(
            repeated_spans(docs, words * WORD, words // 3 * WORD, WORD).select(F.col("text_id").alias("coded_id"), F.col("spans").alias("word_spans")), "coded_id", "left")
        spans = saved(repeated_spans(with_few_words(docs, words // 3), LENGTH, GRAM), "repeated-unspaced")
    else:
        named = named_texts(docs, 1).withColumn("word_spans", F.lit(None).cast("array<struct<start: long, end: long>>"))
        spans = repeated_spans(docs, LENGTH, GRAM)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "bytes"):
            rows = []
            for text, spans, by_words in zip(*(batch.column(c).to_pylist() for c in ("bytes", "spans", "word_spans"))):
                places = [(span["start"], span["end"]) for span in spans or ()]
                if by_words:
                    found = Words(pa.array([text], pa.binary()))
                    places += [(int(found.start[x["start"] // WORD]), int(found.end[x["end"] // WORD - 1])) for x in by_words]
                    places.sort()
                kept, at, runs = [], 0, 0
                for start, end in places:
                    if start > at or not runs:
                        kept.append(text[at:start])
                        runs += 1
                    at = max(at, end)
                kept.append(text[at:])
                whole = b"".join(kept)
                rows.append((whole, len(text), len(text) - len(whole), runs))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.binary(), pa.int64(), pa.int64(), pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return (named.join(spans, "text_id", "left").select("doc_id", "bytes", "spans", "word_spans")
            .mapInArrow(cut, f"doc_id {key}, kept binary, n_bytes long, n_removed long, n_spans long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents: what was removed, and a digest of what is kept."""
    return (remove_repeats(table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
