"""Benchmark decontamination: which documents hold passages of benchmark items.

A passage is a window of ``WINDOW`` consecutive item words; a shorter item is one window.
Winnowing finds candidates: of the ``GRAM``-word hashes inside each window only the
smallest is kept, so equal windows always keep an equal hash. Kept hashes of items and
documents are joined, and the hits are then extended: every word of a candidate document
that lies in any window of a candidate item is marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.shared import lists, passes, saved, sieve, small_batches, table
from plantlens.llm.words import ASCII_PUNCTUATION, Words, mixed, run_hashes
from plantlens.workers import ship_by_value

ship_by_value(__name__)

WINDOW = 10
GRAM = 5


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text row and the smallest ``GRAM``-word hash of every window, without direct repeats."""
    first, _ = words.runs(WINDOW)
    if not len(first):
        return first, np.zeros(0, np.uint64)
    grams = run_hashes(words.hash, GRAM)
    least = np.minimum.reduce([grams[first + i] for i in range(WINDOW - GRAM + 1)])
    row = words.text[first]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1])])
    return row[new], least[new]


def short_prints(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text row and hash of every run of ``size`` words, apart from the hashes of other sizes."""
    first, hashes = words.runs(size)
    return words.text[first], mixed(hashes + np.uint64(size))


def item_prints(items: DataFrame) -> DataFrame:
    """Per item: its hashes to look for, and its number of words if it is shorter than a window."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = Words(batch.column("text"), ASCII_PUNCTUATION)
            counts = np.diff(words.first)
            found = [(*fingerprints(words), 0)]
            for size in range(1, WINDOW):
                row, hashes = short_prints(words, size)
                found.append((row[counts[row] == size], hashes[counts[row] == size], size))
            for row, hashes, size in found:
                if len(row):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("item_id").take(pa.array(row)), batch.column("text").take(pa.array(row)),
                         pa.array(hashes.view(np.int64)), pa.array(np.full(len(row), size, np.int32))],
                        ["item_id", "item", "print", "short"])

    key = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(prints, f"item_id {key}, item string, print long, short int")


def candidates(docs: DataFrame, found: np.ndarray, sizes: list[int]) -> DataFrame:
    """Every document with its number of words; those with hashes that may be an item's keep these and their text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_number = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches, "text"):
            words = Words(batch.column("text"), ASCII_PUNCTUATION)
            pairs = [fingerprints(words), *(short_prints(words, size) for size in sizes)]
            row, hashes = (np.concatenate(x) for x in zip(*pairs))
            kept = passes(found, hashes)
            both = np.unique(np.rec.fromarrays([row[kept], hashes[kept]], names="row,hash"))
            counts = np.bincount(both["row"], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(batch.num_rows) + row_number), batch.column("doc_id"), pa.array(np.diff(words.first)),
                 lists(np.ascontiguousarray(both["hash"]), np.concatenate([[0], np.cumsum(counts)])),
                 batch.column("text").take(pa.array(np.arange(batch.num_rows), mask=counts == 0))],
                ["row", "doc_id", "n_words", "prints", "text"])
            row_number += batch.num_rows

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"row long, doc_id {key}, n_words long, prints array<long>, text string")


class ItemWindows(dict):
    """The window hashes of an item's text, worked out when first asked for."""

    def __missing__(self, text: str) -> tuple[int, np.ndarray]:
        words = Words(pa.array([text]), ASCII_PUNCTUATION)
        size = min(WINDOW, len(words.hash))
        self[text] = size, np.unique(words.runs(size)[1])
        return self[text]


def extend_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the words of each document that lie in windows of its candidate items."""
    windows = ItemWindows()
    for batch in small_batches(batches, "text"):
        words, hits, names = Words(batch.column("text"), ASCII_PUNCTUATION), [], []
        for row, items in enumerate(batch.column("items").to_pylist()):
            start, end = words.first[row], words.first[row + 1]
            marks, present, runs = np.zeros(end - start + 1, np.int64), set(), {}
            for item in items or ():
                size, wanted = windows[item["item"]]
                if size > end - start:
                    continue
                if size not in runs:
                    runs[size] = run_hashes(words.hash[start:end], size)
                at = np.flatnonzero(np.isin(runs[size], wanted))
                if len(at):
                    np.add.at(marks, at, 1)
                    np.add.at(marks, at + size, -1)
                    present.add(item["item_id"])
            hits.append(int((np.cumsum(marks) > 0).sum()))
            names.append(sorted(str(x) for x in present if x is not None))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(hits, pa.int64()), pa.array(names, pa.list_(pa.string()))],
            ["doc_id", "n_words", "n_hit", "items"])


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_hit (words inside item windows) and the items found.

    ``items`` has item_id and text. Null texts have no words. Items that repeat an id count
    once; an item without an id marks words but is not listed. Repeated documents each get a
    row. An empty ``items`` leaves every document clean.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    prints = saved(item_prints(items).distinct(), "decontamination-items")
    sizes = sorted(row["short"] for row in prints.where("short > 0").select("short").distinct().collect())
    scanned = saved(candidates(docs, sieve(prints, "print"), sizes), "decontamination")
    pairs = (scanned.select("row", F.explode("prints").alias("print")).join(prints, "print")
             .groupBy("row").agg(F.collect_set(F.struct("item_id", "item")).alias("items")))
    return (scanned.select("row", "doc_id", "n_words", "text").join(pairs, "row", "left")
            .mapInArrow(extend_hits, f"doc_id {key}, n_words long, n_hit long, items array<string>"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items in all documents, with a digest of the items found in each."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
