"""Token files: ids in patched frame-of-reference blocks with an index, written and read by tasks.

A shard holds the documents of one range of ids. Its ids are cut into blocks of
``BLOCK``. A block stores its minimum, the differences from it at a fixed bit width that
fits most of them, and the few larger ones as exceptions (position and full difference).
The footer holds where each block starts, so any span of ids can be read alone.

    ids      block*           each: exceptions, then packed differences
    index    Arrow tables     blocks (byte start, minimum, width, exceptions), documents
    tail     3 unsigned 64-bit numbers: bytes of both tables, number of ids
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.llm.shared import saved, small_batches, table
from plantlens.llm.tokens import TextEncoder, read_definition, tokenizer_file
from plantlens.session import run_folder
from plantlens.workers import ship_by_value

ship_by_value(__name__)

BLOCK = 1024
FITTING = 95
TAIL = "<QQQ"


def pack_blocks(ids: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of ``ids`` as bytes, with each block's minimum, width and number of exceptions.

    The last block may be short; it is filled with its last id, which the reader cuts off.
    """
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    lows = blocks.min(axis=1)
    rest = blocks - lows[:, None]
    usual = np.sort(rest, axis=1)[:, BLOCK * FITTING // 100]
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    large = rest >= (np.uint64(1) << widths.astype(np.uint64))[:, None]
    counts = large.sum(axis=1).astype(np.uint16)
    packed: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        bits = (rest[rows][:, :, None] >> np.arange(width, dtype=np.uint32)) & 1
        for row, data in zip(rows, np.packbits(bits.astype(np.uint8).reshape(len(rows), -1), axis=1)):
            packed[row] = data.tobytes()
    for row in np.flatnonzero(counts):
        at = np.flatnonzero(large[row])
        packed[row] = at.astype("<u2").tobytes() + rest[row, at].astype("<u4").tobytes() + packed[row]
    return packed, lows, widths, counts


def unpack_blocks(data: bytes, starts: np.ndarray, lows: np.ndarray, widths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks; ``starts`` are their byte positions in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    rest = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows, size = np.flatnonzero(widths == width), BLOCK * int(width) // 8
        at = (starts[rows] + 6 * counts[rows].astype(np.int64))[:, None] + np.arange(size)
        bits = np.unpackbits(raw[at], axis=1).reshape(len(rows), BLOCK, int(width))
        for bit in range(int(width)):
            rest[rows] |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
    for row in np.flatnonzero(counts):
        n, start = int(counts[row]), int(starts[row])
        at = np.frombuffer(data, "<u2", n, start)
        rest[row, at] = np.frombuffer(data, "<u4", n, start + 2 * n)
    return (rest + lows[:, None]).reshape(-1)


class ShardWriter:
    """Writes one shard; holds only the ids of unfinished blocks and the index in memory."""

    def __init__(self, file):
        self.file, self.at, self.tokens = file, 0, 0
        self.pending: list[np.ndarray] = []
        self.blocks: list[pa.Table] = []
        self.documents: list[pa.Table] = []

    def add(self, keys: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        self.documents.append(pa.table({"key": keys, "tokens": np.diff(starts)}))
        self.pending.append(ids)
        self.tokens += len(ids)
        if sum(map(len, self.pending)) >= 64 * BLOCK:
            ids = np.concatenate(self.pending)
            full = len(ids) // BLOCK * BLOCK
            self.flush(ids[:full])
            self.pending = [ids[full:]]

    def flush(self, ids: np.ndarray) -> None:
        if len(ids):
            packed, lows, widths, counts = pack_blocks(ids)
            sizes = np.array([len(x) for x in packed])
            self.file.write(b"".join(packed))
            starts = self.at + np.cumsum(sizes) - sizes
            self.blocks.append(pa.table({"start": starts, "low": lows, "width": widths, "exceptions": counts}))
            self.at += int(sizes.sum())

    def close(self) -> None:
        self.flush(np.concatenate(self.pending))
        parts = []
        for tables in (self.blocks, self.documents):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, tables[0].schema) as stream:
                stream.write_table(pa.concat_tables(tables))
            parts.append(sink.getvalue().to_pybytes())
        self.file.write(b"".join(parts) + struct.pack(TAIL, *map(len, parts), self.tokens))


class ShardReader:
    """Reads the index of a shard, then any span of its ids."""

    def __init__(self, file):
        self.file, size, tail = file, file.size(), struct.calcsize(TAIL)
        blocks, documents, self.tokens = struct.unpack(TAIL, file.read_at(tail, size - tail))
        self.end = size - tail - blocks - documents
        self.documents = pa.ipc.open_stream(file.read_at(documents, self.end + blocks)).read_all()
        index = pa.ipc.open_stream(file.read_at(blocks, self.end)).read_all()
        self.starts, self.lows, self.widths, self.counts = (c.to_numpy() for c in index.columns)

    def read(self, start: int, end: int) -> np.ndarray:
        first, last = start // BLOCK, -(-end // BLOCK)
        begin = int(self.starts[first])
        stop = int(self.starts[last]) if last < len(self.starts) else self.end
        data = self.file.read_at(stop - begin, begin)
        own = slice(first, last)
        ids = unpack_blocks(data, self.starts[own] - begin, self.lows[own], self.widths[own], self.counts[own])
        return ids[start - first * BLOCK:end - first * BLOCK]


def write_token_files(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write its ids in ascending doc_id order, one shard a task.

    Each text is followed by the end id; a null text is empty; a null doc_id comes first,
    and rows that share a doc_id stay separate, in the order of their texts. Returns the
    manifest: path, shard, tokens and the shard's first position among all ids. A task that
    runs twice writes two files, of which the manifest names the one that counts.
    """
    spark = docs.sparkSession
    folder, definition = f"{run_folder(spark, 'token-files')}/shards", read_definition(tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, shard = TextEncoder(definition), None, TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{shard:06d}-{uuid.uuid4().hex}.ids"
        for batch in small_batches(batches, "text"):
            if writer is None:
                store.create_dir(root, recursive=True)
                writer = ShardWriter(store.open_output_stream(path))
            writer.add(batch.column("doc_id"), *encoder.encode(batch.column("text").to_pylist()))
        if writer:
            writer.close()
            writer.file.close()
            yield pa.RecordBatch.from_pydict({"name": [path.rpartition("/")[2]], "shard": [shard], "tokens": [writer.tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = saved(ordered.mapInArrow(write, "name string, shard long, tokens long"), "token-files")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(F.concat(F.lit(folder + "/"), "name").alias("path"), "shard", "tokens",
                        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(manifest: DataFrame, key_type: str = "long") -> DataFrame:
    """Read shards back: per document its key, first position, number of ids and their checksum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file:
                shard = ShardReader(file)
                ends = np.cumsum(shard.documents["tokens"].to_numpy())
                starts = ends - shard.documents["tokens"].to_numpy()
                group, first = starts // (1 << 20), 0
                for last in [*(np.flatnonzero(np.diff(group)) + 1), len(ends)]:
                    base = int(starts[first])
                    ids = shard.read(base, int(ends[last - 1])).astype("<u4")
                    sums = [zlib.crc32(ids[a - base:b - base]) for a, b in zip(starts[first:last], ends[first:last])]
                    yield pa.RecordBatch.from_arrays([
                        shard.documents["key"].slice(first, last - first).combine_chunks(), pa.array(starts[first:last] + row["start"]),
                        pa.array(ends[first:last] - starts[first:last]), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
                    first = last

    shards = max(1, manifest.count())
    return manifest.repartition(shards).mapInArrow(read, f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and describe each document from the files."""
    docs = table(spark, data_dir, "documents")
    return read_token_files(write_token_files(docs, tokenizer_file()), docs.schema["doc_id"].dataType.simpleString())
