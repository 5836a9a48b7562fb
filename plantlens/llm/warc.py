"""Web archives: WARC files with revisit records, and one index over all of them.

Each task writes an archive and an index run that is sorted by URL key and time. The runs
are then merged: Spark deals them out by key range, and in each range a loser tree merges
the sorted parts, so captures of a URL stand together in time order across all archives.
Records are read back through the merged index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.shared import saved, small_batches, table
from plantlens.session import run_folder
from plantlens.workers import ship_by_value

ship_by_value(__name__)

INDEX = "url_key string, captured_at timestamp, run long, nth long, archive string, offset long, length long"
RUN_ROWS = 100_000


def url_key(url: str | None) -> str:
    """The sort key of a URL: host names from the top level down, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record_bytes(page: dict, payload: bytes) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header but not the payload."""
    revisit = page["refers_to"] is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    uri = "".join((page["url"] or "").split())
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {page['captured_at'].strftime('%Y-%m-%dT%H:%M:%SZ')}", *([f"WARC-Target-URI: {uri}"] if uri else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
           "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> dict:
    """A record's type, page ids, payload digest, payload length and payload (None for a revisit)."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    refers = fields.get("WARC-Refers-To")
    return {"page_id": fields["WARC-Record-ID"][10:-1], "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2], "payload_bytes": int(http_fields["Content-Length"]),
            "refers_to": refers and refers[10:-1], "payload": None if refers else payload}


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with an equal payload, null for that page itself.

    Only payloads that occur more than once are joined back, by their digest.
    """
    pages = pages.withColumn("_digest", F.sha1(F.coalesce("html", F.lit(""))))
    first = (pages.groupBy("_digest").agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").select("_digest", "_first"))
    return (pages.join(first, "_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("_first"), F.col("_first"))).drop("_digest", "_first"))


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html, captured_at) to WARC files; returns their sorted index runs.

    A null html is an empty payload and a null url has an empty key. A repeated page_id with an
    equal payload is written as a response each time. An archive counts only if its task's index
    rows were kept, so a task may run again.
    """
    folder = f"{run_folder(pages.sparkSession, 'archives')}/warc"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, file, at, runs, rows = TaskContext.get().partitionId(), None, 0, 0, []
        name = f"{part:06d}-{uuid.uuid4().hex}.warc.gz"

        def run() -> pa.RecordBatch:
            rows.sort(key=lambda row: (row[0], row[1], row[2]))
            keys, times, offsets, sizes = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(times, pa.timestamp("us", "UTC")), pa.array([part << 20 | runs] * len(rows)),
                 pa.array(range(len(rows))), pa.array([f"{folder}/{name}"] * len(rows)), pa.array(offsets), pa.array(sizes)],
                ["url_key", "captured_at", "run", "nth", "archive", "offset", "length"])

        for batch in small_batches(batches, "html"):
            if file is None:
                store.create_dir(root, recursive=True)
                file = store.open_output_stream(f"{root}/{name}", compression=None)
            for page in batch.to_pylist():
                data = record_bytes(page, (page["html"] or "").encode())
                file.write(data)
                rows.append((url_key(page["url"]), page["captured_at"], at, len(data)))
                at += len(data)
            if len(rows) >= RUN_ROWS:
                yield run()
                runs, rows = runs + 1, []
        if file:
            file.close()
        if rows:
            yield run()

    marked = mark_revisits(pages.select("page_id", "url", "html", "captured_at"))
    return saved(marked.mapInArrow(write, INDEX), "archive-runs")


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, so the next smallest takes log k steps."""

    def __init__(self, lists: list[list]):
        self.iterators = [iter(x) for x in lists]
        self.heads = [next(x, None) for x in self.iterators]
        self.losers = [-1] * len(lists)
        for source in range(len(lists)):
            self.play(source)

    def play(self, winner: int) -> None:
        node = (winner + len(self.heads)) // 2
        while node:
            if self.losers[node] == -1:
                self.losers[node] = winner
                return
            if self.before(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and self.heads[a] is not None
        return self.heads[a] < self.heads[b]

    def __iter__(self) -> Iterator:
        while self.heads and self.heads[self.losers[0]] is not None:
            source = self.losers[0]
            yield self.heads[source]
            self.heads[source] = next(self.iterators[source], None)
            self.play(source)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge sorted index runs into one index in the order of URL key and time.

    Partitions follow one another in key order; a key with very many captures is split by time.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if not rows.num_rows:
            return
        keys, times = rows["url_key"].to_pylist(), rows["captured_at"].cast("int64").to_pylist()
        parts: dict[int, list] = {}
        for row, (key, time, run, nth) in enumerate(zip(keys, times, rows["run"].to_pylist(), rows["nth"].to_pylist())):
            parts.setdefault(run, []).append((key, time, run, nth, row))
        order = pa.array(entry[-1] for entry in LoserTree(list(parts.values())))
        yield from rows.take(order).combine_chunks().to_batches(10_000)

    def nonempty(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from merge(iter([first, *batches]))

    dealt = runs.repartitionByRange("url_key", "captured_at", "run", "nth").sortWithinPartitions("run", "nth")
    return saved(dealt.mapInArrow(nonempty, INDEX), "archive-index")


def read_archives(index: DataFrame, key_type: str = "long") -> DataFrame:
    """Read every record that the index names: page_id, payload_bytes, payload_digest, record_type, refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["archive"] != name:
                    name = entry["archive"]
                    store, path = fs.FileSystem.from_uri(name)
                    file = store.open_input_file(path)
                rows.append(parse_record(file.read_at(entry["length"], entry["offset"])))
            columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in rows], t) for c, t in zip(columns, types)], columns)

    # The index is small beside the archives it names, so its size must not set the number of tasks.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_archive = index.select("archive", "offset", "length").repartition(tasks, "archive").sortWithinPartitions("archive", "offset")
    schema = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return (by_archive.mapInArrow(read, schema)
            .withColumns({c: F.expr(f"try_cast({c} AS {key_type})") for c in ("page_id", "refers_to")}))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, merge the index and describe every page from its record.

    The table holds no capture times, so pages count as captured one second apart by page_id.
    """
    pages = table(spark, data_dir, "pages")
    captured = pages.withColumn("captured_at", F.timestamp_seconds(F.lit(1_704_067_200) + F.coalesce("page_id", F.lit(0))))
    return read_archives(merge_runs(write_archives(captured)), pages.schema["page_id"].dataType.simpleString())
