"""Best-fit packing of tokenised documents into training sequences of a fixed length.

The plan is made over the histogram of piece lengths, never over documents: at most
``length`` counts reach the driver. Documents then take the planned places by joining on
their rank within their length. Ranks come from counts per written partition, so that a
length which very many documents share is not sorted in one task.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.llm.shared import saved, small_batches, table
from plantlens.llm.tokens import TextEncoder, read_definition, tokenizer_file
from plantlens.workers import ship_by_value

ship_by_value(__name__)

SEQUENCE_LENGTH = 2048
PLACES = "length long, first_rank long, end_rank long, each long, first_sequence long, base long"


def plan_places(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram {length: number of pieces}.

    Sequences that hold the same are kept as ranges of ids under the room they have left.
    Pieces of one length, longest first, go to the tightest range that takes them. Each
    returned place covers the ranks [first_rank, end_rank) of a length: ``each`` pieces side
    by side from offset ``base`` in every sequence from ``first_sequence`` on. The number of
    places depends on ``size``, not on the number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    places, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r, ranges in room.items() if r >= length and ranges), default=None)
            if free is None:
                free, wanted = size, -(-left // (size // length))
                room[size].append((sequences, wanted))
                sequences += wanted
            first, n = room[free].pop()
            each = min(free // length, left)
            used = min(n, left // each)
            if used < n:
                room[free].append((first + used, n - used))
            room[free - each * length].append((first, used))
            places.append((length, rank, rank + used * each, each, first, size - free))
            rank, left = rank + used * each, left - used * each
    return places


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut only what is longer than ``size``; the first piece is the short one.

    ``part`` and ``nth`` number the pieces of each length within a task.
    """
    definition = read_definition(tokenizer_path)
    key = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = TextEncoder(definition), TaskContext.get().partitionId(), Counter()
        for batch in small_batches(batches, "text"):
            ids, starts = encoder.encode(batch.column("text").to_pylist())
            ids, rows = ids.astype("<u4"), []
            for row, (start, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                edges = [start, *range(start + ((end - start) % size or size), end + 1, size)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((row, piece, a - start, b - a, zlib.crc32(ids[a:b]), part, seen[b - a]))
                    seen[b - a] += 1
            row, *columns = (pa.array(column) for column in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), columns[0].cast("int32"), *columns[1:]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long, part long, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every piece of every document (doc_id, text) in a sequence of at most ``size`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. A null or empty
    text is one piece that holds only the end id. Repeated rows are packed as often as they
    occur. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = saved(token_pieces(docs, tokenizer_path, size), "packing")
    counted = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    histogram = {row["length"]: row["n"] for row in counted.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(plan_places(histogram, size), PLACES)
    ranked = pieces.join(ranks, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(places), "length")
            .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.expr("(rank - first_rank) div each")).alias("sequence_id"),
                    (F.col("base") + nth % F.col("each") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file())
