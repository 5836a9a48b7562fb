"""Shared beginnings of conversations as a trie, built in logarithmically many steps.

The recursion is that of a van Emde Boas tree. All sequences are cut at half depth; the cut
prefixes get names, under which the rest of the sequences hangs as a forest of lower tries;
the upper trie and the lower forests are treated alike until each holds single turns. All
pieces of one size are done in one pass. Totals then take the same way back: those of lower
tries are grafted onto the upper nodes that lead to them, at doubling sizes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.llm.shared import saved
from plantlens.workers import ship_by_value

ship_by_value(__name__)

ROOT = ""
#: Ids of so many neighbouring numbers are joined at a time before a digest is taken.
ID_BLOCK = 1 << 16


def numbered_turns(turns: DataFrame) -> DataFrame:
    """One row per turn with its place from 0, a digest of role and text, and whether it is the last."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (turns.where("conv_id is not null")
            .select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .select("conv_id", (F.row_number().over(order) - 1).alias("place"), F.lead(F.lit(False), 1, True).over(order).alias("last"),
                    F.octet_length("text").cast("long").alias("bytes"), F.md5(F.concat_ws("\n", F.length("role"), "role", "text")).alias("turn")))


def half(size: int) -> Column:
    """Whether a place lies in the first half of its piece of ``size`` places."""
    return F.col("place") % size < size // 2


def named_prefixes(rows: DataFrame, size: int) -> DataFrame:
    """Name the prefix that ends at each turn (name), equal for equal prefixes.

    ``above`` is the name of the prefix on which a row's piece hangs. Each pass halves the
    pieces: what the first half holds, in its order, names the prefix for the second half.
    """
    rows = rows.withColumn("above", F.lit(ROOT))
    while size > 1:
        piece = Window.partitionBy("conv_id", F.floor(F.col("place") / size))
        for name, key in (("x", F.xxhash64("place", "turn")), ("y", F.xxhash64("turn", "place"))):
            rows = rows.withColumn(name, F.bit_xor(F.when(half(size), key)).over(piece))
        rows = rows.withColumn("above", F.when(half(size), F.col("above")).otherwise(F.md5(F.concat_ws("|", "above", "x", "y")))).drop("x", "y")
        size //= 2
    return rows.withColumn("name", F.md5(F.concat_ws("|", "above", "turn"))).drop("above", "turn")


def with_subtree_totals(nodes: DataFrame, rows: DataFrame, size: int, measures: list[str]) -> DataFrame:
    """Add up ``measures`` over all nodes below each node, itself included."""
    way = rows.select("conv_id", "place", "name")
    reach = 2
    while reach <= size:
        piece = F.floor(F.col("place") / reach)
        lower = nodes.where(F.col("place") % reach == reach // 2).select("conv_id", piece.alias("piece"), *measures)
        upper = way.where(half(reach)).select("conv_id", piece.alias("piece"), "name")
        grafts = lower.join(upper, ["conv_id", "piece"]).groupBy("name").agg(*(F.sum(x).alias(f"more_{x}") for x in measures))
        nodes = nodes.join(grafts, "name", "left").withColumns({x: F.col(x) + F.coalesce(f"more_{x}", F.lit(0)) for x in measures})
        nodes = saved(nodes.drop(*(f"more_{x}" for x in measures)), "trie-totals")
        reach *= 2
    return nodes


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_id of each name, however many there are: name, ends_sha256."""
    pieces = (ends.groupBy("name", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for at, ids in zip(batch.column("name").to_pylist(), batch.column("ids")):
                if at == name:
                    state.update(b",")
                else:
                    done.append((name, state.hexdigest()))
                    name, state = at, hashlib.sha256()
                state.update(ids.as_buffer())
            yield rows(done)
        yield rows([(name, state.hexdigest())])

    def rows(found: list[tuple[str | None, str]]) -> pa.RecordBatch:
        found = [x for x in found if x[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["name", "ends_sha256"])

    return (pieces.repartition("name").sortWithinPartitions("name", "block")
            .mapInArrow(digest, "name string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``members`` lists the conv_id of all conversations, those without a turn too. Turns are
    ordered by ``turn``, null first, equal ones by role and text; a null role or text counts
    as empty. Rows without a conv_id belong to no conversation. Without members there is no
    row, not even the root.

    Returns conv_id (the smallest one that begins so), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (bytes of turns that need not be stored again, over
    the subtree) and ends_sha256 (of the ids that end here).
    """
    members = members.select("conv_id").where("conv_id is not null").distinct()
    rows = saved(numbered_turns(turns), "trie-turns")
    longest = rows.agg(F.max("place")).first()[0]
    size = 1 << (longest or 0).bit_length()
    rows = named_prefixes(rows, size)
    before = F.lag("name", 1, ROOT).over(Window.partitionBy("conv_id").orderBy("place"))
    rows = saved(rows.withColumn("parent", before), "trie-prefixes")

    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = rows.groupBy("name", "parent", "place", "bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = saved(nodes.unionByName(root.select(F.lit(ROOT).alias("name"), F.lit(None).cast("string").alias("parent"), F.lit(-1).alias("place"),
                                                F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs")), "trie-nodes")
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "name")
    counted = (nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
               .withColumns({"n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"),
                             "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}))
    measures = ["n_leaves", "saved_tokens"]
    below = with_subtree_totals(saved(counted.where("place >= 0"), "trie-totals"), rows, size, measures)
    top = below.where("place = 0").agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in measures)).first()
    whole = counted.where("place < 0").withColumns({x: F.col(x) + F.lit(top[x]) for x in measures}).select(*below.columns)

    turnless = members.join(rows.select("conv_id"), "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("name"))
    ends = id_digests(rows.where("last").select("conv_id", "name").unionByName(turnless))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (below.unionByName(whole).join(ends, "name", "left").join(parents, "parent", "left")
            .select("conv_id", (F.col("place") + 1).cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", *measures,
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
