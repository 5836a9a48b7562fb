"""Text probabilities by online logistic context mixing.

A text is predicted bit by bit from its first byte to its last. For every bit, the one to
six bytes before it, across word boundaries, each predict from the counts of the training
texts, and so do the last places in the text itself that followed the same bytes. The
predictions are added in the logistic domain. Their first weights are learned for each gate
(the longest context seen in training) and then adjusted in each text as it goes.

Whole words also have their frequency in training texts of one kind (a language, say) and in
the text so far. How much of a word's probability comes from its bits and how much from
these is learned from the text as well.

A text is its words in lower case, each followed by a space, and a line end: the same events
that word frequencies price. Every word of every training document is counted, in a table
spread over the cluster. Only the counts of bit contexts have a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.shared import PIECES, in_pieces, saved, small_batches, summed, table
from plantlens.llm.words import BASE, Words, mixed
from plantlens.workers import ship_by_value

ship_by_value(__name__)

ORDERS = (1, 2, 3, 4, 6)
GATES = len(ORDERS) + 1
SLOT_BITS = 22
#: Contexts in bytes whose last place in the same text predicts what follows.
MATCHES = (4, 6)
MATCH_WEIGHT = 0.2
RATE = 0.002
FITS = 4
#: Weights are adjusted after so many bytes of a text.
STEP = 8
WORD_END, TEXT_END = b" ", b"\n"
#: Shares of a text's own words among its next ones; a text's probability is the mean over them.
REPEATING = (0.0, 0.1, 0.3)
#: Shares of the bit predictions in a word's probability, besides all of it; the mean is taken over them, too.
BY_BITS = (0.1, 0.5)
#: Kinds with frequencies of their own; training texts of all other kinds share one more.
KINDS = 7
OF_CORPUS = 0.1
CHUNK = 12 << 20
PART = 4 << 20


@dataclass
class Mixer:
    counts: Broadcast
    weights: np.ndarray


def byte_stream(spellings: list[bytes], tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``tokens`` (numbers of spellings) in a row, and the length of each."""
    sizes = np.array([len(x) for x in spellings], np.int64)
    own = sizes[tokens]
    at = np.arange(own.sum()) + np.repeat((np.cumsum(sizes) - sizes)[tokens] - (np.cumsum(own) - own), own)
    return np.frombuffer(b"".join(spellings), np.uint8)[at], own


def grams_of(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte (lowest) with the ones before it in its text; ``starts`` ends with the length of ``raw``."""
    place = np.arange(len(raw)) - np.repeat(starts[:-1], np.diff(starts))
    grams = raw.astype(np.uint64)
    for back in range(1, max(ORDERS) + 1):
        grams[back:] |= np.where(place[back:] >= back, raw[:-back], 0).astype(np.uint64) << np.uint64(8 * back)
    return grams


def bits_of(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slots (gram, bit, order) and the bits of each gram's last byte."""
    depth = np.arange(8, dtype=np.uint64)
    last = (grams & np.uint64(255))[:, None]
    nodes = (np.uint64(1) << depth | last >> (np.uint64(8) - depth)) * np.uint64(BASE)
    contexts = np.stack([mixed((grams >> np.uint64(8) & np.uint64((1 << 8 * order) - 1)) + np.uint64(order << 56)) for order in ORDERS], axis=1)
    slots = mixed(contexts[:, None, :] + nodes[:, :, None]) >> np.uint64(64 - SLOT_BITS)
    return slots.astype(np.int64), (last >> (np.uint64(7) - depth) & np.uint64(1)).astype(np.int64)


def opinions(counts: np.ndarray, grams: np.ndarray, counted: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each context's log odds for a one, the gate of each bit, and the bits.

    Grams that were ``counted`` are taken out once first, so that each is predicted from the others.
    """
    slots, bits = bits_of(grams)
    zeros, ones = counts[2 * slots], counts[2 * slots + 1]
    if counted:
        zeros, ones = np.maximum(zeros - (1 - bits)[:, :, None], 0), np.maximum(ones - bits[:, :, None], 0)
    return np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2))), (zeros + ones > 0).sum(axis=2), bits


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each gram occurs in the texts of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", PART):
            words = Words(batch.column("text"))
            sizes = np.diff(words.first)
            ends = np.cumsum(sizes + 1) - 1
            start, length = np.zeros(len(words.start) + len(ends), np.int64), np.zeros(len(words.start) + len(ends), np.int64)
            inner = np.ones(len(start), bool)
            inner[ends] = False
            start[inner], length[inner] = words.start, words.end - words.start
            before = np.cumsum(length + 1) - length - 1
            raw = np.full(int((length + 1).sum()), WORD_END[0], np.uint8)
            at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            raw[at + np.repeat(before, length)] = words.raw[at + np.repeat(start, length)]
            raw[before[ends]] = TEXT_END[0]
            grams, n = np.unique(grams_of(raw, np.append(0, before[ends] + 1)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    return docs.select("text").mapInArrow(scan, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def gram_arrays(batches: Iterator[pa.RecordBatch], size: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
            yield part.column("gram").to_numpy().view(np.uint64), part.column("n").to_numpy()


def learn_mixer(grams: DataFrame) -> Mixer:
    """Count the bits after all contexts of ``grams`` (gram, n), then fit the weights of each gate by Newton's method."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 << SLOT_BITS, np.float32)
        for own, n in gram_arrays(batches):
            slots, bits = bits_of(own)
            np.add.at(total, (2 * slots + bits[:, :, None]).ravel(), np.repeat(n.astype(np.float32), 8 * len(ORDERS)))
        yield in_pieces(total)

    total = summed(grams.mapInArrow(count, PIECES))
    counts = grams.sparkSession.sparkContext.broadcast(total if len(total) else np.zeros(2 << SLOT_BITS, np.float32))
    weights = np.full((GATES, len(ORDERS)), 0.3)
    for _ in range(FITS if len(total) else 0):

        def slopes(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            first, second = np.zeros((GATES, len(ORDERS))), np.zeros((GATES, len(ORDERS), len(ORDERS)))
            for own, n in gram_arrays(batches):
                odds, gate, bits = opinions(counts.value, own, True)
                often = np.repeat(n, 8).reshape(bits.shape)
                for i in range(1, GATES):
                    x, times = odds[gate == i], often[gate == i]
                    one = squash(x @ weights[i])
                    first[i] += (times * (bits[gate == i] - one)) @ x
                    second[i] += (x * (times * one * (1 - one))[:, None]).T @ x
            yield in_pieces(np.append(first.ravel(), second.ravel()), 1)

        sums = summed(grams.mapInArrow(slopes, PIECES)).astype(np.float64)
        first, second = sums[:weights.size].reshape(weights.shape), sums[weights.size:].reshape(GATES, len(ORDERS), len(ORDERS))
        ridge = np.eye(len(ORDERS)) * (1 + 1e-4 * np.trace(second, axis1=1, axis2=2))[:, None, None]
        weights = weights + np.clip(np.linalg.solve(second + ridge, first[:, :, None])[:, :, 0], -0.5, 0.5)
    return Mixer(counts, weights.astype(np.float32))


def match_signs() -> np.ndarray:
    """What an expected byte (high) says of each bit of the true one (low): 1, -1, or 0 once they have parted."""
    expected, true = np.divmod(np.arange(1 << 16)[:, None], 256)
    depth = np.arange(8)
    return np.where(expected >> 8 - depth == true >> 8 - depth, 2 * (expected >> 7 - depth & 1) - 1, 0).astype(np.float32)


def matches(grams: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Per byte: the one that followed the same ``size`` bytes last time in the text (high; low: itself), or -1."""
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    key = mixed((grams >> np.uint64(8) & np.uint64((1 << 8 * size) - 1)) + text * np.uint64(BASE))
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order][1:] == key[order][:-1])
    last = (grams & np.uint64(255)).astype(np.int64)
    out = np.full(len(grams), -1)
    out[order[again + 1]] = last[order[again]] << 8 | last[order[again + 1]]
    return out


def mixed_bits(model: Mixer, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """log10 probability of each byte of the texts that begin at ``starts``, given all bytes before it in its text.

    Texts advance side by side, each with weights of its own.
    """
    grams = grams_of(raw, starts)
    distinct, number = np.unique(grams, return_inverse=True)
    known = np.empty((len(distinct), 8, len(ORDERS)), np.float32)
    for i in range(0, len(distinct), 50_000):
        odds, gate, _ = opinions(model.counts.value, distinct[i:i + 50_000])
        known[i:i + 50_000] = odds * model.weights[gate]
    signs = np.concatenate([match_signs(), np.zeros((1, 8), np.float32)])
    followed = [matches(grams, starts, size) for size in MATCHES]
    ones = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.float32)
    order = np.argsort(-np.diff(starts), kind="stable")
    first, last = starts[:-1][order], starts[1:][order]
    weights = np.ones((len(order), len(ORDERS) + len(MATCHES)), np.float32)
    weights[:, len(ORDERS):] = MATCH_WEIGHT
    logs, active = np.zeros(len(raw), np.float32), len(order)
    for step in range(0, int((last - first).max(initial=0)), STEP):
        while first[active - 1] + step >= last[active - 1]:
            active -= 1
        at = first[:active, None] + np.arange(step, step + STEP)
        inside = at < last[:active, None]
        at = np.minimum(at, last[:active, None] - 1)
        said = np.empty((active, STEP, 8, weights.shape[1]), np.float32)
        said[..., :len(ORDERS)] = known[number[at]]
        for i, match in enumerate(followed, len(ORDERS)):
            said[..., i] = signs[match[at]]
        said = said.reshape(active, STEP * 8, -1)
        one = squash((said @ weights[:active, :, None])[:, :, 0])
        error = (ones[raw[at]].reshape(active, -1) - one) * np.repeat(inside, 8, axis=1)
        logs[at[inside]] = np.log10(1 - np.abs(error)).reshape(active, STEP, 8).sum(axis=2)[inside]
        weights[:active] += RATE * (error[:, None, :] @ said)[:, 0]
    return logs


def chunk_words(docs: DataFrame, kinds: int) -> DataFrame:
    """Number the words of each chunk of documents (doc_id, text, held_out, kind).

    Holds a row per distinct word (chunk, number, word, trained: its counts in training texts of each kind)
    and a row per document (chunk, doc_id, held_out, tokens: its words' numbers, then its end).
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["chunk", "number", "word", "trained", "doc_id", "held_out", "tokens"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, parts = TaskContext.get().partitionId() << 32, 0, []
        doc_type = pa.null()

        def numbered() -> Iterator[pa.RecordBatch]:
            hashes = np.concatenate([words.hash for _, words in parts] + [np.zeros(0, np.uint64)])
            distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
            kind = np.concatenate([kind[words.text] for (_, _, kind), words in parts])
            trained = np.bincount((number * kinds + kind)[kind >= 0], minlength=len(distinct) * kinds)
            ends = np.concatenate([kind for (_, _, kind), _ in parts])
            trained = np.append(trained, np.bincount(ends[ends >= 0], minlength=kinds)).astype(np.int32)
            spelling, before = [TEXT_END] * (len(distinct) + 1), 0
            part_of = np.searchsorted(np.cumsum([len(words.hash) for _, words in parts]), first, side="right")
            starts = np.cumsum([0] + [len(words.hash) for _, words in parts])
            data = [words.raw.tobytes() for _, words in parts]
            for i, (part, at) in enumerate(zip(part_of.tolist(), (first - starts[part_of]).tolist())):
                words = parts[part][1]
                spelling[i] = data[part][words.start[at]:words.end[at]]
            n = len(spelling)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * n), pa.array(range(n), pa.int64()), pa.array(spelling, pa.binary()), pa.ListArray.from_arrays(pa.array(range(0, n * kinds + 1, kinds), pa.int32()), pa.array(trained)),
                 pa.nulls(n, doc_type), pa.nulls(n, pa.bool_()), pa.nulls(n, pa.binary())], names)
            for (held, ids, _), words in parts:
                own = number[before:before + len(words.hash)].astype("<u4")
                before += len(words.hash)
                tokens = [own[a:b].tobytes() + np.uint32(n - 1).tobytes() for a, b in zip(words.first, words.first[1:])]
                rows = len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * rows), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.binary()), pa.nulls(rows, pa.list_(pa.int32())),
                     ids, pa.array(held), pa.array(tokens, pa.binary())], names)

        for batch in small_batches(batches, "text", 2 << 20):
            words, doc_type = Words(batch.column("text")), batch.column("doc_id").type
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            kind = np.where(held, -1, batch.column("kind").to_numpy().astype(np.int64))
            parts.append(((held, batch.column("doc_id"), kind), words))
            size += len(words.raw)
            if size >= CHUNK:
                yield from numbered()
                chunk, size, parts = chunk + 1, 0, []
        if parts:
            yield from numbered()

    return docs.select("doc_id", "text", "held_out", "kind").mapInArrow(
        scan, f"chunk long, number long, word binary, trained array<int>, doc_id {key}, held_out boolean, tokens binary")


def occurrences(tokens: np.ndarray) -> np.ndarray:
    """How often each number has stood before in the array."""
    order = np.argsort(tokens, kind="stable")
    ordered = tokens[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    at = np.arange(len(tokens))
    out = np.empty(len(tokens), np.int64)
    out[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return out


def text_score(usual: np.ndarray, by_bits: np.ndarray, tokens: np.ndarray) -> float:
    """log10 probability of a text from its words' frequencies by kind, their bits (log10), and the words before them."""
    own = occurrences(tokens) / np.maximum(np.arange(len(tokens)), 1)
    chance, logs = 10 ** by_bits, [np.full(len(usual), by_bits.sum())]
    for share in REPEATING:
        whole = (1 - share) * usual + share * own
        whole[:, 0] = usual[:, 0]
        for bits in BY_BITS:
            with np.errstate(divide="ignore"):
                logs.append(np.maximum(np.log10((1 - bits) * whole + bits * chance), np.log10(bits) + by_bits).sum(axis=1))
    logs = np.concatenate(logs)
    return float(logs.max() + np.log10(np.mean(10 ** (logs - logs.max()))))


def score_texts(docs: DataFrame, kind: str | None = None) -> DataFrame:
    """Score ``docs`` (doc_id, text, held_out), learning from the rows that are not held out.

    ``kind`` may name a column by which training texts are counted apart; scoring never reads
    it. Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word frequencies
    alone), score (the model's log10 probability) and bits_per_byte (the same as a code length). A null text has only its end. A null
    held_out counts as training. Repeated rows each count and each get a row.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"),
                       (F.col(kind).cast("string") if kind else F.lit(None).cast("string")).alias("kind"))
    common = docs.where("not held_out and kind is not null").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(KINDS)
    names = [row["kind"] for row in common.collect()]
    place = F.coalesce(F.array_position(F.lit(names).cast("array<string>"), F.col("kind")), F.lit(0)) if names else F.lit(0)
    kinds = len(names) + 1

    chunks = saved(chunk_words(docs.withColumn("kind", place.cast("long")), kinds), "mixing-chunks")
    in_chunks = chunks.where("word is not null")
    each = F.array(*(F.sum(F.get("trained", F.lit(i))) for i in range(kinds)))
    words = saved(in_chunks.groupBy("word").agg(each.alias("each"))
                  .withColumn("n", F.aggregate("each", F.lit(0).cast("long"), lambda a, b: a + b)), "mixing-words")
    known = words.where("n > 0")
    sums = known.agg(F.count("*"), *(F.sum(F.get("each", F.lit(i))) for i in range(kinds))).first()
    distinct, *sizes = (int(x or 0) for x in sums)
    total, sizes = sum(sizes), np.maximum(sizes, 1)
    model = learn_mixer(saved(count_grams(docs.where("not held_out")), "mixing-grams").coalesce(16))

    def score(_: tuple, priced: pa.Table, texts: pa.Table) -> pa.Table:
        order = np.argsort(priced["number"].to_numpy())
        spellings = [x if x == TEXT_END else x + WORD_END for x in priced["word"].take(pa.array(order)).to_pylist()]
        each = priced["each"].combine_chunks().flatten().to_numpy().reshape(-1, kinds)[order]
        counts = each.sum(axis=1)
        base = np.log10((counts + 0.1) / (total + 0.1 * (distinct + 1)))
        usual = ((1 - OF_CORPUS) * each / sizes + OF_CORPUS * (counts / max(total, 1))[:, None]).T
        rows = []
        for part in small_batches(texts.select(["tokens"]).to_batches(), "tokens", PART // 2):
            tokens = [np.frombuffer(text.as_buffer(), "<u4") for text in part.column("tokens")]
            raw, lengths = byte_stream(spellings, np.concatenate(tokens))
            ends = np.cumsum([len(x) for x in tokens])
            starts = np.append(0, np.cumsum(lengths)[ends - 1])
            by_bits = np.add.reduceat(mixed_bits(model, raw, starts).astype(np.float64), np.cumsum(lengths) - lengths)
            for own, end, size in zip(tokens, ends, np.diff(starts)):
                value = text_score(usual[:, own], by_bits[end - len(own):end], own)
                rows.append((len(own), int((counts[own] > 0).sum()), total, float(base[own].sum()), value, -value / np.log10(2) / size))
        types = [pa.int64()] * 3 + [pa.float64()] * 3
        columns = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, types)]
        return pa.Table.from_arrays([texts["doc_id"], texts["held_out"], *columns],
                                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    priced = in_chunks.select("chunk", "number", "word").join(words.select("word", "each"), "word").select("chunk", "number", "word", "each")
    texts = chunks.where("tokens is not null").select(F.col("chunk").alias("of_chunk"), "doc_id", "held_out", "tokens")
    return priced.groupBy("chunk").cogroup(texts.groupBy("of_chunk")).applyInArrow(
        score, f"doc_id {key}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a tenth of them, chosen by doc_id, is held out from learning."""
    docs = table(spark, data_dir, "documents")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0), "lang")
