"""Language of every word by a linear-chain conditional random field, and of documents by their words.

A word's features are its byte bigrams and trigrams, its first and last one to three bytes
and the word itself (the learned lexicon), hashed into a weight table with one column per
language. Learned transitions join neighbouring words. Forward-backward gives each word's
probability of every language, also where a text switches between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.llm.shared import small_batches, table
from plantlens.llm.words import Words
from plantlens.workers import ship_by_value

ship_by_value(__name__)

FEATURE_BITS = 17
UNDETERMINED = "und"


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def slot(codes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (codes.astype(np.uint64) + np.uint64(kind << 32)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram features per byte position (0: none), the word of each position, and seven more features per word."""
    n = len(words.raw)
    last = np.zeros(n, np.int64)
    lengths = words.end - words.start
    inside = np.arange(lengths.sum()) + np.repeat(words.start - (np.cumsum(lengths) - lengths), lengths)
    last[inside] = np.repeat(words.end, lengths)
    code = np.concatenate([words.raw, np.zeros(2, np.uint8)]).astype(np.uint32)
    two = code[:n] | code[1:n + 1] << 8
    three = two | code[2:] << 16
    at = np.arange(n)
    grams = np.stack([np.where(last >= at + 2, slot(two, 1), 0), np.where(last >= at + 3, slot(three, 2), 0)], axis=1)
    start, end = words.start, words.end
    two_back, three_back = np.maximum(end - 2, start), np.maximum(end - 3, start)
    affixes = [slot(code[start], 3), slot(two[start], 4), slot(three[start], 5), slot(code[end - 1], 6),
               slot(two[two_back], 7), slot(three[three_back], 8), slot(words.hash >> np.uint64(32), 9)]
    return grams, inside, np.stack(affixes, axis=1)


def emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    if not len(words.start):
        return np.zeros((0, weights.shape[1]), np.float32)
    grams, _, affixes = features(words)
    return np.add.reduceat(weights[grams[:, 0]] + weights[grams[:, 1]], words.start) + weights[affixes].sum(axis=1)


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once; chain i holds the words [first[i], first[i + 1]).

    Returns each word's label probabilities and the scaled forward and backward values.
    """
    chance = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    step = np.exp(transitions.astype(np.float64))
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, ends, lengths = first[:-1][order], first[1:][order] - 1, lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    forward, backward = np.empty_like(chance), np.empty_like(chance)
    for t, n in enumerate(alive):
        own = starts[:n] + t
        now = chance[own] if not t else (now[:n] @ step) * chance[own]
        now /= now.sum(axis=1, keepdims=True)
        forward[own] = now
    for t, n in enumerate(alive):
        own = ends[:n] - t
        back = np.ones((n, chance.shape[1])) if not t else (back[:n] * chance[own + 1]) @ step.T
        back /= back.sum(axis=1, keepdims=True)
        backward[own] = back
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), forward, backward


def train(texts: list[str], labels: list[str], rounds: int = 4, span: int = 24, seed: int = 7) -> Model:
    """Fit weights and transitions by adaptive gradient steps on spans of ``span`` words.

    Spans of different documents are put side by side in pairs, so that the model also sees
    switches between languages.
    """
    languages = sorted(set(labels))
    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    seen, seen_steps = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    rng, marks = np.random.default_rng(seed), np.array([languages.index(x) for x in labels])
    pieces = [(" ".join(words[i:i + span]), mark) for text, mark in zip(texts, marks)
              for words in [text.split()] for i in range(0, len(words), span)]
    for _ in range(rounds):
        order = rng.permutation(len(pieces))
        for part in np.array_split(order, max(1, len(order) // 400)):
            half = len(part) // 2
            chains = [(pieces[a][0], pieces[a][1], pieces[b][0], pieces[b][1]) for a, b in zip(part[:half], part[half:])]
            words = Words(pa.array([f"{a} {b}" for a, _, b, _ in chains], pa.string()))
            if not len(words.start):
                continue
            head = np.array([len(Words(pa.array([a])).start) for a, _, _, _ in chains])
            lengths = np.diff(words.first)
            place = np.arange(len(words.start)) - np.repeat(words.first[:-1], lengths)
            truth = np.where(place < np.repeat(head, lengths), np.repeat([c[1] for c in chains], lengths),
                             np.repeat([c[3] for c in chains], lengths))
            grams, inside, affixes = features(words)
            scores = emissions(words, weights)
            chance, forward, backward = marginals(scores, words.first, transitions)
            error = -chance
            error[np.arange(len(truth)), truth] += 1
            slots = np.concatenate([grams[inside].ravel(), affixes.ravel()])
            owner = np.concatenate([np.repeat(np.repeat(np.arange(len(truth)), words.end - words.start), 2),
                                    np.repeat(np.arange(len(truth)), affixes.shape[1])])
            slope = np.stack([np.bincount(slots, error[owner, k], len(weights)) for k in range(len(languages))], axis=1)
            slope[0] = 0
            seen += slope ** 2
            weights += (0.3 * slope / np.sqrt(seen)).astype(np.float32)
            joint = np.flatnonzero(place[1:] > 0)
            emitted = np.exp(scores[joint + 1] - scores[joint + 1].max(axis=1, keepdims=True)) * backward[joint + 1]
            pair = forward[joint][:, :, None] * np.exp(transitions)[None] * emitted[:, None, :]
            slope = -(pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            np.add.at(slope, (truth[joint], truth[joint + 1]), 1)
            seen_steps += slope ** 2
            transitions += (0.3 * slope / np.sqrt(seen_steps)).astype(np.float32)
    return Model(languages, weights, transitions)


def train_on_documents(docs: DataFrame, language_rows: int = 200) -> Model | None:
    """Train on ``language_rows`` different texts of each language (doc_id, text, lang), the same ones at every run.

    They have the smallest hashes of their language; a language with fewer texts gives all.
    None if no document has both a text and a language.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    texts = labelled.select("lang", "hash").distinct()
    likely = F.col("hash") <= F.lit(4.0 * language_rows) / F.col("count") * 2.0 ** 64 - 2.0 ** 63
    first = texts.join(texts.groupBy("lang").count(), "lang").where(likely)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = first.withColumn("place", place).where(F.col("place") <= language_rows).select("lang", "hash")
    rows = sorted(labelled.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("hash", "lang").agg(F.min("text").alias("text")).collect())
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def predict_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add lang_pred and score (mean probability over all words) to ``docs``, from its text alone.

    A text that is null or has no letter is 'und' with score 0, as is everything without a model.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            names, score = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            letters = pa.compute.match_substring_regex(batch.column("text"), r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            if model and letters.any():
                parts = [Words(part.column("text")) for part in small_batches([batch], "text", 1 << 19)]
                first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(words.first) for words in parts]))])
                chance, _, _ = marginals(np.concatenate([emissions(words, model.weights) for words in parts]), first, model.transitions)
                total = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)])
                mean = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
                names[letters] = np.array(model.languages, object)[mean.argmax(axis=1)][letters]
                score[letters] = np.clip(mean.max(axis=1), 0, 1)[letters]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score)],
                                             [*batch.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    return kept.mapInArrow(predict, kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model that has seen none of the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_on_documents(docs.where(~held_out))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
