"""The text operators against brute-force versions, on small rows with nulls, copies and odd characters."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from plantlens.llm import chat, decontamination, language, mixing, near_duplicates, packing, quality, repeats, token_files, warc
from plantlens.llm.suffixes import common_length, deep_shallow_sort
from plantlens.llm.tokens import TextEncoder, tokenizer_file

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, n_words string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, exact and near copies, a shared passage, nulls and control strings."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéüß", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 260))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=90))
    near = texts[0].split() + rng.choices(vocabulary, k=80)
    texts += [texts[1]] * 4 + [" ".join(near[:i] + ["Changed,"] + near[i + 1:]) for i in range(0, 60, 7)]
    texts += [f"{a}\n{passage} {b}" for a, b in zip(texts[5:15], texts[15:25])]
    texts += [None, "", " \n\t", "12 34", "a  b \n\n", "<|endoftext|> it's ²3", "ab" * 700, "x"]
    return [(i, text, "de" if i % 2 else "en", "clash") for i, text in enumerate(texts)] + [(3, texts[3], "de", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def same(got, expected):
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_token_files_round_trip(spark, docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    same(token_files.read_token_files(token_files.write_token_files(docs, tokenizer_file())).collect(), expected)


def test_any_spacing_is_encoded_as_by_the_tokenizer():
    """Made-up texts: loose spaces next to texts of single ones, and words seen before with other marks."""
    texts = ["Hi, Hi Hi. (Hi) é, é ê,é", "", " ", "  a", "a  b ", " a\n b \n c", "a \t b", "\n a,\nb a", "a\u00a0 \u00a0b Hi!"]
    with open(tokenizer_file()) as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    ids, starts = TextEncoder(definition).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [tokenizer.encode(x, add_special_tokens=False).ids + [0] for x in texts]


def test_blocks_keep_outliers():
    ids = np.random.default_rng(1).integers(0, 50, 5000).astype(np.uint32)
    ids[::97] = 4_000_000_000
    packed, lows, widths, counts = token_files.pack_blocks(ids)
    sizes = np.array([len(x) for x in packed])
    found = token_files.unpack_blocks(b"".join(packed), np.cumsum(sizes) - sizes, lows, widths, counts)
    assert (found[:5000] == ids).all() and widths.max() < 8


def test_packing_fills_sequences_without_gaps(docs, rows):
    pieces = packing.pack_documents(docs, tokenizer_file(), 128).toPandas().sort_values(["sequence_id", "offset"])
    for _, own in pieces.groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 128
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 128 + 1
    assert (pieces.piece == 0).sum() == len(rows)


def test_benchmark_passages(spark, docs, rows):
    texts = [row[1] for row in rows]
    items = [(1, " ".join(texts[2].split()[:30])), (2, "12, 34!"), (3, None), (4, texts[70]), (4, texts[70]), (5, "never seen before")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = PLAIN.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(item)
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, found = PLAIN.findall(lower(text)), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    found |= windows[tuple(words[i:i + size])]
                    hit |= set(range(i, i + size))
        expected.append((doc_id, len(words), len(hit), sorted(map(str, found))))
    same(decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect(), expected)


def expected_groups(rows, size, percent):
    """Number of shingles and smallest linked id of every row, by comparing all pairs."""
    sets = []
    for _, text, *_ in rows:
        words = SPACED.findall(lower(text))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if x == group[i] else x for x in group]
    first = {g: min(row[0] for row, x in zip(rows, group) if x == g) for g in group}
    return [(row[0], len(s), first[g]) for row, s, g in zip(rows, sets, group)]


def test_near_duplicates_match_all_pairs(docs, rows):
    same(near_duplicates.near_duplicate_groups(docs, 4, 85).collect(), expected_groups(rows, 4, 85))


def test_edited_copies_around_the_threshold(spark):
    """Made-up copies of three texts with one to six words changed or cut off: some pairs just reach the threshold, some just miss it."""
    rng = random.Random(8)
    rows = []
    for length in (60, 150, 152):
        text = [f"word{rng.randrange(900)}" for _ in range(length)]
        for _ in range(50):
            copy = text[:length - rng.randrange(12)]
            for _ in range(rng.randint(1, 6)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(copy)))
    expected = expected_groups(rows, 5, 80)
    assert 10 < len({row[2] for row in expected}) < 140
    same(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect(), expected)


def test_one_document_stays_of_each_group_whatever_the_ids(spark):
    """Made-up rows: different texts with no id or the same one, and copies of one text under several ids."""
    texts = [" ".join(f"{word}{i}" for word in "one two three four five six".split()) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, texts[3]), (None, texts[4]), (8, texts[4]), (5, texts[5])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    same(corpus_pipeline.keep_one_of_near_duplicates(spark, table, "").collect(),
         [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (5, texts[5])])


def test_deep_shallow_sort():
    rng = random.Random(2)
    base = bytes(rng.choices(b"ab", k=80))
    strings = [base[:rng.randint(0, 80)] + bytes(rng.choices(b"abc", k=rng.randint(0, 3))) for _ in range(300)]
    groups = np.array([rng.randint(0, 2) for _ in strings])
    order, shared = deep_shallow_sort(groups, strings)
    ordered = [(groups[i], strings[i]) for i in order]
    assert ordered == sorted(zip(groups, strings))
    assert shared[1:].tolist() == [common_length(a[1], b[1]) if a[0] == b[0] else -1 for a, b in zip(ordered, ordered[1:])]


def test_repeated_passages_to_the_byte(docs, rows):
    texts = [(row[1] or "").encode() for row in rows]
    counts = collections.Counter(text[i:i + 400] for text in texts for i in range(len(text) - 399))
    expected = []
    for (doc_id, *_), text in zip(rows, texts):
        gone = {i + k for i in range(len(text) - 399) if counts[text[i:i + 400]] > 1 for k in range(400)}
        spans = sum(i not in gone for i in (g - 1 for g in gone))
        expected.append((doc_id, len(text), len(gone), spans, bytes(b for i, b in enumerate(text) if i not in gone).hex()))
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")))
    same(found.collect(), expected)
    assert sum(row[2] for row in expected) > 0


def test_passages_of_51_words_are_cut(spark):
    """Made-up words: passages of 51 and 50 short words and one long string without spaces, each in two texts."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 6)))
    long, short, solid = " ".join(word() for _ in range(51)), " ".join(word() for _ in range(50)), "".join(rng.choices("abcdefgh", k=450))
    assert len(long) < 400
    texts = [f"{a}{i}x {passage} y{i}{a}" for passage in (long, short, solid) for i, a in enumerate((word(), word()))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {row.doc_id: row.text for row in corpus_pipeline.cut_repeated_passages(spark, table, "").collect()}
    assert [kept[i] for i in (2, 3)] == texts[2:4]
    assert [kept[i] for i in (0, 1)] == [texts[i].replace(long, "") for i in (0, 1)]
    assert all(len(kept[i]) < 60 and solid[100:300] not in kept[i] for i in (4, 5))


def test_later_stages_tell_rows_with_one_id_apart(spark, tmp_path):
    """Made-up texts without ids or with the same one; some hold a repeated passage or a benchmark item."""
    passage, item = " ".join(f"w{i}" for i in range(60)), " ".join(f"q{chr(97 + i)}" for i in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, f"{name} {i}") for i in (None, 4) for name in ("first", "second")]
    table = spark.createDataFrame([*rows, (None, f"a {passage}"), (4, f"b {passage}"), (None, item), (4, f"{item} c")], "doc_id long, text string")
    cut = corpus_pipeline.cut_repeated_passages(spark, table, str(tmp_path))
    same(corpus_pipeline.drop_benchmark_passages(spark, cut, str(tmp_path)).collect(), [*rows, (None, "a "), (4, "b ")])


def test_quality_counts_and_clean_text(docs, rows):
    expected = []
    for doc_id, text, *_ in rows:
        words, lines = SPACED.findall(text or ""), [x for x in (text or "").split("\n") if SPACED.search(x)]
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)))
    same(quality.judge_texts(docs).select("doc_id", *quality.COUNTS).collect(), expected)


def test_language_on_held_out_documents(spark, small):
    found = language.document_languages(spark, small).where("held_out")
    truth = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97


def test_copies_do_not_crowd_out_languages(spark):
    """Made-up texts: 900 copies of the one with the smallest hash, and a language with a single text."""
    texts = spark.createDataFrame([(f"some words number {i}",) for i in range(20)], "text string").orderBy(F.xxhash64("text"))
    first, *_, last = [row.text for row in texts.collect()]
    rows = [(i, first, "en") for i in range(900)] + [(900, last, "de")]
    assert language.train_on_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages == ["de", "en"]


def test_text_scores(docs, rows):
    scored = mixing.score_texts(docs.withColumn("held_out", F.col("doc_id") % 5 == 0), "lang").collect()
    tokens = {row[0]: [*SPACED.findall(lower(row[1])), "\n"] for row in rows}
    seen = collections.Counter(word for row in rows if row[0] % 5 for word in tokens[row[0]])
    total = sum(seen.values())
    assert len(scored) == len(rows)
    for row in scored:
        own = tokens[row.doc_id]
        base = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_text_scores_follow_the_order_of_words(spark):
    """Made-up texts in which each word always has the same successor; two orders of the same words are scored."""
    circle = "red green blue white black".split()
    texts = [" ".join((circle * 9)[i % 5:][:40]) for i in range(40)]
    rows = [(i, text, False) for i, text in enumerate(texts)] + [(40, " ".join(circle * 3), True), (41, " ".join(circle[::-1] * 3), True)]
    scored = {row.doc_id: row for row in mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert scored[40].base_score == pytest.approx(scored[41].base_score) and scored[40].score > scored[41].score + 5
    assert scored[40].bits_per_byte == pytest.approx(-scored[40].score / np.log10(2) / (len(rows[40][1]) + 2))


def test_archives_round_trip(spark):
    """Made-up pages: equal payloads, a null page, a null address."""
    pages = [(i, None if i == 4 else f"http://B.example/{i % 3}", None if i == 7 else f"<p>é {i % 5}</p>") for i in range(40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds(100 - F.col("page_id")))
    index = warc.merge_runs(warc.write_archives(table.repartition(3)))
    keys = [(row.url_key, row.captured_at) for row in index.collect()]
    assert keys == sorted(keys)
    first = {}
    for page_id, _, html in pages:
        first.setdefault(html or "", page_id)
    for row in warc.read_archives(index).collect():
        html = pages[row.page_id][2] or ""
        original = first[html]
        assert row.payload_bytes == len(html.encode())
        assert (row.record_type, row.refers_to) == (("response", None) if original == row.page_id else ("revisit", original))


def test_chat_round_trip_and_history(spark):
    """Made-up turns, one of which quotes the template's control strings."""
    said = ["hi <|im_end|>", "<|im_start|>assistant <\\|ok", None, "a\nb"]
    turns = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(said)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = chat.formatted_digests(table).first()
    loss = said[1] + said[3]
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (4, len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns).encode()).hexdigest()
    latest_only = chat.format_conversations(table, lambda turns: "".join(f"[{t}]" for _, t in turns[-1:])).first()
    assert latest_only.rewrites_history and latest_only.mask is None


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file()).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, tokenizer_file())).count() == 0
    assert quality.judge_texts(none).count() == 0
    assert language.predict_languages(none, language.train_on_documents(none)).count() == 0
    assert mixing.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0
    assert decontamination.find_benchmark_passages(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
