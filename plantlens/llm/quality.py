"""Quality rules for texts: repetition, length, and how far a text's make-up is from its language's.

A text's histograms of character classes and of common words are compared with those of
each reference language by Jensen-Shannon distance; the nearest language counts. References
are sums over all documents of a language. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.shared import saved, table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
#: Beside lower-case a-z and white space; what is left over is a class of its own.
CLASSES = {"upper": "[A-Z]+", "digit": "[0-9]+", "beyond_ascii": r"[^\x00-\x7F]+", "punctuation": "[.,;:!?'\"()-]+"}
#: Frequent function words of each reference language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "im", "ist", "nicht", "ein"],
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "with"],
    "es": ["el", "la", "que", "los", "se", "las", "por", "con", "y", "del", "no", "una"],
    "fr": ["le", "et", "les", "des", "est", "en", "un", "du", "une", "pour", "au", "dans"],
}
WORD_LIST = sorted({word for words in COMMON_WORDS.values() for word in words})

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A histogram is judged only where it counts this much; shorter texts stray by chance.
MIN_CHARACTERS, MIN_JUDGED_WORDS = 250, 100
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.24


def repeated_words(runs: Column) -> Column:
    """How many words lie in runs of three that occur again; ``runs`` is sorted (hash, place)."""
    again = F.filter(runs, lambda run, i: (run["hash"] == F.get(runs, i - 1)["hash"]) | (run["hash"] == F.get(runs, i + 1)["hash"]))
    places = F.flatten(F.transform(again, lambda run: F.array(run["place"], run["place"] + 1, run["place"] + 2)))
    return F.size(F.array_distinct(places))


def describe_texts(docs: DataFrame) -> DataFrame:
    """Counts of each text, with ``classes`` and ``common`` as its two histograms."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(*docs.columns, F.array_remove(F.split(text, SPACE), "").alias("_words"),
                        F.regexp_replace(text, "[a-z]+", "").alias("_others"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    hashed = split.select("*", F.sort_array(F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("place")))).alias("_runs"),
        F.transform(F.filter("_words", lambda word: word.isin(WORD_LIST)), lambda word: F.array_position(F.lit(WORD_LIST), word)).alias("_common"),
        F.regexp_replace("_others", SPACE, "").alias("_marks"))
    number, others, marks = F.size("_common"), F.length("_others"), F.length("_marks")
    counts = [F.length(text) - others, others - marks, *(without("_marks", pattern) for pattern in CLASSES.values())]
    return hashed.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"),
        (F.length(text) - others + marks).cast("long").alias("word_chars"),
        without("_marks", SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_runs")).cast("long").alias("n_repeat_words"), F.array(*counts).alias("classes"), F.length(text).alias("_length"),
        F.transform(F.lit([*range(1, len(WORD_LIST) + 1)]).cast("array<long>"),
                    lambda place: number - F.size(F.array_remove("_common", place))).alias("common")).select(
        *docs.columns, *COUNTS, F.col("_length").alias("n_characters"), with_rest("classes", "_length"), with_rest("common", "n_words"))


def without(text: str, pattern: str) -> Column:
    """How many characters of ``text`` match."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def with_rest(counts: str, total: str) -> Column:
    """A histogram with what its bins leave of the total as last bin."""
    rest = F.col(total) - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.concat(F.col(counts).cast("array<long>"), F.array(rest.cast("long"))).alias(counts)


def references(described: DataFrame) -> dict[str, dict[str, list[float]]]:
    """The summed histograms of each reference language: one row per language reaches the driver."""
    sizes = {"classes": len(CLASSES) + 3, "common": len(WORD_LIST) + 1}
    sums = [F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(size))).alias(name) for name, size in sizes.items()]
    rows = described.where(F.col("lang").isin(*COMMON_WORDS)).groupBy("lang").agg(*sums).collect()
    return {row["lang"]: {name: [float(x) / max(1, sum(row[name])) for x in row[name]] for name in sizes} for row in rows}


def distance(counts: Column, total: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram, which adds up to ``total``, and the shares of a reference."""

    def part(count: Column, share: Column) -> Column:
        own = count / total
        middle = (own + share) / 2
        return (F.when(own > 0, own * F.log2(own / middle)).otherwise(0.0)
                + F.when(share > 0, share * F.log2(share / middle)).otherwise(0.0)) / 2

    parts = F.zip_with(counts, F.lit(reference), part)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def nearest(counts: Column, total: Column, shares: list[list[float]]) -> Column:
    distances = [distance(counts, total, share) for share in shares if sum(share)]
    return F.array_min(F.array(*distances)) if distances else F.lit(0.0)


def judge_texts(docs: DataFrame) -> DataFrame:
    """Judge ``docs`` (doc_id, text, lang): counts, both distances and whether the text is kept.

    ``lang`` only sorts documents into the references; without any labelled document every
    distance is 0. A null text has no words. Texts too short for a histogram pass its rule.
    """
    described = saved(describe_texts(docs.select("doc_id", "text", "lang")).drop("text"), "quality")
    shares = references(described)
    counted = described.select(
        "*", ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        F.when(F.col("word_chars") >= MIN_CHARACTERS, nearest(F.col("classes"), F.col("n_characters"), [x["classes"] for x in shares.values()])).alias("class_distance"),
        F.when(F.col("n_words") >= MIN_JUDGED_WORDS,
               nearest(F.col("common"), F.col("n_words"), [x["common"] for x in shares.values()])).alias("word_distance"))
    fits = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                          (~F.col("base_failed") & fits).alias("kept"), "class_distance", "word_distance")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    return judge_texts(table(spark, data_dir, "documents"))
