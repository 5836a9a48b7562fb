"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and works on everything its predecessor kept.
Stages return the columns of documents; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.decontamination import find_benchmark_passages
from plantlens.llm.language import UNDETERMINED, predict_languages, train_on_documents
from plantlens.llm.near_duplicates import near_duplicate_groups
from plantlens.llm.packing import pack_documents
from plantlens.llm.repeats import remove_repeats
from plantlens.llm.shared import saved, table
from plantlens.llm.tokens import tokenizer_file

MIN_LANGUAGE_SCORE = 0.5
PASSAGE_WORDS = 51


def row_key() -> Column:
    """Tells rows apart by id and text, in the order of ids: different texts may share an id or have none."""
    return F.struct(F.col("doc_id").isNull().alias("absent"), F.col("doc_id").alias("id"), F.md5("text").alias("text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language fits."""
    found = predict_languages(docs, train_on_documents(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs.select(row_key().alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    return (docs.withColumn("_row", row_key()).join(first, F.col("_row").eqNullSafe(F.col("_first")), "left_semi")
            .dropDuplicates(["_row"]).select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once out of the texts; a character cut in half goes too."""
    kept = remove_repeats(docs.select(row_key().alias("doc_id"), "text"), PASSAGE_WORDS).where("n_removed > 0").select(
        F.col("doc_id").alias("_id"), F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "").alias("_text")).dropDuplicates(["_id"])
    text = F.when(F.col("_text").isNotNull(), F.col("_text")).otherwise(F.col("text"))
    changed = {"text": text, **({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})}
    return docs.join(kept, row_key().eqNullSafe(F.col("_id")), "left").withColumns(changed).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs.select(row_key().alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, row_key().eqNullSafe(F.col("_hit")), "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("languages", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated-passages", cut_repeated_passages),
    ("benchmark-passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; each stage's result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
