"""One function per job over a folder of tables: ``job(spark, base_dir)`` returns its report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.boosted_quality import fit_quality, score_quality
from churnscope.llm.contamination import find_contamination, split_items
from churnscope.llm.curve_shards import hilbert_shards
from churnscope.llm.decision_lists import fit_decision_list
from churnscope.llm.languages import fit_languages, predict_languages
from churnscope.llm.personal_data import locate_personal_data
from churnscope.llm.phrases import collocations
from churnscope.llm.pieces import encode_samples, read_pieces
from churnscope.llm.ranked_search import search
from churnscope.llm.repeated_passages import remove_repeats
from churnscope.llm.similar_sets import similar_groups
from churnscope.llm.storage import store
from churnscope.llm.text_measures import MEASURES, measure_texts
from churnscope.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 40


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return find_contamination(_table(spark, base_dir, "documents"), split_items(_table(spark, base_dir, "benchmark")))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts by kind."""
    return locate_personal_data(_table(spark, base_dir, "documents"))


def metadata_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, near in language, source and size within a shard."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, base_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = hilbert_shards(rows, ["lang", "source", "size"], "doc_id", SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without long passages that stand earlier in the corpus."""
    cut = remove_repeats(_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    labels = _table(spark, base_dir, "labels").where(_fold(5) != 0)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    found = predict_languages(docs.drop("lang"), fit_languages(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether fixed and learned quality rules keep it."""
    measured = store(measure_texts(_table(spark, base_dir, "documents")), "text-measures")
    rules = fit_decision_list(measured, _table(spark, base_dir, "labels"), MEASURES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.keeps()).alias("kept"),
    )


def sampled_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two different subword segmentations of every document, as piece ids."""
    return encode_samples(_table(spark, base_dir, "documents"), read_pieces())


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    found = similar_groups(_table(spark, base_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def corpus_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's phrases of two or three words that stand together most."""
    return collocations(_table(spark, base_dir, "documents"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    labels = _table(spark, base_dir, "labels").where(_fold(5) != 0)
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
