"""From raw documents to encoded training text, one written table per stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, base_dir)``, where ``docs``
are the documents that the stage before kept, and returns documents with the same columns;
the last returns encoded text.  ``base_dir`` holds the tables that a stage needs besides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.contamination import find_contamination, split_items
from churnscope.llm.languages import UNKNOWN, fit_languages, predict_languages
from churnscope.llm.personal_data import mask_personal_data
from churnscope.llm.pieces import encode_samples, read_pieces
from churnscope.llm.similar_sets import similar_groups
from churnscope.llm.storage import store

LEAST_KNOWN = 0.1  # share of a text's n-grams that its language must know


def _row() -> Column:
    """Key that tells apart different texts under one id."""
    return F.xxhash64("doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts in no known language, such as null and empty ones, numbers and noise.

    Each row is judged by its text alone, so repeated rows stay or go together.
    """
    found = predict_languages(docs, fit_languages(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_KNOWN)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Different texts under one id are different documents; rows equal in both count once.  Rows
    without an id can't be compared and stay.
    """
    named = docs.where("doc_id is not null")
    groups = similar_groups(named.select(_row().alias("row"), "text"), id_col="row").select(F.col("doc").alias("row"), "component")
    ids = named.select(_row().alias("row"), "doc_id").distinct()
    first = groups.join(ids, "row").groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    first = first.select(F.col("first.row").alias("kept_row"))
    kept = named.join(first, _row() == F.col("kept_row"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null texts contain none.

    Rows that share an id are judged one by one, by their texts.
    """
    items = split_items(spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))
    found = find_contamination(docs.select(_row().alias("doc_id"), "text"), items)
    leaks = store(found.select(F.col("doc_id").alias("leaking_row")).distinct(), "leaks")
    return docs.join(leaks, _row() == F.col("leaking_row"), "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask personal data in the texts; ``n_chars`` follows."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sampled subword segmentations of every row's text; null texts count as empty."""
    return encode_samples(docs, read_pieces())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data masking", without_personal_data),
    ("subword encoding", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``.  An empty table gives an empty result."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
