"""Bounded, repeatable samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int, most_labels: int) -> DataFrame:
    """At most ``per_label`` texts of each label, as ``text`` and ``label``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the column named by
    ``label``.  Rows are chosen by a hash of their id, so the choice neither depends on the
    order of the tables nor changes between runs.  Only the ``most_labels`` most frequent
    labels take part.  Null ids, labels and texts are left out.
    """
    labels = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label is not null")
    sizes = labels.groupBy("label").count().orderBy(F.desc("count"), "label").limit(most_labels).collect()
    chosen = None
    for row in sizes:
        part = labels.where(F.col("label") == row["label"])
        part = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return docs.select("text").crossJoin(labels.select("label").limit(0))
    # The ids chosen are bounded by the two parameters.
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen.distinct()), "doc_id")
    one = Window.partitionBy("doc_id").orderBy("text", "label")
    return found.withColumn("n", F.row_number().over(one)).where("n = 1").select("text", "label")
