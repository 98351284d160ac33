"""The distributed rank and running sums match a brute-force sort, whatever the buckets."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnscope.operators.ordering import BUCKET, bucketize, running_totals


def _rows(seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        g = rnd.choice(["a", "b", None])
        score = rnd.choice([0.1, 0.2, 0.5, 0.5, 0.9]) if g != "b" else 0.5  # group b: one constant score
        rows.append((g, f"E{rnd.randrange(10**6):07d}-{i}", score, rnd.randint(0, 3)))
    return rows


@pytest.mark.parametrize("buckets", [None, 1, 12, 80])
def test_positions_and_sums_match_brute_force(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id string, score double, v long")
    out = running_totals(
        df, ["g"], [("score", False), ("id", True)], ["v"], position="pos", group_size="n",
        totals=True, buckets=buckets,
    ).toPandas()
    ref = pd.DataFrame(rows, columns=["g", "id", "score", "v"])
    ref["gk"] = ref["g"].fillna("<null>")
    ref = ref.sort_values(["gk", "score", "id"], ascending=[True, False, True])
    ref["pos"] = ref.groupby("gk").cumcount()
    ref["cum_v"] = ref.groupby("gk")["v"].cumsum()
    ref["n"] = ref.groupby("gk")["v"].transform("size")
    ref["total_v"] = ref.groupby("gk")["v"].transform("sum")
    got = out.assign(gk=out["g"].fillna("<null>")).set_index(["gk", "id"]).sort_index()
    exp = ref.set_index(["gk", "id"]).sort_index()
    assert len(got) == len(exp)
    for c in ["pos", "cum_v", "n", "total_v"]:
        assert (got[c].astype("int64") == exp[c].astype("int64")).all(), c


def test_result_does_not_depend_on_partitioning(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "g string, id string, score double, v long")
    a = running_totals(df, ["g"], [("score", True), ("id", True)], buckets=15)
    b = running_totals(df.repartition(13), ["g"], [("score", True), ("id", True)], buckets=15)
    key = ["g", "id", "position"]
    assert sorted(map(tuple, a.select(key).collect()), key=str) == sorted(
        map(tuple, b.select(key).collect()), key=str
    )


def test_constant_score_spreads_over_buckets(spark):
    rows = [("r", f"E{i:05d}", 0.3, 1) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id string, score double, v long")
    buckets = bucketize(df, ["g"], [("score", False), ("id", True)], buckets=10)
    sizes = [r["count"] for r in buckets.groupBy(BUCKET).count().collect()]
    assert len(sizes) > 5
    assert max(sizes) < 250


def test_thousands_of_buckets_plan_and_agree(spark):
    df = spark.range(4000).select(F.lit("r").alias("g"), "id", (F.col("id") % 7).alias("score"))
    ranked = running_totals(df, ["g"], [("score", False), ("id", True)], buckets=2000)
    order = [r.id for r in ranked.orderBy("position").collect()]
    assert order == sorted(range(4000), key=lambda i: (-(i % 7), i))


def test_empty_input_keeps_its_columns(spark):
    df = spark.createDataFrame([], "g string, id string, score double")
    ranked = running_totals(df, ["g"], [("score", True), ("id", True)], group_size="n")
    assert ranked.columns == ["g", "id", "score", "position", "n"]
    assert ranked.count() == 0
