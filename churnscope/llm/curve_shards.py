"""Shards cut from a Hilbert curve over several metadata columns.

Rows near each other on the curve are near in every column, so each shard covers a small
range of each and a reader can skip most shards on any of them.  Columns are cut at their
quantiles first, which spends the curve's cells where the rows are.

The curve follows J. Skilling, "Programming the Hilbert curve" (2004), written as column
expressions.  Global positions come from a range partitioning with the id as last key, so
very many rows in one cell still spread over tasks; no task sees more than its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnscope.llm.storage import store
from churnscope.operators.ordering import running_totals


def _cuts(df: DataFrame, columns: list[str], parts: int) -> dict[str, list]:
    """Values that cut the rows into ``parts`` of about equal size, for each column; texts count in full."""
    texts = [c for c in columns if isinstance(df.schema[c].dataType, StringType)]
    numbers = [c for c in columns if c not in texts]
    out = {}
    if numbers:
        shares = [i / parts for i in range(1, parts)]
        found = df.agg(*(F.percentile_approx(F.col(c).cast("double"), shares, 10_000) for c in numbers)).first()
        out = {c: sorted(set(own or [0.0])) for c, own in zip(numbers, found)}
    for c in texts:
        sizes = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count("*").alias("size"))
        sizes = running_totals(sizes, [], [("value", True)], ["size"], position=None, totals=True)
        cut = sizes.where(f"(cum_size - size) * {parts} div total_size < least(cum_size * {parts} div total_size, {parts - 1})")
        out[c] = [r["value"] for r in cut.select("value").collect()] or [""]
    return out


# One step turns the axes so that the curve enters the next smaller cube at the right corner.
_TURN = """
aggregate({steps}, {axes}, (x, s) -> transform(x, (v, k) ->
  case when get(x, s.axis) & s.bit <> 0 then if(k = 0, v ^ (s.bit - 1), v)
       when k = 0 or k = s.axis then v ^ ((get(x, 0) ^ get(x, s.axis)) & (s.bit - 1))
       else v end))
"""
# Running XOR over the axes (Gray code), and what its last entry flips in all of them.
_GRAY = "transform(turned, (v, k) -> aggregate(slice(turned, 1, k + 1), 0L, (a, b) -> a ^ b))"
_FLIP = "aggregate({levels}, 0L, (t, bit) -> if(element_at(gray, -1) & bit <> 0, t ^ (bit - 1), t))"
# The bits of all axes in turn, highest first.
_PLACE = "aggregate({levels}, 0L, (p, bit) -> aggregate(gray, p, (q, v) -> q * 2 + if((v ^ flip) & bit <> 0, 1, 0)))"


def _packed(df: DataFrame) -> DataFrame:
    return df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"))


def hilbert_index(df: DataFrame, columns: list[str], bits: int, name: str) -> DataFrame:
    """Add the place on the curve of integer ``columns`` with ``bits`` bits each."""
    levels = [1 << k for k in range(bits - 1, -1, -1)]
    steps = ", ".join(f"named_struct('bit', {b}L, 'axis', {i})" for b in levels[:-1] for i in range(len(columns)))
    axes = ", ".join(f"cast(row.`{c}` as bigint)" for c in columns)
    listed = f"array({', '.join(f'{b}L' for b in levels)})"
    # The rows travel as one column, so that no name in them can clash with a step's.
    df = _packed(df).select("row", F.expr(_TURN.format(steps=f"array({steps})", axes=f"array({axes})")).alias("turned"))
    df = df.select("row", F.expr(_GRAY).alias("gray"))
    df = df.select("row", "gray", F.expr(_FLIP.format(levels=listed)).alias("flip"))
    return df.select("row.*", F.expr(_PLACE.format(levels=listed)).alias(name))


def hilbert_shards(df: DataFrame, columns: list[str], id_col: str, shards: int, bits: int = 5) -> DataFrame:
    """``df`` with ``curve``, ``shard`` and ``slot``, replacing columns of these names.

    Shards are runs of the curve whose row counts differ by one at most; ``slot`` counts the
    rows of a shard from 0 in curve order.  Nulls form the lowest cell of a column; ties on the
    curve are ordered by id, then arbitrarily but once and for all.  An empty table stays empty.
    """
    df = df.drop("curve", "shard", "slot")
    cuts = _cuts(df, columns, (1 << bits) - 1)

    def cell(c: str) -> Column:
        value = F.col(f"row.`{c}`")
        value = value if isinstance(df.schema[c].dataType, StringType) else value.cast("double")
        below = F.filter(F.array(*map(F.lit, cuts[c])), lambda cut: cut < value)
        return F.when(value.isNull(), 0).otherwise(1 + F.size(below))

    cells = {f"_cell{i}": cell(c) for i, c in enumerate(columns)}
    placed = hilbert_index(_packed(df).withColumns(cells), list(cells), bits, "curve")
    id_ = F.col(f"row.`{id_col}`")
    ordered = placed.drop(*cells).repartitionByRange("curve", id_).sortWithinPartitions("curve", id_)
    ordered = store(
        ordered.withColumns({
            "_part": F.spark_partition_id(),
            "_at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
        }),
        "curve-order",
    )
    # One row per partition, so this window is as small as their number.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").count()
    offsets = parts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    total = max(1, ordered.count())
    ranked = ordered.join(offsets, "_part").withColumn("_rank", F.col("_before") + F.col("_at"))
    cut = ranked.withColumn("shard", F.expr(f"cast(_rank * {shards} div {total} as int)"))
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return cut.withColumn("slot", F.col("_rank") - first).select("row.*", "curve", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard; each file holds a run of slots in order.

    The rows lie along the curve already, so tasks write their own part of a shard, however large it is.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
