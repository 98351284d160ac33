"""Learned decision lists: readable quality rules as one Spark conditional expression.

Sequential covering: grow a conjunction of thresholds that picks out bad rows, prune it on
rows it wasn't grown on, keep it if it is still precise there, take away the rows it covers,
and start again.  Rows that no rule covers are good.

Learning works on counts: Spark cuts each measure at quantiles and counts labelled rows by
cell, so what reaches the driver is bounded by the number of labelled rows asked for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool  # value > threshold, else value <= threshold
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; each is a conjunction that marks bad rows."""

    rules: list[tuple[Condition, ...]]

    def keeps(self) -> Column:
        """False for rows that a rule covers.  A null measure meets no condition."""
        verdict = F.lit(True)
        for rule in reversed(self.rules):
            met = F.lit(True)
            for condition in rule:
                met = met & condition.column()
            verdict = F.when(met, False).otherwise(verdict)
        return verdict


Cell = tuple[tuple[int, ...], int, int]  # number of the interval of each measure, bad rows, good rows
Cut = tuple[int, bool, int]  # measure, above, interval


def _covers(cut: Cut, cell: tuple[int, ...]) -> bool:
    return (cell[cut[0]] > cut[2]) == cut[1]


def _totals(cells: list[Cell]) -> tuple[int, int]:
    return sum(c[1] for c in cells), sum(c[2] for c in cells)


def _grow(cells: list[Cell], sizes: list[int]) -> list[Cut]:
    rule: list[Cut] = []
    while True:
        bad, good = _totals(cells)
        if not bad or not good:
            return rule
        before, best, cut = math.log2(bad / (bad + good)), 1e-9, None
        for m, size in enumerate(sizes):
            by = [[0, 0] for _ in range(size + 1)]
            for cell, b, g in cells:
                by[cell[m]][0] += b
                by[cell[m]][1] += g
            low_b = low_g = 0
            for k in range(size):
                low_b, low_g = low_b + by[k][0], low_g + by[k][1]
                for above, b, g in ((False, low_b, low_g), (True, bad - low_b, good - low_g)):
                    if b and (gain := b * (math.log2(b / (b + g)) - before)) > best:
                        best, cut = gain, (m, above, k)
        if cut is None:
            return rule
        rule.append(cut)
        cells = [c for c in cells if _covers(cut, c[0])]


def _precision(rule: list[Cut], cells: list[Cell]) -> tuple[float, int]:
    bad, good = _totals([c for c in cells if all(_covers(cut, c[0]) for cut in rule)])
    return (bad + 1) / (bad + good + 2), bad


def learn_rules(grow: list[Cell], prune: list[Cell], sizes: list[int], precision: float) -> list[list[Cut]]:
    rules: list[list[Cut]] = []
    while rule := _grow(grow, sizes):
        ends = [(_precision(rule[:k], prune)[0], -k) for k in range(1, len(rule) + 1)]
        rule = rule[: -max(ends)[1]]
        if _precision(rule, prune)[0] < precision:
            break
        rules.append(rule)
        grow, prune = ([c for c in cells if not all(_covers(x, c[0]) for x in rule)] for cells in (grow, prune))
    return rules


def fit_decision_list(
    measures: DataFrame,
    labels: DataFrame,
    names: tuple[str, ...],
    label: str = "quality",
    most_rows: int = 20_000,
    intervals: int = 32,
    precision: float = 0.9,
) -> DecisionList:
    """Learn rules for rows whose ``label`` is 0, against those whose ``label`` is 1.

    ``measures`` has ``doc_id`` and the columns in ``names``.  At most ``most_rows`` labelled rows
    are used, chosen by a hash of their id.  A rule must reach ``precision`` on the third of the
    rows kept back for pruning.  Without rows of both labels there are no rules.
    """
    chosen = labels.where(f"doc_id is not null and {label} in (0, 1)").select("doc_id", label)
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(most_rows)
    rows = measures.select("doc_id", *names).join(chosen, "doc_id")
    shares = [i / intervals for i in range(1, intervals)]
    cuts = rows.agg(*(F.percentile_approx(n, shares, 10_000).alias(n) for n in names)).first()
    if cuts is None or cuts[names[0]] is None:
        return DecisionList([])
    values = [sorted(set(cuts[n])) for n in names]
    # The interval number of a value is how many cuts lie below it.
    cell = [sum(((F.col(n) > float(v)).cast("int") for v in own), F.lit(0)).alias(n) for n, own in zip(names, values)]
    part = (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("held")
    counted = rows.select(*cell, part, F.col(label).alias("good")).groupBy(*names, "held")
    found = counted.agg(F.sum(1 - F.col("good")).alias("b"), F.sum("good").alias("g")).collect()
    sides: dict[bool, list[Cell]] = {True: [], False: []}
    for row in sorted(found):
        sides[row["held"]].append((tuple(row[n] for n in names), int(row["b"]), int(row["g"])))
    rules = learn_rules(sides[False], sides[True], [len(v) for v in values], precision)
    used = sorted({(m, k) for rule in rules for m, _, k in rule})
    if not used:
        return DecisionList([])
    # A threshold goes halfway between the nearest values seen on its two sides.
    near = []
    for m, k in used:
        value, cut = F.col(names[m]), float(values[m][k])
        near.append((F.max(F.when(value <= cut, value)) + F.min(F.when(value > cut, value))) / 2)
    middle = dict(zip(used, rows.agg(*(x.alias(f"t{i}") for i, x in enumerate(near))).first()))
    return DecisionList([tuple(Condition(names[m], above, float(middle[m, k])) for m, above, k in r) for r in rules])
