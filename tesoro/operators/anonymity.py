"""Groups of at least k rows for a table in which nobody can be singled out.

Rows are divided again and again, each time at the limit or the category that leaves the most even halves, until every
further cut would leave fewer than k rows on one side. Rows with the same traits are one weighted row, so a common
combination costs nothing. Large groups are cut by Spark, all of them in one pass over their value counts; a group of at
most ``SMALL`` combinations is finished in one task. A group that cannot be cut has hardly more than k combinations per
category, so none stays large.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

SMALL = 5_000


def _best_cuts(groups: DataFrame, numbers: Sequence[str], categories: Sequence[str], k: int) -> DataFrame:
    """(part, trait, limit, category) of the most even cut of each group that has one."""
    none = lambda kind: F.lit(None).cast(kind)
    traits = [F.struct(F.lit(c).alias("trait"), F.col(c).cast("long").alias("limit"), none("string").alias("category")) for c in numbers]
    traits += [F.struct(F.lit(c).alias("trait"), none("long").alias("limit"), F.col(c).alias("category")) for c in categories]
    counts = groups.select("part", "n", F.explode(F.array(*traits)).alias("t")).groupBy("part", "t").agg(F.sum("n").alias("n"))
    trait = Window.partitionBy("part", "t.trait")
    one_side = F.when(F.col("t.limit").isNull(), F.col("n")).otherwise(F.sum("n").over(trait.orderBy("t.limit")))
    sides = counts.select("part", "t", one_side.alias("one"), F.sum("n").over(trait).alias("all"))
    even = F.least(F.col("one"), F.col("all") - F.col("one"))
    best = sides.where(even >= k).groupBy("part").agg(F.max(F.struct(even.alias("even"), "t")).alias("best"))
    return best.select("part", "best.t.*")


def _finish(numbers: Sequence[str], categories: Sequence[str], k: int):
    """A function that divides one group's combinations and names the group of each."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        weight = frame["n"].to_numpy()
        values = {c: frame[c].to_numpy() for c in numbers}
        codes = {c: pd.factorize(frame[c])[0] for c in categories}
        name, done, open_ = np.zeros(len(frame), dtype=np.int64), 0, [np.arange(len(frame))]
        while open_:
            rows = open_.pop()
            w, best, cut = weight[rows], k - 1, None
            total = w.sum()
            for c, v in values.items():
                order = np.argsort(v[rows], kind="stable")
                ordered, below = v[rows][order], np.cumsum(w[order])
                even = np.where(np.append(ordered[1:] != ordered[:-1], False), np.minimum(below, total - below), 0)
                if even.max() > best:
                    best, cut = even.max(), v[rows] <= ordered[even.argmax()]
            for c, v in codes.items():
                count = np.bincount(v[rows], weights=w)
                even = np.minimum(count, total - count)
                if even.max() > best:
                    best, cut = even.max(), v[rows] == even.argmax()
            if cut is None:
                done += 1
                name[rows] = done
            else:
                open_ += [rows[cut], rows[~cut]]
        return frame.assign(number=name).drop(columns="n").iloc[:len(frame) if weight.sum() >= k else 0]
    return run


def k_groups(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str], k: int, small: int = SMALL) -> DataFrame:
    """The distinct combinations of the traits with ``part`` and ``number``, which together name their group.

    ``numbers`` are whole numbers and cut by a limit, ``categories`` are texts of which one is separated from the rest;
    all must be filled. Every group stands for at least k rows and cannot be cut further. With fewer than k rows in all
    there is no group.
    """
    traits = [*numbers, *categories]
    groups = rows.groupBy(*traits).agg(F.count(F.lit(1)).alias("n")).withColumn("part", F.lit(""))
    groups = materialize(groups, "combinations")
    while True:
        large = groups.groupBy("part").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > small).select("part")
        cuts = materialize(_best_cuts(groups.join(large, "part", "left_semi"), numbers, categories, k), "cuts")
        if cuts.isEmpty():
            break
        inside = F.lit(False)
        for c in numbers:
            inside = F.when(F.col("trait") == c, F.col(c) <= F.col("limit")).otherwise(inside)
        for c in categories:
            inside = F.when(F.col("trait") == c, F.col(c) == F.col("category")).otherwise(inside)
        side = F.when(F.col("trait").isNull(), "").when(inside, "0").otherwise("1")
        groups = materialize(groups.join(cuts, "part", "left").select(*traits, "n", F.concat("part", side).alias("part")), "combinations")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in groups.drop("n").schema) + ", number long"
    return groups.groupBy("part").applyInPandas(_finish(numbers, categories, k), schema)
