"""One-to-one matching of two tables that share no id: same party, similar amount, close date.

Pairs are ranked by difference in amount, then in days, then by the two ids, and are taken in this order while both
rows are free. Pairs are never listed row by row. Rows of one party, amount and day form a class, and whole classes
are matched, k-th row with k-th row:

1. Classes of the same amount and day are matched at once, which settles most rows.
2. What is left is matched in rounds. A class has a bounded number of neighbours, the other side's classes within the
   tolerances. A class and its nearest neighbours are matched whole where none of them has another class as near;
   otherwise only the first rows that prefer each other are. Either way no earlier pair is left that could take a row away.

A round ends at least the best pair of every cluster of open classes, and usually most of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

CLASS = ["party", "cents", "day"]


def _pair_in_order(rows: DataFrame, group: list[str], most: Column | None = None) -> DataFrame:
    """Match the k-th left row of each group with its k-th right row, by id; rows without a partner stand alone."""
    keep = ["left_id", "right_id", "left_cents", "right_cents", "left_day", "right_day"]
    place = F.row_number().over(Window.partitionBy(*group, "side").orderBy("id"))
    placed = rows.repartition(*group).withColumn("k", place)
    if most is not None:
        placed = placed.where(F.col("k") <= most)
    side = lambda s, c: F.min(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}")
    out = placed.groupBy(*group, "k").agg(F.min("party").alias("owner"), *(side(s, c) for c in ("id", "cents", "day") for s in ("left", "right")))
    return out.select(F.col("owner").alias("party"), *keep)


def _neighbours(classes: DataFrame, max_days: int, max_cents: int) -> DataFrame:
    """Left and right classes within the tolerances and how far apart they are. Classes meet in cells as wide as the tolerances."""
    cell = lambda c, width: F.floor(F.col(c) / F.lit(width + 1)).cast("long")
    cells = classes.withColumns({"cell": cell("cents", max_cents), "span": cell("day", max_days)})
    around = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c)
    left = cells.where("side = 'left'").select("party", F.col("cents").alias("left_cents"), F.col("day").alias("left_day"),
                                               around("cell"), "span").select("party", "left_cents", "left_day", "cell", around("span"))
    right = cells.where("side = 'right'").select("party", F.col("cents").alias("right_cents"), F.col("day").alias("right_day"), "cell", "span")
    gap, days = F.abs(F.col("left_cents") - F.col("right_cents")), F.abs(F.col("left_day") - F.col("right_day"))
    return left.join(right, ["party", "cell", "span"]).where((gap <= max_cents) & (days <= max_days)).select(
        "party", "left_cents", "left_day", "right_cents", "right_day", (gap * (max_days + 1) + days).alias("apart"))


def _settled(pairs: DataFrame) -> DataFrame:
    """(side, party, cents, day, hub, most): classes to match now, those with the same hub together, up to ``most`` rows."""
    left, right = (Window.partitionBy("party", f"{s}_cents", f"{s}_day") for s in ("left", "right"))
    near = pairs.withColumns({"near_left": F.min("apart").over(left), "near_right": F.min("apart").over(right)})
    at_left, at_right = F.col("apart") == F.col("near_left"), F.col("apart") == F.col("near_right")
    near = near.where(at_left | at_right).withColumns({
        "left_ties": F.count_if(at_left).over(left), "left_choice": F.min(F.when(at_left, F.col("right_first"))).over(left)}).withColumns({
        "right_ties": F.count_if(at_right).over(right), "right_choice": F.min(F.when(at_right, F.col("left_first"))).over(right)})
    near = near.where(at_left & at_right).withColumns({
        "left_own": F.count_if(F.col("right_ties") == 1).over(left) == F.col("left_ties"),
        "right_own": F.count_if(F.col("left_ties") == 1).over(right) == F.col("right_ties")})
    first = (F.col("left_choice") == F.col("right_first")) & (F.col("right_choice") == F.col("left_first"))
    hub = lambda s: F.struct(F.lit(s).alias("side"), F.col(f"{s}_cents").alias("cents"), F.col(f"{s}_day").alias("day"))
    near = near.where(F.col("left_own") | F.col("right_own") | first).withColumns({
        "hub": F.when(~F.col("left_own") & F.col("right_own"), hub("right")).otherwise(hub("left")),
        "most": F.when(F.col("left_own") | F.col("right_own"), F.lit(2**31 - 1)).otherwise(1)})
    members = (near.select(F.lit(s).alias("side"), "party", F.col(f"{s}_cents").alias("cents"), F.col(f"{s}_day").alias("day"), "hub", "most")
               for s in ("left", "right"))
    return reduce(DataFrame.unionByName, members).distinct()


def match_one_to_one(left: DataFrame, right: DataFrame, max_days: int, max_cents: int) -> DataFrame:
    """(left_id, right_id, party, days_apart, cents_apart): one row per match and one per row without a match.

    Both tables have the columns id, party, day (a date) and cents (a whole number). A row with a null party, day or
    amount matches nothing. Ids should be unique in their table.
    """
    rows = reduce(DataFrame.unionByName, (
        t.select(F.lit(s).alias("side"), "id", "party", F.unix_date("day").cast("long").alias("day"), F.col("cents").cast("long").alias("cents"))
        for s, t in (("left", left), ("right", right))))
    whole = F.col("party").isNotNull() & F.col("day").isNotNull() & F.col("cents").isNotNull()
    first = materialize(_pair_in_order(rows.where(whole), CLASS), "equal_postings")
    alone = F.col("left_id").isNull() | F.col("right_id").isNull()
    rest = first.where(alone).select(F.when(F.col("left_id").isNull(), "right").otherwise("left").alias("side"), "party",
                                     *(F.coalesce(f"left_{c}", f"right_{c}").alias(c) for c in ("id", "cents", "day")))
    classes = rest.select("side", *CLASS).distinct()
    pairs = materialize(_neighbours(classes, max_days, max_cents), "near_classes")
    found, waiting = [], rest
    while True:
        heads = waiting.groupBy("side", *CLASS).agg(F.min("id").alias("first"))
        for s in ("left", "right"):
            pairs = pairs.drop(f"{s}_first").join(heads.where(F.col("side") == s).select(
                "party", F.col("cents").alias(f"{s}_cents"), F.col("day").alias(f"{s}_day"), F.col("first").alias(f"{s}_first")),
                ["party", f"{s}_cents", f"{s}_day"])
        pairs = materialize(pairs, "open_classes")
        if pairs.isEmpty():
            break
        now = waiting.join(_settled(pairs), ["side", *CLASS])
        matched = materialize(_pair_in_order(now, ["party", "hub"], F.col("most")).where(~alone), "near_postings")
        found.append(matched)
        waiting = materialize(_without(waiting, matched), "waiting_postings")
    near = reduce(DataFrame.unionByName, found, first.where(~alone))
    single = waiting.unionByName(rows.where(~whole))
    lone = lambda s: F.when(F.col("side") == s, F.col("id")).alias(f"{s}_id")
    return near.select("left_id", "right_id", "party", F.abs(F.col("left_day") - F.col("right_day")).alias("days_apart"),
                       F.abs(F.col("left_cents") - F.col("right_cents")).alias("cents_apart")).unionByName(
        single.select(lone("left"), lone("right"), "party", F.lit(None).cast("long").alias("days_apart"),
                      F.lit(None).cast("long").alias("cents_apart")))


def _without(rows: DataFrame, matched: DataFrame) -> DataFrame:
    taken = matched.select(F.explode(F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"{s}_id").alias("id")) for s in ("left", "right")))).alias("t"))
    return rows.join(taken.select("t.side", "t.id"), ["side", "id"], "left_anti")
