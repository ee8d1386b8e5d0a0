"""Interleave sources to target weights with proportionate fair scheduling.

Every source is cut into blocks of equal size. With weight w, its block i may start
at slot i / w and must be placed by slot (i + 1) / w. Each slot takes, of the blocks
that may start, the one with the earliest deadline. At every point of the result a
source is then less than one block away from its weight's share.

Weights are whole numbers of slots per cycle, so the order repeats after each cycle.
Only one cycle is scheduled, by one SQL expression over the weights; where a
block stands follows from its number. When a source ends, the others go on in
their order.

Rows without a source form a source of their own. Null and empty texts take no space.
No row is dropped or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .arrowmap import free_name

BLOCK_CHARS = 1 << 20
CYCLE = 720
#: Rows of a source are put in order within this many slices of their hash, each of which one task can hold.
SLICE_CHARS = 4 << 20
#: A source's weight grows with this power of its size, so small sources are read more often than their size.
FLATTEN = 0.5


def default_weights(sizes: DataFrame, cycle: int = CYCLE, power: float = FLATTEN) -> DataFrame:
    """(source, weight) from (source, chars): shares of the sizes' powers, rounded so that they add up to a cycle.

    Each source gets one slot, the rest is dealt by largest remainder. More sources than slots lengthen the cycle.
    """
    one = sizes.agg(F.collect_list(F.struct("source", F.pow(F.col("chars") + 1, F.lit(power)).alias("part"))).alias("all"),
                    F.sum(F.pow(F.col("chars") + 1, F.lit(power))).alias("total"), F.count(F.lit(1)).alias("n"))
    free = F.greatest(F.lit(cycle), 2 * F.col("n")) - F.col("n")

    def share(x: Column) -> Column:
        exact = x["part"] / F.col("total") * free
        return F.struct((F.floor(exact) - exact).alias("rest"), x["source"].alias("source"), F.floor(exact).alias("whole"))

    dealt = one.select(F.sort_array(F.transform("all", share)).alias("all"), free.alias("free"))
    left = F.col("free") - F.aggregate("all", F.lit(0).cast("long"), lambda total, x: total + x["whole"])
    return dealt.select(F.posexplode("all"), left.alias("left")).select(
        "col.source", (F.col("col.whole") + 1 + (F.col("pos") < F.col("left")).cast("int")).cast("int").alias("weight"))


def cycle_slots(weights: DataFrame) -> DataFrame:
    """(source, weight, cycle, slots): the slots of the source's blocks in one cycle, by earliest deadline first.

    The weights are a short list, so one row holds the schedule.
    """
    one = weights.agg(F.sort_array(F.collect_list(F.struct("source", "weight"))).alias("s"), F.sum("weight").cast("int").alias("cycle"))
    # A source with c blocks placed may go on at slot t if c * cycle < (t + 1) * weight; its deadline is (c + 1) / weight.
    step = """
        aggregate(sequence(0, cycle - 1),
          named_struct('placed', transform(s, x -> 0), 'order', cast(array() as array<int>)),
          (a, t) -> transform(array(
              aggregate(sequence(0, size(s) - 1), named_struct('k', -1, 'due', cast(0 as bigint)),
                (b, k) -> if(cast(a.placed[k] as bigint) * cycle < (t + 1) * cast(s[k].weight as bigint)
                             and (b.k < 0 or ceil((a.placed[k] + 1) * cast(cycle as bigint) / s[k].weight) < b.due),
                             named_struct('k', k, 'due', ceil((a.placed[k] + 1) * cast(cycle as bigint) / s[k].weight)), b)).k),
            k -> named_struct('placed', transform(a.placed, (c, i) -> if(i = k, c + 1, c)), 'order', a.order || array(k)))[0]).order"""
    slots = one.withColumn("order", F.expr(step))
    return slots.select("cycle", F.posexplode("order").alias("slot", "k"), "s").groupBy(
        F.expr("s[k].source").alias("source"), F.expr("s[k].weight").alias("weight"), "cycle").agg(
        F.sort_array(F.collect_list("slot")).alias("slots"))


def with_position(docs: DataFrame, name: str, weights: DataFrame | None = None, source: str = "source", text: str = "text",
                  key: str = "doc_id", block_chars: int = BLOCK_CHARS, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """``docs`` plus a struct column: weight, cycle, block number in the source, slot, and order inside the block.

    Rows of a source are taken in the order of their hash. ``weights`` has one
    row (source, weight) for each source, null included; a source without a weight
    of at least 1 is an error, since its rows would have no place.
    """
    size, mark, part, before, order = (free_name(docs, x) for x in ("size_", "source_", "slice_", "before_", "order_"))
    origin = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = docs.withColumns({size: F.coalesce(F.length(text), F.lit(0)).cast("long"), mark: origin,
                             order: F.xxhash64(F.lit(17), key, F.length(text))})
    sizes = materialize(rows.groupBy(F.col(mark).alias("source")).agg(F.sum(size).alias("chars")), "source_sizes")
    if weights is None:
        weights = default_weights(sizes)
    else:
        weights = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"), "weight")
        without = sizes.join(weights.where("weight >= 1"), "source", "left_anti").select("source").take(5)
        if without:
            raise ValueError(f"sources without a weight of at least 1: {', '.join(r['source'][1:] or 'null' for r in without)}")
    plan = materialize(cycle_slots(weights).join(sizes, "source").withColumn(
        "slices", F.ceil((F.col("chars") + 1) / slice_chars)), "mixing_plan")
    plan = F.broadcast(plan.select(F.col("source").alias(mark), F.struct("weight", "cycle", "slots", "slices").alias(name)))
    rows = rows.join(plan, mark)
    unit = (F.shiftrightunsigned(F.col(order), 11) / F.lit(float(1 << 53)))
    rows = rows.withColumn(part, F.floor(unit * F.col(f"{name}.slices")))
    sums = materialize(rows.groupBy(mark, part).agg(F.sum(size).alias("chars")), "slice_sizes")
    starts = sums.select(mark, part, (F.sum("chars").over(Window.partitionBy(mark).orderBy(part)) - F.col("chars")).alias(before))
    rows = rows.join(starts, [mark, part])
    inside = Window.partitionBy(mark, part).orderBy(F.shiftrightunsigned(F.col(order), 11), key, size).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn(before, F.col(before) + F.sum(size).over(inside) - F.col(size))
    plan_of = F.col(name)
    block = F.floor(F.col(before) / block_chars)
    slot = F.floor(block / plan_of["weight"]) * plan_of["cycle"] + F.element_at(
        plan_of["slots"], (block % plan_of["weight"] + 1).cast("int"))
    return rows.select(*docs.columns, F.struct(
        plan_of["weight"].alias("weight"), plan_of["cycle"].alias("cycle"), block.alias("block"), slot.alias("slot"),
        F.col(before).alias("start")).alias(name))


def mix(docs: DataFrame, **options) -> DataFrame:
    """All rows of ``docs`` in mixed order; written to files, they keep it from file to file and row to row."""
    name = free_name(docs, "mix")
    placed = with_position(docs, name, **options)
    return (placed.repartitionByRange(f"{name}.slot", f"{name}.start").sortWithinPartitions(f"{name}.slot", f"{name}.start")
            .select(docs.columns))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its source, the source's weight, and the place of its block in the mixed order."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    return with_position(docs, "mix").select("doc_id", "source", "mix.*")
