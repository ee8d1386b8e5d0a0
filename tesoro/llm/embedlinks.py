"""Groups of nearly equal embeddings by neighbour descent.

1. Equal vectors are one class. Each class gets a sketch of ``BITS`` signs of random
   projections; sketches differ in a share of bits that follows the angle of their vectors.
2. Several sorted orders of the sketches give every class its first neighbours.
3. A round of descent joins each class with the neighbours of its neighbours and keeps
   the nearest. A list holds ``NEIGHBOURS`` entries, but one that is full of likely links
   may double in every round.
4. Pairs likely enough to be links are confirmed on their full vectors, in double
   precision, and joined to components.
5. An audit compares ``AUDIT_ROWS`` vectors, picked by hash, with all rows. While it finds
   links between components, the search goes on with new orders, and lists then leave out
   what is already in the same component.
6. The links of each vector are counted inside its component, in blocks of ``BLOCK``
   against ``BLOCK`` vectors. So the counts are exact for groups of any size and no pair
   inside a group is ever written out.

Vectors that are null, empty, zero or not finite, of another length than most, or without
an id link with nothing. Rows that share an id count as vectors of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize
from .textscan import equal_rows

SIMILAR = 0.95
BITS = 256
ORDERS = 16
NEIGHBOURS = 8
ROUNDS = 4
#: Rows on each side of a sorted row that it is compared with.
REACH = 12
BLOCK = 512
AUDIT_ROWS = 2048


def usable_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have; the shorter one of two equally common."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    row = sizes.orderBy(F.desc("count"), "size").first()
    return row["size"] if row else 0


def finite(column: str) -> F.Column:
    """Whether every entry of a vector is a finite number."""
    return F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, as double rows of length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sketched(classes: DataFrame, length: int) -> DataFrame:
    """(node, sketch) of every class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(97).standard_normal((length, BITS))
        for batch in batches:
            if batch.num_rows:
                bits = np.packbits(_matrix(batch.column("vector")) @ planes > 0, axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(list(map(bytes, bits)), pa.binary())],
                                                 names=["node", "sketch"])
    return classes.select("node", "vector").mapInArrow(run, "node long, sketch binary")


def _placed(first: int):
    """Rows (place, node, component, sketch): each class once in every order, under its first 64 bits there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = [np.random.default_rng(first + k).permutation(BITS)[:64] for k in range(ORDERS)]
        for batch in batches:
            bits = np.unpackbits(equal_rows(batch.column("sketch"), BITS // 8), axis=1)
            for k, order in enumerate(orders):
                place = np.concatenate([np.full((len(bits), 1), k, np.uint8), np.packbits(bits[:, order], axis=1)], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(list(map(bytes, place)), pa.binary()), pa.array(np.full(len(bits), k)),
                                                  *(batch.column(x) for x in ("node", "component", "sketch"))],
                                                 names=["place", "group", "node", "component", "sketch"])
    return run


def _nearest(keep: int):
    """From sorted rows, the ``keep`` nearest classes (node, near, distance) of each within reach, in its own group.

    Classes of one component are no neighbours of each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(x).to_numpy() for x in ("group", "node", "component")]
            rows.append(equal_rows(batch.column("sketch"), BITS // 8).view(np.uint64))
            if tail:
                rows = [np.concatenate([a, b]) for a, b in zip(tail, rows)]
            tail = [x[-REACH:] for x in rows]
            group, node, component, sketch = rows
            n = len(node)
            far = np.full((n, 2 * REACH), BITS + 1, dtype=np.int16)
            for s in range(1, min(REACH, n - 1) + 1):
                apart = np.bitwise_count(sketch[s:] ^ sketch[:-s]).sum(axis=1, dtype=np.int16)
                apart[(group[s:] != group[:-s]) | (component[s:] == component[:-s])] = BITS + 1
                far[:n - s, s - 1] = far[s:, REACH + s - 1] = apart
            best = np.argpartition(far, keep, axis=1)[:, :keep]
            distance = np.take_along_axis(far, best, axis=1)
            use = distance <= BITS
            shift = np.where(best < REACH, best + 1, REACH - best - 1)
            near = node[(np.arange(n)[:, None] + shift)[use]]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(node, use.sum(axis=1))), pa.array(near),
                                              pa.array(distance[use].astype(np.int32))], names=["node", "near", "distance"])
    return run


def _lists(found: DataFrame, likely: int, room: int) -> DataFrame:
    """The nearest ``NEIGHBOURS`` of each class, or up to ``room`` where all of them are likely links."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy("distance", "near"))
    ranked = found.repartition("node").distinct().withColumn("rank", rank).where(F.col("rank") <= room)
    return ranked.where((F.col("rank") <= NEIGHBOURS) | (F.col("distance") <= likely)).drop("rank")


def _descend(sketches: DataFrame, likely: int, seed: int) -> DataFrame:
    """Likely links (a, b) between components, from sorted orders and rounds of descent."""
    pairs = "node long, near long, distance int"
    placed = sketches.mapInArrow(_placed(seed), "place binary, group long, node long, component long, sketch binary")
    start = placed.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(_nearest(3), pairs)
    lists = materialize(_lists(start, likely, NEIGHBOURS), "neighbour_lists")
    links = lists.where(F.col("distance") <= likely).count()
    for k in range(ROUNDS):
        both = lists.select(F.col("node").alias("group"), F.col("near").alias("node")).unionByName(
            lists.select(F.col("near").alias("group"), "node")).distinct()
        around = both.join(sketches, "node").repartitionByRange("group", "node").sortWithinPartitions("group", "node")
        found = around.select("group", "node", "component", "sketch").mapInArrow(_nearest(4), pairs)
        lists = materialize(_lists(lists.unionByName(found), likely, NEIGHBOURS << k + 1), "neighbour_lists")
        before, links = links, lists.where(F.col("distance") <= likely).count()
        if links - before <= before // 100:
            break
    return lists.where(F.col("distance") <= likely).select(F.least("node", "near").alias("a"),
                                                           F.greatest("node", "near").alias("b")).distinct()


def _confirmed(pairs: DataFrame, classes: DataFrame, similar: float) -> DataFrame:
    """The pairs whose vectors are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = (_matrix(batch.column("left")) * _matrix(batch.column("right"))).sum(axis=1)
                yield batch.select(["a", "b"]).filter(pa.array(cosine >= similar))
    both = (pairs.join(classes.select(F.col("node").alias("a"), F.col("vector").alias("left")), "a")
            .join(classes.select(F.col("node").alias("b"), F.col("vector").alias("right")), "b"))
    return both.mapInArrow(run, "a long, b long")


def _missed(labelled: DataFrame, similar: float, seed: int) -> DataFrame:
    """Links (a, b) between components that a sample of vectors has among all rows; the sample's size is fixed."""
    sample = labelled.orderBy(F.xxhash64("node", F.lit(seed)), "node").limit(AUDIT_ROWS).toArrow()
    if not sample.num_rows:
        return labelled.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    asked, own = (sample.column(x).to_numpy() for x in ("node", "component"))
    vectors = labelled.sparkSession.sparkContext.broadcast(_matrix(sample.column("vector").combine_chunks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                alike = _matrix(part.column("vector")) @ vectors.value.T >= similar
                alike &= part.column("component").to_numpy()[:, None] != own
                row, col = np.nonzero(alike)
                yield pa.RecordBatch.from_arrays([part.column("node").take(pa.array(row)), pa.array(asked[col])], names=["a", "b"])
    return labelled.mapInArrow(run, "a long, b long")


def _counts(members: DataFrame, similar: float) -> DataFrame:
    """(node, links): rows linked with each class, from ``members`` (component, node, copies, vector)."""
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = members.join(sizes, "component").withColumns({"parts": parts, "part": F.pmod(F.xxhash64("node"), parts).cast("int")})
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(
        F.least("part", k).alias("low"), F.greatest("part", k).alias("high")))
    dealt = dealt.select("component", "part", "node", "copies", "vector", F.explode(meets).alias("unit"))
    units = dealt.groupBy("component", "unit").agg(F.collect_list(F.struct("part", "node", "copies", "vector")).alias("rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, nodes, links = batch.column("unit").field("low").to_numpy(), [], []
            for first, rows in zip(low, (batch.column("rows").slice(k, 1).flatten() for k in range(batch.num_rows))):
                part, node, copies = (rows.field(x).to_numpy() for x in ("part", "node", "copies"))
                vectors = _matrix(rows.field("vector"))
                asks = part == first
                answers = ~asks if not asks.all() else asks
                alike = vectors[asks] @ vectors[answers].T >= similar
                if asks.all():
                    np.fill_diagonal(alike, False)
                else:
                    nodes.append(node[answers])
                    links.append(copies[asks] @ alike)
                nodes.append(node[asks])
                links.append(alike @ copies[answers])
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (nodes, links)], names=["node", "links"])
    found = units.select("unit", "rows").mapInArrow(run, "node long, links long")
    return found.groupBy("node").agg(F.sum("links").alias("links"))


def near_equal_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", similar: float = SIMILAR) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is ``similar`` or more. ``component_id`` is the smallest key reachable over
    links, and ``kept`` marks the vector that bears it.
    """
    source = vectors.select(F.col(key).alias("id"), F.col(column).alias("vector"))
    length = usable_length(source, "vector")
    usable = (F.col("id").isNotNull() & (F.size("vector") == length) & finite("vector")
              & F.exists("vector", lambda x: x != 0))
    same = [F.when(usable, F.xxhash64(F.lit(x), "vector")).alias(x) for x in ("one", "two")]
    rows = materialize(source.select("id", "vector", *same), "vectors")
    classes = rows.where("one is not null").groupBy("one", "two").agg(
        F.first("vector").alias("vector"), F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "vector_classes")
    sketches = materialize(_sketched(classes, length), "sketches")

    angle = math.acos(similar) / math.pi
    likely = math.ceil(BITS * angle + 4 * math.sqrt(BITS * angle * (1 - angle)))
    links = classes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    labels = classes.select("node", F.col("node").alias("component")).limit(0)
    seed = 0
    while True:
        def labelled(df: DataFrame) -> DataFrame:
            return df.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        pairs = materialize(_descend(labelled(sketches), likely, seed), "likely_links")
        found = materialize(_confirmed(pairs, classes, similar), "links")
        links = links.unionByName(found)
        labels = materialize(connected_components(links), "components")
        missed = materialize(_missed(labelled(classes.select("node", "vector")), similar, seed), "missed_links")
        if missed.isEmpty():
            break
        links, seed = links.unionByName(missed), seed + ORDERS
        labels = materialize(connected_components(links), "components")

    counts = _counts(labels.join(classes.select("node", "copies", "vector"), "node"), similar)
    lowest = labels.join(classes.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("lowest"))
    groups = (classes.select("one", "two", "node", "first", "copies").join(labels, "node", "left")
              .join(lowest, "component", "left").join(counts, "node", "left")
              .select("one", "two", F.coalesce("lowest", "first").alias("group"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    group = F.coalesce("group", "id")
    return rows.select("id", "one", "two").join(groups, ["one", "two"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"),
        F.col("id").eqNullSafe(group).alias("kept"))


def near_equal_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its number of links and its group, whatever its label."""
    return near_equal_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
