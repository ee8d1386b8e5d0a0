"""Near-duplicate documents through a forest of sorted MinHash signatures.

A document's set holds its distinct word shingles; a text with fewer words than
a shingle is one shingle, a text without words has none and is linked with
nothing. Documents with the same set are one class and go on as one.

1. Each class gets a signature of ``HASHES`` minimum hashes.
2. Each of ``TREES`` orders lists some signature positions. The classes are
   sorted by them, tree after tree, so classes with a long common prefix are
   neighbours. A region is a run of neighbours that share at least
   ``MIN_PREFIX`` positions. Where more than ``REGION`` classes share that much,
   the region is cut at longer prefixes, so its depth adapts to the local density.
   Sorting spreads even one huge group over all tasks.
3. In a region, every class proposes its most similar partners by signature, and
   the one that resembles all others most. That finds the original among copies
   that differ more from each other than from it, with a number of pairs that grows
   in proportion to the region.
4. Proposed pairs are confirmed on their full sets, and confirmed links joined to
   components.
5. Regions have a bounded size, so crowded places are cut and ranks hide partners.
   The search therefore goes on over whole buckets: all classes that share the first
   ``MIN_PREFIX`` positions of an order. First, each class of a crowded bucket meets
   the class with most links there.
6. What then still shares a bucket but not a component is looked up by rare shingles.
   Two sets that are alike enough must share one of the rarest fifth of each, near
   enough to the front that the rest can make up the wanted similarity. A template
   or passage that many texts have in common is not rare, so it brings no two of them
   together, while no pair that is alike enough can be missed.

Rows without an id cannot be named by others: they are linked with nothing and
kept. Rows that share an id are one node of the link graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize
from . import textscan as ts
from .arrowmap import add_struct

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
HASHES = 128
TREES = 24
DEPTH = 10
MIN_PREFIX = 3
REGION = 128
PARTNERS = 2
#: A signature agrees on a share of its positions near the pair's similarity, with a standard deviation of 0.035 at
#: 0.8; pairs more than 3 deviations below the wanted similarity are not plausible.
SLACK = 0.12
#: Positions of the filter that picks texts by id. Its bitmaps take 8 MB at most, however many ids there are.
FILTER_BITS = 1 << 26

_FACTORS = np.random.default_rng(41).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
_ORDERS = np.stack([np.random.default_rng(1000 + t).permutation(HASHES)[:DEPTH] for t in range(TREES)])


def shingles(block: ts.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, ordered by document, and the document of each."""
    words = block.words(ts.NON_SPACE)
    hashes = block.span_hashes(words.start, words.end, lower=True)
    found, first = ts.window_hashes(hashes, words.doc, size)
    doc = words.doc[first]
    count = ts.per_doc(words.doc, block.n_docs)
    for short in range(1, size):
        own = np.isin(words.doc, np.flatnonzero(count == short))
        if own.any():
            more, first = ts.window_hashes(hashes[own], words.doc[own], short)
            found, doc = np.append(found, more), np.append(doc, words.doc[own][first])
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    if len(found):
        fresh = np.append(True, (found[1:] != found[:-1]) | (doc[1:] != doc[:-1]))
        found, doc = found[fresh], doc[fresh]
    return found, doc


def signatures(found: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """16-bit values of the minimum hashes, one row a document; documents without shingles get zeros."""
    out = np.zeros((n_docs, HASHES), dtype=np.uint16)
    some, first = np.unique(doc, return_index=True)
    if len(some):
        for k, factor in enumerate(_FACTORS):
            low = np.minimum.reduceat(((found * factor) >> np.uint64(32)).astype(np.uint32), first)
            out[some, k] = (low * np.uint32(2654435761)) >> np.uint32(16)
    return out


def shingle_sets(docs: DataFrame, text: str, size: int, name: str) -> DataFrame:
    """``docs`` without the text, plus a struct: size of the set, 128-bit key of the set, signature.

    A signature lists the low bytes of all its values, then the high bytes.
    """
    def make():
        def compute(batch: pa.RecordBatch) -> list:
            sizes, keys, signs = [], [], []
            for block in ts.blocks(batch.column(text)):
                found, doc = shingles(block, size)
                sizes.append(ts.per_doc(doc, block.n_docs))
                edge = np.searchsorted(doc, np.arange(block.n_docs + 1))
                halves = []
                for factor in (0x9FB21C651E98DF25, 0xD6E8FEB86659FD93):
                    sums = np.zeros(len(found) + 1, dtype=np.uint64)
                    np.cumsum(ts.mix(found ^ np.uint64(factor)), out=sums[1:])
                    halves.append(sums[edge[1:]] - sums[edge[:-1]])
                keys += map(bytes, np.stack(halves, axis=1).view(np.uint8))
                sign = signatures(found, doc, block.n_docs)
                signs += map(bytes, np.concatenate([sign & 0xFF, sign >> 8], axis=1).astype(np.uint8))
            return [np.concatenate(sizes), pa.array(keys, pa.binary()), pa.array(signs, pa.binary())]
        return compute
    return add_struct(docs, name, "n long, set_key binary, signature binary", make, drop=(text,))


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each class and tree: the tree's number and its signature positions, most significant first."""
    for batch in batches:
        halves = ts.equal_rows(batch.column("signature"), 2 * HASHES).astype(np.uint16)
        sign = halves[:, :HASHES] | halves[:, HASHES:] << 8
        for tree, order in enumerate(_ORDERS):
            key = np.empty((len(sign), 1 + 2 * DEPTH), dtype=np.uint8)
            key[:, 0] = tree
            key[:, 1:] = np.ascontiguousarray(sign[:, order].astype(">u2")).view(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array(list(map(bytes, key)), pa.binary()), batch.column("id")],
                                             names=["place", "id"])


def regions(prefix: np.ndarray) -> list[tuple[int, int]]:
    """Runs of sorted rows with a common prefix, cut deeper until each holds ``REGION`` rows at most.

    ``prefix`` has, for each row, the number of leading positions it shares with the row before.
    """
    out, todo = [], [(0, len(prefix), MIN_PREFIX)]
    while todo:
        a, b, depth = todo.pop()
        cuts = np.concatenate([[a], a + 1 + np.flatnonzero(prefix[a + 1:b] < depth), [b]])
        many = np.diff(cuts) > 1
        for x, y in zip(cuts[:-1][many].tolist(), cuts[1:][many].tolist()):
            if y - x <= REGION:
                out.append((x, y))
            elif depth < DEPTH:
                todo.append((x, y, depth + 1))
            else:
                out += [(z, min(y, z + REGION)) for z in range(x, y, REGION)]
    return out


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into regions, each named by its tree and first class, and name the bucket of each row.

    A region may end early at the border of a batch or a partition; the other trees place its classes elsewhere.
    A row whose neighbours share no bucket with it is alone there and left out; at a border its neighbour is not seen,
    so it stays. Rows that are in no region have no ``first``.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        key = ts.equal_rows(batch.column("place"), 1 + 2 * DEPTH)
        ids = batch.column("id").to_numpy()
        equal = (key[1:, 1::2] == key[:-1, 1::2]) & (key[1:, 2::2] == key[:-1, 2::2])
        prefix = np.where(equal.all(axis=1), DEPTH, equal.argmin(axis=1))
        prefix[key[1:, 0] != key[:-1, 0]] = 0
        first = np.full(len(ids), -1)
        for a, b in regions(np.append(0, prefix)):
            first[a:b] = a
        close = np.concatenate([[True], prefix >= MIN_PREFIX, [True]])
        at = np.flatnonzero(close[1:] | close[:-1])
        first = first[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[at, 0].astype(np.int32)), pa.array(ids[first], mask=first < 0), pa.array(ids[at]),
             pa.array(list(map(bytes, key[at, :1 + 2 * MIN_PREFIX])), pa.binary())], names=["tree", "first", "id", "prefix"])


def propose(low: np.ndarray, component: np.ndarray, partners: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of a region worth confirming, all between different components. ``low`` has the signatures' low bytes.

    Every row proposes its ``partners`` best matches and the row most like all others. The second result lists the rows
    that have further plausible partners.
    """
    alike = np.stack([(low == row).mean(axis=1) for row in low])
    apart = component[:, None] != component[None, :]
    good = apart & (alike >= least)
    if len(low) <= partners + 1:
        return np.unique(np.sort(np.argwhere(good), axis=1), axis=0), np.zeros(0, dtype=np.int64)
    best = np.argpartition(-np.where(apart, alike, -1), partners - 1, axis=1)[:, :partners]
    chosen = np.zeros_like(good)
    np.put_along_axis(chosen, best, True, axis=1)
    chosen[:, alike.sum(axis=1).argmax()] = True
    more = np.flatnonzero((good & ~(chosen | chosen.T)).any(axis=1))
    return np.unique(np.sort(np.argwhere(good & chosen), axis=1), axis=0), more


def _pairs(members: DataFrame, partners: int, least: float) -> DataFrame:
    """Distinct pairs (a, b) proposed by the regions, which pass by one after the other in sorted order.

    A class with further plausible partners in a region is listed once without a partner (b is null).
    """
    ordered = members.repartition("tree", "first").sortWithinPartitions("tree", "first")

    def pairs(rows: list[np.ndarray]) -> pa.RecordBatch:
        tree, first, ids, component, signs = rows
        cuts = np.flatnonzero(np.append(True, (tree[1:] != tree[:-1]) | (first[1:] != first[:-1])))
        out, crowd = [np.zeros((0, 2), dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for a, b in zip(cuts, np.append(cuts[1:], len(ids))):
            if b - a > 1 and (component[a:b] != component[a]).any():
                chosen, more = propose(signs[a:b], component[a:b], partners, least)
                out.append(ids[a:b][chosen])
                crowd.append(ids[a:b][more])
        both = np.unique(np.sort(np.concatenate(out), axis=1), axis=0)
        crowd = np.unique(np.concatenate(crowd))
        return pa.RecordBatch.from_arrays([pa.array(np.append(both[:, 0], crowd)), pa.concat_arrays(
            [pa.array(both[:, 1]), pa.nulls(len(crowd), pa.int64())])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(x).to_numpy() for x in ("tree", "first", "id", "component")]
            rows.append(ts.equal_rows(batch.column("signature"), HASHES))
            if kept:
                rows = [np.concatenate(x) for x in zip(kept, rows)]
            last = int(np.argmax((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])))
            kept = [x[last:].copy() for x in rows]
            if last:
                yield pairs([x[:last] for x in rows])
        if kept:
            yield pairs(kept)

    return ordered.select("tree", "first", "id", "component", "signature").mapInArrow(run, "a long, b long").distinct()


def _buckets(places: DataFrame) -> DataFrame:
    """(bucket, id, size) of every class in each bucket that holds more than one; a bucket's name is a hash of its prefix."""
    every = places.select(F.xxhash64("prefix").alias("bucket"), "id")
    sizes = every.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    return materialize(every.join(sizes, "bucket"), "buckets")


def _hub_pairs(buckets: DataFrame, known: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """Plausible pairs (a, b) of each class in a crowded bucket and the class that has most links there."""
    crowded = buckets.where(F.col("size") > REGION)
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    hubs = crowded.join(ends, "id").groupBy("bucket").agg(F.max(F.struct("links", "id"))["id"].alias("hub"))
    pairs = crowded.join(hubs, "bucket").where(F.col("id") != F.col("hub")).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(known.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component"),
                                        F.col("signature").alias(f"{end}_signature")), end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (ts.equal_rows(batch.column(f"{end}_signature"), HASHES) for end in ("a", "b"))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= least))

    return pairs.where("a_component != b_component").mapInArrow(run, "a long, b long")


def _rare_pairs(buckets: DataFrame, crowd: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of different components that the regions could not show and that may be similar enough.

    ``crowd`` lists the classes that had more plausible partners in a region than it proposed; classes of cut buckets
    join them, if their bucket still holds several components. All others have met every plausible partner.

    Shingles are ordered by the number of sets that hold them. If the first one that two sets share stands at places
    p and q, they share at most what follows there, which must reach the wanted similarity. Each shingle's largest
    component only answers, so members of one component do not meet.
    """
    component = F.coalesce("component", "id").alias("component")
    placed = buckets.join(labels, "id", "left").select("bucket", "id", "size", component)
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = placed.join(mixed.select("bucket"), "bucket")
    known = placed.select("id", "component").distinct()
    hidden = placed.where(F.col("size") > REGION).select("id").unionByName(crowd).distinct()
    known = materialize(known.join(hidden, "id"), "open_classes")
    # Both the count and the join use this one exchange.
    tokens = sets.join(known.select("id"), "id").select("id", F.explode("shingles").alias("shingle")).repartition("shingle")
    often = tokens.groupBy("shingle").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    # A shingle that no other set has comes before all shared ones, so it only shifts their places.
    shared = tokens.join(often, "shingle")
    own = Window.partitionBy("id")
    shared = shared.withColumns({"rank": F.row_number().over(own.orderBy("often", "shingle")), "shared": F.count(F.lit(1)).over(own)})
    sizes = known.join(sets.select("id", F.size("shingles").alias("n")), "id")
    front = shared.select("id", "shingle", (F.col("shared") - F.col("rank") + 1).alias("rest")).join(sizes, "id")
    front = materialize(front.where(100 * F.col("rest") >= percent * F.col("n")), "rare_shingles")
    shares = front.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("rows"))
    main = shares.groupBy("shingle").agg(F.max(F.struct("rows", "component"))["component"].alias("main"),
                                         F.count(F.lit(1)).alias("components")).where("components > 1").drop("components")
    front = front.join(main, "shingle")
    asks = front.where("component != main").select("shingle", *(F.col(x).alias(f"{x}_") for x in ("id", "component", "n", "rest")))
    enough = (100 + percent) * F.least("rest", "rest_") >= percent * (F.col("n") + F.col("n_"))
    return (front.join(asks, (front["shingle"] == asks["shingle"]) & (F.col("component") != F.col("component_")) & enough)
            .select(F.least("id", "id_").alias("a"), F.greatest("id", "id_").alias("b")).distinct())


def _likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``, and few others.

    Ids are hashed to positions of a bitmap of fixed size, which goes to the texts, so texts are not shuffled for this.
    With more ids than positions the filter lets most texts pass.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    part, bit = (F.expr(f"bitmap_{x}(place)") for x in ("bucket_number", "bit_position"))
    bitmaps = ids.select(place.alias("place")).groupBy(part.alias("part")).agg(
        F.bitmap_construct_agg(F.expr("bitmap_bit_position(place)")).alias("bits"))
    placed = texts.withColumn("place", place).withColumns({"part": part, "bit": bit})
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    there = F.expr("cast(shiftleft(1, cast(bit % 8 as int)) as int)")
    return placed.join(F.broadcast(bitmaps), "part").where(byte.bitwiseAND(there) != 0).select(texts.columns)


def _full_sets(texts: DataFrame, size: int) -> DataFrame:
    """(id, shingles): the hashes of all distinct shingles of each text."""
    def make():
        def compute(batch: pa.RecordBatch) -> list:
            count, hashes = [np.zeros(1, dtype=np.int64)], []
            for block in ts.blocks(batch.column("text")):
                found, doc = shingles(block, size)
                count.append(ts.per_doc(doc, block.n_docs))
                hashes.append(found.view(np.int64))
            return [pa.ListArray.from_arrays(np.cumsum(np.concatenate(count)).astype(np.int32), np.concatenate(hashes))]
        return compute
    return add_struct(texts, "set", "shingles array<long>", make, drop=("text",)).select("id", "set.shingles")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    Each end looks up its sets on its own, so a short list of pairs goes to the sets and only the sets of pairs move.
    """
    ends = [pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(side)), end)
            for end, side in (("a", "left"), ("b", "right"))]
    both = ends[0].join(ends[1], ["a", "b"])
    both = both.select("a", "b", (F.size("left") + F.size("right")).alias("n"), F.size(F.array_intersect("left", "right")).alias("shared"))
    return both.where((F.col("shared") > 0) & (100 * F.col("shared") >= percent * (F.col("n") - F.col("shared")))).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key reachable over links between documents
    whose shared shingles are at least ``percent`` hundredths of all their
    shingles; ``kept`` marks the document that bears it.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = materialize(shingle_sets(source, "text", size, "set").select("id", "set.*"), "shingle_sets")
    classes = materialize(rows.where((F.col("n") > 0) & F.col("id").isNotNull()).groupBy("set_key")
                          .agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies")), "shingle_classes")
    signed = (rows.join(classes.select("set_key", F.col("class").alias("id")), ["set_key", "id"])
              .dropDuplicates(["set_key", "id"]).select("id", "signature"))
    ordered = (signed.mapInArrow(_orders, "place binary, id long").repartitionByRange("place")
               .sortWithinPartitions("place"))
    places = materialize(ordered.mapInArrow(_members, "tree int, first long, id long, prefix binary"), "places")
    members = places.where("first is not null").drop("prefix")
    buckets = _buckets(places)
    low = F.substring("signature", 1, HASHES).alias("signature")
    signed = materialize(signed.join(buckets.select("id").distinct(), "id", "left_semi").select("id", low), "bucket_signatures")
    sets = materialize(_full_sets(_likely(source, signed), size), "full_sets")

    least = percent / 100 - SLACK
    alone = signed.select("id", F.col("id").alias("component"), "signature")
    proposed = materialize(_pairs(members.join(alone, "id"), PARTNERS, least), "proposed")
    crowd = proposed.where("b is null").select(F.col("a").alias("id"))
    searches = [lambda known, links: proposed.where("b is not null"),
                lambda known, links: _hub_pairs(buckets, known, links, least),
                lambda known, links: _rare_pairs(buckets, crowd, sets, labels, percent)]
    tested = links = signed.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    labels = signed.select("id", F.col("id").alias("component")).limit(0)
    for search in searches:
        known = signed.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "signature")
        pairs = materialize(search(known, links).join(tested, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            continue
        found = materialize(_confirm(pairs, sets, percent), "links")
        tested = tested.unionByName(pairs)
        if not found.isEmpty():
            links = links.unionByName(found)
            labels = materialize(connected_components(links).withColumnRenamed("node", "id"), "components")

    groups = classes.join(labels.withColumnRenamed("id", "class"), "class", "left")
    groups = materialize(groups.where((F.col("copies") > 1) | F.col("component").isNotNull())
                         .select("set_key", F.coalesce("component", "class").alias("component")), "groups")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select("id", "n", "set_key").join(groups, "set_key", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; a row repeated as a whole stays once."""
    found = materialize(near_duplicates(docs, key, text, **options), "near_duplicates")
    dropped = materialize(found.where(~F.col("kept")).select(key).distinct(), "dropped")
    repeated = materialize(found.where("kept").where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
                           .where(F.col("rows") > 1).select(key), "repeated")
    rest = docs.join(dropped, key, "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return rest
    again = rest.join(repeated, key, "left_semi").dropDuplicates([key, text]).select(docs.columns)
    return rest.join(repeated, key, "left_anti").select(docs.columns).unionByName(again)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: size of its set of four-word shingles, its group of near duplicates, whether it stays."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), size=4)
