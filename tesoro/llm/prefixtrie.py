"""Trie of conversation prefixes: which conversations begin with the same turns, and what that saves.

Serving or packing conversations that share their first turns can compute those
turns once. A node of the trie is a distinct sequence of first turns.

1. Turns are numbered and cut into blocks of ``BLOCK_TURNS``. A conversation is
   then a sequence of block digests, and all blocks up to one point combine to a
   fingerprint of 128 bits.
2. Conversations are grouped by their successive blocks: equal blocks after equal
   beginnings become one row with a count, so a conversation repeated a million
   times costs no more than one.
3. Where only one block follows a beginning, its turns are nodes as they stand.
   Only where siblings diverge are the turns inside the blocks compared.
4. Figures of whole subtrees are summed over ever longer steps towards the root,
   1, 2, 4 and so on, so the number of passes grows with the logarithm of the depth.

Nulls: a turn without a number comes first, a null role or text is empty, rows
without a conversation are left out. Turns with the same number are ordered by
role, then text; repeated rows are turns of their own. Without conversations
there is no node, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .places import number_rows

BLOCK_TURNS = 4
#: Blocks of one conversation that are combined in one task; longer ones are combined in two steps.
SPAN_BLOCKS = 4096
WORD = r"[^\x20\x09-\x0D]+"
#: Ids joined to one text before they reach the digest of their node.
PACK_IDS = 256


def _node(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _blocks(turns: DataFrame) -> DataFrame:
    """(conv, block, digests, words, a, b): the turns of each block, and the fingerprint (a, b) of all blocks before it."""
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))))
    placed = number_rows(turns, "conv", ["turn", "role", "text"],
                         [digest.alias("digest"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")])
    block = F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("block")
    blocks = placed.groupBy("conv", block).agg(F.sort_array(F.collect_list(F.struct("place", "digest", "words"))).alias("turns"))
    blocks = blocks.select("conv", "block", F.floor(F.col("block") / SPAN_BLOCKS).alias("span"),
                           F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"))
    blocks = blocks.withColumns({f"own_{x}": _hash(x, F.col("block"), F.col("digests")) for x in "ab"})
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv", "span").orderBy("block").rowsBetween(*earlier)
    across = Window.partitionBy("conv").orderBy("span").rowsBetween(*earlier)
    spans = blocks.groupBy("conv", "span").agg(*(F.bit_xor(f"own_{x}").alias(f"own_{x}") for x in "ab"))
    spans = spans.select("conv", "span", *(F.bit_xor(f"own_{x}").over(across).alias(f"far_{x}") for x in "ab"))
    blocks = blocks.withColumns({x: F.coalesce(F.bit_xor(f"own_{x}").over(inside), F.lit(0)) for x in "ab"})
    blocks = blocks.join(spans.where("span > 0"), ["conv", "span"], "left")
    return blocks.select("conv", "block", "digests", "words",
                         *(F.col(x).bitwiseXOR(F.coalesce(f"far_{x}", F.lit(0))).alias(x) for x in "ab"))


def _hash(name: str, block: Column, digests: Column) -> Column:
    return F.xxhash64(F.lit(name), block, digests)


def _after(n: Column) -> Column:
    """The node reached after the first ``n`` turns of a block."""
    return _node(*(F.col(x).bitwiseXOR(_hash(x, F.col("block"), F.slice("digests", F.lit(1), n))) for x in "ab"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """(node, parent, depth, words, n_convs, conv_id) of every node but the root."""
    begin = ["block", "a", "b"]
    grouped = materialize(blocks.groupBy(*begin, "digests").agg(
        F.first("words").alias("words"), F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv_id")), "trie_blocks")
    ways = grouped.groupBy(*begin).agg(F.count(F.lit(1)).alias("ways"))
    step = F.transform(F.sequence(F.lit(1), F.size("digests")), lambda n: F.struct(
        _after(n).alias("node"), F.when(n == 1, _node(F.col("a"), F.col("b"))).otherwise(_after(n - 1)).alias("parent"),
        (F.col("block") * BLOCK_TURNS + n).alias("depth"), F.element_at("words", n).alias("words")))
    steps = grouped.join(ways, begin).select("ways", "n_convs", "conv_id", F.explode(step).alias("step")).select(
        "ways", "step.*", "n_convs", "conv_id")
    apart = steps.where("ways > 1").groupBy("node", "parent", "depth", "words").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return steps.where("ways = 1").drop("ways").unionByName(apart)


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """(node, n_leaves, saved_tokens), each summed over the node and all below it."""
    state = nodes.select("node", F.col("parent").alias("up"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    state = materialize(state, "subtree_sums")
    while not state.where(F.col("up").isNotNull()).isEmpty():
        below = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("node")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
        higher = state.where(F.col("up").isNotNull()).select(F.col("node").alias("up"), F.col("up").alias("higher"))
        state = state.join(below, "node", "left").join(higher, "up", "left").select(
            "node", F.col("higher").alias("up"), (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens"))
        state = materialize(state, "subtree_sums")
    return state.drop("up")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of runs of sorted rows of one node; each run keeps its first id for the order."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (batch.column(x).to_numpy() for x in "ab")
        new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        start = np.flatnonzero(new)
        run = np.arange(len(a)) - np.repeat(start, np.diff(np.append(start, len(a))))
        cuts = np.flatnonzero(run % PACK_IDS == 0)
        ids = batch.column("id").to_pylist()
        text = [",".join(ids[x:y]) for x, y in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ids)])]
        yield pa.RecordBatch.from_arrays([*(batch.column(x).take(pa.array(cuts)) for x in ("a", "b", "conv")),
                                          pa.array(text, pa.string())], names=["a", "b", "conv", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, fed in order, so that no list is ever held."""
    at, state, done = None, None, []

    def out() -> pa.RecordBatch:
        a, b, digest = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())],
                                          names=["a", "b", "ends_sha256"])

    for batch in batches:
        for a, b, ids in zip(*(batch.column(x).to_pylist() for x in ("a", "b", "ids"))):
            if (a, b) == at:
                state.update(b"," + ids.encode())
            else:
                if at:
                    done.append((*at, state.hexdigest()))
                at, state = (a, b), hashlib.sha256(ids.encode())
        yield out()
        done = []
    if at:
        done.append((*at, state.hexdigest()))
        yield out()


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the ascending ids of the conversations that end at each node."""
    rows = ends.select("node.a", "node.b", "conv", F.col("conv").cast("string").alias("id"))
    kind = dict(rows.dtypes)["conv"]
    packed = (rows.repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
              .mapInArrow(_packed, f"a long, b long, conv {kind}, ids string"))
    found = (packed.repartition("a", "b").sortWithinPartitions("a", "b", "conv")
             .mapInArrow(_digests, "a long, b long, ends_sha256 string"))
    return found.select(_node(F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie, from the root without turns (depth 0).

    ``conv_id`` is the smallest conversation that begins with the node's turns and ``parent_conv_id`` that of the node
    one turn shorter; ``n_convs`` counts such conversations, ``n_children`` the nodes one turn longer and ``n_leaves``
    the childless nodes at or below this one. ``saved_tokens`` counts the words that need no second computation at or
    below it. ``ends_sha256`` digests the ids of conversations that end here. ``conversations`` may list further ids,
    for conversations without any turn.
    """
    rows = turns.select(F.col(key).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text"))
    blocks = materialize(_blocks(rows), "conversation_blocks")
    root = _node(F.lit(0).cast("long"), F.lit(0).cast("long"))
    ends = blocks.groupBy("conv").agg(F.max_by(_after(F.size("digests")), "block").alias("node"))
    if conversations is not None:
        every = conversations.select(F.col(key).alias("conv")).where("conv is not null").distinct()
        ends = ends.join(every, "conv", "full").select("conv", F.coalesce("node", root).alias("node"))
    ends = materialize(ends, "conversation_ends")
    top = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv_id")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    nodes = materialize(_nodes(blocks).unionByName(top), "trie_nodes")
    children = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie_nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(_subtree_sums(nodes), "node").join(_end_digests(ends), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
