"""Tree of the turns that conversations begin with, to share work on common prefixes.

Turns are hashed in blocks of fixed length. Conversations are grouped by the blocks they
consist of, one after the other, so most turns are never compared one by one: only where
different blocks follow the same beginning are their single turns grouped again.

A beginning is known by two 64-bit sums (exclusive or) over hashes of its turns, each
taken with its position. Such sums add up in any order, so a very long conversation is
summed in parts. Counts of a subtree use that conversations own nodes in one piece: the
nodes of which a conversation is the smallest member are the last ones of its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starforge.llm.storage import stored
from starforge.operators.keys import ordinal_within

#: Turns in a block.
BLOCK = 4
#: Turn numbers that are ordered together, and steps of one conversation that are added up together.
CHUNK = 4096
#: Conversation ids that are written side by side before a node's ids are hashed.
IDS_BITS = 12


def describe_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` from 0, ``digest`` of role and text, and ``n_chars`` for every turn.

    Turns are ordered by ``turn`` (null first), then role and text. Null roles and texts
    count as empty; turns without a conversation id are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = ordinal_within(turns, ["conv_id"], ["turn", "role", "text"],
                              F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-1 << 62)), "position")
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return numbered.select("conv_id", "position", F.unhex(F.sha2(content, 256)).alias("digest"), F.length("text").cast("long").alias("n_chars"))


def _running(rows: DataFrame, key: str, step: str, columns: list[str], total: Callable[[str], Column],
             plus: Callable[[Column, Column], Column]) -> DataFrame:
    """For each of ``columns`` its total over the earlier steps of the same key, as ``before_<column>``.

    Steps are added up in chunks of bounded size, then from chunk to chunk.
    """
    chunked = rows.withColumn("chunk", F.floor(F.col(step) / CHUNK))
    earlier = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = chunked.groupBy(key, "chunk").agg(*(total(c).alias(c) for c in columns))
    offsets = sums.select(key, "chunk", *(F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"offset_{c}") for c in columns))
    inside = Window.partitionBy(key, "chunk").orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.select("*", *(F.coalesce(total(c).over(inside), F.lit(0)).alias(f"within_{c}") for c in columns))
    return within.join(offsets, [key, "chunk"]).select(
        *rows.columns, *(plus(F.col(f"within_{c}"), F.col(f"offset_{c}")).alias(f"before_{c}") for c in columns))


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of all conversations: their sums, those of all earlier blocks, and their few turns in order."""
    hashed = turns.select("conv_id", "position", F.xxhash64("position", "digest").alias("x"),
                          F.xxhash64("digest", "position").alias("y"), "n_chars")
    blocks = hashed.groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"),
        F.sort_array(F.collect_list(F.struct("position", "x", "y", "n_chars"))).alias("turns"))
    return _running(blocks, "conv_id", "block", ["x", "y"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def _prefixes(blocks: DataFrame, *kept: str) -> DataFrame:
    """One row for each turn of a block: the sums up to it (``x``, ``y``) and up to the turn before."""
    def upto(count: Column, part: str) -> Column:
        return F.aggregate(F.slice("turns", F.lit(1), count), F.col(f"before_{part}"), lambda done, turn: done.bitwiseXOR(turn[part]))

    steps = F.transform("turns", lambda turn, i: F.struct(
        (turn["position"] + 1).alias("depth"), upto(i + 1, "x").alias("x"), upto(i + 1, "y").alias("y"),
        upto(i, "x").alias("up_x"), upto(i, "y").alias("up_y"), turn["n_chars"].alias("n_chars")))
    return blocks.select(*kept, F.explode(steps).alias("step")).select(*kept, "step.*")


def _nodes(blocks: DataFrame) -> DataFrame:
    """Every distinct beginning but the empty one, with its number of conversations and the smallest of them."""
    different = stored(blocks.groupBy("before_x", "before_y", "x", "y").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")), "conversation-tree")
    branches = different.groupBy("before_x", "before_y").agg(F.count("*").alias("branches"))
    followed = different.join(branches, ["before_x", "before_y"])
    alone = _prefixes(followed.where("branches = 1"), "conv_id", "n_convs")
    shared = _prefixes(followed.where("branches > 1"), "conv_id", "n_convs").groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        *(F.first(c).alias(c) for c in ("depth", "up_x", "up_y", "n_chars")))
    return alone.unionByName(shared)


def _ids_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node's conversations.

    Ids are joined in pieces of bounded size; a node's pieces then pass one after the other.
    """
    pieces = ends.groupBy("x", "y", F.shiftright("conv_id", IDS_BITS).alias("piece")).agg(
        F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))).alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch[c].to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (x, y), hashlib.sha256(ids.encode())
            yield table(done)
        if node:
            yield table([(*node, state.hexdigest())])

    def table(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          names=["x", "y", "ends_sha256"])

    return pieces.repartition("x", "y").sortWithinPartitions("x", "y", "piece").mapInArrow(digest, "x long, y long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` are described as by :func:`describe_turns`, with positions gapless from 0.
    ``conversations`` (``conv_id``) may name more conversations, which have no turns.
    Returns ``conv_id``, the smallest conversation that begins so, ``depth`` in turns,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters of this turn and all below that needn't be read again,
    since further conversations have the same), and ``ends_sha256``, the hash of
    the comma-joined ids of the conversations that end here. Equal conversations share
    all nodes. Without any conversation there are no rows.
    """
    blocks = stored(_blocks(turns), "conversation-tree")
    whole = blocks.groupBy("conv_id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        whole = silent.join(whole, "conv_id", "full").select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("x", "y")))
    whole = stored(whole, "conversation-tree")

    zero = F.lit(0).cast("long")
    root = whole.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        "conv_id", "n_convs", zero.alias("depth"), zero.alias("x"), zero.alias("y"),
        *(F.lit(None).cast("long").alias(c) for c in ("up_x", "up_y")), zero.alias("n_chars"))
    nodes = _nodes(blocks).unionByName(root)
    children = nodes.where("depth > 0").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["x", "y"], "left").select(
        *nodes.columns, F.coalesce("n_children", F.lit(0)).alias("n_children"), (-F.col("depth")).alias("height"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"), F.when(F.col("n_children").isNull(), 1).otherwise(0).alias("leaves")),
        "conversation-tree")

    # a node's subtree: what its smallest conversation owns from here on, and all that other ones own which pass here
    own = _running(nodes, "conv_id", "height", ["saved", "leaves"], F.sum, lambda a, b: a + b)
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("start"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    passed = _prefixes(blocks.join(owned, "conv_id").where(F.col("block") * BLOCK < F.col("start")), "start", "saved", "leaves")
    passed = passed.where("depth < start").select("x", "y", "saved", "leaves").union(
        owned.where("start > 0").select(zero, zero, "saved", "leaves"))
    passing = passed.groupBy("x", "y").agg(F.sum("saved").alias("saved_passing"), F.sum("leaves").alias("leaves_passing"))
    parents = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    sums = {"n_leaves": "leaves", "saved_tokens": "saved"}
    return (own.join(passing, ["x", "y"], "left").join(_ids_digests(whole), ["x", "y"], "left").join(parents, ["up_x", "up_y"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    *((F.col(c) + F.col(f"before_{c}") + F.coalesce(f"{c}_passing", F.lit(0))).alias(name) for name, c in sums.items()),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
