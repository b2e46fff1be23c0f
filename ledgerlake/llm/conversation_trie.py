"""Prefix trie of conversations: which openings they share, and what sharing saves.

A node is a sequence of first turns; its members are the conversations that
start with it.  Conversations are first grouped by whole blocks of turns:

1. Each turn gets a fingerprint of all turns up to it.  The fingerprint after a
   block names the group of conversations that agree up to there, so one row
   per group stands for all its members.
2. Turns inside a block are looked at only where groups that agree before the
   block differ in it.  Elsewhere every turn of the block has the members of the
   block, and its nodes follow from the group's one row.

All else about a node is a sum over its members.  The trick is to let each node
belong to its smallest member: a conversation then owns its nodes from some
depth on, so the distinct turns below a node are the owned turns of its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import WHITE, stored

#: Ids of one node that agree but for so many bits are joined to one text before they are hashed in order.
_ID_BITS = 12
#: A parent with over a thousandth of all nodes below it counts as busy; there are at most a thousand.
_BUSY = 1000
#: The key of the node without turns.
_ROOT = "named_struct('x', 0L, 'y', 0L)"


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns by place, with the fingerprint before and after each and the words up to it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit("second"), text, role).alias("y"),
        F.regexp_count(text, F.lit(WHITE.replace("[", "[^") + "+")).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    placed = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    # a turn's place is hashed with it, so the exclusive or of all turns stands for their sequence
    joined = [F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(c) for c in ("x", "y")]
    marked = placed.select("conv_id", "depth", "words", F.struct(*joined).alias("key"))
    ordered = whole.orderBy("depth")
    return marked.select(
        "conv_id",
        "depth",
        "key",
        F.coalesce(F.lag("key").over(ordered), F.expr(_ROOT)).alias("parent"),
        (F.sum("words").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("words")).alias("before"),
        F.count(F.lit(1)).over(whole).alias("length"),
        F.sum("words").over(whole).alias("total"),
    )


def _blocks(numbered: DataFrame, block: int) -> DataFrame:
    """One row per conversation and block: its turns in order, and the key after the last of them."""
    turn = F.struct("depth", "key", "parent", "before")
    number = F.floor((F.col("depth") - 1) / block).alias("block")
    return numbered.groupBy("conv_id", number).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"),
        F.max_by("key", "depth").alias("key"),
        F.min_by("parent", "depth").alias("parent"),
        F.first("length").alias("length"),
        F.first("total").alias("total"),
    )


def _nodes(groups: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Nodes of all groups' blocks; turns are merged only where several groups follow one parent."""
    spread = groups.withColumn("turn", F.explode("turns")).drop("turns", "key", "parent")
    rows = spread.select(F.col("turn.key").alias("key"), "turn.depth", "turn.parent", "turn.before", "alone", *sums)
    alone, others = rows.where("alone"), rows.where("NOT alone")
    merged = others.groupBy("key", "depth").agg(
        F.first("parent").alias("parent"), F.first("before").alias("before"), *(f.alias(name) for name, f in sums.items())
    )
    return alone.select(merged.columns).unionByName(merged)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts of ids, which come in order; only the hash state is held."""
    held, digest = None, None
    for batch in batches:
        keys, digests = [], []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == held:
                digest.update(b"," + ids.encode())
                continue
            if held is not None:
                keys.append(held)
                digests.append(digest.hexdigest())
            held, digest = key, hashlib.sha256(ids.encode())
        yield _digest_rows(keys, digests)
    if held is not None:
        yield _digest_rows([held], [digest.hexdigest()])


def _digest_rows(keys: list[dict], digests: list[str]) -> pa.RecordBatch:
    key = pa.struct([("x", pa.int64()), ("y", pa.int64())])
    return pa.record_batch([pa.array(keys, key), pa.array(digests, pa.string())], names=["key", "ends_sha256"])


def _parents_of(nodes: DataFrame, first_owned: DataFrame) -> DataFrame:
    """(conv_id, depth, parent_conv_id) for the first node that each conversation owns.

    Its parent belongs to another conversation.  A busy parent is sent to all
    tasks, since one task could not take all nodes below it; others are joined.
    """
    below = first_owned.groupBy("parent").agg(F.count(F.lit(1)).alias("n"))
    busy = below.where(F.col("n") * _BUSY > below.agg(F.sum("n")).scalar()).select("parent")
    owners = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    known = stored(owners.join(F.broadcast(busy), "parent"), "busy-parents")
    near = first_owned.join(F.broadcast(known), "parent")
    far = first_owned.join(F.broadcast(busy), "parent", "left_anti").join(owners, "parent")
    return near.unionByName(far).select("conv_id", "depth", "parent_conv_id")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns follow
    ``turn`` (NULL first; repeated numbers in an order that depends on the
    turns alone), and two turns are equal if role and text are, NULL counting
    as empty.  ``conversations`` may name (conv_id) those without turns too.

    Columns: ``conv_id``, the smallest member; ``depth``, the number of turns;
    ``parent_conv_id``, the parent's conv_id (NULL for the root); ``n_convs``
    members; ``n_children``; ``n_leaves``, childless nodes among the node and
    all below it; ``saved_tokens``, the words of turns that need not be
    repeated there when every node is stored once; ``ends_sha256``, a digest of
    the ids of members that end at the node, ascending and joined by commas.

    Every repeated row is a turn of its own.  Turns without a conv_id belong to
    no conversation and are left out.  Without conversations there is no node.
    """
    blocks = stored(_blocks(_numbered(turns), block), "turn-blocks")
    ends = blocks.where(F.col("turns")[F.size("turns") - 1]["depth"] == F.col("length")).select("conv_id", "key", "length", "total")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        zero = F.lit(0).cast("long")
        silent = named.join(ends, "conv_id", "left_anti").select("conv_id", F.expr(_ROOT).alias("key"), zero.alias("length"), zero.alias("total"))
        ends = ends.unionByName(silent)
    ends = stored(ends, "conversation-ends")

    groups = blocks.groupBy("key").agg(
        F.first("turns").alias("turns"), F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("length").alias("longest")
    )
    groups = stored(groups, "turn-groups")
    single = groups.groupBy("parent").agg(F.count(F.lit(1)).alias("n"), F.first("key").alias("key")).where("n = 1").select("key", F.lit(True).alias("alone"))
    groups = stored(groups.join(single, "key", "left").withColumn("alone", F.coalesce("alone", F.lit(False))), "turn-groups")

    # what each conversation owns: its nodes from the first of which it is the smallest member
    nodes = stored(_nodes(groups, {"conv_id": F.min("conv_id"), "longest": F.max("longest")}), "trie-nodes")
    owned = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first_depth"),
        F.min_by("parent", "depth").alias("parent"),
        F.min("before").alias("skipped"),
        F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"),
    )
    owned = stored(owned, "owned-nodes")
    own_words = F.coalesce(F.col("total") - F.col("skipped"), F.lit(0)).alias("own_words")
    shares = stored(
        ends.join(owned, "conv_id", "left").select("conv_id", "length", "total", own_words, F.coalesce("leaf", F.lit(0)).alias("leaf")),
        "conversation-shares",
    )

    # sums over members, by group and then by node
    owner = F.min(F.struct("conv_id", "length", "total", "own_words")).alias("owner")
    sums = [F.count(F.lit(1)).alias("n_convs"), F.sum("total").alias("words"), F.sum("own_words").alias("below"), F.sum("leaf").alias("n_leaves")]
    members = blocks.select("conv_id", "key").join(shares, "conv_id").groupBy("key").agg(owner, *sums)
    summed = {"owner": F.min("owner")} | {c: F.sum(c) for c in ("n_convs", "words", "below", "n_leaves")}
    full = _nodes(groups.select("key", "turns", "parent", "alone").join(members, "key"), summed)
    zero = F.lit(0).cast("long")
    root = shares.agg(owner, *sums).where("n_convs > 0").select(
        F.expr(_ROOT).alias("key"), zero.alias("depth"), F.lit(None).cast("struct<x:long,y:long>").alias("parent"), zero.alias("before"), "owner", "n_convs", "words", "below", "n_leaves"
    )
    full = full.unionByName(root)

    born = owned.select("conv_id", F.col("first_depth").alias("depth"), "parent")
    children = born.groupBy("parent").agg(F.count(F.lit(1)).alias("born")).withColumnRenamed("parent", "key")
    everyone = root.select("key", F.col("owner.conv_id").alias("conv_id"))
    parents = _parents_of(nodes.select("key", "conv_id").unionByName(everyone), born)
    ids = ends.groupBy("key", F.shiftright("conv_id", _ID_BITS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    in_order = ids.repartition("key").sortWithinPartitions("key", "part").select("key", "ids")
    digests = in_order.mapInArrow(_end_digests, "key struct<x:long,y:long>, ends_sha256 string")

    # the distinct words below a node: what its members own, and the owner's own part of this depth and below
    distinct = F.col("below") - F.col("owner.own_words") + F.col("owner.total") - F.col("before")
    # the owner goes on to a child of its own; other children are the first nodes of their owners
    continued = ((F.col("depth") > 0) & (F.col("owner.length") > F.col("depth"))).cast("long")
    result = full.join(children, "key", "left").join(digests, "key", "left").select(
        F.col("owner.conv_id").alias("conv_id"),
        "depth",
        "n_convs",
        (continued + F.coalesce("born", zero)).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("words") - F.col("n_convs") * F.col("before") - distinct).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return result.join(parents, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
