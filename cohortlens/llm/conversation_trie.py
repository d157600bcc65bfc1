"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Turns are hashed in blocks of a fixed length, and conversations are first grouped
by their successive block digests. Where all conversations of a group go through
the same next block, that block is a plain run of nodes. Only where siblings
diverge inside a block, or end there, are its single turns compared. A
conversation that has parted from all others isn't grouped any more.

A prefix is named by the XOR of the hashes of its blocks, each with its place, so
prefixes follow from totals over earlier blocks. Those totals are taken in ranges
of turns first and over the ranges then; no task has to hold one long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import materialize

BLOCK_TURNS = 4
#: So many turns, or blocks, of one conversation are put in order by one task.
RANGE = 4096
#: A node: its depth and two 64-bit hashes of the turns that lead to it.
NODE = ("depth", "x", "y")
NO_ENDS = hashlib.sha256().hexdigest()


def totals_before(rows: DataFrame, place: Column, order: list[str], sums: list[str], xors: list[str] = ()) -> DataFrame:
    """Replace the named columns by their totals over the earlier rows of the same ``conv_id``.

    Rows are ordered by ``order``, and ``place`` is a whole number that never falls in that order; null comes first.
    """
    rows = rows.withColumn("range", F.coalesce(F.floor(place / RANGE).cast("long"), F.lit(-(1 << 62))))
    names = [*sums, *xors]
    total = lambda c: (F.sum if c in sums else F.bit_xor)(c)
    add = lambda c, a, b: (a + b if c in sums else a.bitwiseXOR(b)).alias(c)
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("conv_id", "range").agg(*(total(c).alias(c) for c in names))
    ranges = ranges.select("conv_id", "range", *(F.coalesce(total(c).over(earlier(["conv_id"], ["range"])), F.lit(0)).alias(f"{c}_before") for c in names))
    near = rows.select(*(c for c in rows.columns if c not in names), *(F.coalesce(total(c).over(earlier(["conv_id", "range"], order)), F.lit(0)).alias(c) for c in names))
    found = near.join(ranges, ["conv_id", "range"])
    return found.select(*(c for c in near.columns if c not in ("range", *names)), *(add(c, F.col(c), F.col(f"{c}_before")) for c in names))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, digest, n_bytes`` of each turn: its place from 1, a digest of role and text, and the text's length.

    Turns are ordered by ``turn``, null first; equal ones by their digest. A null role or
    text is empty, a repeated row is a turn of its own, and rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.unhex(F.substring(digest, 1, 32)).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"), F.lit(1).cast("long").alias("position")
    )
    found = totals_before(rows, F.col("turn"), ["turn", "digest"], ["position"])
    return found.select("conv_id", (F.col("position") + 1).alias("position"), "digest", "n_bytes")


def turn_blocks(turns: DataFrame) -> DataFrame:
    """``conv_id, block, x, y, above, steps``: each block, what names the prefix before it, that prefix's bytes, and its turns.

    A step is ``x, y, n_bytes``: the name of the prefix that ends there, and the length of the turn's text.
    """
    block = F.floor((F.col("position") - 1) / BLOCK_TURNS).cast("long")
    packed = turns.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("position", "digest", "n_bytes"))).alias("turns"))
    name = lambda salt, i: F.xxhash64(F.lit(salt), "block", F.slice(F.col("turns.digest"), F.lit(1), i + 1))
    steps = F.transform("turns", lambda t, i: F.struct(name(1, i).alias("x"), name(2, i).alias("y"), t["n_bytes"].alias("n_bytes")))
    packed = packed.select("conv_id", "block", steps.alias("steps"))
    last = F.element_at("steps", -1)
    packed = packed.select("*", last["x"].alias("x"), last["y"].alias("y"), F.aggregate("steps", F.lit(0).cast("long"), lambda n, s: n + s["n_bytes"]).alias("above"))
    found = totals_before(packed, F.col("block"), ["block"], ["above"], ["x", "y"])
    whole = lambda s: F.struct(s["x"].bitwiseXOR(F.col("x")).alias("x"), s["y"].bitwiseXOR(F.col("y")).alias("y"), s["n_bytes"].alias("n_bytes"))
    return found.select("conv_id", "block", "x", "y", "above", F.transform("steps", whole).alias("steps"))


def runs_of(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's path as runs of nodes that have the same members: ``conv_id, alone`` and the run.

    A run has the ``depth, x, y`` of its last node, ``up_x, up_y`` of the node above
    it, the ``sizes`` of its turns and the bytes ``above``. ``alone`` marks runs with one member.
    """
    last, full = F.element_at("steps", -1), F.size("steps") == BLOCK_TURNS
    root = conversations.agg(F.count("*").alias("members")).select(F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), "members")
    reached = blocks.where(full).groupBy((F.col("block") + 1).alias("block"), last["x"].alias("x"), last["y"].alias("y")).agg(F.count("*").alias("members"))
    reached = materialize(root.union(reached), "block-members")
    after = reached.select((F.col("block") - 1).alias("block"), F.col("x").alias("end_x"), F.col("y").alias("end_y"), F.col("members").alias("stayed"))
    found = blocks.withColumns({"end_x": last["x"], "end_y": last["y"]}).join(reached, ["block", "x", "y"]).join(after, ["block", "end_x", "end_y"], "left")

    sizes = F.col("steps.n_bytes")
    start = F.col("block") * BLOCK_TURNS

    def run(depth: Column, end: Column, up_x: Column, up_y: Column, turns: Column, above: Column) -> Column:
        return F.struct(depth.alias("depth"), end["x"].alias("x"), end["y"].alias("y"), up_x.alias("up_x"), up_y.alias("up_y"), turns.alias("sizes"), above.alias("above"))

    def single(step: Column, i: Column) -> Column:
        before = F.get("steps", i - 1)
        above = F.aggregate(F.slice(sizes, F.lit(1), i), F.col("above"), lambda n, s: n + s)
        return run(start + i + 1, step, F.coalesce(before["x"], "x"), F.coalesce(before["y"], "y"), F.array(step["n_bytes"]), above)

    together = (F.col("members") == 1) | (full & F.col("stayed").eqNullSafe(F.col("members")))
    runs = F.when(together, F.array(run(start + F.size("steps"), last, F.col("x"), F.col("y"), sizes, F.col("above")))).otherwise(F.transform("steps", single))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    top = conversations.select("conv_id", F.lit(False).alias("alone"), zero.alias("depth"), zero.alias("x"), zero.alias("y"), none.alias("up_x"), none.alias("up_y"), F.array(zero).alias("sizes"), zero.alias("above"))
    return found.select("conv_id", (F.col("members") == 1).alias("alone"), F.explode(runs).alias("run")).select("conv_id", "alone", "run.*").union(top)


def end_digests(ends: DataFrame) -> DataFrame:
    """``depth, x, y, ends_sha256``: the SHA-256 of each node's ``conv_id`` values, ascending and joined by commas.

    Ids are joined by ranges first; the hash then runs over the ranges' texts one after another.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
                if key != node:
                    if node:
                        done.append([*node, state.hexdigest()])
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], [*NODE, "ends_sha256"])

    parts = ends.repartitionByRange("conv_id").withColumn("part", F.spark_partition_id())
    joined = parts.groupBy(*NODE, "part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInArrow(hashed, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations: one row for each distinct sequence of first turns.

    ``turns`` is as ``numbered_turns`` returns it; ``conversations`` has each ``conv_id``
    once, those without turns too. No conversations give no rows. Returns, for each node:

    * ``conv_id``, the smallest member, and ``depth``; ``parent_conv_id``, that of the node above (null at the root)
    * ``n_convs`` members, ``n_children`` nodes right below, ``n_leaves`` childless nodes in its subtree
    * ``saved_tokens``: the bytes of text in its subtree that needn't be processed again for further members
    * ``ends_sha256``: the SHA-256 of the members that end here

    A node belongs to its smallest member, so each conversation owns the end of its
    own path. What others own of the path is what it saves.
    """
    blocks = materialize(turn_blocks(turns), "turn-blocks")
    runs = materialize(runs_of(blocks, conversations), "node-runs")
    shared = runs.where("NOT alone")
    columns = ["up_x", "up_y", "sizes", "above"]
    grouped = shared.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.any_value(c).alias(c) for c in columns))
    trie = materialize(grouped.union(runs.where("alone").select(*NODE, "conv_id", F.lit(1), *columns)), "node-groups")

    up = [(F.col("depth") - F.size("sizes")).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")]
    children = trie.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    parents = trie.select(F.col("depth").alias("up_depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    nodes = trie.withColumn("up_depth", up[0]).join(parents, ["up_depth", "up_x", "up_y"], "left").join(children, [*NODE], "left").fillna(0, ["n_children"])
    nodes = materialize(nodes.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "sizes", "above"), "node-links")

    own = nodes.groupBy("conv_id").agg(F.min("above").alias("reused"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    ends = runs.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, s: n + s)).alias("n_bytes"))
    each = materialize(ends.join(own, "conv_id", "left").select("conv_id", "end.*", F.coalesce("reused", "n_bytes").alias("reused"), F.coalesce("leaves", F.lit(0)).alias("leaves")), "conversation-ends")

    members = shared.select("conv_id", *NODE, "above").join(each.select("conv_id", "reused", "leaves"), "conv_id")
    subtrees = members.groupBy(*NODE).agg(F.sum(F.greatest(F.col("reused") - F.col("above"), F.lit(0))).alias("saved"), F.sum("leaves").alias("n_leaves"))
    found = nodes.join(subtrees, [*NODE], "left").join(end_digests(each.select("conv_id", *NODE)), [*NODE], "left")

    found = found.select("*", F.posexplode("sizes").alias("i", "size"))
    first, last = F.col("i") == 0, F.col("i") == F.size("sizes") - 1
    passed = F.aggregate(F.slice("sizes", F.lit(1), F.col("i")), F.lit(0).cast("long"), lambda n, s: n + s)
    return found.select(
        "conv_id",
        (F.col("depth") - F.size("sizes") + 1 + F.col("i")).alias("depth"),
        F.when(first, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        (F.coalesce("saved", F.lit(0)) - (F.col("n_convs") - 1) * passed).cast("long").alias("saved_tokens"),
        F.when(last & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of stored conversations ``conv_id, turn, role, text``."""
    turns = materialize(numbered_turns(conversations), "turns")
    return prefix_trie(turns, turns.select("conv_id").distinct())
