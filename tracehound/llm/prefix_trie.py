"""The trie of conversation prefixes: what a server saves by reading shared first turns once.

A node is a distinct sequence of first turns. It is named by its depth and two running XOR sums
over hashes of place and turn, so every conversation finds its nodes by itself. Sums over
subtrees are taken in bands of fixed height: a node sends its value only to its ancestors within
the band. Nodes between two bands form a smaller trie, whose sums are taken in the same way
first, so neither the copies of a node nor the number of steps grow with the depth of the trie.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracehound.llm.ranks import running_total
from tracehound.llm.words import text_or_empty, word_count
from tracehound.operators.skew import join_per_key
from tracehound.session import stored
from tracehound.sources.tables import read_table

#: Levels of the trie in a band, and turns of a conversation that are handled as one row.
HEIGHT = 32
#: A conversation shares up to SHARED - 1 first turns with the first of its FAMILY ids.
FAMILY, SHARED = 20, 4
#: Characters of a list of ids that are hashed at once.
LIST_PART = 1 << 20

NODE = ["depth", "high", "low"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place`` (from 0), two hashes and the words of every turn, in the order of turns.

    Turns with the same number follow their hashes. A long conversation is numbered in
    slices of turn numbers, so it is never sorted in one task.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    turns = stored(conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("high"), F.xxhash64(F.lit(2), role, text).alias("low"),
        word_count(text).alias("words")), "turns")
    slices = F.coalesce(F.floor(F.col("turn") / 4096), F.lit(-1 << 62))
    return running_total(turns, ["conv_id"], slices, ["turn", "high", "low"], F.lit(1), "place").drop("turn")


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """``conv_id, piece, turns``: conversations that begin with the first turns of their family's first one.

    Conversation c takes the first h = crc32(c) % 4 turns of conversation c - c % 20 in place of
    its own first h turns. ``turns`` are arrays of at most HEIGHT + 3 (``place, high, low, words``).
    """
    turn = F.struct("place", "high", "low", "words")
    pieces = turns.groupBy("conv_id", F.floor(F.col("place") / HEIGHT).alias("piece")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    openings = pieces.where((F.col("conv_id") % FAMILY == 0) & (F.col("piece") == 0)).select(
        F.col("conv_id").alias("first_id"), F.slice("turns", 1, SHARED - 1).alias("opening"))
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % SHARED).cast("int")
    joined = pieces.withColumn("first_id", F.col("conv_id") - F.col("conv_id") % FAMILY).join(openings, "first_id", "left")
    opening = F.slice(F.coalesce("opening", F.array().cast("array<struct<place:bigint,high:bigint,low:bigint,words:bigint>>")),
                      F.lit(1), shared)

    def moved(t: Column) -> Column:
        return F.struct((t["place"] - shared + F.size(opening)).alias("place"), t["high"], t["low"], t["words"])

    own = F.transform(F.filter("turns", lambda t: t["place"] >= shared), moved)
    return joined.select("conv_id", "piece", F.when(F.col("piece") == 0, F.concat(opening, own)).otherwise(own).alias("turns"))


def paths(pieces: DataFrame) -> DataFrame:
    """``conv_id, depth, high, low, words`` and the parent's ``up_high, up_low``: a row for each node that a
    conversation passes, from the root (depth 0, parent null) on; ``last`` marks the node where it ends."""
    hashed = pieces.withColumn("turns", F.transform("turns", lambda t: F.struct(
        (t["place"] + 1).alias("depth"), F.xxhash64(t["place"], t["high"]).alias("high"),
        F.xxhash64(t["place"], t["low"]).alias("low"), t["words"].alias("words"))))

    def xor(turns: Column | str, part: str) -> Column:
        return F.aggregate(turns, F.lit(0).cast("long"), lambda all_, t: all_.bitwiseXOR(t[part]))

    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    summed = hashed.select(
        "conv_id", "piece", "turns",
        F.coalesce(F.bit_xor(xor("turns", "high")).over(earlier), F.lit(0)).alias("high"),
        F.coalesce(F.bit_xor(xor("turns", "low")).over(earlier), F.lit(0)).alias("low"),
        (F.coalesce(F.sum(F.size("turns")).over(later), F.lit(0)) == 0).alias("final"))

    def step(t: Column, i: Column) -> Column:
        before, last = F.slice("turns", F.lit(1), i), F.col("final") & (i == F.size("turns") - 1)
        high, low = (F.col(p).bitwiseXOR(xor(before, p)) for p in ("high", "low"))
        return F.struct(t["depth"].alias("depth"), high.bitwiseXOR(t["high"]).alias("high"), low.bitwiseXOR(t["low"]).alias("low"),
                        t["words"].alias("words"), high.alias("up_high"), low.alias("up_low"), last.alias("last"))

    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = F.struct(zero.alias("depth"), zero.alias("high"), zero.alias("low"), zero.alias("words"), none.alias("up_high"),
                    none.alias("up_low"), (F.col("final") & (F.size("turns") == 0)).alias("last"))
    steps = F.transform("turns", step)
    return summed.select("conv_id", F.inline(F.when(F.col("piece") == 0, F.concat(F.array(root), steps)).otherwise(steps)))


def subtree_sums(nodes: DataFrame, steps: DataFrame, names: list[str], stride: int = 1) -> DataFrame:
    """``depth, high, low`` of each node and the sums of its columns ``names`` over its subtree.

    ``nodes`` lie at depths that ``stride`` divides and carry the ``conv_id`` of one conversation
    that passes them; ``steps`` holds the nodes that each conversation passes.
    """
    span = stride * HEIGHT
    band = F.floor((F.col("depth") - 1) / span)
    # A band's head, the node above it, is part of the band before and is listed in both.
    bands = F.when(F.col("depth") % span == 0, F.array(band, band + 1)).otherwise(F.array(band))
    ways = (steps.where(F.col("depth") % stride == 0).select("conv_id", F.explode(bands).alias("band"), F.struct(*NODE).alias("node"))
            .where("band >= 0").groupBy("conv_id", "band").agg(F.sort_array(F.collect_list("node")).alias("way")))
    placed = nodes.where("depth > 0").withColumn("band", band).join(ways, ["conv_id", "band"])
    sums = [F.sum(n).alias(n) for n in names]
    if nodes.agg(F.max("depth")).first()[0] > span:
        below = placed.groupBy(F.col("way")[0].alias("node")).agg(*sums).select("node.*", *names)
        heads = nodes.where(F.col("depth") % span == 0).drop(*names).join(below, NODE, "left").fillna(0, names)
        deeper = subtree_sums(stored(heads, "band-heads"), steps, names, span)
        deeper = deeper.where("depth > 0").select(*NODE, *[F.col(n).alias(f"{n}_below") for n in names])
        placed = placed.join(deeper, NODE, "left").withColumns(
            {n: F.col(n) + F.coalesce(f"{n}_below", F.lit(0)) for n in names})
    ancestors = F.filter("way", lambda w: (w["depth"] <= F.col("depth")) &
                         ((w["depth"] > F.col("band") * span) | (w["depth"] == 0)))
    root = nodes.where("depth = 0").select(F.struct(*NODE).alias("node"), *names)
    sent = placed.select(F.explode(ancestors).alias("node"), *names).unionAll(root)
    return stored(sent.groupBy("node").agg(*sums).select("node.*", *names), "subtree-sums")


def hashed_ends(steps: DataFrame) -> DataFrame:
    """``depth, high, low, ends_sha256``: the SHA-256 of the ascending, comma-joined ids of the
    conversations that end at a node.

    Ids are joined to parts in sorted partitions first; a node's parts then pass one task in order,
    which keeps one part and one hash at a time, however many conversations end there.
    """
    def runs(batches, add, close):
        """Pass the rows of each node to ``add`` in turn and yield what ``close`` makes of them."""
        node, state = None, None
        for batch in batches:
            for *key, value in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                if key != node:
                    if node is not None:
                        yield from close(node, state)
                    node, state = key, None
                state = yield from add(key, state, value)
        if node is not None:
            yield from close(node, state)

    def batched(rows, names, types):
        held = []
        for row in rows:
            held.append(row)
            if len(held) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    def join_ids(batches):
        def add(key, held, conv_id):
            held = held or [conv_id, [], 0]
            held[1].append(str(conv_id))
            held[2] += len(held[1][-1]) + 1
            if held[2] >= LIST_PART:
                yield from close(key, held)
                return None
            return held

        def close(key, held):
            if held:
                yield *key, held[0], ",".join(held[1])

        yield from batched(runs(batches, add, close), [*NODE, "first_id", "ids"], [pa.int64()] * 4 + [pa.string()])

    def hash_ids(batches):
        def add(key, digest, ids):
            if digest is None:
                digest = hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
            return digest
            yield

        def close(key, digest):
            yield *key, digest.hexdigest()

        yield from batched(runs(batches, add, close), [*NODE, "ends_sha256"], [pa.int64()] * 3 + [pa.string()])

    ends = steps.where("last").select(*NODE, "conv_id")
    parts = (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
             .mapInArrow(join_ids, "depth long, high long, low long, first_id long, ids string"))
    return (parts.repartition(*NODE).sortWithinPartitions(*NODE, "first_id").select(*NODE, "ids")
            .mapInArrow(hash_ids, "depth long, high long, low long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``conversations`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest conversation that begins with the node's turns; ``n_convs`` counts
    them. ``saved_tokens`` sums, over the subtree, the words of a node's last turn for every
    conversation but one. A null role or text counts as empty, a null turn comes first, repeated
    turns count each time, and rows without a ``conv_id`` take no part. Without conversations there is no node.
    """
    pieces = with_shared_openings(stored(numbered_turns(conversations), "numbered-turns"))
    steps = stored(paths(pieces), "conversation-paths")
    nodes = stored(steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.min("up_high").alias("up_high"), F.min("up_low").alias("up_low")), "trie-nodes")
    if nodes.isEmpty():
        return nodes.sparkSession.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, "
                                                  "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_high").alias("high"),
                                                F.col("up_low").alias("low")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                     .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"))
                     .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "counted-nodes")
    totals = subtree_sums(counted.select(*NODE, "conv_id", "n_leaves", "saved_tokens"), steps, ["n_leaves", "saved_tokens"])
    # The root or a common first turn may have very many children.
    parents = counted.where("n_children > 0").select(
        F.struct((F.col("depth") + 1).alias("depth"), F.col("high").alias("up_high"), F.col("low").alias("up_low")).alias("up"),
        F.col("conv_id").alias("parent_conv_id"), "n_children")
    lower = counted.where("depth > 0").select(*NODE, F.struct("depth", "up_high", "up_low").alias("up"))
    above = join_per_key(lower, parents, "up", "n_children").select(*NODE, "parent_conv_id")
    no_ends = hashlib.sha256(b"").hexdigest()
    return (counted.drop("n_leaves", "saved_tokens").join(totals, NODE).join(above, NODE, "left").join(hashed_ends(steps), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(no_ends)).alias("ends_sha256")))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return prefix_trie(read_table(spark, tables_dir, "conversations"))
