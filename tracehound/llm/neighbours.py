"""Approximate nearest neighbours by cosine, with a graph that NN-descent builds.

Every distinct vector is a node linked to the nearest ones found so far. Neighbours of
neighbours are likely to be near too: in each round the nodes around every node are compared
with each other, and each keeps the best. Rounds end when few links are new. A query then
walks the graph greedily: it compares itself with the neighbours of the nearest nodes it
knows until these no longer change.

Nodes are handled in groups of bounded size. A group gets each vector that it needs once, and
sends each node at most as many candidates as it can keep, with one message to each group that
holds some of these nodes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracehound.llm.vectors import finite_vectors, usual_length
from tracehound.operators.skew import join_per_key
from tracehound.session import stored
from tracehound.sources.tables import read_table

#: Links of a node, and how many new ones, old ones and links from others it compares in a round.
LINKS, COMPARED = 32, 16
#: The descent ends when a smaller share of all links is new.
FRESH_SHARE = 0.2
#: Nodes that a query keeps during its walk, and those whose exact similarity is taken at the end.
BEAM, EXACT = 192, 24
#: Nodes in a group, about, and nodes compared with each other to start with.
GROUP, START = 4000, 256

LINK = "array<struct<score:float,node:long,old:boolean>>"


def group_of(node: str | Column, groups: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(groups))


def nodes_of(links: Column) -> Column:
    """A row for each link's node."""
    return F.explode(F.transform(links, lambda x: x["node"]))


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles of length 1) of rows whose vector is finite, of the usual length and not zero."""
    length = usual_length(embeddings)

    def scale(batches):
        for batch in batches:
            rows, matrix = finite_vectors(batch.column("embedding"), length)
            largest = np.abs(matrix).max(axis=1, initial=0)
            rows, matrix = rows[largest > 0], matrix[largest > 0] / largest[largest > 0, None]
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), pa.array(list(matrix), pa.list_(pa.float64()))],
                                             names=["vec_id", "vector"])

    rows = embeddings.select("vec_id", "embedding").where("vec_id IS NOT NULL")
    return rows.mapInArrow(scale, "vec_id long, vector array<double>")


def packed(vectors: np.ndarray) -> list[bytes]:
    """Vectors as half-precision bytes, near enough to compare neighbours."""
    return [v.tobytes() for v in vectors.astype(np.float16)]


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float16).reshape(len(values), -1).astype(np.float32)


def best_links(owner: np.ndarray, node: np.ndarray, score: np.ndarray, old: np.ndarray, most: int):
    """The ``most`` best links of each owner, each node once, sorted by owner and falling score."""
    order = np.lexsort([~old, node, owner])  # of equal links, the old one stays
    owner, node, score, old = (x[order] for x in (owner, node, score, old))
    once = np.append(True, (owner[1:] != owner[:-1]) | (node[1:] != node[:-1]))[:len(owner)]
    owner, node, score, old = (x[once] for x in (owner, node, score, old))
    order = np.lexsort([node, -score, owner])
    owner, node, score, old = (x[order] for x in (owner, node, score, old))
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
    rank = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
    kept = rank < most
    return owner[kept], node[kept], score[kept], old[kept]


def links_table(owner, node, score, old) -> pa.Table:
    """``node, links`` from links sorted by owner."""
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
    struct = pa.StructArray.from_arrays([pa.array(score, pa.float32()), pa.array(node, pa.int64()), pa.array(old, pa.bool_())],
                                        names=["score", "node", "old"])
    links = pa.ListArray.from_arrays(pa.array(np.append(starts, len(owner)), pa.int32()), struct)
    return pa.table({"node": pa.array(owner[starts], pa.int64()), "links": links})


def flat_links(table: pa.Table):
    """The owner, node, score and old columns of a table of links."""
    links = table.column("links").combine_chunks()
    links = links if isinstance(links, pa.ListArray) else pa.concat_arrays(links.chunks)
    sizes = np.diff(links.offsets.to_numpy())
    flat = links.flatten()
    return (np.repeat(table.column("node").to_numpy(), sizes), flat.field("node").to_numpy(),
            flat.field("score").to_numpy(), flat.field("old").to_numpy(zero_copy_only=False))


def messages(owner, node, score, home: np.ndarray) -> pa.Table:
    """``home, node, other, score``: the links as one row of lists for each group that their owners belong to."""
    order = np.argsort(home, kind="stable")
    groups, starts = np.unique(home[order], return_index=True)
    offsets = pa.array(np.append(starts, len(home)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v[order], t))
             for v, t in ((owner, pa.int64()), (node, pa.int64()), (score, pa.float32()))]
    return pa.table([pa.array(groups, pa.int64()), *lists], names=["home", "node", "other", "score"])


def flat_column(table: pa.Table, name: str) -> np.ndarray:
    """The values of all lists in a column, one after the other."""
    values = pc.list_flatten(table.column(name).combine_chunks())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.to_numpy(zero_copy_only=False)


def sent_vectors(asked: pa.Table, known: pa.Table) -> pa.Table:
    """``home, group, others, limits, vectors``: what a group (``home``) sends to each group that asks for
    some of its nodes, as one row with their vectors joined."""
    node = known.column("other").to_numpy()
    order = np.argsort(node)
    node, limit = node[order], known.column("limit").to_numpy()[order]
    vectors = unpacked(known.column("vector"))[order].astype(np.float16) if len(node) else np.empty((0, 0), np.float16)
    others = flat_column(asked, "others")
    at = np.searchsorted(node, others)
    ends = np.cumsum([0, *pc.list_value_length(asked.column("others")).to_pylist()])
    offsets = pa.array(ends, pa.int32())
    return pa.table([asked.column("home"), asked.column("group"), pa.ListArray.from_arrays(offsets, pa.array(others, pa.int64())),
                     pa.ListArray.from_arrays(offsets, pa.array(limit[at], pa.float32())),
                     pa.array([vectors[at[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    names=["home", "group", "others", "limits", "vectors"])


def answered_links(graph: pa.Table, found: pa.Table) -> pa.Table:
    """The links of a group's nodes, with those that messages bring."""
    new = [flat_column(found, c) for c in ("node", "other", "score")]
    return links_table(*best_links(*map(np.concatenate, zip(flat_links(graph), (*new, np.zeros(len(new[0]), bool)))), LINKS))


def merged_links(table: pa.Table) -> pa.Table:
    """One row of best links for each node, from rows that may repeat nodes."""
    return links_table(*best_links(*flat_links(table), LINKS))


def first_links(nodes: DataFrame, groups: int) -> DataFrame:
    """``node, links`` among nodes that lie next to each other in three random orders.

    An order sorts nodes by the sides of random planes that they lie on, then by one distance;
    runs of START nodes are compared in full, however many nodes share their sides.
    """
    planes = int(np.ceil(np.log2(max(2, nodes.count() / START))))

    def runs(seed: int) -> DataFrame:
        def place(batches):
            for batch in batches:
                vectors = unpacked(batch.column("vector"))
                ways = np.random.default_rng(seed).standard_normal((vectors.shape[1], min(planes, 40) + 1)).astype(np.float32)
                at = vectors @ ways
                sides = (at[:, 1:] > 0) @ (1 << np.arange(at.shape[1] - 1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("vector"), pa.array(sides), pa.array(at[:, 0])],
                                                 names=["node", "vector", "sides", "at"])

        def compare(batches):
            for batch in batches:
                node, vectors = batch.column("node").to_numpy(), unpacked(batch.column("vector"))
                for low in range(0, len(node), START):
                    low = max(0, min(low, len(node) - START))  # the last run is as long as the others
                    own, x = node[low:low + START], vectors[low:low + START]
                    score = x @ x.T
                    a, b = np.nonzero(~np.eye(len(own), dtype=bool))
                    if len(a):
                        table = links_table(*best_links(own[a], own[b], score[a, b], np.zeros(len(a), bool), LINKS))
                        yield from table.combine_chunks().to_batches()

        placed = nodes.mapInArrow(place, "node long, vector binary, sides long, at float")
        return (placed.repartitionByRange("sides", "at", "node").sortWithinPartitions("sides", "at", "node").select("node", "vector")
                .mapInArrow(compare, f"node long, links {LINK}"))

    found = runs(0).unionAll(runs(1)).unionAll(runs(2))
    return found.groupBy(group_of("node", groups)).applyInArrow(merged_links, f"node long, links {LINK}")


def descent_round(graph: DataFrame, nodes: DataFrame, groups: int) -> DataFrame:
    """``graph`` with the links that comparing the nodes around every node has found."""
    fresh = F.slice(F.filter("links", lambda x: ~x["old"]), 1, COMPARED)
    used = F.slice(F.filter("links", lambda x: x["old"]), 1, COMPARED)
    out = graph.select("node", nodes_of(fresh).alias("other"))
    chance = Window.partitionBy("node").orderBy(F.xxhash64("node", "other"), "other")
    back = (out.select(F.col("other").alias("node"), F.col("node").alias("other"))
            .withColumn("rank", F.row_number().over(chance)).where(F.col("rank") <= COMPARED).drop("rank"))
    around = out.unionAll(back).withColumn("fresh", F.lit(True)).unionAll(
        graph.select("node", nodes_of(used).alias("other"), F.lit(False).alias("fresh")))
    around = around.withColumn("group", group_of("node", groups))
    limits = graph.select(F.col("node").alias("other"), F.when(F.size("links") >= LINKS, F.element_at("links", -1)["score"])
                          .otherwise(F.lit(-2.0)).cast("float").alias("limit"))
    asked = (around.groupBy(group_of("other", groups).alias("home"), "group")
             .agg(F.collect_set("other").alias("others")))
    known = nodes.withColumnRenamed("node", "other").join(limits, "other").withColumn("home", group_of("other", groups))
    needed = asked.groupBy("home").cogroup(known.groupBy("home")).applyInArrow(
        sent_vectors, "home long, group long, others array<long>, limits array<float>, vectors binary")

    def compare(lists: pa.Table, sent: pa.Table) -> pa.Table:
        if not lists.num_rows:
            return messages(*(np.empty(0, t) for t in (np.int64, np.int64, np.float32, np.int64)))
        others, limit = (flat_column(sent, c) for c in ("others", "limits"))
        home = np.repeat(sent.column("home").to_numpy(), pc.list_value_length(sent.column("others")).to_numpy())
        order = np.argsort(others)
        x = np.frombuffer(b"".join(sent.column("vectors").to_pylist()), np.float16).reshape(len(others), -1)
        others, x, limit, home = others[order], x[order].astype(np.float32), limit[order], home[order]
        node, fresh = lists.column("node").to_numpy(), lists.column("fresh").to_numpy(zero_copy_only=False)
        member = np.searchsorted(others, lists.column("other").to_numpy())
        order = np.lexsort([member, ~fresh, node])
        node, fresh, member = node[order], fresh[order], member[order]
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(node))))
        at = np.arange(len(node)) - starts[row]
        table = np.full((len(starts), 3 * COMPARED), -1)
        table[row, at] = member
        is_new = np.zeros(table.shape, bool)
        is_new[row, at] = fresh
        kept, held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32), np.empty(0, bool)], []

        def settle():
            joined = [np.concatenate(v) for v in zip(kept, *held)]
            held.clear()
            return list(best_links(*joined, LINKS))

        for low in range(0, len(table), 200):
            part, new = table[low:low + 200], is_new[low:low + 200]
            vector = x[part]
            score = vector @ vector.transpose(0, 2, 1)
            real = (part >= 0)[:, :, None] & (part >= 0)[:, None, :] & (part[:, :, None] != part[:, None, :])
            better = real & (new[:, :, None] | new[:, None, :]) & (score > limit[part][:, :, None])
            i, a, b = np.nonzero(better)
            held.append([part[i, a], part[i, b], score[i, a, b], np.zeros(len(i), bool)])
            if sum(len(h[0]) for h in held) > 2_000_000:
                kept = settle()
        owner, other, score, _ = settle()
        return messages(others[owner], others[other], score, home[owner])

    found = around.groupBy("group").cogroup(needed.groupBy("group")).applyInArrow(
        compare, "home long, node array<long>, other array<long>, score array<float>")
    # Links that were compared now count as old; the first COMPARED new ones of each node were.
    position = F.aggregate("links", F.struct(F.lit(0).alias("n"), F.array().cast(LINK).alias("made")), lambda s, x: F.struct(
        (s["n"] + F.when(x["old"], 0).otherwise(1)).alias("n"),
        F.array_append(s["made"], F.struct(x["score"].alias("score"), x["node"].alias("node"),
                                           (x["old"] | (s["n"] < COMPARED)).alias("old"))).cast(LINK).alias("made")))["made"]
    marked = graph.select("node", position.alias("links"), group_of("node", groups).alias("home"))
    return marked.groupBy("home").cogroup(found.groupBy("home")).applyInArrow(answered_links, f"node long, links {LINK}")


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``node, links``: the LINKS nearest nodes that NN-descent finds for each of ``nodes`` (``node, vector``)."""
    groups = max(1, round(nodes.count() / GROUP))
    graph, share = stored(first_links(nodes, groups), "first-links"), 1.0
    while share >= FRESH_SHARE:
        graph = stored(descent_round(graph, nodes, groups), "neighbour-links")
        fresh, every = graph.agg(F.sum(F.size(F.filter("links", lambda x: ~x["old"]))), F.sum(F.size("links"))).first()
        share = (fresh or 0) / max(every or 0, 1)
    return graph


def greedy_search(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """``node, links``: the nearest nodes that each of ``queries`` (``node``) meets on its walk.

    A query starts at its own place in the graph. It keeps the BEAM nearest nodes and moves on
    from those it has not visited; ``old`` marks visited ones.
    """
    groups = max(1, round(nodes.count() / GROUP))
    ends = graph.select("node", F.explode("links.node").alias("other"))
    near = Window.partitionBy("node").orderBy(F.xxhash64("node", "other"), "other")
    back = (ends.select(F.col("other").alias("node"), F.col("node").alias("other"))
            .withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= LINKS).drop("rank"))
    ways = stored(ends.unionAll(back).groupBy("node").agg(F.collect_set("other").alias("others")), "neighbour-ways")
    asked = stored(queries.join(nodes, "node"), "queries")
    beams = stored(graph.join(queries, "node", "left_semi"), "beams")

    def score(asking: pa.Table, vectors: pa.Table) -> pa.Table:
        if not asking.num_rows:
            return links_table(*(np.empty(0, t) for t in (np.int64, np.int64, np.float32, bool)))
        others = vectors.column("other").to_numpy()
        order = np.argsort(others)
        others, x = others[order], unpacked(vectors.column("vector"))[order]
        y, made = unpacked(asking.column("vector")), []
        for query, own, limit, wanted in zip(asking.column("node").to_pylist(), y, asking.column("limit").to_pylist(),
                                             asking.column("others").combine_chunks()):
            at = np.searchsorted(others, wanted.values.to_numpy())
            similar = x[at] @ own
            good = similar > limit
            made.append((np.full(good.sum(), query), others[at[good]], similar[good], np.zeros(good.sum(), bool)))
        return links_table(*best_links(*(np.concatenate(c) for c in zip(*made)), BEAM))

    def keep(table: pa.Table) -> pa.Table:
        return links_table(*best_links(*flat_links(table), BEAM))

    while True:
        open_ = beams.select("node", nodes_of(F.filter("links", lambda x: ~x["old"])).alias("at"))
        if open_.isEmpty():
            return beams
        met = (open_.join(ways.withColumnRenamed("node", "at"), "at").select("node", F.explode("others").alias("other")).distinct()
               .where("other != node").groupBy("node", group_of("other", groups).alias("group"))
               .agg(F.collect_list("other").alias("others")))
        known = beams.select("node", F.col("links.node").alias("known"), F.when(
            F.size("links") >= BEAM, F.element_at("links", -1)["score"]).otherwise(F.lit(-2.0)).cast("float").alias("limit"))
        asking = (met.join(known, "node").withColumn("others", F.array_except("others", "known")).where(F.size("others") > 0)
                  .drop("known").join(asked, "node"))
        placed = nodes.select(F.col("node").alias("other"), "vector", group_of("node", groups).alias("group"))
        found = asking.groupBy("group").cogroup(placed.groupBy("group")).applyInArrow(score, f"node long, links {LINK}")
        visited = beams.select("node", F.transform("links", lambda x: F.struct(
            x["score"].alias("score"), x["node"].alias("node"), F.lit(True).alias("old"))).cast(LINK).alias("links"))
        beams = stored(visited.unionAll(found).groupBy(group_of("node", groups)).applyInArrow(keep, f"node long, links {LINK}"), "beams")


def nearest_neighbours(embeddings: DataFrame, is_query: Column, most: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that meets ``is_query`` the ``most`` nearest other
    rows found, by the cosine of their vectors, nearest first and ties to the smaller ``vec_id``.

    Rows without an id and vectors that are null, zero, of an unusual length or hold null or non-finite
    entries take no part. Copies of a vector are one node of the graph, but each can be found. Rows that share
    an id count as one row: they are never each other's neighbours.
    """
    rows = stored(unit_vectors(embeddings).withColumn("row", F.monotonically_increasing_id()), "unit-vectors")
    same = Window.partitionBy("a", "b").orderBy("vec_id", "row")
    slim = rows.select("vec_id", "row", F.xxhash64(F.lit(1), "vector").alias("a"), F.xxhash64(F.lit(2), "vector").alias("b")).distinct()
    members = slim.groupBy("vec_id", "a", "b").agg(F.min("row").alias("row"))
    # Of many copies only those with the smallest ids can be among the nearest.
    first = stored(members.withColumn("place", F.row_number().over(same)).where(F.col("place") <= most + 1), "copies")
    chosen = rows.join(first.where("place = 1").select("row", "a", "b"), "row")

    def pack(batches):
        for batch in batches:
            vectors = batch.column("vector")
            matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1) if len(vectors) else np.empty((0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed(matrix), pa.binary())], names=["node", "vector"])

    nodes = stored(chosen.select(F.col("row").alias("node"), "vector").mapInArrow(pack, "node long, vector binary"), "nodes")
    keys = chosen.select(F.col("row").alias("node"), "a", "b")
    asking = members.where(is_query).select(F.col("vec_id").alias("query_id"), "a", "b")
    counted = stored(asking.groupBy("a", "b").agg(F.count("*").alias("queries")).join(keys, ["a", "b"]), "query-nodes")
    walks = greedy_search(neighbour_graph(nodes), nodes, counted.select("node"))

    # Exact similarities of the best nodes, from the original vectors; a node is near its own copies.
    found = walks.select("node", nodes_of(F.slice("links", 1, EXACT)).alias("other")).unionAll(
        counted.select("node", F.col("node").alias("other")))
    exact = rows.select("row", "vector")
    cosine = F.aggregate(F.zip_with("x", "y", lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    scored = (found.join(exact.select(F.col("row").alias("node"), F.col("vector").alias("x")), "node")
              .join(exact.select(F.col("row").alias("other"), F.col("vector").alias("y")), "other")
              .select("node", "other", F.least(cosine, F.lit(1.0)).alias("score")))
    copies = first.join(keys.withColumnRenamed("node", "other"), ["a", "b"]).select("other", "vec_id")
    listed = (scored.join(copies, "other").groupBy("node").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, most * 2 + 2).alias("near")))
    per_node = stored(listed.join(counted, "node").select(F.struct("a", "b").alias("copy"), "near", "queries"), "nearest")
    answers = join_per_key(asking.select("query_id", F.struct("a", "b").alias("copy")), per_node, "copy", "queries")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, most)
    return answers.select("query_id", F.posexplode(others).alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
