"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Fingerprints that differ in few bits agree in at least two of a few bit ranges. For each pair of
ranges the bits are reordered so that it leads; fingerprints that share it form a trie. The join walks
the trie against itself: pairs of nodes advance together bit by bit, carry the number of bits
that differ so far, and are dropped once it exceeds the limit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.llm.components import connected_components
from tracehound.llm.words import scan_texts
from tracehound.session import stored
from tracehound.sources.tables import read_table

#: Words in a shingle, and the bits in which linked fingerprints may differ.
SHINGLE, DISTANCE = 4, 4
#: Fingerprints that one group of tries holds, about; larger ranges are joined slice by slice.
GROUP = 50_000


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is in over half the hashes.

    Words are separated by white space; A-Z are lower-cased; repeated shingles count each
    time. A text of fewer words is one shingle, one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(size, len(words)) - 1:]
    first = np.concatenate([[0], ends + 1])[:len(last)]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), 1 << 16):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(first[at:at + (1 << 16)].tolist(), last[at:at + (1 << 16)].tolist())],
                          dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, keep: list[str], size: int = SHINGLE) -> DataFrame:
    """The columns ``keep`` and the ``fingerprint`` of every whole text, as a signed number."""
    def scan(texts):
        return [np.array([fingerprint(t, size) for t in texts], dtype=np.uint64).view(np.int64)]

    return scan_texts(documents, scan, "fingerprint long", keep)


class Links:
    """Linked numbers joined into groups; each group is named by its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            self.root[np.maximum(a, b)] = np.minimum(a, b)
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def join_tries(values: np.ndarray, tries: np.ndarray, limit: int, shared_bits: int = 0) -> np.ndarray:
    """Group the fingerprints that links of at most ``limit`` differing bits connect.

    ``values`` are distinct and sorted within each of the ``tries`` (trie numbers, ascending),
    where all values begin with the same ``shared_bits``. Returns for each value the first one
    of its group.
    """
    links = Links(len(values))
    starts = np.flatnonzero(np.diff(tries, prepend=-1))
    ends = np.append(starts[1:], len(values))
    # Pairs of nodes: two ranges of sorted values, the bits that differ so far, the next bit.
    stack = [(starts, ends, starts, ends, np.zeros(len(starts), np.int64), 63 - shared_bits)]
    while stack:
        a, a_end, b, b_end, differ, bit = stack.pop()
        if len(a) > 500_000:  # depth first, to bound the pairs held at once
            half = len(a) // 2
            stack += [tuple(x[s] for x in (a, a_end, b, b_end, differ)) + (bit,) for s in (slice(half), slice(half, None))]
            continue
        # Where both nodes hold one value, the remaining bits are compared at once.
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= limit)
        links.add(x[near], y[near])
        a, a_end, b, b_end, differ = (v[~single] for v in (a, a_end, b, b_end, differ))
        if not len(a):
            continue
        mask = np.uint64(1 << bit)
        a_mid, b_mid = split_nodes(values, a, a_end, mask), split_nodes(values, b, b_end, mask)
        same = a == b
        pairs = [(a, a_mid, b, b_mid, differ), (a_mid, a_end, b_mid, b_end, differ),
                 (a, a_mid, b_mid, b_end, differ + 1),
                 tuple(v[~same] for v in (a_mid, a_end, b, b_mid, differ + 1))]
        a, a_end, b, b_end, differ = (np.concatenate(v) for v in zip(*pairs))
        alive = (a < a_end) & (b < b_end) & (differ <= limit)
        stack.append(tuple(v[alive] for v in (a, a_end, b, b_end, differ)) + (bit - 1,))
    return links.root


def split_nodes(values: np.ndarray, start: np.ndarray, end: np.ndarray, mask: np.uint64) -> np.ndarray:
    """The first place in each sorted range whose value has the masked bit, by bisection."""
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        has = (values[np.minimum(middle, len(values) - 1)] & mask) != 0
        high = np.where(open_ & has, middle, high)
        low = np.where(open_ & ~has, middle + 1, low)
    return low


def range_pairs(distance: int) -> list[list[tuple[int, int]]]:
    """Pairs of bit ranges, ``(lowest bit, bits)``, of which at least one agrees within ``distance`` bits.

    As many differing bits spoil at most ``distance`` of ``distance + 2`` ranges, so two are left.
    """
    cuts = np.linspace(0, 64, distance + 3).astype(int).tolist()
    return [list(pair) for pair in combinations([(a, b - a) for a, b in zip(cuts, cuts[1:])], 2)]


def leading(values: np.ndarray, pair: list[tuple[int, int]]) -> np.ndarray:
    """The fingerprints with their bits reordered: those of ``pair`` first, then all others."""
    (low, low_bits), (high, high_bits) = pair
    others = [(0, low), (low + low_bits, high - low - low_bits), (high + high_bits, 64 - high - high_bits)]
    made = np.zeros_like(values)
    for at, bits in [*pair, *others]:
        if bits:
            made = (made << np.uint64(bits)) | ((values >> np.uint64(at)) & np.uint64((1 << bits) - 1))
    return made


def near_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints within ``distance`` bits.

    ``fingerprints`` is a stored column ``fingerprint``. Links between members of a group are
    not all listed, only enough of them to connect it, so large groups stay small. A pair's
    value that very many fingerprints share is cut into slices, and any two slices are joined
    by themselves.
    """
    pairs = range_pairs(distance)
    groups = max(1, len(pairs) * fingerprints.count() // GROUP)
    bits_of = lambda at, bits: F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << bits) - 1)
    turned = fingerprints.select("fingerprint", F.posexplode(F.array(*[
        F.shiftleft(bits_of(*a), b[1]).bitwiseOR(bits_of(*b)) for a, b in pairs])).alias("pair", "lead"))
    # Only values of more than a whole group are listed, which few of the 2^21 or so of each pair can be.
    crowded = (turned.groupBy("pair", "lead").count().where(F.col("count") > GROUP)
               .select("pair", "lead", F.ceil(F.col("count") / GROUP).cast("int").alias("slices")))
    sliced = (turned.join(F.broadcast(crowded), ["pair", "lead"], "left")
              .withColumn("slices", F.coalesce("slices", F.lit(1)))
              .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
              .withColumn("low", F.least("slice", "other")).withColumn("high", F.greatest("slice", "other")))
    grouped = sliced.select(
        F.when(F.col("slices") == 1, F.pmod(F.xxhash64("pair", "lead"), F.lit(groups)))
        .otherwise(F.xxhash64("pair", "lead", "low", "high")).alias("group"),
        "pair", "lead", "low", "high", "fingerprint")

    def join(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_numpy() for c in table.column_names}
        value = columns["fingerprint"].view(np.uint64).copy()
        for number, pair in enumerate(pairs):
            own = columns["pair"] == number
            value[own] = leading(value[own], pair)
        order = np.lexsort([value, columns["high"], columns["low"], columns["lead"], columns["pair"]])
        keys = np.stack([columns[c][order].astype(np.int64) for c in ("pair", "lead", "low", "high")])
        tries = np.cumsum(np.any(np.diff(keys, axis=1, prepend=keys[:, :1]) != 0, axis=0))
        root = join_tries(value[order], tries, distance, min(a[1] + b[1] for a, b in pairs))
        own = columns["fingerprint"][order]
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": own[linked], "b": own[root[linked]]})

    return grouped.groupBy("group").applyInArrow(join, "a long, b long")


def with_components(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """The distinct ``fingerprint`` rows and the ``component`` that links of ``distance`` bits form."""
    component = connected_components(near_links(fingerprints.select("fingerprint"), distance))
    return (fingerprints.join(component.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("component", F.coalesce("component", "fingerprint")))


def near_duplicates(documents: DataFrame, size: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included. Equal texts are always linked, and so are all texts without words. A null
    ``doc_id`` names a component only if all its documents lack an id.
    """
    rows = stored(with_fingerprints(documents, ["doc_id"], size), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    placed = with_components(distinct, distance)
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = stored(placed.join(named, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return rows.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``documents``.

    The row with the smallest id stays (null last); of rows that share it, the one with the
    smallest text hash, once. Rows are told apart by their number, so ids may repeat or lack.
    """
    rows = stored(documents.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "hash", "__row")
    prints = stored(with_fingerprints(rows.select("doc_id", F.xxhash64("text").alias("hash"), "__row", "text"),
                                      ["doc_id", "hash", "__row"]), "numbered-fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    kept = with_components(distinct).groupBy("component").agg(F.min("first").alias("first")).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(*documents.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
