"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring. A row lands at the hash of its key and belongs to
the next point's shard. Each shard has room for its even share of rows and no more: rows
beyond it continue clockwise to the next shard with room. Rows that find room at home never
move, so the balance costs few moves.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracehound.llm.words import text_or_empty
from tracehound.session import stored
from tracehound.sources.tables import read_table

#: Places on the ring (a power of two), and independent slices in which a place's rows are
#: numbered. Row counts for each place and slice are all that the driver sees of the rows.
PLACES, SLICES = 1024, 64


def ring_owners(spark: SparkSession, shards: int, points: int) -> list[int]:
    """The shard that owns each of the ring's places: that of the next virtual node clockwise."""
    nodes = (spark.range(shards * points)
             .select((F.col("id") % shards).cast("int").alias("shard"),
                     ring_place(F.lit("node"), F.col("id")).alias("place")))
    at = {r.place: r.shard for r in nodes.orderBy(F.desc("place"), F.desc("shard")).collect()}
    owners, owner = [0] * PLACES, at[min(at)]
    for place in reversed(range(PLACES)):
        owner = owners[place] = at.get(place, owner)
    return owners


def ring_place(*what: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*what), 64 - (PLACES - 1).bit_length()).cast("int")


def place_overflow(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple]:
    """Split every place's rows over shards so that loads differ by one row at most.

    ``counts``: rows at each place; ``owners``: the shard that owns it. Returns
    ``(place, first, last, shard, slot)``: rows ``first <= rank < last`` of the place get
    slots from ``slot`` on. The work depends on the number of places, not on the rows.
    """
    total = sum(counts.values())
    room = {s: total // shards + (s < total % shards) for s in range(shards)}
    used: dict[int, int] = defaultdict(int)
    pieces, waiting = [], []

    def put(place: int, first: int, last: int, shard: int) -> int:
        n = min(last - first, room[shard] - used[shard])
        if n > 0:
            pieces.append((place, first, first + n, shard, used[shard]))
            used[shard] += n
        return first + max(n, 0)

    for place, shard in enumerate(owners):
        n = counts.get(place, 0)
        if (left := put(place, 0, n, shard)) < n:
            waiting.append((place, left, n))
    for place, first, last in waiting:
        step = place
        while first < last:
            step = (step + 1) % len(owners)
            first = put(place, first, last, owners[step])
    return pieces


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = 16, points: int = 32) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. Rows of one key share a place on the ring but may
    overflow to several shards, so a key that holds a third of all rows keeps the balance.
    The same rows always get the same shards; equal rows are interchangeable. A null key is a
    key like any other, and an empty table stays empty. Columns of ``rows`` are kept; pass
    narrow rows, as they are shuffled once.
    """
    spark = rows.sparkSession
    content = F.xxhash64(*[F.col(c) for c in rows.columns])
    kept = stored(rows.select("*", ring_place(F.lit("key"), F.col(key)).alias("__place"), content.alias("__order"))
                  .withColumn("__part", F.pmod("__order", F.lit(SLICES)).cast("int")), "shards")

    parts = {(r["__place"], r["__part"]): r["count"] for r in kept.groupBy("__place", "__part").count().collect()}
    counts: dict[int, int] = defaultdict(int)
    offset = {}
    for (place, part), n in sorted(parts.items()):
        offset[place, part] = counts[place]
        counts[place] += n
    split = defaultdict(list)
    for place, *piece in place_overflow(counts, ring_owners(spark, shards, points), shards):
        split[place].append(piece)
    plan = [(place, part, max(first - at, 0), min(last - at, parts[place, part]), shard, slot + max(at - first, 0))
            for (place, part), at in offset.items() for first, last, shard, slot in split[place]
            if first < at + parts[place, part] and last > at]
    pieces = spark.createDataFrame(
        plan, "`__place` int, `__part` int, `__from` long, `__to` long, shard int, `__slot` long")

    rank = F.row_number().over(Window.partitionBy("__place", "__part").orderBy("__order")) - 1
    return (kept.withColumn("__rank", rank).join(F.broadcast(pieces), ["__place", "__part"])
            .where("`__rank` >= `__from` AND `__rank` < `__to`")
            .select(*rows.columns, "shard", (F.col("__slot") + F.col("__rank") - F.col("__from")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards whose row counts differ by one at most."""
    text = text_or_empty().cast("binary")
    narrow = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
