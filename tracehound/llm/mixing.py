"""Mix sources to target weights by a low-discrepancy schedule.

Each source's documents, in shuffled order, form one stream of words that is cut into blocks
of equal length. The mix is a sequence of slots. Slot i looks up the i-th golden-ratio point
in the sources' cumulative shares, and the source it falls to takes its next block; a stream
that ends starts again. The slots a source wins thus decide how many words the mix takes from
it, and every stretch of the mix, the whole included, is within a few blocks of the targets.
"""

from __future__ import annotations

from decimal import Decimal, getcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracehound.llm.ranks import running_total
from tracehound.llm.words import text_or_empty, word_count
from tracehound.session import stored
from tracehound.sources.tables import read_table

#: Words in a block, and how often a document may be used at most.
BLOCK_WORDS, MOST_REPEATS = 512, 3
#: Slots that a mix has at least: small corpora get shorter blocks, as a few blocks matter there.
LEAST_SLOTS = 1 << 16


def golden_point(i: Column) -> Column:
    """The fractional part of ``i`` times the golden ratio, exact to 9 digits up to 2**40."""
    getcontext().prec = 40
    ratio = (Decimal(5).sqrt() - 1) / 2
    high = float(ratio * 2**20 % 1)
    return F.pmod(F.shiftright(i, 20) * F.lit(high) + F.pmod(i, F.lit(2**20)) * F.lit(float(ratio)), F.lit(1.0))


def source_targets(rows: DataFrame) -> DataFrame:
    """``source, source_size, target`` from rows with ``source`` and ``size``.

    Sources in code-point order (null last) weigh 1, 2, 3, 1, 2, 3, ... and share all words.
    A target stops at three times its source's size; what is left over goes to the others by
    weight. In order of size per weight the stopped sources come first, so running sums find
    the common level at once.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(by_room), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0))))
    return (rows.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.col("number") % 3 + 1)
            .withColumn("most", F.col("source_size") * MOST_REPEATS)
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
                (F.col("most") / F.col("weight")).alias("room"), F.col("number").alias("number"),
                F.col("level").alias("level")))).over(everything)["level"])
            .select("source", "number", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def slots_of(targets: DataFrame, slots: int) -> DataFrame:
    """``number, slot``: the source that each of the mix's slots falls to."""
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    shares = (targets.where("target > 0")
              .withColumn("from", F.coalesce(F.sum("target").over(before), F.lit(0.0)) / F.sum("target").over(Window.partitionBy()))
              .withColumn("to", F.lead("from", 1, 1.0).over(Window.orderBy("number"))))
    # Shares and points meet in equal bins of the unit interval.
    bins = 1024
    grid = shares.select("number", "from", "to", F.explode(F.sequence(
        F.least(F.floor(F.col("from") * bins), F.lit(bins - 1)),
        F.least(F.floor(F.col("to") * bins), F.lit(bins - 1)))).alias("bin"))
    points = (targets.sparkSession.range(slots).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("point"))
              .withColumn("bin", F.floor(F.col("point") * bins)))
    return points.join(grid, "bin").where("point >= `from` AND point < `to`").select("number", "slot")


def schedule(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The uses of every row in the mix, and the sources' targets.

    ``rows``: stored ``row, doc_id, source, size``. Returns ``row, turn, words, slot``: in its
    ``turn``-th pass over the source the mix takes the first ``words`` words of the row, from
    ``slot`` on. A source gives one block for every slot it wins, so it meets its target to a
    few blocks. No row is used more than three times: slots beyond that stay empty.
    """
    targets = stored(source_targets(rows), "targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    length = max(1, min(BLOCK_WORDS, total // LEAST_SLOTS))
    slots = stored(slots_of(targets, -(-total // length)), "slots")
    won = slots.groupBy("number").agg((F.count("*") * length).alias("stop"))
    ranked = running_total(slots, ["number"], F.shiftright("slot", 16), ["slot"], F.lit(1), "rank")
    order = F.xxhash64(F.lit("mix"), "doc_id", "size")
    shuffled = rows.withColumn("order", order)
    placed = (running_total(shuffled, ["source"], F.shiftrightunsigned("order", 54), ["order", "doc_id"],
                            F.col("size"), "at").alias("r")
              .join(targets.join(won, "number").alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
              .select("row", "size", "at", "number", "source_size", "stop"))
    block = lambda position: F.floor(position / length)
    turns = (placed.where("size > 0")
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))).alias("turn"))
             .withColumn("start", F.col("at") + F.col("turn") * F.col("source_size"))
             .withColumn("end", F.least(F.col("start") + F.col("size"), F.col("stop")))
             .where("start < end"))
    pieces = (turns.select("*", F.explode(F.sequence(block(F.col("start")), block(F.col("end") - 1))).alias("rank"))
              .withColumn("words", F.least("end", (F.col("rank") + 1) * length) - F.greatest("start", F.col("rank") * length)))
    uses = (pieces.join(ranked, ["number", "rank"])
            .groupBy("row", "turn").agg(F.sum("words").alias("words"), F.min("slot").alias("slot")))
    return uses, targets


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix in its order: repeated, left out or, at a source's end, cut to fit.

    Returns the columns of ``documents``; a document appears once for every time the mix uses
    it. At most one use per source is cut; its words are then joined by single spaces, and
    ``n_chars``, if present, follows. Documents without words are left out.
    """
    rows = stored(documents.withColumn("__row", F.monotonically_increasing_id())
                  .withColumn("__size", word_count(text_or_empty())), "mix-documents")
    uses, _ = schedule(rows.select(F.col("__row").alias("row"), "doc_id", "source", F.col("__size").alias("size")))
    words = F.slice(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)")), F.lit(1), F.col("__words").cast("int"))
    text = F.when(F.col("__words") < F.col("__size"), F.array_join(words, " ")).otherwise(F.col("text"))
    mixed = rows.join(uses.select(F.col("row").alias("__row"), F.col("words").alias("__words"), F.col("slot").alias("__slot")), "__row")
    mixed = mixed.withColumn("text", text)
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.when(F.col("__words") < F.col("__size"), F.length("text"))
                                 .otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType))
    return mixed.orderBy("__slot", "__row").select(*documents.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's target."""
    rows = stored(read_table(spark, tables_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        word_count(text_or_empty()).alias("size")), "mix-rows")
    uses, targets = schedule(rows)
    taken = uses.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return (rows.join(taken, "row", "left").alias("r")
            .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"))
