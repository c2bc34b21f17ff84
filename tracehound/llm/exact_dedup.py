"""Exact de-duplication that keeps frequent texts out of the shuffle.

A Misra-Gries sketch names the digests that may be frequent. One exact pass over just those
counts them and picks the row that stays; the winners are broadcast, so their copies are
settled where they are read. All other digests meet in an ordinary shuffle, which then holds
no large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracehound.llm.words import BLANKS, text_or_empty
from tracehound.session import stored
from tracehound.sources.tables import read_table

#: Digests settled by broadcast, at most, and counters the sketch holds to find them. A digest
#: with more than about one in COUNTERS of all rows is always found.
FREQUENT, COUNTERS = 1024, 4096


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in lower-case hex; null counts as empty."""
    return F.sha2(F.translate(text_or_empty(text), BLANKS, "").cast("binary"), 256)


def first_of_equals(rows: DataFrame, digest: str, prefer: list[Column]) -> DataFrame:
    """Add ``keep`` (the row that stays, a struct), ``group_size`` and ``kept`` to every row.

    Rows with the same ``digest`` are equal; the one that comes first by ``prefer`` stays.
    Exactly one row of a group is kept, repeated rows included. ``rows`` should be narrow:
    it is stored once, and rows of infrequent digests are shuffled once.
    """
    best = F.struct(*[c.alias(f"p{i}") for i, c in enumerate(prefer)], F.col("__row"))
    kept = stored(rows.withColumn("__row", F.monotonically_increasing_id()), "digests")
    ranked = kept.withColumn("__best", best)

    # One sketch per task, merged in two steps so that no task receives all of them.
    sketches = (kept.groupBy(F.floor(F.spark_partition_id() / 64).alias("part"))
                .agg(F.expr(f"approx_top_k_accumulate({digest}, {COUNTERS})").alias("sketch")))
    # Grouped by a constant, as a task without sketches would otherwise send an unreadable one.
    suspects = (sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {COUNTERS}), {FREQUENT})")
                             .alias("top"))
                .select(F.explode("top.item").alias(digest)))

    winners = stored(ranked.join(F.broadcast(suspects), digest)
                     .groupBy(digest).agg(F.min("__best").alias("keep"), F.count("*").alias("group_size"))
                     .where("group_size > 1"), "frequent-digests")

    frequent = ranked.join(F.broadcast(winners), digest)
    same = Window.partitionBy(digest)
    others = (ranked.join(F.broadcast(winners.select(digest)), digest, "left_anti")
              .withColumn("keep", F.min("__best").over(same))
              .withColumn("group_size", F.count("*").over(same)))
    return (frequent.unionByName(others)
            .withColumn("kept", F.col("keep.__row") == F.col("__row"))
            .drop("__best", "__row"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: which equal text stays, for texts equal but for white space.

    Of equal texts the longest original stays (in code points), then the smallest ``doc_id``
    (null last). ``kept`` marks the rows that stay. Empty and null texts are equal.
    """
    narrow = documents.select("doc_id", F.length(text_or_empty()).alias("n_chars"),
                              text_digest(F.col("text")).alias("text_sha256"))
    order = [-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")]
    return first_of_equals(narrow, "text_sha256", order).select(
        "doc_id", F.col("keep.p2").alias("keep_id"), "group_size", "kept", "text_sha256")


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


#: The same rows by a plain window, for tests.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""
