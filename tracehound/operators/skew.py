"""Joining per-key results back to rows when one key may hold a large share of them.

A per-key table (one row per key, with the key's row count) joined back on the key
sends every row of a key to one task. Adaptive execution cannot split that partition:
its skew handling needs a shuffle directly under both join inputs, and the per-key
aggregate is already partitioned on the key. So keys are split explicitly: keys with
more than total / max_hot_keys rows (hence at most max_hot_keys of them) are joined by
broadcast, and the remaining keys by the usual shuffle join, which then holds no hot key.
Both branches read the same rows; the shared shuffle below them is reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count_col: str,
                 max_hot_keys: int = 10_000) -> DataFrame:
    """``rows`` joined (inner) with ``per_key`` on ``key``, hot keys by broadcast.

    ``per_key`` must hold one row per key and the key's row count in ``count_col``;
    reading its total is one small aggregate, so it should be materialised (for example
    checkpointed) by the caller.
    """
    total = per_key.agg(F.sum(count_col)).first()[0] or 0
    threshold = max(total / max_hot_keys, 1)
    hot = per_key.where(F.col(count_col) > F.lit(threshold))
    cold = per_key.where(F.col(count_col) <= F.lit(threshold))
    # At most max_hot_keys rows: a broadcast with a size bound by construction.
    hot_rows = rows.join(F.broadcast(hot), key)
    cold_rows = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key)
    return hot_rows.unionByName(cold_rows)


def join_file_table(rows: DataFrame, table: DataFrame, key: str | list[str], how: str = "inner",
                    salts: int = 64) -> DataFrame:
    """Join many rows to a table with one row per file (or other coarse key).

    All rows of one file would meet in one task in a shuffle join, and one file may hold
    a large share of the rows. Each row therefore gets one of ``salts`` salts from a hash
    of its values and the table is replicated once per salt, so a file's rows spread over
    ``salts`` tasks. Spark broadcasts the table where its bytes allow.
    """
    keys = [key] if isinstance(key, str) else list(key)
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(salts)))
    salted_table = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_rows.join(salted_table, keys + ["_salt"], how).drop("_salt")


def join_small_table(rows: DataFrame, table: DataFrame, key: str | list[str], how: str = "inner",
                     most_bytes: int = 64 << 20) -> DataFrame:
    """Join many rows to a stored table that is nearly always small, without moving the rows.

    The table's size is measured. Up to ``most_bytes`` (as text) it is broadcast; a larger one
    is joined like any per-file table.
    """
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return rows.join(F.broadcast(table), key, how) if size <= most_bytes else join_file_table(rows, table, key, how)
