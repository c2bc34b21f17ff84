"""Networks behind failing requests: hierarchical heavy hitters over address prefixes."""

from __future__ import annotations

import ipaddress
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tracehound.session import stored

#: Parts of an address that name its networks, smallest network first, and bits in a part.
IPV4_PREFIXES, IPV4_BITS = [4, 3, 2, 1], 8
IPV6_PREFIXES, IPV6_BITS = [8, 4, 3, 2], 16


def _parts(text: str) -> list[str] | None:
    """An address' four decimal or eight four-digit hexadecimal parts; None for other texts."""
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    if address.version == 4:
        return text.split(".")
    return None if address.scope_id else address.exploded.split(":")


@F.pandas_udf(ArrayType(StringType()))
def address_parts(texts: pd.Series) -> pd.Series:
    return texts.map(_parts)


def heavy_networks(reqs: DataFrame, share: float = 0.01) -> DataFrame:
    """``network, failing, own`` of networks that send more than ``share`` of the failing requests.

    ``reqs`` has ``ip`` and ``status``. Smaller networks are judged first; ``own`` leaves out what reported
    networks within have sent, so a busy address doesn't drag in its neighbours. Addresses are counted before
    their text is read, and each level adds up the counts of the one below.
    """
    counts = reqs.where("status >= 400").groupBy("ip").agg(F.count("*").alias("failing"))
    known = counts.withColumn("parts", address_parts("ip")).where("parts IS NOT NULL")
    level = stored(known.groupBy("parts").agg(F.sum("failing").alias("failing")).withColumns(
        {"own": F.col("failing"), "width": F.size("parts")}), "failing-addresses")
    least = share * (level.agg(F.sum("failing")).first()[0] or 0)
    v4 = F.col("width") == len(IPV4_PREFIXES)
    reported = []
    for small, large in zip(IPV4_PREFIXES, IPV6_PREFIXES):
        kept = F.when(v4, small).otherwise(large)
        level = level.groupBy("width", F.slice("parts", F.lit(1), kept).alias("parts")).agg(
            F.sum("failing").alias("failing"), F.sum("own").alias("own"))
        zeros = F.array_repeat(F.when(v4, "0").otherwise("0000"), F.col("width") - kept)
        lowest = F.concat("parts", zeros)
        network = F.concat(F.when(v4, F.array_join(lowest, ".")).otherwise(F.array_join(lowest, ":")), F.lit("/"),
                           (kept * F.when(v4, IPV4_BITS).otherwise(IPV6_BITS)).cast("string"))
        reported.append(level.where(F.col("own") > least).select(network.alias("network"), "failing", "own"))
        level = level.withColumn("own", F.when(F.col("own") > least, 0).otherwise(F.col("own")))
    return reduce(DataFrame.unionAll, reported)
