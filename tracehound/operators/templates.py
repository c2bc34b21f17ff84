"""URL templates: paths that differ only in a number or name, merged to one page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracehound.operators.skew import join_small_table
from tracehound.operators.weblog import error_flag
from tracehound.session import stored

#: Texts at one place of otherwise equal paths up to which they stay apart.
MOST_TEXTS = 50


def path_templates(reqs: DataFrame, most_texts: int = MOST_TEXTS) -> DataFrame:
    """``path, template, requests, failing`` of every distinct path of ``reqs`` (``url``, ``status``).

    Paths with the same number of parts form a group. From left to right, a part with more than
    ``most_texts`` texts in its group becomes ``*``; otherwise the group divides by that part. Groups that
    hold no more paths than that can't get a ``*`` and are done, so few paths go on to later parts. What a
    step learns is one row for each larger group, never its paths.
    """
    open_ = stored(reqs.groupBy(F.substring_index("url", "?", 1).alias("path")).agg(
        F.count("*").alias("requests"), F.sum(error_flag(F.col("status"))).cast("bigint").alias("failing"))
        .withColumn("parts", F.split("path", "/", -1)).withColumn("size", F.size("parts"))
        .withColumn("template", F.lit("")), "paths")
    done, place, group = [], 0, ["size", "template"]
    while not open_.isEmpty():
        part = F.get("parts", F.lit(place))
        texts = open_.groupBy(*group, part.alias("text")).agg(F.count("*").alias("paths"))
        groups = stored(texts.groupBy(*group).agg(F.sum("paths").alias("paths"), F.count("*").alias("texts"))
                        .where(F.col("paths") > most_texts).select(*group, (F.col("texts") > most_texts).alias("varies")), "path-groups")
        marked = join_small_table(open_, groups, group, "left")
        rest = F.array_join(F.slice("parts", place + 1, F.greatest(F.col("size") - place, F.lit(0))), "/")
        ended = F.col("varies").isNull() | (F.col("size") == place)
        slash = F.lit("/" if place else "")
        made = marked.withColumn("template", F.when(F.col("size") == place, F.col("template")).when(
            F.col("varies").isNull(), F.concat("template", slash, rest)).otherwise(
            F.concat("template", slash, F.when(F.col("varies"), "*").otherwise(part)))).withColumn("ended", ended)
        made = stored(made.drop("varies"), "templates")
        done.append(made.where("ended").select("path", "template", "requests", "failing"))
        open_, place = made.where("NOT ended").drop("ended"), place + 1
    return reduce(DataFrame.unionAll, done or [open_.select("path", "template", "requests", "failing")])


def url_templates(reqs: DataFrame, most_texts: int = MOST_TEXTS) -> DataFrame:
    """``template, paths, requests, failing``: what was asked of each page."""
    return path_templates(reqs, most_texts).groupBy("template").agg(
        F.count("*").alias("paths"), F.sum("requests").alias("requests"), F.sum("failing").alias("failing"))
