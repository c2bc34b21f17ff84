"""Toxicity scores by non-negative positive-unlabelled learning.

Few texts are confirmed toxic; the rest of the corpus is unlabelled, not clean. A linear model
over words is trained on both. The risk on negatives is estimated from the unlabelled texts
minus the share that toxic texts have in them (the class prior) and is kept from going below
zero, so that the model does not learn to reject unlabelled toxic texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.llm.words import hashed_sample, plain_words, scan_texts, text_parts
from tracehound.session import stored
from tracehound.sources.tables import read_table

#: The model is fitted on about this many confirmed toxic and unlabelled texts at most, chosen
#: by the hash of their ids, and on this many words.
TOXIC_SAMPLE, UNLABELLED_SAMPLE, FEATURES = 10_000, 30_000, 1024
#: Documents scored at least this toxic are rejected.
REJECT_FROM = 0.3


def id_remainder(modulus: int):
    """crc32 of the id as text, modulo ``modulus``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def fit_pu(toxic: list[np.ndarray], unlabelled: list[np.ndarray], features: int, prior: float,
           steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model, from the feature numbers of each text.

    Minimises ``prior * R(toxic, 1) + max(0, R(unlabelled, 0) - prior * R(toxic, 0))`` with
    logistic loss; where the second part is negative, the step goes against it.
    """
    def rows(texts):
        return np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate([*texts, np.empty(0, np.int64)]).astype(np.int64)

    (pr, pf), (ur, uf) = rows(toxic), rows(unlabelled)
    w, mean, square = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    w[-1] = np.log(prior / (1 - prior))

    def gradient(r, f, slope):
        g = np.bincount(f, slope[r], features + 1) / len(slope)
        g[-1] = slope.mean()
        return g

    for step in range(1, steps + 1):
        gp = np.bincount(pr, w[pf], len(toxic)) + w[-1]
        gu = np.bincount(ur, w[uf], len(unlabelled)) + w[-1]
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        d_negative = gradient(ur, uf, su) - prior * gradient(pr, pf, sp)
        d = prior * gradient(pr, pf, sp - 1) + d_negative if negative >= 0 else -d_negative
        d[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * d, 0.999 * square + 0.001 * d * d
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


class ToxicityModel:
    """Word weights; a text's score depends on which of the words it holds."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: bytes) -> float:
        known = self.weights.keys() & set(plain_words(text))
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[w] for w in sorted(known)))))


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model to ``documents`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    The class prior is the toxic share of the labelled rows. Without a confirmed toxic text
    every text scores close to 0. Documents that share an id share its label; a null id has none.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n, share = known.agg(F.count("*"), F.avg("toxic")).first()
    if not n or not share:
        return ToxicityModel({}, -20.0)
    prior = min(max(share, 1e-4), 0.9)

    ids = documents.select("doc_id")
    toxic = hashed_sample(ids.join(known.where("toxic = 1"), "doc_id", "left_semi").distinct(), "doc_id", TOXIC_SAMPLE)
    other = hashed_sample(ids.distinct(), "doc_id", UNLABELLED_SAMPLE)
    chosen = (toxic.withColumn("toxic", F.lit(1)).unionAll(other.withColumn("toxic", F.lit(0)))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("least")))

    def distinct_words(texts):
        return [[sorted(set(plain_words(t))) for t in texts]]

    sample = stored(scan_texts(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), distinct_words, "words array<binary>",
                               ["toxic", "least"]), "toxicity-sample")
    sizes = sample.agg(F.sum("toxic").alias("p"), F.sum(1 - F.col("least")).alias("u")).first()
    if not sizes.p:
        return ToxicityModel({}, -20.0)
    # Words whose share among toxic texts differs most surely from that among the others.
    p, u = F.col("p") / sizes.p, F.col("u") / max(sizes.u, 1)
    words = (sample.select("toxic", "least", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum("toxic").alias("p"), F.sum(1 - F.col("least")).alias("u")).where("p >= 3")
             .withColumn("sure", F.abs(p - u) / F.sqrt((p + u) / sizes.p + F.lit(1.0 / sizes.p**2)))
             .where("sure >= 2.5").orderBy(F.desc("sure"), "word").limit(FEATURES))
    names = [bytes(r.word) for r in words.collect()]
    number = {w: i for i, w in enumerate(names)}

    listed = F.broadcast(sample.sparkSession.createDataFrame(list(number.items()), "word binary, number int"))
    rows = (sample.withColumn("row", F.monotonically_increasing_id())
            .select("row", "toxic", "least", F.explode_outer("words").alias("word")).join(listed, "word", "left")
            .groupBy("row", "toxic", "least").agg(F.sort_array(F.collect_list("number")).alias("numbers")).toArrow())
    lists = rows.column("numbers").combine_chunks()
    numbers = np.split(lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]) if len(lists) else []
    texts = sorted(zip(rows.column("toxic").to_pylist(), rows.column("least").to_pylist(), numbers),
                   key=lambda t: (t[0], t[1], t[2].tobytes()))
    weights, bias = fit_pu([x for t, _, x in texts if t], [x for _, least, x in texts if not least] or [np.empty(0)],
                           len(names), prior)
    return ToxicityModel({w: float(weights[i]) for w, i in number.items()}, bias)


def toxicity_of(model: ToxicityModel, spark: SparkSession) -> Column:
    """The toxicity of each row's whole ``text``, from 0 to 1; null counts as empty. Only texts go through Python."""
    shared = spark.sparkContext.broadcast(model)

    def score(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], names=["text"])
        return pa.array([shared.value.score(t) for _, texts in text_parts([batch]) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")("text")


def with_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and each document's ``score``."""
    return documents.select(*keep, toxicity_of(model, documents.sparkSession).alias("score"))


def learnable(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out fourth of the ids."""
    return labels.where(id_remainder(4) != 2)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model does not reject, with their columns unchanged."""
    model = train_toxicity(documents.where(id_remainder(4) != 2), learnable(labels))
    return documents.where(toxicity_of(model, documents.sparkSession) < REJECT_FROM)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out fourth are never seen."""
    documents = read_table(spark, tables_dir, "documents")
    model = train_toxicity(documents.where(id_remainder(4) != 2), learnable(read_table(spark, tables_dir, "labels")))
    return with_toxicity(documents, model, ["doc_id"]).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
