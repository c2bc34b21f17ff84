"""Gradient-boosted flow classifier on Spark ML.

Stages: labels indexed by descending frequency (ties by label text), the five features
packed into a vector, features with at most four distinct values treated as categorical,
and a 10-round GBT (step 0.1, depth 5, 32 bins, logistic loss). The alert class is found
by label name in the fitted indexer, never assumed to be index 0 or 1.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracehound.operators.flows import FEATURE_NAMES

ALERT_LABEL = "DDoS"
FINITE_SUFFIX = "_finite"
MODEL_OUTPUTS = ["label", "features", "indexedFeatures", "rawPrediction", "probability", "prediction",
                 *[f + FINITE_SUFFIX for f in FEATURE_NAMES]]


def label_indexer() -> StringIndexer:
    return StringIndexer(inputCol="label_name", outputCol="label", stringOrderType="frequencyDesc")


def feature_assembler(columns: list[str] | None = None) -> VectorAssembler:
    return VectorAssembler(inputCols=columns or FEATURE_NAMES, outputCol="features")


def finite_features() -> SQLTransformer:
    """Map +-Infinity to +-Double.MAX_VALUE: the tree learner rejects infinite values,
    and the largest finite double keeps the order, so every split stays the same."""
    biggest = "1.7976931348623157E308"
    clamped = ", ".join(f"greatest(least({f}, {biggest}D), -{biggest}D) AS {f}{FINITE_SUFFIX}"
                        for f in FEATURE_NAMES)
    return SQLTransformer(statement=f"SELECT *, {clamped} FROM __THIS__")


def category_indexer(max_categories: int = 4) -> VectorIndexer:
    # Unseen categorical values are kept (scored) instead of failing the job.
    return VectorIndexer(inputCol="features", outputCol="indexedFeatures",
                         maxCategories=max_categories, handleInvalid="keep")


def gbt(seed: int = 42) -> GBTClassifier:
    return GBTClassifier(labelCol="label", featuresCol="indexedFeatures", maxIter=10,
                         stepSize=0.1, maxDepth=5, maxBins=32, lossType="logistic", seed=seed)


def train_classifier(rows: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the pipeline on complete labelled rows; fail on more than two labels.

    The learner passes over the rows some 60 times. So they are dealt evenly to all cores, however few
    pieces the input comes in, and packed into vectors once. Sorting each part makes the learner's
    sample of split points the same in each run.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions())
    columns = [*FEATURE_NAMES, "label_name"]
    dealt = rows.select(*columns).repartition(tasks).sortWithinPartitions(*columns)
    finite, assembler = finite_features(), feature_assembler([f + FINITE_SUFFIX for f in FEATURE_NAMES])
    packed = assembler.transform(finite.transform(dealt)).select("label_name", "features").persist()
    try:
        labels = [r.label_name for r in packed.select("label_name").distinct().limit(3).collect()]
        if len(labels) != 2:
            raise ValueError(f"the classifier takes two labels, found {'more, such as ' if len(labels) > 2 else ''}{labels}")
        indexer = label_indexer().fit(packed)
        categories = category_indexer().fit(packed)
        trees = gbt(seed).fit(categories.transform(indexer.transform(packed)))
        return PipelineModel([indexer, finite, assembler, categories, trees])
    finally:
        packed.unpersist()


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing any earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def labels_of(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def alert_index(model: PipelineModel, alert_label: str = ALERT_LABEL) -> float:
    """Index the fitted label indexer gave to ``alert_label``."""
    labels = labels_of(model)
    if alert_label not in labels:
        raise ValueError(f"label {alert_label!r} is not one of the model's labels {labels}")
    return float(labels.index(alert_label))


def classify(model: PipelineModel, df: DataFrame, prefix: str = "") -> DataFrame:
    """Score rows carrying the five features; the label is never needed (a row without
    one is scored too) but is carried through when present. Adds ``prediction`` and
    ``p_<label>`` probabilities, dropping the vector columns."""
    carried = df.withColumnRenamed("label_name", "_label_name") if "label_name" in df.columns else df
    scored = model.transform(carried)
    probs = vector_to_array(F.col("probability"))
    extra = {f"{prefix}p_{label}": probs.getItem(i) for i, label in enumerate(labels_of(model))}
    extra[f"{prefix}prediction"] = F.col("prediction")
    out = scored.withColumns(extra)
    out = out.drop(*[c for c in MODEL_OUTPUTS if c != f"{prefix}prediction" and c in out.columns])
    return out.withColumnRenamed("_label_name", "label_name")


def alerts(scored: DataFrame, model: PipelineModel, alert_label: str = ALERT_LABEL) -> DataFrame:
    """Scored rows predicted as ``alert_label``, whose index is looked up in the model."""
    return scored.where(F.col("prediction") == F.lit(alert_index(model, alert_label)))


def confusion(scored: DataFrame) -> DataFrame:
    """Rows per (label_name, prediction)."""
    return scored.groupBy("label_name", "prediction").agg(F.count(F.lit(1)).alias("count"))


def label_table(rows: DataFrame, alert_label: str = ALERT_LABEL) -> DataFrame:
    """label_name, rows, label_index (frequency order, ties by text) and alert flag.

    The ordered window runs over the grouped table: one row per distinct label.
    """
    counts = rows.groupBy("label_name").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.col("rows").desc(), F.col("label_name").asc())
    return counts.select("label_name", "rows",
                         (F.row_number().over(order) - 1).cast("double").alias("label_index"),
                         (F.col("label_name") == alert_label).alias("alert"))


def category_map(rows: DataFrame, max_categories: int = 4) -> list[tuple[int, str, float, int]]:
    """(position, feature, value, category) for every feature with at most
    ``max_categories`` distinct values, as the fitted vector indexer numbers them."""
    vectors = feature_assembler().transform(rows.select(*FEATURE_NAMES))
    fitted = category_indexer(max_categories).fit(vectors)
    out = []
    for position, mapping in sorted(fitted.categoryMaps.items()):
        for value, category in sorted(mapping.items(), key=lambda kv: kv[1]):
            out.append((int(position), FEATURE_NAMES[position], float(value), int(category)))
    return out
