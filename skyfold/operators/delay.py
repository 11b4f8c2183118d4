"""Delay features and models.

* A random-forest classifier (``pyspark.ml``) predicts whether a flight arrives late.
* A linear model of the arrival delay on thirteen schedule features: exact least
  squares through ``pyspark.ml.regression.LinearRegression`` (normal equations,
  one distributed pass), or full-batch gradient descent where each step is one
  aggregate returning thirteen numbers to the driver.

Linear weights live in a small ``feature, weight`` table; scoring is a dot
product written as a column expression, so it runs inside code generation and
a saved and reloaded model scores bit for bit the same.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators.flight_rows import flight_key
from skyfold.session import stored

CLASSIFIER_FEATURES = ["day_of_week", "origin_airport_id", "dest_airport_id", "distance"]
_ROWS_A_TASK = 100_000
# The thirteen delay-model features, in model order.
ROUTING_FEATURES = ["crs_dep_time", "crs_arr_time", "crs_elapsed", "distance_group", "distance",
                    "year", "quarter", "month", "day_of_month", "day_of_week",
                    "origin_airport_id", "dest_airport_id", "fl_num"]


def classifier_features(rows: DataFrame, *keep: str) -> DataFrame:
    """``flight_key``, the four classifier features as doubles (null as 0) and
    ``label`` (``arr_delay > 0``; null when the delay is unknown); ``year`` and
    the columns ``keep`` stay."""
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CLASSIFIER_FEATURES]
    label = F.when(F.col("arr_delay").isNotNull(), F.col("arr_delay") > 0)
    return rows.select(flight_key().alias("flight_key"), *feats, label.alias("label"), "year", *keep)


def routing_features(rows: DataFrame) -> DataFrame:
    """Add the thirteen model features as doubles (times read as plain integers, null as 0)."""
    feats = [F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)).alias(f"x_{c}")
             for c in ROUTING_FEATURES]
    return rows.select("*", *feats)


def _forest_rows(train: DataFrame) -> DataFrame:
    """Rows with a known label, dealt over all cores however the input is split.

    Flights that are equal in features and label become one row with their number as ``weight``.
    The trees keep a count per tree beside every row and read all rows again at each level, so they
    work on the routes and weekdays of a history, not on each of its flights. A task's share is
    bounded, too.
    """
    rows = stored(train.filter(F.col("label").isNotNull())
                  .groupBy(*CLASSIFIER_FEATURES, F.col("label").cast("double").alias("label_num"))
                  .agg(F.count("*").cast("double").alias("weight")), "forest-rows")
    return rows.repartition(max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / _ROWS_A_TASK)))


def train_forest(train: DataFrame, trees: int = 200, depth: int = 3, seed: int = 5043) -> PipelineModel:
    """Fit a Gini random forest on rows with a non-null boolean ``label``.

    Spark's tree learner serialises the session in its RDD closures, which fails
    once that session has run a ``df.observe`` with an ``Observation``; build
    ``train`` in a child session (``spark.newSession()``) in that case.
    """
    assembler = VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label_num", featuresCol="features", weightCol="weight",
                                    numTrees=trees, maxDepth=depth, impurity="gini",
                                    featureSubsetStrategy="sqrt", seed=seed)
    return Pipeline(stages=[assembler, forest]).fit(_forest_rows(train))


def apply_forest(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Input columns plus ``delayed`` (the predicted label)."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, (F.col("prediction") == 1.0).alias("delayed"))


def confusion_matrix(scored: DataFrame, actual: str = "label", predicted: str = "delayed") -> DataFrame:
    """``actual, predicted, n`` over rows where both are known."""
    return (scored.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
            .groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def prediction_accuracy(scored: DataFrame, actual: str = "label", predicted: str = "delayed") -> DataFrame:
    """``n, accuracy``: share of rows with a correct prediction (null when n is 0)."""
    rows = scored.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    hit = (F.col(actual) == F.col(predicted)).cast("double")
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


# --- linear delay model ------------------------------------------------------------------------

def weights_table(spark: SparkSession, features: list[str], weights: list[float]) -> DataFrame:
    return spark.createDataFrame(list(zip(features, [float(w) for w in weights])),
                                 "feature string, weight double")


def fit_least_squares(points: DataFrame, features: list[str], label: str) -> list[float]:
    """Least-squares weights without intercept (normal equations, one pass)."""
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(points)
    model = LinearRegression(featuresCol="_features", labelCol=label, fitIntercept=False,
                             regParam=0.0, standardization=False, solver="normal").fit(assembled)
    return [float(w) for w in model.coefficients]


def gradient_descent(points: DataFrame, features: list[str], label: str, iterations: int = 1,
                     step: float = 0.09) -> list[float]:
    """Full-batch gradient descent from zero, step ``step / sqrt(t)``, no intercept.

    For squared error the mean gradient is ``(X'X w - X'y) / n``, so one aggregate
    pass collects ``X'X``, ``X'y`` and ``n`` (a k x k table for k features) and every
    step is then taken on those moments; the number of passes over the points does
    not grow with the number of steps.
    """
    k = len(features)
    x = [F.col(f) for f in features]
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(k)]
    m = points.agg(*aggs).first()
    n = m["n"]
    if not n:
        return [0.0] * k
    xx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xx[i, j] = xx[j, i] = m[f"xx_{i}_{j}"] or 0.0
    xy = np.array([m[f"xy_{i}"] or 0.0 for i in range(k)])
    w = np.zeros(k)
    for t in range(1, iterations + 1):
        w = w - (step / math.sqrt(t)) * ((xx @ w - xy) / n)
    return [float(v) for v in w]


def dot(features: list[str], weights: list[float]) -> Column:
    """``sum(w_i * x_i)`` in feature order, as one column expression."""
    expr = F.lit(0.0)
    for f, w in zip(features, weights):
        expr = expr + F.lit(float(w)) * F.col(f)
    return expr


def save_weights(weights: DataFrame, path: str) -> str:
    weights.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_weights(spark: SparkSession, path: str, features: list[str]) -> list[float]:
    """Weights of a saved table, in the order of ``features``."""
    by_name = {r["feature"]: r["weight"] for r in spark.read.parquet(path).collect()}
    return [by_name[f] for f in features]


def squared_error(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """``n, mse`` over rows with a known label."""
    rows = scored.filter(F.col(label).isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("n"),
                    F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"))


def persist_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline and load it back; predictions of the copy equal the original's."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
