"""Delay prediction jobs over the ``flights`` table: classifier features, the
random-forest classifier and its evaluation, and the linear arrival-delay model
used by the route planner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import delay, validation
from skyfold.plans.fares import _flights
from skyfold.plans.flight_sql import PREDICTION_FLIGHTS_SQL
from skyfold.session import run_dir
from skyfold.sources.files import read_side_input
from skyfold.sources.flight_lines import typed_lines
from skyfold.sources.sinks import write_lines
from skyfold.sources.tables import child_session, read_table

SCORE_YEAR = 2015
X = [f"x_{c}" for c in delay.ROUTING_FEATURES]


def prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that pass the prediction field checks."""
    return validation.sound_flights(_flights(spark, data_dir), "prediction")


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier feature rows and labels."""
    return delay.classifier_features(prediction_rows(spark, data_dir)).drop("year")


_PRED_ROWS_SQL = f"SELECT * FROM ({PREDICTION_FLIGHTS_SQL}) v WHERE reject_reason IS NULL"

DELAY_FEATURES_SQL = f"""
SELECT CAST(fl_num AS VARCHAR) || '_' || fl_date || '_' || crs_dep_time AS flight_key,
       coalesce(CAST(day_of_week AS DOUBLE), 0) AS day_of_week,
       coalesce(CAST(origin_airport_id AS DOUBLE), 0) AS origin_airport_id,
       coalesce(CAST(dest_airport_id AS DOUBLE), 0) AS dest_airport_id,
       coalesce(CAST(distance AS DOUBLE), 0) AS distance,
       CASE WHEN arr_delay IS NOT NULL THEN arr_delay > 0 END AS label
FROM ({_PRED_ROWS_SQL}) p
"""


def _forest_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    # The tree learner runs RDD closures that serialise the session; a session
    # that has run ``df.observe`` holds an unserialisable observation registry,
    # so training uses a child session on the same SparkContext.
    spark = child_session(spark)
    feats = delay.classifier_features(prediction_rows(spark, data_dir))
    model = delay.train_forest(feats.filter(F.col("year") < SCORE_YEAR))
    return delay.apply_forest(model, feats.filter(F.col("year") == SCORE_YEAR))


def delay_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest trained on earlier years; one predicted label per 2015 flight row."""
    return _forest_scored(spark, data_dir).select("flight_key", "delayed")


def delay_classifier_evaluation(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Train, score 2015, write prediction lines and the confusion matrix of
    predictions against actual outcomes (each row against its own truth)."""
    path = run_dir(spark, "delay_classifier_evaluation", out_dir)
    scored_path = f"{path}/scored"
    _forest_scored(spark, data_dir).select("flight_key", "label", "delayed") \
        .write.mode("overwrite").parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    verdict = F.when(F.col("delayed"), "TRUE").otherwise("FALSE")
    write_lines(scored.select(F.concat_ws("\t", "flight_key", verdict).alias("line")),
                f"{path}/predictions")
    accuracy = delay.prediction_accuracy(scored).first()
    print(f"delay classifier: {accuracy['n']} scored rows with truth, accuracy {accuracy['accuracy']}")
    matrix = delay.confusion_matrix(scored)
    matrix.write.mode("overwrite").parquet(f"{path}/confusion")
    return spark.read.parquet(f"{path}/confusion")


def score_delivered_flights(spark: SparkSession, data_dir: str, lines_path: str | None = None,
                            truth_path: str = "", out_dir: str | None = None) -> DataFrame:
    """Score delivered ``score_*`` files with a forest trained on all flights of ``data_dir``.

    ``lines_path`` holds delivered lines as Parquet (default: the table ``flight_lines``),
    ``truth_path`` text lines ``flight_key,TRUE`` (late) or ``FALSE``. A key that the truth has several times is late if one line says so.
    Returns ``source_file, line_number, flight_key, predicted, actual`` for every line to score;
    ``actual`` is null for keys without truth. ``out_dir`` also gets the predictions as text, the
    confusion matrix and the accuracy.
    """
    path = run_dir(spark, "score_delivered_flights", out_dir)
    spark = child_session(spark)  # see train_forest
    history = delay.classifier_features(prediction_rows(spark, data_dir))
    model = delay.train_forest(history)
    delivered = spark.read.parquet(lines_path) if lines_path else read_table(spark, data_dir, "flight_lines")
    lines = typed_lines(delivered).filter("_score AND NOT _header AND NOT _bad_width")
    features = delay.classifier_features(lines, "source_file", "line_number")
    truth = (read_side_input(spark, truth_path, "truth").groupBy("flight_key")
             .agg(F.max("delayed").alias("actual")))
    (delay.apply_forest(model, features).withColumnRenamed("delayed", "predicted")
     .join(truth, "flight_key", "left")
     .select("source_file", "line_number", "flight_key", "predicted", "actual")
     .write.mode("overwrite").parquet(f"{path}/scored"))
    scored = spark.read.parquet(f"{path}/scored")
    verdict = F.when(F.col("predicted"), "TRUE").otherwise("FALSE")
    write_lines(scored.select(F.concat_ws("\t", F.coalesce("flight_key", F.lit("")), verdict).alias("line")),
                f"{path}/predictions")
    delay.confusion_matrix(scored, "actual", "predicted").write.mode("overwrite").parquet(f"{path}/confusion")
    delay.prediction_accuracy(scored, "actual", "predicted").write.mode("overwrite").parquet(f"{path}/accuracy")
    return scored


# --- linear delay model --------------------------------------------------------------------------

def history_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the linear model: earlier years, flown, known delay."""
    rows = prediction_rows(spark, data_dir)
    rows = rows.filter((F.col("year") < SCORE_YEAR) & (F.col("cancelled") == 0)
                       & F.col("arr_delay").isNotNull())
    return delay.routing_features(rows)


def _weights(spark: SparkSession, values: list[float]) -> DataFrame:
    return delay.weights_table(spark, delay.ROUTING_FEATURES, values)


def fit_delay_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights of arrival delay on the thirteen features, no intercept."""
    return _weights(spark, delay.fit_least_squares(history_points(spark, data_dir), X, "arr_delay"))


def gradient_step_weights(spark: SparkSession, data_dir: str, iterations: int = 1,
                          step: float = 0.09) -> list[float]:
    return delay.gradient_descent(history_points(spark, data_dir), X, "arr_delay", iterations, step)


def gradient_step_delay_weights(spark: SparkSession, data_dir: str, iterations: int = 1,
                                step: float = 0.09) -> DataFrame:
    """The routing job's delay model: gradient descent from zero (one step of 0.09 by default)."""
    return _weights(spark, gradient_step_weights(spark, data_dir, iterations, step))


def _feature_sql(c: str) -> str:
    return f"coalesce(TRY_CAST({c} AS DOUBLE), 0)"


_HISTORY_SQL = f"""
hist AS (SELECT * FROM ({_PRED_ROWS_SQL}) p
         WHERE year < 2015 AND cancelled = 0 AND arr_delay IS NOT NULL)"""

_GD_WEIGHTS_SQL = "w AS (SELECT " + ", ".join(
    f"0.09 * avg(arr_delay * {_feature_sql(c)}) AS w_{c}" for c in delay.ROUTING_FEATURES
) + " FROM hist)"

GRADIENT_STEP_DELAY_WEIGHTS_SQL = f"WITH {_HISTORY_SQL},\n{_GD_WEIGHTS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, w_{c} AS weight FROM w" for c in delay.ROUTING_FEATURES)


def _scored_legs(spark: SparkSession, data_dir: str, weights: list[float]) -> DataFrame:
    rows = prediction_rows(spark, data_dir).filter(F.col("year") == SCORE_YEAR)
    return delay.routing_features(rows).withColumn("pred_delay", delay.dot(X, weights))


def predicted_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """2015 prediction rows with ``flight_key`` and ``pred_delay`` of the routing model."""
    weights = gradient_step_weights(spark, data_dir)
    return _scored_legs(spark, data_dir, weights).withColumn(
        "flight_key", delay.flight_key())


def predict_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay of every 2015 flight row."""
    return predicted_legs(spark, data_dir).select(
        "flight_key", "carrier_code", "fl_date", "origin", "dest", "fl_num", "pred_delay")


_PRED_SQL = "(" + " + ".join(f"w.w_{c} * {_feature_sql('s.' + c)}" for c in delay.ROUTING_FEATURES) + ")"

_SCORED_SQL = f"""WITH {_HISTORY_SQL},
{_GD_WEIGHTS_SQL},
scored AS (
  SELECT s.*, CAST(s.fl_num AS VARCHAR) || '_' || s.fl_date || '_' || s.crs_dep_time AS flight_key,
         {_PRED_SQL} AS pred_delay
  FROM ({_PRED_ROWS_SQL}) s, w WHERE s.year = 2015)"""

PREDICT_ARRIVAL_DELAY_SQL = _SCORED_SQL + """
SELECT flight_key, carrier_code, fl_date, origin, dest, fl_num, pred_delay FROM scored"""


def delay_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the routing delay model on flown 2015 flights."""
    legs = predicted_legs(spark, data_dir).filter(F.col("cancelled") == 0)
    return delay.squared_error(legs, "arr_delay", "pred_delay")


DELAY_MODEL_ERROR_SQL = _SCORED_SQL + """
SELECT CAST(count(*) AS BIGINT) AS n, avg((arr_delay - pred_delay) * (arr_delay - pred_delay)) AS mse
FROM scored WHERE cancelled = 0 AND arr_delay IS NOT NULL"""


def delay_model_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the routing delay model, load it back, and score with both copies."""
    path = run_dir(spark, "delay_model_round_trip", out_dir)
    weights = gradient_step_weights(spark, data_dir)
    delay.save_weights(_weights(spark, weights), f"{path}/model")
    loaded = delay.load_weights(spark, f"{path}/model", delay.ROUTING_FEATURES)
    rows = delay.routing_features(prediction_rows(spark, data_dir).filter(F.col("year") == SCORE_YEAR))
    return rows.select(delay.flight_key().alias("flight_key"),
                       delay.dot(X, weights).alias("pred_before"),
                       delay.dot(X, loaded).alias("pred_after"))


DELAY_MODEL_ROUND_TRIP_SQL = _SCORED_SQL + """
SELECT flight_key, pred_delay AS pred_before, pred_delay AS pred_after FROM scored"""


# --- labelled points ------------------------------------------------------------------------

def labeled_points_regression(spark: SparkSession, points: DataFrame, n_features: int = 8,
                              iterations: int = 100, step: float = 1e-8,
                              out_dir: str | None = None) -> DataFrame:
    """The linear-regression example job on ``label, features`` points: fit weights
    by full-batch gradient descent (no intercept), save the model, load it back and
    report the training error of the loaded model beside every weight."""
    path = run_dir(spark, "labeled_points_regression", out_dir)
    names = [f"x{i}" for i in range(n_features)]
    wide = points.select(F.col("label").cast("double").alias("label"),
                         *[F.col("features")[i].cast("double").alias(n)
                           for i, n in enumerate(names)])
    weights = delay.gradient_descent(wide, names, "label", iterations, step)
    delay.save_weights(delay.weights_table(spark, names, weights), f"{path}/model")
    loaded = delay.load_weights(spark, f"{path}/model", names)
    mse = wide.agg(F.avg(F.pow(F.col("label") - delay.dot(names, loaded), 2)).alias("mse"))
    table = spark.read.parquet(f"{path}/model")
    error = mse.first()["mse"]
    return table.select(
        F.regexp_extract("feature", "[0-9]+", 0).cast("int").alias("feature"), "weight",
        F.lit(error).cast("double").alias("mse"))
