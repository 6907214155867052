"""Rating regression and agent segmentation models built on the typed performance table."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_sub,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)

from tallyworks.functions.nulls import all_not_null
from tallyworks.operators.evaluation import HoldoutMetric
from tallyworks.plans.concurrency import run_concurrently
from tallyworks.plans.workspace import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
RATING_FEATURES = ["total_chats", "response_seconds", "resolution_seconds"]
SEGMENT_FEATURES = ["avg_chats", "avg_response_seconds", "avg_resolution_seconds"]

# Log-transform the features because customers notice relative rather than absolute changes in wait time.
_LOG_FEATURES_SQL = """
    SELECT *,
        log1p(greatest(total_chats, 0)) AS log_chats,
        log1p(response_seconds) AS log_response,
        log1p(resolution_seconds) AS log_resolution
    FROM __THIS__"""
_CLIP_PREDICTION_SQL = f"""
    SELECT *, least(greatest(prediction, {LOWEST_RATING}D), {HIGHEST_RATING}D) AS predicted_rating FROM __THIS__"""
_MIDPOINT_PREDICTION_SQL = f"SELECT *, {(LOWEST_RATING + HIGHEST_RATING) / 2}D AS predicted_rating FROM __THIS__"


def filter_rated_reports(performance: DataFrame) -> DataFrame:
    """Return reports with feedback, a valid rating, a date and non-null model features."""
    has_valid_rating = (col("feedback") > 0) & col("rating").between(
        LOWEST_RATING, HIGHEST_RATING
    )
    valid_reports = performance.filter(
        has_valid_rating & all_not_null("report_date", *RATING_FEATURES)
    )
    return valid_reports.select(
        "slno", "agent", "report_date", "rating", *RATING_FEATURES
    )


def fit_rating_model(reports: DataFrame) -> PipelineModel:
    """Fit a model that adds ``predicted_rating``, falling back to the scale midpoint if ``reports`` is empty."""
    if reports.isEmpty():
        return PipelineModel([SQLTransformer(statement=_MIDPOINT_PREDICTION_SQL)])
    stages = [
        SQLTransformer(statement=_LOG_FEATURES_SQL),
        VectorAssembler(
            inputCols=["log_chats", "log_response", "log_resolution"],
            outputCol="features",
        ),
        # The normal equations need one pass; light regularisation keeps them solvable for constant features.
        LinearRegression(labelCol="rating", solver="normal", regParam=1e-4),
        SQLTransformer(statement=_CLIP_PREDICTION_SQL),
    ]
    return Pipeline(stages=stages).fit(reports)


def predict_latest_ratings(
    performance: DataFrame, model_dir: str, holdout_days: int = 14
) -> tuple[DataFrame, HoldoutMetric]:
    """Train on all but the latest ``holdout_days`` and return the holdout predictions and RMSE.

    The model is saved to ``model_dir``, which must not exist yet. The baseline predicts the mean training rating.
    """
    reports = materialize(filter_rated_reports(performance))
    last_training_day = lit(
        reports.agg(date_sub(F.max("report_date"), holdout_days)).first()[0]
    )
    training = reports.filter(col("report_date") <= last_training_day)
    model = fit_rating_model(training)
    model.save(model_dir)

    predictions = model.transform(
        reports.filter(col("report_date") > last_training_day)
    )
    training_mean = lit(training.agg(avg("rating")).first()[0])
    errors = predictions.agg(
        sqrt(avg((col("rating") - col("predicted_rating")) ** 2)),
        sqrt(avg((col("rating") - training_mean) ** 2)),
        count("*"),
    )
    holdout_metric = HoldoutMetric("root mean squared error", *errors.first())
    return (
        predictions.select(
            "slno", "agent", "report_date", "rating", "predicted_rating"
        ),
        holdout_metric,
    )


def segment_agents(
    performance: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster agents by their mean chat count, response time and resolution time on days with chats.

    The three means are log-transformed and standardised. Because k-means can converge to a poor local optimum,
    it is fitted with ``num_runs`` different seeds and the model with the lowest training cost is used.
    """
    is_eligible = (col("total_chats") > 0) & all_not_null(
        "agent", "response_seconds", "resolution_seconds"
    )
    mean_exprs = [
        avg(name).alias(alias) for name, alias in zip(RATING_FEATURES, SEGMENT_FEATURES)
    ]
    agents = materialize(
        performance.filter(is_eligible).groupBy("agent").agg(*mean_exprs)
    )
    log_features = [log1p(name) for name in SEGMENT_FEATURES]
    means, stddevs = agents.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    standardised = [
        (feature - mean) / std
        for feature, mean, std in zip(log_features, means, stddevs)
        if std and std > 1e-12
    ]
    if not standardised:
        return agents.withColumn("segment", lit(0))

    features_df = agents.withColumn("features", array_to_vector(array(*standardised)))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.005)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        agents.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.setPredictionCol("segment").transform(features_df).drop("features")
    )
