"""Predict an order line's deal size from features available before its price is agreed."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    max_by,
    struct,
)

from tallyworks.operators.evaluation import HoldoutMetric
from tallyworks.plans.workspace import materialized

SIZES = ["Small", "Medium", "Large"]
FEATURE_COLUMNS = ["quantityordered", "msrp", "productline", "territory"]

# abs() gives a return the same deal size as the original sale. Nulls become -1 so the tree can split on them.
_NUMERIC_FEATURES_SQL = """
    SELECT *,
        coalesce(abs(double(quantityordered)), -1) AS units,
        coalesce(double(msrp), -1) AS list_price,
        coalesce(abs(double(quantityordered) * msrp), -1) AS list_value
    FROM __THIS__"""


def count_examples(orders: DataFrame) -> DataFrame:
    """Group labelled order lines by features and label, with the row count as the sample weight ``lines``."""
    return (
        orders.filter(col("dealsize").isin(SIZES))
        .groupBy(*FEATURE_COLUMNS, "dealsize")
        .agg(count("*").alias("lines"))
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a decision tree on the output of :func:`count_examples`; if empty, the model always predicts ``Medium``."""
    if examples.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 1.0D AS prediction FROM __THIS__")]
        )
    stages = [
        SQLTransformer(statement=_NUMERIC_FEATURES_SQL),
        # Feature hashing keeps the model size fixed regardless of product line and territory cardinality.
        FeatureHasher(
            inputCols=["productline", "territory"], outputCol="market", numFeatures=32
        ),
        VectorAssembler(
            inputCols=["list_value", "units", "list_price", "market"],
            outputCol="features",
        ),
        DecisionTreeClassifier(weightCol="lines", maxDepth=5, maxBins=128, seed=1),
    ]
    label = array_position(lit(SIZES), col("dealsize")) - 1
    return Pipeline(stages=stages).fit(examples.withColumn("label", label))


def predict(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add ``predicted_size`` to every order line, including those with null features."""
    predicted_size = get(lit(SIZES), col("prediction").cast("int"))
    return model.transform(orders).select(
        *orders.columns, predicted_size.alias("predicted_size")
    )


def score_latest_year(
    orders: DataFrame, model_dir: str
) -> tuple[DataFrame, HoldoutMetric]:
    """Train on all years but the latest, save the model to a new directory and score the holdout year.

    The baseline always predicts the majority class of the training data.
    """
    latest_year = lit(orders.agg(F.max("year_id")).first()[0])
    with materialized(
        count_examples(orders.filter(col("year_id") < latest_year))
    ) as examples:
        model = fit(examples)
        class_counts = examples.groupBy("dealsize").agg(F.sum("lines").alias("lines"))
        majority_class = class_counts.agg(
            max_by("dealsize", struct("lines", "dealsize"))
        ).first()[0]
    model.save(model_dir)

    holdout = orders.filter(col("year_id") == latest_year)
    predictions = predict(
        model,
        holdout.select("ordernumber", "orderlinenumber", *FEATURE_COLUMNS, "dealsize"),
    )
    accuracy = predictions.filter(col("dealsize").isin(SIZES)).agg(
        avg((col("predicted_size") == col("dealsize")).cast("int")),
        avg((lit(majority_class) == col("dealsize")).cast("int")),
        count("*"),
    )
    return predictions, HoldoutMetric("accuracy", *accuracy.first())
