"""Predict a session's purchase propensity from its first event."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.params import STRING_VALUES, first_param_value, has_step
from footfall.operators.events import filter_with_time_and_ids
from footfall.schema import ACCOUNT, SESSION, TIME
from footfall.sources.scratch import materialize
from footfall.sources.warehouse import Warehouse

FEATURES = ("source", "device_type", "step", "event_name", "signed_in")

# L2 regularization strength, expressed in sessions so that its effect shrinks as the data grows.
_PRIOR_SESSIONS = 2.0

_MIN_PROBABILITY = 1e-6


def predict_purchases(
    events: DataFrame, cutoff_ms: int, warehouse: Warehouse
) -> DataFrame:
    """Train on events before the cutoff and score sessions that start at or after it.

    Saves the model, scores and evaluation metrics, and returns the scores.
    """
    sessions = materialize(build_session_features(events))
    examples = build_training_examples(sessions, cutoff_ms)
    model_path = warehouse.path("propensity_model")
    train(examples).write().overwrite().save(model_path)

    holdout = sessions.filter(F.col("start_ms") >= cutoff_ms)
    scores = warehouse.replace(
        "propensity_scores", score(PipelineModel.load(model_path), holdout)
    )
    base_rate = examples.agg(
        F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    ).first()[0]
    warehouse.replace("propensity_quality", evaluate_scores(scores, base_rate))
    return scores


def build_session_features(events: DataFrame) -> DataFrame:
    """Return each session's ``start_ms``, first-event ``FEATURES`` and earliest ``purchase_ms``."""
    source = first_param_value("source", STRING_VALUES)
    event_features = F.struct(
        F.col(TIME).alias("start_ms"),
        # Break timestamp ties in favour of an event with a source, as that is the landing event.
        source.isNull().alias("lacks_source"),
        source.alias("source"),
        first_param_value("device_type", STRING_VALUES).alias("device_type"),
        first_param_value("step", STRING_VALUES).alias("step"),
        "event_name",
        F.when(F.col(ACCOUNT) != "", "yes").alias("signed_in"),
    )
    return (
        filter_with_time_and_ids(events, SESSION)
        .withColumns(
            {
                "opening": event_features,
                "bought_ms": F.when(has_step("purchase"), F.col(TIME)),
            }
        )
        .groupBy(SESSION)
        .agg(F.min("opening").alias("opening"), F.min("bought_ms").alias("purchase_ms"))
        .select(SESSION, "opening.*", "purchase_ms")
    )


def build_training_examples(sessions: DataFrame, cutoff_ms: int) -> DataFrame:
    """Group sessions by features and ``label`` as of the cutoff, weighted by session count.

    Adds one featureless example per label. This keeps the model well defined when only one class
    is present, and makes it predict 0.5 when there is no training data.
    """
    label = F.when(F.col("purchase_ms") < cutoff_ms, 1).otherwise(0)
    observed = (
        sessions.filter(F.col("start_ms") < cutoff_ms)
        .groupBy(*FEATURES, label.alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    prior = sessions.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "1 AS weight"
    )
    # Sort to make the summation order deterministic, so that training is reproducible.
    examples = observed.unionByName(prior, allowMissingColumns=True).orderBy(
        *FEATURES, "label"
    )
    return materialize(examples)


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression, using feature hashing to avoid building a vocabulary."""
    total_weight = examples.agg(F.sum("weight")).first()[0]
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**12
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_SESSIONS / total_weight,
        standardization=False,
        maxIter=40,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Score ``build_session_features`` rows with a ``probability`` strictly between 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    probability = F.greatest(
        F.lit(_MIN_PROBABILITY), F.least(probability, F.lit(1 - _MIN_PROBABILITY))
    )
    scored = model.transform(sessions).withColumn(
        "purchased", F.isnotnull("purchase_ms")
    )
    return scored.select(
        SESSION, "start_ms", "purchased", probability.alias("probability")
    )


def evaluate_scores(scores: DataFrame, base_rate: float) -> DataFrame:
    """Return one row with ROC AUC, log loss and the log loss of always predicting ``base_rate``."""

    def sum_log_loss(probability: Column) -> Column:
        return F.sum(
            -F.log(F.when(F.col("purchased"), probability).otherwise(1 - probability))
        )

    # Round probabilities to limit the ROC curve to at most 10,001 thresholds.
    score_bins = scores.groupBy(F.round("probability", 4).alias("point")).agg(
        F.count_if("purchased").alias("buyers"),
        F.count_if(~F.col("purchased")).alias("others"),
        sum_log_loss(F.col("probability")).alias("loss"),
        sum_log_loss(F.lit(base_rate)).alias("base_loss"),
    )
    negatives_below = (
        F.sum("others").over(Window.orderBy("point")) - F.col("others") / 2
    )
    session_count = F.sum(F.col("buyers") + F.col("others"))
    return score_bins.withColumn("wins", F.col("buyers") * negatives_below).agg(
        F.zeroifnull(session_count).alias("sessions"),
        F.try_divide(
            F.try_divide(F.sum("wins"), F.sum("buyers")), F.sum("others")
        ).alias("auc"),
        (F.sum("loss") / session_count).alias("log_loss"),
        (F.sum("base_loss") / session_count).alias("baseline_log_loss"),
    )
