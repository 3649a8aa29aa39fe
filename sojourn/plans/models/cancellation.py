"""Predict the probability that a booking will be cancelled."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from sojourn.plans.changes.bookings import is_cancel
from sojourn.plans.models.features import (
    MAX_DISTANCE_KM,
    MAX_LEAD_DAYS,
    FEATURE_COLUMNS,
    TRAINING_CUTOFF,
    is_booked_before,
    profile,
    with_features,
)
from sojourn.plans.stays import get_valid_stays
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize_with_count
from sojourn.sources.warehouse import Warehouse


def label_stays(
    bookings: DataFrame, changes: DataFrame, feature_cols: list[Column]
) -> DataFrame:
    """Return valid stays with ``feature_cols``, labelled by whether each was ever ``cancelled``."""
    cancellations = changes.filter(is_cancel()).select(
        "booking_id", lit(True).alias("cancelled")
    )
    stays = get_valid_stays(bookings, *feature_cols).join(
        cancellations.distinct(), "booking_id", "left"
    )
    return stays.fillna({"cancelled": False})


def train(stays: DataFrame, model_path: str) -> LogisticRegressionModel | None:
    """Fit the model, save it to ``model_path`` and reload it. Return None if there are no stays.

    Logistic regression gives calibrated probabilities, which can be used to discount visit counts.
    """
    label = col("cancelled").cast("double").alias("label")
    training_data, row_count = materialize_with_count(
        stays.groupBy(*FEATURE_COLUMNS, label).count()
    )
    if not row_count:
        return None
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    )
    estimator.fit(with_features(training_data)).write().overwrite().save(model_path)
    return LogisticRegressionModel.load(model_path)


def with_cancel_probability(
    stays: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``cancel_probability``, defaulting to zero if no model was trained."""
    if model is None:
        return stays.withColumn("cancel_probability", lit(0.0))
    probability = vector_to_array(col("probability"))[1].alias("cancel_probability")
    return model.transform(with_features(stays)).select(*stays.columns, probability)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, the mean predicted probability and the observed cancellation rate."""
    labelled = predictions.withColumn("label", col("cancelled").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability").evaluate(
        labelled
    )
    return labelled.agg(
        count("*").alias("stays"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        avg("cancel_probability").alias("mean_probability"),
        avg("label").alias("cancelled_share"),
    )


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    max_lead_days: int = MAX_LEAD_DAYS,
    max_distance_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Train on bookings before ``cutoff`` and write cancellation probabilities for later ones.

    Lead time and distance are capped at their limits. Evaluation metrics, including ROC AUC, are
    written to ``cancellation_quality``.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    bookings = read_feed(spark, data_dir, "bookings")
    changes = read_feed(spark, data_dir, "booking_changes")
    feature_cols = profile(max_lead_days, max_distance_km)
    train_stays = label_stays(
        bookings.filter(is_booked_before(cutoff)), changes, feature_cols
    )
    model = train(train_stays, warehouse.folder.child("cancellation_model"))
    test_stays = label_stays(
        bookings.filter(~is_booked_before(cutoff)), changes, feature_cols
    )
    predictions = with_cancel_probability(test_stays, model)
    saved_predictions = warehouse.overwrite(
        "cancel_probabilities",
        predictions.select("booking_id", "cancelled", "cancel_probability"),
    )
    warehouse.report("cancellation_quality", evaluate_predictions(saved_predictions))
    return saved_predictions
