"""Estimate the length of stays that have no check-out date."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile,
    rint,
)

from sojourn.functions.dates import loose_date, strict_date
from sojourn.plans.models.features import (
    MAX_DISTANCE_KM,
    MAX_LEAD_DAYS,
    FEATURE_COLUMNS,
    TRAINING_CUTOFF,
    is_booked_before,
    profile,
    with_features,
)
from sojourn.plans.stays import stay_nights, get_valid_stays
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize
from sojourn.sources.warehouse import Warehouse


def build_labeled_stays(bookings: DataFrame, feature_exprs: list[Column]) -> DataFrame:
    """Return the valid stays with their features and actual length in ``nights``."""
    return get_valid_stays(bookings, *feature_exprs).withColumn("nights", stay_nights())


def train_model(length_counts: DataFrame, path: str) -> LinearRegressionModel | None:
    """Fit the model, save it to ``path`` and reload it; return None if there are no stays.

    ``length_counts`` holds the ``count`` of stays per feature combination and ``nights``. The
    label is log(nights): its mean approximates the log of the median length, which keeps the
    absolute error low and is robust to outliers caused by mistyped years.
    """
    if length_counts.isEmpty():
        return None
    stay_count = F.sum("count")
    training_data = length_counts.groupBy(FEATURE_COLUMNS).agg(
        (F.sum(log("nights") * col("count")) / stay_count).alias("label"),
        stay_count.alias("stays"),
    )
    estimator = LinearRegression(solver="normal", regParam=1e-6, weightCol="stays")
    estimator.fit(with_features(training_data)).write().overwrite().save(path)
    return LinearRegressionModel.load(path)


def with_estimated_nights(
    stays: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add ``estimated_nights``, rounded to a whole number of at least one."""
    if model is None:
        return stays.withColumn("estimated_nights", lit(1.0))
    estimate = rint(exp(greatest("prediction", lit(0.0)))).alias("estimated_nights")
    return model.transform(with_features(stays)).select(*stays.columns, estimate)


def estimate_open_ended_stays(
    bookings: DataFrame,
    feature_exprs: list[Column],
    model: LinearRegressionModel | None,
) -> DataFrame:
    """Return ``estimated_nights`` for each booking without a valid check-out date."""
    open_ended_stays = (
        bookings.filter(strict_date("srch_co").isNull())
        .withColumn("check_in", loose_date("srch_ci"))
        .select("booking_id", *feature_exprs)
        .distinct()
    )
    return with_estimated_nights(open_ended_stays, model).select(
        "booking_id", "estimated_nights"
    )


def evaluate_estimates(scored: DataFrame, length_counts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a training-median baseline."""
    median = length_counts.agg(percentile("nights", 0.5, col("count"))).scalar()
    return scored.withColumn("median", median).agg(
        count("*").alias("stays"),
        avg(F.abs(col("estimated_nights") - col("nights"))).alias("model_error"),
        avg(F.abs(col("median") - col("nights"))).alias("baseline_error"),
    )


def estimate_stay_length(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    max_lead_days: int = MAX_LEAD_DAYS,
    max_distance_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Train on bookings made before ``cutoff`` and return stay length estimates for later ones.

    Estimates for bookings without a valid check-out date are written to
    ``estimated_stay_lengths``, and the holdout error metrics to ``stay_length_errors``. Lead time
    and distance are capped at ``max_lead_days`` and ``max_distance_km``.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    bookings = read_feed(spark, data_dir, "bookings")
    feature_exprs = profile(max_lead_days, max_distance_km)
    training_stays = build_labeled_stays(
        bookings.filter(is_booked_before(cutoff)), feature_exprs
    )
    length_counts = materialize(
        training_stays.groupBy(*FEATURE_COLUMNS, "nights").count()
    )
    model = train_model(length_counts, warehouse.folder.child("stay_length_model"))
    warehouse.overwrite(
        "estimated_stay_lengths",
        estimate_open_ended_stays(bookings, feature_exprs, model),
    )

    holdout = with_estimated_nights(
        build_labeled_stays(bookings.filter(~is_booked_before(cutoff)), feature_exprs),
        model,
    )
    scored = materialize(holdout.select("booking_id", "nights", "estimated_nights"))
    warehouse.report("stay_length_errors", evaluate_estimates(scored, length_counts))
    return scored
