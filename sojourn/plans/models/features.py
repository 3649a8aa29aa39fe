"""Model features, derived only from a booking's own row and excluding the check-out date.

Features are discretized into a coarse *profile*. There are fewer than 300,000 possible profiles,
so one aggregation reduces any number of bookings to a small weighted training set that is cheap
for iterative algorithms to scan.
"""

from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    datediff,
    expr,
    greatest,
    least,
    lit,
    log1p,
    rint,
    when,
    zeroifnull,
)

from sojourn.functions.dates import utc_day
from sojourn.functions.numbers import is_finite

# Bookings made before this timestamp form the training set; later ones form the test set.
TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

CHANNELS = ["direct", "search", "affiliate", "email", "metasearch", "phone"]
FLAG_EXPRESSIONS = {
    "package": "is_package",
    "mobile": "is_mobile",
    "alone": "srch_adults_cnt = 1",
    "with_children": "srch_children_cnt > 0",
    "several_rooms": "srch_rm_cnt > 1",
    "weekend_arrival": "weekday(check_in) IN (4, 5)",
}
BUCKET_COLUMNS = ["lead_step", "distance_step"]
FEATURE_COLUMNS = [*FLAG_EXPRESSIONS, "channel_no", *BUCKET_COLUMNS]

# Numeric features are bucketed on a natural log scale, with this many buckets per unit.
BUCKETS_PER_LOG_UNIT = 2.5
# Larger values are data entry errors, capped so that they do not distort a linear model.
MAX_LEAD_DAYS = 730
MAX_DISTANCE_KM = 20_000


def is_booked_before(cutoff: datetime) -> Column:
    """Return whether a booking was made before ``cutoff``, or null if ``booked_at`` is null."""
    return F.col("booked_at") < lit(cutoff)


def profile(
    max_lead_days: int = MAX_LEAD_DAYS, max_distance_km: float = MAX_DISTANCE_KM
) -> list[Column]:
    """Build the ``FEATURE_COLUMNS`` expressions for bookings with a ``check_in`` date column.

    Lead time and distance are capped at their limits.
    """
    lead_days = datediff("check_in", utc_day("booked_at"))
    return [
        *(
            expr(condition).eqNullSafe(True).alias(flag)
            for flag, condition in FLAG_EXPRESSIONS.items()
        ),
        zeroifnull(array_position(lit(CHANNELS), F.col("channel"))).alias("channel_no"),
        _log_bucket(lead_days, max_lead_days).alias("lead_step"),
        _log_bucket(F.col("distance_km"), max_distance_km).alias("distance_step"),
    ]


def with_features(profiles: DataFrame) -> DataFrame:
    """Assemble ``FEATURE_COLUMNS`` into a ``features`` vector for every row.

    Null buckets become zero plus a missing indicator. Unknown channels one-hot encode to all zeros.
    """
    feature_cols = [F.col(flag) for flag in FLAG_EXPRESSIONS]
    feature_cols += [
        F.col("channel_no") == index for index in range(1, len(CHANNELS) + 1)
    ]
    for bucket in map(F.col, BUCKET_COLUMNS):
        feature_cols += [bucket.isNull(), bucket, bucket * bucket]
    feature_array = array(
        *(coalesce(col.cast("double"), lit(0.0)) for col in feature_cols)
    )
    return profiles.withColumn("features", array_to_vector(feature_array))


def _log_bucket(value: Column, max_value: float) -> Column:
    clipped = least(greatest(value, lit(0)), lit(max_value))
    return when(
        is_finite(value), rint(log1p(clipped) * BUCKETS_PER_LOG_UNIT).cast("int")
    )
