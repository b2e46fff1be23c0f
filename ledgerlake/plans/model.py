"""A cancellation model for hotel bookings, trained and applied with Spark ML.

Features are the booking's own fields: stay length, party size, lead time,
price, requests, history of the guest, arrival month, and one-hot encoded
meal plan, room type and market segment.  A logistic regression is fitted
on the training share of the log and every booking is scored; the holdout
share (chosen by a hash of the booking ID, so a booking always lands on the
same side) measures how well the model generalizes.  Fitting and scoring
are distributed Spark ML stages; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.hotel import CANCELED, read_bookings

NUMERIC = [
    "lead_time", "n_adults", "n_children", "weekend_nights", "week_nights", "car_parking_space",
    "repeated_guest", "previous_cancellations", "previous_bookings_not_canceled",
    "special_requests", "month",
]
CATEGORICAL = ["meal_plan", "room_type", "market_segment"]
HOLDOUT_BUCKETS = 5  # one bucket of five held out: 20% of bookings


def _prepare(bookings: DataFrame) -> DataFrame:
    return bookings.select(
        "ID", "status", *NUMERIC, *CATEGORICAL,
        F.col("avg_room_price").cast("double").alias("avg_room_price"),
        (F.col("status") == CANCELED).cast("double").alias("label"),
        (F.pmod(F.xxhash64("ID"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("holdout"),
    )


def build_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=["avg_room_price"], outputCols=["avg_room_price_filled"], strategy="median")
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, "avg_room_price_filled", *[f"{c}_vec" for c in CATEGORICAL]],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, model])


def train_cancellation_model(bookings: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training share of the log."""
    data = _prepare(bookings)
    return build_pipeline().fit(data.where(~F.col("holdout")))


def score_bookings(model: PipelineModel, bookings: DataFrame) -> DataFrame:
    """Every booking with its cancellation probability and predicted outcome."""
    scored = model.transform(_prepare(bookings))
    return scored.select(
        "ID",
        "status",
        vector_to_array("probability")[1].alias("cancel_probability"),
        (F.col("prediction") == 1.0).alias("predicted_cancel"),
        "holdout",
    )


def booking_cancellation_model(bookings: DataFrame) -> DataFrame:
    """Train on the log and score every booking of it."""
    return score_bookings(train_cancellation_model(bookings), bookings)


def booking_cancellation_model_job(spark: SparkSession, base: str) -> DataFrame:
    return booking_cancellation_model(read_bookings(spark, base))
