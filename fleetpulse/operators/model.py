"""A delivery-time model: minutes estimated from order conditions.

An MLlib pipeline: each category (weather, traffic, vehicle, order type,
festival, city) is indexed and one-hot encoded, the courier rating is added
as a number, and a linear regression is fitted. Training times and ratings far outside
the usual range are pulled to its border first, so that no absurd value bends the
fit. With a few dozen features the
regression is solved from one distributed pass of sufficient statistics
(normal equations), so fitting scales with the data like an aggregation and
no training row passes through the driver.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schema import CATEGORY_DOMAINS

CATEGORIES: tuple[str, ...] = ("weather", "traffic", "vehicle", "order_type", "festival", "city")
MISSING_LEVEL = "(missing)"
OTHER_LEVEL = "(other)"
# Known texts of each category, so that the number of features does not grow with the data.
LEVELS = CATEGORY_DOMAINS | {"city": ("Metro", "Urban", "Semi-Urban"), "vehicle": (*CATEGORY_DOMAINS["vehicle"], "bicycle")}
LABEL = "delivery_time_min"
SKETCH_ACCURACY = 1000
_RANGE = "low double, high double, middle double"


@dataclass(frozen=True)
class UsualRange:
    """Where values are taken as they are; others count as its nearer border."""

    low: float = float("-inf")
    high: float = float("inf")
    middle: float = 0.0

    def clip(self, c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(self.low)), F.lit(self.high))


def usual_range(percentiles: list[float] | None) -> UsualRange:
    """From the 5th, 50th and 95th percentile: as far again beyond the outer two as they lie apart.

    Up to a twentieth of all values may be absurd at either end without moving it much.
    """
    if percentiles is None:
        return UsualRange()
    low, middle, high = percentiles
    return UsualRange(2 * low - high, 2 * high - low, middle)


def model_features(df: DataFrame, rating_fill: float, ratings: UsualRange = UsualRange()) -> DataFrame:
    """Categories with null as one level and all unknown texts as another; a missing rating takes ``rating_fill``."""
    levels = {
        c: F.when(F.col(c).isNull(), MISSING_LEVEL).when(F.col(c).isin(*LEVELS[c]), F.col(c)).otherwise(OTHER_LEVEL)
        for c in CATEGORIES
    }
    return df.withColumns(levels | {"rating_value": ratings.clip(F.coalesce(F.col("rating"), F.lit(rating_fill)))})


def fit_delivery_time_model(train: DataFrame) -> tuple[PipelineModel, UsualRange]:
    """Fit the model on training orders; returns it with the usual range of ratings.

    Fitting makes several passes (vocabularies, the usual ranges, the
    regression's statistics), so the narrow training projection is kept in
    memory and on disk for the fit and released afterwards; a lost block is
    recomputed from its lineage.
    """
    base = train.select(*CATEGORIES, "rating", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(base)
    finally:
        base.unpersist()


def _fit(train: DataFrame) -> tuple[PipelineModel, UsualRange]:
    sketches = [F.percentile_approx(c, [0.05, 0.5, 0.95], SKETCH_ACCURACY) for c in (LABEL, "rating")]
    times, ratings = map(usual_range, train.agg(*sketches).first())
    train = train.withColumn(LABEL, times.clip(F.col(LABEL)))
    # One indexer over all categories fits every vocabulary in a single pass.
    indexer = StringIndexer(
        inputCols=list(CATEGORIES), outputCols=[f"{c}_index" for c in CATEGORIES], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORIES],
        outputCols=[f"{c}_onehot" for c in CATEGORIES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_onehot" for c in CATEGORIES] + ["rating_value"], outputCol="features"
    )
    regression = LinearRegression(labelCol=LABEL, featuresCol="features", regParam=0.0)
    pipeline = Pipeline(stages=[indexer, encoder, assembler, regression])
    return pipeline.fit(model_features(train, ratings.middle, ratings)), ratings


def predict_delivery_minutes(model: PipelineModel, ratings: UsualRange, orders: DataFrame) -> DataFrame:
    """``(order_id, delivery_time_min, predicted_min)`` for every order given."""
    scored = model.transform(model_features(orders, ratings.middle, ratings))
    return scored.select("order_id", LABEL, F.col("prediction").cast("double").alias("predicted_min"))


def save_delivery_time_model(model: PipelineModel, ratings: UsualRange, path: str) -> None:
    """Write the model and its usual range of ratings to two new folders below ``path``."""
    model.save(f"{path}/pipeline")
    SparkSession.active().createDataFrame([astuple(ratings)], _RANGE).coalesce(1).write.parquet(f"{path}/ratings")


def load_delivery_time_model(spark: SparkSession, path: str) -> tuple[PipelineModel, UsualRange]:
    """What ``save_delivery_time_model`` wrote."""
    return PipelineModel.load(f"{path}/pipeline"), UsualRange(*spark.read.schema(_RANGE).parquet(f"{path}/ratings").first())


def split_by_date(prepared: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Orders before ``cutoff`` (yyyy-MM-dd) to learn from, and the rest to predict."""
    boundary = F.lit(cutoff).cast("date")
    return prepared.where(F.col("order_date") < boundary), prepared.where(F.col("order_date") >= boundary)
