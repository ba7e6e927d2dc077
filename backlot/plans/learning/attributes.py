"""Predict running time and colour with an additive model of group effects.

There are too many studios and producers to fit the model weights on one machine. The model is instead a set of
tables with one effect per decade, year, studio or producer, fitted by aggregation and applied by join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from backlot.functions.dates import decade_of
from backlot.operators.columns import project
from backlot.operators.joins import lookup
from backlot.plans.learning.evaluation import (
    TRAIN,
    holdout_metrics,
    publish_predictions,
    is_in_split,
    assign_split,
)
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import materialize, materialize_with_metrics

# (grouping column, smoothing pseudo-count) pairs, in fitting order.
LENGTH_EFFECTS = (("decade", 5), ("studioname", 0.3), ("year", 10))
COLOR_EFFECTS = (("decade", 1), ("year", 10))

# Clip residuals at this many minutes; larger ones are more likely data errors than real group effects.
MAX_LENGTH_RESIDUAL = 45

# Decimal sums, unlike double sums, do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(18,6)"


def fit_group_effects(
    movies: DataFrame,
    target: Column,
    effects: Sequence[tuple[str, float]],
    largest_error: float,
    fallback: float,
) -> tuple[DataFrame, float]:
    """Fit group effects on the training split and return all movies with a ``prediction``, plus the training mean.

    Starting from that mean, each grouping in turn adds its mean residual per group, shrunk towards 0 for small
    groups. Null and unseen groups have no effect. If the training split is empty, the prediction is ``fallback``.
    """
    train_target = when(is_in_split(TRAIN), target)
    movies = movies.withColumn("decade", decade_of("year"))
    total, count = movies.agg(F.sum(train_target), F.count(train_target)).first()
    mean = total / count if count else fallback
    movies = movies.withColumn("prediction", lit(float(mean)))
    residual = greatest(
        least(target - col("prediction"), lit(largest_error)), lit(-largest_error)
    )
    for group_col, pseudo_count in effects:
        effect = F.sum(residual.cast(_EXACT_DECIMAL_TYPE)).cast("double") / (
            F.count("*") + pseudo_count
        )
        group_effects = materialize(
            movies.where(is_in_split(TRAIN))
            .groupBy(group_col)
            .agg(effect.alias("effect"))
        )
        updated_prediction = col("prediction") + coalesce("effect", lit(0))
        movies = (
            lookup(movies, group_effects, group_col)
            .withColumn("prediction", updated_prediction)
            .drop("effect")
        )
    return movies, mean


def learn_movie_length(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Predict running time from year and studio for held-out movies and movies with a null length.

    The metric is mean absolute error; the baseline always predicts the training mean.
    """
    length = col("length")
    movies = assign_split(Catalogue.open(spark, source).movie, length.isNotNull())
    predicted, mean = fit_group_effects(
        movies, length, LENGTH_EFFECTS, MAX_LENGTH_RESIDUAL, fallback=0
    )
    predictions, scores = materialize_with_metrics(
        project(
            predicted.where(~is_in_split(TRAIN)),
            *MOVIE_KEY,
            "usage",
            "length",
            predicted_length="prediction",
        ),
        **holdout_metrics(
            F.abs(length - col("predicted_length")), F.abs(length - float(mean))
        ),
    )
    return publish_predictions(predictions, "mean absolute error", scores, output_dir)


def learn_movie_color(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of colour from year for held-out movies and movies with a null or invalid flag.

    The metric is error rate; the baseline always predicts colour.
    """
    flag = col("incolor")
    movies = assign_split(Catalogue.open(spark, source).movie, flag.isin("t", "f"))
    predicted, _ = fit_group_effects(
        movies, (flag == "t").cast("int"), COLOR_EFFECTS, largest_error=1, fallback=1
    )
    predictions, scores = materialize_with_metrics(
        predicted.where(~is_in_split(TRAIN))
        .withColumn("color_probability", greatest(least("prediction", lit(1)), lit(0)))
        .withColumn(
            "predicted_incolor",
            when(col("color_probability") >= 0.5, "t").otherwise("f"),
        )
        .select(
            *MOVIE_KEY, "usage", "incolor", "color_probability", "predicted_incolor"
        ),
        **holdout_metrics(flag != col("predicted_incolor"), flag != "t"),
    )
    return publish_predictions(predictions, "error rate", scores, output_dir)
