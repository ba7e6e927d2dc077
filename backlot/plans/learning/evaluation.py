"""Split movies into training and test sets, and publish predictions with their evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, length, lit, pmod, when

from backlot.sources.literals import create_literal_df
from backlot.sources.snapshots import publish_version

TRAIN, TEST, FILL = "train", "test", "fill"
NUM_FOLDS = 5

_SCORES_SCHEMA = "metric string, held_out_cnt bigint, model double, baseline double"

log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return a predicate that holds out one of five folds, by title length so a movie and its remakes share a fold."""
    return pmod(length("title"), lit(NUM_FOLDS)) == 0


def assign_split(movies: DataFrame, is_labelled: Column) -> DataFrame:
    """Add a ``usage`` column: ``fill`` for unlabelled movies, ``test`` for held-out movies, otherwise ``train``."""
    return movies.withColumn(
        "usage",
        when(is_labelled, when(is_held_out(), TEST).otherwise(TRAIN)).otherwise(FILL),
    )


def is_in_split(split: str) -> Column:
    """Return a predicate that matches movies in the given split."""
    return col("usage") == split


def holdout_metrics(model_score: Column, baseline_score: Column) -> dict[str, Column]:
    """Build aggregates for `publish_predictions`: the test set's row count and mean model and baseline scores."""
    return {
        "held_out_cnt": count_if(is_in_split(TEST)),
        "model": avg(when(is_in_split(TEST), model_score.cast("double"))),
        "baseline": avg(when(is_in_split(TEST), baseline_score.cast("double"))),
    }


def publish_predictions(
    predictions: DataFrame,
    metric: str,
    scores: dict[str, float],
    output_dir: str | None,
) -> DataFrame:
    """Log the scores, publish the ``predictions`` and ``scores`` tables, and return the published predictions."""
    spark = predictions.sparkSession
    log.info(
        "%(metric)s on held-out movies: %(model)s, baseline %(baseline)s",
        {"metric": metric, **scores},
    )
    tables = {
        "predictions": predictions,
        "scores": create_literal_df(
            spark, [{"metric": metric, **scores}], _SCORES_SCHEMA
        ),
    }
    return publish_version(spark, tables, output_dir).read("predictions")
