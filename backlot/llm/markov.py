"""Character-level Markov models of accepted and rejected strings, stored as n-gram count tables.

Each model interpolates over all orders with Witten-Bell smoothing: a context gets more weight the more often it occurs
and the fewer distinct characters follow it. An unseen context backs off to shorter ones, so the effective order varies
per character.

The models are cross-fitted: strings are assigned to folds, and each fold is scored by models fitted on all other folds.
"""

from collections import Counter
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    left,
    lit,
    log,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    when,
)

from backlot.operators.columns import named, project
from backlot.operators.joins import lookup
from backlot.sources.scratch import write_counted

CLASSES = ("accepted", "rejected")

# The shortest context backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 256

# Number of histogram bins per unit of score, used for threshold calibration.
STEPS_PER_UNIT = 100

_START, _END = "\x02", "\x03"


def _char_ngrams(order: int) -> Column:
    """Explode ``text`` into n-grams: each character, and the end marker, with the ``order`` characters before it."""
    padded = concat(lit(_START * order), "text", lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1))


def _explode_suffixes(order: int) -> Column:
    return explode(
        array(*[right("gram", lit(length)) for length in range(1, order + 2)])
    )


def _suffix_context() -> Column:
    return left("suffix", F.length("suffix") - 1)


def _class_counts() -> list[Column]:
    return named(
        accepted=count_if(~col("is_rejected")), rejected=count_if("is_rejected")
    )


def count_ngrams(examples: DataFrame, order: int, num_folds: int) -> DataFrame:
    """Fit the models on ``(site, fold, text, is_rejected)``, returning out-of-fold ``suffix`` counts per ``fold``.

    N-grams are deduplicated per site and class so that the name of one large site cannot dominate the model.
    """
    distinct_ngrams = project(
        examples, "site", "fold", "is_rejected", gram=_char_ngrams(order)
    ).distinct()
    ngram_counts = distinct_ngrams.groupBy("fold", "gram").agg(*_class_counts())
    class_sums = [F.sum(label).alias(label) for label in CLASSES]
    in_fold_counts = (
        ngram_counts.withColumn("suffix", _explode_suffixes(order))
        .groupBy("fold", "suffix")
        .agg(*class_sums)
    )
    out_of_fold_counts = in_fold_counts.withColumn(
        "fold", explode(array_remove(lit(list(range(num_folds))), col("fold")))
    )
    return write_counted(out_of_fold_counts.groupBy("fold", "suffix").agg(*class_sums))[
        0
    ]


def _compute_log_ratios(ngrams: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Return ``(fold, gram, log_ratio)``: the rejected/accepted log-likelihood ratio of each n-gram's last character."""

    def smoothed_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            context_count = level[f"{label}_seen"]
            distinct_chars = level[f"{label}_kinds"]
            smoothed = (
                coalesce(level[label], lit(0)) + distinct_chars * lower_order_prob
            ) / (context_count + distinct_chars)
            return when(context_count > 0, smoothed).otherwise(lower_order_prob)

        return aggregate("levels", lit(1 / ALPHABET_SIZE), interpolate)

    context_stats = counts.groupBy("fold", _suffix_context().alias("context")).agg(
        *[F.sum(label).alias(f"{label}_seen") for label in CLASSES],
        *[count_if(col(label) > 0).alias(f"{label}_kinds") for label in CLASSES],
    )
    levels = ngrams.withColumn("suffix", _explode_suffixes(order)).withColumn(
        "context", _suffix_context()
    )
    levels = lookup(
        lookup(levels, counts, ["fold", "suffix"]), context_stats, ["fold", "context"]
    )
    sorted_levels = sort_array(
        collect_list(struct(F.length("suffix"), *CLASSES, *context_stats.columns[1:]))
    )
    levels_by_ngram = levels.groupBy("fold", "gram").agg(sorted_levels.alias("levels"))
    log_ratio = log(smoothed_probability("rejected") / smoothed_probability("accepted"))
    return write_counted(project(levels_by_ngram, "fold", "gram", log_ratio=log_ratio))[
        0
    ]


def score_texts(texts: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Return ``(text_id, score)`` for each ``(text_id, fold, text)`` row.

    The score is the mean log-likelihood per character under the rejected model minus that under the accepted model. The
    models are evaluated once per distinct n-gram. The mean uses decimal arithmetic so that summation order cannot
    change a classification.
    """
    ngrams = project(texts, "text_id", "fold", gram=_char_ngrams(order))
    scored_ngrams = lookup(
        ngrams,
        _compute_log_ratios(ngrams.drop("text_id").distinct(), counts, order),
        ["fold", "gram"],
    )
    return scored_ngrams.groupBy("text_id").agg(
        avg(col("log_ratio").cast("decimal(9, 6)")).cast("double").alias("score")
    )


def _find_best_threshold(
    accepted: Counter[int], rejected: Counter[int], false_rejection_cost: float
) -> float | None:
    total_accepted = accepted.total()
    total_rejected = rejected.total()
    threshold, gain, best_gain = None, 0.0, 0.0
    for score_bin, lower_bin in pairwise(sorted(accepted | rejected, reverse=True)):
        gain += (
            rejected[score_bin] * total_accepted
            - false_rejection_cost * accepted[score_bin] * total_rejected
        )
        if gain > best_gain:
            threshold = (score_bin + lower_bin + 1) / (2 * STEPS_PER_UNIT)
            best_gain = gain
    return threshold


def calibrate_thresholds(
    scored: DataFrame, num_folds: int, false_rejection_cost: float
) -> list[float | None]:
    """Return each fold's rejection threshold, calibrated on the ``(fold, score, is_rejected)`` rows of all other folds.

    The classes are weighted equally regardless of size, and a false rejection then costs ``false_rejection_cost`` times
    as much as a false acceptance. The threshold is the midpoint of the best gap between scores, with ties going to the
    highest, or None if no threshold beats rejecting nothing. Only a histogram of the scores is collected to the driver;
    it stays small because scores are at most a few hundred.
    """
    score_bin = floor(col("score") * STEPS_PER_UNIT).alias("step")
    histogram = scored.groupBy("fold", score_bin).agg(*_class_counts()).collect()
    thresholds = []
    for fold in range(num_folds):
        accepted, rejected = Counter(), Counter()
        for row in (row for row in histogram if row.fold != fold):
            accepted[row.step] += row.accepted
            rejected[row.step] += row.rejected
        thresholds.append(
            _find_best_threshold(accepted, rejected, false_rejection_cost)
        )
    return thresholds
