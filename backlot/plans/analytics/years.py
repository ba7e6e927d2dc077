"""Cast and running time statistics by year and decade."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    trim,
    when,
    year,
)

from backlot.functions.dates import decade_of
from backlot.operators.columns import named, project
from backlot.operators.joins import count_by, semi_join, lookup
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.views import get_raw_credits

GENDER_SPELLINGS = {"male": ("male", "m"), "female": ("female", "f")}
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def normalize_gender() -> Column:
    """Normalize the ``gender`` column to ``male``, ``female`` or ``unknown``."""
    cleaned = lower(trim("gender"))
    cases = [
        when(cleaned.isin(*spellings), gender)
        for gender, spellings in GENDER_SPELLINGS.items()
    ]
    return coalesce(*cases, lit("unknown"))


def cast_profile_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return credit and star counts, share of the year's credits, and mean and median age by release year and gender.

    The exact median is computed from an age histogram, so the windows process one row per birth year.
    """
    catalogue = Catalogue.open(spark, source)
    credits_df = semi_join(
        get_raw_credits(catalogue).distinct(), catalogue.movie, MOVIE_KEY
    )
    stars_df = project(
        catalogue.moviestar, "name", gender=normalize_gender(), born=year("birthdate")
    )
    histogram_df = (
        lookup(
            count_by(credits_df, ["year", "name"], "credits"), stars_df, "name", "inner"
        )
        .groupBy(
            "year", "gender", (col("year").cast("double") - col("born")).alias("age")
        )
        .agg(F.sum("credits").alias("credits"), count("*").alias("stars"))
    )
    window = Window.partitionBy("year", "gender")
    age = col("age")
    credits_with_age = when(isnotnull("age"), col("credits"))
    cumulative_df = histogram_df.withColumn(
        "year_credits", F.sum("credits").over(Window.partitionBy("year"))
    ).withColumns(
        {
            "up_to_here": F.sum(credits_with_age).over(window.orderBy("age")),
            "all_dated": F.sum(credits_with_age).over(window),
        }
    )
    lower_median = F.min(when(col("up_to_here") * 2 >= col("all_dated"), age))
    upper_median = F.min(when(col("up_to_here") * 2 > col("all_dated"), age))
    return cumulative_df.groupBy("year", "gender").agg(
        *named(
            credit_cnt=F.sum("credits"),
            star_cnt=F.sum("stars"),
            credit_share=F.sum("credits") / F.max("year_credits"),
            avg_age=F.sum(age * credits_with_age) / F.sum(credits_with_age),
            median_age=(lower_median + upper_median) / 2,
        )
    )


def approx_length_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of running time per decade."""
    movies_df = Catalogue.open(spark, source).movie.dropna(subset="length")
    decades_df = movies_df.groupBy(decade_of("year").alias("decade")).agg(
        count("*").alias("movie_cnt"),
        percentile_approx("length", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "lengths"
        ),
    )
    return project(
        decades_df,
        "decade",
        "movie_cnt",
        **{name: get("lengths", index) for index, name in enumerate(QUANTILES)},
    )


def approx_busiest_stars(
    spark: SparkSession, source: Source, *, one_in: int = 200
) -> DataFrame:
    """Return the names with at least 1 / ``one_in`` of a year's credits, such as placeholders and overbooked stars.

    Counts are partially aggregated before the shuffle, so ``credit_estimate`` is in fact the exact count.
    """
    credits_df = Catalogue.open(spark, source).starsin.dropna(
        subset=["movieyear", "starname"]
    )
    star_counts_df = count_by(credits_df, ["movieyear", "starname"], "credit_estimate")
    with_totals_df = lookup(
        star_counts_df,
        count_by(credits_df, "movieyear", "year_cnt"),
        "movieyear",
        "inner",
    )
    heavy_hitters_df = with_totals_df.where(
        col("credit_estimate") * one_in >= col("year_cnt")
    )
    return heavy_hitters_df.select(
        "movieyear", "starname", "year_cnt", "credit_estimate"
    )
