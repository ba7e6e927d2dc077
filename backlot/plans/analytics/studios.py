"""Movie and cast statistics per studio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from backlot.operators.columns import named, project
from backlot.operators.joins import semi_join, filter_valid_references, lookup
from backlot.operators.partitioning import salt_skewed_keys, get_partition_count, spread
from backlot.operators.ranking import get_top_n_per_key
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.literals import create_literal_df
from backlot.sources.schemas import MOVIE_KEY
from backlot.views import get_raw_credits, get_valid_credits, get_studio_keys

# A sketch retains 2**13 hashes: it is exact below that many distinct names, and has a standard error of 1.1% above.
SKETCH_BITS = 13


def _get_studio_credits(catalogue: Catalogue) -> DataFrame:
    return lookup(
        get_raw_credits(catalogue),
        catalogue.movie.select(*MOVIE_KEY, "studioname"),
        MOVIE_KEY,
        "inner",
    )


def studio_year_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up movie, colour, running time, credit and distinct star metrics by studio and year, by studio, and overall."""
    catalogue = Catalogue.open(spark, source)
    # Union movies and credits instead of joining them, so movie metrics are not weighted by cast size.
    credits_df = project(
        _get_studio_credits(catalogue),
        "studioname",
        "year",
        "name",
        is_credit=lit(True),
    )
    facts_df = catalogue.movie.unionByName(credits_df, allowMissingColumns=True)
    level = (
        when(grouping("studioname") == 1, "all")
        .when(grouping("year") == 1, "studio")
        .otherwise("year")
    )
    measures = named(
        movie_cnt=count("title"),
        color_cnt=count_if(col("incolor") == "t"),
        avg_length=avg("length"),
        credit_cnt=count("is_credit"),
        star_cnt=count_distinct("name"),
    )
    summary_df = facts_df.rollup("studioname", "year").agg(
        level.alias("level"), *measures
    )
    summary_df = summary_df.select(
        "level", *[name for name in summary_df.columns if name != "level"]
    )
    if catalogue.movie.isEmpty():
        zero_counts = dict.fromkeys(
            ("movie_cnt", "color_cnt", "credit_cnt", "star_cnt"), 0
        )
        return create_literal_df(
            spark, [{"level": "all", **zero_counts}], summary_df.schema
        )
    return summary_df


def top_stars_per_studio(
    spark: SparkSession, source: Source, *, places: int = 5
) -> DataFrame:
    """Return each studio's top stars by movie count, using valid credits only and breaking ties by name.

    Counting and ranking share one shuffle by studio. Large studios are salted by star name, and only the top rows
    of each salt bucket are shuffled again for the final ranking.
    """
    catalogue = Catalogue.open(spark, source)
    credit_count = catalogue.starsin.count()
    salted_keys = ["studioname", "_lane"]
    movies_df = filter_valid_references(
        catalogue.movie, get_studio_keys(catalogue), "studioname"
    )
    salt = salt_skewed_keys(
        catalogue.movie, "studioname", "name", get_partition_count(spark, credit_count)
    )
    roles_df = project(
        get_valid_credits(catalogue.replace(movie=movies_df), "studioname"),
        "studioname",
        "name",
        "year",
        _lane=salt,
    )
    appearances_df = (
        spread(roles_df, salted_keys, credit_count)
        .groupBy(*salted_keys, col("name").alias("starname"))
        .agg(
            *named(
                movie_cnt=count("*"), first_year=F.min("year"), last_year=F.max("year")
            )
        )
    )
    order = [desc("movie_cnt"), "starname"]
    top_stars_df = get_top_n_per_key(
        get_top_n_per_key(appearances_df, salted_keys, order, places).drop("place"),
        "studioname",
        order,
        places,
    )
    return top_stars_df.select(
        "studioname", "place", "starname", "movie_cnt", "first_year", "last_year"
    )


def approx_stars_per_studio(spark: SparkSession, source: Source) -> DataFrame:
    """Return each studio's exact credit count and approximate distinct star count.

    A theta sketch depends only on the set of names, so neither duplicates nor row order affect the estimate.
    """
    catalogue = Catalogue.open(spark, source)
    sketch = theta_sketch_agg(xxhash64("name"), SKETCH_BITS)
    studio_counts_df = (
        _get_studio_credits(catalogue)
        .dropna(subset="name")
        .groupBy("studioname")
        .agg(
            count("*").alias("credit_cnt"),
            theta_sketch_estimate(sketch).alias("star_estimate"),
        )
    )
    return semi_join(
        studio_counts_df, get_studio_keys(catalogue), "studioname"
    ).withColumnRenamed("studioname", "name")
