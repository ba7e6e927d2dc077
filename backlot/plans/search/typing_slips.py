"""Detect typos in the titles and names of casting requests before they create duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trim, upper, when

from backlot.operators.columns import project
from backlot.operators.joins import flag_matches, lookup
from backlot.operators.matching import join_within_one_edit
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY


def bulk_title_match(spark: SparkSession, source: Source) -> DataFrame:
    """Trim each requested title and match it against the movies of the same year.

    ``match_kind`` is ``exact``, ``case`` if titles differ only in case, or ``none``.
    """
    cat = Catalogue.open(spark, source)
    requested_titles = (
        cat.starplays_inserts.where((col("title") != "") & col("year").isNotNull())
        .groupBy(MOVIE_KEY)
        .agg(count_distinct("seq").alias("request_cnt"))
        .withColumns({"term": trim("title"), "capitals": upper(trim("title"))})
    )
    normalized_titles = cat.movie.groupBy(upper("title").alias("capitals"), "year").agg(
        count("*").alias("match_cnt"), F.min("title").alias("first_title")
    )
    matched_df = lookup(
        requested_titles, normalized_titles, ["capitals", "year"]
    ).fillna({"match_cnt": 0})
    matched_df = flag_matches(
        matched_df,
        project(cat.movie, "year", term="title"),
        ["term", "year"],
        "is_exact",
    )
    return project(
        matched_df,
        *MOVIE_KEY,
        "request_cnt",
        "match_cnt",
        match_kind=when(col("is_exact"), "exact")
        .when(col("match_cnt") > 0, "case")
        .otherwise("none"),
        matched_title=when(col("is_exact"), col("term")).otherwise(col("first_title")),
    )


def suggest_star_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Match each unknown name in the requests to all known stars within an edit distance of one, ignoring case."""
    cat = Catalogue.open(spark, source)
    requested_names = (
        cat.starplays_inserts.where(col("name") != "").select("name").distinct()
    )
    unmatched_names = requested_names.join(cat.moviestar, "name", "left_anti")
    return join_within_one_edit(
        unmatched_names, project(cat.moviestar, star_name="name")
    )
