"""Career analytics over valid credits, ordered by year and title. Placeholder stars are treated like any other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backlot.operators.columns import project
from backlot.operators.windows import (
    OrderedGroups,
    group_size,
    mark_runs,
    position,
    previous_non_null,
)
from backlot.sources.catalogue import Catalogue, Source
from backlot.views import get_valid_credits


def _group_roles_by_star(catalogue: Catalogue) -> OrderedGroups:
    return OrderedGroups.of(
        get_valid_credits(catalogue, "studioname"), "name", ["year", "title"]
    )


def star_filmography(spark: SparkSession, source: Source) -> DataFrame:
    """Return each star's movies, numbered chronologically, with the gap in years since the previous movie."""
    roles_by_star = _group_roles_by_star(Catalogue.open(spark, source))
    roles_df = roles_by_star.add(
        n=position(), movie_cnt=group_size(), year_before=previous_non_null("year")
    ).rows
    gap_years = col("year").cast("long") - col("year_before")
    return project(
        roles_df,
        "name",
        "n",
        "title",
        "year",
        "studioname",
        "movie_cnt",
        gap_years=gap_years,
    )


def star_studio_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row for each run of consecutive movies that a star made for the same studio."""
    roles_df = mark_runs(
        _group_roles_by_star(Catalogue.open(spark, source)),
        "studioname",
        from_last_row=["year"],
    )
    return project(
        roles_df.dropna(subset="span").withColumnRenamed("pos", "start_pos"),
        "name",
        "start_pos",
        "studioname",
        "span",
        first_year="year",
        last_year="run_end.year",
    )
