"""Preview the status that each constraint, applied in isolation, assigns to every row of a feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backlot.operators import constraints
from backlot.operators.columns import blanks_to_null
from backlot.plans.quality.forms import FORM_RANGES
from backlot.rules import people
from backlot.rules.forms import delete_requests
from backlot.rules.stars import check_stars
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.views import get_raw_credits, get_studio_keys


def _load_submitted_movies(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    return blanks_to_null(
        Catalogue.open(spark, source).movie_inserts.select("seq", *columns)
    )


def check_movie_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Flag submitted movies with a missing title or year as NOT_NULL."""
    return constraints.check_not_null(
        _load_submitted_movies(spark, source, *MOVIE_KEY), MOVIE_KEY
    )


def check_movie_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Flag submitted movies whose year or length is outside the edit form's allowed range as CHECK."""
    in_range = col("year").between(*FORM_RANGES["year"]) & col("length").between(
        *FORM_RANGES["length"]
    )
    return constraints.check_predicate(
        _load_submitted_movies(spark, source, "year", "length"), in_range
    )


def check_movie_studios(spark: SparkSession, source: Source) -> DataFrame:
    """Flag submitted movies that reference an unknown studio as FK_PARENT."""
    cat = Catalogue.open(spark, source)
    return constraints.check_parent_exists(
        _load_submitted_movies(spark, cat, "studioname"),
        get_studio_keys(cat),
        "studioname",
    )


def check_star_names(spark: SparkSession, source: Source) -> DataFrame:
    """Flag submitted stars with a duplicate name as UNIQUE and those with a missing name as NOT_NULL."""
    cat = Catalogue.open(spark, source)
    return check_stars(cat, cat.star_inserts).select("seq", "name", "status")


def check_delete_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each key selected for deletion into title and year, flagging malformed keys as OTHER."""
    return delete_requests(Catalogue.open(spark, source).movie_forms).drop("action")


def check_delete_references(spark: SparkSession, source: Source) -> DataFrame:
    """Flag well-formed delete keys that are still referenced by credits as FK_CHILD."""
    cat = Catalogue.open(spark, source)
    validated = constraints.check_no_children(
        delete_requests(cat.movie_forms), get_raw_credits(cat), MOVIE_KEY
    )
    return validated.select("seq", "pos", "status")


def check_request_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Flag load requests with a value that exceeds its column's size limit as OTHER."""
    requests = Catalogue.open(spark, source).load_requests
    return constraints.check_sizes(
        requests, people.MAX_LENGTHS, people.MAX_DIGITS
    ).select("seq", "status")
