"""Format values for display."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, replace, trim, upper, when, year

from backlot.functions.numbers import format_money
from backlot.functions.patterns import MARKERS, highlight_all, highlight_first
from backlot.functions.text import concat_labels
from backlot.operators.columns import project
from backlot.plans.reports.movies import NO_INFORMATION
from backlot.plans.reports.studios import MONEY_UNIT
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY


def exec_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return executives with human-readable column names, omitting net worth."""
    return project(
        Catalogue.open(spark, source).movieexec,
        certificate="certno",
        executive="name",
        residence="address",
    )


def exec_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each executive into one row per field, keeping null values."""
    executives = Catalogue.open(spark, source).movieexec.withColumn(
        "networth", col("networth").cast("string")
    )
    return executives.unpivot(
        "certno", ["name", "address", "networth"], "field", "value"
    )


def exec_captions(spark: SparkSession, source: Source) -> DataFrame:
    """Format each executive as a one-line caption, treating nulls as empty strings."""
    caption = concat_labels(
        col("name"), "(", col("address"), "): ", col("networth"), MONEY_UNIT
    )
    return project(Catalogue.open(spark, source).movieexec, "certno", caption=caption)


def formatted_networths(spark: SparkSession, source: Source) -> DataFrame:
    """Format each executive's net worth with thousands separators and two decimal places."""
    return project(
        Catalogue.open(spark, source).movieexec,
        "certno",
        networth_text=format_money("networth"),
    )


def formatted_integer_networths(spark: SparkSession, source: Source) -> DataFrame:
    """Format each executive's net worth as an integer with thousands separators."""
    return project(
        Catalogue.open(spark, source).movieexec,
        "certno",
        networth_text=format_money("networth", 0),
    )


def color_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Map each movie's colour flag to a label, using a placeholder for null or invalid flags."""
    flag = col("incolor")
    label = (
        when(flag == "t", "colour")
        .when(flag == "f", "black and white")
        .otherwise(NO_INFORMATION)
    )
    return project(Catalogue.open(spark, source).movie, *MOVIE_KEY, color=label)


def title_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return each title in lowercase, in uppercase, and trimmed with underscores replaced by spaces."""
    normalized = trim(replace("title", lit("_"), lit(" ")))
    movies = Catalogue.open(spark, source).movie
    return project(
        movies,
        *MOVIE_KEY,
        lower_case=lower("title"),
        capitals=upper("title"),
        plain=normalized
    )


def highlight_first_title_match(
    spark: SparkSession,
    source: Source,
    *,
    term: str = "Star",
    markers: tuple[str, str] = MARKERS
) -> DataFrame:
    """Return every title with the first case-sensitive match of the term highlighted, if any."""
    highlighted = highlight_first(col("title"), lit(term), markers)
    return project(
        Catalogue.open(spark, source).movie, *MOVIE_KEY, title_marked=highlighted
    )


def highlight_all_title_matches(
    spark: SparkSession,
    source: Source,
    *,
    term: str = "the",
    markers: tuple[str, str] = MARKERS
) -> DataFrame:
    """Return every title with all case-insensitive matches of the term highlighted."""
    highlighted = highlight_all(col("title"), lit(term), markers)
    return project(
        Catalogue.open(spark, source).movie, *MOVIE_KEY, title_marked=highlighted
    )


def birth_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return each star's name and birth year."""
    return project(
        Catalogue.open(spark, source).moviestar, "name", birth_year=year("birthdate")
    )
