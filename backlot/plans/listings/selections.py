"""Single-table filters. Every predicate is a plain column expression evaluated during the scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ilike, isnotnull, isnull, lit

from backlot.functions.patterns import matches_term
from backlot.sources.catalogue import Catalogue, Source


def load_table(
    spark: SparkSession, source: Source, *, table: str = "starsin"
) -> DataFrame:
    """Read a table or feed with its declared schema."""
    return Catalogue.open(spark, source).table(table)


def movies_of_year(
    spark: SparkSession, source: Source, *, year: int = 2019, incolor: str = "t"
) -> DataFrame:
    """Return movies that exactly match the given year and colour flag."""
    return Catalogue.open(spark, source).movie.where(
        (col("year") == year) & (col("incolor") == incolor)
    )


def movies_by_length(
    spark: SparkSession,
    source: Source,
    *,
    shortest: int | None = 90,
    longest: int | None = 120,
) -> DataFrame:
    """Return movies whose running time is in an inclusive range. Pass ``None`` to omit either bound."""
    return movies_matching_criteria(
        spark, source, shortest=shortest, longest=longest, since=None
    )


def movies_matching_criteria(
    spark: SparkSession,
    source: Source,
    *,
    since: int | None = 2000,
    shortest: int | None = 100,
    longest: int | None = None,
    studioname: str | None = None,
    producerno: int | None = None,
) -> DataFrame:
    """Return movies that meet all the given criteria, ignoring any set to ``None`` or ``''``."""
    criteria = [
        (since, col("year") >= since),
        (shortest, col("length") >= shortest),
        (longest, col("length") <= longest),
        (studioname, col("studioname") == studioname),
        (producerno, col("producerno") == producerno),
    ]
    movies = Catalogue.open(spark, source).movie
    for value, condition in criteria:
        if value not in (None, ""):
            movies = movies.where(condition)
    return movies


def titles_containing(
    spark: SparkSession, source: Source, *, term: str = "%"
) -> DataFrame:
    """Return movies whose title contains the term (case-sensitive); ``%`` and ``_`` are matched literally."""
    return Catalogue.open(spark, source).movie.where(col("title").contains(term))


def titles_containing_any_case(
    spark: SparkSession, source: Source, *, term: str = "star"
) -> DataFrame:
    """Return movies whose title contains the term (case-insensitive)."""
    is_match = matches_term(
        col("title"), lit(term), substring=True, case_sensitive=False
    )
    return Catalogue.open(spark, source).movie.where(is_match)


def titles_matching(
    spark: SparkSession,
    source: Source,
    *,
    pattern: str = "The _% of ",
    ignore_case: bool = False,
    escape: str | None = None,
) -> DataFrame:
    """Return movies whose title matches an unanchored SQL LIKE pattern, with ``%`` and ``_`` as wildcards.

    Wildcards preceded by the optional ``escape`` character are matched literally.
    """
    if escape is None:
        pattern = pattern.replace("\\", "\\\\")
        escape = "\\"
    like = ilike if ignore_case else F.like
    return Catalogue.open(spark, source).movie.where(
        like("title", lit(f"%{pattern}%"), lit(escape))
    )


def stars_of_gender(
    spark: SparkSession,
    source: Source,
    *,
    gender: str = "female",
    case_sensitive: bool = False,
) -> DataFrame:
    """Return stars whose gender equals the given value (a full match, not a substring match)."""
    is_match = matches_term(
        col("gender"), lit(gender), substring=False, case_sensitive=case_sensitive
    )
    return Catalogue.open(spark, source).moviestar.where(is_match)


def movies_without_producer(spark: SparkSession, source: Source) -> DataFrame:
    """Return movies with a non-null studio and a null producer."""
    return Catalogue.open(spark, source).movie.where(
        isnotnull("studioname") & isnull("producerno")
    )
