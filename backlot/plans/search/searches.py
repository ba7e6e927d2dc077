"""Public movie search by literal title term, running time, and the birth year and gender of a cast member."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    trim,
    upper,
    when,
    year,
)

from backlot.functions.patterns import (
    MARKERS,
    highlight_all,
    highlight_first,
    matches_term,
)
from backlot.operators.columns import project
from backlot.operators.joins import semi_join, lookup
from backlot.operators.matching import join_containing
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.schemas import MOVIE_KEY
from backlot.views import get_raw_credits, get_studios_with_known_president

ANY_GENDER = ""


def movie_search(
    spark: SparkSession, source: Source, *, markers: tuple[str, str] = MARKERS
) -> DataFrame:
    """Run all saved searches and order the results by search, title and year.

    Movies are scanned once and joined to their aggregated cast data before being matched to the searches. This keeps
    the cast join at one row per movie on each side, regardless of how many searches match the movie.
    """
    cat = Catalogue.open(spark, source)
    searches = _normalize_criteria(cat.saved_searches.where(col("page") == "search"))
    movies = cat.movie.join(
        _get_latest_birth_years(cat, searches.dropna(subset="birth_year")),
        MOVIE_KEY,
        "left",
    )
    hits = _match_title_and_length(movies, searches).where(
        "birth_year IS NULL OR born[gender] > birth_year"
    )
    return _build_search_results(cat, hits, ["search_id", *MOVIE_KEY], markers)


def search_movies(
    spark: SparkSession,
    source: Source,
    *,
    title: str | None = None,
    use_like: bool = False,
    case_sensitive: bool = False,
    length_min: int | None = None,
    length_max: int | None = None,
    birth_year: int | None = None,
    gender: str | None = None,
    markers: tuple[str, str] = MARKERS,
) -> DataFrame:
    """Run a single search over movies with a known studio and studio president. All criteria are optional.

    ``title`` is trimmed and matched literally: as a substring with ``use_like``, otherwise as the full title.
    Substring matches are highlighted in ``title_marked``. The length bounds are inclusive. ``birth_year`` requires
    a cast member born after that year; ``gender`` applies to the same person and is ignored without ``birth_year``.
    The ``producer`` column holds the studio's president. Filters are pushed down to the scan to allow file skipping.
    """
    cat = Catalogue.open(spark, source)
    term = (title or "").strip(" ")
    hits = cat.movie.withColumns(
        {
            "term": lit(term),
            "use_like": lit(bool(use_like)),
            "case_sensitive": lit(bool(case_sensitive)),
        }
    ).where(_matches_title_and_length(lit(length_min), lit(length_max)))
    if birth_year is not None:
        stars = cat.moviestar.where(year("birthdate") > birth_year)
        stars = stars.where(trim("gender") == gender) if gender else stars
        hits = semi_join(
            hits,
            semi_join(get_raw_credits(cat), stars, "name").select(MOVIE_KEY).distinct(),
            MOVIE_KEY,
        )
    return _build_search_results(cat, hits, MOVIE_KEY, markers)


def _normalize_criteria(searches: DataFrame) -> DataFrame:
    filled_df = searches.fillna(
        {"title": "", "gender": ANY_GENDER, "use_like": False, "case_sensitive": False}
    )
    columns = [
        "search_id",
        "use_like",
        "case_sensitive",
        "length_min",
        "length_max",
        "birth_year",
        "gender",
    ]
    return project(filled_df, *columns, term=trim("title"))


def _matches_title_and_length(length_min: Column, length_max: Column) -> Column:
    term, length = col("term"), col("length")
    title_matches = matches_term(
        col("title"),
        term,
        substring=col("use_like"),
        case_sensitive=col("case_sensitive"),
    )
    length_in_range = (length_min.isNull() | (length >= length_min)) & (
        length_max.isNull() | (length <= length_max)
    )
    return ((term == "") | title_matches) & length_in_range


def _match_title_and_length(movies: DataFrame, searches: DataFrame) -> DataFrame:
    """Join movies to the searches whose title and length criteria they satisfy.

    The uppercase substring join is a safe prefilter: in all four match modes, a matching title contains the term
    once both are uppercased.
    """
    candidates = join_containing(movies, upper("title"), searches, upper("term"))
    return candidates.where(
        _matches_title_and_length(col("length_min"), col("length_max"))
    )


def _get_latest_birth_years(cat: Catalogue, searches: DataFrame) -> DataFrame:
    """Return a ``born`` map per movie, from each searched gender to the latest birth year among such cast members."""
    min_years = searches.groupBy(col("gender").alias("asked")).agg(
        F.min("birth_year").alias("earliest")
    )
    genders = explode(array(lit(ANY_GENDER), trim("gender")))
    stars = project(cat.moviestar, "name", born=year("birthdate"), gender=genders)
    # Use a semi join: after an inner join, Spark would estimate stars as larger than credits and broadcast the credits.
    matching_stars = stars.join(
        min_years, expr("gender = asked AND born > earliest"), "left_semi"
    )
    credits_df = lookup(get_raw_credits(cat), matching_stars, "name", "inner")
    max_years = credits_df.groupBy(*MOVIE_KEY, "gender").agg(
        F.max("born").alias("born")
    )
    return max_years.groupBy(MOVIE_KEY).agg(
        map_from_entries(collect_list(struct("gender", "born"))).alias("born")
    )


def _build_search_results(
    cat: Catalogue, hits: DataFrame, sort_cols: list[str], markers: tuple[str, str]
) -> DataFrame:
    """Add studio details to the hits, sort them and highlight the search term in each title.

    Highlighting runs after the sort so that each term's pattern is compiled once and reused for consecutive rows.
    """
    title, term = col("title"), col("term")
    highlighted_title = (
        when((term == "") | ~col("use_like"), title)
        .when(col("case_sensitive"), highlight_first(title, term, markers))
        .otherwise(highlight_all(title, term, markers))
    )
    studios = project(
        get_studios_with_known_president(cat), "studioname", "address", producer="boss"
    )
    sorted_df = lookup(hits, studios, "studioname", "inner").orderBy(sort_cols)
    return project(
        sorted_df,
        *sort_cols,
        "length",
        "producer",
        "studioname",
        "address",
        title_marked=highlighted_title,
    )
