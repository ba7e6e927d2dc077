"""Movie lookup for editors: wildcard matching on the title and exact matching on the other fields.

Lookups are matched by equi-join. The join key consists of the title pattern, a bitmask of the filtered fields and
their values. For every pattern its title matches, a movie is exploded into the keys of the lookups it would satisfy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    getbit,
    lit,
    struct,
    when,
)

from backlot.functions.text import blank_to_null
from backlot.operators.columns import project
from backlot.operators.constraints import accepted, is_ok
from backlot.operators.joins import count_by, lookup
from backlot.operators.matching import join_matching
from backlot.rules.forms import SEARCH, typed_forms
from backlot.sources.catalogue import Catalogue, Source
from backlot.sources.literals import create_literal_df
from backlot.sources.schemas import MOVIE_KEY, SCHEMAS

EXACT_FIELDS = ("year", "length", "producerno", "studioname")


def _criteria_struct(pattern: Column, field_mask: Column) -> Column:
    values = [
        when(getbit(field_mask, lit(bit)) == 1, col(name)).alias(name)
        for bit, name in enumerate(EXACT_FIELDS)
    ]
    return struct(pattern.alias("pattern"), field_mask.alias("asked"), *values).alias(
        "criteria"
    )


def with_criteria_key(lookups: DataFrame) -> DataFrame:
    """Add the ``criteria`` join key, built from the title pattern and exact fields. Null or '' means no filter."""
    field_mask = sum(
        col(name).isNotNull().cast("int") * (1 << bit)
        for bit, name in enumerate(EXACT_FIELDS)
    )
    cleaned_df = lookups.withColumn("studioname", blank_to_null("studioname"))
    return cleaned_df.select(
        "*", _criteria_struct(coalesce("title", lit("")), field_mask)
    )


def explode_matching_criteria(movies: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per movie and matching ``criteria`` key, for the pattern and bitmask pairs in ``lookups``."""
    pattern_masks = lookups.groupBy(col("criteria.pattern")).agg(
        collect_set("criteria.asked").alias("field_sets")
    )
    matched_df = join_matching(movies, col("title"), pattern_masks, col("pattern"))
    return matched_df.withColumn("asked", explode("field_sets")).select(
        *movies.columns, _criteria_struct(col("pattern"), col("asked"))
    )


def match_lookups(movies: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each movie to the ``search_id`` of every matching lookup. ``movies`` may be a streaming DataFrame."""
    lookup_keys = with_criteria_key(lookups).select("search_id", "criteria")
    return lookup(
        explode_matching_criteria(movies, lookup_keys), lookup_keys, "criteria", "inner"
    ).drop("criteria")


def get_saved_lookups(cat: Catalogue) -> DataFrame:
    """Return the saved searches for the editing page."""
    return cat.saved_searches.where(col("page") == "lookup")


def _build_lookup_results(cat: Catalogue, lookups: DataFrame) -> DataFrame:
    producers = project(cat.movieexec, "name", producerno="certno")
    matched_df = lookup(match_lookups(cat.movie, lookups), producers, "producerno")
    return matched_df.select("search_id", *MOVIE_KEY, "length", "studioname", "name")


def movie_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Run all saved lookups, adding the producer's ``name`` if available, ordered by lookup, title and year."""
    cat = Catalogue.open(spark, source)
    return _build_lookup_results(cat, get_saved_lookups(cat)).orderBy(
        "search_id", *MOVIE_KEY
    )


def look_up_movies(
    spark: SparkSession,
    source: Source,
    *,
    title: str | None = None,
    year: int | None = None,
    length: int | None = None,
    producerno: int | None = None,
    studioname: str | None = None,
) -> DataFrame:
    """Run a single lookup. All criteria are optional.

    ``title`` is a case-sensitive, unanchored pattern: ``%`` matches any sequence of characters and ``_`` any
    single character. The exact-match filters are pushed down to the scan, so files without a match are skipped.
    """
    cat = Catalogue.open(spark, source)
    movies = cat.movie
    for name, value in zip(
        EXACT_FIELDS, (year, length, producerno, studioname), strict=True
    ):
        if value not in (None, ""):
            movies = movies.where(col(name) == value)
    title_lookup = create_literal_df(
        spark, [{"title": title}], SCHEMAS["saved_searches"]
    )
    return (
        _build_lookup_results(cat.replace(movie=movies), title_lookup)
        .drop("search_id")
        .orderBy(MOVIE_KEY)
    )


def replay_form_searches(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stored movies matching each search from the editing form. A malformed number gives status OTHER.

    Movies are counted per distinct set of criteria, so duplicate searches are evaluated only once.
    """
    cat = Catalogue.open(spark, source)
    searches = with_criteria_key(typed_forms(cat.movie_forms, SEARCH)).select(
        "seq", "status", "criteria"
    )
    hit_counts = count_by(
        explode_matching_criteria(cat.movie, accepted(searches)), "criteria", "hits"
    )
    hit_cnt = when(is_ok(), coalesce("hits", lit(0)))
    return project(
        lookup(searches, hit_counts, "criteria"), "seq", "status", hit_cnt=hit_cnt
    )
