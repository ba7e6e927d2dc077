"""The credits as a bipartite graph with integer IDs, which shuffle and compare much faster than names and titles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from backlot.operators.columns import project
from backlot.operators.joins import lookup
from backlot.operators.numbering import add_row_numbers
from backlot.session import run_in_parallel
from backlot.sources.catalogue import Catalogue
from backlot.sources.schemas import MOVIE_KEY
from backlot.sources.scratch import write_counted
from backlot.views import get_raw_credits, join_distinct_credits_to_movies


@dataclass(frozen=True)
class CastGraph:
    """Stars and movies with surrogate IDs, and the distinct credits that link them.

    ``roles`` is the edge list ``(star, movie, year)``. Star IDs are assigned in name order and movie IDs in title and
    year order, so comparing IDs is equivalent to comparing the natural keys.
    """

    stars: DataFrame
    movies: DataFrame
    roles: DataFrame
    movie_count: int

    @classmethod
    def of(
        cls,
        cat: Catalogue,
        star_columns: Sequence[str] = (),
        movie_columns: Sequence[str] = (),
    ) -> CastGraph:
        """Build the graph with the given extra columns, dropping credits for unknown stars or movies."""
        stars, (movies, movie_count) = run_in_parallel(
            cat.spark,
            lambda: add_row_numbers(
                cat.moviestar.select("name", *star_columns), ["name"], "star"
            ).rows,
            lambda: add_row_numbers(
                cat.movie.select(*MOVIE_KEY, *movie_columns), MOVIE_KEY, "movie"
            ),
        )
        # The join sorts the credits anyway. Sorting by year first makes that column compress well in the next shuffle.
        edges = lookup(
            join_distinct_credits_to_movies(
                get_raw_credits(cat), movies, key=["year", "title"]
            ),
            stars,
            "name",
            "inner",
        )
        roles, _ = write_counted(edges.select("star", "movie", "year"))
        return cls(stars, movies, roles, movie_count)

    def name_stars(self, df: DataFrame, **id_columns: str) -> DataFrame:
        """Add a column of star names for each ``name_column=star_id_column`` argument.

        All lookups use the same table with the same column names, so Spark shuffles it only once.
        """
        names = project(self.stars, _star="star", _name="name")
        for name_column, id_column in id_columns.items():
            joined = lookup(df.withColumnRenamed(id_column, "_star"), names, "_star")
            df = joined.withColumnsRenamed({"_star": id_column, "_name": name_column})
        return df
