"""Tests for nested tables: array columns, synthetic values, and arrays collected in chunks."""

from statistics import mean

import pytest
from pyspark.sql.functions import col
from backlot.operators import joins
from backlot.plans.nested.extension import extend_published_info
from backlot.plans.nested.movies import build_movie_info
from tests.support import (
    collect_multiset,
    changed,
    collect_records,
)


@pytest.mark.parametrize("frequent", [[], ["Ada", ""]])
def test_movie_info_credit_counts_handle_skewed_null_and_duplicate_stars(
    spark, tiny, monkeypatch, frequent
):
    monkeypatch.setattr(
        joins, "has_frequent_key", lambda *_: col("name").isin(frequent), raising=False
    )
    movies = [("O'Brien", 2000), ("O'Brien", None), (None, 2000), ("Lost", 2000)]
    credits = [
        (*movie, name)
        for movie in movies
        for name in ("Ada", "Ada", "Ada", "Eli", "", "Nobody", None)
    ]
    stars = [{"name": name} for name in ("Ada", "Ada", "Eli", "", None)]
    movie_info_df = build_movie_info(
        spark, changed(spark, tiny, starsin=credits, moviestar=stars)
    )
    casts = [
        [(star["name"], star["credit_cnt"]) for star in movie["stars"]]
        for movie in collect_records(movie_info_df)
    ]
    assert sorted(casts) == [[]] * 4 + [[("", 1), ("Ada", 3), ("Ada", 3), ("Eli", 1)]]


def test_movie_info_without_credits_has_empty_casts(spark, tiny):
    assert collect_multiset(
        build_movie_info(spark, changed(spark, tiny, starsin=[])).select("stars")
    ) == {((),): 5}
