"""Test reports and searches with caller-supplied parameters, on a catalogue small enough to verify by hand."""

import pytest

from backlot import Catalogue
from backlot.plans.listings.selections import titles_matching
from backlot.plans.reports.sql_access import register_catalogue, register_lookup
from backlot.plans.search.lookups import look_up_movies, movie_lookup
from backlot.plans.search.searches import movie_search, search_movies
from tests.support import (
    collect_multiset,
    changed,
    get_physical_plan,
    collect_rows,
    create_table_df,
)


def test_title_patterns_can_ignore_case_and_escape_wildcards(spark, tiny):
    assert titles_matching(spark, tiny, pattern="%_T", ignore_case=True).count() == 3
    assert (
        titles_matching(
            spark, tiny, pattern="!%!_T", ignore_case=True, escape="!"
        ).count()
        == 1
    )
    assert titles_matching(spark, tiny, pattern="\\%").count() == 0


@pytest.mark.parametrize(
    ("criteria", "expected"),
    [
        ({}, ["100%_test", "O'Brien", "Star to star", "Star to star"]),
        ({"title": "_", "use_like": True}, ["100%<b>_</b>test"]),
        ({"title": " o'brien "}, ["O'Brien"]),
        (
            {
                "title": "STAR",
                "use_like": True,
                "length_max": 100,
                "markers": ("$", "\\"),
            },
            ["$Star\\ to $star\\"],
        ),
        (
            {
                "title": "tar",
                "use_like": True,
                "case_sensitive": True,
                "length_min": 121,
            },
            ["S<b>tar</b> to star"],
        ),
        ({"birth_year": 1990, "gender": "female"}, ["Star to star"]),
        ({"birth_year": 1990, "gender": "male"}, []),
    ],
)
def test_search_filters_and_highlights_titles(spark, tiny, criteria, expected):
    assert [
        row.title_marked for row in search_movies(spark, tiny, **criteria).collect()
    ] == expected


@pytest.mark.parametrize("term", ["STRASSE", "straße"])
def test_search_matches_and_highlights_characters_that_expand_when_uppercased(
    spark, tiny, term
):
    catalogue = changed(
        spark,
        tiny,
        movie=[{"title": "Große Straße, Strasse", "year": 1990, "studioname": "Alpha"}],
    )
    result = search_movies(spark, catalogue, title=term, use_like=True).first()
    assert result.title_marked == "Große <b>Straße</b>, <b>Strasse</b>"


@pytest.mark.parametrize(
    ("criteria", "expected"),
    [
        (
            {"title": "_", "year": 2000, "studioname": ""},
            [("100%_test", "Cy"), ("O'Brien", None)],
        ),
        ({"title": "S%r", "length": 121, "producerno": 2}, [("Star to star", "Bo")]),
        ({"length": 0}, []),
    ],
)
def test_lookup_filters_by_criteria(spark, tiny, criteria, expected):
    assert [
        (row.title, row.name)
        for row in look_up_movies(spark, tiny, **criteria).collect()
    ] == expected


def test_search_pushes_down_length_range_and_exact_title_filters(spark, tiny, capsys):
    result_df = search_movies(
        spark,
        tiny,
        title=" O'Brien ",
        case_sensitive=True,
        length_min=90,
        length_max=95,
    )
    result_df.explain("formatted")
    (pushed_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PushedFilters" in line and "length" in line
    ]
    expected_filters = (
        "EqualTo(title,O'Brien)",
        "GreaterThanOrEqual(length,90)",
        "LessThanOrEqual(length,95)",
    )
    assert all(condition in pushed_filters for condition in expected_filters)


def test_saved_searches_scan_movies_once_and_match_age_and_gender_on_same_star(
    spark, tiny
):
    cast_criteria = [
        (1990, "female"),
        (1990, "male"),
        (1970, "male"),
        (1979, None),
        (1900, "other"),
        (None, "male"),
    ]
    searches = [
        {
            "search_id": search_id,
            "page": "search",
            "title": "star to star",
            "birth_year": year,
            "gender": gender,
        }
        for search_id, (year, gender) in enumerate(cast_criteria)
    ]
    result_df = movie_search(spark, changed(spark, tiny, saved_searches=searches))
    assert get_physical_plan(result_df).count("FileScan parquet [title#") == 1
    expected = [
        (0, 2010),
        (2, 1990),
        (2, 2010),
        (3, 1990),
        (3, 2010),
        (5, 1990),
        (5, 2010),
    ]
    assert [(row.search_id, row.year) for row in result_df.collect()] == expected


def test_saved_searches_without_cast_criteria_include_movies_without_cast(spark, tiny):
    catalogue = changed(
        spark,
        tiny,
        saved_searches=[{"search_id": 1, "page": "search", "length_max": 100}],
    )
    assert [row.title for row in movie_search(spark, catalogue).collect()] == [
        "O'Brien",
        "Star to star",
    ]


def test_lookup_pushes_down_equality_filters(spark, tiny, capsys):
    look_up_movies(spark, tiny, year=2000).explain("formatted")
    assert "EqualTo(year,2000)" in capsys.readouterr().out


@pytest.mark.parametrize("job", [movie_search, movie_lookup])
def test_results_are_independent_of_saved_search_count(spark, awkward, job):
    catalogue = Catalogue(spark, awkward)
    non_matching_searches = [
        {
            "search_id": 1000 + n,
            "page": ("search", "lookup")[n % 2],
            "title": f"miss {n}",
        }
        for n in range(300)
    ]
    padded_catalogue = catalogue.replace(
        saved_searches=catalogue.saved_searches.union(
            create_table_df(spark, "saved_searches", non_matching_searches)
        )
    )
    assert collect_multiset(job(spark, padded_catalogue)) == collect_multiset(
        job(spark, catalogue)
    )


def test_register_catalogue_exposes_tables_view_and_function_to_sql(spark, tiny):
    register_catalogue(spark, tiny)
    query = """
        SELECT exec_name(producerno), exec_name(99) FROM starplays JOIN movie USING (title, year) WHERE name = 'Fay'
    """
    assert collect_rows(spark.sql(query)) == [("Bo", None)]
    with pytest.raises(ValueError, match="name of a function"):
        register_lookup("two words", Catalogue(spark, tiny).studio, "name", "address")
