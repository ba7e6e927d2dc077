"""Test that shuffle partition counts for large tables scale with row count, regardless of the session setting."""

import re

import pytest

from backlot import Catalogue
from backlot.equivalents import get_equivalent_sql
from backlot.operators import partitioning
from backlot.plans.analytics.careers import star_filmography, star_studio_runs
from backlot.plans.analytics.studios import top_stars_per_studio
from backlot.session import with_settings
from tests.support import diff_results, get_physical_plan, run_sql, write_catalogue

CREDITS, TASKS = 600, 12


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Write a skewed synthetic catalogue in which one star is in every movie and one studio makes half of them."""
    studios = ["Major", "Minor", "Major", None, "Major", "Lost", "Major", "Small"]
    movies = [
        {"title": f"Film {i}", "year": 1990 + i % 7, "studioname": studios[i % 8]}
        for i in range(100)
    ]
    casts = [
        ["Extra", "Extra", None, *(f"Player {i * step % 31}" for step in (1, 2, 5))]
        for i in range(100)
    ]
    return write_catalogue(
        tmp_path_factory.mktemp("busy"),
        studio=[{"name": name} for name in ("Major", "Minor", "Small", "Idle")],
        movie=movies[1:],
        moviestar=[
            {"name": name} for name in ["Extra", *(f"Player {i}" for i in range(30))]
        ],
        starsin=[
            (movie["title"], movie["year"], name)
            for movie, cast in zip(movies, casts)
            for name in cast
        ],
    )


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a session with auto-broadcast joins disabled and two shuffle partitions, too few for the credits."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", CREDITS // TASKS)
    return with_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def get_shuffle_partitionings(plan):
    """Return the key columns and partition count of each hash-partitioned exchange in the plan."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plan)
    return [(set(re.findall(r"(\w+)#", keys)), int(count)) for keys, count in matches]


@pytest.mark.parametrize("job", [star_filmography, star_studio_runs])
def test_career_jobs_join_and_sort_in_bounded_partitions(narrow, busy, plans, job):
    careers_df = job(narrow, busy)
    assert [
        count
        for keys, count in get_shuffle_partitionings(plans[-1])
        if keys == {"title", "year"}
    ] == [TASKS, TASKS]
    star_shuffles = [
        (keys, count)
        for keys, count in get_shuffle_partitionings(get_physical_plan(careers_df))
        if keys >= {"name", "_slice"}
    ]
    assert star_shuffles and all(
        keys == {"name", "_slice"} and count > 2 for keys, count in star_shuffles
    )
    assert diff_results(careers_df, run_sql(busy, get_equivalent_sql(job))) == ""


def test_unsliced_careers_are_shuffled_by_star_once(narrow, tiny):
    assert (
        len(
            get_shuffle_partitionings(get_physical_plan(star_filmography(narrow, tiny)))
        )
        == 1
    )


def test_top_stars_are_counted_and_ranked_after_one_salted_shuffle(narrow, busy):
    top_stars_df = top_stars_per_studio(narrow, busy)
    studio_shuffles = [
        shuffle
        for shuffle in get_shuffle_partitionings(get_physical_plan(top_stars_df))
        if "studioname" in shuffle[0]
    ]
    assert studio_shuffles == [({"studioname"}, 2), ({"studioname", "_lane"}, TASKS)]
    assert (
        diff_results(
            top_stars_df, run_sql(busy, get_equivalent_sql(top_stars_per_studio))
        )
        == ""
    )


def test_top_stars_is_empty_without_movies(narrow, busy):
    catalogue = Catalogue(narrow, busy)
    assert top_stars_per_studio(
        narrow, catalogue.replace(movie=catalogue.movie.limit(0))
    ).isEmpty()


def test_only_skewed_keys_are_salted(spark):
    skewed_df = spark.range(2000).selectExpr(
        "if(id % 2 = 0, 0, id) AS studio", "id AS star"
    )
    salts_df = skewed_df.select(
        "studio",
        partitioning.salt_skewed_keys(skewed_df, "studio", "star", 4).alias("lane"),
    ).distinct()
    assert salts_df.where("studio = 0").count() == 4
    assert salts_df.where("studio > 0 AND lane > 0").count() < 8
