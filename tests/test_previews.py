"""Test that dry-run previews produce the same random values as the actual jobs."""

import pytest

from backlot.plans.changes.defaults import backfill_movies, default_candidates
from backlot.plans.changes.inserts import (
    create_missing_stars,
    insert_movies,
    insert_stars,
)
from backlot.plans.changes.people import constrained_load_tables
from backlot.plans.listings import summaries
from backlot.plans.previews import defaults, draws
from tests.support import collect_multiset


@pytest.mark.parametrize(
    ("job", "previews"),
    [
        (insert_stars, [defaults.new_star_birthdates, defaults.new_star_genders]),
        (insert_movies, [defaults.new_movie_studios, defaults.new_movie_producers]),
    ],
)
def test_previewed_defaults_match_inserted_values(spark, awkward, job, previews):
    inserted_df = job(spark, awkward).where("status = 'OK'")
    for preview in previews:
        preview_df = preview(spark, awkward)
        assert collect_multiset(preview_df) == collect_multiset(
            inserted_df.select(preview_df.columns)
        )


@pytest.mark.parametrize(
    ("preview", "job", "used", "columns"),
    [
        (draws.drawn_birthdates, create_missing_stars, "true", ["name", "birthdate"]),
        (
            draws.drawn_addresses,
            constrained_load_tables,
            "address IS NULL",
            ["num", "made_address"],
        ),
        (
            draws.drawn_producers,
            backfill_movies,
            "producer_filled",
            ["title", "year", "producerno"],
        ),
    ],
)
def test_jobs_use_previewed_random_values(spark, awkward, preview, job, used, columns):
    job_rows = collect_multiset(job(spark, awkward).where(used).select(columns))
    assert job_rows and job_rows <= collect_multiset(preview(spark, awkward))


def test_pick_jobs_match_selected_default_candidates(spark, awkward):
    selected_rows = (
        default_candidates(spark, awkward).where("picked").orderBy("rule").collect()
    )
    pick_jobs = (
        summaries.pick_busiest_producer,
        summaries.pick_least_used_studio,
        summaries.pick_youngest_star,
    )
    picked_values = [
        str(row[0]) for job in pick_jobs for row in job(spark, awkward).collect()
    ]
    assert picked_values == [row.candidate for row in selected_rows]
