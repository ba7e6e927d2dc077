"""Test that every job with an SQL equivalent matches that query's result in DuckDB and plans no Cartesian join."""

import pytest

from backlot.equivalents import get_equivalent_sql
from backlot.jobs import discover_jobs
from backlot.operators import nesting
from tests.support import diff_results, get_physical_plan, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_equivalent_sql(job)}
REPORTS = [
    name
    for name, job in JOBS.items()
    if ".reports." in job.__module__ or ".search." in job.__module__
]


def compare(spark, job_name, catalogue_dir):
    sql = get_equivalent_sql(JOBS[job_name])
    result_df = JOBS[job_name](spark, catalogue_dir)
    assert (
        diff_results(
            result_df,
            run_sql(catalogue_dir, sql),
            ordered=sql.splitlines()[-1].startswith("ORDER BY"),
        )
        == ""
    )
    return result_df


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_cases(spark, awkward, name, plans):
    plan = get_physical_plan(compare(spark, name, awkward)) + "".join(plans)
    assert not [
        operator
        for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_sample_catalogue(spark, sample, name):
    compare(spark, name, sample)


@pytest.mark.parametrize(
    "name", ["cast_lists", "build_movie_info", "catalogues_after_inserts"]
)
def test_job_matches_sql_when_arrays_are_collected_in_chunks(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(nesting, "PART_ELEMENTS", 6)
    compare(spark, name, awkward)
