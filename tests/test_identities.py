"""Tests for entity resolution: linking and merging records that refer to the same person."""

from collections import Counter
from datetime import date

from backlot.equivalents import get_equivalent_sql
from backlot.plans.quality.identities import (
    merge_duplicate_stars,
    resolve_person_identities,
)
from tests.support import (
    diff_results,
    read_published_rows,
    collect_records,
    collect_rows,
    run_sql,
    write_catalogue,
)

ELDER = date(1940, 3, 4)
YOUNGER = date(1995, 5, 6)


def test_linking_records_requires_evidence_beyond_name_match(spark, tmp_path):
    # All names and addresses are fictional.
    birthdate = date(1970, 3, 4)
    folder = write_catalogue(
        tmp_path,
        moviestar=[
            ("Zoë Miller", "1 Elm St", None, birthdate),
            ("ZOE  MILER", None, None, birthdate),
            ("Zoe Miller", "9 Oak St", None, date(1990, 1, 2)),
            ("Max Roe", "5 Ash St", None, date(1950, 1, 1)),
            ("max roe", None, None, date(1950, 1, 1)),
            ("Max  Roe", "5 Ash St", None, date(1980, 6, 6)),
            ("Ann Lee", None, None, None),
            ("", "", None, None),
        ],
        movieexec=[
            (1, "Zoe Miller", "1 ELM  ST", None),
            (2, "Ann Lee", None, None),
            (3, "Ann Lee", None, None),
            (4, None, "", None),
        ],
        movie=[{"title": "Own Film", "year": 2000, "producerno": 2}],
        starsin=[("Own Film", 2000, "Ann Lee")] * 2
        + [(None, None, "Max Roe"), (None, None, "max roe")],
    )
    records = collect_records(resolve_person_identities(spark, folder))
    assert len(records) == 12 and len({row["person_id"] for row in records}) == 9
    linked = [row for row in records if row["evidence"]]
    assert {
        (row["record_key"], row["person_id"], row["record_cnt"], row["evidence"])
        for row in linked
    } == {
        ("1", "movieexec:1", 3, "address"),
        ("Zoë Miller", "movieexec:1", 3, "address, birthdate"),
        ("ZOE  MILER", "movieexec:1", 3, "birthdate"),
        ("2", "movieexec:2", 2, "movie"),
        ("Ann Lee", "movieexec:2", 2, "movie"),
    }


def test_merge_reassigns_credits_and_keeps_distinct_people_with_same_name(
    spark, tmp_path
):
    # All names and addresses are fictional.
    birthdate = date(1970, 3, 4)
    other_birthdate = date(1990, 5, 6)
    stars = [
        ("Max Roe", "5 Ash St", None, birthdate),
        ("MAX ROE", "7 Elm St", None, birthdate),
        ("max  roe", "5 Ash St", None, None),
        (" Max Roe", "5 Ash St", None, other_birthdate),
        ("Max ROE", None, None, None),
    ]
    credits = [
        ("Film", 2000, name)
        for name in ("Max Roe", "Max Roe", "MAX ROE", " Max Roe", None)
    ]
    folder = write_catalogue(tmp_path, moviestar=stars, starsin=credits)
    output = tmp_path / "merged"
    merges = collect_rows(merge_duplicate_stars(spark, folder, output))
    assert sorted(merges) == [("MAX ROE", "Max Roe", 1), ("max  roe", "Max Roe", 0)]
    assert sorted(row["name"] for row in read_published_rows(output, "moviestar")) == [
        " Max Roe",
        "Max ROE",
        "Max Roe",
    ]
    assert Counter(
        row["starname"] for row in read_published_rows(output, "starsin")
    ) == {"Max Roe": 3, " Max Roe": 1, None: 1}


def test_merge_fills_null_fields_of_surviving_record_and_archives_duplicates(
    spark, tmp_path
):
    # All names and addresses are fictional.
    stars = [
        ("Max Roe", "5 Ash St", None, None),
        ("MAX ROE", "5 Ash St", None, ELDER),
        ("max roe", "5 Ash St", "female", YOUNGER),
        ("max  roe", "5 Ash St", "male", None),
    ]
    credits = [("Film", 2000, name) for name in ("Max Roe", "Max Roe", "MAX ROE")]
    folder = write_catalogue(tmp_path, moviestar=stars, starsin=credits)
    output = tmp_path / "merged"
    merges_df = merge_duplicate_stars(spark, folder, output)
    assert (
        diff_results(
            merges_df, run_sql(folder, get_equivalent_sql(merge_duplicate_stars))
        )
        == ""
    )
    assert sorted(collect_rows(read_published_rows(output, "moviestar"))) == [
        ("Max Roe", "5 Ash St", "male", ELDER),
        stars[2],
    ]
    assert sorted(
        row[:4] for row in collect_rows(read_published_rows(output, "merged_stars"))
    ) == [stars[1], stars[3]]


def test_conflicting_birthdates_stay_separate_without_blocking_other_matches(
    spark, tmp_path
):
    # All names and addresses are fictional.
    folder = write_catalogue(
        tmp_path,
        moviestar=[
            ("Max Roe", "5 Ash St", None, ELDER),
            ("MAX ROE", None, None, YOUNGER),
            ("Ann Lee", "1 Elm St", None, date(1950, 1, 1)),
            ("ANN LEE", "1 Elm St", None, date(1950, 1, 1)),
            ("ann lee", "1 Elm St", None, YOUNGER),
        ],
        movieexec=[(1, "Max Roe", "5 Ash St", None), (2, "Max Roe", "5 Ash St", None)],
        movie=[{"title": "Own Film", "year": 2020, "producerno": 2}],
        starsin=[("Own Film", 2020, "MAX ROE")],
    )
    keys_by_person = {}
    for row in collect_records(resolve_person_identities(spark, folder)):
        keys_by_person.setdefault(row["person_id"], []).append(row["record_key"])
    expected = [
        ["1", "2"],
        ["ANN LEE", "Ann Lee"],
        ["MAX ROE"],
        ["Max Roe"],
        ["ann lee"],
    ]
    assert sorted(map(sorted, keys_by_person.values())) == expected
