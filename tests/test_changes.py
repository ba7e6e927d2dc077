"""Tests for catalogue write jobs, checking results and published tables against the row-by-row reference model."""

import re
from collections import Counter
from datetime import date

import pytest

from backlot import Catalogue
from backlot.plans.changes import defaults, executives, forms, inserts, people
from backlot.plans.quality.forms import validate_movie_forms
from backlot.plans.quality.integrity import catalogue_integrity_audit, clean_cast_links
from backlot.plans.search.lookups import look_up_movies
from backlot.sources.snapshots import get_latest_snapshot
from tests.row_by_row import (
    DEFAULT_ADDRESS,
    MOVIE_FIELDS,
    ReferenceModel,
    feed,
    movie_key,
    select_fields,
    get_keys_to_delete,
)
from tests.support import (
    collect_multiset,
    collect_by_seq,
    changed,
    read_published_rows,
    collect_records,
    repartition_catalogue,
    collect_rows,
    stored,
)


@pytest.fixture(params=["awkward", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_rejected_outcomes(outcomes):
    return {seq: row for seq, row in outcomes.items() if row["status"] != "OK"}


def test_insert_stars(spark, folder, tmp_path):
    outcomes = collect_by_seq(inserts.insert_stars(spark, folder, tmp_path))
    model = ReferenceModel(folder)
    model.insert_stars(feed(folder, "star_inserts"), outcomes)
    assert collect_multiset(
        read_published_rows(tmp_path, "moviestar")
    ) == collect_multiset(list(model.stars.values()))
    assert collect_by_seq(
        read_published_rows(tmp_path, "rejects")
    ) == get_rejected_outcomes(outcomes)


def test_insert_movies_is_deterministic_across_partitionings(spark, folder, tmp_path):
    outcomes = collect_by_seq(inserts.insert_movies(spark, folder, tmp_path))
    model = ReferenceModel(folder)
    model.insert_movies(feed(folder, "movie_inserts"), outcomes)
    assert (
        collect_by_seq(
            inserts.insert_movies(spark, repartition_catalogue(spark, folder), tmp_path)
        )
        == outcomes
    )
    assert collect_multiset(read_published_rows(tmp_path, "movie")) == collect_multiset(
        list(model.movies.values())
    )
    assert collect_by_seq(
        read_published_rows(tmp_path, "rejects")
    ) == get_rejected_outcomes(outcomes)


@pytest.mark.parametrize(
    ("emptied", "second", "expected"),
    [
        ("movie", {"studioname": "Idle"}, [("OK", "Idle"), ("OK", "Idle")]),
        (
            "movie",
            {"studioname": "Nowhere"},
            [("NO_DATA_FOUND", None), ("FK_PARENT", "Nowhere")],
        ),
        (
            "movieexec",
            {"studioname": "Idle"},
            [("NO_DATA_FOUND", None), ("NO_DATA_FOUND", "Idle")],
        ),
    ],
)
def test_insert_movies_requires_resolvable_defaults(
    spark, tiny, emptied, second, expected
):
    batch = [
        {"seq": 1, "title": "A", "year": 2025},
        {"seq": 2, "title": "B", "year": 2025, **second},
    ]
    outcomes = inserts.insert_movies(
        spark, changed(spark, tiny, movie_inserts=batch, **{emptied: []})
    )
    assert (
        collect_rows(outcomes.orderBy("seq").select("status", "studioname")) == expected
    )


def test_insert_starplays_creates_each_missing_movie_and_star_once(
    spark, folder, tmp_path
):
    model = ReferenceModel(folder)
    requests = [
        row
        for row in feed(folder, "starplays_inserts")
        if None not in (*movie_key(row), row["name"])
    ]
    movies = collect_records(
        inserts.create_missing_movies(spark, folder).orderBy("first_seq")
    )
    stars = collect_records(inserts.create_missing_stars(spark, folder))

    first_seqs = {
        movie_key(row): row["seq"]
        for row in reversed(requests)
        if movie_key(row) not in model.movies
    }
    assert sorted((movie_key(row), row["first_seq"]) for row in movies) == sorted(
        first_seqs.items()
    )
    studio_loads = model.loads()
    producer_loads = model.producer_loads()
    for movie in movies:
        assert (movie["length"], movie["incolor"]) == (model.average_length(), "t")
        assert (
            movie["producer_movie_cnt"]
            == producer_loads[movie["producerno"]]
            == max(producer_loads.values())
        )
        assert (
            movie["studio_load"]
            == studio_loads[movie["studioname"]]
            == min(studio_loads.values())
        )
        studio_loads[movie["studioname"]] += 1
    first_seqs = {
        row["name"]: row["seq"]
        for row in reversed(requests)
        if row["name"] not in model.stars
    }
    assert sorted((row["name"], row["first_seq"]) for row in stars) == sorted(
        first_seqs.items()
    )
    for star in stars:
        assert star["address"] == DEFAULT_ADDRESS and date(1980, 1, 1) <= star[
            "birthdate"
        ] <= date(2024, 12, 19)
        assert star["gender"] in model.newcomer_genders(star["birthdate"])
        del star["first_seq"]

    inserts.insert_starplays(spark, folder, tmp_path)
    new_movies = [select_fields(row, MOVIE_FIELDS) for row in movies]
    assert collect_multiset(read_published_rows(tmp_path, "movie")) == collect_multiset(
        [*model.movies.values(), *new_movies]
    )
    assert collect_multiset(
        read_published_rows(tmp_path, "moviestar")
    ) == collect_multiset([*model.stars.values(), *stars])
    new_credits = [(*movie_key(row), row["name"]) for row in requests]
    assert collect_multiset(read_published_rows(tmp_path, "starsin")) == Counter(
        model.credits + new_credits
    )


def test_request_has_no_side_effects_when_movie_creation_fails(spark, tiny, tmp_path):
    requests = [
        (1, None, "Sequel", 2025, "Newcomer"),
        (2, None, "바다", 2005, "Novice"),
    ]
    outcomes = inserts.insert_starplays(
        spark, changed(spark, tiny, starplays_inserts=requests, movieexec=[]), tmp_path
    )
    assert sorted(collect_rows(outcomes)) == [
        (1, "NO_DATA_FOUND", "Sequel", 2025, "Newcomer", False, False, None),
        (2, "OK", "바다", 2005, "Novice", False, True, 1),
    ]
    assert [
        len(read_published_rows(tmp_path, name))
        for name in ("movie", "moviestar", "starsin", "rejects")
    ] == [5, 6, 6, 1]


def test_new_stars_use_default_gender_when_youngest_star_gender_is_null(spark, tiny):
    requests = [(seq, None, "바다", 2005, f"Newcomer {seq}") for seq in range(200)]
    stars = collect_records(
        inserts.create_missing_stars(
            spark, changed(spark, tiny, starplays_inserts=requests)
        )
    )
    assert all(
        star["gender"] in ReferenceModel(tiny).default_genders(star["birthdate"])
        for star in stars
    )
    assert {
        star["gender"]
        for star in stars
        if date(1995, 3, 3) <= star["birthdate"] < date(2000, 1, 1)
    } == {None}
    assert {
        star["gender"] for star in stars if star["birthdate"] >= date(2000, 1, 1)
    } == {"male", "female"}


def test_forms_apply_in_phases_and_lookup_reads_published_snapshot(
    spark, folder, tmp_path
):
    model = ReferenceModel(folder)
    movie_forms = feed(folder, "movie_forms")
    avg_length = model.average_length()
    deleted = [
        key
        for form in movie_forms
        for key in get_keys_to_delete(form)
        if model.delete(key)
    ]
    inserted = [key for form in movie_forms if (key := model.insert(form))]
    without_updates = [
        form | {"submit": None} if form["submit"] == "갱신" else form
        for form in movie_forms
    ]
    pre_update_df = forms.apply_movie_changes(
        spark, changed(spark, folder, movie_forms=without_updates)
    )
    model.adopt_form_defaults(inserted, collect_records(pre_update_df), avg_length)
    updated = [key for form in movie_forms if (key := model.update(form))]

    movies = collect_records(forms.apply_movie_changes(spark, folder, tmp_path))
    model.check_edited_movies(movies)
    assert all(
        actual["last_action"] == model.movies[movie_key(actual)].get("last_action")
        for actual in movies
    )
    action_counts = Counter(
        row["action"]
        for row in read_published_rows(tmp_path, "outcomes")
        if row["status"] == "OK"
    )
    assert action_counts == {
        "delete": len(deleted),
        "insert": len(inserted),
        "update": len(updated),
    }
    updated_catalogue = Catalogue(spark, folder).overlay(
        get_latest_snapshot(spark, str(tmp_path)).folder
    )
    assert look_up_movies(spark, updated_catalogue).count() == len(model.movies)


def test_deletes_and_updates_publish_movie_table(spark, awkward, tmp_path):
    delete_model = ReferenceModel(awkward)
    update_model = ReferenceModel(awkward)
    for form in feed(awkward, "movie_forms"):
        update_model.update(form)
        for key in get_keys_to_delete(form):
            delete_model.delete(key)
    forms.delete_movies(spark, awkward, tmp_path)
    delete_model.check_edited_movies(read_published_rows(tmp_path, "movie"))
    forms.update_movies(spark, awkward, tmp_path)
    update_model.check_edited_movies(read_published_rows(tmp_path, "movie"))


def test_validation_splits_valid_and_invalid_forms_using_custom_ranges(
    spark, awkward, tmp_path
):
    violations = collect_records(
        validate_movie_forms(spark, awkward, tmp_path, ranges={"pno": (1, 100)})
    )
    edits = [
        form
        for form in stored(awkward, "movie_forms")
        if form["submit"] in ("삽입", "갱신")
    ]
    out_of_range = {
        (form["seq"], "pno")
        for form in edits
        if form["pno"] is not None and not 1 <= form["pno"] <= 100
    }
    assert {
        (row["seq"], row["field"]) for row in violations if row["violation"] == "CHECK"
    } == out_of_range
    valid, invalid = (
        collect_by_seq(read_published_rows(tmp_path, name))
        for name in ("clean_forms", "faulty_forms")
    )
    assert set(invalid) == {row["seq"] for row in violations}
    assert sorted([*valid, *invalid]) == sorted(form["seq"] for form in edits)


def test_exec_promotions_and_updates_match_reference_model(spark, folder, tmp_path):
    model = ReferenceModel(folder)
    original = ReferenceModel(folder)
    role_holders = model.role_holders()
    wealth = model.wealth()
    updates = [row for row in feed(folder, "exec_changes") if row["op"] == "update"]
    latest_updates = {
        row["certno"]: row for row in updates if row["certno"] in model.execs
    }
    promoted = [
        certno
        for certno, change in latest_updates.items()
        if model.update_exec(change, certno in role_holders, wealth)
    ]

    promotions = collect_records(
        executives.promote_execs(spark, folder, tmp_path).orderBy("seq")
    )
    assert promoted and sorted(row["certno"] for row in promotions) == sorted(promoted)
    for promotion in promotions:
        certno, studio = promotion["certno"], promotion["studioname"]
        assert (promotion["seq"], promotion["old_presno"]) == (
            latest_updates[certno]["seq"],
            original.studios[studio]["presno"],
        )
        assert promotion["old_networth"] == original.execs[certno]["networth"]
        assert promotion["new_networth"] == model.execs[certno]["networth"]
        model.studios[studio]["presno"] = certno
    assert all(
        row["holds_post"]
        == (model.studios[row["studioname"]]["presno"] == row["certno"])
        for row in promotions
    )
    assert collect_multiset(
        read_published_rows(tmp_path, "studio")
    ) == collect_multiset(list(model.studios.values()))

    executives.update_execs(spark, folder, tmp_path)
    assert collect_multiset(
        read_published_rows(tmp_path, "studio")
    ) == collect_multiset(list(model.studios.values()))
    assert collect_multiset(
        read_published_rows(tmp_path, "movieexec")
    ) == collect_multiset(list(model.execs.values()))
    expected_rejects = [
        (row["seq"], "NOT_FOUND") for row in updates if row["certno"] not in model.execs
    ]
    assert (
        sorted(
            (row["seq"], row["status"])
            for row in read_published_rows(tmp_path, "rejects")
        )
        == expected_rejects
    )


def test_hire_execs_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        hired_count = executives.hire_execs(spark, awkward, tmp_path).count()
    assert (
        len({row["certno"] for row in read_published_rows(tmp_path, "movieexec")})
        == len(stored(awkward, "movieexec")) + hired_count
    )


def test_constraint_violation_aborts_request_without_rolling_back_earlier_steps(
    spark, tiny, tmp_path
):
    requests = [
        (0, "Zed", 60, "Here", "update_child", "Zed"),
        (1, "H1", 30, None, "delete_parent", None),
        (2, "H2", None, None, None, None),
        (3, "H3", 28, None, "update_child", "H5"),
        (4, "H3", 40, None, None, None),
        (5, "H4", 5, None, None, None),
        (6, "H5", 50, None, "update_child", "H0"),
        (7, "H0", 50, None, None, None),
    ]
    loaded_df = people.load_onto_stored_tables(
        spark, changed(spark, tiny, load_requests=requests), tmp_path, deliveries=1
    )
    statuses = [row.status for row in loaded_df.orderBy("seq").collect()]
    assert statuses == [
        "UNIQUE",
        "FK_CHILD",
        "NOT_NULL",
        "FK_PARENT",
        "UNIQUE",
        "CHECK",
        "OK",
        "UNIQUE",
    ]
    parents, children = (
        collect_rows(stored(tmp_path / "run-1", table)) for table in ("parent", "child")
    )
    assert sorted(row[:2] for row in parents) == [
        ("H0", 23),
        ("H1", 30),
        ("H3", 28),
        ("H5", 50),
        ("Zed", 60),
    ]
    assert sorted(children) == [(0, "H0"), (1, "H1"), (3, "H3"), (6, "H0")] and all(
        row[2] for row in parents
    )


def test_incremental_load_builds_on_previous_batch_and_is_idempotent(
    spark, folder, tmp_path
):
    requests, ages, children, statuses = (
        feed(folder, "load_requests"),
        {"H0": 23},
        {0: "H0"},
        {},
    )

    def apply_request(seq, name, age, address, extra, new_name):
        if len(name or "") > 100 or len(address or "") > 200 or abs(age or 0) > 999:
            return "OTHER"
        if None in (name, age) or not 10 < age < 110 or name in ages:
            return (
                "NOT_NULL"
                if None in (name, age)
                else "UNIQUE" if 10 < age < 110 else "CHECK"
            )
        ages[name] = age
        if seq in children:
            return "UNIQUE"
        is_fk_updated = extra == "update_child" and new_name in {None, *ages}
        children[seq] = new_name if is_fk_updated else name
        return (
            "OK"
            if is_fk_updated
            else {"delete_parent": "FK_CHILD", "update_child": "FK_PARENT"}.get(
                extra, "OK"
            )
        )

    for run in (1, 2):
        statuses |= {
            row["seq"]: (run, apply_request(**row)) for row in requests[run - 1 :: 2]
        }
    expected = [
        (
            row["seq"],
            *statuses[row["seq"]],
            ages.get(row["name"]),
            children.get(row["seq"]),
        )
        for row in requests
    ]
    for _ in range(2):
        assert collect_multiset(
            people.load_onto_stored_tables(spark, folder, tmp_path)
        ) == Counter(expected)
    assert collect_multiset(stored(tmp_path / "run-2", "child")) == Counter(
        children.items()
    )


def test_constrained_load_returns_valid_parent_and_child_rows(spark, awkward):
    expected = {}
    for request in feed(awkward, "load_requests"):
        seq, name, age, address, extra, new_name = request.values()
        if (
            name
            and len(name) <= 100
            and 10 < (age or 0) < 110
            and len(address or "") <= 200
            and name not in expected
        ):
            is_fk_updated = extra == "update_child" and new_name in {
                None,
                name,
                *expected,
            }
            expected[name] = (
                seq,
                name,
                age,
                address,
                new_name if is_fk_updated else name,
            )
    loaded_df = people.constrained_load_tables(spark, awkward)
    assert collect_multiset(loaded_df.drop("made_address")) == Counter(
        expected.values()
    )
    for row in loaded_df.collect():
        assert (
            row.made_address is None
            if row.address
            else re.fullmatch("[A-Z0-9]{5} [A-Za-z]{10}", row.made_address)
        )


def test_backfill_movies_fills_only_nulls_and_is_idempotent(spark, awkward):
    model = ReferenceModel(awkward)
    filled_df = defaults.backfill_movies(spark, awkward)
    assert filled_df.count() == len(model.movies)
    for actual in collect_records(filled_df):
        original = model.movies[movie_key(actual)]
        fill_values = {
            "length": model.average_length(),
            "incolor": "t",
            "producerno": actual["producerno"],
        }
        assert select_fields(actual, MOVIE_FIELDS) == original | {
            field: value
            for field, value in fill_values.items()
            if original[field] is None
        }
        assert list(actual.values())[-3:] == [
            original[field] is None for field in fill_values
        ]
        assert original["producerno"] is not None or actual["producerno"] in model.execs
    filled_catalogue = Catalogue(spark, awkward).replace(
        movie=filled_df.select(*MOVIE_FIELDS)
    )
    rerun_df = defaults.backfill_movies(spark, filled_catalogue, seed=1)
    assert collect_multiset(rerun_df) == Counter(
        (*row[:6], False, False, False) for row in collect_rows(filled_df)
    )


def test_backfill_stars(spark, folder):
    model = ReferenceModel(folder)
    filled_stars = collect_records(defaults.backfill_stars(spark, folder))
    assert sorted(row["name"] for row in filled_stars) == sorted(model.stars)
    for actual in filled_stars:
        model.check_filled_star(model.stars[actual["name"]], actual)
        assert actual["missing_cnt"] == list(
            model.stars[actual["name"]].values()
        ).count(None)


def test_movies_without_studio_are_assigned_to_least_loaded_studio(spark, folder):
    model = ReferenceModel(folder)
    assigned = collect_records(
        defaults.balance_studio_assignment(spark, folder).orderBy("turn")
    )
    unassigned = sorted(
        (year, title)
        for (title, year), row in model.movies.items()
        if row["studioname"] is None
    )
    assert [(row["turn"], (row["year"], row["title"])) for row in assigned] == list(
        enumerate(unassigned, start=1)
    )
    studio_loads = model.loads()
    for row in assigned:
        assert (
            row["load_before"]
            == studio_loads[row["studioname"]]
            == min(studio_loads.values())
        )
        studio_loads[row["studioname"]] += 1


def test_default_candidates_lists_all_ties_and_selects_one(spark, folder):
    model = ReferenceModel(folder)
    candidates = collect_rows(defaults.default_candidates(spark, folder))
    producer_loads = model.producer_loads()
    studio_loads = model.loads()
    max_birthdate = max(
        star["birthdate"] for star in model.stars.values() if star["birthdate"]
    )
    max_load = max(producer_loads.values())
    min_load = min(studio_loads.values())
    youngest_stars = [
        star for star in model.stars.values() if star["birthdate"] == max_birthdate
    ]
    assert Counter(row[:4] for row in candidates) == Counter(
        [
            ("busiest_producer", str(certno), max_load, None)
            for certno in producer_loads
            if producer_loads[certno] == max_load
        ]
        + [
            ("least_used_studio", name, min_load, None)
            for name in studio_loads
            if studio_loads[name] == min_load
        ]
        + [
            ("youngest_star", star["name"], None, star["gender"])
            for star in youngest_stars
        ]
    )
    assert sorted(row[0] for row in candidates if row[4]) == [
        "busiest_producer",
        "least_used_studio",
        "youngest_star",
    ]


def test_audit_counts_match_published_violations(spark, awkward, tmp_path):
    counts = {
        rule: violations
        for rule, _, violations in collect_rows(
            catalogue_integrity_audit(spark, awkward, tmp_path)
        )
    }
    published_counts = Counter()
    for table in ("movie", "studio", "moviestar", "starsin"):
        for row in read_published_rows(tmp_path, f"{table}_violations"):
            published_counts[row["rule"]] += row["violations"]
    assert published_counts == Counter(counts)


def test_clean_cast_links_deduplicates_valid_credits_and_quarantines_invalid(
    spark, awkward, tmp_path
):
    clean_cast_links(spark, awkward, tmp_path)
    model = ReferenceModel(awkward)
    valid_credits = {
        (*key, name) for key, cast in model.casts().items() for name in cast
    }
    assert collect_multiset(read_published_rows(tmp_path, "starsin")) == Counter(
        valid_credits
    )
    assert {
        row[:3] for row in collect_rows(read_published_rows(tmp_path, "quarantine"))
    } == set(model.credits) - valid_credits
