"""Test that the repair job fixes every broken foreign key, changes nothing else, and logs each change."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from backlot import Catalogue
from backlot.plans.quality.repair import repair_catalogue
from backlot.sources.schemas import CATALOGUE_TABLES, RECORD_KEYS
from tests.support import (
    collect_multiset,
    changed,
    read_published_rows,
    repartition_catalogue,
    collect_rows,
    stored,
    write_catalogue,
)


def test_relinks_unambiguous_typos_and_otherwise_creates_parent_or_clears_key(
    spark, tiny, tmp_path
):
    credits = [(" STAR TO STAR", 1990, "eli")] * 2 + [
        ("Star to star", 1991, "ada"),
        (None, 1991, ""),
    ]
    catalogue = changed(
        spark,
        tiny,
        starsin=[*stored(tiny, "starsin"), *credits],
        moviestar=[
            *stored(tiny, "moviestar"),
            ("ADA", None, "female", date(2010, 1, 1)),
        ],
        movie=[
            *stored(tiny, "movie"),
            ("A", 1, None, None, "gamma ", 9),
            ("B", 2, None, None, "Alpha\t", None),
        ],
        studio=[*stored(tiny, "studio"), ("New", None, 9)],
    )
    assert set(collect_rows(repair_catalogue(spark, catalogue, tmp_path))) == {
        ("starsin_movie", " STAR TO STAR", 1990, "relink", "Star to star", 2, 5),
        ("starsin_movie", "Star to star", 1991, "create", "Star to star", 1, 1),
        ("starsin_star", "eli", None, "relink", "Eli", 2, 4),
        ("starsin_star", "ada", None, "create", "ada", 1, 1),
        ("starsin_star", "", None, "create", "", 1, 1),
        ("movie_studio", "gamma ", None, "relink", "Gamma", 1, 2),
        ("movie_studio", "Alpha\t", None, "clear", None, 1, None),
        ("movie_producer", "9", None, "clear", None, 1, None),
        ("studio_president", "9", None, "clear", None, 1, None),
    }
    assert collect_multiset(read_published_rows(tmp_path, "starsin_changes")) == {
        (credits[0], ("Star to star", 1990, "Eli")): 2
    }
    (movie,) = [
        row
        for row in collect_rows(read_published_rows(tmp_path, "movie"))
        if row[1] == 1991
    ]
    assert movie in [
        ("Star to star", 1991, 111, "t", studio, 2) for studio in ("Beta's", "Gamma")
    ]
    (star,) = [
        row
        for row in read_published_rows(tmp_path, "moviestar")
        if row["name"] == "ada"
    ]
    assert (
        star["gender"] == "female"
        and star["birthdate"].year >= 1980
        and star["address"]
    )


def test_credits_only_catalogue_gets_parent_rows_without_defaults(spark, tmp_path):
    repair_catalogue(
        spark,
        write_catalogue(tmp_path / "in", starsin=[("Lone", 2000, "Kim")]),
        tmp_path,
    )
    assert collect_rows(read_published_rows(tmp_path, "movie")) == [
        ("Lone", 2000, None, "t", None, None)
    ]
    assert [star["name"] for star in read_published_rows(tmp_path, "moviestar")] == [
        "Kim"
    ]


def test_repair_logs_every_change_and_is_deterministic(spark, awkward, tmp_path):
    catalogue = Catalogue(spark, awkward)
    failing_catalogue = catalogue.replace(
        movieexec=catalogue.movieexec.withColumn(
            "address", raise_error("lost").cast("string")
        )
    )
    with pytest.raises(Exception, match="lost"):
        repair_catalogue(spark, failing_catalogue, tmp_path)
    assert not list(tmp_path.glob("v*"))

    created_keys = {table: Counter() for table in CATALOGUE_TABLES}
    for _, value, year, *_ in collect_rows(
        repair_catalogue(spark, catalogue, tmp_path).where("action = 'create'")
    ):
        created_keys["moviestar" if year is None else "movie"][
            (value,) if year is None else (value, year)
        ] += 1
    for table in CATALOGUE_TABLES:
        changes = (
            collect_rows(read_published_rows(tmp_path, f"{table}_changes"))
            if table in ("movie", "studio", "starsin")
            else []
        )
        expected_rows = (
            collect_multiset(stored(awkward, table))
            - Counter(old for old, _ in changes)
            + Counter(new for _, new in changes)
        )
        published_rows = collect_multiset(read_published_rows(tmp_path, table))
        assert expected_rows <= published_rows and all(
            old != new for old, new in changes
        )
        assert (
            Counter(
                row[: len(RECORD_KEYS[table])]
                for row in (published_rows - expected_rows).elements()
            )
            == created_keys[table]
        )

    repair_catalogue(spark, repartition_catalogue(spark, awkward), tmp_path)
    first_version_dir = tmp_path / "v000001"
    assert all(
        collect_multiset(read_published_rows(tmp_path, table))
        == collect_multiset(stored(first_version_dir, table))
        for table in CATALOGUE_TABLES
    )
    assert repair_catalogue(spark, str(first_version_dir)).isEmpty()
