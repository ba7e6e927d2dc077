"""Slow but simple row-by-row reference implementation of the catalogue rules, used to verify the set-based jobs.

Where a rule is random or breaks ties arbitrarily, these functions validate the job's choice and then adopt it.
"""

import re
from collections import Counter
from datetime import date
from fractions import Fraction
from math import floor

from tests.support import stored

DEFAULT_ADDRESS = "부산시-2025-12-01 00:00:00.000000"
MOVIE_FIELDS = ("title", "year", "length", "incolor", "studioname", "producerno")
STAR_FIELDS = ("name", "address", "gender", "birthdate")


def feed(folder: str, table: str) -> list[dict]:
    """Read a feed, deduplicated and ordered by ``seq``, with empty strings converted to nulls."""
    rows_by_seq = {row["seq"]: row for row in stored(folder, table)}
    return [
        {key: None if value == "" else value for key, value in rows_by_seq[seq].items()}
        for seq in sorted(rows_by_seq)
    ]


def select_fields(row: dict, fields: tuple[str, ...]) -> dict:
    """Return the given fields of a row."""
    return {field: row[field] for field in fields}


def movie_key(row: dict) -> tuple:
    """Return the ``(title, year)`` primary key of a movie."""
    return row["title"], row["year"]


def number(text: str | None) -> int | None:
    """Parse a string of one to nine digits as an integer, or return None if it is missing or malformed."""
    return int(text) if text and re.fullmatch("[0-9]{1,9}", text) else None


def get_keys_to_delete(form: dict) -> list[tuple]:
    """Return the well-formed movie keys that a form selects for deletion."""
    parts = [key.rpartition("|") for key in form["mv"] or [] if key]
    return [
        (title, number(year))
        for title, _, year in parts
        if title and number(year) is not None
    ]


class ReferenceModel:
    """In-memory model of the five catalogue tables."""

    def __init__(self, folder: str):
        self.movies = {movie_key(row): row for row in stored(folder, "movie")}
        self.execs = {row["certno"]: row for row in stored(folder, "movieexec")}
        self.studios = {row["name"]: row for row in stored(folder, "studio")}
        self.stars = {row["name"]: row for row in stored(folder, "moviestar")}
        self.credits = [tuple(row.values()) for row in stored(folder, "starsin")]

    def casts(self) -> dict[tuple, set[str]]:
        """Return star names by movie key, ignoring credits that reference an unknown movie or star."""
        stars_by_movie = {}
        for title, year, name in self.credits:
            if (title, year) in self.movies and name in self.stars:
                stars_by_movie.setdefault((title, year), set()).add(name)
        return stars_by_movie

    def loads(self) -> Counter:
        """Count movies per known studio, omitting studios with no movies."""
        return Counter(
            row["studioname"]
            for row in self.movies.values()
            if row["studioname"] in self.studios
        )

    def producer_loads(self) -> Counter:
        """Count movies per known producer."""
        return Counter(
            row["producerno"]
            for row in self.movies.values()
            if row["producerno"] in self.execs
        )

    def average_length(self) -> int | None:
        """Return the average running time, rounded half up."""
        lengths = [
            row["length"] for row in self.movies.values() if row["length"] is not None
        ]
        return (
            floor(Fraction(sum(lengths), len(lengths)) + Fraction(1, 2))
            if lengths
            else None
        )

    def role_holders(self) -> set[int]:
        """Return the certificate numbers of all studio presidents and producers."""
        return {row["presno"] for row in self.studios.values()} | {
            row["producerno"] for row in self.movies.values()
        }

    def wealth(self) -> tuple:
        """Return the maximum and the exact average net worth of the executives."""
        net_worths = [
            row["networth"]
            for row in self.execs.values()
            if row["networth"] is not None
        ]
        return max(net_worths), Fraction(sum(net_worths)) / len(net_worths)

    def default_genders(self, birthdate: date) -> set:
        """Return the allowed default genders for a star with the given birthdate."""
        younger_counts = Counter(
            row["gender"]
            for row in self.stars.values()
            if (row["birthdate"] or date.min) > birthdate
        )
        return {
            gender
            for gender, count in younger_counts.items()
            if count == max(younger_counts.values())
        } or {"male", "female"}

    def newcomer_genders(self, birthdate: date) -> set:
        """Return the allowed genders for a star created by a casting request."""
        max_birthdate = max(
            row["birthdate"] for row in self.stars.values() if row["birthdate"]
        )
        youngest_genders = {
            row["gender"]
            for row in self.stars.values()
            if row["birthdate"] == max_birthdate
        }
        return youngest_genders - {None} | (
            self.default_genders(birthdate) if None in youngest_genders else set()
        )

    def check_filled_star(self, request: dict, actual: dict) -> None:
        """Assert that supplied values are preserved and nulls are filled with valid defaults."""
        assert all(
            actual[field] == request[field]
            for field in STAR_FIELDS
            if request[field] is not None
        )
        assert request["address"] is not None or actual["address"] == DEFAULT_ADDRESS
        assert request["birthdate"] is not None or date(1900, 1, 1) <= actual[
            "birthdate"
        ] <= date(1954, 12, 18)
        assert request["gender"] is not None or actual[
            "gender"
        ] in self.default_genders(actual["birthdate"])

    def insert_stars(self, batch: list[dict], outcomes: dict[int, dict]) -> None:
        """Check the outcomes of one batch of stars, and insert the accepted ones."""
        inserted = {}
        for request in batch:
            actual = outcomes[request["seq"]]
            name = request["name"]
            assert actual["status"] == (
                "NOT_NULL"
                if name is None
                else "UNIQUE" if name in self.stars | inserted else "OK"
            )
            if actual["status"] == "OK":
                self.check_filled_star(request, actual)
                inserted[name] = select_fields(actual, STAR_FIELDS)
            else:
                assert select_fields(actual, STAR_FIELDS) == select_fields(
                    request, STAR_FIELDS
                )
        self.stars |= inserted

    def dangles(self, movie: dict) -> bool:
        """Return whether a movie has a dangling foreign key to a studio or producer."""
        return movie["studioname"] not in {None, *self.studios} or movie[
            "producerno"
        ] not in {None, *self.execs}

    def insert_movies(self, batch: list[dict], outcomes: dict[int, dict]) -> None:
        """Check the outcomes of one batch of movies, and insert the accepted ones."""
        default_length = self.average_length()
        missing_studio = []
        for request in batch:
            actual, movie, key = (
                outcomes[request["seq"]],
                select_fields(request, MOVIE_FIELDS),
                movie_key(request),
            )
            checks = {
                "NOT_NULL": None in key,
                "UNIQUE": key in self.movies,
                "FK_PARENT": self.dangles(movie),
            }
            violation = next(
                (status for status, is_violated in checks.items() if is_violated), None
            )
            assert actual["status"] == (violation or "OK")
            if not violation:
                defaults = {
                    "length": default_length,
                    "incolor": "t",
                    "producerno": actual["producerno"],
                }
                movie |= {
                    field: value
                    for field, value in defaults.items()
                    if movie[field] is None
                }
                assert movie["producerno"] in self.execs
                self.movies[key] = movie
            if not violation and movie["studioname"] is None:
                missing_studio.append((movie, actual))
            else:
                assert select_fields(actual, MOVIE_FIELDS) == movie
        for movie, actual in missing_studio:
            studio_counts = self.loads()
            assert studio_counts[actual["studioname"]] == min(studio_counts.values())
            movie["studioname"] = actual["studioname"]
            assert select_fields(actual, MOVIE_FIELDS) == movie

    def form_movie(self, form: dict) -> dict | None:
        """Parse a form into a movie row, or return None if it fails validation."""
        values = (
            form["title"],
            number(form["year"]),
            number(form["length"]),
            "t",
            form["sname"],
            form["pno"],
        )
        movie = dict(zip(MOVIE_FIELDS, values, strict=True))
        is_invalid = None in movie_key(movie) or (
            form["length"] is not None and movie["length"] is None
        )
        return None if is_invalid or self.dangles(movie) else movie

    def delete(self, key: tuple) -> bool:
        """Delete a movie if it exists and has no credits, and return whether it was deleted."""
        return (
            all(credit[:2] != key for credit in self.credits)
            and self.movies.pop(key, None) is not None
        )

    def insert(self, form: dict) -> tuple | None:
        """Apply an insert form without filling nulls, and return the movie key if a row was inserted."""
        movie = self.form_movie(form)
        if form["submit"] != "삽입" or not movie or movie_key(movie) in self.movies:
            return None
        self.movies[movie_key(movie)] = movie | {"last_action": "insert"}
        return movie_key(movie)

    def update(self, form: dict) -> tuple | None:
        """Apply an update form, and return the movie key if a row was updated."""
        movie = self.form_movie(form)
        if form["submit"] != "갱신" or not movie or movie_key(movie) not in self.movies:
            return None
        self.movies[movie_key(movie)] |= select_fields(
            movie, ("length", "studioname", "producerno")
        ) | {"last_action": "update"}
        return movie_key(movie)

    def adopt_form_defaults(
        self, inserted_keys: list[tuple], actual_rows: list[dict], length: int | None
    ) -> None:
        """Fill nulls in one batch of inserts with ``length`` and the producer and studio that the job chose.

        The producer must be a known executive, and the studio must be a least-used one at the time of each insert.
        """
        actual_by_key = {movie_key(row): row for row in actual_rows}
        for key in inserted_keys:
            movie, actual, studio_counts = (
                self.movies[key],
                actual_by_key[key],
                self.loads(),
            )
            assert movie["studioname"] is not None or studio_counts[
                actual["studioname"]
            ] == min(studio_counts.values())
            assert actual["producerno"] in self.execs
            defaults = {"length": length} | select_fields(
                actual, ("studioname", "producerno")
            )
            movie |= {
                field: value
                for field, value in defaults.items()
                if movie[field] is None
            }

    def check_edited_movies(self, actual_rows: list[dict]) -> None:
        """Assert that the rows match the model's movies, with nulls filled in the inserted ones."""
        assert sorted(map(movie_key, actual_rows)) == sorted(self.movies)
        for actual in actual_rows:
            movie = self.movies[movie_key(actual)]
            defaulted_fields = [
                field
                for field in MOVIE_FIELDS
                if movie[field] is None and movie.get("last_action") == "insert"
            ]
            assert all(
                actual[field] is not None for field in defaulted_fields
            ) and not (defaulted_fields and self.dangles(actual))
            assert all(
                actual[field] == movie[field]
                for field in MOVIE_FIELDS
                if field not in defaulted_fields
            )

    def update_exec(self, change: dict, has_role: bool, net_worth_stats: tuple) -> bool:
        """Apply one executive update under the four business rules, and return whether it triggers a promotion."""
        old, (max_net_worth, avg_net_worth) = (
            self.execs[change["certno"]],
            net_worth_stats,
        )
        new = select_fields(change, ("certno", "name", "address", "networth"))
        if has_role and None not in (old["name"], new["name"]):
            new["name"] = old["name"]
        if new["networth"] is None:
            new["networth"] = max_net_worth
        if old["name"] is not None and any(
            name == old["name"] for _, _, name in self.credits
        ):
            new["address"] = f"[{new['address'] or ''}]에 배우가 삽니다!"
        self.execs[change["certno"]] = new
        return (
            not has_role
            and old["networth"] is not None
            and old["networth"] < new["networth"] > avg_net_worth
        )
