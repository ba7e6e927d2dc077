"""Generate a small edge-case catalogue. All names, addresses and corrupted fields are synthetic test data.

Keys are drawn from small pools, so collisions, duplicates and orphaned foreign keys are common. The distribution is
skewed: the first key in each pool is used for about a third of the rows.
"""

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from backlot.sources.schemas import RECORD_KEYS, SCHEMAS

TITLES = [
    "Star to star",
    "STAR TO STAR",
    " Star to star",
    "100%_test",
    "100 test",
    "O'Brien",
    "a|b",
    "a|1990",
    "back\\slash",
    "바다",
    "Café 🎬",
    "CAFÉ 🎬",
    "line\nbreak",
    "The (Cut) $1",
    "The end of <b>",
    "x",
    "ｘ",
    "🎬",
    "",
]
YEARS = [1990, 2000, 2010, 2019, 0, 9999, -5, 1599]
NAMES = [
    "Uncredited",
    "Ada",
    "ada",
    " Ada",
    "A  da",
    "A da",
    "Adda",
    "Bo, Jr.",
    "Zoë",
    "Zoë",
    "Zoe",
    "김수",
    "김수🎬",
    "🎬",
    "ｚ",
    "",
    *[f"Player {first}{second}" for first in "ABCDEF" for second in "uvwxyz"],
]
STUDIOS = ["Alpha", "alpha", "Alpha ", "Beta's", "감마", "S" * 51, "Delta", "Omega", ""]
CERTNOS = [7, 0, -3, 1, 2, 3, 100, 101, *range(200, 216), 2**32 + 1, 2**62]
ADDRESSES = [
    "London, UK",
    None,
    "",
    "Milwaukee",
    "unit_7, Texas",
    "NEW YORK\nnew york",
    "부산시 남구",
    "Zoë St 5",
]
GENDERS = ["male", "female", None, None, "M", "F ", " female", "Female", ""]
BIRTHDATES = [
    date(1970, 1, 1),
    None,
    date(1, 1, 1),
    date(1920, 5, 5),
    date(1940, 2, 29),
    date(1985, 3, 3),
    date(2001, 9, 9),
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "100.00",
        "0.00",
        "-0.49",
        "0.50",
        "1234.50",
        "-2.50",
        "5000.01",
        "99999.99",
    )
]
NUMERIC_INPUTS = [
    "100",
    "",
    None,
    "0",
    "0090",
    "49",
    "301",
    " 90",
    "90\n",
    "９０",
    "-5",
    "1234567890",
    "90분",
]
SEARCH_TERMS = [
    "star",
    "Star",
    " STAR TO STAR ",
    "%",
    "_",
    "\\",
    "É 🎬",
    "(cut) $1",
    "0%t",
    "é _",
    "e_b",
    "x",
    "",
    None,
    "  ",
    "zzz",
]
BASE_TIMESTAMP = datetime(2025, 11, 1, tzinfo=UTC)


class _EdgeCaseGenerator(random.Random):
    def skewed(self, values: Sequence) -> object:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def spoil(self, value: object, *replacements: object) -> object:
        return self.choice([None, *replacements]) if self.random() < 0.12 else value

    def stale_copy(self, rows: list[tuple], key_length: int) -> list[tuple]:
        def corrupt_non_key_fields(row: tuple) -> tuple:
            return *row[:key_length], *map(
                self.spoil, row[key_length:], self.choice(rows)[key_length:]
            )

        return [corrupt_non_key_fields(row) for row in rows if self.random() > 0.2]

    def feed(self, rows: list[tuple], is_redelivered: bool = False) -> list[tuple]:
        def random_timestamp() -> datetime | None:
            offset = timedelta(
                hours=self.choice([0, 1, 84, 168, 400]),
                microseconds=self.randint(-1, 1),
            )
            return self.spoil(BASE_TIMESTAMP + offset)

        events = [
            (2**33 + 10 * index, random_timestamp(), *row)
            for index, row in enumerate(rows)
        ]
        events += self.sample(events, len(rows) // 8) if is_redelivered else []
        return self.sample(events, len(events))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the rows of every table and feed as lists of dicts, keyed by table name."""
    rng = _EdgeCaseGenerator(seed)
    all_keys = rng.sample([(title, year) for title in TITLES for year in YEARS], 110)
    all_keys.sort(key=lambda key: key[0] == "" or key[1] < 0)
    stored_keys = all_keys[:50] + all_keys[-12:]

    def random_studio() -> str | None:
        return rng.spoil(rng.skewed(STUDIOS[:-2]), "Nowhere")

    def random_certno(pool_size: int = len(CERTNOS)) -> int | None:
        return rng.spoil(rng.skewed(CERTNOS[:pool_size]), 999)

    def random_credit(keys: list[tuple]) -> tuple:
        title, year = rng.skewed(keys)
        return (
            rng.spoil(title, title.upper(), title),
            rng.spoil(year, year),
            rng.spoil(rng.skewed(NAMES), "Nobody"),
        )

    def random_movie_values() -> tuple:
        return rng.spoil(rng.choice([0, 49, 50, 90, 100, 121, 300, 301])), rng.choice(
            ["t", "f", "T", "", None]
        )

    def random_star_values() -> tuple:
        return rng.choice(ADDRESSES), rng.choice(GENDERS), rng.skewed(BIRTHDATES)

    def random_exec_values() -> tuple:
        return (
            rng.choice([*NAMES[:8], None, "Di", "Cy"]),
            rng.skewed(ADDRESSES),
            rng.spoil(rng.choice(AMOUNTS)),
        )

    def random_movie_insert() -> tuple:
        foreign_keys = rng.choice(
            [None, "", "Omega", random_studio(), random_studio()]
        ), rng.choice([None, random_certno()])
        return (
            *random_credit(all_keys[::-1][12:70])[:2],
            *random_movie_values(),
            *foreign_keys,
        )

    def random_movie_form() -> tuple:
        form_keys = all_keys[::-1][52:76]
        title, year = rng.skewed(form_keys)
        checked_keys = [
            rng.spoil(
                "{}|{}".format(*rng.skewed(form_keys)), "|1990", "x|", "x|1990\n", "x"
            )
            for _ in range(3)
        ]
        action = rng.spoil(
            rng.choice(["삽입", "삽입", "갱신", "갱신", "검색", "delete"]), "", "reset"
        )
        if action == "검색":
            title = rng.choice(SEARCH_TERMS)
            year = rng.choice(["", "", year])
        key_inputs = rng.spoil(title, "", "T" * 101), rng.spoil(
            str(year), f"0{year}", *NUMERIC_INPUTS
        )
        length = rng.choice([None, "100", rng.choice(NUMERIC_INPUTS)])
        foreign_keys = rng.choice([None, random_certno()]), rng.choice(
            ["", random_studio()]
        )
        return (
            action,
            *key_inputs,
            length,
            *foreign_keys,
            rng.choice([None, None, None, [], checked_keys[:1], checked_keys]),
        )

    def random_load_request(seq: int) -> tuple:
        name_pool = [*NAMES, "🎬" * 100, "N" * 101]
        age = rng.choice(
            [30, 30, 11, 109, rng.choice([None, 10, 110, 999, 1000, -1000])]
        )
        extra_op = rng.choice(
            [None, "", "delete_parent", "update_child", "update_child"]
        )
        name = rng.spoil(rng.skewed(name_pool))
        address = rng.spoil(rng.choice(ADDRESSES), "A" * 201)
        return seq, name, age, address, extra_op, rng.spoil(rng.skewed(name_pool))

    def random_exec_change() -> tuple:
        op = rng.spoil(
            rng.choice(["update", "update", "raise", "raise", "hire"]), "UPDATE"
        )
        return (
            op,
            random_certno(),
            *random_exec_values(),
            rng.spoil(rng.choice(AMOUNTS)),
        )

    def random_saved_search(search_id: int) -> tuple:
        def optional_choice(*values: object) -> object:
            return rng.choice(values) if rng.random() < 0.25 else None

        page = ("search", "lookup")[search_id % 2]
        term = SEARCH_TERMS[search_id // 2 % len(SEARCH_TERMS)]
        flags = rng.choice([True, True, False, None]), rng.choice([True, False, None])
        cast_filters = optional_choice(0, 1969, 1970, 2000), rng.choice(
            [None, "", "female", "F", "F "]
        )
        exact_filters = (
            optional_choice(*YEARS),
            optional_choice(0, 100),
            optional_choice(7, 0),
            optional_choice("Alpha", ""),
        )
        return (
            search_id,
            page,
            term,
            *flags,
            optional_choice(0, 90),
            optional_choice(0, 121),
            *cast_filters,
            *exact_filters,
        )

    shared_cast_credits = [
        (*key, name) for key in all_keys[30:36] for name in rng.sample(NAMES[20:25], 4)
    ]
    tables = {
        "movie": [
            (*key, *random_movie_values(), random_studio(), random_certno(pool_size=6))
            for key in stored_keys
        ],
        "movieexec": [(certno, *random_exec_values()) for certno in CERTNOS],
        "studio": [
            (
                name,
                rng.choice(ADDRESSES),
                7 if name == "Alpha" else random_certno(pool_size=8),
            )
            for name in STUDIOS
        ],
        "moviestar": [(name, *random_star_values()) for name in NAMES[:-4]],
        "starsin": [random_credit(all_keys[:30] + all_keys[-14:]) for _ in range(500)]
        + shared_cast_credits,
        "movie_inserts": rng.feed([random_movie_insert() for _ in range(150)]),
        "star_inserts": rng.feed(
            [
                (
                    rng.spoil(rng.skewed(NAMES) + rng.choice(["", "!", "!"])),
                    *random_star_values(),
                )
                for _ in range(150)
            ]
        ),
        "starplays_inserts": rng.feed(
            [
                (
                    title,
                    year,
                    rng.spoil(name, name and name[1:], name and name.upper() + "é"),
                )
                for title, year, name in (
                    random_credit(all_keys[::-1][12:100]) for _ in range(240)
                )
            ],
            is_redelivered=True,
        ),
        "exec_changes": rng.feed(
            [random_exec_change() for _ in range(240)], is_redelivered=True
        ),
        "movie_forms": rng.feed([random_movie_form() for _ in range(400)]),
        "load_requests": [random_load_request(2**33 + index) for index in range(200)],
        "saved_searches": [random_saved_search(search_id) for search_id in range(96)],
    }
    stale_tables = {
        name: rng.stale_copy(tables[name], len(key))
        for name, key in RECORD_KEYS.items()
    }
    stale_tables["movieexec"] += [(999, "Own", None, None), (998, "Own", "", None)]
    stale_tables["movie"] += [("Own", 1990, None, None, "Nowhere", 998)]
    stale_tables["starsin"] += stale_tables["starsin"][:20] + [
        ("Own", 1990, "Nobody"),
        (None, None, "Own"),
    ]
    tables |= {
        f"mirror_{name}": stale_tables[name]
        for name in ("movie", "movieexec", "starsin")
    }
    tables["mirror_studio_star"] = [
        *[
            (*star, False, 7)
            for star in [*stale_tables["moviestar"], ("Own", None, None, None)]
        ],
        *[
            (name, address, "F", None, True, presno)
            for name, address, presno in [*stale_tables["studio"], ("Nowhere", "", 7)]
        ],
    ]
    return {
        name: [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        for name, rows in tables.items()
    }
