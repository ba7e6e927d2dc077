"""Test the replay job against a reference loop that recomputes every statistic for each row."""

import json
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from backlot import Catalogue
from backlot.plans.operations.replay import replay_changes_row_by_row
from backlot.rules.executives import get_changes_by_op
from backlot.rules.sequential import apply_update_rules_sequentially
from tests.row_by_row import ReferenceModel, feed, movie_key
from tests.support import (
    collect_multiset,
    collect_by_seq,
    read_published_rows,
    collect_records,
    write_catalogue,
)


def test_each_row_reflects_all_earlier_changes(spark, awkward, tmp_path):
    model, log = ReferenceModel(awkward), {}
    for entry in collect_records(replay_changes_row_by_row(spark, awkward, tmp_path)):
        record = json.loads(entry["record"], parse_float=Decimal)
        if record.get("birthdate"):
            record["birthdate"] = date.fromisoformat(record["birthdate"])
        log.setdefault((entry["feed"], entry["table_name"]), {})[entry["seq"]] = (
            record | {"status": entry["status"]}
        )

    def pop_accepted_record(feed_name, table, seq):
        record = log[feed_name, table].pop(seq)
        assert record.pop("status") == "OK"
        return record

    for input_row in feed(awkward, "star_inserts"):
        model.insert_stars([input_row], log["star_inserts", "moviestar"])

    for input_row in feed(awkward, "movie_inserts"):
        model.insert_movies([input_row], log["movie_inserts", "movie"])

    for input_row in feed(awkward, "starplays_inserts"):
        key, name = movie_key(input_row), input_row["name"]
        if None in (*key, name):
            continue
        if key not in model.movies:
            movie = pop_accepted_record("starplays_inserts", "movie", input_row["seq"])
            studio_loads = model.loads()
            producer_loads = model.producer_loads()
            assert (movie["length"], studio_loads[movie["studioname"]]) == (
                model.average_length(),
                min(studio_loads.values()),
            )
            assert producer_loads[movie["producerno"]] == max(producer_loads.values())
            model.movies[key] = movie
        if name not in model.stars:
            star = pop_accepted_record(
                "starplays_inserts", "moviestar", input_row["seq"]
            )
            assert star["gender"] in model.newcomer_genders(star["birthdate"])
            model.stars[name] = star
        model.credits.append(
            tuple(
                pop_accepted_record(
                    "starplays_inserts", "starsin", input_row["seq"]
                ).values()
            )
        )

    for change in feed(awkward, "exec_changes"):
        certno = change["certno"]
        if change["op"] == "update" and certno in model.execs:
            if model.update_exec(
                change, certno in model.role_holders(), model.wealth()
            ):
                model.studios[
                    pop_accepted_record("exec_changes", "studio", change["seq"])["name"]
                ]["presno"] = certno
            assert (
                pop_accepted_record("exec_changes", "movieexec", change["seq"])
                == model.execs[certno]
            )

    expected_tables = {
        "movie": model.movies,
        "moviestar": model.stars,
        "movieexec": model.execs,
        "studio": model.studios,
    }
    assert all(
        collect_multiset(read_published_rows(tmp_path, name))
        == collect_multiset(list(rows.values()))
        for name, rows in expected_tables.items()
    )
    assert collect_multiset(read_published_rows(tmp_path, "starsin")) == Counter(
        model.credits
    )


def test_max_networth_can_decrease_and_replaced_president_can_be_promoted_again(
    spark, tmp_path
):
    rng = random.Random(9)
    amounts = [
        (0, Decimal(1)),
        (1, None),
        (1, Decimal(2)),
        (2, None),
        (2, Decimal(3)),
        (3, Decimal(4)),
        (0, None),
    ]
    amounts += [
        (rng.randrange(4), rng.choice([None, *map(Decimal, range(5, 100, 15))]))
        for _ in range(20)
    ]
    catalogue_dir = write_catalogue(
        tmp_path,
        movieexec=[
            (certno, "Name", None, Decimal(amount))
            for certno, amount in enumerate([900, 10, 20, 500])
        ],
        studio=[("Alpha", None, 0), ("Beta", None, None)],
        exec_changes=[
            {
                "seq": seq,
                "op": "update",
                "certno": certno,
                "name": f"Name {seq}",
                "networth": amount,
            }
            for seq, (certno, amount) in enumerate(amounts)
        ],
    )
    catalogue = Catalogue(spark, catalogue_dir)
    model = ReferenceModel(catalogue_dir)
    promotion_counts = Counter()
    results = collect_by_seq(
        apply_update_rules_sequentially(
            catalogue,
            get_changes_by_op(
                catalogue.exec_changes, "update", *catalogue.movieexec.columns
            ),
            seed=1,
        )
    )
    for change in feed(catalogue_dir, "exec_changes"):
        certno, result = change["certno"], results[change["seq"]]
        assert result["promoted"] == model.update_exec(
            change, certno in model.role_holders(), model.wealth()
        )
        assert model.execs[certno].items() <= result.items()
        if result["promoted"]:
            model.studios[result["studioname"]]["presno"] = certno
            promotion_counts[certno] += 1
    assert [results[seq]["networth"] for seq in (1, 3, 6)] == [500, 500, 4] and max(
        promotion_counts.values()
    ) > 1


@pytest.mark.parametrize(
    ("stored_studios", "expected"),
    [
        ("ABB", [("OK", "A")] * 3 + [("OK", "B")]),
        ("", [("NO_DATA_FOUND", None)] + [("OK", "A")] * 3),
    ],
)
def test_default_studio_ignores_later_rows(spark, tmp_path, stored_studios, expected):
    catalogue_dir = write_catalogue(
        tmp_path,
        movieexec=[{"certno": 1}],
        studio=[{"name": "A"}, {"name": "B"}],
        movie=[
            {"title": "Old", "year": year, "studioname": name}
            for year, name in enumerate(stored_studios)
        ],
        movie_inserts=[
            {"seq": seq, "title": "New", "year": seq, "studioname": name}
            for seq, name in enumerate([None, "A", "A", None])
        ],
    )
    log = collect_records(
        replay_changes_row_by_row(spark, catalogue_dir).orderBy("seq")
    )
    assert [
        (entry["status"], json.loads(entry["record"])["studioname"]) for entry in log
    ] == expected
