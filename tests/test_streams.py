"""Test streaming jobs against the row-by-row reference model, with incremental input and mid-run failures."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from backlot import Catalogue
from backlot.equivalents import get_equivalent_sql
from backlot.rules.movies import studio_tallies
from backlot.sources.schemas import CATALOGUE_TABLES
from backlot.streaming import Feed, live_tables
from backlot.streaming.alerts import stream_new_movie_casting, stream_search_alerts
from backlot.streaming.executives import stream_exec_networth, stream_exec_updates
from backlot.streaming.forms import stream_form_activity, stream_movie_forms
from backlot.streaming.inserts import (
    stream_movie_inserts,
    stream_star_inserts,
    stream_starplays,
)
from backlot.streaming.live_tables import LiveTables, get_covering_versions
from tests.row_by_row import ReferenceModel, feed, movie_key, get_keys_to_delete
from tests.support import (
    collect_multiset,
    collect_by_seq,
    changed,
    diff_results,
    collect_records,
    collect_rows,
    run_sql,
    stored,
    write_rows,
)


@pytest.fixture(autouse=True)
def no_whole_tables_in_a_batch(spark, monkeypatch):
    """Fail any stream that reads a catalogue table without filtering it to the keys in its micro-batch."""
    original_read = LiveTables.read

    def checked_read(self, name, only=None):
        assert (
            only is not None or name not in CATALOGUE_TABLES or not spark.streams.active
        )
        return original_read(self, name, only)

    monkeypatch.setattr(LiveTables, "read", checked_read)


def split_into_thirds(rows):
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def write_landing_file(base_dir, feed_name, file_index, rows):
    """Atomically add a file to a feed's landing directory. Modification times are a month apart, in index order."""
    staging_path = base_dir / "landing" / feed_name / f"_{file_index}.parquet"
    write_rows(staging_path, feed_name, rows)
    os.utime(staging_path, (1_700_000_000 + file_index * 30 * 86_400,) * 2)
    staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))


def make_landing_feed(base_dir):
    return Feed(landing_dir=str(base_dir / "landing"), files_per_batch=1)


def read_appended_rows(base_dir, table):
    return [
        row
        for version_dir in sorted((base_dir / "tables").glob("v*"))
        for row in stored(version_dir, table)
    ]


def crash_and_resume(monkeypatch, run_job):
    """Inject a failure after a batch's tables are published but before Spark commits the batch, then rerun the job."""
    original_publish = live_tables.publish

    def publish_then_fail(*args):
        original_publish(*args)
        monkeypatch.setattr(live_tables, "publish", original_publish)
        raise OSError("stopped by the test")

    monkeypatch.setattr(live_tables, "publish", publish_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job()
    return run_job()


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (stream_starplays, ["starplays_inserts"]),
        (stream_exec_networth, ["exec_changes"]),
        (stream_form_activity, ["movie_forms"]),
        (stream_new_movie_casting, ["movie_inserts", "starplays_inserts"]),
    ],
)
def test_out_of_order_input_and_restart_do_not_change_results(
    spark, awkward, tmp_path, monkeypatch, job, names
):
    for name in names:
        rows = stored(awkward, name)
        random.Random(8).shuffle(rows)
        for file_index, batch in enumerate(split_into_thirds(rows)):
            write_landing_file(tmp_path, name, file_index, batch)
    result_df = crash_and_resume(
        monkeypatch,
        lambda: job(spark, awkward, tmp_path, feed=make_landing_feed(tmp_path)),
    )
    assert diff_results(result_df, run_sql(awkward, get_equivalent_sql(job))) == ""

    if job is stream_starplays:
        movie_counts = Counter(map(movie_key, read_appended_rows(tmp_path, "movie")))
        star_counts = Counter(
            row["name"] for row in read_appended_rows(tmp_path, "moviestar")
        )
        new_credits = collect_multiset(
            read_appended_rows(tmp_path, "starsin")
        ) - Counter(ReferenceModel(awkward).credits)
        assert all(
            movie_counts[title, year] == star_counts[name] == 1
            for title, year, name in new_credits
        )


@pytest.mark.parametrize("further_lookups", [0, 300])
def test_alerts_process_new_files_with_older_modification_times(
    spark, awkward, tmp_path, further_lookups
):
    non_matching_searches = [
        {"search_id": 1000 + n, "page": "lookup", "title": f"miss {n}"}
        for n in range(further_lookups)
    ]
    catalogue = changed(
        spark,
        awkward,
        saved_searches=stored(awkward, "saved_searches") + non_matching_searches,
    )
    for file_index, batch in zip(
        (2, 1, 0), split_into_thirds(stored(awkward, "movie_inserts")), strict=True
    ):
        write_landing_file(tmp_path, "movie_inserts", file_index, batch)
        alerts_df = stream_search_alerts(
            spark, catalogue, tmp_path, feed=make_landing_feed(tmp_path)
        )
    assert (
        diff_results(
            alerts_df, run_sql(awkward, get_equivalent_sql(stream_search_alerts))
        )
        == ""
    )


def test_polling_stream_ingests_new_files_until_stopped(spark, awkward, tmp_path):
    first_batch, *later_batches = split_into_thirds(stored(awkward, "exec_changes"))
    write_landing_file(tmp_path, "exec_changes", 0, first_batch)
    polling_feed = replace(make_landing_feed(tmp_path), poll_every="100 milliseconds")
    with ThreadPoolExecutor() as executor:
        future = executor.submit(
            stream_exec_networth, spark, awkward, tmp_path, feed=polling_feed
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for file_index, batch in enumerate(later_batches, start=1):
                write_landing_file(tmp_path, "exec_changes", file_index, batch)
            query.processAllAvailable()
        finally:
            query.stop()
    assert (
        diff_results(
            future.result(), run_sql(awkward, get_equivalent_sql(stream_exec_networth))
        )
        == ""
    )


@pytest.mark.parametrize(
    ("job", "name", "table", "check", "contents"),
    [
        (
            stream_star_inserts,
            "star_inserts",
            "moviestar",
            ReferenceModel.insert_stars,
            "stars",
        ),
        (
            stream_movie_inserts,
            "movie_inserts",
            "movie",
            ReferenceModel.insert_movies,
            "movies",
        ),
    ],
)
def test_each_insert_batch_reflects_earlier_batches(
    spark, awkward, tmp_path, monkeypatch, job, name, table, check, contents
):
    batches = split_into_thirds(feed(awkward, name))
    for file_index, batch in enumerate(
        split_into_thirds(sorted(stored(awkward, name), key=lambda row: row["seq"]))
    ):
        write_landing_file(tmp_path, name, file_index, batch)
    result = collect_by_seq(
        crash_and_resume(
            monkeypatch,
            lambda: job(spark, awkward, tmp_path, feed=make_landing_feed(tmp_path)),
        )
    )

    model = ReferenceModel(awkward)
    outcomes = collect_by_seq(read_appended_rows(tmp_path, "outcomes"))
    for batch in batches:
        check(model, batch, outcomes)
    assert collect_multiset(read_appended_rows(tmp_path, table)) == collect_multiset(
        list(getattr(model, contents).values())
    )
    accepted = {seq: row for seq, row in outcomes.items() if row["status"] == "OK"}
    assert {seq: row | {"status": "OK"} for seq, row in result.items()} == accepted


def test_each_update_applies_to_previous_result(spark, awkward, tmp_path, monkeypatch):
    model = ReferenceModel(awkward)
    update_counts = Counter()
    promotions = {}
    role_holders = model.role_holders()
    networth_stats = model.wealth()
    for change in feed(awkward, "exec_changes"):
        certno = change["certno"]
        if change["op"] == "update" and certno in model.execs:
            update_counts[certno] += 1
            if model.update_exec(
                change, certno in role_holders or certno in promotions, networth_stats
            ):
                promotions[certno] = change["seq"]

    batches = split_into_thirds(
        sorted(stored(awkward, "exec_changes"), key=lambda row: row["seq"])
    )
    for file_index, batch in enumerate(
        [batches[0], batches[1], batches[2] + batches[0]]
    ):
        write_landing_file(tmp_path, "exec_changes", file_index, batch)
    result_df = crash_and_resume(
        monkeypatch,
        lambda: stream_exec_updates(
            spark, awkward, tmp_path, feed=make_landing_feed(tmp_path)
        ),
    )
    assert collect_multiset(result_df) == Counter(
        (*model.execs[key].values(), update_counts[key], promotions.get(key))
        for key in update_counts
    )

    tables = LiveTables.open(spark, str(tmp_path))
    presidents = {
        name: presno for name, _, presno in collect_rows(tables.read("studio"))
    }
    new_presidents = {
        presno
        for name, presno in presidents.items()
        if presno != model.studios[name]["presno"]
    }
    assert set(presidents) == set(model.studios) and max(
        promotions, key=promotions.get
    ) in new_presidents <= set(promotions)


def test_forms_apply_in_submission_order_across_compaction(
    spark, awkward, tmp_path, monkeypatch
):
    model, changes = ReferenceModel(awkward), {}
    for form in feed(awkward, "movie_forms"):
        applied_deletes = [
            ("delete", key) for key in get_keys_to_delete(form) if model.delete(key)
        ]
        for action, key in [
            *applied_deletes,
            ("insert", model.insert(form)),
            ("update", model.update(form)),
        ]:
            if key:
                changes.setdefault(key, []).append((action, form["seq"]))
    expected = Counter()
    for key, log in changes.items():
        action_counts = Counter(action for action, _ in log)
        expected[
            *key,
            key in model.movies,
            action_counts["insert"],
            action_counts["update"],
            action_counts["delete"],
            log[-1][1],
        ] = 1

    monkeypatch.setattr(live_tables, "COMPACT_EVERY", 2)
    assert (
        collect_multiset(
            crash_and_resume(
                monkeypatch, lambda: stream_movie_forms(spark, awkward, tmp_path)
            )
        )
        == expected
    )
    assert len(list((tmp_path / "tables").glob("v*"))) == 4
    tables = LiveTables.open(spark, str(tmp_path))
    model.check_edited_movies(collect_records(tables.read("movie")))
    recomputed_df = (
        studio_tallies(Catalogue(spark, awkward), tables.read("movie"))
        .groupBy("studioname")
        .sum()
    )
    assert collect_multiset(
        tables.read("studio_tallies").where("load != 0")
    ) == collect_multiset(recomputed_df)
    assert collect_multiset(stream_movie_forms(spark, awkward, tmp_path)) == expected


def test_form_defaults_reflect_deletes_and_updates_from_earlier_batches(
    spark, tiny, tmp_path
):
    edits = [
        (
            1,
            None,
            "갱신",
            "Star to star",
            "1990",
            "400",
            None,
            "Idle",
            ["100%_test|2000", "바다|2005"],
        ),
        (2, None, "삽입", "Short", "2020", "10", 1, "Alpha", None),
    ]
    key_only_inserts = [
        (seq, None, "삽입", "New", str(seq), None, None, None, None)
        for seq in range(3, 8)
    ]
    write_landing_file(tmp_path, "movie_forms", 0, edits)
    write_landing_file(tmp_path, "movie_forms", 1, key_only_inserts)
    stream_movie_forms(spark, tiny, tmp_path, feed=make_landing_feed(tmp_path))

    model = ReferenceModel(tiny)
    landing_dir = tmp_path / "landing" / "movie_forms"
    update_form, insert_form = feed(landing_dir, "0")
    assert (
        all(map(model.delete, get_keys_to_delete(update_form)))
        and model.update(update_form)
        and model.insert(insert_form)
    )
    assert (model.average_length(), model.loads()) == (155, {"Alpha": 3, "Idle": 1})
    movies = collect_records(LiveTables.open(spark, str(tmp_path)).read("movie"))
    model.adopt_form_defaults(
        [model.insert(form) for form in feed(landing_dir, "1")], movies, length=155
    )
    model.check_edited_movies(movies)


def test_covering_versions_are_few_and_include_each_batch_exactly_once():
    batches_by_version = {}
    for batch in range(1, 600):
        compacted_versions = {*get_covering_versions(batch - 1)} - {
            *get_covering_versions(batch)
        }
        batches_by_version[batch + 1] = [
            batch,
            *[
                batch_id
                for version in compacted_versions
                for batch_id in batches_by_version[version]
            ],
        ]
        assert sorted(
            batch_id
            for version in get_covering_versions(batch)
            for batch_id in batches_by_version[version]
        ) == [*range(1, batch + 1)]
    assert len(get_covering_versions(16**6 - 1)) == 90
