"""Tests for snapshot publishing, restarts, the database import and the CLI."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error
from backlot.cli import build_parser, main
from backlot.sources.scratch import get_scratch_dir
from backlot.sources.snapshots import get_latest_snapshot, publish, publish_version
from tests.row_by_row import feed
from tests.support import collect_multiset, read_published_rows, stored


def test_failed_publish_leaves_no_snapshot_and_retry_succeeds(spark, tmp_path):
    valid_df = spark.range(3)
    failing_df = spark.range(1).select(
        raise_error("stopped by the test").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        publish_version(spark, {"good": valid_df, "bad": failing_df}, tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_snapshot(spark, str(tmp_path))
    publish_version(spark, {"good": valid_df}, tmp_path)
    assert get_latest_snapshot(spark, str(tmp_path)).read("good").count() == 3


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_dir(spark)
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_cli_passes_options_to_job(spark, tiny, tmp_path, capsys):
    main(["search_movies", tiny, "--title", "brien", "--use-like"])
    assert "O'<b>Brien</b>" in capsys.readouterr().out
    main(
        [
            "backfill_movies",
            tiny,
            "--output-dir",
            f"{tmp_path}/out",
            "--seed",
            "3",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert collect_multiset(
        read_published_rows(tmp_path / "out", "movie")
    ) == collect_multiset(stored(tmp_path / "result", "backfill_movies"))
    assert 111 in [
        row["length"] for row in read_published_rows(tmp_path / "out", "movie")
    ]
    assert "stream_movie_forms" in build_parser().format_help()
