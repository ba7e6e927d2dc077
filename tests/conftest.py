"""Shared pytest fixtures, including the Spark session and three test catalogues."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from backlot import build_session
from backlot.operators import windows
from backlot.rules import sequential
from tests.awkward import generate_edge_case_tables
from tests.support import get_physical_plan, get_sample_folder, write_catalogue


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Lower the minimum slice sizes so that small test groups are split the same way as large ones."""
    monkeypatch.setattr(windows, "SMALLEST_SLICE", windows.SAMPLES_PER_SLICE)
    monkeypatch.setattr(sequential, "SHORTEST_STRETCH", 1)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every later checkpoint and Parquet write, which a job's final plan does not show."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_physical_plan(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        with_plan_capture(dataframe_cls.checkpoint, lambda df: df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return captured_plans


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest sample catalogue."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write an edge-case catalogue with nulls, empty strings, duplicates, skewed keys and special characters."""
    return write_catalogue(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def tiny(tmp_path_factory):
    """Write a synthetic catalogue small enough to compute expected results by hand."""
    return write_catalogue(
        tmp_path_factory.mktemp("tiny"),
        movieexec=[
            (1, "Ada", "London, UK", Decimal(100)),
            (2, "Bo", "Milwaukee", Decimal(300)),
            (3, "Cy", "unit_7, Texas", None),
            (4, "Di", None, Decimal(200)),
        ],
        studio=[
            ("Alpha", "Lot 1", 1),
            ("Beta's", "Lot 2", 1),
            ("Gamma", "Lot 3", None),
            ("Idle", "Lot 4", 2),
        ],
        movie=[
            ("Star to star", 1990, 100, "t", "Alpha", 2),
            ("Star to star", 2010, 121, "t", "Alpha", 2),
            ("100%_test", 2000, None, "f", "Beta's", 3),
            ("O'Brien", 2000, 90, "t", "Alpha", None),
            ("바다", 2005, 131, "t", "Gamma", 2),
        ],
        moviestar=[
            ("Ada", "A St", "female", date(1960, 1, 1)),
            ("Eli", "B St", "male", date(1980, 5, 5)),
            ("Fay", "C St", "female", date(1995, 3, 3)),
            ("Gil", "D St", None, date(2000, 1, 1)),
            ("Hal", "E St", "male", None),
        ],
        starsin=[
            ("Star to star", 1990, "Ada"),
            ("Star to star", 1990, "Eli"),
            ("Star to star", 1990, "Hal"),
            ("Star to star", 2010, "Eli"),
            ("Star to star", 2010, "Fay"),
        ],
    )
