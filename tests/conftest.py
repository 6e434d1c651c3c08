import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from pagepulse.schemas import EVENT_SCHEMA


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pagepulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


UTC = dt.timezone.utc


def t(hh: int, mm: int = 0, ss: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, day, hh, mm, ss, tzinfo=UTC)


# Ten page creations on 2024-01-01, made up for the tests: bounds of the report windows, a repeated
# (domain, time) key, users without ids, a late arrival, a page rewritten,
# idle hours and an hour still open at query time.
GOLDEN = [
    (1, t(6), "a", "ann", 1, False, 10, "P1"),
    (2, t(7), "a", "robo", 2, True, 11, "P2"),
    (3, t(7), "a", "ann", 1, False, 12, "P3"),
    (4, t(7, 59, 59), "b", "anon1", 0, False, 10, "P4"),
    (5, t(8), "b", "robo", 2, True, 13, "P5"),
    (6, t(7, 30), "a", "anon2", 0, False, 14, "P6"),
    (7, t(8, 10), "a", "ann", 1, False, 10, "P1b"),
    (8, t(11, 15), "b", "robo", 2, True, 15, "P7"),
    (9, t(12), "a", "cy", 3, False, 16, "P8"),
    (10, t(13, 5), "b", "ann", 1, False, 17, "P9"),
]
GOLDEN_AS_OF = t(13, 30)


@pytest.fixture(scope="session")
def golden(spark):
    return spark.createDataFrame(GOLDEN, EVENT_SCHEMA)
