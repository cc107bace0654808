import datetime as dt
import os
import tempfile

import pytest

from ontime.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", 8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ontime-test-ckpt-"))
    return s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ontime-test-")


ORDER_DDL = "order_id string, city string, expected_date date, delivery_date date"


def orders_from_delays(spark, city_delays, base=dt.date(2024, 1, 10)):
    """Orders whose delays are given per city; ids count up from 1."""
    rows, n = [], 0
    for city, delays in city_delays:
        for d in delays:
            n += 1
            exp = base + dt.timedelta(days=n % 20)
            rows.append((str(n), city, exp, None if d is None else exp + dt.timedelta(days=d)))
    return spark.createDataFrame(rows, ORDER_DDL)
